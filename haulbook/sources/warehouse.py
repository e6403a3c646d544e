"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder loses the table if the job fails, and is not atomic across tables. Data is
therefore always written to new folders, and a small versioned manifest lists the folders that make up each
table. A commit is a single file rename. Files are never modified or deleted, so readers get snapshot
isolation, and uncommitted output from an interrupted job is never read.

A warehouse supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.periods import month_start
from haulbook.operators.rows import conform_to_schema, with_surrogate_key
from haulbook.sources.files import Folder
from haulbook.sources.parquet import read_parquet
from haulbook.sources.scratch import scratch_scope
from haulbook.tables import MONTH_FOLDER, Table

_MANIFEST_FOLDER = "_manifests"
_LOAD_FOLDER_PREFIX = "load=v"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class MissingTable(LookupError):
    """Raised when a table does not exist in the warehouse or input folder."""


@dataclass
class TableEntry:
    """A table's metadata in the manifest.

    Its rows last changed in version `changed_in`, and it has been append-only since version `replaced_in`.
    `last_id` is the highest assigned id, or None if finding it requires a scan, as in a cloned table.
    """

    columns: dict[str, str]
    partition_by: Sequence[str]
    paths: list[str]
    last_id: int | None
    replaced_in: int
    changed_in: int
    monthly_by: str | None = None
    layer: str | None = None

    def as_table(self, name: str) -> Table:
        layout = {
            "partition_by": tuple(self.partition_by),
            "monthly_by": self.monthly_by,
        }
        return Table(name, self.columns, layer=self.layer, **layout)


class Snapshot:
    """One version of the warehouse. `marks` holds the progress markers that jobs committed with their data."""

    def __init__(self, spark: SparkSession, folder: Folder, version: int) -> None:
        self.spark = spark
        self.version = version
        self._folder = folder
        manifest = (
            json.loads(folder.read_text(_manifest_name(version))) if version else {}
        )
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self._entries = {
            name: TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self._entries

    def entry(self, table: Table) -> TableEntry:
        if not self.has(table):
            raise MissingTable(f"{self._folder.path} has no table {table.name}")
        return self._entries[table.name]

    def tables(self) -> dict[str, Table]:
        """Return all tables by name, with their stored schema and partitioning."""
        return {name: entry.as_table(name) for name, entry in self._entries.items()}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in Spark SQL.

        No data is copied. The views are pinned to this version until they are recreated from a later one.
        """
        for name, table in self.tables().items():
            self.read(table).createOrReplaceTempView(name)

    def paths(self, table: Table) -> list[str]:
        """Return the table's Parquet folders in this version."""
        return list(self.entry(table).paths)

    def read(self, table: Table, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given `paths`, using its stored schema."""
        entry = self.entry(table)
        stored_table = Table(table.name, entry.columns, holds_json=table.holds_json)
        options = (
            {"basePath": f"{self._folder.path}/{table.name}"}
            if entry.partition_by
            else {}
        )
        return read_parquet(
            self.spark, stored_table, entry.paths if paths is None else paths, **options
        )

    def read_months(self, table: Table, months: Iterable[date | str]) -> DataFrame:
        """Read the table, pruning month partitions not in `months` (start dates). May return extra rows.

        A filter would not skip files, because Spark does not push wall-clock timestamp predicates down to Parquet.
        """
        partitions = {f"{MONTH_FOLDER}={month}" for month in months}
        names = {path: path.rpartition("/")[2] for path in self.paths(table)}
        paths = [
            path
            for path, name in names.items()
            if name in partitions or not name.startswith(f"{MONTH_FOLDER}=")
        ]
        return self.read(table, paths)

    def last_id(self, table: Table) -> int:
        """Return the highest id assigned in a serial table. Only a cloned table requires a scan."""
        entry = self.entry(table)
        if entry.last_id is None:
            entry.last_id = self.read(table).agg(F.zeroifnull(F.max("id"))).first()[0]
        return entry.last_id


class Transaction(Snapshot):
    """The next, uncommitted version. It reads its own writes, which are invisible to other readers.

    Different tables may be written from different threads.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, latest_version: int
    ) -> None:
        super().__init__(spark, folder, latest_version)
        self.version = latest_version + 1

    def clear(self, table: Table) -> None:
        """Create or truncate the table, using its declared schema."""
        self._start_anew(table, [], last_id=0)

    def reset(self, table: Table) -> None:
        """`clear` the table and remove its jobs' progress markers, whose keys have the table name as their first word."""
        self.clear(table)
        self.marks = {
            name: value
            for name, value in self.marks.items()
            if name.split()[0] != table.name
        }

    def create_missing(self, *tables: Table) -> None:
        for table in tables:
            if not self.has(table):
                self.clear(table)

    def clone(self, table: Table, paths: Iterable[str]) -> None:
        """Create an unpartitioned table as a writable shallow clone of existing Parquet data.

        The files are shared, which is safe because the warehouse never modifies a file.
        """
        self._start_anew(
            table, [Folder(self.spark, path).path for path in paths], last_id=None
        )

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return them as written."""
        self._start_anew(table, *self._write(table, rows, last_id=0))
        return self.read(table)

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` and return them as written."""
        self.create_missing(table)
        entry = self.entry(table)
        new_paths, entry.last_id = self._write(
            table, rows, self.last_id(table) if table.serial else 0
        )
        entry.paths += new_paths
        entry.changed_in = self.version
        return self.read(table, new_paths)

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Iterable[Sequence]
    ) -> None:
        """Drop the given partitions, each a tuple of partition values, and append `rows`."""
        self.create_missing(table)
        suffixes = tuple(_partition_suffix(table, values) for values in partitions)
        self.replace_folders(
            table, rows, {path for path in self.paths(table) if path.endswith(suffixes)}
        )

    def replace_folders(
        self, table: Table, rows: DataFrame, paths: Collection[str]
    ) -> None:
        """Drop the given folders from the table and append `rows`."""
        retained_paths = [path for path in self.paths(table) if path not in paths]
        new_paths, last_id = self._write(
            table, rows, self.last_id(table) if table.serial else 0
        )
        self._start_anew(table, retained_paths + new_paths, last_id)

    def merge_folders(self, table: Table, paths: Collection[str]) -> None:
        """Compact the given folders into one, preserving all rows and ids."""
        compacted_paths, _ = self._write(
            table, self.read(table, sorted(paths)).hint("rebalance"), last_id=0
        )
        self.entry(table).paths = [
            path for path in self.paths(table) if path not in paths
        ] + compacted_paths

    def _start_anew(self, table: Table, paths: list[str], last_id: int | None) -> None:
        self._entries[table.name] = TableEntry(
            table.columns,
            table.partition_by,
            paths,
            last_id,
            self.version,
            self.version,
            table.monthly_by,
            table.layer,
        )

    def _write(
        self, table: Table, rows: DataFrame, last_id: int
    ) -> tuple[list[str], int | None]:
        """Write rows to a new folder. Return the partition paths and, for a serial table, the highest id so far."""
        id_observation = Observation()
        columns = table.columns
        if table.monthly_by:
            rows = rows.withColumn(MONTH_FOLDER, month_start(table.monthly_by))
            columns = {**columns, MONTH_FOLDER: "date"}
        if table.folder_levels:
            # Coalesce each small partition into one file and split skewed partitions across tasks.
            rows = rows.hint("rebalance", *table.folder_levels)
        if table.serial:
            rows = with_surrogate_key(rows, last_id).observe(
                id_observation, F.max("id").alias("last_id")
            )
        load_folder = f"{table.name}/{_LOAD_FOLDER_PREFIX}{self.version}-{uuid4().hex}"
        rows = conform_to_schema(rows.select(*columns), columns)
        rows.write.partitionBy(*table.folder_levels).parquet(
            f"{self._folder.path}/{load_folder}"
        )
        max_id = (
            max(last_id, id_observation.get["last_id"] or 0) if table.serial else None
        )
        written_paths = [load_folder]
        for _ in table.folder_levels:
            written_paths = [
                f"{parent}/{name}"
                for parent in written_paths
                for name in self._folder.names_in(parent)
            ]
        return [f"{self._folder.path}/{name}" for name in written_paths], max_id

    def _publish(self) -> None:
        manifest = {
            "tables": {name: asdict(entry) for name, entry in self._entries.items()},
            "marks": self.marks,
        }
        temp_path = f"{_MANIFEST_FOLDER}/_draft-{uuid4().hex}"
        self._folder.write_text(temp_path, json.dumps(manifest, indent=1))
        self._folder.rename(temp_path, _manifest_name(self.version))


class Warehouse:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self._seen_version = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed version. Use a single snapshot for consistent reads across tables."""
        return Snapshot(self.spark, self._folder, self._latest_version())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all changes atomically when the block exits, or discard them if it raises.

        Raises `FileExistsError` instead of committing if another writer has committed in the meantime.
        The block is a `scratch_scope`, so any data needed afterwards must be written to a table.
        """
        with scratch_scope():
            transaction = Transaction(self.spark, self._folder, self._latest_version())
            yield transaction
            transaction._publish()

    def apply_once(
        self, job: str, batch_id: int, apply_changes: Callable[[Transaction], object]
    ) -> bool:
        """Apply and commit a job's batch unless it was the last one committed. Return whether it ran.

        The batch id is committed with the data, so a retry after any interruption applies the batch exactly once.
        """
        if self.snapshot().marks.get(job) == batch_id:
            return False
        with self.transaction() as transaction:
            last_batch_id = transaction.marks.get(job, -1)
            if batch_id <= last_batch_id:
                raise ValueError(
                    f"{job} offers batch {batch_id}, but batch {last_batch_id} is already published"
                )
            apply_changes(transaction)
            transaction.marks[job] = batch_id
        return True

    def unused_folders(self, keep_versions: int = 10) -> list[str]:
        """List data folders unreferenced by the last `keep_versions` versions. Call only when no writer is active."""
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest = self._latest_version()
        referenced_names = set()
        for version in range(max(1, latest - keep_versions + 1), latest + 1):
            snapshot = Snapshot(self.spark, self._folder, version)
            for table in snapshot.tables().values():
                referenced_names.update(
                    part for path in snapshot.paths(table) for part in path.split("/")
                )
        return [
            f"{self.root}/{table}/{load_folder}"
            for table in self._folder.names_in(".")
            for load_folder in self._folder.names_in(table)
            if load_folder.startswith(_LOAD_FOLDER_PREFIX)
            and load_folder not in referenced_names
        ]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        version, step = self._seen_version, 1
        while step:
            if self._folder.exists(_manifest_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_version = version
        return version


def _manifest_name(version: int) -> str:
    return f"{_MANIFEST_FOLDER}/{version:012d}.json"


def _partition_suffix(table: Table, values: Sequence) -> str:
    return "".join(
        f"/{column}={_NULL_PARTITION if value is None else value}"
        for column, value in zip(table.partition_by, values, strict=True)
    )
