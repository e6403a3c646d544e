"""Create, compact, truncate and delete from warehouse tables without leaving orphaned rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import Lookup
from haulbook.operators.payloads import latest_couriers, validate_couriers
from haulbook.operators.rows import union_all
from haulbook.sources.files import Folder
from haulbook.sources.inputs import input_paths
from haulbook.sources.warehouse import MissingTable, Snapshot, Warehouse
from haulbook.tables import COURIERS, LAYERS, RAW_COURIERS, WAREHOUSE_TABLES, Table

SMALL_FOLDER_BYTES = 512 * 1024 * 1024


def create_tables(
    warehouse: Warehouse, input_folder: str, seed_tables: Iterable[Table]
) -> None:
    """Create each layer's missing tables. Missing or reset `seed_tables` are cloned from the input folder."""
    with warehouse.transaction() as transaction:
        for table in seed_tables:
            if not (transaction.has(table) and transaction.paths(table)):
                with suppress(MissingTable):
                    if paths := input_paths(warehouse.spark, input_folder, table):
                        transaction.clone(table, paths)
        transaction.create_missing(*WAREHOUSE_TABLES)


def reset_tables(warehouse: Warehouse, layers: Iterable[str] = tuple(LAYERS)) -> None:
    """Create or replace the given layers' tables as empty tables with their declared schemas.

    The layers' quarantine and derived tables are also truncated, and their jobs' progress markers are cleared.
    A run id can then be reused, and a stream can restart with a new checkpoint.
    """
    with warehouse.transaction() as transaction:
        for layer in layers:
            derived_tables = [
                table for table in transaction.tables().values() if table.layer == layer
            ]
            for table in (*derived_tables, *LAYERS[layer]):
                transaction.reset(table)
            for affected_layer in list(LAYERS)[list(LAYERS).index(layer) :]:
                transaction.marks.pop(last_run_marker_key(affected_layer), None)


def last_run_marker_key(layer: str) -> str:
    """Return the marker key that stores the id of the last run to complete `layer`."""
    return f"{layer} layer run"


def compact_tables(
    warehouse: Warehouse, small_bytes: int = SMALL_FOLDER_BYTES
) -> dict[str, int]:
    """Compact each table's folders smaller than `small_bytes` into one, and return the number merged per table.

    Every append adds a folder, so hourly loads create thousands a year that every reader must list. Large folders
    and partitions with only one small folder are not rewritten.
    """
    merged_counts = {}
    with warehouse.transaction() as transaction:
        for table in transaction.tables().values():
            if small_folders := _find_compaction_candidates(
                transaction, table, small_bytes
            ):
                transaction.merge_folders(table, small_folders)
                merged_counts[table.name] = len(small_folders)
    return merged_counts


def truncate_cascade(warehouse: Warehouse, table: Table) -> None:
    """Truncate a table and every table that references it, including rows with a null foreign key."""
    with warehouse.transaction() as transaction:
        for target in (table, *_get_child_tables(transaction, table)):
            transaction.clear(target)


def delete_cascade(warehouse: Warehouse, table: Table, keys: DataFrame) -> None:
    """Delete the rows with the given keys and the child rows that reference them.

    A child row is kept if its foreign key is null or had no match in the parent table.
    """
    with warehouse.transaction() as transaction:
        existing = transaction.read(table)
        deleted_keys = Lookup.of(
            keys.select(table.key).distinct().join(existing, table.key, "left_semi"),
            table.key,
        )
        transaction.replace(
            table, existing.join(deleted_keys.table, table.key, "left_anti")
        )
        for child in _get_child_tables(transaction, table):
            transaction.replace(
                child, deleted_keys.join_to(transaction.read(child), "left_anti")
            )


def delete_unlisted_couriers(warehouse: Warehouse) -> None:
    """Delete couriers that do not appear in any raw payload, along with their deliveries."""
    snapshot = warehouse.snapshot()
    source_couriers = latest_couriers(validate_couriers(snapshot.read(RAW_COURIERS)))
    delete_cascade(
        warehouse,
        COURIERS,
        snapshot.read(COURIERS).join(source_couriers, "courier_id", "left_anti"),
    )


def describe_tables(
    snapshot: Snapshot, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return one row per table and column, with the column's position and type and the table's `row_count`."""

    def describe_table(table: Table) -> DataFrame:
        df = snapshot.read(table)
        columns = (
            F.struct(
                F.lit(position), F.lit(field.name), F.lit(field.dataType.simpleString())
            )
            for position, field in enumerate(df.schema, start=1)
        )
        return (
            df.agg(F.count("*").alias("row_count"))
            .select(F.lit(table.name), F.inline(F.array(*columns)), "row_count")
            .toDF("table_name", "column_no", "column_name", "column_type", "row_count")
        )

    return union_all(describe_table(table) for table in tables)


def compare_sizes(
    before: Snapshot, after: Snapshot, tables: Iterable[Table]
) -> DataFrame:
    """Return each table's `rows_before` and `rows_after` across two snapshots, and its `column_count` in `after`."""

    def compare_table(table: Table) -> DataFrame:
        after_df = after.read(table)
        is_after = F.col("is_later")
        flags = (
            before.read(table)
            .select(F.lit(False).alias("is_later"))
            .union(after_df.select(F.lit(True)))
        )
        return flags.agg(
            F.lit(table.name).alias("table_name"),
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            F.lit(len(after_df.columns)).alias("column_count"),
        )

    return union_all(compare_table(table) for table in tables)


def _get_child_tables(snapshot: Snapshot, table: Table) -> list[Table]:
    return [
        child
        for child in WAREHOUSE_TABLES
        if child.parent is table and snapshot.has(child)
    ]


def _find_compaction_candidates(
    snapshot: Snapshot, table: Table, small_bytes: int
) -> set[str]:
    """Return the table's small folders from partitions that contain more than one."""
    paths_by_partition = defaultdict(list)
    for path in snapshot.paths(table):
        if Folder(snapshot.spark, path).total_size() < small_bytes:
            _, *partition = path.rsplit("/", len(table.folder_levels))
            paths_by_partition[tuple(partition)].append(path)
    return {
        path
        for paths in paths_by_partition.values()
        if len(paths) > 1
        for path in paths
    }
