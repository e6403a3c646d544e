"""Transactional write modes: validated overwrite, validated append, deduplicating append and upsert."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulbook.functions.periods import previous_month_window
from haulbook.operators.integrity import check_primary_key, check_value_rules
from haulbook.operators.joins import Lookup, absent_from, filter_by_keys
from haulbook.operators.rows import conform_to_schema, union_all
from haulbook.sources.key_index import KeyIndex
from haulbook.sources.scratch import materialize_and_count
from haulbook.sources.warehouse import Transaction
from haulbook.tables import Table


class ConstraintViolation(ValueError):
    """Raised when a write violates table constraints. `counts` holds the number of violations per constraint."""

    def __init__(self, table: Table, violations: list[Row]) -> None:
        self.counts = {row.constraint: row.breaches for row in violations}
        details = (
            f"{row.constraint} x{row.breaches}, such as {row.example!r}"
            for row in violations
        )
        super().__init__(f"{table.name} refused: {'; '.join(details)}")


def full_refresh(transaction: Transaction, table: Table, rows: DataFrame) -> DataFrame:
    """Overwrite the table and return the written rows; raise if they violate a constraint."""
    written_df = transaction.replace(table, rows)
    _raise_on_violations(
        table,
        [
            *_find_key_violations(table, written_df),
            *_find_row_violations(transaction, table, written_df),
        ],
    )
    return written_df


def append_rows(transaction: Transaction, table: Table, rows: DataFrame) -> None:
    """Append rows; raise if they violate a constraint. The primary key is checked across existing and new rows."""
    transaction.create_missing(table)
    _raise_on_violations(
        table,
        list(_find_key_violations(table, union_all([transaction.read(table), rows]))),
    )
    _raise_on_violations(
        table,
        list(_find_row_violations(transaction, table, transaction.append(table, rows))),
    )


def append_if_absent(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    key: list[str],
    recent_by: str | None = None,
) -> DataFrame:
    """Append and return one row for each `key` that is not already in the table, so that replays are idempotent.

    For an `indexed` table, the `KeyIndex` is used to skip folders with no matching key.
    `recent_by` only optimizes the lookup of existing keys; see `absent_from`.
    """
    transaction.create_missing(table)
    incoming_df, row_count = materialize_and_count(
        _cast_key_columns(table, rows, key).dropDuplicates(key)
    )
    index = KeyIndex(transaction, table, key)
    existing_df = transaction.read(
        table, index.folders_to_search(incoming_df, row_count)
    )
    appended_df = transaction.append(
        table, absent_from(incoming_df, existing_df, key, recent_by, row_count)
    )
    if table.indexed:
        index.update()
    return appended_df


def append_with_window(
    transaction: Transaction,
    table: Table,
    payloads: DataFrame,
    full_month: bool = False,
) -> DataFrame:
    """Add the load window derived from `requested_at`, then append distinct payloads with `append_if_absent`.

    A payload that is already in the table keeps its original load window.
    """
    from_date, to_date = previous_month_window("requested_at", full_month)
    payloads_with_window = payloads.withColumns(
        {"from_date": from_date, "to_date": to_date}
    )
    return append_if_absent(
        transaction,
        table,
        payloads_with_window,
        ["workflow_value"],
        recent_by="from_date",
    )


def upsert(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    key: list[str],
    outdated: DataFrame | None = None,
) -> None:
    """Insert `rows`, replacing existing rows that match their keys, or the keys of `outdated` if it is given.

    Only affected partitions are rewritten. The inputs are read several times, so pass materialized DataFrames.
    """
    transaction.create_missing(table)
    if not transaction.paths(table):
        transaction.replace(table, rows)
        return
    outdated = _cast_key_columns(table, rows if outdated is None else outdated, key)
    existing_df = transaction.read(table)
    partitions = [()]
    if table.partition_by:
        # Partitions are calendar months, so the collected list stays small at any data volume.
        partition_cols = [F.col(name).cast("string") for name in table.partition_by]
        partitions = (
            union_all(df.select(*partition_cols) for df in (rows, outdated))
            .distinct()
            .collect()
        )
        existing_df = existing_df.filter(_in_partitions(table, partitions))
    unchanged_df = filter_by_keys(existing_df, outdated, key, "left_anti")
    transaction.replace_partitions(table, union_all([unchanged_df, rows]), partitions)


def upsert_anywhere(
    transaction: Transaction, table: Table, rows: DataFrame, key: str
) -> None:
    """Upsert rows whose existing versions may be in any partition, e.g. when a correction changes an order's month.

    The key column is scanned to find the affected folders, and only those are rewritten.
    """
    keys = Lookup.of(rows.select(key), key)
    affected_paths = set()
    if paths := transaction.paths(table):
        folders = _find_folders_with_keys(transaction.read(table), keys)
        # A manifest path is normally a folder, but may be a single file in a cloned table.
        affected_paths = {
            path
            for path in paths
            if path in folders or path.rpartition("/")[0] in folders
        }
    unchanged_df = keys.filter(
        transaction.read(table, sorted(affected_paths)), "left_anti"
    )
    transaction.replace_folders(table, union_all([unchanged_df, rows]), affected_paths)


def _find_folders_with_keys(existing_df: DataFrame, keys: Lookup) -> set[str]:
    """Return the folders of the Parquet files that contain any of the keys.

    Rows carry a hash of their file path through the join; a collision only adds an extra folder. The full path is much
    longer than a key but compresses very well in a shuffle, so Spark would underestimate how much each task must sort.
    """
    file_path = F.col("_metadata.file_path")
    path_hash = F.xxhash64(file_path).alias("_file")
    matched_files = (
        keys.filter(existing_df.select(keys.key, path_hash)).select("_file").distinct()
    )
    first_rows = existing_df.filter(F.col("_metadata.row_index") == 0)
    files = first_rows.select(
        path_hash, F.regexp_replace(file_path, "/[^/]*$", "").alias("folder")
    )
    return {
        unquote(row.folder)
        for row in files.join(matched_files, "_file", "left_semi")
        .select("folder")
        .distinct()
        .collect()
    }


def _cast_key_columns(table: Table, rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.withColumns(
        {name: F.col(name).cast(table.columns[name]) for name in key}
    )


def _in_partitions(table: Table, partitions: list[Row]) -> Column:
    def to_struct_literal(values: tuple) -> Column:
        fields = zip(table.partition_by, values, strict=True)
        return F.struct(
            *(
                F.lit(value).cast(table.columns[name]).alias(name)
                for name, value in fields
            )
        )

    return F.struct(*table.partition_by).isin(
        [to_struct_literal(values) for values in partitions]
    )


def _find_key_violations(table: Table, rows: DataFrame) -> Iterator[DataFrame]:
    if table.key:
        yield check_primary_key(rows, table.key).select("problem", table.key)


def _find_row_violations(
    transaction: Transaction, table: Table, rows: DataFrame
) -> Iterator[DataFrame]:
    if table.rules:
        yield check_value_rules(rows, table.rules).select("rule_name", "bad_value")
    if table.parent:
        key = table.parent.key
        orphan_keys = (
            rows.select(key)
            .dropna()
            .distinct()
            .join(transaction.read(table.parent), key, "left_anti")
        )
        yield orphan_keys.select(F.lit(f"unknown_{key}"), key)


def _raise_on_violations(table: Table, violation_dfs: list[DataFrame]) -> None:
    """Raise `ConstraintViolation` if any of the (constraint name, offending value) DataFrames is non-empty."""
    if not violation_dfs:
        return
    columns = {"constraint": "string", "value": "string"}
    violations = (
        union_all(conform_to_schema(df.toDF(*columns), columns) for df in violation_dfs)
        .groupBy("constraint")
        .agg(F.count("*").alias("breaches"), F.min("value").alias("example"))
        .collect()
    )
    if violations:
        raise ConstraintViolation(table, sorted(violations))
