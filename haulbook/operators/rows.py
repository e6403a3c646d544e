"""Generic row transformations: schema projection, surrogate keys, time filters and latest-record selection."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.periods import Closed, in_time_range


def conform_to_schema(
    rows: DataFrame, schema: Mapping[str, str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Apply `renames`, then select and cast columns to match `schema`. Missing columns are filled with null."""
    if renames:
        rows = rows.withColumnsRenamed(dict(renames))
    quoted_names = {name: f"`{name}`" for name in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({quoted_names.get(name, 'NULL')} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )


def with_surrogate_key(rows: DataFrame, last_id: int = 0) -> DataFrame:
    """Assign a unique `id` above `last_id` to every row that lacks one, without a shuffle. Ids are not consecutive.

    Use it as the last step before a write: a retried task may number its rows in a different order, which
    is safe only if no downstream shuffle can mix the output of both attempts.
    """
    new_id = F.monotonically_increasing_id() + 1 + last_id
    return rows.withColumn(
        "id", F.coalesce("id", new_id) if "id" in rows.columns else new_id
    )


def filter_time_range(
    rows: DataFrame, column: str, start: Column, end: Column, closed: Closed = "neither"
) -> DataFrame:
    """Keep rows where `column` is between `start` and `end`."""
    return rows.filter(in_time_range(F.col(column), start, end, closed))


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike `dropna`, this is pushed down to the file scan."""
    return rows.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def latest_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the latest row for each non-null key. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [name for name in rows.columns if name != key]
    return (
        filter_not_null(rows, key)
        .groupBy(key)
        .agg(F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("latest"))
        .select(key, "latest.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def explode_labels(
    rows: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's label in `label_column`."""
    labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return rows.withColumn(label_column, F.explode(labels)).filter(
        F.col(label_column).isNotNull()
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression wherever the filter
    references it. It cannot push the filter below a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline_outer(F.array(values)))
