"""Upsert a set of changes into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(
    target_df: DataFrame, source_df: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Upsert `source_df` into `target_df`, returning one row per key. Keys must be unique and non-null on both sides.

    A source row overwrites all `value_cols`, even with nulls. `previous` is a struct of the target's values, and
    `merge_action` is `inserted`, `updated`, `unchanged` (matched with equal values) or `kept` (not in the source).
    """
    target_values = F.col("previous")
    source_values = F.col("change")
    action = (
        F.when(target_values.isNull(), "inserted")
        .when(source_values.isNull(), "kept")
        .when(target_values == source_values, "unchanged")
        .otherwise("updated")
    )
    return (
        target_df.select(key, F.struct(*value_cols).alias("previous"))
        .join(source_df.select(key, F.struct(*value_cols).alias("change")), key, "full")
        .select(
            key,
            F.coalesce(source_values, target_values).alias("merged"),
            "previous",
            action.alias("merge_action"),
        )
        .select(key, "merged.*", "previous", "merge_action")
    )
