"""Skew-resistant joins for tables dominated by a hot key, such as a fleet account or null."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from haulbook.operators.rows import filter_not_null
from haulbook.sources.scratch import (
    materialize,
    materialize_and_count,
    materialize_and_measure,
)

BROADCAST_LIMIT_SETTING = "spark.haulbook.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_BYTES_PER_FIELD = 16
# Salted keys are hash-partitioned, so each partition needs many small salt buckets for an even distribution.
_SALTS_PER_PARTITION = 64


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the decoded size, in bytes, of a DataFrame with a flat schema."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1))
    return F.zeroifnull(
        F.sum(
            sum(
                (F.zeroifnull(F.octet_length(name)) for name in string_cols),
                fixed_bytes,
            )
        )
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, unique on `key`, with a size estimate for joining it to a larger table.

    `key_counts`, if available, holds the row `count` of each key in the larger table.
    """

    table: DataFrame
    key: str
    size_bytes: int
    key_counts: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str, counted_in: str | None = None) -> Lookup:
        """Build a lookup by materializing `df` and estimating its size.

        If `df` was aggregated from the table it will be joined to, pass its row count column as `counted_in`.
        That column is excluded from the join and used to detect hot keys without rescanning the larger table.
        """
        materialized_df, metrics = materialize_and_measure(
            df, size=estimate_size_bytes(df)
        )
        if counted_in is None:
            return cls(materialized_df, key, metrics["size"])
        key_counts = materialized_df.select(key, F.col(counted_in).alias("count"))
        return cls(materialized_df.drop(counted_in), key, metrics["size"], key_counts)

    def join_to(
        self, df: DataFrame, how: str = "left", spread_by: str = "id"
    ) -> DataFrame:
        """Return the equivalent of `df.join(table, key, how)` for an inner, left, semi or anti join.

        A lookup within the broadcast limit is broadcast to avoid shuffling `df`. Otherwise both sides are
        shuffled, and hot keys are salted on the `spread_by` column to distribute their rows across tasks.
        """
        if _can_broadcast(df.sparkSession, self.size_bytes):
            return df.join(F.broadcast(self.table), self.key, how)
        key_counts = (
            df.groupBy(self.key).count() if self.key_counts is None else self.key_counts
        )
        hot_keys = F.broadcast(_find_hot_keys(key_counts, self.key))
        is_hot_key = F.col(self.key).eqNullSafe(F.col("_hot_key"))
        num_salts = F.coalesce("_salts", F.lit(1))
        salted_df = df.join(hot_keys, is_hot_key, "left").select(
            *df.columns, F.pmod(F.xxhash64(spread_by), num_salts).alias("_salt")
        )
        replicated_df = self.table.join(hot_keys, is_hot_key, "left").select(
            *self.table.columns,
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("_salt"),
        )
        return salted_df.join(
            replicated_df.hint("merge"), [self.key, "_salt"], how
        ).drop("_salt")

    def filter(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Semi or anti join like `join_to`, but skip hot key detection. Use when `df` is known not to be skewed."""
        use_broadcast = _can_broadcast(df.sparkSession, self.size_bytes)
        return df.join(
            F.broadcast(self.table) if use_broadcast else self.table, self.key, how
        )

    def flag_missing(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add `flag_col`, true where a non-null key is missing from the lookup. `df` must have an `id` column.

        A lookup over the broadcast limit is compared with the distinct keys of `df`, and only the missing keys
        are joined back. There are usually few enough to broadcast, so `df` is still not shuffled. This scans
        `df` twice, so it is materialized first to avoid repeating any upstream parsing.
        """
        if _can_broadcast(df.sparkSession, self.size_bytes):
            lookup_df = F.broadcast(
                self.table.select(self.key, F.lit(False).alias(flag_col))
            )
            return df.join(lookup_df, self.key, "left").withColumn(
                flag_col, F.coalesce(flag_col, F.isnotnull(self.key))
            )
        df = materialize(df)
        distinct_keys = filter_not_null(df, self.key).select(self.key).distinct()
        missing_keys = distinct_keys.join(self.table, self.key, "left_anti").withColumn(
            flag_col, F.lit(True)
        )
        return (
            Lookup.of(missing_keys, self.key)
            .join_to(df)
            .withColumn(flag_col, F.isnotnull(flag_col))
        )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a flat schema and add a broadcast hint if its size is within the limit."""
    materialized_df, metrics = materialize_and_measure(df, size=estimate_size_bytes(df))
    return (
        F.broadcast(materialized_df)
        if _can_broadcast(df.sparkSession, metrics["size"])
        else materialized_df
    )


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with a duplicate non-null key. Only the key column is shuffled to detect duplicates."""
    non_null_df = filter_not_null(df, key)
    duplicate_keys = non_null_df.groupBy(key).count().filter(F.col("count") > 1)
    return Lookup.of(duplicate_keys, key, counted_in="count").join_to(
        non_null_df, "left_semi"
    )


def absent_from(
    df: DataFrame,
    existing_df: DataFrame,
    key_cols: list[str],
    recency_col: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Return the rows of batch `df`, which is unique on `key_cols`, whose key is not in `existing_df`.

    The existing table is far larger than a batch, so to avoid shuffling it, it is prefiltered with the batch's
    broadcast key hashes. If there are too many to broadcast, they are first reduced to those on both sides.
    The final comparison is null-safe and always uses the full key.

    A large batch may be mostly duplicates, such as when a month is re-ingested. Pass `recency_col` if they are
    expected among existing rows at or above the batch's minimum in that column; that range is compared first.

    The batch is materialized first, unless the caller has already done so and passes its row `count`.
    """
    spark = df.sparkSession
    key_hash = F.xxhash64(*key_cols)
    if count is None:
        df, count = materialize_and_count(df)
    hashes = df.select(key_hash.alias("_hash"))
    if not _can_broadcast(spark, count * _BYTES_PER_FIELD):
        if recency_col:
            recent_df, older_df = _split_at_min(existing_df, df, recency_col)
            return absent_from(
                filter_by_keys(df, recent_df, key_cols, "left_anti"), older_df, key_cols
            )
        common_hashes = hashes.join(
            existing_df.select(key_hash.alias("_hash")).distinct(), "_hash", "left_semi"
        )
        hashes, count = materialize_and_count(common_hashes)
    if _can_broadcast(spark, count * _BYTES_PER_FIELD):
        existing_df = existing_df.join(
            F.broadcast(hashes), key_hash == F.col("_hash"), "left_semi"
        )
    return filter_by_keys(df, existing_df, key_cols, "left_anti")


def filter_by_keys(
    left_df: DataFrame, right_df: DataFrame, key_cols: list[str], how: str
) -> DataFrame:
    """Apply a null-safe semi or anti join against the deduplicated keys of `right_df`.

    The key hash comes first in the join condition because payloads with a common prefix are slow to sort.
    Equal values of different types hash differently, so the join key must have the same types on both sides.
    """
    if left_df.select(*key_cols).dtypes != right_df.select(*key_cols).dtypes:
        raise TypeError(f"the key {key_cols} has different types on the two sides")
    key_hash = F.xxhash64(*key_cols)
    key_struct = F.struct(*key_cols)
    right_keys = right_df.select(
        key_hash.alias("_hash"), key_struct.alias("_key")
    ).distinct()
    return left_df.join(
        right_keys, [key_hash == F.col("_hash"), key_struct == F.col("_key")], how
    )


def _split_at_min(
    existing_df: DataFrame, batch_df: DataFrame, column: str
) -> tuple[DataFrame, DataFrame]:
    """Split `existing_df` into rows at or above the batch's minimum `column` value, and all remaining rows."""
    min_value = batch_df.agg(F.min(column).cast("string")).first()[0]
    is_recent = F.col(column) >= F.lit(min_value).cast(batch_df.schema[column].dataType)
    return existing_df.filter(is_recent), existing_df.filter(
        is_recent.isNull() | ~is_recent
    )


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return the keys that would skew the shuffle partitions, with the number of salts each one needs.

    Each has more than `1 / num_buckets` of the rows with duplicate keys, so there are fewer than `num_buckets`.
    """
    num_buckets = _SALTS_PER_PARTITION * int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    duplicate_keys, metrics = materialize_and_measure(
        key_counts.filter(F.col("count") > 1), total=F.sum("count")
    )
    rows_per_bucket = (metrics["total"] or 0) // num_buckets + 1
    return duplicate_keys.filter(F.col("count") > rows_per_bucket).select(
        F.col(key).alias("_hot_key"),
        F.ceil(F.col("count") / rows_per_bucket).alias("_salts"),
    )


def _can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )
