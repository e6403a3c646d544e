"""Skew-resistant row numbers, running totals and lag values.

A standard window sorts each group in a single task. Here the rows are evenly range-partitioned on the
sort order, so a large group spans several partitions. Each partition is computed locally, then adjusted
with the values carried over from the group's earlier partitions. Only a partition's first and last groups
can cross its boundaries, so the carry-over table has at most two rows per partition and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from haulbook.functions.money import int_div, ceil_div
from haulbook.sources.scratch import materialize, materialize_and_measure


def with_row_offset(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Add `row_offset`, each row's zero-based position in the total order defined by `order_cols`."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_counter": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per shuffle partition, regardless of data volume.
    partition_sizes = partitioned_df.groupBy("_slice").agg(
        F.count("*").alias("size"), F.min("_counter").alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("_slice")) - F.col("size")
    partition_offsets = partition_sizes.select(
        "_slice", (rows_before - F.col("first")).alias("_shift")
    )
    return partitioned_df.join(F.broadcast(partition_offsets), "_slice").select(
        *df.columns, (F.col("_counter") + F.col("_shift")).alias("row_offset")
    )


def paginate(df: DataFrame, sort_col: str, page_size: int) -> DataFrame:
    """Paginate `df` deterministically by ascending `sort_col`, with nulls last and ties broken by `id`.

    Returns each page's `page_offset`, `row_count`, `ids`, `first_value` and `last_value`.
    """
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    numbered_df = with_row_offset(
        df.select("id", F.col(sort_col).alias("value")),
        [F.asc_nulls_last("value"), "id"],
    )
    entries = F.col("entries")
    return (
        numbered_df.groupBy(
            (int_div(F.col("row_offset"), page_size) * page_size).alias("page_offset")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("row_offset", "id", "value"))).alias(
                "entries"
            )
        )
        .select(
            "page_offset",
            F.size(entries).alias("row_count"),
            entries["id"].alias("ids"),
            F.element_at(entries, 1)["value"].alias("first_value"),
            F.element_at(entries, -1)["value"].alias("last_value"),
        )
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over groups of any size, with a total `order` within each `group`.

    `crossing` holds the first group key of each partition after the first; only these groups can span partitions.
    """

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    crossing: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition `df`. Sampling the boundaries scans it a second time, so materialize costly input first."""
        partitioned_df, metrics = materialize_and_measure(
            df.repartitionByRange(*group_cols, *order_cols).withColumn(
                "_slice", F.spark_partition_id()
            ),
            last=F.max("_slice"),
        )
        # A single partition has no boundaries; limit(0) lets the optimizer prune the carry-over computation.
        remaining_df = (
            partitioned_df.filter(F.col("_slice") > 0)
            if metrics["last"]
            else partitioned_df.limit(0)
        )
        boundaries = (
            remaining_df.groupBy("_slice")
            .agg(F.min(_group_key(group_cols)).alias("_group"))
            .select("_group")
        )
        return cls(partitioned_df, group_cols, order_cols, boundaries)

    def with_running_total(
        self, output_col: str, value: Column, total_col: str | None = None
    ) -> OrderedGroups:
        """Add the inclusive running total of a non-null `value` and, if `total_col` is given, the group total."""
        partial_sum = F.col("_part")
        joined_df = self._carry(
            F.sum(value),
            _before=F.sum(partial_sum).over(self._slices()) - partial_sum,
            _total=F.sum(partial_sum).over(Window.partitionBy(*self.group)),
        )
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        columns = {
            output_col: F.sum(value).over(running_window) + F.zeroifnull("_before")
        }
        if total_col:
            columns[total_col] = F.coalesce(
                "_total", F.sum(value).over(Window.partitionBy("_slice", *self.group))
            )
        return replace(
            self, rows=joined_df.withColumns(columns).drop("_before", "_total")
        )

    def with_previous(self, output_col: str, columns: Sequence[str]) -> OrderedGroups:
        """Add a struct of `columns` from the previous row; null for a group's first row."""
        value = F.struct(*columns)
        joined_df = self._carry(
            F.max_by(value, F.struct(*self.order)),
            _last=F.lag("_part").over(self._slices()),
        )
        previous = F.coalesce(F.lag(value).over(self._within_slice()), "_last")
        return replace(
            self, rows=joined_df.withColumn(output_col, previous).drop("_last")
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self.group).orderBy(*self.order)

    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")

    def _carry(self, partial_agg: Column, **carry_exprs: Column) -> DataFrame:
        """Add `carry_exprs` columns, derived from each partition's `partial_agg`, for groups that span partitions."""
        join_key = F.struct("_slice", *self.group)
        carry_df = (
            self.rows.join(
                F.broadcast(self.crossing),
                _group_key(self.group) == F.col("_group"),
                "left_semi",
            )
            .groupBy("_slice", *self.group)
            .agg(partial_agg.alias("_part"))
            .select(
                join_key.alias("_place"),
                *(expr.alias(name) for name, expr in carry_exprs.items()),
            )
        )
        return self.rows.join(
            F.broadcast(carry_df), join_key == F.col("_place"), "left"
        ).drop("_place")


def _group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into one non-null key. Without grouping columns, all rows form one group."""
    return F.struct(*group_cols) if group_cols else F.lit(0)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute each named quantile `q` per group, as the value at rank `ceil(q * n)` of its `n` non-null values.

    Also returns `row_count` and `value_count` (`n`). Duplicate values are aggregated into counts before sorting.
    """
    value, weight = F.col(value_col), F.col("count")
    histogram = OrderedGroups.of(
        df.groupBy(*group_cols, value_col).count(), group_cols, [value_col]
    )
    ranked_df = histogram.with_running_total(
        "reached", F.when(value.isNotNull(), weight).otherwise(0), "n"
    ).rows

    def compute_quantile(quantile: Fraction) -> Column:
        rank = ceil_div(F.col("n") * quantile.numerator, quantile.denominator)
        return F.min(F.when(F.col("reached") >= rank, value))

    return ranked_df.groupBy(*group_cols).agg(
        F.sum(weight).alias("row_count"),
        F.max("n").alias("value_count"),
        *(
            compute_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
