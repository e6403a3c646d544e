"""Sessionize each courier's deliveries into shifts separated by an inactivity gap.

Spark's session windows need a watermark, which would drop late rows, and sort each courier's rows in one
task. Instead, rows are pre-aggregated into time buckets as wide as the gap, since rows in one bucket always share a
shift. Only these partial shifts are sessionized, and even a fleet account has just a few of them per day.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.money import round_total
from haulbook.functions.periods import interval_literal, month_start, time_bucket
from haulbook.operators.rows import union_all, filter_not_null
from haulbook.sources.scratch import materialize
from haulbook.sources.sinks import upsert
from haulbook.sources.warehouse import Transaction
from haulbook.streaming.landing import StreamSink
from haulbook.streaming.reach import BatchBounds
from haulbook.tables import TIME, TOTAL, Table

MAX_SHIFT_GAP = timedelta(hours=2)
MONTH_COLUMNS = ("start_month", "end_month")

SHIFTS = Table(
    "courier_shifts",
    {
        "courier_id": "string",
        "shift_start": TIME,
        "shift_end": TIME,
        "row_count": "bigint",
        "amount_sum": TOTAL,
        "tips_sum": TOTAL,
        "start_month": "date",
        "end_month": "date",
    },
    partition_by=("end_month",),
    layer="ledger",
)


def stream_courier_shifts(
    deliveries: DataFrame, sink: StreamSink, longest_pause: timedelta = MAX_SHIFT_GAP
) -> StreamingQuery:
    """Incrementally update `SHIFTS`. A late-arriving delivery may extend a stored shift or merge two into one."""
    return sink.start(
        [SHIFTS], deliveries, partial(_merge_batch, longest_pause=longest_pause)
    )


def _merge_batch(
    transaction: Transaction, deliveries: DataFrame, longest_pause: timedelta
) -> None:
    """Merge deliveries into the stored shifts, rewriting only the affected month partitions."""
    partial_shifts_df = materialize(_build_partial_shifts(deliveries, longest_pause))
    bounds = BatchBounds.of(
        partial_shifts_df, "courier_id", "shift_start", "shift_end", longest_pause
    )
    stored_df = transaction.read(SHIFTS).filter(bounds.touches_months(*MONTH_COLUMNS))
    candidates_df = bounds.within(stored_df, "shift_start", "shift_end")
    combined_df = union_all(
        [
            candidates_df.withColumn("is_new", F.lit(False)),
            partial_shifts_df.withColumn("is_new", F.lit(True)),
        ]
    )
    affected_df = materialize(
        _assign_shift_numbers(combined_df, longest_pause)
        .withColumn(
            "touched",
            F.bool_or("is_new").over(Window.partitionBy("courier_id", "shift_no")),
        )
        .filter("touched")
    )
    shifts_df = _aggregate_shift_parts(
        affected_df.groupBy("courier_id", "shift_no")
    ).withColumns(
        {
            "start_month": month_start("shift_start"),
            "end_month": month_start("shift_end"),
        }
    )
    upsert(
        transaction,
        SHIFTS,
        shifts_df,
        ["courier_id", "shift_start"],
        outdated=affected_df.filter(~F.col("is_new")),
    )


def _build_partial_shifts(deliveries: DataFrame, longest_pause: timedelta) -> DataFrame:
    per_delivery_df = filter_not_null(deliveries, "courier_id", "order_ts").select(
        "courier_id",
        F.col("order_ts").alias("shift_start"),
        F.col("order_ts").alias("shift_end"),
        F.lit(1).alias("row_count"),
        F.col("sum_delivery").alias("amount_sum"),
        F.col("tip_sum").alias("tips_sum"),
    )
    bucket = time_bucket(F.col("shift_start"), longest_pause).alias("slot")
    return _aggregate_shift_parts(per_delivery_df.groupBy("courier_id", bucket)).drop(
        "slot"
    )


def _assign_shift_numbers(df: DataFrame, longest_pause: timedelta) -> DataFrame:
    """Add a `shift_no` per courier. Partial shifts may overlap, so gaps are measured from the running max end time."""
    courier_window = Window.partitionBy("courier_id").orderBy("shift_start", "is_new")
    prev_max_end = F.max("shift_end").over(
        courier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumn(
        "after_pause",
        F.col("shift_start") > prev_max_end + interval_literal(longest_pause),
    ).withColumn("shift_no", F.count_if("after_pause").over(courier_window))


def _aggregate_shift_parts(grouped_parts: GroupedData) -> DataFrame:
    return grouped_parts.agg(
        F.min("shift_start").alias("shift_start"),
        F.max("shift_end").alias("shift_end"),
        F.sum("row_count").alias("row_count"),
        round_total(F.sum("amount_sum")).alias("amount_sum"),
        round_total(F.sum("tips_sum")).alias("tips_sum"),
    )
