"""Streaming aggregations over typed deliveries: the courier ledger and daily totals."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.money import mean_rating, round_total
from haulbook.operators.pricing import processing_fee
from haulbook.operators.rows import filter_not_null
from haulbook.plans.running_ledger import RUNNING_LEDGER, merge_deliveries
from haulbook.streaming.landing import StreamSink
from haulbook.tables import RATING, TOTAL, Table
from haulbook.tariff import STANDARD_TARIFF, Tariff

DAILY_TOTALS = Table(
    "daily_totals",
    {
        "order_day": "date",
        "row_count": "bigint",
        "orders_count": "bigint",
        "amount_sum": TOTAL,
        "fee_sum": TOTAL,
        "tips_sum": TOTAL,
        "rate_avg": RATING,
    },
    layer="ledger",
)


def stream_courier_ledger(
    deliveries: DataFrame, sink: StreamSink, tariff: Tariff = STANDARD_TARIFF
) -> StreamingQuery:
    """Incrementally update `RUNNING_LEDGER`. After each batch it equals a full rebuild from all deliveries so far."""
    return sink.start(
        [RUNNING_LEDGER], deliveries, partial(merge_deliveries, tariff=tariff)
    )


def stream_daily_totals(
    deliveries: DataFrame, sink: StreamSink, tariff: Tariff = STANDARD_TARIFF
) -> StreamingQuery:
    """Aggregate deliveries by order date into `DAILY_TOTALS`.

    The state is one row per calendar day regardless of volume, so this uses Spark's state store and complete mode.
    """
    total_amount = F.sum("sum_delivery")
    totals_df = (
        filter_not_null(deliveries, "order_ts")
        .groupBy(F.to_date("order_ts").alias("order_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("order_id").alias("orders_count"),
            round_total(total_amount).alias("amount_sum"),
            round_total(processing_fee(total_amount, tariff)).alias("fee_sum"),
            round_total(F.sum("tip_sum")).alias("tips_sum"),
            mean_rating(F.sum("rate"), F.count("rate")).alias("rate_avg"),
        )
    )
    return sink.start(
        [DAILY_TOTALS],
        totals_df,
        lambda transaction, batch_df: transaction.replace(DAILY_TOTALS, batch_df),
        "complete",
    )
