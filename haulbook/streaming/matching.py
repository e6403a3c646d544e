"""Join the order and delivery streams, regardless of which side arrives first.

Both sides are stored in append-only tables. Each batch joins its new orders to all deliveries and its new
deliveries to existing orders, so each pair is emitted exactly once. Before the join, the stored side is
pruned to the time ranges that the batch can match and filtered to the batch's order ids.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.periods import interval_literal, time_bucket
from haulbook.operators.payloads import parse_readable_deliveries
from haulbook.operators.rows import union_all, filter_not_null
from haulbook.session import run_concurrently
from haulbook.sources.scratch import materialize
from haulbook.sources.warehouse import Snapshot, Transaction
from haulbook.streaming.landing import StreamSink
from haulbook.streaming.reach import BatchBounds
from haulbook.tables import CLOSED, TIME, Table

DELIVERY_SLA = timedelta(minutes=90)

CLOSED_ORDERS = Table(
    "closed_orders",
    {"order_id": "string", "order_date": TIME},
    monthly_by="order_date",
    layer="detail",
)
_TIME_COLUMNS = {"order_id": "string", "delivery_ts": TIME, "versions": "bigint"}
DELIVERY_TIMES = Table(
    "delivery_times", _TIME_COLUMNS, monthly_by="delivery_ts", layer="detail"
)
ORDER_MATCHES = Table("order_matches", _TIME_COLUMNS, layer="detail")


def stream_order_delivery_match(
    orders: DataFrame,
    raw_deliveries: DataFrame,
    sink: StreamSink,
    promise: timedelta = DELIVERY_SLA,
) -> StreamingQuery:
    """Append to `ORDER_MATCHES` every parseable delivery made within the SLA (`promise`) of its closed order."""
    closed_orders_df = filter_not_null(
        orders.filter(F.col("final_status") == CLOSED), "order_date"
    )
    deliveries_df = filter_not_null(
        parse_readable_deliveries(raw_deliveries), "order_id", "delivery_ts"
    )
    events = union_all(
        [
            closed_orders_df.select("order_id", "order_date"),
            deliveries_df.select("order_id", "delivery_ts"),
        ]
    )
    return sink.start(
        [ORDER_MATCHES, CLOSED_ORDERS, DELIVERY_TIMES],
        events,
        partial(_match_batch, promise=promise),
    )


def order_punctuality(snapshot: Snapshot) -> DataFrame:
    """Return each closed order with its match count and earliest matched delivery. Unmatched orders are `overdue`."""
    matches_df = (
        snapshot.read(ORDER_MATCHES)
        .groupBy("order_id")
        .agg(
            F.sum("versions").alias("match_count"),
            F.min("delivery_ts").alias("delivered_at"),
        )
    )
    return (
        snapshot.read(CLOSED_ORDERS)
        .join(matches_df, "order_id", "left")
        .fillna({"match_count": 0})
        .withColumn("overdue", F.col("match_count") == 0)
    )


def _match_batch(
    transaction: Transaction, events: DataFrame, promise: timedelta
) -> None:
    event_counts_df = materialize(
        events.groupBy("order_id", "order_date", "delivery_ts").agg(
            F.count("*").alias("versions")
        )
    )
    event_times_df = event_counts_df.withColumn(
        "moment", F.coalesce("order_date", "delivery_ts")
    )
    bounds = BatchBounds.of(event_times_df, "order_id", "moment", "moment", promise)
    new_orders_df = filter_not_null(event_counts_df, "order_date").select(
        *CLOSED_ORDERS.columns
    )
    new_deliveries_df = filter_not_null(event_counts_df, "delivery_ts").select(
        *DELIVERY_TIMES.columns
    )
    stored_orders_df = bounds.within(
        transaction.read_months(CLOSED_ORDERS, bounds.months),
        "order_date",
        "order_date",
    )
    stored_deliveries_df = bounds.within(
        transaction.read_months(DELIVERY_TIMES, bounds.months),
        "delivery_ts",
        "delivery_ts",
    )
    matches_df = union_all(
        [
            _join_orders_to_deliveries(stored_orders_df, new_deliveries_df, promise),
            _join_orders_to_deliveries(
                new_orders_df,
                union_all([stored_deliveries_df, new_deliveries_df]),
                promise,
            ),
        ]
    )
    run_concurrently(
        transaction.spark,
        [
            lambda: transaction.append(ORDER_MATCHES, matches_df),
            lambda: transaction.append(CLOSED_ORDERS, new_orders_df),
            lambda: transaction.append(DELIVERY_TIMES, new_deliveries_df),
        ],
    )


def _join_orders_to_deliveries(
    orders: DataFrame, deliveries: DataFrame, promise: timedelta
) -> DataFrame:
    """Join on order id and time bucket to reduce skew from order ids with many delivery timestamps."""
    order_ts = F.col("order_date")
    delivery_ts = F.col("delivery_ts")
    first_bucket = time_bucket(order_ts, promise)
    return (
        orders.withColumn("slot", F.explode(F.array(first_bucket, first_bucket + 1)))
        .join(
            deliveries.withColumn("slot", time_bucket(delivery_ts, promise)),
            ["order_id", "slot"],
        )
        .filter(delivery_ts.between(order_ts, order_ts + interval_literal(promise)))
        .select(*ORDER_MATCHES.columns)
    )
