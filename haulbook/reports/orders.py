"""Order-level reports built from order store documents and raw deliveries."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.money import round_total
from haulbook.functions.periods import (
    month_start,
    month_window,
    seconds_between,
    settlement_period,
)
from haulbook.operators.ordering import OrderedGroups, exact_quantiles
from haulbook.operators.payloads import (
    latest_per_order,
    parse_readable_deliveries,
    validate_restaurants,
    parse_valid_deliveries,
)
from haulbook.operators.pricing import processing_fee
from haulbook.operators.rows import (
    first_matching_label,
    latest_per_key,
    filter_not_null,
)
from haulbook.sources.scratch import materialize
from haulbook.tables import CLOSED
from haulbook.tariff import STANDARD_TARIFF, Tariff


def order_summaries(orders: DataFrame) -> DataFrame:
    """Flatten order documents. `lines_total` sums the line items that have both a price and a quantity."""
    items = F.col("order_items")
    decimal_type = "decimal(36,2)"

    def add_line_cost(total: Column, line: Column) -> Column:
        cost = line["price"] * line["quantity"]
        return F.coalesce(total + cost, total, cost).cast(decimal_type)

    return orders.select(
        "order_id",
        "order_date",
        F.col("restaurant.id").alias("restaurant_id"),
        F.array_size(items).alias("line_count"),
        F.aggregate(
            items, F.lit(None).cast(decimal_type), add_line_cost, round_total
        ).alias("lines_total"),
        "order_cost",
        "final_status",
    )


def order_delivery_reconciliation(
    orders: DataFrame, raw_deliveries: DataFrame
) -> DataFrame:
    """Reconcile the order store with each order's latest readable delivery and return the labelled mismatches."""
    latest_deliveries = latest_per_order(
        parse_readable_deliveries(raw_deliveries), "sum_delivery"
    ).withColumnRenamed("id", "stg_id")
    is_closed = F.col("closed")
    has_delivery = F.isnotnull("stg_id")
    mismatch_type = first_matching_label(
        {
            "no_order": is_closed.isNull(),
            "no_delivery": is_closed & ~has_delivery,
            "not_closed": ~is_closed & has_delivery,
            "amount_differs": F.col("order_cost") != F.col("sum_delivery"),
        }
    )
    return (
        orders.withColumn("closed", F.col("final_status").eqNullSafe(CLOSED))
        .join(latest_deliveries, "order_id", "full")
        .select(
            "order_id",
            mismatch_type.alias("problem"),
            "order_date",
            "order_cost",
            "stg_id",
            "sum_delivery",
        )
        .filter(F.isnotnull("problem"))
    )


def last_day_gap(orders: DataFrame, raw_deliveries: DataFrame) -> DataFrame:
    """Count each month's closed orders placed after its load window ends, and how many have no readable delivery."""
    _, window_end = month_window("order_date")
    closed_orders = orders.filter(
        (F.col("final_status") == CLOSED) & F.isnotnull("order_date")
    ).withColumns(
        {
            "order_month": month_start("order_date"),
            "in_gap": F.col("order_date") > window_end,
        }
    )
    ingested_order_ids = (
        parse_readable_deliveries(raw_deliveries).select("order_id").distinct()
    )
    missing_by_month = (
        closed_orders.filter("in_gap")
        .join(ingested_order_ids, "order_id", "left_anti")
        .groupBy("order_month")
        .agg(
            F.count("*").alias("missing_orders"),
            F.sum("order_cost").alias("missing_cost"),
        )
    )
    return (
        closed_orders.groupBy("order_month")
        .agg(
            F.count("*").alias("closed_orders"),
            F.count_if("in_gap").alias("gap_orders"),
        )
        .join(missing_by_month, "order_month", "left")
        .withColumn("missing_orders", F.zeroifnull("missing_orders"))
        .withColumn("missing_cost", round_total(F.zeroifnull("missing_cost")))
    )


def deliveries_with_restaurant(
    raw_deliveries: DataFrame, orders: DataFrame, *columns: str
) -> DataFrame:
    """Select `columns` from each order's latest valid delivery and left join `restaurant_id` from `orders`."""
    order_restaurants = orders.select(
        "order_id", F.col("restaurant.id").alias("restaurant_id")
    )
    return latest_per_order(parse_valid_deliveries(raw_deliveries), *columns).join(
        order_restaurants, "order_id", "left"
    )


def restaurant_monthly_fees(
    raw_deliveries: DataFrame,
    orders: DataFrame,
    raw_restaurants: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute delivered turnover and the processing fee per restaurant and month, counting each order once."""
    restaurants = validate_restaurants(raw_restaurants).select(
        "restaurant_id", "rest_name", "id"
    )
    turnover = F.col("turnover")
    return (
        deliveries_with_restaurant(raw_deliveries, orders, "order_ts", "sum_delivery")
        .groupBy("restaurant_id", month_start("order_ts").alias("order_month"))
        .agg(
            F.count("*").alias("orders_count"), F.sum("sum_delivery").alias("turnover")
        )
        .join(latest_per_key(restaurants, "restaurant_id"), "restaurant_id", "left")
        .select(
            "restaurant_id",
            "rest_name",
            *settlement_period("order_month"),
            "orders_count",
            round_total(turnover).alias("orders_total_sum"),
            round_total(processing_fee(turnover, tariff)).alias("order_processing_fee"),
        )
    )


def delivery_durations(raw_deliveries: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and maximum order-to-delivery time in seconds, per courier and month.

    An order has a duration only if its latest readable version has a delivery time at or after the order time.
    """
    latest_deliveries = latest_per_order(
        parse_readable_deliveries(raw_deliveries),
        "courier_id",
        "order_ts",
        "delivery_ts",
    )
    seconds = seconds_between(F.col("order_ts"), F.col("delivery_ts"))
    durations = filter_not_null(latest_deliveries, "courier_id", "order_ts").select(
        "courier_id",
        month_start("order_ts").alias("order_month"),
        F.when(seconds >= 0, seconds).alias("seconds"),
    )
    quantiles = {
        "median_seconds": Fraction(1, 2),
        "p90_seconds": Fraction(9, 10),
        "max_seconds": Fraction(1),
    }
    return exact_quantiles(
        durations, ["courier_id", "order_month"], "seconds", quantiles
    ).withColumnsRenamed({"row_count": "orders_count", "value_count": "timed_count"})


def concurrent_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """Compute peak concurrent orders at order placement (`peak_open`) and when first reached, per courier and month.

    An order is open from its order time until its delivery time, both from its latest readable version.
    `stacked_orders` counts orders placed while another was open. Concurrency is a running total of each
    courier's start and end events, which avoids a self-join.
    """
    latest_deliveries = latest_per_order(
        parse_readable_deliveries(raw_deliveries),
        "courier_id",
        "order_ts",
        "delivery_ts",
    )
    intervals = filter_not_null(latest_deliveries, "courier_id").filter(
        F.col("delivery_ts") > F.col("order_ts")
    )
    start_count = F.count_if(F.col("event") == "order_ts")
    end_count = F.count_if(F.col("event") == "delivery_ts")
    event_counts = materialize(
        intervals.unpivot("courier_id", ["order_ts", "delivery_ts"], "event", "moment")
        .groupBy("courier_id", "moment")
        .agg(start_count.alias("placed"), (start_count - end_count).alias("change"))
    )
    timeline = (
        OrderedGroups.of(event_counts, ["courier_id"], ["moment"])
        .with_running_total("open", F.col("change"))
        .rows
    )
    placed_orders = F.col("placed")
    open_orders = F.col("open")
    return (
        timeline.filter(placed_orders > 0)
        .groupBy("courier_id", month_start("moment").alias("order_month"))
        .agg(
            F.sum(placed_orders).alias("orders_count"),
            F.sum(F.when(open_orders > 1, placed_orders).otherwise(0)).alias(
                "stacked_orders"
            ),
            F.max(open_orders).alias("peak_open"),
            F.min_by("moment", F.struct(-open_orders, "moment")).alias("peak_at"),
        )
    )
