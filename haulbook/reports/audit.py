"""Audit reports that flag payments for review. Each takes the typed delivery table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import basis_points, ceil_div, round_total
from haulbook.functions.periods import month_start
from haulbook.operators.components import connected_components
from haulbook.operators.joins import Lookup, find_duplicate_key_rows
from haulbook.operators.ordering import exact_quantiles
from haulbook.operators.pricing import order_payout
from haulbook.operators.rows import filter_not_null
from haulbook.sources.scratch import materialize
from haulbook.tariff import STANDARD_TARIFF, Tariff

_SAMPLE_BUCKET_BITS = 12


def double_paid_orders(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Find orders that are paid more than once, summing the excess pay and tips from all but the latest row."""

    def sum_excess(col_name: str) -> Column:
        value = F.zeroifnull(col_name)
        return round_total(F.sum(value) - F.max_by(value, "id"))

    return (
        order_payout(
            find_duplicate_key_rows(deliveries, "order_id"), tariff, history=deliveries
        )
        .groupBy("order_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("courier_id").alias("courier_count"),
            F.max("id").alias("kept_id"),
            sum_excess("pay").alias("excess_pay"),
            sum_excess("tip_sum").alias("excess_tips"),
        )
    )


def shared_order_groups(deliveries: DataFrame) -> DataFrame:
    """Find connected components of couriers linked by payments for the same orders.

    Each courier on an order gets an edge to its lowest courier id, so the edge count is linear, not quadratic.
    """
    duplicates = find_duplicate_key_rows(
        filter_not_null(deliveries, "courier_id"), "order_id"
    )
    order_couriers = materialize(duplicates.select("order_id", "courier_id").distinct())
    order_stats = order_couriers.groupBy("order_id").agg(
        F.min("courier_id").alias("lead"), F.count("*").alias("claimants")
    )
    shared_order_lookup = Lookup.of(
        order_stats.filter(F.col("claimants") > 1), "order_id"
    )
    edges = shared_order_lookup.join_to(order_couriers, "inner", spread_by="courier_id")
    courier_stats = edges.groupBy("courier_id").agg(
        F.count("*").alias("shared_orders"),
        F.count_if(F.col("courier_id") == F.col("lead")).alias("orders_led"),
    )
    components = connected_components(edges, "courier_id", "lead").toDF(
        "courier_id", "group_id"
    )
    members = materialize(courier_stats.join(components, "courier_id"))
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("orders_led").alias("group_orders")
    )
    return (
        Lookup.of(group_stats, "group_id")
        .join_to(members, "inner", spread_by="courier_id")
        .select("courier_id", "group_id", "group_size", "shared_orders", "group_orders")
    )


def tip_outliers(deliveries: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find tips that, in basis points of the order amount, exceed their month's `Q3 + iqr_multiplier * IQR`."""
    amount = F.col("sum_delivery")
    tip = F.col("tip_sum")
    tipped_deliveries = deliveries.filter(
        F.isnotnull("order_ts") & (amount > 0) & (tip > 0)
    ).select(
        "id",
        "courier_id",
        month_start("order_ts").alias("order_month"),
        amount,
        tip,
        basis_points(tip, amount).alias("tip_bp"),
    )
    quartiles = exact_quantiles(
        tipped_deliveries,
        ["order_month"],
        "tip_bp",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
    )
    # Safe to broadcast: one row per calendar month, regardless of data volume.
    monthly_thresholds = quartiles.select(
        "order_month",
        (F.col("q3") + iqr_multiplier * (F.col("q3") - F.col("q1"))).alias("limit_bp"),
    )
    return (
        tipped_deliveries.join(F.broadcast(monthly_thresholds), "order_month")
        .filter(F.col("tip_bp") > F.col("limit_bp"))
        .select(*tipped_deliveries.columns, "limit_bp")
    )


def delivery_audit_sample(
    deliveries: DataFrame, seed: int, downsample_factor: int = 100
) -> DataFrame:
    """Sample exactly `ceil(n / downsample_factor)` of each month's `n` deliveries, each with its sampling `weight`.

    The rows with the lowest hashes of the seed and id are selected. Rows are counted in buckets by
    their leading hash bits, so only buckets that contribute to the sample are sorted, each independently.
    """
    row_hash = F.xxhash64(F.lit(seed).cast("bigint"), "id")
    bucket = F.struct(
        month_start("order_ts").alias("month"),
        F.shiftright(row_hash, 64 - _SAMPLE_BUCKET_BITS).alias("number"),
    )
    bucketed_deliveries = deliveries.withColumns({"ticket": row_hash, "lot": bucket})
    month_window = Window.partitionBy("lot.month")
    # Safe to broadcast: at most 2 ** _SAMPLE_BUCKET_BITS rows per calendar month.
    selected_buckets = (
        bucketed_deliveries.groupBy("lot")
        .count()
        .select(
            "lot",
            F.sum("count").over(month_window).alias("month_rows"),
            (
                F.sum("count").over(month_window.orderBy("lot.number")) - F.col("count")
            ).alias("ahead"),
        )
        .withColumn("winners", ceil_div(F.col("month_rows"), downsample_factor))
        .filter(F.col("ahead") < F.col("winners"))
    )
    return (
        bucketed_deliveries.join(F.broadcast(selected_buckets), "lot")
        .withColumn(
            "place",
            F.col("ahead")
            + F.row_number().over(Window.partitionBy("lot").orderBy("ticket", "id")),
        )
        .filter(F.col("place") <= F.col("winners"))
        .select(
            "id",
            F.col("lot.month").alias("order_month"),
            "courier_id",
            "rate",
            "sum_delivery",
            (F.col("month_rows") / F.col("winners")).alias("weight"),
        )
    )
