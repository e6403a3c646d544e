"""Approximate aggregates using fixed-size sketches. Deliveries are scanned once and only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.money import from_pay_units, round_to_scale
from haulbook.functions.periods import month_start, settlement_period
from haulbook.operators.pricing import order_payout
from haulbook.operators.rows import filter_not_null
from haulbook.tables import Table
from haulbook.tariff import STANDARD_TARIFF, Tariff

MONTHLY_ACTIVITY = Table(
    "monthly_activity",
    {
        "order_month": "date",
        "row_count": "bigint",
        "courier_sketch": "binary",
        "order_sketch": "binary",
    },
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PAY_QUANTILES = {"pay_p50": 0.5, "pay_p90": 0.9, "pay_p99": 0.99}
# With this many counters, the count error is below 0.2% of the month's rows.
_MAX_TRACKED_COURIERS = 2000
_COUNT_ERROR = 0.002


def monthly_activity(deliveries: DataFrame) -> DataFrame:
    """Build `MONTHLY_ACTIVITY` rows: HLL sketches of a few kilobytes per month that can be merged for longer periods."""

    def build_hll_sketch(column_name: str) -> Column:
        # Add a prefix because the sketch skips empty strings, which are valid ids.
        return F.hll_sketch_agg(F.concat(F.lit("#"), column_name), _HLL_LG_CONFIG_K)

    return (
        filter_not_null(deliveries, "order_ts")
        .groupBy(month_start("order_ts").alias("order_month"))
        .agg(
            F.count("*").alias("row_count"),
            build_hll_sketch("courier_id").alias("courier_sketch"),
            build_hll_sketch("order_id").alias("order_sketch"),
        )
    )


def approx_active_couriers(activity: DataFrame) -> DataFrame:
    """Estimate distinct couriers and orders per month, per year and overall, using only `monthly_activity` rows."""
    year = F.year("order_month")
    month = F.month("order_month")
    period_labels = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    return (
        activity.withColumn("period_label", F.explode(period_labels))
        .groupBy("period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("courier_sketch")).alias(
                "courier_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias(
                "order_estimate"
            ),
        )
    )


def approx_payout_quantiles(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Estimate the p50, p90 and p99 of unrounded pay per delivery, by month. Each estimate is an observed value."""
    estimates = F.percentile_approx(
        "pay_units", list(_PAY_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        order_payout(deliveries, tariff)
        .groupBy(month_start("order_ts").alias("order_month"))
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .select(
            *settlement_period("order_month"),
            "row_count",
            *(
                round_to_scale(
                    from_pay_units(F.col("estimates")[index]), scale=4, precision=18
                ).alias(name)
                for index, name in enumerate(_PAY_QUANTILES)
            ),
        )
    )


def approx_heavy_couriers(deliveries: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return all couriers with at least `min_share` of a month's deliveries.

    May include false positives up to 0.4 percentage points below `min_share`.
    """
    if min_share <= 2 * _COUNT_ERROR:
        raise ValueError(
            f"the sketch cannot tell apart shares of {2 * _COUNT_ERROR} or less"
        )
    threshold = min_share - _COUNT_ERROR
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("courier_id"),
        F.lit(int(1 / (threshold - _COUNT_ERROR)) + 1),
        F.lit(_MAX_TRACKED_COURIERS),
    )
    return (
        filter_not_null(deliveries, "courier_id", "order_ts")
        .groupBy(month_start("order_ts").alias("order_month"))
        .agg(F.count("*").alias("month_rows"), most_frequent.alias("most_frequent"))
        .select(
            "order_month",
            "month_rows",
            F.inline("most_frequent").alias("courier_id", "row_estimate"),
        )
        .filter(F.col("row_estimate") >= threshold * F.col("month_rows"))
        .select("order_month", "courier_id", "month_rows", "row_estimate")
    )
