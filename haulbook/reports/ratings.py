"""Rating and tier trend reports. Window functions run over daily or monthly aggregates, never individual deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import (
    from_pay_units,
    mean_rating,
    int_div,
    round_total,
    to_cents,
)
from haulbook.operators.pricing import (
    assign_rating_tier,
    attach_tier,
    by_tier,
    monthly_totals,
    pay_by_tier,
)
from haulbook.operators.rows import filter_not_null
from haulbook.sources.scratch import materialize_and_measure
from haulbook.tables import BEST_RATE, WORST_RATE
from haulbook.tariff import STANDARD_TARIFF, Tariff


def tier_transitions(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Count couriers per month and tier transition, using each month's own rating. Tier 0 marks an inactive month."""
    month = F.col("order_month")
    tier = F.col("tier")
    inactive_tier = F.lit(0)
    monthly_tiers = attach_tier(
        monthly_totals(filter_not_null(deliveries, "courier_id", "order_ts"), tariff),
        "month",
        tariff,
    )
    transition_in = F.struct(
        month, inactive_tier.alias("from_tier"), tier.alias("to_tier")
    )
    transition_out = F.struct(
        F.add_months(month, 1).alias("order_month"),
        tier.alias("from_tier"),
        inactive_tier.alias("to_tier"),
    )
    transition_counts, month_bounds = materialize_and_measure(
        monthly_tiers.select(
            "courier_id", F.inline(F.array(transition_in, transition_out))
        )
        .groupBy("courier_id", month)
        .agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
        .groupBy(month, "from_tier", "to_tier")
        .agg(F.count("*").alias("courier_count")),
        first=F.min(F.unix_date(month)),
        past_last=F.max(F.unix_date(month)),
    )
    # Exclude the boundary months: every courier appears to start in the first month and to stop after the last.
    return transition_counts.filter(
        (F.unix_date(month) > month_bounds["first"])
        & (F.unix_date(month) < month_bounds["past_last"])
    )


def tier_headroom(deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Compute the ratings needed to change each courier's all-time tier, and the resulting pay restatement.

    `ratings_to_rise` is the minimum number of best ratings for an upgrade, and `ratings_to_fall` the minimum number
    of worst ratings for a downgrade. `gain_on_rise` and `loss_on_fall` compare total pay to date with the pay at
    the resulting tier, which is not necessarily adjacent. Each is null when no such tier change is possible.
    """
    tier = F.col("tier")
    rating_sum = F.col("rate_sum")
    rating_count = F.col("rated_count")
    tier_bounds = by_tier(
        tariff, lambda tier_config: F.lit(tier_config.below).cast("decimal(18,9)")
    )
    upper_bound = tier_bounds[tier]
    lower_bound = tier_bounds[tier - 1]
    shortfall = upper_bound * rating_count - rating_sum
    gain_per_rating = BEST_RATE - upper_bound
    ratings_to_rise = int_div(shortfall, gain_per_rating) + (
        shortfall % gain_per_rating > 0
    ).cast("int")
    ratings_to_fall = (
        int_div(rating_sum - lower_bound * rating_count, lower_bound - WORST_RATE) + 1
    )

    def compute_pay_change(added_count: Column, rating: int) -> Column:
        pay = F.col("pay_by_tier")
        new_tier = assign_rating_tier(
            rating_sum + rating * added_count, rating_count + added_count, tariff
        )
        return F.when(
            added_count.isNotNull(),
            round_total(from_pay_units(pay[new_tier] - pay[tier])),
        )

    return (
        filter_not_null(deliveries, "courier_id")
        .withColumn("amount_cents", to_cents(F.col("sum_delivery")))
        .groupBy("courier_id")
        .agg(
            F.zeroifnull(F.sum("rate")).alias("rate_sum"),
            F.count("rate").alias("rated_count"),
            pay_by_tier(tariff).alias("pay_by_tier"),
        )
        .withColumn("tier", assign_rating_tier(rating_sum, rating_count, tariff))
        .withColumn("ratings_to_rise", F.when(upper_bound < BEST_RATE, ratings_to_rise))
        .withColumn(
            "ratings_to_fall", F.when(lower_bound > WORST_RATE, ratings_to_fall)
        )
        .select(
            "courier_id",
            rating_count,
            tier,
            "ratings_to_rise",
            compute_pay_change(F.col("ratings_to_rise"), BEST_RATE).alias(
                "gain_on_rise"
            ),
            "ratings_to_fall",
            (-compute_pay_change(F.col("ratings_to_fall"), WORST_RATE)).alias(
                "loss_on_fall"
            ),
        )
    )


def rolling_courier_rating(deliveries: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each courier's rolling mean rating over `window_days` days and cumulative mean, per active day."""
    cumulative_window = Window.partitionBy("courier_id").orderBy("day_number")
    rolling_window = cumulative_window.rangeBetween(1 - window_days, Window.currentRow)
    rate_sum = F.sum("rate_sum")
    rate_count = F.sum("rate_count")
    return (
        filter_not_null(deliveries, "courier_id", "order_ts")
        .groupBy("courier_id", F.to_date("order_ts").alias("order_day"))
        .agg(F.sum("rate").alias("rate_sum"), F.count("rate").alias("rate_count"))
        .withColumn("day_number", F.unix_date("order_day"))
        .withColumns(
            {
                "recent_sum": rate_sum.over(rolling_window),
                "recent_count": rate_count.over(rolling_window),
                "total_sum": rate_sum.over(cumulative_window),
                "total_count": rate_count.over(cumulative_window),
            }
        )
        .select(
            "courier_id",
            "order_day",
            F.col("recent_count").alias(f"rated_{window_days}d"),
            mean_rating(F.col("recent_sum"), F.col("recent_count")).alias(
                f"rate_avg_{window_days}d"
            ),
            mean_rating(F.col("total_sum"), F.col("total_count")).alias(
                "rate_avg_to_date"
            ),
        )
    )
