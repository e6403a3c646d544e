"""Tariff cost reports and what-if analyses of alternative pay rules. Each takes the typed delivery table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import (
    PAY_UNITS_PER_CENT,
    clip_lower,
    from_cents,
    from_pay_units,
    int_div,
    round_to_scale,
    sum_or_zero,
    sum_as_decimal,
)
from haulbook.functions.periods import month_start, settlement_period
from haulbook.operators.pricing import (
    attach_tier,
    base_units,
    by_tier,
    floor_units,
    monthly_totals,
    order_payout,
    pay_by_tier,
    pay_for_tier,
    share_for_tier,
)
from haulbook.operators.rows import filter_not_null
from haulbook.tariff import STANDARD_TARIFF, Band, Tariff


def tier_scope_difference(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the courier-months where the monthly rating and the lifetime rating give different tiers."""
    totals = attach_tier(
        monthly_totals(deliveries, tariff), "lifetime", tariff, name="lifetime_tier"
    )
    lifetime_pay = round_to_scale(pay_for_tier("lifetime_tier"))
    monthly_pay = round_to_scale(pay_for_tier("monthly_tier"))
    return (
        attach_tier(totals, "month", tariff, name="monthly_tier")
        .filter(F.col("lifetime_tier") != F.col("monthly_tier"))
        .select(
            "courier_id",
            *settlement_period("order_month"),
            share_for_tier("lifetime_tier", tariff).alias("lifetime_share"),
            share_for_tier("monthly_tier", tariff).alias("monthly_share"),
            lifetime_pay.alias("lifetime_pay"),
            monthly_pay.alias("monthly_pay"),
            round_to_scale(monthly_pay - lifetime_pay).alias("pay_difference"),
        )
    )


def pay_in_every_tier(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each courier-month's pay in every tier. `is_current` flags the tier given by the lifetime rating."""
    totals = monthly_totals(filter_not_null(deliveries, "courier_id"), tariff)
    return (
        attach_tier(totals, tariff=tariff, name="current_tier")
        .withColumn("tier", F.explode(F.lit(list(range(1, len(tariff.tiers))))))
        .select(
            "courier_id",
            *settlement_period("order_month"),
            "tier",
            share_for_tier("tier", tariff).alias("pay_share"),
            round_to_scale(pay_for_tier("tier")).alias("courier_order_sum"),
            (F.col("tier") == F.col("current_tier")).alias("is_current"),
        )
    )


def reprice_with_tariff(
    deliveries: DataFrame, proposed: Tariff, current: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compare monthly pay under two tariffs and count the couriers who would gain or lose under the proposed one."""
    totals = monthly_totals(deliveries, current, proposed_by_tier=pay_by_tier(proposed))
    totals = attach_tier(
        attach_tier(totals, tariff=current), tariff=proposed, name="proposed_tier"
    )
    current_pay = pay_for_tier("tier")
    proposed_pay = pay_for_tier("proposed_tier", "proposed_by_tier")
    has_courier = F.isnotnull("courier_id")
    return totals.groupBy(*settlement_period("order_month")).agg(
        sum_or_zero(current_pay).alias("present_pay"),
        sum_or_zero(proposed_pay).alias("proposed_pay"),
        F.count_if(has_courier & (proposed_pay > current_pay)).alias(
            "couriers_gaining"
        ),
        F.count_if(has_courier & (proposed_pay < current_pay)).alias("couriers_losing"),
    )


def floor_topup_cost(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Count the orders topped up to the pay floor and sum the top-up cost, by month and pay share."""

    def topup_units(band: Band) -> Column:
        return clip_lower(floor_units(band) - F.zeroifnull(base_units(band)), 0)

    totals = monthly_totals(
        deliveries,
        tariff,
        floored_by_tier=by_tier(tariff, lambda band: F.count_if(topup_units(band) > 0)),
        topup_by_tier=by_tier(tariff, lambda band: F.sum(topup_units(band))),
    )
    return (
        attach_tier(totals, tariff=tariff)
        .groupBy(
            *settlement_period("order_month"),
            share_for_tier("tier", tariff).alias("pay_share"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.col("floored_by_tier")[F.col("tier")]).alias("floored_rows"),
            sum_or_zero(pay_for_tier("tier")).alias("pay_sum"),
            sum_or_zero(pay_for_tier("tier", "topup_by_tier")).alias("topup_sum"),
        )
    )


def floor_for_budget(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Find each month's highest uniform pay floor, in whole cents, that costs no more than the tariff's floors.

    No search is needed. Topping up the `n` cheapest orders, whose base pay sums to `s`, to a floor `f` costs
    `n * f - s`, and the actual cost of `f` is the maximum of this over all `n`. The result is therefore the
    minimum of `(current top-ups + s) / n`, evaluated over a cumulative histogram of base pay.
    """
    month_window = Window.partitionBy("order_month")
    cumulative_window = month_window.orderBy(F.asc_nulls_last("cents"))
    total_topup = F.sum(F.col("pay") - F.col("base")).over(month_window)
    affordable_floor = F.when(
        F.col("cents").isNotNull(),
        int_div(
            total_topup + F.sum("base").over(cumulative_window),
            F.sum("orders").over(cumulative_window) * PAY_UNITS_PER_CENT,
        ),
    ).otherwise(int_div(F.col("lowest_base"), PAY_UNITS_PER_CENT))
    is_floored = F.col("cents") < F.col("floor")
    floored_cents = (F.col("orders") * F.col("floor")).cast("decimal(19,0)")
    cost = F.when(is_floored, floored_cents * PAY_UNITS_PER_CENT).otherwise(
        F.col("base")
    )
    scale = tariff.share_decimals + 2
    return (
        _base_histogram(deliveries, tariff)
        .withColumn("affordable", affordable_floor)
        .withColumn("floor", F.min("affordable").over(month_window))
        .groupBy("order_month", "floor")
        .agg(
            F.sum("pay").alias("budget"),
            F.sum(cost).alias("cost"),
            F.sum(F.when(is_floored, F.col("orders")).otherwise(0)).alias(
                "floored_rows"
            ),
        )
        .select(
            *settlement_period("order_month"),
            round_to_scale(
                from_pay_units(F.col("budget")), scale, precision=20 + scale
            ).alias("budget"),
            round_to_scale(from_cents(F.col("floor"))).alias("single_floor"),
            round_to_scale(
                from_pay_units(F.col("cost")), scale, precision=20 + scale
            ).alias("cost_at_floor"),
            "floored_rows",
        )
    )


def _base_histogram(deliveries: DataFrame, tariff: Tariff) -> DataFrame:
    """Bin orders by month and base pay in whole `cents`. The bin count is bounded by the tariff, not the data volume.

    Orders below the lowest current floor are always topped up, so they share one bin. Orders at or above the
    highest floor are never topped up, and share the bin where `cents` is null.
    """
    floors = [floor_units(band) for band in tariff.tiers]
    base_pay = F.col("base_units")
    cents_bin = F.when(base_pay < min(floors), -1).when(
        base_pay < max(floors), int_div(base_pay, PAY_UNITS_PER_CENT)
    )
    return (
        order_payout(deliveries, tariff)
        .groupBy(month_start("order_ts").alias("order_month"), cents_bin.alias("cents"))
        .agg(
            F.count("*").alias("orders"),
            sum_as_decimal(base_pay).alias("base"),
            F.min(base_pay).alias("lowest_base"),
            sum_as_decimal("pay_units").alias("pay"),
        )
    )
