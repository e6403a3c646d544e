"""Compute courier pay from deliveries: rating tiers, pay per order and the monthly ledger.

An order's pay depends on its courier's tier, which is known only after aggregating all ratings. Joining the
tier back would scan and shuffle the deliveries twice. Instead each courier-month is summed for every tier
in one pass, and the applicable sum is selected afterwards. Deliveries are partially aggregated before the
shuffle, a hot key such as a fleet account reduces to one row a month, and stored sums can be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import (
    PAY_UNITS_PER_CENT,
    clip_lower,
    from_cents,
    from_pay_units,
    mean_rating,
    round_to_scale,
    to_cents,
)
from haulbook.functions.periods import month_start, settlement_period
from haulbook.operators.joins import Lookup
from haulbook.tables import LEDGER, MONEY
from haulbook.tariff import STANDARD_TARIFF, Band, Tariff

RatingScope = Literal["lifetime", "month"]

COURIER_MONTH = ["courier_id", "order_month"]
ADDITIVE_TOTALS = [
    "row_count",
    "orders_count",
    "amount_cents",
    "tip_cents",
    "rate_sum",
    "rate_count",
]
# The output schema of `monthly_totals`, for the jobs that store it.
TOTALS_COLUMNS = {
    "courier_id": "string",
    "order_month": "date",
    **dict.fromkeys(ADDITIVE_TOTALS, "bigint"),
    "pay_by_tier": "array<bigint>",
}


def base_units(band: Band) -> Column:
    """Return a row's amount times the band's share, in pay units, or null if either is missing."""
    units_per_cent = (
        None if band.share is None else int(band.share * PAY_UNITS_PER_CENT)
    )
    return F.col("amount_cents") * F.lit(units_per_cent).cast("bigint")


def floor_units(band: Band) -> int:
    return int(band.floor * 100) * PAY_UNITS_PER_CENT


def pricing_terms(tariff: Tariff) -> str:
    """Return a fingerprint of the pricing settings. Stored pay sums can be incremented only if it is unchanged."""
    return f"{tariff.tiers!r} in 1/{PAY_UNITS_PER_CENT} cents"


def by_tier(tariff: Tariff, value_fn: Callable[[Band], Column]) -> Column:
    """Build an array with one value per tier, indexed by tier number."""
    return F.array(*(value_fn(band) for band in tariff.tiers))


def pay_by_tier(tariff: Tariff) -> Column:
    """Aggregate a group of deliveries into its total pay for each tier, in pay units."""
    return by_tier(
        tariff, lambda band: F.sum(clip_lower(base_units(band), floor_units(band)))
    )


def pay_for_tier(tier_column: str, sums_column: str = "pay_by_tier") -> Column:
    """Return a group's exact pay for the tier in `tier_column`."""
    return from_pay_units(F.col(sums_column)[F.col(tier_column)])


def share_for_tier(tier_column: str, tariff: Tariff) -> Column:
    data_type = f"decimal({tariff.share_decimals + 1},{tariff.share_decimals})"
    return by_tier(tariff, lambda band: F.lit(band.share).cast(data_type))[
        F.col(tier_column)
    ]


def floor_for_tier(tier_column: str, tariff: Tariff) -> Column:
    return by_tier(tariff, lambda band: F.lit(band.floor).cast(MONEY))[
        F.col(tier_column)
    ]


def assign_rating_tier(
    rate_sum: Column, rate_count: Column, tariff: Tariff = STANDARD_TARIFF
) -> Column:
    """Return the tier for a mean rating. Unrated couriers get the top tier, and a null `courier_id` gets 0.

    Compares sums rather than the mean, which could be rounded across a tier boundary.
    """
    tier = F.when(F.col("courier_id").isNull(), 0)
    for tier_number, band in enumerate(tariff.bands[:-1], start=1):
        tier = tier.when(rate_sum < F.lit(band.below) * rate_count, tier_number)
    return tier.otherwise(len(tariff.bands))


def processing_fee(amount: Column, tariff: Tariff = STANDARD_TARIFF) -> Column:
    """Return the company's unrounded share of turnover. It is reported but not deducted from the reward."""
    return amount * F.lit(tariff.fee_share)


def courier_reward(
    pay: Column, tips: Column, tariff: Tariff = STANDARD_TARIFF
) -> Column:
    """Return the unrounded amount paid out to the courier, or null if `tips` is null."""
    return pay + tips * F.lit(tariff.tip_share)


def courier_rating(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return each courier's lifetime mean rating, with the resulting `tier`, pay share and pay floor."""
    rate_sum = F.sum("rate")
    rate_count = F.count("rate")
    return (
        deliveries.groupBy("courier_id")
        .agg(
            F.count("*").alias("row_count"),
            rate_count.alias("rated_count"),
            mean_rating(rate_sum, rate_count).alias("rate_avg"),
            assign_rating_tier(rate_sum, rate_count, tariff).alias("tier"),
        )
        .withColumns(
            {
                "pay_share": share_for_tier("tier", tariff),
                "pay_floor": floor_for_tier("tier", tariff),
            }
        )
    )


def order_payout(
    deliveries: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    history: DataFrame | None = None,
) -> DataFrame:
    """Price each delivery using its courier's lifetime tier from `history`, which defaults to `deliveries`.

    Adds `pay_share`, the unrounded `pay` and `floor_applied`. For fast aggregation, also adds the integer
    columns `pay_units` and `base_units` (amount times share, 0 if either is missing).
    """
    if history is None:
        ratings = courier_rating(deliveries, tariff).select(
            "courier_id", "tier", "row_count"
        )
        tier_lookup = Lookup.of(ratings, "courier_id", counted_in="row_count")
    else:
        tier_lookup = Lookup.of(
            courier_rating(history, tariff).select("courier_id", "tier"), "courier_id"
        )
    base_pay = by_tier(tariff, base_units)[F.col("tier")]
    pay_floor = by_tier(tariff, lambda band: F.lit(floor_units(band)))[F.col("tier")]
    scale = tariff.share_decimals + 2
    return (
        tier_lookup.join_to(deliveries)
        .withColumns(
            {
                "tier": F.zeroifnull("tier"),
                "amount_cents": to_cents(F.col("sum_delivery")),
            }
        )
        .withColumns(
            {
                "pay_share": share_for_tier("tier", tariff),
                "base_units": F.zeroifnull(base_pay),
                "pay_units": clip_lower(base_pay, pay_floor),
                "floor_applied": F.coalesce(base_pay < pay_floor, F.lit(True)),
            }
        )
        .withColumn(
            "pay",
            round_to_scale(
                from_pay_units(F.col("pay_units")), scale, precision=14 + scale
            ),
        )
    )


def monthly_totals(
    deliveries: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
    split_by: Sequence[Column] = (),
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate deliveries by courier and `order_month` into `ADDITIVE_TOTALS` and `pay_by_tier`.

    Null keys form their own groups. `split_by` adds grouping columns, and `extra_aggs` adds aggregates, which
    may reference the row-level `amount_cents` and `tip_cents`.
    """
    return (
        deliveries.withColumns(
            {
                "amount_cents": to_cents(F.col("sum_delivery")),
                "tip_cents": to_cents(F.col("tip_sum")),
            }
        )
        .groupBy("courier_id", month_start("order_ts").alias("order_month"), *split_by)
        .agg(
            F.count("*").alias("row_count"),
            F.count("order_id").alias("orders_count"),
            F.sum("amount_cents").alias("amount_cents"),
            F.sum("tip_cents").alias("tip_cents"),
            F.sum("rate").alias("rate_sum"),
            F.count("rate").alias("rate_count"),
            pay_by_tier(tariff).alias("pay_by_tier"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def sum_by_tier(values: Column, tariff: Tariff) -> Column:
    """Aggregate per-tier arrays by summing them element-wise."""
    return F.array(*(F.sum(values[tier]) for tier in range(len(tariff.tiers))))


def totals_aggregates(tariff: Tariff) -> list[Column]:
    """Return the aggregate expressions that roll up `monthly_totals` rows into combined totals."""
    pay = sum_by_tier(F.col("pay_by_tier"), tariff)
    return [
        *(F.sum(name).alias(name) for name in ADDITIVE_TOTALS),
        pay.alias("pay_by_tier"),
    ]


def attach_tier(
    totals: DataFrame,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
    name: str = "tier",
) -> DataFrame:
    """Add a tier column to `monthly_totals`, based on the courier's lifetime or monthly ratings."""
    if rating_scope == "month":
        return totals.withColumn(
            name, assign_rating_tier(F.col("rate_sum"), F.col("rate_count"), tariff)
        )
    if rating_scope != "lifetime":
        raise ValueError(f"unknown rating scope: {rating_scope}")
    courier_window = Window.partitionBy("courier_id")
    rate_sum = F.sum("rate_sum").over(courier_window)
    rate_count = F.sum("rate_count").over(courier_window)
    return totals.withColumn(name, assign_rating_tier(rate_sum, rate_count, tariff))


def with_ledger_figures(
    totals: DataFrame, tariff: Tariff = STANDARD_TARIFF, precision: int = 14
) -> DataFrame:
    """Add the ledger columns to totals that have a `tier`. Each is rounded once, from exact values."""
    amount = from_cents(F.col("amount_cents"))
    tips = from_cents(F.col("tip_cents"))
    pay = pay_for_tier("tier")
    money_columns = {
        "orders_total_sum": amount,
        "order_processing_fee": processing_fee(amount, tariff),
        "courier_order_sum": pay,
        "courier_tips_sum": tips,
        "courier_reward_sum": courier_reward(pay, tips, tariff),
    }
    return totals.select(
        "*",
        *settlement_period("order_month"),
        mean_rating(F.col("rate_sum"), F.col("rate_count")).alias("rate_avg"),
        *(
            round_to_scale(value, precision=precision).alias(name)
            for name, value in money_columns.items()
        ),
    )


def price_courier_months(
    deliveries: DataFrame,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return one row per courier and month with its totals, tier and ledger figures."""
    return with_ledger_figures(
        attach_tier(monthly_totals(deliveries, tariff), rating_scope, tariff), tariff
    )


def attach_courier_name(courier_months: DataFrame, couriers: DataFrame) -> DataFrame:
    """Add `courier_name`, which is null for unknown couriers. Intended for rows that are already aggregated."""
    courier_names = couriers.select(
        "courier_id", F.col("couriers_name").alias("courier_name")
    )
    return courier_months.join(courier_names, "courier_id", "left")


def ledger_from_totals(
    totals: DataFrame, couriers: DataFrame, rating_scope: RatingScope, tariff: Tariff
) -> DataFrame:
    """Build all ledger columns except `id` from `monthly_totals` covering the full history."""
    ledger = attach_courier_name(
        with_ledger_figures(attach_tier(totals, rating_scope, tariff), tariff), couriers
    )
    return ledger.select(
        *(
            F.col(name).cast(data_type)
            for name, data_type in LEDGER.columns.items()
            if name != "id"
        )
    )


def courier_ledger(
    deliveries: DataFrame,
    couriers: DataFrame,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Compute the amount owed to each courier for every month on record. Each row's `id` is assigned on write."""
    return ledger_from_totals(
        monthly_totals(deliveries, tariff), couriers, rating_scope, tariff
    )
