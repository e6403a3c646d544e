"""Courier balance reports covering restated and duplicate pay. Each report takes the typed delivery table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import clip_lower, from_cents, round_to_scale, round_total
from haulbook.functions.periods import settlement_period
from haulbook.operators.payloads import latest_per_order
from haulbook.operators.pricing import (
    COURIER_MONTH,
    assign_rating_tier,
    courier_reward,
    monthly_totals,
    pay_for_tier,
    price_courier_months,
    share_for_tier,
    totals_aggregates,
)
from haulbook.operators.rows import union_all, filter_not_null
from haulbook.tariff import STANDARD_TARIFF, Tariff

_PRICED_COLUMNS = ["courier_id", "order_ts", "rate", "sum_delivery", "tip_sum"]


def courier_balances(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute the `transfer` that settles each courier's balance at the close of every active month.

    At each close, `owed_to_date` reprices all months to date at the tier given by the cumulative rating, so a
    tier upgrade applies retroactively. Payments are never clawed back: after a downgrade, the `overpaid` amount
    is carried forward and deducted from later transfers. Null tips count as 0.
    Undated deliveries are assigned to the courier's last close so that it reconciles with the ledger. A courier
    with only undated deliveries gets a single row with a null month.
    """
    latest_month = F.max("order_month").over(Window.partitionBy("courier_id"))
    cumulative_window = Window.partitionBy("courier_id").orderBy("order_month")
    cumulative_pay = F.array(
        *(
            F.sum(F.col("pay_by_tier")[tier]).over(cumulative_window)
            for tier in range(len(tariff.tiers))
        )
    )
    cumulative_tips = from_cents(
        F.zeroifnull(F.sum("tip_cents").over(cumulative_window))
    )
    closing_tier = assign_rating_tier(
        F.sum("rate_sum").over(cumulative_window),
        F.sum("rate_count").over(cumulative_window),
        tariff,
    )
    owed = F.col("owed_to_date")
    paid = F.col("paid_to_date")
    return (
        monthly_totals(filter_not_null(deliveries, "courier_id"), tariff)
        .withColumn("order_month", F.coalesce("order_month", latest_month))
        .groupBy(*COURIER_MONTH)
        .agg(*totals_aggregates(tariff))
        .withColumns(
            {
                "pay_so_far": cumulative_pay,
                "tips": cumulative_tips,
                "tier": closing_tier,
            }
        )
        .withColumn(
            "owed_to_date",
            round_total(
                courier_reward(
                    pay_for_tier("tier", "pay_so_far"), F.col("tips"), tariff
                )
            ),
        )
        .withColumn("paid_to_date", clip_lower(F.max(owed).over(cumulative_window), 0))
        .withColumn("paid_before", F.zeroifnull(F.lag(paid).over(cumulative_window)))
        .select(
            "courier_id",
            *settlement_period("order_month"),
            share_for_tier("tier", tariff).alias("pay_share"),
            owed,
            round_total(paid - F.col("paid_before")).alias("transfer"),
            round_total(paid - owed).alias("overpaid"),
        )
    )


def corrected_ledger(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the ledger rows that would change if each order were deduplicated to its latest version.

    Dropping a duplicate also drops its rating, which can change the tier and affect months with no duplicates.
    `excess_pay` is negative when the correction favours the courier. Rows with a null order id are all kept.
    """
    null_key_rows = deliveries.filter(F.isnull("order_id")).select(
        "order_id", *_PRICED_COLUMNS
    )
    deduplicated = union_all(
        [latest_per_order(deliveries, *_PRICED_COLUMNS), null_key_rows]
    )

    def compute_monthly_pay(df: DataFrame, prefix: str) -> DataFrame:
        return price_courier_months(df, tariff=tariff).select(
            F.struct(*COURIER_MONTH).alias("month"),
            F.col("row_count").alias(f"{prefix}_rows"),
            F.col("courier_order_sum").alias(f"{prefix}_pay"),
        )

    return (
        compute_monthly_pay(deliveries, "ledger")
        .join(compute_monthly_pay(deduplicated, "corrected"), "month", "left")
        .select(
            "month.courier_id",
            *settlement_period("month.order_month"),
            "ledger_rows",
            F.zeroifnull("corrected_rows").alias("corrected_rows"),
            "ledger_pay",
            F.zeroifnull("corrected_pay").alias("corrected_pay"),
        )
        .withColumn(
            "excess_pay", round_to_scale(F.col("ledger_pay") - F.col("corrected_pay"))
        )
        .filter(
            (F.col("ledger_rows") != F.col("corrected_rows"))
            | (F.col("excess_pay") != 0)
        )
    )
