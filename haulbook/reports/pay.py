"""Ledger reports for finance and couriers. Each takes the typed delivery table and scans it once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import round_to_scale, sum_or_zero
from haulbook.functions.periods import settlement_period
from haulbook.operators.pricing import (
    assign_rating_tier,
    attach_courier_name,
    attach_tier,
    monthly_totals,
    pay_for_tier,
    price_courier_months,
    share_for_tier,
    with_ledger_figures,
)
from haulbook.operators.rows import explode_labels, union_all, filter_not_null
from haulbook.tariff import STANDARD_TARIFF, Tariff

_PERIOD_COLUMNS = ["settlement_year", "settlement_month"]


def settlement_rollup(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Roll up turnover, pay, fees and transfers to the `month`, `year` and `all` levels.

    Sums the ledger's rounded amounts, so the totals reconcile with courier statements to the cent.
    """
    totals = attach_tier(monthly_totals(deliveries, tariff), tariff=tariff)
    sum_columns = {
        "amount_sum": "orders_total_sum",
        "pay_sum": "courier_order_sum",
        "fee_sum": "order_processing_fee",
        "reward_sum": "courier_reward_sum",
    }
    level = F.col("total_level")
    rows_by_level = (
        with_ledger_figures(totals, tariff, precision=24)
        .withColumn("total_level", F.explode(F.lit(["month", "year", "all"])))
        .withColumn("settlement_year", F.when(level != "all", F.col("settlement_year")))
        .withColumn(
            "settlement_month", F.when(level == "month", F.col("settlement_month"))
        )
    )
    # Spark's built-in rollup would return no grand total row for empty input.
    grand_total_placeholder = deliveries.sparkSession.range(
        0, 1, numPartitions=1
    ).select(F.lit("all").alias("total_level"))
    return (
        union_all([rows_by_level, grand_total_placeholder])
        .groupBy(level, *_PERIOD_COLUMNS)
        .agg(
            F.count_distinct("courier_id").alias("courier_count"),
            *(
                sum_or_zero(source_column).alias(name)
                for name, source_column in sum_columns.items()
            ),
        )
    )


def courier_year_to_date(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Compute each courier's monthly reward, year-to-date total and change from the previous calendar month."""
    reward = F.col("reward")
    month = F.col("order_month")
    courier_window = Window.partitionBy("courier_id").orderBy(month)
    ytd_window = Window.partitionBy("courier_id", "settlement_year").orderBy(month)
    previous_month_reward = F.when(
        F.lag(month).over(courier_window) == F.add_months(month, -1),
        F.lag(reward).over(courier_window),
    )
    return (
        _compute_monthly_rewards(deliveries, tariff)
        .withColumn(
            "reward_change", (reward - previous_month_reward).cast("decimal(16,2)")
        )
        .withColumn("ytd_reward", F.sum(F.zeroifnull(reward)).over(ytd_window))
        .select("courier_id", *_PERIOD_COLUMNS, reward, "ytd_reward", "reward_change")
    )


def top_earners(
    deliveries: DataFrame,
    couriers: DataFrame,
    top_n: int = 10,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return each month's `top_n` couriers by reward, breaking ties by lowest id. Null rewards are excluded.

    Spark applies the limit within each task first, so only a few rows per task and month are shuffled.
    """
    rank_window = Window.partitionBy("order_month").orderBy(
        F.desc("reward"), "courier_id"
    )
    top_couriers = (
        filter_not_null(_compute_monthly_rewards(deliveries, tariff), "tip_cents")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    return attach_courier_name(top_couriers, couriers).select(
        *_PERIOD_COLUMNS, "place", "courier_id", "courier_name", "reward"
    )


def ledger_restatements(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return courier-months whose pay was restated after close because later ratings changed the all-time tier."""
    has_month = F.col("order_month").isNotNull()
    cumulative_window = Window.partitionBy("courier_id").orderBy("order_month")
    rate_sum, rate_count = (
        F.sum(F.when(has_month, F.col(name))).over(cumulative_window)
        for name in ("rate_sum", "rate_count")
    )
    pay_at_close = round_to_scale(pay_for_tier("closing_tier"))
    current_pay = round_to_scale(pay_for_tier("tier"))
    return (
        attach_tier(monthly_totals(deliveries, tariff), tariff=tariff)
        .withColumn("closing_tier", assign_rating_tier(rate_sum, rate_count, tariff))
        .filter(has_month & (F.col("closing_tier") != F.col("tier")))
        .select(
            "courier_id",
            *settlement_period("order_month"),
            share_for_tier("closing_tier", tariff).alias("share_at_close"),
            share_for_tier("tier", tariff).alias("share_now"),
            pay_at_close.alias("pay_at_close"),
            current_pay.alias("pay_now"),
            round_to_scale(current_pay - pay_at_close).alias("adjustment"),
        )
    )


def ledger_null_exposure(
    deliveries: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Aggregate the deliveries and pay affected by nulls, per month and null case. Cases may overlap."""
    null_flags = [
        F.isnull("order_id").alias("no_order"),
        F.isnull("sum_delivery").alias("no_amount"),
    ]
    totals = attach_tier(
        monthly_totals(deliveries, tariff, split_by=null_flags), tariff=tariff
    ).withColumns(
        {
            "courier_ratings": F.sum("rate_count").over(
                Window.partitionBy("courier_id")
            ),
            "month_tips": F.count("tip_cents").over(
                Window.partitionBy("courier_id", "order_month")
            ),
        }
    )
    null_cases = {
        "null_courier": F.isnull("courier_id"),
        "null_order_id": F.col("no_order"),
        "null_order_ts": F.isnull("order_month"),
        "null_amount": F.col("no_amount"),
        "unrated_courier": F.isnotnull("courier_id") & (F.col("courier_ratings") == 0),
        "null_reward": F.col("month_tips") == 0,
    }
    return (
        explode_labels(totals, "null_case", null_cases)
        .groupBy(*settlement_period("order_month"), "null_case")
        .agg(
            F.sum("row_count").alias("row_count"),
            sum_or_zero(pay_for_tier("tier")).alias("pay_sum"),
        )
    )


def _compute_monthly_rewards(deliveries: DataFrame, tariff: Tariff) -> DataFrame:
    """Return ledger rows with a non-null courier and month. Undated ratings still count toward the tier."""
    monthly_rewards = price_courier_months(deliveries, tariff=tariff).withColumnRenamed(
        "courier_reward_sum", "reward"
    )
    return filter_not_null(monthly_rewards, "courier_id", "order_month")
