"""Daily courier pay forecast for a given month.

The baseline for each weekday is its exponentially weighted average pay. It is scaled by the ratio of actual
to baseline pay for the same month in prior years, which captures both seasonality and company growth.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.money import from_pay_units, round_total, sum_as_decimal
from haulbook.functions.periods import (
    month_index,
    month_start,
    month_window,
    wall_clock,
)
from haulbook.operators.pricing import order_payout
from haulbook.operators.rows import filter_time_range
from haulbook.sources.scratch import materialize
from haulbook.tariff import STANDARD_TARIFF, Tariff

_HALF_LIFE_DAYS = 42
# A prior year contributes to the seasonal factor only if it has this many weeks of history before the month.
_MIN_WEEKS = 8


def payout_forecast(
    deliveries: DataFrame, month: date, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Return the `actual_pay` recorded so far and the `forecast_pay` for each day of the month containing `month`.

    The forecast uses only deliveries ordered before that month, including for tier assignment.
    """
    start, end = month_window(wall_clock(month), full_month=True)
    first_day = F.to_date(start)
    pay_history = materialize(
        _daily_pay(order_payout(deliveries.filter(F.col("order_ts") < start), tariff))
    )
    month_deliveries = filter_time_range(
        deliveries, "order_ts", start, end, closed="left"
    )
    days = deliveries.sparkSession.range(0, 1, numPartitions=1).select(
        _explode_date_range(first_day, F.last_day(first_day))
    )
    return (
        days.withColumn("weekday", F.weekday("order_day"))
        .join(_weekday_forecast(pay_history, first_day), "weekday", "left")
        .join(
            _daily_pay(order_payout(month_deliveries, tariff, history=deliveries)),
            "order_day",
            "left",
        )
        .select(
            "order_day",
            round_total(F.zeroifnull("pay")).alias("actual_pay"),
            F.zeroifnull("forecast_pay").alias("forecast_pay"),
        )
    )


def _daily_pay(payouts: DataFrame) -> DataFrame:
    pay = from_pay_units(sum_as_decimal("pay_units"))
    return payouts.groupBy(F.to_date("order_ts").alias("order_day")).agg(
        pay.alias("pay")
    )


def _explode_date_range(start_date: Column, end_date: Column) -> Column:
    return F.explode(F.sequence(start_date, end_date)).alias("order_day")


def _weekday_forecast(pay_history: DataFrame, first_day: Column) -> DataFrame:
    """Compute `forecast_pay` per `weekday` from daily pay totals, where days without pay have no row.

    All years of history are used. Each year's baseline covers the twelve months before the target month in that
    year, starting from the first active day in that window. An outlier date long before the company opened
    therefore adds only one year, rather than every year in between.
    """
    day = F.col("order_day")
    pay = F.zeroifnull("pay").cast("double")
    years_ago = F.col("years_ago")
    cutoff = F.add_months(first_day, -12 * years_ago)
    weight = F.when(day < cutoff, F.pow(0.5, F.datediff(cutoff, day) / _HALF_LIFE_DAYS))
    baselines = materialize(
        pay_history.groupBy(
            F.floor((month_index(first_day) - month_index(day) - 1) / 12)
            .cast("int")
            .alias("years_ago")
        )
        .agg(F.min(day).alias("opened"))
        .select(
            years_ago,
            _explode_date_range(
                F.col("opened"), F.least(F.last_day(cutoff), F.date_sub(first_day, 1))
            ),
        )
        .join(pay_history, "order_day", "left")
        .groupBy(years_ago, F.weekday(day).alias("weekday"))
        .agg(
            F.try_divide(F.sum(weight * pay), F.sum(weight)).alias("level"),
            F.count(weight).alias("weeks"),
            F.avg(F.when(month_start(day) == cutoff, pay)).alias("outcome"),
        )
    )
    # The forecast month is included as if its actuals matched its baseline, which shrinks the factor toward 1.
    seasonal_factor = (
        baselines.filter(F.col("weeks") >= _MIN_WEEKS)
        .agg(F.try_divide(F.sum(F.coalesce("outcome", "level")), F.sum("level")))
        .scalar()
    )
    forecast = F.col("level") * F.coalesce(seasonal_factor, F.lit(1.0))
    return baselines.filter(years_ago == 0).select(
        "weekday", forecast.alias("forecast_pay")
    )
