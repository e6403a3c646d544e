"""Publish the ledger and the monthly payment list."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.periods import month_window, wall_clock
from haulbook.operators.payloads import DELIVERY_VALUES
from haulbook.operators.pricing import (
    RatingScope,
    attach_courier_name,
    attach_tier,
    courier_ledger,
    courier_rating,
    monthly_totals,
    with_ledger_figures,
)
from haulbook.operators.rows import filter_time_range, union_all
from haulbook.plans.catch_up import get_current_totals
from haulbook.sources.sinks import full_refresh
from haulbook.sources.warehouse import Snapshot, Warehouse
from haulbook.tables import COURIERS, DELIVERIES, LEDGER, MONEY, Table
from haulbook.tariff import STANDARD_TARIFF, Tariff

PAYMENT_DAY = 10

# Past payments cannot be recomputed after tiers change, so this table belongs to no layer and survives a reset.
PAYMENTS = Table(
    "courier_payments",
    {
        "courier_id": "string",
        "courier_name": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "courier_order_sum": MONEY,
        "courier_tips_sum": MONEY,
        "courier_reward_sum": MONEY,
        "payment_date": "date",
    },
    partition_by=LEDGER.partition_by,
)


def rebuild_ledger(
    warehouse: Warehouse,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
    priced: Sequence[Table] = (DELIVERIES,),
) -> DataFrame:
    """Rebuild the ledger from the detail tables and return the stored result.

    Every row in the `priced` tables counts towards pay. They may hold corrected, released or streamed deliveries.
    A value that overflows its column fails the run and leaves the existing ledger unchanged.
    """
    with warehouse.transaction() as transaction:
        deliveries = _union_deliveries(map(transaction.read, priced))
        ledger = courier_ledger(
            deliveries, transaction.read(COURIERS), rating_scope, tariff
        )
        return full_refresh(transaction, LEDGER, ledger)


def settle_previous_month(
    warehouse: Warehouse,
    as_of: date,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
    priced: Sequence[Table] = (DELIVERIES,),
) -> DataFrame:
    """Write and return the payments for the calendar month before `as_of`, leaving other partitions unchanged.

    If up-to-date totals from an incremental run exist, no deliveries are read. Otherwise only that month's
    deliveries in the `priced` tables are priced; for other months, only the ratings are read.
    """
    month_start = (as_of.replace(day=1) - timedelta(days=1)).replace(day=1)
    with warehouse.transaction() as transaction:
        totals = _compute_month_totals(
            transaction, month_start, rating_scope, tariff, priced
        )
        payments = attach_courier_name(
            with_ledger_figures(totals, tariff), transaction.read(COURIERS)
        )
        transaction.replace_partitions(
            PAYMENTS,
            payments.withColumn("payment_date", F.lit(as_of.replace(day=PAYMENT_DAY))),
            [(month_start.year, month_start.month)],
        )
    partition_filter = (F.col("settlement_year") == month_start.year) & (
        F.col("settlement_month") == month_start.month
    )
    return warehouse.read(PAYMENTS).filter(partition_filter)


def _compute_month_totals(
    snapshot: Snapshot,
    month: date,
    rating_scope: RatingScope,
    tariff: Tariff,
    priced: Sequence[Table],
) -> DataFrame:
    """Return the `monthly_totals` with their `tier` for the month starting on `month`."""
    start, end = month_window(wall_clock(month), full_month=True)
    stored = (
        get_current_totals(snapshot, tariff)
        if [table.name for table in priced] == [DELIVERIES.name]
        else None
    )
    if stored is not None:
        return attach_tier(stored, rating_scope, tariff).filter(
            F.col("order_month") == F.to_date(start)
        )
    deliveries = _union_deliveries(
        snapshot.read_months(table, [f"{month:%Y-%m-%d}"]) for table in priced
    )
    totals = monthly_totals(
        filter_time_range(deliveries, "order_ts", start, end, closed="left"), tariff
    )
    if rating_scope != "lifetime":
        return attach_tier(totals, rating_scope, tariff)
    tiers = courier_rating(
        _union_deliveries(map(snapshot.read, priced)), tariff
    ).select("courier_id", "tier")
    return totals.join(tiers, "courier_id", "left").fillna({"tier": 0})


def _union_deliveries(dfs: Iterable[DataFrame]) -> DataFrame:
    return union_all(df.select(*DELIVERY_VALUES) for df in dfs)
