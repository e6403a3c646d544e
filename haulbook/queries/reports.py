"""Reports on pay, tariffs, ratings, orders and suspicious payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.queries.trial import create_sandbox_warehouse
from haulbook.reports import audit, balances, orders, pay, ratings, sketches, tariffs
from haulbook.sources.inputs import scan_table
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    RAW_DELIVERIES,
    RAW_RESTAURANTS,
)
from haulbook.tariff import Tariff

# A five-tier alternative to the current tariff: (mean rating upper bound, pay share, per-order minimum).
PROPOSED_TARIFF = Tariff.of(
    ("3.5", "0.04", "90"),
    ("4.2", "0.06", "120"),
    ("4.6", "0.07", "160"),
    ("4.9", "0.09", "180"),
    (None, "0.11", "200"),
)


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up company totals by month, by year and overall."""
    return pay.settlement_rollup(scan_table(spark, folder, DELIVERIES))


def courier_year_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's monthly rewards with a year-to-date total."""
    return pay.courier_year_to_date(scan_table(spark, folder, DELIVERIES))


def top_earners(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Return the highest-paid couriers for each month."""
    return pay.top_earners(
        scan_table(spark, folder, DELIVERIES),
        scan_table(spark, folder, COURIERS),
        places,
    )


def ledger_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Find settled months whose pay has changed because of later ratings."""
    return pay.ledger_restatements(scan_table(spark, folder, DELIVERIES))


def courier_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly transfers that settle restated pay, carrying overpayments forward."""
    return balances.courier_balances(scan_table(spark, folder, DELIVERIES))


def corrected_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the ledger would change if every order were paid exactly once."""
    return balances.corrected_ledger(scan_table(spark, folder, DELIVERIES))


def ledger_null_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much pay is affected by null values."""
    return pay.ledger_null_exposure(scan_table(spark, folder, DELIVERIES))


def tier_scope_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Report pay differences between tiers based on monthly and all-time ratings."""
    return tariffs.tier_scope_difference(scan_table(spark, folder, DELIVERIES))


def pay_in_every_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each courier's historical monthly pay under every tier."""
    return tariffs.pay_in_every_tier(scan_table(spark, folder, DELIVERIES))


def reprice_with_tariff(
    spark: SparkSession, folder: str, proposed: Tariff = PROPOSED_TARIFF
) -> DataFrame:
    """Compare each month's cost under the proposed and current tariffs."""
    return tariffs.reprice_with_tariff(scan_table(spark, folder, DELIVERIES), proposed)


def floor_topup_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often the per-order minimum applies and what it costs."""
    return tariffs.floor_topup_cost(scan_table(spark, folder, DELIVERIES))


def floor_for_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the uniform per-order minimum that each month's total pay could have funded."""
    return tariffs.floor_for_budget(scan_table(spark, folder, DELIVERIES))


def tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report couriers who change tier, become active or become inactive from one month to the next."""
    return ratings.tier_transitions(scan_table(spark, folder, DELIVERIES))


def tier_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many ratings would move each courier to another tier, and the impact on pay."""
    return ratings.tier_headroom(scan_table(spark, folder, DELIVERIES))


def rolling_courier_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each courier's 30-day rolling and cumulative ratings by day."""
    return ratings.rolling_courier_rating(scan_table(spark, folder, DELIVERIES))


def double_paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that the ledger pays more than once."""
    return audit.double_paid_orders(scan_table(spark, folder, DELIVERIES))


def shared_order_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of couriers linked by payments for the same orders."""
    return audit.shared_order_groups(scan_table(spark, folder, DELIVERIES))


def tip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tips that are unusually high relative to the order amount."""
    return audit.tip_outliers(scan_table(spark, folder, DELIVERIES))


def delivery_audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return a reproducible 1% random sample of deliveries, stratified by month."""
    return audit.delivery_audit_sample(scan_table(spark, folder, DELIVERIES), seed)


def order_delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find mismatches between the order store and the ingested deliveries."""
    return orders.order_delivery_reconciliation(
        scan_table(spark, folder, ORDERS), scan_table(spark, folder, RAW_DELIVERIES)
    )


def last_day_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed orders from each month's last day that no load window covered."""
    return orders.last_day_gap(
        scan_table(spark, folder, ORDERS), scan_table(spark, folder, RAW_DELIVERIES)
    )


def restaurant_monthly_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute turnover and processing fees per restaurant and month."""
    tables = (
        scan_table(spark, folder, table)
        for table in (RAW_DELIVERIES, ORDERS, RAW_RESTAURANTS)
    )
    return orders.restaurant_monthly_fees(*tables)


def delivery_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize delivery durations per courier and month."""
    return orders.delivery_durations(scan_table(spark, folder, RAW_DELIVERIES))


def concurrent_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Compute peak concurrent deliveries per courier and month to detect shared accounts."""
    return orders.concurrent_deliveries(scan_table(spark, folder, RAW_DELIVERIES))


def approx_active_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct courier and order counts for every period."""
    with create_sandbox_warehouse(spark, folder).transaction() as transaction:
        monthly_sketches = sketches.monthly_activity(
            scan_table(spark, folder, DELIVERIES)
        )
        stored_sketches = transaction.replace(
            sketches.MONTHLY_ACTIVITY, monthly_sketches
        )
    return sketches.approx_active_couriers(stored_sketches)


def approx_payout_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of pay per delivery, by month."""
    return sketches.approx_payout_quantiles(scan_table(spark, folder, DELIVERIES))


def approx_heavy_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: courier accounts with 2% or more of a month's deliveries."""
    return sketches.approx_heavy_couriers(scan_table(spark, folder, DELIVERIES))
