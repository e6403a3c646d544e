"""Queries for the ledger, the payment run and their underlying line items."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.periods import settlement_period, wall_clock
from haulbook.operators import pricing
from haulbook.plans import catch_up, end_to_end, ledger, polling
from haulbook.plans.running_ledger import LEDGER_KEY, refresh_ledger
from haulbook.queries.trial import create_sandbox_warehouse
from haulbook.sources.inputs import scan_table
from haulbook.sources.recorded_service import RecordedService
from haulbook.sources.scratch import new_path
from haulbook.tables import COURIERS, DELIVERIES, LAYERS, LEDGER, SERVICE_RECORDS


def courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the amount owed per courier and month, with the tier based on the all-time rating."""
    return ledger.rebuild_ledger(
        create_sandbox_warehouse(spark, folder, COURIERS, DELIVERIES)
    )


def courier_ledger_monthly_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger with the tier based on each month's rating."""
    return ledger.rebuild_ledger(
        create_sandbox_warehouse(spark, folder, COURIERS, DELIVERIES),
        rating_scope="month",
    )


def raw_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the detail layer from the raw tables, then build and return the ledger."""
    return end_to_end.raw_to_ledger(
        create_sandbox_warehouse(spark, folder, *LAYERS["raw"])
    )


def feeds_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger from all saved responses, stopping and resuming the run between layers."""
    warehouse_path = new_path(spark, "warehouse")
    for layer in LAYERS:
        warehouse = end_to_end.feeds_to_ledger(
            spark, folder, warehouse_path, "catch-up", stop_after=layer
        )
    return warehouse.read(LEDGER)


def feeds_to_ledger_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ledger from the existing raw rows, then update it incrementally from the saved responses."""
    warehouse = create_sandbox_warehouse(spark, folder, *LAYERS["raw"])
    catch_up.catch_up_detail(warehouse)
    catch_up.catch_up_ledger(warehouse)
    return end_to_end.feeds_to_ledger(
        spark, folder, warehouse.root, "catch-up", incremental=True
    ).read(LEDGER)


def backfill_from_service(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2023, 12, 1),
    as_of: datetime = datetime(2024, 4, 12, 9),
) -> DataFrame:
    """Backfill whole months from the recorded service and return the ledger with each row's previous totals."""
    warehouse = create_sandbox_warehouse(spark, folder, *LAYERS["raw"])
    join_key = F.struct(*LEDGER_KEY)
    old_ledger = end_to_end.raw_to_ledger(warehouse).select(
        join_key, "orders_count", "courier_reward_sum"
    )
    service = RecordedService(scan_table(spark, folder, SERVICE_RECORDS), as_of)
    return (
        polling.backfill_months(warehouse, service, first_month, as_of)
        .join(
            old_ledger.toDF("old_key", "old_orders_count", "old_reward_sum"),
            join_key == F.col("old_key"),
            "left",
        )
        .drop("old_key")
    )


def settle_previous_month(
    spark: SparkSession, folder: str, as_of: date = date(2023, 10, 5)
) -> DataFrame:
    """Return the payment list for the month before `as_of`."""
    return ledger.settle_previous_month(
        create_sandbox_warehouse(spark, folder, COURIERS, DELIVERIES), as_of
    )


def ledger_incremental_refresh(
    spark: SparkSession, folder: str, new_from: date = date(2023, 7, 16)
) -> DataFrame:
    """Build the ledger up to `new_from` (exclusive), merge in the later deliveries and return the changes."""
    warehouse = create_sandbox_warehouse(spark, folder, COURIERS)
    deliveries = scan_table(spark, folder, DELIVERIES)
    is_new = F.col("order_ts") >= wall_clock(new_from)
    refresh_ledger(
        warehouse, deliveries.filter(F.isnull("order_ts") | ~is_new), batch_no=0
    )
    return refresh_ledger(warehouse, deliveries.filter(is_new), batch_no=1)


def courier_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's all-time mean rating with the resulting pay share and per-order minimum."""
    return pricing.courier_rating(scan_table(spark, folder, DELIVERIES)).drop("tier")


def order_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact payout for each delivery."""
    return pricing.order_payout(scan_table(spark, folder, DELIVERIES)).select(
        "id",
        "order_id",
        "courier_id",
        *settlement_period("order_ts"),
        "pay_share",
        "pay",
        "floor_applied",
    )
