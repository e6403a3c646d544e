"""Queries that replay the folder's tables through the streaming jobs in batches, restarting between batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.payloads import DELIVERY_VALUES
from haulbook.plans.ledger import rebuild_ledger, settle_previous_month
from haulbook.plans.running_ledger import RUNNING_LEDGER
from haulbook.queries.trial import create_sandbox_warehouse, with_stored_id
from haulbook.sources.inputs import scan_table
from haulbook.streaming import corrections, ingest, matching, shifts, totals
from haulbook.streaming.backfill import backfill
from haulbook.tables import (
    COURIERS,
    COURIER_PAGES,
    DELIVERIES,
    DELIVERY_PAGES,
    ORDERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
)


def ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all delivery pages in fetch order and return the raw delivery table."""
    warehouse = create_sandbox_warehouse(spark, folder, RAW_DELIVERIES)
    snapshot_before = warehouse.snapshot()
    backfill(
        warehouse, ingest.ingest_incremental, folder, {DELIVERY_PAGES: "fetched_at"}
    )
    raw_deliveries = with_stored_id(warehouse, RAW_DELIVERIES, snapshot_before)
    return raw_deliveries.select(
        "id", "stored_id", "workflow_value", "from_date", "to_date"
    )


def stream_raw_to_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all raw delivery rows and return the valid, deduplicated deliveries."""
    warehouse = create_sandbox_warehouse(spark, folder, RAW_COURIERS)
    backfill(warehouse, ingest.stream_raw_to_detail, folder, {RAW_DELIVERIES: "id"})
    return warehouse.read(ingest.LIVE_DELIVERIES).select(*DELIVERY_VALUES)


def corrections_to_settlement(
    spark: SparkSession, folder: str, as_of: date = date(2024, 2, 5)
) -> DataFrame:
    """Return the payment list for the month before `as_of`, paying only the latest valid version of each order."""
    warehouse = create_sandbox_warehouse(
        spark, folder, RAW_COURIERS, COURIERS, DELIVERIES
    )
    backfill(warehouse, corrections.stream_corrections, folder, {RAW_DELIVERIES: "id"})
    corrections.release_held_deliveries(
        warehouse, scan_table(spark, folder, COURIER_PAGES)
    )
    rebuild_ledger(warehouse)
    return settle_previous_month(warehouse, as_of).drop("courier_name")


def stream_courier_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all courier list pages and return the courier table with each courier's last-seen time."""
    warehouse = create_sandbox_warehouse(spark, folder, COURIERS)
    backfill(
        warehouse, ingest.stream_courier_upsert, folder, {COURIER_PAGES: "fetched_at"}
    )
    return ingest.couriers_last_seen(warehouse.snapshot())


def stream_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries and return the running ledger."""
    warehouse = create_sandbox_warehouse(spark, folder, COURIERS)
    backfill(warehouse, totals.stream_courier_ledger, folder, {DELIVERIES: "id"})
    return warehouse.read(RUNNING_LEDGER).drop("id")


def stream_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries and return the delivery count, turnover, fees and tips per day."""
    warehouse = create_sandbox_warehouse(spark, folder)
    backfill(warehouse, totals.stream_daily_totals, folder, {DELIVERIES: "id"})
    return warehouse.read(totals.DAILY_TOTALS)


def stream_courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all deliveries and return each courier's work shifts."""
    warehouse = create_sandbox_warehouse(spark, folder)
    backfill(warehouse, shifts.stream_courier_shifts, folder, {DELIVERIES: "id"})
    return warehouse.read(shifts.SHIFTS).drop(*shifts.MONTH_COLUMNS)


def stream_order_delivery_match(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all orders and deliveries and report whether each closed order was delivered on time."""
    warehouse = create_sandbox_warehouse(spark, folder)
    backfill(
        warehouse,
        matching.stream_order_delivery_match,
        folder,
        {ORDERS: "order_date", RAW_DELIVERIES: "id"},
    )
    return matching.order_punctuality(warehouse.snapshot())
