"""Jobs for updated and out-of-order records: renamed couriers, re-sent orders and held deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.integrity import check_foreign_key
from haulbook.operators.joins import Lookup
from haulbook.operators.merge import merge_by_key
from haulbook.operators.ordering import OrderedGroups
from haulbook.operators.paging import (
    LISTING_ORDER,
    extract_courier_listings,
    deduplicate_pages,
)
from haulbook.operators.payloads import (
    DELIVERY_VALUES,
    filter_accepted,
    latest_couriers,
    latest_per_order,
    select_rejected,
    validate_couriers,
    validate_deliveries,
    to_payload,
    parse_valid_deliveries,
)
from haulbook.operators.rows import union_all
from haulbook.plans.detail import replace_with_quarantine, materialize_validated
from haulbook.session import run_concurrently
from haulbook.sources.scratch import materialize
from haulbook.sources.warehouse import Warehouse
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    TIME,
    Table,
)

_DELIVERY_COLUMNS = {name: DELIVERIES.columns[name] for name in DELIVERY_VALUES}
_CORRECTABLE_COLUMNS = [name for name in DELIVERY_VALUES if name != "order_id"]

NO_ORDER_ID = "order_key_null"

COURIER_CHANGES = Table(
    "courier_changes",
    {**COURIERS.columns, "previous_name": "string", "merge_action": "string"},
    layer="detail",
)
CURRENT_DELIVERIES = Table(
    "current_deliveries",
    {**_DELIVERY_COLUMNS, "merge_action": "string"},
    monthly_by="order_ts",
    layer="detail",
)
HELD_DELIVERIES = Table(
    "held_deliveries", {"id": "bigint", **_DELIVERY_COLUMNS}, layer="detail"
)
RELEASED_DELIVERIES = Table(
    "released_deliveries",
    {**HELD_DELIVERIES.columns, "released_at": TIME},
    layer="detail",
)
COURIER_NAME_HISTORY = Table(
    "courier_name_history",
    {
        "courier_id": "string",
        "version_no": "int",
        "couriers_name": "string",
        "valid_from": TIME,
        "valid_to": TIME,
        "fetch_count": "bigint",
    },
    layer="detail",
)


def upsert_couriers(warehouse: Warehouse) -> DataFrame:
    """Upsert each courier's latest raw payload into the courier table, so that a rename updates the existing row.

    No rows are deleted. Returns `COURIER_CHANGES`: every courier with their `previous_name` and `merge_action`.
    """
    with warehouse.transaction() as transaction:
        transaction.create_missing(COURIERS)
        validated = materialize_validated(
            validate_couriers(transaction.read(RAW_COURIERS)), RAW_COURIERS
        )
        merged = merge_by_key(
            transaction.read(COURIERS),
            latest_couriers(validated),
            "courier_id",
            ["couriers_name"],
        )
        previous_name = F.col("previous.couriers_name")
        changes = transaction.replace(
            COURIER_CHANGES, merged.withColumn("previous_name", previous_name)
        )
        replace_with_quarantine(transaction, COURIERS, changes, validated)
    return changes


def merge_delivery_corrections(warehouse: Warehouse) -> DataFrame:
    """Upsert the latest valid version of each order into `CURRENT_DELIVERIES`, and return that table.

    The first merge is seeded with each order's latest detail row. Invalid payloads and stored or raw rows without
    an order id are quarantined. To compute pay from this table, pass it to the ledger jobs as `priced`.
    """
    with warehouse.transaction() as transaction:
        history = transaction.read(DELIVERIES)
        if transaction.has(CURRENT_DELIVERIES):
            target = transaction.read(CURRENT_DELIVERIES)
        else:
            target = latest_per_order(history, *_CORRECTABLE_COLUMNS)
        reason = F.coalesce("reason", F.when(F.isnull("order_id"), NO_ORDER_ID)).alias(
            "reason"
        )
        parsed = validate_deliveries(transaction.read(RAW_DELIVERIES))
        validated = materialize_validated(
            parsed.select("id", "workflow_value", *DELIVERY_VALUES, reason),
            RAW_DELIVERIES,
        )
        merged = merge_by_key(
            target,
            latest_per_order(filter_accepted(validated), *_CORRECTABLE_COLUMNS),
            "order_id",
            _CORRECTABLE_COLUMNS,
        )
        rejected = union_all(
            [select_rejected(validated), stored_without_order_id(history)]
        )
        current, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: transaction.replace(CURRENT_DELIVERIES, merged),
                lambda: transaction.replace(CURRENT_DELIVERIES.quarantine, rejected),
            ],
        )
    return current


def stored_without_order_id(deliveries: DataFrame) -> DataFrame:
    """Return typed deliveries with a null `order_id`, which no correction can match, in the quarantine schema."""
    return to_payload(deliveries.filter(F.isnull("order_id"))).select(
        "id",
        F.lit(f"stored_{NO_ORDER_ID}").alias("reason"),
        F.col("payload").alias("workflow_value"),
    )


def hold_orphan_deliveries(warehouse: Warehouse) -> None:
    """Overwrite `HELD_DELIVERIES` with valid raw deliveries that have an unknown courier and were never released."""
    with warehouse.transaction() as transaction:
        transaction.create_missing(RELEASED_DELIVERIES)
        couriers = validate_couriers(transaction.read(RAW_COURIERS))
        orphans = check_foreign_key(
            parse_valid_deliveries(transaction.read(RAW_DELIVERIES)),
            couriers,
            "courier_id",
        )
        transaction.replace(
            HELD_DELIVERIES,
            orphans.join(transaction.read(RELEASED_DELIVERIES), "id", "left_anti"),
        )


def replay_held_deliveries(warehouse: Warehouse, courier_pages: DataFrame) -> DataFrame:
    """Move held deliveries to `RELEASED_DELIVERIES` if their courier appears in `courier_pages`.

    Returns every delivery that was ever held, with a `released` flag and the time its courier was first listed.
    To pay released deliveries before a detail load ingests them, add that table to the ledger jobs' `priced` tables.
    """
    first_seen = (
        extract_courier_listings(courier_pages)
        .groupBy("courier_id")
        .agg(F.min("fetched_at").alias("released_at"))
    )
    is_released = F.col("released_at").isNotNull()
    with warehouse.transaction() as transaction:
        joined = Lookup.of(first_seen, "courier_id").join_to(
            transaction.read(HELD_DELIVERIES)
        )
        transaction.append(RELEASED_DELIVERIES, joined.filter(is_released))
        transaction.replace(HELD_DELIVERIES, joined.filter(~is_released))
    snapshot = warehouse.snapshot()
    held_and_released = union_all(
        [snapshot.read(RELEASED_DELIVERIES), snapshot.read(HELD_DELIVERIES)]
    )
    return held_and_released.withColumn("released", is_released)


def rebuild_name_history(warehouse: Warehouse, courier_pages: DataFrame) -> DataFrame:
    """Rebuild and return `COURIER_NAME_HISTORY`, with one SCD Type 2 row per run of listings with the same name."""
    listings = materialize(extract_courier_listings(deduplicate_pages(courier_pages)))
    is_new_version = F.isnull("before") | ~F.col("before.couriers_name").eqNullSafe(
        F.col("couriers_name")
    )
    versioned_listings = (
        OrderedGroups.of(listings, ["courier_id"], LISTING_ORDER)
        .with_previous("before", ["couriers_name"])
        .with_running_total("version_no", is_new_version.cast("int"))
    )
    versions = materialize(
        versioned_listings.rows.groupBy(
            "courier_id", "version_no", "couriers_name"
        ).agg(
            F.min("fetched_at").alias("valid_from"),
            F.count_distinct("fetch_id").alias("fetch_count"),
        )
    )
    next_versions = versions.select(
        "courier_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
    )
    with warehouse.transaction() as transaction:
        return transaction.replace(
            COURIER_NAME_HISTORY,
            versions.join(next_versions, ["courier_id", "version_no"], "left"),
        )
