"""Queries that parse and validate raw payloads and load the typed detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators import integrity, payloads
from haulbook.operators.payloads import DELIVERY_VALUES
from haulbook.operators.rows import union_all
from haulbook.plans import corrections, detail, ingest
from haulbook.queries.trial import (
    union_feed_reports,
    create_sandbox_warehouse,
    with_stored_id,
)
from haulbook.reports import quality, raw_layer
from haulbook.sources.inputs import scan_table
from haulbook.tables import (
    COURIERS,
    COURIER_FEED,
    COURIER_PAGES,
    DELIVERIES,
    DELIVERY_FEED,
    LAYERS,
    ORDERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    RAW_RESTAURANTS,
    RESTAURANTS,
    RESTAURANT_FEED,
)


def build_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three detail tables from the raw layer and return the deliveries."""
    warehouse = create_sandbox_warehouse(spark, folder, *LAYERS["raw"])
    detail.build_detail(warehouse)
    return warehouse.read(DELIVERIES)


def build_detail_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt an all-or-nothing rebuild of the published tables and return the violations per rule."""
    return detail.build_detail_strict(
        create_sandbox_warehouse(spark, folder, *LAYERS["raw"], COURIERS, DELIVERIES)
    )


def append_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Append the raw rows to the existing detail tables and return the updated delivery table."""
    warehouse = create_sandbox_warehouse(
        spark, folder, RAW_COURIERS, RAW_DELIVERIES, COURIERS, DELIVERIES
    )
    snapshot_before = warehouse.snapshot()
    detail.append_detail(warehouse)
    return with_stored_id(warehouse, DELIVERIES, snapshot_before).select(
        "id", "stored_id", *DELIVERY_VALUES
    )


def append_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the restaurant table after two append loads, ingesting the saved restaurant pages between them."""
    warehouse = create_sandbox_warehouse(spark, folder, RAW_RESTAURANTS)
    detail.append_detail(warehouse)
    load_no = F.when(
        F.col("id") <= warehouse.snapshot().last_id(RESTAURANTS), 1
    ).otherwise(2)
    ingest.load_raw(
        warehouse,
        {RESTAURANT_FEED: scan_table(spark, folder, RESTAURANT_FEED.pages)},
        orders=None,
    )
    detail.append_detail(warehouse)
    return warehouse.read(RESTAURANTS).select(
        "id", load_no.alias("load_no"), "rest_name"
    )


def parse_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each raw delivery into typed columns and list the fields that failed to parse."""
    parsed = payloads.parse_deliveries(scan_table(spark, folder, RAW_DELIVERIES))
    return parsed.select("id", *DELIVERY_VALUES, "bad_fields")


def distinct_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and return the restaurant table, with one row and surrogate key per distinct name."""
    return detail.rebuild_restaurants(
        create_sandbox_warehouse(spark, folder, RAW_RESTAURANTS)
    )


def distinct_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (id, name) pairs in the raw courier table."""
    return payloads.distinct_couriers(_read_validated_couriers(spark, folder)).drop(
        "first_id", "last_id"
    )


def distinct_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated deliveries that a rebuild would load, without writing any table."""
    return payloads.distinct_deliveries(
        _read_validated_deliveries(spark, folder)
    ).select(*DELIVERY_VALUES)


def refused_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw rows from all feeds that a rebuild would reject, each with the first rule it violates."""
    validated_by_feed = {
        DELIVERY_FEED: _read_validated_deliveries(spark, folder),
        COURIER_FEED: _read_validated_couriers(spark, folder),
        RESTAURANT_FEED: payloads.validate_restaurants(
            scan_table(spark, folder, RAW_RESTAURANTS)
        ),
    }
    return union_feed_reports(
        spark, lambda feed: payloads.select_rejected(validated_by_feed[feed])
    )


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find raw courier ids that would violate the courier table's primary key."""
    return integrity.find_courier_key_conflicts(
        payloads.distinct_couriers(_read_validated_couriers(spark, folder))
    )


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Find parseable raw deliveries whose courier is missing from the raw courier list."""
    deliveries = payloads.parse_readable_deliveries(
        scan_table(spark, folder, RAW_DELIVERIES)
    )
    orphans = integrity.check_foreign_key(
        deliveries, _read_validated_couriers(spark, folder), "courier_id"
    )
    return orphans.select("id", "order_id", "courier_id", "sum_delivery")


def unknown_courier_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy-match unknown courier ids, whose deliveries go unpaid, to listed couriers to find possible typos."""
    return raw_layer.unknown_courier_matches(
        scan_table(spark, folder, RAW_DELIVERIES),
        scan_table(spark, folder, RAW_COURIERS),
    )


def check_value_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return every violation of the amount, tip and rating rules among parseable raw deliveries."""
    deliveries = payloads.parse_readable_deliveries(
        scan_table(spark, folder, RAW_DELIVERIES)
    )
    return integrity.check_value_rules(deliveries).select(
        "id", "rule_name", "order_id", "bad_value"
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each load window's raw deliveries with their outcomes in a rebuild."""
    return raw_layer.layer_reconciliation(
        scan_table(spark, folder, RAW_DELIVERIES),
        scan_table(spark, folder, RAW_COURIERS),
    )


def volume_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find days with abnormally low row counts in the orders, raw deliveries or stored deliveries."""
    inputs_by_table = {
        ORDERS: (scan_table(spark, folder, ORDERS), "order_date"),
        RAW_DELIVERIES: (
            payloads.parse_readable_deliveries(
                scan_table(spark, folder, RAW_DELIVERIES)
            ),
            "order_ts",
        ),
        DELIVERIES: (scan_table(spark, folder, DELIVERIES), "order_ts"),
    }
    return union_all(
        quality.volume_gaps(df, time_col).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, (df, time_col) in inputs_by_table.items()
    )


def lookalike_names(spark: SparkSession, folder: str) -> DataFrame:
    """Find possible duplicate couriers and restaurants, where several ids share spelling variants of a name."""
    list_feeds = [COURIER_FEED, RESTAURANT_FEED]
    return union_feed_reports(
        spark,
        lambda feed: quality.lookalike_names(scan_table(spark, folder, feed.raw)),
        list_feeds,
    )


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Find late-arriving deliveries, which were ingested after their month ended and so reopen a settlement."""
    return raw_layer.late_deliveries(scan_table(spark, folder, RAW_DELIVERIES))


def delivery_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the changes between successive versions of each re-sent order."""
    return raw_layer.delivery_change_log(scan_table(spark, folder, RAW_DELIVERIES))


def upsert_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the raw couriers into the courier table and return the outcome for each."""
    return corrections.upsert_couriers(
        create_sandbox_warehouse(spark, folder, RAW_COURIERS, COURIERS)
    )


def merge_delivery_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge stored and re-sent orders and return the latest valid version of each."""
    return corrections.merge_delivery_corrections(
        create_sandbox_warehouse(spark, folder, RAW_DELIVERIES, DELIVERIES)
    )


def replay_held_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine deliveries with unknown couriers, then release those whose courier is in the saved list pages."""
    warehouse = create_sandbox_warehouse(spark, folder, RAW_COURIERS, RAW_DELIVERIES)
    corrections.hold_orphan_deliveries(warehouse)
    replayed = corrections.replay_held_deliveries(
        warehouse, scan_table(spark, folder, COURIER_PAGES)
    )
    return replayed.select(
        "id", "order_id", "courier_id", "sum_delivery", "released", "released_at"
    )


def courier_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each courier's name history from successive fetches of the courier list."""
    return corrections.rebuild_name_history(
        create_sandbox_warehouse(spark, folder),
        scan_table(spark, folder, COURIER_PAGES),
    )


def _read_validated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    courier_lookup = payloads.build_courier_lookup_from_raw(
        scan_table(spark, folder, RAW_COURIERS)
    )
    return payloads.validate_deliveries(
        scan_table(spark, folder, RAW_DELIVERIES), courier_lookup
    )


def _read_validated_couriers(spark: SparkSession, folder: str) -> DataFrame:
    return payloads.validate_couriers(scan_table(spark, folder, RAW_COURIERS))
