"""Upsert incoming raw payloads into the delivery table, keeping the latest valid version of each order.

The ledger and the payment run read this table, so corrected orders are paid only once and orders released from
quarantine are not missed. The latest version is the one with the highest raw id, regardless of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.operators.joins import Lookup
from haulbook.operators.paging import LISTING_ORDER, extract_courier_listings
from haulbook.operators.payloads import (
    DELIVERY_VALUES,
    UNKNOWN_COURIER,
    filter_accepted,
    build_courier_lookup,
    latest_couriers,
    select_rejected,
    validate_couriers,
    validate_deliveries,
)
from haulbook.operators.rows import conform_to_schema, latest_per_key, union_all
from haulbook.plans.corrections import NO_ORDER_ID, stored_without_order_id
from haulbook.plans.detail import materialize_validated
from haulbook.session import run_concurrently
from haulbook.sources.scratch import materialize
from haulbook.sources.sinks import append_if_absent, upsert_anywhere
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.streaming.landing import StreamSink
from haulbook.tables import COURIERS, DELIVERIES, RAW_COURIERS, RAW_DELIVERIES, Table

# Tracks every raw row merged into the delivery table. Orders with no entry still have their original values.
MERGED_VERSIONS = Table(
    "merged_versions", {"order_id": "string", "raw_id": "bigint"}, layer="detail"
)
QUARANTINED_CORRECTIONS = MERGED_VERSIONS.quarantine
_HISTORY_DEDUPLICATED_MARKER = f"{MERGED_VERSIONS.name} history reduced in"


def stream_corrections(raw_deliveries: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Merge each batch's valid deliveries into the delivery table, and their couriers into the courier table.

    Deliveries go to `QUARANTINED_CORRECTIONS` if they are invalid, have no order id, or their courier is in neither
    `COURIERS` nor `RAW_COURIERS`. The first run also deduplicates existing deliveries to the latest row per order.
    From then on no other job may load the delivery table, until the detail layer is reset.
    """
    if _HISTORY_DEDUPLICATED_MARKER not in sink.warehouse.snapshot().marks:
        with sink.warehouse.transaction() as setup:
            setup.create_missing(DELIVERIES)
            history_df = setup.read(DELIVERIES)
            setup.append(QUARANTINED_CORRECTIONS, stored_without_order_id(history_df))
            setup.replace(DELIVERIES, latest_per_key(history_df, "order_id"))
            setup.marks[_HISTORY_DEDUPLICATED_MARKER] = setup.version

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        listings_df = latest_couriers(validate_couriers(transaction.read(RAW_COURIERS)))
        append_if_absent(
            transaction,
            QUARANTINED_CORRECTIONS,
            _merge_raw_deliveries(transaction, batch_df, listings_df),
            ["id", "reason"],
        )

    return sink.start(
        [MERGED_VERSIONS, COURIERS, RAW_COURIERS], raw_deliveries, merge_batch
    )


def release_held_deliveries(warehouse: Warehouse, courier_pages: DataFrame) -> None:
    """Merge quarantined deliveries whose courier is in these pages, and remove them from `QUARANTINED_CORRECTIONS`."""
    listings_df = latest_per_key(
        extract_courier_listings(courier_pages), "courier_id", LISTING_ORDER
    )
    with warehouse.transaction() as transaction:
        quarantined_df = transaction.read(QUARANTINED_CORRECTIONS).filter(
            F.col("reason") == UNKNOWN_COURIER
        )
        transaction.replace_partitions(
            QUARANTINED_CORRECTIONS,
            _merge_raw_deliveries(transaction, quarantined_df, listings_df),
            [(UNKNOWN_COURIER,)],
        )


def _merge_raw_deliveries(
    transaction: Transaction, raw_df: DataFrame, listings_df: DataFrame
) -> DataFrame:
    """Upsert valid raw deliveries whose courier is in `COURIERS` or `listings_df`, and return the rejected rows."""
    couriers_df = transaction.read(COURIERS)
    new_couriers_df = materialize(
        listings_df.select(*COURIERS.columns).join(
            couriers_df, "courier_id", "left_anti"
        )
    )
    df = validate_deliveries(
        raw_df.select("id", "workflow_value"),
        build_courier_lookup(union_all([couriers_df, new_couriers_df])),
    )
    reason = F.coalesce(
        F.nullif("reason", F.lit(UNKNOWN_COURIER)),
        F.when(F.isnull("order_id"), NO_ORDER_ID),
        "reason",
    )
    df = df.select("id", "workflow_value", *DELIVERY_VALUES, reason.alias("reason"))
    validated_df = materialize_validated(df, RAW_DELIVERIES)
    latest_df = materialize(
        latest_per_key(
            filter_accepted(validated_df).select("id", *DELIVERY_VALUES), "order_id"
        )
    )
    merged_versions_df = Lookup.of(latest_df.select("order_id"), "order_id").filter(
        transaction.read(MERGED_VERSIONS)
    )
    updates_df = materialize(
        latest_df.join(
            merged_versions_df.groupBy("order_id").agg(
                F.max("raw_id").alias("merged_id")
            ),
            "order_id",
            "left",
        )
        .filter(F.isnull("merged_id") | (F.col("id") > F.col("merged_id")))
        .withColumnRenamed("id", "raw_id")
    )
    accepted_courier_ids_df = (
        filter_accepted(validated_df).select("courier_id").distinct()
    )
    run_concurrently(
        transaction.spark,
        [
            lambda: upsert_anywhere(
                transaction,
                DELIVERIES,
                conform_to_schema(updates_df, DELIVERIES.columns),
                "order_id",
            ),
            lambda: transaction.append(MERGED_VERSIONS, updates_df),
            lambda: transaction.append(
                COURIERS,
                new_couriers_df.join(
                    accepted_courier_ids_df, "courier_id", "left_semi"
                ),
            ),
        ],
    )
    return select_rejected(validated_df)
