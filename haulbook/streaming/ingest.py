"""Streaming jobs that ingest incoming pages into the raw layer and load raw payloads into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.operators.json_text import count_elements
from haulbook.operators.merge import merge_by_key
from haulbook.operators.paging import (
    PAGE_KEY,
    LISTING_ORDER,
    extract_courier_listings,
    explode_page_records,
)
from haulbook.operators.payloads import (
    DELIVERY_IDENTITY,
    IDENTITY_COLUMNS,
    distinct_deliveries,
    build_courier_lookup_from_raw,
    select_rejected,
    validate_deliveries,
)
from haulbook.operators.rows import latest_per_key, union_all
from haulbook.plans.detail import materialize_validated
from haulbook.session import run_concurrently
from haulbook.sources.sinks import append_if_absent, append_with_window
from haulbook.sources.warehouse import Snapshot, Transaction
from haulbook.streaming.landing import StreamSink
from haulbook.tables import (
    COURIERS,
    DELIVERY_PAGES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    TIME,
    Table,
)

QUARANTINED_PAGES = Table(
    "delivery_pages_quarantine", DELIVERY_PAGES.columns, layer="raw"
)
# Also stores the unrounded amounts, which are needed for deduplication.
LIVE_DELIVERIES = Table(
    "live_deliveries",
    {"id": "bigint", **IDENTITY_COLUMNS},
    serial=True,
    monthly_by="order_ts",
    indexed=True,
    layer="detail",
)
COURIERS_LAST_SEEN = Table(
    "courier_last_sightings",
    {
        **COURIERS.columns,
        "fetched_at": TIME,
        "fetch_id": "bigint",
        "page_offset": "bigint",
        "pos": "int",
    },
    layer="detail",
)


def ingest_incremental(
    pages: DataFrame, sink: StreamSink, full_month: bool = False
) -> StreamingQuery:
    """Append payloads from incoming delivery pages to the raw table, deduplicating against its full history.

    All JSON array pages are processed, with no page limit. Other responses go to `QUARANTINED_PAGES`, once each.
    """

    def ingest_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        payloads_df = (
            explode_page_records(batch_df)
            .groupBy("workflow_value")
            .agg(F.min("fetched_at").alias("requested_at"))
        )
        invalid_pages_df = count_elements(batch_df, "reply", "record_count").filter(
            F.isnull("record_count")
        )
        run_concurrently(
            transaction.spark,
            [
                lambda: append_with_window(
                    transaction, RAW_DELIVERIES, payloads_df, full_month
                ),
                lambda: append_if_absent(
                    transaction, QUARANTINED_PAGES, invalid_pages_df, PAGE_KEY
                ),
            ],
        )

    return sink.start([RAW_DELIVERIES, QUARANTINED_PAGES], pages, ingest_batch)


def stream_raw_to_detail(raw_deliveries: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Append deduplicated valid deliveries to `LIVE_DELIVERIES`, and rejected rows to its quarantine table.

    Couriers are validated against a snapshot of the raw courier table taken when the stream starts.
    """
    courier_lookup = build_courier_lookup_from_raw(sink.warehouse.read(RAW_COURIERS))

    def load_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        df = validate_deliveries(batch_df, courier_lookup).select(
            "id", "workflow_value", "reason", *DELIVERY_IDENTITY
        )
        validated_df = materialize_validated(df, RAW_DELIVERIES)
        deduplicated_df = distinct_deliveries(validated_df)
        run_concurrently(
            transaction.spark,
            [
                lambda: append_if_absent(
                    transaction, LIVE_DELIVERIES, deduplicated_df, DELIVERY_IDENTITY
                ),
                lambda: append_if_absent(
                    transaction,
                    LIVE_DELIVERIES.quarantine,
                    select_rejected(validated_df),
                    ["id"],
                ),
            ],
        )

    return sink.start(
        [LIVE_DELIVERIES, LIVE_DELIVERIES.quarantine], raw_deliveries, load_batch
    )


def stream_courier_upsert(courier_pages: DataFrame, sink: StreamSink) -> StreamingQuery:
    """Upsert each courier's latest listing into the courier table. Late-arriving pages never overwrite newer data.

    Every fetch lists nearly all couriers, so the whole table is rewritten.
    """

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        listings_df = union_all(
            [transaction.read(COURIERS_LAST_SEEN), extract_courier_listings(batch_df)]
        )
        latest_df = transaction.replace(
            COURIERS_LAST_SEEN, latest_per_key(listings_df, "courier_id", LISTING_ORDER)
        )
        transaction.replace(
            COURIERS,
            merge_by_key(
                transaction.read(COURIERS), latest_df, "courier_id", ["couriers_name"]
            ),
        )

    return sink.start([COURIERS_LAST_SEEN, COURIERS], courier_pages, merge_batch)


def couriers_last_seen(snapshot: Snapshot) -> DataFrame:
    """Return the courier table with `last_seen_at`, which is null for couriers that never appeared in the stream."""
    last_seen_df = snapshot.read(COURIERS_LAST_SEEN).select(
        "courier_id", F.col("fetched_at").alias("last_seen_at")
    )
    return snapshot.read(COURIERS).join(last_seen_df, "courier_id", "left")
