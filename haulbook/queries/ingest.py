"""Queries that ingest saved API responses into the raw layer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators import integrity, paging, payloads
from haulbook.operators.json_text import count_elements, extract_fields
from haulbook.operators.ordering import paginate
from haulbook.operators.paging import DEFAULT_PAGING, PagedScan, Paging
from haulbook.plans import ingest, polling
from haulbook.plans.ledger import PAYMENT_DAY
from haulbook.queries.trial import union_feed_reports, create_sandbox_warehouse
from haulbook.reports import fetches, raw_layer
from haulbook.sources.inputs import scan_table
from haulbook.sources.recorded_service import RecordedService
from haulbook.tables import (
    COURIER_FEED,
    DELIVERIES,
    DELIVERY_FEED,
    FEEDS,
    LAYERS,
    ORDERS,
    RESTAURANT_FEED,
    SERVICE_RECORDS,
    Feed,
)


def fetch_live_feeds(
    spark: SparkSession, folder: str, as_of: datetime = datetime(2024, 4, 12, 9)
) -> DataFrame:
    """Poll the recorded service in its state at `as_of` and return every saved response with its record count.

    `beyond_page_limit` flags pages that a page-limited load would not reach, e.g. when order documents are missing.
    """
    warehouse = create_sandbox_warehouse(spark, folder)
    orders = scan_table(spark, folder, ORDERS)
    polling.fetch_feeds(
        warehouse,
        RecordedService(scan_table(spark, folder, SERVICE_RECORDS), as_of),
        1,
        as_of,
    )

    def summarize_responses(feed: Feed) -> DataFrame:
        pages = warehouse.read(feed.pages)
        page_budget = (
            paging.summarise_saved_fetches(pages, orders if feed.windowed else None)
            .first()
            .page_budget
        )
        is_beyond_limit = F.col("page_offset") >= page_budget * DEFAULT_PAGING.page_size
        return count_elements(pages, "reply", "record_count").withColumn(
            "beyond_page_limit", is_beyond_limit
        )

    return union_feed_reports(spark, summarize_responses)


def load_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all saved fetches and return the payloads that were appended to the raw tables."""
    pages_by_feed = {feed: scan_table(spark, folder, feed.pages) for feed in FEEDS}
    return ingest.load_raw(
        create_sandbox_warehouse(spark, folder, *LAYERS["raw"]),
        pages_by_feed,
        scan_table(spark, folder, ORDERS),
    )


def scan_paged_list(
    spark: SparkSession,
    folder: str,
    page_size: int = DEFAULT_PAGING.page_size,
    max_pages: int = DEFAULT_PAGING.max_list_pages,
) -> DataFrame:
    """Return the id and name of every record read by the courier and restaurant list fetches."""
    limits = Paging(page_size, max_pages)

    def read_list_entries(feed: Feed) -> DataFrame:
        scan = paging.scan_paged_list(scan_table(spark, folder, feed.pages), limits)
        _report_feed_fetches(spark, folder, feed, scan, limits)
        entries = payloads.parse_list_entries(scan.records, "record_id", "record_name")
        return entries.select(*paging.PAGE_KEY, "pos", "record_id", "record_name")

    return union_feed_reports(spark, read_list_entries, [COURIER_FEED, RESTAURANT_FEED])


def scan_paged_window(
    spark: SparkSession, folder: str, page_size: int = DEFAULT_PAGING.page_size
) -> DataFrame:
    """Return every delivery record read within its fetch's page budget, with the requested date window."""
    limits = Paging(page_size)
    pages = scan_table(spark, folder, DELIVERY_FEED.pages)
    orders = scan_table(spark, folder, ORDERS)
    scan = paging.scan_paged_window(pages, orders, limits)
    _report_feed_fetches(spark, folder, DELIVERY_FEED, scan, limits)
    return extract_fields(
        scan.records, "workflow_value", ["order_id", "order_ts", "courier_id"]
    ).select(*paging.PAGE_KEY, "pos", "from_date", "to_date", "fields.*")


def count_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the load window, order count and page budget for the payment run after each month with orders."""
    as_of = F.date_add(F.add_months("order_month", 1), PAYMENT_DAY - 1).alias("as_of")
    return paging.count_in_window(scan_table(spark, folder, ORDERS)).select(
        as_of,
        "from_date",
        "to_date",
        "orders_in_window",
        "orders_in_month",
        "page_budget",
    )


def fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the stop reason and number of unread saved records for each fetch of each feed."""
    orders = scan_table(spark, folder, ORDERS)

    def audit_feed(feed: Feed) -> DataFrame:
        return fetches.fetch_audit(
            scan_table(spark, folder, feed.pages), orders if feed.windowed else None
        )

    return union_feed_reports(spark, audit_feed)


def fetch_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that the service added, updated or removed between two fetches of the same month."""
    return fetches.fetch_differences(
        scan_table(spark, folder, DELIVERY_FEED.pages),
        scan_table(spark, folder, ORDERS),
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find payloads that would be duplicated in a raw table if all saved records were appended unchecked."""

    def find_duplicates(feed: Feed) -> DataFrame:
        incoming = paging.explode_page_records(
            paging.deduplicate_pages(scan_table(spark, folder, feed.pages))
        )
        return integrity.check_unique(
            scan_table(spark, folder, feed.raw), incoming, "workflow_value"
        )

    return union_feed_reports(spark, find_duplicates)


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw payload keys by JSON type and frequency to detect schema drift."""
    return union_feed_reports(
        spark,
        lambda feed: raw_layer.payload_key_profile(scan_table(spark, folder, feed.raw)),
    )


def ordered_page(
    spark: SparkSession, folder: str, sort_column: str = "order_ts", page_size: int = 50
) -> DataFrame:
    """Sort all deliveries and split them into stable, offset-based pages."""
    pages = paginate(scan_table(spark, folder, DELIVERIES), sort_column, page_size)
    return pages.withColumnsRenamed(
        {"first_value": "first_ts", "last_value": "last_ts"}
    )


def to_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each typed delivery to the raw layer's JSON format for export or replay."""
    return payloads.to_payload(scan_table(spark, folder, DELIVERIES))


def _report_feed_fetches(
    spark: SparkSession, folder: str, feed: Feed, scan: PagedScan, limits: Paging
) -> None:
    with create_sandbox_warehouse(spark, folder).transaction() as transaction:
        ingest.report_fetches(
            transaction, scan.fetches.withColumn("feed", F.lit(feed.name)), limits
        )
