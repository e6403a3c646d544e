"""Ingestion jobs: import orders and load saved pages into the raw layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.money import int_div
from haulbook.operators.joins import Lookup, estimate_size_bytes
from haulbook.operators.ordering import OrderedGroups
from haulbook.operators.paging import (
    DEFAULT_PAGING,
    Paging,
    concat_pages,
    page_slots,
    summarise_saved_fetches,
    resolve_fetch_outcomes,
)
from haulbook.operators.rows import union_all
from haulbook.session import run_concurrently
from haulbook.sources.documents import scan_documents
from haulbook.sources.scratch import materialize_and_measure
from haulbook.sources.sinks import (
    append_if_absent,
    append_with_window,
    full_refresh,
    upsert,
)
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.tables import ORDERS, TIME, Feed, Table

log = logging.getLogger(__name__)

# `loaded_in` is the warehouse version in which a fetch was last replayed.
FETCH_LOG = Table(
    "fetch_log",
    {
        "feed": "string",
        "fetch_id": "bigint",
        "started_at": TIME,
        "page_size": "int",
        "pages_saved": "bigint",
        "page_budget": "bigint",
        "outcome": "string",
        "pages_read": "bigint",
        "last_offset": "bigint",
        "loaded_in": "bigint",
    },
    layer="raw",
)
MALFORMED_ORDERS = Table("malformed_order_docs", {"file": "string", "line": "string"})

_WARNING_TEMPLATES = {
    "capped": "%s fetch %d may have lost records: its last allowed page, at offset %d, is full",
    "missing_page": "%s fetch %d is void: the page at offset %d is missing",
    "bad_reply": "%s fetch %d is void: the reply at offset %d is not a JSON array",
}


def import_orders(warehouse: Warehouse, export_folder: str) -> None:
    """Overwrite the order table from an order store export. Malformed lines go to `MALFORMED_ORDERS`."""
    with warehouse.transaction() as transaction:
        scan = scan_documents(warehouse.spark, export_folder)
        full_refresh(transaction, ORDERS, scan.orders)
        transaction.replace(MALFORMED_ORDERS, scan.malformed)


def load_raw(
    warehouse: Warehouse,
    pages: Mapping[Feed, DataFrame],
    orders: DataFrame | None,
    fetch_id: int | None = None,
    paging: Paging = DEFAULT_PAGING,
) -> DataFrame:
    """Append new payloads from one fetch (all fetches by default) and return them with their `feed`.

    Ids increase in arrival order, and a delivery keeps the window of its first arrival. The raw tables and the
    fetch log are committed atomically, so retries and reruns are idempotent. A logged fetch's responses
    are reprocessed only if it has new pages or its page budget has changed.
    `orders` determines the page budget of delivery fetches and is required only when `paging.limited` is set.
    """
    if orders is None and paging.limited and any(feed.windowed for feed in pages):
        raise ValueError("a load with page limits needs the orders")
    if fetch_id is not None:
        pages = {
            feed: df.filter(F.col("fetch_id") == fetch_id) for feed, df in pages.items()
        }
    with warehouse.transaction() as transaction:
        transaction.create_missing(*(feed.raw for feed in pages))
        load_tasks = (
            partial(_load_feed, transaction, feed, df, orders, paging)
            for feed, df in pages.items()
        )
        appended, fetches = zip(
            *run_concurrently(warehouse.spark, load_tasks), strict=True
        )
        report_fetches(transaction, union_all(fetches), paging)
    return union_all(appended)


def report_fetches(
    transaction: Transaction, fetches: DataFrame, paging: Paging
) -> None:
    """Upsert resolved fetch outcomes, each with its `feed`, into `FETCH_LOG`.

    Logs one warning per feed and unsuccessful outcome, with the latest affected fetch and the total count.
    """
    audit_columns = {
        "page_size": F.lit(paging.page_size),
        "loaded_in": F.lit(transaction.version),
    }
    entries = fetches.withColumns(audit_columns).select(*FETCH_LOG.columns)
    upsert(transaction, FETCH_LOG, entries, ["feed", "fetch_id"])
    latest = F.max(F.struct("started_at", "fetch_id", "last_offset")).dropFields(
        "started_at"
    )
    incomplete = (
        entries.filter(F.col("outcome") != "complete")
        .groupBy("feed", "outcome")
        .agg(latest, F.count("*"))
    )
    for feed, outcome, fetch, count in sorted(incomplete.collect()):
        message = (
            _WARNING_TEMPLATES[outcome]
            + "; all %d that ended this way are listed in %s"
        )
        log.warning(
            message, feed, *fetch, count, ", ".join(transaction.paths(FETCH_LOG))
        )


def _load_feed(
    transaction: Transaction,
    feed: Feed,
    pages: DataFrame,
    orders: DataFrame | None,
    paging: Paging,
) -> tuple[DataFrame, DataFrame]:
    """Append one feed's new payloads. Returns the appended rows and replayed fetches, both with a `feed` column."""
    feed_column = F.lit(feed.name).alias("feed")
    budget_orders = orders if feed.windowed else None
    pages = _select_pages_to_replay(transaction, feed, pages, budget_orders, paging)
    outcomes = resolve_fetch_outcomes(page_slots(pages, paging), budget_orders, paging)
    fetch_lookup = Lookup.of(
        _allocate_sequence_ranges(outcomes.select(feed_column, "*")), "fetch_id"
    )
    page_index = int_div(F.col("page_offset"), paging.page_size)
    sequence_number = (
        F.col("first_number") + page_index * F.col("longest_page") + F.col("pos")
    )
    payloads = (
        concat_pages(pages, fetch_lookup, paging)
        .groupBy("workflow_value")
        .agg(
            F.min(sequence_number).alias("arrival"),
            F.min("started_at").alias("requested_at"),
        )
        .withColumn("id", transaction.last_id(feed.raw) + F.col("arrival"))
    )
    if feed.windowed:
        appended = append_with_window(
            transaction, feed.raw, payloads, paging.full_month
        )
    else:
        appended = append_if_absent(transaction, feed.raw, payloads, ["workflow_value"])
    return appended.select(feed_column, "*"), fetch_lookup.table


def _select_pages_to_replay(
    transaction: Transaction,
    feed: Feed,
    pages: DataFrame,
    orders: DataFrame | None,
    paging: Paging,
) -> DataFrame:
    """Filter out already loaded, unchanged fetches. The remaining `fetch_id` range is pushed down to the file scan."""
    if not transaction.has(FETCH_LOG):
        return pages
    loaded = transaction.read(FETCH_LOG).filter(
        (F.col("feed") == feed.name)
        & (F.col("page_size") == paging.page_size)
        & (F.col("loaded_in") >= transaction.entry(feed.raw).replaced_in)
    )
    saved_fetches = summarise_saved_fetches(pages, orders, paging)
    loaded = loaded.select(F.struct(*saved_fetches.columns).alias("replayed"))
    pending = saved_fetches.join(
        loaded, F.struct(*saved_fetches.columns) == F.col("replayed"), "left_anti"
    )
    pending, metrics = materialize_and_measure(
        pending,
        first=F.min("fetch_id"),
        last=F.max("fetch_id"),
        size=estimate_size_bytes(pending),
    )
    page_counts = pending.select("fetch_id", F.col("pages_saved").alias("count"))
    pages_in_range = pages.filter(
        F.col("fetch_id").between(metrics["first"], metrics["last"])
    )
    fetch_lookup = Lookup(
        pending.select("fetch_id"), "fetch_id", metrics["size"], page_counts
    )
    return fetch_lookup.join_to(pages_in_range, "left_semi", spread_by="page_offset")


def _allocate_sequence_ranges(fetches: DataFrame) -> DataFrame:
    """Allocate each fetch a range of sequence numbers starting at `first_number`, large enough for all its records.

    Only the fetches are sorted. A record's sequence number is derived from its position within its fetch.
    """
    range_size = F.col("pages_read") * F.zeroifnull("longest_page")
    ordered = OrderedGroups.of(
        fetches, ["feed"], ["started_at", "fetch_id"]
    ).with_running_total("last_number", range_size)
    return ordered.rows.withColumn(
        "first_number", F.col("last_number") - range_size + 1
    )
