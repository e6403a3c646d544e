"""Service polling jobs: a single fetch, a fetch and ingest with retries, and a monthly backfill.

Polling has no page limit. Each feed is read up to its first partial page, and an error is raised if that fails.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.periods import wall_clock
from haulbook.operators.paging import (
    DEFAULT_PAGING,
    Paging,
    page_slots,
    resolve_fetch_outcomes,
)
from haulbook.operators.rows import union_all
from haulbook.plans.end_to_end import raw_to_ledger
from haulbook.plans.ingest import load_raw
from haulbook.session import run_concurrently
from haulbook.sources.scratch import materialize
from haulbook.sources.service import FeedRequest, Service
from haulbook.sources.warehouse import Snapshot, Transaction, Warehouse
from haulbook.tables import DELIVERY_FEED, DELIVERY_PAGES, FEEDS, Feed, Table
from haulbook.tariff import STANDARD_TARIFF, Tariff

log = logging.getLogger(__name__)

# Responses from failed polls are stored separately so that a retry can reuse the same fetch id.
FAILED_POLLS = Table(
    "failed_polls", {"feed": "string", "failed_in": "bigint", **DELIVERY_PAGES.columns}
)


class PollFailed(RuntimeError):
    """Raised when feeds could not be read completely. `offsets` maps each failed feed to its failing offset."""

    def __init__(self, fetch_id: int, offsets: Mapping[str, int]) -> None:
        self.offsets = dict(offsets)
        details = ", ".join(
            f"{feed} at offset {offset}" for feed, offset in offsets.items()
        )
        super().__init__(f"fetch {fetch_id} got no JSON array for {details}")


def fetch_feeds(
    warehouse: Warehouse,
    service: Service,
    fetch_id: int,
    started_at: datetime,
    paging: Paging = DEFAULT_PAGING,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Poll both list feeds and the deliveries for the month before `started_at`, and save every response.

    Fully read feeds are written to their page tables. Responses from failed feeds go to `FAILED_POLLS`, and then
    `PollFailed` is raised. Fetch ids must increase; reusing the last id retries the failed feeds from offset 0.
    All pages are timestamped with `started_at`, so the raw load derives the same window that was requested.
    """
    with warehouse.transaction() as transaction:
        pending = [
            feed for feed in feeds if not _is_fetched(transaction, feed, fetch_id)
        ]
        poll_tasks = (
            partial(
                _poll_feed, transaction, service, feed, fetch_id, started_at, paging
            )
            for feed in pending
        )
        failures = {
            feed.name: failure
            for feed, failure in zip(
                pending, run_concurrently(warehouse.spark, poll_tasks)
            )
            if failure
        }
        for name, (_, pages) in failures.items():
            audit_columns = {
                "feed": F.lit(name),
                "failed_in": F.lit(transaction.version),
            }
            transaction.append(FAILED_POLLS, pages.withColumns(audit_columns))
    if failures:
        raise PollFailed(
            fetch_id, {name: offset for name, (offset, _) in failures.items()}
        )


def poll_and_ingest(
    warehouse: Warehouse,
    connect: Callable[[], Service],
    fetch_id: int,
    started_at: datetime,
    retries: int = 2,
    paging: Paging = DEFAULT_PAGING,
) -> DataFrame:
    """Fetch all feeds into the raw layer, and return the appended rows with their `feed` and `attempt`.

    Each attempt reconnects, polls the pending feeds, and ingests those that were read completely.
    If any feed still fails after `retries` retries, the last `PollFailed` is raised. Ingested data is kept.
    """
    if retries < 0:
        raise ValueError("the number of retries cannot be negative")
    pending, ingested = list(FEEDS), []
    for attempt in range(1, retries + 2):
        try:
            fetch_feeds(warehouse, connect(), fetch_id, started_at, paging, pending)
        except PollFailed as error:
            log.error("attempt %d of %d: %s", attempt, retries + 1, error)
            last_error = error
        if fetched := [
            feed
            for feed in pending
            if _is_fetched(warehouse.snapshot(), feed, fetch_id)
        ]:
            ingested.append(
                _ingest_saved_pages(warehouse, fetched, fetch_id, paging).withColumn(
                    "attempt", F.lit(attempt)
                )
            )
        if not (pending := [feed for feed in pending if feed not in fetched]):
            return union_all(ingested)
    raise last_error


def backfill_months(
    warehouse: Warehouse,
    service: Service,
    first_month: date,
    as_of: datetime,
    page_size: int = DEFAULT_PAGING.page_size,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Ingest both list feeds and every full month from `first_month` up to `as_of`, and return the rebuilt ledger.

    Each month is a separate fetch, timestamped as if it ran when the month ended, with ids continuing from the
    last saved fetch. The detail tables and ledger are rebuilt after all are ingested. Reruns add no duplicate records.
    """
    paging = Paging(page_size, full_month=True)
    first_id = _last_fetch_id(warehouse.snapshot()) + 1
    fetch_months = range(
        first_month.year * 12 + first_month.month, as_of.year * 12 + as_of.month
    )
    if not fetch_months:
        raise ValueError(
            "the first month must have ended before the date of the backfill"
        )
    fetch_feeds(
        warehouse,
        service,
        first_id,
        as_of,
        paging,
        [feed for feed in FEEDS if not feed.windowed],
    )
    for fetch_id, month in enumerate(fetch_months, start=first_id):
        fetch_feeds(
            warehouse,
            service,
            fetch_id,
            datetime(month // 12, month % 12 + 1, 1),
            paging,
            [DELIVERY_FEED],
        )
    _ingest_saved_pages(warehouse, FEEDS, first_id, paging)
    return raw_to_ledger(warehouse, tariff=tariff)


def build_feed_request(
    feed: Feed, started_at: datetime, paging: Paging = DEFAULT_PAGING
) -> FeedRequest:
    """Build a feed's request. The service's window bounds are inclusive, so a full month ends just before the next."""
    if not feed.windowed:
        return FeedRequest(feed.name, paging.page_size)
    month_start = datetime(started_at.year, started_at.month, 1)
    previous_month_end = month_start - timedelta(days=1)
    window_end = (
        month_start - timedelta.resolution if paging.full_month else previous_month_end
    )
    return FeedRequest(
        feed.name, paging.page_size, (previous_month_end.replace(day=1), window_end)
    )


def _poll_feed(
    transaction: Transaction,
    service: Service,
    feed: Feed,
    fetch_id: int,
    started_at: datetime,
    paging: Paging,
) -> tuple[int, DataFrame] | None:
    """Poll a feed and save its pages if the fetch is complete. Otherwise return the failing offset and the pages."""
    audit_columns = {"fetch_id": F.lit(fetch_id), "fetched_at": wall_clock(started_at)}
    pages = materialize(
        service(build_feed_request(feed, started_at, paging)).withColumns(audit_columns)
    )
    result = resolve_fetch_outcomes(
        page_slots(pages, paging), None, replace(paging, limited=False)
    ).first()
    if not result or result.outcome != "complete":
        return result.last_offset if result else 0, pages
    transaction.append(feed.pages, pages)
    transaction.marks[_fetch_marker_key(feed)] = fetch_id
    return None


def _ingest_saved_pages(
    warehouse: Warehouse, feeds: Sequence[Feed], first_id: int, paging: Paging
) -> DataFrame:
    pages = {
        feed: warehouse.read(feed.pages).filter(F.col("fetch_id") >= first_id)
        for feed in feeds
    }
    return load_raw(warehouse, pages, None, paging=replace(paging, limited=False))


def _is_fetched(snapshot: Snapshot, feed: Feed, fetch_id: int) -> bool:
    last_id = snapshot.marks.get(_fetch_marker_key(feed))
    if last_id is not None and fetch_id < last_id:
        raise ValueError(
            f"fetch {fetch_id} comes too late: fetch {last_id} of {feed.name} is already saved"
        )
    return fetch_id == last_id


def _fetch_marker_key(feed: Feed) -> str:
    return f"{feed.pages.name} fetch"


def _last_fetch_id(snapshot: Snapshot) -> int:
    fetch_id_dfs = [
        snapshot.read(feed.pages).select("fetch_id")
        for feed in FEEDS
        if snapshot.has(feed.pages)
    ]
    return (
        union_all(fetch_id_dfs).agg(F.zeroifnull(F.max("fetch_id"))).first()[0]
        if fetch_id_dfs
        else 0
    )
