"""Replay the stored responses of a paginated feed.

A fetch is one polling run. It reads offsets 0, 50, ... and stops at the first of these outcomes:

* `complete`: an array with fewer records than the page size. This page is still read;
* `capped`: the page budget is exhausted, so later records were never requested;
* `missing_page` or `bad_reply`: a page is missing or is not a JSON array. This fails the whole fetch.

Pagination is sequential, but a fetch's stopping point is just a minimum over its pages, so all pages of
all fetches are evaluated in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.money import int_div, ceil_div
from haulbook.functions.periods import (
    in_time_range,
    month_start,
    month_window,
    previous_month_window,
)
from haulbook.operators.joins import Lookup, broadcast_if_small
from haulbook.operators.json_text import count_elements, explode_elements
from haulbook.operators.payloads import filter_accepted, validate_couriers
from haulbook.operators.rows import first_matching_label

PAGE_KEY = ["fetch_id", "page_offset"]
LISTING_ORDER = ["fetched_at", "fetch_id", "page_offset", "pos"]


@dataclass(frozen=True)
class Paging:
    """Pagination settings. `full_month` extends the load window to include the month's last day.

    If `limited`, list feeds are capped at `max_list_pages` and delivery feeds at a budget based on the order count.
    """

    page_size: int = 50
    max_list_pages: int = 2000
    full_month: bool = False
    limited: bool = True

    def __post_init__(self) -> None:
        if self.page_size < 1 or self.max_list_pages < 1:
            raise ValueError("the page size and the page limit must be positive")

    def page_budget(self, order_count: Column) -> Column:
        """Return the number of pages needed for one delivery per order, plus one extra page."""
        return ceil_div(order_count, self.page_size) + 1

    def is_requested(self, offset: Column) -> Column:
        """Check whether a fetch could request this offset: a non-negative multiple of the page size."""
        return (offset >= 0) & (offset % self.page_size == 0)

    def was_read(self) -> Column:
        """Check whether the fetch read this page. Expects page rows joined to their fetch."""
        offset = F.col("page_offset")
        return self.is_requested(offset) & (
            offset < F.col("pages_read") * self.page_size
        )


DEFAULT_PAGING = Paging()


def count_in_window(orders: DataFrame, paging: Paging = DEFAULT_PAGING) -> DataFrame:
    """Return each `order_month`'s load window, the count of orders strictly inside it, and the page budget."""
    order_date = F.col("order_date")
    from_date, to_date = month_window("order_month", paging.full_month)
    return (
        orders.filter(order_date.isNotNull())
        .groupBy(month_start(order_date).alias("order_month"))
        .agg(
            F.count_if(
                in_time_range(order_date, *month_window(order_date, paging.full_month))
            ).alias("orders_in_window"),
            F.count("*").alias("orders_in_month"),
        )
        .withColumns(
            {
                "from_date": from_date,
                "to_date": to_date,
                "page_budget": paging.page_budget(F.col("orders_in_window")),
            }
        )
    )


def summarise_saved_fetches(
    pages: DataFrame, orders: DataFrame | None, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Return `pages_saved` and `page_budget` per fetch, as in `resolve_fetch_outcomes`, without reading responses."""
    fetches = pages.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.count_distinct("page_offset").alias("pages_saved"),
    )
    return _with_page_budget(fetches, orders, paging).select(
        "fetch_id", "pages_saved", "page_budget"
    )


def page_slots(pages: DataFrame, paging: Paging = DEFAULT_PAGING) -> DataFrame:
    """Return one narrow row per fetch and offset, with the page's `fetched_at` and `record_count`.

    Each saved page also emits slots for offset 0 and the next offset. A slot with no saved page has a
    null `fetched_at`, which exposes gaps without sorting a fetch's pages.
    """
    offset = F.col("page_offset")
    is_own_slot = F.col("slot") == F.col("page_offset")
    slot_offsets = F.array(offset, F.try_add(offset, F.lit(paging.page_size)), F.lit(0))
    return (
        count_elements(pages, "reply", "record_count")
        .select(
            "fetch_id",
            "page_offset",
            "fetched_at",
            "record_count",
            F.explode(slot_offsets).alias("slot"),
        )
        .groupBy("fetch_id", "slot")
        .agg(
            *(
                F.min(F.when(is_own_slot, F.col(name))).alias(name)
                for name in ("fetched_at", "record_count")
            )
        )
        .withColumnRenamed("slot", "page_offset")
    )


def resolve_fetch_outcomes(
    slots: DataFrame, orders: DataFrame | None, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Resolve each fetch's outcome from `page_slots`. `orders` sets a windowed feed's budget; pass None for a list.

    Returns `started_at`, `pages_saved`, `page_budget`, `outcome`, `pages_read` and `last_offset`, which for a
    failed fetch is the offset that failed. `longest_page` is the maximum record count per page. The budget is
    null when limits are disabled.
    """
    record_count = F.col("record_count")
    stop_reason = first_matching_label(
        {
            "missing_page": F.isnull("fetched_at"),
            "bad_reply": record_count.isNull(),
            "complete": record_count < paging.page_size,
        }
    )
    stop_point = F.struct(
        int_div(F.col("page_offset"), paging.page_size).alias("page"),
        stop_reason.alias("outcome"),
    )
    fetches = slots.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.count("fetched_at").alias("pages_saved"),
        F.max(record_count).alias("longest_page"),
        F.min(
            F.when(
                paging.is_requested(F.col("page_offset")) & stop_reason.isNotNull(),
                stop_point,
            )
        ).alias("end"),
    )
    stop_page = F.col("end.page")
    budget = F.col("page_budget")
    return _with_page_budget(fetches, orders, paging).select(
        "fetch_id",
        "started_at",
        "pages_saved",
        "longest_page",
        "page_budget",
        F.when(budget.isNull() | (stop_page < budget), F.col("end.outcome"))
        .otherwise("capped")
        .alias("outcome"),
        F.least(
            stop_page + (F.col("end.outcome") == "complete").cast("int"), budget
        ).alias("pages_read"),
        (F.least(stop_page, budget - 1) * paging.page_size).alias("last_offset"),
    )


def concat_pages(
    pages: DataFrame, fetches: Lookup, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Return the records from the pages each fetch read, with the fetch's columns. Failed fetches are excluded."""
    joined = fetches.join_to(pages, "inner", spread_by="page_offset")
    return explode_page_records(
        joined.filter(F.col("outcome").isin("complete", "capped") & paging.was_read())
    )


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode array responses to one row per record, with its `pos` in the page and its payload as `workflow_value`."""
    return explode_elements(pages, "reply", "workflow_value")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by `PAGE_KEY`. If duplicates are few, only the duplicated responses are shuffled."""
    duplicate_keys = broadcast_if_small(
        pages.groupBy(*PAGE_KEY).count().filter(F.col("count") > 1).drop("count")
    )
    duplicates = pages.join(duplicate_keys, PAGE_KEY, "left_semi")
    return pages.join(duplicate_keys, PAGE_KEY, "left_anti").unionByName(
        duplicates.dropDuplicates(PAGE_KEY)
    )


@dataclass(frozen=True)
class PagedScan:
    """The result of replaying a feed: the `records` read and the outcomes of its `fetches`."""

    records: DataFrame
    fetches: DataFrame


def scan_paged_list(pages: DataFrame, paging: Paging = DEFAULT_PAGING) -> PagedScan:
    """Replay a list feed, reading up to `max_list_pages` per fetch."""
    return _scan_pages(pages, None, paging)


def scan_paged_window(
    pages: DataFrame, orders: DataFrame, paging: Paging = DEFAULT_PAGING
) -> PagedScan:
    """Replay a feed where each fetch requests the previous month, whose order count sets the page budget."""
    scan = _scan_pages(pages, orders, paging)
    from_date, to_date = previous_month_window("started_at", paging.full_month)
    return PagedScan(
        scan.records.withColumns({"from_date": from_date, "to_date": to_date}),
        scan.fetches,
    )


def extract_courier_listings(pages: DataFrame) -> DataFrame:
    """Return valid courier listings with their `LISTING_ORDER` from all array pages, including failed fetches."""
    return filter_accepted(validate_couriers(explode_page_records(pages))).select(
        "courier_id", "couriers_name", *LISTING_ORDER
    )


def _scan_pages(
    pages: DataFrame, orders: DataFrame | None, paging: Paging
) -> PagedScan:
    fetches = Lookup.of(
        resolve_fetch_outcomes(page_slots(pages, paging), orders, paging), "fetch_id"
    )
    return PagedScan(
        concat_pages(deduplicate_pages(pages), fetches, paging), fetches.table
    )


def _with_page_budget(
    fetches: DataFrame, orders: DataFrame | None, paging: Paging
) -> DataFrame:
    if orders is None or not paging.limited:
        budget = paging.max_list_pages if paging.limited else None
        return fetches.withColumn("page_budget", F.lit(budget).cast("bigint"))
    order_counts = count_in_window(orders, paging).select(
        "order_month", "orders_in_window"
    )
    return (
        fetches.withColumn("order_month", F.add_months(month_start("started_at"), -1))
        .join(order_counts, "order_month", "left")
        .withColumn("page_budget", paging.page_budget(F.zeroifnull("orders_in_window")))
    )
