"""Audit and change detection reports for polling runs, built from their saved pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.periods import previous_month_window
from haulbook.operators.joins import Lookup
from haulbook.operators.json_text import extract_fields
from haulbook.operators.paging import (
    DEFAULT_PAGING,
    Paging,
    concat_pages,
    page_slots,
    resolve_fetch_outcomes,
)
from haulbook.operators.rows import first_matching_label, filter_not_null
from haulbook.sources.scratch import materialize


def fetch_audit(
    pages: DataFrame, orders: DataFrame | None, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Return the outcome of each fetch of a feed, with counts of its read and unread saved records.

    `orders` sets the page budget of a windowed feed; pass None for a list feed.
    """
    slots = materialize(page_slots(pages, paging))
    fetch_lookup = Lookup.of(resolve_fetch_outcomes(slots, orders, paging), "fetch_id")
    record_count = F.zeroifnull("record_count")
    records_read = F.sum(F.when(paging.was_read(), record_count).otherwise(0))
    return (
        fetch_lookup.join_to(slots, "inner", spread_by="page_offset")
        .groupBy("fetch_id", "page_budget", "outcome", "pages_read")
        .agg(
            records_read.alias("records_read"),
            (F.sum(record_count) - records_read).alias("records_unread"),
        )
    )


def fetch_differences(
    delivery_pages: DataFrame, orders: DataFrame, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Return the orders `added`, `changed` or `withdrawn` between consecutive complete fetches of a load window.

    The raw layer is append-only, so this is the only report that shows deliveries deleted at the source but
    still paid by the ledger. If an order appears more than once in a fetch, its last occurrence is used.
    """
    fetch_lookup = Lookup.of(
        _get_complete_fetches(delivery_pages, orders, paging), "fetch_id"
    )
    records = extract_fields(
        concat_pages(delivery_pages, fetch_lookup, paging),
        "workflow_value",
        ["order_id"],
    )
    order_hashes = (
        filter_not_null(
            records.withColumn("order_id", F.col("fields.order_id")), "order_id"
        )
        .groupBy("from_date", "fetch_before", "fetch_id", "fetch_after", "order_id")
        .agg(
            F.max_by(
                F.sha2("workflow_value", 256), F.struct("page_offset", "pos")
            ).alias("digest")
        )
    )

    def build_comparison_side(
        previous_fetch_column: str, fetch_column: str, side: str
    ) -> Column:
        return F.struct(
            F.col(previous_fetch_column).alias("previous_fetch_id"),
            F.col(fetch_column).alias("fetch_id"),
            F.lit(side).alias("side"),
        )

    # Each row is compared twice: as the new side against the previous fetch and the old side against the next.
    sides = F.array(
        build_comparison_side("fetch_before", "fetch_id", "new"),
        build_comparison_side("fetch_id", "fetch_after", "old"),
    )
    comparison_rows = order_hashes.select(
        "from_date", "order_id", "digest", F.inline(sides)
    )
    old_hash, new_hash = (
        F.max(F.when(F.col("side") == side, F.col("digest"))) for side in ("old", "new")
    )
    return (
        filter_not_null(comparison_rows, "previous_fetch_id", "fetch_id")
        .groupBy("from_date", "previous_fetch_id", "fetch_id", "order_id")
        .agg(
            first_matching_label(
                {
                    "added": old_hash.isNull(),
                    "withdrawn": new_hash.isNull(),
                    "changed": old_hash != new_hash,
                }
            ).alias("difference")
        )
        .filter(F.isnotnull("difference"))
    )


def _get_complete_fetches(
    pages: DataFrame, orders: DataFrame, paging: Paging
) -> DataFrame:
    """Return a windowed feed's complete fetches, with `fetch_before` and `fetch_after` ids from the same load window."""
    from_date, _ = previous_month_window("started_at", paging.full_month)
    fetch_window = Window.partitionBy("from_date").orderBy("started_at", "fetch_id")
    return (
        resolve_fetch_outcomes(page_slots(pages, paging), orders, paging)
        .filter(F.col("outcome") == "complete")
        .withColumn("from_date", from_date)
        .withColumns(
            {
                "fetch_before": F.lag("fetch_id").over(fetch_window),
                "fetch_after": F.lead("fetch_id").over(fetch_window),
            }
        )
    )
