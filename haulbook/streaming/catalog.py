"""Registry of streaming jobs and their source tables, keyed by job name."""

from __future__ import annotations

from haulbook.streaming import corrections, ingest, matching, shifts, totals
from haulbook.tables import (
    COURIER_PAGES,
    DELIVERIES,
    DELIVERY_PAGES,
    ORDERS,
    RAW_DELIVERIES,
)

STREAMS = {
    "raw-deliveries": (ingest.ingest_incremental, [DELIVERY_PAGES]),
    "deliveries": (ingest.stream_raw_to_detail, [RAW_DELIVERIES]),
    "corrections": (corrections.stream_corrections, [RAW_DELIVERIES]),
    "couriers": (ingest.stream_courier_upsert, [COURIER_PAGES]),
    "ledger": (totals.stream_courier_ledger, [DELIVERIES]),
    "daily-totals": (totals.stream_daily_totals, [DELIVERIES]),
    "shifts": (shifts.stream_courier_shifts, [DELIVERIES]),
    "order-matches": (matching.stream_order_delivery_match, [ORDERS, RAW_DELIVERIES]),
}
