"""Table definitions and constraints for the three warehouse layers (raw, detail, ledger) and their sources.

Job-specific tables, such as a stream's running totals, are defined alongside that job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,2)"
TOTAL = "decimal(24,2)"
RATING = "decimal(14,3)"
TIME = "timestamp_ntz"

WORST_RATE, BEST_RATE = 0, 5
MONTH_FOLDER = "in_month"


@dataclass(frozen=True)
class Rule:
    """A named check constraint on one column. Nulls pass, as they do in SQL."""

    name: str
    column: str
    holds: Callable[[Column], Column]

    def broken(self) -> Column:
        return ~F.coalesce(self.holds(F.col(self.column)), F.lit(True))


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, constraints and storage layout.

    `key` is the primary key (unique and non-null). A table with a `parent` has a nullable foreign key column
    named after the parent's key. A `serial` table has its `id` generated on write.
    `partition_by` lists partition columns holding integers, dates or simple strings. Alternatively, `monthly_by`
    names a timestamp column to partition by month, which allows partition pruning without adding a column.
    `holds_json` marks tables where JSON parsing costs far more than the scan. `indexed` marks tables too large
    for a full scan to check for duplicates. Resetting a table's `layer` truncates the table.
    """

    name: str
    columns: dict[str, str]
    key: str | None = None
    parent: Table | None = None
    rules: tuple[Rule, ...] = ()
    serial: bool = False
    partition_by: tuple[str, ...] = ()
    monthly_by: str | None = None
    holds_json: bool = False
    indexed: bool = False
    layer: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def folder_levels(self) -> tuple[str, ...]:
        """The partition columns that define the directory layout of each write."""
        return (MONTH_FOLDER,) if self.monthly_by else self.partition_by

    @property
    def quarantine(self) -> Table:
        """The quarantine table for raw rows rejected while loading this table."""
        columns = {"id": "bigint", "reason": "string", "workflow_value": "string"}
        return Table(
            f"{self.name}_quarantine",
            columns,
            partition_by=("reason",),
            layer=self.layer,
        )


@dataclass(frozen=True)
class Feed:
    """One resource of the paginated API. A `windowed` feed is requested one month at a time."""

    name: str
    pages: Table
    raw: Table
    windowed: bool = False


AMOUNT_POSITIVE = Rule("amount_positive", "sum_delivery", lambda amount: amount > 0)
TIP_NON_NEGATIVE = Rule("tip_non_negative", "tip_sum", lambda tip: tip >= 0)
RATING_RANGE = Rule(
    "rating_range", "rate", lambda rating: rating.between(WORST_RATE, BEST_RATE)
)
DELIVERY_RULES = (AMOUNT_POSITIVE, TIP_NON_NEGATIVE, RATING_RANGE)

_PAGE_COLUMNS = {
    "fetch_id": "bigint",
    "page_offset": "bigint",
    "fetched_at": TIME,
    "reply": "string",
}
DELIVERY_PAGES = Table("delivery_pages", _PAGE_COLUMNS, holds_json=True)
COURIER_PAGES = Table("courier_pages", _PAGE_COLUMNS)
RESTAURANT_PAGES = Table("restaurant_pages", _PAGE_COLUMNS)

# History of the API's records (SCD Type 2): one row per record version, with its validity interval.
SERVICE_RECORDS = Table(
    "service_records",
    {
        "id": "bigint",
        "feed": "string",
        "record_id": "string",
        "record_date": TIME,
        "listed_from": TIME,
        "listed_to": TIME,
        "payload": "string",
    },
)

ORDERS = Table(
    "order_docs",
    {
        "order_id": "string",
        "order_date": TIME,
        "restaurant": "struct<id: string>",
        "order_items": f"array<struct<title: string, price: {MONEY}, quantity: int>>",
        "order_cost": MONEY,
        "final_status": "string",
    },
    key="order_id",
)
# The final status of an order that should have a delivery.
CLOSED = "CLOSED"

_RAW_COLUMNS = {"id": "bigint", "workflow_value": "string"}
RAW_RESTAURANTS = Table("stg_restaurants", _RAW_COLUMNS, serial=True, layer="raw")
RAW_COURIERS = Table("stg_couriers", _RAW_COLUMNS, serial=True, layer="raw")
RAW_DELIVERIES = Table(
    "stg_deliveries",
    {**_RAW_COLUMNS, "from_date": TIME, "to_date": TIME},
    serial=True,
    holds_json=True,
    indexed=True,
    layer="raw",
)

RESTAURANTS = Table(
    "dds_restaurants",
    {"id": "bigint", "rest_name": "string"},
    serial=True,
    layer="detail",
)
COURIERS = Table(
    "dds_couriers",
    {"courier_id": "string", "couriers_name": "string"},
    key="courier_id",
    layer="detail",
)
DELIVERIES = Table(
    "dds_deliveries",
    {
        "id": "bigint",
        "order_id": "string",
        "order_ts": TIME,
        "delivery_id": "string",
        "delivery_ts": TIME,
        "courier_id": "string",
        "rate": "int",
        "sum_delivery": MONEY,
        "tip_sum": MONEY,
    },
    parent=COURIERS,
    rules=DELIVERY_RULES,
    serial=True,
    monthly_by="order_ts",
    layer="detail",
)

LEDGER = Table(
    "dm_courier_ledger",
    {
        "id": "bigint",
        "courier_id": "string",
        "courier_name": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "orders_count": "int",
        "orders_total_sum": MONEY,
        "rate_avg": RATING,
        "order_processing_fee": MONEY,
        "courier_order_sum": MONEY,
        "courier_tips_sum": MONEY,
        "courier_reward_sum": MONEY,
    },
    serial=True,
    partition_by=("settlement_year", "settlement_month"),
    layer="ledger",
)

LAYERS = {
    "raw": (RAW_RESTAURANTS, RAW_COURIERS, RAW_DELIVERIES),
    "detail": (RESTAURANTS, COURIERS, DELIVERIES),
    "ledger": (LEDGER,),
}
WAREHOUSE_TABLES = tuple(table for layer in LAYERS.values() for table in layer)

DELIVERY_FEED = Feed("deliveries", DELIVERY_PAGES, RAW_DELIVERIES, windowed=True)
COURIER_FEED = Feed("couriers", COURIER_PAGES, RAW_COURIERS)
RESTAURANT_FEED = Feed("restaurants", RESTAURANT_PAGES, RAW_RESTAURANTS)
FEEDS = (DELIVERY_FEED, COURIER_FEED, RESTAURANT_FEED)
