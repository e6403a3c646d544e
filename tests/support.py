"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.joins import BROADCAST_LIMIT_SETTING
from haulbook.queries.sql import statement
from haulbook.sources.warehouse import Warehouse
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    FEEDS,
    LAYERS,
    MONEY,
    ORDERS,
    SERVICE_RECORDS,
    TIME,
    Table,
)

INPUT_TABLES = (
    *(feed.pages for feed in FEEDS),
    ORDERS,
    *LAYERS["raw"],
    COURIERS,
    DELIVERIES,
    SERVICE_RECORDS,
)
# Disable broadcast joins and partition coalescing so that small inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ORDER_LINE = pa.struct(
    [("title", pa.string()), ("price", pa.decimal128(14, 2)), ("quantity", pa.int32())]
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    TIME: pa.timestamp("us"),
    MONEY: pa.decimal128(14, 2),
    ORDERS.columns["restaurant"]: pa.struct([("id", pa.string())]),
    ORDERS.columns["order_items"]: pa.list_(_ORDER_LINE),
}


def make_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table from mappings or tuples of leading column values. Omitted columns are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(
    spark: SparkSession,
    table: Table | Mapping[str, str],
    rows: Iterable[Mapping | tuple],
) -> DataFrame:
    columns = table.columns if isinstance(table, Table) else table
    return spark.createDataFrame(
        make_arrow_table(columns, rows), Table("rows", dict(columns)).ddl
    )


def seed_tables(
    warehouse: Warehouse, rows_by_table: Mapping[Table, Iterable[Mapping | tuple]]
) -> None:
    """Overwrite tables with the given rows, without validation."""
    with warehouse.transaction() as transaction:
        for table, rows in rows_by_table.items():
            transaction.replace(
                table, make_df(warehouse.spark, table, rows).coalesce(1)
            )


def append(warehouse: Warehouse, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    """Append the given rows to a table, without validation."""
    with warehouse.transaction() as transaction:
        transaction.append(table, make_df(warehouse.spark, table, rows).coalesce(1))


def write_table(folder: Path, table: Table, rows: Iterable[Mapping | tuple]) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.columns, rows), folder / f"{table.name}.parquet"
    )


def delivery(order, placed, courier, rate=5, amount="1000", tip="0") -> dict:
    """Build a typed delivery row without an id, parsing the timestamp and amounts from strings."""
    return {
        "order_id": order,
        "order_ts": placed and datetime.fromisoformat(placed),
        "courier_id": courier,
        "rate": rate,
        "sum_delivery": amount and Decimal(amount),
        "tip_sum": tip and Decimal(tip),
    }


def numbered(rows: Iterable[Mapping], first: int = 1) -> list[dict]:
    return [{**row, "id": row_id} for row_id, row in enumerate(rows, first)]


def to_compact_json(record: object) -> str:
    return json.dumps(record, separators=(",", ":"), ensure_ascii=False)


def make_raw_rows(*payloads: object, first: int = 1) -> list[dict]:
    """Build raw-layer rows from payload strings or dicts, serialising the dicts to JSON."""
    texts = (
        to_compact_json(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    return numbered(({"workflow_value": text} for text in texts), first)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def values(rows: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, nulls first."""
    return [row[0] for row in rows.select(column).orderBy(column).collect()]


def run_sql(folder: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def sql_rows(folder: str | Path, query_name: str) -> list[dict]:
    columns, rows = run_sql(folder, statement(query_name))
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}\nmissing: {missing[:5]}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
