"""Sandbox runs of the maintenance operations that delete or overwrite data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.payloads import build_courier_lookup
from haulbook.operators.rows import union_all
from haulbook.plans import maintenance
from haulbook.plans.end_to_end import raw_to_ledger
from haulbook.plans.ledger import rebuild_ledger
from haulbook.queries.trial import create_sandbox_warehouse
from haulbook.sources.warehouse import Warehouse
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    LAYERS,
    LEDGER,
    RAW_COURIERS,
    TOTAL,
    WAREHOUSE_TABLES,
    Table,
)

_AMOUNT_COLUMNS = {DELIVERIES.name: "sum_delivery", LEDGER.name: "orders_total_sum"}


def reset_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a populated warehouse, reset it again while empty, and describe the resulting tables."""
    warehouse = create_sandbox_warehouse(
        spark, folder, *LAYERS["raw"], COURIERS, DELIVERIES
    )
    maintenance.reset_tables(warehouse)
    maintenance.reset_tables(warehouse)
    return maintenance.describe_tables(warehouse.snapshot())


def truncate_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Compare table sizes before and after a cascading truncate of the couriers and, separately, the deliveries."""
    tables = (COURIERS, DELIVERIES, RAW_COURIERS)

    def truncate_and_compare(target_table: Table) -> DataFrame:
        warehouse = create_sandbox_warehouse(spark, folder, *tables)
        snapshot_before = warehouse.snapshot()
        maintenance.truncate_cascade(warehouse, target_table)
        return maintenance.compare_sizes(
            snapshot_before, warehouse.snapshot(), tables
        ).select(F.lit(target_table.name).alias("truncated"), "*")

    return union_all(truncate_and_compare(table) for table in (COURIERS, DELIVERIES))


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the couriers who are no longer listed and return the remaining deliveries."""
    warehouse = create_sandbox_warehouse(
        spark, folder, RAW_COURIERS, COURIERS, DELIVERIES
    )
    maintenance.delete_unlisted_couriers(warehouse)
    snapshot = warehouse.snapshot()
    remaining = build_courier_lookup(snapshot.read(COURIERS)).flag_missing(
        snapshot.read(DELIVERIES), "courier_unknown"
    )
    courier_exists = F.isnotnull("courier_id") & ~F.col("courier_unknown")
    return remaining.select(
        "id",
        "order_id",
        "courier_id",
        "sum_delivery",
        courier_exists.alias("courier_stored"),
    )


def query_tables_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the seven tables through their SQL views, before and after rebuilding the detail layer and ledger."""
    warehouse = create_sandbox_warehouse(spark, folder)
    maintenance.create_tables(warehouse, folder, [*LAYERS["raw"], COURIERS, DELIVERIES])
    summaries = []
    for build_no, build in enumerate((rebuild_ledger, raw_to_ledger), start=1):
        build(warehouse)
        Warehouse(spark, warehouse.root).snapshot().create_views()
        summaries += [
            _summarize_table_via_sql(spark, build_no, table.name)
            for table in WAREHOUSE_TABLES
        ]
    return union_all(summaries)


def _summarize_table_via_sql(
    spark: SparkSession, build_no: int, name: str
) -> DataFrame:
    amount_expr = (
        f"coalesce(sum({_AMOUNT_COLUMNS[name]}), 0)"
        if name in _AMOUNT_COLUMNS
        else "NULL"
    )
    return spark.sql(
        f"SELECT count(*) AS row_count, CAST({amount_expr} AS {TOTAL}) AS amount_sum FROM {name}"
    ).select(
        F.lit(build_no).alias("build_no"),
        F.lit(name).alias("table_name"),
        "row_count",
        F.lit(spark.sql(f"SELECT * FROM {name}").columns).alias("column_names"),
        "amount_sum",
    )
