"""Sandbox warehouses for running jobs on a folder of tables without modifying it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.operators.rows import union_all
from haulbook.session import run_concurrently
from haulbook.sources.inputs import input_paths
from haulbook.sources.scratch import new_path
from haulbook.sources.warehouse import Snapshot, Warehouse
from haulbook.tables import FEEDS, Feed, Table

log = logging.getLogger(__name__)


def create_sandbox_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a warehouse initialized with writable clones of the given tables from `folder`."""
    warehouse = Warehouse(spark, new_path(spark, "warehouse"))
    log.info("trial warehouse at %s", warehouse.root)
    with warehouse.transaction() as transaction:
        for table in tables:
            transaction.clone(table, input_paths(spark, folder, table))
    return warehouse


def with_stored_id(
    warehouse: Warehouse, table: Table, snapshot_before: Snapshot
) -> DataFrame:
    """Read a table and add `stored_id`: the id for rows already in `snapshot_before`, and null for newer rows."""
    return warehouse.read(table).withColumn(
        "stored_id", F.when(F.col("id") <= snapshot_before.last_id(table), F.col("id"))
    )


def union_feed_reports(
    spark: SparkSession,
    report_fn: Callable[[Feed], DataFrame],
    feeds: Iterable[Feed] = FEEDS,
) -> DataFrame:
    """Run `report_fn` for each feed concurrently and union the results with a leading `feed` column."""

    def build_feed_report(feed: Feed) -> DataFrame:
        return report_fn(feed).select(F.lit(feed.name).alias("feed"), "*")

    return union_all(
        run_concurrently(spark, (partial(build_feed_report, feed) for feed in feeds))
    )
