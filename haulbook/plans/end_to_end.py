"""End-to-end pipelines that run the layers in order, from saved responses or raw tables to the ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.paging import DEFAULT_PAGING, Paging
from haulbook.operators.pricing import RatingScope
from haulbook.plans.catch_up import catch_up_detail, catch_up_ledger
from haulbook.plans.detail import build_detail
from haulbook.plans.ingest import load_raw
from haulbook.plans.ledger import rebuild_ledger
from haulbook.plans.maintenance import create_tables, last_run_marker_key
from haulbook.sources.inputs import scan_table
from haulbook.sources.warehouse import Warehouse
from haulbook.tables import FEEDS, LAYERS, ORDERS
from haulbook.tariff import STANDARD_TARIFF, Tariff

log = logging.getLogger(__name__)


def raw_to_ledger(
    warehouse: Warehouse,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Rebuild and commit the detail layer, then rebuild the ledger. Returns the stored ledger."""
    build_detail(warehouse)
    return rebuild_ledger(warehouse, rating_scope, tariff)


def feeds_to_ledger(
    spark: SparkSession,
    input_folder: str,
    warehouse_folder: str,
    run_id: str,
    stop_after: str = "ledger",
    paging: Paging = DEFAULT_PAGING,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
    incremental: bool = False,
) -> Warehouse:
    """Load the pages and orders in `input_folder` through the raw and detail layers into the ledger.

    Missing tables are created, and new or reset raw tables are seeded from input tables of the same name.
    Rerunning with the same `run_id` resumes after the last completed layer. Every layer is idempotent,
    so a run can be retried wherever it stopped. An `incremental` run produces the same tables as a
    full refresh, but processes only the data that has arrived since the last incremental run.
    """
    if stop_after not in LAYERS:
        raise ValueError(f"unknown layer: {stop_after}")
    warehouse = Warehouse(spark, warehouse_folder)
    create_tables(warehouse, input_folder, LAYERS["raw"])

    def ingest() -> None:
        pages = {feed: scan_table(spark, input_folder, feed.pages) for feed in FEEDS}
        orders = scan_table(spark, input_folder, ORDERS) if paging.limited else None
        load_raw(warehouse, pages, orders, paging=paging)

    detail_job, ledger_job = (
        (catch_up_detail, catch_up_ledger)
        if incremental
        else (build_detail, rebuild_ledger)
    )
    jobs = {
        "raw": ingest,
        "detail": lambda: detail_job(warehouse),
        "ledger": lambda: ledger_job(warehouse, rating_scope, tariff),
    }
    for layer, job in jobs.items():
        marker_key = last_run_marker_key(layer)
        if warehouse.snapshot().marks.get(marker_key) == run_id:
            log.info("run %s has already finished the %s layer", run_id, layer)
        else:
            job()
            with warehouse.transaction() as transaction:
                transaction.marks[marker_key] = run_id
        if layer == stop_after:
            break
    return warehouse
