"""Incrementally update the detail tables and the ledger without reprocessing the full history.

Both jobs produce the same rows as a full rebuild, apart from ids. Each commits a checkpoint along with its
tables, and falls back to a full rebuild if they were modified externally, so it is always safe to run.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.payloads import (
    DELIVERY_IDENTITY,
    IDENTITY_COLUMNS,
    UNKNOWN_COURIER,
    filter_accepted,
    select_rejected,
)
from haulbook.operators.pricing import (
    COURIER_MONTH,
    TOTALS_COLUMNS,
    RatingScope,
    ledger_from_totals,
    monthly_totals,
    pricing_terms,
    totals_aggregates,
)
from haulbook.operators.rows import conform_to_schema, union_all
from haulbook.plans.detail import (
    replace_dimension_tables,
    validate_deliveries_against_couriers,
    validate_list_feeds,
)
from haulbook.sources.sinks import append_if_absent, append_rows, full_refresh
from haulbook.sources.warehouse import Snapshot, Transaction, Warehouse
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    LEDGER,
    RAW_COURIERS,
    RAW_DELIVERIES,
    Table,
)
from haulbook.tariff import STANDARD_TARIFF, Tariff

log = logging.getLogger(__name__)

# The delivery table stores rounded amounts, which are not enough to detect duplicates.
LOADED_DELIVERIES = Table(
    "loaded_deliveries", IDENTITY_COLUMNS, indexed=True, layer="detail"
)
LEDGER_TOTALS = Table("ledger_totals", TOTALS_COLUMNS, layer="ledger")


def catch_up_detail(warehouse: Warehouse) -> None:
    """Append the deliveries added to the raw layer since the last run, and rebuild both dimension tables.

    Deliveries rejected for an unknown courier are retried, because the courier may have been listed since.
    No other old payload is reparsed, and no stored delivery is shuffled or rewritten.
    """
    quarantine = DELIVERIES.quarantine
    with warehouse.transaction() as transaction:
        replace_dimension_tables(transaction, *validate_list_feeds(transaction))
        # Accepted deliveries remain valid only as long as no courier is removed from the raw courier table.
        terms = f"{LOADED_DELIVERIES.ddl}; couriers listed since version {transaction.entry(RAW_COURIERS).replaced_in}"
        with _consume_new_rows(
            transaction,
            RAW_DELIVERIES,
            [DELIVERIES, LOADED_DELIVERIES, quarantine],
            terms,
        ) as new_rows:
            retry_rows = transaction.read(quarantine).filter(
                F.col("reason") == UNKNOWN_COURIER
            )
            validated = validate_deliveries_against_couriers(
                union_all([new_rows, retry_rows]), transaction.read(COURIERS)
            )
            inserted = append_if_absent(
                transaction,
                LOADED_DELIVERIES,
                filter_accepted(validated).select(*DELIVERY_IDENTITY),
                DELIVERY_IDENTITY,
            )
            append_rows(
                transaction, DELIVERIES, conform_to_schema(inserted, DELIVERIES.columns)
            )
            transaction.replace_partitions(
                quarantine, select_rejected(validated), [(UNKNOWN_COURIER,)]
            )


def catch_up_ledger(
    warehouse: Warehouse,
    rating_scope: RatingScope = "lifetime",
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Add the deliveries appended since the last call to `LEDGER_TOTALS`, and replace the ledger from those.

    The totals hold each courier-month's pay under every tier, so old months follow a change of tier or name
    although their deliveries are not read again. Returns the ledger as stored.
    """
    with warehouse.transaction() as transaction:
        with _consume_new_rows(
            transaction, DELIVERIES, [LEDGER_TOTALS], pricing_terms(tariff)
        ) as deliveries:
            subtotals = union_all(
                [transaction.read(LEDGER_TOTALS), monthly_totals(deliveries, tariff)]
            )
            totals = transaction.replace(
                LEDGER_TOTALS,
                subtotals.groupBy(*COURIER_MONTH).agg(*totals_aggregates(tariff)),
            )
        ledger = ledger_from_totals(
            totals, transaction.read(COURIERS), rating_scope, tariff
        )
        return full_refresh(transaction, LEDGER, ledger)


def get_current_totals(snapshot: Snapshot, tariff: Tariff) -> DataFrame | None:
    """Return `LEDGER_TOTALS` if it covers exactly the stored deliveries under this tariff, otherwise None."""
    if not snapshot.has(LEDGER_TOTALS) or not (
        checkpoint := snapshot.marks.get(_checkpoint_name(LEDGER_TOTALS))
    ):
        return None
    dependencies = _checkpoint_dependencies(
        snapshot, DELIVERIES, [LEDGER_TOTALS], pricing_terms(tariff)
    )
    is_current = checkpoint == {
        "basis": dependencies,
        "last_id": snapshot.last_id(DELIVERIES),
    }
    return snapshot.read(LEDGER_TOTALS) if is_current else None


@contextmanager
def _consume_new_rows(
    transaction: Transaction, source: Table, targets: Sequence[Table], terms: str
) -> Iterator[DataFrame]:
    """Yield the rows of a serial-id table not yet processed into `targets`, then advance the checkpoint.

    If rows were removed from the source, another job wrote to a target, or `terms` changed since the last
    run, the targets are truncated and every source row is yielded.
    """
    transaction.create_missing(*targets)
    checkpoint_key = _checkpoint_name(targets[0])
    get_dependencies = partial(
        _checkpoint_dependencies, transaction, source, targets, terms
    )
    checkpoint = transaction.marks.get(checkpoint_key)
    if checkpoint and checkpoint["basis"] == get_dependencies():
        yield transaction.read(source).filter(F.col("id") > checkpoint["last_id"])
    else:
        log.info("%s is built from the first row of %s", targets[0].name, source.name)
        for target in targets:
            transaction.clear(target)
        yield transaction.read(source)
    transaction.marks[checkpoint_key] = {
        "basis": get_dependencies(),
        "last_id": transaction.last_id(source),
    }


def _checkpoint_name(target: Table) -> str:
    return f"{target.name} progress"


def _checkpoint_dependencies(
    snapshot: Snapshot, source: Table, targets: Sequence[Table], terms: str
) -> dict:
    return {
        "terms": terms,
        "source_replaced_in": snapshot.entry(source).replaced_in,
        "targets_changed_in": [snapshot.entry(target).changed_in for target in targets],
    }
