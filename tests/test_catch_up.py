"""Test that incremental loads match a full rebuild while reading only new data. Malformed payloads are synthetic."""

from __future__ import annotations

import logging
from datetime import date

import pytest

from haulbook.operators.pricing import courier_ledger
from haulbook.plans import ledger
from haulbook.plans.catch_up import catch_up_detail, catch_up_ledger
from haulbook.plans.detail import append_detail, build_detail
from haulbook.plans.maintenance import compact_tables, delete_cascade
from haulbook.queries.trial import create_sandbox_warehouse
from haulbook.sources.warehouse import Transaction
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    LAYERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    RAW_RESTAURANTS,
)
from haulbook.tariff import STANDARD_TARIFF, Tariff
from tests.support import (
    append,
    assert_same_rows,
    delivery,
    make_df,
    numbered,
    seed_tables,
    make_raw_rows,
    values,
)

DELIVERY_PAYLOAD = {
    "order_id": "o1",
    "order_ts": "2023-05-01 12:00:00",
    "courier_id": "a",
    "rate": 5,
    "sum": 100.001,
}


@pytest.fixture
def caught_up(warehouse):
    payloads = make_raw_rows(
        DELIVERY_PAYLOAD,
        DELIVERY_PAYLOAD | {"courier_id": "new"},
        DELIVERY_PAYLOAD | {"courier_id": "never"},
        '{"order_id":"cut',
        {},
    )
    seed_tables(
        warehouse,
        {
            RAW_RESTAURANTS: [],
            RAW_COURIERS: make_raw_rows({"_id": "a"}),
            RAW_DELIVERIES: payloads,
        },
    )
    catch_up_detail(warehouse)
    return warehouse


def assert_matches_full_rebuild(warehouse):
    rebuilt = create_sandbox_warehouse(warehouse.spark, warehouse.root, *LAYERS["raw"])
    build_detail(rebuilt)
    assert_same_rows(
        warehouse.read(DELIVERIES).drop("id"), rebuilt.read(DELIVERIES).drop("id")
    )
    assert_same_rows(
        warehouse.read(DELIVERIES.quarantine), rebuilt.read(DELIVERIES.quarantine)
    )
    assert_same_rows(warehouse.read(COURIERS), rebuilt.read(COURIERS))
    ids = values(warehouse.read(DELIVERIES), "id")
    assert len(set(ids)) == len(ids)


def test_parses_only_new_and_pending_payloads(caught_up, caplog):
    caplog.set_level(logging.INFO, "haulbook")
    existing_rows = caught_up.read(DELIVERIES).collect()
    new_payloads = [
        DELIVERY_PAYLOAD | {"note": "a repeat"},
        DELIVERY_PAYLOAD | {"sum": 100.002},
        DELIVERY_PAYLOAD | {"rate": 6},
        {"rate": None},
    ]
    append(caught_up, RAW_DELIVERIES, make_raw_rows(*new_payloads, first=10))
    append(
        caught_up,
        RAW_COURIERS,
        make_raw_rows({"_id": "new"}, {"_id": "a", "name": "Ana"}, first=10),
    )
    compact_tables(caught_up)
    catch_up_detail(caught_up)
    assert "stg_deliveries: 2 of 6 rows refused" in caplog.text
    catch_up_detail(caught_up)
    assert "stg_deliveries: 1 of 1 rows refused" in caplog.text
    assert set(existing_rows) < set(caught_up.read(DELIVERIES).collect())
    assert_matches_full_rebuild(caught_up)


@pytest.mark.parametrize(
    "interfere",
    [
        append_detail,
        lambda warehouse: seed_tables(
            warehouse, {RAW_DELIVERIES: make_raw_rows(DELIVERY_PAYLOAD | {"sum": 7})}
        ),
        lambda warehouse: seed_tables(
            warehouse, {RAW_COURIERS: make_raw_rows({"_id": "never"})}
        ),
    ],
    ids=["deliveries appended", "raw deliveries replaced", "raw couriers replaced"],
)
def test_changes_by_another_job_trigger_rebuild(caught_up, interfere):
    interfere(caught_up)
    catch_up_detail(caught_up)
    assert_matches_full_rebuild(caught_up)


def test_failed_catch_up_reprocesses_same_rows_on_retry(caught_up, monkeypatch):
    def raise_storage_error(*args):
        raise OSError("storage is down")

    append(
        caught_up,
        RAW_DELIVERIES,
        make_raw_rows(DELIVERY_PAYLOAD | {"sum": 7}, first=10),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Transaction, "replace_partitions", raise_storage_error)
        catch_up_detail(caught_up)
    assert caught_up.read(DELIVERIES).count() == 2
    catch_up_detail(caught_up)
    assert_matches_full_rebuild(caught_up)


def test_ledger_reflects_new_ratings_names_tariffs_and_deletes(
    spark, warehouse, caplog
):
    def catch_up(rating_scope="lifetime", tariff=STANDARD_TARIFF):
        """Check the updated ledger against a rebuild. Return "all" if old deliveries were read, otherwise "new"."""
        caplog.clear()
        rebuilt = courier_ledger(
            warehouse.read(DELIVERIES), warehouse.read(COURIERS), rating_scope, tariff
        )
        assert_same_rows(
            catch_up_ledger(warehouse, rating_scope, tariff).drop("id"), rebuilt
        )
        return "all" if "from the first row" in caplog.text else "new"

    caplog.set_level(logging.INFO, "haulbook")
    history = [
        delivery("o", "2023-01-01", "a"),
        delivery("o", "2023-02-01", "b", tip=None),
        delivery("o", None, None),
    ]
    seed_tables(
        warehouse,
        {COURIERS: [("a", "Ana"), ("b", "Bo")], DELIVERIES: numbered(history)},
    )
    assert catch_up() == "all"
    append(
        warehouse, DELIVERIES, [delivery("p", "2023-03-01", "a", rate=0), *history[1:]]
    )
    seed_tables(warehouse, {COURIERS: [("a", "Ana"), ("b", "Bob")]})
    assert catch_up() == catch_up("month") == "new"
    delete_cascade(warehouse, COURIERS, make_df(spark, COURIERS, [("b",)]))
    assert catch_up() == catch_up(tariff=Tariff.of((None, "0.50", "1"))) == "all"


def test_settlement_uses_stored_totals_only_when_up_to_date(warehouse, monkeypatch):
    seed_tables(
        warehouse,
        {COURIERS: [], DELIVERIES: numbered([delivery("o", "2023-01-01", "a")])},
    )
    catch_up_ledger(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(ledger, "monthly_totals", pytest.fail)
        assert values(
            ledger.settle_previous_month(warehouse, date(2023, 2, 1)),
            "courier_order_sum",
        ) == [200]
    append(warehouse, DELIVERIES, [delivery("p", "2023-02-01", "a", rate=0)])
    assert values(
        ledger.settle_previous_month(warehouse, date(2023, 2, 1)), "courier_order_sum"
    ) == [100]
