"""Tests for detail loads, correction jobs and the end-to-end pipeline. Malformed payloads are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from haulbook.operators.payloads import (
    DELIVERY_VALUES,
    distinct_deliveries,
    parse_deliveries,
    validate_deliveries,
    to_payload,
)
from haulbook.plans import corrections, end_to_end
from haulbook.plans.corrections import (
    CURRENT_DELIVERIES,
    HELD_DELIVERIES,
    RELEASED_DELIVERIES,
)
from haulbook.plans.detail import (
    LOAD_VIOLATIONS,
    RENAMED_COURIERS,
    append_detail,
    build_detail,
    build_detail_strict,
)
from haulbook.plans.maintenance import reset_tables
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.tables import (
    COURIERS,
    COURIER_PAGES,
    DELIVERIES,
    LAYERS,
    LEDGER,
    RAW_COURIERS,
    RAW_DELIVERIES,
    RAW_RESTAURANTS,
    RESTAURANTS,
)
from tests.support import (
    assert_same_rows,
    delivery,
    make_df,
    numbered,
    seed_tables,
    make_raw_rows,
    sql_rows,
    values,
)

NOON = "2023-05-01 12:00:00"
DELIVERY_PAYLOAD = {
    "order_id": "o1",
    "order_ts": f"{NOON}.987",
    "courier_id": "a",
    "rate": 5,
    "sum": 100.001,
    "tip_sum": 0,
}
VALID_RAW_ROWS = {
    RAW_RESTAURANTS: make_raw_rows(
        {"_id": "r1", "name": "Grill"}, {"_id": "r2", "name": "Grill"}, {"_id": "r3"}
    ),
    RAW_COURIERS: make_raw_rows(
        {"_id": "a", "name": "Ana"}, {"name": "Ana", "_id": "a"}, {"_id": "b"}
    ),
    RAW_DELIVERIES: make_raw_rows(
        DELIVERY_PAYLOAD,
        dict(reversed(DELIVERY_PAYLOAD.items()))
        | {"rate": "5", "sum": "100.0010", "note": "the same delivery"},
        DELIVERY_PAYLOAD | {"sum": 100.002},
        DELIVERY_PAYLOAD | {"tip_sum": 7, "courier_id": None},
    ),
}
INVALID_RAW_ROWS = {
    RAW_RESTAURANTS: make_raw_rows("[]", first=10),
    RAW_COURIERS: make_raw_rows(
        {"_id": "a", "name": "Anna"}, {"name": "Nobody"}, None, first=10
    ),
    RAW_DELIVERIES: make_raw_rows(
        '{"order_id":"cut',
        DELIVERY_PAYLOAD | {"sum": 0.004, "rate": 6},
        DELIVERY_PAYLOAD | {"order_id": "o2", "courier_id": "new"},
        first=10,
    ),
}


@pytest.fixture
def dirty(warehouse):
    existing_rows = numbered(
        [delivery("o1", NOON, "b"), delivery(None, NOON, "b")], first=50
    )
    seed_tables(
        warehouse,
        {
            table: VALID_RAW_ROWS[table] + INVALID_RAW_ROWS[table]
            for table in VALID_RAW_ROWS
        },
    )
    seed_tables(warehouse, {COURIERS: [("b", "Bo")], DELIVERIES: existing_rows})
    return warehouse


def get_quarantine_reasons(warehouse, table):
    return dict(warehouse.read(table.quarantine).select("id", "reason").collect())


def inject_write_failure(monkeypatch, failing_table):
    original_replace = Transaction.replace

    def failing_replace(transaction, table, rows):
        result = original_replace(transaction, table, rows)
        if table is failing_table:
            raise OSError("storage is down")
        return result

    monkeypatch.setattr(Transaction, "replace", failing_replace)


def test_rebuild_quarantines_invalid_rows_and_reports_renames(dirty):
    for _ in range(2):
        build_detail(dirty)
        loaded_df = dirty.read(DELIVERIES).select(
            "courier_id", "sum_delivery", "tip_sum"
        )
        assert_same_rows(loaded_df, [("a", 100, 0), ("a", 100, 0), (None, 100, 7)])
    assert_same_rows(dirty.read(COURIERS), [("a", "Anna"), ("b", None)])
    assert values(dirty.read(RESTAURANTS), "rest_name") == [None, "Grill"]
    assert_same_rows(dirty.read(RENAMED_COURIERS), [("a", 2, 1, 10)])
    assert get_quarantine_reasons(dirty, RESTAURANTS) == {10: "restaurant_json"}
    assert get_quarantine_reasons(dirty, COURIERS) == {
        11: "courier_key_null",
        12: "courier_json",
    }
    assert get_quarantine_reasons(dirty, DELIVERIES) == {
        10: "delivery_unreadable",
        11: "amount_positive",
        12: "courier_exists",
    }
    assert '{"order_id":"cut' in values(
        dirty.read(DELIVERIES.quarantine), "workflow_value"
    )


def test_failed_rebuild_rolls_back_and_skips_ledger(dirty, monkeypatch):
    version = dirty.snapshot().version
    inject_write_failure(monkeypatch, DELIVERIES)
    with pytest.raises(OSError):
        end_to_end.raw_to_ledger(dirty)
    assert dirty.snapshot().version == version
    assert_same_rows(dirty.read(COURIERS), [("b", "Bo")])


def test_strict_rebuild_publishes_only_when_input_is_valid(dirty):
    assert set(values(build_detail_strict(dirty), "published")) == {False}
    assert values(dirty.read(DELIVERIES), "id") == [50, 51]
    violations_df = dirty.read(LOAD_VIOLATIONS)
    assert values(violations_df.filter("rule_name = 'courier_key_repeated'"), "id") == [
        1,
        2,
        10,
    ]
    assert values(violations_df.filter("raw_table = 'stg_deliveries'"), "id") == [
        10,
        11,
        11,
        12,
    ]

    seed_tables(dirty, VALID_RAW_ROWS)
    assert_same_rows(build_detail_strict(dirty).drop("rule_name"), [(0, True)] * 9)
    assert [dirty.read(table).count() for table in LAYERS["detail"]] == [2, 2, 3]


def test_append_preserves_existing_rows_and_assigns_higher_ids(dirty):
    existing_rows = dirty.read(DELIVERIES).collect()
    for expected_count in (5, 8):
        append_detail(dirty)
        assert len(set(values(dirty.read(DELIVERIES), "id"))) == expected_count
    assert_same_rows(dirty.read(DELIVERIES).filter("id <= 51"), existing_rows)
    assert_same_rows(dirty.read(COURIERS), [("a", "Anna"), ("b", "Bo")])
    assert get_quarantine_reasons(dirty, COURIERS)[3] == "courier_already_stored"
    assert values(dirty.read(DELIVERIES.quarantine), "id") == [10, 11, 12]


def test_courier_upsert_is_idempotent(dirty):
    merged_df = corrections.upsert_couriers(dirty)
    assert_same_rows(
        merged_df, [("a", "Anna", None, "inserted"), ("b", None, "Bo", "updated")]
    )
    assert set(values(corrections.upsert_couriers(dirty), "merge_action")) == {
        "unchanged"
    }
    assert_same_rows(dirty.read(COURIERS), [("a", "Anna"), ("b", None)])
    assert get_quarantine_reasons(dirty, COURIERS) == {
        11: "courier_key_null",
        12: "courier_json",
    }


def test_correction_merge_is_idempotent_and_rolls_back_on_failure(dirty, monkeypatch):
    merged_df = corrections.merge_delivery_corrections(dirty)
    actions_df = merged_df.select("order_id", "tip_sum", "merge_action")
    assert_same_rows(actions_df, [("o1", 7, "updated"), ("o2", 0, "inserted")])
    expected_reasons = {
        10: "delivery_unreadable",
        11: "amount_positive",
        51: "stored_order_key_null",
    }
    assert get_quarantine_reasons(dirty, CURRENT_DELIVERIES) == expected_reasons
    assert set(
        values(corrections.merge_delivery_corrections(dirty), "merge_action")
    ) == {"unchanged"}

    seed_tables(
        dirty, {RAW_DELIVERIES: make_raw_rows(DELIVERY_PAYLOAD | {"tip_sum": 99})}
    )
    inject_write_failure(monkeypatch, CURRENT_DELIVERIES)
    with pytest.raises(OSError):
        corrections.merge_delivery_corrections(dirty)
    assert_same_rows(
        dirty.read(CURRENT_DELIVERIES).select(DELIVERY_VALUES),
        merged_df.select(DELIVERY_VALUES),
    )


def test_held_delivery_is_released_once_its_courier_appears_in_feed(spark, dirty):
    for day, courier_id, expected_held_ids in [
        (1, "NEW", [12]),
        (2, "new", []),
        (3, "new", []),
    ]:
        corrections.hold_orphan_deliveries(dirty)
        pages_df = make_df(
            spark,
            COURIER_PAGES,
            [(day, 0, datetime(2024, 1, day), f'[{{"_id":"{courier_id}"}}]')] * 2,
        )
        corrections.replay_held_deliveries(dirty, pages_df)
        assert values(dirty.read(HELD_DELIVERIES), "id") == expected_held_ids
    assert_same_rows(
        dirty.read(RELEASED_DELIVERIES).select("id", "released_at"),
        [(12, datetime(2024, 1, 2))],
    )


def test_typed_deliveries_round_trip_through_json(spark):
    rows = [
        delivery(
            '"quoted"\\\n\x1f',
            "2023-03-12 02:30:00",
            "Юля 🚲",
            -1,
            "999999999999.99",
            "0.10",
        ),
        delivery("1.50", "0999-01-01 00:00:00", "", 0, "-0.01", "0"),
        delivery(None, None, None, None, None, None),
    ]
    typed_df = make_df(spark, DELIVERIES, numbered(rows))
    payloads_df = to_payload(typed_df)
    assert (
        '\\u001f","order_ts":"2023-03-12 02:30:00","courier_id":"Юля 🚲"'
        in payloads_df.filter("id = 1").first().payload
    )
    parsed_df = parse_deliveries(payloads_df.toDF("id", "workflow_value")).filter(
        "readable"
    )
    assert_same_rows(
        parsed_df.select("id", *DELIVERY_VALUES),
        typed_df.select("id", *DELIVERY_VALUES),
    )
    assert values(parsed_df, "sum_delivery")[-1] == Decimal("999999999999.99")


def test_run_resumes_from_failed_layer(spark, awkward_folder, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        inject_write_failure(patch, DELIVERIES)
        end_to_end.feeds_to_ledger(spark, awkward_folder, root, "first")
    assert Warehouse(spark, root).read(LEDGER).isEmpty()

    monkeypatch.setattr(end_to_end, "load_raw", pytest.fail)
    ledger_df = end_to_end.feeds_to_ledger(spark, awkward_folder, root, "first").read(
        LEDGER
    )
    assert_same_rows(
        ledger_df.drop("id"),
        (row.values() for row in sql_rows(awkward_folder, "feeds_to_ledger")),
    )


def test_reset_allows_full_rerun_with_same_run_id(spark, awkward_folder, warehouse):
    def run_pipeline():
        return end_to_end.feeds_to_ledger(
            spark, awkward_folder, warehouse.root, "same", incremental=True
        ).read(LEDGER)

    first_run_df = run_pipeline()
    reset_tables(warehouse)
    assert not warehouse.snapshot().marks
    assert not any(
        map(warehouse.snapshot().paths, warehouse.snapshot().tables().values())
    )
    assert_same_rows(run_pipeline().drop("id"), first_run_df.drop("id"))


def test_deduplication_compares_amounts_at_full_precision(spark):
    amounts = [f"1.{'0' * 26}1", f"1.{'0' * 26}2", '"0.1' + "0" * 26 + '20e1"']
    payloads = [f'{{"sum":{amount}}}' for amount in amounts]
    payloads += ['{"tip_sum":1e-10000}', '{"tip_sum":0e10000}', '{"tip_sum":0}']
    deduplicated_df = distinct_deliveries(
        validate_deliveries(make_df(spark, RAW_DELIVERIES, make_raw_rows(*payloads)))
    )
    assert_same_rows(
        deduplicated_df.select("sum_delivery", "tip_sum"), [(1, None), (None, 0)] * 2
    )
