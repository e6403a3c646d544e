"""Test that settlement includes corrected, released and streamed deliveries. All payloads are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from haulbook.cli import main
from haulbook.plans import corrections
from haulbook.plans.ledger import PAYMENTS, rebuild_ledger, settle_previous_month
from haulbook.streaming.corrections import (
    QUARANTINED_CORRECTIONS,
    release_held_deliveries,
)
from haulbook.streaming.ingest import LIVE_DELIVERIES
from haulbook.tables import (
    COURIER_PAGES,
    COURIERS,
    DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
)
from tests.support import (
    assert_same_rows,
    delivery,
    make_df,
    numbered,
    seed_tables,
    make_raw_rows,
    values,
)
from tests.test_streams import StreamHarness

DELIVERY_PAYLOAD = {
    "order_id": "o",
    "order_ts": "2023-05-01 12:00:00",
    "courier_id": "a",
    "rate": 5,
    "sum": 100,
    "tip_sum": 0,
}
ORPHAN_PAYLOAD = DELIVERY_PAYLOAD | {"order_id": "p", "courier_id": "new"}
PAY_DAY = date(2023, 6, 5)


@pytest.fixture
def stocked(warehouse):
    history = [
        *[delivery("o", "2023-05-01", "a")] * 2,
        delivery("old", "2021-01-01", "a"),
        delivery(None, None, "a"),
    ]
    seed_tables(
        warehouse,
        {
            COURIERS: [("a", "Ana")],
            RAW_COURIERS: make_raw_rows({"_id": "a"}),
            DELIVERIES: numbered(history),
        },
    )
    return warehouse


@pytest.fixture
def listing(spark):
    return make_df(
        spark,
        COURIER_PAGES,
        [(1, 0, datetime(2023, 6, 1), '[{"_id":"new","name":"Neo"},{"_id":"idle"}]')],
    )


def settle_and_get_rewards(warehouse, *delivery_tables):
    return dict(
        settle_previous_month(warehouse, PAY_DAY, priced=delivery_tables)[
            "courier_id", "courier_reward_sum"
        ].collect()
    )


def test_merged_order_is_paid_once(stocked):
    seed_tables(
        stocked, {RAW_DELIVERIES: make_raw_rows(DELIVERY_PAYLOAD | {"tip_sum": 20})}
    )
    corrections.merge_delivery_corrections(stocked)
    assert settle_and_get_rewards(stocked, DELIVERIES) == {"a": 400}
    options = [
        "--warehouse",
        stocked.root,
        "--as-of",
        str(PAY_DAY),
        "--deliveries",
        "current_deliveries",
    ]
    assert main(["settle", *options]) == 0
    assert values(stocked.read(PAYMENTS), "courier_reward_sum") == [219]


def test_released_delivery_is_paid(stocked, listing):
    seed_tables(stocked, {RAW_DELIVERIES: make_raw_rows(ORPHAN_PAYLOAD)})
    corrections.hold_orphan_deliveries(stocked)
    corrections.replay_held_deliveries(stocked, listing)
    assert settle_and_get_rewards(
        stocked, DELIVERIES, corrections.RELEASED_DELIVERIES
    ) == {"a": 400, "new": 200}


def test_streamed_delivery_is_paid(stocked, tmp_path):
    StreamHarness("deliveries", stocked, tmp_path).take(
        RAW_DELIVERIES, make_raw_rows(DELIVERY_PAYLOAD)
    )
    assert settle_and_get_rewards(stocked, LIVE_DELIVERIES) == {"a": 200}
    assert values(
        rebuild_ledger(stocked, priced=[LIVE_DELIVERIES]), "courier_order_sum"
    ) == [200]


def test_settlement_uses_latest_valid_version_from_corrections_stream(
    stocked, listing, tmp_path
):
    def get_old_partition_paths():
        return [
            path
            for path in stocked.snapshot().paths(DELIVERIES)
            if path.endswith("2021-01-01")
        ]

    harness = StreamHarness("corrections", stocked, tmp_path)
    harness.take(
        RAW_DELIVERIES,
        make_raw_rows(
            DELIVERY_PAYLOAD | {"tip_sum": 20},
            DELIVERY_PAYLOAD | {"rate": 9},
            ORPHAN_PAYLOAD,
            {"courier_id": "x"},
            first=10,
        ),
    )
    paths_before = get_old_partition_paths()
    harness.take(
        RAW_DELIVERIES,
        make_raw_rows(
            DELIVERY_PAYLOAD | {"tip_sum": 40},
            ORPHAN_PAYLOAD | {"courier_id": "a"},
            ORPHAN_PAYLOAD | {"courier_id": "x"},
        ),
    )
    assert settle_and_get_rewards(stocked, DELIVERIES) == {"a": 419}
    for _ in range(2):
        release_held_deliveries(stocked, listing)
    assert settle_and_get_rewards(stocked, DELIVERIES) == {"a": 219, "new": 200}
    assert get_old_partition_paths() == paths_before != []
    assert_same_rows(stocked.read(COURIERS), [("a", "Ana"), ("new", "Neo")])
    assert_same_rows(
        stocked.read(QUARANTINED_CORRECTIONS).select("id", "reason"),
        [
            (4, "stored_order_key_null"),
            (11, "rating_range"),
            (13, "order_key_null"),
            (3, "courier_exists"),
        ],
    )
