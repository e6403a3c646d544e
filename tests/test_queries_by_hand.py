"""Query tests on small synthetic tables, with expected rows calculated by hand rather than with SQL.

Courier a is rated 5 and 5 in December and 2 in January. That gives the top tier for December alone, the second tier
(7%, minimum 150) over all time, and the lowest tier for January alone. Courier b is unrated and earns 10%, minimum 200.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from haulbook.queries import detail, ingest, reports
from haulbook.tables import (
    COURIER_PAGES,
    DELIVERIES,
    DELIVERY_PAGES,
    ORDERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    RAW_RESTAURANTS,
    RESTAURANT_PAGES,
)
from tests.support import (
    assert_same_rows,
    to_compact_json,
    delivery,
    numbered,
    make_raw_rows,
    write_table,
)

LOWEST, SECOND, TOP = map(Decimal, ("0.05", "0.07", "0.10"))
JANUARY = datetime(2024, 1, 1)
FEBRUARY = datetime(2024, 2, 1)
MARCH_DATES = [datetime(2024, 3, day) for day in range(1, 5)]
MONTH_END_NOON = datetime(2024, 1, 31, 12)
DELIVERY_PAYLOAD = {
    "order_id": "o1",
    "order_ts": "2024-01-05 10:00:00",
    "courier_id": "a",
    "sum": 100,
    "tip_sum": 1,
}
COURIER_JSON = to_compact_json({"_id": "a", "name": "Ana"})

INPUT_TABLES = {
    DELIVERIES: numbered(
        [
            delivery("o1", "2022-12-01", "a", 5, "3000", "100"),  # pays 210
            delivery(
                "o2", "2022-12-31", "a", 5, "1000", "0"
            ),  # pays 150, including a top-up of 80 to the floor
            delivery("o3", "2023-01-29", "a", 2, None, "20"),  # pays 150
            delivery("o1", "2023-01-02", "b", None, "4000", None),  # pays 400
            delivery(None, None, None, 0, "8", "10"),  # pays 200
        ]
    ),
    RAW_DELIVERIES: [
        (1, to_compact_json(DELIVERY_PAYLOAD), JANUARY),
        (2, "{", JANUARY),
        (3, to_compact_json(DELIVERY_PAYLOAD | {"order_id": "o2", "rate": 6}), JANUARY),
        (4, to_compact_json(DELIVERY_PAYLOAD | {"address": "unread"}), FEBRUARY),
        (
            5,
            to_compact_json(DELIVERY_PAYLOAD | {"sum": 100.001, "tip_sum": 3}),
            FEBRUARY,
        ),
        (
            6,
            to_compact_json(
                DELIVERY_PAYLOAD
                | {
                    "order_id": "o3",
                    "order_ts": "2023-11-30 23:59:59",
                    "courier_id": "x",
                }
            ),
            FEBRUARY,
        ),
    ],
    RAW_COURIERS: make_raw_rows(COURIER_JSON, None, None),
    RAW_RESTAURANTS: make_raw_rows(
        {"_id": "r", "name": "Old"}, {"_id": "r", "name": "New"}
    ),
    ORDERS: [
        ("o1", MONTH_END_NOON, {"id": "r"}, None, Decimal(90), "CLOSED"),
        ("o2", MONTH_END_NOON, None, None, Decimal(100), "CANCELLED"),
        ("o4", MONTH_END_NOON, None, None, Decimal(7), "CLOSED"),
        ("o5", datetime(2024, 1, 31), None, None, None, "CLOSED"),
    ],
    COURIER_PAGES: [
        *[(1, 0, MARCH_DATES[0], f"[{COURIER_JSON}]")] * 2,
        (2, 0, MARCH_DATES[1], f"[{COURIER_JSON}]"),
        (3, 0, MARCH_DATES[2], '[{"_id":"a"}]'),
        (4, 50, MARCH_DATES[3], f"[{COURIER_JSON}]"),
    ],
    DELIVERY_PAGES: [
        (1, 0, MARCH_DATES[0], to_compact_json(list(range(50)))),
        (1, 50, MARCH_DATES[0], "[49,50]"),
    ],
    RESTAURANT_PAGES: [(1, 0, MARCH_DATES[0], "<html>")],
}
EXPECTED = {
    reports.floor_for_budget: [
        (2022, 12, 360, 150, 360, 1),
        (2023, 1, 550, 150, 550, 1),
        (None, None, 200, 200, 200, 1),
    ],
    reports.floor_topup_cost: [
        (2022, 12, SECOND, 2, 1, 360, 80),
        (2023, 1, SECOND, 1, 1, 150, 150),
        (2023, 1, TOP, 1, 0, 400, 0),
        (None, None, None, 1, 1, 200, 200),
    ],
    reports.settlement_rollup: [
        ("month", 2022, 12, 1, 4000, 360, 1000, 455),
        ("year", 2022, None, 1, 4000, 360, 1000, 455),
        ("month", 2023, 1, 2, 4000, 550, 1000, 169),
        ("year", 2023, None, 2, 4000, 550, 1000, 169),
        ("month", None, None, 0, 8, 200, 2, Decimal("209.50")),
        ("year", None, None, 0, 8, 200, 2, Decimal("209.50")),
        ("all", None, None, 2, 8008, 1110, 2002, Decimal("833.50")),
    ],
    reports.ledger_restatements: [("a", 2022, 12, TOP, SECOND, 500, 360, -140)],
    reports.ledger_null_exposure: [
        (2023, 1, "null_amount", 1, 150),
        *((2023, 1, case, 1, 400) for case in ("unrated_courier", "null_reward")),
        *(
            (None, None, case, 1, 200)
            for case in ("null_courier", "null_order_id", "null_order_ts")
        ),
    ],
    reports.courier_year_to_date: [
        ("a", 2022, 12, 455, 455, None),
        ("a", 2023, 1, 169, 169, -286),
        ("b", 2023, 1, None, 0, None),
    ],
    reports.tier_transitions: [
        (date(2023, 1, 1), 4, 1, 1),
        (date(2023, 1, 1), 0, 4, 1),
    ],
    reports.tier_scope_difference: [
        ("a", 2022, 12, SECOND, TOP, 360, 500, 140),
        ("a", 2023, 1, SECOND, LOWEST, 150, 100, -50),
    ],
    reports.rolling_courier_rating: [
        ("a", date(2022, 12, 1), 1, 5, 5),
        ("a", date(2022, 12, 31), 1, 5, 5),
        ("a", date(2023, 1, 29), 2, Decimal("3.5"), 4),
        ("b", date(2023, 1, 2), 0, None, None),
    ],
    reports.double_paid_orders: [("o1", 2, 2, 4, 210, 100)],
    reports.last_day_gap: [(date(2024, 1, 1), 3, 2, 1, 7)],
    reports.order_delivery_reconciliation: [
        ("o1", "amount_differs", MONTH_END_NOON, 90, 5, 100),
        ("o2", "not_closed", MONTH_END_NOON, 100, 3, 100),
        ("o3", "no_order", None, None, 6, 100),
        ("o4", "no_delivery", MONTH_END_NOON, 7, None, None),
        ("o5", "no_delivery", datetime(2024, 1, 31), None, None, None),
    ],
    reports.restaurant_monthly_fees: [
        ("r", "New", 2024, 1, 1, 100, 25),
        (None, None, 2023, 11, 1, 100, 25),
    ],
    detail.late_deliveries: [
        (FEBRUARY, date(2024, 1, 1), 1, 2, 0, 200),
        (FEBRUARY, date(2023, 11, 1), 3, 1, 1, 100),
    ],
    detail.layer_reconciliation: [
        (JANUARY, 3, 1, 1, 0, 0, 1, 100, 1),
        (FEBRUARY, 3, 0, 0, 1, 1, 1, 100, 3),
    ],
    detail.delivery_change_log: [
        (4, "o1", 1, 2, [], 0, 0),
        (5, "o1", 4, 3, ["sum", "tip_sum"], 0, 2),
    ],
    detail.courier_name_history: [
        ("a", 1, "Ana", MARCH_DATES[0], MARCH_DATES[2], 2),
        ("a", 2, None, MARCH_DATES[2], MARCH_DATES[3], 1),
        ("a", 3, "Ana", MARCH_DATES[3], None, 1),
    ],
    ingest.check_unique: [("couriers", COURIER_JSON, 1, 3), ("deliveries", "49", 0, 2)],
    ingest.fetch_audit: [
        *(("couriers", fetch_id, 2000, "complete", 1, 1, 0) for fetch_id in (1, 2, 3)),
        ("couriers", 4, 2000, "missing_page", 0, 0, 1),
        ("deliveries", 1, 1, "capped", 1, 50, 2),
        ("restaurants", 1, 2000, "bad_reply", 0, 0, 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("by-hand")
    for table, rows in INPUT_TABLES.items():
        write_table(folder, table, rows)
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_same_rows(query(spark, folder), EXPECTED[query])


def test_tip_at_threshold_is_not_an_outlier(spark, tmp_path):
    # Q1 and Q3 of the eight positive tips are 2% and 4%, so the outlier threshold is 10%.
    tips = ["0", "10", "20", "30", "30", "30", "40", "100.09", "100.10"]
    write_table(
        tmp_path,
        DELIVERIES,
        numbered(delivery("o", "2023-01-05", "a", tip=tip) for tip in tips),
    )
    expected = [(9, "a", date(2023, 1, 1), 1000, Decimal("100.10"), 1001, 1000)]
    assert_same_rows(reports.tip_outliers(spark, str(tmp_path)), expected)
