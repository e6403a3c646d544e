"""Ledger tests against hand-calculated values and a pure-Python reference implementation."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.operators.pricing import courier_ledger, courier_rating, order_payout
from haulbook.plans.ledger import PAYMENTS, rebuild_ledger, settle_previous_month
from haulbook.plans.running_ledger import RUNNING_LEDGER, refresh_ledger
from haulbook.tables import COURIERS, DELIVERIES, LEDGER
from haulbook.tariff import STANDARD_TARIFF, Tariff
from tests.support import (
    assert_same_rows,
    delivery,
    make_df,
    numbered,
    seed_tables,
    values,
)

OCTOBER = "2022-10-15 12:00:00"
NOVEMBER = "2022-11-15 12:00:00"
NAMED_COURIERS = [(f"c{number}", f"Courier {number}") for number in range(1, 9)]
DELIVERY_HISTORY = numbered(
    [
        delivery("o01", OCTOBER, "c1", 3),
        delivery("o02", OCTOBER, "c1", 4, "3000.10", "10.10"),
        delivery("o03", OCTOBER, "c2", 4),
        delivery("o04", OCTOBER, "c2", 4, "3000", "100"),
        delivery("o05", OCTOBER, "c3", 4),
        delivery("o06", OCTOBER, "c3", 5, "3000"),
        *(delivery(f"o{number:02}", OCTOBER, "c4", 5) for number in range(7, 16)),
        delivery("o16", OCTOBER, "c4", 4, "3000", "20"),
        delivery("o17", OCTOBER, "c5", 5, "3000"),
        delivery("o18", NOVEMBER, "c5", 2, "3000"),
        delivery("o19", OCTOBER, "c6", None, None, None),
        delivery("o20", OCTOBER, "c6", None, "5000", None),
        delivery(None, OCTOBER, "c7", 0),
        delivery("o21", OCTOBER, None, 3, "5000"),
    ]
)
# Courier, month, order count, then a string of turnover, mean rating, fee, pay, tips and reward ("-" means null).
EXPECTED_LEDGER_ROWS = [
    ("c1", 10, 2, "4000.10 3.5 1000.03 250.01 10.10 259.60"),
    ("c2", 10, 2, "4000 4 1000 360 100 455"),
    ("c3", 10, 2, "4000 4.5 1000 415 0 415"),
    ("c4", 10, 10, "12000 4.9 3000 2100 20 2119"),
    ("c5", 10, 1, "3000 5 750 150 0 150"),
    ("c5", 11, 1, "3000 2 750 150 0 150"),
    ("c6", 10, 2, "5000 - 1250 700 - -"),
    ("c7", 10, 0, "1000 0 250 100 0 100"),
    (None, 10, 1, "5000 3 1250 200 0 200"),
]
FLAT_TARIFF = Tariff.of(
    (None, "0.12", "0.01"), unassigned_pay="55.55", fee_share="0.333", tip_share="1"
)


@pytest.fixture
def stocked(warehouse):
    seed_tables(warehouse, {DELIVERIES: DELIVERY_HISTORY, COURIERS: NAMED_COURIERS})
    return warehouse


def test_ledger_handles_tier_boundaries_floors_rounding_and_nulls(stocked):
    names = dict(NAMED_COURIERS)
    expected = [
        (
            courier,
            names.get(courier),
            2022,
            month,
            orders,
            *(None if x == "-" else Decimal(x) for x in text.split()),
        )
        for courier, month, orders, text in EXPECTED_LEDGER_ROWS
    ]
    assert_same_rows(rebuild_ledger(stocked).drop("id"), expected)


def test_monthly_rating_scope_changes_only_months_with_different_tier(stocked):
    changed = (
        rebuild_ledger(stocked, "month")
        .drop("id")
        .subtract(rebuild_ledger(stocked).drop("id"))
    )
    assert_same_rows(
        changed.select("courier_id", "settlement_month", "courier_reward_sum"),
        [("c5", 10, 300)],
    )


def test_mean_rating_just_below_boundary_stays_in_lower_tier(spark):
    ratings = spark.range(3_000_000).select(
        F.lit("c").alias("courier_id"), F.least(F.col("id") + 3, F.lit(4))
    )
    courier = courier_rating(ratings.toDF("courier_id", "rate")).first()
    assert (courier.rate_avg, courier.pay_share) == (4, Decimal("0.05"))


def compute_reference_pay(rows, tariff):
    ratings_by_courier = defaultdict(list)
    for row in rows:
        ratings_by_courier[row["courier_id"]] += (
            [] if row["rate"] is None else [row["rate"]]
        )
    for row in rows:
        ratings = ratings_by_courier[row["courier_id"]]
        matches = (
            band
            for band in tariff.bands[:-1]
            if ratings and Fraction(sum(ratings), len(ratings)) < band.below
        )
        band = next(matches, tariff.bands[-1])
        pay = max((row["sum_delivery"] or 0) * band.share, band.floor)
        yield row, tariff.unassigned_pay if row["courier_id"] is None else pay


money_strategy = (
    st.none()
    | st.decimals(0, 10**9, places=2).map(str)
    | st.decimals(0, 4000, places=2).map(str)
)
delivery_strategy = st.builds(
    delivery,
    st.just("order"),
    st.sampled_from([OCTOBER, NOVEMBER, None]),
    st.sampled_from(["a", "b", "c", None]),
    st.sampled_from([None, 0, 4, 4, 5, 5, 5]),
    money_strategy,
    money_strategy,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(delivery_strategy, min_size=10, max_size=40).map(numbered),
    st.sampled_from([STANDARD_TARIFF, FLAT_TARIFF]),
)
def test_order_payouts_and_ledger_match_reference_implementation(spark, rows, tariff):
    deliveries = make_df(spark, DELIVERIES, rows).repartition(3)
    expected = list(compute_reference_pay(rows, tariff))
    assert_same_rows(
        order_payout(deliveries, tariff).select("id", "pay"),
        [(row["id"], pay) for row, pay in expected],
    )
    monthly_pay = defaultdict(Decimal)
    for row, pay in expected:
        monthly_pay[row["courier_id"], row["order_ts"] and row["order_ts"].month] += pay
    ledger = courier_ledger(deliveries, make_df(spark, COURIERS, []), tariff=tariff)
    assert_same_rows(
        ledger.select("courier_id", "settlement_month", "courier_order_sum"),
        [
            (*key, pay.quantize(Decimal("0.01"), ROUND_HALF_UP))
            for key, pay in monthly_pay.items()
        ],
    )


@pytest.mark.parametrize(
    "bands",
    [
        [],
        [("4", "0.05", "100")],
        [("4.5", "0.05", "100"), ("4", "0.07", "150"), (None, "0.1", "200")],
        [(None, "0.05", "100"), (None, "0.1", "200")],
        [(None, "0.07505", "100")],
        [(None, "0.05", "100.001")],
        [(None, "0.05", "-1")],
    ],
)
def test_rejects_invalid_tariff(bands):
    with pytest.raises(ValueError):
        Tariff.of(*bands)


def test_pay_share_supports_fractional_percentages(spark):
    amounts = ["0.07", "1333.34", "2000.01", "987654321.99"]
    share = Decimal("0.075")
    tariff = Tariff.of((None, str(share), "100"))
    deliveries = make_df(
        spark,
        DELIVERIES,
        numbered(delivery("o", OCTOBER, "a", amount=amount) for amount in amounts),
    )
    expected = [max(Decimal(amount) * share, 100) for amount in amounts]
    assert_same_rows(
        order_payout(deliveries, tariff).select("pay_share", "pay"),
        [(share, pay) for pay in expected],
    )
    ledger = courier_ledger(deliveries, make_df(spark, COURIERS, []), tariff=tariff)
    assert values(ledger, "courier_order_sum") == [round(sum(expected), 2)]


def test_decimal_overflow_raises_and_preserves_existing_ledger(stocked):
    original_rows = rebuild_ledger(stocked).collect()
    seed_tables(
        stocked,
        {
            DELIVERIES: numbered(
                [delivery("o", OCTOBER, "c1", 5, "999999999999.99")] * 2
            )
        },
    )
    with pytest.raises(Exception, match="too large"):
        rebuild_ledger(stocked)
    assert_same_rows(stocked.read(LEDGER), original_rows)


def test_settlement_overwrites_only_target_month(stocked):
    october = settle_previous_month(stocked, date(2022, 11, 30))
    assert values(october.filter("courier_id = 'c5'"), "courier_reward_sum") == [150]
    november = settle_previous_month(stocked, date(2022, 12, 1)).collect()
    assert [(row.courier_id, row.payment_date) for row in november] == [
        ("c5", date(2022, 12, 10))
    ]

    october_rerun = settle_previous_month(stocked, date(2022, 11, 5), "month")
    assert values(october_rerun.filter("courier_id = 'c5'"), "courier_reward_sum") == [
        300
    ]
    assert_same_rows(stocked.read(PAYMENTS), october_rerun.collect() + november)

    seed_tables(stocked, {DELIVERIES: []})
    assert settle_previous_month(stocked, date(2022, 11, 5)).isEmpty()
    assert_same_rows(stocked.read(PAYMENTS), november)


def test_refresh_reprices_past_months_preserves_ids_and_is_idempotent(spark, stocked):
    history = [
        *DELIVERY_HISTORY,
        *numbered(
            [delivery("p", "2022-08-01", "c2", 4), delivery("q", None, None)], first=100
        ),
    ]
    batch = numbered(
        [delivery("r", "2023-01-01", "c4", 0), delivery("s", None, None, tip="9")],
        first=200,
    )
    refresh_ledger(stocked, make_df(spark, DELIVERIES, history), batch_no=1)
    before = stocked.snapshot()

    changes = refresh_ledger(stocked, make_df(spark, DELIVERIES, batch), batch_no=2)
    after = stocked.snapshot()
    assert_same_rows(
        changes,
        [
            ("c4", 2022, 10, "repriced", 2100, 1560),
            ("c4", 2023, 1, "inserted", None, 150),
            (None, None, None, "extended", 200, 400),
        ],
    )
    rebuilt = courier_ledger(
        make_df(spark, DELIVERIES, history + batch), after.read(COURIERS)
    )
    assert_same_rows(after.read(RUNNING_LEDGER).drop("id"), rebuilt)
    key_cols = ["id", "courier_id", "settlement_year", "settlement_month"]
    assert (
        before.read(RUNNING_LEDGER)
        .select(key_cols)
        .subtract(after.read(RUNNING_LEDGER).select(key_cols))
        .isEmpty()
    )
    assert len(set(values(after.read(RUNNING_LEDGER), "id"))) == rebuilt.count()
    unchanged_partitions = set(before.paths(RUNNING_LEDGER)) & set(
        after.paths(RUNNING_LEDGER)
    )
    assert {path.rpartition("=")[2] for path in unchanged_partitions} == {"8", "11"}

    refresh_ledger(stocked, make_df(spark, DELIVERIES, batch), batch_no=2)
    with pytest.raises(ValueError, match="another tariff"):
        refresh_ledger(
            stocked, make_df(spark, DELIVERIES, batch), batch_no=3, tariff=FLAT_TARIFF
        )
    assert stocked.snapshot().version == after.version
