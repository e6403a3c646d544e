"""Report tests on cases small enough to verify by hand. All records are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from haulbook.operators.paging import Paging
from haulbook.operators.pricing import order_payout
from haulbook.reports.balances import corrected_ledger, courier_balances
from haulbook.reports.fetches import fetch_differences
from haulbook.reports.orders import concurrent_deliveries
from haulbook.reports.quality import lookalike_names, volume_gaps
from haulbook.reports.ratings import tier_headroom
from haulbook.reports.raw_layer import unknown_courier_matches
from haulbook.sources.inputs import scan_table
from haulbook.tables import (
    DELIVERIES,
    DELIVERY_PAGES,
    ORDERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    TIME,
)
from haulbook.tariff import Tariff
from tests.support import (
    assert_same_rows,
    to_compact_json,
    delivery,
    make_df,
    numbered,
    make_raw_rows,
    values,
)


def test_overpayment_is_deducted_from_later_transfers(spark):
    january = [delivery("o", "2023-01-10", "a", rate=None, tip=None)] * 4
    later_months = [
        delivery("o", f"2023-0{month}-10", "a", rate=3, tip=tip)
        for month, tip in [(2, "0"), (4, "400")]
    ]
    balances = courier_balances(make_df(spark, DELIVERIES, january + later_months))
    assert_same_rows(
        balances.select(
            "settlement_month", "pay_share", "owed_to_date", "transfer", "overpaid"
        ),
        [
            (1, Decimal("0.10"), 800, 800, 0),
            (2, Decimal("0.05"), 500, 0, 300),
            (4, Decimal("0.05"), 980, 180, 0),
        ],
    )


def test_deduplication_can_reprice_another_month(spark):
    history = [
        delivery("clean", "2023-01-10", "a"),
        delivery("twice", "2023-02-10", "a", rate=0),
        delivery("twice", "2023-02-10", "b"),
        *[delivery(None, "2023-02-10", "b")] * 2,
    ]
    assert_same_rows(
        corrected_ledger(make_df(spark, DELIVERIES, numbered(history))),
        [("a", 2023, 1, 1, 1, 100, 200, -100), ("a", 2023, 2, 1, 0, 100, 0, 100)],
    )


def test_headroom_handles_tier_boundary_and_unrated_courier(spark):
    courier_ratings = {"low": [3], "on the bound": [4, 5], "unrated": [None]}
    rows = [
        delivery("o", None, courier, rating)
        for courier, ratings in courier_ratings.items()
        for rating in ratings
    ]
    assert_same_rows(
        tier_headroom(make_df(spark, DELIVERIES, rows)),
        [
            ("low", 1, 1, 1, 50, None, None),
            ("on the bound", 2, 3, 8, 50, 1, 150),
            ("unrated", 0, 4, None, None, 1, 100),
        ],
    )


def test_adding_headroom_ratings_changes_pay_by_reported_amount(spark, awkward_folder):
    history = scan_table(spark, awkward_folder, DELIVERIES)
    headroom = tier_headroom(history).collect()

    def compute_pay(extra_ratings):
        priced = order_payout(
            history, history=history.union(make_df(spark, DELIVERIES, extra_ratings))
        )
        return dict(priced.groupBy("courier_id").sum("pay").collect())

    before = compute_pay([])
    for direction, column, rating, sign in [
        ("rise", "gain_on_rise", 5, 1),
        ("fall", "loss_on_fall", 0, -1),
    ]:
        couriers = (
            row.courier_id
            for row in headroom
            for _ in range(row[f"ratings_to_{direction}"] or 0)
        )
        after = compute_pay(
            delivery("new", None, courier, rating) for courier in couriers
        )
        for row in headroom:
            assert abs(
                sign * (after[row.courier_id] - before[row.courier_id])
                - (row[column] or 0)
            ) <= Decimal("0.005")


def test_final_balances_match_ledger_share_and_pay(spark, awkward_folder):
    history = scan_table(spark, awkward_folder, DELIVERIES)
    balances = (
        courier_balances(history)
        .orderBy("settlement_year", "settlement_month")
        .collect()
    )
    final_balances = {
        row.courier_id: (row.courier_id, row.pay_share, row.owed_to_date)
        for row in balances
    }
    owed = F.round(F.sum("pay") + F.zeroifnull(F.sum("tip_sum")) * Decimal("0.95"), 2)
    priced = order_payout(history).filter("courier_id IS NOT NULL")
    assert_same_rows(
        final_balances.values(), priced.groupBy("courier_id", "pay_share").agg(owed)
    )


def test_headroom_is_null_when_next_tier_is_unreachable(spark):
    tariff = Tariff.of(("5", "0.05", "100"), (None, "0.10", "200"))
    headroom = tier_headroom(
        make_df(spark, DELIVERIES, [delivery("o", None, "a", rate=4)]), tariff
    )
    assert_same_rows(headroom.select("ratings_to_rise", "gain_on_rise"), [(None, None)])


def test_concurrent_deliveries_treats_end_time_as_exclusive(spark):
    intervals = [(10, 11), (11, 14), (12, 13), (12, 15), (13, 16), (17, 17)]
    payloads = (
        {"order_id": f"o{number}", "courier_id": "a"}
        | {
            "order_ts": f"2023-01-01 {start}:00:00",
            "delivery_ts": f"2023-01-01 {end}:00:00",
        }
        for number, (start, end) in enumerate(intervals)
    )
    peaks = concurrent_deliveries(
        make_df(spark, RAW_DELIVERIES, make_raw_rows(*payloads))
    )
    assert_same_rows(
        peaks.drop("order_month"), [("a", 5, 3, 3, datetime(2023, 1, 1, 12))]
    )


def test_courier_match_is_suggested_only_when_unambiguous(spark):
    couriers = make_raw_rows(
        {"_id": "ab"}, {"_id": "ab", "name": "Renamed"}, {"_id": "cd"}, {"_id": "CD"}
    )
    deliveries = make_raw_rows(
        *(
            {"courier_id": key, "sum": 5}
            for key in ["ab", " AB", " AB", "Cd", "ef", None]
        )
    )
    assert_same_rows(
        unknown_courier_matches(
            make_df(spark, RAW_DELIVERIES, deliveries),
            make_df(spark, RAW_COURIERS, couriers),
        ),
        [(" AB", 2, 10, 1, "ab"), ("Cd", 1, 5, 2, None), ("ef", 1, 5, 0, None)],
    )


def test_compares_only_complete_fetches_of_same_window(spark):
    def make_page(fetch_id, month, **tips):
        records = [{"order_id": order, "tip_sum": tip} for order, tip in tips.items()]
        return fetch_id, 0, datetime(2024, month, fetch_id), to_compact_json(records)

    capped = make_page(2, 3, w=0, x=0, y=0, z=0)
    next_month = make_page(5, 4, other=0)
    pages = [
        make_page(1, 3, kept=0, gone=0, tipped=0),
        capped,
        make_page(3, 3, kept=0, tipped=5, late=0),
        make_page(4, 3),
        next_month,
    ]
    diffs = fetch_differences(
        make_df(spark, DELIVERY_PAGES, pages * 2),
        make_df(spark, ORDERS, []),
        Paging(page_size=4),
    )
    expected = [
        (1, 3, "gone", "withdrawn"),
        (1, 3, "tipped", "changed"),
        (1, 3, "late", "added"),
    ]
    expected += [(3, 4, order, "withdrawn") for order in ("kept", "tipped", "late")]
    assert_same_rows(diffs.drop("from_date"), expected)


def test_volume_gaps_use_same_weekday_baseline(spark):
    def get_row_count(day):
        return {20: 0, 21: 2, 22: 3}.get(day, 0 if day % 7 == 3 else 6)

    timestamps = [
        datetime(2024, 1, day, 12)
        for day in range(1, 26)
        for _ in range(get_row_count(day))
    ]
    df = make_df(spark, {"placed": TIME}, zip([*timestamps, None]))
    gaps = volume_gaps(df, "placed", weeks=2, fewest_usual=6)
    assert_same_rows(
        gaps, [(date(2024, 1, 20), 0, 6, False), (date(2024, 1, 21), 2, 6, False)]
    )
    assert values(
        volume_gaps(df, "placed", weeks=2, fewest_usual=7), "low_confidence"
    ) == [True, True]


def test_volume_gaps_cover_entire_outage_and_ignore_spikes_and_sentinel_dates(spark):
    counts = [30] * 30 + [900] + [30] * 4 + [0] * 49 + [30]
    timestamps = [
        datetime(2023, 12, 1) + timedelta(days)
        for days, count in enumerate(counts)
        for _ in range(count)
    ]
    gaps = volume_gaps(
        make_df(
            spark, {"placed": TIME}, zip([*timestamps, *[datetime(9999, 12, 31)] * 99])
        ),
        "placed",
    )
    assert_same_rows(
        gaps, [(date(2024, 1, 5) + timedelta(days), 0, 30, False) for days in range(49)]
    )


def test_volume_gaps_in_small_table_are_flagged_low_confidence(spark, data_root):
    gaps = volume_gaps(
        scan_table(spark, str(data_root / "sf0.001"), ORDERS), "order_date"
    )
    assert (
        gaps.filter("month(order_day) = 3 AND row_count = 0 AND low_confidence").count()
        >= 10
    )


def test_name_matching_ignores_case_whitespace_and_unicode_form_but_not_accents(spark):
    names = [
        ("e", "Zo\u00eb Lee"),
        ("b", "Zo\u00eb Lee"),
        ("a", " ZOE\u0308\u00a0 lee"),
        ("c", "Zo\u00eb Lee"),
    ]
    names += [
        ("d", "Zoe Lee"),
        ("e", "Renamed"),
        ("f", " "),
        ("g", ""),
        ("h", None),
        (None, "Zoe Lee"),
    ]
    couriers = make_df(
        spark,
        RAW_COURIERS,
        make_raw_rows(*({"_id": key, "name": name} for key, name in names)),
    )
    assert_same_rows(
        lookalike_names(couriers).drop("record_name"),
        [(key, "a", 3, 2) for key in "abc"],
    )
