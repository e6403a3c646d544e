"""Generate small input tables dominated by edge cases. All data, including the malformed JSON, is synthetic.

Values are sampled from short lists to produce many combinations of nulls, ties, duplicates and boundary values.
The keys are skewed: one courier and one order id each account for about a third of the rows.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from haulbook import tables
from tests.support import to_compact_json, write_table

COURIER_IDS = (
    ["fleet"] * 14
    + [None, None, "", "c1 ", "C1", "я", "🚲", "ｚ"]
    + [f"c{i}" for i in range(20)]
)
NAMES = [None, "", "Ana", "ana", "Ana ", "Zoë", "Zoë", 'say "hi"\n\\', "Юля 🚲"]
RESTAURANT_IDS = [None, "", "c1"] + [f"r{i}" for i in range(6)]
NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "7",
    '{"_id":"cut',
    '{"_id":"a"} {"_id":"b"}',
    "{'_id':'quoted'}",
]
NON_ARRAY_RESPONSES = [
    None,
    "",
    '{"code":429}',
    "<html>busy</html>",
    '[{"_id":"cut"',
    "[] []",
]
# Month and year boundaries, a leap day, and daylight saving time gaps and overlaps.
BOUNDARY_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2022-12-31 23:59:59",
        "2023-01-01 00:00:00",
        "2023-03-12 00:30:00",
        "2023-07-15 22:00:00",
        "2023-08-31 00:00:00",
        "2023-09-01 00:00:00",
        "2023-09-30 22:00:00",
        "2023-11-05 00:30:00",
        "2024-01-31 00:00:00",
        "2024-02-01 00:00:00",
        "2024-02-14 12:00:00",
        "2024-02-29 00:00:00",
    )
]
# Sentinel values that other systems use for a missing timestamp.
SENTINEL_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1970, 1, 1),
    datetime(9999, 12, 31, 23, 59, 59),
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 3600, 5400, 5401, 7200, 7201, 14400, 29 * 86400)
]


def write_edge_case_tables(folder: Path, seed: int) -> None:
    rng = Random(seed)
    order_timestamps = {f"o{i}": _random_timestamp(rng) for i in range(260)}
    deliveries = [_make_delivery_record(rng, order_timestamps) for _ in range(420)]
    couriers = [_make_list_record(rng, COURIER_IDS) for _ in range(90)]
    restaurants = [_make_list_record(rng, RESTAURANT_IDS) for _ in range(40)]
    windows = [(None, None)] + [
        (datetime(2023, month, 1), datetime(2023, month, 30)) for month in (4, 9, 11)
    ]
    rows_by_table = {
        tables.DELIVERIES: [
            _make_typed_delivery(rng, row_id)
            for row_id in rng.sample(range(-5, 5000), 700)
        ],
        tables.COURIERS: [
            (courier_id, rng.choice(NAMES))
            for courier_id in ["fleet", "", "idle", *COURIER_IDS[-16:]]
        ],
        tables.ORDERS: [
            _make_order(rng, order_id, order_ts)
            for order_id, order_ts in list(order_timestamps.items())[:230]
        ],
        tables.RAW_DELIVERIES: [
            (*row, *rng.choice(windows))
            for row in _make_raw_rows(rng, deliveries[:350], 600)
        ],
        tables.RAW_COURIERS: _make_raw_rows(rng, couriers[:50], 70),
        tables.RAW_RESTAURANTS: _make_raw_rows(rng, restaurants[:25], 40),
        tables.DELIVERY_PAGES: _make_pages(rng, deliveries[250:]),
        tables.COURIER_PAGES: _make_pages(rng, couriers[30:]),
        tables.RESTAURANT_PAGES: _make_pages(rng, restaurants[15:]),
    }
    # Put each sentinel both first and last, so that a stream sees it in both a new and an already stored month.
    for row_id, order_ts in zip(
        [-30, -20, -10, 6000, 6010, 6020], SENTINEL_TIMESTAMPS * 2, strict=True
    ):
        rows_by_table[tables.DELIVERIES].append(
            _make_typed_delivery(rng, row_id)
            | {"order_ts": order_ts, "courier_id": "c7"}
        )
    records_by_feed = {
        "deliveries": deliveries[200:],
        "couriers": couriers,
        "restaurants": restaurants,
    }
    rows_by_table[tables.SERVICE_RECORDS] = _make_service_records(rng, records_by_feed)
    for table, rows in rows_by_table.items():
        write_table(folder, table, rows)


def _random_timestamp(rng: Random) -> datetime:
    return rng.choice(BOUNDARY_TIMESTAMPS) + rng.choice(TIME_OFFSETS)


def _maybe_null(rng: Random, value: object, null_probability: float = 0.1) -> object:
    return None if rng.random() < null_probability else value


def _random_amount(rng: Random) -> Decimal:
    return (
        Decimal(
            rng.choice(
                [-500, 0, 1, 101, 100000, 200000, 218750, 300010, rng.randrange(600000)]
            )
        )
        / 100
    )


def _make_typed_delivery(rng: Random, row_id: int) -> dict:
    courier_id = rng.choice(COURIER_IDS)
    courier_rng = Random(str(courier_id))
    ratings = courier_rng.choice(
        [
            [None],
            [5],
            [4],
            [4, 5],
            [4, 5, None],
            [5] * 9 + [4],
            [0, 3, 5],
            [-7, 1],
            [6, 3],
        ]
    )
    order_id = rng.choice(
        ["", f"o{rng.randrange(260)}", *(f"p{rng.randrange(30000)}" for _ in range(40))]
    )
    return {
        "id": row_id,
        "order_id": _maybe_null(rng, "o0" if courier_id == "fleet" else order_id),
        "order_ts": _maybe_null(
            rng,
            _random_timestamp(rng)
            + timedelta(microseconds=rng.choice([0, 0, 0, 999999])),
        ),
        "courier_id": courier_id,
        "rate": rng.choice(ratings),
        "sum_delivery": _maybe_null(rng, _random_amount(rng)),
        "tip_sum": _maybe_null(
            rng, _random_amount(rng), courier_rng.choice([0.1, 0.5, 1.0])
        ),
    }


def _make_order(rng: Random, order_id: str, order_ts: datetime) -> dict:
    items = [
        {
            "title": rng.choice(NAMES),
            "price": _maybe_null(rng, _random_amount(rng)),
            "quantity": _maybe_null(rng, quantity),
        }
        for quantity in range(rng.randrange(4))
    ]
    return {
        "order_id": order_id,
        "order_date": _maybe_null(
            rng, order_ts + timedelta(microseconds=rng.choice([0, 0, 1]))
        ),
        "restaurant": _maybe_null(rng, {"id": rng.choice(RESTAURANT_IDS)}),
        "order_items": _maybe_null(rng, [_maybe_null(rng, item) for item in items]),
        "order_cost": _maybe_null(rng, _random_amount(rng)),
        "final_status": rng.choice(
            ["CLOSED"] * 6 + ["closed", "OPEN", "CANCELLED", None]
        ),
    }


def _make_delivery_record(rng: Random, order_timestamps: dict[str, datetime]) -> dict:
    def sample_mostly_valid(valid: list, invalid: list) -> object:
        return rng.choice(valid if rng.random() < 0.92 else invalid)

    order_id = rng.choice(["o0", *rng.sample(list(order_timestamps), 2)])
    delivery_ts = order_timestamps[order_id] + rng.choice(
        [*TIME_OFFSETS, timedelta(seconds=-1)]
    )
    invalid_timestamps = [
        "2023-02-30 10:00:00",
        "2023-9-01 10:00:00",
        "2023-09-01T10:00:00",
        "2023-09-01 24:00:00",
        "",
        5,
    ]
    record = {
        "order_id": _maybe_null(rng, order_id),
        "order_ts": sample_mostly_valid(
            [
                f"{order_timestamps[order_id]}",
                f"{order_timestamps[order_id]}.999",
                f"{order_timestamps[order_id]}+03",
                None,
            ],
            invalid_timestamps,
        ),
        "delivery_ts": sample_mostly_valid(
            [f"{delivery_ts}", f"{delivery_ts}.5"], [None, "pending"]
        ),
        "courier_id": rng.choice(COURIER_IDS),
        "rate": sample_mostly_valid(
            [0, 3, 4, 5, 5, "5", " +4 ", None],
            [6, -1, 4.5, 4.0, "", "five", True, 2**31],
        ),
        "sum": sample_mostly_valid(
            [
                1000,
                1000.0,
                "1e3",
                " 3000.10 ",
                100.001,
                100.002,
                2.005,
                ".5",
                "7.",
                None,
            ],
            [0, 0.004, -3, "1,5", "", 10**12, "999999999999.995", {"value": 1}],
        ),
        "tip_sum": sample_mostly_valid(
            [0, 0, 10.1, "10.10", -0.004, 0.005, None], [-0.005, -1, "5%", [1]]
        ),
        "meta": {"rate": 1, "sum": "x"},
        "Rate": 2,
    }
    return {key: value for key, value in record.items() if rng.random() < 0.96}


def _make_list_record(rng: Random, ids: list) -> dict:
    record = {
        "_id": rng.choice(ids),
        "name": rng.choice([*NAMES, 12, False]),
        "tags": ["a]", {"_id": "x"}],
    }
    return {key: value for key, value in record.items() if rng.random() < 0.9}


def _serialize_with_random_format(rng: Random, value: object) -> str:
    return rng.choice(
        [
            to_compact_json(value),
            to_compact_json(value),
            json.dumps(value),
            f" {json.dumps(value, indent=1)}\n",
        ]
    )


def _make_raw_rows(rng: Random, records: list[dict], n_rows: int) -> list[tuple]:
    return [
        (
            row_id,
            (
                _serialize_with_random_format(rng, rng.choice(records))
                if rng.random() < 0.9
                else rng.choice(NON_OBJECT_PAYLOADS)
            ),
        )
        for row_id in rng.sample(range(10 * n_rows), n_rows)
    ]


def _make_pages(rng: Random, records: list[dict]) -> list[tuple]:
    """Build page rows with one fetch per pagination stop condition. A page size of None means a non-array response."""
    fetches = [
        {0: 50, 50: 3, 100: 50, 150: None},
        {0: 0, 50: 50},
        {0: 50, 50: 0},
        {0: 53, 50: 49},
        {0: 50, 50: 50, 100: 50, 150: 50, 200: 2},
        {0: 50},
        {0: 50, 100: 4},
        {50: 4},
        {0: 50, 50: None, 100: 1},
        {0: None},
        {-50: 2, 0: 50, 25: 1, 50: 7},
        {25: 6},
    ]
    start_times = [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2024, 3, 1),
        datetime(2024, 3, 1),
        datetime(2025, 1, 10),
    ]
    rows = []
    for fetch_id, page_sizes in zip(
        rng.sample(range(100), len(fetches)), fetches, strict=True
    ):
        start_time = rng.choice(start_times)
        for page_index, (offset, size) in enumerate(page_sizes.items()):
            if size is None:
                response = rng.choice(NON_ARRAY_RESPONSES)
            else:
                response = _serialize_with_random_format(
                    rng, rng.choices([*records, None, 7, "text", []], k=size)
                )
            rows += [
                (fetch_id, offset, start_time + timedelta(seconds=page_index), response)
            ] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def _make_service_records(
    rng: Random, records_by_feed: dict[str, list[dict]]
) -> list[tuple]:
    """Build record versions that start or expire around the morning of 2024-04-12, dated at or near month boundaries."""
    change_times = [datetime(2024, 1, 1)] * 4 + [
        datetime(2024, 4, 12, *time) for time in [(8, 55), (9, 0), (9, 1)]
    ]
    month_boundaries = [
        datetime(2023, 12, 1),
        datetime(2024, 3, 1),
        datetime(2024, 3, 31),
        datetime(2024, 4, 1),
    ]
    rows = []
    for row_id in rng.sample(range(5000), 700):
        feed = rng.choice(["deliveries", "deliveries", *records_by_feed])
        record_date = rng.choice(month_boundaries) + timedelta(
            microseconds=rng.choice([-1, 0, 0, 1])
        )
        keys = (
            (None, _maybe_null(rng, record_date))
            if feed == "deliveries"
            else (rng.choice(COURIER_IDS), None)
        )
        payload = (
            to_compact_json(rng.choice(records_by_feed[feed]))
            if rng.random() < 0.9
            else rng.choice(NON_OBJECT_PAYLOADS)
        )
        rows.append(
            (
                row_id,
                feed,
                *keys,
                rng.choice(change_times),
                _maybe_null(rng, rng.choice(change_times), 0.7),
                payload,
            )
        )
    return rows
