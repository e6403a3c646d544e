"""Test that streaming results are independent of arrival order and that streams recover from crashes."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from haulbook.operators.payloads import DELIVERY_VALUES
from haulbook.operators.pricing import courier_ledger
from haulbook.plans.maintenance import reset_tables
from haulbook.plans.running_ledger import RUNNING_LEDGER
from haulbook.queries.trial import create_sandbox_warehouse
from haulbook.sources.inputs import scan_table
from haulbook.sources.warehouse import Warehouse
from haulbook.streaming import corrections, ingest, matching, shifts, totals
from haulbook.streaming.catalog import STREAMS
from haulbook.streaming.landing import StreamSink, read_parquet_stream
from haulbook.streaming.reach import BatchBounds
from haulbook.tables import (
    COURIERS,
    COURIER_PAGES,
    DELIVERIES,
    DELIVERY_PAGES,
    LAYERS,
    ORDERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
)
from tests.support import (
    assert_same_rows,
    delivery,
    make_df,
    seed_tables,
    make_raw_rows,
    sql_rows,
    values,
    write_table,
)

# Maps each stream to its result reader and the name of its reference SQL query.
RESULTS = {
    "raw-deliveries": (
        lambda snapshot: snapshot.read(RAW_DELIVERIES).select("workflow_value"),
        "landed_deliveries",
    ),
    "deliveries": (
        lambda snapshot: snapshot.read(ingest.LIVE_DELIVERIES).select(DELIVERY_VALUES),
        "distinct_deliveries",
    ),
    "corrections": (
        lambda snapshot: snapshot.read(DELIVERIES).select(DELIVERY_VALUES),
        "corrected_deliveries",
    ),
    "couriers": (ingest.couriers_last_seen, "couriers_last_seen"),
    "ledger": (
        lambda snapshot: snapshot.read(RUNNING_LEDGER).drop("id"),
        "courier_ledger",
    ),
    "daily-totals": (
        lambda snapshot: snapshot.read(totals.DAILY_TOTALS),
        "daily_totals",
    ),
    "shifts": (
        lambda snapshot: snapshot.read(shifts.SHIFTS).drop(*shifts.MONTH_COLUMNS),
        "courier_shifts",
    ),
    "order-matches": (matching.order_punctuality, "order_punctuality"),
}


class StreamHarness:
    """Run a streaming job against temporary landing directories."""

    def __init__(self, name, warehouse, folder):
        self.job, self.tables = STREAMS[name]
        self.warehouse = warehouse
        self.folder = folder
        self.landed = 0
        for table in self.tables:
            (folder / table.name).mkdir()

    def land(self, table, rows):
        self.landed += 1
        staging_dir = self.folder / f"draft-{self.landed}"
        write_table(staging_dir, table, rows)
        staging_dir.rename(self.folder / table.name / str(self.landed))

    def start(self, every=None, checkpoint="progress"):
        streams = (
            read_parquet_stream(
                self.warehouse.spark, str(self.folder / table.name), table
            )
            for table in self.tables
        )
        return self.job(
            *streams, StreamSink(self.warehouse, str(self.folder / checkpoint), every)
        )

    def take(self, table, rows):
        self.land(table, rows)
        self.start().awaitTermination()


def simulate_crash(harness, monkeypatch, published):
    """Crash the stream after a batch is written or, if `published`, after it commits but before Spark checkpoints it."""
    apply_once = Warehouse.apply_once

    def failing_apply_once(warehouse, job, batch_no, change):
        def apply_and_maybe_fail(transaction):
            change(transaction)
            if not published:
                raise OSError("lost power")

        apply_once(warehouse, job, batch_no, apply_and_maybe_fail)
        raise OSError("lost power")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patched.setattr(Warehouse, "apply_once", failing_apply_once)
        harness.start().awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_with_out_of_order_data_and_crashes(
    spark, awkward_folder, tmp_path, monkeypatch, name
):
    harness = StreamHarness(
        name,
        create_sandbox_warehouse(
            spark, awkward_folder, COURIERS, DELIVERIES, *LAYERS["raw"]
        ),
        tmp_path,
    )
    rows_by_table = {
        table: pq.read_table(f"{awkward_folder}/{table.name}.parquet").to_pylist()
        for table in harness.tables
    }
    for rows in rows_by_table.values():
        Random(2).shuffle(rows)
    for batch_no in range(3):
        for table, rows in rows_by_table.items():
            harness.land(table, rows[batch_no::3])
        if batch_no < 2:
            simulate_crash(harness, monkeypatch, published=bool(batch_no))
        harness.start().awaitTermination()
    if name == "corrections":
        corrections.release_held_deliveries(
            harness.warehouse, scan_table(spark, awkward_folder, COURIER_PAGES)
        )

    read_result, sql_name = RESULTS[name]
    result_df = read_result(harness.warehouse.snapshot())
    assert_same_rows(
        result_df,
        (
            [row[column] for column in result_df.columns]
            for row in sql_rows(awkward_folder, sql_name)
        ),
    )


def test_malformed_responses_and_invalid_rows_are_quarantined_once(warehouse, tmp_path):
    # The malformed payloads are synthetic.
    seed_tables(warehouse, {RAW_COURIERS: []})
    page_harness = StreamHarness("raw-deliveries", warehouse, tmp_path)
    payload_harness = StreamHarness("deliveries", warehouse, tmp_path)
    for _ in range(2):
        page_harness.land(
            page_harness.tables[0],
            [(1, 0, datetime(2024, 3, 1), None), (1, 50, datetime(2024, 3, 1), "[{")]
            * 2,
        )
        page_harness.start(checkpoint="pages").awaitTermination()
        payload_harness.take(
            RAW_DELIVERIES, make_raw_rows("{", {"courier_id": "x"}, {})
        )
    assert values(warehouse.read(ingest.QUARANTINED_PAGES), "reply") == [None, "[{"]
    quarantine_df = warehouse.read(ingest.LIVE_DELIVERIES.quarantine).select(
        "id", "reason"
    )
    assert_same_rows(quarantine_df, [(1, "delivery_unreadable"), (2, "courier_exists")])
    assert warehouse.read(ingest.LIVE_DELIVERIES).count() == 1


def test_streaming_ledger_matches_full_recompute_after_each_batch(
    spark, warehouse, tmp_path
):
    seed_tables(warehouse, {COURIERS: [("a", "Ana")]})
    harness = StreamHarness("ledger", warehouse, tmp_path)
    deliveries = []
    query = harness.start(every="100 milliseconds")
    try:
        for month, rating in [(3, None), (5, 3), (1, 5)]:
            deliveries.append(delivery("order", f"2023-0{month}-01", "a", rating))
            harness.land(DELIVERIES, deliveries[-1:])
            query.processAllAvailable()
            expected_df = courier_ledger(
                make_df(spark, DELIVERIES, deliveries), warehouse.read(COURIERS)
            )
            assert_same_rows(warehouse.read(RUNNING_LEDGER).drop("id"), expected_df)
    finally:
        query.stop()


def test_lost_checkpoint_fails_instead_of_skipping_or_duplicating_rows(
    warehouse, tmp_path
):
    harness = StreamHarness("shifts", warehouse, tmp_path)
    harness.take(DELIVERIES, [delivery("first", "2023-01-01", "a")])
    harness.land(DELIVERIES, [delivery("second", "2023-01-01", "a")])
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        harness.start(checkpoint="elsewhere").awaitTermination()
    assert values(warehouse.read(shifts.SHIFTS), "row_count") == [1]


def test_batch_cleans_up_scratch_directories(spark, warehouse, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.glob("haulbook/scratch-*"))
    StreamHarness("shifts", warehouse, tmp_path).take(
        DELIVERIES, [delivery("order", "2023-01-01", "a")]
    )
    assert set(checkpoint_dir.glob("haulbook/scratch-*")) == dirs_before
    assert warehouse.read(shifts.SHIFTS).count() == 1


def test_late_delivery_merges_shifts_across_month_boundary(warehouse, tmp_path):
    harness = StreamHarness("shifts", warehouse, tmp_path)
    timestamps = [
        "2023-01-31 22:00:00",
        "2023-02-01 02:00:00",
        "2023-02-01 04:00:00.000001",
    ]
    harness.take(
        DELIVERIES, [delivery("order", ts, "a", tip=None) for ts in timestamps]
    )
    assert warehouse.read(shifts.SHIFTS).count() == 3
    harness.take(DELIVERIES, [delivery("late", "2023-02-01 00:00:00", "a", tip="5")])
    first_ts, second_ts, third_ts = map(datetime.fromisoformat, timestamps)
    expected = [
        ("a", first_ts, second_ts, 3, 3000, 5),
        ("a", third_ts, third_ts, 1, 1000, None),
    ]
    assert_same_rows(
        warehouse.read(shifts.SHIFTS).drop(*shifts.MONTH_COLUMNS), expected
    )


def test_matching_handles_either_arrival_order_with_inclusive_bounds(
    warehouse, tmp_path
):
    def make_raw_deliveries(*times):
        return make_raw_rows(
            *({"order_id": "o", "delivery_ts": f"2023-03-12 {time}"} for time in times)
        )

    harness = StreamHarness("order-matches", warehouse, tmp_path)
    order_ts = datetime(2023, 3, 12, 1)
    harness.take(RAW_DELIVERIES, make_raw_deliveries("02:30:00.9", "02:30:01"))
    harness.take(
        ORDERS,
        [
            {"order_id": order_id, "order_date": order_ts, "final_status": "CLOSED"}
            for order_id in "op"
        ],
    )
    harness.take(
        RAW_DELIVERIES, make_raw_deliveries("00:59:59", "01:00:00", "01:00:00")
    )
    expected = [("o", order_ts, 3, order_ts, False), ("p", order_ts, 0, None, True)]
    assert_same_rows(matching.order_punctuality(warehouse.snapshot()), expected)


def test_batch_bounds_with_late_row_exclude_other_keys_and_intervening_months(spark):
    existing_rows = [
        delivery("o", f"2023-{month:02}-10", courier)
        for month in range(1, 13)
        for courier in "ab"
    ]
    batch = [
        delivery("late", "2023-01-10 01:00", "a"),
        delivery("new", "2023-12-09 23:00", "a"),
    ]
    bounds = BatchBounds.of(
        make_df(spark, DELIVERIES, batch),
        "courier_id",
        "order_ts",
        "order_ts",
        timedelta(hours=1),
    )
    assert bounds.months == {"2023-01-01", "2023-12-01"}
    matched_df = bounds.within(
        make_df(spark, DELIVERIES, existing_rows), "order_ts", "order_ts"
    )
    assert_same_rows(
        matched_df.select("courier_id", "order_ts"),
        [("a", datetime(2023, month, 10)) for month in (1, 12)],
    )


def test_stream_backfills_from_new_checkpoint_after_reset(warehouse, tmp_path):
    harness = StreamHarness("raw-deliveries", warehouse, tmp_path)
    harness.take(
        DELIVERY_PAGES,
        [(1, 0, datetime(2024, 3, 1), "[{}]"), (1, 50, datetime(2024, 3, 1), None)],
    )
    reset_tables(warehouse, ["raw"])
    assert warehouse.read(ingest.QUARANTINED_PAGES).isEmpty()
    harness.start(checkpoint="afresh").awaitTermination()
    assert values(warehouse.read(RAW_DELIVERIES), "workflow_value") == ["{}"]
