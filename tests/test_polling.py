"""Tests for polling, retries and backfills against stub services. All responses and records are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from haulbook.operators.paging import Paging
from haulbook.plans.polling import (
    FAILED_POLLS,
    PollFailed,
    backfill_months,
    fetch_feeds,
    poll_and_ingest,
)
from haulbook.queries.ledger import backfill_from_service
from haulbook.sources.recorded_service import RecordedService
from haulbook.sources.service import FeedRequest, LiveService
from haulbook.tables import (
    COURIER_PAGES,
    DELIVERY_PAGES,
    LAYERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    SERVICE_RECORDS,
)
from tests.support import assert_same_rows, to_compact_json, make_df, sql_rows, values

POLLED_AT = datetime(2024, 3, 10, 9)
TWO_RECORD_PAGING = Paging(page_size=2)


def stub_api(spark, couriers=7, deliveries=5, broken=None):
    """Return a stub service with the given record counts, where each record echoes the request parameters.

    `broken` maps (resource, offset) to the response to return instead of that page.
    """

    def client(resource, parameters):
        if (resource, parameters["offset"]) in (broken or {}):
            return broken[resource, parameters["offset"]]
        record_count = {
            "couriers": couriers,
            "restaurants": 0,
            "deliveries": deliveries,
        }[resource]
        numbers = range(record_count)[parameters["offset"] :][: parameters["limit"]]
        echoed_params = {
            name: parameters.get(name)
            for name in ("sort_field", "sort_direction", "from", "to")
        }
        return json.dumps([{"number": number, **echoed_params} for number in numbers])

    return LiveService(spark, client, connections=3)


def test_poll_saves_pages_and_ingests_requested_records(spark, warehouse):
    ingested = poll_and_ingest(
        warehouse, lambda: stub_api(spark), 5, POLLED_AT, paging=TWO_RECORD_PAGING
    )
    records = [
        (row.feed, *json.loads(row.workflow_value).values())
        for row in ingested.orderBy("feed", "id").collect()
    ]
    assert records == [
        *(("couriers", number, "id", "asc", None, None) for number in range(7)),
        *(
            (
                "deliveries",
                number,
                "date",
                "asc",
                "2024-02-01 00:00:00",
                "2024-02-29 00:00:00",
            )
            for number in range(5)
        ),
    ]
    fetch_feeds(warehouse, pytest.fail, 5, POLLED_AT, TWO_RECORD_PAGING)
    assert values(warehouse.read(COURIER_PAGES), "page_offset") == [0, 2, 4, 6, 8, 10]
    with pytest.raises(ValueError, match="already saved"):
        fetch_feeds(warehouse, pytest.fail, 4, POLLED_AT, TWO_RECORD_PAGING)


def test_poll_is_not_truncated_by_large_feed_or_missing_orders(spark, warehouse):
    ingested = poll_and_ingest(
        warehouse,
        lambda: stub_api(spark, couriers=120_000, deliveries=1000),
        1,
        POLLED_AT,
    )
    assert_same_rows(
        ingested.groupBy("feed").count(), [("couriers", 120_000), ("deliveries", 1000)]
    )


def test_outage_raises_and_rerun_fetches_only_failed_feeds(spark, warehouse):
    failing_service = stub_api(
        spark, broken={("deliveries", 2): "<html>", ("restaurants", 0): None}
    )
    with pytest.raises(
        PollFailed, match="deliveries at offset 2, restaurants at offset 0"
    ):
        poll_and_ingest(
            warehouse,
            lambda: failing_service,
            1,
            POLLED_AT,
            retries=1,
            paging=TWO_RECORD_PAGING,
        )
    assert warehouse.read(RAW_COURIERS).count() == 7
    assert not any(map(warehouse.snapshot().has, (DELIVERY_PAGES, RAW_DELIVERIES)))
    assert warehouse.read(FAILED_POLLS).filter("reply = '<html>'").count() == 2

    services = iter([failing_service, stub_api(spark, couriers=99)])
    ingested = poll_and_ingest(
        warehouse, lambda: next(services), 1, POLLED_AT, paging=TWO_RECORD_PAGING
    )
    assert_same_rows(
        ingested.groupBy("feed", "attempt").count(), [("deliveries", 2, 5)]
    )


def test_recorded_service_returns_records_valid_as_of_poll_time(spark):
    before_poll = datetime(2024, 1, 1)
    after_poll = datetime(2024, 4, 1)
    versions = [
        (None, before_poll, None, '{"n":"no id"}'),
        ("b", POLLED_AT, after_poll, '{"n":"just listed"}'),
        ("a", before_poll, POLLED_AT, '{"n":"just withdrawn"}'),
        ("a", after_poll, None, '{"n":"not yet"}'),
        ("a", before_poll, None, '{"n":"cut'),
        *[("B", before_poll, None, "{}")] * 2,
    ]
    rows = [
        (number, "couriers", key, None, *rest)
        for number, (key, *rest) in enumerate(versions)
    ]
    pages = RecordedService(make_df(spark, SERVICE_RECORDS, rows), POLLED_AT)(
        FeedRequest("couriers", 2)
    )
    assert_same_rows(
        pages, [(0, "[{},{}]"), (2, '[{"n":"just listed"},{"n":"no id"}]'), (4, "[]")]
    )


def test_backfill_loads_full_months_and_is_idempotent(spark, warehouse):
    timestamps = [
        "2023-12-31 23:59:59",
        "2024-01-31 23:59:59.999999",
        "2024-02-01 00:00:00",
        "2024-03-01 00:00:00",
    ]
    rows = [
        (
            number,
            "deliveries",
            None,
            datetime.fromisoformat(ts),
            POLLED_AT,
            None,
            to_compact_json({"order_ts": ts}),
        )
        for number, ts in enumerate(timestamps)
    ]
    service = RecordedService(make_df(spark, SERVICE_RECORDS, rows), POLLED_AT)
    for _ in range(2):
        ledger = backfill_months(warehouse, service, date(2024, 1, 15), POLLED_AT)
        assert_same_rows(
            ledger.select("settlement_month", "courier_order_sum"), [(1, 200), (2, 200)]
        )
        assert [warehouse.read(table).count() for table in LAYERS["raw"]] == [0, 0, 2]
    assert values(warehouse.read(RAW_DELIVERIES), "from_date") == [
        datetime(2024, 1, 1),
        datetime(2024, 2, 1),
    ]


def test_backfill_query_matches_reference_sql(spark, awkward_folder):
    def get_key(row):
        return row["courier_id"], row["settlement_year"], row["settlement_month"]

    before, after = (
        sql_rows(awkward_folder, name)
        for name in ("raw_to_ledger", "backfilled_ledger")
    )
    previous_totals = {
        get_key(row): (row["orders_count"], row["courier_reward_sum"]) for row in before
    }
    expected = [
        (*row.values(), *previous_totals.get(get_key(row), (None, None)))
        for row in after
    ]
    assert_same_rows(backfill_from_service(spark, awkward_folder).drop("id"), expected)
