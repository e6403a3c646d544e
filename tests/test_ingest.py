"""Tests for pagination, HTTP fetching, order export and raw ingestion. All responses and documents are synthetic."""

from __future__ import annotations

import io
import json
from datetime import datetime, timedelta
from decimal import Decimal
from urllib.error import HTTPError

import pytest

from haulbook.operators.paging import Paging, scan_paged_list, scan_paged_window
from haulbook.plans.ingest import FETCH_LOG, MALFORMED_ORDERS, import_orders, load_raw
from haulbook.plans.maintenance import reset_tables
from haulbook.queries.trial import create_sandbox_warehouse
from haulbook.reports.orders import order_summaries
from haulbook.sources import service
from haulbook.sources.documents import export_documents, scan_documents
from haulbook.sources.inputs import scan_table
from haulbook.tables import (
    COURIER_FEED,
    COURIER_PAGES,
    DELIVERY_FEED,
    DELIVERY_PAGES,
    FEEDS,
    LAYERS,
    ORDERS,
    RAW_COURIERS,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    to_compact_json,
    make_df,
    settings,
    sql_rows,
    values,
)

POLLED_AT = datetime(2024, 3, 10, 9)


def make_saved_pages(fetch_id, record_count, page_size=50):
    """Build the pages for a fetch of `record_count` sequential records, plus one extra page past the end."""
    records = [{"_id": f"{fetch_id}-{index}"} for index in range(record_count)]
    offsets = range(0, record_count + 2 * page_size, page_size)
    return [
        (
            fetch_id,
            offset,
            POLLED_AT,
            to_compact_json(records[offset : offset + page_size]),
        )
        for offset in offsets
    ]


def make_february_orders(spark, count):
    """Build a DataFrame with `count` orders inside the February window and three outside it."""
    excluded_timestamps = [
        datetime(2024, 2, 1),
        datetime(2024, 2, 29),
        datetime(2024, 2, 29, 12),
    ]
    timestamps = excluded_timestamps + [
        datetime(2024, 2, 2) + timedelta(hours=hours) for hours in range(count)
    ]
    return make_df(
        spark,
        ORDERS,
        ((str(index), timestamp) for index, timestamp in enumerate(timestamps)),
    )


def test_list_scan_stops_after_first_partial_page(spark):
    sizes = [0, 49, 50, 101]
    scan = scan_paged_list(
        make_df(
            spark,
            COURIER_PAGES,
            [page for size in sizes for page in make_saved_pages(size, size)],
        )
    )
    assert dict(scan.fetches.select("fetch_id", "pages_read").collect()) == {
        0: 1,
        49: 1,
        50: 2,
        101: 3,
    }
    assert dict(scan.records.groupBy("fetch_id").count().collect()) == {
        49: 49,
        50: 50,
        101: 101,
    }


def test_page_size_and_page_limit_are_configurable(spark):
    scan = scan_paged_list(
        make_df(spark, COURIER_PAGES, make_saved_pages(1, 20, 3)),
        Paging(page_size=3, max_list_pages=4),
    )
    assert_same_rows(scan.fetches.select("outcome", "last_offset"), [("capped", 9)])
    assert scan.records.count() == 12


@pytest.mark.parametrize(
    ("full_month", "records", "to_date"),
    [(False, 100, datetime(2024, 2, 29)), (True, 120, datetime(2024, 3, 1))],
)
def test_order_count_limits_delivery_pages(spark, full_month, records, to_date):
    pages_df = make_df(spark, DELIVERY_PAGES, make_saved_pages(1, 120))
    scan = scan_paged_window(
        pages_df, make_february_orders(spark, 50), Paging(full_month=full_month)
    )
    assert_same_rows(
        scan.records.groupBy("from_date", "to_date").count(),
        [(datetime(2024, 2, 1), to_date, records)],
    )


def test_load_raw_reports_incomplete_fetches_and_filters_by_fetch_id(
    spark, warehouse, caplog
):
    pages_with_gap = [page for page in make_saved_pages(2, 5, 2) if page[1] != 2]
    pages = [
        *make_saved_pages(1, 1, 2),
        *pages_with_gap,
        (3, 0, POLLED_AT, '{"code":429}'),
        *make_saved_pages(4, 9, 2),
    ]
    inputs = (
        warehouse,
        {COURIER_FEED: make_df(spark, COURIER_PAGES, pages)},
        make_df(spark, ORDERS, []),
    )
    assert load_raw(*inputs, fetch_id=4, paging=Paging(2, 3)).count() == 6
    assert values(load_raw(*inputs, paging=Paging(2, 3)), "workflow_value") == [
        '{"_id":"1-0"}'
    ]
    assert len(set(values(warehouse.read(RAW_COURIERS), "id"))) == 7
    assert_same_rows(
        warehouse.read(FETCH_LOG).select("fetch_id", "outcome", "last_offset"),
        [
            (1, "complete", 0),
            (2, "missing_page", 2),
            (3, "bad_reply", 0),
            (4, "capped", 4),
        ],
    )
    assert "couriers fetch 2 is void: the page at offset 2 is missing" in caplog.text
    assert "couriers fetch 4 may have lost records" in caplog.text
    assert (
        f"all 1 that ended this way are listed in {warehouse.snapshot().paths(FETCH_LOG)[0]}"
        in caplog.text
    )


def test_loaded_fetch_is_replayed_only_if_it_may_yield_new_records(spark, warehouse):
    def load_pages(pages, order_count, page_size=2):
        """Load the pages and return the appended payload count and the replayed fetch IDs."""
        pages_by_feed = {DELIVERY_FEED: make_df(spark, DELIVERY_PAGES, pages)}
        appended_df = load_raw(
            warehouse,
            pages_by_feed,
            make_february_orders(spark, order_count),
            paging=Paging(page_size),
        )
        replayed_df = warehouse.read(FETCH_LOG).filter(
            f"loaded_in = {warehouse.snapshot().version}"
        )
        return appended_df.count(), values(replayed_df, "fetch_id")

    late_page, *pages = [*make_saved_pages(1, 3, 2), *make_saved_pages(2, 5, 2)]
    assert load_pages(pages, order_count=2, page_size=3) == (2, [1, 2])
    assert load_pages(pages, order_count=2) == (2, [1, 2])
    assert load_pages(pages * 2, order_count=2) == (0, [])
    pages += [late_page, *make_saved_pages(0, 1, 2)]
    assert load_pages(pages, order_count=2) == (4, [0, 1])
    assert load_pages(pages, order_count=4) == (1, [0, 1, 2])
    reset_tables(warehouse, ["raw"])
    assert load_pages(pages, order_count=4) == (9, [0, 1, 2])


@pytest.mark.parametrize(
    "sizing", [{}, LARGE_DATA_SETTINGS], ids=["small", "as if large"]
)
def test_load_raw_assigns_ids_in_arrival_order_and_is_idempotent(
    spark, awkward_folder, sizing
):
    warehouse = create_sandbox_warehouse(spark, awkward_folder, *LAYERS["raw"])
    pages_by_feed = {
        feed: scan_table(spark, awkward_folder, feed.pages) for feed in FEEDS
    }
    orders_df = scan_table(spark, awkward_folder, ORDERS)
    with settings(spark, sizing):
        appended_rows = (
            load_raw(warehouse, pages_by_feed, orders_df)
            .orderBy("feed", "id")
            .collect()
        )
    expected = sorted(
        sql_rows(awkward_folder, "unseen_payloads"),
        key=lambda row: (row["feed"], row["arrival"]),
    )
    assert [row.workflow_value for row in appended_rows] == [
        row["workflow_value"] for row in expected
    ]
    assert load_raw(warehouse, pages_by_feed, orders_df).isEmpty()
    for feed in FEEDS:
        first_new_id = min(row.id for row in appended_rows if row.feed == feed.name)
        existing_df = scan_table(spark, awkward_folder, feed.raw)
        assert_same_rows(
            warehouse.read(feed.raw).filter(f"id < {first_new_id}"), existing_df
        )


def test_large_fetch_backlog_does_not_replay_loaded_fetches(spark, warehouse):
    pages_by_feed = {
        COURIER_FEED: make_df(
            spark,
            COURIER_PAGES,
            [make_saved_pages(fetch_id, 1)[0] for fetch_id in range(1002)],
        )
    }
    load_raw(warehouse, pages_by_feed, None, fetch_id=500)
    assert load_raw(warehouse, pages_by_feed, None).count() == 1001
    assert values(warehouse.read(FETCH_LOG).filter("loaded_in = 1"), "fetch_id") == [
        500
    ]


def test_unlimited_load_backfills_records_beyond_order_count_limit(spark, warehouse):
    pages_by_feed = {
        DELIVERY_FEED: make_df(spark, DELIVERY_PAGES, make_saved_pages(1, 15, 2))
    }
    assert (
        load_raw(
            warehouse, pages_by_feed, make_february_orders(spark, 9), paging=Paging(2)
        ).count()
        == 12
    )
    assert (
        load_raw(
            warehouse, pages_by_feed, None, paging=Paging(2, limited=False)
        ).count()
        == 3
    )
    assert load_raw(
        warehouse, pages_by_feed, None, paging=Paging(2, limited=False)
    ).isEmpty()
    assert values(warehouse.read(FETCH_LOG), "loaded_in") == [2]


@pytest.mark.parametrize(
    ("answers", "reply"),
    [
        ([429, TimeoutError(), "[]"], "[]"),
        ([503, 503, 503], '{"status": 503, "body": "[]"}'),
        ([403], '{"status": 403, "body": "[]"}'),
        ([500, ConnectionError(), ConnectionError()], None),
    ],
)
def test_http_client_retries_transient_errors_and_never_returns_errors_as_pages(
    monkeypatch, answers, reply
):
    requests = []

    def fake_urlopen(request, timeout):
        response = answers[len(requests)]
        requests.append((request.full_url, request.get_header("Accept")))
        if isinstance(response, int):
            raise HTTPError(
                request.full_url, response, "failed", None, io.BytesIO(b"[]")
            )
        if isinstance(response, Exception):
            raise response
        return io.BytesIO(response.encode())

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    client = service.HttpClient(
        "https://feeds.example/", {"Accept": "application/json"}, first_pause_seconds=0
    )
    assert client("deliveries", {"from": "2024-02-01 00:00", "offset": 50}) == reply
    url = "https://feeds.example/deliveries?from=2024-02-01+00%3A00&offset=50"
    assert requests == [(url, "application/json")] * len(answers)


def test_orders_round_trip_through_export(spark, awkward_folder, tmp_path):
    edge_cases_df = make_df(
        spark, ORDERS, [("line\nbreak\r 🚲", datetime(2023, 3, 12, 2, 30, 0, 1)), ("",)]
    )
    orders_df = scan_table(spark, awkward_folder, ORDERS).union(edge_cases_df)
    export_documents(orders_df, str(tmp_path / "export"))
    scan = scan_documents(spark, str(tmp_path / "export"))
    assert_same_rows(scan.orders, orders_df)
    assert scan.malformed.isEmpty()


def test_extended_json_is_unwrapped_except_inside_strings(spark, tmp_path):
    title = '{"$oid": "not an id"}'
    document = {
        "_id": {"$oid": "0a"},
        "date": {"$date": "2023-03-12T02:30:00.125Z"},
        "restaurant": {"id": {"$oid": "0b"}},
        "order_items": [
            {"title": title, "price": {"$numberDecimal": "2.50"}, "quantity": 2}
        ],
    }
    (tmp_path / "orders.json").write_text(json.dumps(document))
    order_ts = datetime(2023, 3, 12, 2, 30, 0, 125000)
    items = [(title, Decimal("2.50"), 2)]
    assert_same_rows(
        scan_documents(spark, str(tmp_path)).orders,
        [("0a", order_ts, ("0b",), items, None, None)],
    )


def test_malformed_lines_are_reported_and_not_imported(warehouse, tmp_path, caplog):
    items = '[{"price":2.5,"quantity":3},{"price":2.5,"quantity":3},{"price":9},null]'
    valid_lines = [
        f'{{"_id":"a","restaurant":{{"id":"r"}},"order_items":{items}}}',
        '{"_id":"b","order_items":[]}',
    ]
    malformed_lines = [
        '{"_id":"cut',
        '{"_id":"c","date":"soon"}',
        '{"_id":"d","order_items":7}',
        "<html>",
        "{}",
        "null",
    ]
    malformed_lines += [
        "[]",
        '[{"_id":"e"}]',
        '{"_id":"f"} {"_id":"g"}',
        '{"_id":"h","order_cost":"1,5"}',
    ]
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "orders.json").write_text(
        "\n".join([*valid_lines, "", *malformed_lines])
    )
    import_orders(warehouse, str(tmp_path / "export"))
    summaries_df = order_summaries(warehouse.read(ORDERS)).select(
        "order_id", "restaurant_id", "line_count", "lines_total"
    )
    assert_same_rows(summaries_df, [("a", "r", 4, Decimal(15)), ("b", None, 0, None)])
    assert values(warehouse.read(MALFORMED_ORDERS), "line") == sorted(malformed_lines)
    assert f"{len(malformed_lines)} malformed lines" in caplog.text
