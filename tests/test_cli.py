"""Test the CLI commands in the order a scheduler would run them."""

from __future__ import annotations

from datetime import datetime

import pytest

from haulbook import cli
from haulbook.cli import main
from haulbook.queries.catalog import QUERIES
from haulbook.streaming.totals import DAILY_TOTALS
from haulbook.tables import (
    COURIER_PAGES,
    DELIVERIES,
    DELIVERY_PAGES,
    FEEDS,
    LEDGER,
    ORDERS,
)
from tests.support import (
    append,
    assert_same_rows,
    to_compact_json,
    delivery,
    seed_tables,
    sql_rows,
    values,
    write_table,
)


def test_end_to_end_from_saved_responses_to_payments(
    spark, warehouse, awkward_folder, tmp_path, capsys, caplog
):
    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root])

    assert run_cli("build-ledger") == 1
    assert run_cli("init", "--input", awkward_folder) == 0
    assert run_cli("load-raw", "--input", awkward_folder) == 0
    assert run_cli("build-detail", "--mode", "strict") == 1
    assert "courier_key_repeated x" in caplog.text
    assert (
        run_cli("build-detail")
        == run_cli("build-ledger")
        == run_cli("settle", "--as-of", "2023-10-05")
        == 0
    )
    expected = sql_rows(awkward_folder, "feeds_to_ledger")
    assert_same_rows(
        warehouse.read(LEDGER).drop("id"), (row.values() for row in expected)
    )

    assert run_cli("show", "courier_payments") == 0
    assert "2023-10-10" in capsys.readouterr().out
    assert run_cli("show", "nonsense") == 1
    assert (
        run_cli("sql", "SELECT concat('rows: ', count(*)) FROM dm_courier_ledger") == 0
    )
    assert f"rows: {len(expected)}" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "courier_rating",
                warehouse.root,
                "--output",
                str(tmp_path / "ratings"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "ratings")).count() == len(
        {row["courier_id"] for row in expected}
    )

    assert run_cli("reset", "ledger") == run_cli("unused", "--keep-versions", "1") == 0
    (unused_path,) = capsys.readouterr().out.split()
    assert unused_path.startswith(f"{warehouse.root}/{LEDGER.name}/")


def test_incremental_run_with_tariff_file(spark, warehouse, tmp_path):
    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root])

    tariff_path = tmp_path / "tariff.json"
    tariff_path.write_text(
        '{"bands": [{"below": 4.5, "share": 0.07, "floor": 1}, {"share": 0.29, "floor": 1}]}'
    )
    seed_tables(warehouse, {ORDERS: [], **{feed.pages: [] for feed in FEEDS}})
    append(warehouse, COURIER_PAGES, [(1, 0, datetime(2024, 3, 1), '[{"_id":"a"}]')])
    for fetch_id, rate, expected_pay in [(1, 5, 29), (2, 3, 14)]:
        response = to_compact_json(
            [
                {
                    "courier_id": "a",
                    "order_ts": "2024-02-02 12:00:00",
                    "sum": 100,
                    "rate": rate,
                }
            ]
        )
        append(
            warehouse,
            DELIVERY_PAGES,
            [(fetch_id, 0, datetime(2024, 3, fetch_id), response)],
        )
        assert (
            run_cli(
                "run",
                "--run-id",
                str(fetch_id),
                "--incremental",
                "--tariff",
                str(tariff_path),
            )
            == 0
        )
        assert values(warehouse.read(LEDGER), "courier_order_sum") == [expected_pay]

    output_args = ["--output", str(tmp_path / "payments"), "--format", "csv"]
    assert (
        main(
            [
                "query",
                "settle_previous_month",
                warehouse.root,
                "--as-of",
                "2024-03-05",
                *output_args,
            ]
        )
        == 0
    )
    assert values(spark.read.csv(output_args[1], header=True), "payment_date") == [
        "2024-03-10"
    ]

    for command in [
        "compact",
        "upsert-couriers",
        "merge-corrections",
        "replay-held",
        "name-history",
        "delete-unlisted",
    ]:
        assert run_cli(command) == 0
    assert {"current_deliveries", "held_deliveries", "courier_name_history"} < set(
        warehouse.snapshot().tables()
    )
    assert warehouse.read(DELIVERIES).count() == 2
    assert run_cli("truncate", "dds_couriers") == 0
    assert warehouse.read(DELIVERIES).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        "{",
        "[]",
        "{}",
        '{"bands": [{"share": 0.1}]}',
        '{"bands": [{"share": "ten", "floor": 1}]}',
        '{"bands": [{"below": "4", "share": 0.05, "floor": 1}, {"share": 0.1, "floor": 1}]}',
        '{"bands": [{"share": 0.1, "floor": 1}], "tip_share": 95}',
        '{"bands": [{"share": 0.1, "floor": 1}], "tips": 0.9}',
    ],
)
def test_rejects_invalid_tariff_file(tmp_path, capsys, text):
    # The invalid files are synthetic.
    (tmp_path / "tariff.json").write_text(text)
    with pytest.raises(SystemExit):
        main(
            [
                "build-ledger",
                "--warehouse",
                str(tmp_path),
                "--tariff",
                str(tmp_path / "tariff.json"),
            ]
        )
    assert "tariff.json: " in capsys.readouterr().err


def test_failed_poll_exits_with_1_and_successful_poll_reaches_ledger_without_order_documents(
    warehouse, monkeypatch
):
    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root, "--full-month"])

    # The API responses are synthetic.
    responses = {"couriers": '[{"_id":"a"}]', "restaurants": "[]"}
    monkeypatch.setattr(
        cli,
        "HttpClient",
        lambda url, headers: lambda resource, parameters: responses.get(resource),
    )
    poll_args = [
        "poll",
        "--url",
        "unused",
        "--fetch-id",
        "1",
        "--started-at",
        "2024-03-10",
        "--retries",
        "0",
    ]
    assert run_cli(*poll_args) == 1
    responses["deliveries"] = '[{"courier_id":"a","rate":3}]'
    assert (
        run_cli(*poll_args) == run_cli("run", "--run-id", "1", "--no-page-limit") == 0
    )
    assert values(warehouse.read(LEDGER), "courier_order_sum") == [100]


def test_stream_processes_available_files_and_exits(warehouse, tmp_path):
    write_table(
        tmp_path / DELIVERIES.name, DELIVERIES, [delivery("order", "2023-01-01", "a")]
    )
    path_args = [
        "--warehouse",
        warehouse.root,
        "--landing",
        str(tmp_path),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    assert main(["stream", "daily-totals", *path_args]) == 0
    assert warehouse.read(DAILY_TOTALS).first().fee_sum == 250


@pytest.mark.parametrize(
    "arguments", [[], ["settle", "--warehouse", "w"], ["reset", "--warehouse", "w"]]
)
def test_exits_when_required_arguments_are_missing(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_every_query_has_docstring_and_is_listed_in_help(capsys):
    assert "courier_ledger" in QUERIES and all(
        query.__doc__ for query in QUERIES.values()
    )
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
