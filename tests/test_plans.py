"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from haulbook.operators.integrity import check_value_rules
from haulbook.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, absent_from
from haulbook.operators.paging import deduplicate_pages
from haulbook.operators.payloads import (
    build_courier_lookup,
    validate_deliveries,
    parse_valid_deliveries,
)
from haulbook.operators.pricing import price_courier_months
from haulbook.queries import reports
from haulbook.session import run_concurrently
from haulbook.sources.inputs import scan_table
from haulbook.sources.scratch import (
    materialize,
    materialize_result,
    passes,
    scratch_scope,
    shared_folder,
)
from haulbook.sources.sinks import upsert_anywhere
from haulbook.sources.warehouse import Warehouse
from haulbook.tables import COURIERS, DELIVERIES, DELIVERY_PAGES, RAW_DELIVERIES
from tests.support import delivery, make_df, numbered, seed_tables, settings, values


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_pricing_uses_single_pruned_scan_without_join(spark, awkward_folder, plan_of):
    plan = plan_of(price_courier_months(scan_table(spark, awkward_folder, DELIVERIES)))
    assert (
        plan.count("FileScan") == 1 and "Join" not in plan and "delivery_id" not in plan
    )
    assert "partial_sum" in plan.rpartition("Exchange")[2]


def test_filters_do_not_reparse_payloads(spark, awkward_folder, plan_of):
    plan = plan_of(
        parse_valid_deliveries(
            scan_table(spark, awkward_folder, RAW_DELIVERIES)
        ).filter("rate > 3")
    )
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any(
        "from_json" in line or "RLIKE" in line for line in filters
    )
    assert "Python" not in plan


def test_deduplication_shuffles_only_duplicate_pages(spark, plan_of):
    rows = [
        (1, 0, None, "once"),
        *[(1, 50, None, "thrice")] * 3,
        (2, 50, None, "other fetch"),
    ]
    pages = deduplicate_pages(make_df(spark, DELIVERY_PAGES, rows))
    plan = plan_of(pages)
    _, shuffle_subplan = plan.split("Exchange hashpartitioning")
    assert "LeftSemi" in shuffle_subplan and "LeftAnti" not in shuffle_subplan
    assert values(pages, "reply") == ["once", "other fetch", "thrice"]


def test_top_earners_applies_partial_limit_before_shuffle(
    spark, awkward_folder, plan_of
):
    assert "10, Partial" in plan_of(reports.top_earners(spark, awkward_folder))


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_depends_on_decoded_size(spark, plan_of, name_length, is_broadcast):
    lookup_df = spark.range(100).withColumn("name", F.repeat(F.lit("x"), name_length))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "100000"}):
        plan = plan_of(Lookup.of(lookup_df, "id").join_to(spark.range(1000)))
    assert ("SortMergeJoin" not in plan) == is_broadcast


def test_flag_missing_avoids_shuffle_when_large_lookup_lacks_few_keys(spark, plan_of):
    df = spark.range(2000).withColumn("key", F.nullif(F.col("id") % 1000, F.lit(7)))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        flagged = Lookup.of(spark.range(1, 1000).toDF("key"), "key").flag_missing(
            df, "is_missing"
        )
    assert "hashpartitioning" not in plan_of(flagged)
    assert values(flagged.filter("is_missing"), "id") == [0, 1000]
    assert flagged.filter("NOT is_missing").count() == 1998


@pytest.mark.parametrize(
    ("first", "last", "recent_by"),
    [
        (2990, 3010, None),
        (2990, 4000, None),
        (2000, 3010, "month"),
        (1990, 4000, "month"),
    ],
    ids=["small batch", "large new batch", "month sent again", "all of these"],
)
def test_anti_join_against_history_uses_broadcast(
    spark, plan_of, first, last, recent_by
):
    month = F.nullif(F.floor(F.col("id") / 1000), F.lit(1))
    history = spark.range(3000).withColumn("month", month)
    batch = spark.range(first, last).union(spark.range(1)).withColumn("month", F.lit(2))
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        unmatched = absent_from(batch, history, ["id"], recent_by)
        assert "BroadcastHashJoin" in plan_of(unmatched)
        assert values(unmatched, "id") == list(range(3000, last))


def test_upsert_does_not_shuffle_file_path_per_row(
    spark, tmp_path, as_if_large, monkeypatch, capsys
):
    warehouse = Warehouse(spark, str(tmp_path / "a warehouse"))
    history = [
        delivery(f"o{number}", f"2023-0{number % 4 + 1}-01", "a")
        for number in range(2000)
    ]
    seed_tables(warehouse, {DELIVERIES: numbered(history)})
    paths_before = warehouse.snapshot().paths(DELIVERIES)
    changes = make_df(
        spark,
        DELIVERIES,
        [delivery(order, "2023-06-01", "b") for order in ("new", "o0", "o1998")],
    )
    original_collect = type(changes).collect

    def collect_and_explain(df):
        rows = original_collect(df)
        df.explain("formatted")
        return rows

    with monkeypatch.context() as patch, warehouse.transaction() as transaction:
        patch.setattr(type(changes), "collect", collect_and_explain)
        upsert_anywhere(transaction, DELIVERIES, changes, "order_id")
    shuffle_sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w)", capsys.readouterr().out
    )
    assert (
        max(float(size) * 1024 ** "BKMG".index(unit) for size, unit in shuffle_sizes)
        / len(history)
        < 48
    )
    unchanged_partitions = set(paths_before) & set(
        warehouse.snapshot().paths(DELIVERIES)
    )
    assert {path.rpartition("=")[2] for path in unchanged_partitions} == {
        "2023-02-01",
        "2023-04-01",
    }
    stored = warehouse.read(DELIVERIES)
    assert values(stored, "order_id") == sorted(
        ["new", *(row["order_id"] for row in history)]
    )
    assert values(stored.filter("courier_id = 'b'"), "order_id") == [
        "new",
        "o0",
        "o1998",
    ]


def test_value_rules_are_pushed_down_to_file_scan(spark, awkward_folder, plan_of):
    plan = plan_of(check_value_rules(scan_table(spark, awkward_folder, DELIVERIES)))
    assert "GreaterThan(rate,5)" in plan.partition("PushedFilters")[2]


def test_json_tables_are_repartitioned_only_with_too_few_splits(
    spark, awkward_folder, tmp_path, plan_of
):
    small_df = scan_table(spark, awkward_folder, RAW_DELIVERIES)
    parallelism = spark.sparkContext.defaultParallelism
    assert ("Exchange" in plan_of(small_df)) == (parallelism > 1)
    small_df.repartition(parallelism).write.parquet(
        str(tmp_path / f"{RAW_DELIVERIES.name}.parquet")
    )
    assert "Exchange" not in plan_of(scan_table(spark, str(tmp_path), RAW_DELIVERIES))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(1))
    with pytest.raises(KeyboardInterrupt), scratch_scope():
        scoped_dfs = [
            materialize(spark.range(2)),
            *run_concurrently(spark, [lambda: materialize(spark.range(3))]),
        ]
        files = [
            Path(urlparse(path).path) for df in scoped_dfs for path in df.inputFiles()
        ]
        assert files and all(file.exists() for file in files)
        raise KeyboardInterrupt
    assert not any(file.parent.exists() for file in files)
    assert (outer_df.count(), materialize(spark.range(4)).count()) == (1, 4)


def test_scratch_retains_last_two_iterations_then_only_final_result(spark):
    def list_scratch_dirs():
        return set(
            Path(spark.conf.get("spark.checkpoint.dir")).glob("haulbook/scratch-*")
        )

    def run_iterations():
        df = spark.range(1)
        with passes() as start_pass:
            for _ in range(5):
                start_pass()
                df = materialize(df.withColumn("id", F.col("id") + 1))
                assert len(list_scratch_dirs() - dirs_before) <= 3
        return df

    dirs_before = list_scratch_dirs()
    assert values(materialize_result(spark, run_iterations), "id") == [5]
    assert len(list_scratch_dirs() - dirs_before) == 1


def test_payloads_are_parsed_once_above_broadcast_limit(
    spark, awkward_folder, as_if_large, plan_of
):
    raw, couriers = (
        scan_table(spark, awkward_folder, table) for table in (RAW_DELIVERIES, COURIERS)
    )
    assert "from_json" not in plan_of(
        validate_deliveries(raw, build_courier_lookup(couriers))
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
