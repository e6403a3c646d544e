"""Test warehouse transactions, constraints and table maintenance."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from haulbook.operators.joins import absent_from
from haulbook.plans.ledger import settle_previous_month
from haulbook.plans.maintenance import (
    compact_tables,
    delete_cascade,
    reset_tables,
    truncate_cascade,
)
from haulbook.queries import maintenance
from haulbook.sources import sinks
from haulbook.sources.inputs import input_paths, scan_table
from haulbook.sources.scratch import shared_folder
from haulbook.sources.sinks import (
    ConstraintViolation,
    append_if_absent,
    append_rows,
    append_with_window,
    full_refresh,
    upsert,
)
from haulbook.sources.warehouse import MissingTable, Snapshot, Warehouse
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    TIME,
    WAREHOUSE_TABLES,
    Table,
)
from tests.support import (
    append,
    assert_same_rows,
    delivery,
    make_df,
    numbered,
    seed_tables,
    make_raw_rows,
    sql_rows,
    values,
    write_table,
)

NOON = "2023-05-01 12:00:00"
MONTHLY_TABLE = Table(
    "monthly",
    {"name": "string", "month": "int", "amount": "int"},
    partition_by=("month",),
)


@pytest.fixture
def stocked(warehouse):
    deliveries = numbered(
        delivery("order", NOON, courier)
        for courier in ["a", "a", "b", None, "stranger"]
    )
    seed_tables(
        warehouse,
        {
            COURIERS: [("a", "Ana"), ("b", "Bo")],
            DELIVERIES: deliveries,
            RAW_COURIERS: make_raw_rows("{}"),
        },
    )
    return warehouse


def test_aborted_transaction_is_never_visible(spark, stocked):
    with pytest.raises(KeyboardInterrupt), stocked.transaction() as transaction:
        transaction.append(COURIERS, make_df(spark, COURIERS, [("lost", None)]))
        transaction.clear(DELIVERIES)
        assert transaction.read(COURIERS).count() == 3
        assert stocked.read(COURIERS).count() == 2
        orphaned_path = transaction.paths(COURIERS)[-1]
        raise KeyboardInterrupt
    with stocked.transaction() as transaction:
        transaction.append(COURIERS, make_df(spark, COURIERS, [("c", None)]))
    reopened = Warehouse(spark, stocked.root)
    assert values(reopened.read(COURIERS), "courier_id") == ["a", "b", "c"]
    assert reopened.read(DELIVERIES).count() == 5
    assert reopened.unused_folders() == [orphaned_path]


def test_snapshot_is_isolated_from_later_writes(stocked):
    snapshot = stocked.snapshot()
    seed_tables(stocked, {COURIERS: []})
    assert (snapshot.read(COURIERS).count(), stocked.read(COURIERS).count()) == (2, 0)
    assert stocked.unused_folders(keep_versions=2) == []
    assert stocked.unused_folders(keep_versions=1) == snapshot.paths(COURIERS)


def test_stale_transaction_cannot_overwrite_concurrent_commit(spark, stocked):
    with pytest.raises(FileExistsError), stocked.transaction() as stale_transaction:
        stale_transaction.clear(DELIVERIES)
        seed_tables(Warehouse(spark, stocked.root), {COURIERS: [("quick", None)]})
    assert (stocked.read(COURIERS).count(), stocked.read(DELIVERIES).count()) == (1, 5)


def test_apply_once_is_idempotent_and_rejects_out_of_order_batches(spark, warehouse):
    for batch_no in range(12):
        assert warehouse.apply_once("job", batch_no, lambda transaction: None)
        assert not Warehouse(spark, warehouse.root).apply_once(
            "job", batch_no, pytest.fail
        )
    with pytest.raises(ValueError, match="already published"):
        warehouse.apply_once("job", 0, pytest.fail)


def test_reading_missing_table_raises(spark, warehouse):
    with pytest.raises(MissingTable):
        warehouse.read(DELIVERIES)
    with pytest.raises(MissingTable):
        scan_table(spark, warehouse.root, DELIVERIES)


def test_append_to_clone_does_not_modify_source(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    write_table(source_dir, RAW_COURIERS, make_raw_rows("kept", None, None, first=40))
    with warehouse.transaction() as transaction:
        transaction.clone(
            RAW_COURIERS, input_paths(spark, str(source_dir), RAW_COURIERS)
        )
    for _ in range(2):
        with warehouse.transaction() as transaction:
            batch_df = make_df(
                spark, {"workflow_value": "string"}, zip(["kept", "new", "new", "New"])
            )
            append_if_absent(transaction, RAW_COURIERS, batch_df, ["workflow_value"])
    clone_df = scan_table(spark, warehouse.root, RAW_COURIERS)
    assert values(clone_df.filter("id > 42"), "workflow_value") == ["New", "new"]
    assert_same_rows(
        clone_df.filter("id <= 42"), scan_table(spark, str(source_dir), RAW_COURIERS)
    )
    assert len(set(values(clone_df, "id"))) == 5


def test_existing_key_matches_incoming_key_of_different_type(spark, warehouse):
    seed_tables(warehouse, {MONTHLY_TABLE: [("a", 1, 1)]})
    batch_df = make_df(
        spark, {**MONTHLY_TABLE.columns, "month": "bigint"}, [("a", 1, 2)]
    )
    with warehouse.transaction() as transaction:
        assert append_if_absent(
            transaction, MONTHLY_TABLE, batch_df, ["name", "month"]
        ).isEmpty()
        upsert(transaction, MONTHLY_TABLE, batch_df, ["name", "month"])
    assert_same_rows(warehouse.read(MONTHLY_TABLE), batch_df)


def test_duplicate_payload_keeps_original_window(spark, warehouse):
    for month in (3, 4):
        batch_df = make_df(
            spark,
            {"workflow_value": "string", "requested_at": TIME},
            [("{}", datetime(2024, month, 5))],
        )
        with warehouse.transaction() as transaction:
            append_with_window(transaction, RAW_DELIVERIES, batch_df)
    assert_same_rows(
        warehouse.read(RAW_DELIVERIES).drop("id"),
        [("{}", datetime(2024, 2, 1), datetime(2024, 2, 29))],
    )


@pytest.mark.parametrize("write", [full_refresh, append_rows])
def test_counts_all_constraint_violations_and_allows_nulls(spark, stocked, write):
    rows = [
        delivery("o", NOON, "a", 6, "0", "-0.01"),
        delivery("o", NOON, "A", -1),
        delivery("o", NOON, "b", 0, "0.01", "0"),
        delivery(None, None, None, None, None, None),
    ]
    with pytest.raises(
        ConstraintViolation
    ) as exc_info, stocked.transaction() as transaction:
        write(transaction, DELIVERIES, make_df(spark, DELIVERIES, rows))
    expected = {
        "amount_positive": 1,
        "tip_non_negative": 1,
        "rating_range": 2,
        "unknown_courier_id": 1,
    }
    assert exc_info.value.counts == expected
    assert stocked.read(DELIVERIES).count() == 5


def test_append_validates_key_against_existing_rows(spark, stocked):
    with pytest.raises(
        ConstraintViolation, match="'a'"
    ) as exc_info, stocked.transaction() as transaction:
        append_rows(
            transaction,
            COURIERS,
            make_df(spark, COURIERS, [("a", "Ana"), (None, "Nobody"), ("c", "Cy")]),
        )
    assert exc_info.value.counts == {"repeated_key": 1, "null_key": 1}


def test_upsert_rewrites_only_affected_partitions_and_matches_null_keys(
    spark, warehouse
):
    seed_tables(
        warehouse,
        {
            MONTHLY_TABLE: [
                ("a", 1, 1),
                ("b", 1, 1),
                ("a", 11, 1),
                (None, None, 1),
                ("a", None, 1),
            ]
        },
    )
    paths_before = warehouse.snapshot().paths(MONTHLY_TABLE)
    changes = [("a", 1, 2), (None, None, 2), ("a", 2, 2)]
    for batch in (changes, []):
        with warehouse.transaction() as transaction:
            upsert(
                transaction,
                MONTHLY_TABLE,
                make_df(spark, MONTHLY_TABLE, batch),
                ["name", "month"],
            )
    assert_same_rows(
        warehouse.read(MONTHLY_TABLE),
        [*changes, ("b", 1, 1), ("a", 11, 1), ("a", None, 1)],
    )
    assert [
        path.rpartition("/")[2]
        for path in warehouse.snapshot().paths(MONTHLY_TABLE)
        if path in paths_before
    ] == ["month=11"]


def test_compaction_merges_small_directories_and_preserves_rows(stocked):
    for name in "xy":
        append(stocked, DELIVERIES, [delivery(name, NOON, "a")])
        append(stocked, MONTHLY_TABLE, [(name, 1, 1), (name, None, 1)])
    append(stocked, MONTHLY_TABLE, [("z", 2, 1)])
    before = stocked.snapshot()
    assert compact_tables(stocked, small_bytes=1) == {}
    assert compact_tables(stocked) == {DELIVERIES.name: 3, MONTHLY_TABLE.name: 4}
    assert compact_tables(stocked) == {}
    after = stocked.snapshot()
    for table in (DELIVERIES, MONTHLY_TABLE):
        assert_same_rows(after.read(table), before.read(table))
    assert set(before.paths(MONTHLY_TABLE)) & set(after.paths(MONTHLY_TABLE)) == {
        before.paths(MONTHLY_TABLE)[-1]
    }
    assert after.last_id(DELIVERIES) == before.last_id(DELIVERIES)


def test_delete_cascades_only_to_deliveries_of_existing_couriers(spark, stocked):
    keys_df = make_df(spark, COURIERS, zip(["a", "a", "stranger", None]))
    for _ in range(2):
        version = stocked.snapshot().version
        delete_cascade(stocked, COURIERS, keys_df)
        assert stocked.snapshot().version == version + 1
        assert values(stocked.read(COURIERS), "courier_id") == ["b"]
        assert values(stocked.read(DELIVERIES), "id") == [3, 4, 5]


@pytest.mark.parametrize(
    ("table", "left"), [(COURIERS, (0, 0, 1)), (DELIVERIES, (2, 0, 1))]
)
def test_truncate_cascades_to_child_tables_but_not_parents(stocked, table, left):
    truncate_cascade(stocked, table)
    assert (
        tuple(stocked.read(tbl).count() for tbl in (COURIERS, DELIVERIES, RAW_COURIERS))
        == left
    )


def test_reset_clears_only_selected_layer(stocked):
    reset_tables(stocked, ["raw"])
    assert [
        stocked.read(table).count()
        for table in (RAW_COURIERS, RAW_DELIVERIES, COURIERS)
    ] == [0, 0, 2]


def test_full_reset_empties_all_tables_and_preserves_schemas(spark, awkward_folder):
    expected = [
        (table.name, position, column_name, data_type, 0)
        for table in WAREHOUSE_TABLES
        for position, (column_name, data_type) in enumerate(
            table.columns.items(), start=1
        )
    ]
    assert len(WAREHOUSE_TABLES) == 7
    assert_same_rows(maintenance.reset_tables(spark, awkward_folder), expected)


def test_hash_index_skips_scan_for_new_payloads_and_detects_all_duplicates(
    spark, warehouse, monkeypatch
):
    def load(*payloads):
        """Load a batch and return the appended payloads and the existing payloads it was compared against."""
        with warehouse.transaction() as transaction:
            batch_df = make_df(
                spark, RAW_DELIVERIES, [(None, payload) for payload in payloads]
            )
            appended_df = append_if_absent(
                transaction, RAW_DELIVERIES, batch_df, ["workflow_value"]
            )
        return values(appended_df, "workflow_value"), values(
            compared_dfs.pop(), "workflow_value"
        )

    def spy_absent_from(df, existing_df, *args):
        compared_dfs.append(existing_df)
        return absent_from(df, existing_df, *args)

    compared_dfs = []
    monkeypatch.setattr(sinks, "absent_from", spy_absent_from)
    seed_tables(warehouse, {RAW_DELIVERIES: make_raw_rows("adopted")})
    assert load("a", "adopted") == (["a"], ["adopted"])
    assert load("b") == (["b"], [])
    assert load("c", "adopted") == (["c"], ["adopted"])
    append(warehouse, RAW_DELIVERIES, make_raw_rows("unindexed", first=90))
    assert load("unindexed", "b") == ([], ["b", "unindexed"])
    compact_tables(warehouse)
    assert load("a")[0] == []
    assert load("d") == (["d"], [])
    assert load("c", "d")[0] == []


def test_load_prunes_hash_index_to_months_in_batch(spark, warehouse, monkeypatch):
    def load(*payloads):
        """Load a batch and return the appended payloads and the number of hashes read to deduplicate it."""
        index_dfs.clear()
        with warehouse.transaction() as transaction:
            batch_df = make_df(
                spark, RAW_DELIVERIES, [(None, payload) for payload in payloads]
            )
            appended_df = append_if_absent(
                transaction, RAW_DELIVERIES, batch_df, ["workflow_value"]
            )
        return values(appended_df, "workflow_value"), index_dfs[0].count()

    def spy_read(snapshot, table, paths=None):
        df = original_read(snapshot, table, paths)
        if "hash" in table.columns:
            index_dfs.append(df)
        return df

    index_dfs, original_read = [], Snapshot.read
    monkeypatch.setattr(Snapshot, "read", spy_read)
    load(
        "undated",
        None,
        *(
            f"2023-{month:02}-{day} 12:00:00"
            for month in range(1, 13)
            for day in range(10, 20)
        ),
    )
    assert load("2024-01-10") == (["2024-01-10"], 0)
    assert load("2023-02-10 12:00:00", "2023-02-25") == (["2023-02-25"], 10)
    compact_tables(warehouse)
    assert load("2023-02-25", "2024-01-10", "undated", None) == ([], 11 + 1 + 2)


def test_incremental_load_materializes_batch_once(spark, warehouse):
    shared_dir = Path(shared_folder(spark))
    for payload in ("builds the index", "is looked up in it"):
        dirs_before = set(shared_dir.glob("*/scratch-*"))
        with warehouse.transaction() as transaction:
            batch_df = make_df(spark, RAW_DELIVERIES, [(None, payload)])
            append_if_absent(transaction, RAW_DELIVERIES, batch_df, ["workflow_value"])
            assert len(set(shared_dir.glob("*/scratch-*")) - dirs_before) == 1


def test_settlement_reads_only_target_month_partition(warehouse):
    seed_tables(
        warehouse,
        {
            COURIERS: [],
            DELIVERIES: [
                delivery("o", f"2023-{n % 12 + 1:02}-10", "a") for n in range(120)
            ],
        },
    )
    may_df = warehouse.snapshot().read_months(DELIVERIES, [date(2023, 5, 1)])
    assert may_df.count() == 10 and may_df.columns == list(DELIVERIES.columns)
    for path in set(warehouse.read(DELIVERIES).inputFiles()) - set(may_df.inputFiles()):
        Path(urlparse(path).path).write_text(
            "damaged on purpose, so that reading it would fail"
        )
    assert values(
        settle_previous_month(warehouse, date(2023, 6, 5), "month"), "courier_order_sum"
    ) == [2000]


def test_views_are_pinned_to_snapshot_until_recreated(spark, stocked):
    query = "SELECT DISTINCT couriers_name FROM dds_deliveries JOIN dds_couriers USING (courier_id)"
    stocked.snapshot().create_views()
    seed_tables(stocked, {COURIERS: [("a", "Anna")]})
    assert values(spark.sql(query), "couriers_name") == ["Ana", "Bo"]
    stocked.snapshot().create_views()
    assert values(spark.sql(query), "couriers_name") == ["Anna"]


def test_sql_queries_read_only_latest_build(spark, awkward_folder):
    stats_rows = maintenance.query_tables_by_name(spark, awkward_folder).collect()
    table_stats = {(row.build_no, row.table_name): row for row in stats_rows}
    assert {key: row.column_names for key, row in table_stats.items()} == {
        (build_no, table.name): list(table.columns)
        for build_no in (1, 2)
        for table in WAREHOUSE_TABLES
    }
    for build_no, sql_name in [(1, "courier_ledger"), (2, "raw_to_ledger")]:
        expected, ledger_stats = (
            sql_rows(awkward_folder, sql_name),
            table_stats[build_no, "dm_courier_ledger"],
        )
        expected_total = sum(row["orders_total_sum"] or 0 for row in expected)
        assert (ledger_stats.row_count, ledger_stats.amount_sum) == (
            len(expected),
            expected_total,
        )
        assert table_stats[build_no, "dds_deliveries"].amount_sum == expected_total
    assert (
        table_stats[1, "dds_restaurants"].row_count,
        table_stats[1, "dds_restaurants"].amount_sum,
    ) == (0, None)
