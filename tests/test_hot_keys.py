"""Tests that skew-aware operators return exact results and distribute hot keys across partitions."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from haulbook.operators.components import connected_components
from haulbook.operators.joins import Lookup
from haulbook.operators.ordering import (
    OrderedGroups,
    exact_quantiles,
    paginate,
    with_row_offset,
)
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("as_if_large")

COLUMNS = {"id": "bigint", "name": "string", "amount": "bigint"}


@pytest.fixture(scope="module")
def records():
    """Return skewed records: about a third share one name, and another third have a null name."""
    rng = Random(3)
    return [
        (
            row_id,
            rng.choice(["hot", None, f"k{rng.randrange(400)}"]),
            rng.choice([None, 7, *range(-5, 900)]),
        )
        for row_id in sorted(rng.sample(range(10**6), 6000))
    ]


@pytest.fixture(scope="module")
def groups(records):
    records_by_name = defaultdict(list)
    for record in records:
        records_by_name[record[1]].append(record)
    return records_by_name


@pytest.fixture
def rows(spark, records):
    return make_df(spark, COLUMNS, Random(4).sample(records, len(records)))


def get_largest_partition_share(df, partition_col):
    sizes = [
        row["count"]
        for row in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, how):
    lookup_df = make_df(
        spark,
        {"name": "string", "label": "int"},
        [("hot", 1), ("k1", 2), (None, 3), ("unused", 4)],
    )
    assert_same_rows(
        Lookup.of(lookup_df, "name").join_to(rows, how),
        rows.join(lookup_df, "name", how),
    )


def test_salted_lookup_distributes_hot_and_null_keys(rows):
    joined_df = Lookup.of(
        rows.groupBy("name").agg(F.min("id").alias("first")), "name"
    ).join_to(rows)
    assert get_largest_partition_share(joined_df, F.spark_partition_id()) < 0.25


def test_lookup_with_precomputed_counts_distributes_hot_keys(rows):
    joined_df = Lookup.of(
        rows.groupBy("name").count(), "name", counted_in="count"
    ).join_to(rows)
    assert_same_rows(joined_df.select(*COLUMNS), rows)
    assert (
        "count" not in joined_df.columns
        and get_largest_partition_share(joined_df, F.spark_partition_id()) < 0.25
    )


def test_running_totals_and_lag_values_span_slice_boundaries(rows, groups):
    ordered_groups = OrderedGroups.of(rows, ["name"], ["id"])
    assert get_largest_partition_share(ordered_groups.rows, F.col("_slice")) < 0.2
    actual_df = (
        ordered_groups.with_previous("before", ["amount"])
        .with_running_total("so_far", F.col("id"), "total")
        .rows
    )
    expected = []
    for group_rows in groups.values():
        ids = [row_id for row_id, _, _ in group_rows]
        lag_values = [None, *((amount,) for _, _, amount in group_rows)]
        expected += zip(ids, lag_values, accumulate(ids), [sum(ids)] * len(ids))
    assert_same_rows(actual_df.select("id", "before", "so_far", "total"), expected)


def test_exact_quantiles(rows, groups):
    quantiles = {"low": Fraction(1, 4), "high": Fraction(9, 10), "top": Fraction(1)}
    expected = []
    for name, group_rows in groups.items():
        amounts = sorted(amount for _, _, amount in group_rows if amount is not None)
        quantile_values = (
            amounts[math.ceil(q * len(amounts)) - 1] if amounts else None
            for q in quantiles.values()
        )
        expected.append((name, len(group_rows), len(amounts), *quantile_values))
    assert_same_rows(exact_quantiles(rows, ["name"], "amount", quantiles), expected)


def test_row_offsets_have_no_gaps(rows, records):
    assert_same_rows(
        with_row_offset(rows, ["id"]),
        [(*record, offset) for offset, record in enumerate(records)],
    )


def test_paginate_orders_by_sort_column_with_nulls_last(rows, records):
    sorted_records = sorted(
        records, key=lambda record: (record[1] is None, record[1] or "", record[0])
    )
    pages = {
        offset: sorted_records[offset : offset + 7]
        for offset in range(0, len(records), 7)
    }
    expected = [
        (offset, len(page), [row[0] for row in page], page[0][1], page[-1][1])
        for offset, page in pages.items()
    ]
    assert_same_rows(paginate(rows, "name", 7), expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    nodes = [f"n{node_id}" for node_id in Random(5).sample(range(10**6), 1000)]
    chain = nodes[:300]
    star = nodes[300:990]
    cycle = nodes[990:]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [("alone", "alone"), ("alone", None), (None, None), *edges[:50]]
    actual_df = connected_components(
        make_df(spark, {"a": "string", "b": "string"}, edges), "a", "b"
    )
    assert_same_rows(
        actual_df,
        [
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ],
    )
