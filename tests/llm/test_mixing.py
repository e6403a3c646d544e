"""Tests for source mixing with Poisson resampling."""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from haulbook.llm.mixing import mix_sources, poisson_quantile
from tests.llm.texts import (
    assert_clashing_columns_survive,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import LARGE_DATA_SETTINGS, assert_same_rows, make_df, settings

# The three sources total 90,000, 10,000 and 10,000 bytes respectively.
SOURCES = [("big", 10)] * 9000 + [("small", 20)] * 500 + [(None, 10)] * 1000
ROWS = [
    (doc_id, "x" * size, None, source) for doc_id, (source, size) in enumerate(SOURCES)
]


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    cases = list(
        product([1e-9, 0.1, 0.5, 0.9, 1 - 1e-6], [0.0, 0.01, 1.0, 7.5, 2000.0])
    )
    cases_df = make_df(spark, {"p": "double", "mean": "double"}, cases)
    result = cases_df.withColumn(
        "quantile", poisson_quantile(F.col("p"), F.col("mean"))
    )
    assert_same_rows(result, [(*case, reference_quantile(*case)) for case in cases])


def test_mixture_matches_source_weights_and_is_globally_shuffled(spark):
    mixed_rows = mix_sources(
        make_documents_df(spark, ROWS),
        {"big": 1, "small": 2, None: 1, "absent": 5},
        epochs=2,
    ).collect()
    bytes_by_source = Counter()
    for row in mixed_rows:
        bytes_by_source[row.source] += len(row.text)
    assert bytes_by_source == pytest.approx(
        {"big": 55_000, "small": 110_000, None: 55_000}, rel=0.05
    )
    expected_copies = {
        (row.doc_id, copy_no)
        for row in mixed_rows
        for copy_no in range(1, row.n_copies + 1)
    }
    assert sorted((row.doc_id, row.copy_no) for row in mixed_rows) == sorted(
        expected_copies
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert sum(row.source == "small" for row in mixed_rows[:1500]) == pytest.approx(
        500, abs=70
    )
    sampled_ids = {row.doc_id for row in mixed_rows if row.source == "big"}
    assert 1 - len(sampled_ids) / 9000 == pytest.approx(math.exp(-55 / 90), abs=0.02)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents_df(spark, ROWS)
    mixed_rows = mix_sources(docs).collect()
    assert {row.source: row.repeat_rate for row in mixed_rows} == pytest.approx(
        {"big": 66 / 90, "small": 2.2, None: 2.2}
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert mix_sources(docs.repartition(7)).collect() == mixed_rows
    assert mix_sources(docs, seed=1).collect() != mixed_rows


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, None, None, "a"),
        *[(1, "y" * 70_000, None, "a")] * 2,
        (2, "", None, "blank"),
        (3, "z", None, "b"),
    ]
    mixed_df = mix_sources(
        with_clashing_columns(make_documents_df(spark, rows)),
        {"a": 1, "blank": 1},
        epochs=20,
    )
    counts_df = mixed_df.groupBy("doc_id").agg(F.count("*") / F.max("n_copies"))
    assert_same_rows(counts_df, [(None, 1), (1, 2)])
    assert_clashing_columns_survive(mixed_df)
    assert mix_sources(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("weights", [{"big": -1}, {"big": math.nan}, {"absent": 1}, {}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix_sources(make_documents_df(spark, ROWS[:1]), weights)
