"""Tests that operators that materialize intermediate results or write files return the same rows after worker loss."""

from __future__ import annotations

import pytest

import corpus_pipeline
from haulbook.llm import queries
from tests.outages import losing_workers
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.repeated_spans, queries.archived_pages, corpus_pipeline.run]
)
def test_worker_loss_does_not_change_results(spark, data_root, query):
    folder = str(data_root / "sf0.01")
    expected = query(spark, folder).collect()
    with losing_workers(spark):
        assert_same_rows(query(spark, folder), expected)
