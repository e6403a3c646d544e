"""Tests for line deduplication against a sequential, single-pass reference implementation."""

from __future__ import annotations

from random import Random

import pytest

from haulbook.llm.lines import drop_repeated_lines, remove_repeated_lines
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_documents_df,
    positions_to_spans,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_repeated_lines(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n") if text else [], set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.encode().strip()]
        for start in range(len(nonblank_indices) - window + 1):
            window_key = tuple(
                lines[i].encode().strip()
                for i in nonblank_indices[start : start + window]
            )
            if window_key in seen:
                removed_indices.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + window - 1] + 1,
                    )
                )
            seen.add(window_key)
        deduplicated_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, deduplicated_text, len(lines), len(
            removed_indices
        ), positions_to_spans(removed_indices)


@pytest.mark.parametrize("window", [1, 3])
def test_removes_duplicate_windows_after_first_occurrence(spark, as_if_large, window):
    rng = Random(window)
    lines = ["a", "b", "c", "ab", " a\r", "d", "", " "]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(80)
    ]
    texts.append("\n".join(str(i % 20_000) for i in range(30_000)))
    result = remove_repeated_lines(make_documents_df(spark, enumerate(texts)), window)
    columns = ["doc_id", "text", "n_lines", "n_removed", "removed_spans"]
    assert_same_rows(result.select(*columns), reference_repeated_lines(texts, window))


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (None, "a\nb\nc\nlast"),
        *[(7, "a\nb\nc")] * 2,
        (8, "x\ny\nz\n1"),
        (8, "x\ny\nz\n2"),
    ]
    result = remove_repeated_lines(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        result.select("doc_id", "n_removed"),
        [(None, 3), (7, 0), (7, 0), (8, 0), (8, 3)],
    )
    assert_clashing_columns_survive(result)


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = make_documents_df(
        spark, enumerate(["a\nb\nc", "a\n\nb\nc\n", "own\na\nb\nc", None, ""])
    )
    result = drop_repeated_lines(docs)
    assert result.columns == docs.columns
    assert_same_rows(
        result.select("doc_id", "text"),
        [(0, "a\nb\nc"), (2, "own"), (3, None), (4, "")],
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()
