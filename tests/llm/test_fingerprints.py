"""Tests for piecewise hash fingerprints and their similarity scores."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from haulbook.llm.fingerprints import (
    fingerprint,
    compute_fingerprint,
    fingerprint_similarity,
    find_chunk_starts,
    rolling_hashes,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_documents_df,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_df


def compute_similarities(spark, pairs, as_fingerprint=fingerprint):
    pairs_df = make_df(
        spark,
        {"n": "int", "a": "string", "b": "string"},
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    pairs_df = pairs_df.withColumns(
        {name: as_fingerprint(F.col(name)) for name in "ab"}
    )
    return [
        row[1]
        for row in sorted(
            pairs_df.select(
                "n", fingerprint_similarity(F.col("a"), F.col("b"))
            ).collect()
        )
    ]


def test_chunk_boundaries_depend_only_on_preceding_bytes():
    text = " ".join(words(Random(1), 500)).encode()
    assert (rolling_hashes(b"shifted" + text)[13:] == rolling_hashes(text)[6:]).all()
    shifted_starts = {
        start - 7 for start in find_chunk_starts(rolling_hashes(b"shifted" + text), 64)
    }
    assert len(shifted_starts ^ set(find_chunk_starts(rolling_hashes(text), 64))) <= 4


def test_similarity_decreases_with_replaced_fraction(spark):
    rng = Random(2)
    text, replacement = (" ".join(words(rng, 100_000)) for _ in range(2))
    offsets = [len(text) * quarters // 4 for quarters in (4, 3, 2, 0)]
    scores = compute_similarities(
        spark,
        [
            (text, text[:offset] + replacement[offset:][: len(text) - offset])
            for offset in offsets
        ],
    )
    assert scores == [1, pytest.approx(0.75, abs=0.15), pytest.approx(0.5, abs=0.15), 0]


def test_similarity_is_robust_to_insertions_and_repetitive_text(spark):
    text = " ".join(words(Random(3), 600))[:4090]
    repetitive_text = "ho " * 3000
    prefixed_text = "a new opening line. " + text
    assert [
        compute_fingerprint(variant.encode()).split(":")[0]
        for variant in (text, prefixed_text)
    ] == ["64", "128"]
    assert (
        min(
            compute_similarities(
                spark,
                [
                    (text, prefixed_text),
                    (prefixed_text, text),
                    (repetitive_text, repetitive_text[:7000] + text[:2000]),
                ],
            )
        )
        > 0.6
    )


def test_only_compatible_block_sizes_are_compared(spark):
    expected_scores = {
        ("8:abcdefgh:zzzz", "8:abcdeXgh:yyyy"): 7 / 8,
        ("8:zzzz:abcdefgh", "16:abcdef:yyyy"): 6 / 8,
        ("8:abcdefgh:abcdefgh", "32:abcdefgh:abcdefgh"): 0,
        ("8:abcXefgX:z", "8:abcYefgY:y"): 0,
        ("1::", "1::"): 1,
        ("1::", "1:a:b"): 0,
        (None, "1::"): None,
    }
    assert compute_similarities(
        spark, expected_scores, as_fingerprint=lambda column: column
    ) == list(expected_scores.values())


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    docs = with_clashing_columns(
        make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    result = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    expected = [
        (text, compute_fingerprint((text or "").encode()))
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert_same_rows(result.select("text", "fingerprint"), expected)
    assert len({digest for _, digest in expected}) == len(EDGE_CASE_TEXTS) - 1
    assert_clashing_columns_survive(result)
    assert compute_similarities(spark, []) == []
