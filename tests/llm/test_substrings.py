"""Compare substring deduplication with a brute-force count of every sliding window."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from haulbook.llm import queries, substrings
from haulbook.llm.substrings import remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_documents_df,
    apply_random_edits,
    positions_to_spans,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def reference_repeated_words(texts, window):
    """Yield each text's words and the positions of the words to remove."""
    word_lists = [(text or "").encode().split() for text in texts]
    windows = [
        [
            tuple(doc_words[start : start + window])
            for start in range(len(doc_words) - window + 1)
        ]
        for doc_words in word_lists
    ]
    counts = Counter(ngram for doc_windows in windows for ngram in doc_windows)
    for doc_words, doc_windows in zip(word_lists, windows):
        repeated_starts = (
            start for start, ngram in enumerate(doc_windows) if counts[ngram] > 1
        )
        yield doc_words, {
            start + offset for start in repeated_starts for offset in range(window)
        }


def make_segments_df(spark, *texts):
    rows = [(index, 0, 0, text.encode(), index) for index, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "id long, variant long, offset int, text binary, stretch long"
    )


@pytest.mark.parametrize("window", [1, 8, 35])
def test_removes_all_occurrences_of_repeated_windows(spark, as_if_large, window):
    rng = Random(window)
    passage = words(rng, 60)
    original = words(rng, 200)
    word_lists = [words(rng, rng.randrange(60), vocabulary=2) for _ in range(20)]
    for offset in (0, 9):
        word_lists += [
            words(rng, 9) + passage[offset : offset + size] + words(rng, offset)
            for size in (34, 35, 50)
        ]
    word_lists += [
        apply_random_edits(rng, original, num_edits) for num_edits in (0, 0, 1, 2, 5)
    ]
    word_lists += [
        ["echo"] * 35,
        ["again"] * 36,
        ["tick", "tock"] * 19,
        words(rng, 40) * 2,
    ]
    word_lists.append(words(rng, 90_000) + passage)
    texts = EDGE_CASE_TEXTS + [
        "".join(word + rng.choice([" ", "\n", "\t "]) for word in doc_words)
        for doc_words in word_lists
    ]
    result = (
        remove_repeated_spans(make_documents_df(spark, enumerate(texts)), window)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, (doc_words, removed) in zip(
        result, texts, reference_repeated_words(texts, window), strict=True
    ):
        assert (row.n_words, row.n_removed, row.removed_spans) == (
            len(doc_words),
            len(removed),
            positions_to_spans(removed),
        )
        assert (row.text or "").encode().split() == [
            word for pos, word in enumerate(doc_words) if pos not in removed
        ]
        assert removed or row.text == text


def test_query_hashes_remaining_words(spark, odd_folder):
    ids, texts = zip(
        *spark.read.parquet(f"{odd_folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, (doc_words, removed) in zip(ids, reference_repeated_words(texts, 35)):
        remaining_text = b" ".join(
            word for pos, word in enumerate(doc_words) if pos not in removed
        )
        expected.append(
            (doc_id, len(doc_words), len(removed), sha256(remaining_text).hexdigest())
        )
    assert_same_rows(queries.repeated_spans(spark, odd_folder), expected)


def test_paths_are_compacted_up_to_each_branch_point(spark):
    segments_df = make_segments_df(
        spark, "a b c d e f x", "a b c d e f y", "z c d e f y"
    )
    paths_df = substrings._read_paths(
        segments_df,
        substrings._find_path_heads(substrings._extract_edges(segments_df, 2)),
        2,
    )
    expected = [
        (0, 0, 3),
        (0, 2, 6),
        (1, 0, 3),
        (1, 2, 6),
        (1, 5, 7),
        (2, 1, 5),
        (2, 4, 6),
    ]
    assert_same_rows(paths_df.select("id", "start", "end"), expected)


def test_edge_hash_collision_causes_no_false_positives(spark):
    segments_df = make_segments_df(spark, "a b", "a b", "other words")
    colliding_edges_df = substrings._extract_edges(segments_df, 2).selectExpr(
        "1L AS edge", "before", "stretch", "place"
    )
    paths_df = substrings._read_paths(
        segments_df, substrings._find_path_heads(colliding_edges_df), 2
    )
    assert paths_df.count() == 3
    assert_same_rows(substrings._verify_paths(paths_df).select("id"), [(0,), (1,)])


def test_counts_duplicate_rows_and_null_ids_and_preserves_whitespace(spark):
    rows = [
        *[(1, "a b c")] * 2,
        (1, "own words here"),
        (None, " one\nx y z  two\t"),
        (None, "x y z"),
    ]
    result = remove_repeated_spans(
        with_clashing_columns(make_documents_df(spark, rows)), 3
    )
    expected = [
        (1, ""),
        (1, ""),
        (1, "own words here"),
        (None, " one\ntwo\t"),
        (None, ""),
    ]
    assert_same_rows(result.select("doc_id", "text"), expected)
    assert_clashing_columns_survive(result)


def test_empty_table(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()
