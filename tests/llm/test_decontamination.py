"""Tests for containment search against a brute-force comparison of documents and synthetic benchmark items."""

from __future__ import annotations

import re
from itertools import product
from random import Random

import pytest

from haulbook.llm.decontamination import (
    ContainmentConfig,
    find_contained_items,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.texts import (
    BENCHMARK_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_documents_df,
    apply_random_edits,
    shingles,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_df, values


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_containment_matches_brute_force_across_item_and_document_sizes(
    spark, as_if_large, threshold
):
    rng = Random(1)
    items = [words(rng, n_words) for n_words in (2, 5, 6, 9, 14, 21, 37, 54, 300)]
    token_lists = [
        words(rng, 100_000) + items[1],
        items[0],
        items[7][:44],
        items[7][:43],
    ]
    for item, padding in product(items, (0, 3, 700)):
        half = len(item) // 2
        for variant in (
            item,
            apply_random_edits(rng, item, 1),
            item[:half],
            item[:half] + words(rng, 500) + item[half:],
        ):
            token_lists.append(words(rng, padding) + variant + words(rng, 1))
    texts = EDGE_CASE_TEXTS + [
        rng.choice([" ", ",\n", " — "]).join(tokens).title() for tokens in token_lists
    ]
    item_texts = [None, "", "?!", *map(" ".join, items)]
    shingle_sets = [
        [shingles(re.findall(r"\w+", (text or "").lower()), 5) for text in corpus]
        for corpus in (texts, item_texts)
    ]
    expected = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for (doc_id, doc_shingles), (item_id, item_shingles) in product(
            *map(enumerate, shingle_sets)
        )
        if item_shingles
        and len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
    ]
    input_dfs = make_documents_df(spark, enumerate(texts)), make_df(
        spark, BENCHMARK_COLUMNS, enumerate(item_texts)
    )
    assert_same_rows(
        find_contained_items(*input_dfs, ContainmentConfig(threshold=threshold)),
        expected,
    )


def test_handles_nulls_and_duplicates_in_documents_and_benchmark(spark):
    leaked_text = "what is the capital of nowhere"
    benchmark = make_df(
        spark,
        BENCHMARK_COLUMNS,
        [
            (4, leaked_text),
            (4, leaked_text),
            (3, leaked_text.upper()),
            (None, "an item without any id"),
        ],
    )
    rows = [
        *[(1, f"Quiz: {leaked_text}?")] * 2,
        (1, "clean"),
        (None, "so an item without any id"),
        (2, None),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    flagged_df = flag_contamination(docs, benchmark)
    assert_same_rows(
        flagged_df.select(
            "doc_id", "contaminated", "n_items", "item_id", "containment"
        ),
        [
            *[(1, True, 2, 3, 1)] * 2,
            (1, False, 0, None, None),
            (None, True, 1, None, 1),
            (2, False, 0, None, None),
        ],
    )
    assert_clashing_columns_survive(flagged_df)
    assert values(drop_contaminated(docs, benchmark), "text") == [None, "clean"]


def test_handles_empty_inputs(spark):
    rows = [(1, "one two three four five")]
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_df(spark, BENCHMARK_COLUMNS, [])
        ).count()
        == 1
    )
    assert flag_contamination(
        make_documents_df(spark, []), make_df(spark, BENCHMARK_COLUMNS, rows)
    ).isEmpty()
