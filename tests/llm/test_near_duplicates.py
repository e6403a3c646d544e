"""Tests for near-duplicate grouping against a brute-force, all-pairs comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest

from haulbook.llm import minhash, queries
from haulbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from haulbook.llm.words import RaggedArray
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_documents_df,
    apply_random_edits,
    shingles,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(texts: dict, shingle_size: int):
    shingle_sets = {
        doc_id: shingles((text or "").encode().lower().split(), shingle_size)
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        if not left_shingles.isdisjoint(right_shingles) and 5 * len(
            left_shingles & right_shingles
        ) >= 4 * len(left_shingles | right_shingles):
            merged_group = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged_group, merged_group))
    return [
        (doc_id, len(doc_shingles), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def test_signature_uses_circulant_shifts_of_one_permutation():
    hashes = np.random.default_rng(1).integers(2**32, size=50, dtype=np.uint64)
    permuted_hashes = minhash.permute(
        hashes.astype(np.uint32), minhash.SCATTER_MULTIPLIERS
    )
    expected = [
        minhash.permute(
            permuted_hashes - np.uint32(shift), minhash.CIRCULANT_MULTIPLIERS
        ).min()
        for shift in range(1, 9)
    ]
    assert (
        minhash.compute_signatures(
            RaggedArray.of_sizes(hashes, np.array([0, 50, 0])), 8
        )[:, 0].tolist()
        == expected
    )
    assert (
        len(
            np.unique(
                minhash.permute(
                    np.arange(2**18, dtype=np.uint32), minhash.CIRCULANT_MULTIPLIERS
                )
            )
        )
        == 2**18
    )


@pytest.mark.parametrize("size", [9, 180])
def test_signature_and_band_collision_rates_match_independent_hashes(size):
    universes = np.random.default_rng(size).integers(
        2**32, size=(2000, size * 10 // 9), dtype=np.uint64
    )
    sides = [
        RaggedArray.of_sizes(side.ravel(), np.full(2000, size))
        for side in (universes[:, :size], universes[:, -size:])
    ]
    jaccard_estimates = np.equal(
        *(minhash.compute_signatures(side, 160) for side in sides)
    ).mean(axis=0)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert jaccard_estimates.var() == pytest.approx(0.8 * 0.2 / 160, rel=0.2)
    band_collisions = np.equal(
        *(minhash.band_buckets(side, 32, 5).values for side in sides)
    )
    assert band_collisions.mean() == pytest.approx(0.8**5, abs=0.01)


def test_groups_match_brute_force_for_chains_templates_and_boilerplate(
    spark, as_if_large
):
    rng = Random(1)
    chain_tokens, template, boilerplate, threshold_tokens = (
        words(rng, n_words) for n_words in (400, 100, 80, 104)
    )
    token_lists = [chain_tokens[start : start + 100] for start in range(0, 300, 9)]
    token_lists += [
        apply_random_edits(rng, template, rng.choice([2, 2, 3])) for _ in range(150)
    ]
    token_lists += [boilerplate + words(rng, rng.randrange(6, 30)) for _ in range(60)]
    token_lists += [
        threshold_tokens,
        threshold_tokens[:84],
        threshold_tokens[21:],
        *[words(rng, 50_000)] * 2,
        ["Two", "WORDS"],
        ["two\n", "words"],
    ]
    texts = EDGE_CASE_TEXTS * 2 + [" ".join(tokens) for tokens in token_lists]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), SimilarityConfig(tile_shingles=2000)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(dict(enumerate(texts)), 5))


def test_query_uses_four_word_shingles(spark, data_root):
    folder = str(data_root / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{folder}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, folder), brute_force_near_duplicates(texts, 4)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        *[(5, "A b")] * 2,
        (6, "a  b"),
        (6, "own"),
        (None, "alone"),
        (7, None),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "A b"), (6, "own"), (None, "alone"), (7, None), (8, None)],
    )
    assert_clashing_columns_survive(deduplicated_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()
