"""Tests for language identification. The three languages in `LANGUAGES` are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulbook.llm import queries
from haulbook.llm.language import (
    SuffixAutomaton,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tests.llm.texts import (
    assert_clashing_columns_survive,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, values

LANGUAGES = ["north", "south", "east"]
LABELLED_DOCS = [
    (doc_id, generate_text(Random(doc_id), lang, 150), lang)
    for doc_id, lang in enumerate(LANGUAGES * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_documents_df(spark, LABELLED_DOCS))


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=30), st.text("abcd", max_size=40))
def test_suffix_automaton_phrase_count_matches_greedy_parse(reference, text):
    n_phrases, remaining = 0, text
    while remaining:
        match_length = max(
            size for size in range(len(remaining) + 1) if remaining[:size] in reference
        )
        n_phrases, remaining = n_phrases + 1, remaining[max(match_length, 1) :]
    padded_bytes = np.frombuffer(text.encode().ljust(50, b"\0"), np.uint8)[:, None]
    assert SuffixAutomaton(reference.encode()).count_phrases(padded_bytes).tolist() == [
        n_phrases
    ]


def test_predicts_language_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    predictions_df = queries.languages(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    rows = (
        predictions_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.99 * len(rows) > 0
    assert all(0 <= row.score <= 1 for row in rows)


def test_prediction_uses_full_text_and_ignores_other_columns(spark, model):
    rng = Random(1)
    long_text = (
        generate_text(rng, "north", 2_000)
        + " "
        + generate_text(rng, "south", 90_000).upper()
    )
    rows = [
        (1, long_text, "north"),
        *[(None, generate_text(rng, "east", 5), "south")] * 2,
    ]
    result = identify_language(
        with_clashing_columns(make_documents_df(spark, rows)).withColumn(
            "score", F.lit("old")
        ),
        model,
    )
    assert_same_rows(
        result.filter("score > 0.3").select("doc_id", "lang_pred"),
        [(1, "south"), *[(None, "east")] * 2],
    )
    assert_clashing_columns_survive(result)


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_language(
        make_documents_df(spark, enumerate([None, "", " \n", "12 + 3 = 15 🙂", "́"])),
        model,
    )
    assert_same_rows(
        result.select("lang_pred", "score", "entropy"), [("und", 0.0, None)] * 5
    )


def test_filter_drops_unknown_scripts_and_non_target_languages(spark, model):
    texts = [
        generate_text(Random(1), "north", 20),
        generate_text(Random(1), "south", 20),
        "完全 不同 的 文字",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    assert values(filter_by_language(docs, model), "doc_id") == [0, 1]
    assert values(filter_by_language(docs, model, ["south"]), "doc_id") == [1]


@pytest.mark.parametrize("unlearned", ["en", "fr"])
def test_filter_drops_unseen_language_in_same_script_and_keeps_trained_languages(
    spark, data_root, unlearned
):
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    is_unseen = F.col("lang") == unlearned
    filtered_df = filter_by_language(docs, fit_language_model(docs.filter(~is_unseen)))
    counts_before, counts_after = (
        df.agg(F.count_if(is_unseen), F.count_if(~is_unseen)).first()
        for df in (docs, filtered_df)
    )
    assert (
        counts_after[0] <= 0.3 * counts_before[0]
        and counts_after[1] >= 0.99 * counts_before[1]
    )


def test_filter_keeps_normal_text_when_near_duplicates_dominate_training_sample(spark):
    template = generate_text(Random(1), "north", 60)
    near_duplicates = [
        (None, f"{generate_text(Random(seed), 'north', 3)} {template}", "north")
        for seed in range(2000)
    ]
    held_out_docs = make_documents_df(
        spark,
        [
            (doc_id, generate_text(Random(99), lang, 2000))
            for doc_id, lang in enumerate(LANGUAGES)
        ],
    )
    assert values(
        filter_by_language(
            held_out_docs,
            fit_language_model(
                make_documents_df(spark, LABELLED_DOCS + near_duplicates)
            ),
        ),
        "doc_id",
    ) == [0, 1, 2]


def test_filter_keeps_text_mixing_target_languages(spark, model):
    rng = Random(1)
    docs = make_documents_df(
        spark,
        [(1, f"{generate_text(rng, 'north', 300)} {generate_text(rng, 'south', 270)}")],
    )
    assert values(filter_by_language(docs, model, min_score=0.3), "doc_id") == [1]
    assert filter_by_language(docs, model, min_score=0.3, min_share=1.1).isEmpty()
    assert all(
        filter_by_language(docs, model, [lang, lang], min_score=0.3).isEmpty()
        for lang in LANGUAGES
    )


def test_language_shares_are_proportional_to_segment_length_and_exclude_unknown_text(
    spark, model
):
    rng = Random(1)
    segments = {
        "north": generate_text(rng, "north", 900),
        None: "完全 不同 " * 300,
        "east": generate_text(rng, "east", 200),
    }
    text = " ".join(segments.values())
    docs = make_documents_df(spark, enumerate([text, segments[None], "", None, "123"]))
    mixed_shares, *other_shares = (
        row.lang_shares
        for row in identify_language(docs, model).orderBy("doc_id").collect()
    )
    expected = {
        lang: len(segment.encode()) / len(text.encode())
        for lang, segment in segments.items()
        if lang
    }
    assert mixed_shares == pytest.approx(expected, abs=0.03)
    assert other_shares == [{}] * 4


def test_filter_evaluates_udf_once(spark, model, capsys):
    filter_by_language(make_documents_df(spark, LABELLED_DOCS), model).explain()
    assert capsys.readouterr().out.count("<lambda>(") == 1


def test_training_sample_is_bounded_and_ignores_ids_duplicates_and_invalid_rows(spark):
    invalid_rows = [
        (1, None, "north"),
        (2, "", "north"),
        (3, "unlabelled", None),
        (4, "123", "digits"),
    ]
    noisy_rows = [
        (None, text, lang) for _, text, lang in LABELLED_DOCS * 3
    ] + invalid_rows
    clean_model, noisy_model = (
        fit_language_model(make_documents_df(spark, rows), passages=8)
        for rows in (LABELLED_DOCS, noisy_rows)
    )
    assert clean_model == noisy_model
    assert all(
        len(reference) <= 8 * 129 + 1 for reference in clean_model.references.values()
    )
    assert fit_language_model(
        make_documents_df(spark, LABELLED_DOCS), passages=8, total_passages=3
    ).references.keys() == {*LANGUAGES}


def test_breaks_ties_by_label_order(spark):
    docs = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert_same_rows(
        identify_language(docs, fit_language_model(docs)).select("lang_pred", "score"),
        [("a", 0.0)] * 2,
    )


def test_handles_empty_inputs(spark, model):
    empty_df = make_documents_df(spark, [])
    assert identify_language(empty_df, model).isEmpty()
    assert values(
        identify_language(
            make_documents_df(spark, LABELLED_DOCS[:1]), fit_language_model(empty_df)
        ),
        "lang_pred",
    ) == ["und"]
    assert filter_by_language(
        make_documents_df(spark, LABELLED_DOCS[:1]), fit_language_model(empty_df)
    ).isEmpty()
