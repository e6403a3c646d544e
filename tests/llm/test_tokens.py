"""Compare token counts with the reference tokenizer libraries."""

from __future__ import annotations

import json
import os
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from haulbook.llm import queries
from haulbook.llm.tokens import ByteVocabulary, Vocabulary, count_merges, count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [" ", "  ", " " * 17, "▁", "\n", ";\r", "the", "ing", "a", "aaa", "==", "é"]
FRAGMENTS += [
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    "'s",
    "THE",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
    "".join
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.read(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def byte_vocabulary(request, spark):
    return Vocabulary.read(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    )


@pytest.fixture(scope="module")
def byte_library(byte_vocabulary):
    return Tokenizer.from_buffer(byte_vocabulary.model)


def test_merges_lowest_rank_first_then_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 2, "ab": 0, "cd": 1, "abcd": 3}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


def test_merges_pair_only_if_split_matches_merge_rule():
    ranks = {"bc": 0, "ab": 1, "abc": 2}
    assert count_merges("abc", ranks, left_sizes=[1, 1, 1]) == 2
    assert count_merges("abc", ranks, left_sizes=[1, 1, 2]) == 1


@settings(deadline=None, max_examples=500)
@given(text=TEXTS)
def test_count_matches_sentencepiece_for_any_text(vocabulary, library, text):
    assert vocabulary.count(text) == len(library.encode(text))


def test_vocabulary_pieces_are_not_split_at_any_position(vocabulary, library):
    pieces = [
        library.id_to_piece(piece_id) for piece_id in range(library.get_piece_size())
    ]
    for seed in range(3):
        Random(seed).shuffle(pieces)
        texts = [
            "".join(pieces[start : start + 20]) for start in range(0, len(pieces), 20)
        ]
        assert list(map(vocabulary.count, texts)) == list(
            map(len, library.encode(texts))
        )


@pytest.mark.parametrize("text", ["完全不同的文字。", "a1+b2/", " ", "x \n"])
def test_counts_tokens_in_long_repetitive_texts(vocabulary, library, text):
    assert vocabulary.count(text * 50_000) == len(library.encode(text * 50_000))


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, library):
    rows = [
        (None, text)
        for text in [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            generate_text(Random(1), "east", 60_000),
        ]
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "n_tokens", F.lit("old")
    )
    result = count_tokens(docs_df, vocabulary)
    assert_same_rows(
        result.select("text", "n_tokens"),
        [(text, len(library.encode(text or ""))) for _, text in rows],
    )
    assert_clashing_columns_survive(result)
    assert count_tokens(make_documents_df(spark, []), vocabulary).isEmpty()


def test_query_counts_bytes_and_tokens(spark, odd_folder, library):
    texts = {
        row.doc_id: row.text or ""
        for row in spark.read.parquet(f"{odd_folder}/documents.parquet").collect()
    }
    counts = {doc_id: len(library.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 4096)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, odd_folder), expected)


@settings(deadline=None, max_examples=500)
@given(text=TEXTS)
def test_byte_level_count_matches_reference_for_any_text(
    byte_vocabulary, byte_library, text
):
    assert byte_vocabulary.count(text) == len(
        byte_library.encode(text, add_special_tokens=False)
    )


def test_byte_level_count_matches_reference_for_edge_case_rows(
    spark, byte_vocabulary, byte_library
):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(1), "east", 20_000)]
    result = count_tokens(
        make_documents_df(spark, enumerate(texts)), byte_vocabulary
    ).select("doc_id", "n_tokens")
    counts = [
        len(byte_library.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert_same_rows(result, enumerate(counts))


@pytest.mark.parametrize(
    "option", [{"dropout": 0.1}, {"ignore_merges": True}, {"type": "WordPiece"}]
)
def test_rejects_unsupported_model_options(byte_vocabulary, option):
    config = json.loads(byte_vocabulary.model)
    config["model"] |= option
    with pytest.raises(ValueError, match="byte-level BPE"):
        ByteVocabulary(json.dumps(config).encode()).require_countable()
