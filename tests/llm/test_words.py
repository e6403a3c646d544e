"""Compare the array helpers with pure Python reference implementations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from haulbook.llm.words import (
    WordOffsets,
    normalise_texts,
    shingle_hashes,
    shingle_set,
    iter_batch_slices,
)
from tests.llm.texts import shingles

TEXTS = st.lists(
    st.text("ab é\0\t\n\v\f\r\x1c ", max_size=40).map(str.encode), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_words_match_split_and_map_one_to_one_to_hashes(texts):
    offsets = WordOffsets.of(texts)
    words = [
        offsets.data[start:end] for start, end in zip(offsets.starts, offsets.ends)
    ]
    assert [
        words[start:end] for start, end in zip(offsets.bounds, offsets.bounds[1:])
    ] == [text.split() for text in texts]
    hashes = offsets.hashes().values.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_shingle_hashes_correspond_to_reference_shingles(texts, width):
    expected = [shingles(text.split(), width) for text in texts]
    hashes = shingle_hashes(texts, width).distinct()
    assert [shingle_set(text, width) for text in texts] == expected
    assert hashes.sizes.tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert len(np.unique(hashes.values)) == len(set().union(*expected))


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    variants = [b"a" * pos + b"b" + b"a" * (39 - pos) for pos in range(40)] + [
        b"a" * 40,
        b"a" * 40 + b"\0",
    ]
    assert len(set(WordOffsets.of(variants).hashes().values.tolist())) == len(variants)


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 300_000, None, "b" * 2_000_000, "", "c" * 300_000])
    slices = list(iter_batch_slices(texts))
    assert len(slices) > 1
    assert [
        text for batch_slice in slices for text in texts[batch_slice].to_pylist()
    ] == texts.to_pylist()
    assert not list(iter_batch_slices(texts[:0]))


def test_normalisation_keeps_unicode_letters_and_strips_punctuation():
    texts = pa.array(["«ÉTÉ», 42 Дней!", None])
    assert [
        text.decode().split() for text in normalise_texts(texts, keep_digits=True)
    ] == [["été", "42", "дней"], []]
    assert normalise_texts(texts, keep_digits=False)[0].decode().split() == [
        "été",
        "дней",
    ]
