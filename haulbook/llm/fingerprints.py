"""Context-triggered piecewise hashing, based on Kornblum (2006).

A rolling hash over the last few bytes determines chunk boundaries, so an edit only affects nearby chunks. Each chunk
contributes one character to a signature, and signatures with the same block size are compared by edit distance.
"""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulbook.functions.expressions import let
from haulbook.llm.words import GOLDEN, as_bytes, mix64, iter_batch_slices

ROLLING_WINDOW_BYTES = 7
BLOCKS_PER_TEXT = 64
# Without a common substring of this length, any similarity between signatures is coincidental.
MIN_COMMON_SUBSTRING_LENGTH = 4
_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/".encode(),
    np.uint8,
)


def fingerprint(text: Column) -> Column:
    """Return a fuzzy hash of the full text as `<block size>:<signature>:<signature at twice that block size>`.

    The block size, roughly the mean chunk length, is the smallest power of two such that 64 blocks cover the text.
    Signatures are never truncated. Identical texts have identical fingerprints, and null or empty text gives `1::`.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(text)
                for batch_slice in iter_batch_slices(texts)
                for text in as_bytes(texts[batch_slice])
            ],
            pa.string(),
        )

    return F.arrow_udf(fingerprints, "string")(text.cast("string"))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints in [0, 1], as `1 - edit distance / longer signature length`.

    The result is the maximum over their common block sizes. Identical fingerprints score 1. The score is 0 if the
    block sizes differ by more than a factor of two or the signatures have no common substring of four characters.
    The result is null if either input is null.
    """

    def compare(pair: Column) -> Column:
        (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
            (fields[0].cast("long"), fields[1], fields[2])
            for fields in (pair[0], pair[1])
        )
        best_score = F.greatest(
            _signature_similarity(left_fine, right_fine),
            _signature_similarity(left_coarse, right_coarse),
        )
        return (
            F.when(left_size == right_size, best_score)
            .when(
                left_size == 2 * right_size,
                _signature_similarity(left_fine, right_coarse),
            )
            .when(
                2 * left_size == right_size,
                _signature_similarity(left_coarse, right_fine),
            )
            .otherwise(0.0)
        )

    parts = F.array(F.split(left, ":"), F.split(right, ":"))
    return F.when(left == right, 1.0).when(left != right, let(parts, compare))


def compute_fingerprint(text: bytes) -> str:
    """Compute the `fingerprint` of a single text."""
    hashes = rolling_hashes(text)
    block_size = 1 << (max(len(text) - 1, 0) // BLOCKS_PER_TEXT).bit_length()
    hashes_per_size = (
        np.add.reduceat(hashes, find_chunk_starts(hashes, size))
        for size in (block_size, 2 * block_size)
    )
    return ":".join(
        [
            str(block_size),
            *(
                _BASE64_ALPHABET[chunk_hashes % 64].tobytes().decode()
                for chunk_hashes in hashes_per_size
            ),
        ]
    )


def find_chunk_starts(hashes: np.ndarray, block_size: int) -> list[int]:
    """Return the start offsets of a text's content-defined chunks.

    A boundary is triggered after each byte whose rolling hash is in the lowest `1 / block_size` of the hash range.
    Repetitive text triggers either constantly or never, so a trigger within an eighth of a block of the previous one
    is ignored, and chunks longer than four blocks are split at fixed intervals.
    """
    triggers = (np.flatnonzero(hashes[:-1] <= (2**64 - 1) // block_size) + 1).tolist()
    ends = [
        current
        for previous, current in pairwise([0, *triggers])
        if 8 * (current - previous) >= block_size
    ]
    starts = []
    for start, end in pairwise([0, *ends, len(hashes)]):
        starts += range(
            start, end, block_size if end - start > 4 * block_size else 4 * block_size
        )
    return starts


def rolling_hashes(text: bytes) -> np.ndarray:
    """Return the hash of the sliding window ending at each byte."""
    padded = bytes(7) + text
    windows = np.ndarray(len(text), "<u8", padded, strides=(1,)) >> 8 * (
        8 - ROLLING_WINDOW_BYTES
    )
    return mix64(windows + GOLDEN)


def _signature_similarity(left: Column, right: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(left) - MIN_COMMON_SUBSTRING_LENGTH + 1)
    has_common_substring = F.exists(
        starts,
        lambda start: F.contains(
            right, F.substring(left, start, MIN_COMMON_SUBSTRING_LENGTH)
        ),
    )
    score = 1 - F.levenshtein(left, right) / F.greatest(F.length(left), F.length(right))
    return F.when(
        (F.length(left) >= MIN_COMMON_SUBSTRING_LENGTH) & has_common_substring, score
    ).otherwise(0.0)
