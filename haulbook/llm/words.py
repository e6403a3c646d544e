"""Vectorized word splitting and hashing for batches of texts, using flat arrays. Runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_ALL_BITS = np.uint64(2**64 - 1)
# Sized so that a slice's intermediate arrays fit in the CPU cache.
_SLICE_BYTES = 512 * 1024
_BYTES_PER_ROW = 64
_ASCII_LETTERS_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_ASCII_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length numeric rows, one per text. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each index into `values`."""
        return np.searchsorted(self.bounds, indices, side="right") - 1

    def distinct(self) -> RaggedArray:
        """Return a copy with the values in each row sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values), bool)
        is_first[1:] = values[1:] != values[:-1]
        is_first[self.bounds[:-1][self.sizes > 0]] = True
        unique_indices = np.flatnonzero(is_first)
        return RaggedArray(
            values[unique_indices], np.searchsorted(unique_indices, self.bounds)
        )

    def slide(
        self, width: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> RaggedArray:
        """Reduce each row's sliding windows of `width` values by combining shorter, possibly overlapping windows."""
        values, span = self.values, 1
        while span < width:
            step = min(span, width - span)
            values = combine(values[:-step], values[step:])
            span = span + step
        sizes = np.maximum(self.sizes - width + 1, 0)
        return RaggedArray.of_sizes(values[ranges(self.bounds[:-1], sizes)], sizes)

    def padded_to(self, width: int) -> RaggedArray:
        """Right-pad non-empty rows with zeros to at least `width` values."""
        padding = np.where(self.sizes > 0, np.maximum(width - self.sizes, 0), 0)
        if not padding.any():
            return self
        return RaggedArray.of_sizes(
            np.insert(self.values, np.repeat(self.bounds[1:], padding), 0),
            self.sizes + padding,
        )


@dataclass(frozen=True)
class WordOffsets:
    """Byte offsets of words in `data`. Texts are split on ASCII whitespace, matching `bytes.split`.

    The words of text `i` have indices from `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> WordOffsets:
        # Pad with trailing spaces so that 8-byte reads of the last word stay in bounds.
        data = b" ".join([b"", *texts, b" " * 8])
        codes = np.frombuffer(data, np.uint8)
        in_word = (codes != ord(" ")) & ((codes < ord("\t")) | (codes > ord("\r")))
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)])),
        )

    def hashes(self) -> RaggedArray:
        """Compute a 64-bit hash of each word."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_blocks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            bytes_left = (ends - starts).astype(np.uint64)
            block = uint64_view[starts] & (
                _ALL_BITS >> (64 - 8 * np.minimum(bytes_left, 8))
            )
            return mix64(block + bytes_left * GOLDEN)

        hashes = hash_blocks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        extra_block_counts = (self.ends[long_words] - self.starts[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        starts = self.starts[word_indices] + 8 * ranges(
            np.ones_like(extra_block_counts), extra_block_counts
        )
        np.add.at(hashes, word_indices, hash_blocks(starts, self.ends[word_indices]))
        return RaggedArray(hashes, self.bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * GOLDEN + second)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each `(start, size)` pair."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def shingle_hashes(texts: Sequence[bytes], width: int) -> RaggedArray:
    """Hash each text's `width`-word shingles in order. A shorter text has one shingle, or none if it has no words."""
    return WordOffsets.of(texts).hashes().padded_to(width).slide(width, chain)


def shingle_set(text: bytes, width: int) -> frozenset[tuple[bytes, ...]]:
    """Return the shingles that `shingle_hashes` hashes, as a set of word tuples."""
    words = text.split()
    return frozenset(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at row boundaries into slices small enough to process at once."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def normalise_texts(texts: pa.Array, keep_digits: bool) -> list[bytes]:
    """Lowercase texts and replace everything except letters, combining marks and (optionally) digits with spaces."""
    non_ascii_separator = (
        r"[^\x00-\x7F\pL\pM\pN]" if keep_digits else r"[^\x00-\x7F\pL\pM]"
    )
    # Most separators are ASCII, and a translation table replaces those much faster than a regex.
    table = _ASCII_ALPHANUMERIC_TABLE if keep_digits else _ASCII_LETTERS_TABLE
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), non_ascii_separator, " "
    )
    return [text.translate(table) for text in as_bytes(lowercased)]
