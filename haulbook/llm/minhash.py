"""Circulant MinHash, based on Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (2022).

Shingles are positions in a universe of size 2^32. An initial permutation randomises them. A second one, circularly
shifted by one more position per coordinate, produces the whole signature. This code runs on the executors.
"""

from __future__ import annotations

import numpy as np

from haulbook.llm.words import RaggedArray, chain

# Each pair of odd multipliers defines one permutation.
SCATTER_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
CIRCULANT_MULTIPLIERS = (0x7FEB352D, 0x846CA68B)


def permute(positions: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Apply a permutation of the 32-bit integers. It is a bijection because all three steps are invertible."""
    positions = positions * np.uint32(multipliers[0])
    positions ^= positions >> 16
    positions *= np.uint32(multipliers[1])
    return positions


def compute_signatures(sets: RaggedArray, signature_length: int) -> np.ndarray:
    """Compute MinHash signatures as a matrix with `signature_length` rows and one column per non-empty set."""
    positions = permute(sets.values.astype(np.uint32), SCATTER_MULTIPLIERS)
    starts = sets.bounds[:-1][sets.sizes > 0]
    signatures = np.empty((signature_length, len(starts)), np.uint32)
    for signature_row in signatures:
        positions -= 1
        np.minimum.reduceat(
            permute(positions, CIRCULANT_MULTIPLIERS), starts, out=signature_row
        )
    return signatures


def band_buckets(sets: RaggedArray, bands: int, rows_per_band: int) -> RaggedArray:
    """Return one LSH bucket hash per signature band for each set. Empty sets have no buckets."""
    banded = compute_signatures(sets, bands * rows_per_band).reshape(
        bands, rows_per_band, -1
    )
    buckets = np.arange(1, bands + 1, dtype=np.uint64)[:, None]
    for row in range(rows_per_band):
        buckets = chain(buckets, banded[:, row])
    return RaggedArray.of_sizes(buckets.T.ravel(), np.where(sets.sizes > 0, bands, 0))
