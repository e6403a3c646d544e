"""Detect benchmark contamination in documents with a size-partitioned MinHash containment search.

The Jaccard similarity of a short item and a long document is near 0 even if one contains the other. As in the LSH
Ensemble of Zhu et al. (2016), sets are therefore partitioned by size. Items are assigned to partitions with
power-of-two upper bounds, and for each partition every document is split into blocks of that many shingles. If a
document contains a fraction `t` of an item's `q` shingles, the item collides with some block of size `u` in a given
MinHash coordinate with probability at least `t * q / (q + u)`, regardless of where those shingles occur. This bound
determines each partition's signature length. A single collision produces a candidate pair, which is then verified
against the actual words.

Neither side has to fit in memory. Only a size-bounded Bloom filter is broadcast, which filters out documents that
collide with no item before any shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.corpus import KEY, Corpus, map_text_batches, run_steps, sanitize_utf8
from haulbook.llm.words import (
    GOLDEN,
    RaggedArray,
    normalise_texts,
    mix64,
    ranges,
    shingle_hashes,
    shingle_set,
)
from haulbook.operators.joins import broadcast_if_small
from haulbook.sources.scratch import materialize, materialize_and_measure

# Each right shift of a key gives one of its bit positions in the Bloom filter.
_FILTER_SHIFTS = (0, 5, 10, 15, 20, 25, 30)
_FILTER_BITS_PER_KEY = 256
_MAX_FILTER_BITS = 2**27
_MAX_HASHED_BLOCK_SIZE = 16


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings for the containment search.

    A document contains an item if it has at least a fraction `threshold` of the item's distinct shingles.
    `miss_rate` bounds the false negative probability for such a pair.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "a shingle has words, the threshold is in (0, 1], and the miss rate in (0, 1)"
            )

    def coordinates(self, min_item_size: int, block_size: int) -> int:
        """Return the signature length a partition needs to meet `miss_rate`."""
        collision_prob = self.threshold * min_item_size / (min_item_size + block_size)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))


DEFAULT_CONTAINMENT = ContainmentConfig()


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = DEFAULT_CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and contained item: the document id, `item_id` and the exact `containment`.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased runs of letters and digits, so matching
    ignores case, punctuation and layout. A text shorter than one shingle is treated as a single shingle, so such an
    item only matches a document with exactly the same words. Texts that are null or have no words never match.

    On either side, ids may be null or non-unique, and rows are deduplicated by id and text.
    Other columns are ignored.
    """
    matches = _find_matches(Corpus.of(docs, id_column, text_column), benchmark, config)
    return matches.select(F.col("doc_id").alias(id_column), "item_id", "containment")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = DEFAULT_CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row with a `contaminated` flag and `n_items`, its number of `find_contained_items` matches.

    `item_id` and `containment` describe the match with the highest containment, with ties broken by lowest item id.
    Both are null for clean documents. Existing columns with these four names are overwritten.
    """
    corpus = Corpus.of(docs, id_column, text_column)
    best_item_id = F.min(F.struct((-F.col("containment")).alias("rank"), "item_id"))[
        "item_id"
    ]
    match_stats = (
        _find_matches(corpus, benchmark, config)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    output_columns = {
        "contaminated": F.isnotnull("n_items"),
        "n_items": F.zeroifnull("n_items"),
        "item_id": F.col("item_id"),
        "containment": F.col("containment"),
    }
    return corpus.restore(
        corpus.rows.join(materialize(match_stats), KEY, "left"), output_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = DEFAULT_CONTAINMENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the input rows that have no `find_contained_items` match, unchanged."""
    corpus = Corpus.of(docs, id_column, text_column)
    contaminated_keys = broadcast_if_small(
        _find_matches(corpus, benchmark, config).select(*KEY).distinct()
    )
    return corpus.restore(corpus.rows.join(contaminated_keys, KEY, "left_anti"))


def _find_matches(
    corpus: Corpus, benchmark: DataFrame, config: ContainmentConfig
) -> DataFrame:
    def search() -> DataFrame:
        distinct_items = benchmark.select(
            "item_id", sanitize_utf8("text").alias("text")
        ).distinct()
        items, partitions = _partition_items(
            distinct_items.select("text").distinct(), config
        )
        index, metrics = materialize_and_measure(
            _build_index(items, partitions, config), keys=F.count("*")
        )
        texts = corpus.rows.select(*KEY, "doc_id", sanitize_utf8("text").alias("text"))
        candidate_docs = materialize(
            _find_candidates(
                texts, _build_bloom_filter(index, metrics["keys"]), partitions, config
            )
        )
        probes = candidate_docs.select("suspect", F.explode("keys").alias("key"))
        candidate_pairs = probes.join(index, "key").select("suspect", "item").distinct()
        # Join the document text last to avoid shuffling a copy of it for every candidate pair.
        pairs = candidate_pairs.join(
            items.select("item", F.col("text").alias("item_text")), "item"
        )
        verified = _verify_candidates(
            pairs.join(candidate_docs.drop("keys"), "suspect"), config
        ).distinct()
        item_ids = materialize(
            distinct_items.join(items, "text").select("item", "item_id")
        )
        return verified.join(item_ids, "item").drop("item")

    return run_steps(benchmark.sparkSession, search)


def _partition_items(
    texts: DataFrame, config: ContainmentConfig
) -> tuple[DataFrame, dict[int, int]]:
    """Return texts that have words, with an `item` id and `block` size, and the signature length per block size."""

    def compute_sizes(batch: pa.RecordBatch) -> list:
        sizes = _hash_shingles(batch["text"], config).distinct().sizes
        return [
            batch["text"],
            sizes,
            [1 << (size - 1).bit_length() for size in sizes.tolist()],
        ]

    items = map_text_batches(
        texts, compute_sizes, "text string, size long, block long"
    ).filter(F.col("size") > 0)
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    # Safe to collect: there is only one row per power of two.
    min_sizes = sorted(items.groupBy("block").agg(F.min("size")).collect())
    return items, {
        block_size: config.coordinates(size, block_size)
        for block_size, size in min_sizes
    }


def _build_index(
    items: DataFrame, partitions: Mapping[int, int], config: ContainmentConfig
) -> DataFrame:
    """Build an inverted index with one `key` per coordinate of each item's signature."""

    def compute_keys(batch: pa.RecordBatch) -> list:
        shingles = _hash_shingles(batch["text"], config)
        block_sizes = batch["block"].to_numpy()
        signature_lengths = np.array(
            [partitions[block_size] for block_size in block_sizes.tolist()]
        )
        minhashes = [
            np.minimum.reduceat(shingles.values * multiplier, shingles.bounds[:-1])
            for multiplier in _permutation_multipliers(partitions)
        ]
        keys = np.array(minhashes).T + block_sizes.astype(np.uint64)[:, None]
        signature_mask = np.arange(keys.shape[1]) < signature_lengths[:, None]
        return [
            np.repeat(batch["item"].to_numpy(), signature_lengths),
            keys[signature_mask].view(np.int64),
        ]

    return map_text_batches(items, compute_keys, "item long, key long")


def _build_bloom_filter(index: DataFrame, num_keys: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit words, capped at 16 MiB. Overfilling it only raises the false positive rate."""
    num_bits = min(
        1 << (max(num_keys, 1) * _FILTER_BITS_PER_KEY).bit_length(), _MAX_FILTER_BITS
    )
    bit_positions = F.array(
        *(
            F.shiftrightunsigned("key", shift).bitwiseAND(num_bits - 1)
            for shift in _FILTER_SHIFTS
        )
    )
    nonzero_words = (
        index.select(F.explode(bit_positions).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, "<i8")
    bloom_filter[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _find_candidates(
    texts: DataFrame,
    bloom_filter: np.ndarray,
    partitions: Mapping[int, int],
    config: ContainmentConfig,
) -> DataFrame:
    """Return documents with block keys that pass the Bloom filter, along with those `keys` and a `suspect` id."""
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe(batch: pa.RecordBatch) -> list:
        keys_by_doc: dict[int, set[int]] = {}
        for keys, doc_indices in _block_keys(
            _hash_shingles(batch["text"], config), partitions
        ):
            hits = _probe_bloom_filter(
                keys.ravel(), broadcast_filter.value.view(np.uint8)
            )
            for doc_index, key in zip(
                doc_indices[hits % len(doc_indices)].tolist(),
                keys.ravel()[hits].tolist(),
            ):
                keys_by_doc.setdefault(doc_index, set()).add(key)
        return [
            *batch.take(pa.array(list(keys_by_doc), pa.int64())).columns,
            [list(keys) for keys in keys_by_doc.values()],
        ]

    candidate_docs = map_text_batches(
        texts,
        probe,
        "id long, variant long, doc_id long, text string, keys array<long>",
    )
    return candidate_docs.withColumn("suspect", F.monotonically_increasing_id())


def _block_keys(
    shingles: RaggedArray, partitions: Mapping[int, int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each partition's key matrix of shape (coordinates, blocks) and the document index of each block.

    Only small blocks are hashed directly. A larger block's signature is the elementwise minimum of its two halves.
    """
    if not partitions or not len(shingles.values):
        return
    block_size = min(*partitions, _MAX_HASHED_BLOCK_SIZE)
    indices, block_counts = _split_into_blocks(shingles.sizes, block_size)
    blocks = shingles.values[indices]
    minhashes = np.array(
        [
            (blocks * multiplier).min(axis=0)
            for multiplier in _permutation_multipliers(partitions)
        ]
    )
    for target_size, signature_length in sorted(partitions.items()):
        while block_size < target_size:
            indices, block_counts = _split_into_blocks(block_counts, 2)
            minhashes = minhashes.take(indices, axis=1).min(axis=1)
            block_size = 2 * block_size
        keys = minhashes[:signature_length] + np.uint64(block_size)
        yield keys.view(np.int64), np.repeat(np.arange(len(block_counts)), block_counts)


def _split_into_blocks(
    sizes: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lists of the given sizes into blocks, returning one index column per block and each list's block count.

    The last block of a list is padded with the list's last index.
    """
    counts = -(-sizes // block_size)
    ends = np.cumsum(sizes)
    starts = np.repeat(ends - sizes, counts) + block_size * ranges(
        np.zeros_like(counts), counts
    )
    return (
        np.minimum(
            starts + np.arange(block_size)[:, None], np.repeat(ends - 1, counts)
        ),
        counts,
    )


def _probe_bloom_filter(keys: np.ndarray, filter_bytes: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that the Bloom filter might contain."""
    index_mask = len(filter_bytes) - 1
    # Fast path: nearly all keys map to a zero byte and can skip the per-bit checks.
    hits = np.flatnonzero(
        filter_bytes.take((keys >> _FILTER_SHIFTS[0] + 3) & index_mask)
    )
    for shift in _FILTER_SHIFTS:
        bit_positions = keys[hits] >> shift
        hits = hits[
            (filter_bytes[(bit_positions >> 3) & index_mask] >> (bit_positions & 7)) & 1
            == 1
        ]
    return hits


def _verify_candidates(pairs: DataFrame, config: ContainmentConfig) -> DataFrame:
    def compute_containment(batch: pa.RecordBatch) -> list:
        get_shingles = lru_cache(2)(
            lambda text: shingle_set(text, config.shingle_words)
        )
        doc_sets, item_sets = (
            map(get_shingles, normalise_texts(batch[name], keep_digits=True))
            for name in ("text", "item_text")
        )
        scores = [
            len(item_set & doc_set) / len(item_set)
            for doc_set, item_set in zip(doc_sets, item_sets)
        ]
        return [*batch.select([*KEY, "doc_id", "item"]).columns, scores]

    scored = map_text_batches(
        pairs,
        compute_containment,
        "id long, variant long, doc_id long, item long, containment double",
    )
    return scored.filter(F.col("containment") >= config.threshold)


def _permutation_multipliers(partitions: Mapping[int, int]) -> np.ndarray:
    """Return one odd multiplier per signature coordinate, each defining a permutation of the shingle hashes."""
    return (
        mix64(np.arange(1, max(partitions.values()) + 1, dtype=np.uint64) * GOLDEN) | 1
    )


def _hash_shingles(texts: pa.Array, config: ContainmentConfig) -> RaggedArray:
    return shingle_hashes(
        normalise_texts(texts, keep_digits=True), config.shingle_words
    )
