"""Near-duplicate detection using circulant MinHash, LSH banding, and exact Jaccard similarity.

Every candidate pair in an LSH bucket is resolved without enumerating all of the bucket's pairs:

1. Exact duplicates are collapsed into a single node.
2. Each node is compared with the leader (highest-centrality node) of each of its buckets. This connects almost
   every near-duplicate group, regardless of size, with a few comparisons per member.
3. Buckets that still span multiple components mostly contain texts that share boilerplate. A node can match another
   component only through cross-component shingles, so nodes with too few of those are pruned.
4. The remaining candidates are compared in tiles of bounded size, which emit only edges that merge components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.corpus import KEY, Corpus, map_text_batches, run_steps
from haulbook.llm.minhash import band_buckets
from haulbook.llm.words import RaggedArray, as_bytes, shingle_hashes, shingle_set
from haulbook.operators.components import connected_components
from haulbook.operators.joins import broadcast_if_small
from haulbook.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Jaccard similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, the LSH false negative rate for a pair exactly at the threshold is three in a million.
    Each side of a comparison tile holds at most about `tile_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    tile_shingles: int = 100_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "the threshold is in (0, 1], and shingles, bands and their rows are not empty"
            )

    def is_reached(
        self, overlap: Column | np.ndarray | int, size_sum: Column | np.ndarray | int
    ):
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )


DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the lowest id in its connected component) and `kept` flag.

    Texts are split on ASCII whitespace, with A to Z lowercased, and compared as sets of distinct shingles. A text
    shorter than the shingle width forms a single shingle. Null texts and texts without words match nothing.
    Every match is verified against the actual words of both full texts.

    The first document of each component is kept. Rows with the same id and text count as one document and get the
    same result. Different texts with the same id are ordered by hash, and null ids sort last.
    Other columns are ignored.
    """
    groups = _compute_groups(Corpus.of(docs, id_column, text_column), similarity)
    return groups.select(
        F.col("doc_id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows that `find_near_duplicate_groups` keeps, deduplicated by id and text."""
    corpus = Corpus.of(docs, id_column, text_column)
    groups = _compute_groups(corpus, similarity)
    deduped = corpus.rows.join(
        broadcast_if_small(groups.filter(~F.col("kept")).select(*KEY)), KEY, "left_anti"
    )
    if (
        not groups.filter("kept")
        .groupBy(*KEY)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        dedup_window = Window.partitionBy(*KEY).orderBy(
            F.xxhash64(F.struct(*deduped.columns).cast("string"))
        )
        deduped = deduped.withColumn(
            "repeat", F.row_number().over(dedup_window)
        ).filter(F.col("repeat") == 1)
    return corpus.restore(deduped)


def _compute_groups(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    def find_groups() -> DataFrame:
        sketches = materialize(
            _compute_sketches(corpus.rows.select(*KEY, "doc_id", "text"), similarity)
        )
        nodes = materialize(
            sketches.filter(F.col("size") > 0)
            .groupBy("digest")
            .agg(
                F.min(F.struct(*KEY, "doc_id")).alias("first"),
                *(F.first(c).alias(c) for c in ("size", "buckets")),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        labeled = nodes.join(_find_components(nodes, corpus.rows, similarity), "node")
        first_docs = materialize(
            labeled.groupBy("component").agg(F.min("first").alias("keeper"))
        )
        canonical_docs = nodes.join(
            labeled.join(first_docs, "component").select("node", "keeper"),
            "node",
            "left",
        )
        canonical_docs = materialize(
            canonical_docs.select(
                "digest", F.coalesce("keeper", "first").alias("keeper")
            )
        )
        canonical_doc = F.coalesce("keeper", F.struct(*KEY, "doc_id"))
        return sketches.join(canonical_docs, "digest", "left").select(
            *KEY,
            "doc_id",
            F.col("size").alias("n_shingles"),
            canonical_doc["doc_id"].alias("component_id"),
            (canonical_doc == F.struct(*KEY, "doc_id")).alias("kept"),
        )

    return run_steps(corpus.rows.sparkSession, find_groups)


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set `size`, LSH `buckets`, and a `digest` that identifies exact duplicates."""

    def sketch_batch(batch: pa.RecordBatch) -> list:
        texts = _to_lowercase_bytes(batch["text"])
        sets = shingle_hashes(texts, similarity.shingle_words).distinct()
        buckets = band_buckets(sets, similarity.bands, similarity.rows_per_band)
        buckets = pa.ListArray.from_arrays(
            buckets.bounds, buckets.values.view(np.int64)
        )
        return [
            *batch.drop_columns("text").columns,
            [sha256(text).digest() for text in texts],
            sets.sizes,
            buckets,
        ]

    return map_text_batches(
        docs,
        sketch_batch,
        "id long, variant long, doc_id long, digest binary, size long, buckets array<long>",
    )


def _find_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign a connected `component` to each `node` that shares a bucket with another node."""
    members = materialize(_find_shared_bucket_members(nodes))
    node_keys = broadcast_if_small(
        nodes.join(members, "node", "left_semi").select(
            "first.id", "first.variant", "node"
        )
    )
    texts = materialize(
        docs.join(node_keys, KEY)
        .select(*KEY, "node", "text")
        .dropDuplicates(KEY)
        .drop(*KEY)
    )
    labels = texts.select("node", F.col("node").alias("component"))
    labels = _merge_components(
        labels,
        _verify_pairs(_pair_with_leaders(members, similarity), texts, similarity),
    )

    unresolved = materialize(
        _filter_cross_component_keys(
            members.filter(F.col("count") > 2).join(labels, "node"), "bucket"
        )
    )
    if unresolved.isEmpty():
        return labels
    shared_shingles = materialize(
        _find_cross_component_shingles(unresolved, texts, similarity)
    )
    neighbourhoods = materialize(
        _build_neighbourhoods(unresolved, shared_shingles, similarity)
    )
    if neighbourhoods.isEmpty():
        return labels
    edges = _verify_pairs(
        materialize(_compare_in_tiles(neighbourhoods, similarity)), texts, similarity
    )
    labeled_edges = edges.join(labels, "node").join(
        labels.toDF("other", "other_component"), "other"
    )
    return _merge_components(
        labels,
        labeled_edges.select("component", "other_component").toDF("node", "other"),
    )


def _find_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with at least two nodes, with each bucket's `count` and `smallest` set size.

    A node's `centrality` is the sum of its bucket counts. It is highest for the text a group's duplicates derive from.
    """
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("count"), F.min("size").alias("smallest")
    )
    shared_members = members.join(
        materialize(bucket_stats.filter(F.col("count") > 1)), "bucket"
    )
    return shared_members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )


def _pair_with_leaders(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "size")).alias("leader")
    )
    passes_size_filter = similarity.is_reached(
        F.least("size", "leader.size"), F.col("size") + F.col("leader.size")
    )
    return (
        members.join(materialize(leaders), "bucket")
        .filter((F.col("node") != F.col("leader.node")) & passes_size_filter)
        .select("node", F.col("leader.node").alias("other"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold.

    Many pairs may have the same `other`, so its text is joined last to avoid shuffling copies of it.
    """

    def verify_batch(batch: pa.RecordBatch) -> list:
        get_shingles = lru_cache(2)(
            lambda text: shingle_set(text, similarity.shingle_words)
        )
        set_pairs = zip(
            map(get_shingles, _to_lowercase_bytes(batch["text"])),
            map(get_shingles, _to_lowercase_bytes(batch["other_text"])),
        )
        is_match = [
            similarity.is_reached(len(left & right), len(left) + len(right))
            for left, right in set_pairs
        ]
        return batch.select(["node", "other"]).filter(is_match).columns

    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "other_text"), "other"
    )
    return map_text_batches(text_pairs, verify_batch, "node long, other long")


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by `edges` and return each node's updated component label."""
    merged = connected_components(edges, "node", "other").toDF("component", "joined")
    component = F.coalesce("joined", "component").alias("component")
    return materialize(
        labels.join(merged, "component", "left").select("node", component)
    )


def _filter_cross_component_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one component."""
    shared_keys = (
        df.groupBy(key)
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return df.join(materialize(shared_keys.select(key)), key, "left_semi")


def _find_cross_component_shingles(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Collect each unresolved node's cross-component shingle hashes, pruning nodes with too few to match."""

    def explode_shingles(batch: pa.RecordBatch) -> list:
        sets = shingle_hashes(
            _to_lowercase_bytes(batch["text"]), similarity.shingle_words
        ).distinct()
        columns = (batch["node"].to_numpy(), batch["component"].to_numpy(), sets.sizes)
        return [
            *(np.repeat(column, sets.sizes) for column in columns),
            sets.values.view(np.int64),
        ]

    unresolved_texts = texts.join(
        unresolved.select("node", "component").distinct(), "node"
    )
    shingles = map_text_batches(
        unresolved_texts,
        explode_shingles,
        "node long, component long, size long, shingle long",
    )
    n_shared = F.size("shingles").cast("long")
    return (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("node", "size")
        .agg(F.collect_list("shingle").alias("shingles"))
        .filter(similarity.is_reached(n_shared, F.col("size") + n_shared))
        .select("node", "shingles", n_shared.alias("contested"))
    )


def _build_neighbourhoods(
    unresolved: DataFrame, shared_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidates for cross-component matches, once per node and `hub` (a bucket's largest component)."""
    candidates = unresolved.join(shared_shingles.drop("shingles"), "node").filter(
        similarity.is_reached(F.col("contested"), F.col("size") + F.col("smallest"))
    )
    hubs = (
        candidates.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("hub"),
            F.count("*").alias("components"),
        )
        .filter(F.col("components") > 1)
    )
    members = (
        candidates.join(materialize(hubs), "bucket")
        .select("hub", "node", "component", "size")
        .distinct()
    )
    return members.join(shared_shingles, "node")


def _compare_in_tiles(
    neighbourhoods: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges from non-hub nodes to the rest of their neighbourhood. Pairs within a hub are never compared."""
    is_outside_hub = F.col("component") != F.col("hub")

    def count_blocks(n_shingles: Column) -> Column:
        return F.ceil(F.sum(n_shingles) / similarity.tile_shingles)

    grid_sizes = neighbourhoods.groupBy("hub").agg(
        count_blocks(F.when(is_outside_hub, F.col("contested"))).alias("rows"),
        count_blocks(F.col("contested")).alias("columns"),
    )
    grid_nodes = neighbourhoods.join(materialize(grid_sizes), "hub")

    def assign_tiles(
        nodes: DataFrame, partition_axis: str, replication_axis: str, is_probe: bool
    ) -> DataFrame:
        return nodes.withColumns(
            {
                partition_axis: F.pmod(F.xxhash64("node"), F.col(partition_axis)),
                "probes": F.lit(is_probe),
            }
        ).withColumn(
            replication_axis,
            F.explode(F.sequence(F.lit(0), F.col(replication_axis) - 1)),
        )

    tiles = assign_tiles(
        grid_nodes.filter(is_outside_hub), "rows", "columns", True
    ).unionByName(assign_tiles(grid_nodes, "columns", "rows", False))
    return tiles.groupBy("hub", "rows", "columns").applyInArrow(
        lambda tile: _find_merging_edges(tile, similarity), "node long, other long"
    )


def _find_merging_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare a tile's probe nodes with its other nodes and return one edge per merge of two components."""
    nodes, sizes, is_probe = (
        tile[name].to_numpy() for name in ("node", "size", "probes")
    )
    components = tile["component"].to_numpy().copy()
    vocabulary, shingle_ids = np.unique(
        tile["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    sets = RaggedArray.of_sizes(shingle_ids, tile["contested"].to_numpy())
    edges = []
    for probe in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (components != components[probe])
        if not is_candidate.any():
            continue
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[shingle_ids[sets.bounds[probe] : sets.bounds[probe + 1]]] = True
        overlap = np.add.reduceat(
            in_probe[shingle_ids], sets.bounds[:-1], dtype=np.int64
        )
        matches = np.flatnonzero(
            is_candidate & similarity.is_reached(overlap, sizes + sizes[probe])
        )
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(nodes[probe], other) for other in nodes[matches[first_indices]]]
        components[np.isin(components, matched_components)] = components[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"])


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return [text.lower() for text in as_bytes(texts)]
