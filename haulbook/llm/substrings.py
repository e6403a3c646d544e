"""Exact substring deduplication of long word sequences using de Bruijn graph compaction.

Each k-word window is an edge from its first k - 1 words to its last k - 1, so a text is a walk through the graph.

1. Identical windows have the same minimizer, so a window with a unique minimizer cannot repeat. Filtering these
   out leaves the candidate spans and shuffles only about one row per ten words.
2. The edges in the candidate spans are counted. Joining edges to their predecessors finds the heads of the
   nonbranching paths, and joining the heads to their source positions splits the spans into complete paths.
3. Each occurrence of a repeated path is verified by the SHA-256 digest of its source words. This prevents 64-bit
   edge hash collisions, which are inevitable in a large corpus, from causing false removals.

Duplicate counts are pre-aggregated before each shuffle, and no step compares occurrences pairwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.corpus import (
    KEY,
    Corpus,
    map_text_batches,
    merge_spans,
    empty_spans,
    run_steps,
    span,
)
from haulbook.llm.words import (
    RaggedArray,
    WordOffsets,
    as_bytes,
    chain,
    ranges,
    iter_batch_slices,
)
from haulbook.sources.scratch import materialize

_DIGEST_BYTES = 16


def remove_repeated_spans(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once, within or across documents.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on the original
    input, and all occurrences are removed along with their trailing whitespace. Other formatting is preserved.

    Returns every row with its deduplicated text, `n_words`, `n_removed` and `removed_spans` (the merged word index
    ranges), overwriting any input columns with these names. Null texts stay null and, like empty texts, have no
    words. Ids may be null or non-unique. Each row counts as a separate occurrence, so duplicate rows have all their
    windows removed.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    corpus = Corpus.of(docs, id_column, text_column)

    def find_spans() -> DataFrame:
        candidates = materialize(
            _find_candidate_spans(corpus.rows.select(*KEY, "text"), window)
        )
        paths = materialize(
            _read_paths(
                candidates, _find_path_heads(_extract_edges(candidates, window)), window
            )
        )
        sorted_spans = F.sort_array(F.collect_set(span(F.col("start"), F.col("end"))))
        return (
            _verify_paths(paths)
            .groupBy(*KEY)
            .agg(merge_spans(sorted_spans).alias("spans"))
        )

    docs_with_spans = corpus.rows.join(
        run_steps(docs.sparkSession, find_spans), KEY, "left"
    )
    spans = F.coalesce("spans", empty_spans())
    deduped = F.arrow_udf(_remove_spans, "text binary, n_words long, n_removed long")(
        "text", spans
    )
    counts = {name: deduped[name] for name in ("n_words", "n_removed")}
    return corpus.restore(
        docs_with_spans,
        {text_column: deduped["text"].cast("string"), **counts, "removed_spans": spans},
    )


@dataclass(frozen=True)
class _MinimizerRuns:
    """A batch's windows, grouped into runs with the same minimizer position. Identical windows never share a run.

    A window's minimizer is the minimum hash of its n-grams, where n is half the window size.
    """

    words: WordOffsets
    minimizers: RaggedArray
    starts: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> _MinimizerRuns:
        words = WordOffsets.of(as_bytes(texts))
        ngram_size = (window + 1) // 2
        ngram_hashes = words.hashes().slide(ngram_size, chain)
        minimizers = ngram_hashes.slide(window - ngram_size + 1, np.minimum)
        min_hashes = minimizers.values
        first_hashes = ngram_hashes.values[
            ranges(ngram_hashes.bounds[:-1], minimizers.sizes)
        ]
        is_run_start = np.ones(len(min_hashes), bool)
        is_run_start[1:] = (min_hashes[1:] != min_hashes[:-1]) | (
            first_hashes[:-1] == min_hashes[:-1]
        )
        is_run_start[minimizers.bounds[:-1][minimizers.sizes > 0]] = True
        starts = np.flatnonzero(is_run_start)
        return cls(
            words,
            minimizers,
            RaggedArray(starts, np.searchsorted(starts, minimizers.bounds)),
        )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Find the maximal spans in which no window has a unique minimizer, and assign each a `stretch` id."""

    def explode_runs(batch: pa.RecordBatch) -> list:
        runs = _MinimizerRuns.of(batch["text"], window)
        row_indices = np.repeat(np.arange(len(batch)), runs.starts.sizes)
        run_indices = np.arange(len(row_indices)) - runs.starts.bounds[row_indices]
        minimizers = runs.minimizers.values[runs.starts.values].view(np.int64)
        return [minimizers, *batch.select(KEY).take(row_indices).columns, run_indices]

    def extract_candidates(batch: pa.RecordBatch) -> list:
        runs = _MinimizerRuns.of(batch["text"], window)
        unique_run_lists = batch["lone_runs"]
        words, windows = runs.words, runs.minimizers
        unique_counts = unique_run_lists.value_lengths().fill_null(0).to_numpy()
        is_candidate = np.ones(len(runs.starts.values), bool)
        is_candidate[
            unique_run_lists.flatten().to_numpy()
            + np.repeat(runs.starts.bounds[:-1], unique_counts)
        ] = False
        run_indices = np.flatnonzero(is_candidate)
        row_indices = runs.starts.owners(run_indices)
        # Adding the row index leaves a gap between the runs of adjacent texts, so spans never cross documents.
        is_start = np.diff(run_indices + row_indices, prepend=-2) != 1
        is_end = np.diff(run_indices + row_indices, append=-2) != 1
        run_bounds = np.append(runs.starts.values, len(windows.values))
        span_starts = run_bounds[run_indices[is_start]]
        span_ends = run_bounds[run_indices[is_end] + 1]
        row_indices = row_indices[is_start]
        offsets = span_starts - windows.bounds[row_indices]
        first_words = words.bounds[row_indices] + offsets
        byte_ranges = zip(
            words.starts[first_words].tolist(),
            words.ends[first_words + span_ends - span_starts + window - 2].tolist(),
        )
        span_texts = [
            b" ".join(words.data[start:end].split()) for start, end in byte_ranges
        ]
        return [*batch.select(KEY).take(row_indices).columns, offsets, span_texts]

    # Join back only unique minimizers, so a frequent minimizer is never joined with its occurrences.
    unique_runs = (
        map_text_batches(
            texts, explode_runs, "minimizer long, id long, variant long, run int"
        )
        .groupBy("minimizer")
        .agg(
            F.count("*").alias("count"),
            *(F.min(name).alias(name) for name in (*KEY, "run")),
        )
        .filter(F.col("count") == 1)
        .repartition(*KEY)
        .groupBy(*KEY)
        .agg(F.collect_list("run").alias("lone_runs"))
    )
    schema = "id long, variant long, offset int, text binary"
    candidates = map_text_batches(
        texts.join(unique_runs, KEY, "left"), extract_candidates, schema
    )
    return candidates.withColumn("stretch", F.monotonically_increasing_id())


def _extract_edges(candidates: DataFrame, window: int) -> DataFrame:
    """Return each `edge` occurrence with any predecessor (`before`), its span id (`stretch`) and position (`place`)."""

    def explode_edges(batch: pa.RecordBatch) -> list:
        edges = WordOffsets.of(as_bytes(batch["text"])).hashes().slide(window, chain)
        hashes = edges.values.view(np.int64)
        positions = ranges(np.zeros_like(edges.sizes), edges.sizes)
        predecessors = pa.array(np.roll(hashes, 1), mask=positions == 0)
        return [
            hashes,
            predecessors,
            np.repeat(batch["stretch"].to_numpy(), edges.sizes),
            positions,
        ]

    return map_text_batches(
        candidates.select("stretch", "text"),
        explode_edges,
        "edge long, before long, stretch long, place int",
    )


def _find_path_heads(occurrences: DataFrame) -> DataFrame:
    """Find each candidate span's `heads`: the start position of each nonbranching path and whether it repeats.

    An edge extends a path if all its occurrences have the same predecessor and both edges have the same count.
    Every walk that enters a path then follows it to the end, so all occurrences of a path have the same length.
    """
    count = F.count("*")
    only_predecessor = F.when(
        (F.count("before") == count) & (F.min("before") == F.max("before")),
        F.min("before"),
    )
    edges = materialize(
        occurrences.groupBy("edge").agg(
            count.alias("count"), only_predecessor.alias("before")
        )
    )
    predecessors = edges.select(F.col("edge").alias("before"), "count")
    branch_edges = edges.filter(F.isnotnull("before")).join(
        predecessors, ["before", "count"], "left_anti"
    )
    heads = edges.filter(F.isnull("before")).unionByName(branch_edges)
    return (
        occurrences.join(
            materialize(heads.select("edge", (F.col("count") > 1).alias("repeats"))),
            "edge",
        )
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list(F.struct("place", "repeats"))).alias("heads"))
    )


def _read_paths(candidates: DataFrame, heads: DataFrame, window: int) -> DataFrame:
    """Return each occurrence of a repeated path with its `start` and `end` in the document and its content `digest`."""

    def hash_paths(batch: pa.RecordBatch) -> list:
        words = WordOffsets.of(as_bytes(batch["text"]))
        heads = batch["heads"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["heads"].value_lengths().to_numpy()
        )
        starts = words.bounds[row_indices] + heads.field("place").to_numpy()
        # A path ends with the window before the next head, or at the end of its candidate span.
        ends = np.minimum(
            np.append(starts[1:], words.bounds[-1]) + window - 1,
            words.bounds[row_indices + 1],
        )
        is_repeated = heads.field("repeats").to_numpy(zero_copy_only=False)
        row_indices = row_indices[is_repeated]
        starts = starts[is_repeated]
        ends = ends[is_repeated]
        byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
        digests = [
            sha256(words.data[start:end]).digest()[:_DIGEST_BYTES]
            for start, end in byte_ranges
        ]
        shift = batch["offset"].to_numpy()[row_indices] - words.bounds[row_indices]
        return [
            *batch.select(KEY).take(row_indices).columns,
            starts + shift,
            ends + shift,
            digests,
        ]

    return map_text_batches(
        candidates.join(heads, "stretch"),
        hash_paths,
        "id long, variant long, start int, end int, digest binary",
    )


def _verify_paths(paths: DataFrame) -> DataFrame:
    """Drop path occurrences with a unique digest, which are false positives from edge hash collisions."""
    occurrence_key = [*KEY, "start"]
    digest_counts = paths.groupBy("digest").agg(
        F.count("*").alias("count"),
        *(F.min(name).alias(name) for name in occurrence_key),
    )
    return paths.join(
        digest_counts.filter(F.col("count") == 1), occurrence_key, "left_anti"
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, along with its original and removed word counts."""
    results = []
    for batch_slice in iter_batch_slices(texts):
        batch_texts = as_bytes(texts[batch_slice])
        words, text_end, rows = WordOffsets.of(batch_texts), 0, []
        for text, start_word, end_word, text_spans in zip(
            batch_texts, words.bounds, words.bounds[1:], spans[batch_slice].to_pylist()
        ):
            text_end += len(text) + 1
            if text_spans:
                word_starts = np.append(words.starts[start_word:end_word], text_end)
                offsets = [
                    text_end - len(text),
                    *(word_starts[s[field]] for s in text_spans for field in s),
                    text_end,
                ]
                text = b"".join(
                    words.data[start:end]
                    for start, end in zip(offsets[::2], offsets[1::2])
                )
            rows.append(
                (
                    text,
                    end_word - start_word,
                    sum(s["end"] - s["start"] for s in text_spans),
                )
            )
        deduped_texts, n_words, n_removed = zip(*rows)
        deduped_texts = pa.array(
            deduped_texts,
            pa.binary(),
            mask=texts[batch_slice].is_null().to_numpy(zero_copy_only=False),
        )
        columns = [
            deduped_texts,
            pa.array(n_words, pa.int64()),
            pa.array(n_removed, pa.int64()),
        ]
        results.append(
            pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
        )
    return pa.concat_arrays(results)
