"""Parallel WARC reader that verifies every record boundary from the start of its file.

A payload can contain arbitrary bytes, including whole archives, so a task starting mid-file cannot distinguish a
record from a false positive. Each task emits every candidate with the offset of its successor. Valid records are
those on the chain from offset 0, found by pointer jumping: first within each split, then across splits with Spark
joins, in a number of passes logarithmic in the splits per file. Only offsets are shuffled, never payloads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.llm.corpus import run_steps
from haulbook.llm.warc_files import ArchiveSplit
from haulbook.sources.scratch import materialize, materialize_and_measure, passes

_RECORD_SCHEMA = "path string, offset long, headers map<string, string>, http_headers map<string, string>, payload binary"
_CANDIDATE_SCHEMA = (
    "path string, size long, start long, offset long, successor long, exit long"
)
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_BATCH_BYTES = 4 * 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when the record chain starting at offset 0 does not reach the end of the file."""


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = 32 * 1024 * 1024,
    skip_damage: bool = False,
) -> DataFrame:
    """Read the archives at `path` into one row per record, with its file `path`, `offset`, `headers` and `payload`.

    Files must be uncompressed or have one gzip member per record. Header names are lowercased, and duplicate headers
    keep the last value. For HTTP records, `http_headers` holds the HTTP headers and the payload is the raw body.
    For other records, `http_headers` is null and the payload is the whole content block. Empty files yield no rows.

    A broken record chain raises `CorruptArchiveError`. With `skip_damage`, the records before the corruption are
    returned instead; anything after it is indistinguishable from payload data.
    """
    if split_bytes < 1:
        raise ValueError("a split has at least one byte")
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", F.col("length").alias("size"))
        .where("size > 0")
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes)))
    splits = files.withColumn("start", starts)
    num_partitions = max(
        min(splits.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))), 1
    )

    def verify_boundaries() -> DataFrame:
        repartitioned = splits.repartition(num_partitions)
        candidates = materialize(
            repartitioned.mapInArrow(
                lambda batches: _scan_candidates(batches, split_bytes),
                _CANDIDATE_SCHEMA,
            )
        )
        entries = _entries(candidates)
        if not skip_damage:
            _validate_record_chains(files, entries)
        links = F.sort_array(F.collect_list(F.struct("offset", "successor")))
        entries = entries.select("path", "start", F.col("offset").alias("entry"))
        return (
            candidates.groupBy("path", "start")
            .agg(links.alias("links"))
            .join(entries, ["path", "start"])
        )

    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    verified = run_steps(spark, verify_boundaries).repartition(num_partitions)
    return verified.mapInArrow(
        lambda batches: _read_records(batches, split_bytes, schema), _RECORD_SCHEMA
    )


def _scan_candidates(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidate records. `exit` is the offset where a record's chain leaves the split or breaks."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        with ArchiveSplit.open(
            row["path"], row["start"], row["start"] + split_bytes
        ) as split:
            offsets, successors = (
                np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
            )
        if len(offsets):
            *_, tails = _iter_jump_pointers(offsets, successors)
            split_cols = {
                name: pa.repeat(value, len(offsets)) for name, value in row.items()
            }
            yield pa.record_batch(
                {
                    **split_cols,
                    "offset": offsets,
                    "successor": successors,
                    "exit": successors[tails],
                }
            )


def _iter_jump_pointers(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the indices 1, 2, 4, ... hops ahead of each candidate, until all point to the tail of their chain."""
    jump = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    jump = np.where(offsets[jump] == successors, jump, np.arange(len(offsets)))
    yield jump
    while not np.array_equal(next_jump := jump[jump], jump):
        jump = next_jump
        yield jump


def _entries(candidates: DataFrame) -> DataFrame:
    """Return the entry point of each split: its first candidate that is reachable from offset 0."""
    join_keys = ["path", "offset"]
    reached = F.col("reached")
    jump = F.col("jump")
    entry_offsets = candidates.select(
        "path", F.explode(F.array(F.lit(0), "exit")).alias("offset")
    ).distinct()
    nodes = candidates.join(entry_offsets, join_keys, "left_semi").withColumns(
        {"reached": F.col("offset") == 0, "jump": F.nullif("exit", "size")}
    )
    with passes() as start_pass:
        while True:
            start_pass()
            nodes, metrics = materialize_and_measure(
                nodes, open=F.count_if(reached & jump.isNotNull())
            )
            if not metrics["open"]:
                return nodes.where(reached)
            # A file's reached nodes share one chain and jump the same number of hops, so their targets are unique.
            targets = (
                nodes.where(reached)
                .select("path", jump.alias("offset"), F.lit(True).alias("landed"))
                .dropna()
            )
            next_jumps = nodes.select(
                "path", F.col("offset").alias("jump"), jump.alias("onward")
            )
            nodes = (
                nodes.join(targets, join_keys, "left")
                .join(next_jumps, ["path", "jump"], "left")
                .withColumns(
                    {
                        "reached": reached | F.isnotnull("landed"),
                        "jump": F.col("onward"),
                    }
                )
                .drop("landed", "onward")
            )


def _validate_record_chains(files: DataFrame, entries: DataFrame) -> None:
    chain_ends = entries.groupBy("path").agg(F.max("exit").alias("end"))
    corrupt_file = (
        files.join(chain_ends, "path", "left")
        .fillna(0, "end")
        .where(F.col("end") != F.col("size"))
        .first()
    )
    if corrupt_file:
        raise CorruptArchiveError(
            f"{corrupt_file.path} has no whole record at offset {corrupt_file.end}"
        )


def _read_records(
    batches: Iterator[pa.RecordBatch], split_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches of the records reachable from each split's entry point."""
    for path, start, links, entry in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        offsets, successors = (
            links.values.field(name).to_numpy() for name in ("offset", "successor")
        )
        reached = offsets == entry.as_py()
        for jump in _iter_jump_pointers(offsets, successors):
            reached[jump[reached]] = True
        rows, buffered_bytes = [], 0
        with ArchiveSplit.open(
            path.as_py(), start.as_py(), start.as_py() + split_bytes
        ) as split:
            for offset, successor in zip(
                offsets[reached].tolist(), successors[reached].tolist()
            ):
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
                raw_header, block = split.record(offset, successor)
                rows.append(
                    {
                        "path": path.as_py(),
                        "offset": offset,
                        **_parse_record(raw_header, block),
                    }
                )
                buffered_bytes += len(raw_header) + len(block)
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_record(raw_header: bytes, block: bytes) -> dict:
    headers = _parse_headers(raw_header)
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return {"headers": headers, "payload": block}
    raw_http_header, _, body = block.partition(b"\r\n\r\n")
    return {
        "headers": headers,
        "http_headers": _parse_headers(raw_http_header),
        "payload": body,
    }


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    lines = _FOLDED_LINE.sub(" ", raw_header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
