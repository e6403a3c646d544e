"""WARC 1.1 writer with payload deduplication."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.corpus import run_steps
from haulbook.llm.warc_files import resolve_filesystem
from haulbook.sources.files import Folder

PAGE_ID_FIELD = "Page-ID"
REFERS_TO_PAGE_FIELD = "Refers-To-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CRLF = "\r\n"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
) -> None:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new or empty directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the highest ID becomes a `response` and the rest become `revisit` records with no
    payload. Null IDs sort lowest, and all rows tied for the highest ID become responses. A null URL is written as
    `about:blank`. Control characters in URLs are removed and spaces are percent-encoded. Other columns are ignored.
    A naive `captured_at` is treated as UTC.

    Each non-empty partition produces one file, with one gzip member per record if `compress` is set. Files are
    written to a temporary path and renamed when complete, so failed or retried tasks expose no partial or
    duplicate output.
    """
    spark = pages.sparkSession
    target = Folder(spark, output_dir)
    if target.names_in("."):
        raise FileExistsError(f"{target.path} is not empty")
    target.make_folder(".")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), payload.alias("payload")
    )
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256))).withColumn(
        "record_id", _record_id()
    )
    originals = run_steps(spark, lambda: _find_originals(df, min_revisit_bytes))
    utc_time = (
        captured_at.astimezone(timezone.utc) if captured_at.tzinfo else captured_at
    )
    records = df.join(originals, "content", "left").select(
        _format_record(f"{utc_time:%Y-%m-%dT%H:%M:%SZ}").alias("record")
    )
    path = target.path
    output_files = records.mapInArrow(
        lambda batches: _write_file(batches, path, compress), "path string"
    )
    output_files.write.format("noop").mode("append").save()
    target.write_text("_SUCCESS", "")


def _find_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Find the `original` record for each `content` hash eligible for deduplication, without shuffling payloads."""
    return (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "record_id")).alias("original"),
            F.count("*").alias("count"),
        )
        .filter(F.col("count") > 1)
        .drop("count")
    )


def _format_record(warc_date: str) -> Column:
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original["page_id"].eqNullSafe(
        F.col("page_id")
    )
    http_header = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.replace(F.regexp_replace("url", r"\p{Cntrl}", ""), F.lit(" "), F.lit("%20"))
    warc_header = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(warc_date),
            "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1("payload")),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, original["record_id"]),
            PAGE_ID_FIELD: F.col("page_id"),
            REFERS_TO_PAGE_FIELD: F.when(is_revisit, original["page_id"]),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(body),
        },
    )
    return F.concat(warc_header, http_header, body, F.lit(2 * _CRLF.encode()))


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header as the start line, the non-null fields and a terminating empty line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF)).cast("binary")


def _record_id() -> Column:
    """Build a deterministic, name-based UUID for the page, so retries write the same record ID."""
    digest = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch], output_dir: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first := next(records, None)) is None:
        return
    fs, output_dir = resolve_filesystem(output_dir)
    path = f"{output_dir}/part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    temp_path = f"{output_dir}/_unfinished-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        for record in chain([first], records):
            stream.write(
                gzip.compress(record, compresslevel=3, mtime=0) if compress else record
            )
    fs.move(temp_path, path)
    yield pa.record_batch([[path]], ["path"])
