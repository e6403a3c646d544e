"""Tests for the WARC writer and reader. All pages are synthetic, and some are deliberately forged or corrupted."""

from __future__ import annotations

import gzip
from datetime import datetime
from hashlib import sha1
from itertools import accumulate

import pytest

from haulbook.llm import queries
from haulbook.llm.warc_reader import CorruptArchiveError, read_warc
from haulbook.llm.warc_writer import write_warc
from tests.llm.texts import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_same_rows, make_df, values

PAGE_COLUMNS = {"page_id": "bigint", "url": "string", "html": "string"}
CAPTURED_AT = datetime(2024, 3, 10, 9)


def record(block: bytes, length: int | None = None) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nNote: two\r\n lines\r\ncontent-length: {length or len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def stored_member(data: bytes) -> bytes:
    """Return an uncompressed gzip member, so that any nested members appear verbatim in the output."""
    return gzip.compress(data, compresslevel=0)


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_preserves_pages(spark, tmp_path, compress):
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\n" + (record(b"forged") * 30).decode()]
    pages = [
        (page_id, "http://a.example/b c\r\nContent-Length: 1", html)
        for page_id, html in enumerate(htmls)
    ]
    folder = str(tmp_path / "an archive")
    write_warc(
        with_clashing_columns(make_df(spark, PAGE_COLUMNS, pages)).repartition(2),
        folder,
        CAPTURED_AT,
        compress=compress,
    )
    rows = read_warc(spark, folder, split_bytes=5000).collect()
    assert {int(row.headers["page-id"]): row.payload.decode() for row in rows} == {
        n: h or "" for n, _, h in pages
    }
    assert (
        len({row.headers["warc-record-id"] for row in rows}) == len(rows) == len(pages)
    )
    assert {
        (row.headers["warc-date"], row.headers["warc-target-uri"]) for row in rows
    } == {("2024-03-10T09:00:00Z", "http://a.example/b%20cContent-Length:%201")}


@pytest.mark.parametrize("pack", [bytes, stored_member], ids=["plain", "gzip"])
def test_reads_only_records_reachable_from_file_start(
    spark, tmp_path, as_if_large, pack
):
    nested_records = pack(record(b"forged")) * 12
    unterminated_record = record(b"forged")[:-4]
    magic_bytes = b"WARC/1.0\r\n\x1f\x8b\x08" * 9
    blocks = [
        b"first",
        nested_records,
        unterminated_record,
        record(b"", 10**12),
        magic_bytes,
        b"",
        b"\xff",
    ] * 2
    records = [pack(record(block)) for block in blocks]
    (tmp_path / "nested.warc").write_bytes(b"".join(records))
    (tmp_path / "empty.warc").touch()
    result = read_warc(spark, str(tmp_path), split_bytes=301)
    offsets = accumulate(map(len, records), initial=0)
    assert_same_rows(
        result.select("offset", "payload", "headers.note"),
        zip(offsets, blocks, ["two lines"] * 14),
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_truncated_record_raises_unless_skipped(spark, tmp_path, pack):
    valid_record = pack(record(b"whole"))
    (tmp_path / "cut.warc").write_bytes(
        valid_record + pack(record(b"cut off" * 9))[:-9]
    )
    with pytest.raises(
        CorruptArchiveError,
        match=f"cut.warc has no whole record at offset {len(valid_record)}",
    ):
        read_warc(spark, str(tmp_path))
    assert values(read_warc(spark, str(tmp_path), skip_damage=True), "payload") == [
        b"whole"
    ]


def test_large_duplicate_payloads_become_revisit_records_of_max_page_id(
    spark, tmp_path
):
    large_html, small_html = "é" * 500, "a" * 999
    pages = [
        (1, None, large_html),
        (None, None, large_html),
        *[(9, None, large_html)] * 2,
        (2, None, small_html),
        (3, None, small_html),
        (4,),
    ]
    make_df(spark, PAGE_COLUMNS, pages).write.parquet(str(tmp_path / "pages.parquet"))
    large_meta, small_meta, empty_meta = (
        (len(html.encode()), sha1(html.encode()).hexdigest())
        for html in (large_html, small_html, "")
    )
    expected = [
        (1, *large_meta, "revisit", 9),
        (None, *large_meta, "revisit", 9),
        *[(9, *large_meta, "response", None)] * 2,
    ]
    expected += [
        (2, *small_meta, "response", None),
        (3, *small_meta, "response", None),
        (4, *empty_meta, "response", None),
    ]
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_empty_input_writes_no_records_and_existing_archive_is_not_overwritten(
    spark, tmp_path
):
    write_warc(make_df(spark, PAGE_COLUMNS, []), str(tmp_path), CAPTURED_AT)
    assert read_warc(spark, str(tmp_path)).isEmpty()
    (tmp_path / "old.warc").touch()
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, PAGE_COLUMNS, []), str(tmp_path), CAPTURED_AT)
