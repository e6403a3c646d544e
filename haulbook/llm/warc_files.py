"""Random-access reads of WARC files, either uncompressed or with one gzip member per record. Runs on executors."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem

_WARC_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_EMPTY_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/\d\.\d+\r\n")
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
# A header ends with an empty line. Any other line that is neither a field nor a continuation makes it invalid.
_END_OF_FIELDS = re.compile(rb"\r\n(?:[^ \t:\r\n][^:\r\n]*)?\r\n")
_FIRST_READ_BYTES = 1024
_INFLATE_BYTES = 8 * 1024
_READ_AHEAD_BYTES = 64 * 1024


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a filesystem and a path within it. Supports local files, HDFS, S3, GCS and Azure."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


class ArchiveSplit:
    """A buffered byte range of an archive. Records that start in the range are read in full, even past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int) -> None:
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._held = file.read_at(
            min(end + _READ_AHEAD_BYTES, self._size) - start, start
        )
        self._compressed = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    @classmethod
    @contextmanager
    def open(cls, path: str, start: int, end: int) -> Iterator[ArchiveSplit]:
        fs, path = resolve_filesystem(path)
        with fs.open_input_file(path) as file:
            yield cls(file, start, end)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offset of each byte range that looks like a well-formed record."""
        magic = _GZIP_MAGIC if self._compressed else _WARC_MAGIC
        pos = self._held.find(magic)
        while 0 <= pos < self._end - self._start:
            offset = self._start + pos
            if successor := (
                self._member_end(offset)
                if self._compressed
                else self._record_end(offset)
            ):
                yield offset, successor
            pos = self._held.find(magic, pos + 1)

    def record(self, offset: int, successor: int) -> tuple[bytes, bytes]:
        """Read a record and return its header and content block."""
        data = self._read(offset, successor - offset)
        if self._compressed:
            data = zlib.decompress(data, wbits=zlib.MAX_WBITS + 16)
        header, _, rest = data.partition(_EMPTY_LINE)
        length = _CONTENT_LENGTH.search(header + _EMPTY_LINE)
        if not length or rest[int(length[1]) :] != _EMPTY_LINE:
            raise ValueError(
                f"the gzip member at offset {offset} does not hold exactly one record"
            )
        return header, rest[: int(length[1])]

    def _record_end(self, offset: int) -> int | None:
        data = self._read(offset, _FIRST_READ_BYTES)
        if not _VERSION_LINE.match(data):
            return None
        while (
            not (match := _END_OF_FIELDS.search(data))
            and offset + len(data) < self._size
        ):
            data = self._read(offset, 2 * len(data))
        if (
            not match
            or match[0] != _EMPTY_LINE
            or not (length := _CONTENT_LENGTH.search(data, 0, match.end()))
        ):
            return None
        block_end = offset + match.end() + int(length[1])
        return (
            block_end + len(_EMPTY_LINE)
            if self._read(block_end, len(_EMPTY_LINE)) == _EMPTY_LINE
            else None
        )

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        try:
            while not decompressor.eof and (data := self._read(offset, _INFLATE_BYTES)):
                decompressor.decompress(data)
                offset += len(data)
        except zlib.error:
            return None
        return offset - len(decompressor.unused_data) if decompressor.eof else None

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self._size - offset)
        pos = offset - self._start
        if size <= 0:
            return b""
        if 0 <= pos <= len(self._held) - size:
            return self._held[pos : pos + size]
        return self._file.read_at(size, offset)
