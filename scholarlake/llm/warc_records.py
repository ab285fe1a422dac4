"""Encode WARC records (ISO 28500) as individual gzip members and locate them from any offset."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION = re.compile(rb"WARC/\d+\.\d+\r\n")
_MAX_HEADER_BYTES = 16 * 1024 * 1024
# Maximum size of a stored (uncompressed) deflate block, after which a new block header is inserted.
_STORED_BLOCK_BYTES = 65_535
_FETCH_BYTES = 1024 * 1024
_STEP_BYTES = 8 * 1024


class DamagedArchiveError(Exception):
    """Raised when no complete record is found at an expected record boundary."""


class Record(NamedTuple):
    """A WARC record. ``offset`` and ``end`` delimit its gzip member; header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers stripped."""
        is_http = self.headers.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def gzip_member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields if value is not None),
    ]
    compressor = zlib.compressobj(level, wbits=_GZIP_WINDOW)
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    return compressor.compress(record) + compressor.flush()


class Archive:
    """Byte-range reader for an open archive file, so that tasks can read splits in parallel."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._fetched, self._fetched_at = b"", 0

    def records(
        self, start: int, end: int, skip_damage: bool = False
    ) -> Iterator[Record]:
        """Yield the records that start in the range. The last may extend well past ``end``."""
        offset = self._next_record(start, end) if start else 0
        if offset >= min(end, self._size):
            return
        while offset < min(end, self._size):
            if record := self._record_at(offset):
                yield record
                offset = record.end
            elif skip_damage:
                offset = self._next_record(offset + 1, end)
            else:
                raise DamagedArchiveError(f"no whole record at byte {offset}")
        # The task that owns the next record would silently skip it if corruption followed closely.
        if not skip_damage and not self._begins_chain(offset):
            raise DamagedArchiveError(f"no whole record soon after byte {offset}")

    def _next_record(self, start: int, end: int) -> int:
        """Return the offset of the first record that starts in the range, or ``end`` if none."""
        for offset in range(start, end, _STEP_BYTES):
            chunk = self._read(
                offset, min(_STEP_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            for match in re.finditer(_GZIP_MAGIC, chunk):
                if self._begins_chain(offset + match.start()):
                    return offset + match.start()
        return end

    def _begins_chain(self, offset: int) -> bool:
        """Check that contiguous records run from ``offset`` to EOF or past one stored block.

        A single valid member can be a false positive, because a crawled archive is embedded
        verbatim in its enclosing record. Deflate block headers interrupt the nested archive,
        so its members fail this check.
        """
        lookahead_end = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < lookahead_end and (record := self._record_at(offset)):
            offset = record.end
        return offset >= lookahead_end

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``. Return None on invalid headers, length or checksum."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        content, position = bytearray(), offset

        def decompress_chunk() -> bool:
            nonlocal position
            compressed = b"" if decompressor.eof else self._read(position, _STEP_BYTES)
            content.extend(decompressor.decompress(compressed))
            position += len(compressed)
            return bool(compressed)

        try:
            while len(content) < _STEP_BYTES and decompress_chunk():
                pass
            if not _VERSION.match(content):
                return None
            while (
                _BLANK_LINE not in content
                and len(content) < _MAX_HEADER_BYTES
                and decompress_chunk()
            ):
                pass
            block_start = content.index(_BLANK_LINE) + len(_BLANK_LINE)
            headers = _parse_headers(content[:block_start])
            block_end = block_start + int(headers["content-length"])
            while len(content) <= block_end + len(_BLANK_LINE) and decompress_chunk():
                pass
        except (zlib.error, KeyError, ValueError):
            return None
        if not decompressor.eof or content[block_end:] != _BLANK_LINE:
            return None
        end = position - len(decompressor.unused_data)
        return Record(offset, end, headers, bytes(content[block_start:block_end]))

    def _read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset < self._fetched_at or end > self._fetched_at + len(self._fetched):
            self._fetched, self._fetched_at = (
                self._file.read_at(_FETCH_BYTES, offset),
                offset,
            )
        return self._fetched[offset - self._fetched_at : end - self._fetched_at]


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and comma-joining repeated headers."""
    headers: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:-2]:
        name, value = map(str.strip, line.split(":", 1))
        existing = headers.get(name.lower())
        headers[name.lower()] = value if existing is None else f"{existing}, {value}"
    return headers
