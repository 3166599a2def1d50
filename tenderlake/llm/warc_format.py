"""Serialise WARC records (ISO 28500) and recover the valid records from a possibly corrupt file."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES))))
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "content-length")
_MAX_HEADER_BYTES = 4 * 1024 * 1024
_BUFFER_BYTES = 1024 * 1024
_STEP_BYTES = 8 * 1024


@dataclass(frozen=True)
class WarcRecord:
    """A valid record with lowercased field names. Records in the same gzip member share that member's byte range."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. The headers are empty if it is not an HTTP message."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        headers, _, payload = self.block.partition(_BLANK_LINE)
        return headers, payload


@dataclass(frozen=True)
class Gap:
    """A byte range in which no valid record starts, with the first validation error found in it."""

    start: int
    end: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised when a record fails validation."""


def encode_gzip_member(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as its own gzip member, so that it can be read independently and corruption stays isolated."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}"
        for name, value in {**fields, **integrity_fields}.items()
        if value is not None
    )
    return gzip.compress(
        _VERSION_LINES[0] + header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        4,
        mtime=0,
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(
        r"\r\n[ \t]+", " ", header[len(_VERSION_LINES[0]) :].decode(errors="replace")
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")]
    names = [name.lower() for name, colon, _ in lines if colon]
    # A truncated header runs into the next record's header, which shows up as a duplicate field.
    if len(names) < len(lines) or any(
        names.count(name) != 1 for name in _MANDATORY_FIELDS
    ):
        raise _CorruptRecordError("malformed header")
    return {name.lower(): value.strip(" \t") for name, _, value in lines}


def _check_digest(block: bytes, digest_header: str) -> None:
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, block).digest()
        if expected != actual.hex() and expected.rstrip("=") != base64.b32encode(
            actual
        ).decode().lower().rstrip("="):
            raise _CorruptRecordError("digest mismatch")


class WarcArchive:
    """A plain or gzipped WARC file, read through a bounded buffer. No record may exceed ``max_record_bytes``."""

    def __init__(self, file: pa.NativeFile, max_record_bytes: int):
        self._file = file
        self._size = file.size()
        self._max_record_bytes = max_record_bytes
        self._buffer_start, self._buffer = 0, b""

    def _read(self, start: int, count: int) -> bytes:
        count = min(count, self._size - start)
        if start < self._buffer_start or start + count > self._buffer_start + len(
            self._buffer
        ):
            self._buffer_start, self._buffer = start, self._file.read_at(
                max(count, _BUFFER_BYTES), start
            )
        return self._buffer[
            start - self._buffer_start : start - self._buffer_start + count
        ]

    def _plain_record(self, start: int) -> WarcRecord:
        prefix = self._read(start, _STEP_BYTES)
        if not prefix.startswith(_VERSION_LINES):
            raise _CorruptRecordError("no version line")
        if _BLANK_LINE not in prefix:
            prefix = self._read(start, _MAX_HEADER_BYTES)
        header, blank_line, _ = prefix.partition(_BLANK_LINE)
        fields = _parse_header_fields(header)
        if not (blank_line and re.fullmatch("[0-9]{1,18}", fields["content-length"])):
            raise _CorruptRecordError("malformed header")
        block_start = start + len(header + blank_line)
        length = int(fields["content-length"])
        if length > self._max_record_bytes:
            raise _CorruptRecordError("record too large")
        block_with_trailer = self._read(block_start, length + len(_BLANK_LINE))
        if block_with_trailer[length:] != _BLANK_LINE:
            raise _CorruptRecordError("wrong length")
        block = block_with_trailer[:length]
        _check_digest(block, fields.get("warc-block-digest", ""))
        return WarcRecord(start, block_start + len(block_with_trailer), fields, block)

    def _member_records(self, start: int) -> list[WarcRecord]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        content = bytearray()
        end = start
        while not decompressor.eof:
            if not (compressed := self._read(end, _STEP_BYTES)):
                raise _CorruptRecordError("truncated gzip member")
            try:
                content += decompressor.decompress(compressed)
            except zlib.error as error:
                raise _CorruptRecordError("corrupt gzip member") from error
            if len(content) > self._max_record_bytes:
                raise _CorruptRecordError("record too large")
            end += len(compressed) - len(decompressor.unused_data)

        member_archive = WarcArchive(pa.BufferReader(content), self._max_record_bytes)
        records = []
        offset = 0
        while offset < len(content) or not records:
            record = member_archive._plain_record(offset)
            records.append(WarcRecord(start, end, record.fields, record.block))
            offset = record.end
        return records

    def _next_candidate(self, start: int, end: int) -> int:
        for offset in range(start, end, _STEP_BYTES):
            if match := _RECORD_START.search(
                self._read(offset, _STEP_BYTES + len(_VERSION_LINES[0]))
            ):
                return min(offset + match.start(), end)
        return end

    def salvage(self, start: int, end: int) -> Iterator[WarcRecord | Gap]:
        """Yield the valid records that start in a byte range, and the gaps between them, in file order.

        After a validation failure, scanning resumes at the next gzip magic number or version line, repeating until
        a valid record is found.
        """
        gap = None
        while start < end:
            try:
                is_gzip_member = self._read(start, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                records = (
                    self._member_records(start)
                    if is_gzip_member
                    else [self._plain_record(start)]
                )
            except _CorruptRecordError as error:
                next_start = self._next_candidate(start + 1, end)
                gap, start = (
                    Gap(gap.start, next_start, gap.problem)
                    if gap
                    else Gap(start, next_start, str(error))
                ), next_start
                continue
            yield from [gap, *records] if gap else records
            gap, start = None, records[-1].end
        if gap:
            yield gap
