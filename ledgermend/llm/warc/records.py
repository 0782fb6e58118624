"""Encode and parse WARC records, either uncompressed or with one gzip member per record."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose `sl` extra field holds the member's compressed and uncompressed sizes. This
# lets a reader skip a record without decompressing the rest of it.
_SIZED_HEADER = "<4s6x6sII"
_SIZED_HEADER_BYTES = struct.calcsize(_SIZED_HEADER)
_HAS_EXTRA = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"

_RECORD_END = b"\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_HEADER_BYTES, _READ_BYTES = 1 << 10, 1 << 14


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding `Content-Length` and percent-encoding header control characters."""
    lines = [
        "WARC/1.1",
        *map(": ".join, headers.items()),
        f"Content-Length: {len(block)}",
    ]
    if _CONTROL_CHARS.search("".join(lines)):
        lines = [
            _CONTROL_CHARS.sub(lambda match: quote(match[0]), line) for line in lines
        ]
    return b"".join(["\r\n".join(lines).encode(), _RECORD_END, block, _RECORD_END])


def gzip_member(record: bytes, level: int) -> bytes:
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    trailer = struct.pack("<II", zlib.crc32(record), len(record))
    size = _SIZED_HEADER_BYTES + len(deflated) + len(trailer)
    return (
        struct.pack(_SIZED_HEADER, _HAS_EXTRA, _SKIP_FIELD, size, len(record))
        + deflated
        + trailer
    )


class Record:
    """A record with parsed headers. Its block is only readable until the next record is fetched."""

    def __init__(self, stream: BinaryIO, offset: int) -> None:
        if not stream.readline(_HEADER_BYTES).startswith(b"WARC/"):
            raise ValueError(f"no WARC record starts at byte {offset}")
        self.offset = offset
        self.headers = _read_headers(stream)
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError(f"the record at byte {offset} has no length")
        self.length = int(self.headers["content-length"])
        self.was_read = False
        self._stream = stream

    def content(self) -> tuple[str | None, bytes]:
        """Read the block and return its HTTP head (`None` if not HTTP) and undecoded payload."""
        block, self.was_read = self._stream.read(self.length), True
        if len(block) < self.length:
            raise ValueError(f"the record at byte {self.offset} is cut short")
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None, block
        head, *payload = _HTTP_HEAD_END.split(block, maxsplit=1)
        return head.decode(errors="replace"), b"".join(payload)


def read_records(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Yield the records between two record boundaries, skipping blocks that are not read."""
    position = start
    while position < end:
        file.seek(position)
        prefix = file.read(_SIZED_HEADER_BYTES)
        file.seek(position)
        if prefix.startswith((b"\r", b"\n")):
            position += len(prefix) - len(prefix.lstrip(b"\r\n"))
        elif prefix.startswith(_GZIP_MAGIC):
            member = _GzipMember(file)
            record = Record(io.BufferedReader(member, _HEADER_BYTES), position)
            yield record
            # If the block was read, decompress to the end so that gzip verifies the checksum.
            member_size = None if record.was_read else _parse_member_size(prefix)
            position = position + member_size if member_size else member.end()
        else:
            record = Record(file, position)
            position = file.tell() + record.length
            yield record
    if position > end:
        raise ValueError(f"the last record before byte {end} is cut short")


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, joining repeated headers with commas."""
    headers: dict[str, str] = {}
    name = None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _parse_member_size(header: bytes) -> int | None:
    if len(header) < _SIZED_HEADER_BYTES:
        return None
    flags, field, size, _ = struct.unpack(_SIZED_HEADER, header)
    return size if (flags, field) == (_HAS_EXTRA, _SKIP_FIELD) else None


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS + 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def end(self) -> int:
        """Decompress the rest of the member and return its end offset in the file."""
        while self._inflate(_READ_BYTES):
            continue
        return self._file.tell() - len(self._inflater.unused_data)

    def _inflate(self, max_bytes: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            if data := self._inflater.decompress(compressed, max_bytes):
                return data
            if not compressed:
                raise ValueError("the file ends within a gzip member")
        return b""
