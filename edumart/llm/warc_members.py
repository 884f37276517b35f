"""Encode WARC records (ISO 28500) as gzip members, and read the records that start in a given byte range."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
HEADER_TERMINATOR = b"\r\n\r\n"
# Maximum size of a DEFLATE stored (uncompressed) block.
MAX_STORED_BYTES = 65_535
READ_AHEAD_BYTES = 1024 * 1024
DECOMPRESS_CHUNK_BYTES = 8 * 1024


class CorruptArchiveError(ValueError):
    """Raised when the data is not a valid gzip member containing exactly one WARC record."""


class WarcRecord(NamedTuple):
    """The record at bytes [`offset`, `end`), with `headers` keyed by lowercase name and its content `block`."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def encode_member(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a WARC record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return gzip.compress(
        "\r\n".join(lines).encode() + HEADER_TERMINATOR + block + HEADER_TERMINATOR,
        level,
        mtime=0,
    )


class RangeReader:
    """Iterate over the records that start in the byte range [`start`, `end`), even if they extend past it.

    The gzip magic bytes can occur by chance, so a candidate offset must decode to a WARC record. A payload that
    is itself an archive may also be stored uncompressed, making its nested records false positives. Such a
    sequence cannot extend past the DEFLATE stored block, so an offset is a true record boundary only if
    consecutive records continue from it for more than `MAX_STORED_BYTES`, or to the end of the file.

    The reader also validates the boundary where it stops. Every range therefore begins where an earlier one
    ended, and any corruption raises `CorruptArchiveError` instead of silently dropping records.
    """

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._size = file.size()
        self._start = start
        self._end = end
        self._window = file.read_at(end - start + len(GZIP_MAGIC) - 1, start)
        self._window_start = start

    def __iter__(self) -> Iterator[WarcRecord]:
        candidates = (
            self._start + match.start()
            for match in re.finditer(GZIP_MAGIC, self._window)
        )
        offset = next(filter(self._is_border, candidates), None) if self._start else 0
        if offset is None:
            return
        while offset < self._end:
            yield (record := self._record_at(offset))
            offset = record.end
        self._follow(offset)

    def _is_border(self, offset: int) -> bool:
        try:
            self._follow(offset)
        except CorruptArchiveError:
            return False
        return True

    def _follow(self, offset: int) -> None:
        lookahead_end = min(offset + MAX_STORED_BYTES + 1, self._size)
        while offset < lookahead_end:
            offset = self._record_at(offset).end

    def _record_at(self, offset: int) -> WarcRecord:
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()
        position = offset
        headers, block_slice = None, None
        try:
            while not decompressor.eof:
                compressed = self._bytes_at(position)
                content += decompressor.decompress(compressed)
                position += len(compressed)
                if not b"WARC/".startswith(content[:5]):
                    raise ValueError("it is no WARC record")
                if block_slice is None and HEADER_TERMINATOR in content:
                    headers, block_slice = _parse_headers(content)
                if block_slice is not None and len(content) > block_slice.stop + len(
                    HEADER_TERMINATOR
                ):
                    raise ValueError(
                        "it holds more than one record, so the file cannot be split"
                    )
            if block_slice is None or content[block_slice.stop :] != HEADER_TERMINATOR:
                raise ValueError("its record does not have the length that it states")
        except (ValueError, zlib.error) as error:
            raise CorruptArchiveError(
                f"the member at byte {offset} is unreadable: {error}"
            ) from error
        return WarcRecord(
            offset,
            position - len(decompressor.unused_data),
            headers,
            bytes(content[block_slice]),
        )

    def _bytes_at(self, position: int) -> bytes:
        if position >= self._size:
            raise ValueError("the file ends inside it")
        if not 0 <= position - self._window_start < len(self._window):
            self._window, self._window_start = (
                self._file.read_at(READ_AHEAD_BYTES, position),
                position,
            )
        window_offset = position - self._window_start
        return self._window[window_offset : window_offset + DECOMPRESS_CHUNK_BYTES]


def _parse_headers(content: bytearray) -> tuple[dict[str, str], slice]:
    """Return a record's headers and the slice of its content block. Repeated headers are joined with commas."""
    header_length = content.index(HEADER_TERMINATOR)
    unfolded = re.sub(
        r"\r\n[ \t]+", " ", content[:header_length].decode(errors="replace")
    )
    headers = {}
    for line in unfolded.split("\r\n")[1:]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if "warc-type" not in headers or not headers.get("content-length", "").isdecimal():
        raise ValueError("its record states no type or length")
    start = header_length + len(HEADER_TERMINATOR)
    return headers, slice(start, start + int(headers["content-length"]))
