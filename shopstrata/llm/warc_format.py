"""Encode and decode WARC records (ISO 28500), uncompressed or gzip-compressed."""

import os
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
# A gzip header with the conventional "sl" extra field: the member's compressed and uncompressed lengths.
_MEMBER_HEADER = "<4s6x6sII"
_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER)
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_SKIP_LENGTHS = b"\x0c\x00sl\x08\x00"
_MEMBER_TRAILER = "<II"
_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 1 << 16
# Decompress headers in small steps to limit wasted work on payloads that will be skipped.
_HEADER_STEP = 512
# Maximum size of a stored (uncompressed) deflate block.
_STORED_BLOCK_BYTES = 65_535


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting null headers and percent-encoding line breaks in header values."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    escaped_lines = (line.replace("\r", "%0D").replace("\n", "%0A") for line in lines)
    return (
        "\r\n".join(["WARC/1.1", *escaped_lines, "", ""]).encode() + block + _RECORD_END
    )


def gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into its own gzip member, storing its length in the header so readers can skip it."""
    deflated = zlib.compress(record, level, -zlib.MAX_WBITS)
    body = deflated + struct.pack(_MEMBER_TRAILER, zlib.crc32(record), len(record))
    return (
        struct.pack(
            _MEMBER_HEADER,
            _WITH_EXTRA_FIELD,
            _SKIP_LENGTHS,
            _HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


class WarcFileReader:
    """Streaming reader for one WARC file. After each record's headers, reading its block is optional.

    Unread blocks are skipped with a seek in uncompressed files and in gzip members that declare their
    length. In other gzip files they are decompressed and discarded in chunks. Corrupt data raises ``ValueError``.

    ``start`` and ``stop`` are each aligned to the next gzip member that begins with a record, so adjacent
    byte ranges yield every record exactly once. A file without such members is read entirely by the range
    that starts at 0.
    """

    def __init__(self, file: BinaryIO, start: int = 0, stop: int | None = None):
        self._file = file
        self._end = file.seek(0, os.SEEK_END)
        file.seek(0)
        self._compressed = file.read(2) == _GZIP_MAGIC
        stop = self._end if stop is None else stop
        start = start and self._first_record(start, stop)
        self._end = self._first_record(stop, self._end) if start < stop else start
        file.seek(start)
        self._ready = b""
        self._inflater = None
        self._member_end = self._member_left = None
        self._block_left = 0

    def __iter__(self) -> Iterator[dict[str, str]]:
        """Yield each record's headers, keyed by lower-cased name."""
        while line := self._line():
            if not line.strip():
                continue
            headers = (
                _fields(iter(self._line, b"")) if line.startswith(b"WARC/") else {}
            )
            if not headers.get("content-length", "").isdecimal():
                raise ValueError(
                    f"Expected a record with a Content-Length at {line[:40]!r}"
                )
            self._block_left = int(headers["content-length"])
            yield headers
            self._skip(self._block_left)

    def http_headers(self) -> dict[str, str]:
        """Read the HTTP headers at the start of the block. A response's status code is stored under ``:status``."""
        parts = self._block_line().split()
        status = (
            {":status": parts[1].decode("latin-1")}
            if len(parts) > 1 and parts[0].startswith(b"HTTP/")
            else {}
        )
        return _fields(iter(self._block_line, b"")) | status

    def rest_of_block(self) -> bytes:
        chunks, remaining = [], self._block_left
        while remaining > len(self._ready):
            chunks.append(self._ready)
            remaining -= len(self._ready)
            self._ready = self._more(remaining) or _raise_truncated_archive()
        chunks.append(self._ready[:remaining])
        self._ready, self._block_left = self._ready[remaining:], 0
        return b"".join(chunks)

    def _first_record(self, start: int, stop: int) -> int:
        """Return the offset of the first gzip member in the range that begins with a record, or ``stop`` if none."""
        for offset in range(start, stop if self._compressed else start, _READ_BYTES):
            self._file.seek(offset)
            chunk = self._file.read(
                min(_READ_BYTES, stop - offset) + len(_GZIP_MAGIC) - 1
            )
            for magic in re.finditer(_GZIP_MAGIC, chunk):
                if self._opens_records(offset + magic.start()):
                    return offset + magic.start()
        return stop

    def _opens_records(self, position: int) -> bool:
        """Check whether a top-level WARC gzip member starts here, rather than one nested in a payload.

        A nested archive's members appear verbatim only within a single stored block of the outer member,
        so their checksums cannot stay valid beyond that length or through to the end of the file.
        """
        try:
            self._file.seek(position)
            if (
                zlib.decompressobj(_GZIP_WINDOW).decompress(
                    self._file.read(_READ_BYTES), 5
                )
                != b"WARC/"
            ):
                return False
            self._file.seek(position)
            while self._file.tell() < min(
                position + _STORED_BLOCK_BYTES + 1, self._end
            ):
                inflater = zlib.decompressobj(_GZIP_WINDOW)
                while not inflater.eof:
                    inflater.decompress(
                        self._file.read(_HEADER_STEP) or _raise_truncated_archive()
                    )
                self._file.seek(-len(inflater.unused_data), os.SEEK_CUR)
        except (zlib.error, ValueError):
            return False
        return True

    def _block_line(self) -> bytes:
        line = self._line(self._block_left)
        self._block_left -= len(line)
        return line

    def _line(self, max_bytes: float = float("inf")) -> bytes:
        while (end := self._ready.find(b"\n") + 1) == 0 and len(
            self._ready
        ) < max_bytes:
            if not (chunk := self._more(max(_HEADER_STEP, len(self._ready)))):
                break
            self._ready += chunk
        end = min(end or len(self._ready), max_bytes)
        line, self._ready = self._ready[:end], self._ready[end:]
        return line

    def _skip(self, num_bytes: int) -> None:
        num_bytes, self._ready = num_bytes - len(self._ready), self._ready[num_bytes:]
        if num_bytes > 0 and not self._compressed:
            self._jump(self._file.tell() + num_bytes)
        elif num_bytes > 0 and self._member_left == num_bytes + len(_RECORD_END):
            self._jump(self._member_end)
        else:
            while num_bytes > 0:
                num_bytes -= len(
                    self._more(min(num_bytes, _READ_BYTES))
                    or _raise_truncated_archive()
                )

    def _jump(self, position: int) -> None:
        if position > self._end:
            _raise_truncated_archive()
        self._file.seek(position)
        self._inflater = None

    def _more(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` of uncompressed data. The result is empty only at the end of the range."""
        if not self._compressed:
            return self._file.read(min(max_bytes, self._end - self._file.tell()))
        while self._inflater or self._next_member():
            compressed = self._file.read(min(max_bytes, _READ_BYTES))
            try:
                decompressed = self._inflater.decompress(compressed, max_bytes)
            except zlib.error as error:
                raise ValueError(f"The compressed data is damaged: {error}") from error
            self._file.seek(
                -len(self._inflater.unused_data or self._inflater.unconsumed_tail),
                os.SEEK_CUR,
            )
            if self._member_left is not None:
                self._member_left -= len(decompressed)
            if self._inflater.eof:
                self._inflater = None
            elif not compressed and not decompressed:
                _raise_truncated_archive()
            if decompressed:
                return decompressed
        return b""

    def _next_member(self) -> bool:
        if (start := self._file.tell()) > self._end:
            _raise_truncated_archive()
        header = self._file.read(min(_HEADER_BYTES, self._end - start))
        self._file.seek(start)
        *markers, compressed_size, raw_size = struct.unpack(
            _MEMBER_HEADER, header.ljust(_HEADER_BYTES)
        )
        has_skip_lengths = markers == [_WITH_EXTRA_FIELD, _SKIP_LENGTHS]
        self._member_end, self._member_left = (
            (start + compressed_size, raw_size) if has_skip_lengths else (None, None)
        )
        self._inflater = zlib.decompressobj(_GZIP_WINDOW) if header else None
        return bool(header)


def decode_payload(body: bytes, http_headers: Mapping[str, str]) -> bytes:
    """Decode the chunking and compression declared in the HTTP headers, skipping any step that fails."""
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if http_headers.get("content-encoding", "").lower() in (
        "gzip",
        "x-gzip",
        "deflate",
    ):
        try:
            return zlib.decompress(body, 32 + zlib.MAX_WBITS)
        except zlib.error:
            return body
    return body


def _decode_chunked(body: bytes) -> bytes:
    chunks, position = [], 0
    try:
        while (
            size := int(
                body[position : (end := body.index(b"\r\n", position))].split(b";")[0],
                16,
            )
        ) > 0:
            chunks.append(body[end + 2 : end + 2 + size])
            position = end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Parse ``name: value`` headers up to the next blank line. An indented line continues the previous header."""
    fields, name = {}, None
    for raw_line in lines:
        if not (line := raw_line.decode(errors="replace").rstrip("\r\n")):
            break
        if name and line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.strip().lower()] = value.strip(" \t")
    return fields


def _raise_truncated_archive():
    raise ValueError("The archive ends inside a record")
