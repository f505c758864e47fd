"""Encode and parse WARC records (ISO 28500). Headers can be read without reading the content block."""

import io
import re
import struct
import zlib
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import quote

# Gzip header with the "skip lengths" extra field. The member size and uncompressed size follow this prefix.
_SIZED_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEADER_BYTES = len(_SIZED_MEMBER_PREFIX) + 8
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_LINE = 1 << 20
_HEADER_READ_BYTES = 640
_BLOCK_READ_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize one record. If `compression_level` is above 0, return a gzip member with its size in the header.

    Control characters in headers are percent-encoded to prevent header injection.
    """
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    escaped = (
        (
            line
            if line.isprintable()
            else re.sub(r"[\x00-\x1f]", lambda m: quote(m[0]), line)
        )
        for line in lines
    )
    record = "\r\n".join(escaped).encode() + _RECORD_END + block + _RECORD_END
    if not compression_level:
        return record
    compressed = zlib.compress(record, compression_level, wbits=-zlib.MAX_WBITS)
    body_and_trailer = compressed + struct.pack("<II", zlib.crc32(record), len(record))
    return (
        _SIZED_MEMBER_PREFIX
        + struct.pack("<II", _MEMBER_HEADER_BYTES + len(body_and_trailer), len(record))
        + body_and_trailer
    )


class RecordReader:
    """Reads a plain or gzipped archive sequentially. Call `next_headers`, then `read_block` or `skip_block`."""

    def __init__(self, file: BinaryIO):
        buffered = io.BufferedReader(file, 1 << 18)
        self._source = (
            _GzipStream(buffered)
            if buffered.peek(2)[:2] == _SIZED_MEMBER_PREFIX[:2]
            else _PlainStream(buffered)
        )
        self.block_length = 0

    def next_headers(self) -> dict[str, str] | None:
        """Return the next record's headers keyed by lowercase name, or None at end of file."""
        while (line := self._source.readline()) in (b"\r\n", b"\n"):
            pass
        if not line:
            return None
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"a record begins with {line[:20]!r}")
        headers, name = {}, ""
        while (line := self._source.readline()) not in (b"\r\n", b"\n"):
            if not line.endswith(b"\n"):
                raise CorruptArchiveError("a record ends within its headers")
            text = line.decode(errors="replace")
            if text[0] in " \t" and name:
                headers[name] += f" {text.strip()}"
            else:
                name, _, value = text.partition(":")
                name, value = name.strip().lower(), value.strip()
                headers[name] = (
                    f"{headers[name]}, {value}" if name in headers else value
                )
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no valid Content-Length")
        self.block_length = int(headers["content-length"])
        return headers

    def read_block(self) -> bytes:
        block = self._source.read(self.block_length)
        if len(block) < self.block_length:
            raise CorruptArchiveError("a record ends within its block")
        return block

    def skip_block(self) -> None:
        """Seek past the block. Only gzip members without a size field need to be decompressed."""
        if not self._source.skip(self.block_length):
            raise CorruptArchiveError("a record ends within its block")


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into head and body, decoding any chunked transfer encoding."""
    head, *rest = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    body = b"".join(rest)
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        stream, chunks = io.BytesIO(body), []
        while size_match := re.fullmatch(
            rb"([0-9a-fA-F]{1,15})(;.*)?\s*", stream.readline()
        ):
            chunks.append(stream.read(int(size_match[1], 16)))
            stream.readline()
        # Some crawlers store the decoded body but keep the Transfer-Encoding header.
        body = b"".join(chunks) if chunks else body
    return head.decode("latin-1"), body


class _PlainStream:
    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._size = file.seek(0, io.SEEK_END)
        file.seek(0)

    def readline(self) -> bytes:
        return self._file.readline(_MAX_HEADER_LINE)

    def read(self, num_bytes: int) -> bytes:
        return self._file.read(min(num_bytes, self._size))

    def skip(self, num_bytes: int) -> bool:
        return (
            self._file.tell() + num_bytes <= self._size
            and self._file.seek(num_bytes, io.SEEK_CUR) > 0
        )


class _GzipStream:
    """A stream that lazily decompresses concatenated gzip members."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._ready = bytearray()
        self._member = None
        self._member_end, self._content_left = None, 0

    def readline(self) -> bytes:
        while (
            (end := self._ready.find(b"\n")) < 0
            and len(self._ready) < _MAX_HEADER_LINE
            and self._more(_HEADER_READ_BYTES)
        ):
            pass
        return self._take(end + 1 or len(self._ready))

    def read(self, num_bytes: int) -> bytes:
        while len(self._ready) < num_bytes and self._more(_BLOCK_READ_BYTES):
            pass
        return self._take(num_bytes)

    def skip(self, num_bytes: int) -> bool:
        if (
            self._member_end
            and num_bytes + len(_RECORD_END) == len(self._ready) + self._content_left
        ):
            self._ready.clear()
            self._member = None
            self._file.seek(self._member_end - 1)
            return bool(self._file.read(1))
        while num_bytes and (self._ready or self._more(_BLOCK_READ_BYTES)):
            num_bytes -= len(self._take(num_bytes))
        return not num_bytes

    def _take(self, num_bytes: int) -> bytes:
        data = bytes(self._ready[:num_bytes])
        del self._ready[:num_bytes]
        return data

    def _more(self, max_bytes: int) -> bool:
        if self._member is None and not self._open_member():
            return False
        compressed = self._member.unconsumed_tail or self._file.read(1 << 13)
        try:
            decompressed = self._member.decompress(compressed, max_bytes)
        except zlib.error as error:
            raise CorruptArchiveError(str(error)) from error
        self._ready += decompressed
        self._content_left -= len(decompressed)
        if self._member.eof:
            self._file.seek(-len(self._member.unused_data), io.SEEK_CUR)
            self._member = None
        elif not compressed and not decompressed:
            raise CorruptArchiveError("a gzip member is cut off")
        return True

    def _open_member(self) -> bool:
        start = self._file.tell()
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._file.seek(start)
        self._member_end = None
        if (
            len(header) == _MEMBER_HEADER_BYTES
            and header[3] & 4
            and header[10:16] == _SIZED_MEMBER_PREFIX[10:]
        ):
            member_size, self._content_left = struct.unpack_from(
                "<II", header, len(_SIZED_MEMBER_PREFIX)
            )
            self._member_end = start + member_size
        self._member = zlib.decompressobj(zlib.MAX_WBITS | 16) if header else None
        return bool(header)
