"""WARC format (ISO 28500) support: serialize a record, and iterate over a file's records by parsing their headers."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, per the standard's annex.
_GZIP_MEMBER_HEADER = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_SIZES_STRUCT = struct.Struct("<II")
_END_OF_RECORD = b"\r\n\r\n"
_HEADER_CHUNK_BYTES = 512


class WarcRecord(NamedTuple):
    """A WARC record with lowercase header names. Call ``read_block`` at most once, before advancing the iterator."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize_record(
    headers: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a gzip member that stores its own size. Line breaks in header values are percent-encoded."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_bytes = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    ).encode()
    record = header_bytes + _END_OF_RECORD + block + _END_OF_RECORD
    compressed = zlib.compress(record, compression_level, -zlib.MAX_WBITS)
    member_size = (
        len(_GZIP_MEMBER_HEADER) + len(compressed) + 2 * _MEMBER_SIZES_STRUCT.size
    )
    return (
        _GZIP_MEMBER_HEADER
        + _MEMBER_SIZES_STRUCT.pack(member_size, len(record))
        + compressed
        + _MEMBER_SIZES_STRUCT.pack(zlib.crc32(record), len(record))
    )


def iter_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed or gzipped file. A corrupt or truncated file raises an error.

    Unread blocks are skipped. Only gzip members without a size field have to be decompressed in full.
    """
    file_size, offset = file.seek(0, io.SEEK_END), 0
    while offset < file_size:
        file.seek(offset)
        prefix = file.read(len(_GZIP_MEMBER_HEADER) + _MEMBER_SIZES_STRUCT.size)
        file.seek(offset)
        if (
            prefix[:4] != _GZIP_MEMBER_HEADER[:4]
            or prefix[10:16] != _GZIP_MEMBER_HEADER[10:]
        ):
            yield from _iter_stream_records(
                gzip.GzipFile(fileobj=file)
                if prefix[:2] == _GZIP_MEMBER_HEADER[:2]
                else file
            )
            return
        member_size = int.from_bytes(prefix[len(_GZIP_MEMBER_HEADER) :][:4], "little")
        if not len(prefix) < member_size <= file_size - offset:
            raise ValueError("the archive ends within a record")
        member = io.BufferedReader(_GzipMemberReader(file), _HEADER_CHUNK_BYTES)
        headers = _read_headers(member, member.readline())
        yield WarcRecord(
            headers, lambda: member.read()[: int(headers["content-length"])]
        )
        offset += member_size


def _iter_stream_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    for line in filter(bytes.strip, stream):
        headers = _read_headers(stream, line)
        content_length = int(headers["content-length"])
        block_end = stream.tell() + content_length
        yield WarcRecord(headers, lambda: stream.read(content_length))
        stream.seek(block_end)
        if not stream.read(1).isspace():
            raise ValueError("a record does not have its stated length")


def _read_headers(stream: BinaryIO, first_line: bytes) -> dict[str, str]:
    if not first_line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {first_line[:20]!r}")
    headers, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    if not headers.get("content-length", "").isdigit():
        raise ValueError("a record lacks its Content-Length")
    return headers


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompress a single gzip member. Reading it to the end verifies its checksum."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._state = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._state.eof:
            compressed = self._state.unconsumed_tail or self._file.read(len(buffer))
            if decompressed := self._state.decompress(compressed, len(buffer)):
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not compressed:
                raise ValueError("the archive ends within a record")
        return 0
