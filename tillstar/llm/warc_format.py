"""Stream WARC 1.1 records in chunks, so reading and writing never require a whole record in memory."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 2**24
"""Header blocks that reach this size are treated as corrupt."""

_COMPRESSION_LEVEL = 3
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_TERMINATOR = b"\r\n\r\n"


class ArchiveError(ValueError):
    """Raised when an archive is truncated, is not valid WARC, or does not match its headers."""


class Chunk(NamedTuple):
    """A payload chunk, with the cumulative size and SHA-256 of the payload up to the end of the chunk."""

    chunk_no: int
    is_last: bool
    bytes_so_far: int
    digest_so_far: str
    data: bytes


def encode_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header block, omitting fields whose value is None."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _RECORD_TERMINATOR


def write_record(
    stream: BinaryIO, fields: Mapping[str, object], length: int, block: Iterable[bytes]
) -> None:
    """Append a record as a separate gzip member, as indexers and replay tools expect."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    stream.write(
        compressor.compress(
            encode_header("WARC/1.1", {**fields, "Content-Length": length})
        )
    )
    for chunk in block:
        stream.write(compressor.compress(chunk))
    stream.write(compressor.compress(_RECORD_TERMINATOR) + compressor.flush())


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line or ``max_bytes``. Return the fields by lowercase name and the bytes read."""
    fields, name, bytes_read = {}, None, 0
    while line := stream.readline(min(max_bytes, MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if name and text[0] in " \t":
            fields[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.strip().lower()] = value.strip()
    if bytes_read >= MAX_HEADER_BYTES:
        raise ArchiveError("a header block does not end")
    return fields, bytes_read


def _iter_payload_chunks(
    stream: BinaryIO, length: int, chunk_bytes: int
) -> Iterator[Chunk]:
    hasher = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(1, length), chunk_bytes)):
        end = min(length, start + chunk_bytes)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ArchiveError("the archive ends inside a record")
        hasher.update(data)
        yield Chunk(chunk_no, end == length, end, hasher.hexdigest(), data)


def read_chunks(
    stream: BinaryIO, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], Chunk]]:
    """Yield each payload chunk with its record's header fields. An empty payload yields one empty chunk.

    For HTTP records the payload is the undecoded body after the HTTP headers; otherwise it is the whole block.
    """
    while line := stream.readline(MAX_HEADER_BYTES):
        if line.isspace():
            continue
        fields = (
            _read_fields(stream, MAX_HEADER_BYTES)[0]
            if line.startswith(b"WARC/")
            else {}
        )
        if not fields.get("content-length", "").isdecimal():
            raise ArchiveError(
                f"expected a record with its length, found {line[:40]!r}"
            )
        length = int(fields["content-length"])
        if fields.get("content-type", "").lower().startswith("application/http"):
            length -= _read_fields(stream, length)[1]
        for chunk in _iter_payload_chunks(stream, length, chunk_bytes):
            yield fields, chunk
