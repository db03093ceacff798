"""Serialize and parse WARC records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

OK = "ok"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, content block and parse status."""

    fields: dict[str, str]
    block: bytes | None
    status: str = OK


def format_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialize a WARC or HTTP message, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode() + body


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding `Content-Length` and the two terminating CRLFs."""
    return format_message(
        "WARC/1.1", {**fields, "Content-Length": len(block)}, block + b"\r\n\r\n"
    )


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse header lines into a dict, unfolding continuation lines that start with whitespace."""
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }


def parse_count(value: str | None) -> int | None:
    """Parse a header value as a non-negative integer, or return None if it is missing or invalid."""
    return int(value) if value and value.isdecimal() and len(value) < 19 else None


def encode_chunks(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, ignoring extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while header := _CHUNK_SIZE.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if not (terminator := _LINE_END.match(body, end)):
            break
        chunks.append(body[header.end() : end])
        offset = terminator.end()
    return None


def extract_http_payload(block: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked encoding decoded, or None if decoding fails."""
    header, *rest = _BLANK_LINE.split(block, 1)
    body = b"".join(rest)
    is_chunked = (
        parse_fields(header).get("transfer-encoding", "").lower().endswith("chunked")
    )
    return decode_chunks(body) if is_chunked and body else body


def _read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length can't trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _scan_records(stream: BinaryIO) -> Iterator[Record]:
    out_of_sync = False
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            if line.strip() and not out_of_sync:
                out_of_sync = True
                yield Record({}, None, "malformed")
            continue
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        length = parse_count(fields.get("content-length"))
        if out_of_sync := length is None:
            yield Record(fields, None, "malformed")
        elif len(block := _read_block(stream, length)) < length:
            yield Record(fields, None, "truncated")
        else:
            yield Record(fields, block)


def parse_archive(content: bytes) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped WARC archive.

    Errors are reported as records whose `block` is None. Parsing resumes at the next record after
    unexpected bytes or an invalid header ('malformed'). It stops if the archive is 'truncated' or
    the gzip stream is 'corrupt'.
    """
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from _scan_records(stream)
    except EOFError:
        yield Record({}, None, "truncated")
    except (gzip.BadGzipFile, zlib.error):
        yield Record({}, None, "corrupt")
