"""Write web pages to WARC archives, deduplicating payloads as revisits and segmenting large ones."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.texts import iter_text_slices
from tickerlake.llm.warc_format import encode_chunks, format_message, format_record
from tickerlake.operators.joins import join_lookup
from tickerlake.sources.files import FileSystemClient

# The WARC 1.1 profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


def _record_id(page_id: int, digest: str, segment_number: int = 1) -> str:
    """Return a deterministic, content-based record ID, so that a retried task writes the same ID."""
    hash_bytes = hashlib.sha1(f"{page_id}/{digest}/{segment_number}".encode()).digest()
    return f"<urn:uuid:{uuid.UUID(bytes=hash_bytes[:16], version=5)}>"


@dataclass(frozen=True)
class WarcWriter:
    """Configurable WARC writer that compresses each record as a separate gzip member.

    A payload larger than `chunk_bytes` uses chunked transfer encoding, and a block larger than
    `segment_bytes` is split into continuation records. Together with `file_records`, this bounds
    the file size regardless of page size.
    """

    min_revisit_bytes: int = 100
    chunk_bytes: int = 4096
    segment_bytes: int = 32_768
    file_records: int = 10_000
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    def write(self, pages: DataFrame, directory: str) -> None:
        """Write a record for each row of `page_id`, `url` and `html` to a new directory.

        Among pages with identical payloads of at least `min_revisit_bytes`, the one with the lowest
        ID is written as the response and the others as revisits. A null html becomes an empty
        payload, a null url becomes `about:blank`, and duplicate rows produce duplicate records with
        the same ID.
        """
        payloads_df = pages.filter("page_id IS NOT NULL").selectExpr(
            "bigint(page_id)",
            "make_valid_utf8(url) AS url",
            "binary(coalesce(html, '')) AS payload",
            "sha2(coalesce(html, ''), 256) AS digest",
        )
        duplicate_digests_df = (
            payloads_df.filter(F.length("payload") >= self.min_revisit_bytes)
            .groupBy("digest")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
            .filter("original < last")
            .drop("last")
        )
        members_df = join_lookup(
            payloads_df, duplicate_digests_df, "digest", "left"
        ).mapInArrow(self._members, "gz binary")
        # Spark's text writer passes raw bytes through and commits its files on any file system.
        # It requires a line separator, so use the zero byte that ends each gzip member.
        writer = members_df.selectExpr("string(gz)").write.option("lineSep", "\0")
        writer.option("maxRecordsPerFile", self.file_records).text(
            directory, compression="none"
        )
        fs = FileSystemClient(pages.sparkSession, directory)
        for name in fs.names(directory):
            if name.endswith(".txt"):
                fs.move(
                    f"{directory}/{name}",
                    f"{directory}/{name.removesuffix('.txt')}.warc.gz",
                )

    def _members(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in iter_text_slices(batches, column="payload"):
            pages = batch.to_pylist()
            records = (
                record for page in pages for record in self._records(date, **page)
            )
            members = (
                gzip.compress(record, compresslevel=1, mtime=0) for record in records
            )
            # A gzip member ends with the high byte of its uncompressed size. If that isn't 0, append
            # an empty member. The final zero byte is stripped because the line separator restores it.
            trimmed_members = [
                (gz + gzip.compress(b"", mtime=0) if gz[-1] else gz)[:-1]
                for gz in members
            ]
            yield pa.record_batch([pa.array(trimmed_members, pa.binary())], ["gz"])

    def _records(
        self,
        date: str,
        page_id: int,
        url: str,
        payload: bytes,
        digest: str,
        original: int | None,
    ) -> Iterator[bytes]:
        common_headers = {
            "WARC-Date": date,
            "WARC-Target-URI": _UNSAFE_IN_URL.sub(
                lambda match: quote(match[0]), url or _PLACEHOLDER_URL
            ),
        }
        warc_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            **common_headers,
            "WARC-Payload-Digest": f"sha256:{digest}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        framing_headers = {"Content-Length": len(payload)}
        if original not in (None, page_id):
            revisit_headers = {
                "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _record_id(original, digest),
            }
            warc_headers = warc_headers | {"WARC-Type": "revisit", **revisit_headers}
            payload = b""
        elif len(payload) > self.chunk_bytes:
            framing_headers = {"Transfer-Encoding": "chunked"}
            payload = encode_chunks(payload, self.chunk_bytes)
        http_headers = {"Content-Type": "text/html; charset=utf-8", **framing_headers}
        block = format_message("HTTP/1.1 200 OK", http_headers, payload)

        offsets = range(0, len(block), self.segment_bytes)
        origin_id = warc_headers["WARC-Record-ID"]
        for segment_number, offset in enumerate(offsets, 1):
            if segment_number > 1:
                warc_headers = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _record_id(page_id, digest, segment_number),
                    **common_headers,
                    "WARC-Segment-Origin-ID": origin_id,
                    "WARC-Segment-Total-Length": (
                        len(block) if segment_number == len(offsets) else None
                    ),
                }
            warc_headers["WARC-Segment-Number"] = (
                segment_number if len(offsets) > 1 else None
            )
            yield format_record(
                warc_headers, block[offset : offset + self.segment_bytes]
            )
