"""Read WARC archives into complete payloads, reassembling segmented records across files."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.llm.warc_format import (
    OK,
    Record,
    extract_http_payload,
    parse_archive,
    parse_count,
)
from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize_as_parquet

RECORDS_SCHEMA = (
    "archive string, record_id string, record_type string, url string, date string, page_id long, "
    "declared_digest string, refers_to_id string, content_type string, status string, "
    "payload binary"
)
_SEGMENT_SCHEMA = "origin_id string, segment long, total_length long"

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
    "content_type": "content-type",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": "page-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_BATCH_BYTES = 1 << 22
_HEADER_BYTES = 512


def _batch_rows(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _HEADER_BYTES + len(row["payload"] or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _with_payload(row: dict, block: bytes) -> dict:
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    payload = extract_http_payload(block) if is_http else block
    return row | {"payload": payload, "status": "bad_chunks" if payload is None else OK}


def _record_to_row(archive: str, record: Record) -> dict:
    """Convert a record to a row. For a segment, `payload` holds the raw content block."""
    row = {"archive": archive, "status": record.status, "payload": record.block}
    row |= {
        column: record.fields.get(header) for column, header in _TEXT_FIELDS.items()
    }
    row |= {
        column: parse_count(record.fields.get(header))
        for column, header in _NUMBER_FIELDS.items()
    }
    if row["segment"] is None and row["record_type"] != "continuation":
        row["origin_id"] = None
        return _with_payload(row, record.block) if record.status == OK else row
    origin_id = row["record_id"] if row["segment"] == 1 else row["origin_id"]
    if origin_id is None or row["segment"] is None:
        return row | {"origin_id": None, "status": "malformed", "payload": None}
    return row | {"origin_id": origin_id}


def _reassemble_segments(segments: list[dict]) -> dict:
    """Reassemble a record from its deduplicated segments, which are sorted by segment number."""
    base_row = segments[0] | {"record_id": segments[0]["origin_id"], "payload": None}
    segments = [segment for segment in segments if segment["status"] == OK]
    segment_numbers = [segment["segment"] for segment in segments]
    if len(set(segment_numbers)) < len(segment_numbers):
        return base_row | {"status": "conflicting_segments"}
    total_length = segments[-1]["total_length"] if segments else None
    if total_length is None or segment_numbers != list(
        range(1, len(segment_numbers) + 1)
    ):
        return base_row | {"status": "missing_segment"}
    block = b"".join(segment["payload"] for segment in segments)
    return (
        _with_payload(base_row, block)
        if len(block) == total_length
        else base_row | {"status": "bad_length"}
    )


def read_warc(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files, one `RECORDS_SCHEMA` row per logical record.

    A segmented record is reassembled from its first segment and the continuation records that
    reference it, regardless of file or order. Only segments are shuffled, and duplicate segments
    are removed. HTTP headers and chunked transfer encoding are stripped from `payload`.

    No record is dropped silently. An invalid record has a null payload and one of these `status`
    values instead of 'ok': malformed, truncated, corrupt, missing_segment, conflicting_segments,
    bad_length (the block lengths don't sum to the declared total) or bad_chunks.

    Each task loads one raw archive into memory at a time, so files must be smaller than 2 GB.
    """
    logical_schema, physical_schema = (
        StructType.fromDDL(ddl)
        for ddl in (RECORDS_SCHEMA, f"{RECORDS_SCHEMA}, {_SEGMENT_SCHEMA}")
    )

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _record_to_row(path, record)
            for batch in batches
            for path, content in zip(batch["path"].to_pylist(), batch["content"])
            for record in parse_archive(content.as_py())
        )
        return _batch_rows(rows, to_arrow_schema(physical_schema))

    def reassemble_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _reassemble_segments(group.as_py())
            for batch in batches
            for group in batch["segments"]
        )
        return _batch_rows(rows, to_arrow_schema(logical_schema))

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(directory)
    records_df = materialize_as_parquet(
        files_df.select("path", "content").mapInArrow(parse_batches, physical_schema)
    )
    content_columns = [
        name for name in physical_schema.names if name not in ("archive", "segment")
    ]
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "archive", *content_columns))
    )
    segment_groups_df = (
        records_df.where("origin_id IS NOT NULL")
        .groupBy("segment", *content_columns)
        .agg(F.min("archive").alias("archive"))
        .groupBy("origin_id")
        .agg(sorted_segments.alias("segments"))
    )
    unsegmented_df = records_df.where("origin_id IS NULL").select(*logical_schema.names)
    return unsegmented_df.union(
        segment_groups_df.select("segments").mapInArrow(
            reassemble_batches, logical_schema
        )
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its original, and add that record's page ID as `refers_to`.

    A revisit with no valid original record gets nulls and the status 'unresolved'.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records.where(is_revisit)
    non_revisits_df = records.where(~is_revisit)
    referenced_ids_df = revisits_df.selectExpr("refers_to_id AS record_id").distinct()
    originals_df = (
        join_lookup(
            non_revisits_df.where(F.col("status") == OK),
            referenced_ids_df,
            "record_id",
            "left_semi",
        )
        .groupBy(F.col("record_id").alias("refers_to_id"))
        .agg(F.min(F.struct("page_id", *columns)).alias("original"))
    )
    # Payload size is unbounded, so avoid a broadcast. Materializing lets Spark split skewed keys.
    resolved_df = revisits_df.join(
        materialize_as_parquet(originals_df).hint("merge"), "refers_to_id", "left"
    ).withColumns(
        {name: F.col("original")[name] for name in columns}
        | {"status": F.expr("if(original IS NULL, 'unresolved', status)")}
    )
    return non_revisits_df.select(
        "*", F.lit(None).cast("long").alias("refers_to")
    ).union(resolved_df.select(*records.columns, "original.page_id"))
