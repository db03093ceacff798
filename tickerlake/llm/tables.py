"""Schemas and helpers for the corpus tables, which share one data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.joins import join_lookup

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Missing columns are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_with_valid_id(docs_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `doc_id` and the given columns, dropping rows with a null `doc_id`."""
    return docs_df.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), *columns
    )


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def composite_key(*columns: str) -> Column:
    """Build a null-safe string key from several columns, keeping null distinct from any value."""
    return F.to_json(F.array(*columns).cast("array<string>"))


def exclude_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Anti-join documents against `ids_df` on `doc_id` and return their `DOCUMENT_COLUMNS`.

    Each block of 64 consecutive ids is packed into one bitmask. With sequential ids, this keeps a
    much larger exclusion list small enough to broadcast, which avoids shuffling the text.
    """
    block_col = F.expr("shiftright(doc_id, 6) AS block")
    bit_sql = "shiftleft(1L, int(doc_id & 63))"
    bitmasks_df = (
        select_with_valid_id(ids_df)
        .groupBy(block_col)
        .agg(F.expr(f"bit_or({bit_sql}) AS mask"))
    )
    keyed_df = select_with_valid_id(docs_df, *DOCUMENT_COLUMNS[1:]).select(
        "*", block_col
    )
    joined_df = join_lookup(keyed_df, bitmasks_df, "block", "left")
    return joined_df.filter(f"coalesce(mask, 0) & {bit_sql} = 0").select(
        *DOCUMENT_COLUMNS
    )
