"""Five-stage pipeline from raw documents to packed training sequences, built on `tickerlake.llm`.

Every stage except the last returns exactly the `documents` schema: extra columns and rows without
an id are dropped. All stages accept empty input.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.jobs import TRAINING_MIXTURE, packing_plan
from tickerlake.llm.mixing import sample_documents
from tickerlake.llm.quality_rules import filter_by_quality
from tickerlake.llm.secret_scan import find_secrets
from tickerlake.llm.simhash import find_near_duplicates
from tickerlake.llm.tables import (
    DOCUMENT_COLUMNS,
    select_with_valid_id,
    read_table,
    exclude_ids,
)
from tickerlake.operators.joins import join_lookup
from tickerlake.session import setting, materialize_as_parquet

# Use a single epoch: sampling a document twice would undo deduplication.
PIPELINE_MIXTURE = replace(TRAINING_MIXTURE, share=0.8, max_epochs=1)

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2 << 20


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes.

    Workers are reused across stages and retain the memory of their largest batch, as does the JVM's
    Arrow buffer pool. With Spark's default batch size, that memory accumulates across stages.
    """
    spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def _select_documents(docs: DataFrame) -> DataFrame:
    return select_with_valid_id(docs, *DOCUMENT_COLUMNS[1:])


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the max row per `doc_id` in struct order, shuffling text only for duplicated ids."""
    docs = _select_documents(docs)
    duplicate_ids = materialize_as_parquet(
        docs.groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    flagged = join_lookup(docs, duplicate_ids, "doc_id", "left")
    max_row = F.max(F.struct(*DOCUMENT_COLUMNS)).alias("row")
    deduped = (
        flagged.filter("count IS NOT NULL")
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
    )
    return flagged.filter("count IS NULL").drop("count").union(deduped)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including those with null or empty text."""
    _limit_arrow_batch_size(spark)
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Texts without words form one cluster."""
    _limit_arrow_batch_size(spark)
    docs = _deduplicate_by_id(docs)
    clusters = find_near_duplicates(docs, shingle_words=3, radius=2)
    return exclude_ids(docs, clusters.filter("doc_id != component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update `n_chars`. Other rows are unchanged."""
    _limit_arrow_batch_size(spark)
    return find_secrets(docs, carry=DOCUMENT_COLUMNS[2:]).selectExpr(
        "doc.doc_id",
        "clean_text AS text",
        "doc.lang",
        "doc.source",
        "bigint(if(size(spans) > 0, length(clean_text), doc.n_chars)) AS n_chars",
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by mixture weight, without replacement. Drop texts without words."""
    return sample_documents(_deduplicate_by_id(docs), PIPELINE_MIXTURE).drop("epoch")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token chunks into training sequences. Null or empty text is one token."""
    _limit_arrow_batch_size(spark)
    return packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output as Parquet.

    The stages lower the session's Arrow batch size; the original value is restored afterward.
    """
    docs = read_table(spark, sf_dir, "documents")
    with setting(spark, _ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES):
        for _, stage_fn in STAGES:
            docs = materialize_as_parquet(stage_fn(spark, docs, sf_dir))
    return docs
