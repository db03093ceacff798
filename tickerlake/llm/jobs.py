"""Jobs that run each corpus operator on the tables in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.cotraining import score_quality
from tickerlake.llm.language_id import train_identifier
from tickerlake.llm.mixing import Mixture, mix_sources
from tickerlake.llm.packing import ResidualPacker
from tickerlake.llm.permutation_index import find_nearest_neighbors
from tickerlake.llm.quality_rules import evaluate_documents
from tickerlake.llm.secret_scan import (
    BASE_RULES,
    find_secrets,
    filter_spans_by_kind,
    format_spans,
)
from tickerlake.llm.simhash import find_near_duplicates
from tickerlake.llm.tables import read_table
from tickerlake.llm.token_shards import pack_sequences, write_shards
from tickerlake.llm.tokens import DocumentEncoder, tokenize_into_pieces
from tickerlake.llm.warc_reader import read_warc, resolve_revisits
from tickerlake.llm.warc_writer import WarcWriter
from tickerlake.session import make_scratch_path, materialize_as_parquet

SEQUENCE_TOKENS = 1024

# Maps each domain to the ids of its corpus sources.
_DOMAIN_SOURCES = {
    "web": range(0, 10),
    "news": range(10, 15),
    "books": range(15, 19),
    "encyclopedia": range(19, 20),
}
TRAINING_MIXTURE = Mixture(
    domains={
        f"src{n}": domain
        for domain, source_ids in _DOMAIN_SOURCES.items()
        for n in source_ids
    },
    domain_weights={"web": 8, "news": 4, "books": 5, "encyclopedia": 3},
    lang_weights={"en": 3, "de": 1, "es": 1, "fr": 1},
    max_epochs=2,
)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized token budget using the training weights, capped at two epochs."""
    return mix_sources(read_table(spark, data_dir, "documents"), TRAINING_MIXTURE)


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each payload's size and digest."""
    warc_dir = out_dir or make_scratch_path(spark)
    WarcWriter().write(read_table(spark, data_dir, "pages"), warc_dir)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    record_cols = [
        "page_id",
        *payload_cols,
        "record_type",
        "record_id",
        "refers_to_id",
        "status",
    ]
    records_df = materialize_as_parquet(
        read_warc(spark, warc_dir)
        .withColumns(payload_cols)
        .select(*record_cols)
        .distinct()
    )
    resolved_df = resolve_revisits(records_df, list(payload_cols))
    return resolved_df.select(
        "page_id", *payload_cols, "record_type", "refers_to", "status"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the base rules and the outlier test."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = evaluate_documents(read_table(spark, data_dir, "documents"))
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-train a quality model from the labeled documents and score every document."""
    docs, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels_df)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest for the base rules."""
    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc.doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document piece, with a checksum replacing its token ids."""
    pieces_df = tokenize_into_pieces(
        docs, DocumentEncoder(docs.sparkSession), SEQUENCE_TOKENS
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return ResidualPacker(SEQUENCE_TOKENS).pack(checksums_df)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best-fit bin packing."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def token_matrices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as packed token id matrices and return the stored sequences."""
    sequences_df = pack_sequences(
        read_table(spark, data_dir, "documents"), DocumentEncoder(spark)
    )
    return write_shards(sequences_df, out_dir or make_scratch_path(spark))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    fingerprint_expr = "lower(lpad(hex(simhash), 16, '0')) AS fingerprint"
    clusters_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.selectExpr("doc_id", fingerprint_expr, "component_id")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and run it on all of them."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = F.expr("crc32(string(doc_id)) % 3 = 1")
    predictions_df = train_identifier(docs.filter(~is_holdout)).identify(docs)
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), *predictions_df.columns[1:]
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for embeddings with an id divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    )
