"""Reject documents that are too short, too repetitive, or outliers for their language and source."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.mcd import RobustCovariance, chi_square_quantile, squared_distance
from tickerlake.llm.tables import (
    DOCUMENT_COLUMNS,
    select_with_valid_id,
    composite_key,
    sanitized_text,
)
from tickerlake.llm.texts import (
    Words,
    count_bytes,
    chain_hash,
    factorize_keys,
    map_texts,
    reduce_runs,
)
from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize_as_parquet

SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
]

# Text statistics, transformed to be roughly normal for prose and mostly independent of length.
# Each maps to its minimum assumed standard deviation. Without this floor, a single digit would be
# an outlier in a source whose texts mostly have none.
FEATURES = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.035,
    "sqrt(n_dup_lines / n_words)": 0.06,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "ln(n_distinct_words) / ln(n_words + 1)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.06,
    "sqrt(n_digits / word_chars)": 0.09,
}

_REPEAT_WINDOW = 3
_FAMILY_WINDOW = 8
_COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    """Count the words in repeated n-grams per text. `word_ids` must not be shared across texts."""
    starts, _ = words.window_starts(_REPEAT_WINDOW)
    ngram_ids = word_ids[starts]
    for offset in range(1, _REPEAT_WINDOW):
        # An n-gram can only repeat if its prefix does, which prunes most candidates early.
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids, _ = factorize_keys(
            ngram_ids[is_repeated] * len(word_ids) + word_ids[starts + offset]
        )
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(_REPEAT_WINDOW)
    ] = True
    return reduce_runs(in_repeated_ngram, words.bounds)


def _compute_counts(texts: pa.Array, words: Words, vocab_ids: np.ndarray) -> list:
    """Compute the `COUNT_COLUMNS` for each text, given each word's vocabulary index."""
    word_ids, distinct_indices = factorize_keys(words.text * len(vocab_ids) + vocab_ids)
    histogram = count_bytes(texts)
    continuation_bytes = histogram[:, 0x80:0xC0].sum(axis=1)

    def count_chars(characters: str) -> np.ndarray:
        return histogram[:, list(characters.encode())].sum(axis=1)

    return [
        words.counts,
        np.diff(words.byte_bounds[words.bounds]) - continuation_bytes,
        count_chars(SYMBOLS),
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ],
        _count_repeated_words(words, word_ids),
        np.bincount(words.text[distinct_indices], minlength=len(texts)),
        count_chars(string.ascii_uppercase),
        count_chars(string.digits),
    ]


def _compute_families(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Compute each text's `family`, the MinHash of its word n-grams, from the word hashes."""
    starts, window_bounds = words.window_starts(_FAMILY_WINDOW)
    ngram_hashes = chain_hash(
        (word_hashes[starts + offset] for offset in range(_FAMILY_WINDOW)), len(starts)
    )
    return reduce_runs(ngram_hashes, window_bounds, np.uint64, np.minimum).view(
        np.int64
    )


def _compute_counts_and_families(texts: pa.Array) -> list:
    words = Words(texts)
    vocab_ids, vocab_hashes = words.vocabulary()
    return [
        *_compute_counts(texts, words, vocab_ids),
        _compute_families(words, vocab_hashes[vocab_ids]),
    ]


def _compute_counts_with_texts(texts: pa.Array) -> list:
    words = Words(texts)
    return [*_compute_counts(texts, words, words.encoded().indices.to_numpy()), texts]


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `source`, `COUNT_COLUMNS` and `family`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points.
    `n_dup_lines` counts the non-blank lines that duplicate an earlier line, and `n_repeat_words`
    the words in trigrams that occur more than once. `family` is the MinHash of the word 8-grams,
    which is shared by exact duplicates and most near-duplicates.
    """
    valid_docs = select_with_valid_id(docs, "lang", "source", sanitized_text())
    return map_texts(
        valid_docs, _compute_counts_and_families, f"{_COUNTS_SCHEMA}, family long"
    )


def _feature_vector() -> Column:
    return F.array(
        *(F.expr(feature) / min_stddev for feature, min_stddev in FEATURES.items())
    )


def _group_hierarchy() -> Column:
    """Return a document's group keys, from the most specific to the whole corpus."""
    return F.array(
        composite_key("lang", "source"), composite_key("lang"), composite_key()
    )


def _fit_group_estimates(
    passing_stats: DataFrame, estimator: RobustCovariance, min_group_size: int
) -> DataFrame:
    """Fit an estimate for each `origin` on its most specific group that is large enough."""
    # Deduplicate by family so that heavily duplicated texts do not skew their source's baseline.
    families = passing_stats.groupBy("lang", "source", "family").agg(
        F.min(_feature_vector()).alias("point")
    )
    families = materialize_as_parquet(families)
    origin_counts = materialize_as_parquet(families.groupBy("lang", "source").count())
    candidate_groups = origin_counts.select(
        "*", F.posexplode(_group_hierarchy()).alias("width", "group")
    )
    group_sizes = candidate_groups.groupBy("group").agg(
        F.sum("count").alias("group_rows")
    )
    selected_groups = materialize_as_parquet(
        join_lookup(
            candidate_groups,
            group_sizes.filter(F.col("group_rows") >= min_group_size),
            "group",
        )
        .groupBy(composite_key("lang", "source").alias("origin"))
        .agg(
            F.min_by("group", "width").alias("group"),
            F.min("group_rows").alias("group_rows"),
        )
    )
    members = families.select(
        "family", "point", F.explode(_group_hierarchy()).alias("group")
    )
    points = join_lookup(members, selected_groups.drop("origin").distinct(), "group")
    return join_lookup(
        selected_groups.drop("group_rows"), estimator.fit(points), "group"
    ).drop("group")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and outlier detection settings for document quality filtering.

    A text fails the base rules if it has fewer than `min_words` words, as null and empty texts do,
    or more than `max_repeat_percent` of its words in repeated n-grams. The rest are compared with
    a robust estimate of the `FEATURES` for their language and source. The distance threshold for
    rejection gives a false positive rate of `false_alarms` on normally distributed data.

    An origin (language and source) with fewer than `min_group` distinct texts falls back to its
    language, then to the whole corpus. If that is also too small, `distance` is null and only the
    base rules apply.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-6
    min_group: int = 40
    estimator: RobustCovariance = RobustCovariance(len(FEATURES))

    def _passes_base(self) -> Column:
        has_min_words = F.col("n_words") >= max(self.min_words, 1)
        within_repeat_limit = 100 * F.col(
            "n_repeat_words"
        ) <= self.max_repeat_percent * F.col("n_words")
        return has_min_words & within_repeat_limit

    def estimate(self, stats: DataFrame) -> DataFrame:
        """Fit a baseline estimate for each origin from the output of `compute_text_statistics`."""
        return _fit_group_estimates(
            stats.filter(self._passes_base()), self.estimator, self.min_group
        )

    def judge(self, stats: DataFrame, estimates: DataFrame) -> DataFrame:
        """Add `base_failed`, `distance` and `kept` to rows of `lang`, `source` and `COUNT_COLUMNS`."""
        threshold = chi_square_quantile(1 - self.false_alarms, len(FEATURES))
        passes_base = self._passes_base()
        with_features = stats.withColumns(
            {
                "origin": composite_key("lang", "source"),
                "point": F.when(passes_base, _feature_vector()),
            }
        )
        is_kept = passes_base & F.coalesce(F.col("distance") <= threshold, F.lit(True))
        return (
            join_lookup(with_features, estimates, "origin", "left")
            .select(*stats.columns, squared_distance(len(FEATURES)).alias("distance"))
            .withColumns({"base_failed": ~passes_base, "kept": is_kept})
        )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `COUNT_COLUMNS`, `base_failed`, `kept` and squared Mahalanobis `distance`.

    Null and empty texts fail the base rules. Duplicate rows are each evaluated, but count only
    once when fitting the estimates.
    """
    stats = materialize_as_parquet(compute_text_statistics(docs))
    evaluated = rules.judge(stats, rules.estimate(stats))
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the `DOCUMENT_COLUMNS` of rows kept by `evaluate_documents`, repairing invalid UTF-8.

    The text statistics are recomputed during a second scan, because joining the texts to their
    evaluation results would shuffle the whole corpus.
    """
    estimates = rules.estimate(materialize_as_parquet(compute_text_statistics(docs)))
    valid_docs = select_with_valid_id(docs, *DOCUMENT_COLUMNS[2:], sanitized_text())
    stats = map_texts(
        valid_docs, _compute_counts_with_texts, f"{_COUNTS_SCHEMA}, text string"
    )
    return rules.judge(stats, estimates).filter("kept").select(*DOCUMENT_COLUMNS)
