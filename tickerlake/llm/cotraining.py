"""Semi-supervised document quality scoring with co-training (Blum and Mitchell, 1998).

One classifier uses word features. The other uses only page metadata: source, language, raw and
compressed size, layout and character distribution. In each round, each classifier pseudo-labels
its most confident unlabeled documents, which are added to the other's training set.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.logistic import (
    Calibration,
    SparseRows,
    encode_features,
    encode_feature_chunks,
    fit_logistic,
)
from tickerlake.llm.tables import select_with_valid_id, sanitized_text
from tickerlake.llm.texts import (
    Words,
    count_bytes,
    chain_hash,
    iter_text_slices,
    iter_word_chunks,
)
from tickerlake.session import materialize_as_parquet

VIEWS = ("content", "metadata")

_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,",
    string.punctuation,
    " ",
    "\n",
]
# Thresholds for thermometer-encoding numeric metrics, so similar values share most features.
_STEPS = np.arange(0.5, 10, 0.5)
# Every Nth labeled document is held out of training to calibrate the views.
_CALIBRATION_INTERVAL = 4


def _word_features(words: Words, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word feature, beginning at word index `start`."""
    word_ids, hashes = words.vocabulary()
    text_idx = words.text[start:]
    last_byte_idx = words.byte_bounds[start + 1 :] - 1
    suffix = [
        words.bytes[np.maximum(last_byte_idx - 1, words.byte_bounds[start:-1])],
        words.bytes[last_byte_idx],
    ]
    repeat_text_idx = words.text[1:][
        (word_ids[1:] == word_ids[:-1]) & (words.text[1:] == words.text[:-1])
    ]
    features = [
        hashes[word_ids[start:]],
        chain_hash(suffix, len(last_byte_idx)),
        chain_hash([], len(repeat_text_idx)),
    ]
    return np.concatenate([text_idx, text_idx, repeat_text_idx]), np.concatenate(
        features
    )


def _build_content_view(texts: pa.Array) -> pa.Array:
    """Encode words, their two-byte suffixes (to cover unseen words) and consecutive repeats."""
    chunks = enumerate(iter_word_chunks(texts, window=2))
    return encode_feature_chunks(
        (_word_features(words, min(i, 1)) for i, words in chunks), len(texts)
    )


def _build_metadata_view(batch: pa.RecordBatch) -> pa.Array:
    """Encode source, language, and log-scaled size, compression and character class ratios."""
    byte_counts = count_bytes(batch["text"])
    log_size = np.log2(byte_counts.sum(axis=1) + 1)
    class_counts = (
        byte_counts[:, list(chars.encode())].sum(axis=1) for chars in _CHARACTER_CLASSES
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    compressed_sizes = [
        len(compress(text))
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]
    metrics = [
        log_size / 2,
        *(
            log_size - np.log2(count + 1)
            for count in [np.array(compressed_sizes), *class_counts]
        ),
    ]
    indicators = [metric >= threshold for metric in metrics for threshold in _STEPS]
    values = np.array([batch["source"], batch["lang"], *indicators], np.int64).view(
        np.uint64
    )
    hashes = [
        chain_hash(indexed_feature, len(batch)) for indexed_feature in enumerate(values)
    ]
    row_idx = np.tile(np.arange(len(batch)), len(hashes))
    return encode_features(row_idx, np.concatenate(hashes), len(batch))


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its hashed features for both `VIEWS`."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            views = [_build_content_view(batch["text"]), _build_metadata_view(batch)]
            yield pa.record_batch([batch["doc_id"], *views], ["doc_id", *VIEWS])

    hashed_cols = (F.xxhash64(name).alias(name) for name in ("source", "lang"))
    input_df = select_with_valid_id(docs, *hashed_cols, sanitized_text())
    return input_df.mapInArrow(
        encode_batches, "doc_id long, content binary, metadata binary"
    )


@dataclass(frozen=True)
class QualityModel:
    """Per-view weights, calibration and number of pseudo-labels used in training."""

    weights: dict[str, np.ndarray]
    calibrations: dict[str, Calibration]
    pseudo_labels: dict[str, int]

    def log_odds(self, views_df: DataFrame) -> DataFrame:
        """Replace each view's features with its calibrated log odds of good quality."""
        schema = (
            views_df.drop(*VIEWS).withColumns(dict.fromkeys(VIEWS, F.lit(0.0))).schema
        )

        def score_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches, column="content"):
                result = batch.drop_columns(list(VIEWS))
                for view, calibration in self.calibrations.items():
                    margins = SparseRows(batch[view]).margins(self.weights[view])
                    result = result.append_column(
                        view, calibration.slope * margins + calibration.intercept
                    )
                yield result

        return views_df.mapInArrow(score_batches, schema)


@dataclass(frozen=True)
class CoTraining:
    """Co-training hyperparameters and training loop.

    The classifiers are fitted on the driver, using a deterministic sample of at most `max_labeled`
    labeled documents plus about `per_round` pseudo-labels per round. Pseudo-labels are selected
    from all unlabeled documents and require a calibrated probability of at least `confidence`.
    """

    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.9
    max_labeled: int = 8_000

    def fit(self, views_df: DataFrame, labels_df: DataFrame) -> QualityModel:
        """Train on `build_feature_views` output and labels with `doc_id` and `quality` (0 or 1).

        Other label values, including null, are ignored, as are documents with conflicting labels.
        """
        valid_labels_df = (
            select_with_valid_id(labels_df, F.col("quality").cast("int"))
            .filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
            .filter("label = highest")
        )
        valid_labels_df = materialize_as_parquet(valid_labels_df.drop("highest"))
        views_df = views_df.withColumn("text_key", F.xxhash64("content"))
        matched_df = valid_labels_df.join(
            views_df.select("doc_id").hint("merge"), "doc_id", "left_semi"
        )
        sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            self.max_labeled
        )
        sample = _join_features(sampled_df, views_df)
        is_holdout = (
            np.arange(len(sample)) % _CALIBRATION_INTERVAL == _CALIBRATION_INTERVAL - 1
        )
        seed_set = sample.filter(~is_holdout)
        calibration_set = sample.filter(is_holdout)
        positive_rate = (seed_set["label"].to_numpy().sum() + 1) / (len(seed_set) + 2)

        train_sets = dict.fromkeys(VIEWS, seed_set)
        model = _fit_views(train_sets, calibration_set, len(seed_set), {})
        for _ in range(self.rounds):
            used_keys = pa.concat_tables(train_sets.values()).select(["text_key"])
            used_keys_df = F.broadcast(views_df.sparkSession.createDataFrame(used_keys))
            unlabeled_df = model.log_odds(views_df).join(
                valid_labels_df.hint("merge"), "doc_id", "left_anti"
            )
            candidates_df = unlabeled_df.join(used_keys_df, "text_key", "left_anti")
            pseudo_labeled = _join_features(
                self._surest(candidates_df, positive_rate), views_df
            )
            if not len(pseudo_labeled):
                break
            for view, train_set in train_sets.items():
                new_examples = pseudo_labeled.filter(
                    pc.field("teacher") != view
                ).select(train_set.column_names)
                train_sets[view] = pa.concat_tables(
                    [train_set, new_examples.cast(train_set.schema)]
                )
            model = _fit_views(
                train_sets, calibration_set, len(seed_set), model.weights
            )
        return model

    def _surest(self, scored_df: DataFrame, positive_rate: float) -> DataFrame:
        """Select each view's most confident documents per class, preserving the class balance."""
        # Deduplicate by text so that copies of one document cannot fill a whole round.
        first_row = F.min(F.struct("doc_id", *VIEWS)).alias("first")
        deduped_df = materialize_as_parquet(
            scored_df.groupBy("text_key").agg(first_row).select("first.*")
        )
        selected_dfs = [
            deduped_df.filter(
                sign * F.col(view) >= log(self.confidence / (1 - self.confidence))
            )
            .orderBy(-sign * F.col(view), "doc_id")
            .limit(ceil(self.per_round * fraction))
            .select("doc_id", F.lit(label).alias("label"), F.lit(view).alias("teacher"))
            for view in VIEWS
            for label, sign, fraction in (
                (1, 1, positive_rate),
                (0, -1, 1 - positive_rate),
            )
        ]
        return reduce(DataFrame.union, selected_dfs)


def _join_features(selected_df: DataFrame, views_df: DataFrame) -> pa.Table:
    """Collect features for a small set of documents, one row per row of `selected_df`."""
    joined = views_df.join(F.broadcast(selected_df), "doc_id").groupBy(
        *selected_df.columns
    )
    first_row = F.min(F.struct("text_key", *VIEWS)).alias("first")
    joined = joined.agg(first_row).select(*selected_df.columns, "first.*")
    return joined.toArrow().sort_by(
        [(name, "ascending") for name in selected_df.columns]
    )


def _fit_views(
    train_sets: dict[str, pa.Table],
    calibration_set: pa.Table,
    num_labeled: int,
    initial_weights: dict[str, np.ndarray],
) -> QualityModel:
    def get_features_and_labels(
        table: pa.Table, view: str
    ) -> tuple[SparseRows, np.ndarray]:
        return SparseRows(table[view].combine_chunks()), table["label"].to_numpy()

    weights, calibrations = {}, {}
    for view, train_set in train_sets.items():
        weights[view] = fit_logistic(
            *get_features_and_labels(train_set, view), initial_weights.get(view)
        )
        holdout_features, labels = get_features_and_labels(calibration_set, view)
        calibrations[view] = Calibration.fit(
            holdout_features.margins(weights[view]), labels
        )
    return QualityModel(
        weights,
        calibrations,
        {view: len(train_sets[view]) - num_labeled for view in VIEWS},
    )


def score_quality(
    docs: DataFrame,
    labels_df: DataFrame,
    trainer: CoTraining = CoTraining(),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's probability of good quality, per view and combined as `score`.

    Views are combined by averaging their calibrated log odds, and `kept` is true when the score is
    at least `threshold`. Null or empty text has no word features, so metadata determines its score.
    Duplicate rows are all scored but count once in training. With no labels, every score is 0.5.
    """
    views_df = materialize_as_parquet(build_feature_views(docs))
    view_score_exprs = (f"1 / (1 + exp(-{view})) AS {view}_score" for view in VIEWS)
    return (
        trainer.fit(views_df, labels_df)
        .log_odds(views_df)
        .withColumn("score", F.expr("1 / (1 + exp(-(content + metadata) / 2))"))
        .withColumn("kept", F.col("score") >= threshold)
        .selectExpr("doc_id", "score", "kept", *view_score_exprs)
    )
