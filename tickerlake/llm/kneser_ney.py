"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

    P(c | h) = max(count(hc) - D, 0) / total(h) + backoff(h) * P(c | h without its first character)

All counting runs in Spark. Highest-order n-grams use raw counts; lower orders use continuation
counts (the number of distinct preceding characters). A model consists of sorted n-gram hashes and
sorted context hashes, with parallel arrays of discounted probabilities and backoff weights.

N-grams are never pruned. If the models are too large to broadcast, the arrays hold only frequent
contexts, and n-grams with any other context are scored by joining against the full n-gram table.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.texts import (
    lengths_to_offsets,
    chain_hash,
    factorize_keys,
    map_texts,
    reduce_runs,
    iter_text_chunks,
    iter_text_slices,
)
from tickerlake.operators.joins import join_large, join_lookup
from tickerlake.session import materialize_as_parquet

DISCOUNT = 0.75

# Unigrams back off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 100_000
# Start-of-text padding. It is not a letter, so it never occurs in normalized text.
_START_CODE_POINT = ord("^")
_SPACE_CODE_POINT = ord(" ")
# A task flushes its partial counts once its buffer exceeds this many rows.
_MAX_BUFFERED_COUNTS = 1_000_000
# Each distinct n-gram is looked up once per slice, so larger slices than usual are more efficient.
_SLICE_BYTES = 1 << 21
_CONTEXT_EXPR = "left(gram, length(gram) - 1) AS context"
_SCORES_SCHEMA = (
    "letters long, has_letter boolean, bits array<double>, "
    "deferred array<struct<gram: string, count: long>>"
)


def _normalize_code_point(code_point: int) -> int:
    character = chr(code_point)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE_CODE_POINT
    )


class NGrams:
    """Character n-grams for a batch of texts, one ending at each character.

    Texts are normalized to lowercase letters and marks, with each run of other characters collapsed
    to one space. `distinct` has one row of code points per unique n-gram, `ids` maps each character
    to its row, and `bounds` holds the text offsets. Each text is left-padded with the n - 1 code
    points in `context`. For a single text, `next_context` is the context for its next chunk.
    """

    def __init__(self, texts: pa.Array, context: Sequence[int]):
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(
            np.array([len(text) for text in strings], np.int64)
        )
        alphabet = np.flatnonzero(np.bincount(code_points)).tolist()
        normalization_map, is_letter = np.zeros(
            (2, max(alphabet, default=0) + 1), "<u4"
        )
        normalization_map[alphabet] = [
            _normalize_code_point(code_point) for code_point in alphabet
        ]
        is_letter[alphabet] = [chr(code_point).isalpha() for code_point in alphabet]
        self.has_letter = (
            reduce_runs(is_letter[code_points], offsets, np.uint32, np.maximum) > 0
        )

        code_points = normalization_map[code_points]
        after_space = np.concatenate([[True], code_points == _SPACE_CODE_POINT])
        after_space[offsets] = context[-1] in (_START_CODE_POINT, _SPACE_CODE_POINT)
        drop_idx = np.flatnonzero((code_points == _SPACE_CODE_POINT) & after_space[:-1])
        code_points = np.delete(code_points, drop_idx)
        self.bounds = offsets - drop_idx.searchsorted(offsets)

        columns = [code_points]
        text_starts = self.bounds[self.bounds < len(code_points)]
        for context_code_point in reversed(context):
            columns.insert(0, np.roll(columns[0], 1))
            columns[0][text_starts] = context_code_point
        self.next_context = [*context, *code_points[-len(context) :]][-len(context) :]
        self.ids, unique_idx = factorize_keys(chain_hash(columns, len(code_points)))
        self.distinct = np.column_stack([column[unique_idx] for column in columns])

    def spelled(self, ids: np.ndarray | slice = slice(None)) -> pa.Array:
        """Decode the distinct n-grams selected by `ids` (all by default) to strings."""
        code_points = self.distinct[ids]
        return pa.array(
            code_points.view(f"<U{code_points.shape[1]}").ravel(), pa.string()
        )

    def counted(self, mask: np.ndarray) -> pa.Array:
        """Return per-text (gram, count) lists for the rows of `distinct` selected by `mask`."""
        positions = np.flatnonzero(mask[self.ids])
        stride = max(len(self.distinct), 1)
        keys = (self.bounds.searchsorted(positions, "right") - 1) * stride + self.ids[
            positions
        ]
        keys, counts = np.unique(keys, return_counts=True)
        items = pa.StructArray.from_arrays(
            [self.spelled(keys % stride), counts], ["gram", "count"]
        )
        offsets = keys.searchsorted(np.arange(len(self.bounds)) * stride)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), items)


def _iter_ngram_chunks(texts: pa.Array, order: int) -> Iterator[NGrams]:
    """Yield the n-grams of a slice, splitting a single long text into chunks."""
    context = [_START_CODE_POINT] * (order - 1)
    for chunk in iter_text_chunks(texts):
        ngrams = NGrams(chunk, context)
        context = ngrams.next_context
        yield ngrams


def count_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Count the n-grams in `text` per `label`, returning `label`, `gram` and `count`."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(
            ["label", "gram"], use_threads=False
        )
        return grouped.aggregate([("count", "sum")]).to_batches()

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for label in batch["label"].unique():
                slices = iter_text_slices(
                    [batch.filter(pc.equal(batch["label"], label))]
                )
                for ngrams in (
                    chunk
                    for rows in slices
                    for chunk in _iter_ngram_chunks(rows["text"], order)
                ):
                    ngram_strings = ngrams.spelled()
                    columns = [
                        pa.repeat(label, len(ngram_strings)),
                        ngram_strings,
                        np.bincount(ngrams.ids),
                    ]
                    buffer.append(pa.table(columns, ["label", "gram", "count"]))
                    if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                        yield from merge_counts(buffer)
                        buffer = []
        yield from merge_counts(buffer) if buffer else ()

    partial_counts_df = df.mapInArrow(
        count_partition, StructType.fromDDL("label string, gram string, count_sum long")
    )
    return partial_counts_df.groupBy("label", "gram").agg(
        F.sum("count_sum").alias("count")
    )


class LookupKeys:
    """Sorted, deduplicated hashes of code point rows, for a single-pass lookup in each model."""

    def __init__(self, code_points: np.ndarray):
        self.hashes, self.places = np.unique(
            chain_hash(code_points.T, len(code_points)), return_inverse=True
        )

    def look_up(
        self, sorted_hashes: np.ndarray, values: np.ndarray, default: float
    ) -> np.ndarray:
        """Return each row's value, or `default` if its hash is not in `sorted_hashes`."""
        idx = sorted_hashes.searchsorted(self.hashes) % len(sorted_hashes)
        return np.where(sorted_hashes[idx] == self.hashes, values[idx], default)[
            self.places
        ]


def build_suffix_keys(ngrams: np.ndarray) -> list[tuple[LookupKeys, LookupKeys]]:
    """Build (suffix, context) lookup keys from rows of code points, for suffix lengths 1 to n."""
    starts = reversed(range(ngrams.shape[1]))
    return [
        (LookupKeys(ngrams[:, start:]), LookupKeys(ngrams[:, start:-1]))
        for start in starts
    ]


class CharacterModel(NamedTuple):
    """Discounted n-gram probabilities (`shares`) and per-context backoff weights (`rests`)."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rests: np.ndarray

    def probabilities(
        self, suffix_keys: list[tuple[LookupKeys, LookupKeys]]
    ) -> np.ndarray:
        """Return the probability of each n-gram's last character, given `build_suffix_keys` output."""
        probs = 1 / _ALPHABET_SIZE
        for ngram_keys, context_keys in suffix_keys:
            discounted_probs = ngram_keys.look_up(self.grams, self.shares, 0.0)
            probs = (
                discounted_probs
                + context_keys.look_up(self.contexts, self.rests, 1.0) * probs
            )
        return probs


def _build_character_model(entries: pa.Table) -> CharacterModel:
    lengths = pc.utf8_length(entries["gram"]).to_numpy()
    parts = []
    for length in np.unique(lengths):
        rows = entries.filter(lengths == length)
        code_points = (
            rows["gram"]
            .to_numpy()
            .astype(f"<U{length}")
            .view("<u4")
            .reshape(-1, length)
            .T
        )
        hashes = chain_hash(code_points, len(rows)), chain_hash(
            code_points[:-1], len(rows)
        )
        parts.append((*hashes, rows["share"].to_numpy()))
    ngram_hashes, context_hashes, discounted_probs = map(np.concatenate, zip(*parts))
    sort_idx = ngram_hashes.argsort()
    context_hashes, context_idx = np.unique(
        context_hashes[sort_idx], return_inverse=True
    )
    backoff_weights = 1 - np.bincount(context_idx, discounted_probs[sort_idx])
    return CharacterModel(
        ngram_hashes[sort_idx],
        discounted_probs[sort_idx],
        context_hashes,
        backoff_weights,
    )


def _score_ngrams(
    ngrams: NGrams, models: list[CharacterModel], is_complete: bool
) -> tuple:
    """Compute the `_SCORES_SCHEMA` columns, deferring unknown contexts unless `is_complete`."""
    suffix_keys = build_suffix_keys(ngrams.distinct)
    is_deferred = np.full(len(ngrams.distinct), not is_complete)
    for model in () if is_complete else models:
        is_deferred &= np.isnan(
            suffix_keys[-1][1].look_up(model.contexts, model.rests, np.nan)
        )
    bits = np.empty((len(ngrams.has_letter), len(models)))
    for model_idx, model in enumerate(models):
        surprisal = np.where(is_deferred, 0, -np.log2(model.probabilities(suffix_keys)))
        bits[:, model_idx] = reduce_runs(surprisal[ngrams.ids], ngrams.bounds, float)
    return np.diff(ngrams.bounds), ngrams.has_letter, bits, ngrams.counted(is_deferred)


def _collect_label_map(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Aggregate to one row per key, with a map from label to value."""
    pairs = F.collect_list(F.struct("label", value_col))
    return materialize_as_parquet(
        df.groupBy(key_col).agg(F.map_from_entries(pairs).alias(value_col))
    )


def _interpolate_probability(label: Column, lower: Column) -> Column:
    discounted_prob, backoff_weight = (
        F.try_element_at(name, label) for name in ("share", "rest")
    )
    return (
        F.coalesce(discounted_prob, F.lit(0.0))
        + F.coalesce(backoff_weight, F.lit(1.0)) * lower
    )


@dataclass(frozen=True)
class Models:
    """In-memory models by label (`held`), plus the full n-gram table (`stored`) if they are partial."""

    order: int
    held: dict[str, CharacterModel]
    stored: DataFrame | None

    def under(self, prefix: str) -> "Models":
        """Return the models whose labels start with `prefix`, with the prefix stripped."""
        labels = [label for label in self.held if label.startswith(prefix)]
        models = {label.removeprefix(prefix): self.held[label] for label in labels}
        if self.stored is None or not models:
            return Models(self.order, models, None)
        stored_df = self.stored.filter(F.col("label").startswith(prefix))
        stripped_label = F.substr("label", F.lit(len(prefix) + 1))
        return Models(self.order, models, stored_df.withColumn("label", stripped_label))

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `letters`, `has_letter` and `bits` (total surprisal per model)."""
        order = self.order
        is_complete = self.stored is None
        broadcast_models = df.sparkSession.sparkContext.broadcast(
            list(map(tuple, self.held.values()))
        )

        def score_texts(texts: pa.Array) -> list:
            models = [CharacterModel(*arrays) for arrays in broadcast_models.value]
            chunk_scores = (
                _score_ngrams(ngrams, models, is_complete)
                for ngrams in _iter_ngram_chunks(texts, order)
            )
            letters, has_letter, bits, deferred_chunks = zip(*chunk_scores)
            offsets = sum(chunk.offsets.to_numpy() for chunk in deferred_chunks)
            deferred = pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(deferred_chunks).flatten()
            )
            return [
                sum(letters),
                np.any(has_letter, axis=0),
                sum(bits).tolist(),
                deferred,
            ]

        scored_df = map_texts(df, score_texts, _SCORES_SCHEMA, _SLICE_BYTES)
        return (
            scored_df.drop("deferred") if is_complete else self._add_deferred(scored_df)
        )

    def _add_deferred(self, scored_df: DataFrame) -> DataFrame:
        # Materialize so that the generated row ids stay stable across task retries.
        scored_df = materialize_as_parquet(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )
        deferred_df = scored_df.select("row", F.inline("deferred"))
        probs_df = materialize_as_parquet(
            self._stored_probabilities(
                materialize_as_parquet(deferred_df.select("gram").distinct())
            )
        )
        bits = (
            -F.col("count") * F.log2(F.get("chances", i)) for i in range(len(self.held))
        )
        bit_sums = F.array(*map(F.sum, bits)).alias("more")
        deferred_bits_df = (
            join_large(deferred_df, probs_df, ["gram"]).groupBy("row").agg(bit_sums)
        )
        total_bits = F.coalesce(F.zip_with("bits", "more", lambda a, b: a + b), "bits")
        joined_df = join_large(
            scored_df.drop("deferred"), deferred_bits_df, ["row"], "left"
        )
        return joined_df.withColumn("bits", total_bits).drop("row", "more")

    def _stored_probabilities(self, ngrams_df: DataFrame) -> DataFrame:
        """Return each `gram` with its last character's probability under each model as `chances`.

        Interpolation runs over the distinct suffixes of one length at a time, which limits skew:
        no join key has more rows than the alphabet size.
        """
        backoff_weight = (1 - F.sum("share")).alias("rest")
        backoff_df = _collect_label_map(
            self.stored.groupBy("label", "context").agg(backoff_weight),
            "context",
            "rest",
        )
        discounted_df = _collect_label_map(self.stored, "gram", "share")
        interpolated_probs = F.zip_with(
            F.lit(list(self.held)), "lower", _interpolate_probability
        ).alias("chances")
        probs_df = None
        for length in range(1, self.order + 1):
            suffixes_df = ngrams_df.selectExpr(
                f"right(gram, {length}) AS gram"
            ).distinct()
            suffixes_df = suffixes_df.selectExpr(
                "gram", _CONTEXT_EXPR, "substr(gram, 2) AS shorter"
            )
            suffixes_df = join_large(
                suffixes_df,
                discounted_df.filter(F.length("gram") == length),
                ["gram"],
                "left",
            )
            contexts_df = backoff_df.filter(F.length("context") == length - 1)
            suffixes_df = join_large(suffixes_df, contexts_df, ["context"], "left")
            if probs_df is None:
                suffixes_df = suffixes_df.withColumn(
                    "lower", F.lit([1 / _ALPHABET_SIZE] * len(self.held))
                )
            else:
                suffixes_df = join_large(
                    suffixes_df, probs_df.toDF("shorter", "lower"), ["shorter"]
                )
            probs_df = suffixes_df.select("gram", interpolated_probs)
        return probs_df


def _filter_frequent_contexts(
    entries_df: DataFrame, counts_df: DataFrame, max_grams: int
) -> DataFrame:
    """Keep all entries for the most frequent contexts, up to `max_grams` entries in total.

    A context is at least as frequent as any longer context that ends with it, so every retained
    context also retains its full backoff chain.
    """
    contexts_expr = "transform(sequence(1, length(gram)), at -> substr(gram, at, length(gram) - at))"
    by_context = counts_df.selectExpr(
        f"explode({contexts_expr}) AS context", "count"
    ).groupBy("context")
    entry_freqs_df = materialize_as_parquet(
        join_lookup(entries_df, by_context.agg(F.sum("count").alias("uses")), "context")
    )
    # The unpartitioned window is small: distinct frequencies grow with the square root of corpus size.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("uses")))
    histogram_df = (
        entry_freqs_df.groupBy("uses")
        .count()
        .withColumn("fits", cumulative_count <= max_grams)
    )
    min_frequency = histogram_df.filter("fits").agg(F.min("uses")).first()[0]
    if min_frequency is None:
        raise ValueError(
            f"{max_grams} n-grams don't even hold the models' single characters"
        )
    return entry_freqs_df.filter(F.col("uses") >= min_frequency)


def fit_models(counts_df: DataFrame, order: int, max_grams: int) -> Models:
    """Fit one model per label from the output of `count_ngrams`.

    At most `max_grams` n-grams, across all labels and orders, are kept in memory. The limit controls
    how much is broadcast versus joined and does not affect scores.
    """
    suffixes = F.expr(
        f"explode(transform(sequence(1, {order - 1}), at -> substr(gram, at)))"
    )
    continuation_counts_df = (
        counts_df.select("label", suffixes.alias("longer"))
        .distinct()
        .groupBy("label", F.expr("substr(longer, 2)").alias("gram"))
        .count()
    )
    # Window partitions are bounded: a context has at most one n-gram per letter of the alphabet.
    context_total = F.sum("count").over(Window.partitionBy("label", "context"))
    discounted_prob = ((F.col("count") - DISCOUNT) / context_total).alias("share")
    ngrams_df = counts_df.union(continuation_counts_df).selectExpr("*", _CONTEXT_EXPR)
    entries_df = materialize_as_parquet(
        ngrams_df.select("label", "gram", "context", discounted_prob)
    )
    is_complete = entries_df.count() <= max_grams
    in_memory_df = (
        entries_df
        if is_complete
        else _filter_frequent_contexts(entries_df, counts_df, max_grams)
    )
    table = in_memory_df.select("label", "gram", "share").toArrow()
    labels = sorted(table["label"].unique().to_pylist())
    models = {
        label: _build_character_model(table.filter(pc.field("label") == label))
        for label in labels
    }
    return Models(order, models, None if is_complete else entries_df)
