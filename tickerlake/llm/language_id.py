"""Identify each text's language by choosing the character model with the lowest cross-entropy."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.kneser_ney import Models, count_ngrams, fit_models
from tickerlake.llm.tables import select_with_valid_id, sanitized_text
from tickerlake.session import materialize_as_parquet

UNDETERMINED = "und"

# Label prefixes for the n-gram counts: all texts of a language, its calibration split, and
# the remaining training split.
_ALL, _CALIBRATING, _OTHERS = "a", "c", "o"
_CALIBRATION_INTERVAL = 10
_TEMPERATURES = [2 ** (step / 2) for step in range(17)]


def _compute_cross_entropies(df: DataFrame, models: Models) -> DataFrame:
    """Replace `text` with `letters` and per-model bits per letter (null if it has no letters)."""
    entropies_expr = "if(has_letter AND size(bits) > 0, transform(bits, total -> total / letters), NULL)"
    scored_df = models.score(df).withColumn("entropies", F.expr(entropies_expr))
    best_idx = F.expr("int(array_position(entropies, array_min(entropies))) - 1")
    return scored_df.withColumns(
        {"cross_entropy": F.array_min("entropies"), "best": best_idx}
    )


def _softmax_probability(model_idx: Column, temperature: float) -> Column:
    """Return a model's softmax probability, scaling entropies by the square root of text length."""

    def softmax_weight(entropy: Column) -> Column:
        return F.pow(
            2, (F.col("cross_entropy") - entropy) * F.sqrt("letters") / temperature
        )

    normalizer = F.aggregate(
        "entropies", F.lit(0.0), lambda acc, entropy: acc + softmax_weight(entropy)
    )
    return softmax_weight(F.get("entropies", model_idx)) / normalizer


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models and their cross-entropy rejection thresholds (`limits`)."""

    models: Models
    limits: dict[str, float]
    temperature: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `lang_pred`, its probability `score`, `cross_entropy` and `rejected` for each row.

        Predictions use only the text, and ties are broken alphabetically. A text is rejected if its
        lowest cross-entropy exceeds that language's threshold. If the text is null or has no letters,
        or no language was trained, the row is labeled 'und', scored 0 and rejected. Duplicate rows
        each get a result.
        """
        scored_df = _compute_cross_entropies(
            select_with_valid_id(docs, sanitized_text()), self.models
        )
        languages = F.lit(list(self.models.held)).cast("array<string>")
        thresholds = F.lit([self.limits.get(lang, np.inf) for lang in self.models.held])
        exceeds_threshold = F.col("cross_entropy") > F.get(
            thresholds.cast("array<double>"), "best"
        )
        return scored_df.select(
            "doc_id",
            F.coalesce(F.get(languages, "best"), F.lit(UNDETERMINED)).alias(
                "lang_pred"
            ),
            F.coalesce(
                _softmax_probability(F.col("best"), self.temperature), F.lit(0.0)
            ).alias("score"),
            "cross_entropy",
            F.coalesce(exceeds_threshold, F.lit(True)).alias("rejected"),
        )


def _calibrate(
    holdout_df: DataFrame, models: Models, rejection_rate: float, min_margin: float
) -> tuple[dict[str, float], float]:
    """Fit per-language thresholds and the temperature that minimizes log loss on held-out texts."""
    languages = F.lit(list(models.held)).cast("array<string>")
    true_lang_pos = F.array_position(languages, F.col("lang")).cast("int")
    scored_df = _compute_cross_entropies(holdout_df, models).withColumn(
        "truth", true_lang_pos - 1
    )
    entropy_quantiles = F.percentile_approx(
        F.get("entropies", "truth"), [0.5, 1 - rejection_rate]
    )
    losses = (
        F.sum(-F.log(_softmax_probability(F.col("truth"), t) + 1e-9))
        for t in _TEMPERATURES
    )
    valid_df = scored_df.filter("truth >= 0 AND entropies IS NOT NULL")
    lang_stats = (
        valid_df.groupBy("lang").agg(entropy_quantiles, F.array(*losses)).collect()
    )
    thresholds = {
        lang: max(upper, median * (1 + min_margin))
        for lang, (median, upper), _ in lang_stats
    }
    total_losses = sum(
        (np.array(row[2]) for row in lang_stats), np.zeros(len(_TEMPERATURES))
    )
    return thresholds, _TEMPERATURES[total_losses.argmin()]


def train_identifier(
    docs: DataFrame,
    order: int = 4,
    rejection_rate: float = 0.002,
    min_margin: float = 0.5,
    max_grams: int = 4_000_000,
) -> LanguageIdentifier:
    """Train on the full `text` of every row with a non-null `lang`, including duplicate rows.

    No n-grams are pruned: at most `max_grams` (up to 32 bytes each) are broadcast, and the rest are
    joined. The temperature and thresholds are calibrated on a 10% holdout, scored by models trained
    on the other 90%. Each threshold rejects a fraction `rejection_rate` of its language's texts, but
    is never less than `1 + min_margin` times their median cross-entropy. A language with no holdout
    texts has no threshold and never rejects.
    """
    if order < 2:
        raise ValueError(
            "Kneser-Ney smoothing needs n-grams of at least two characters"
        )
    labeled_df = select_with_valid_id(docs, "lang", sanitized_text()).filter(
        "lang IS NOT NULL"
    )
    # Split on the text hash so that duplicates cannot leak between training and holdout.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_INTERVAL)) == 0
    label = F.concat(F.when(is_holdout, _CALIBRATING).otherwise(_OTHERS), "lang").alias(
        "label"
    )
    counts_df = materialize_as_parquet(
        count_ngrams(labeled_df.select(label, "text"), order)
    )

    merged_splits = counts_df.groupBy(
        F.overlay("label", F.lit(_ALL), 1).alias("label"), "gram"
    )
    combined_counts_df = counts_df.filter(F.col("label").startswith(_OTHERS)).union(
        merged_splits.agg(F.sum("count"))
    )
    models = fit_models(combined_counts_df, order, max_grams)
    holdout_df = labeled_df.filter(is_holdout).select("lang", "text")
    calibration = _calibrate(
        holdout_df, models.under(_OTHERS), rejection_rate, min_margin
    )
    return LanguageIdentifier(models.under(_ALL), *calibration)
