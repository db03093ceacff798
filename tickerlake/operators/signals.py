"""Buy signal generation and classification metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.signals import buy_signal, share
from tickerlake.operators.days import get_day_block
from tickerlake.operators.features import with_predictors
from tickerlake.operators.forecasts import get_latest_outputs
from tickerlake.operators.joins import join_large
from tickerlake.schemas import BAR_KEY
from tickerlake.settings import SIGNAL_THRESHOLD

_OUTCOME_KNOWN = "close_price IS NOT NULL AND next_close IS NOT NULL"


def with_predictions(scores: DataFrame, cutoff: float | None) -> DataFrame:
    """Add `prediction` by thresholding `prob_up` at `cutoff`."""
    return scores.withColumn("prediction", buy_signal("prob_up", cutoff))


def get_current_scores(
    stored_scores: DataFrame, cutoff: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Return the latest run's score, if finite, and prediction per ticker, day and model version."""
    return with_predictions(
        get_latest_outputs(stored_scores, ["model_version"], "prob_up").drop("run_id"),
        cutoff,
    )


def join_known_outcomes(scores: DataFrame, labeled_bars: DataFrame) -> DataFrame:
    """Join scores to their outcomes as `target`, dropping scores whose outcome is unknown."""
    outcomes = labeled_bars.filter(_OUTCOME_KNOWN).select(*BAR_KEY, "target")
    return join_large(scores, outcomes, BAR_KEY)


def join_scores_to_bars(
    scores: DataFrame, labeled_bars: DataFrame, value_col: str = "target"
) -> DataFrame:
    """Left-join scores to each bar's `value_col` within each ticker and version's scored range."""
    date_ranges = scores.groupBy("ticker", "model_version").agg(
        F.min("bar_date").alias("first_date"), F.max("bar_date").alias("last_date")
    )
    # Bin the range join by day block so a bar matches only nearby ranges, not all of its ticker's.
    blocks = F.explode(
        F.sequence(get_day_block("first_date"), get_day_block("last_date"))
    )
    bars_in_range = (
        labeled_bars.withColumn("block", get_day_block())
        .join(date_ranges.withColumn("block", blocks), ["ticker", "block"])
        .filter("bar_date BETWEEN first_date AND last_date")
    )
    join_keys = [*BAR_KEY, "model_version"]
    scored_df = join_large(bars_in_range, scores, join_keys, "left")
    return scored_df.select(*join_keys, value_col, "prob_up", "prediction")


def build_momentum_signals(
    labeled_bars: DataFrame, period: int = 5, cutoff: float = SIGNAL_THRESHOLD
) -> DataFrame:
    """Build signals using the fraction of rises in the last `period` price moves as `prob_up`."""
    trends = with_predictors(labeled_bars, [period], volume=False)
    scored_df = trends.selectExpr(
        *labeled_bars.columns, f"trend_{period} / {period} AS prob_up"
    )
    return with_predictions(
        scored_df.filter(f"prob_up IS NOT NULL AND {_OUTCOME_KNOWN}"), cutoff
    )


def compute_classification_metrics(signals: DataFrame, *keys: str) -> DataFrame:
    """Compute prediction counts, precision, hit rate and class base rates, grouped by `keys`."""
    counts = signals.groupBy(*keys).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(prediction = 1) AS predicted_up"),
        F.expr("count_if(prediction = 0) AS predicted_down"),
        F.expr("count_if(prediction = 1 AND target = 1) AS true_up"),
        F.expr("count_if(prediction = 1 AND target = 0) AS false_up"),
        F.expr("count_if(prediction = target) AS hits"),
        F.expr("count_if(target = 1) AS rises"),
    )
    return counts.withColumns(
        {
            "up_precision": share("true_up", "predicted_up"),
            "hit_rate": share("hits", "n"),
            "base_rate": share("rises", "n"),
            "no_rise_rate": share("n - rises", "n"),
        }
    )


def count_classes(signals: DataFrame, column: str, *keys: str) -> DataFrame:
    """Return the count `n` and fraction `<column>_share` of each class in `column`, per `keys`."""
    counts = signals.groupBy(*keys, column).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    return counts.withColumn(f"{column}_share", F.col("n") / total)


def sweep_cutoffs(
    signals: DataFrame, cutoff_pcts: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Compute signal counts, precision and recall per model version at each cutoff.

    Signals are pre-aggregated by the highest cutoff they reach, so only those few counts are
    replicated for every cutoff.
    """
    when_clauses = (
        f"WHEN prob_up >= {p / 100}D THEN {p}"
        for p in sorted(cutoff_pcts, reverse=True)
    )
    meets_cutoff = "reached >= cutoff_pct"
    return (
        signals.groupBy(
            "model_version", F.expr(f"CASE {' '.join(when_clauses)} END AS reached")
        )
        .agg(F.expr("count(*) AS n"), F.expr("sum(target) AS rises"))
        .withColumn(
            "cutoff_pct", F.expr(f"explode(array({', '.join(map(str, cutoff_pcts))}))")
        )
        .groupBy("model_version", "cutoff_pct")
        .agg(
            F.expr(f"sum(if({meets_cutoff}, n, 0)) AS predicted_up"),
            F.expr(f"sum(if({meets_cutoff}, rises, 0)) AS true_up"),
            F.expr("sum(rises) AS all_rises"),
        )
        .withColumns(
            {
                "up_precision": share("true_up", "predicted_up"),
                "up_recall": share("true_up", "all_rises"),
            }
        )
        .drop("all_rises")
    )
