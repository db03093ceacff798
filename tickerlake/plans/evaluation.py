"""Jobs that evaluate stored price forecasts and direction probabilities."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import forecasts, signals
from tickerlake.operators.bars import (
    current_bars,
    filter_from_min_date,
    known_closes,
    ordered_bars,
    filter_positive_closes,
    filter_to_date_range,
)
from tickerlake.operators.features import with_labels
from tickerlake.operators.trading import compute_trading_returns
from tickerlake.schemas import BAR_KEY, MODEL_KEY
from tickerlake.settings import TARGET_ACCURACY
from tickerlake.sources.inputs import read_price_history, read_input
from tickerlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunSelection:
    """Selects the outputs to evaluate: those of earlier models, or this project's if `own` is set.

    The latest run per ticker, date and model is used, unless `run_id` selects a single run.
    """

    own: bool = False
    run_id: int | None = None

    def read(
        self, spark: SparkSession, data_dir: str, earlier: str, own: str
    ) -> DataFrame:
        """Read the selected runs from input `earlier` or warehouse table `own` in `data_dir`."""
        if self.own:
            df = Warehouse(spark, data_dir).table(own).read()
        else:
            df = read_input(spark, data_dir, earlier)
        return df if self.run_id is None else df.filter(F.col("run_id") == self.run_id)


def _read_forecasts_and_closes(
    spark: SparkSession, data_dir: str, runs: RunSelection
) -> list[DataFrame]:
    """Read the latest forecasts and the closing prices for the months they cover."""
    raw_forecasts = runs.read(spark, data_dir, "past_forecasts", "predicted_prices")
    history = filter_to_date_range(read_price_history(spark, data_dir), raw_forecasts)
    return [
        forecasts.get_current_forecasts(raw_forecasts),
        known_closes(current_bars(history)),
    ]


def _get_scores_with_predictions(raw_scores: DataFrame) -> DataFrame:
    """Return the latest scores with predictions, preserving any `prediction` a backtest stored."""
    if "prediction" not in raw_scores.columns:
        return signals.get_current_scores(raw_scores)
    latest_scores = forecasts.get_latest_outputs(
        raw_scores, ["model_version"], "prob_up"
    )
    return latest_scores.select(*BAR_KEY, "model_version", "prob_up", "prediction")


def _read_scores_and_bars(
    spark: SparkSession, data_dir: str, runs: RunSelection
) -> list[DataFrame]:
    """Read the latest scores and the bars from the first scored date onward."""
    raw_scores = runs.read(spark, data_dir, "direction_scores", "signals")
    history = filter_from_min_date(read_price_history(spark, data_dir), raw_scores)
    return [_get_scores_with_predictions(raw_scores), ordered_bars(history)]


def _read_labeled_signals(
    spark: SparkSession, data_dir: str, runs: RunSelection
) -> DataFrame:
    scores, bars = _read_scores_and_bars(spark, data_dir, runs)
    return signals.join_known_outcomes(scores, with_labels(bars))


def actual_vs_forecast(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Join stored forecasts to the actual closing prices for charting.

    Uses each model's latest run per date and drops forecasts for dates without a close.
    """
    return forecasts.join_actuals(*_read_forecasts_and_closes(spark, data_dir, runs))


def forecast_errors(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Compute the mean squared error and R-squared of stored forecasts per ticker and model."""
    return forecasts.compute_error_metrics(actual_vs_forecast(spark, data_dir, runs))


def forecast_accuracy_goal(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Check whether stored forecasts meet the 70% accuracy target per ticker and model.

    Accuracy is one minus the mean absolute percentage error (MAPE).
    """
    return forecasts.compute_accuracy(actual_vs_forecast(spark, data_dir, runs))


def best_model_per_ticker(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Select each ticker's best price model, evaluated on the dates that all of its models cover.

    Using common dates prevents a model from ranking first by skipping hard-to-predict ones. Ties
    are broken by model name and version.
    """
    return forecasts.select_best_models(
        *_read_forecasts_and_closes(spark, data_dir, runs)
    )


def forecast_table_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the forecast table by ticker, date and model, and fill in missing model names.

    The latest run is kept. If its price is not finite, the forecast is dropped rather than falling
    back to an older run.
    """
    table = Warehouse(spark, out_dir).copy_of(data_dir, "past_forecasts")
    version = table.version()
    deduplicated_df = table.replace(
        forecasts.get_current_forecasts(table.read()), version
    )
    return deduplicated_df.select(*BAR_KEY, *MODEL_KEY, "predicted_price", "run_id")


def model_outputs_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all stored price forecasts and direction scores into one table for reporting.

    Duplicates and reruns are kept. Columns missing from a source table are filled with nulls.
    """
    table_names = {"price": "past_forecasts", "direction": "direction_scores"}
    outputs = {
        kind: read_input(spark, data_dir, name) for kind, name in table_names.items()
    }
    output_cols = [
        "model_version",
        "model_name",
        "predicted_price",
        "prob_up",
        "run_id",
    ]
    return forecasts.union_outputs(outputs).select(
        "output_kind", *BAR_KEY, *output_cols
    )


def signals_from_scores(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Convert stored probabilities to buy signals and join them to the labeled bars.

    A probability of 0.6 or more is a buy signal. Unscored bars between a model version's first and
    last score are included with nulls.
    """
    scores, bars = _read_scores_and_bars(spark, data_dir, runs)
    return signals.join_scores_to_bars(scores, with_labels(bars))


def prediction_counts(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Count positive and negative predictions per ticker and model version."""
    scores = _get_scores_with_predictions(
        runs.read(spark, data_dir, "direction_scores", "signals")
    )
    counts = signals.count_classes(scores, "prediction", "ticker", "model_version")
    return counts.drop("prediction_share")


def target_shares(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Compute the target class distribution (base rate) over each model version's scored days."""
    return signals.count_classes(
        _read_labeled_signals(spark, data_dir, runs), "target", "model_version"
    )


def signal_precision(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Compute the precision of buy signals per ticker and model version.

    Only days with both a close and a next close are evaluated. Precision is 0 if there are no
    positive predictions.
    """
    metrics = signals.compute_classification_metrics(
        _read_labeled_signals(spark, data_dir, runs), "ticker", "model_version"
    )
    return metrics.select(
        "ticker", "model_version", "n", "true_up", "false_up", "up_precision"
    )


def signal_accuracy_goal(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Check whether direction signals meet the 70% accuracy target per ticker and model version."""
    metrics = signals.compute_classification_metrics(
        _read_labeled_signals(spark, data_dir, runs), "ticker", "model_version"
    )
    meets_goal = (F.col("hit_rate") >= TARGET_ACCURACY).alias("meets_goal")
    return metrics.select(
        "ticker", "model_version", "n", "hits", "hit_rate", meets_goal
    )


def signal_cutoff_sweep(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Compute each model version's signal count, precision and recall by probability threshold.

    Thresholds range from 5% to 95%, for comparison with the default of 60%.
    """
    return signals.sweep_cutoffs(_read_labeled_signals(spark, data_dir, runs))


def signal_trading_returns(
    spark: SparkSession, data_dir: str, runs: RunSelection = RunSelection()
) -> DataFrame:
    """Backtest each model version's buy signals against buy-and-hold, per ticker.

    Both strategies report their cumulative growth factor and their trough, the lowest ratio of
    value to running peak (one minus maximum drawdown). Bars without a positive close are skipped.
    """
    scores, bars = _read_scores_and_bars(spark, data_dir, runs)
    return compute_trading_returns(scores, filter_positive_closes(bars))
