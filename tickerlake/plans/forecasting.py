"""Jobs that forecast closing prices with linear regression, random forests and ARIMA."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.models.arima import Arima
from tickerlake.models.base import Regressor
from tickerlake.models.forest import RandomForest
from tickerlake.operators import features, forecasts, trends
from tickerlake.operators.bars import current_bars, known_closes, ordered_bars
from tickerlake.operators.per_ticker import (
    TickerModel,
    apply_per_ticker,
    forecast_closes,
)
from tickerlake.operators.pooled import predict_with_pooled_forest
from tickerlake.operators.splits import split_by_date
from tickerlake.operators.universe import get_index_bars, build_modeling_set
from tickerlake.reporting import log
from tickerlake.schemas import BAR_KEY, MODEL_KEY, PRICES_AND_VOLUME
from tickerlake.session import materialize_as_parquet
from tickerlake.settings import (
    ARIMA_MODEL,
    FIRST_MODEL_VERSION,
    FOREST_MODEL,
    LINEAR_MODEL,
    SECOND_MODEL_VERSION,
    SHORT_WINDOW_SIZES,
    Period,
    Study,
)
from tickerlake.sources.files import FileSystemClient
from tickerlake.sources.inputs import read_price_history
from tickerlake.sources.warehouse import Warehouse

PRICE_FOREST = RandomForest(trees=200, seed=1)
PRICE_FEATURES = [
    "open_price",
    "high_price",
    "low_price",
    "volume",
    *features.CALENDAR_PARTS,
]


def _build_trend_forecasts(
    history: DataFrame,
    study: Study,
    periods_by_version: dict[str, Period],
    horizon: Period,
) -> DataFrame:
    training_range = Period(
        min(period.start for period in periods_by_version.values()), horizon.start
    )
    fitted_trends = trends.fit_trends(
        known_closes(build_modeling_set(history, training_range, study.rule)),
        periods_by_version,
    )
    horizon_closes = known_closes(current_bars(history.where(horizon.condition)))
    return trends.forecast_trends(fitted_trends, horizon_closes)


def _with_model_metadata(results: DataFrame, model_name: str) -> DataFrame:
    return results.withColumns(
        {"model_version": F.lit(SECOND_MODEL_VERSION), "model_name": F.lit(model_name)}
    )


def _read_complete_bars(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read eligible tickers' bars from the training start onward, dropping null OHLCV rows."""
    bars = build_modeling_set(
        read_price_history(spark, data_dir), study.training.onward, study.rule
    )
    return bars.select(*BAR_KEY, *PRICES_AND_VOLUME).dropna()


def _run_forest_model(bars: DataFrame, study: Study, model: Regressor) -> DataFrame:
    split_df = features.with_calendar_parts(split_by_date(bars, study.training))
    return _with_model_metadata(
        forecast_closes(split_df, model, PRICE_FEATURES), FOREST_MODEL
    )


def _run_linear_and_forest_models(
    bars: DataFrame, study: Study, model: Regressor
) -> DataFrame:
    """Run the linear and random forest models on the same train/test split."""
    closes = known_closes(bars)
    fitted_trends = trends.fit_trends(closes, {SECOND_MODEL_VERSION: study.training})
    linear_results = trends.forecast_trends(
        fitted_trends, closes.where(study.testing.condition)
    )
    forest_results = _run_forest_model(bars, study, model)
    return forest_results.unionByName(
        linear_results.withColumn("status", F.lit("ok")), allowMissingColumns=True
    )


def _write_forecasts_and_failures(
    results: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Save a run's forecasts and failures to their tables in one write and return the forecasts."""
    spark = warehouse.spark
    output_dir = warehouse.new_folder("fits")
    table = warehouse.table("predicted_prices")
    version = table.version()
    run_df = results.withColumn("run_id", F.lit(version + 1))
    run_df.hint("rebalance", "status").write.partitionBy("status").parquet(output_dir)
    partition_dirs = FileSystemClient(spark, output_dir).names(output_dir)
    table.adopt(
        [f"{output_dir}/status=ok"] if "status=ok" in partition_dirs else [], version
    )
    log.info("stored run %d in %s", version + 1, table.path)
    if "status=error" in partition_dirs:
        warehouse.table("failed_fits").adopt([f"{output_dir}/status=error"])
        log.warning("some tickers could not be fitted; see the table failed_fits")
    written_df = spark.read.schema(results.schema).parquet(output_dir)
    return written_df.where("status = 'ok'").drop("status", "input_bars", "error_text")


def linear_forecast_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Fit a linear trend per eligible ticker on nine months of 2023 and forecast the later bars.

    The trend is a least-squares regression of close on calendar day, deliberately kept simple as
    a baseline for other models. Forecasts are appended to `predicted_prices`.
    """
    history = read_price_history(spark, data_dir)
    predictions = _build_trend_forecasts(
        history, study, {SECOND_MODEL_VERSION: study.training}, study.testing
    )
    return Warehouse(spark, out_dir).table("predicted_prices").append_run(predictions)


def linear_forecast_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Forecast 2024 per eligible ticker using a long and a short training window, and store both.

    Version 1.1.1 is trained on 2010 through 2023, and version 1.1.2 on 2023 only.
    """
    history = read_price_history(spark, data_dir)
    predictions = _build_trend_forecasts(
        history, study, study.trend_versions, study.forecast_year
    )
    appended_df = (
        Warehouse(spark, out_dir).table("predicted_prices").append_run(predictions)
    )
    return appended_df.select(
        *BAR_KEY, "model_version", "predicted_price", "model_name"
    )


def linear_trend_evaluation(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return each ticker's fitted trend with its out-of-sample error and R-squared.

    R-squared is negative when the trend performs worse than the mean of the test closes.
    """
    history = read_price_history(spark, data_dir).where(study.training.onward.condition)
    closes = known_closes(ordered_bars(history))
    return trends.evaluate_trends(closes, study.training, study.testing)


def training_window_comparison(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Compare the long and short training windows on each eligible ticker's 2024 closes.

    Selects the version with the lower mean squared error, preferring the long window on a tie.
    """
    long_window, short_window = study.trend_versions.values()
    period = Period(min(long_window.start, short_window.start), study.forecast_year.end)
    bars = build_modeling_set(read_price_history(spark, data_dir), period, study.rule)
    metrics = trends.compare_trends(
        known_closes(bars), long_window, short_window, study.forecast_year
    )
    better_version = F.when(
        F.expr("mse_short < mse_long"), SECOND_MODEL_VERSION
    ).otherwise(FIRST_MODEL_VERSION)
    return metrics.withColumn("better_version", better_version)


def linear_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each ticker's trend year by year, with one-year and expanding training windows."""
    return trends.backtest_trends(
        known_closes(ordered_bars(read_price_history(spark, data_dir)))
    )


def strict_slope(bars: pd.DataFrame) -> pd.DataFrame:
    """Fit a ticker's slope in price per day. Raise `ValueError` on empty input or null closes."""
    if bars.empty:
        raise ValueError("no bars to train on")
    if bars["close_price"].isna().any():
        raise ValueError("a training bar has no close")
    days = np.array([day.toordinal() for day in bars["bar_date"]], float)
    days -= days.mean()
    price_deltas = bars["close_price"].to_numpy() - bars["close_price"].iloc[0]
    return pd.DataFrame(
        {"slope": [days @ price_deltas / (days @ days) if price_deltas.any() else 0.0]}
    )


def per_ticker_fit_with_failures(
    spark: SparkSession,
    data_dir: str,
    model: TickerModel = strict_slope,
    schema: str = "slope double",
    study: Study = Study(),
) -> DataFrame:
    """Apply a custom model to each ticker's training bars, emitting an error row per failure.

    `model` takes one ticker's bars, sorted by date, and returns a DataFrame matching `schema`.
    """
    history = read_price_history(spark, data_dir)
    bars = current_bars(history.where(study.training.condition))
    results = apply_per_ticker(
        bars.select(*BAR_KEY, *PRICES_AND_VOLUME), model, schema, history
    )
    return results.withColumnRenamed("input_bars", "train_bars")


def forest_price_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: Regressor = PRICE_FOREST,
    study: Study = Study(),
) -> DataFrame:
    """Fit a random forest per eligible ticker on nine months of 2023 and predict later closes.

    The features are the same day's open, high, low, volume and date parts. The model can't
    extrapolate beyond the range of its training closes. Forecasts are written to
    `predicted_prices`, and tickers that fail to fit to `failed_fits`.
    """
    results = _run_forest_model(
        _read_complete_bars(spark, data_dir, study), study, model
    )
    return _write_forecasts_and_failures(results, Warehouse(spark, out_dir))


def forest_index_rolling_forecast(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Predict the index close with a random forest that also uses short-window rolling features."""
    bars = get_index_bars(read_price_history(spark, data_dir), study.modeling)
    examples = features.build_rolling_examples(bars, SHORT_WINDOW_SIZES)
    split_df = features.with_calendar_parts(split_by_date(examples, study.training))
    feature_cols = [*PRICE_FEATURES, *features.get_predictor_names(SHORT_WINDOW_SIZES)]
    predictions = predict_with_pooled_forest(
        split_df, PRICE_FOREST, feature_cols, "close_price", "predicted_price"
    )
    return predictions.drop("ticker")


def price_model_comparison(
    spark: SparkSession,
    data_dir: str,
    model: Regressor = PRICE_FOREST,
    study: Study = Study(),
) -> DataFrame:
    """Evaluate the linear and forest models per eligible ticker on the same train/test split.

    The forest uses the same day's open, high and low, while the linear model uses only the date.
    The comparison therefore measures the value of those features, not which model forecasts
    further ahead. A failed fit produces a row with `n` set to 0 and its `error_text`.
    """
    bars = materialize_as_parquet(_read_complete_bars(spark, data_dir, study))
    results = materialize_as_parquet(_run_linear_and_forest_models(bars, study, model))
    failed_fits = results.where("status = 'error'")
    failure_rows = failed_fits.selectExpr("ticker", *MODEL_KEY, "0L AS n", "error_text")
    metrics = forecasts.compute_error_metrics(results.where("status = 'ok'"))
    return metrics.unionByName(failure_rows, allowMissingColumns=True)


def forecast_runs_and_accuracy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[date] | None = None,
    run_id: int | None = None,
    model: Regressor = PRICE_FOREST,
    study: Study = Study(),
) -> DataFrame:
    """Run the linear and forest models per cutoff and check them against the 70% accuracy target.

    `cutoffs` defaults to the study's cutoff and the start of its forecast year. Each cutoff appends
    a run to `predicted_prices` and its failures to `failed_fits`. The latest stored run per ticker,
    date and model is evaluated, unless `run_id` is given. Pass empty `cutoffs` to evaluate without
    training. Only complete bars with a positive close are used.
    """
    warehouse = Warehouse(spark, out_dir)
    bars = materialize_as_parquet(
        _read_complete_bars(spark, data_dir, study).where("close_price > 0")
    )
    for cutoff in (
        (study.cutoff, study.forecast_year.start) if cutoffs is None else cutoffs
    ):
        run_study = replace(study, cutoff=cutoff)
        _write_forecasts_and_failures(
            _run_linear_and_forest_models(bars, run_study, model), warehouse
        )

    model_names = {"line": LINEAR_MODEL, "forest": FOREST_MODEL}
    run_filter = (F.col("model_version") == SECOND_MODEL_VERSION) & F.col(
        "model_name"
    ).isin(*model_names.values())
    if run_id is not None:
        run_filter &= F.col("run_id") == run_id
    latest_forecasts = forecasts.get_current_forecasts(
        warehouse.table("predicted_prices").read().where(run_filter)
    )
    pivot_exprs = (
        F.max(F.when(F.col("model_name") == name, F.col(metric))).alias(
            f"{prefix}_{metric}"
        )
        for prefix, name in model_names.items()
        for metric in ("accuracy", "meets_goal")
    )
    metrics = forecasts.compute_accuracy(
        forecasts.join_actuals(latest_forecasts, known_closes(bars))
    )
    return metrics.groupBy("ticker").agg(F.max("n").alias("n"), *pivot_exprs)


def _forecast_with_arima(bars: pd.DataFrame, start: date) -> pd.DataFrame:
    in_horizon = bars["bar_date"] >= start
    model = Arima.fit(
        bars["close_price"][~in_horizon & (bars["close_price"] > 0)].to_numpy()
    )
    median, lower, upper = model.forecast(in_horizon.sum())
    return bars[in_horizon].assign(
        predicted_price=median, lower_95=lower, upper_95=upper, arima_order=model.order
    )


def arima_price_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Forecast each eligible ticker's 2024 closes with ARIMA, including 95% prediction intervals.

    The order is selected per ticker from its closes for 2012 through 2023, so no 2024 data leaks
    into training. Each bar is one forecast step, even if its close is null. Forecasts are written
    to `predicted_prices`, and tickers that fail to fit to `failed_fits`.
    """
    horizon = study.forecast_year
    bars = build_modeling_set(
        read_price_history(spark, data_dir),
        Period(study.start, horizon.end),
        study.rule,
    )
    schema = (
        "bar_date date, close_price double, predicted_price double, "
        "lower_95 double, upper_95 double, arima_order string"
    )
    model = partial(_forecast_with_arima, start=horizon.start)
    results = apply_per_ticker(bars.select(*BAR_KEY, "close_price"), model, schema)
    return _write_forecasts_and_failures(
        _with_model_metadata(results, ARIMA_MODEL), Warehouse(spark, out_dir)
    )
