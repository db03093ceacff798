"""Run a user-supplied Python model in parallel per ticker, or per ticker and fold.

Inputs have one row per ticker and day, so group size is bounded by the date range. The built-in
`RandomForest` can be fitted entirely in the JVM, which produces the same predictions much faster.
"""

import copy
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.models.base import Classifier, Regressor
from tickerlake.models.forest import RandomForest
from tickerlake.models.forest_udf import forest_predictions
from tickerlake.operators.joins import join_lookup
from tickerlake.operators.signals import with_predictions
from tickerlake.operators.splits import collect_fold_task_series, assign_fold_tasks
from tickerlake.schemas import BAR_KEY
from tickerlake.session import estimate_shuffle_partitions
from tickerlake.settings import WalkForward

TickerModel = Callable[[pd.DataFrame], pd.DataFrame]

_TASKS_PER_CORE = 4
_FOLDS_PER_TASK = 4
# Each scoring task sorts its serialized forests; this many take about 50 MB.
_FORESTS_PER_TASK = 500


def _repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for work that is compute-heavy relative to its data size.

    The partition count is explicit because AQE would otherwise coalesce partitions by size alone.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` over a fixed number of partitions, for compute-heavy work on small data."""
    return _repartition_for_compute(df, *keys).groupBy(*keys)


def to_feature_matrix(
    table: pa.Table | pa.RecordBatch, columns: list[str]
) -> np.ndarray:
    """Convert the given columns to a float matrix of shape (rows, columns)."""
    return np.column_stack([table[name].to_numpy() for name in columns]).astype(float)


def _supports_jvm_fit(model: Classifier | Regressor) -> bool:
    """Check for exactly `RandomForest`, since a subclass may override fitting or prediction."""
    return type(model) is RandomForest


def _alias_features(features: list[str]) -> list[Column]:
    """Cast features to double and alias them `x0`, `x1`, etc. to avoid column name collisions."""
    return [
        F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(features)
    ]


def _collect_sorted_bars(
    split_order: Column, label: str, features: list[str]
) -> Column:
    """Collect rows into a `bars` array sorted by `split_order` and date, skipping null keys."""
    feature_cols = _alias_features(features)
    bar = F.struct(
        split_order.alias("part"),
        "bar_date",
        F.col(label).alias("label"),
        *feature_cols,
    )
    has_sort_keys = split_order.isNotNull() & F.isnotnull("bar_date")
    return F.sort_array(F.collect_list(F.when(has_sort_keys, bar))).alias("bars")


def _fit_and_predict_in_jvm(
    series_df: DataFrame, forest: RandomForest, features: list[str]
) -> DataFrame:
    """Fit a forest on each row's first `train_bars` bars and predict the remaining bars.

    Returns one row per test bar with `bar` and `predicted`. A failed fit produces a single row
    in which both are null.
    """
    labels = F.slice("bars.label", 1, "train_bars").cast("array<double>")
    feature_cols = [F.col(f"bars.x{i}") for i in range(len(features))]
    predictions = forest_predictions(
        series_df.sparkSession, forest, labels, feature_cols
    )
    test_bars = F.expr("slice(bars, train_bars + 1, size(bars) - train_bars)")
    # Keep the fit inside the generator so the optimizer can't copy it into a filter and run it twice.
    exploded = F.inline_outer(F.arrays_zip(test_bars, predictions))
    return series_df.select("*", exploded.alias("bar", "predicted"))


def apply_per_ticker(
    bars: DataFrame, model: TickerModel, schema: str, tickers: DataFrame | None = None
) -> DataFrame:
    """Apply `model` to each ticker's bars in date order and combine the results.

    The output has `ticker`, `status`, `input_bars`, the columns of `schema` and `error_text`. If
    the model raises or its output doesn't match `schema`, that ticker gets one row with status
    'error' and other tickers are unaffected. For a ticker that appears only in `tickers`, the
    model receives an empty DataFrame.
    """
    output_schema = to_arrow_schema(StructType.fromDDL(schema))
    if tickers is not None:
        bars = bars.unionByName(
            tickers.select("ticker").distinct(), allowMissingColumns=True
        )

    def run_model(group: pa.Table) -> pa.Table:
        series = group.filter(group["bar_date"].is_valid()).sort_by("bar_date")
        try:
            result, error = (
                pa.Table.from_pandas(model(series.to_pandas()), output_schema, False),
                None,
            )
        except MemoryError:
            # This is an executor failure rather than a per-ticker error, so let Spark retry the task.
            raise
        except Exception as exc:
            result, error = pa.Table.from_pylist([{}], output_schema), repr(exc)
        return pa.table(
            {
                "ticker": pa.repeat(group["ticker"][0], len(result)),
                "status": pa.repeat("error" if error else "ok", len(result)),
                "input_bars": pa.repeat(len(series), len(result)),
                **dict(zip(result.column_names, result.columns)),
                "error_text": pa.repeat(pa.scalar(error, pa.string()), len(result)),
            }
        )

    return repartition_and_group(bars, "ticker").applyInArrow(
        run_model,
        f"ticker string, status string, input_bars long, {schema}, error_text string",
    )


def forecast_closes(
    split_df: DataFrame, model: Regressor, features: list[str]
) -> DataFrame:
    """Fit a copy of the model on each ticker's training rows and predict its test close prices.

    Tickers without training rows are omitted. A failed fit produces an error row.
    """

    def forecast_ticker(bars: pd.DataFrame) -> pd.DataFrame:
        train, test = (bars[bars["split_name"] == name] for name in ("train", "test"))
        if train.empty or test.empty:
            return test[:0].assign(predicted_price=np.nan)
        estimator = copy.deepcopy(model)
        estimator.fit(train[features].to_numpy(float), train["close_price"].to_numpy())
        return test.assign(
            predicted_price=estimator.predict(test[features].to_numpy(float))
        )

    columns = dict.fromkeys([*BAR_KEY, "split_name", "close_price", *features])
    if _supports_jvm_fit(model):
        return _forecast_in_jvm(split_df.select(*columns), model, features)
    schema = "bar_date date, close_price double, predicted_price double"
    return apply_per_ticker(split_df.select(*columns), forecast_ticker, schema)


def _forecast_in_jvm(
    split_df: DataFrame, forest: RandomForest, features: list[str]
) -> DataFrame:
    """Forecast in the JVM, returning predictions and errors in the `apply_per_ticker` schema."""
    split_order = F.expr("CASE split_name WHEN 'train' THEN 0 WHEN 'test' THEN 1 END")
    series_df = repartition_and_group(split_df, "ticker").agg(
        _collect_sorted_bars(split_order, "close_price", features),
        F.expr(
            "int(count_if(split_name = 'train' AND bar_date IS NOT NULL)) AS train_bars"
        ),
        F.expr("count(bar_date) AS input_bars"),
    )
    eligible_df = series_df.where("train_bars > 0 AND train_bars < size(bars)")
    return _fit_and_predict_in_jvm(eligible_df, forest, features).selectExpr(
        "ticker",
        "if(bar IS NULL, 'error', 'ok') AS status",
        "input_bars",
        "bar.bar_date",
        "nanvl(double(bar.label), NULL) AS close_price",
        "nanvl(predicted, NULL) AS predicted_price",
        "if(bar IS NULL, 'the training closes are too large to be added up', NULL) AS error_text",
    )


def _predict_up_probabilities(
    model: Classifier, x_train: np.ndarray, y_train: np.ndarray, x_test: np.ndarray
) -> pa.Array:
    """Fit a copy of the model and return the probability of a price rise for each test row."""
    if not len(x_test) or y_train.min() == y_train.max():
        return pa.array(np.full(len(x_test), float(y_train.any())))
    estimator = copy.deepcopy(model)
    estimator.fit(x_train, y_train)
    return pa.array(estimator.predict_proba(x_test)[:, 1], pa.float64())


def classify_direction(
    split_df: DataFrame,
    model: Classifier,
    predictors: list[str],
    cutoff: float | None = None,
) -> DataFrame:
    """Fit a copy of the model on each ticker's training rows and score its test rows.

    Returns `target`, `prob_up` and `prediction` for the test rows. Tickers without training rows
    are omitted. If the training rows contain a single class, it is predicted with probability 1
    without calling the model, since many estimators reject such data. A failed fit fails the job.
    """
    passthrough_cols = [*BAR_KEY, "target"]

    def score_ticker(group: pa.Table) -> pa.Table:
        table = group.sort_by("bar_date")
        train_mask = pc.equal(table["split_name"], "train").to_numpy()
        test_mask = ~train_mask & train_mask.any()
        features = to_feature_matrix(table, predictors)
        targets = table["target"].to_numpy()
        prob_up = _predict_up_probabilities(
            model, features[train_mask], targets[train_mask], features[test_mask]
        )
        return (
            table.select(passthrough_cols)
            .filter(test_mask)
            .append_column("prob_up", prob_up)
        )

    columns = dict.fromkeys([*passthrough_cols, "split_name", *predictors])
    grouped = repartition_and_group(split_df.select(*columns), "ticker")
    if not _supports_jvm_fit(model):
        schema = "ticker string, bar_date date, target int, prob_up double"
        return with_predictions(grouped.applyInArrow(score_ticker, schema), cutoff)
    series_df = grouped.agg(
        _collect_sorted_bars(F.col("split_name") != "train", "target", predictors),
        F.expr(
            "int(count_if(split_name = 'train' AND bar_date IS NOT NULL)) AS train_bars"
        ),
    ).where("train_bars > 0 AND train_bars < size(bars)")
    scored_df = _fit_and_predict_in_jvm(series_df, model, predictors).selectExpr(
        "ticker", "bar.bar_date", "bar.label AS target", "predicted AS prob_up"
    )
    return with_predictions(scored_df, cutoff)


def backtest_direction(
    examples: DataFrame,
    model: Classifier,
    predictors: list[str],
    folds: WalkForward = WalkForward(),
    cutoff: float | None = None,
) -> DataFrame:
    """Run a walk-forward backtest on each ticker's labeled bars, refitting for every fold.

    Folds are batched into small groups that each share one copy of the ticker's bars, so even a
    single-ticker backtest runs in parallel. Single-class training data and failures are handled
    as in `classify_direction`, because skipping folds would make the results misleading.
    """
    if _supports_jvm_fit(model):
        return with_predictions(
            _backtest_in_jvm(examples, model, predictors, folds), cutoff
        )
    passthrough_cols = [*BAR_KEY, "fold", "target"]

    def score_folds(key: tuple, group: pa.Table) -> pa.Table:
        table = group.sort_by("bar_date")
        first_fold = key[1].as_py() * _FOLDS_PER_TASK
        results = []
        features = to_feature_matrix(table, predictors)
        targets = table["target"].to_numpy()
        fold_bounds = (
            table["fold"]
            .to_numpy()
            .searchsorted(range(first_fold, first_fold + _FOLDS_PER_TASK + 1))
        )
        for start, end in pairwise(fold_bounds):
            prob_up = _predict_up_probabilities(
                model, features[:start], targets[:start], features[start:end]
            )
            results.append(
                table.select(passthrough_cols)[start:end].append_column(
                    "prob_up", prob_up
                )
            )
        return pa.concat_tables(results)

    assigned_df = assign_fold_tasks(examples, folds, _FOLDS_PER_TASK).withColumnRenamed(
        "test_fold", "fold"
    )
    columns = dict.fromkeys([*passthrough_cols, "task", *predictors])
    grouped = repartition_and_group(assigned_df.select(*columns), "ticker", "task")
    schema = "ticker string, bar_date date, fold int, target int, prob_up double"
    return with_predictions(grouped.applyInArrow(score_folds, schema), cutoff)


def _backtest_in_jvm(
    examples: DataFrame, forest: RandomForest, predictors: list[str], folds: WalkForward
) -> DataFrame:
    """Backtest in the JVM, returning `fold`, `target` and `prob_up` for each test bar.

    Each fitting task holds only one series in memory at a time.
    """
    dated_df = examples.where("bar_date IS NOT NULL")
    bars = dated_df.select(
        *BAR_KEY, F.col("target").alias("label"), *_alias_features(predictors)
    )
    fold_length = F.col("train_bars") + folds.step
    sliced_cols = (
        F.slice(name, 1, fold_length).alias(name)
        for name in bars.columns
        if name != "ticker"
    )
    series_df = (
        _repartition_for_compute(
            collect_fold_task_series(bars, folds, _FOLDS_PER_TASK), "ticker", "task"
        )
        .withColumn("fold", F.explode("folds"))
        .withColumn("train_bars", folds.start + F.col("fold") * folds.step)
        .select(
            "ticker", "fold", "train_bars", F.arrays_zip(*sliced_cols).alias("bars")
        )
    )
    return _fit_and_predict_in_jvm(series_df, forest, predictors).selectExpr(
        "ticker", "bar.bar_date", "fold", "bar.label AS target", "predicted AS prob_up"
    )


def fit_direction_forests(
    examples: DataFrame, forest: RandomForest, predictors: list[str]
) -> DataFrame:
    """Fit one forest per ticker and return its training row count and serialized `forest`."""

    def fit_ticker(key: tuple, group: pa.Table) -> pa.Table:
        table = group.sort_by("bar_date")
        fitted_forest = copy.copy(forest).fit(
            to_feature_matrix(table, predictors), table["target"].to_numpy()
        )
        return pa.table(
            [[key[0]], [len(table)], [fitted_forest.to_bytes()]], schema.names
        )

    schema = StructType.fromDDL("ticker string, train_bars long, forest binary")
    train_df = examples.select(*BAR_KEY, "target", *predictors)
    return repartition_and_group(train_df, "ticker").applyInArrow(fit_ticker, schema)


def score_with_saved_forests(
    bars: DataFrame, forests: DataFrame, predictors: list[str]
) -> DataFrame:
    """Add `prob_up` from each ticker's saved `forest`; null if it or any predictor is missing."""

    def score_ticker(bar_table: pa.Table, forest_table: pa.Table) -> pa.Table:
        features = to_feature_matrix(bar_table, predictors)
        prob_up = np.full(len(bar_table), np.nan)
        valid_mask = ~np.isnan(features).any(axis=1)
        for forest_bytes in forest_table["forest"].to_pylist():
            prob_up[valid_mask] = RandomForest.from_bytes(forest_bytes).predict(
                features[valid_mask]
            )
        return bar_table.append_column("prob_up", pa.array(prob_up, from_pandas=True))

    tickers = bars.select("ticker").distinct()
    matched_forests = join_lookup(
        forests.select("ticker", "forest"), tickers, "ticker", "left_semi"
    )
    num_partitions = estimate_shuffle_partitions(forests, _FORESTS_PER_TASK)
    left, right = (
        df.repartition(num_partitions, "ticker").groupBy("ticker")
        for df in (bars, matched_forests)
    )
    schema = bars.withColumn("prob_up", F.lit(None).cast("double")).schema
    return left.cogroup(right).applyInArrow(score_ticker, schema)
