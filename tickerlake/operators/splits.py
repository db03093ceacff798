"""Per-ticker train/test splits, labeled in the `split_name` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.bars import ticker_date_window
from tickerlake.schemas import BAR_KEY
from tickerlake.settings import HOLDOUT_BARS, TRAINING_PERIOD, Period, WalkForward


def _get_split_label(is_training: Column) -> Column:
    return F.when(is_training, "train").otherwise("test")


def split_by_date(bars: DataFrame, train_period: Period = TRAINING_PERIOD) -> DataFrame:
    """Label bars in `train_period` as train and later bars as test. Earlier bars are dropped."""
    filtered_df = bars.filter(train_period.onward.condition)
    return filtered_df.withColumn(
        "split_name", _get_split_label(F.expr(train_period.condition))
    )


def with_days_since_start(split_df: DataFrame) -> DataFrame:
    """Add the calendar days since the ticker's first training bar; null if it has none."""
    train_start = F.expr(
        "min(if(split_name = 'train', bar_date, NULL)) OVER (PARTITION BY ticker)"
    )
    return split_df.withColumn("days_since_start", F.datediff("bar_date", train_start))


def split_holdout(bars: DataFrame, test_bars: int = HOLDOUT_BARS) -> DataFrame:
    """Hold out each ticker's last `test_bars` bars for testing and train on the rest."""
    is_training = F.lead("bar_date", test_bars).over(ticker_date_window()).isNotNull()
    return bars.withColumn("split_name", _get_split_label(is_training))


def _with_test_fold(bars: DataFrame, folds: WalkForward) -> DataFrame:
    """Add `test_fold`, the fold in which each bar is tested, or -1 for training-only bars."""
    numbered_df = bars.withColumn(
        "position", F.row_number().over(ticker_date_window()) - (folds.start + 1)
    )
    test_fold = F.expr(f"if(position < 0, -1, int(position DIV {folds.step}))")
    return numbered_df.withColumn("test_fold", test_fold).drop("position")


def assign_fold_tasks(bars: DataFrame, folds: WalkForward, per_task: int) -> DataFrame:
    """Add `test_fold` and replicate each bar to every `task` of `per_task` folds that uses it.

    Each fold trains on the bars with a lower `test_fold`. Tickers with no folds are dropped.
    """
    task_ids_expr = (
        f"sequence(greatest(test_fold, 0) DIV {per_task}, last_fold DIV {per_task})"
    )
    return (
        _with_test_fold(bars, folds)
        .withColumn("last_fold", F.max("test_fold").over(Window.partitionBy("ticker")))
        .filter("last_fold >= 0")
        .withColumn("task", F.explode(F.expr(task_ids_expr)))
        .drop("last_fold")
    )


def collect_fold_task_series(
    bars: DataFrame, folds: WalkForward, per_task: int
) -> DataFrame:
    """Like `assign_fold_tasks`, but return one row per ticker and `task`, listing its `folds`.

    Every other column becomes an array in date order. Bars are aggregated before any shuffle, so
    only a few rows per ticker are shuffled, and array positions take the place of row numbers.
    """
    field_names = ["bar_date", *(name for name in bars.columns if name not in BAR_KEY)]
    sorted_bars = F.sort_array(F.collect_list(F.struct(*field_names))).alias("bars")
    last_fold = f"int((size(bars) - {folds.start + 1}) DIV {folds.step})"
    fold_range_lambda = (
        f"first -> sequence(first, least(first + {per_task - 1}, {last_fold}))"
    )
    task_folds = F.expr(
        f"transform(sequence(0, {last_fold}, {per_task}), {fold_range_lambda})"
    )
    series_length = folds.start + (F.array_max("folds") + 1) * folds.step
    series_cols = (
        F.slice(F.col("bars")[name], 1, series_length).alias(name)
        for name in field_names
    )
    return (
        bars.groupBy("ticker")
        .agg(sorted_bars)
        .filter(F.size("bars") > folds.start)
        .select("*", F.posexplode(task_folds).alias("task", "folds"))
        .select("ticker", "task", "folds", *series_cols)
    )


def summarize_folds(bars: DataFrame, folds: WalkForward = WalkForward()) -> DataFrame:
    """Return the training and test row counts and date ranges for each ticker and fold."""
    fold_stats = (
        _with_test_fold(bars, folds)
        .groupBy("ticker", F.col("test_fold").alias("fold"))
        .agg(
            F.count("*").alias("test_rows"),
            F.min("bar_date").alias("test_start"),
            F.max("bar_date").alias("test_end"),
        )
    )
    prior_folds = (
        Window.partitionBy("ticker")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return fold_stats.select(
        "ticker",
        "fold",
        F.sum("test_rows").over(prior_folds).alias("train_rows"),
        "test_rows",
        F.min("test_start").over(prior_folds).alias("train_start"),
        F.max("test_end").over(prior_folds).alias("train_end"),
        "test_start",
        "test_end",
    ).filter("fold >= 0")
