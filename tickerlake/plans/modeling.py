"""Jobs that select, label, enrich and split the bars used to train the models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import features, splits, universe
from tickerlake.operators.bars import compute_daily_mean_closes, ordered_bars
from tickerlake.operators.directory import with_security_name
from tickerlake.operators.ranking import select_top_tickers
from tickerlake.reporting import log_summary
from tickerlake.schemas import BAR_KEY, MODEL_SET_EXPORT_DDL, PRICES_AND_VOLUME
from tickerlake.settings import Study
from tickerlake.sources.delimited import read_csv, write_csv
from tickerlake.sources.inputs import read_price_history, read_input
from tickerlake.sources.warehouse import Warehouse


def _read_modeling_bars(spark: SparkSession, data_dir: str, study: Study) -> DataFrame:
    """Read the modeling set without the corporate action columns, which no model uses."""
    bars = universe.build_modeling_set(
        read_price_history(spark, data_dir), study.modeling, study.rule
    )
    return bars.select(*BAR_KEY, *PRICES_AND_VOLUME)


def ticker_eligibility(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Report whether each stored ticker has enough history and is still actively traded."""
    return universe.compute_eligibility(read_price_history(spark, data_dir), study.rule)


def model_set_load(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build the modeling set (eligible tickers' bars since 2012) and log its row counts by year.

    Bars from 2010 and 2011 count toward eligibility but are excluded from the set. The index must
    meet the same eligibility rule as any other ticker.
    """
    history = read_price_history(spark, data_dir)
    bars, yearly_counts = universe.build_modeling_set_with_counts(
        history, study.modeling, study.rule
    )
    log_summary("modeling set", yearly_counts)
    return bars


def yearly_row_counts(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Count the modeling set's bars per year and in total, without building it."""
    return universe.count_modeling_bars_by_year(
        read_price_history(spark, data_dir), study.modeling, study.rule
    )


def model_set_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Export the modeling set with company names to CSV, and return the data read back from it.

    The files are written to a new folder under `exports`. If a ticker has several names, the
    lexicographically smallest is used.
    """
    export_dir = Warehouse(spark, out_dir).new_folder("exports")
    symbols = read_input(spark, data_dir, "symbols")
    bars_with_names = with_security_name(
        _read_modeling_bars(spark, data_dir, study), symbols
    )
    write_csv(
        bars_with_names.select(*BAR_KEY, "security_name", *PRICES_AND_VOLUME),
        export_dir,
    )
    # Empty CSV fields are read as null. Tickers are never null, so restore the empty string.
    return read_csv(spark, export_dir, MODEL_SET_EXPORT_DDL).fillna({"ticker": ""})


def first_tickers_close_series(
    spark: SparkSession, data_dir: str, count: int = 10, study: Study = Study()
) -> DataFrame:
    """Preview the modeling set by returning the daily mean closes of its first `count` tickers."""
    history = read_price_history(spark, data_dir)
    first_tickers = select_top_tickers(
        universe.get_eligible_tickers(history, study.rule), count
    )
    # `first_tickers` has at most `count` rows, so broadcast it to filter the history at the scan.
    filtered_history = history.filter(study.modeling.condition).join(
        F.broadcast(first_tickers), "ticker"
    )
    return compute_daily_mean_closes(filtered_history, "ticker_rank").drop("row_count")


def direction_labels(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Label every bar of the modeling set with the next close and whether it is higher.

    Ties, missing closes and each ticker's last bar get target 0. Models drop bars with a null next
    close before training.
    """
    return features.with_labels(_read_modeling_bars(spark, data_dir, study))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of close and volume over 2, 5, 60 and 250 bars, for all tickers.

    A mean is null if its window is incomplete or contains a null value.
    """
    bars = ordered_bars(read_price_history(spark, data_dir)).select(
        *BAR_KEY, "close_price", "volume"
    )
    return features.with_rolling_means(bars).drop("close_price", "volume")


def rolling_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Build the twelve rolling predictors for the labeled modeling set, dropping rows with nulls.

    For each window of 2, 5, 60 and 250 bars, the predictors are the ratios of close and volume to
    their rolling means, and the number of price increases. Each ticker's first 250 bars and last
    bar are therefore dropped.
    """
    examples = features.build_rolling_examples(
        _read_modeling_bars(spark, data_dir, study)
    )
    predictors = features.get_predictor_names()
    return examples.select(*BAR_KEY, "close_price", "next_close", "target", *predictors)


def date_split_features(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Split all tickers' bars into train and test sets by date, and add the date features.

    The training period is January to September 2023; earlier bars are excluded.
    """
    history = read_price_history(spark, data_dir).filter(
        study.training.onward.condition
    )
    bars = ordered_bars(history).select(*BAR_KEY, "close_price")
    split_bars = splits.split_by_date(bars, study.training)
    return splits.with_days_since_start(features.with_calendar_parts(split_bars))


def holdout_split(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Mark each eligible ticker's last 200 labeled bars as test rows and the rest as training.

    Splitting chronologically rather than at random prevents future data from leaking into training.
    """
    examples = features.build_price_examples(
        _read_modeling_bars(spark, data_dir, study)
    )
    return splits.split_holdout(examples.select(*BAR_KEY, "target"))


def walk_forward_folds(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Summarize each eligible ticker's walk-forward backtest folds.

    Each fold trains on an expanding window and tests on the next 250 bars. The first fold trains on
    2,500 complete bars, so a ticker with 2,500 or fewer has no folds.
    """
    return splits.summarize_folds(
        features.build_price_examples(_read_modeling_bars(spark, data_dir, study)),
        study.folds,
    )
