"""Deduplicate the append-only history, including restatements, to one bar per ticker and day.

The data can be heavily skewed by ticker, because the index is appended again with every load.
Skewed tickers are pre-aggregated per day, an evenly distributed key that allows map-side combining,
before the data is partitioned by ticker. After deduplication a ticker has at most one row per
calendar day, which makes per-ticker windows and broadcasting the index safe at any table size.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlake.functions.values import finite_or_null
from tickerlake.schemas import BAR_KEY
from tickerlake.settings import INDEX_TICKER

# Skew threshold: a ticker with more rows (about 80 years of trading days) is largely duplicates.
HEAVY_ROWS = 20_000
# Maximum number of skewed tickers to list explicitly in a filter.
MAX_HEAVY_TICKERS = 1_000


def ticker_date_window() -> WindowSpec:
    """Return a per-ticker window ordered by date. Steps that use it share one shuffle and sort."""
    return Window.partitionBy("ticker").orderBy("bar_date")


def get_latest_records(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Return the row with the highest `version` per key. Tied rows must be exact duplicates.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    value_columns = [name for name in df.columns if name not in (*keys, version)]
    agg_exprs = [
        F.expr(f"max_by(`{name}`, `{version}`) AS `{name}`") for name in value_columns
    ]
    return df.groupBy(*keys).agg(*agg_exprs, F.expr(f"max(`{version}`) AS `{version}`"))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def current_bars(history: DataFrame, *derived: str) -> DataFrame:
    """Deduplicate to one bar per ticker and day, keeping the latest load's row even if it has nulls.

    If the input is partitioned by columns derived from ticker and day, pass them as `derived` to
    preserve that partitioning.
    """
    return nullify_non_finite(
        get_latest_records(history, [*derived, *BAR_KEY], "load_id")
    )


def compute_ticker_sizes(history: DataFrame) -> DataFrame:
    """Return each ticker's row count (`stored_rows`) and maximum `load_id`."""
    return history.groupBy("ticker").agg(
        F.count("*").alias("stored_rows"), F.max("load_id").alias("load_id")
    )


def find_skewed_tickers(ticker_sizes: DataFrame) -> list[str]:
    """Return the skewed tickers to pass to `ordered_bars` as `heavy`.

    `ticker_sizes` holds the `compute_ticker_sizes` output for all parts of a history.
    """
    totals_df = ticker_sizes.groupBy("ticker").agg(
        F.sum("stored_rows").alias("stored_rows")
    )
    skewed_df = totals_df.filter(f"stored_rows > {HEAVY_ROWS}").orderBy("ticker")
    return [row.ticker for row in skewed_df.limit(MAX_HEAVY_TICKERS + 1).collect()]


def preaggregate_skewed_tickers(
    df: DataFrame,
    aggregate_per_day: Callable[[DataFrame], DataFrame],
    heavy: list[str] | None = None,
) -> DataFrame:
    """Reduce skewed tickers to one row per day, so that the data is safe to partition by ticker.

    If the skewed tickers aren't passed as `heavy`, this eagerly counts rows per ticker to find them.
    If more than `MAX_HEAVY_TICKERS` are skewed, all tickers are pre-aggregated.
    """
    if heavy is None:
        skewed_df = (
            df.groupBy("ticker")
            .count()
            .filter(f"count > {HEAVY_ROWS}")
            .orderBy("ticker")
        )
        heavy = [row.ticker for row in skewed_df.limit(MAX_HEAVY_TICKERS + 1).collect()]
    if len(heavy) > MAX_HEAVY_TICKERS:
        return aggregate_per_day(df)
    is_skewed = F.col("ticker").isin(heavy)
    return df.filter(~is_skewed).unionByName(aggregate_per_day(df.filter(is_skewed)))


def ordered_bars(history: DataFrame, heavy: list[str] | None = None) -> DataFrame:
    """Return the same bars as `current_bars`, partitioned by ticker and sorted by date.

    Downstream windows, joins and aggregations by ticker need no further shuffle, so a job shuffles
    its rows only once. Filter by date before this step so the predicate is pushed down to the scan.
    """
    load_window = Window.partitionBy("ticker").orderBy("bar_date", "load_id")
    df = preaggregate_skewed_tickers(
        history,
        lambda skewed_df: get_latest_records(skewed_df, BAR_KEY, "load_id"),
        heavy,
    )
    df = df.withColumn("next_date", F.lead("bar_date").over(load_window))
    return nullify_non_finite(
        df.filter("NOT next_date <=> bar_date").drop("next_date", "load_id")
    )


def split_stocks_and_index(
    history: DataFrame, index_ticker: str = INDEX_TICKER
) -> tuple[DataFrame, DataFrame]:
    """Return the ordered bars of all non-index tickers and the current bars of the index."""
    is_index = F.col("ticker") == index_ticker
    return ordered_bars(history.filter(~is_index)), current_bars(
        history.filter(is_index)
    )


def known_closes(bars: DataFrame) -> DataFrame:
    """Return the key and close of every bar with a non-null close."""
    return bars.select(*BAR_KEY, "close_price").filter("close_price IS NOT NULL")


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Keep only positive closes, which are valid for computing returns."""
    return bars.select(*BAR_KEY, "close_price").filter("close_price > 0")


def with_returns(closes: DataFrame) -> DataFrame:
    """Add `previous_close` and `daily_return` to positive closes; null on a ticker's first bar."""
    lagged_df = closes.withColumn(
        "previous_close", F.lag("close_price").over(ticker_date_window())
    )
    return lagged_df.withColumn(
        "daily_return", F.expr("close_price / previous_close - 1")
    )


def get_last_n_rows(df: DataFrame, *version_columns: str, count: int = 1) -> DataFrame:
    """Return each ticker's latest `count` rows, ranked by date and then by `version_columns`.

    Spark applies the limit in each task before the shuffle, so it is safe to pass raw history.
    """
    recency_window = Window.partitionBy("ticker").orderBy(
        *map(F.desc, ("bar_date", *version_columns))
    )
    ranked_df = df.withColumn("recency", F.row_number().over(recency_window))
    return ranked_df.filter(f"recency <= {count}").drop("recency")


def get_last_dates(df: DataFrame) -> DataFrame:
    """Return each ticker's latest date as `last_date`."""
    return df.groupBy("ticker").agg(F.max("bar_date").alias("last_date"))


def filter_from_min_date(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Drop rows before the earliest date in `reference_df`. The filter is pushed down to the scan."""
    return df.filter(
        F.col("bar_date") >= reference_df.select(F.min("bar_date")).scalar()
    )


def filter_to_date_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Drop rows outside the date range of `reference_df`. The filter is pushed down to the scan."""
    max_date = reference_df.select(F.max("bar_date")).scalar()
    return filter_from_min_date(df, reference_df).filter(F.col("bar_date") <= max_date)


def compute_daily_mean_closes(history: DataFrame, *keys: str) -> DataFrame:
    """Return the row count and the mean of the finite closes per ticker, day and `keys`."""
    return history.groupBy(*BAR_KEY, *keys).agg(
        F.count("*").alias("row_count"),
        F.avg(finite_or_null("close_price")).alias("mean_close"),
    )
