"""Ticker industry lookups and per-industry market statistics.

Industry is a skewed key: a few industries hold most tickers. Rows are therefore joined by ticker
and only grouped by industry in aggregations that combine map-side before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.moments import is_significant
from tickerlake.functions.values import extract_industry
from tickerlake.operators.bars import get_latest_records
from tickerlake.settings import UNKNOWN_INDUSTRY

_QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def look_up_industries(symbols: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each symbol's industry from its latest lookup, or null if it failed or is missing."""
    lookups = profiles.select(
        "symbol",
        "lookup_id",
        extract_industry("profile", "error_text").alias("industry"),
    )
    return symbols.join(
        get_latest_records(lookups, ["symbol"], "lookup_id"), "symbol", "left"
    ).drop("lookup_id")


def get_current_industries(industries: DataFrame) -> DataFrame:
    """Return the most recently appended industry for each symbol."""
    return get_latest_records(industries, ["symbol"], "append_id").drop("append_id")


def with_industry(df: DataFrame, industries: DataFrame) -> DataFrame:
    """Add each ticker's current industry, defaulting to `UNKNOWN_INDUSTRY`."""
    current_industries = get_current_industries(industries).withColumnRenamed(
        "symbol", "ticker"
    )
    return df.join(current_industries, "ticker", "left").fillna(
        {"industry": UNKNOWN_INDUSTRY}
    )


def aggregate_correlations_by_industry(
    correlations: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute each industry's ticker count, mean correlation and significant correlation count."""
    return (
        with_industry(correlations.filter("correlation IS NOT NULL"), industries)
        .groupBy("industry")
        .agg(
            F.count("*").alias("ticker_count"),
            F.avg("correlation").alias("mean_correlation"),
            F.count_if(is_significant("correlation", "n")).alias("significant_count"),
        )
    )


def aggregate_returns_by_industry(
    returns: DataFrame, index_returns: DataFrame, industries: DataFrame
) -> DataFrame:
    """Compute each industry's daily equal-weighted return and breadth, with the index return."""
    # Safe to broadcast: at most one row per calendar day.
    broadcast_index = F.broadcast(
        index_returns.selectExpr("bar_date", "daily_return AS index_return")
    )
    daily = (
        with_industry(returns.filter("daily_return IS NOT NULL"), industries)
        .groupBy("industry", "bar_date")
        .agg(
            F.expr("count(*) AS ticker_count"),
            F.expr("count_if(close_price > previous_close) AS rising_count"),
            F.expr("avg(daily_return) AS mean_return"),
        )
    )
    return daily.join(broadcast_index, "bar_date", "left").select(
        *daily.columns, "index_return"
    )


def compute_return_quantiles(
    returns: DataFrame, industries: DataFrame, accuracy: int = 5000
) -> DataFrame:
    """Approximate return quantiles per industry and year, within a rank error of 1/`accuracy`."""
    approx_quantiles = F.percentile_approx(
        "daily_return", list(_QUANTILES.values()), accuracy
    )
    quantile_exprs = [f"quantiles[{i}] AS {name}" for i, name in enumerate(_QUANTILES)]
    return (
        with_industry(returns.filter("daily_return IS NOT NULL"), industries)
        .groupBy("industry", F.year("bar_date").alias("bar_year"))
        .agg(F.count("*").alias("n"), approx_quantiles.alias("quantiles"))
        .selectExpr("industry", "bar_year", "n", *quantile_exprs)
    )
