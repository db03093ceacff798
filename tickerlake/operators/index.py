"""Correlation and beta against the market index. All inputs have one close per ticker and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.moments import (
    TIE_DECIMALS,
    beta,
    correlation,
    moments,
    is_significant,
)
from tickerlake.operators.bars import ticker_date_window
from tickerlake.operators.ranking import select_top_tickers
from tickerlake.operators.trailing import with_trailing_moments
from tickerlake.schemas import BAR_KEY


def join_index_closes(
    closes: DataFrame, index_closes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each close to the index close of the same date, as `index_close`.

    The index has at most one bar per calendar day regardless of table size, about half a
    megabyte per century. Broadcasting it avoids shuffling the bars by date.
    """
    broadcast_index = F.broadcast(
        index_closes.selectExpr("bar_date", "close_price AS index_close")
    )
    return closes.join(broadcast_index, "bar_date", how).select(
        *closes.columns, "index_close"
    )


def with_paired_returns(pairs: DataFrame) -> DataFrame:
    """Add stock and index returns since the previous pair, so both span the same days over gaps."""
    window = ticker_date_window()
    return_to_close_col = {"stock_return": "close_price", "index_return": "index_close"}
    return pairs.withColumns(
        {
            name: F.col(close) / F.lag(close).over(window) - 1
            for name, close in return_to_close_col.items()
        }
    )


def compute_close_correlations(pairs: DataFrame, *keys: str) -> DataFrame:
    """Compute the pair count and the stock-index close correlation per ticker and `keys`."""
    summary = pairs.groupBy("ticker", *keys).agg(
        moments("index_close", "close_price").alias("m")
    )
    return summary.select("ticker", *keys, "m.n", correlation("m").alias("correlation"))


def compute_yearly_correlations(pairs: DataFrame) -> DataFrame:
    """Compute close correlations per ticker and year, flagging significantly positive ones."""
    yearly = compute_close_correlations(
        pairs.withColumn("bar_year", F.year("bar_date")), "bar_year"
    )
    return yearly.withColumn("significant", is_significant("correlation", "n"))


def select_top_sustained_correlations(
    yearly: DataFrame, count: int = 10, min_pairs: int = 20
) -> DataFrame:
    """Select the `count` tickers with the highest minimum yearly correlation."""
    sort_key = f"struct(round(correlation, {TIE_DECIMALS}), bar_year)"
    worst_years = (
        yearly.filter(f"n >= {min_pairs} AND correlation IS NOT NULL")
        .groupBy("ticker")
        .agg(
            F.expr("int(count(*)) AS year_count"),
            F.expr(f"min_by(bar_year, {sort_key}) AS worst_year"),
            F.expr("min(correlation) AS worst_correlation"),
        )
    )
    return select_top_tickers(
        worst_years, count, f"-round(worst_correlation, {TIE_DECIMALS})"
    )


def compute_betas(returns: DataFrame) -> DataFrame:
    """Compute the paired return count, beta and return correlation per ticker."""
    return_moments = moments(
        "index_return", "stock_return", where="stock_return IS NOT NULL"
    )
    return (
        returns.groupBy("ticker")
        .agg(return_moments.alias("m"))
        .select(
            "ticker",
            "m.n",
            beta("m").alias("beta"),
            correlation("m").alias("return_correlation"),
        )
    )


def compute_rolling_betas(returns: DataFrame, period: int = 60) -> DataFrame:
    """Compute each ticker's rolling correlation and beta over full windows of `period` returns."""
    numbered = returns.withColumn(
        "pairs_so_far", F.row_number().over(ticker_date_window())
    )
    return (
        with_trailing_moments(numbered, "index_return", "stock_return", period)
        .filter(f"pairs_so_far > {period}")
        .withColumns({"correlation": correlation("moments"), "beta": beta("moments")})
        .select(*BAR_KEY, "correlation", "beta")
    )
