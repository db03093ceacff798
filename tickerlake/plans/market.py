"""Jobs that compare tickers and industries with the index and with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import index, industries, peers
from tickerlake.operators.bars import (
    known_closes,
    ordered_bars,
    filter_positive_closes,
    split_stocks_and_index,
    with_returns,
)
from tickerlake.operators.stability import compute_price_stability
from tickerlake.operators.universe import Universe, get_index_bars, build_modeling_set
from tickerlake.settings import INDEX_TICKER, PEER_YEAR, UNKNOWN_INDUSTRY, Study
from tickerlake.sources.inputs import read_price_history, read_input
from tickerlake.sources.warehouse import Warehouse


def _build_index_pairs(history: DataFrame) -> DataFrame:
    return index.join_index_closes(*map(known_closes, split_stocks_and_index(history)))


def _get_positive_closes(history: DataFrame) -> list[DataFrame]:
    """Return the positive closes for the stocks and for the index, in that order."""
    return [filter_positive_closes(bars) for bars in split_stocks_and_index(history)]


def _read_return_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    peer_year_history = read_price_history(spark, data_dir).filter(PEER_YEAR.condition)
    return peers.build_return_vectors(*_get_positive_closes(peer_year_history))


def _read_eligible_index_pairs(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    """Read eligible stocks' closes for the modeling period, joined to the index closes by date."""
    history = read_price_history(spark, data_dir)
    universe = Universe.of(history, study.modeling, study.rule)
    stocks = universe.bars(
        history.filter(study.modeling.condition), without=INDEX_TICKER
    )
    return index.join_index_closes(
        *map(known_closes, (stocks, get_index_bars(history, study.modeling)))
    )


def index_correlation_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Correlate each eligible ticker's closes with the index and append the coefficients.

    This is the default analysis: Pearson correlation over the shared dates since 2012, null if
    either series is constant. Rows are appended to the `coefficients` table.
    """
    coefficients = index.compute_close_correlations(
        _read_eligible_index_pairs(spark, data_dir, study)
    )
    return Warehouse(spark, out_dir).table("coefficients").append_run(coefficients)


def industry_correlation(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Aggregate eligible tickers' index correlations and their significance by industry.

    A correlation is significant if its t-statistic exceeds 1.96. Tickers without a known industry
    are grouped under N/A.
    """
    return industries.aggregate_correlations_by_industry(
        index.compute_close_correlations(
            _read_eligible_index_pairs(spark, data_dir, study)
        ),
        read_input(spark, data_dir, "industries"),
    )


def yearly_correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's correlation with the index by year, and flag the significant years."""
    return index.compute_yearly_correlations(
        _build_index_pairs(read_price_history(spark, data_dir))
    )


def top_sustained_correlation(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Return the ten eligible tickers with the highest minimum yearly correlation with the index.

    Two upward-trending prices almost always correlate over a decade, so the yearly minimum is a
    stricter test. Years with fewer than 20 shared dates are excluded.
    """
    return index.select_top_sustained_correlations(
        index.compute_yearly_correlations(
            _read_eligible_index_pairs(spark, data_dir, study)
        )
    )


def index_aligned_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each ticker's close and daily return with the index's on their shared dates."""
    pairs = index.join_index_closes(
        *_get_positive_closes(read_price_history(spark, data_dir))
    )
    return index.with_paired_returns(pairs)


def index_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's beta and return correlation against the index.

    Beta is the expected change in the ticker's return per unit change in the index return. A ticker
    with a constant price has beta 0.
    """
    return index.compute_betas(index_aligned_returns(spark, data_dir))


def rolling_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's index correlation and beta over a rolling window of 60 returns."""
    return index.compute_rolling_betas(index_aligned_returns(spark, data_dir))


def price_stability(
    spark: SparkSession, data_dir: str, study: Study = Study()
) -> DataFrame:
    """Rank the eligible tickers from least to most volatile.

    Volatility is the standard deviation of daily returns, and ties share a rank. The result also
    includes the coefficient of variation of the close.
    """
    bars = build_modeling_set(
        read_price_history(spark, data_dir), study.modeling, study.rule
    )
    return compute_price_stability(filter_positive_closes(bars))


def industry_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each industry's equal-weighted daily return alongside the index return."""
    returns = map(
        with_returns, _get_positive_closes(read_price_history(spark, data_dir))
    )
    return industries.aggregate_returns_by_industry(
        *returns, read_input(spark, data_dir, "industries")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 1st and 99th percentiles of daily returns per industry and year.

    Unlike the standard deviation, quantiles are robust to outliers from occasional bad prices.
    """
    returns = with_returns(
        filter_positive_closes(ordered_bars(read_price_history(spark, data_dir)))
    )
    return industries.compute_return_quantiles(
        returns, read_input(spark, data_dir, "industries")
    )


def industry_peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's top five industry peers by correlation of 2023 returns.

    Only tickers with a known industry and a close on every trading day of the year are included.
    """
    vectors = _read_return_vectors(spark, data_dir)
    vectors_with_industry = industries.with_industry(
        vectors, read_input(spark, data_dir, "industries")
    )
    return peers.find_top_peers(
        vectors_with_industry.filter(F.col("industry") != UNKNOWN_INDUSTRY), "industry"
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers by correlation of 2023 returns, regardless of industry.

    Two tickers with a full year of closes share an edge if their return correlation is at least
    0.75. Each group is a connected component, identified by its lexicographically smallest ticker.
    """
    return peers.find_correlated_groups(_read_return_vectors(spark, data_dir))
