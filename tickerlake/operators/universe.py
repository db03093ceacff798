"""Ticker eligibility filtering and construction of the modeling dataset."""

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.bars import HEAVY_ROWS, current_bars, ordered_bars
from tickerlake.operators.days import count_distinct_days, count_days_and_rows
from tickerlake.operators.joins import MAX_BROADCAST_ROWS
from tickerlake.schemas import BAR_KEY
from tickerlake.session import materialize
from tickerlake.settings import INDEX_TICKER, MODELING_PERIOD, EligibilityRule, Period


def _apply_eligibility_rule(counts: DataFrame, rule: EligibilityRule) -> DataFrame:
    """Add eligibility flags based on each ticker's `stored_dates` and `last_date`."""
    return counts.selectExpr(
        "*",
        f"stored_dates >= {rule.min_days} AS enough_history",
        f"last_date >= DATE '{rule.active_on}' AS still_active",
    ).withColumn("eligible", F.expr("enough_history AND still_active"))


def compute_eligibility(
    history: DataFrame, rule: EligibilityRule = EligibilityRule()
) -> DataFrame:
    """Flag whether each ticker has enough history and is still actively traded."""
    return _apply_eligibility_rule(
        count_distinct_days(history, counted=Period(rule.since).condition), rule
    )


def get_eligible_tickers(
    history: DataFrame, rule: EligibilityRule = EligibilityRule()
) -> DataFrame:
    """Return eligible tickers and their `last_date`, skipping rows too old to affect the rule."""
    recent_history = history.filter(Period(min(rule.since, rule.active_on)).condition)
    return (
        compute_eligibility(recent_history, rule)
        .filter("eligible")
        .select("ticker", "last_date")
    )


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Filter `df` to the given tickers. Spark broadcasts `tickers` only if it is small enough.

    Uses an inner join because the optimizer would push a semi join below the step that
    partitioned `df` by ticker, causing a second shuffle.
    """
    return df.join(tickers.select("ticker").distinct(), "ticker")


def _filter_required_history(
    history: DataFrame, period: Period, rule: EligibilityRule
) -> DataFrame:
    return history.filter(
        Period(min(period.start, rule.since, rule.active_on)).condition
    )


class Universe:
    """Eligible `tickers` and their `last_date`, computed in one scan that also detects skewed keys.

    A small ticker list is broadcast to filter the history before it is shuffled. A larger list is
    joined after the shuffle by ticker, reusing that partitioning.
    """

    def __init__(self, ticker_stats: DataFrame):
        """Initialize from one row per ticker with `eligible`, `last_date` and `stored_rows`."""
        eligible_df = ticker_stats.filter("eligible").select(
            "ticker", "last_date", "stored_rows"
        )
        arrow_table = eligible_df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
        self._heavy = None
        if len(arrow_table) <= MAX_BROADCAST_ROWS:
            skewed_tickers = arrow_table.filter(pc.field("stored_rows") > HEAVY_ROWS)
            self._heavy = skewed_tickers["ticker"].to_pylist()
            eligible_df = ticker_stats.sparkSession.createDataFrame(arrow_table)
        else:
            eligible_df = materialize(eligible_df)
        self.tickers = eligible_df.drop("stored_rows")

    @classmethod
    def of(
        cls, history: DataFrame, period: Period, rule: EligibilityRule
    ) -> "Universe":
        """Build the universe of tickers that satisfy `rule`, for loading bars in `period`."""
        count_condition = Period(rule.since).condition
        counts = count_days_and_rows(
            _filter_required_history(history, period, rule), counted=count_condition
        )
        return cls(_apply_eligibility_rule(counts, rule))

    def bars(self, history: DataFrame, without: str | None = None) -> DataFrame:
        """Return `ordered_bars` for the eligible tickers, excluding the ticker `without` if given.

        `history` should already be filtered to the period.
        """
        if without is not None:
            history = history.filter(F.col("ticker") != without)
        if self._heavy is None:
            return filter_by_tickers(ordered_bars(history), self.tickers)
        filtered_df = history.join(F.broadcast(self.tickers), "ticker", "left_semi")
        return ordered_bars(
            filtered_df, [ticker for ticker in self._heavy if ticker != without]
        )


def build_modeling_set(
    history: DataFrame,
    period: Period = MODELING_PERIOD,
    rule: EligibilityRule = EligibilityRule(),
) -> DataFrame:
    """Return the bars of all eligible tickers within the period."""
    return Universe.of(history, period, rule).bars(history.filter(period.condition))


def get_index_bars(
    history: DataFrame,
    period: Period = MODELING_PERIOD,
    index_ticker: str = INDEX_TICKER,
) -> DataFrame:
    """Return the index ticker's bars within the period, regardless of eligibility."""
    index_history = history.filter(period.condition).filter(
        F.col("ticker") == index_ticker
    )
    return current_bars(index_history).drop("load_id")


def get_date_bounds(history: DataFrame, period: Period = MODELING_PERIOD) -> DataFrame:
    """Return one row with the first and last bar dates in the period and the years to load.

    `years_to_load` counts calendar years from the period start through the last bar date.
    """
    return history.filter(period.condition).selectExpr(
        "min(bar_date) AS first_date",
        "max(bar_date) AS last_date",
        f"coalesce(year(max(bar_date)) - {period.start.year} + 1, 0) AS years_to_load",
    )


def _summarize_ticker_years(
    history: DataFrame, period: Period, rule: EligibilityRule
) -> DataFrame:
    """Return each ticker's eligibility flags and a `years` array of bar counts per modeled year."""
    bar_years = _filter_required_history(history, period, rule).selectExpr(
        *BAR_KEY,
        f"if({period.condition}, year(bar_date), NULL) AS bar_year",
        f"{Period(rule.since).condition} AS qualifies",
    )
    counts = (
        count_days_and_rows(bar_years, "bar_year", "qualifies")
        .groupBy("ticker")
        .agg(
            F.expr("sum(if(qualifies, stored_dates, 0)) AS stored_dates"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(stored_rows) AS stored_rows"),
            F.expr("collect_list(struct(bar_year, stored_dates AS bars)) AS years"),
        )
    )
    return _apply_eligibility_rule(counts, rule)


def count_modeling_bars_by_year(
    history: DataFrame,
    period: Period = MODELING_PERIOD,
    rule: EligibilityRule = EligibilityRule(),
) -> DataFrame:
    """Count the modeling set's bars per year and in total, including years with no bars."""
    return _sum_bars_by_year(_summarize_ticker_years(history, period, rule), period)


def build_modeling_set_with_counts(
    history: DataFrame,
    period: Period = MODELING_PERIOD,
    rule: EligibilityRule = EligibilityRule(),
) -> tuple[DataFrame, DataFrame]:
    """Return the modeling set and its yearly counts, with no more scans than the set alone."""
    ticker_stats = materialize(_summarize_ticker_years(history, period, rule))
    period_history = history.filter(period.condition)
    return Universe(ticker_stats).bars(period_history), _sum_bars_by_year(
        ticker_stats, period
    )


def _sum_bars_by_year(ticker_stats: DataFrame, period: Period) -> DataFrame:
    yearly_counts = (
        ticker_stats.selectExpr("eligible", "inline(years)")
        .filter("bar_year IS NOT NULL")
        .groupBy("bar_year")
        .agg(F.expr("sum(if(eligible, bars, 0)) AS bars"))
    )
    # Emit each count for its own year and the total, plus 0 for earlier years to fill any gaps.
    labels_expr = f"cast(sequence({period.start.year}, bar_year) AS array<string>) || array('total')"
    exploded_df = yearly_counts.selectExpr(
        "*", f"explode({labels_expr}) AS load_year"
    ).selectExpr(
        "load_year", "if(load_year IN (string(bar_year), 'total'), bars, 0) AS bars"
    )
    with_total = exploded_df.union(
        yearly_counts.sparkSession.sql("VALUES ('total', 0L)")
    )
    return with_total.groupBy("load_year").agg(F.sum("bars").alias("bar_count"))
