"""End-to-end pipeline: refresh the warehouse tables, then run the analyses and backtests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.moments import correlation, moments
from tickerlake.operators import trends
from tickerlake.operators.bars import known_closes, split_stocks_and_index
from tickerlake.operators.features import with_labels
from tickerlake.operators.index import join_index_closes
from tickerlake.operators.loading import load_new_bars
from tickerlake.operators.per_ticker import backtest_direction
from tickerlake.operators.replay import replay_runs
from tickerlake.operators.signals import compute_classification_metrics
from tickerlake.operators.universe import Universe, get_index_bars, build_modeling_set
from tickerlake.plans.direction import COARSE_FOREST
from tickerlake.plans.directory import industry_load, symbol_directory_load
from tickerlake.plans.forecasting import forest_price_forecast
from tickerlake.reporting import log_summary
from tickerlake.schemas import BAR_KEY, PRICES_AND_VOLUME
from tickerlake.session import materialize, setting
from tickerlake.settings import (
    TARGET_ACCURACY,
    FIRST_MODEL_VERSION,
    INDEX_TICKER,
    SECOND_MODEL_VERSION,
    EligibilityRule,
    Study,
)
from tickerlake.sources.inputs import read_price_feed, read_price_history
from tickerlake.sources.provider import MarketDataProvider, fetch_prices
from tickerlake.sources.warehouse import Warehouse, get_distinct_years

# Each task sorts the labeled bars it scans, and they take several times their on-disk size in memory.
_LABELED_BYTES_PER_TASK = 32 << 20


@dataclass(frozen=True)
class StageFlags:
    """Flags that enable each pipeline stage, listed in execution order."""

    directory: bool = False
    industries: bool = False
    load: bool = True
    correlate: bool = True
    forecast: bool = True
    forest: bool = False
    label: bool = False
    backtest: bool = False
    score: bool = False


BACKTEST_STAGES = StageFlags(
    correlate=False, forecast=False, label=True, backtest=True, score=True
)


class RefreshPipeline:
    """A single pipeline run. Stages read from persisted tables, so any stage can be disabled."""

    def __init__(self, warehouse: Warehouse, data_dir: str, study: Study):
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.study = study
        self.history = warehouse.copy_of(data_dir, "price_history")
        self._folders_before = self.history.folders()
        self._summaries: DataFrame | None = None
        self._signals: DataFrame | None = None

    def run(
        self, stages: StageFlags, provider: MarketDataProvider | None = None
    ) -> None:
        """Run the enabled stages, using `provider` if given and the landed tables otherwise."""
        spark = self.warehouse.spark
        root = self.warehouse.root
        if stages.directory:
            symbol_directory_load(spark, self.data_dir, root)
        if stages.industries:
            industry_load(spark, self.data_dir, root, provider)
        if stages.load:
            load_new_bars(self.history, self._feed(provider))
        if stages.correlate:
            self._correlate()
        if stages.forecast:
            self._forecast()
        if stages.forest:
            forest_price_forecast(spark, root, root, study=self.study)
        if stages.label:
            self._label()
        if stages.backtest:
            self._backtest()
        if stages.score:
            log_summary(
                f"backtest {FIRST_MODEL_VERSION}",
                compute_classification_metrics(self.latest_signals()),
            )

    def bars_added(self) -> DataFrame:
        """Count the bars loaded by this run per ticker, omitting tickers with no new bars."""
        new_bars = self.history.added_since(self._folders_before)
        return new_bars.groupBy("ticker").agg(F.count("*").alias("bars_added"))

    def summaries(self) -> DataFrame:
        """Return index moments (`pairs`), trend `fit` and `test_dates` for each eligible ticker.

        All analyses derive from these aggregates, so the closes are scanned and shuffled only once.
        """
        if self._summaries is None:
            study, history = self.study, self.history.read()
            period = study.modeling.covering(study.training)
            universe = Universe.of(history, period, study.rule)
            closes = known_closes(universe.bars(history.filter(period.condition)))
            index_closes = known_closes(get_index_bars(history, study.modeling))
            test_dates = F.expr(
                f"collect_list(bar_date) FILTER (WHERE {study.testing.condition})"
            )
            ticker_stats = (
                join_index_closes(closes, index_closes, "left")
                .groupBy("ticker")
                .agg(
                    moments(
                        "index_close", "close_price", "index_close IS NOT NULL"
                    ).alias("pairs"),
                    trends.build_trend_aggregate(study.training).alias("fit"),
                    test_dates.alias("test_dates"),
                )
            )
            self._summaries = materialize(
                universe.tickers.join(ticker_stats, "ticker", "left")
            )
        return self._summaries

    def latest_signals(self) -> DataFrame:
        """Return this run's backtest signals, or else the latest stored run of the same version."""
        if self._signals is not None:
            return self._signals
        signals = self.warehouse.table("signals").read()
        signals = signals.filter(F.col("model_version") == FIRST_MODEL_VERSION)
        return signals.filter(
            F.col("run_id") == signals.select(F.max("run_id")).scalar()
        )

    def _feed(self, provider: MarketDataProvider | None) -> DataFrame:
        if provider is None:
            return read_price_feed(self.warehouse.spark, self.data_dir)
        symbols = self.warehouse.copy_of(self.data_dir, "symbols").read()
        requests, feed = fetch_prices(symbols, provider, datetime.now())
        request_counts = requests.selectExpr(
            "count(*) AS made", "count(error_text) AS failed"
        )
        log_summary("provider calls", request_counts)
        return feed

    def _correlate(self) -> None:
        paired_stats = (
            self.summaries()
            .filter(F.col("ticker") != INDEX_TICKER)
            .filter("pairs.n > 0")
        )
        coefficients = paired_stats.select(
            "ticker", "pairs.n", correlation("pairs").alias("correlation")
        )
        self.warehouse.table("coefficients").append_run(coefficients)

    def _forecast(self) -> None:
        fits = (
            self.summaries()
            .filter("fit.n > 0")
            .withColumn("bar_date", F.explode("test_dates"))
        )
        forecasts = trends.with_trend_forecast(
            fits.withColumn("model_version", F.lit(SECOND_MODEL_VERSION))
        )
        self.warehouse.table("predicted_prices").append_run(forecasts)

    def _label(self) -> None:
        active_rule = EligibilityRule(
            self.study.start, min_days=0, active_on=self.study.active_on
        )
        bars = build_modeling_set(self.history.read(), self.study.modeling, active_rule)
        self.warehouse.table("labeled_bars").replace(with_labels(bars))

    def _backtest(self) -> None:
        labeled_bars = self.warehouse.table("labeled_bars").read().dropna()
        signals = backtest_direction(
            labeled_bars, COARSE_FOREST, PRICES_AND_VOLUME, self.study.folds
        )
        versioned_signals = signals.withColumn(
            "model_version", F.lit(FIRST_MODEL_VERSION)
        )
        spark = self.warehouse.spark
        with setting(
            spark, "spark.sql.files.maxPartitionBytes", _LABELED_BYTES_PER_TASK
        ):
            self._signals = self.warehouse.table("signals").append_run(
                versioned_signals.repartition("ticker")
            )


def refresh_and_analyze(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: StageFlags = StageFlags(),
    provider: MarketDataProvider | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Load new bars, then compute and persist correlations and forecasts for eligible tickers.

    Returns one row per eligible ticker, excluding the index. Downstream stages read from persisted
    tables, so any stage can be disabled; its column is then null, or 0 for `bars_added`.
    Bars and profiles come from `provider` if given, and from the landed tables otherwise.
    """
    pipeline = RefreshPipeline(Warehouse(spark, out_dir), data_dir, study)
    pipeline.run(stages, provider)
    summary = pipeline.summaries().join(pipeline.bars_added(), "ticker", "left")
    return summary.filter(F.col("ticker") != INDEX_TICKER).select(
        "ticker",
        F.expr("coalesce(bars_added, 0) AS bars_added"),
        "last_date",
        F.when(F.lit(stages.correlate), correlation("pairs")).alias("correlation"),
        F.when(F.lit(stages.forecast), trends.predict_trend_value("last_date")).alias(
            "last_forecast"
        ),
    )


def refresh_and_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stages: StageFlags = BACKTEST_STAGES,
    provider: MarketDataProvider | None = None,
    study: Study = Study(),
) -> DataFrame:
    """Load and label new bars, then backtest the direction forest against the 70% accuracy target.

    Runs the same pipeline as `refresh_and_analyze` with different stages enabled. Labels for all
    active tickers are written to `labeled_bars`. The backtest appends a run to `signals`, which is
    read back and scored per ticker. If the backtest is disabled, the latest stored run is scored.
    If scoring is disabled, the result is empty.
    """
    pipeline = RefreshPipeline(Warehouse(spark, out_dir), data_dir, study)
    pipeline.run(stages, provider)
    return (
        pipeline.latest_signals()
        .filter(F.lit(stages.score))
        .groupBy("ticker")
        .agg(
            F.expr("max(fold) + 1 AS fold_count"),
            F.expr("count(*) AS n"),
            F.expr("max(bar_date) AS last_date"),
            F.expr("avg(target) AS base_rate"),
            F.expr("count_if(prediction = target) / count(*) AS hit_rate"),
        )
        .withColumn("meets_goal", F.col("hit_rate") >= TARGET_ACCURACY)
    )


def point_in_time_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = (),
    study: Study = Study(),
) -> DataFrame:
    """Replay the analysis as of each year end, using point-in-time bars and ticker eligibility.

    Tickers that were later delisted are included, so the results are free of survivorship bias.
    The study dates are shifted to each of `years`, which defaults to every year in the history.
    Results are written to a new directory under `replays`, partitioned by `run_year`.
    """
    history = read_price_history(spark, data_dir).select(
        *BAR_KEY, "close_price", "load_id"
    )
    years = years or get_distinct_years(history) or [study.active_on.year]
    stock_bars, index_bars = split_stocks_and_index(history)
    results = replay_runs(
        stock_bars,
        known_closes(index_bars),
        {year: study.moved_to(year) for year in years},
    )
    output_path = Warehouse(spark, out_dir).new_folder("replays")
    results.hint("rebalance", "run_year").write.partitionBy("run_year").parquet(
        output_path
    )
    return (
        spark.read.schema(results.schema).parquet(output_path).select(*results.columns)
    )
