"""Statistics updated incrementally from the feed and the provider request log.

A restated close replaces its previous value, which running sums can't retract exactly. Price
statistics are therefore stored per calendar period, and a batch recomputes only affected periods.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.functions.moments import correlation, moments, merge_moments_array
from tickerlake.operators.bars import get_latest_records
from tickerlake.operators.feed import get_feed_closes
from tickerlake.operators.index import join_index_closes
from tickerlake.schemas import BAR_KEY, MODEL_KEY
from tickerlake.session import setting, materialize_as_parquet
from tickerlake.settings import INDEX_TICKER
from tickerlake.sources.changelog import Changelog
from tickerlake.sources.warehouse import Warehouse
from tickerlake.streaming.runner import StreamJob

_TICKER_MONTH_KEY = ["ticker", "month_start"]
_REQUEST_HOUR_KEY = ["request_date", "request_hour"]


def _build_month_filter(month_starts: list[date]) -> Column:
    """Build a filter for `bar_date` in the given months, with range bounds for predicate pushdown."""
    if not month_starts:
        return F.lit(False)
    date_literals = [f"DATE '{start}'" for start in sorted(month_starts)]
    range_filter = (
        f"bar_date BETWEEN {date_literals[0]} AND last_day({date_literals[-1]})"
    )
    return F.expr(
        f"{range_filter} AND trunc(bar_date, 'month') IN ({', '.join(date_literals)})"
    )


class StreamingIndexCorrelation(StreamJob):
    """Maintain each ticker's correlation with the index by merging its monthly moments."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "index_correlation")
        closes_table = warehouse.table("live_index_closes", by_year=True)
        self.closes = Changelog(closes_table, BAR_KEY, "feed_id")
        self.summaries = Changelog(
            warehouse.table("live_index_moments"), _TICKER_MONTH_KEY
        )

    def update(self, batch_df: DataFrame) -> None:
        month = F.trunc("bar_date", "month").alias("month_start")
        is_index = F.col("ticker") == INDEX_TICKER
        incoming_df = self.closes.add(get_feed_closes(batch_df)).select("ticker", month)
        index_updated = dict(
            incoming_df.groupBy("month_start").agg(F.bool_or(is_index)).collect()
        )
        closes_df = self.closes.table.read(
            years={start.year for start in index_updated}
        )
        closes_df = closes_df.filter(_build_month_filter(list(index_updated))).select(
            "*", month
        )
        # An index close invalidates its month for every ticker; other closes affect only their ticker.
        index_month_filter = _build_month_filter(
            [start for start in index_updated if index_updated[start]]
        )
        keys_df = incoming_df.distinct().withColumn("arrived", F.lit(True))
        affected_df = closes_df.join(keys_df, _TICKER_MONTH_KEY, "left").filter(
            F.col("arrived") | index_month_filter
        )
        join_inputs = affected_df.filter(~is_index), closes_df.filter(is_index)
        pairs_df = join_index_closes(
            *(get_latest_records(df, BAR_KEY, "feed_id") for df in join_inputs), "left"
        )
        # Keep months with no valid pairs, to supersede a summary whose last pair was just retracted.
        both_not_null = "close_price IS NOT NULL AND index_close IS NOT NULL"
        moments_agg = moments("index_close", "close_price", where=both_not_null).alias(
            "moments"
        )
        self.summaries.add(pairs_df.groupBy(*_TICKER_MONTH_KEY).agg(moments_agg))

    def result(self) -> DataFrame:
        return (
            self.summaries.current()
            .filter("moments.n > 0")
            .groupBy("ticker")
            .agg(merge_moments_array("sort_array(collect_list(moments))").alias("m"))
            .select("ticker", "m.n", correlation("m").alias("correlation"))
        )


class StreamingForecastErrors(StreamJob):
    """Maintain the mean squared error of static forecasts per model and month as closes arrive."""

    def __init__(self, warehouse: Warehouse, forecasts_df: DataFrame):
        super().__init__(warehouse, "forecast_errors")
        self.forecasts = materialize_as_parquet(
            forecasts_df.select(*BAR_KEY, *MODEL_KEY, "predicted_price")
        )
        pairs_table = warehouse.table("live_forecast_pairs", by_year=True)
        self.pairs = Changelog(pairs_table, [*BAR_KEY, *MODEL_KEY], "feed_id")
        self.errors = Changelog(
            warehouse.table("live_errors"), [*MODEL_KEY, "month_start"]
        )

    def update(self, batch_df: DataFrame) -> None:
        squared_error = F.expr("pow(close_price - predicted_price, 2)")
        pairs_df = (
            get_feed_closes(batch_df)
            .join(self.forecasts, BAR_KEY)
            .withColumn("squared_error", squared_error)
        )
        year_month = F.expr("year(bar_date) * 100 + month(bar_date)")
        affected_months = [
            row[0]
            for row in self.pairs.add(pairs_df).select(year_month).distinct().collect()
        ]
        self.errors.add(
            self.pairs.current(years={yyyymm // 100 for yyyymm in affected_months})
            .filter(year_month.isin(affected_months))
            .groupBy(*MODEL_KEY, F.trunc("bar_date", "month").alias("month_start"))
            .agg(
                F.count("squared_error").alias("n"), F.avg("squared_error").alias("mse")
            )
        )

    def result(self) -> DataFrame:
        return self.errors.current().filter("n > 0")


class StreamingFetchFailures(StreamJob):
    """Count provider requests and failures per clock hour.

    Requests are never restated, so the counts are aggregated in Spark's state store. Each hour
    has one count for all successes and one per failed symbol.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "fetch_failures", source="price_requests")
        self.counts = Changelog(
            warehouse.table("live_calls"), [*_REQUEST_HOUR_KEY, "failed_symbol"]
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        requests_df = stream_df.selectExpr(
            "date(requested_at) AS request_date",
            "hour(requested_at) AS request_hour",
            "if(error_text IS NOT NULL, symbol, NULL) AS failed_symbol",
        )
        # Each state store partition writes files on every micro-batch, so use only one per core.
        spark = stream_df.sparkSession
        with setting(
            spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        ):
            return super().start(requests_df.groupBy(*requests_df.columns).count())

    def update(self, batch_df: DataFrame) -> None:
        self.counts.add(batch_df)

    def result(self) -> DataFrame:
        return (
            self.counts.current()
            .groupBy(*_REQUEST_HOUR_KEY)
            .agg(
                F.expr("sum(count) AS request_count"),
                F.expr("sum(if(failed_symbol IS NULL, 0, count)) AS failed_count"),
                F.expr("count(failed_symbol) AS failed_symbols"),
            )
            .withColumn("failure_rate", F.expr("failed_count / request_count"))
        )
