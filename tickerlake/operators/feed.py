"""Normalize and validate provider feed rows, and compare them with stored bars."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.values import finite_or_null, parse_trading_date
from tickerlake.operators.bars import (
    get_last_dates,
    get_last_n_rows,
    get_latest_records,
    nullify_non_finite,
)
from tickerlake.operators.features import with_labels
from tickerlake.operators.joins import join_large, join_lookup
from tickerlake.schemas import BAR_KEY, BAR_VALUES, FEED_TO_STORED
from tickerlake.settings import FETCH_START, Period


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Rename feed columns to the stored schema, parse `bar_date` and nullify non-finite values."""
    renamed = feed.withColumnsRenamed(FEED_TO_STORED)
    dated = renamed.withColumn("bar_date", parse_trading_date("date_text")).drop(
        "date_text"
    )
    return nullify_non_finite(dated)


def get_latest_feed_bars(feed: DataFrame, *keys: str) -> DataFrame:
    """Return the latest feed row per ticker, day and `keys`, dropping rows with an invalid date."""
    bars = (
        normalize_feed(feed)
        .drop("request_id", "fetched_at")
        .filter("bar_date IS NOT NULL")
    )
    return get_latest_records(bars, [*BAR_KEY, *keys], "feed_id")


def get_feed_closes(feed: DataFrame) -> DataFrame:
    """Return the latest close of each feed bar, including null closes, with its `feed_id`."""
    return get_latest_feed_bars(
        feed.select("symbol", "date_text", "px_close", "feed_id")
    )


def with_rejection_reason(feed: DataFrame) -> DataFrame:
    """Deduplicate feed rows and add `bar_date` and the first failed check, if any, as `reason`."""
    reason = (
        F.when(F.isnull("bar_date"), "bad_date")
        .when(F.coalesce(finite_or_null("px_close") <= 0, F.lit(True)), "bad_close")
        .when(finite_or_null("px_high") < finite_or_null("px_low"), "high_below_low")
        .when(F.col("px_volume") < 0, "negative_volume")
    )
    dated = feed.distinct().withColumn("bar_date", parse_trading_date("date_text"))
    return dated.withColumn("reason", reason)


def get_latest_requests(symbols: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each symbol's latest `request_id` and `error_text`, or nulls if never requested."""
    request_log = requests.select("symbol", "request_id", "error_text")
    return symbols.join(
        get_latest_records(request_log, ["symbol"], "request_id"), "symbol", "left"
    )


def get_response_rows(
    requests: DataFrame, feed: DataFrame, start: date = FETCH_START
) -> DataFrame:
    """Return the rows of successful requests, flagged `kept` if dated on or after `start`."""
    successful_requests = requests.filter("error_text IS NULL").select(
        "symbol", "request_id"
    )
    responses = normalize_feed(
        join_lookup(feed.drop("symbol").distinct(), successful_requests, "request_id")
    )
    return responses.withColumn(
        "kept", F.expr(f"coalesce({Period(start).condition}, false)")
    )


def summarize_fetch_outcomes(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize each symbol's request: its status, row counts and date range."""
    counts = responses.groupBy(F.col("ticker").alias("symbol")).agg(
        F.expr("count_if(kept) AS rows_kept"),
        F.expr("count_if(NOT kept) AS rows_dropped"),
        F.expr("min(bar_date) FILTER (WHERE kept) AS first_date"),
        F.expr("max(bar_date) FILTER (WHERE kept) AS last_date"),
    )
    status = (
        "CASE WHEN request_id IS NULL OR error_text IS NOT NULL THEN 'error' "
        "WHEN rows_kept > 0 THEN 'captured' ELSE 'empty' END AS status"
    )
    return (
        requests.join(counts, "symbol", "left")
        .fillna({"rows_kept": 0, "rows_dropped": 0})
        .selectExpr("symbol", status, *counts.columns[1:], "error_text")
    )


def detect_latest_date_changes(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the tickers whose latest date differs between the stored history and the feed."""
    stored_dates = get_last_dates(history).withColumnRenamed("last_date", "stored_date")
    feed_dates = get_last_dates(normalize_feed(feed)).withColumnRenamed(
        "last_date", "feed_date"
    )
    status = F.expr(
        "CASE WHEN stored_date IS NULL THEN 'new' WHEN feed_date IS NULL THEN 'absent' "
        "WHEN feed_date > stored_date THEN 'ahead' ELSE 'behind' END"
    )
    return (
        stored_dates.join(feed_dates, "ticker", "full")
        .filter("stored_date IS DISTINCT FROM feed_date")
        .withColumn("status", status)
    )


def filter_after_watermark(bars: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Keep bars dated after their `last_date` watermark, and all bars without a watermark."""
    joined = bars.join(watermarks, watermarks.drop("last_date").columns, "left")
    return joined.filter("last_date IS NULL OR bar_date > last_date").drop("last_date")


def get_new_bars_by_batch(feed: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the bars that incremental loads would append, with one load per `batch_date`.

    A ticker's watermark after each load is the running maximum of its bar dates, so all loads
    can be computed in a single pass over the feed.
    """
    bars = get_latest_feed_bars(
        feed.withColumn("batch_date", F.expr("date(fetched_at)")), "batch_date"
    )
    batch_keys = ["ticker", "batch_date"]
    window = Window.partitionBy("ticker").orderBy("batch_date")
    prior_max_date = F.max("batch_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_watermarks = (
        bars.groupBy(*batch_keys)
        .agg(F.max("bar_date").alias("batch_last"))
        .join(watermarks, "ticker", "left")
        .select(*batch_keys, F.greatest("last_date", prior_max_date).alias("last_date"))
    )
    return filter_after_watermark(bars, batch_watermarks)


def detect_changed_bars(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Return bars that are new or differ from `stored`, with `change_type` inserted or updated."""
    values_struct = f"struct({', '.join(BAR_VALUES)})"
    change_type = "if(stored IS NULL, 'inserted', 'updated') AS change_type"
    return (
        join_large(
            bars,
            stored.selectExpr(*BAR_KEY, f"{values_struct} AS stored"),
            BAR_KEY,
            "left",
        )
        .filter(f"stored IS DISTINCT FROM {values_struct}")
        .selectExpr(*BAR_KEY, *BAR_VALUES, change_type)
    )


def compute_label_updates(labeled: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the labels that an incremental load of `bars` inserts or updates, with `is_new`.

    A label looks one bar ahead, so only each ticker's last stored label can change.
    """
    columns = [*BAR_KEY, "close_price"]
    last_stored = get_last_n_rows(labeled.select(*columns)).withColumn(
        "is_new", F.lit(False)
    )
    last_date = F.expr("max(if(is_new, NULL, bar_date)) OVER (PARTITION BY ticker)")
    candidates = (
        last_stored.union(bars.select(*columns, F.lit(True)))
        .withColumn("last_date", last_date)
        .filter("NOT is_new OR last_date IS NULL OR bar_date > last_date")
        .withColumn("gained", F.expr("bool_or(is_new) OVER (PARTITION BY ticker)"))
    )
    return with_labels(candidates.filter("gained").drop("last_date", "gained"))
