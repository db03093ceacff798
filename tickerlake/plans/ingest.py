"""Jobs that ingest the provider's price feed into the price history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import feed, loading
from tickerlake.operators.bars import (
    find_skewed_tickers,
    ordered_bars,
    compute_ticker_sizes,
)
from tickerlake.operators.days import count_distinct_days
from tickerlake.operators.directory import get_listed_symbols
from tickerlake.operators.features import with_labels
from tickerlake.reporting import log_summary
from tickerlake.schemas import BAR_KEY, BAR_VALUES
from tickerlake.session import materialize
from tickerlake.sources.changelog import Changelog
from tickerlake.sources.inputs import read_price_feed, read_price_history, read_input
from tickerlake.sources.warehouse import Warehouse


def price_fetch_capture(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the provider's latest response for each listed symbol and report its fetch status.

    Rows with a valid date from 1990 onward are written to the `landing` table. A symbol that was
    never requested, or whose latest request failed, is reported as an error and writes no rows;
    there is no fallback to an older response.
    """
    warehouse = Warehouse(spark, out_dir)
    listed_symbols = get_listed_symbols(read_input(spark, data_dir, "symbols"))
    latest_requests = materialize(
        feed.get_latest_requests(
            listed_symbols, read_input(spark, data_dir, "price_requests")
        )
    )
    response_rows = materialize(
        feed.get_response_rows(latest_requests, read_price_feed(spark, data_dir))
    )
    warehouse.table("landing").replace(response_rows.filter("kept"))
    outcomes = warehouse.table("fetch_report").replace(
        feed.summarize_fetch_outcomes(latest_requests, response_rows)
    )
    log_summary("symbols fetched", outcomes.groupBy("status").count())
    return outcomes


def feed_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the feed into accepted and quarantine tables, and return the quarantined rows.

    The rejection reason is the first failed check: an invalid date, a close that isn't a positive
    number, a high below the low, or a negative volume. Duplicate deliveries of a row count once.
    """
    warehouse = Warehouse(spark, out_dir)
    validated = materialize(
        feed.with_rejection_reason(read_price_feed(spark, data_dir))
    )
    warehouse.table("accepted_feed").replace(validated.filter("reason IS NULL"))
    rejected = warehouse.table("quarantine").replace(
        validated.filter("reason IS NOT NULL")
    )
    return rejected.select("feed_id", "symbol", "date_text", "bar_date", "reason")


def feed_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers whose latest feed and stored dates differ; if none, no load is needed."""
    return feed.detect_latest_date_changes(
        read_price_history(spark, data_dir), read_price_feed(spark, data_dir)
    )


def price_history_full_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the price table from the feed, rerun the load to verify completeness, and return it.

    The feed is deduplicated by ticker and date, keeping the latest row.
    """
    table = Warehouse(spark, out_dir).table("price_history")
    loading.load_and_verify(
        table, read_price_feed(spark, data_dir), loading.load_new_bars
    )
    return table.read().select(*BAR_KEY, *BAR_VALUES)


def price_history_incremental_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the feed bars after each ticker's latest stored date, and return the added rows.

    Existing rows are never modified; gaps and restatements are handled by the backfill and upsert
    jobs. The load is rerun as an idempotency check and must find no new rows.
    """
    table = Warehouse(spark, out_dir).copy_of(data_dir, "price_history")
    existing_folders = table.folders()
    loading.load_and_verify(
        table, read_price_feed(spark, data_dir), loading.load_new_bars
    )
    return table.added_since(existing_folders).select(*BAR_KEY, *BAR_VALUES)


def price_history_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill gaps in the history with feed bars of any date, and return date counts per ticker.

    An existing bar is kept even if its prices are null. Added dates count as backfilled if they
    precede the ticker's latest date before the load, and as appended otherwise.
    """
    table = Warehouse(spark, out_dir).copy_of(data_dir, "price_history")
    existing_folders = table.folders()
    counts_before = count_distinct_days(table.read())
    loading.load_and_verify(
        table, read_price_feed(spark, data_dir), loading.load_missing_bars
    )
    counts = (
        counts_before.join(table.added_since(existing_folders), "ticker", "full")
        .groupBy("ticker")
        .agg(
            F.expr("coalesce(max(stored_dates), 0) AS dates_before"),
            F.expr("count_if(bar_date < last_date) AS dates_backfilled"),
            F.expr(
                "count(bar_date) - count_if(bar_date < last_date) AS dates_appended"
            ),
        )
    )
    counts_after = count_distinct_days(table.read()).selectExpr(
        "ticker", "stored_dates AS dates_after"
    )
    return counts.join(counts_after, "ticker")


def price_history_load_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed in batches by fetch date, stop halfway and restart, and return the added rows.

    This simulates recovery after an outage. Each row carries the date of the batch that added it,
    and the result matches an uninterrupted run.
    """
    warehouse = Warehouse(spark, out_dir)
    price_feed = read_price_feed(spark, data_dir)
    table = warehouse.copy_of(data_dir, "price_history")
    existing_folders = table.folders()
    batch_dates = loading.get_batch_dates(price_feed)
    if batch_dates:
        loading.load_by_fetch(
            table, price_feed, stop_at=batch_dates[len(batch_dates) // 2]
        )
        loading.load_by_fetch(warehouse.table("price_history"), price_feed)
    return table.added_since(existing_folders).select(
        *BAR_KEY, "close_price", "volume", "batch_date"
    )


def price_history_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and restated feed bars into the history, and tag each bar with its change type.

    A feed bar replaces the entire stored bar, even where its values are null. Only changed rows are
    written, and they are visible to every job that reads the history; `history_rewrite_by_year`
    removes the superseded rows. Every bar is returned once, as inserted, updated or unchanged.
    """
    table = Warehouse(spark, out_dir).copy_of(data_dir, "price_history")
    existing_folders = table.folders()
    ticker_sizes = materialize(compute_ticker_sizes(table.read()))
    load_id = loading.upsert_bars(table, read_price_feed(spark, data_dir), ticker_sizes)
    skewed_tickers = find_skewed_tickers(
        ticker_sizes.union(compute_ticker_sizes(table.added_since(existing_folders)))
    )
    change_type = f"if(load_id = {load_id}, change_type, 'unchanged') AS change_type"
    merged = table.read().selectExpr(*BAR_KEY, *BAR_VALUES, change_type, "load_id")
    return ordered_bars(merged, skewed_tickers)


def label_refresh_after_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label new feed bars, relabel the previously latest bars, and append both to `labels`.

    The `labels` table is built from the history once and is append-only after that. Taking the
    highest `revision` per key gives the same result as a full recompute. Returns the appended rows.
    """
    table = Warehouse(spark, out_dir).table("labels")
    if not table.exists():
        Changelog(table, BAR_KEY).add(
            with_labels(ordered_bars(read_price_history(spark, data_dir)))
        )
    updates = loading.refresh_labels(table, read_price_feed(spark, data_dir))
    return updates.select(*BAR_KEY, "close_price", "next_close", "target", "is_new")
