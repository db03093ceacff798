"""Idempotent strategies for loading provider rows into a stored table.

The incremental load and the backfill work on any `Table`, in Parquet or in a database.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.bars import current_bars, get_last_dates, filter_to_date_range
from tickerlake.operators.days import semi_join_on_bar_key, anti_join_on_bar_key
from tickerlake.operators.feed import (
    filter_after_watermark,
    detect_changed_bars,
    get_latest_feed_bars,
    compute_label_updates,
    get_new_bars_by_batch,
)
from tickerlake.reporting import log
from tickerlake.schemas import BAR_KEY
from tickerlake.session import materialize, make_scratch_path
from tickerlake.sources.changelog import Changelog
from tickerlake.sources.table import Table
from tickerlake.sources.warehouse import ParquetTable, get_distinct_years


def get_next_id(df: DataFrame, column: str) -> int:
    """Return the maximum of `column` plus one, or 1 if it has no values."""
    return df.selectExpr(f"coalesce(max({column}), 0)").first()[0] + 1


def _append_load(table: Table, bars: DataFrame, loads: DataFrame) -> int:
    """Append `bars` with the next `load_id` after those in `loads`, and return the row count.

    An empty load leaves an existing table untouched. The bars are materialized before the write
    because they depend on the table's contents. Repartitioning by ticker ensures that a database
    that commits per task never holds a partial load for a ticker.
    """
    bars = materialize(bars.repartition("ticker"))
    count = bars.count()
    if count or not table.exists():
        table.append(bars.withColumn("load_id", F.lit(get_next_id(loads, "load_id"))))
    log.info("bars appended: %d", count)
    return count


def load_new_bars(table: Table, feed: DataFrame) -> int:
    """Append the feed bars after each ticker's latest stored date, and return the row count."""
    aggregations = F.max("bar_date").alias("last_date"), F.max("load_id").alias(
        "load_id"
    )
    watermarks = materialize(table.read().groupBy("ticker").agg(*aggregations))
    return _append_load(
        table,
        filter_after_watermark(get_latest_feed_bars(feed), watermarks.drop("load_id")),
        watermarks,
    )


def load_missing_bars(table: Table, feed: DataFrame) -> int:
    """Backfill all feed bars missing from the table, however old, and return the row count."""
    stored = table.read()
    return _append_load(
        table, anti_join_on_bar_key(get_latest_feed_bars(feed), stored), stored
    )


def load_and_verify(
    table: Table, feed: DataFrame, load_fn: Callable[[Table, DataFrame], int]
) -> int:
    """Run a load, then rerun it to verify that every bar was written."""
    count = load_fn(table, feed)
    if missing_count := load_fn(table, feed):
        raise RuntimeError(
            f"{missing_count} bars were still missing after a load of {count}"
        )
    return count


def get_batch_dates(feed: DataFrame) -> list[date]:
    """Return the feed's distinct fetch dates, oldest first."""
    return sorted(
        row[0] for row in feed.selectExpr("date(fetched_at)").distinct().collect()
    )


def load_by_fetch(
    table: ParquetTable, feed: DataFrame, stop_at: date | None = None
) -> None:
    """Run one incremental load per fetch date, oldest first, up to but excluding `stop_at`.

    Each batch is written atomically, and reloading a stored batch is a no-op. A run that was
    stopped or failed mid-batch can therefore simply be restarted.
    """
    if stop_at:
        feed = feed.filter(f"fetched_at < TIMESTAMP_NTZ '{stop_at}'")
    spark, stored = feed.sparkSession, table.read()
    new_bars = get_new_bars_by_batch(feed, get_last_dates(stored))
    staging_path = make_scratch_path(spark)
    new_bars.hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(
        staging_path
    )
    staged = spark.read.schema(new_bars.schema).parquet(staging_path)
    batch_dates = sorted(
        row[0] for row in staged.select("batch_date").distinct().collect()
    )
    for load_id, batch_date in enumerate(
        batch_dates, start=get_next_id(stored, "load_id")
    ):
        table.append(
            staged.filter(F.col("batch_date") == batch_date).withColumn(
                "load_id", F.lit(load_id)
            )
        )
        log.info("appended the batch of %s", batch_date)


def upsert_bars(
    table: ParquetTable, feed: DataFrame, loads: DataFrame | None = None
) -> int:
    """Upsert new and restated feed bars into the history, and return their `load_id`.

    Only changed bars are written, as a new load that supersedes the stored versions. Existing
    data is never rewritten, and only stored rows whose key appears in the feed are compared.
    Pass a summary containing the table's highest `load_id` as `loads` to avoid scanning for it.
    """
    loads = table.read() if loads is None else loads
    bars = materialize(get_latest_feed_bars(feed))
    load_id = get_next_id(loads, "load_id")
    stored_in_range = filter_to_date_range(table.read(get_distinct_years(bars)), bars)
    changes = materialize(
        detect_changed_bars(
            bars, current_bars(semi_join_on_bar_key(stored_in_range, bars))
        )
    )
    if not changes.isEmpty():
        table.append(changes.withColumn("load_id", F.lit(load_id)))
    return load_id


def refresh_labels(table: ParquetTable, feed: DataFrame) -> DataFrame:
    """Append label updates for the feed's new bars to the changelog, and return the added rows."""
    # Only each ticker's last bar is needed, and it is among the few rows with a null `next_close`.
    updates = materialize(
        compute_label_updates(
            table.read().filter("next_close IS NULL"), get_latest_feed_bars(feed)
        )
    )
    if not updates.isEmpty():
        Changelog(table, BAR_KEY).add(updates)
    return updates
