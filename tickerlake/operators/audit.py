"""Data quality checks for the history table, which has no primary key constraint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.bars import nullify_non_finite, preaggregate_skewed_tickers
from tickerlake.schemas import BAR_KEY, PRICES_AND_VOLUME
from tickerlake.session import materialize, estimate_shuffle_partitions
from tickerlake.settings import INDEX_TICKER

# Each task holds one in-memory aggregation entry per ticker and day.
ROWS_PER_TASK = 250_000

_QUALITY_CHECKS = {
    "incomplete_bars": " OR ".join(f"{name} IS NULL" for name in PRICES_AND_VOLUME),
    "nonpositive_closes": "close_price <= 0",
    "crossed_bars": "high_price < low_price",
}


def _aggregate_per_day(rows: DataFrame) -> DataFrame:
    """Aggregate check results per ticker and day. The output can safely be re-aggregated."""
    return rows.groupBy(*BAR_KEY).agg(
        F.expr("sum(copies) AS copies"),
        F.expr("min(lowest_close) AS lowest_close"),
        F.expr("max(highest_close) AS highest_close"),
        *(F.expr(f"max_by({name}, load_id) AS {name}") for name in _QUALITY_CHECKS),
        F.expr("max(load_id) AS load_id"),
    )


def compute_quality_counts(history: DataFrame) -> DataFrame:
    """Count each ticker's rows, bars, restated dates and bars that fail each quality check."""
    checks_df = nullify_non_finite(history).selectExpr(
        *BAR_KEY,
        "1L AS copies",
        "close_price AS lowest_close",
        "close_price AS highest_close",
        *(f"{condition} AS {name}" for name, condition in _QUALITY_CHECKS.items()),
        "load_id",
    )
    num_partitions = estimate_shuffle_partitions(history, ROWS_PER_TASK)
    daily_df = _aggregate_per_day(
        preaggregate_skewed_tickers(checks_df, _aggregate_per_day).repartition(
            num_partitions, "ticker"
        )
    )
    return daily_df.groupBy("ticker").agg(
        F.expr("sum(copies) AS stored_rows"),
        F.expr("count(*) AS bar_count"),
        F.expr("count_if(lowest_close < highest_close) AS restated_dates"),
        *(F.expr(f"count_if({name}) AS {name}") for name in _QUALITY_CHECKS),
    )


def _number_trading_days(history: DataFrame, index_ticker: str) -> DataFrame:
    """Return each stored date with a trading-day flag (`trades`) and its running count (`number`).

    A trading day is a date on which the index has a row. The result has at most one row per
    calendar day, so it is safe to sort in a single partition and to broadcast.
    """
    dates_df = history.groupBy("bar_date").agg(
        F.bool_or(F.col("ticker") == index_ticker).alias("trades")
    )
    return dates_df.withColumn(
        "number", F.expr("int(count_if(trades) OVER (ORDER BY bar_date))")
    )


def _find_run_boundaries(numbered_df: DataFrame) -> DataFrame:
    """Return the day numbers at which each ticker's runs of consecutive trading days start or end.

    Trading days are packed into 64-bit masks, so only masks are shuffled and only boundaries are
    sorted. If a ticker's first row falls on a non-trading day, the preceding trading day is treated
    as present, so that no gap starts before that row.
    """
    masks_df = numbered_df.groupBy(
        "ticker", F.expr("shiftright(number, 6) AS block")
    ).agg(
        F.expr("bit_or(shiftleft(bigint(trades), number & 63)) AS mask"),
        F.expr("shiftleft(1L, min(number) & 63) AS first_bit"),
        F.expr("max(number) AS last"),
    )
    return (
        masks_df.selectExpr(
            "ticker",
            "block",
            "if(block = min(block) OVER (PARTITION BY ticker), mask | first_bit, mask) AS held",
            "max(last) OVER (PARTITION BY ticker) AS last",
        )
        .withColumn("starts", F.expr("held & ~shiftleft(held, 1)"))
        .withColumn("stops", F.expr("held & ~shiftrightunsigned(held, 1)"))
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(starts | stops, bit) = 1")
        .selectExpr(
            "ticker",
            "last",
            "block * 64 + bit AS number",
            "getbit(stops, bit) AS stops",
        )
    )


def find_gaps(history: DataFrame, index_ticker: str = INDEX_TICKER) -> DataFrame:
    """Find ranges of trading days (the index's dates) that are missing between a ticker's rows."""
    calendar_df = materialize(_number_trading_days(history, index_ticker))
    trading_days_df = F.broadcast(
        calendar_df.filter("trades").select("number", "bar_date")
    )
    next_boundary_expr = "lead(number) OVER (PARTITION BY ticker ORDER BY number)"
    return (
        _find_run_boundaries(history.join(F.broadcast(calendar_df), "bar_date"))
        .withColumn("first_missed", F.expr("number + 1"))
        .withColumn("last_missed", F.expr(f"coalesce({next_boundary_expr} - 1, last)"))
        .filter("stops = 1 AND first_missed <= last_missed")
        .join(trading_days_df.toDF("first_missed", "gap_start"), "first_missed")
        .join(trading_days_df.toDF("last_missed", "gap_end"), "last_missed")
        .withColumn("missing_days", F.expr("last_missed - first_missed + 1L"))
        .select("ticker", "gap_start", "gap_end", "missing_days")
    )


def estimate_sizes(history: DataFrame, precision: int = 15) -> DataFrame:
    """Return row counts and approximate distinct ticker and bar counts, per year and in total.

    The yearly HyperLogLog sketches are merged for the total, so the table is scanned once and only
    sketches are shuffled. With 2^15 buckets the standard error is about 0.6%.
    """
    yearly_df = history.groupBy(F.expr("string(year(bar_date)) AS load_year")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64("ticker"), precision).alias("tickers"),
        F.hll_sketch_agg(F.xxhash64(*BAR_KEY), precision).alias("bars"),
    )
    return (
        yearly_df.withColumn(
            "load_year", F.expr("explode(array(lpad(load_year, 4, '0'), 'total'))")
        )
        .groupBy("load_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("ticker_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("bars")).alias("bar_estimate"),
        )
    )
