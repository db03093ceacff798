"""Exact sets of stored dates, encoded as one bitmask per ticker and block of 64 calendar days.

Bitmasks are combined map-side and are unaffected by duplicates, so finding a ticker's dates
shuffles about 1/45 as many rows as a `distinct` over ticker and date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import join_lookup

_DAY_BIT_EXPR = "shiftleft(1L, unix_date(bar_date) & 63)"


def get_day_block(date_column: str = "bar_date") -> Column:
    """Return the index of the 64-day block that contains the date."""
    return F.expr(f"shiftright(unix_date({date_column}), 6)")


def get_block_years(blocks: DataFrame) -> set[int]:
    """Return the calendar years that the blocks overlap."""
    bounds_df = blocks.selectExpr("explode(array(block * 64, block * 64 + 63)) AS day")
    years_df = bounds_df.selectExpr("year(date_from_unix_date(day))").distinct()
    return {row[0] for row in years_df.collect()}


def build_day_bitmasks(df: DataFrame, *keys: str, counted: str = "true") -> DataFrame:
    """Build a date `mask` per ticker, `keys` and block from rows matching the `counted` predicate.

    `last_date` and `stored_rows` cover all rows, including those that don't match.
    """
    return df.groupBy("ticker", *keys, get_day_block().alias("block")).agg(
        F.expr(f"bit_or(if({counted}, {_DAY_BIT_EXPR}, 0L)) AS mask"),
        F.expr("max(bar_date) AS last_date"),
        F.expr("count(*) AS stored_rows"),
    )


def count_days_and_rows(df: DataFrame, *keys: str, counted: str = "true") -> DataFrame:
    """Return the output of `count_distinct_days` plus the total row count as `stored_rows`."""
    return (
        build_day_bitmasks(df, *keys, counted=counted)
        .groupBy("ticker", *keys)
        .agg(
            F.expr("sum(bit_count(mask)) AS stored_dates"),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(stored_rows) AS stored_rows"),
        )
    )


def count_distinct_days(df: DataFrame, *keys: str, counted: str = "true") -> DataFrame:
    """Count the distinct dates of rows matching the `counted` predicate, per ticker and `keys`.

    Also returns `last_date`, which covers all rows, including those that don't match.
    """
    return count_days_and_rows(df, *keys, counted=counted).drop("stored_rows")


def semi_join_on_bar_key(stored_df: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the stored rows that match a bar on ticker and date.

    As bitmasks, even millions of bars are compact enough to filter the table before any shuffle.
    """
    masks_df = build_day_bitmasks(bars).select("ticker", "block", "mask")
    joined_df = join_lookup(
        stored_df.withColumn("block", get_day_block()), masks_df, ["ticker", "block"]
    )
    return joined_df.filter(f"(mask & {_DAY_BIT_EXPR}) != 0").select(*stored_df.columns)


def anti_join_on_bar_key(bars: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the bars that match no stored row on ticker and date."""
    masks_df = build_day_bitmasks(stored_df).select("ticker", "block", "mask")
    return (
        bars.withColumn("block", get_day_block())
        .join(masks_df, ["ticker", "block"], "left")
        .filter(f"(coalesce(mask, 0L) & {_DAY_BIT_EXPR}) = 0")
        .drop("block", "mask")
    )
