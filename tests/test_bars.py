"""Test deduplication to one bar per ticker and day with duplicate, restated and skewed rows."""

from datetime import date
from math import inf, nan

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal
from tests.rows import day, create_df, stored, values
from tickerlake.functions.values import parse_trading_date
from tickerlake.operators import bars, days, universe
from tickerlake.settings import EligibilityRule
from tickerlake.sources.inputs import read_price_history


@pytest.mark.parametrize("reduce", [bars.current_bars, bars.ordered_bars])
def test_deduplication_keeps_entire_row_from_latest_load(spark, reduce):
    rows = [
        stored("A", day(0), 1.0, load_id=1),
        stored("A", day(0), None, load_id=2, volume=None),
        stored("A", day(1), nan),
        stored("A", day(2), -inf),
        stored("a", day(0), 0.0),
    ]
    deduplicated_df = reduce(create_df(spark, rows * 2, "price_history"))
    assert values(deduplicated_df, "ticker", "close_price", "volume") == [
        ("A", None, None),
        ("A", None, 100),
        ("A", None, 100),
        ("a", 0.0, 100),
    ]


@pytest.mark.parametrize(
    ("heavy_rows", "max_heavy"),
    [(10**9, 1000), (20_000, 1000), (3000, 1000), (3000, 2)],
    ids=["none heavy", "index heavy", "several heavy", "too many to name"],
)
def test_ordered_bars_match_current_bars_regardless_of_skew(
    spark, awkward_dir, monkeypatch, heavy_rows, max_heavy
):
    monkeypatch.setattr(bars, "HEAVY_ROWS", heavy_rows)
    monkeypatch.setattr(bars, "MAX_HEAVY_TICKERS", max_heavy)
    history_df = read_price_history(spark, awkward_dir)
    assert_tables_equal(
        bars.ordered_bars(history_df),
        bars.current_bars(history_df).drop("load_id"),
        tolerance=0,
    )


def test_modeling_set_is_unchanged_when_tickers_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    history_df = read_price_history(spark, awkward_dir)
    prefiltered_df = universe.build_modeling_set(history_df)
    monkeypatch.setattr(universe, "MAX_BROADCAST_ROWS", 2)
    assert_tables_equal(
        universe.build_modeling_set(history_df), prefiltered_df, tolerance=0
    )


def test_day_sets_are_exact_across_blocks_and_before_epoch(spark):
    dates = [
        date(1969, 12, 31),
        date(1901, 5, 5),
        date(9999, 12, 31),
        *map(day, range(0, 200, 3)),
    ]
    history_df = create_df(
        spark, [stored("A", d, 1.0) for d in dates] * 3, "price_history"
    )
    assert values(days.count_distinct_days(history_df)) == [
        ("A", len(dates), date(9999, 12, 31))
    ]

    lookup_keys = [(ticker, day(i)) for ticker in "AB" for i in range(130)]
    keys_df = create_df(spark, lookup_keys, "ticker string, bar_date date")
    missing_df = days.anti_join_on_bar_key(keys_df, history_df)
    assert values(missing_df) == [
        (t, d) for t, d in lookup_keys if t == "B" or d not in dates
    ]
    assert_tables_equal(
        days.semi_join_on_bar_key(keys_df, history_df), keys_df.exceptAll(missing_df)
    )


def test_eligibility_bounds_are_inclusive(spark):
    rule = EligibilityRule(since=day(10), min_days=3, active_on=day(20))
    day_offsets = {
        "EXACT": [10, 11, 20],
        "TOO_OLD": [9, 11, 20],
        "STOPPED": [10, 11, 19],
    }
    rows = [
        stored(ticker, day(i), None)
        for ticker in day_offsets
        for i in day_offsets[ticker]
    ]
    history_df = create_df(spark, rows * 2, "price_history")
    assert values(universe.get_eligible_tickers(history_df, rule)) == [
        ("EXACT", day(20))
    ]


def test_parse_trading_date_ignores_time_and_utc_offset(spark):
    expected = {
        "2024-01-10 23:30:00-05:00": date(2024, 1, 10),
        "2024-01-10T00:00:00+09:00": date(2024, 1, 10),
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-1-10": None,
        "2024-01-1\n": None,
        "2024": None,
    }
    texts_df = create_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(texts_df.select(F.col("text"), parse_trading_date("text")).collect())
        == expected
    )
