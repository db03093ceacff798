"""Test labels, rolling predictors and train/test splits."""

import numpy as np
import pytest

from tests.compare import assert_tables_equal
from tests.rows import CLOSES_SCHEMA, day, create_df, create_closes_df, values
from tickerlake.operators import features, splits
from tickerlake.operators.trailing import with_trailing_moments, with_trailing_sums
from tickerlake.operators.universe import build_modeling_set
from tickerlake.settings import WalkForward
from tickerlake.sources.inputs import read_price_history


def test_predictors_match_hand_computed_values(spark):
    series = zip([10.0, 11.0, 11.0, 9.0, 12.0, 15.0], [100, 300, 0, 0, 200, 200])
    rows = [("A", day(i), *bar) for i, bar in enumerate(series)]
    bars_df = create_df(spark, rows, f"{CLOSES_SCHEMA}, volume long")
    result_df = features.with_predictors(features.with_labels(bars_df), [2]).orderBy(
        "bar_date"
    )
    columns = result_df.toArrow().to_pydict()
    assert columns["next_close"] == [11, 11, 9, 12, 15, None]
    assert columns["target"] == [1, 0, 0, 1, 1, 0]
    assert columns["close_ratio_2"] == pytest.approx(
        [None, 22 / 21, 1, 0.9, 8 / 7, 10 / 9]
    )
    assert columns["volume_ratio_2"] == [None, 1.5, 0, None, 2, 1]
    assert columns["trend_2"] == [None, None, 1, 0, 1, 2]


def test_trailing_sums_match_brute_force_for_any_window_length(spark):
    closes = list(np.random.default_rng(1).normal(5, 9, 700))
    closes[40], closes[330] = None, 1e300
    lengths = [1, 2, 4, 5, 6, 24, 25, 26, 124, 125, 126, 251]
    sums_df = with_trailing_sums(
        create_closes_df(spark, A=closes, B=[1.0]), {"close_price": lengths}
    )
    columns = sums_df.filter("ticker = 'A'").orderBy("bar_date").toArrow().to_pydict()
    for length in lengths:
        windows = [
            ([None] * length + closes)[i + 1 : i + 1 + length]
            for i in range(len(closes))
        ]
        expected = [np.nan if None in window else sum(window) for window in windows]
        actual = np.array(columns[f"close_price_sum_{length}"], float)
        np.testing.assert_allclose(actual, expected, rtol=1e-12)


@pytest.mark.parametrize("length", [2, 25, 37])
def test_trailing_moments_are_numerically_stable_for_large_means(spark, length):
    x, y = 1e6 + np.random.default_rng(2).normal(size=(2, 120))
    y[60:] = 0.1
    rows = [("A", day(i), x[i], y[i]) for i in range(120)]
    pairs_df = create_df(
        spark, rows, "ticker string, bar_date date, x double, y double"
    )
    actual = (
        with_trailing_moments(pairs_df, "x", "y", length).orderBy("bar_date").collect()
    )
    assert actual[length - 2].moments.xy is None
    for end in range(length, 121):
        (xx, xy), (_, yy) = np.cov(x[end - length : end], y[end - length : end]) * (
            length - 1
        )
        m = actual[end - 1].moments
        assert (m.n, m.xx, m.yy, m.xy) == pytest.approx(
            (length, xx, yy, xy), rel=1e-6, abs=1e-6
        )
    assert actual[-1].moments.yy == 0


def test_predictors_have_no_lookahead_bias(spark, sample_dir):
    bars_df = build_modeling_set(read_price_history(spark, sample_dir))
    before_cutoff = "bar_date < '2015-06-01'"

    def compute_predictors(df):
        enriched_df = features.with_predictors(features.with_labels(df))
        return enriched_df.filter(before_cutoff).drop("next_close", "target")

    assert_tables_equal(
        compute_predictors(bars_df),
        compute_predictors(bars_df.filter(before_cutoff)),
        tolerance=0,
    )


def test_holdout_assigns_short_history_entirely_to_test_set(spark):
    split_df = splits.split_holdout(
        create_closes_df(spark, A=[1.0] * 4, B=[1.0] * 2), test_bars=3
    )
    assert [split_name for *_, split_name in values(split_df)] == ["train"] + [
        "test"
    ] * 5


def test_walk_forward_assigns_one_fold_per_test_bar_and_excludes_future_bars(spark):
    bars_df = create_closes_df(
        spark, LONG=[1.0] * 12, ONE_MORE=[1.0] * 6, EXACT=[1.0] * 5
    )
    assigned_df = splits.assign_fold_tasks(
        bars_df, WalkForward(start=5, step=3), per_task=2
    )
    expected_folds = [-1] * 5 + [0, 0, 0, 1, 1, 1, 2]
    assert values(assigned_df, "ticker", "task", "bar_date", "test_fold") == [
        (ticker, task, day(i), expected_folds[i])
        for ticker, task, num_bars in [
            ("LONG", 0, 11),
            ("LONG", 1, 12),
            ("ONE_MORE", 0, 6),
        ]
        for i in range(num_bars)
    ]


@pytest.mark.parametrize(("step", "per_task"), [(3, 2), (1, 4), (7, 1), (10**9, 4)])
def test_fold_task_series_match_row_level_assignments(spark, step, per_task):
    closes = [float(i * 7 % 13) for i in range(12)]
    bars_df = create_closes_df(
        spark, LONG=closes, ONE_MORE=[None, *closes[:5]], EXACT=closes[:5]
    )
    repartitioned_df = bars_df.repartition(3, "close_price")
    walk_forward = WalkForward(5, step)
    assigned_df = splits.assign_fold_tasks(repartitioned_df, walk_forward, per_task)
    series_df = splits.collect_fold_task_series(
        repartitioned_df, walk_forward, per_task
    )
    exploded_rows = [
        (ticker, task, *bar)
        for ticker, task, *arrays in values(
            series_df, "ticker", "task", "bar_date", "close_price"
        )
        for bar in zip(*arrays, strict=True)
    ]
    assert (
        exploded_rows
        == values(assigned_df, "ticker", "task", "bar_date", "close_price")
        != []
    )
    test_folds_df = assigned_df.filter(f"test_fold >= task * {per_task}").select(
        "ticker", "task", "test_fold"
    )
    series_folds_df = series_df.selectExpr("ticker", "task", "explode(folds)")
    assert values(series_folds_df) == values(test_folds_df.distinct())
