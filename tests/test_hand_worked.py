"""Test jobs on small tables against hand-computed results."""

from datetime import date
from math import nan, sqrt

import pytest
from pytest import approx

from tests.rows import day, make_feed_row, stored, values, write_tables
from tickerlake.plans import evaluation, ingest, market, modeling, refresh
from tickerlake.settings import Study

# A ticker is eligible with three trading days, provided the last is on or after day 2.
SMALL_STUDY = Study(start=day(0), eligible_since=day(0), active_on=day(2), min_days=3)


def path(ticker: str, closes: list, start_day: int = 0) -> list[tuple]:
    return [stored(ticker, day(i), close) for i, close in enumerate(closes, start_day)]


@pytest.fixture
def folder(spark, tmp_path):
    return lambda **tables: write_tables(tmp_path, tables)


def test_yearly_counts_include_empty_years_and_exclude_ineligible_tickers(
    spark, folder
):
    rows = [stored("A", day(i), 1.0) for i in (-1, 0, 0, 1, 800)] + path(
        "SHORT", [1.0] * 2, 400
    )
    counts_df = modeling.yearly_row_counts(
        spark, folder(price_history=rows), SMALL_STUDY
    )
    assert values(counts_df) == [("2023", 2), ("2024", 0), ("2025", 1), ("total", 3)]


def test_price_stability_assigns_same_rank_to_ties(spark, folder):
    rows = (
        path("FLAT", [5.0] * 3)
        + path("STEADY", [1.0, 2.0, 4.0])
        + path("WILD", [2.0, 4.0, 2.0])
    )
    ranked_df = market.price_stability(spark, folder(price_history=rows), SMALL_STUDY)
    assert values(ranked_df) == [
        ("FLAT", 2, 0, 0, 1),
        ("STEADY", 2, 0, approx(sqrt(3 / 7)), 1),
        ("WILD", 2, approx(1.5 / sqrt(2)), approx(sqrt(3) / 4), 3),
    ]


def test_change_detection_classifies_each_change_type(spark, folder):
    rows = [
        stored(ticker, day(5), 1.0) for ticker in ("ABSENT", "AHEAD", "BEHIND", "SAME")
    ]
    last_feed_days = {"AHEAD": 6, "BEHIND": 4, "NEW": 1, "SAME": 5}
    feed_rows = [
        make_feed_row(i, ticker, day(i), 1.0) for ticker, i in last_feed_days.items()
    ]
    changes_df = ingest.feed_change_detection(
        spark, folder(price_history=rows, price_feed=feed_rows)
    )
    assert values(changes_df) == [
        ("ABSENT", day(5), None, "absent"),
        ("AHEAD", day(5), day(6), "ahead"),
        ("BEHIND", day(5), day(4), "behind"),
        ("NEW", None, day(1), "new"),
    ]


def test_forecasts_are_ranked_on_common_dates_and_checked_against_accuracy_goal(
    spark, folder
):
    predictions = {"bold": [10.0, 22.0], "timid": [11.0, 21.0, 80.0]}
    forecasts = [
        ("A", day(i), price, "1", model_name, 1)
        for model_name, prices in predictions.items()
        for i, price in enumerate(prices)
    ]
    data_dir = folder(
        price_history=path("A", [10.0, 20.0, 40.0]), past_forecasts=forecasts
    )
    assert values(evaluation.best_model_per_ticker(spark, data_dir)) == [
        ("A", "timid", "1", 2, 2, 1.0)
    ]
    assert values(evaluation.forecast_accuracy_goal(spark, data_dir)) == [
        ("A", "bold", "1", 2, approx(1 - 0.1 / 2), True),
        ("A", "timid", "1", 3, approx(1 - 1.15 / 3), False),
    ]


@pytest.fixture
def scored(folder):
    """Write direction scores and closes that alternately rise and fall, starting with a rise.

    Day 2 has no score, and day 0 is scored again by a rerun.
    """
    scores = [
        (0, 0.1, 1),
        (0, 0.6, 2),
        (1, 0.9, 1),
        (3, 0.595, 1),
        (4, 0.7, 1),
        (5, 1.0, 1),
    ]
    return folder(
        price_history=path("A", [10.0, 20.0, 5.0, 40.0, 4.0, 6.0]),
        direction_scores=[
            ("A", day(i), probability, "1", run_id) for i, probability, run_id in scores
        ],
    )


def test_signals_and_accuracy_match_expected_values(spark, scored):
    signals_df = evaluation.signals_from_scores(spark, scored)
    expected = zip(map(day, range(6)), [1, 0, 1, 0, 1, 0], [1, 1, None, 0, 1, 1])
    assert values(signals_df, "bar_date", "target", "prediction") == list(expected)
    assert values(evaluation.signal_accuracy_goal(spark, scored)) == [
        ("A", "1", 4, 3, 0.75, True)
    ]


def test_higher_cutoffs_reduce_signal_count_and_recall(spark, scored):
    sweep_df = evaluation.signal_cutoff_sweep(spark, scored).filter(
        "cutoff_pct IN (55, 60, 65, 95)"
    )
    assert values(sweep_df.drop("model_version")) == [
        (55, 4, 2, 0.5, 1.0),
        (60, 3, 2, approx(2 / 3), 1.0),
        (65, 2, 1, 0.5, 0.5),
        (95, 0, 0, 0.0, 0.0),
    ]


def test_signal_trading_returns_are_compared_with_buy_and_hold(spark, scored):
    [row] = values(evaluation.signal_trading_returns(spark, scored))
    assert row[:5] == ("A", "1", 5, 3, 2)
    assert row[5:] == approx((2 * 0.25 * 1.5, 0.25, 0.6, 0.1))


def test_point_in_time_replay_has_no_survivorship_or_lookahead_bias(spark, folder):
    day_offsets = [-365, -364, 20, 400]
    closes = {
        "QQQ": [1.0, 2.0, 3.0, 1.0],
        "A": [2.0, 4.0, 6.0, 8.0],
        "DELISTED": [3.0, None, 1.0],
    }
    rows = [
        stored(t, day(i), close)
        for t in closes
        for i, close in zip(day_offsets, closes[t])
    ]
    runs_df = refresh.point_in_time_replay(
        spark, folder(price_history=rows), study=Study(min_days=3)
    )
    assert values(runs_df) == [
        (2023, "A", day(20), 3, approx(1), approx(2 + 2 * 385)),
        (2023, "DELISTED", day(20), 2, approx(-1), 3.0),
        (2024, "A", day(400), 4, approx(1 / sqrt(55)), 6.0),
    ]
