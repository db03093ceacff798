"""Tests that stored runs and models are versioned, immutable and scored from storage."""

from dataclasses import replace
from datetime import date
from shutil import copytree

import numpy as np
import pytest

from tests import planted_market
from tests.compare import assert_tables_equal, run_sql
from tests.rows import make_feed_row, values, write_tables
from tickerlake import cli
from tickerlake.plans import evaluation, forecasting, modeling_sql
from tickerlake.plans.evaluation import RunSelection
from tickerlake.plans.refresh import BACKTEST_STAGES, refresh_and_backtest
from tickerlake.schemas import PRICES_AND_VOLUME
from tickerlake.settings import LINEAR_MODEL, Study
from tickerlake.sources.warehouse import Warehouse

FEED = [make_feed_row(i, "NA", date(2024, 4, i), 100.0 + i % 3) for i in range(1, 6)]
FEED += [
    make_feed_row(6, "NA", date(2024, 4, 2), None),
    make_feed_row(7, "NA", date(2024, 3, 1), 1.0),
]
FEED += [make_feed_row(8, "YOUNG", date(2024, 4, 1), 1.0)]


@pytest.fixture
def market(spark, tmp_path):
    """Return an input data directory that is also used as the warehouse directory."""
    feed = [(row[0], row[0], *row[2:]) for row in FEED]
    return write_tables(
        tmp_path, {"price_history": planted_market.history(), "price_feed": feed}
    )


def load_labeled_bars(data_dir):
    bars = run_sql(data_dir, modeling_sql.DIRECTION_LABELS).to_pandas()
    return bars.sort_values(["ticker", "bar_date"])


def compute_trend_errors(bars, cutoff):
    """Fit a linear trend from 2023-01-01 until `cutoff`; return relative errors from then on."""
    days = np.array([day.toordinal() for day in bars["bar_date"]])
    closes = bars["close_price"]
    is_train = (bars["bar_date"] >= date(2023, 1, 1)) & (bars["bar_date"] < cutoff)
    trend = np.polynomial.Polynomial.fit(days[is_train], closes[is_train], 1)
    return (abs(closes - trend(days)) / closes)[bars["bar_date"] >= cutoff]


def test_latest_run_is_scored_unless_run_id_is_given(spark, market):
    bars = (
        load_labeled_bars(market)
        .query("ticker == 'NA'")
        .dropna(subset=PRICES_AND_VOLUME)
    )
    run1_errors, run2_errors = (
        compute_trend_errors(bars, day) for day in (date(2023, 10, 1), date(2024, 1, 1))
    )

    def assert_scores(df, column, errors):
        expected = [(len(errors), pytest.approx(1 - errors.mean()))]
        assert values(df.where("ticker = 'NA'"), "n", column) == expected

    latest_scores = forecasting.forecast_runs_and_accuracy(spark, market, market)
    assert_scores(
        latest_scores, "line_accuracy", run2_errors.combine_first(run1_errors)
    )
    assert (
        latest_scores.where(
            "forest_accuracy > line_accuracy AND forest_meets_goal"
        ).count()
        >= 2
    )
    run1_scores = forecasting.forecast_runs_and_accuracy(
        spark, market, market, cutoffs=[], run_id=1
    )
    assert_scores(run1_scores, "line_accuracy", run1_errors)
    run2_scores = evaluation.forecast_accuracy_goal(
        spark, market, RunSelection(own=True, run_id=2)
    )
    assert_scores(
        run2_scores.where(f"model_name = '{LINEAR_MODEL}'"), "accuracy", run2_errors
    )


def test_backtest_pipeline_uses_loaded_bars_and_scores_only_its_own_run(
    spark, market, caplog
):
    study = Study(first_fold=2900, step=200)
    with caplog.at_level("INFO", "tickerlake"):
        scores = refresh_and_backtest(spark, market, market, study=study)
    example_counts = load_labeled_bars(market).dropna().groupby("ticker").size()
    # The load adds three examples: the last stored bar gains a next close, and two new bars
    # are complete and have a next close.
    example_counts["NA"] += 3
    last_dates = {
        "": date(2024, 3, 27),
        "NA": date(2024, 4, 4),
        "QQQ": date(2024, 3, 27),
    }
    assert values(scores, "ticker", "fold_count", "n", "last_date") == [
        (ticker, 2, example_counts[ticker] - 2900, last_date)
        for ticker, last_date in last_dates.items()
    ]
    assert scores.where("hit_rate > greatest(base_rate, 1 - base_rate)").count() == 3
    assert "up_precision" in caplog.text
    goal_scores = evaluation.signal_accuracy_goal(spark, market, RunSelection(own=True))
    common_columns = ["ticker", "n", "hit_rate", "meets_goal"]
    assert_tables_equal(
        goal_scores.select(common_columns), scores.select(common_columns)
    )

    only_backtest = replace(BACKTEST_STAGES, load=False, label=False)
    assert_tables_equal(
        refresh_and_backtest(spark, market, market, only_backtest, study=study), scores
    )
    only_score = replace(only_backtest, backtest=False)
    assert_tables_equal(refresh_and_backtest(spark, market, market, only_score), scores)
    run_counts = (
        Warehouse(spark, market).table("signals").read().groupBy("run_id").count()
    )
    assert values(run_counts) == [
        (run_id, sum(example_counts - 2900)) for run_id in (1, 2)
    ]
    no_folds = Study(first_fold=9999)
    assert refresh_and_backtest(
        spark, market, market, only_backtest, study=no_folds
    ).isEmpty()


def test_cli_accepts_date_and_fold_options(spark, planted_dir, tmp_path):
    data_dir = str(copytree(planted_dir, tmp_path / "market"))
    export_dir = str(tmp_path / "folds")
    options = [
        "--start",
        "2024-01-01",
        "--min-days",
        "300",
        "--first-fold",
        "40",
        "--step",
        "20",
    ]
    cli.main(["walk_forward_folds", data_dir, "--csv", export_dir, *options])
    folds = spark.read.csv(export_dir, header=True).where("ticker = 'YOUNG'")
    assert values(folds, "fold", "train_start", "train_rows", "test_rows") == [
        ("0", "2024-01-01", "40", "20"),
        ("1", "2024-01-01", "60", "3"),
    ]
