"""Tests for running models through the per-ticker, per-fold and pooled operators."""

import numpy as np
import pandas as pd
import pytest
from tests.rows import day, create_df, create_closes_df, values
from tickerlake.operators import per_ticker, pooled
from tickerlake.operators.splits import split_holdout
from tickerlake.settings import WalkForward

EXAMPLES_SCHEMA = "ticker string, bar_date date, x double, target int"


def test_failing_ticker_gets_error_row_without_affecting_others(spark):
    def model(bars: pd.DataFrame) -> pd.DataFrame:
        ticker = bars["ticker"].iloc[0]
        if ticker == "RAISES":
            raise ArithmeticError
        first, last = bars["close_price"].iloc[[0, -1]]
        result = pd.DataFrame(
            {"change": ["up" if ticker == "MISTYPED" else last - first]}
        )
        return result[:0] if ticker == "SILENT" else result

    bars = create_closes_df(
        spark, GOOD=[1.0, 9.0, 4.0], RAISES=[1.0], MISTYPED=[1.0], SILENT=[1.0]
    )
    extra_tickers = create_df(spark, [("NO_BARS",), ("GOOD",)], "ticker string")
    out_of_order = bars.orderBy("close_price", ascending=False)
    results = per_ticker.apply_per_ticker(
        out_of_order, model, "change double", extra_tickers
    )
    assert [(*row[:-1], bool(row[-1])) for row in values(results)] == [
        ("GOOD", "ok", 3, 3.0, False),
        ("MISTYPED", "error", 1, None, True),
        ("NO_BARS", "error", 0, None, True),
        ("RAISES", "error", 1, None, True),
    ]


def test_each_fold_fits_a_new_model_on_exactly_the_preceding_rows(spark):
    class SpyModel:
        seen = ()

        def fit(self, features, labels):
            self.seen += tuple(features[:, 0])

        def predict_proba(self, features):
            assert self.seen == tuple(range(len(self.seen)))
            return np.full((len(features), 2), len(self.seen) / 20)

    examples = create_df(
        spark, [("A", day(i), float(i), i % 2) for i in range(13)], EXAMPLES_SCHEMA
    )
    signals = per_ticker.backtest_direction(
        examples, SpyModel(), ["x"], WalkForward(4, 2), 0.3
    )
    assert values(signals, "bar_date", "fold", "prob_up", "prediction") == [
        (day(4), 0, 0.2, 0),
        (day(5), 0, 0.2, 0),
        (day(6), 1, 0.3, 1),
        (day(7), 1, 0.3, 1),
        (day(8), 2, 0.4, 1),
        (day(9), 2, 0.4, 1),
        (day(10), 3, 0.5, 1),
        (day(11), 3, 0.5, 1),
        (day(12), 4, 0.6, 1),
    ]


@pytest.fixture
def planted(spark):
    """Return a holdout split of synthetic examples in which a positive x predicts a price rise.

    The data is skewed: one ticker has a third of the rows.
    """
    rng = np.random.default_rng(8)
    keys = [("HOT", i) for i in range(2000)] + [
        (f"T{t}", i) for t in range(20) for i in range(200)
    ]
    xs = rng.normal(size=len(keys))
    labels = (xs > 0) ^ (rng.random(len(keys)) < 0.1)
    rows = [(t, day(i), x, int(y)) for (t, i), x, y in zip(keys, xs, labels)]
    return split_holdout(create_df(spark, rows, EXAMPLES_SCHEMA), 50)


@pytest.mark.parametrize("target", [0, 1])
def test_pooled_logistic_handles_single_class_and_constant_feature(spark, target):
    split = split_holdout(
        create_df(
            spark, [("A", day(i), 1.0, target) for i in range(9)], EXAMPLES_SCHEMA
        ),
        1,
    )
    [row] = pooled.classify_with_logistic(split, ["x"]).collect()
    assert row.prob_up == pytest.approx(target, abs=1e-9)
