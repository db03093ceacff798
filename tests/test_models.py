"""Tests for executor-side estimators, using brute-force references and synthetic data."""

import numpy as np
import pytest

from tickerlake.models.arima import Arima


def reference_tree(features, labels, rows, min_split) -> dict[int, float]:
    """Map each row index to its leaf mean in a tree built by exhaustive split search."""
    if len(set(rows)) < min_split or labels[rows].var() == 0:
        return dict.fromkeys(rows, labels[rows].mean())
    splits = [
        column <= value
        for column in features[rows].T
        for value in np.unique(column)[:-1]
    ]
    best = min(
        splits,
        key=lambda mask: sum(labels[rows[s]].var() * s.sum() for s in (mask, ~mask)),
    )
    left, right = (
        reference_tree(features, labels, rows[side], min_split)
        for side in (best, ~best)
    )
    return left | right


def simulate_arima(rng, ar: float, ma: float, num_bars: int) -> np.ndarray:
    shocks = rng.normal(0, 0.01, num_bars)
    log_returns = np.zeros(num_bars)
    for t in range(1, num_bars):
        log_returns[t] = ar * log_returns[t - 1] + shocks[t] + ma * shocks[t - 1]
    return 50 * np.exp((log_returns + 0.0002).cumsum())


@pytest.mark.parametrize(
    ("ar", "ma", "order"),
    [(0, 0, "0,1,0"), (0.6, 0, "1,1,0"), (0, 0.6, "0,1,1"), (0.7, 0.6, "1,1,1")],
)
def test_arima_recovers_simulated_order_and_coefficients(ar, ma, order):
    model = Arima.fit(simulate_arima(np.random.default_rng(5), ar, ma, 5000))
    assert model.order == order
    assert (model.ar.sum(), model.ma.sum()) == pytest.approx((ar, ma), abs=0.05)


def test_arima_intervals_have_nominal_coverage():
    rng, covered = np.random.default_rng(6), []
    for _ in range(300):
        closes = simulate_arima(rng, 0.5, 0.3, 820)
        _, lower, upper = Arima.fit(closes[:800]).forecast(20)
        covered.append((lower < closes[800:]) & (closes[800:] < upper))
    assert np.mean(covered, axis=0) == pytest.approx(0.95, abs=0.04)


def test_arima_handles_constant_and_short_series():
    assert np.array(Arima.fit(np.full(100, 0.1)).forecast(3)) == pytest.approx(0.1)
    random_walk = Arima.fit(np.array([1.0, np.e]))
    assert random_walk.order == "0,1,0"
    assert np.log(random_walk.forecast(4))[:, -1] == pytest.approx(
        [1, 1 - 2 * 1.96, 1 + 2 * 1.96]
    )
    with pytest.raises(ValueError, match="too few"):
        Arima.fit(np.ones(1))
