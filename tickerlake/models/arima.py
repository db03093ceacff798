"""ARIMA(p, 1, q) for a single ticker's log closes (Hannan and Rissanen, 1982).

A high-order autoregression estimates the residuals. Each candidate order is then fitted by ordinary
least squares of the daily differences on lagged differences and residuals, and the Bayesian
information criterion (BIC) selects the best. BIC also decides whether to include a drift term,
because a spurious drift would be extrapolated for months.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MAX_ORDER = 2
_LONG_AR_ORDER = 15
_MIN_CLOSES_FOR_ORDER = 60
_Z_95 = 1.96


def _build_lag_matrix(series: np.ndarray, num_lags: int) -> np.ndarray:
    """Return a zero-padded matrix whose row t holds the `num_lags` values before t, latest first."""
    return sliding_window_view(
        np.concatenate([np.zeros(num_lags), series[:-1]]), num_lags
    )[:, ::-1]


def _fit_least_squares(
    regressors: np.ndarray, series: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    coefs = np.linalg.lstsq(regressors.T @ regressors, regressors.T @ series)[0]
    return coefs, series - regressors @ coefs


def _is_stationary(coefs: np.ndarray) -> bool:
    return bool(np.all(np.abs(np.roots([1, *-coefs])) < 1))


@dataclass
class Arima:
    """A fitted ARIMA model, including the state of the series at its last close."""

    ar: np.ndarray
    ma: np.ndarray
    drift: float
    level: float
    changes: np.ndarray
    shocks: np.ndarray

    @classmethod
    def fit(cls, closes: np.ndarray) -> "Arima":
        """Fit the best stationary and invertible model to positive closes sorted by date.

        A series too short for order selection falls back to a random walk, ARIMA(0, 1, 0).
        """
        if len(closes) < 2:
            raise ValueError(f"{len(closes)} closes are too few to show a single move")
        log_closes = np.log(closes)
        log_returns = np.diff(log_closes)
        if len(closes) < _MIN_CLOSES_FOR_ORDER:
            return cls(
                log_returns[:0],
                log_returns[:0],
                0.0,
                log_closes[-1],
                log_returns,
                log_returns,
            )
        centered = log_returns - log_returns.mean()
        _, initial_residuals = _fit_least_squares(
            _build_lag_matrix(centered, _LONG_AR_ORDER), centered
        )
        orders, candidates = range(_MAX_ORDER + 1), []
        for drift, p, q in product([0.0, log_returns.mean()], orders, orders):
            diffs = log_returns - drift
            regressors = np.hstack(
                [_build_lag_matrix(diffs, p), _build_lag_matrix(initial_residuals, q)]
            )
            coefs, residuals = _fit_least_squares(regressors, diffs)
            if _is_stationary(coefs[:p]) and _is_stationary(-coefs[p:]):
                candidates.append(
                    cls(coefs[:p], coefs[p:], drift, log_closes[-1], diffs, residuals)
                )
        return min(candidates, key=cls._penalized_variance)

    @property
    def order(self) -> str:
        """The model order, formatted as "p,d,q"."""
        return f"{len(self.ar)},1,{len(self.ma)}"

    def forecast(self, steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the median close and 95% prediction interval for each of the next `steps` bars."""
        expected_diffs = self._continue(self.changes, self.shocks, steps)
        log_forecast = self.level + (self.drift + expected_diffs).cumsum()
        impulse = np.eye(_MAX_ORDER)[-1]
        impulse_response = np.concatenate(
            [[1], self._continue(impulse, impulse, steps)]
        )[:steps].cumsum()
        margin = _Z_95 * np.sqrt(
            np.mean(self.shocks**2) * (impulse_response**2).cumsum()
        )
        return (
            np.exp(log_forecast),
            np.exp(log_forecast - margin),
            np.exp(log_forecast + margin),
        )

    def _penalized_variance(self) -> float:
        """Return a score that increases with BIC but is also defined for a constant series."""
        n = len(self.shocks)
        num_params = len(self.ar) + len(self.ma) + bool(self.drift)
        return np.mean(self.shocks**2) * n ** (num_params / n)

    def _continue(
        self, diffs: np.ndarray, residuals: np.ndarray, steps: int
    ) -> np.ndarray:
        """Forecast the next `steps` differences recursively, assuming future residuals are zero."""
        diffs = list(diffs[-_MAX_ORDER:])
        residuals = list(residuals[-_MAX_ORDER:])
        for _ in range(steps):
            terms = [*zip(self.ar, reversed(diffs)), *zip(self.ma, reversed(residuals))]
            diffs.append(sum(coef * value for coef, value in terms))
            residuals.append(0)
        return np.array(diffs[len(diffs) - steps :], float)
