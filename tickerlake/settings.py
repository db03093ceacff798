"""Market constants and study periods used as operator defaults."""

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive); open-ended if `end` is None."""

    start: date
    end: date | None = None

    @classmethod
    def years(cls, first_year: int, last_year: int) -> "Period":
        """Return the period spanning calendar years `first_year` through `last_year`, inclusive."""
        return cls(date(first_year, 1, 1), date(last_year + 1, 1, 1))

    @property
    def onward(self) -> "Period":
        """An open-ended period with the same start date."""
        return Period(self.start)

    def covering(self, other: "Period") -> "Period":
        """Return an open-ended period beginning at the earlier of the two start dates."""
        return Period(min(self.start, other.start))

    @property
    def condition(self) -> str:
        """A SQL filter on `bar_date`, expressed as a range to allow predicate pushdown."""
        lower_bound = f"bar_date >= DATE '{self.start}'"
        return (
            f"({lower_bound} AND bar_date < DATE '{self.end}')"
            if self.end
            else lower_bound
        )


@dataclass(frozen=True)
class EligibilityRule:
    """Criteria that a ticker must meet to be modeled.

    It needs at least `min_days` trading days from `since`, the latest on or after `active_on`.
    """

    since: date = date(2010, 1, 1)
    min_days: int = 2500
    active_on: date = date(2024, 1, 10)


@dataclass(frozen=True)
class WalkForward:
    """Fold f trains on a ticker's first `start + f * step` rows and tests on the next `step`."""

    start: int = 2500
    step: int = 250


@dataclass(frozen=True)
class Study:
    """Date ranges and fold configuration for a run of the modeling jobs.

    Bars are modeled from `start`. Price models train from `training_start` up to `cutoff` and
    predict from `cutoff` onward. The remaining fields configure `EligibilityRule` and `WalkForward`.
    """

    start: date = date(2012, 1, 1)
    training_start: date = date(2023, 1, 1)
    cutoff: date = date(2023, 10, 1)
    eligible_since: date = EligibilityRule.since
    active_on: date = EligibilityRule.active_on
    min_days: int = EligibilityRule.min_days
    first_fold: int = WalkForward.start
    step: int = WalkForward.step

    def moved_to(self, year: int) -> "Study":
        """Return a copy with all dates shifted by whole years so that `active_on` is in `year`."""

        def shift_date(day: date) -> date:
            target_year = max(day.year + year - self.active_on.year, date.min.year)
            return date(target_year, day.month, 1) + timedelta(day.day - 1)

        shifted_dates = {
            name: shift_date(value)
            for name, value in vars(self).items()
            if isinstance(value, date)
        }
        return replace(self, **shifted_dates)

    @property
    def modeling(self) -> Period:
        """The period of bars used for modeling."""
        return Period(self.start)

    @property
    def training(self) -> Period:
        """The training period for the price models."""
        return Period(self.training_start, self.cutoff)

    @property
    def testing(self) -> Period:
        """The test period for the price models."""
        return Period(self.cutoff)

    @property
    def rule(self) -> EligibilityRule:
        """The eligibility rule that selects the tickers to model."""
        return EligibilityRule(self.eligible_since, self.min_days, self.active_on)

    @property
    def folds(self) -> WalkForward:
        """The walk-forward fold configuration for backtests."""
        return WalkForward(self.first_fold, self.step)

    @property
    def forecast_year(self) -> Period:
        """The calendar year of `active_on`, which the yearly forecasts predict."""
        return Period.years(self.active_on.year, self.active_on.year)

    @property
    def trend_versions(self) -> dict[str, Period]:
        """The training period for each yearly price trend version: a long and a short lookback."""
        end = self.forecast_year.start
        return {
            FIRST_MODEL_VERSION: Period(self.eligible_since, end),
            SECOND_MODEL_VERSION: Period(self.training_start, end),
        }


INDEX_TICKER = "QQQ"
UNKNOWN_INDUSTRY = "N/A"

FETCH_START = date(1990, 1, 1)
MODELING_PERIOD = Study().modeling
TRAINING_PERIOD = Study().training
TESTING_PERIOD = Study().testing
FORECAST_YEAR = Study().forecast_year
PEER_YEAR = Period.years(2023, 2023)

# Model versions and names recorded with persisted forecasts and signals.
FIRST_MODEL_VERSION = "1.1.1"
SECOND_MODEL_VERSION = "1.1.2"
LINEAR_MODEL = "Linear Regression"
FOREST_MODEL = "Random Forest Regressor"
ARIMA_MODEL = "ARIMA"

ROLLING_WINDOW_SIZES = (2, 5, 60, 250)
SHORT_WINDOW_SIZES = (2, 5)
HOLDOUT_BARS = 200
SIGNAL_THRESHOLD = 0.6
TARGET_ACCURACY = 0.7
T_CRITICAL_VALUE = 1.96
