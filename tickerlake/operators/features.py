"""Next-day labels and rolling predictors. Window sizes are measured in bars, not calendar days."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.signals import price_increased
from tickerlake.operators.bars import ticker_date_window
from tickerlake.operators.trailing import with_trailing_sums
from tickerlake.schemas import PRICES
from tickerlake.settings import ROLLING_WINDOW_SIZES

CALENDAR_PARTS = ["bar_day", "bar_month", "bar_year"]

# Maps each rolling column's name prefix to its source column.
_ROLLING_SOURCE_COLUMNS = {"close": "close_price", "volume": "volume"}


def with_labels(bars: DataFrame) -> DataFrame:
    """Add the next bar's close as `next_close`, and `target`: 1 if it is higher, else 0."""
    next_close_df = bars.withColumn(
        "next_close", F.lead("close_price").over(ticker_date_window())
    )
    return next_close_df.withColumn(
        "target", price_increased("close_price", "next_close")
    )


def with_calendar_parts(bars: DataFrame) -> DataFrame:
    """Add the day of month, month and year of `bar_date`."""
    date_parts = (F.dayofmonth("bar_date"), F.month("bar_date"), F.year("bar_date"))
    return bars.withColumns(dict(zip(CALENDAR_PARTS, date_parts)))


def with_rolling_means(
    bars: DataFrame, periods: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Add `close_mean_<p>` and `volume_mean_<p>` over the last p bars, including the current bar."""
    sums_df = with_trailing_sums(
        bars, dict.fromkeys(_ROLLING_SOURCE_COLUMNS.values(), periods)
    )
    mean_exprs = [
        f"{column}_sum_{p} / {p} AS {prefix}_mean_{p}"
        for p in periods
        for prefix, column in _ROLLING_SOURCE_COLUMNS.items()
    ]
    return sums_df.selectExpr(*bars.columns, *mean_exprs)


def _build_predictor_exprs(periods: Sequence[int], volume: bool) -> dict[str, str]:
    """Map each predictor's name to its SQL expression over the trailing sums."""
    exprs = {}
    for p in periods:
        exprs[f"close_ratio_{p}"] = (
            f"try_divide(close_price, close_price_sum_{p} / {p})"
        )
        exprs[f"trend_{p}"] = f"bigint(target_sum_{p + 1}) - target"
        if volume:
            exprs[f"volume_ratio_{p}"] = f"try_divide(volume, volume_sum_{p} / {p})"
    return exprs


def get_predictor_names(
    periods: Sequence[int] = ROLLING_WINDOW_SIZES, volume: bool = True
) -> list[str]:
    """Return the names of the columns that `with_predictors` adds."""
    return list(_build_predictor_exprs(periods, volume))


def with_predictors(
    labeled_df: DataFrame,
    periods: Sequence[int] = ROLLING_WINDOW_SIZES,
    volume: bool = True,
) -> DataFrame:
    """Add the ratios of close and volume to their rolling means, and the trend, for each period.

    The trend counts price increases over the preceding bars. The current bar's target is excluded
    to avoid label leakage, since it isn't known until the next close.
    """
    window_sizes = {"close_price": periods, "target": [p + 1 for p in periods]}
    sums_df = with_trailing_sums(
        labeled_df, window_sizes | ({"volume": periods} if volume else {})
    )
    predictor_exprs = [
        f"{expr} AS {name}"
        for name, expr in _build_predictor_exprs(periods, volume).items()
    ]
    return sums_df.selectExpr(*labeled_df.columns, *predictor_exprs)


def build_price_examples(bars: DataFrame) -> DataFrame:
    """Return labeled bars with non-null OHLC prices, volume and next close."""
    return with_labels(bars).dropna(subset=[*PRICES, "volume", "next_close"])


def build_rolling_examples(
    bars: DataFrame, periods: Sequence[int] = ROLLING_WINDOW_SIZES
) -> DataFrame:
    """Return labeled bars with non-null OHLC prices, predictors and next close."""
    required_columns = [*PRICES, "next_close", *get_predictor_names(periods)]
    return with_predictors(with_labels(bars), periods).dropna(subset=required_columns)
