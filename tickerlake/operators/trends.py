"""Linear price trends, fitted for all tickers in a single JVM-side aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.moments import (
    regression_prediction,
    regression_mse,
    regression_slope,
    moments,
    merge_moments_array,
    r_squared,
)
from tickerlake.operators.joins import join_large
from tickerlake.settings import LINEAR_MODEL, TESTING_PERIOD, TRAINING_PERIOD, Period


def build_trend_aggregate(period: Period | None = None) -> Column:
    """Build an aggregate that regresses close price on calendar day, optionally within `period`."""
    return moments(
        "unix_date(bar_date)", "close_price", period.condition if period else None
    )


def predict_trend_value(date_col: str) -> Column:
    """Evaluate the trend line of a `fit_trends` row at the date in `date_col`."""
    return regression_prediction("fit", f"unix_date({date_col})")


def fit_trends(closes: DataFrame, periods_by_version: dict[str, Period]) -> DataFrame:
    """Return one `fit` per ticker and `model_version` that has closes in the version's period."""
    fits = [
        F.struct(
            F.lit(version).alias("model_version"),
            build_trend_aggregate(period).alias("fit"),
        )
        for version, period in periods_by_version.items()
    ]
    return (
        closes.groupBy("ticker")
        .agg(F.array(*fits).alias("fits"))
        .selectExpr("ticker", "inline(fits)")
        .filter("fit.n > 0")
    )


def with_trend_forecast(df: DataFrame) -> DataFrame:
    """Add `predicted_price`, from each row's `fit` evaluated at `bar_date`, and `model_name`."""
    forecast_cols = {
        "predicted_price": predict_trend_value("bar_date"),
        "model_name": F.lit(LINEAR_MODEL),
    }
    return df.withColumns(forecast_cols)


def forecast_trends(fits: DataFrame, bars: DataFrame) -> DataFrame:
    """Join each bar to every fit for its ticker and add the predicted price."""
    forecasts = with_trend_forecast(join_large(bars, fits, ["ticker"]))
    return forecasts.select(
        *bars.columns, "predicted_price", "model_version", "model_name"
    )


def evaluate_trends(
    closes: DataFrame,
    train_period: Period = TRAINING_PERIOD,
    test_period: Period = TESTING_PERIOD,
) -> DataFrame:
    """Return each ticker's slope, intercept at its first training bar, and test error metrics."""
    return (
        closes.groupBy("ticker")
        .agg(
            build_trend_aggregate(train_period).alias("fit"),
            build_trend_aggregate(test_period).alias("test"),
            F.expr(
                f"min(bar_date) FILTER (WHERE {train_period.condition}) AS first_date"
            ),
        )
        .filter("fit.n > 0")
        .withColumn("mse", regression_mse("fit", "test"))
        .select(
            "ticker",
            F.expr("fit.n AS train_bars"),
            F.expr("test.n AS test_bars"),
            regression_slope("fit").alias("slope"),
            predict_trend_value("first_date").alias("intercept"),
            "mse",
            r_squared("mse", "test").alias("r2"),
        )
    )


def compare_trends(
    closes: DataFrame, long_period: Period, short_period: Period, test_period: Period
) -> DataFrame:
    """Compare each ticker's test MSE for trends fitted on a long and a short training period."""
    periods = {"long_fit": long_period, "short_fit": short_period, "test": test_period}
    return (
        closes.groupBy("ticker")
        .agg(
            *(
                build_trend_aggregate(period).alias(name)
                for name, period in periods.items()
            )
        )
        .filter("long_fit.n > 0 AND short_fit.n > 0 AND test.n > 0")
        .select(
            "ticker",
            F.expr("test.n AS test_bars"),
            regression_mse("long_fit", "test").alias("mse_long"),
            regression_mse("short_fit", "test").alias("mse_short"),
        )
    )


def backtest_trends(closes: DataFrame) -> DataFrame:
    """Backtest each year against trends fitted on the previous year and on all prior years.

    Bars are aggregated once per ticker and year; all fits and errors derive from those aggregates.
    """
    year_window = Window.partitionBy("ticker").orderBy("test_year")
    prior_years = year_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        closes.groupBy("ticker", F.year("bar_date").alias("test_year"))
        .agg(build_trend_aggregate().alias("test"))
        .withColumns(
            {
                "previous_year": F.lag("test_year").over(year_window),
                "short_fit": F.lag("test").over(year_window),
                "earlier": F.collect_list("test").over(prior_years),
            }
        )
        .filter("previous_year = test_year - 1")
        .withColumn("long_fit", merge_moments_array("earlier"))
        .select(
            "ticker",
            "test_year",
            F.expr("short_fit.n AS short_bars"),
            F.expr("long_fit.n AS long_bars"),
            F.expr("test.n AS test_bars"),
            regression_mse("short_fit", "test").alias("mse_short"),
            regression_mse("long_fit", "test").alias("mse_long"),
        )
    )
