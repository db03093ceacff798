"""Tests for model jobs with no SQL equivalent: output rows, look-ahead bias and holdout skill."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.awkward_market import DAYS
from tests.compare import assert_tables_equal, run_sql
from tests.rows import create_arrow_table, stored, values
from tickerlake.plans import (
    forecasting,
    forecasting_sql,
    modeling_sql,
)
from tickerlake.sources.warehouse import Warehouse

KEY_COLUMNS = ["ticker", "bar_date"]
TEST_START = date(2023, 10, 1)


def table(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(
        data_dir, f"SELECT * FROM ({sql}) ORDER BY ticker, bar_date"
    ).to_pandas()


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str]):
    assert len(expected) > 0
    assert sorted(actual[columns].values.tolist()) == sorted(
        expected[columns].values.tolist()
    )


def assert_predictive_skill(signals: pd.DataFrame, cutoff: float | None):
    prob_up = signals["prob_up"]
    assert prob_up.between(0, 1).all()
    assert (
        signals["prediction"]
        == (prob_up > 0.5 if cutoff is None else prob_up >= cutoff)
    ).all()
    assert (
        prob_up[signals["target"] == 1].mean() > prob_up[signals["target"] == 0].mean()
    )


def assert_tracks_closes(forecasts: pd.DataFrame, bars: pd.DataFrame):
    train_bars = bars[bars["bar_date"].between(date(2023, 1, 1), date(2023, 9, 30))]
    train_stats = train_bars.groupby("ticker")["close_price"].agg(
        ["min", "max", "mean"]
    )
    rows = forecasts.join(train_stats, "ticker")
    assert rows["predicted_price"].between(rows["min"], rows["max"]).all()
    rows = rows[rows["close_price"].between(rows["min"], rows["max"])]
    sse = (
        rows[["predicted_price", "mean"]].sub(rows["close_price"], axis=0) ** 2
    ).sum()
    assert sse["predicted_price"] <= sse["mean"] / 2


def copy_history_with_row(data_dir: str, output_dir, row: tuple) -> str:
    """Copy the price history to `output_dir` with `row` appended, and return that directory."""
    history = pq.read_table(f"{data_dir}/price_history.parquet")
    extended = pa.concat_tables([history, create_arrow_table([row], "price_history")])
    pq.write_table(extended, output_dir / "price_history.parquet")
    return str(output_dir)


def with_folds(examples: pd.DataFrame, start: int, step: int) -> pd.DataFrame:
    fold = (examples.groupby("ticker").cumcount() - start) // step
    return examples.assign(fold=fold)[fold >= 0]


@pytest.fixture(scope="module", params=["planted_dir", "sample_dir"])
def market_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def price_examples(market_dir):
    return table(market_dir, modeling_sql.DIRECTION_LABELS).dropna()


@pytest.fixture(scope="module")
def rolling_examples(market_dir):
    return table(market_dir, modeling_sql.ROLLING_FEATURES)


def test_forest_price_forecast(spark, market_dir, tmp_path):
    result = forecasting.forest_price_forecast(spark, market_dir, str(tmp_path))
    forecasts = result.toPandas()
    bars = (
        table(market_dir, modeling_sql.DIRECTION_LABELS)
        .drop(columns="next_close")
        .dropna()
    )
    train_tickers = bars[bars["bar_date"].between(date(2023, 1, 1), date(2023, 9, 30))][
        "ticker"
    ]
    expected = bars[
        (bars["bar_date"] >= TEST_START) & bars["ticker"].isin(train_tickers)
    ]
    assert_same_rows(forecasts, expected, [*KEY_COLUMNS, "close_price"])
    assert_tracks_closes(forecasts, bars)
    saved_df = Warehouse(spark, str(tmp_path)).table("predicted_prices").read()
    assert_tables_equal(
        saved_df.select(result.drop("close_price").columns), result.drop("close_price")
    )
    tags = saved_df.select("model_name", "model_version").distinct()
    assert values(tags) == [("Random Forest Regressor", "1.1.2")]


def test_failed_ticker_fit_is_recorded_and_skipped(spark, awkward_dir, tmp_path):
    class FailOnFlatModel:
        def fit(self, features, labels):
            self.scale = 1 / float(np.ptp(labels))

        def predict(self, features):
            return features[:, 0]

    forecasts = forecasting.forest_price_forecast(
        spark, awkward_dir, str(tmp_path), FailOnFlatModel()
    )
    failures = Warehouse(spark, str(tmp_path)).table("failed_fits").read()
    assert values(failures, "ticker") == [("FLAT",)]
    assert {"NA", "TWIN1", "FLAT"} - {row.ticker for row in forecasts.collect()} == {
        "FLAT"
    }
    scores = forecasting.price_model_comparison(spark, awkward_dir, FailOnFlatModel())
    failed = scores.where("error_text LIKE 'ZeroDivision%'")
    assert values(failed, "ticker", "model_name", "n") == [
        ("FLAT", "Random Forest Regressor", 0)
    ]


def test_forest_index_rolling_forecast(spark, market_dir, rolling_examples):
    forecasts = forecasting.forest_index_rolling_forecast(spark, market_dir).toPandas()
    index = rolling_examples.query("ticker == 'QQQ'")
    assert_same_rows(
        forecasts, index[index["bar_date"] >= TEST_START], ["bar_date", "close_price"]
    )
    assert_tracks_closes(forecasts.assign(ticker="QQQ"), index)


def test_model_comparison_matches_individual_forecast_jobs(spark, awkward_dir):
    scores = forecasting.price_model_comparison(spark, awkward_dir).cache()
    linear = scores.where("model_name = 'Linear Regression'").select(
        "ticker", "n", "mse", "r2"
    )
    assert_tables_equal(
        linear, run_sql(awkward_dir, forecasting_sql.ELIGIBLE_TREND_ERRORS)
    )
    errors = forecasting.forest_price_forecast(spark, awkward_dir).selectExpr(
        "ticker", "pow(close_price - predicted_price, 2) AS error"
    )
    assert_tables_equal(
        scores.where("model_name = 'Random Forest Regressor'").select("ticker", "mse"),
        errors.groupBy("ticker").avg("error").toDF("ticker", "mse"),
    )


def test_both_models_are_compared_on_the_same_days(spark, planted_dir, tmp_path):
    null_volume_dir = copy_history_with_row(
        planted_dir, tmp_path, stored("QQQ", DAYS[-9], 1.0, 9, None)
    )
    scores = forecasting.price_model_comparison(spark, null_volume_dir).where(
        "ticker = 'QQQ'"
    )
    assert values(scores, "n") == [(sum(day >= TEST_START for day in DAYS) - 1,)] * 2


def test_null_close_does_not_shift_arima_forecasts(spark, planted_dir, tmp_path):
    null_close_dir = copy_history_with_row(
        planted_dir, tmp_path, stored("QQQ", DAYS[-30], None, 9)
    )
    forecasting.arima_price_forecast(spark, null_close_dir, null_close_dir)
    expected = forecasting.arima_price_forecast(spark, planted_dir).drop("close_price")
    saved_df = Warehouse(spark, null_close_dir).table("predicted_prices").read()
    assert_tables_equal(saved_df.select(expected.columns), expected, tolerance=0)


def test_arima_interval_coverage_and_error_against_random_walk(spark, market_dir):
    forecasts = forecasting.arima_price_forecast(spark, market_dir).dropna().toPandas()
    closes = table(market_dir, modeling_sql.MODEL_SET_LOAD).dropna(subset="close_price")
    is_test = closes["bar_date"] >= date(2024, 1, 1)
    assert_same_rows(forecasts, closes[is_test], [*KEY_COLUMNS, "close_price"])
    actual = forecasts["close_price"]
    assert (
        actual.between(
            forecasts["lower_95"] - 1e-9, forecasts["upper_95"] + 1e-9
        ).mean()
        > 0.85
    )
    last_known = forecasts["ticker"].map(
        closes[~is_test].groupby("ticker")["close_price"].last()
    )
    error = (forecasts["predicted_price"] - actual).abs() / last_known
    assert error.mean() < 1.1 * ((last_known - actual).abs() / last_known).mean()


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_strict_slopes_match_sql_and_failures_have_error_text(spark, request, data):
    data_dir = request.getfixturevalue(data)
    fits = forecasting.per_ticker_fit_with_failures(spark, data_dir).toArrow()
    assert_tables_equal(
        fits.drop_columns("error_text"),
        run_sql(data_dir, forecasting_sql.STRICT_SLOPES),
    )
    assert all(
        bool(fit["error_text"]) == (fit["status"] == "error")
        for fit in fits.to_pylist()
    )


PRICE_COLUMNS = "bar_date close_price predicted_price"
MODEL_TAG_COLUMNS = "model_version model_name"
SIGNAL_COLUMNS = "target prob_up prediction"
