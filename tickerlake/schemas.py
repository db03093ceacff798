"""Explicit schemas for the input tables and all warehouse tables."""

BAR_KEY = ["ticker", "bar_date"]
PRICES = ["open_price", "high_price", "low_price", "close_price"]
PRICES_AND_VOLUME = [*PRICES, "volume"]
BAR_VALUES = [*PRICES_AND_VOLUME, "dividends", "stock_splits", "capital_gains"]
MODEL_KEY = ["model_name", "model_version"]

# Maps feed column names to warehouse column names.
FEED_TO_STORED = {
    "symbol": "ticker",
    "px_open": "open_price",
    "px_high": "high_price",
    "px_low": "low_price",
    "px_close": "close_price",
    "px_volume": "volume",
    "px_dividends": "dividends",
    "px_stock_splits": "stock_splits",
    "px_capital_gains": "capital_gains",
}

# Symbol directory fields, in the order they appear in each line.
DIRECTORY_FIELDS = {
    "symbol": "string",
    "security_name": "string",
    "market_tier": "string",
    "test_issue": "string",
    "lot_size": "int",
    "fund_flag": "string",
}

_BAR_KEY_DDL = "ticker string, bar_date date"
_MODEL_KEY_DDL = "model_name string, model_version string"
_OHLCV_DDL = "open_price double, high_price double, low_price double, close_price double, volume long"
_BAR_DDL = f"{_BAR_KEY_DDL}, {_OHLCV_DDL}, dividends double, stock_splits double, capital_gains double"

FEED_VALUES_DDL = (
    "px_open double, px_high double, px_low double, px_close double, px_volume long, "
    "px_dividends double, px_stock_splits double, px_capital_gains double"
)
MOMENTS_DDL = "struct<n: long, mean_x: double, mean_y: double, xx: double, yy: double, xy: double>"
MODEL_SET_EXPORT_DDL = f"{_BAR_KEY_DDL}, security_name string, {_OHLCV_DDL}"

INPUT_SCHEMAS = {
    "price_history": f"{_BAR_DDL}, load_id long",
    "price_feed": (
        f"feed_id long, request_id long, symbol string, date_text string, {FEED_VALUES_DDL}, "
        "fetched_at timestamp_ntz"
    ),
    "price_requests": (
        "request_id long, symbol string, requested_at timestamp_ntz, error_text string"
    ),
    "symbol_file_lines": "line_id long, file_date date, line_text string",
    "symbols": ", ".join(
        f"{name} {data_type}" for name, data_type in DIRECTORY_FIELDS.items()
    ),
    "company_profiles": (
        "lookup_id long, symbol string, looked_up_at timestamp_ntz, "
        "profile map<string, string>, error_text string"
    ),
    "industries": "symbol string, industry string, append_id long",
    "past_forecasts": (
        f"{_BAR_KEY_DDL}, predicted_price double, model_version string, model_name string, run_id long"
    ),
    "direction_scores": f"{_BAR_KEY_DDL}, prob_up double, model_version string, run_id long",
    "watchlist": "ticker string",
}

WAREHOUSE_SCHEMAS = {
    "symbols": INPUT_SCHEMAS["symbols"],
    "industries": INPUT_SCHEMAS["industries"],
    "past_forecasts": INPUT_SCHEMAS["past_forecasts"],
    # batch_date is populated only by per-fetch batch loads, and change_type only by merges.
    "price_history": f"{_BAR_DDL}, load_id long, batch_date date, change_type string",
    "labels": f"{_BAR_KEY_DDL}, close_price double, next_close double, target int, revision long",
    "labeled_bars": f"{_BAR_KEY_DDL}, {_OHLCV_DDL}, next_close double, target int",
    "monthly_bars": (
        f"ticker string, month_start date, industry string, bar_count long, {_OHLCV_DDL}, "
        "dividends double, close_growth double"
    ),
    "landing": f"{_BAR_DDL}, feed_id long, request_id long, fetched_at timestamp_ntz",
    "fetch_report": (
        "symbol string, status string, rows_kept long, rows_dropped long, "
        "first_date date, last_date date, error_text string"
    ),
    "accepted_feed": f"{INPUT_SCHEMAS['price_feed']}, bar_date date",
    "quarantine": f"{INPUT_SCHEMAS['price_feed']}, bar_date date, reason string",
    "coefficients": "ticker string, n long, correlation double, run_id long",
    # The prediction interval and arima_order are populated only for ARIMA forecasts.
    "predicted_prices": (
        f"{_BAR_KEY_DDL}, predicted_price double, model_version string, model_name string, "
        "lower_95 double, upper_95 double, arima_order string, run_id long"
    ),
    "failed_fits": "ticker string, model_name string, error_text string, run_id long",
    "signals": (
        f"{_BAR_KEY_DDL}, fold int, target int, prob_up double, prediction int, model_version string, "
        "run_id long"
    ),
    "direction_models": "ticker string, last_date date, train_bars long, forest binary",
    "live_signals": f"{_BAR_KEY_DDL}, feed_id long, train_bars long, prob_up double, prediction int",
    "live_prices": f"{_BAR_DDL}, feed_id long",
    "live_last_closes": f"{_BAR_KEY_DDL}, close_price double, feed_id long",
    "live_feature_closes": f"{_BAR_KEY_DDL}, close_price double, feed_id long",
    "live_feature_days": "ticker string, block int, mask long, revision long",
    "live_features": (
        f"{_BAR_KEY_DDL}, target int, close_ratio_2 double, trend_2 long, "
        "close_ratio_5 double, trend_5 long, revision long"
    ),
    "live_index_closes": f"{_BAR_KEY_DDL}, close_price double, feed_id long",
    "live_index_moments": f"ticker string, month_start date, moments {MOMENTS_DDL}, revision long",
    "live_forecast_pairs": f"{_BAR_KEY_DDL}, {_MODEL_KEY_DDL}, squared_error double, feed_id long",
    "live_errors": f"{_MODEL_KEY_DDL}, month_start date, n long, mse double, revision long",
    "live_calls": (
        "request_date date, request_hour int, failed_symbol string, count long, revision long"
    ),
}
