"""DuckDB SQL fragments shared by the `*_sql` modules, written for readability over speed."""


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def pearson_sql(x: str, y: str, over_clause: str = "") -> str:
    """Build SQL for the Pearson correlation, which is null if either input is constant."""
    has_variance = f"min({x}) {over_clause} < max({x}) {over_clause} AND min({y}) {over_clause} < max({y}) {over_clause}"
    return f"CASE WHEN {has_variance} THEN corr({x}, {y}) {over_clause} END"


def fit_trends_sql(relation: str, group_keys: str = "ticker") -> str:
    """Build a subquery that fits a least-squares trend per group.

    `level` is the fitted value on epoch day `center`, and `slope` is the change per day.
    """
    is_constant = "min(close_price) = max(close_price)"
    return f"""(
        SELECT {group_keys}, count(*) AS train_bars, min(bar_date) AS first_date, avg({EPOCH_DAY}) AS center,
               CASE WHEN {is_constant} THEN min(close_price) ELSE avg(close_price) END AS level,
               CASE WHEN {is_constant} THEN 0 ELSE regr_slope(close_price, {EPOCH_DAY}) END AS slope
        FROM {relation} GROUP BY {group_keys})"""


def trend_value_sql(trend_alias: str, date_expr: str = "bar_date") -> str:
    """Build SQL that evaluates a trend from `fit_trends_sql` on the given date."""
    return f"({trend_alias}.level + {trend_alias}.slope * ({date_expr} - DATE '1970-01-01' - {trend_alias}.center))"


def with_labels_sql(relation: str) -> str:
    """Build a subquery that adds the `next_close` and `target` columns."""
    return f"""(
        SELECT *, coalesce(next_close > close_price, false)::INT AS target
        FROM (SELECT *, lead(close_price) OVER ({TICKER_DATE_WINDOW}) AS next_close FROM {relation}))"""


def rolling_mean_sql(expr: str, window_size: int) -> str:
    """Build SQL for a rolling mean, which is null unless the window is full and has no nulls."""
    over_clause = f"OVER ({TICKER_DATE_WINDOW} ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) {over_clause} = {window_size} THEN avg({expr}) {over_clause} END"


def rolling_ratio_sql(expr: str, window_size: int) -> str:
    """Build SQL for the ratio of a value to its rolling mean."""
    return f"{expr} / nullif({rolling_mean_sql(expr, window_size)}, 0)"


def rolling_trend_sql(window_size: int) -> str:
    """Build SQL that sums the preceding targets, returning null unless the window is full."""
    over_clause = f"OVER ({TICKER_DATE_WINDOW} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(*) {over_clause} = {window_size} THEN sum(target) {over_clause} END::BIGINT"


TICKER_DATE_WINDOW = "PARTITION BY ticker ORDER BY bar_date"
EPOCH_DAY = "(bar_date - DATE '1970-01-01')"
IN_TRAINING_PERIOD = "bar_date BETWEEN '2023-01-01' AND '2023-09-30'"
OHLCV_COLUMNS = "open_price, high_price, low_price, close_price, volume"
BAR_VALUE_COLUMNS = f"{OHLCV_COLUMNS}, dividends, stock_splits, capital_gains"

BARS = f"""(
    SELECT ticker, bar_date,
           {finite_or_null_sql("open_price")} AS open_price, {finite_or_null_sql("high_price")} AS high_price,
           {finite_or_null_sql("low_price")} AS low_price, {finite_or_null_sql("close_price")} AS close_price, volume,
           {finite_or_null_sql("dividends")} AS dividends, {finite_or_null_sql("stock_splits")} AS stock_splits,
           {finite_or_null_sql("capital_gains")} AS capital_gains, load_id
    FROM price_history
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY load_id DESC) = 1)"""

CLOSES = (
    f"(SELECT ticker, bar_date, close_price FROM {BARS} WHERE close_price IS NOT NULL)"
)

ELIGIBLE_TICKERS = """(
    SELECT ticker FROM price_history WHERE bar_date >= '2010-01-01' GROUP BY ticker
    HAVING count(DISTINCT bar_date) >= 2500 AND max(bar_date) >= '2024-01-10')"""

IN_MODELING_SET = f"bar_date >= '2012-01-01' AND ticker IN {ELIGIBLE_TICKERS}"

DATED_FEED = """(
    SELECT *, CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND date_text NOT LIKE '0000%'
                   THEN try_cast(date_text[:10] AS DATE) END AS bar_date
    FROM price_feed QUALIFY row_number() OVER (PARTITION BY feed_id) = 1)"""

FEED_BARS = f"""(
    SELECT symbol AS ticker, bar_date,
           {finite_or_null_sql("px_open")} AS open_price, {finite_or_null_sql("px_high")} AS high_price,
           {finite_or_null_sql("px_low")} AS low_price, {finite_or_null_sql("px_close")} AS close_price,
           px_volume AS volume, {finite_or_null_sql("px_dividends")} AS dividends,
           {finite_or_null_sql("px_stock_splits")} AS stock_splits,
           {finite_or_null_sql("px_capital_gains")} AS capital_gains
    FROM {DATED_FEED} WHERE bar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date ORDER BY feed_id DESC) = 1)"""

NEW_BARS = f"""(
    SELECT * FROM {FEED_BARS} f
    WHERE NOT EXISTS (
        SELECT 1 FROM price_history h WHERE h.ticker = f.ticker AND h.bar_date >= f.bar_date))"""

CURRENT_FORECASTS = """(
    SELECT * FROM (
        SELECT ticker, bar_date, coalesce(model_name, 'Linear Regression') AS model_name,
               model_version, predicted_price, run_id
        FROM past_forecasts)
    QUALIFY isfinite(predicted_price) AND 1 = row_number() OVER (
        PARTITION BY ticker, bar_date, model_name, model_version ORDER BY run_id DESC))"""

CURRENT_INDUSTRIES = """(
    SELECT symbol AS ticker, industry FROM industries
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY append_id DESC) = 1)"""

LISTED_SYMBOLS = "(SELECT DISTINCT symbol FROM symbols WHERE symbol IS NOT NULL)"
