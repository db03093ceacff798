"""DuckDB reference queries for the linear forecasting jobs."""

from tickerlake.plans.common_sql import (
    BARS,
    CLOSES,
    ELIGIBLE_TICKERS,
    IN_TRAINING_PERIOD,
    trend_value_sql,
    fit_trends_sql,
)

_TRAINING_PERIOD_TRENDS = fit_trends_sql(f"{CLOSES} WHERE {IN_TRAINING_PERIOD}")
_LONG_WINDOW_TRENDS = fit_trends_sql(
    f"{CLOSES} WHERE year(bar_date) BETWEEN 2010 AND 2023"
)
_SHORT_WINDOW_TRENDS = fit_trends_sql(f"{CLOSES} WHERE year(bar_date) = 2023")


def _mse_sql(trend_alias: str) -> str:
    return f"avg((close_price - {trend_value_sql(trend_alias)}) ** 2)"


LINEAR_FORECAST_JOB = f"""
SELECT ticker, bar_date, {trend_value_sql("l")} AS predicted_price, '1.1.2' AS model_version,
       'Linear Regression' AS model_name
FROM {CLOSES} JOIN {_TRAINING_PERIOD_TRENDS} l USING (ticker)
WHERE bar_date >= '2023-10-01' AND ticker IN {ELIGIBLE_TICKERS}
"""

LINEAR_FORECAST_VERSIONS = f"""
SELECT ticker, bar_date, model_version, {trend_value_sql("l")} AS predicted_price,
       'Linear Regression' AS model_name
FROM {CLOSES}
JOIN (SELECT *, '1.1.1' AS model_version FROM {_LONG_WINDOW_TRENDS} UNION ALL SELECT *, '1.1.2' FROM {_SHORT_WINDOW_TRENDS}) l
USING (ticker)
WHERE year(bar_date) = 2024 AND ticker IN {ELIGIBLE_TICKERS}
"""

LINEAR_TREND_EVALUATION = f"""
SELECT ticker, train_bars, count(close_price) AS test_bars, slope,
       {trend_value_sql("l", "first_date")} AS intercept, {_mse_sql("l")} AS mse,
       CASE WHEN min(close_price) < max(close_price) THEN 1 - mse / var_pop(close_price) END AS r2
FROM {_TRAINING_PERIOD_TRENDS} l
LEFT JOIN (SELECT * FROM {CLOSES} WHERE bar_date >= '2023-10-01') USING (ticker)
GROUP BY ticker, train_bars, slope, intercept
"""

ELIGIBLE_TREND_ERRORS = f"""
SELECT ticker, test_bars AS n, mse, r2 FROM ({LINEAR_TREND_EVALUATION})
WHERE test_bars > 0 AND ticker IN {ELIGIBLE_TICKERS}
"""

TRAINING_WINDOW_COMPARISON = f"""
SELECT ticker, count(*) AS test_bars, {_mse_sql("l")} AS mse_long, {_mse_sql("s")} AS mse_short,
       CASE WHEN mse_short < mse_long THEN '1.1.2' ELSE '1.1.1' END AS better_version
FROM {CLOSES} JOIN {_LONG_WINDOW_TRENDS} l USING (ticker) JOIN {_SHORT_WINDOW_TRENDS} s USING (ticker)
WHERE year(bar_date) = 2024 AND ticker IN {ELIGIBLE_TICKERS} GROUP BY ticker
"""

LINEAR_WALK_FORWARD = f"""
WITH tests AS (SELECT *, year(bar_date)::INT AS test_year FROM {CLOSES}),
earlier AS (
    SELECT * FROM {CLOSES} JOIN (SELECT DISTINCT ticker, test_year FROM tests) USING (ticker)
    WHERE year(bar_date) < test_year
)
SELECT ticker, test_year, s.train_bars AS short_bars, l.train_bars AS long_bars,
       count(*) AS test_bars, {_mse_sql("s")} AS mse_short, {_mse_sql("l")} AS mse_long
FROM tests
JOIN {fit_trends_sql("earlier WHERE year(bar_date) = test_year - 1", "ticker, test_year")} s
USING (ticker, test_year)
JOIN {fit_trends_sql("earlier", "ticker, test_year")} l USING (ticker, test_year)
GROUP BY ALL
"""

STRICT_SLOPES = f"""
WITH training AS (SELECT * FROM {BARS} WHERE {IN_TRAINING_PERIOD})
SELECT ticker, CASE WHEN slope IS NULL THEN 'error' ELSE 'ok' END AS status,
       (SELECT count(*) FROM training WHERE training.ticker = t.ticker) AS train_bars, slope
FROM (SELECT DISTINCT ticker FROM price_history) t
LEFT JOIN (
    SELECT * FROM {fit_trends_sql("training")}
    WHERE ticker NOT IN (SELECT ticker FROM training WHERE close_price IS NULL)
) USING (ticker)
"""
