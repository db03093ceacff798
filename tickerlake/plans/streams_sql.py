"""DuckDB reference queries that compute each streaming job's final result as a single batch."""

from tickerlake.plans.common_sql import (
    TICKER_DATE_WINDOW,
    FEED_BARS,
    CURRENT_FORECASTS,
    with_labels_sql,
    pearson_sql,
    rolling_ratio_sql,
    rolling_trend_sql,
)

STREAM_PRICE_INGEST = f"SELECT * FROM {FEED_BARS}"

STREAM_LATEST_BARS = f"""
SELECT ticker, bar_date, close_price, lag(bar_date) OVER w AS previous_date,
       lag(close_price) OVER w AS previous_close,
       coalesce(close_price > previous_close, false)::INT AS rose
FROM {FEED_BARS} WINDOW w AS ({TICKER_DATE_WINDOW}) QUALIFY lead(bar_date) OVER w IS NULL
"""

STREAM_ROLLING_FEATURES = f"""
SELECT ticker, bar_date, target,
       {rolling_ratio_sql("close_price", 2)} AS close_ratio_2, {rolling_trend_sql(2)} AS trend_2,
       {rolling_ratio_sql("close_price", 5)} AS close_ratio_5, {rolling_trend_sql(5)} AS trend_5
FROM {with_labels_sql(FEED_BARS)}
"""

STREAM_INDEX_CORRELATION = f"""
WITH closes AS (SELECT * FROM {FEED_BARS} WHERE close_price IS NOT NULL)
SELECT s.ticker, count(*) AS n, {pearson_sql("s.close_price", "i.close_price")} AS correlation
FROM closes s JOIN closes i USING (bar_date)
WHERE s.ticker <> 'QQQ' AND i.ticker = 'QQQ' GROUP BY s.ticker
"""

STREAM_FORECAST_ERRORS = f"""
SELECT model_name, model_version, date_trunc('month', bar_date)::DATE AS month_start,
       count(*) AS n, avg((close_price - predicted_price) ** 2) AS mse
FROM {CURRENT_FORECASTS} JOIN {FEED_BARS} USING (ticker, bar_date)
WHERE close_price IS NOT NULL GROUP BY ALL
"""

STREAM_FETCH_FAILURES = """
SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour,
       count(*) AS request_count, count(error_text) AS failed_count,
       count(DISTINCT symbol) FILTER (error_text IS NOT NULL) AS failed_symbols,
       failed_count / request_count AS failure_rate
FROM price_requests GROUP BY request_date, request_hour
"""
