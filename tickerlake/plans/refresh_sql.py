"""DuckDB reference queries for the end-to-end pipeline's results."""

from tickerlake.plans.common_sql import (
    BARS,
    IN_TRAINING_PERIOD,
    NEW_BARS,
    trend_value_sql,
    pearson_sql,
    fit_trends_sql,
)

REFRESH_AND_ANALYZE = f"""
WITH extended AS (
    SELECT ticker, bar_date, close_price, false AS is_new FROM {BARS}
    UNION ALL
    SELECT ticker, bar_date, close_price, true FROM {NEW_BARS}
), closes AS (
    SELECT * FROM extended WHERE close_price IS NOT NULL
), eligible AS (
    SELECT ticker, count(*) FILTER (is_new) AS bars_added, max(bar_date) AS last_date
    FROM extended WHERE ticker <> 'QQQ' GROUP BY ticker
    HAVING count(*) FILTER (bar_date >= '2010-01-01') >= 2500 AND last_date >= '2024-01-10'
), correlations AS (
    SELECT s.ticker, {pearson_sql("s.close_price", "i.close_price")} AS correlation
    FROM closes s JOIN closes i USING (bar_date)
    WHERE i.ticker = 'QQQ' AND bar_date >= '2012-01-01' GROUP BY s.ticker
)
SELECT ticker, bars_added, last_date, correlation, {trend_value_sql("l", "last_date")} AS last_forecast
FROM eligible LEFT JOIN correlations USING (ticker)
LEFT JOIN {fit_trends_sql(f"closes WHERE {IN_TRAINING_PERIOD}")} l USING (ticker)
"""

POINT_IN_TIME_REPLAY = f"""
WITH seen AS (
    SELECT run_year, ticker, bar_date, close_price
    FROM (SELECT DISTINCT year(bar_date)::INT AS run_year FROM price_history)
    JOIN {BARS} ON year(bar_date) BETWEEN run_year - 14 AND run_year
), eligible AS (
    SELECT run_year, ticker, max(bar_date) AS last_date FROM seen WHERE ticker <> 'QQQ'
    GROUP BY ALL HAVING count(*) >= 2500 AND last_date >= make_date(run_year, 1, 10)
), closes AS (
    SELECT * FROM seen WHERE close_price IS NOT NULL AND year(bar_date) >= run_year - 12
), correlations AS (
    SELECT run_year, s.ticker, count(*) AS n,
           {pearson_sql("s.close_price", "i.close_price")} AS correlation
    FROM closes s JOIN closes i USING (run_year, bar_date) WHERE i.ticker = 'QQQ' GROUP BY ALL
), training AS (
    SELECT * FROM closes WHERE year(bar_date) = run_year - 1 AND month(bar_date) <= 9
)
SELECT run_year, ticker, last_date, coalesce(n, 0) AS n, correlation,
       {trend_value_sql("l", "last_date")} AS last_forecast
FROM eligible LEFT JOIN correlations USING (run_year, ticker)
LEFT JOIN {fit_trends_sql("training", "run_year, ticker")} l USING (run_year, ticker)
"""
