"""DuckDB reference queries for the price history jobs."""

from tickerlake.plans.common_sql import (
    BARS,
    CURRENT_INDUSTRIES,
    BAR_VALUE_COLUMNS,
    finite_or_null_sql,
)

HISTORY_DATE_BOUNDS = """
SELECT min(bar_date) AS first_date, max(bar_date) AS last_date,
       coalesce(year(max(bar_date)) - 2011, 0)::INT AS years_to_load
FROM price_history WHERE bar_date >= '2012-01-01'
"""

LATEST_BARS = f"""
SELECT ticker, bar_date, {BAR_VALUE_COLUMNS} FROM {BARS}
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)
"""

DAILY_MEAN_CLOSE = f"""
SELECT ticker, bar_date, count(*) AS row_count, avg({finite_or_null_sql("close_price")}) AS mean_close
FROM price_history GROUP BY ticker, bar_date
"""

WATCHLIST_CLOSE_SERIES = f"""
SELECT ticker, bar_date, mean_close FROM ({DAILY_MEAN_CLOSE})
WHERE bar_date >= '2012-01-01' AND ticker IN (SELECT ticker FROM watchlist)
"""

HISTORY_QUALITY_AUDIT = f"""
WITH days AS (
    SELECT ticker, bar_date, count(*) AS copies, count(DISTINCT {finite_or_null_sql("close_price")}) AS closes
    FROM price_history GROUP BY ticker, bar_date
)
SELECT ticker, sum(copies)::BIGINT AS stored_rows, count(*) AS bar_count,
       count(*) FILTER (closes > 1) AS restated_dates,
       count(*) FILTER (open_price + high_price + low_price + close_price + volume IS NULL)
           AS incomplete_bars,
       count(*) FILTER (close_price <= 0) AS nonpositive_closes,
       count(*) FILTER (high_price < low_price) AS crossed_bars
FROM days JOIN {BARS} USING (ticker, bar_date) GROUP BY ticker
"""

HISTORY_GAPS = """
WITH trading AS (
    SELECT bar_date, row_number() OVER (ORDER BY bar_date) AS day_number
    FROM (SELECT DISTINCT bar_date FROM price_history WHERE ticker = 'QQQ')
), spans AS (
    SELECT ticker, min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM price_history GROUP BY ticker
), missed AS (
    SELECT ticker, bar_date,
           day_number - row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS run
    FROM (SELECT * FROM spans JOIN trading ON bar_date > first_date AND bar_date < last_date)
    ANTI JOIN price_history USING (ticker, bar_date)
)
SELECT ticker, min(bar_date) AS gap_start, max(bar_date) AS gap_end, count(*) AS missing_days
FROM missed GROUP BY ticker, run
"""

HISTORY_REWRITE_BY_YEAR = f"SELECT *, year(bar_date)::INT AS bar_year FROM {BARS}"

DATABASE_STORE_AND_READ = f"""
SELECT ticker, year(bar_date)::INT AS bar_year, count(*) AS row_count,
       min(bar_date) AS first_date, max(bar_date) AS last_date,
       max({finite_or_null_sql("close_price")}) AS max_close, max(volume) AS max_volume
FROM price_history GROUP BY ticker, bar_year
"""

# The exact counts that `approx_active_tickers` estimates.
EXACT_SIZES_BY_YEAR = """
SELECT coalesce(y::VARCHAR, 'total') AS load_year, count(*) AS row_count,
       count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, bar_date)) AS bars
FROM (SELECT *, year(bar_date) AS y FROM price_history)
GROUP BY ROLLUP (y) HAVING count(*) > 0 ORDER BY load_year
"""

MONTHLY_BARS_PUBLISH = f"""
WITH months AS (
    SELECT ticker, date_trunc('month', bar_date)::DATE AS month_start, count(*) AS bar_count,
           first(open_price ORDER BY bar_date) FILTER (open_price IS NOT NULL) AS open_price,
           max(high_price) AS high_price, min(low_price) AS low_price,
           last(close_price ORDER BY bar_date) FILTER (close_price IS NOT NULL) AS close_price,
           try_cast(sum(volume) AS BIGINT) AS volume, sum(dividends) AS dividends
    FROM {BARS} GROUP BY ticker, month_start
)
SELECT m.ticker, m.month_start, coalesce(industry, 'N/A') AS industry,
       m.* EXCLUDE (ticker, month_start),
       CASE WHEN m.close_price > 0 AND p.close_price > 0 THEN m.close_price / p.close_price END
           AS close_growth
FROM months m LEFT JOIN {CURRENT_INDUSTRIES} i ON i.ticker = m.ticker
LEFT JOIN months p ON p.ticker = m.ticker AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""
