"""DuckDB reference queries for the modeling set jobs."""

from tickerlake.plans.common_sql import (
    BARS,
    TICKER_DATE_WINDOW,
    ELIGIBLE_TICKERS,
    IN_MODELING_SET,
    OHLCV_COLUMNS,
    BAR_VALUE_COLUMNS,
    with_labels_sql,
    rolling_mean_sql,
    rolling_ratio_sql,
    rolling_trend_sql,
)
from tickerlake.plans.history_sql import DAILY_MEAN_CLOSE

_PERIODS = (2, 5, 60, 250)

TICKER_ELIGIBILITY = """
SELECT ticker, count(DISTINCT bar_date) FILTER (bar_date >= '2010-01-01') AS stored_dates,
       max(bar_date) AS last_date, stored_dates >= 2500 AS enough_history,
       last_date >= '2024-01-10' AS still_active, enough_history AND still_active AS eligible
FROM price_history GROUP BY ticker
"""

MODEL_SET_LOAD = (
    f"SELECT ticker, bar_date, {BAR_VALUE_COLUMNS} FROM {BARS} WHERE {IN_MODELING_SET}"
)

YEARLY_ROW_COUNTS = f"""
WITH modeled AS ({MODEL_SET_LOAD}),
years AS (SELECT unnest(range(2012, year(max(bar_date)) + 1)) AS y FROM price_history)
SELECT y::VARCHAR AS load_year, count(ticker) AS bar_count
FROM years LEFT JOIN modeled ON year(bar_date) = y GROUP BY y
UNION ALL
SELECT 'total', count(*) FROM modeled
"""

MODEL_SET_EXPORT = f"""
SELECT ticker, bar_date,
       (SELECT min(security_name) FROM symbols WHERE symbol = ticker AND security_name <> '')
           AS security_name,
       {OHLCV_COLUMNS}
FROM ({MODEL_SET_LOAD})
"""

FIRST_TICKERS_CLOSE_SERIES = f"""
SELECT ticker, bar_date, ticker_rank, mean_close
FROM (SELECT ticker, row_number() OVER (ORDER BY ticker)::INT AS ticker_rank FROM {ELIGIBLE_TICKERS})
JOIN ({DAILY_MEAN_CLOSE}) USING (ticker)
WHERE ticker_rank <= 10 AND bar_date >= '2012-01-01'
"""

DIRECTION_LABELS = f"""
SELECT ticker, bar_date, {OHLCV_COLUMNS}, next_close, target FROM {with_labels_sql(f"({MODEL_SET_LOAD})")}
"""

_MEANS = ", ".join(
    f"{rolling_mean_sql('close_price', p)} AS close_mean_{p}, "
    f"{rolling_mean_sql('volume', p)} AS volume_mean_{p}"
    for p in _PERIODS
)

ROLLING_MEANS = f"SELECT ticker, bar_date, {_MEANS} FROM {BARS}"

_PREDICTORS = ", ".join(
    f"{rolling_ratio_sql('close_price', p)} AS close_ratio_{p}, {rolling_trend_sql(p)} AS trend_{p}, "
    f"{rolling_ratio_sql('volume', p)} AS volume_ratio_{p}"
    for p in _PERIODS
)

ROLLING_FEATURES = f"""
SELECT * EXCLUDE (open_price, high_price, low_price, volume)
FROM (SELECT *, {_PREDICTORS} FROM ({DIRECTION_LABELS}))
WHERE COLUMNS(*) IS NOT NULL
"""

DATE_SPLIT_FEATURES = f"""
SELECT ticker, bar_date, close_price,
       CASE WHEN bar_date < '2023-10-01' THEN 'train' ELSE 'test' END AS split_name,
       day(bar_date)::INT AS bar_day, month(bar_date)::INT AS bar_month,
       year(bar_date)::INT AS bar_year,
       (bar_date - min(bar_date) FILTER (bar_date < '2023-10-01') OVER (PARTITION BY ticker))::INT
           AS days_since_start
FROM {BARS} WHERE bar_date >= '2023-01-01'
"""

_NUMBERED_EXAMPLES = f"""(
    SELECT ticker, bar_date, target, row_number() OVER ({TICKER_DATE_WINDOW}) - 1 AS place,
           count(*) OVER (PARTITION BY ticker) AS total
    FROM ({DIRECTION_LABELS}) WHERE COLUMNS(*) IS NOT NULL)"""

HOLDOUT_SPLIT = f"""
SELECT ticker, bar_date, target,
       CASE WHEN place < total - 200 THEN 'train' ELSE 'test' END AS split_name
FROM {_NUMBERED_EXAMPLES}
"""

_FOLD_ROWS = f"""(
    SELECT *, ((cut - 2500) // 250)::INT AS fold, place < cut AS trains
    FROM (SELECT *, unnest(range(2500, total, 250)) AS cut FROM {_NUMBERED_EXAMPLES})
    WHERE place < cut + 250)"""

WALK_FORWARD_FOLDS = f"""
SELECT ticker, fold, count(*) FILTER (trains) AS train_rows,
       count(*) FILTER (NOT trains) AS test_rows,
       min(bar_date) FILTER (trains) AS train_start, max(bar_date) FILTER (trains) AS train_end,
       min(bar_date) FILTER (NOT trains) AS test_start,
       max(bar_date) FILTER (NOT trains) AS test_end
FROM {_FOLD_ROWS} GROUP BY ticker, fold
"""
