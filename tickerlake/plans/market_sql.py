"""DuckDB reference queries for the market jobs."""

from tickerlake.plans.common_sql import (
    TICKER_DATE_WINDOW,
    CLOSES,
    IN_MODELING_SET,
    CURRENT_INDUSTRIES,
    pearson_sql,
)

_INDEX_PAIRS = f"""(
    SELECT s.*, i.close_price AS index_close
    FROM {CLOSES} s JOIN {CLOSES} i USING (bar_date)
    WHERE s.ticker <> 'QQQ' AND i.ticker = 'QQQ')"""

_IS_SIGNIFICANT = """coalesce(n >= 3 AND CASE
    WHEN abs(correlation) >= 1 THEN correlation > 0
    ELSE correlation * sqrt(greatest(n - 2, 0) / (1 - correlation ** 2)) > 1.96 END, false)"""

_CLOSE_CORRELATION = (
    f"count(*) AS n, {pearson_sql('close_price', 'index_close')} AS correlation"
)

INDEX_CORRELATION_JOB = f"""
SELECT ticker, {_CLOSE_CORRELATION} FROM {_INDEX_PAIRS} WHERE {IN_MODELING_SET} GROUP BY ticker
"""

INDUSTRY_CORRELATION = f"""
SELECT coalesce(industry, 'N/A') AS industry, count(*) AS ticker_count,
       avg(correlation) AS mean_correlation, count(*) FILTER ({_IS_SIGNIFICANT}) AS significant_count
FROM ({INDEX_CORRELATION_JOB}) LEFT JOIN {CURRENT_INDUSTRIES} USING (ticker)
WHERE correlation IS NOT NULL GROUP BY 1
"""

YEARLY_CORRELATION_SIGNIFICANCE = f"""
SELECT ticker, year(bar_date)::INT AS bar_year, {_CLOSE_CORRELATION}, {_IS_SIGNIFICANT} AS significant
FROM {_INDEX_PAIRS} GROUP BY ticker, bar_year
"""

TOP_SUSTAINED_CORRELATION = f"""
WITH years AS (
    SELECT ticker, year(bar_date)::INT AS bar_year, {_CLOSE_CORRELATION}
    FROM {_INDEX_PAIRS} WHERE {IN_MODELING_SET} GROUP BY ticker, bar_year
), worst AS (
    SELECT ticker, count(*)::INT AS year_count,
           first(bar_year ORDER BY round(correlation, 12), bar_year) AS worst_year,
           min(correlation) AS worst_correlation
    FROM years WHERE n >= 20 AND correlation IS NOT NULL GROUP BY ticker
)
SELECT ticker,
       row_number() OVER (ORDER BY round(worst_correlation, 12) DESC, ticker)::INT AS ticker_rank,
       year_count, worst_year, worst_correlation
FROM worst QUALIFY ticker_rank <= 10
"""

INDEX_ALIGNED_RETURNS = f"""
SELECT *, close_price / lag(close_price) OVER ({TICKER_DATE_WINDOW}) - 1 AS stock_return,
       index_close / lag(index_close) OVER ({TICKER_DATE_WINDOW}) - 1 AS index_return
FROM {_INDEX_PAIRS} WHERE close_price > 0 AND index_close > 0
"""


def _beta_sql(over_clause: str = "") -> str:
    return f"""CASE WHEN min(index_return) {over_clause} < max(index_return) {over_clause}
        THEN covar_pop(stock_return, index_return) {over_clause} / var_pop(index_return) {over_clause} END"""


INDEX_BETA = f"""
SELECT ticker, count(stock_return) AS n, {_beta_sql()} AS beta,
       {pearson_sql("stock_return", "index_return")} AS return_correlation
FROM ({INDEX_ALIGNED_RETURNS}) GROUP BY ticker
"""

ROLLING_INDEX_CORRELATION = f"""
SELECT ticker, bar_date, {pearson_sql("stock_return", "index_return", "OVER w")} AS correlation,
       {_beta_sql("OVER w")} AS beta
FROM ({INDEX_ALIGNED_RETURNS})
WINDOW w AS ({TICKER_DATE_WINDOW} ROWS 59 PRECEDING)
QUALIFY count(stock_return) OVER w = 60
"""


def _returns_sql(condition: str = "true") -> str:
    return f"""(
        SELECT *, lag(close_price) OVER ({TICKER_DATE_WINDOW}) AS previous, close_price / previous - 1 AS move
        FROM {CLOSES} WHERE close_price > 0 AND {condition})"""


PRICE_STABILITY = f"""
SELECT *, rank() OVER (ORDER BY volatility)::INT AS stability_rank
FROM (SELECT ticker, count(move) AS n, stddev_samp(move ORDER BY bar_date) AS volatility,
             stddev_samp(close_price) / avg(close_price) AS close_variation
      FROM {_returns_sql(IN_MODELING_SET)} GROUP BY ticker HAVING n >= 2)
"""

INDUSTRY_DAILY_RETURNS = f"""
WITH moves AS (SELECT * FROM {_returns_sql()} WHERE move IS NOT NULL)
SELECT coalesce(industry, 'N/A') AS industry, bar_date, count(*) AS ticker_count,
       count(*) FILTER (close_price > previous) AS rising_count, avg(move) AS mean_return,
       (SELECT move FROM moves i WHERE i.ticker = 'QQQ' AND i.bar_date = m.bar_date) AS index_return
FROM moves m LEFT JOIN {CURRENT_INDUSTRIES} USING (ticker)
WHERE ticker <> 'QQQ' GROUP BY 1, bar_date
"""

# The returns whose quantiles `approx_return_quantiles` estimates.
RETURNS_BY_INDUSTRY_AND_YEAR = f"""
SELECT coalesce(industry, 'N/A') AS industry, year(bar_date) AS y, list(move) AS moves
FROM {_returns_sql()} LEFT JOIN {CURRENT_INDUSTRIES} USING (ticker) WHERE move IS NOT NULL GROUP BY 1, 2
"""

_PEER_CORRELATION_CTES = f"""
trading AS (
    SELECT bar_date FROM {CLOSES} WHERE ticker = 'QQQ' AND close_price > 0 AND year(bar_date) = 2023
), moves AS {_returns_sql("ticker <> 'QQQ' AND bar_date IN (SELECT * FROM trading)")},
members AS (
    SELECT ticker FROM moves GROUP BY ticker
    HAVING count(*) = (SELECT count(*) FROM trading) AND min(move) < max(move)
), pairs AS (
    SELECT a.ticker, b.ticker AS peer_ticker, round(corr(a.move, b.move), 12) AS correlation
    FROM moves a JOIN moves b USING (bar_date)
    WHERE a.ticker <> b.ticker
      AND a.ticker IN (SELECT * FROM members) AND b.ticker IN (SELECT * FROM members)
    GROUP BY ALL
)"""

INDUSTRY_PEER_CORRELATION = f"""
WITH {_PEER_CORRELATION_CTES}
SELECT p.ticker, peer_ticker, a.industry,
       row_number() OVER (PARTITION BY p.ticker ORDER BY correlation DESC, peer_ticker)::INT
           AS peer_rank,
       correlation
FROM pairs p JOIN {CURRENT_INDUSTRIES} a ON a.ticker = p.ticker
JOIN {CURRENT_INDUSTRIES} b ON b.ticker = peer_ticker AND b.industry = a.industry
WHERE a.industry <> 'N/A' QUALIFY peer_rank <= 5
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PEER_CORRELATION_CTES},
links AS (SELECT ticker, peer_ticker FROM pairs WHERE correlation >= 0.75),
reach (ticker, reached) AS (
    SELECT ticker, ticker FROM members
    UNION
    SELECT reach.ticker, peer_ticker FROM reach JOIN links ON links.ticker = reached
)
SELECT ticker, (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS link_count,
       min(reached) AS group_ticker, count(*) AS group_size
FROM reach GROUP BY ticker
"""
