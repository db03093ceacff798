"""DuckDB reference queries for the ingest jobs."""

from tickerlake.plans.common_sql import (
    BARS,
    DATED_FEED,
    FEED_BARS,
    LISTED_SYMBOLS,
    NEW_BARS,
    BAR_VALUE_COLUMNS,
    finite_or_null_sql,
    with_labels_sql,
)

PRICE_FETCH_CAPTURE = f"""
WITH calls AS (
    SELECT * FROM price_requests
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY request_id DESC) = 1
), answers AS (
    SELECT s.symbol, c.request_id, c.error_text, f.feed_id,
           CASE WHEN f.bar_date >= '1990-01-01' THEN f.bar_date END AS kept
    FROM {LISTED_SYMBOLS} s LEFT JOIN calls c USING (symbol)
    LEFT JOIN {DATED_FEED} f ON f.request_id = c.request_id AND c.error_text IS NULL
)
SELECT symbol,
       CASE WHEN request_id IS NULL OR error_text IS NOT NULL THEN 'error'
            WHEN count(kept) > 0 THEN 'captured' ELSE 'empty' END AS status,
       count(kept) AS rows_kept, count(feed_id) - count(kept) AS rows_dropped,
       min(kept) AS first_date, max(kept) AS last_date, error_text
FROM answers GROUP BY symbol, request_id, error_text
"""

FEED_VALIDATION = f"""
SELECT feed_id, symbol, date_text, bar_date,
       CASE WHEN bar_date IS NULL THEN 'bad_date'
            WHEN px_close IS NULL OR NOT isfinite(px_close) OR px_close <= 0 THEN 'bad_close'
            WHEN isfinite(px_high) AND isfinite(px_low) AND px_high < px_low THEN 'high_below_low'
            WHEN px_volume < 0 THEN 'negative_volume' END AS reason
FROM {DATED_FEED} WHERE reason IS NOT NULL
"""

FEED_CHANGE_DETECTION = f"""
SELECT ticker, stored_date, feed_date,
       CASE WHEN stored_date IS NULL THEN 'new' WHEN feed_date IS NULL THEN 'absent'
            WHEN feed_date > stored_date THEN 'ahead' ELSE 'behind' END AS status
FROM (SELECT ticker, max(bar_date) AS stored_date FROM price_history GROUP BY ticker)
FULL JOIN (SELECT ticker, max(bar_date) AS feed_date FROM {FEED_BARS} GROUP BY ticker)
USING (ticker)
WHERE stored_date IS DISTINCT FROM feed_date
"""

PRICE_HISTORY_FULL_LOAD = f"SELECT * FROM {FEED_BARS}"

PRICE_HISTORY_INCREMENTAL_LOAD = f"SELECT * FROM {NEW_BARS}"

PRICE_HISTORY_BACKFILL = f"""
WITH stored AS (SELECT DISTINCT ticker, bar_date FROM price_history),
days AS (
    SELECT *, true AS was_stored FROM stored
    UNION ALL
    SELECT *, false FROM (SELECT ticker, bar_date FROM {FEED_BARS} EXCEPT SELECT * FROM stored)
), marked AS (
    SELECT *, coalesce(bar_date < max(bar_date) FILTER (was_stored) OVER (PARTITION BY ticker),
                       false) AS is_earlier
    FROM days
)
SELECT ticker, count(*) FILTER (was_stored) AS dates_before,
       count(*) FILTER (NOT was_stored AND is_earlier) AS dates_backfilled,
       count(*) FILTER (NOT was_stored AND NOT is_earlier) AS dates_appended,
       count(*) AS dates_after
FROM marked GROUP BY ticker
"""

PRICE_HISTORY_LOAD_RESTART = f"""
WITH batches AS (
    SELECT symbol AS ticker, bar_date, {finite_or_null_sql("px_close")} AS close_price, px_volume AS volume,
           fetched_at::DATE AS batch_date
    FROM {DATED_FEED} WHERE bar_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_date, batch_date ORDER BY feed_id DESC) = 1
), marks AS (
    SELECT ticker, batch_date, max(bar_date) AS last_date FROM batches GROUP BY ALL
    UNION ALL
    SELECT ticker, DATE '-infinity', max(bar_date) FROM price_history GROUP BY ticker
)
SELECT * FROM batches b
WHERE NOT EXISTS (
    SELECT 1 FROM marks m
    WHERE m.ticker = b.ticker AND m.batch_date < b.batch_date AND m.last_date >= b.bar_date)
"""

PRICE_HISTORY_UPSERT = f"""
WITH stored AS (SELECT ticker, bar_date, {BAR_VALUE_COLUMNS} FROM {BARS}), fed AS {FEED_BARS}
SELECT fed.*,
       CASE WHEN stored.ticker IS NULL THEN 'inserted'
            WHEN fed IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change_type
FROM fed LEFT JOIN stored ON fed.ticker = stored.ticker AND fed.bar_date = stored.bar_date
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN fed USING (ticker, bar_date)
"""

LABEL_REFRESH_AFTER_LOAD = f"""
WITH extended AS (
    SELECT ticker, bar_date, close_price, false AS is_new FROM {BARS}
    UNION ALL
    SELECT ticker, bar_date, close_price, true FROM {NEW_BARS}
)
SELECT ticker, bar_date, close_price, next_close, target, is_new FROM {with_labels_sql("extended")}
QUALIFY is_new OR lead(is_new) OVER (PARTITION BY ticker ORDER BY bar_date)
"""
