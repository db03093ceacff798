"""DuckDB reference queries for the symbol directory jobs."""

from tickerlake.plans.common_sql import CURRENT_INDUSTRIES, LISTED_SYMBOLS

SYMBOL_DIRECTORY_LOAD = """
SELECT f[1] AS symbol, f[2] AS security_name, nullif(f[3], '') AS market_tier,
       nullif(f[4], '') AS test_issue,
       CASE WHEN regexp_full_match(f[5], '[0-9]{1,9}') THEN f[5]::INT END AS lot_size,
       nullif(f[6], '') AS fund_flag
FROM (SELECT string_split(line_text, '|') AS f FROM symbol_file_lines
      WHERE file_date = (SELECT max(file_date) FROM symbol_file_lines))
WHERE len(f) = 6 AND f[1] NOT IN ('', 'Symbol') AND f[2] <> ''
"""

SYMBOL_DIRECTORY_CHANGES = f"""
WITH stored AS (
    SELECT symbol, min(security_name) AS old_name FROM symbols
    WHERE symbol IS NOT NULL AND security_name IS NOT NULL GROUP BY symbol
), downloaded AS (
    SELECT symbol, min(security_name) AS new_name FROM ({SYMBOL_DIRECTORY_LOAD}) GROUP BY symbol
)
SELECT symbol,
       CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed'
            ELSE 'renamed' END AS change_type,
       old_name, new_name
FROM stored FULL JOIN downloaded USING (symbol) WHERE old_name IS DISTINCT FROM new_name
"""

SYMBOL_LIST_NUMBERED = """
SELECT row_number() OVER (
           ORDER BY symbol, security_name NULLS FIRST, market_tier NULLS FIRST,
                    test_issue NULLS FIRST, lot_size NULLS FIRST, fund_flag NULLS FIRST
       ) AS record_id, *
FROM symbols WHERE symbol IS NOT NULL
"""

SYMBOL_COVERAGE = f"""
SELECT symbol, symbol IN {LISTED_SYMBOLS} AS listed,
       (SELECT count(DISTINCT bar_date) FROM price_history WHERE ticker = c.symbol) AS stored_dates,
       (SELECT max(bar_date) FROM price_history WHERE ticker = c.symbol) AS last_date,
       i.ticker IS NOT NULL AS looked_up, industry
FROM ({LISTED_SYMBOLS} UNION SELECT ticker FROM price_history UNION SELECT symbol FROM industries) c
LEFT JOIN {CURRENT_INDUSTRIES} i ON i.ticker = c.symbol
"""

INDUSTRY_LOAD = f"""
WITH lookups AS (
    SELECT * FROM company_profiles
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY lookup_id DESC) = 1
)
SELECT symbol,
       CASE WHEN error_text IS NOT NULL OR profile IS NULL THEN NULL
            WHEN map_contains(profile, 'industry') THEN profile['industry']
            ELSE 'N/A' END AS industry,
       1 + (SELECT count(*) FROM industries i WHERE i.symbol = s.symbol) AS rows_stored
FROM {LISTED_SYMBOLS} s LEFT JOIN lookups USING (symbol)
"""
