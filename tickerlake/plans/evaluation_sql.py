"""DuckDB reference queries for the evaluation jobs."""

from tickerlake.plans.common_sql import (
    BARS,
    CLOSES,
    CURRENT_FORECASTS,
    finite_or_null_sql,
    with_labels_sql,
)

_CURRENT_SCORES = """(
    SELECT ticker, bar_date, model_version, prob_up, (prob_up >= 0.6::DOUBLE)::INT AS prediction
    FROM direction_scores
    QUALIFY isfinite(prob_up) AND 1 = row_number() OVER (
        PARTITION BY ticker, bar_date, model_version ORDER BY run_id DESC))"""

_LABELED_SIGNALS = f"""(
    SELECT * FROM {_CURRENT_SCORES} JOIN {with_labels_sql(BARS)} USING (ticker, bar_date)
    WHERE close_price IS NOT NULL AND next_close IS NOT NULL)"""

ACTUAL_VS_FORECAST = f"""
SELECT ticker, bar_date, model_name, model_version, close_price, predicted_price,
       close_price - predicted_price AS residual
FROM {CURRENT_FORECASTS} JOIN {CLOSES} USING (ticker, bar_date)
"""

FORECAST_ERRORS = f"""
SELECT ticker, model_name, model_version, count(*) AS n, avg(residual ** 2) AS mse,
       CASE WHEN min(close_price) < max(close_price) THEN 1 - mse / var_pop(close_price) END AS r2
FROM ({ACTUAL_VS_FORECAST}) GROUP BY ticker, model_name, model_version
"""

FORECAST_ACCURACY_GOAL = f"""
SELECT ticker, model_name, model_version, count(*) AS n,
       1 - avg(abs(residual) / close_price) AS accuracy, accuracy >= 0.7 AS meets_goal
FROM ({ACTUAL_VS_FORECAST}) WHERE close_price > 0 GROUP BY ticker, model_name, model_version
"""

BEST_MODEL_PER_TICKER = f"""
WITH models AS (
    SELECT ticker, count(DISTINCT (model_name, model_version))::INT AS model_count
    FROM {CURRENT_FORECASTS} GROUP BY ticker
), common AS (
    SELECT * FROM ({ACTUAL_VS_FORECAST}) JOIN models USING (ticker)
    QUALIFY count(*) OVER (PARTITION BY ticker, bar_date) = model_count
)
SELECT ticker, model_name, model_version, model_count, count(*) AS n,
       list_sum(list_sort(list(residual ** 2))) / n AS mse
FROM common GROUP BY ticker, model_name, model_version, model_count
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY mse, model_name, model_version) = 1
"""

FORECAST_TABLE_CLEANUP = f"SELECT * FROM {CURRENT_FORECASTS}"

MODEL_OUTPUTS_STACKED = f"""
SELECT 'price' AS output_kind, ticker, bar_date, model_version, model_name,
       {finite_or_null_sql("predicted_price")} AS predicted_price, NULL::DOUBLE AS prob_up, run_id
FROM past_forecasts
UNION ALL
SELECT 'direction', ticker, bar_date, model_version, NULL, NULL, {finite_or_null_sql("prob_up")}, run_id
FROM direction_scores
"""

SIGNALS_FROM_SCORES = f"""
WITH spans AS (
    SELECT ticker, model_version, min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM {_CURRENT_SCORES} GROUP BY ALL
)
SELECT ticker, bar_date, model_version, target, prob_up, prediction
FROM {with_labels_sql(BARS)} JOIN spans USING (ticker)
LEFT JOIN {_CURRENT_SCORES} USING (ticker, bar_date, model_version)
WHERE bar_date BETWEEN first_date AND last_date
"""

PREDICTION_COUNTS = f"""
SELECT ticker, model_version, prediction, count(*) AS n FROM {_CURRENT_SCORES} GROUP BY ALL
"""

TARGET_SHARES = f"""
SELECT model_version, target, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS target_share
FROM {_LABELED_SIGNALS} GROUP BY model_version, target
"""

SIGNAL_PRECISION = f"""
SELECT ticker, model_version, count(*) AS n,
       count(*) FILTER (prediction = 1 AND target = 1) AS true_up,
       count(*) FILTER (prediction = 1 AND target = 0) AS false_up,
       coalesce(avg(target) FILTER (prediction = 1), 0) AS up_precision
FROM {_LABELED_SIGNALS} GROUP BY ticker, model_version
"""

SIGNAL_ACCURACY_GOAL = f"""
SELECT ticker, model_version, count(*) AS n, count(*) FILTER (prediction = target) AS hits,
       hits / n AS hit_rate, hits * 10 >= n * 7 AS meets_goal
FROM {_LABELED_SIGNALS} GROUP BY ticker, model_version
"""

SIGNAL_CUTOFF_SWEEP = f"""
SELECT model_version, pct::INT AS cutoff_pct,
       count(*) FILTER (prob_up >= pct / 100) AS predicted_up,
       count(*) FILTER (prob_up >= pct / 100 AND target = 1) AS true_up,
       coalesce(true_up / nullif(predicted_up, 0), 0) AS up_precision,
       coalesce(true_up / nullif(sum(target), 0), 0) AS up_recall
FROM (SELECT *, unnest(range(5, 100, 5)) AS pct FROM {_LABELED_SIGNALS}) GROUP BY model_version, pct
"""

SIGNAL_TRADING_RETURNS = f"""
WITH periods AS (
    SELECT * FROM {with_labels_sql(f"{CLOSES} WHERE close_price > 0")} WHERE next_close IS NOT NULL
), spans AS (
    SELECT ticker, model_version, min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM {_CURRENT_SCORES} JOIN periods USING (ticker, bar_date) GROUP BY ALL
), stakes AS (
    SELECT ticker, model_version, bar_date, coalesce(prediction, 0) AS held,
           coalesce(lag(prediction) OVER days, 0) AS held_before,
           product(if(prediction = 1, next_close / close_price, 1)) OVER days AS signal,
           product(next_close / close_price) OVER days AS hold
    FROM periods JOIN spans USING (ticker)
    LEFT JOIN {_CURRENT_SCORES} USING (ticker, bar_date, model_version)
    WHERE bar_date BETWEEN first_date AND last_date
    WINDOW days AS (PARTITION BY ticker, model_version ORDER BY bar_date)
), falls AS (
    SELECT *, signal / greatest(max(signal) OVER days, 1) AS signal_fall,
           hold / greatest(max(hold) OVER days, 1) AS hold_fall
    FROM stakes WINDOW days AS (PARTITION BY ticker, model_version ORDER BY bar_date)
)
SELECT ticker, model_version, count(*) AS n, count(*) FILTER (held = 1) AS held_periods,
       count(*) FILTER (held > held_before) AS trades,
       arg_max(signal, bar_date) AS signal_growth, min(signal_fall) AS signal_trough,
       arg_max(hold, bar_date) AS hold_growth, min(hold_fall) AS hold_trough
FROM falls GROUP BY ticker, model_version
"""
