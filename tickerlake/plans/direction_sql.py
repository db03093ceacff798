"""DuckDB reference queries for the direction baselines and the logistic model's training data."""

from tickerlake.plans.common_sql import (
    BARS,
    CLOSES,
    IN_MODELING_SET,
    with_labels_sql,
    rolling_ratio_sql,
    rolling_trend_sql,
)
from tickerlake.plans.modeling_sql import HOLDOUT_SPLIT, WALK_FORWARD_FOLDS

MAJORITY_BASELINE_BACKTEST = f"""
WITH examples AS ({HOLDOUT_SPLIT}),
shares AS (
    SELECT ticker, fold, test_start, test_end, avg(target) AS prob_up
    FROM ({WALK_FORWARD_FOLDS}) JOIN examples USING (ticker)
    WHERE bar_date <= train_end GROUP BY ALL
)
SELECT ticker, bar_date, fold, target, prob_up, (prob_up > 0.5)::INT AS prediction
FROM shares JOIN examples USING (ticker) WHERE bar_date BETWEEN test_start AND test_end
"""

MOMENTUM_BASELINE_PRECISION = f"""
SELECT ticker, count(*) AS n, count(*) FILTER (trend >= 3) AS predicted_up,
       coalesce(avg(target) FILTER (trend >= 3), 0) AS up_precision, avg(target) AS base_rate
FROM (SELECT *, {rolling_trend_sql(5)} AS trend FROM {with_labels_sql(BARS)})
WHERE trend IS NOT NULL AND close_price IS NOT NULL AND next_close IS NOT NULL
GROUP BY ticker
"""

SHORT_PREDICTOR_EXAMPLES = f"""
SELECT ticker, bar_date, target,
       {rolling_ratio_sql("close_price", 2)} AS close_ratio_2, {rolling_trend_sql(2)} AS trend_2,
       {rolling_ratio_sql("close_price", 5)} AS close_ratio_5, {rolling_trend_sql(5)} AS trend_5
FROM {with_labels_sql(f"{CLOSES} WHERE close_price > 0 AND {IN_MODELING_SET}")}
QUALIFY trend_5 IS NOT NULL AND next_close IS NOT NULL
"""
