"""Simulated returns from trading on buy signals, compared with buy-and-hold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.features import with_labels
from tickerlake.operators.signals import join_known_outcomes, join_scores_to_bars

# Maps each strategy to the SQL condition under which it holds a position.
_STRATEGIES = {"signal": "held", "hold": "true"}


def compute_trading_returns(scores: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the growth factor and worst trough-to-peak ratio per ticker and model version.

    A period runs from one positive close to the next. All periods from a version's first scored
    period through its last are included. A position is held in periods that start with a buy
    signal, and consecutive held periods count as one trade. Transaction costs are ignored.
    """
    periods = with_labels(closes).filter("next_close IS NOT NULL")
    # Use log returns so that compounding becomes a cumulative sum over a window.
    periods = periods.withColumn("gain", F.expr("ln(next_close) - ln(close_price)"))
    scored_periods = join_scores_to_bars(
        join_known_outcomes(scores, periods).drop("target"), periods, "gain"
    )
    date_window = Window.partitionBy("ticker", "model_version").orderBy("bar_date")
    cumulative_window = date_window.rowsBetween(Window.unboundedPreceding, 0)
    df = scored_periods.withColumn("held", F.expr("prediction <=> 1"))
    df = df.withColumn(
        "opens", F.col("held") & ~F.lag("held", 1, False).over(date_window)
    )
    agg_exprs = []
    for name, is_invested in _STRATEGIES.items():
        df = df.withColumn(
            name, F.sum(F.expr(f"if({is_invested}, gain, 0D)")).over(cumulative_window)
        )
        df = df.withColumn(
            f"{name}_peak", F.greatest(F.max(name).over(cumulative_window), F.lit(0.0))
        )
        agg_exprs.append(F.expr(f"exp(max_by({name}, bar_date)) AS {name}_growth"))
        agg_exprs.append(F.expr(f"exp(min({name} - {name}_peak)) AS {name}_trough"))
    return df.groupBy("ticker", "model_version").agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(held) AS held_periods"),
        F.expr("count_if(opens) AS trades"),
        *agg_exprs,
    )
