"""Per-ticker price stability metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.bars import with_returns
from tickerlake.operators.ranking import with_rank


def compute_price_stability(closes: DataFrame) -> DataFrame:
    """Compute volatility and coefficient of variation of positive closes; rank least volatile first."""
    variation_expr = "stddev_samp(close_price) / avg(close_price)"
    metrics = (
        with_returns(closes)
        .groupBy("ticker")
        .agg(
            F.expr("count(daily_return) AS n"),
            F.expr("stddev_samp(daily_return) AS volatility"),
            F.expr(
                f"if(min(close_price) = max(close_price), 0D, {variation_expr}) AS close_variation"
            ),
        )
    )
    return with_rank(metrics.filter("n >= 2"), "volatility", "stability_rank")
