"""Direction labels and buy signals."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def price_increased(start_price: str, end_price: str) -> Column:
    """Return 1 if `end_price` is strictly above `start_price`, else 0 (also if either is null)."""
    return F.expr(f"if({end_price} > {start_price}, 1, 0)")


def buy_signal(probability: str, threshold: float | None = None) -> Column:
    """Return 1 if the probability of a price increase is at least `threshold`, else 0.

    Without a threshold, predict the more likely class; a probability of exactly 0.5 gives 0.
    """
    prob_up = F.col(probability)
    return (prob_up > 0.5 if threshold is None else prob_up >= threshold).cast("int")


def share(numerator: str, denominator: str) -> Column:
    """Return `numerator` / `denominator`, or 0 if the denominator is zero or either is null."""
    return F.expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")
