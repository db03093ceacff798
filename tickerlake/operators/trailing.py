"""Per-ticker rolling aggregates whose cost barely grows with the window length.

A sliding window frame rescans all its rows for every bar, and differencing a cumulative sum lets
one extreme price degrade the precision of every later result. Instead, partial aggregates over 5,
25 and 125 bars are each built from the level below, and each window combines a few of them. Bars
outside the window have no effect on the result, and all levels share a single sort.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.moments import merge_moments, point_moments

_FAN_IN = 5


def _get_level_spans(length: int) -> list[int]:
    """Return the span of each aggregation level that fits in `length` bars: 1, 5, 25, etc."""
    spans = [1]
    while spans[-1] * _FAN_IN <= length:
        spans.append(spans[-1] * _FAN_IN)
    return spans


def _iter_partial_aggregate_exprs(prefix: str, length: int, span: int) -> Iterator[str]:
    """Yield SQL for the partial aggregates `<prefix>_<n>`, n <= `span`, covering `length` bars."""
    offset = 0
    while offset < length:
        while offset + span > length:
            span //= _FAN_IN
        lag_expr = f"lag({prefix}_{span}, {offset}) OVER (PARTITION BY ticker ORDER BY bar_date)"
        yield lag_expr if offset else f"{prefix}_{span}"
        offset += span


def with_trailing_sums(bars: DataFrame, lengths: dict[str, Sequence[int]]) -> DataFrame:
    """Add rolling sums as `<column>_sum_<length>`; null if any value in the window is missing."""

    def build_sum_columns(
        lengths_by_col: dict[str, Sequence[int]], span: int
    ) -> dict[str, Column]:
        return {
            f"{name}_sum_{length}": F.expr(
                " + ".join(_iter_partial_aggregate_exprs(f"{name}_sum", length, span))
            )
            for name in lengths_by_col
            for length in lengths_by_col[name]
        }

    spans = _get_level_spans(max(max(col_lengths) for col_lengths in lengths.values()))
    bars = bars.withColumns(
        {f"{name}_sum_1": F.expr(f"double({name})") for name in lengths}
    )
    for span, next_span in zip(spans, spans[1:]):
        bars = bars.withColumns(
            build_sum_columns(dict.fromkeys(lengths, [next_span]), span)
        )
    return bars.withColumns(build_sum_columns(lengths, spans[-1]))


def with_trailing_moments(bars: DataFrame, x: str, y: str, length: int) -> DataFrame:
    """Add rolling `moments` of x and y; its sums are null if any pair in the window is missing."""
    spans = _get_level_spans(length)
    df = bars.withColumn("moments_1", point_moments(x, y))
    for span, next_span in zip(spans, [*spans[1:], length]):
        partials = {
            f"part_{i}": F.expr(sql)
            for i, sql in enumerate(
                _iter_partial_aggregate_exprs("moments", next_span, span)
            )
        }
        df = df.withColumns(partials).withColumn(
            f"moments_{next_span}", merge_moments(list(partials))
        )
    return df.selectExpr(*bars.columns, f"moments_{length} AS moments")
