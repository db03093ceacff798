"""Replay the analysis as of the end of earlier years, computing all years in one pass.

Dates are bucketed at every boundary used by any run, and each ticker is aggregated once per
bucket. Each run then merges the buckets that fall within its own periods.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.moments import (
    correlation,
    regression_prediction,
    moments,
    merge_moments_array,
)
from tickerlake.operators.index import join_index_closes
from tickerlake.settings import Study


def _get_run_boundaries(year: int, study: Study) -> dict[str, int]:
    """Return a run's period boundaries as epoch days, with inclusive starts and exclusive ends."""
    epoch = date(1970, 1, 1)
    boundaries = {
        name: (day - epoch).days
        for name, day in vars(study).items()
        if isinstance(day, date)
    }
    return boundaries | {"end": (date(year, 12, 31) - epoch).days + 1}


def _build_date_bucket_expr(boundaries: list[int], offset: int = 0) -> str:
    """Build a binary-search SQL expression counting sorted boundaries on or before `bar_date`."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_expr = _build_date_bucket_expr(boundaries[:mid], offset)
    right_expr = _build_date_bucket_expr(boundaries[mid + 1 :], offset + mid + 1)
    return f"if(unix_date(bar_date) < {boundaries[mid]}, {left_expr}, {right_expr})"


def replay_runs(
    bars: DataFrame, index_closes: DataFrame, runs: Mapping[int, Study]
) -> DataFrame:
    """Return one row per run year and ticker eligible at that year's end.

    `runs` maps each year to its study and must not be empty. A run excludes bars from later years.
    Each row has the ticker's `last_date`, the `correlation` between its closes and the index's
    over `n` shared dates, and its trend line's value on the last date.
    """
    boundaries = {
        year: _get_run_boundaries(year, study) for year, study in runs.items()
    }
    bucket_expr = _build_date_bucket_expr(
        sorted({day for run in boundaries.values() for day in run.values()})
    )
    has_close = "close_price IS NOT NULL"
    buckets = join_index_closes(bars, index_closes, "left").groupBy(
        "ticker", F.expr(bucket_expr)
    )
    summary = F.struct(
        F.expr("unix_date(max(bar_date)) AS day"),
        F.expr("count(*) AS bars"),
        moments(
            "index_close", "close_price", f"{has_close} AND isnotnull(index_close)"
        ).alias("pairs"),
        moments("unix_date(bar_date)", "close_price", has_close).alias("trend"),
    )
    run_configs = (
        {"year": year, "min_days": study.min_days, **boundaries[year]}
        for year, study in runs.items()
    )
    run_fields = (
        ", ".join(f"{value} AS {name}" for name, value in run.items())
        for run in run_configs
    )
    bar_count_expr = "aggregate(filter(seen, s -> s.day >= run.eligible_since), 0L, (n, s) -> n + s.bars)"
    in_training = "s.day >= run.training_start AND s.day < run.cutoff"
    return (
        buckets.agg(summary.alias("summary"))
        .groupBy("ticker")
        .agg(F.sort_array(F.collect_list("summary")).alias("stretches"))
        .withColumn(
            "run",
            F.expr(f"explode(array({', '.join(f'struct({s})' for s in run_fields)}))"),
        )
        .withColumn("seen", F.expr("filter(stretches, s -> s.day < run.end)"))
        .withColumn("last_day", F.array_max("seen.day"))
        .filter(f"last_day >= run.active_on AND {bar_count_expr} >= run.min_days")
        .withColumn(
            "m",
            merge_moments_array(
                "filter(seen, s -> s.day >= run.start AND s.pairs.n > 0).pairs"
            ),
        )
        .withColumn(
            "fit",
            merge_moments_array(
                f"filter(seen, s -> {in_training} AND s.trend.n > 0).trend"
            ),
        )
        .select(
            F.col("run.year").alias("run_year"),
            "ticker",
            F.expr("date_from_unix_date(last_day) AS last_date"),
            "m.n",
            correlation("m").alias("correlation"),
            F.when(F.col("fit.n") > 0, regression_prediction("fit", "last_day")).alias(
                "last_forecast"
            ),
        )
    )
