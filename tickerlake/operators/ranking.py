"""Global row numbers and ranks, computed without shuffling to a single partition."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize

# Duplicate rows are numbered in chunks of this size, which are distributed across tasks.
_RUN = 100_000


def _compute_row_offsets(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Return each distinct sort key with its row count (`copies`) and offset (`rows_before`).

    The keys are range-partitioned and then materialized, because the partition bounds come from
    sampling and could change on recomputation. Only one total per partition is collected.
    """
    counts = df.groupBy(*order_cols).agg(F.count("*").alias("copies"))
    partitioned_df = materialize(
        counts.repartitionByRange(*order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    totals = dict(partitioned_df.groupBy("slice").sum("copies").collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[slice]"
    )
    running_count = F.sum("copies").over(
        Window.partitionBy("slice").orderBy(*order_cols)
    )
    return partitioned_df.withColumn(
        "rows_before", partition_offset + running_count - F.col("copies")
    ).drop("slice")


def with_row_number(df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number, ordering by all columns ascending with nulls first."""
    return (
        _compute_row_offsets(df, df.columns)
        .withColumn("last", F.expr("rows_before + copies"))
        .withColumn("run", F.expr(f"explode(sequence(rows_before + 1, last, {_RUN}))"))
        .repartition("run")
        .withColumn(
            name, F.expr(f"explode(sequence(run, least(last, run + {_RUN - 1})))")
        )
        .select(name, *df.columns)
    )


def with_rank(df: DataFrame, value_col: str, name: str) -> DataFrame:
    """Add the ascending rank by `value_col`, as in SQL `RANK()`. Values must not be null."""
    df = materialize(df)
    ranks = _compute_row_offsets(df, [value_col]).selectExpr(
        value_col, f"int(rows_before + 1) AS {name}"
    )
    return join_lookup(df, ranks, value_col).select(*df.columns, name)


def select_top_tickers(df: DataFrame, count: int, *order_exprs: str) -> DataFrame:
    """Return the top `count` rows by `order_exprs`, then ticker, with a 1-based `ticker_rank`."""
    sorted_rows_expr = f"sort_array(collect_list(struct({', '.join([*order_exprs, 'ticker'])}, struct(*) AS row)))"
    other_cols = [f"top.row.{name}" for name in df.columns if name != "ticker"]
    return (
        df.orderBy(*map(F.expr, order_exprs), "ticker")
        .limit(count)
        .selectExpr(f"posexplode({sorted_rows_expr}) AS (place, top)")
        .selectExpr("top.ticker", "place + 1 AS ticker_rank", *other_cols)
    )
