"""Price forecasts held against the closes that followed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.moments import moments, r_squared
from tickerlake.operators.bars import get_latest_records, nullify_non_finite
from tickerlake.operators.joins import join_large
from tickerlake.schemas import BAR_KEY, MODEL_KEY
from tickerlake.settings import TARGET_ACCURACY, LINEAR_MODEL


def get_latest_outputs(outputs: DataFrame, model: list[str], value: str) -> DataFrame:
    """The latest run's row per ticker, day and `model`, unless its `value` isn't finite."""
    keys = [*BAR_KEY, *model]
    # Keys are never null. Saying so keeps all uses of the result alike, so they share a shuffle.
    keyed = outputs.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return nullify_non_finite(get_latest_records(keyed, keys, "run_id")).filter(
        f"{value} IS NOT NULL"
    )


def get_current_forecasts(stored: DataFrame) -> DataFrame:
    """The latest run's forecast per ticker, day and model, if it is a finite number.

    Rows without a model name date from when the linear model was the only one.
    """
    return get_latest_outputs(
        stored.fillna({"model_name": LINEAR_MODEL}), MODEL_KEY, "predicted_price"
    )


def join_actuals(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """The forecasts that have a close, with that close and the `residual` between them."""
    return join_large(forecasts, closes, BAR_KEY).selectExpr(
        *BAR_KEY,
        *MODEL_KEY,
        "close_price",
        "predicted_price",
        "close_price - predicted_price AS residual",
    )


def compute_error_metrics(paired: DataFrame) -> DataFrame:
    """Mean squared error and out-of-sample R squared per ticker and model."""
    return (
        paired.groupBy("ticker", *MODEL_KEY)
        .agg(
            F.expr("avg(pow(close_price - predicted_price, 2)) AS mse"),
            moments("predicted_price", "close_price").alias("m"),
        )
        .select("ticker", *MODEL_KEY, "m.n", "mse", r_squared("mse", "m").alias("r2"))
    )


def compute_accuracy(paired: DataFrame, goal: float = TARGET_ACCURACY) -> DataFrame:
    """One minus the mean relative error on positive closes, per ticker and model."""
    return (
        paired.filter("close_price > 0")
        .groupBy("ticker", *MODEL_KEY)
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                "1 - avg(abs(close_price - predicted_price) / close_price) AS accuracy"
            ),
        )
        .withColumn("meets_goal", F.col("accuracy") >= goal)
    )


def select_best_models(forecasts: DataFrame, closes: DataFrame) -> DataFrame:
    """Each ticker's model with the lowest error on the days that all its models predicted."""
    models = forecasts.groupBy("ticker").agg(
        F.count_distinct(*MODEL_KEY).alias("model_count")
    )
    days = forecasts.groupBy(*BAR_KEY).agg(F.count("*").alias("model_count"))
    common = join_large(days, closes, BAR_KEY).join(models, ["ticker", "model_count"])
    # Adding the errors in sorted order makes models that forecast alike tie exactly. The list
    # has at most one error per calendar day.
    errors = "sort_array(collect_list(pow(close_price - predicted_price, 2)))"
    return (
        join_large(forecasts, common, BAR_KEY)
        .groupBy("ticker", *MODEL_KEY, "model_count")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(
                f"aggregate({errors}, 0D, (total, error) -> total + error) / count(*) AS mse"
            ),
        )
        .groupBy("ticker")
        .agg(F.min(F.struct("mse", *MODEL_KEY, "model_count", "n")).alias("best"))
        .select("ticker", "best.*")
        .selectExpr("ticker", *MODEL_KEY, "int(model_count) AS model_count", "n", "mse")
    )


def union_outputs(outputs: dict[str, DataFrame]) -> DataFrame:
    """Stack tables by column name, with nulls for what one lacks and its key as `output_kind`."""
    first, *others = (
        rows.withColumn("output_kind", F.lit(kind)) for kind, rows in outputs.items()
    )
    for rows in others:
        first = first.unionByName(rows, allowMissingColumns=True)
    return nullify_non_finite(first)
