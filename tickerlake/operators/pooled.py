"""Distributed training of a single model on pooled ticker data or on the index."""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.models.forest import RandomForest
from tickerlake.operators.per_ticker import to_feature_matrix, repartition_and_group
from tickerlake.schemas import BAR_KEY
from tickerlake.session import materialize_as_parquet

# Default cap on training rows per tree; jobs can override it.
MAX_TREE_ROWS = 50_000
_TREES_PER_TASK = 10

_MAX_NEWTON_STEPS = 50
# Measured in log-likelihood per row.
_CONVERGENCE_TOLERANCE = 1e-12


def _prepare_train_test(
    split_df: DataFrame, predictors: list[str], label: str = "target"
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, materialized so predictors are computed only once."""
    df = materialize_as_parquet(
        split_df.select(*BAR_KEY, label, "split_name", *predictors)
    )
    return df.filter("split_name = 'train'"), df.filter("split_name = 'test'")


def _build_empty_predictions(
    test_df: DataFrame, label: str = "target", output_col: str = "prob_up"
) -> DataFrame:
    return test_df.selectExpr(*BAR_KEY, label, f"double(NULL) AS {output_col}").limit(0)


def _build_logistic_expr(terms: list[str], weights: np.ndarray) -> Column:
    logit = " + ".join(
        f"{weight:.17e}D * {term}" for weight, term in zip(weights, terms)
    )
    return F.expr(f"1 / (1 + exp(-({logit})))")


def _fit_logistic(train_df: DataFrame, terms: list[str]) -> np.ndarray:
    """Estimate maximum-likelihood weights for the terms using Newton's method.

    Each iteration is one small aggregation, and convergence takes about five. MLlib's solvers
    convert every row to an object on every pass, which is several times more expensive.
    """
    term_pairs = [sorted(pair) for pair in product(terms, repeat=2)]
    agg_exprs = [f"avg((target - p) * {term})" for term in terms]
    agg_exprs += [f"avg(p * (1 - p) * {a} * {b})" for a, b in term_pairs]
    weights = np.zeros(len(terms))
    for _ in range(_MAX_NEWTON_STEPS):
        stats = (
            train_df.withColumn("p", _build_logistic_expr(terms, weights))
            .selectExpr(*agg_exprs)
            .first()
        )
        gradient, *hessian = np.reshape(stats, (-1, len(terms)))
        # Least squares handles a singular Hessian by ignoring directions with no predictor variance.
        step = np.linalg.lstsq(hessian, gradient, rcond=1e-13)[0]
        weights += step
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"the logistic model has not converged in {_MAX_NEWTON_STEPS} steps"
    )


def classify_with_logistic(split_df: DataFrame, predictors: list[str]) -> DataFrame:
    """Fit an unregularized logistic regression on all training rows and score the test rows."""
    train_df, test_df = _prepare_train_test(split_df, predictors)
    if train_df.isEmpty():
        return _build_empty_predictions(test_df)
    terms = ["1", *predictors]
    prob_up = _build_logistic_expr(terms, _fit_logistic(train_df, terms))
    return test_df.select(*BAR_KEY, "target", prob_up.alias("prob_up"))


def fit_pooled_forest(
    train_df: DataFrame,
    forest: RandomForest,
    features: list[str],
    label: str,
    max_rows: int,
) -> RandomForest | None:
    """Fit one forest on all training rows, a few trees per task. Return None for empty input.

    With at most `max_rows` rows, every tree bootstraps from the full dataset. Otherwise each task
    first draws its own seeded sample of about `max_rows` rows. Model size is therefore bounded by
    the tree count and `max_rows`, and the result is independent of input partitioning.
    """
    if not (row_count := train_df.count()):
        return None
    num_tasks = ceil(forest.trees / _TREES_PER_TASK)

    def fit_subforest(key: tuple, group: pa.Table) -> pa.Table:
        table = group.sort_by([(name, "ascending") for name in BAR_KEY])
        task_id = key[0].as_py()
        num_trees = len(range(task_id, forest.trees, num_tasks))
        subforest = replace(
            forest, trees=num_trees, seed=forest.seed * num_tasks + task_id
        )
        subforest.fit(to_feature_matrix(table, features), table[label].to_numpy())
        return pa.table({"task": [key[0]], "trees": [subforest.to_bytes()]})

    replicated_df = train_df.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.lit(num_tasks - 1)))
    )
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(forest.seed), "task", *BAR_KEY), F.lit(row_count))
        < max_rows
    )
    subforests = repartition_and_group(
        replicated_df.filter(is_sampled), "task"
    ).applyInArrow(fit_subforest, "task int, trees binary")
    return RandomForest.from_bytes(*(row.trees for row in sorted(subforests.collect())))


def predict_with_pooled_forest(
    split_df: DataFrame,
    forest: RandomForest,
    features: list[str],
    label: str = "target",
    output_col: str = "prob_up",
    max_rows: int = MAX_TREE_ROWS,
) -> DataFrame:
    """Train with `fit_pooled_forest` and return each test row's `label` and predicted `output_col`."""
    train_df, test_df = _prepare_train_test(split_df, features, label)
    fitted_forest = fit_pooled_forest(train_df, forest, features, label, max_rows)
    if fitted_forest is None:
        return _build_empty_predictions(test_df, label, output_col)
    broadcast_forest = split_df.sparkSession.sparkContext.broadcast(
        fitted_forest.to_bytes()
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = RandomForest.from_bytes(broadcast_forest.value).predict(
                to_feature_matrix(batch, features)
            )
            yield batch.select([*BAR_KEY, label]).append_column(output_col, predictions)

    return test_df.mapInArrow(
        score_batches, _build_empty_predictions(test_df, label, output_col).schema
    )
