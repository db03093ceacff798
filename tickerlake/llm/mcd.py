"""Minimum covariance determinant (MCD) estimates for many groups of points, of any size.

The estimate is the mean and covariance of the fixed-size subset of a group's points with the
smallest covariance determinant. It is found by concentration steps, or C-steps (Rousseeuw and Van
Driessen, 1999): select the points nearest to the current estimate and refit on them. Every
covariance is regularized by adding the identity (Boudt et al., 2020), so scale the points to make
a difference of 1 negligible.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.joins import join_lookup
from tickerlake.session import materialize_as_parquet

_ESTIMATE_SCHEMA = (
    "group string, center array<double>, whitening array<double>, log_det double"
)
_RANDOM_STARTS = 20
# An estimate has converged when a C-step lowers its log determinant by less than this.
_TOLERANCE = 1e-3


def chi_square_cdf(value: float, dimensions: int) -> float:
    """Return the chi-square CDF at a positive `value`, with `dimensions` degrees of freedom."""
    half_value, shape = value / 2, dimensions / 2
    exponents = (shape + n for n in range(int(value) + 100))
    return sum(
        math.exp(k * math.log(half_value) - half_value - math.lgamma(k + 1))
        for k in exponents
    )


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """Return the chi-square quantile for `probability`, to four decimal places."""
    grid = range(1, 10_000 * (10 * dimensions + 100))
    return (
        grid[
            bisect_left(
                grid, probability, key=lambda n: chi_square_cdf(n / 1e4, dimensions)
            )
        ]
        / 1e4
    )


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of `point` from the estimate in the same row."""
    whitened = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (point[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


class _Estimate:
    """A center and the triangular whitening matrix that standardizes deviations from it."""

    def __init__(self, center: np.ndarray, covariance: np.ndarray):
        cholesky_factor = np.linalg.cholesky(covariance + np.eye(len(center)))
        self.center = center
        self.whitening = np.linalg.inv(cholesky_factor)
        self.log_det = 2 * float(np.log(cholesky_factor.diagonal()).sum())

    def row(self, group: str, converged: bool) -> dict:
        return {
            "group": group,
            "center": self.center.tolist(),
            "whitening": self.whitening.ravel().tolist(),
            "log_det": self.log_det,
            "settled": converged,
        }


@dataclass(frozen=True)
class RobustCovariance:
    """An MCD estimator that tolerates an outlier fraction of up to 1 - `support`.

    Each group is first fitted in a single task, on at most about `task_rows` of its points. Larger
    groups continue with C-steps run as Spark aggregations over all their points, where the
    selected fraction is accurate to one part in 10,000.
    """

    dimensions: int
    support: float = 0.6
    task_rows: int = 1_500

    def fit(self, points: DataFrame) -> DataFrame:
        """Fit each group's `center` and `whitening` from `group`, `point` and `group_rows`."""
        # Consistency correction: truncating a normal distribution shrinks its variance by this factor.
        radius = chi_square_quantile(self.support, self.dimensions)
        consistency_factor = self.support / chi_square_cdf(radius, self.dimensions + 2)
        iterations = [materialize_as_parquet(self._start(points, consistency_factor))]
        while not (unconverged := iterations[-1].filter("NOT settled")).isEmpty():
            iterations.append(
                materialize_as_parquet(
                    self._step(points, unconverged, consistency_factor)
                )
            )
        converged = reduce(DataFrame.union, iterations).filter("settled")
        return converged.select("group", "center", "whitening")

    def _search(self, points: np.ndarray, consistency_factor: float) -> _Estimate:
        """Run two C-steps from several initial estimates, then iterate the best to convergence."""
        support_size = math.ceil(self.support * len(points))

        def fit_subset(subset: np.ndarray) -> _Estimate:
            center = subset.mean(axis=0)
            deviations = subset - center
            return _Estimate(
                center, consistency_factor * deviations.T @ deviations / len(subset)
            )

        def c_step(current: _Estimate) -> _Estimate:
            distances = np.square((points - current.center) @ current.whitening.T).sum(
                axis=1
            )
            return fit_subset(
                points[distances.argpartition(support_size - 1)[:support_size]]
            )

        median = np.median(points, axis=0)
        initial_covariance = np.diag(np.median(np.square(points - median), axis=0))
        subsets = np.random.default_rng(0).choice(
            points, (_RANDOM_STARTS, self.dimensions + 1)
        )
        starts = [_Estimate(median, initial_covariance), *map(fit_subset, subsets)]
        best = min(
            (c_step(c_step(start)) for start in starts),
            key=lambda estimate: estimate.log_det,
        )
        while (candidate := c_step(best)).log_det < best.log_det - _TOLERANCE:
            best = candidate
        return candidate

    def _start(self, points: DataFrame, consistency_factor: float) -> DataFrame:
        def fit_group(group: pa.Table) -> pa.Table:
            matrix = (
                group["point"]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(len(group), -1)
            )
            estimate = self._search(matrix[np.lexsort(matrix.T)], consistency_factor)
            is_full_group = len(group) == group["group_rows"][0].as_py()
            if not is_full_group:
                # A sample's determinant is not comparable to those of C-steps over the full group.
                estimate.log_det = math.inf
            return pa.Table.from_pylist(
                [estimate.row(group["group"][0].as_py(), is_full_group)]
            )

        is_sampled = (
            F.pmod(F.xxhash64(*points.columns), F.col("group_rows")) < self.task_rows
        )
        sample = points.filter(is_sampled).select("group", "group_rows", "point")
        return sample.groupBy("group").applyInArrow(
            fit_group, f"{_ESTIMATE_SCHEMA}, settled boolean"
        )

    def _step(
        self, points: DataFrame, estimates: DataFrame, consistency_factor: float
    ) -> DataFrame:
        def estimate_from_moments(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for group, prev_log_det, center, second_moments in zip(
                    *batch.to_pydict().values()
                ):
                    covariance = np.reshape(
                        second_moments, (len(center), -1)
                    ) - np.outer(center, center)
                    estimate = _Estimate(
                        np.array(center), consistency_factor * covariance
                    )
                    rows.append(
                        estimate.row(
                            group, estimate.log_det >= prev_log_det - _TOLERANCE
                        )
                    )
                yield pa.RecordBatch.from_pylist(rows)

        distance = squared_distance(self.dimensions)
        scored = join_lookup(points, estimates, "group").withColumn(
            "distance", distance
        )
        radius = F.percentile_approx("distance", self.support).alias("radius")
        with_radius = join_lookup(scored, scored.groupBy("group").agg(radius), "group")
        coordinates = [F.col("point")[axis] for axis in range(self.dimensions)]
        moments = (
            with_radius.filter("distance <= radius")
            .groupBy("group", "log_det")
            .agg(
                F.array(*map(F.avg, coordinates)).alias("center"),
                F.array(
                    *(F.avg(a * b) for a, b in product(coordinates, coordinates))
                ).alias("products"),
            )
        )
        return moments.mapInArrow(
            estimate_from_moments, f"{_ESTIMATE_SCHEMA}, settled boolean"
        )
