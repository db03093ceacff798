"""Logistic regression on hashed features, for classifier training sets of bounded size."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickerlake.llm.texts import runs_to_binary, flat_bytes, reduce_runs

NUM_BUCKETS = 1 << 16

_ENTRY_DTYPE = np.dtype([("bucket", "<u2"), ("value", "<f2")])
# Number of previous steps kept in the L-BFGS history.
_LBFGS_HISTORY_SIZE = 8
# Fitting stops when the relative loss improvement of a step falls below this threshold.
_TOLERANCE = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def encode_features(
    row_indices: np.ndarray, hashes: np.ndarray, num_rows: int
) -> pa.Array:
    """Encode each row's feature hashes as an L2-normalized sparse vector, serialized as binary.

    A bucket's value is the square root of its relative frequency, so neither long texts nor
    frequent words dominate.
    """
    return encode_feature_chunks([(row_indices, hashes)], num_rows)


def encode_feature_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], num_rows: int
) -> pa.Array:
    """Like `encode_features`, for one or more chunks, keeping only the counts in memory."""
    key_chunks = (
        row_indices * NUM_BUCKETS + (hashes >> 48).astype(np.int64)
        for row_indices, hashes in chunks
    )
    keys, counts = np.unique(next(key_chunks), return_counts=True)
    for chunk_keys in key_chunks:
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, np.ones(len(chunk_keys))))
    entries = np.empty(len(keys), _ENTRY_DTYPE)
    row_indices, entries["bucket"] = np.divmod(keys, NUM_BUCKETS)
    entries["value"] = np.sqrt(counts / np.bincount(row_indices, counts)[row_indices])
    return runs_to_binary(
        entries.view("<u4"), keys.searchsorted(NUM_BUCKETS * np.arange(num_rows + 1))
    )


class SparseRows:
    """A sparse feature matrix in CSR layout, decoded from the output of `encode_features`."""

    def __init__(self, encoded: pa.Array):
        data, bounds = flat_bytes(encoded)
        self.bounds = bounds // _ENTRY_DTYPE.itemsize
        self.buckets = data.view(_ENTRY_DTYPE)["bucket"].astype(np.intp)
        self.values = data.view(_ENTRY_DTYPE)["value"].astype(np.float32)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each row's log odds. `weights` has one value per bucket, then the intercept."""
        terms = weights[self.buckets]
        terms *= self.values
        return reduce_runs(terms, self.bounds, float) + weights[-1]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Compute the weight gradient by applying the transpose of `margins` to per-row errors."""
        terms = errors.repeat(np.diff(self.bounds))
        terms *= self.values
        return np.append(np.bincount(self.buckets, terms, NUM_BUCKETS), errors.sum())


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion (Nocedal, 1980) over (step, gradient change) pairs."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    for step, grad_diff in history[-1:]:
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def fit_logistic(
    features: SparseRows,
    labels: np.ndarray,
    start: np.ndarray | None = None,
    l2_penalty: float = 0.1,
) -> np.ndarray:
    """Fit weights that minimize the log loss plus `l2_penalty` times half their squared norm."""

    def compute_loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + l2_penalty * weights @ weights / 2
        )

    weights, history = np.zeros(NUM_BUCKETS + 1) if start is None else start, []
    margins, step, prev_gradient = features.margins(weights), None, None
    while True:
        gradient = features.gradient(sigmoid(margins) - labels) + l2_penalty * weights
        if step is not None:
            history = [
                *history[1 - _LBFGS_HISTORY_SIZE :],
                (step, gradient - prev_gradient),
            ]
        step = _lbfgs_direction(gradient, history)
        prev_gradient = gradient
        loss = compute_loss(weights, margins)
        margin_delta = features.margins(step)
        while (
            improvement := loss - compute_loss(weights + step, margins + margin_delta)
        ) < 0:
            step, margin_delta = step / 2, margin_delta / 2
        weights, margins = weights + step, margins + margin_delta
        if max(improvement, -gradient @ step) <= _TOLERANCE * loss:
            return weights


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a linear map from a model's margins to calibrated log odds (Platt, 1999)."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out rows. Smaller samples are regularized more toward the identity."""
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        design = np.column_stack([margins, np.ones(len(margins))])
        identity = np.array([1.0, 0.0])
        # Per-row curvature is at most 1/4, so steps using this Hessian bound always reduce the loss.
        inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
        params = identity
        while True:
            step = inv_hessian_bound @ (
                design.T @ (sigmoid(design @ params) - targets) + params - identity
            )
            params = params - step
            if np.abs(step).max() < 1e-6:
                return cls(*params.tolist())
