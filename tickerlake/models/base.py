"""Model protocols required by the training operators, and a baseline classifier."""

from typing import Protocol

import numpy as np


class Regressor(Protocol):
    """Regression model interface, compatible with scikit-learn regressors."""

    def fit(self, features: np.ndarray, labels: np.ndarray) -> object:
        """Fit the model on one row of features per label."""

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return one prediction per row."""


class Classifier(Protocol):
    """Binary (0/1) classifier interface, compatible with scikit-learn classifiers."""

    def fit(self, features: np.ndarray, labels: np.ndarray) -> object:
        """Fit the model on one row of features per label."""

    def predict_proba(self, features: np.ndarray) -> np.ndarray:
        """Return the probabilities of class 0 and class 1 for each row."""


class MajorityClass:
    """Baseline classifier that predicts the training class priors for every row."""

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "MajorityClass":
        """Store the fraction of labels equal to 1."""
        self.share = labels.mean()
        return self

    def predict_proba(self, features: np.ndarray) -> np.ndarray:
        """Return the two class priors for each row."""
        return np.tile([1 - self.share, self.share], (len(features), 1))
