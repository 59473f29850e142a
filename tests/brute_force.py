"""Brute-force reference implementations for testing the distributed operators."""

import numpy as np
import pandas as pd

from rostrum.settings import CATEGORICAL_FEATURES


def average_precision(p, y, weight=None) -> float:
    """Return the weighted mean of the precision at each positive row's score."""
    p, y = np.asarray(p), np.asarray(y)
    weight = np.ones(len(p)) if weight is None else np.asarray(weight)
    positive_indices = np.flatnonzero(y * weight)
    precisions = [
        np.average(y[p >= p[i]], weights=weight[p >= p[i]]) for i in positive_indices
    ]
    return (
        float(np.average(precisions, weights=weight[positive_indices]))
        if precisions
        else 0.0
    )


def isotonic_fit(p, y) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores and their isotonic regression fit, using the max-min formula."""
    scores, score_indices = np.unique(p, return_inverse=True)
    n, k = (
        np.r_[0, np.bincount(score_indices, weights).cumsum()] for weights in (None, y)
    )
    fitted = [
        max(
            ((k[i + 1 :] - k[start]) / (n[i + 1 :] - n[start])).min()
            for start in range(i + 1)
        )
        for i in range(len(scores))
    ]
    return scores, np.array(fitted)


def dense_matrix(df: pd.DataFrame, manifest: pd.DataFrame) -> np.ndarray:
    """Build the dense feature matrix, with columns in the manifest's feature order."""
    categories = {
        name: df[name].convert_dtypes().astype("string")
        for name in CATEGORICAL_FEATURES
    }
    columns = [
        (
            df[f.feature]
            if pd.isna(f.level)
            else (categories[f.column_name] == f.level).fillna(False)
        )
        for f in manifest.sort_values("feature_index").itertuples()
    ]
    return np.column_stack([column.to_numpy(float) for column in columns])


class LogisticProblem:
    """Class-balanced, L2-regularised logistic regression. The last coefficient is the intercept."""

    def __init__(self, matrix: np.ndarray, y: np.ndarray):
        self.scale = np.where(np.ptp(matrix, axis=0) > 0, matrix.std(axis=0), 1.0)
        self.x, self.y = self._design(matrix), y
        self.weight = len(y) / (2 * np.bincount(y)[y])
        self.penalised = np.r_[np.ones(matrix.shape[1]), 0.0]

    def _design(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([matrix / self.scale, np.ones(len(matrix))])

    def objective(self, beta: np.ndarray) -> float:
        margin = self.x @ beta
        loss = np.logaddexp(0, margin) - self.y * margin
        return self.weight @ loss + self.penalised @ beta**2 / 2

    def predict(self, matrix: np.ndarray, beta: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(matrix) @ beta))

    def minimiser(self) -> np.ndarray:
        beta = np.zeros(self.x.shape[1])
        while True:
            p = 1 / (1 + np.exp(-self.x @ beta))
            gradient = self.x.T @ (self.weight * (p - self.y)) + self.penalised * beta
            hessian = (self.x.T * self.weight * p * (1 - p)) @ self.x + np.diag(
                self.penalised
            )
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-8:
                return beta
            while self.objective(beta - step) > self.objective(beta):
                step /= 2
            beta = beta - step
