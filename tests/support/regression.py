"""Reference linear models, fitted on the full design matrix with an independent solver."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def md5_buckets(
    ids: Iterable[int], salt: int | str, num_buckets: int = 100
) -> np.ndarray:
    digests = (hashlib.md5(f"{salt}:{key}".encode()).hexdigest() for key in ids)
    return np.array([int(digest[:8], 16) % num_buckets for digest in digests])


@dataclass(frozen=True)
class RegressionDataset:
    """Feature matrix and labels. Models are arrays of the intercept followed by the weights."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray

    def __getitem__(self, mask: np.ndarray) -> RegressionDataset:
        return RegressionDataset(self.ids[mask], self.x[mask], self.y[mask])

    def __len__(self) -> int:
        return len(self.y)

    def only(self, feature_indices: Iterable[int]) -> RegressionDataset:
        return RegressionDataset(self.ids, self.x[:, list(feature_indices)], self.y)

    def split(self, seed: int = 42) -> tuple[RegressionDataset, RegressionDataset]:
        train_mask = md5_buckets(self.ids, seed) < 70
        return self[train_mask], self[~train_mask]

    def errors(self, model: np.ndarray) -> np.ndarray:
        return model[0] + self.x @ model[1:] - self.y

    def rmse(self, model: np.ndarray) -> float:
        return float(np.sqrt(np.mean(self.errors(model) ** 2)))

    def rmse_of_guess(self, prediction: float) -> float:
        return float(np.sqrt(np.mean((self.y - prediction) ** 2)))

    def lasso_objective(self, model: np.ndarray, penalty: float) -> float:
        return (
            self.rmse(model) ** 2 / 2
            + penalty * np.abs(model[1:] * self.x.std(axis=0)).sum()
        )

    def fit(self, penalty: float, l1_ratio: float) -> np.ndarray:
        """Fit an elastic net using the alternating direction method of multipliers (ADMM)."""
        non_constant = np.ptp(self.x, axis=0) > 0
        x = self.x[:, non_constant]
        z = (x - x.mean(axis=0)) / x.std(axis=0)
        identity = np.eye(z.shape[1])
        hessian = z.T @ z / len(z) + (1 - l1_ratio) * penalty / self.y.std() * identity
        label_covariance = z.T @ (self.y - self.y.mean()) / len(z)
        if l1_ratio * penalty == 0:
            scaled_weights = np.linalg.solve(hessian, label_covariance)
        else:
            augmented_inverse = np.linalg.inv(hessian + identity)
            scaled_weights = np.zeros_like(label_covariance)
            dual = np.zeros_like(label_covariance)
            for _ in range(1500):
                prox_input = (
                    augmented_inverse @ (label_covariance + scaled_weights - dual)
                    + dual
                )
                dual = np.clip(prox_input, -l1_ratio * penalty, l1_ratio * penalty)
                scaled_weights = prox_input - dual
        weights = np.zeros(len(non_constant))
        weights[non_constant] = scaled_weights / x.std(axis=0)
        return np.array([self.y.mean() - self.x.mean(axis=0) @ weights, *weights])

    def fold_errors(self, penalty: float, l1_ratio: float) -> list[float]:
        folds = md5_buckets(self.ids, "fold", 3)
        return [
            self[folds == k].rmse(self[folds != k].fit(penalty, l1_ratio))
            for k in range(3)
        ]
