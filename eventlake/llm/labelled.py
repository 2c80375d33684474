"""Bounded training samples of labelled documents, and a logistic calibration for scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, seed: int,
                    half: int | None = None) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, in an order hashed from id and seed.

    With ``half`` 0 or 1 they come from one of two disjoint halves of the labels.
    Rows with a null id, label or text are no examples.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if half is not None:
        known = known.where(F.pmod(F.xxhash64(F.lit(seed), F.lit("half"), "doc_id"), F.lit(2)) == half)
    chosen = known.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(
        F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(rows)
    return documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(
        F.broadcast(chosen), "doc_id").select("text", "label").limit(2 * rows)


class Logistic:
    """Logistic regression on a few features, fitted by Newton steps with a small ridge."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50):
        self.mean = features.mean(0) if len(features) else np.zeros(features.shape[1])
        self.scale = (features.std(0) if len(features) else np.ones(features.shape[1])) + 1e-9
        x = self._design(features)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.weights = np.zeros(x.shape[1])
        self.weights[0] = np.log(share / (1 - share))
        penalty = np.full(x.shape[1], ridge)
        penalty[0] = 1e-6
        for _ in range(steps if 0 < labels.sum() < len(labels) else 0):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(curve, x.T @ (labels - p) - penalty * self.weights)
            self.weights += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break

    def _design(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - self.mean) / self.scale])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._design(features) @ self.weights, -30, 30)))
