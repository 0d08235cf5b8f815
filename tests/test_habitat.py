"""Grouped logistic fits against separate ones, range shifts, and the comparison of algorithms."""

import numpy as np
import pytest

from ecotable.operators import metrics


def plain_logit(x, y, ridge=1.0):
    beta, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [ridge] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta = beta + np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (y - p) - penalty @ beta)
    return beta


def test_thresholds(spark):
    rows = [("a", 1, 0.9), ("a", 0, 0.8), ("a", 1, 0.8), ("a", 0, 0.1), ("b", 1, 0.2), ("b", 0, 0.7), ("b", 1, 0.7)]
    got = {r["g"]: (r["auc"], r["threshold"]) for r in metrics.best_thresholds(spark.createDataFrame(rows, "g string, y int, p double"), "g", "y", "p").collect()}
    assert got == {"a": (0.875, 0.9), "b": (0.25, 0.2)}
