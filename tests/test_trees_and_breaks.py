"""Linkage, natural breaks, gradient descent and the local surrogate against plain versions."""

from itertools import combinations

import numpy as np
import pytest

from ecotable.operators import linear
from ecotable.plans import credit


def plain_ward(points: dict[str, np.ndarray], groups: int):
    """One merge at a time over all pairs."""
    state, merges = {k: [k] for k in points}, []
    cut = None
    while True:
        if len(state) == groups:
            cut = {m: i + 1 for i, k in enumerate(sorted(state)) for m in state[k]}
        if len(state) == 1:
            return merges, cut

        def growth(a, b):
            x, y = (np.mean([points[m] for m in state[k]], axis=0) for k in (a, b))
            n, m = len(state[a]), len(state[b])
            return n * m / (n + m) * ((x - y) ** 2).sum()

        height, a, b = min((round(growth(a, b), 9), a, b) for a, b in combinations(sorted(state), 2))
        merges.append((a, b, height))
        state[a] += state.pop(b)


def test_gradient_descent_equals_numpy(spark, sf001):
    out = credit.credit_gradient_descent(spark, sf001).orderBy("step").collect()
    table = credit.credit_dummy_standardize(spark, sf001).join(credit.credit_stratified_kfold(spark, sf001), "applicant_id", "left").toPandas()
    x, y = np.column_stack([np.ones(len(table)), np.array(table["features"].tolist())]), table["bad"].to_numpy()
    fit, valid = (table["fold"] > 0).to_numpy(), (table["fold"] == 0).to_numpy()
    w = np.zeros(x.shape[1])
    for row in out:
        assert np.allclose(row["weights"], w) and row["train_loss"] == pytest.approx(((x[fit] @ w - y[fit]) ** 2).mean())
        assert row["valid_loss"] == pytest.approx(((x[valid] @ w - y[valid]) ** 2).mean())
        w = w - 0.1 * 2 * x[fit].T @ (x[fit] @ w - y[fit]) / fit.sum()
    assert len(out) == 41 and [r["step"] for r in out if r["best"]] == [min(out, key=lambda r: r["valid_loss"])["step"]]


def test_descent_without_rows(spark):
    history = linear.gradient_descent(spark.createDataFrame([([1.0], 1, "test")], "x array<double>, y int, role string"), "x", "y", "role", steps=1)
    assert history[1]["weights"] == [0.0, 0.0] and history[0]["train_loss"] is None
