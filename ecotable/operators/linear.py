"""Linear models from sufficient statistics.

Ordinary least squares and the elastic net need only the cross-product
matrix of the predictors and their products with the target.  Those are
computed in one distributed aggregate (partial sums per task, combined in
the shuffle), so a fit costs one or two passes over the data however many
rows there are; the p x p solve runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_products(df: DataFrame, cols: Sequence[str]) -> tuple[np.ndarray, int]:
    """The matrix of sums of products of ``cols`` (upper triangle aggregated, mirrored) and the row count."""
    cols = list(cols)
    p = len(cols)
    aggs = [F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)]
    row = df.agg(F.count(F.lit(1)).alias("n"), *aggs).first()
    m = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            m[i, j] = m[j, i] = float(row[f"s{i}_{j}"] or 0.0)
    return m, int(row["n"])


def ols(df: DataFrame, y: str, xs: Sequence[str]) -> dict:
    """OLS with an intercept by the normal equations.

    Returns the terms, estimates, standard errors, t values, n and
    R^2 = 1 - SSE/SST.  SSE and SST come from a second pass with the fitted
    coefficients as literals, which is exact where the expanded form loses
    precision.
    """
    xs = list(xs)
    data = df.select(F.lit(1.0).alias("__one"), *[F.col(c).cast("double").alias(c) for c in xs],
                     F.col(y).cast("double").alias("__y"))
    cols = ["__one", *xs, "__y"]
    m, n = cross_products(data, cols)
    p = len(xs) + 1
    xtx, xty = m[:p, :p], m[:p, p]
    beta = np.linalg.solve(xtx, xty)
    fitted = sum((F.lit(float(b)) * F.col(c) for b, c in zip(beta, cols[:p])), F.lit(0.0))
    ybar = m[0, p] / n
    sums = data.agg(
        F.sum((F.col("__y") - fitted) ** 2).alias("sse"), F.sum((F.col("__y") - F.lit(ybar)) ** 2).alias("sst")
    ).first()
    sse, sst = float(sums["sse"]), float(sums["sst"])
    dof = n - p
    sigma2 = sse / dof if dof > 0 else float("nan")
    se = np.sqrt(np.diag(np.linalg.inv(xtx)) * sigma2)
    return {
        "terms": ["intercept", *xs],
        "estimate": [float(b) for b in beta],
        "std_error": [float(s) for s in se],
        "n": n,
        "r2": 1.0 - sse / sst if sst > 0 else None,
    }


def standardized_moments(df: DataFrame, y: str, xs: Sequence[str]) -> tuple[np.ndarray, np.ndarray, int]:
    """G = Z'Z / n and c = Z'(y - ybar) / n for predictors z-scored with the population sd."""
    xs = list(xs)
    first = df.agg(*[F.avg(c).alias(f"m_{c}") for c in [*xs, y]],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in xs]).first()
    z = [((F.col(c) - F.lit(first[f"m_{c}"])) / F.lit(first[f"s_{c}"] or 1.0)).alias(c) for c in xs]
    centred = df.select(*z, (F.col(y) - F.lit(first[f"m_{y}"])).alias("__y"))
    m, n = cross_products(centred, [*xs, "__y"])
    p = len(xs)
    return m[:p, :p] / n, m[:p, p] / n, n


def elastic_net(gram: np.ndarray, corr: np.ndarray, lam: float, alpha: float,
                tol: float = 1e-14, max_sweeps: int = 100_000) -> np.ndarray:
    """Minimise (1/2n) SSE + lam (alpha |b|_1 + (1 - alpha)/2 |b|_2^2) by cyclic coordinate descent
    on the Gram form (G = X'X/n, c = X'y/n)."""
    p = len(corr)
    beta = np.zeros(p)
    l1 = lam * alpha
    l2 = lam * (1.0 - alpha)
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(p):
            rho = corr[j] - gram[j] @ beta + gram[j, j] * beta[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (gram[j, j] + l2)
            biggest = max(biggest, abs(new - beta[j]))
            beta[j] = new
        if biggest < tol:
            break
    return beta


def gradient_descent(df: DataFrame, features: str, target: str, role: str, steps: int = 40, rate: float = 0.1) -> list[dict]:
    """Least squares by gradient descent from zero, with the losses before the first and after every step.

    ``features`` is an array column and ``role`` names the rows that are fitted
    (``fit``) or only scored (``valid``, ``test``).  Every step reads the rows
    once: the gradient, both losses and the test accuracy of the current
    weights come from one aggregate.  Returns step, weights (intercept first),
    train_loss, valid_loss and test_accuracy per step; a value over no rows is None.
    """
    size = df.select(F.size(features)).first()
    size = size[0] if size else 0
    weights, history = np.zeros(size + 1), []
    x = F.concat(F.array(F.lit(1.0)), F.col(features))
    for step in range(steps + 1):
        w = F.array(*[F.lit(float(v)) for v in weights])
        fit = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
        error = fit - F.col(target)
        scored = df.select(role, x.alias("x"), error.alias("e"), ((fit > 0.5).cast("int") == F.col(target)).cast("double").alias("hit"))
        fitted = F.col(role) == "fit"
        row = scored.agg(F.avg(F.when(fitted, F.col("e") * F.col("e"))).alias("train"), F.avg(F.when(F.col(role) == "valid", F.col("e") * F.col("e"))).alias("valid"),
                         F.avg(F.when(F.col(role) == "test", F.col("hit"))).alias("test"),
                         *[F.avg(F.when(fitted, 2 * F.col("e") * F.col("x")[i])).alias(f"g{i}") for i in range(size + 1)]).first()
        history.append({"step": step, "weights": [float(v) for v in weights], "train_loss": row["train"], "valid_loss": row["valid"], "test_accuracy": row["test"]})
        weights = weights - rate * np.array([row[f"g{i}"] or 0.0 for i in range(size + 1)])
    return history
