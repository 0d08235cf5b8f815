"""Imputers: fitted means and modes, nearest-donor means, chained equations.

Each learns from training rows only and leaves observed values unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecotable.functions.hashing import hash_normal
from ecotable.operators.neighbors import knn_join
from ecotable.operators.text import top_k_per_group
from ecotable.session import ensure_checkpoint_dir


class _FillState(Params):
    numericCols = Param(Params._dummy(), "numericCols", "columns filled with the mean", typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "columns filled with the mode",
                            typeConverter=TypeConverters.toListString)
    fillValues = Param(Params._dummy(), "fillValues", "fitted fill value per column", typeConverter=TypeConverters.identity)


class SimpleImputer(Estimator, _FillState, DefaultParamsReadable, DefaultParamsWritable):
    """Mean for numeric columns, mode (ties to the smallest level) for categorical ones."""

    @keyword_only
    def __init__(self, *, numericCols: list[str] | None = None, categoricalCols: list[str] | None = None):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SimpleImputerModel":
        nums = self.getOrDefault(self.numericCols)
        cats = self.getOrDefault(self.categoricalCols)
        values: dict[str, object] = {}
        if nums:
            row = dataset.agg(*[F.avg(c).alias(c) for c in nums]).first()
            values.update({c: float(row[c]) if row[c] is not None else None for c in nums})
        if cats:
            long = dataset.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cats
            ])).alias("e")).select("e.column", "e.level").where(F.col("level").isNotNull())
            counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("n"))
            best = counts.groupBy("column").agg(
                F.min_by("level", F.struct(-F.col("n"), F.col("level"))).alias("mode")
            )
            values.update({r["column"]: r["mode"] for r in best.collect()})
        return SimpleImputerModel(numericCols=nums, categoricalCols=cats, fillValues=values)


class SimpleImputerModel(Model, _FillState, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, numericCols: list[str] | None = None, categoricalCols: list[str] | None = None,
                 fillValues: dict | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = self.getOrDefault(self.fillValues)
        cols = self.getOrDefault(self.numericCols) + self.getOrDefault(self.categoricalCols)
        return dataset.withColumns({
            c: F.coalesce(F.col(c), F.lit(values[c]).cast(dataset.schema[c].dataType)) for c in cols
        })


def zscore_array(df: DataFrame, cols: Sequence[str], means: Sequence[float], sds: Sequence[float],
                 out_col: str) -> DataFrame:
    """Array of z-scores of ``cols`` with the given moments (0 where the sd is 0)."""
    parts = [
        ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) if s else F.lit(0.0)
        for c, m, s in zip(cols, means, sds)
    ]
    return df.withColumn(out_col, F.array(*parts))


def knn_impute(
    rows: DataFrame, donors: DataFrame, key: str, target: str, feature_cols: Sequence[str], k: int = 5
) -> DataFrame:
    """Fill ``target`` of rows where it is NULL from the mean of the k nearest donors.

    Features are z-scored with donor means and sample sds.  Returns
    ``key, target, max_donor_distance`` for the filled rows.
    """
    moments = donors.agg(*[F.avg(c).alias(f"m_{c}") for c in feature_cols],
                         *[F.stddev_samp(c).alias(f"s_{c}") for c in feature_cols]).first()
    means = [float(moments[f"m_{c}"]) for c in feature_cols]
    sds = [float(moments[f"s_{c}"] or 0.0) for c in feature_cols]
    q = zscore_array(rows.where(F.col(target).isNull()), feature_cols, means, sds, "__z").select(
        F.col(key).alias("__id"), "__z")
    d = zscore_array(donors, feature_cols, means, sds, "__z").select(F.col(key).alias("__id"), "__z", target)
    nn = knn_join(q, d, "__id", "__id", "__z", k, exclude_self=True)
    values = d.select(F.col("__id").alias("neighbour_id"), F.col(target).alias("__t"))
    filled = nn.join(values, on="neighbour_id", how="inner").groupBy("query_id").agg(
        F.avg("__t").alias(target), F.max("distance").alias("max_donor_distance")
    )
    return filled.select(F.col("query_id").alias(key), target, "max_donor_distance")


def ols_coefficients(df: DataFrame, y: str, xs: Sequence[str]) -> np.ndarray:
    """Least-squares coefficients [intercept, b...] from one aggregate of cross products."""
    terms = [F.lit(1.0)] + [F.col(c).cast("double") for c in xs]
    p = len(terms)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(terms[i] * terms[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(terms[i] * F.col(y).cast("double")).alias(f"xy_{i}"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return np.linalg.lstsq(xtx, xty, rcond=None)[0]


def iterative_impute(
    df: DataFrame, key: str, numeric_cols: Sequence[str], targets: Sequence[str], rounds: int = 5,
    draw: int | None = None,
) -> DataFrame:
    """Chained equations: start from means, then refit each target on all other columns per round.

    With ``draw``, each fill is a normal draw around its prediction with the
    standard deviation of the residuals; other numbers give other draws.

    Each fit is one distributed aggregate of cross products; only the
    coefficients reach the driver.  The working table is checkpointed after
    every round so the lineage stays short.
    """
    ensure_checkpoint_dir(df.sparkSession)
    base = df.select(key, *numeric_cols)
    flags = {t: f"__miss_{t}" for t in targets}
    means = base.agg(*[F.avg(t).alias(t) for t in targets]).first()
    work = base.withColumns({flags[t]: F.col(t).isNull() for t in targets}).withColumns(
        {t: F.coalesce(F.col(t).cast("double"), F.lit(float(means[t]))) for t in targets}
    )
    others_of = {t: [c for c in numeric_cols if c != t] for t in targets}
    for number in range(rounds):
        for t in targets:
            xs = others_of[t]
            beta = ols_coefficients(work.where(~F.col(flags[t])), t, xs)
            pred = F.lit(float(beta[0]))
            for b, c in zip(beta[1:], xs):
                pred = pred + F.lit(float(b)) * F.col(c).cast("double")
            if draw is not None:
                sd = work.where(~F.col(flags[t])).agg(F.stddev_pop(F.col(t) - pred)).first()[0] or 0.0
                pred = pred + F.lit(float(sd)) * hash_normal(f"{draw}:{number}:{t}", key)
            work = work.withColumn(t, F.when(F.col(flags[t]), pred).otherwise(F.col(t)))
        work = work.checkpoint()
    return work.select(key, *targets)


MIXED_BLOCK = 2048


def mixed_impute(df: DataFrame, donors: DataFrame, key: str, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Fill nulls of numbers and categories from the two nearest donors that have a value, ties by ``key``.

    The distance of two rows is the mean over the columns that both have:
    |a - b| over the donors' range for a number, 0 or 1 for a category.  Numbers
    take the donors' mean, categories the value of the nearer one; a single
    donor counts alone, and without one the null stays.  A row is never its own
    donor.  Every incomplete row is compared with all donors, in blocks.
    """
    columns = [*numeric, *categorical]
    spans = donors.agg(*[(F.max(c) - F.min(c)).cast("double").alias(c) for c in numeric]).first()
    # Levels are compared by their numbers; there are few of them.
    levels = {c: [r[0] for r in df.select(c).union(donors.select(c)).where(F.col(c).isNotNull()).distinct().collect()] for c in categorical}
    numbers = [F.col(c).cast("double") for c in numeric]
    numbers += [F.array_position(F.array(*[F.lit(v) for v in levels[c]]), F.col(c)).cast("double") if levels[c] else F.lit(None).cast("double") for c in categorical]
    coded = F.array(*numbers)
    incomplete = df.where(F.array_contains(F.transform(coded, lambda v: v.isNull()), True))
    sizes = [max(1, -(-part.count() // MIXED_BLOCK)) for part in (incomplete, donors)]

    def dealt(part: DataFrame, own: int, name: str, other: str) -> DataFrame:
        """A block of rows for each block of the other side."""
        return part.select(F.col(key).alias("id"), coded.alias("v"), F.lit(own == 1).alias("donor"), F.pmod(F.xxhash64(key), F.lit(sizes[own])).cast("int").alias(name),
                           F.explode(F.sequence(F.lit(0), F.lit(sizes[1 - own] - 1))).alias(other)).select("a", "b", "id", "v", "donor")

    scale = np.array([1 / spans[c] if spans[c] else 0.0 for c in numeric])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("id", ignore_index=True)  # of equally near donors, the first one has the smallest key
        is_donor = frame["donor"].to_numpy()
        v, ids = np.array(frame["v"].tolist(), float).reshape(len(frame), -1), frame["id"].to_numpy()
        rows, given, row_ids, given_ids = v[~is_donor], v[is_donor], ids[~is_donor], ids[is_donor]
        out = []
        if len(rows) and len(given):
            total, shared = np.zeros((len(rows), len(given))), np.zeros((len(rows), len(given)))
            for c in range(v.shape[1]):
                gap = np.abs(rows[:, c, None] - given[:, c])
                known = ~np.isnan(gap)
                total += np.where(known, gap * scale[c] if c < len(scale) else gap > 0, 0.0)
                shared += known
            distance = np.where((shared > 0) & (row_ids[:, None] != given_ids), total / np.maximum(shared, 1), np.inf)
            for c in range(v.shape[1]):
                row, has = np.flatnonzero(np.isnan(rows[:, c])), np.flatnonzero(~np.isnan(given[:, c]))
                part = distance[np.ix_(row, has)]
                for _ in range(min(2, len(has))):
                    best = part.argmin(axis=1)
                    found = part[np.arange(len(row)), best]
                    kept = np.isfinite(found)
                    out.append(pd.DataFrame({"id": row_ids[row][kept], "c": c, "d": found[kept], "other": given_ids[has[best]][kept], "value": given[has[best], c][kept]}))
                    part[np.arange(len(row)), best] = np.inf
        return pd.concat(out) if out else pd.DataFrame({"id": [], "c": [], "d": [], "other": [], "value": []})

    ids = df.schema[key].dataType.simpleString()
    pairs = dealt(incomplete, 0, "a", "b").union(dealt(donors, 1, "b", "a")).groupBy("a", "b").applyInPandas(
        compare, f"id {ids}, c int, d double, other {ids}, value double")
    near = top_k_per_group(pairs, ["id", "c"], [F.asc("d"), F.asc("other")], 2)
    mean, first = F.avg("value"), F.min_by("value", "rank")
    values = near.groupBy("id", "c").agg(F.when(F.col("c") < len(numeric), mean).otherwise(first).alias("value"))
    wide = values.groupBy("id").agg(*[F.max(F.when(F.col("c") == i, F.col("value"))).alias(f"__{c}") for i, c in enumerate(columns)])
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"__{c}")) for c in numeric}
    filled |= {c: F.coalesce(F.col(c), F.element_at(F.array(*[F.lit(v) for v in levels[c]]), F.col(f"__{c}").cast("int"))) for c in categorical if levels[c]}
    return df.join(wide.withColumnRenamed("id", key), key, "left").withColumns(filled).select(df.columns)
