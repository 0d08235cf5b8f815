"""Model evaluation as aggregates over (truth, estimate) columns.

All metrics take optional ``by`` columns so folds, splits or groups are scored
in one aggregate.  Undefined ratios are NULL (``try_divide``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str] | None) -> list[str]:
    return list(names) if names else []


def regression_metrics(df: DataFrame, truth: str, estimate: str, by: Sequence[str] | None = None) -> DataFrame:
    """MSE, RMSE, MAE, bias, mean percent error and R^2 = 1 - SSE/SST."""
    by = _cols(by)
    err = F.col(estimate) - F.col(truth)
    out = df.groupBy(*by).agg(
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        (F.lit(100.0) * F.avg(F.try_divide(F.col(truth) - F.col(estimate), F.col(truth)))).alias("mpe"),
        F.var_pop(truth).alias("__vt"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.withColumn("rmse", F.sqrt("mse")).withColumn(
        "r2", F.lit(1.0) - F.try_divide(F.col("mse"), F.col("__vt"))
    ).drop("__vt")


def confusion_counts(df: DataFrame, truth: str, predicted: str, labels: Sequence, by: Sequence[str] | None = None) -> DataFrame:
    """Counts per actual x predicted over the given labels; absent cells are 0."""
    by = _cols(by)
    counts = df.groupBy(*by, F.col(truth).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )
    spark = df.sparkSession
    cells = spark.createDataFrame([(a, p) for a in labels for p in labels], ["actual", "predicted"])
    if by:
        grid = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                   for a in labels for p in labels])).alias("__c")
        cells = counts.select(*by).distinct().select(*by, grid).select(*by, "__c.actual", "__c.predicted")
    full = cells.join(counts, on=[*by, "actual", "predicted"], how="left").fillna(0, subset=["count"])
    total = F.sum("count").over(Window.partitionBy(*by, "actual"))
    return full.withColumn("share", F.try_divide(F.col("count").cast("double"), total.cast("double")))


def binary_metrics(df: DataFrame, truth: str, predicted: str, positive=1, by: Sequence[str] | None = None) -> DataFrame:
    """Accuracy, balanced accuracy, precision, recall, specificity and F1 for one positive label."""
    by = _cols(by)
    t = F.col(truth) == F.lit(positive)
    p = F.col(predicted) == F.lit(positive)
    agg = df.groupBy(*by).agg(
        F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"),
        F.count_if(~t & ~p).alias("tn"), F.count_if(t & ~p).alias("fn"),
    )
    def d(a: Column, b: Column) -> Column:
        return F.try_divide(a.cast("double"), b.cast("double"))

    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    precision = d(tp, tp + fp)
    recall = d(tp, tp + fn)
    spec = d(tn, tn + fp)
    return agg.select(
        *by,
        d(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ((recall + spec) / 2).alias("balanced_accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        spec.alias("specificity"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f1"),
    )


def running_sums(df: DataFrame, order: str, sums: dict[str, str], by: Sequence[str] = (), rows: int = 100_000) -> DataFrame:
    """Add running totals of the columns ``sums`` (source: name) in the order of the distinct values of ``order``.

    Quantiles cut the order into ranges of about ``rows`` rows; a window runs
    inside each range, and the totals of the ranges before are added.
    """
    parts = max(2, -(-df.count() // rows))
    cuts = df.agg(F.percentile_approx(order, [i / parts for i in range(1, parts)], 100 * parts)).first()[0] or []
    edges = F.array(*[F.lit(c) for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    ranged = df.withColumn("__range", F.size(F.filter(edges, lambda e: e < F.col(order))))
    inside = Window.partitionBy(*by, "__range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*by).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*by, "__range").agg(*[F.sum(c).alias(f"__{c}") for c in sums]).select(
        *by, "__range", *[F.coalesce(F.sum(f"__{c}").over(before), F.lit(0)).alias(f"__{c}") for c in sums])
    out = ranged.withColumns({name: F.sum(c).over(inside) for c, name in sums.items()}).join(totals, [*by, "__range"])
    return out.withColumns({name: F.col(name) + F.col(f"__{c}") for c, name in sums.items()}).drop("__range", *[f"__{c}" for c in sums])


def roc_auc(df: DataFrame, truth: str, score: str, positive=1, by: Sequence[str] | None = None) -> DataFrame:
    """Exact ROC AUC with tied scores counting half (Mann-Whitney form).

    Scores are grouped to distinct values first, so the rank step runs over
    distinct scores, never over rows.
    """
    by = _cols(by)
    pos = (F.col(truth) == F.lit(positive)).cast("long")
    per_score = df.groupBy(*by, F.col(score).alias("__s")).agg(
        F.sum(pos).alias("__p"), F.sum(F.lit(1) - pos).alias("__q")
    )
    per_score = running_sums(per_score, "__s", {"__q": "__neg_to"}, by).withColumn("__neg_below", F.col("__neg_to") - F.col("__q"))
    agg = per_score.groupBy(*by).agg(
        F.sum(F.col("__p") * (F.col("__neg_below") + 0.5 * F.col("__q"))).alias("__u"),
        F.sum("__p").alias("__np"), F.sum("__q").alias("__nq"),
    )
    return agg.select(*by, F.try_divide(F.col("__u"), (F.col("__np") * F.col("__nq")).cast("double")).alias("auc"))


def log_loss(df: DataFrame, truth: str, prob: str, positive=1, eps: float = 1e-15,
             by: Sequence[str] | None = None) -> DataFrame:
    """Mean of -ln p(true class), p clipped to [eps, 1 - eps]."""
    by = _cols(by)
    p = F.least(F.greatest(F.col(prob), F.lit(eps)), F.lit(1 - eps))
    p_true = F.when(F.col(truth) == F.lit(positive), p).otherwise(1 - p)
    return df.groupBy(*by).agg(F.avg(-F.log(p_true)).alias("log_loss"))


def roc_curve(df: DataFrame, truth: str, score: str, positive=1) -> DataFrame:
    """TPR and FPR at every distinct threshold t (score >= t), plus the origin with threshold NULL."""
    pos = (F.col(truth) == F.lit(positive)).cast("long")
    per = df.groupBy(F.col(score).alias("threshold")).agg(F.sum(pos).alias("p"), F.sum(1 - pos).alias("q"))
    total = per.agg(F.sum("p").alias("p"), F.sum("q").alias("q")).first()
    curve = running_sums(per.withColumn("__down", -F.col("threshold")), "__down", {"p": "tp", "q": "fp"}).select(
        "threshold", F.try_divide(F.col("tp").cast("double"), F.lit(total["p"]).cast("double")).alias("tpr"),
        F.try_divide(F.col("fp").cast("double"), F.lit(total["q"]).cast("double")).alias("fpr"))
    origin = df.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, tpr double, fpr double")
    return curve.select(F.col("threshold").cast("double"), "tpr", "fpr").unionByName(origin)


def best_thresholds(scores: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """``group, auc, threshold``: the threshold with the greatest true minus false positive rate, the highest on ties."""
    y = F.col(label).cast("long")
    per = scores.groupBy(group, F.col(score).alias("threshold")).agg(F.sum(y).alias("p"), F.sum(1 - y).alias("q"))
    totals = per.groupBy(group).agg(F.sum("p").alias("all_p"), F.sum("q").alias("all_q"))
    reached = running_sums(per.withColumn("down", -F.col("threshold")), "down", {"p": "tp", "q": "fp"}, by=[group]).join(totals, group)
    gain = F.col("tp") * F.col("all_q") - F.col("fp") * F.col("all_p")  # whole numbers, so ties are exact
    best = reached.groupBy(group).agg(F.max(F.struct(gain.alias("gain"), "threshold"))["threshold"].alias("threshold"))
    return roc_auc(scores, label, score, by=[group]).join(best, group)


def classification_report(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro, weighted and micro rows."""
    labels = df.select(F.col(truth).alias("c")).union(df.select(F.col(predicted).alias("c"))).distinct()
    per = labels.join(
        df.groupBy(F.col(truth).alias("c")).agg(F.count(F.lit(1)).alias("support")), "c", "left"
    ).join(
        df.groupBy(F.col(predicted).alias("c")).agg(F.count(F.lit(1)).alias("pred")), "c", "left"
    ).join(
        df.where(F.col(truth) == F.col(predicted)).groupBy(F.col(truth).alias("c")).agg(F.count(F.lit(1)).alias("tp")),
        "c", "left",
    ).fillna(0, subset=["support", "pred", "tp"])
    prec = F.try_divide(F.col("tp").cast("double"), F.col("pred").cast("double"))
    rec = F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double"))
    per = per.select(
        F.col("c").cast("string").alias("class"), prec.alias("precision"), rec.alias("recall"),
        F.try_divide(2 * prec * rec, prec + rec).alias("f1"), F.col("support").cast("long"), "tp", "pred",
    )
    n = F.sum("support")
    macro = per.agg(F.lit("macro").alias("class"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), n.alias("support"))
    weighted = per.agg(
        F.lit("weighted").alias("class"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), n.cast("double")).alias("precision"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), n.cast("double")).alias("recall"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), n.cast("double")).alias("f1"),
        n.alias("support"),
    )
    micro_p = F.try_divide(F.sum("tp").cast("double"), F.sum("pred").cast("double"))
    micro_r = F.try_divide(F.sum("tp").cast("double"), n.cast("double"))
    micro = per.agg(F.lit("micro").alias("class"), micro_p.alias("precision"), micro_r.alias("recall"),
                    F.try_divide(2 * micro_p * micro_r, micro_p + micro_r).alias("f1"), n.alias("support"))
    cols = ["class", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols)).unionByName(
        micro.select(*cols)
    )
