"""Laws of shared operators and jobs, checked on small tables made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecotable.operators import metrics, sampling
from ecotable.plans import occurrences, posts


def test_results_of_two_folders_stand_side_by_side(spark, sf001, sf01):
    first = posts.posts_clean(spark, sf001)
    n = first.count()
    assert posts.posts_clean(spark, sf01).count() != n
    assert first.count() == n


@pytest.mark.parametrize("minority", [2, 3, 6])
def test_smote_makes_small_classes_equal(spark, minority):
    rows = [(i, int(i < minority), [float(i), float(i * i)]) for i in range(40)]
    new = sampling.smote(spark.createDataFrame(rows, "id long, bad int, x array<double>"), "bad", "id", "x", 1).collect()
    assert len(new) == 40 - 2 * minority
    assert all(r["parent_id"] < minority and r["neighbour_id"] < minority and r["parent_id"] != r["neighbour_id"] for r in new)


def test_roc_with_ties(spark, monkeypatch):
    rng = np.random.default_rng(6)
    truth, score = rng.integers(0, 2, 400), rng.integers(0, 50, 400) / 50
    df = spark.createDataFrame(list(zip(truth.tolist(), score.tolist())), "t int, s double")
    pairs = [(a > b) + 0.5 * (a == b) for a in score[truth == 1] for b in score[truth == 0]]
    assert metrics.roc_auc(df, "t", "s").first()["auc"] == pytest.approx(np.mean(pairs))
    for r in metrics.roc_curve(df, "t", "s").where("threshold is not null").collect():
        assert r["tpr"] == pytest.approx(np.mean(score[truth == 1] >= r["threshold"]))
        assert r["fpr"] == pytest.approx(np.mean(score[truth == 0] >= r["threshold"]))


def test_running_sums_over_many_ranges(spark):
    df = spark.range(1000).select((F.col("id") * 7 % 1000).alias("v"), F.lit(2).alias("n"), (F.col("id") % 3).alias("g"))
    for r in metrics.running_sums(df, "v", {"n": "up_to"}, rows=50).collect():
        assert r["up_to"] == 2 * (r["v"] + 1)


def test_species_summary_counts(spark, sf001):
    clean = occurrences.clean_occurrences(spark, sf001).toPandas()
    got = {r["species"]: r for r in occurrences.species_summary(spark, sf001).collect()}
    assert set(got) <= set(clean["species"].dropna())
