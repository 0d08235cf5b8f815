"""Data that is read many times is stored once, in no more partitions than its rows need."""

from pyspark.sql import functions as F

from ecotable.operators import models
from ecotable.plans import climate, posts


def test_partitions_follow_the_rows(spark):
    wide = spark.range(0, 150_000, numPartitions=8).select("id", *[F.sha2(F.concat("id", F.lit(f"-{i}")), 512).alias(f"text_{i}") for i in range(4)])
    stored = models.reused(wide, "id")
    assert stored.rdd.getNumPartitions() == 2 and stored.agg(F.count_distinct("id")).first()[0] == 150_000
    stored.unpersist()


def test_band_scores_come_from_stored_moments(spark, sf01):
    scores = climate.presence_anova_select(spark, sf01)
    assert not [f for f in scores.inputFiles() if "occurrences" in f or "climate_tiles" in f]


def test_roc_reads_stored_scores(spark, sf01, monkeypatch):
    files, area = [], posts.metrics.roc_auc
    monkeypatch.setattr(posts.metrics, "roc_auc", lambda rows, *args, **kwargs: files.extend(rows.inputFiles()) or area(rows, *args, **kwargs))
    posts.lexicon_roc(spark, sf01)
    assert files and not [f for f in files if "posts.parquet" in f]
