"""Job-level laws on the sf0.01 tables: what each job promises beyond an exact SQL statement."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecotable.plans import counties, credit, images, posts


def test_partial_dependence_is_mean_ice(spark, sf01):
    pd_rows = {r["grid_index"]: r["pd"] for r in credit.credit_partial_dependence(spark, sf01).collect()}
    ice = credit.credit_ice_curves(spark, sf01).groupBy("grid_index").agg(F.avg("p").alias("m")).collect()
    assert len(pd_rows) == 20
    for r in ice:
        assert math.isclose(pd_rows[r["grid_index"]], r["m"], rel_tol=1e-9)


def test_sentiment_classifier_beats_the_commonest_label(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = posts.sentiment_text_classifier(spark, folder).collect()
    assert out
    for r in out:
        probs = [r["p_m1"], r["p_0"], r["p_1"], r["p_2"]]
        assert math.isclose(sum(probs), 1.0, abs_tol=1e-9)
        assert r["predicted"] == [-1, 0, 1, 2][int(np.argmax(probs))]
    accuracy = np.mean([r["predicted"] == r["sentiment"] for r in out])
    labelled = posts.embeddings(spark, folder).where(F.col("sentiment").isNotNull())
    from ecotable.operators.splits import stratified_split
    train = stratified_split(labelled, "sentiment", "tweet_id", 0.8, seed=42).where(F.col("split") == "train")
    shares = train.groupBy("sentiment").count().collect()
    assert accuracy > max(r["count"] for r in shares) / sum(r["count"] for r in shares)


def test_landcover_head_beats_the_commonest_class(spark, sf01):
    report = {r["class"]: r for r in images.landcover_classifier(spark, sf01).collect()}
    split = images.image_split_store(spark, sf01).where(F.col("split") == "test")
    counts = [r["count"] for r in split.groupBy("class").count().collect()]
    assert report["micro"]["f1"] > max(counts) / sum(counts)


def test_image_shapes(spark, sf01):
    resized = images.image_resize_normalize(spark, sf01).collect()
    assert resized and all(len(r["pixels"]) == 3072 and 0 <= min(r["pixels"]) <= max(r["pixels"]) <= 1 for r in resized)
    manifest = images.image_manifest(spark, sf01)
    sizes = {r["path"]: (r["width"], r["height"]) for r in manifest.where("ok").collect()}
    tiles = images.image_tiles(spark, sf01).groupBy("path").count().collect()
    for r in tiles:
        w, h = sizes[r["path"]]
        assert r["count"] == (w // 16) * (h // 16)
    shares = images.mask_class_shares(spark, sf01).groupBy("stem").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r["s"], 1.0, abs_tol=1e-9) for r in shares if r["s"] is not None)


def test_county_regressions(spark, data_root):
    folder = f"{data_root}/sf0.1"
    ols = {r["term"]: r for r in counties.county_cancer_ols(spark, folder).collect()}
    assert set(ols) == {"intercept", *counties.PREDICTORS} and 0 <= ols["poverty"]["r2"] <= 1
    path = counties.county_penalized_regression(spark, folder).collect()
    lasso = {(r["lambda"], r["term"]): r["estimate"] for r in path if r["alpha"] == 1.0}
    assert sum(abs(lasso[(1.0, t)]) for t in counties.PREDICTORS) <= sum(abs(lasso[(0.01, t)]) for t in counties.PREDICTORS)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_spatial_folds_keep_blocks_whole(spark, data_root, folder_name):
    from ecotable.plans import climate
    out = climate.spatial_block_folds(spark, f"{data_root}/{folder_name}")
    per_block = out.groupBy("block_x", "block_y").agg(F.count_distinct("fold").alias("k")).collect()
    assert all(r["k"] == 1 for r in per_block)
