"""Trees, maps, polygons and draws, checked on small tables made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecotable.operators import impute, metrics, models, raster
from ecotable.plans import climate, credit, images


@pytest.fixture(scope="module")
def tiles(spark):
    """Two by two tiles of 2 x 3 cells; cell (r, c) of band b holds 100 b + 10 r + c, and cell (3, 5) is sea."""
    rows = []
    for t in range(4):
        tr, tc = divmod(t, 2)
        for b in (1, 2):
            values = [100.0 * b + 10 * (2 * tr + r) + 3 * tc + c for r in range(2) for c in range(3)]
            if t == 3:
                values[-1] = float("nan")
            rows.append((t, "current", b, tr, tc, 10.0 + 1.5 * tc, 50.0 - tr, 0.5, 2, 3, values))
    return spark.createDataFrame(rows, "tile_id long, scenario string, band int, tile_row int, tile_col int, x_origin double, "
                                 "y_origin double, cell_size double, n_rows int, n_cols int, values array<float>")


def test_points_read_their_cell(spark, tiles):
    points = spark.createDataFrame([(1, 10.1, 49.9), (2, 11.5, 49.0), (3, 12.9, 48.1), (4, 9.9, 49.9), (5, 13.1, 49.9)],
                                   "id int, lon double, lat double")
    got = {r["id"]: (r["grid_row"], r["grid_col"], r["bio1"], r["bio2"], r["land"])
           for r in raster.sample_tiles(points, tiles, "lon", "lat", [1, 2]).collect()}
    outside = (None,) * 5
    assert got == {1: (0, 0, 100, 200, True), 2: (2, 3, 123, 223, True), 3: (3, 5, None, None, False), 4: outside, 5: outside}


def test_cells_return_to_their_tiles(tiles):
    cells = raster.tiles_to_cells(tiles, [1, 2])
    packed = {r["tile_id"]: r["values"] for r in raster.cells_to_tiles(cells, tiles, "bio2").collect()}
    for r in tiles.where("band = 2").collect():
        assert np.array_equal(packed[r["tile_id"]], r["values"], equal_nan=True)


def test_tree_table_sends_rows_to_the_model_leaves(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 2))
    df = spark.createDataFrame([(float(a), float(b), float(a > 0.3 and b < 0.5)) for a, b in x], "a double, b double, y double")
    model = models.fit_tree(df, ["a", "b"], "y", 3)
    nodes = models.tree_nodes(model)
    assert nodes[0].parent is None and nodes[0].feature is not None
    rows = models.VectorAssembler(inputCols=["a", "b"], outputCol="__fv").transform(df)
    leaves = model.transform(rows).groupBy(models.leaf_number(nodes, ["a", "b"]).alias("leaf")).agg(
        F.avg("y").alias("share"), F.min("prediction").alias("low"), F.max("prediction").alias("high")).collect()
    assert len(leaves) == sum(n.feature is None for n in nodes)
    assert all(r["low"] == r["high"] == pytest.approx(r["share"]) for r in leaves)


def test_association_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(int(y), float(y + rng.normal()), 5.0, ("x", "y", None)[rng.integers(3)]) for y in rng.integers(0, 2, 400)]
    df = spark.createDataFrame(rows, "bad int, a double, flat double, c string")
    got = {r["feature"]: r for r in credit.feature_association(df, "bad", ["a", "flat"], ["c"]).collect()}
    y, a = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    levels = {"a": (np.quantile(a, np.arange(1, 10) / 10)[None, :] < a[:, None]).sum(axis=1), "flat": np.zeros(400),
              "c": np.array([str(r[3]) for r in rows])}
    for name, level in levels.items():
        chi2 = info = 0.0
        for v in np.unique(level):
            for k in (0, 1):
                o, e = np.sum((level == v) & (y == k)), np.sum(level == v) * np.sum(y == k) / 400
                chi2 += (o - e) ** 2 / e
                info += o / 400 * math.log(o / e) if o else 0.0
        assert got[name]["levels"] == len(np.unique(level)) == got[name]["df"] + 1
        assert (got[name]["chi2"], got[name]["mutual_information"]) == (pytest.approx(chi2, abs=1e-9), pytest.approx(info, abs=1e-9))
    assert got["a"]["correlation"] == pytest.approx(np.corrcoef(a, y)[0, 1])
    assert got["flat"]["correlation"] is None and got["c"]["correlation"] is None


def test_random_fills_spread_as_the_residuals(spark):
    rng = np.random.default_rng(4)
    rows = [(i, float(x), None if i % 3 == 0 else float(2 * x + 5 * rng.normal())) for i, x in enumerate(rng.normal(size=3000))]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    plain = impute.iterative_impute(df, "id", ["x", "y"], ["y"], 2).toPandas().set_index("id").y
    drawn = [impute.iterative_impute(df, "id", ["x", "y"], ["y"], 2, draw=d).toPandas().set_index("id").y for d in (1, 2)]
    gaps = [(d - plain)[plain.index % 3 == 0] for d in drawn]
    assert all(abs(g.mean()) < 0.75 and g.std() == pytest.approx(5, rel=0.15) for g in gaps)
    assert abs(np.corrcoef(gaps[0].sort_index(), gaps[1].sort_index())[0, 1]) < 0.1
    assert (drawn[0] == plain)[plain.index % 3 != 0].all()


def test_moved_images():
    img = np.random.default_rng(5).random((4, 6, 3))
    assert np.allclose(images.moved_image(img, False, False, 0.0, 1.0), img)
    assert np.allclose(images.moved_image(img, True, False, 0.0, 1.0), img[:, ::-1])
    assert np.allclose(images.moved_image(img, False, True, 0.0, 1.0), img[::-1])
    assert np.allclose(images.moved_image(np.full((5, 5, 1), 0.4), True, False, 0.5, 1.2), 0.4)


def test_fold_scores_are_computed_once(spark, sf01, monkeypatch):
    plans, curve = [], metrics.roc_curve

    def seen(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return curve(df, *args)

    monkeypatch.setattr(metrics, "roc_curve", seen)
    _, threshold = climate.suitability(spark, sf01, trees=5)
    assert 0 <= threshold <= 1 and len(plans) == 1 and "UDF" not in plans[0]
