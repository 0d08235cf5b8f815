"""Bioclimatic raster and species-distribution jobs.

Band tiles become a cell table; clean occurrence points meet the tile that
covers them with an equi-join (no range join); spatial folds keep whole
blocks or clusters of points together; a forest is tuned and then scores
every land cell of both climate scenarios.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.operators import cluster, forests, metrics, models, raster, stats
from ecotable.operators.ranking import hash_rank, value_rank
from ecotable.operators.splits import stratified_split
from ecotable.plans import occurrences
from ecotable.session import output_path
from ecotable.sources import read_table, write_table

BIO = raster.BAND_COLUMNS
DEFAULT_SPECIES = "Pinaster ochrolepis"


def tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "climate_tiles")


def climate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scenario and cell with the nineteen bands, the centre and the land flag."""
    return raster.tiles_to_cells(tiles(spark, data_dir))


def climate_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scenario and band: land cell count, mean, sample sd, min, max and exact median."""
    values = tiles(spark, data_dir).select("scenario", "band", F.explode("values").alias("value"))
    keys = ["scenario", "band"]
    counts = stats.value_counts(values, keys, "value")
    median = stats.counted_quantiles(counts, keys, {"median": 0.5}).drop("n")
    bands = tiles(spark, data_dir).select(*keys).distinct()  # also those without a single value
    return bands.join(stats.moments(counts, keys), keys, "left").join(median, keys, "left").select(
        "scenario", "band", F.coalesce("n", F.lit(0)).alias("cells"), "mean", "sd", "min", "max", "median")


def located_points(spark: SparkSession, data_dir: str, points: DataFrame) -> DataFrame:
    """Points (with longitude, latitude) plus grid_row, grid_col, land and the current-scenario bands.

    The new columns are NULL when no tile covers the point.
    """
    return raster.sample_tiles(points, tiles(spark, data_dir).where(F.col("scenario") == "current"), "longitude", "latitude")


def presence_absence(spark: SparkSession, data_dir: str, species: str = DEFAULT_SPECIES) -> DataFrame:
    """Clean records of one species, labelled, with the current bands at each point."""
    wanted = occurrences.normalise_species(F.lit(species))
    pts = occurrences.clean_occurrences(spark, data_dir).where(F.col("species") == wanted).select(
        "gbifid", F.col("present").cast("int").alias("pa"), "longitude", "latitude")
    out = located_points(spark, data_dir, pts)
    return out.select("gbifid", "pa", "longitude", "latitude", "grid_row", "grid_col", *BIO)


def presence_absence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return presence_absence(spark, data_dir)


def complete_rows(pa: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for b in BIO:
        cond = cond & F.col(b).isNotNull()
    return pa.where(cond)


def occurrence_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean presences per species and covered cell, distinct observers and the cell's land flag."""
    v = occurrences.validated(spark, data_dir)
    pts = v.where(F.col("reason").isNull() & (F.col("status_norm") == "PRESENT")).select(
        F.col("species_norm").alias("species"), F.col("decimal_longitude").alias("longitude"),
        F.col("decimal_latitude").alias("latitude"), "recorded_by")
    located = located_points(spark, data_dir, pts).where(F.col("grid_row").isNotNull())
    return located.groupBy("species", "grid_row", "grid_col").agg(
        F.count(F.lit(1)).alias("presences"), F.count_distinct("recorded_by").alias("observers"),
        F.first("land").alias("land"),
    ).select("species", "grid_row", "grid_col", F.col("presences").cast("long"), F.col("observers").cast("long"),
             "land")


def climate_band_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Future minus current per band for cells that are land in both scenarios; bands that rise."""
    cells = climate_cells(spark, data_dir).where(F.col("land"))
    cur = cells.where(F.col("scenario") == "current").select("grid_row", "grid_col", *[F.col(b).alias(f"c_{b}") for b in BIO])
    fut = cells.where(F.col("scenario") == "future_2070").select("grid_row", "grid_col", *[F.col(b).alias(f"f_{b}") for b in BIO])
    both = cur.join(fut, ["grid_row", "grid_col"], "inner")
    diffs = [(F.col(f"f_bio{i}") - F.col(f"c_bio{i}")).alias(f"d{i}") for i in range(1, 20)]
    out = both.select("grid_row", "grid_col", *diffs)
    rising = sum((F.col(f"d{i}") > 0).cast("int") for i in range(1, 20))
    return out.withColumn("rising", rising.cast("int"))


def block_folds(df: DataFrame, x: str, y: str, size: float, v: int = 5, seed: int = 42,
                x_offset: float = 180.0, y_offset: float = 90.0, by: list[str] | None = None) -> DataFrame:
    """Deal whole square blocks to folds: occupied blocks (of each group ``by``) ranked by hash, fold = (rank - 1) mod v."""
    by = by or []
    with_block = df.withColumns({
        "block_x": F.floor((F.col(x) + F.lit(x_offset)) / F.lit(size)).cast("long"),
        "block_y": F.floor((F.col(y) + F.lit(y_offset)) / F.lit(size)).cast("long"),
    })
    blocks = with_block.select(*by, "block_x", "block_y").distinct()
    key = F.concat(F.col("block_x").cast("string"), F.lit("_"), F.col("block_y").cast("string"))
    ranked = hash_rank(blocks, by, seed, key, ["block_x", "block_y"], "__r")
    folds = ranked.select(*by, "block_x", "block_y", F.pmod(F.col("__r") - 1, F.lit(v)).cast("int").alias("fold"))
    return with_block.join(folds, [*by, "block_x", "block_y"], "inner")


def spatial_block_folds(spark: SparkSession, data_dir: str, size: float = 0.25, v: int = 5) -> DataFrame:
    pa = presence_absence(spark, data_dir)
    return block_folds(pa, "longitude", "latitude", size, v).select("gbifid", "block_x", "block_y", "fold")


def spatial_cluster_folds(spark: SparkSession, data_dir: str, v: int = 5) -> DataFrame:
    """Folds from k-means clusters of the point coordinates, numbered by centre longitude."""
    pa = models.reused(presence_absence(spark, data_dir).select("gbifid", "longitude", "latitude"), "gbifid")
    centres, _ = cluster.kmeans(pa, ["longitude", "latitude"], v, starts=5, seed=42)
    order = np.lexsort((centres[:, 1], centres[:, 0]))
    centres = centres[order]
    idx, _ = cluster.nearest_index([F.col("longitude"), F.col("latitude")], centres)
    cx = F.array(*[F.lit(float(c)) for c in centres[:, 0]])
    cy = F.array(*[F.lit(float(c)) for c in centres[:, 1]])
    out = pa.withColumn("fold", idx.cast("int"))
    return out.select("gbifid", "fold", F.element_at(cx, F.col("fold") + 1).alias("centre_x"),
                      F.element_at(cy, F.col("fold") + 1).alias("centre_y"))


def presence_anova_select(spark: SparkSession, data_dir: str, keep: int = 5) -> DataFrame:
    """One-way F of each band between presence and absence points; the top ``keep`` are kept."""
    pa = complete_rows(presence_absence(spark, data_dir))
    long = pa.select("pa", F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.col(f"bio{i}").alias("v")) for i in range(1, 20)
    ])).alias("e")).select("pa", "e.band", "e.v")
    per = long.groupBy("band", "pa").agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"),
                                         F.var_samp("v").alias("s2"))
    per = write_table(per, output_path(spark, "band_moments"))  # two rows for each band; the points are read once
    overall = per.groupBy("band").agg(F.sum("n").alias("n_all"), (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("m_all"))
    j = per.join(overall, "band")
    agg = j.groupBy("band").agg(
        F.sum(F.col("n") * (F.col("m") - F.col("m_all")) * (F.col("m") - F.col("m_all"))).alias("ssb"),
        F.sum(F.coalesce((F.col("n") - 1) * F.col("s2"), F.lit(0.0))).alias("ssw"),
        F.first("n_all").alias("n_all"), F.count(F.lit(1)).alias("groups"),
    )
    msw = F.try_divide(F.col("ssw"), F.col("n_all") - 2)
    f = F.when((F.col("groups") == 2) & (msw > 0), (F.col("ssb") / F.lit(1.0)) / msw)
    scored = agg.select(F.col("band").cast("int"), f.alias("f"))
    ranked = scored.withColumn("__key", F.coalesce(-F.col("f"), F.lit(float("inf"))))
    out = value_rank(ranked, None, "__key", "band", "rank")
    return out.select("band", "f", F.col("rank").cast("int"), (F.col("rank") <= keep).alias("keep"))


def climate_pca(spark: SparkSession, data_dir: str, components: int = 2) -> DataFrame:
    """Principal components of the z-scored bands over current land cells; scores on two components.

    The 19 x 19 correlation matrix comes from one aggregate of cross
    products; its eigenvectors are model-sized state.
    """
    cells = climate_cells(spark, data_dir).where((F.col("scenario") == "current") & F.col("land")).persist()
    p = len(BIO)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(b).alias(f"s{i}") for i, b in enumerate(BIO)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col(BIO[i]) * F.col(BIO[j])).alias(f"x{i}_{j}"))
    row = cells.agg(*aggs).first()
    n = float(row["n"])
    mean = np.array([row[f"s{i}"] / n for i in range(p)])
    cross = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cross[i, j] = cross[j, i] = row[f"x{i}_{j}"]
    cov = (cross - n * np.outer(mean, mean)) / (n - 1)
    sd = np.sqrt(np.clip(np.diag(cov), 0, None))
    safe = np.where(sd > 0, sd, 1.0)
    corr = cov / np.outer(safe, safe)
    vals, vecs = np.linalg.eigh(corr)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(p):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    share = vals / vals.sum()
    z = [((F.col(b) - F.lit(float(mean[i]))) / F.lit(float(safe[i]))) if sd[i] > 0 else F.lit(0.0)
         for i, b in enumerate(BIO)]

    def score(k: int):
        out = F.lit(0.0)
        for i in range(p):
            out = out + z[i] * F.lit(float(vecs[i, k]))
        return out

    return cells.select("grid_row", "grid_col", score(0).alias("pc1"), score(1).alias("pc2"),
                        F.lit(float(share[0])).alias("var1"), F.lit(float(share[1])).alias("var2"),
                        F.lit(float(share[0] + share[1])).alias("cum2"))


# ---- habitat model ------------------------------------------------------------------------------------------

TUNING_GRID = [(t, m, n) for t in (100, 300) for m in (2, 4, 6) for n in (2, 10)]
FOREST_DEPTH = 10
MAP_TREES = 300
MAP_FEATURES = 5  # tried at each split: the root of nineteen, rounded up


def training_points(spark: SparkSession, data_dir: str) -> DataFrame:
    pa = complete_rows(presence_absence(spark, data_dir)).select("gbifid", "pa", "longitude", "latitude", *BIO)
    pa = write_table(pa, output_path(spark, "habitat_points"))  # the blocks and the points are read from it
    return block_folds(pa, "longitude", "latitude", 0.25, 5).select("gbifid", "pa", "fold", *BIO)


def _fold_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    keyed = scored.withColumn("__g", F.lit(0))
    auc = metrics.roc_auc(keyed, "pa", "p", 1, by=[*by, "__g"])
    acc = keyed.groupBy(*by, "__g").agg(
        F.avg(((F.col("p") > 0.5).cast("int") == F.col("pa")).cast("double")).alias("accuracy"))
    return auc.join(acc, [*by, "__g"]).drop("__g")


def habitat_model_tuning(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Spatial-block cross-validation of a forest grid by AUC; the best configuration is refitted and saved."""
    data = model_points(spark, data_dir)
    folds = [r["fold"] for r in data.select("fold").distinct().collect()]
    points = forests.binned(data, BIO, "pa", "gbifid", "fold")
    # The first trees of the largest forest are the smaller ones, so each tree is grown once.
    largest = max(t for t, _, _ in TUNING_GRID)
    grown = [forests.Setting(largest, m, n, f) for m, n in sorted({(m, n) for _, m, n in TUNING_GRID}) for f in folds]
    fitted = {(s.features, s.min_node, s.left_out): forest for s, forest in zip(grown, forests.grow(points, grown, FOREST_DEPTH))}
    fits = [(cfg, f) for cfg in TUNING_GRID for f in folds]
    settings = [forests.Setting(t, m, n, f) for (t, m, n), f in fits]
    scores = forests.held_out(points, settings, [fitted[m, n, f].first(t) for (t, m, n), f in fits]).withColumnRenamed("y", "pa")
    scores = write_table(scores, output_path(spark, "habitat_tuning_scores", output_dir))
    results = [(*fits[r["setting"]][0], r["fold"], r["auc"], r["accuracy"]) for r in _fold_metrics(scores, ["setting", "fold"]).collect()]
    rows = []
    for trees, mtry, node, f, auc, acc in results:
        rows.append((trees, mtry, node, int(f), "auc", auc))
        rows.append((trees, mtry, node, int(f), "accuracy", acc))
    per = spark.createDataFrame(rows, "trees int, mtry int, min_node int, fold int, metric string, value double")
    mean = per.groupBy("trees", "mtry", "min_node", "metric").agg(F.avg("value").alias("value")).withColumn(
        "fold", F.lit(-1))
    allrows = per.unionByName(mean.select(*per.columns))
    means = {(r["trees"], r["mtry"], r["min_node"]): r["value"]
             for r in mean.where(F.col("metric") == "auc").collect()}
    best = min(means, key=lambda c: (-(means[c] if means[c] is not None else -1.0), c[0], c[1], -c[2]))
    final = forests.grow(points, [forests.Setting(*best)], FOREST_DEPTH)[0]
    forests.save(spark, final, BIO, output_path(spark, "habitat_forest_best", output_dir))
    is_best = (F.col("trees") == best[0]) & (F.col("mtry") == best[1]) & (F.col("min_node") == best[2])
    return allrows.withColumn("best", is_best).select("trees", "mtry", "min_node", "fold", "metric", "value", "best")


def model_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reused(training_points(spark, data_dir), "gbifid")


def suitability(spark: SparkSession, data_dir: str, trees: int = MAP_TREES) -> tuple[DataFrame, float]:
    """Score every cell of both scenarios; the threshold is Youden's J on out-of-fold scores."""
    data = model_points(spark, data_dir)
    rows = forests.binned(data, BIO, "pa", "gbifid", "fold")
    held = [forests.Setting(trees, MAP_FEATURES, left_out=r["fold"]) for r in data.select("fold").distinct().collect()]
    *fitted, model = forests.grow(rows, [*held, forests.Setting(trees, MAP_FEATURES)], FOREST_DEPTH)
    scores = forests.held_out(rows, held, fitted).select(F.col("y").alias("pa"), "p")
    scores = write_table(scores, output_path(spark, "habitat_fold_scores"))  # the curve reads them several times
    curve = metrics.roc_curve(scores, "pa", "p", 1).where(F.col("threshold").isNotNull())
    best = curve.orderBy((F.col("tpr") - F.col("fpr")).desc(), F.col("threshold").desc()).first()
    threshold = float(best["threshold"])
    scored = climate_cells(spark, data_dir).withColumn("p", forests.probability(spark, model, BIO))
    p = F.when(F.col("land"), F.col("p"))
    return scored.select("scenario", "grid_row", "grid_col", p.alias("p_present"),
                         (p > threshold).cast("int").alias("present_mask")), threshold


def habitat_suitability_map(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Suitability probability and presence mask per scenario and cell, written per scenario."""
    surface, _ = suitability(spark, data_dir)
    return write_table(surface, output_path(spark, "habitat_suitability", output_dir), partition_by=["scenario"])


def habitat_change_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain (1), loss (-1) or no change (0) of suitable habitat from current to future."""
    surface, _ = suitability(spark, data_dir)
    masks = surface.where(F.col("present_mask").isNotNull())
    cur = masks.where(F.col("scenario") == "current").select("grid_row", "grid_col",
                                                             F.col("present_mask").alias("current_mask"))
    fut = masks.where(F.col("scenario") == "future_2070").select("grid_row", "grid_col",
                                                                 F.col("present_mask").alias("future_mask"))
    both = cur.join(fut, ["grid_row", "grid_col"], "inner")
    return both.withColumn("change", (F.col("future_mask") - F.col("current_mask")).cast("int"))


def habitat_suitability_raster(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The suitability surface as raster tiles in the layout of the climate tiles, written per scenario."""
    surface, _ = suitability(spark, data_dir)
    packed = raster.cells_to_tiles(surface, tiles(spark, data_dir), "p_present")
    valid = F.size(F.filter("values", lambda v: ~F.isnan(v))).cast("long")
    return write_table(packed.withColumn("valid_cells", valid), output_path(spark, "habitat_raster", output_dir), ["scenario"])


def habitat_response_surface(spark: SparkSession, data_dir: str, first: str = "bio1", second: str = "bio17",
                             points: int = 20) -> DataFrame:
    """Mean predicted probability of presence as two bands move over an even grid and all others keep their values."""
    data = model_points(spark, data_dir)
    schema = f"i int, j int, {first} double, {second} double, pd double"
    low = data.agg(*[f(b).alias(f"{name}_{b}") for b in (first, second) for name, f in (("min", F.min), ("max", F.max))]).first()
    if low[0] is None:
        return spark.createDataFrame([], schema)
    axes = [np.linspace(low[f"min_{b}"], low[f"max_{b}"], points) for b in (first, second)]
    rows = forests.binned(data, BIO, "pa", "gbifid")
    model = forests.grow(rows, [forests.Setting(MAP_TREES, MAP_FEATURES)], FOREST_DEPTH)[0]
    pd = forests.mean_over_grid(rows, model, (BIO.index(first), BIO.index(second)), axes)
    return spark.createDataFrame([(i, j, float(a), float(b), float(pd[i, j])) for i, a in enumerate(axes[0]) for j, b in enumerate(axes[1])], schema)


def habitat_decision_tree(spark: SparkSession, data_dir: str, depth: int = 5) -> DataFrame:
    """One decision tree for presence as a table of its nodes, with the rows that reach each and its test accuracy.

    The tree is a regression tree on the 0/1 label: its variance is half the
    Gini impurity, so it splits alike, and leaves stay apart when their
    majority is the same but their share of presences differs.
    """
    rows = complete_rows(presence_absence(spark, data_dir)).select("gbifid", F.col("pa").cast("double").alias("pa"), *BIO)
    split = models.reused(stratified_split(rows, "pa", "gbifid", 0.8, seed=42), "gbifid")
    schema = ("node int, parent int, band int, split_value double, left int, right int, n long, presences long, "
              "p_present double, test_accuracy double")
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        return spark.createDataFrame([], schema)
    nodes = models.tree_nodes(models.fit_tree(train, BIO, "pa", depth))
    reached = split.groupBy("split", models.leaf_number(nodes, BIO).alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pa").cast("long").alias("presences")).collect()
    n, presences = [0] * len(nodes), [0] * len(nodes)
    for r in reached:
        at = r["leaf"] if r["split"] == "train" else None
        while at is not None:
            n[at] += r["n"]
            presences[at] += r["presences"]
            at = nodes[at].parent
    tests = [r for r in reached if r["split"] == "test"]
    right = sum(r["presences"] if presences[r["leaf"]] > 0.5 * n[r["leaf"]] else r["n"] - r["presences"] for r in tests)
    accuracy = right / sum(r["n"] for r in tests) if tests else None
    return spark.createDataFrame([
        (i, t.parent, None if t.feature is None else t.feature + 1, t.threshold, t.left, t.right, n[i], presences[i],
         presences[i] / n[i], accuracy) for i, t in enumerate(nodes)], schema)
