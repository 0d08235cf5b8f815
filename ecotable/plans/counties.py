"""County health and environment jobs: polygon centroids, regression, spatial features and maps.

Counties carry a cancer rate, risk factors and a boundary in projected
metres.  The jobs measure the polygons, fit OLS and penalised regressions
from one-pass sufficient statistics, compare forests with and without
coordinates on spatial folds, fit local forests on each county's nearest
neighbours, build bisquare basis features and quantile classes for maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.operators import cluster, linear, models, spatial, stats
from ecotable.operators.metrics import regression_metrics
from ecotable.plans.climate import block_folds
from ecotable.sources import read_table

TARGET = "cancer_rate"
PREDICTORS = ["poverty", "smoking", "pm25", "no2", "so2"]
BLOCK_METRES = 200_000.0
BASIS_SIDES = [3, 9, 27]
PENALTY_ALPHAS = [0.0, 0.5, 1.0]
PENALTY_LAMBDAS = [0.01, 0.1, 1.0]
CLASS_PROBS = [0.2, 0.4, 0.6, 0.8]


def counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "counties")


def complete_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties with no null among the target and the five predictors."""
    return counties(spark, data_dir).dropna(subset=[TARGET, *PREDICTORS])


def county_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted planar centroid and area per county, holes subtracted and parts combined."""
    m = spatial.polygon_measures(F.col("boundary"))
    return counties(spark, data_dir).select("fips", m.alias("m")).select(
        "fips", "m.area", "m.cx", "m.cy", "m.parts", "m.holes"
    )


def county_cancer_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of cancer rate on the five predictors: estimate, standard error, t, n and R^2 per term."""
    fit = linear.ols(complete_counties(spark, data_dir), TARGET, PREDICTORS)
    rows = [
        (term, est, se, est / se if se else None, fit["n"], fit["r2"])
        for term, est, se in zip(fit["terms"], fit["estimate"], fit["std_error"])
    ]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t_value double, n bigint, r2 double"
    )


def county_penalized_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso, ridge and elastic-net coefficients on z-scored predictors along a penalty grid."""
    gram, corr, _ = linear.standardized_moments(complete_counties(spark, data_dir), TARGET, PREDICTORS)
    rows = []
    for alpha in PENALTY_ALPHAS:
        for lam in PENALTY_LAMBDAS:
            beta = linear.elastic_net(gram, corr, lam, alpha)
            rows += [(alpha, lam, term, float(b)) for term, b in zip(PREDICTORS, beta)]
    return spark.createDataFrame(rows, "alpha double, lambda double, term string, estimate double")


def county_folds(spark: SparkSession, data_dir: str, v: int = 5) -> DataFrame:
    """Complete counties dealt to ``v`` folds by whole 200 km blocks."""
    return block_folds(complete_counties(spark, data_dir), "x", "y", BLOCK_METRES, v, seed=42,
                       x_offset=0.0, y_offset=0.0)


def county_coordinate_features(spark: SparkSession, data_dir: str, trees: int = 200, v: int = 5) -> DataFrame:
    """Spatial-fold RMSE and R^2 of a cancer-rate forest without and with x and y as predictors."""
    data = county_folds(spark, data_dir, v).select("fips", "fold", "x", "y", TARGET, *PREDICTORS).persist()
    present = sorted(r["fold"] for r in data.select("fold").distinct().collect())
    feature_sets = {"base": PREDICTORS, "with_xy": [*PREDICTORS, "x", "y"]}

    def task(name: str, fold: int):
        def run():
            train, held = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
            model = models.forest_pipeline(feature_sets[name], TARGET, trees, "onethird", min_node=5, depth=8,
                                           regression=True).fit(train)
            scored = model.transform(held)
            m = regression_metrics(scored, TARGET, "prediction").first()
            return name, fold, m["rmse"], m["r2"]
        return run

    tasks = [task(name, f) for name in feature_sets for f in present if len(present) > 1]
    rows = []
    for name, fold, rmse, r2 in models.run_parallel(tasks):
        rows += [(name, fold, "rmse", rmse), (name, fold, "r2", r2)]
    per_fold = spark.createDataFrame(rows, "feature_set string, fold int, metric string, value double")
    mean = per_fold.groupBy("feature_set", "metric").agg(F.avg("value").alias("value")).select(
        "feature_set", F.lit(-1).alias("fold"), "metric", "value"
    )
    return per_fold.unionByName(mean)


def county_spatial_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisquare basis values at each county for 3, 9 and 27 centres per side, thin centres pruned."""
    points = counties(spark, data_dir).select("fips", "x", "y")
    box = points.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    bbox = tuple(float(v) for v in box)
    return spatial.bisquare_basis(points, "fips", "x", "y", bbox, BASIS_SIDES)


def county_class_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five quantile classes of the cancer rate with each class's bounds."""
    rated = counties(spark, data_dir).where(F.col(TARGET).isNotNull()).select("fips", TARGET)
    q = {r["p"]: r["q"] for r in stats.exact_quantiles(rated, None, TARGET, [0.0, *CLASS_PROBS, 1.0]).collect()}
    if not q:
        return spark.createDataFrame([], "fips bigint, cancer_rate double, class int, lower double, upper double")
    breaks = [float(q[p]) for p in CLASS_PROBS]
    edges = [float(q[0.0]), *breaks, float(q[1.0])]
    v = F.col(TARGET)
    cls = F.lit(1) + sum((v > F.lit(b)).cast("int") for b in breaks)
    lower = F.element_at(F.array(*[F.lit(e) for e in edges[:-1]]), cls)
    upper = F.element_at(F.array(*[F.lit(e) for e in edges[1:]]), cls)
    return rated.select("fips", v.alias(TARGET), cls.cast("int").alias("class"), lower.alias("lower"),
                        upper.alias("upper"))


def county_natural_breaks(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """Map classes between the natural breaks of the cancer rate, with their bounds and how well they fit."""
    v = F.col(TARGET)
    rated = counties(spark, data_dir).where(stats.finite(v)).select("fips", TARGET)
    means = stats.natural_breaks(rated, TARGET, classes)
    schema = "fips bigint, cancer_rate double, class int, lower double, upper double, fit double"
    if not len(means):
        return spark.createDataFrame([], schema)
    means, _ = cluster.lloyd(rated, [TARGET], means[:, None])  # moves values that a bin put on the wrong side
    number, distance = cluster.nearest_index([v], means)
    rated = rated.select("fips", TARGET, (number + 1).alias("class"), (distance * distance).alias("within"))
    bounds = rated.groupBy("class").agg(F.min(TARGET).alias("lower"), F.max(TARGET).alias("upper"))
    sums = rated.agg(F.sum("within").alias("within"), (F.var_pop(TARGET) * F.count(F.lit(1))).alias("total")).first()
    fit = 1 - sums["within"] / sums["total"] if sums["total"] else 1.0
    return rated.join(bounds, "class").select("fips", TARGET, "class", "lower", "upper", F.lit(float(fit)).alias("fit"))


# Reference SQL (DuckDB, tables as views) for the jobs whose result SQL can state exactly.

CLASS_BREAKS_SQL = """
WITH r AS (SELECT fips, cancer_rate FROM counties WHERE cancer_rate IS NOT NULL AND NOT isnan(cancer_rate)),
q AS (SELECT quantile_cont(cancer_rate, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e FROM r),
c AS (SELECT fips, cancer_rate, e,
             1 + (cancer_rate > e[2])::INT + (cancer_rate > e[3])::INT + (cancer_rate > e[4])::INT
               + (cancer_rate > e[5])::INT AS class
      FROM r, q)
SELECT fips, cancer_rate, class::INTEGER AS class, e[class] AS lower, e[class + 1] AS upper FROM c
"""
