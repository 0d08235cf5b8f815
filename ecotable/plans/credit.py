"""Credit-application jobs: cleaning, profiling, splits, imputation, encoding,
rebalancing, a logistic model, its evaluation and its interpretation.

The modelling features are rebuilt from fitted state (fill values, levels,
moments and coefficients), so scoring a perturbed copy of the test rows -
for permutation importance, partial dependence, ICE and ALE - is a column
expression over a DataFrame, evaluated on the executors in one pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecotable.operators import impute, linear, metrics, sampling, splits, stats
from ecotable.operators.models import run_parallel
from ecotable.operators.ranking import hash_rank, value_rank
from ecotable.operators.scaling import DummyEncoder, DummyEncoderModel, Standardizer, StandardizerModel
from ecotable.session import output_path
from ecotable.sources import read_table, write_table

CATEGORICAL = ["home", "marital", "records", "job"]
NUMERIC = ["seniority", "time_months", "age", "expenses", "income", "assets", "debt", "amount", "price"]
CLEAN_COLUMNS = ["applicant_id", "bad", "seniority", "home", "time_months", "age", "marital", "records", "job",
                 "expenses", "income", "assets", "debt", "amount", "price"]
ORIGINAL_FEATURES = [c for c in CLEAN_COLUMNS if c not in ("applicant_id", "bad")]
INCOME_SENTINEL = 99999999.0  # the export's placeholder for an unknown amount
IMPUTE_NUMERIC = ["income", "assets", "debt"]
IMPUTE_CATEGORICAL = ["home", "marital", "job"]


def _norm_text(c: str) -> Column:
    t = F.lower(F.trim(F.col(c)))
    return F.when(t != "", t)


def clean_applicants(raw: DataFrame) -> DataFrame:
    """Trimmed lower-case categories, sentinels to NULL, unlabelled rows dropped, bad = 1 for status bad."""
    status = _norm_text("status")
    sentinel = {c: F.when(F.col(c) < INCOME_SENTINEL, F.col(c)) for c in ("income", "assets", "debt")}
    out = raw.withColumn("__status", status).where(F.col("__status").isNotNull())
    out = out.withColumns({c: _norm_text(c) for c in CATEGORICAL}).withColumns(sentinel)
    out = out.withColumn("bad", (F.col("__status") == "bad").cast("int"))
    return out.select(*CLEAN_COLUMNS)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_applicants(read_table(spark, data_dir, "applicants"))


def applicants_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the modelling table and return it."""
    return write_table(clean(spark, data_dir), output_path(spark, "applicants_clean", output_dir))


def profile_table(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """One row per column: kind, missing, distinct, numeric moments and median, or the top level."""
    num_long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in numeric
    ])).alias("e")).select("e.column", "e.v")
    num = num_long.groupBy("column").agg(
        F.count_if(F.col("v").isNull()).alias("missing"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("sd"),
        F.min("v").alias("min"), F.max("v").alias("max"),
    )
    num_distinct = num_long.where(F.col("v").isNotNull()).select("column", "v").distinct().groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"))
    med = stats.exact_quantiles(num_long, "column", "v", [0.5]).select("column", F.col("q").alias("median"))
    num = num.join(num_distinct, "column", "left").join(med, "column", "left").select(
        "column", F.lit("numeric").alias("kind"), "missing", F.coalesce("distinct", F.lit(0)).alias("distinct"),
        "mean", "sd", "min", "median", "max", F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("long").alias("top_count"),
    )
    cat_long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v")) for c in categorical
    ])).alias("e")).select("e.column", "e.v")
    missing = cat_long.groupBy("column").agg(F.count_if(F.col("v").isNull()).alias("missing"))
    levels = cat_long.where(F.col("v").isNotNull()).groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    top = levels.groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.struct("v", "n"), F.struct(-F.col("n"), F.col("v"))).alias("t"),
    )
    cat = missing.join(top, "column", "left").select(
        "column", F.lit("categorical").alias("kind"), "missing", F.coalesce("distinct", F.lit(0)).alias("distinct"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "sd", "min", "median", "max")],
        F.col("t.v").alias("top"), F.col("t.n").alias("top_count"),
    )
    out = num.unionByName(cat)
    return out.select("column", "kind", F.col("missing").cast("long"), F.col("distinct").cast("long"), "mean", "sd",
                      "min", "median", "max", "top", F.col("top_count").cast("long"))


def applicant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every clean column but the key."""
    df = clean(spark, data_dir)
    numeric = ["bad", "seniority", "time_months", "age", "expenses", "income", "assets", "debt", "amount", "price"]
    return profile_table(df, numeric, CATEGORICAL)


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants per combination of missing columns."""
    return stats.missing_patterns(clean(spark, data_dir), CLEAN_COLUMNS)


def split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean applicants with their 75/25 stratified split."""
    return splits.stratified_split(clean(spark, data_dir), "bad", "applicant_id", 0.75, seed=42)


def credit_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_table(spark, data_dir).select("applicant_id", "bad", "split")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_table(spark, data_dir).where(F.col("split") == "train")


def credit_stratified_kfold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of the training applicants."""
    return splits.stratified_kfold(train_rows(spark, data_dir), "bad", "applicant_id", 5, seed=7).select(
        "applicant_id", "fold")


def fit_simple_imputer(train: DataFrame) -> impute.SimpleImputerModel:
    return impute.SimpleImputer(numericCols=IMPUTE_NUMERIC, categoricalCols=IMPUTE_CATEGORICAL).fit(train)


def imputed_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, impute.SimpleImputerModel]:
    table = split_table(spark, data_dir)
    model = fit_simple_imputer(table.where(F.col("split") == "train"))
    return model.transform(table), model


def credit_impute_simple(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Training means and modes filled into train and test; the fill values are saved."""
    filled, model = imputed_table(spark, data_dir)
    model.write().save(output_path(spark, "credit_simple_imputer", output_dir))
    return filled.select("applicant_id", "split", *IMPUTE_NUMERIC, *IMPUTE_CATEGORICAL)


KNN_FEATURES = ["seniority", "age", "expenses", "amount", "price"]


def credit_impute_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Missing incomes from the mean of the five nearest complete training applicants."""
    table = split_table(spark, data_dir)
    donors = table.where((F.col("split") == "train") & F.col("income").isNotNull())
    for c in KNN_FEATURES:
        donors = donors.where(F.col(c).isNotNull())
    return impute.knn_impute(table, donors, "applicant_id", "income", KNN_FEATURES, k)


def credit_impute_iterative(spark: SparkSession, data_dir: str, rounds: int = 5) -> DataFrame:
    """Chained-equation fill of income, assets and debt from the other numeric columns."""
    numeric = ["bad", "seniority", "time_months", "age", "expenses", "income", "assets", "debt", "amount", "price"]
    return impute.iterative_impute(clean(spark, data_dir), "applicant_id", numeric, IMPUTE_NUMERIC, rounds)


def credit_impute_multiple(spark: SparkSession, data_dir: str, imputations: int = 5, rounds: int = 5) -> DataFrame:
    """Several completed tables with random draws, whose spread shows how uncertain the filled values are."""
    numeric = ["bad", *NUMERIC]
    rows = write_table(clean(spark, data_dir).select("applicant_id", *numeric), output_path(spark, "impute_input"))

    def completed(number: int):
        return lambda: impute.iterative_impute(rows, "applicant_id", numeric, IMPUTE_NUMERIC, rounds, draw=number).select(
            F.lit(number).alias("imputation"), "applicant_id", *IMPUTE_NUMERIC)

    return reduce(DataFrame.unionByName, run_parallel([completed(i + 1) for i in range(imputations)]))


def credit_impute_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incomplete column, numbers and categories alike, from the two most similar training applicants."""
    table = split_table(spark, data_dir).persist()
    filled = impute.mixed_impute(table, table.where("split = 'train'"), "applicant_id", NUMERIC, CATEGORICAL)
    return filled.select("applicant_id", "split", *CATEGORICAL, *IMPUTE_NUMERIC)


def feature_association(df: DataFrame, label: str, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Chi-squared, mutual information and correlation of each column with a 0/1 label.

    Numeric values are compared by decile, categories by level; NULL is a level.
    """
    def entry(c: str, number: Column, text: Column) -> Column:
        return F.struct(F.lit(c).alias("feature"), number.cast("double").alias("v"), text.cast("string").alias("level"))

    entries = [entry(c, F.col(c), F.lit(None)) for c in numeric] + [entry(c, F.lit(None), F.col(c)) for c in categorical]
    long = df.select(F.col(label).alias("y"), F.explode(F.array(*entries)).alias("e")).select("y", "e.*")
    deciles = stats.exact_quantiles(long, "feature", "v", [i / 10 for i in range(1, 10)]).groupBy("feature").agg(
        F.collect_list("q").alias("deciles"))
    below = F.size(F.filter("deciles", lambda d: d < F.col("v"))).cast("string")
    levels = long.join(deciles, "feature", "left").withColumn("level", F.when(F.col("v").isNotNull(), below).otherwise(F.col("level")))
    cells = levels.groupBy("feature", "level").agg(F.sum(1 - F.col("y")).alias("o0"), F.sum("y").alias("o1"))
    totals = cells.groupBy("feature").agg(F.sum("o0").alias("n0"), F.sum("o1").alias("n1"))
    n = F.col("n0") + F.col("n1")

    def over_classes(term) -> Column:
        parts = [term(F.col(f"o{k}"), (F.col("o0") + F.col("o1")) * F.col(f"n{k}") / n) for k in (0, 1)]
        return F.sum(F.coalesce(parts[0], F.lit(0.0)) + F.coalesce(parts[1], F.lit(0.0)))

    scores = cells.join(totals, "feature").groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("levels"),
        over_classes(lambda o, e: F.try_divide((o - e) * (o - e), e)).alias("chi2"),
        (F.count(F.lit(1)) - 1).cast("int").alias("df"),
        over_classes(lambda o, e: F.when(o > 0, o / n * F.log(o / e))).alias("mutual_information"))
    r = long.groupBy("feature").agg(
        F.try_divide(F.covar_pop("v", "y"), F.stddev_pop("v") * F.stddev_pop("y")).alias("correlation"))
    return scores.join(r, "feature")


def credit_feature_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Association of every applicant column with bad, over the imputed training rows."""
    filled, _ = imputed_table(spark, data_dir)
    return feature_association(filled.where(F.col("split") == "train"), "bad", NUMERIC, CATEGORICAL)


@dataclass
class CreditFeatures:
    """Fitted preprocessing: fill values, numeric moments and category levels."""

    imputer: impute.SimpleImputerModel
    scaler: StandardizerModel
    dummies: DummyEncoderModel

    @staticmethod
    def fit(train_clean: DataFrame) -> "CreditFeatures":
        imputer = fit_simple_imputer(train_clean)
        filled = imputer.transform(train_clean)
        scaler = Standardizer(inputCols=NUMERIC, ddof=1).fit(filled)
        dummies = DummyEncoder(inputCols=CATEGORICAL, dropFirst=True).fit(filled)
        return CreditFeatures(imputer, scaler, dummies)

    def names(self) -> list[str]:
        return NUMERIC + [name for name, _, _ in self.dummies.indicator_columns()]

    def vector(self, imputed: DataFrame | None = None) -> Column:
        """Feature array from imputed clean columns (numerics z-scored, then indicators)."""
        parts = [self.scaler.scale(c, F.col(c)) for c in NUMERIC]
        parts += [F.coalesce((F.col(c) == F.lit(level)).cast("double"), F.lit(0.0))
                  for _, c, level in self.dummies.indicator_columns()]
        return F.array(*parts)

    def transform(self, clean_df: DataFrame) -> DataFrame:
        return self.imputer.transform(clean_df).withColumn("features", self.vector())

    def save(self, path: str) -> None:
        self.imputer.write().save(f"{path}/imputer")
        self.scaler.write().save(f"{path}/scaler")
        self.dummies.write().save(f"{path}/dummies")


def feature_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CreditFeatures]:
    table = split_table(spark, data_dir)
    feats = CreditFeatures.fit(table.where(F.col("split") == "train"))
    return feats.transform(table), feats


def credit_dummy_standardize(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Model features from imputed applicants: z-scored numerics then k - 1 indicators per category."""
    table, feats = feature_table(spark, data_dir)
    feats.save(output_path(spark, "credit_features", output_dir))
    return table.select("applicant_id", "split", "bad", "features")


def credit_imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.imbalance_ratio(train_rows(spark, data_dir), "bad")


def credit_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with the majority cut to the minority size."""
    return sampling.downsample(train_rows(spark, data_dir).select("applicant_id", "bad"), "bad", "applicant_id",
                               seed=11)


def _minority(df: DataFrame) -> int:
    counts = sampling.class_counts(df, "bad")
    return min(counts, key=lambda c: (counts[c], c))


def credit_upsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with minority copies drawn until the classes are equal."""
    train = train_rows(spark, data_dir).select("applicant_id", "bad")
    out = sampling.upsample(train, "bad", "applicant_id", _minority(train), rank_seed=42, pick_seed=13)
    return out.select("applicant_id", "bad", F.col("copy").cast("int"))


def credit_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic minority rows between minority neighbours on the model features."""
    table, _ = feature_table(spark, data_dir)
    train = table.where(F.col("split") == "train").select("applicant_id", "bad", "features")
    return sampling.smote(train, "bad", "applicant_id", "features", _minority(train), k=5)


def credit_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.class_weights(train_rows(spark, data_dir).select("applicant_id", "bad"), "bad").select(
        "applicant_id", "bad", "weight")


# ---- logistic model -------------------------------------------------------------------------------------------


@dataclass
class CreditLogit:
    """A fitted logistic model of bad with its preprocessing, scorable as a column expression."""

    features: CreditFeatures
    intercept: float
    coefficients: list[float]
    pipeline: PipelineModel

    def p_bad(self, imputed_cols: dict[str, Column] | None = None) -> Column:
        """P(bad) from imputed clean columns (optionally overridden by expressions)."""
        over = imputed_cols or {}

        def col(c: str) -> Column:
            return over.get(c, F.col(c))

        eta = F.lit(self.intercept)
        coefs = iter(self.coefficients)
        for c in NUMERIC:
            eta = eta + F.lit(next(coefs)) * self.features.scaler.scale(c, col(c))
        for _, c, level in self.features.dummies.indicator_columns():
            eta = eta + F.lit(next(coefs)) * F.coalesce((col(c) == F.lit(level)).cast("double"), F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))


RIDGE = 1e-8


def fit_logit(train_features: DataFrame, feats: CreditFeatures) -> CreditLogit:
    """Maximum likelihood with an intercept (MLlib L-BFGS, tight tolerance).

    The tiny ridge gives separable classes a maximum too; elsewhere it does not show.
    """
    lr = LogisticRegression(featuresCol="fv", labelCol="label", regParam=RIDGE, elasticNetParam=0.0,
                            maxIter=1000, tol=1e-12, standardization=True)
    data = train_features.select(array_to_vector("features").alias("fv"), F.col("bad").cast("double").alias("label"))
    model = Pipeline(stages=[lr]).fit(data)
    lm = model.stages[-1]
    return CreditLogit(feats, float(lm.intercept), [float(v) for v in lm.coefficients.toArray()], model)


def logit_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CreditLogit]:
    table, feats = feature_table(spark, data_dir)
    model = fit_logit(table.where(F.col("split") == "train"), feats)
    return table, model


def score_with_pipeline(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("fv", array_to_vector("features")))
    p = vector_to_array("probability")[1]
    return scored.select("applicant_id", "bad", p.alias("p_bad"), (p > 0.5).cast("int").alias("predicted"))


def credit_logistic_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit on train, write the coefficient table, save and reload the pipeline, score test rows."""
    table, model = logit_model(spark, data_dir)
    names = ["intercept"] + model.features.names()
    values = [model.intercept] + model.coefficients
    coef = spark.createDataFrame(list(zip(names, values)), "term string, estimate double")
    write_table(coef, output_path(spark, "credit_logit_coefficients", output_dir))
    path = output_path(spark, "credit_logit_pipeline", output_dir)
    model.pipeline.write().save(path)
    reloaded = PipelineModel.load(path)
    return score_with_pipeline(reloaded, table.where(F.col("split") == "test"))


def test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    table, model = logit_model(spark, data_dir)
    return score_with_pipeline(model.pipeline, table.where(F.col("split") == "test"))


def credit_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold metrics, ROC AUC and log loss of the logistic model on test rows."""
    pred = test_predictions(spark, data_dir).persist()
    values = metrics.binary_metrics(pred, "bad", "predicted", 1).first().asDict()
    values["auc"] = metrics.roc_auc(pred, "bad", "p_bad", 1).first()["auc"]
    values["log_loss"] = metrics.log_loss(pred, "bad", "p_bad", 1).first()["log_loss"]
    names = ["accuracy", "balanced_accuracy", "precision", "recall", "specificity", "f1", "auc", "log_loss"]
    rows = [(n, float(values[n]) if values[n] is not None else None) for n in names]
    return spark.createDataFrame(rows, "metric string, value double")


def credit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = test_predictions(spark, data_dir)
    cm = metrics.confusion_counts(pred, "bad", "predicted", [0, 1])
    return cm.select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("long"),
                     "share")


def credit_gradient_descent(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Losses of a linear classifier of bad at every step of gradient descent; the weights of the best step are saved."""
    table, _ = feature_table(spark, data_dir)
    folds = credit_stratified_kfold(spark, data_dir)
    role = F.when(F.col("split") == "test", "test").when(F.col("fold") == 0, "valid").otherwise("fit")
    rows = table.join(folds, "applicant_id", "left").select("features", "bad", role.alias("role")).persist()
    history = linear.gradient_descent(rows, "features", "bad", "role")
    rows.unpersist()
    best = min(history, key=lambda h: (math.inf if h["valid_loss"] is None else h["valid_loss"], h["step"]))["step"]
    out = spark.createDataFrame([(h["step"], h["train_loss"], h["valid_loss"], h["test_accuracy"], h["step"] == best, h["weights"]) for h in history],
                                "step int, train_loss double, valid_loss double, test_accuracy double, best boolean, weights array<double>")
    write_table(out.where("best").select("step", "weights"), output_path(spark, "credit_descent_weights", output_dir))
    return out


# ---- interpretation -------------------------------------------------------------------------------------------


def _test_imputed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, CreditLogit]:
    table, model = logit_model(spark, data_dir)
    return table.where(F.col("split") == "train"), table.where(F.col("split") == "test"), model


def permutation_importance(rows: DataFrame, features: list[str], score, repeats: int = 5) -> DataFrame:
    """Drop in AUC when one feature is permuted among the rows: ``feature, repeat, importance``; repeat 0 is the mean.

    ``score(rows, overrides, out)`` appends the model's P(bad).  Repeat r gives
    the row of rank i by id the feature value of the row of rank i by
    hash(r, id).  All features and repeats are scored in one pass over an
    expanded table, and the AUCs in one grouped aggregate.
    """
    rows = rows.select("applicant_id", "bad", *features).persist()
    by_id = value_rank(rows, None, "applicant_id", None, "__i")
    base_auc = metrics.roc_auc(score(rows, {}, "p"), "bad", "p").first()["auc"]
    pairs = []
    for r in range(1, repeats + 1):
        by_hash = hash_rank(rows, None, r, "applicant_id", "applicant_id", "__i").select("__i", F.struct(*features).alias("__donor"))
        pairs.append(by_id.join(by_hash, on="__i", how="inner").withColumn("repeat", F.lit(r)))
    expanded = reduce(DataFrame.unionByName, pairs).withColumn("feature", F.explode(F.array(*[F.lit(f) for f in features])))
    over = {f: F.when(F.col("feature") == f, F.col(f"__donor.{f}")).otherwise(F.col(f)) for f in features}
    auc = metrics.roc_auc(score(expanded, over, "p"), "bad", "p", 1, by=["feature", "repeat"])
    per = auc.select("feature", F.col("repeat").cast("int"), (F.lit(base_auc) - F.col("auc")).alias("importance"))
    mean = per.groupBy("feature").agg(F.avg("importance").alias("importance")).select("feature", F.lit(0).alias("repeat"), "importance")
    return per.unionByName(mean)


def credit_permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5) -> DataFrame:
    """Drop in the logistic model's test AUC when one original feature is permuted among test rows."""
    _, test, model = _test_imputed(spark, data_dir)
    return permutation_importance(test, ORIGINAL_FEATURES, lambda rows, over, out: rows.withColumn(out, model.p_bad(over)), repeats)


def _income_grid(train: DataFrame, points: int) -> Column:
    """An evenly spaced income grid over the training range, as a literal array of (grid_index, income)."""
    b = train.agg(F.min("income").alias("lo"), F.max("income").alias("hi")).first()
    lo, hi = float(b["lo"]), float(b["hi"])
    step = (hi - lo) / (points - 1)
    return F.array(*[
        F.struct(F.lit(i).alias("grid_index"), F.lit(hi if i == points - 1 else lo + i * step).alias("income"))
        for i in range(points)
    ])


def _ice(spark: SparkSession, data_dir: str, points: int) -> DataFrame:
    train, test, model = _test_imputed(spark, data_dir)
    # Each test row is expanded over the fixed grid of points.
    rows = test.drop("income").withColumn("__g", F.explode(_income_grid(train, points)))
    rows = rows.select("*", "__g.grid_index", "__g.income").drop("__g")
    return rows.withColumn("p", model.p_bad())


def credit_ice_curves(spark: SparkSession, data_dir: str, points: int = 20) -> DataFrame:
    """Per test applicant, P(bad) along the income grid, raw and centred at the first point."""
    ice = _ice(spark, data_dir, points)
    first = F.first(F.when(F.col("grid_index") == 0, F.col("p")), ignorenulls=True).over(
        Window.partitionBy("applicant_id"))
    return ice.select("applicant_id", "grid_index", "p", (F.col("p") - first).alias("centred"))


def credit_partial_dependence(spark: SparkSession, data_dir: str, points: int = 20) -> DataFrame:
    """Mean P(bad) over test rows with income set to each grid value."""
    ice = _ice(spark, data_dir, points)
    return ice.groupBy("grid_index", "income").agg(F.avg("p").alias("pd")).select(
        F.col("grid_index").cast("int"), "income", "pd")


def credit_ale(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Accumulated local effect of income over quantile bins, centred by the count-weighted mean."""
    _, test, model = _test_imputed(spark, data_dir)
    probs = [i / bins for i in range(bins + 1)]
    q = stats.exact_quantiles(test, None, "income", probs).collect()
    edges = [float(r["q"]) for r in sorted(q, key=lambda r: r["p"])]
    inner = F.array(*[F.lit(e) for e in edges[1:-1]])
    b = (F.size(F.filter(inner, lambda e: e < F.col("income"))) + 1).alias("bin")
    edge_arr = F.array(*[F.lit(e) for e in edges])
    rows = test.withColumn("bin", b).withColumn("__lo", F.element_at(edge_arr, F.col("bin"))).withColumn(
        "__hi", F.element_at(edge_arr, F.col("bin") + 1))
    diff = model.p_bad({"income": F.col("__hi")}) - model.p_bad({"income": F.col("__lo")})
    per_bin = rows.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg(diff).alias("effect"))
    all_bins = spark.createDataFrame([(i, edges[i]) for i in range(1, bins + 1)], "bin int, upper_edge double")
    full = all_bins.join(per_bin, "bin", "left").fillna({"n": 0, "effect": 0.0})
    acc = F.sum("effect").over(Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0))
    full = full.withColumn("__acc", acc)
    every = Window.partitionBy()
    centre = F.sum(F.col("__acc") * F.col("n")).over(every) / F.sum("n").over(every)
    return full.select(F.col("bin").cast("int"), "upper_edge", F.col("n").cast("long"),
                       (F.col("__acc") - centre).alias("ale"))


# Reference SQL (DuckDB, tables as views) for the jobs whose result SQL can state exactly.

CLEAN_APPLICANTS_SQL = """
WITH n AS (
    SELECT *, nullif(lower(trim(status)), '') AS st FROM applicants
)
SELECT applicant_id, (st = 'bad')::INTEGER AS bad, seniority, nullif(lower(trim(home)), '') AS home, time_months, age,
       nullif(lower(trim(marital)), '') AS marital, nullif(lower(trim(records)), '') AS records,
       nullif(lower(trim(job)), '') AS job, expenses,
       CASE WHEN income < 99999999 THEN income END AS income, CASE WHEN assets < 99999999 THEN assets END AS assets,
       CASE WHEN debt < 99999999 THEN debt END AS debt, amount, price
FROM n WHERE st IS NOT NULL
"""

MISSING_PATTERNS_SQL = f"""
WITH c AS ({CLEAN_APPLICANTS_SQL}),
p AS (
    SELECT list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in CLEAN_COLUMNS)}],
                       lambda x: x IS NOT NULL) AS pattern
    FROM c
)
SELECT pattern, len(pattern)::INTEGER AS n_missing, count(*)::BIGINT AS rows FROM p GROUP BY pattern
"""

STRATIFIED_SPLIT_SQL = f"""
WITH c AS ({CLEAN_APPLICANTS_SQL}),
h AS (SELECT applicant_id, bad, ('0x' || substr(md5('42:' || applicant_id::VARCHAR), 1, 13))::BIGINT AS h FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY bad ORDER BY h, applicant_id) AS r, count(*) OVER (PARTITION BY bad) AS n
      FROM h)
SELECT applicant_id, bad, CASE WHEN r <= (n * 75) // 100 THEN 'train' ELSE 'test' END AS split FROM r
"""

IMBALANCE_RATIO_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}), c AS (SELECT bad, count(*) AS n FROM s WHERE split = 'train' GROUP BY bad)
SELECT bad, n::BIGINT AS n, (min(n) OVER () / max(n) OVER ())::DOUBLE AS ratio FROM c
"""
