"""MLlib model helpers: forests over named columns, cross-validation over folds.

Fits run as Spark jobs; a bounded thread pool submits the fits of one grid
concurrently so small fits share the cluster instead of queueing.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARALLEL_FITS = 8
FIT_ROWS = 100_000  # rows in a partition of data that is fitted many times


def forest_pipeline(features: Sequence[str], label: str, trees: int, mtry, min_node: int = 1, depth: int = 10,
                    seed: int = 42, regression: bool = False, weight_col: str | None = None,
                    subsample: float = 1.0) -> Pipeline:
    """Assembler plus a random forest with every size setting explicit."""
    strategy = str(mtry) if not isinstance(mtry, str) else mtry
    cls = RandomForestRegressor if regression else RandomForestClassifier
    # A larger node budget per pass and cached node ids let deep forests grow in fewer passes over the data.
    kwargs = dict(featuresCol="__fv", labelCol=label, numTrees=trees, maxDepth=depth, maxBins=32,
                  featureSubsetStrategy=strategy, minInstancesPerNode=min_node, seed=seed,
                  subsamplingRate=subsample, maxMemoryInMB=1024, cacheNodeIds=True)
    if weight_col:
        kwargs["weightCol"] = weight_col
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="__fv", handleInvalid="keep"),
                            cls(**kwargs)])


def positive_probability(model: PipelineModel, df: DataFrame, out_col: str = "p") -> DataFrame:
    """Append P(label = 1) from a fitted classification pipeline."""
    scored = model.transform(df)
    return scored.withColumn(out_col, vector_to_array("probability")[1]).drop("__fv", "rawPrediction",
                                                                               "probability", "prediction")


def reused(df: DataFrame, *keys: str, rows: int = FIT_ROWS) -> DataFrame:
    """Persist ``df`` for many fits, dealt by ``keys`` and sorted by them, in partitions of about ``rows`` rows.

    MLlib samples by partition, so a fixed layout gives the same model in every
    run.  Each pass over the data adds up statistics of all open tree nodes, or
    a gradient, once for each partition; these sums, not the rows, take most of
    the time of deep forests, so no more partitions are made than the rows need.
    """
    stored = df.persist()
    count = max(1, -(-stored.count() // rows))
    dealt = stored.repartition(count, *keys).sortWithinPartitions(*keys).persist()
    dealt.count()
    stored.unpersist()
    return dealt


def run_parallel(tasks: list, workers: int = PARALLEL_FITS) -> list:
    """Run zero-argument callables on a small thread pool, keeping their order."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def fold_scores(df: DataFrame, fold_col: str, folds: Sequence[int], fit_score) -> dict:
    """``fit_score(train, held_out) -> DataFrame`` per fold, run concurrently."""
    tasks = [
        (lambda f=f: (f, fit_score(df.where(F.col(fold_col) != f), df.where(F.col(fold_col) == f))))
        for f in folds
    ]
    return dict(run_parallel(tasks))


def out_of_fold(rows: DataFrame, key: str, label: str, fold_col: str, settings: Sequence[tuple[Pipeline, dict]], path: str) -> DataFrame:
    """Scores of held-out rows: ``setting, fold, key, label, p``, written under ``path``.

    A setting is a pipeline that ends in a classifier and a map of parameters
    of any of its stages; all stages are fitted on the other folds only.  Folds
    that leave only one label for fitting have no rows.
    """
    spark = rows.sparkSession
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy(fold_col, label).count().collect()}
    folds, labels = sorted({f for f, _ in counts}), {y for _, y in counts}
    usable = [f for f in folds if sum(any(g != f and y == z for g, z in counts) for y in labels) > 1]

    def task(number: int, fold: int):
        def run() -> None:
            pipeline, params = settings[number]
            model = pipeline.fit(rows.where(F.col(fold_col) != fold), params)
            scored = model.transform(rows.where(F.col(fold_col) == fold)).select(key, label, vector_to_array("probability")[1].alias("p"))
            scored.write.parquet(f"{path}/setting={number}/fold={fold}")
        return run

    run_parallel([task(n, f) for n in range(len(settings)) for f in usable])
    empty = spark.createDataFrame([], rows.select(key, label).schema.add("p", "double").add("setting", "integer").add("fold", "integer"))
    return spark.read.schema(empty.schema).parquet(path) if usable else empty


@dataclass
class TreeNode:
    """A node of a fitted tree; leaves have neither feature nor children."""

    parent: int | None
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None


def fit_tree(df: DataFrame, features: Sequence[str], label: str, depth: int) -> DecisionTreeRegressionModel:
    rows = VectorAssembler(inputCols=list(features), outputCol="__fv").transform(df)
    return DecisionTreeRegressor(featuresCol="__fv", labelCol=label, maxDepth=depth, maxBins=256, seed=42).fit(rows)


def tree_nodes(model: DecisionTreeRegressionModel) -> list[TreeNode]:
    """Nodes of a fitted tree, root first; values up to the threshold go left."""
    nodes: list[TreeNode] = []

    def add(node, parent: int | None) -> int:
        number = len(nodes)
        nodes.append(TreeNode(parent))
        if node.getClass().getSimpleName() == "InternalNode":
            nodes[number].feature, nodes[number].threshold = node.split().featureIndex(), node.split().threshold()
            nodes[number].left = add(node.leftChild(), number)
            nodes[number].right = add(node.rightChild(), number)
        return number

    add(model._call_java("rootNode"), None)
    return nodes


def leaf_number(nodes: list[TreeNode], features: Sequence[str], at: int = 0) -> Column:
    """The number of the leaf that a row reaches from node ``at``."""
    node = nodes[at]
    if node.feature is None:
        return F.lit(at)
    return F.when(F.col(features[node.feature]) <= node.threshold, leaf_number(nodes, features, node.left)).otherwise(
        leaf_number(nodes, features, node.right))
