"""Class rebalancing of training rows: down- and up-sampling, SMOTE and case weights.

Draws are seeded hashes of a key, so a resample is reproducible and can be
restated in SQL.  Extra rows are generated with ``spark.range`` and joined
to their source rows on a rank, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecotable.functions.hashing import HASH_RANGE, hash_int
from ecotable.operators.neighbors import knn_join
from ecotable.operators.ranking import hash_rank


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class: one small aggregate, one row per class."""
    return {r[label]: int(r["n"]) for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def imbalance_ratio(df: DataFrame, label: str) -> DataFrame:
    """Class counts and the smallest count divided by the largest, on every row."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    every = Window.partitionBy()
    return counts.select(label, F.col("n").cast("long"),
                         (F.min("n").over(every) / F.max("n").over(every)).cast("double").alias("ratio"))


def downsample(df: DataFrame, label: str, key: str, seed: int = 11) -> DataFrame:
    """Keep, in every class, the rows of hash rank <= the minority count."""
    m = min(class_counts(df, label).values())
    ranked = hash_rank(df, label, seed, key, key, "__r")
    return ranked.where(F.col("__r") <= m).drop("__r")


def upsample(df: DataFrame, label: str, key: str, minority, rank_seed: int = 42, pick_seed: int = 13) -> DataFrame:
    """Add M - m minority copies: copy j takes the minority row of rank (hash(pick_seed, j) mod m) + 1."""
    counts = class_counts(df, label)
    m = counts.get(minority, 0)
    big = max(counts.values())
    base = df.withColumn("copy", F.lit(0))
    if m == 0 or big == m:
        return base
    ranked = hash_rank(df.where(F.col(label) == F.lit(minority)), None, rank_seed, key, key, "__r")
    draws = df.sparkSession.range(1, big - m + 1).select(
        F.col("id").cast("int").alias("copy"),
        (F.pmod(hash_int(pick_seed, F.col("id")), F.lit(m)) + 1).alias("__r"),
    )
    extra = draws.join(ranked, on="__r", how="inner").drop("__r")
    return base.unionByName(extra.select(*base.columns))


def smote(
    df: DataFrame, label: str, key: str, features: str, minority, k: int = 5,
    rank_seed: int = 42, neighbour_seed: int = 17, u_seed: int = 19,
) -> DataFrame:
    """Synthetic minority rows x_p + u (x_n - x_p) until the classes are equal.

    Row j uses parent = minority row of hash rank (j mod m) + 1, neighbour
    number hash(neighbour_seed, j) mod k among its k nearest minority rows,
    and u = (hash(u_seed, j) + 0.5) / 2^52.
    """
    counts = class_counts(df, label)
    m = counts.get(minority, 0)
    big = max(counts.values())
    spark = df.sparkSession
    schema = "synthetic_id bigint, parent_id bigint, neighbour_id bigint, u double, features array<double>"
    if big == m:
        return spark.createDataFrame([], schema)
    if m < 2:
        raise ValueError(f"class {minority!r} needs at least two rows to interpolate between")
    k = min(k, m - 1)
    minor = df.where(F.col(label) == F.lit(minority)).select(key, features)
    ranked = hash_rank(minor, None, rank_seed, key, key, "__r")
    nn = knn_join(minor, minor, key, key, features, k, exclude_self=True)
    draws = spark.range(1, big - m + 1).select(
        F.col("id").alias("synthetic_id"),
        (F.pmod(F.col("id"), F.lit(m)) + 1).alias("__r"),
        (F.pmod(hash_int(neighbour_seed, F.col("id")), F.lit(k)) + 1).cast("int").alias("neighbour_rank"),
        ((hash_int(u_seed, F.col("id")).cast("double") + 0.5) / F.lit(HASH_RANGE)).alias("u"),
    )
    parents = ranked.select("__r", F.col(key).alias("parent_id"), F.col(features).alias("__xp"))
    picked = draws.join(parents, on="__r", how="inner").join(
        nn.select(F.col("query_id").alias("parent_id"), "neighbour_rank", "neighbour_id"),
        on=["parent_id", "neighbour_rank"], how="inner",
    )
    neigh = minor.select(F.col(key).alias("neighbour_id"), F.col(features).alias("__xn"))
    out = picked.join(neigh, on="neighbour_id", how="inner")
    synth = F.zip_with("__xp", "__xn", lambda a, b: a + F.col("u") * (b - a))
    return out.select("synthetic_id", "parent_id", "neighbour_id", "u", synth.alias("features"))


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """weight = n / (K n_k): inverse class frequency, each class summing to n / K."""
    every = Window.partitionBy()
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nk")).select(
        label, "__nk", F.sum("__nk").over(every).alias("__n"), F.count(F.lit(1)).over(every).alias("__k")
    )
    weight = (F.col("__n") / (F.col("__k") * F.col("__nk"))).cast("double")
    return df.join(F.broadcast(counts.select(label, weight.alias("weight"))), on=label, how="inner")
