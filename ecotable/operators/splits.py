"""Holdout splits and fold assignment by seeded hash ranks.

Sizes are exact (``floor(p * n)`` training rows per class), assignments are
stable under repartitioning, and no window spans a whole class (see
:mod:`ecotable.operators.ranking`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecotable.operators.ranking import hash_rank
from ecotable.operators.series import floor_share


def stratified_split(
    df: DataFrame, strata: Sequence[str] | str | None, key: str, train: float, seed: int = 42,
    split_col: str = "split",
) -> DataFrame:
    """Train/test split within each stratum: hash rank <= floor(train * n_c) is train."""
    ranked = hash_rank(df, strata, seed, key, key, "__r", "__n")
    return ranked.withColumn(
        split_col, F.when(F.col("__r") <= floor_share(F.col("__n"), train), F.lit("train")).otherwise(F.lit("test"))
    ).drop("__r", "__n")


def stratified_kfold(
    df: DataFrame, strata: Sequence[str] | str | None, key: str, k: int = 5, seed: int = 7, fold_col: str = "fold"
) -> DataFrame:
    """fold = (rank - 1) mod k of the hash rank within each stratum."""
    ranked = hash_rank(df, strata, seed, key, key, "__r")
    return ranked.withColumn(fold_col, F.pmod(F.col("__r") - 1, F.lit(k)).cast("int")).drop("__r")
