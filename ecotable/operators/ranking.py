"""Exact ranks without a single-partition window.

A window ordered over a whole class (or a whole long series) puts every row
of that class in one task.  These operators rank exactly while keeping each
window partition bounded:

1. Each row gets a *bucket* that is monotone in the ordering key (a range of
   the hash, a month of the timestamp, ...).
2. Rows are numbered inside ``(group, bucket)``.
3. Bucket sizes are counted - a table of groups x buckets, far smaller than
   the data - and turned into offsets with a running sum over that small
   table.
4. rank = offset of the bucket + number inside the bucket.

Hash draws are uniform, so hash-range buckets are evenly filled even when one
class holds most rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecotable.functions.hashing import HASH_BITS, hash_int

DEFAULT_HASH_BUCKET_BITS = 10


def _cols(names: Sequence[str] | str | None) -> list[str]:
    if names is None:
        return []
    return [names] if isinstance(names, str) else list(names)


def bucketed_rank(
    df: DataFrame,
    group_cols: Sequence[str] | str | None,
    order_cols: Sequence[str],
    bucket: Column,
    rank_col: str = "rank",
    count_col: str | None = None,
) -> DataFrame:
    """1-based rank of each row within its group by ``order_cols``.

    ``bucket`` must be non-decreasing in the order given by ``order_cols``
    (for example the month of the ordering timestamp).  ``count_col``, when
    given, also attaches the group size.
    """
    groups = _cols(group_cols)
    tmp_bucket = "__rank_bucket"
    with_bucket = df.withColumn(tmp_bucket, bucket)
    in_bucket = Window.partitionBy(*groups, tmp_bucket).orderBy(*[F.col(c) for c in order_cols])
    numbered = with_bucket.withColumn("__rank_in_bucket", F.row_number().over(in_bucket))

    sizes = with_bucket.groupBy(*groups, tmp_bucket).agg(F.count(F.lit(1)).alias("__bucket_rows"))
    running = Window.partitionBy(*groups).orderBy(tmp_bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__bucket_offset", F.coalesce(F.sum("__bucket_rows").over(running), F.lit(0)))
    if count_col:
        offsets = offsets.withColumn(count_col, F.sum("__bucket_rows").over(Window.partitionBy(*groups)))
    offsets = offsets.drop("__bucket_rows")

    ranked = numbered.join(offsets, on=[*groups, tmp_bucket], how="inner")
    ranked = ranked.withColumn(rank_col, (F.col("__bucket_offset") + F.col("__rank_in_bucket")).cast("long"))
    return ranked.drop(tmp_bucket, "__rank_in_bucket", "__bucket_offset")


def hash_rank(
    df: DataFrame,
    group_cols: Sequence[str] | str | None,
    seed: int | str,
    key: str | Column,
    tie_col: str | Sequence[str],
    rank_col: str = "rank",
    count_col: str | None = None,
    bucket_bits: int = DEFAULT_HASH_BUCKET_BITS,
) -> DataFrame:
    """Rank rows within each group by h = hash(seed, key), ties by ``tie_col`` (one or several)."""
    h = "__h"
    hashed = df.withColumn(h, hash_int(seed, key))
    bucket = F.shiftright(F.col(h), HASH_BITS - bucket_bits)
    ties = [tie_col] if isinstance(tie_col, str) else list(tie_col)
    ranked = bucketed_rank(hashed, group_cols, [h, *ties], bucket, rank_col, count_col)
    return ranked.drop(h)


def group_sizes(df: DataFrame, group_cols: Sequence[str] | str, count_col: str = "n") -> DataFrame:
    """Row count per group (a partial and final hash aggregate)."""
    return df.groupBy(*_cols(group_cols)).agg(F.count(F.lit(1)).alias(count_col))


def value_rank(
    df: DataFrame,
    group_cols: Sequence[str] | str | None,
    order_col: str,
    tie_col: str | None = None,
    rank_col: str = "rank",
    count_col: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Rank within groups by a numeric column (ties by ``tie_col``).

    Buckets are ranges between approximate quantiles of the column, which are
    monotone in it; they balance the window partitions and do not change
    the ranks.
    """
    groups = _cols(group_cols)
    cut = [i / buckets for i in range(1, buckets)]
    v = F.col(order_col).cast("double")
    order = [order_col] + ([tie_col] if tie_col else [])
    if not groups:
        # One set of bucket edges: a literal array, so no join is needed to attach it.
        found = df.agg(F.percentile_approx(v, cut, 10000)).first()[0] or []
        edges = F.array(*[F.lit(float(e)) for e in found]).cast("array<double>")
        bucketed = df.withColumn("__vb", F.size(F.filter(edges, lambda e: e < v)))
        return bucketed_rank(bucketed, None, order, F.col("__vb"), rank_col, count_col).drop("__vb")
    edges = df.groupBy(*groups).agg(F.percentile_approx(v, cut, 10000).alias("__e"))
    joined = df.join(edges, on=groups, how="inner")
    joined = joined.withColumn("__vb", F.size(F.filter("__e", lambda e: e < v))).drop("__e")
    return bucketed_rank(joined, groups, order, F.col("__vb"), rank_col, count_col).drop("__vb")
