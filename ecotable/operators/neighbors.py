"""Exact k-nearest-neighbour join in two passes over blocks of rows.

Donors are cut into cells of about equal size along the direction in which they
vary most.  Each query first meets its own cell, whose k-th distance bounds the
final one.  It then meets every cell within that bound: along one direction, no
distance is longer than in full.  Large cells are compared block by block, so a
task holds a few thousand rows whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecotable.operators.text import top_k_per_group
from ecotable.session import ensure_checkpoint_dir

CELL_ROWS = 4096  # donors in a cell, and most donors that are compared at once
MOST_QUERIES = 16384  # queries that meet a block of donors in one task
STEP = 256  # queries whose distances are held at once


def euclidean(a: Column, b: Column) -> Column:
    """Euclidean distance between two equal-length double arrays."""
    sq = F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, v: acc + v)
    return F.sqrt(sq)


def _main_direction(d: DataFrame, features: str) -> np.ndarray:
    """The unit vector along which the donors vary most; only sums of products reach the driver."""
    p = d.select(F.size(features)).first()[0]
    cols = [F.col(features)[i] for i in range(p)]
    row = d.agg(F.count(F.lit(1)), *[F.sum(c) for c in cols], *[F.sum(cols[i] * cols[j]) for i in range(p) for j in range(i, p)]).first()
    n, sums = row[0], np.array([v or 0.0 for v in row[1:]], float)
    cov, upper = np.zeros((p, p)), np.triu_indices(p)
    cov[upper] = sums[p:] / n - np.outer(sums[:p], sums[:p])[upper] / n**2
    return np.linalg.eigh(cov, UPLO="U")[1][:, -1]


def _near(frame: pd.DataFrame, k: int, exclude_self: bool) -> pd.DataFrame:
    """The ``k`` nearest donors of a frame for each of its queries, no farther than the query's reach."""
    is_donor, ids, x = frame["donor"].to_numpy(), frame["id"].to_numpy(), np.stack(frame["v"].to_list())
    given, given_ids, size = x[is_donor], ids[is_donor], (x[is_donor] ** 2).sum(axis=1)
    rows, row_ids, reach = x[~is_donor], ids[~is_donor], frame["reach"].to_numpy()[~is_donor]
    out = [pd.DataFrame({"query_id": row_ids[:0], "neighbour_id": given_ids[:0], "distance": reach[:0], "place": np.zeros(0, int)})]
    for first in range(0, len(rows) if len(given) else 0, STEP):
        part, part_ids = rows[first:first + STEP], row_ids[first:first + STEP]
        own = (part**2).sum(axis=1)
        square = own[:, None] - 2 * part @ given.T + size
        slack = 1e-11 * (own + size.max())  # more than the rounding of these squares
        if exclude_self:
            square[part_ids[:, None] == given_ids] = np.inf
        limit = reach[first:first + STEP] ** 2 + slack
        many = np.flatnonzero((square <= limit[:, None]).sum(axis=1) > 4 * k)
        if len(many):
            limit[many] = np.minimum(limit[many], np.partition(square[many], k - 1, axis=1)[:, k - 1] + 2 * slack[many])
        row, col = np.nonzero((square <= limit[:, None]) & (square < np.inf))
        total = np.zeros(len(row))
        for c in range(x.shape[1]):  # summed in the order of the features, as in ``euclidean``
            total += (part[row, c] - given[col, c]) ** 2
        order = np.lexsort((given_ids[col], total, row))
        row, col, total = row[order], col[order], total[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        out.append(pd.DataFrame({"query_id": part_ids[row], "neighbour_id": given_ids[col], "distance": np.sqrt(total), "place": place + 1})[kept])
    return pd.concat(out)


def knn_join(queries: DataFrame, donors: DataFrame, query_id: str, donor_id: str, features: str, k: int, exclude_self: bool = False) -> DataFrame:
    """The ``k`` nearest donors of each query: ``query_id, neighbour_id, distance, neighbour_rank``.

    ``features`` names an array<double> column present in both tables.
    Ties in distance go to the smaller donor id.  With ``exclude_self`` a
    donor whose id equals the query id is skipped (the same table on both
    sides).
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    d = donors.select(F.col(donor_id).alias("id"), F.col(features).alias("v")).checkpoint()
    n_donors = d.count()
    if n_donors == 0:
        return spark.createDataFrame([], "query_id long, neighbour_id long, distance double, neighbour_rank int")
    along = sum((F.col("v")[i] * float(u) for i, u in enumerate(_main_direction(d, "v"))), F.lit(0.0))
    cells = -(-n_donors // CELL_ROWS)
    d = d.select("id", "v", along.alias("at"), F.lit(0.0).alias("reach"))
    lowest, found = d.agg(F.min("at"), F.percentile_approx("at", [i / cells for i in range(1, cells)] or [0.5], 10000)).first()
    edges = np.unique([e for e in found if e > lowest]) if cells > 1 else np.zeros(0)
    ids = d.schema["id"].dataType.simpleString()

    def placed(part: DataFrame) -> DataFrame:
        """A row for each cell within reach."""
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                low, high = (np.searchsorted(edges, frame["at"] + sign * frame["reach"] * (1 + 1e-9), "right") for sign in (-1, 1))
                for first in range(0, len(frame), STEP):
                    n = (high - low + 1)[first:first + STEP]
                    row = np.repeat(np.arange(first, first + len(n)), n)
                    yield frame.iloc[row][["id", "v", "reach"]].assign(cell=low[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n))
        return part.mapInPandas(run, f"id {ids}, v array<double>, reach double, cell long")

    d = placed(d).checkpoint()

    def compared(part: DataFrame, reach: Column) -> DataFrame:
        """Every block of a cell's donors meets every block of the queries that reach it."""
        q = placed(part).withColumn("reach", reach)
        blocks = d.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).cast("int").alias("a")).join(
            q.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / MOST_QUERIES).cast("int").alias("b")), "cell")

        def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
            return rows.join(F.broadcast(blocks), "cell").select(
                "cell", F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
                "id", "v", "reach", F.lit(own == "a").alias("donor"))

        return dealt(d, "a", "b").unionByName(dealt(q, "b", "a")).groupBy("cell", "a", "b").applyInPandas(
            lambda frame: _near(frame, k, exclude_self), f"query_id {ids}, neighbour_id {ids}, distance double, place long")

    rows = queries.select(F.col(query_id).alias("id"), F.col(features).alias("v"))
    unknown = F.exists("v", lambda c: c.isNull())
    q = rows.where(~unknown).select("id", "v", along.alias("at")).checkpoint()
    every = F.lit(float("inf"))
    bounds = compared(q.withColumn("reach", F.lit(0.0)), every).where(F.col("place") == k).groupBy(F.col("query_id").alias("id")).agg(F.min("distance").alias("reach"))
    pairs = compared(q.join(bounds, "id", "left").withColumn("reach", F.coalesce("reach", every)).checkpoint(), F.col("reach")).drop("place")
    # Without all its features a query is equally far from all donors: the smallest ids come first.
    firsts = d.select(F.col("id").alias("neighbour_id")).orderBy("neighbour_id").limit(k + 1)
    lost = rows.where(unknown).select(F.col("id").alias("query_id")).crossJoin(F.broadcast(firsts)).withColumn("distance", F.lit(None).cast("double"))
    if exclude_self:
        lost = lost.where("query_id <> neighbour_id")
    return top_k_per_group(pairs.unionByName(lost), ["query_id"], [F.asc("distance"), F.asc("neighbour_id")], k, "neighbour_rank")
