"""Groups of nearly equal vectors.

Spherical k-means assigns vectors to cells.  A vector can only be close to
members of cells whose radius it comes near enough to, so it is compared with
those, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.llm.tables import components, local_components, map_groups, saved

SAMPLE = 20_000  # expected number of vectors that the cells are fitted on
CELL_ROWS = 1024
MOST_CELLS = 512  # larger cells are compared in more blocks
BLOCK = 2048


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_cells(x: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Centres of ``k`` cells of the unit vectors ``x`` by spherical k-means."""
    centres = x[np.random.default_rng(1).permutation(len(x))[:k]]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(axis=1)
        total = np.zeros_like(centres)
        np.add.at(total, own, x)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(norm > 0, total / np.maximum(norm, 1e-12), centres)
    return centres


def _compared(cosine: float):
    def run(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        key = frame[["label", "width", "cell", "members", "guests"]].to_numpy()
        cuts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        for a, b in zip(cuts, np.append(cuts[1:], len(frame))):
            part = frame.iloc[a:b]
            member = part["member"].to_numpy()
            if member.all() or not member.any():
                continue
            ids, x = part["id"].to_numpy(), _unit(part["vector"])
            known, node = np.unique(ids, return_inverse=True)
            guest, host = np.nonzero(x[~member] @ x[member].T >= cosine)
            guest, host = node[~member][guest], node[member][host]
            guest, host = guest[guest != host], host[guest != host]
            low = local_components(len(known), guest, host)
            count = np.bincount(guest, minlength=len(known))
            linked = np.flatnonzero((count > 0) | (low != np.arange(len(known))))
            yield pd.DataFrame({"id": known[linked], "n": count[linked], "low": known[low[linked]]})

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``cosine``.

    ``vectors`` has a unique id (long), a label (int) and a vector
    (array<float>).  Returns (id, n_links, component): the number of other
    vectors linked directly and the smallest id that can be reached, the
    vector itself included.  Nothing is linked with a vector that is null,
    empty or zero, holds a null or a number that is not finite, or has no
    label, nor are vectors of different length.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    good = vectors.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0)).select(
        "id", "label", F.size("vector").alias("width"), "vector")
    sizes = good.groupBy("width", "label").count().groupBy("width").agg(F.sum("count").alias("rows"), F.max("count").alias("most")).collect()

    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("cells")), 1) / F.lit(float(1 << 63))
    centres = {}
    for size in sizes:  # one row for each length of vectors
        k = min(-(-size["most"] // CELL_ROWS), MOST_CELLS)
        sample = good.where((F.col("width") == size["width"]) & ((draw < SAMPLE / size["rows"]) | (F.lit(size["rows"]) <= k))).select("vector").toPandas()
        centres[size["width"]] = fit_cells(_unit(sample["vector"]), k) if len(sample) else np.eye(1, size["width"])
    shared = good.sparkSession.sparkContext.broadcast(centres)

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby("width"):
                angle = np.arccos(np.clip(_unit(part["vector"]) @ shared.value[width].T, -1, 1))
                yield part.assign(cell=angle.argmin(axis=1).astype(np.int32), angle=angle.min(axis=1))

    homes = saved(good.mapInPandas(assign, "id long, label int, width int, vector array<float>, cell int, angle double"), "cells")
    radius = {(r["width"], r["cell"]): r["radius"] for r in homes.groupBy("width", "cell").agg(F.max("angle").alias("radius")).collect()}
    reach = float(np.arccos(cosine)) + 1e-6

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby("width"):
                angle = np.arccos(np.clip(_unit(part["vector"]) @ shared.value[width].T, -1, 1))
                near = angle <= np.array([radius.get((width, c), -np.inf) for c in range(angle.shape[1])]) + reach
                yield part[["id", "label", "width", "vector"]].assign(cells=[np.flatnonzero(row).astype(np.int32) for row in near])

    place = ["label", "width", "cell"]
    guests = homes.select("id", "label", "width", "vector").mapInPandas(visit, "id long, label int, width int, vector array<float>, cells array<int>")
    guests = saved(guests, "visits").select("id", "label", "width", "vector", F.explode("cells").alias("cell"))
    blocks = lambda df, name: df.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    dealt = blocks(homes, "member_blocks").join(blocks(guests, "guest_blocks"), place)
    own = lambda name: F.pmod(F.xxhash64("id"), F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    columns = [*place, "members", "guests", "member", "id", "vector"]
    members = homes.join(dealt, place).withColumn("members", own("member_blocks")).withColumn("guests", every("guest_blocks"))
    guests = guests.join(dealt, place).withColumn("guests", own("guest_blocks")).withColumn("members", every("member_blocks"))
    both = members.withColumn("member", F.lit(True)).select(columns).union(guests.withColumn("member", F.lit(False)).select(columns))
    links = saved(map_groups(both, [*place, "members", "guests"], _compared(cosine), "id long, n long, low long"), "links")

    count = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    group = components(links.select(F.col("id").alias("a"), F.col("low").alias("b"))).toDF("id", "component")
    return vectors.select("id").join(count, "id", "left").join(group, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component", "id").alias("component"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among the embeddings of each label; the first of a group is kept."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return similar_vectors(vectors).select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
