"""Written intermediate tables, streams of whole groups, and connected components."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.session import shared_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own in the shared folder and read it back.

    Later steps scan the files, so a lost executor costs a re-read and not a recomputation.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def map_groups(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], Iterator[pd.DataFrame]],
               schema: str, rows: int = 20_000) -> DataFrame:
    """Apply ``fn`` to frames that hold whole groups, sorted by ``keys``.

    Many small groups share a call, which a grouped map would not allow.  A
    frame has about ``rows`` rows, or one group if that is larger; callers keep
    their groups bounded.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in frames:
            if frame.empty:
                continue
            held.append(frame)
            n += len(frame)
            if n < rows:
                continue
            whole = pd.concat(held, ignore_index=True) if len(held) > 1 else frame.reset_index(drop=True)
            last = np.ones(len(whole), bool)
            for key in keys:
                last &= (whole[key] == whole[key].iloc[-1]).to_numpy()
            cut = int(np.argmax(last))
            if cut:
                yield from fn(whole.iloc[:cut].reset_index(drop=True))
            held = [whole.iloc[cut:]]
            n = len(whole) - cut
        if n:
            yield from fn(pd.concat(held, ignore_index=True))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of the nodes 0..n-1 over the links (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        for end in (a, b):
            np.minimum.at(label, before[end], low)
            np.minimum.at(label, end, low)
        while not np.array_equal(label, jumped := label[label]):
            label = jumped
        if np.array_equal(label, before):
            break
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]
    return label


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a long, b long).

    Returns (node, component) with the smallest node of each component, for all
    nodes that have a link.  Stars are alternately drawn to their smallest
    member from the larger and from the smaller neighbours; every round is one
    pass over at most as many links as before, and is written out, so no
    lineage builds up.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.union(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            break
        state = tuple(now)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct().toDF("node", "component"))
