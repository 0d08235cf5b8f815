"""Jaccard similarity join of texts on word shingles, by prefix filtering.

Shingles are put in one order, rare ones first.  Two similar sets share one of
their first few shingles, so only those are joined.  What meets there must also
pass filters on the sizes, on the positions, and on counts of the rest by hash
range.  Texts that are still in question form clusters; the whole sets of a
cluster are compared in blocks, each pair once.  Texts with equal sets are
represented by one of them, and links are kept as spanning trees, so a group of
copies never grows into all its pairs.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.llm.shingles import shingle_sets
from ecotable.llm.tables import components, local_components, map_groups, read_documents, saved

COUNTER_BITS = 22  # shingle counters: a fixed 4 MB table, whatever the corpus
BLOCK_BITS = 14
BINS = 64
TOKEN_BLOCK = 1024
CLUSTER_BLOCK = 512


def _least_shared(n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that sets of n and m must share to be similar."""
    return -(-percent * (n + m) // (100 + percent))


def shingle_ranks(docs: DataFrame, words: int) -> np.ndarray:
    """How frequent the shingles of each hash range are over all texts, on a scale of 0 to 255."""

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int32)
        held, n = [], 0
        for frame in frames:
            for _, found in shingle_sets(frame.column(0), words):
                held.append((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int32))
                n += len(found)
                if n > 2_000_000:
                    total += np.bincount(np.concatenate(held), minlength=len(total)).astype(np.int32)
                    held, n = [], 0
        if held:
            total += np.bincount(np.concatenate(held), minlength=len(total)).astype(np.int32)
        parts = total.reshape(-1, 1 << BLOCK_BITS)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array([zlib.compress(parts[i].tobytes(), 1) for i in some], pa.binary())],
                                         names=["block", "counts"])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, counts in zip(frame["block"], frame["counts"]):
                total[block] = total.get(block, 0) + np.frombuffer(zlib.decompress(counts), np.int32).astype(np.int64)
        scaled = [np.minimum(np.log2(1 + t) * 8, 255).astype(np.uint8).tobytes() for t in total.values()]
        yield pd.DataFrame({"block": list(total), "ranks": scaled})

    parts = docs.select("text").mapInArrow(count, "block int, counts binary").repartition("block").mapInPandas(add, "block int, ranks binary")
    ranks = np.zeros((1 << COUNTER_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    for row in parts.collect():  # at most 256 rows of 16 kB
        ranks[row["block"]] = np.frombuffer(row["ranks"], np.uint8)
    return ranks.ravel()


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per text: size and digest of its set, counts by hash range, and its rarest shingles."""
    ranks = docs.sparkSession.sparkContext.broadcast(shingle_ranks(docs, words))

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = ranks.value
        for frame in frames:
            sizes, digests, bins, prefixes = [], [], [], []
            for _, found in shingle_sets(frame.column(1), words):
                n = len(found)
                order = np.sort((rank[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8)))
                sizes.append(n)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                bins.append(np.minimum(np.bincount((found & np.uint64(BINS - 1)).astype(np.int64), minlength=BINS), 255).astype(np.uint8).tobytes())
                prefixes.append(order[:n + percent * -n // 100 + 1 if n else 0].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [frame.column(0), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), pa.array(bins, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["id", "n", "digest", "bins", "prefix"])

    return docs.select("id", "text").mapInArrow(run, "id long, n int, digest binary, bins binary, prefix array<long>")


def _in_blocks(df: DataFrame, size: str, most: int) -> DataFrame:
    """Deal groups of more than ``most`` rows into blocks, and copy each row to all pairs of blocks that hold its own."""
    df = df.withColumn("blocks", F.ceil(F.col(size) / most).cast("int")).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    df = df.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return df.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "other", size)


def _links(ids: np.ndarray, a: list[np.ndarray], b: list[np.ndarray]) -> pd.DataFrame:
    """A spanning tree, as links to the smallest id, of the texts at rows a and b."""
    known, node = np.unique(ids, return_inverse=True)
    low = local_components(len(known), node[np.concatenate(a)], node[np.concatenate(b)]) if a else np.arange(len(known))
    moved = np.flatnonzero(low != np.arange(len(known)))
    return pd.DataFrame({"a": known[moved], "b": known[low[moved]]})


def _meeting(percent: int):
    """Links between texts that share a rare shingle and pass all filters."""

    def run(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        token, low, high, ids = (frame[c].to_numpy() for c in ("token", "low", "high", "id"))
        n, place = frame["n"].to_numpy(np.int64), frame["place"].to_numpy(np.int64)
        bins = np.frombuffer(b"".join(frame["bins"]), np.uint8).reshape(-1, BINS).astype(np.int16)
        group = np.cumsum(np.append(True, (token[1:] != token[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        lefts, rights, held = [], [], 0
        live, lag = np.arange(len(ids)), 1
        while True:
            live = live[live + lag < len(ids)]
            live = live[group[live] == group[live + lag]]
            if not len(live):
                break
            a, b = live, live + lag
            need = _least_shared(n[a], n[b], percent)
            fits = (np.minimum(n[a], n[b]) * 100 >= percent * np.maximum(n[a], n[b])) & (np.minimum(n[a] - place[a], n[b] - place[b]) >= need)
            a, b, need = a[fits], b[fits], need[fits]
            fits = np.abs(bins[a] - bins[b]).sum(axis=1) <= n[a] + n[b] - 2 * need
            lefts.append(a[fits])
            rights.append(b[fits])
            held += int(fits.sum())
            if held > 2_000_000:  # a spanning tree says the same
                low_ = local_components(len(ids), np.concatenate(lefts), np.concatenate(rights))
                lefts, rights = [np.flatnonzero(low_ != np.arange(len(ids)))], [low_[low_ != np.arange(len(ids))]]
                held = len(lefts[0])
            lag += 1
        yield _links(ids, lefts, rights)

    return run


def _verified(words: int, percent: int):
    """Links between texts of a cluster whose whole sets are similar."""

    def pairs(sets: list[np.ndarray], own: np.ndarray, crossing: bool) -> Iterator[tuple[int, int]]:
        n = np.array([len(s) for s in sets])
        begin = np.cumsum(n) - n
        _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        root = np.arange(len(sets))
        mark = np.zeros(len(count), bool)
        order = np.argsort(n, kind="stable")
        for k, x in enumerate(order):
            other = order[:k]
            other = other[(n[other] * 100 >= percent * n[x]) & (root[other] != root[x])]
            if crossing:
                other = other[own[other] != own[x]]
            if not len(other):
                continue
            mark[token[begin[x]:begin[x] + n[x]]] = True
            size = n[other]
            first = np.cumsum(size) - size
            at = np.repeat(begin[other] - first, size) + np.arange(size.sum())
            shared = np.add.reduceat(mark[token[at]].astype(np.int64), first)
            mark[token[begin[x]:begin[x] + n[x]]] = False
            for y in other[shared >= _least_shared(size, n[x], percent)]:
                if root[x] != root[y]:
                    root[root == root[x]] = root[y]
                    yield x, y

    def run(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        ids, own = frame["id"].to_numpy(), frame["own"].to_numpy()
        sets = [s for _, s in shingle_sets(pa.array(frame["text"], pa.large_string()), words)]
        key = frame[["cluster", "low", "high"]].to_numpy()
        cuts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        links = [(ids[a + x], ids[a + y]) for a, b in zip(cuts, np.append(cuts[1:], len(ids)))
                 for x, y in pairs(sets[a:b], own[a:b], key[a][1] != key[a][2])]
        yield pd.DataFrame(links, columns=["a", "b"])

    return run


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts whose sets of word shingles have a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has a unique id (long) and a text (string).  Returns (id,
    n_shingles, component): the size of the set, and the smallest id that can
    be reached over links, the text itself included.  Texts with fewer words
    than a shingle have one, the whole sequence.  Null texts and texts without
    words have none and are linked with nothing.
    """
    all_ = saved(_summaries(docs, words, percent), "shingle-sets")
    first = saved(all_.where("n > 0").groupBy("digest").agg(F.min("id").alias("id")), "distinct-sets")
    rare = all_.select("id", "n", "prefix").join(first.select("id"), "id").select("id", "n", F.posexplode("prefix").alias("place", "token"))
    met = rare.groupBy("token").agg(F.count("*").alias("size")).where("size > 1")
    met = rare.join(met, "token").join(all_.select("id", "bins"), "id")
    near = components(map_groups(_in_blocks(met, "size", TOKEN_BLOCK), ["token", "low", "high"], _meeting(percent), "a long, b long"))

    near = saved(near.toDF("id", "cluster"), "clusters")
    sizes = near.groupBy("cluster").agg(F.count("*").alias("size"))
    held = _in_blocks(near.join(sizes, "cluster"), "size", CLUSTER_BLOCK).join(docs.select("id", "text").hint("merge"), "id")
    linked = components(map_groups(held, ["cluster", "low", "high"], _verified(words, percent), "a long, b long", 2000))

    group = first.join(linked.toDF("id", "component"), "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    return all_.select("id", "n", "digest").join(group, "digest", "left").select(
        "id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component"))


def ngram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    docs = read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text")
    return similar_texts(docs, words=3, percent=90).select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
