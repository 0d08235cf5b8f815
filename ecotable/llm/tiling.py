"""Passages of test items in texts by greedy string tiling.

Runs of words that a text shares with an item are found by rolling hashes and
marked from the longest to the shortest, so that no word counts twice.  The
share of the item that is covered does not depend on the order of the parts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.llm.rolling import batches, mix, text_bytes
from ecotable.llm.shingles import MARKS, word_hashes
from ecotable.llm.tables import read_documents

LEAST_MATCH = 5
COVERAGE = 0.8
BLOCK_BYTES = 32 << 20  # of items searched for in one pass
FILTER_BITS = 22


def greedy_tiles(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Tiles (place in one sequence, place in the other, length), given all places ``a`` and ``b`` where ``least`` words agree.

    The longest unmarked common run is taken first, the leftmost on a tie.
    """
    order = np.lexsort((a, b - a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, (b[1:] - a[1:] != b[:-1] - a[:-1]) | (a[1:] != a[:-1] + 1)))
    length = np.diff(np.append(first, len(a))) + least - 1
    queue = list(zip((-length).tolist(), a[first].tolist(), b[first].tolist()))
    heapq.heapify(queue)
    used_a, used_b, tiles = set(), set(), []
    while queue:
        n, i, j = heapq.heappop(queue)
        free = [k for k in range(-n) if i + k not in used_a and j + k not in used_b]
        if len(free) == -n:
            tiles.append((i, j, -n))
            used_a.update(range(i, i - n))
            used_b.update(range(j, j - n))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= least:
                    heapq.heappush(queue, (start - k, i + free[start], j + free[start]))
                start = k
    return tiles


class Items:
    """Word runs of all items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str], least: int):
        data, offsets = text_bytes(pa.array(texts, pa.large_string()))
        words, at = word_hashes(data, offsets, MARKS)
        self.ids, self.size = np.array(ids, np.int64), np.diff(at)
        run, own = runs(words, at, least)
        order = np.argsort(run, kind="stable")
        self.item, self.place = own[order], order - at[own[order]]
        self.run, self.first = np.unique(run[order], return_index=True)
        self.first = np.append(self.first, len(run))
        self.short = {}  # runs of the items with fewer words, by their number, with the items of each run
        for n in range(1, least):
            run, own = runs(words, at, n)
            whole = at[:-1][self.size == n]
            order = np.argsort(run[whole], kind="stable")
            if len(order):
                self.short[n] = run[whole][order], self.ids[own[whole]][order]
        self.maybe = np.zeros(1 << FILTER_BITS, bool)
        self.maybe[(self.run >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True


def runs(words: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``least`` words from each word on, and the text of that word; runs across texts never match."""
    n = max(len(words) - least + 1, 0)
    joined = np.zeros(n, np.uint64)
    for k in range(least):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + words[k:k + n]
    own = np.searchsorted(at, np.arange(n), "right") - 1
    inside = np.arange(n) + least <= at[own + 1]
    joined = np.append(np.where(inside, mix(joined), np.uint64(0)), np.zeros(len(words) - n, np.uint64))
    return joined, np.searchsorted(at, np.arange(len(words)), "right") - 1


def short_matches(items: Items, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Text, item, place in the text and length of each item of few words that a text holds, once for each pair."""
    for n, (known, ids) in items.short.items():
        run, text = runs(words, at, n)
        first, last = np.searchsorted(known, run), np.searchsorted(known, run, "right")
        hit = np.flatnonzero((last > first) & (run != 0))
        times = (last - first)[hit]
        item = ids[np.repeat(first[hit] - np.cumsum(times) + times, times) + np.arange(times.sum())]
        hit = np.repeat(hit, times)
        for k in np.unique(np.column_stack([text[hit], item]), axis=0, return_index=True)[1]:
            yield int(text[hit[k]]), int(item[k]), int(hit[k] - at[text[hit[k]]]), n


def covered_items(docs: DataFrame, items: DataFrame, least: int = LEAST_MATCH, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a text and an item of which the text covers at least ``coverage``.

    ``docs`` and ``items`` have an id (long) and a text (string).  Returns (id,
    item, coverage, tiles): the tiles as [word in the item, word in the text,
    length].  Words are compared without case and punctuation, in runs of at
    least ``least``; an item with fewer words must be there as a whole.  Items
    without words and null texts are in no pair.  Items are looked for in
    blocks of bounded size, each in one pass over the texts.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    out = None
    for block in range(max(blocks, 1)):
        own = items.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("id"), F.lit(max(blocks, 1))) == block)).select("id", "text").collect()
        shared = docs.sparkSession.sparkContext.broadcast(Items([r["id"] for r in own], [r["text"] for r in own], least))

        def run(frames: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pd.DataFrame]:
            items = shared.value
            for frame in frames:
                found = []
                ids = frame.column(0).to_numpy(zero_copy_only=False)
                data, offsets = text_bytes(frame.column(1))
                for a, b in batches(offsets, 2_000_000) if len(items.run) or items.short else ():
                    words, at = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], MARKS)
                    found += [(ids[a + doc], item, 1.0, [(0, place, n)]) for doc, item, place, n in short_matches(items, words, at)]
                    if not len(items.run):
                        continue
                    run, text = runs(words, at, least)
                    hit = np.flatnonzero(items.maybe[(run >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] & (run != 0))
                    known = np.minimum(np.searchsorted(items.run, run[hit]), len(items.run) - 1)
                    same = items.run[known] == run[hit]
                    hit, known = hit[same], known[same]
                    times = items.first[known + 1] - items.first[known]
                    hit, where = np.repeat(hit, times), np.repeat(items.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
                    order = np.lexsort((items.item[where], text[hit]))
                    hit, where = hit[order], where[order]
                    doc, item = text[hit], items.item[where]
                    cuts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1])))
                    for x, y in zip(cuts, np.append(cuts[1:], len(hit))) if len(hit) else ():
                        n, place = items.size[item[x]], items.place[where[x:y]]
                        touched = np.zeros(n + 1, np.int64)
                        starts = np.unique(place)
                        touched[starts] += 1
                        np.add.at(touched, starts + least, -1)
                        if np.count_nonzero(np.cumsum(touched)) < coverage * n:
                            continue  # all shared runs together are not enough
                        tiles = greedy_tiles(place, hit[x:y] - at[doc[x]], least)
                        if (share := sum(t[2] for t in tiles) / n) >= coverage:
                            found.append((ids[a + doc[x]], items.ids[item[x]], share, tiles))
                names = ["id", "item", "coverage", "tiles"]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names=names)

        part = docs.select("id", "text").mapInArrow(run, "id long, item long, coverage double, tiles array<array<int>>")
        out = part if out is None else out.union(part)
    return out


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in rearranged parts, with the item and how much of it is there."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    out = covered_items(read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"), items)
    return out.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "coverage", F.size("tiles").cast("long").alias("n_tiles"))
