"""Prefix tree of conversations: which openings are shared, by how many, and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening stand
together.  Within a block of the order, every opening finds the first and last
conversation that has it by two binary searches over range minima of the common
lengths of neighbours.  Blocks know how much they share with the next one, so
their counts only have to be added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecotable.llm.rolling import mix
from ecotable.llm.tables import saved

PIECES = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, first long, ends string"


class RangeMinima:
    """Minima of values[i:i + 2**k] for every i and k."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            half = 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def until(self, start: np.ndarray, least: np.ndarray, back: bool = False) -> np.ndarray:
        """End of the longest run from each ``start`` whose values are all ``least`` or more; ``back`` runs down from start - 1."""
        at = start.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 2**k
            place = at - step if back else at
            inside = (place >= 0) & (place < len(level))
            moves = inside & (level[np.where(inside, place, 0)] >= least) if len(level) else inside
            at = np.where(moves, at - step if back else at + step, at)
        return at

    def least(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Smallest of values[start:end]."""
        out = np.zeros(len(start), self.levels[0].dtype)
        width = np.log2(end - start).astype(np.int64)
        for k in np.unique(width):
            own = width == k
            out[own] = np.minimum(self.levels[k][start[own]], self.levels[k][end[own] - 2**k])
        return out


class Block:
    """Some conversations in sorted order; ``turns`` holds two numbers for each turn of each."""

    def __init__(self, ids: np.ndarray, turns: np.ndarray, words: np.ndarray, offsets: np.ndarray, before: int, after: int):
        self.ids, self.turns, self.words, self.offsets, self.before, self.after = ids, turns, words, offsets, before, after

    @staticmethod
    def read(batch: pa.RecordBatch) -> Block:
        lists, words = batch.column("turns"), batch.column("words")
        offsets = lists.offsets.to_numpy()
        turns = np.frombuffer(b"".join(lists.flatten().to_pylist()), np.uint64).reshape(-1, 2)
        return Block(batch.column("conv_id").to_numpy(), turns, words.flatten().to_numpy(), (offsets - offsets[0]).astype(np.int64),
                     batch.column("before")[0].as_py(), batch.column("after")[0].as_py())

    def shared_with(self, other: Block) -> int:
        """Turns that the last conversation here and the first one there have in common."""
        a, b = self.turns[self.offsets[-2]:], other.turns[:other.offsets[1]]
        n = min(len(a), len(b))
        return int(np.append((a[:n] == b[:n]).all(axis=1), False).argmin())

    def _common(self, length: np.ndarray) -> np.ndarray:
        """Turns in common with the conversation before, for each but the first."""
        n = np.minimum(length[1:], length[:-1])
        row, at = np.repeat(np.arange(len(n)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        differs = (self.turns[self.offsets[row] + at] != self.turns[self.offsets[row + 1] + at]).any(axis=1)
        out = n.copy()
        np.minimum.at(out, row[differs], at[differs])
        return out

    def _names(self, length: np.ndarray) -> np.ndarray:
        """A name for every opening of every conversation; that of no turns comes first."""
        out = np.zeros((len(self.turns) + len(length), 2), np.uint64)
        start, step = self.offsets[:-1] + np.arange(len(length)), np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93], np.uint64)
        for depth in range(int(length.max())):
            row = np.flatnonzero(length > depth)
            out[start[row] + depth + 1] = mix((out[start[row] + depth] + np.uint64(1)) * step ^ self.turns[self.offsets[row] + depth])
        return out

    def pieces(self) -> pa.RecordBatch:
        """What this block adds to each opening that occurs in it."""
        rows, length = len(self.ids), np.diff(self.offsets)
        shared = np.concatenate([[self.before], self._common(length), [self.after]])
        minima = RangeMinima(shared[1:-1])
        known = np.append(-1, shared[1:-1])  # what this block has listed before each row
        count = length - known
        row = np.repeat(np.arange(rows), count)
        first = np.cumsum(count) - count
        depth = np.arange(len(row)) - first[row] + known[row] + 1
        end = minima.until(row, depth) + 1
        n = end - row

        up_to = np.append(0, np.cumsum(self.words))
        start, total = up_to[self.offsets[:-1]], np.diff(up_to[self.offsets])

        def opening(at: np.ndarray, turns: np.ndarray) -> np.ndarray:
            return up_to[self.offsets[at] + np.maximum(turns, 0)] - start[at]

        def summed(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
            sums = np.append(0, np.cumsum(values))
            return sums[end] - sums[begin]

        all_rows = np.arange(rows)
        once = summed(total - opening(all_rows, shared[:-1]), row + 1) + total[row] - opening(row, np.maximum(depth - 1, shared[row]))
        saved_tokens = summed(total, row) - n * opening(row, depth - 1) - once
        leaves = summed((shared[1:] < length).astype(np.int64), row)

        children = ((depth > shared[row]) & (depth < length[row])).astype(np.int64)
        branch = np.flatnonzero((length > shared[:-1]) & (shared[:-1] >= 0))
        left = minima.until(branch, shared[branch], back=True)
        np.add.at(children, first[left] + shared[branch] - known[left] - 1, 1)

        texts = self.ids.astype(str)
        same = np.append(np.flatnonzero((shared[1:-1] != length[1:]) | (length[1:] != length[:-1])) + 1, rows)
        ending = depth == length[row]
        ends = [",".join(texts[a:same[np.searchsorted(same, a, "right")]]) if e else None for a, e in zip(row, ending)]

        names = self._names(length)
        at = self.offsets[row] + row + depth
        return pa.RecordBatch.from_arrays([
            _binary(names[at]), _binary(names[np.where(depth > 0, at - 1, at)]), pa.array(depth), pa.array(RangeMinima(self.ids).least(row, end)), pa.array(n), pa.array(children),
            pa.array(leaves), pa.array(saved_tokens), pa.array(self.ids[row]), pa.array(ends, pa.string())],
            names=["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "first", "ends"])


def _binary(names: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(names), [None, pa.py_buffer(np.arange(0, 16 * len(names) + 1, 16, np.int32)), pa.py_buffer(np.ascontiguousarray(names))])


def _pieces(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of all blocks; the rows are sorted by part and turns."""
    held, part = None, None
    for frame in frames:
        parts = frame.column("part").to_numpy()
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(parts)) + 1, [len(parts)]])
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            block = Block.read(frame.slice(a, b - a))
            if held is not None:
                if parts[a] == part:
                    held.after = block.before = held.shared_with(block)
                yield held.pieces()
            held, part = block, parts[a]
    if held is not None:
        yield held.pieces()


def _ends(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ``ends`` of each node; the rows are sorted by node and first."""
    node, digest = None, None
    for frame in frames:
        done: list[tuple[bytes, str]] = []
        for name, ends in zip(frame.column(0).to_pylist(), frame.column(1).to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(ends.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def sorted_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations as arrays of turn digests, in ranges of their order, with the turns that each range shares with its neighbours."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    one = F.struct("turn", role.alias("role"), text.alias("text"))
    order = F.row_number().over(Window.partitionBy("conv_id").orderBy(one))
    listed = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", order.alias("at"), digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    paths = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "digest", "words"))).alias("t"))
    paths = paths.select("conv_id", F.col("t.digest").alias("turns"), F.col("t.words").alias("words"))
    bare = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(paths, "conv_id", "left_anti")
    paths = paths.union(bare.select("conv_id", F.array().cast("array<binary>"), F.array().cast("array<bigint>")))
    ranged = saved(paths.repartitionByRange("turns", "conv_id").withColumn("part", F.spark_partition_id()), "conversation-paths")
    by_part = Window.orderBy("part")  # one row for each range
    edges = ranged.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))

    def shared(a, b):
        different = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
        return F.when(a.isNull() | b.isNull(), -1).when(different == 0, F.size(a)).otherwise(different - 1).cast("long")

    edges = edges.select("part", "low", "high", F.lag("high").over(by_part).alias("last"), F.lead("low").over(by_part).alias("next"))
    return ranged.join(edges.select("part", shared(F.col("last"), F.col("low")).alias("before"), shared(F.col("high"), F.col("next")).alias("after")), "part")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening (the first d turns, d = 0 included) of the conversations.

    ``turns`` has conv_id long, turn (anything that sorts), role and text;
    other columns are ignored, as are rows without conv_id.  Turns are sorted by
    turn (null first), then role and text; null role or text is empty.
    ``conversations`` (conv_id) may name some that have no turns.  An opening is
    named by the smallest conv_id that has it and its depth.  Returns conv_id,
    depth, parent_conv_id, n_convs (conversations with this opening),
    n_children, n_leaves (openings below or here that none continues),
    saved_tokens (words that need not be read again in this subtree if every
    opening is read once) and ends_sha256 (digest of the ids of the
    conversations that end here, in order, joined by commas).  Without
    conversations, no rows.  A task holds the digests of whole conversations,
    16 bytes a turn, never their texts.
    """
    paths = sorted_paths(turns, turns if conversations is None else conversations)
    pieces = saved(paths.repartition("part").sortWithinPartitions("part", "turns", "conv_id").mapInArrow(_pieces, PIECES), "conversation-pieces")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = saved(pieces.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in sums]), "conversation-nodes")
    ends = pieces.where("ends is not null").select("node", "ends", "first").repartition("node").sortWithinPartitions("node", "first")
    ends = ends.select("node", "ends").mapInArrow(_ends, "node binary, ends_sha256 string")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("depth").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(ends, "node", "left").withColumn("above", F.col("depth") - 1).join(parents, ["parent", "above"], "left")
    return named.select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
