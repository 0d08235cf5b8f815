"""Passages of a fixed byte length that occur more than once in a corpus.

Every window of ``length`` bytes belongs to the smallest hash among its short
grams, so equal windows meet under one key wherever they stand.  Neighbouring
windows with the same key form a segment.  Keys with one segment are settled,
unless their gram starts there more than once, as in periodic text; segments
that occur as a whole more than once are settled too.  The distinct segments of
the other keys are sorted in shards by induced suffix sorting, and the prefix
shared with the neighbour in order says which windows repeat.  Long segments are
cut; of a long periodic run, two periods stand for all its windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecotable.llm.rolling import BYTE_CODES, batches, gram_hashes, sliding_min, span_hashes, text_bytes
from ecotable.llm.suffix import common_prefixes, suffix_array
from ecotable.llm.tables import map_groups, read_documents, saved

GRAM = 32
BATCH_BYTES = 2_000_000
SHARD_ROWS = 4_000  # sorted at once; a suffix array takes some fifty times the memory of its text
LONG_SEGMENT = 4  # in window lengths; segments of more windows are cut
SEPARATOR = b"\xff"  # no byte of UTF-8


def _cut_long(data: np.ndarray, first: int, last: int, length: int) -> Iterator[tuple[int, int, bool]]:
    """Parts of the windows first..last, and whether all windows of a part are known to repeat in a part before it.

    Cuts depend on the bytes of the segment alone, so equal segments are cut alike.
    """
    todo = [(first, last)]
    while todo:
        a, b = todo.pop()
        if b - a <= LONG_SEGMENT * length:
            if a < b:
                yield a, b, False
            continue
        middle = (a + b) // 2
        period = data[middle + 1:middle + 2 * length].tobytes().find(data[middle:middle + length].tobytes()) + 1
        if period:
            text = data[a:b + length - 1]
            breaks = np.flatnonzero(text[period:] != text[:-period]) + a
            at = np.searchsorted(breaks, middle)
            low = int(breaks[at - 1]) + 1 if at else a
            high = int(breaks[at]) + period - length + 1 if at < len(breaks) else b
            if high - low > 2 * period:
                yield low, low + 2 * period, False
                yield low + 2 * period, high, True
                todo += [(a, low), (high, b)]
                continue
        todo += [(a, middle), (middle, b)]


def _segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, key and content hash of each segment, whether its key starts there more than once, and whether it is settled."""
    size = min(GRAM, length)
    if len(data) < length:
        return tuple(np.zeros(0, d) for d in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool, bool))
    grams, reach = gram_hashes(data, size), length - size + 1
    key = sliding_min(grams, reach)
    sizes = np.diff(offsets)
    windows = np.maximum(sizes - length + 1, 0)
    new = np.zeros(len(key) + 1, bool)
    new[1:-1] = key[1:] != key[:-1]
    whole = windows > 0
    first, last = offsets[:-1][whole], (offsets[:-1] + windows)[whole]
    inside = np.zeros(len(key) + 1, np.int8)
    inside[first] += 1
    inside[last] -= 1
    new[first] = new[last] = True
    cut = np.flatnonzero(new)
    inside = np.cumsum(inside)[cut] > 0
    end = np.append(cut[1:], len(key))[inside]
    start = cut[inside]
    settled = np.zeros(len(start), bool)
    long = end - start > LONG_SEGMENT * length
    if long.any():
        parts = np.array([p for a, b in zip(start[long].tolist(), end[long].tolist()) for p in _cut_long(data, a, b, length)])
        start, end, settled = (np.append(x[~long], y) for x, y in ((start, parts[:, 0]), (end, parts[:, 1]), (settled, parts[:, 2] == 1)))
    text = np.searchsorted(offsets, start, "right") - 1
    content = span_hashes(BYTE_CODES[data], start, end + length - 1)
    return text, start - offsets[text], end - start, key[start], content, _several(grams, key, reach, start, end), settled


def _several(grams: np.ndarray, key: np.ndarray, reach: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the key of the windows start..end, each of ``reach`` grams, is the hash of more than one gram in them."""
    largest = ~sliding_min(np.pad(~key, reach - 1, constant_values=~np.uint64(0)), reach)
    smallest = np.flatnonzero(grams == largest)  # those that are the key of any window
    first, last = np.searchsorted(smallest, start), np.searchsorted(smallest, end + reach - 1)
    count = last - first
    row = np.repeat(np.arange(len(start)), count)
    at = smallest[np.arange(len(row)) + (first - np.cumsum(count) + count)[row]]
    return np.bincount(row[grams[at] == key[start][row]], minlength=len(start)) > 1


def _all_segments(docs: DataFrame, length: int) -> DataFrame:
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            ids = frame.column(0).to_numpy(zero_copy_only=False)
            data, offsets = text_bytes(frame.column(1))
            for a, b in batches(offsets, BATCH_BYTES):
                text, first, n, key, content, several, settled = _segments(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64), mask=settled)] + [
                        pa.array(x) for x in (content.view(np.int64), n.astype(np.int32), ids[a:b][text], first.astype(np.int32), several)],
                    names=["key", "content", "n", "id", "first", "several"])

    return docs.mapInArrow(run, "key long, content long, n int, id long, first int, several boolean")


def _repeats_in_shard(length: int):
    def run(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        text = np.frombuffer(SEPARATOR.join(frame["bytes"]), np.uint8)
        n = frame["n"].to_numpy(np.int64)
        size = n + length  # one separator follows
        begin = np.cumsum(size) - size
        before, shared = common_prefixes(text, suffix_array(text))
        hit = np.flatnonzero(shared >= length)
        again = np.zeros(len(text) + 1, np.int8)
        again[hit] = again[before[hit]] = 1
        row = np.repeat(np.arange(len(n)), size)[:len(text)]
        again[:-1][np.arange(len(text)) - begin[row] >= n[row]] = 0
        edge = np.diff(again, prepend=np.int8(0))
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = row[start]
        out = pd.DataFrame({"id": frame["id"].to_numpy()[row], "first": frame["first"].to_numpy()[row] + start - begin[row],
                            "n": end - start})
        yield out[frame["copies"].to_numpy()[row] == 1]

    return run


def _cut_out(length: int, hot: bool):
    """Bytes of the listed segments of each text; for keys too frequent for a shard, a hash of each single window."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for text, segments in zip(frame["text"], frame["segments"]):
                data = text.encode()
                for s in segments:
                    if not hot:
                        out.append((s["key"], s["copies"], s["id"], s["first"], s["n"], data[s["first"]:s["first"] + s["n"] + length - 1]))
                        continue
                    for i in range(s["first"], s["first"] + s["n"]):
                        out.append((s["copies"], s["id"], i, 1, hashlib.blake2b(data[i:i + length], digest_size=16).digest()))
            yield pd.DataFrame(out, columns=["key", "copies", "id", "first", "n", "bytes"] if not hot else ["copies", "id", "first", "n", "bytes"])

    return run


def repeated_windows(docs: DataFrame, length: int = 200, hot: int = 16_384) -> DataFrame:
    """Runs of windows of ``length`` bytes that also start anywhere else in ``docs`` (id long, text string).

    Returns (id, first, n): n windows from byte ``first`` on.  Runs of one text
    may touch but do not overlap.  Texts shorter than ``length`` and null texts
    have none.  Keys with more than ``hot`` distinct segments are settled by
    counting their single windows, so no task has to hold them.
    """
    written = saved(_all_segments(docs, length), "segments")
    segments, settled = written.where("key is not null"), written.where("key is null").select("id", "first", "n")
    distinct = segments.groupBy("key", "content", "n").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "first")).alias("at"), F.max("several").alias("several"))
    per_key = distinct.groupBy("key").agg(F.sum("copies").alias("total"), F.count("*").alias("distinct"), F.max("several").alias("several"))
    per_key = per_key.where("total > 1 or several").select("key", "distinct")
    shared = saved(distinct.join(per_key, "key").select("key", "content", "n", "copies", "at.*", "distinct"), "shared-segments")
    copied = segments.join(shared.where("copies > 1").select("key", "content", "n"), ["key", "content", "n"]).select("id", "first", "n")

    listed = shared.where("distinct > 1 or copies = 1").groupBy("id", (F.col("distinct") > hot).alias("hot")).agg(
        F.collect_list(F.struct("key", F.col("copies").cast("long").alias("copies"), "id", "first", "n")).alias("segments"))
    listed = docs.where("text is not null").join(listed, "id").select("text", "segments", "hot")
    cut = listed.where("not hot").mapInPandas(_cut_out(length, False), "key long, copies long, id long, first int, n int, bytes binary")
    sorted_ = map_groups(cut, ["key"], _repeats_in_shard(length), "id long, first int, n int", SHARD_ROWS)
    single = saved(listed.where("hot").mapInPandas(_cut_out(length, True), "copies long, id long, first int, n int, bytes binary"), "windows")
    counted = single.join(single.groupBy("bytes").agg(F.count("*").alias("times")).where("times > 1"), "bytes")
    return settled.union(copied).union(sorted_).union(counted.where("copies = 1").select("id", "first", "n"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Each text of ``docs`` (id long, text string, any other columns) without the bytes of any repeated window.

    In place of ``text`` come n_bytes, spans and kept: the size before, the
    maximal removed byte runs as [start, end) pairs, and the remaining bytes put
    together.  A null text counts as empty.  Ids are expected to be unique.
    """
    new = [T.StructField("n_bytes", T.LongType()), T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))), T.StructField("kept", T.BinaryType())]
    docs = docs.drop(*[f.name for f in new])
    runs = repeated_windows(docs.select("id", "text"), length).groupBy("id").agg(F.collect_list(F.struct("first", "n")).alias("__runs"))
    others = [f for f in docs.schema.fields if f.name != "text"]

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            sizes, removed, kept = [], [], []
            for text, found in zip(frame.column(len(others)).to_pylist(), frame.column(len(others) + 1).to_pylist()):
                data = (text or "").encode()
                spans: list[list[int]] = []
                for first, n in sorted((r["first"], r["n"]) for r in found or ()):
                    end = first + n + length - 1
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], end)
                    else:
                        spans.append([first, end])
                edges = [0, *(x for s in spans for x in s), len(data)]
                sizes.append(len(data))
                removed.append(spans)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [*frame.columns[:len(others)], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())],
                names=[f.name for f in others + new])

    return docs.join(runs, "id", "left").select(*[f.name for f in others], "text", "__runs").mapInArrow(run, T.StructType(others + new))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, removed bytes and removed runs of every document, with a digest of what remains."""
    out = without_repeats(read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return out.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
