"""Byte-level byte-pair encoding of a corpus, and back.

The distinct words of a task's texts are encoded together.  An index from each
pair of neighbouring tokens to its places in the words lets every merge be
applied in rank order to all words at once; only the pairs next to a merge are
looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ecotable.llm.tables import read_documents

#: Splits a text before encoding, as this vocabulary expects.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
MOST_WORDS = 400_000  # kept per task, then started anew
ROWS_OUT = 500  # in each frame that goes back to Spark
NONE = np.int64(1 << 40)


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes lists of words with the merges that ``ranks`` implies."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        pairs = sorted((ranks[t[:i]] * self.width + ranks[t[i:]], r) for t, r in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.keys, self.merged = (np.array(x, np.int64) for x in zip(*pairs))

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def encode(self, words: list[bytes], one_by_one: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the offsets of each word.

        A merge may open a pair of lower rank, which would have gone before the
        other merges of its word.  Such words are encoded again ``one_by_one``.
        """
        size = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words)), size + 1)  # a stop follows each word
        token = np.full(len(word), -1, np.int64)
        token[np.arange(size.sum()) + np.repeat(np.arange(len(words)), size)] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, len(word) + 1), np.arange(-1, len(word) - 1)
        pair = np.full(len(word), NONE)
        if len(word):
            pair[:-1] = self._lookup(token[:-1], token[1:])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []
        again = np.zeros(len(words), bool)

        def add(places: np.ndarray) -> None:
            places = places[pair[places] != NONE]
            if not len(places):
                return
            places = places[np.argsort(pair[places], kind="stable")]
            rank = pair[places]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for r, part in zip(rank[np.append(0, cuts)].tolist(), np.split(places, cuts) if len(cuts) else [places]):
                if r in index:
                    index[r].append(part)
                else:
                    index[r] = [part]
                    heapq.heappush(queue, r)

        add(np.arange(len(word)))
        while queue:
            rank = heapq.heappop(queue)
            held = index.pop(rank)
            at = np.unique(np.concatenate(held))
            at = at[pair[at] == rank]
            if not len(at):
                continue
            if one_by_one:
                first = np.append(True, word[at[1:]] != word[at[:-1]])
                rest, at = at[~first], at[first]
            elif len(at) > 1:  # of overlapping places every second one stays, from the left
                follows = np.append(False, after[at[:-1]] == at[1:])
                if follows.any():
                    start = np.maximum.accumulate(np.where(follows, 0, np.arange(len(at))))
                    at = at[(np.arange(len(at)) - start) % 2 == 0]
            gone = after[at]
            token[at], token[gone], pair[gone] = rank, -2, NONE
            after[at] = after[gone]
            before[after[at]] = at  # a stop always follows
            left = before[at]
            near = np.concatenate([at, left[left >= 0]])
            pair[near] = self._lookup(token[near], token[after[near]])
            if one_by_one:
                near = np.concatenate([near, rest])
            else:
                again[word[near[pair[near] < rank]]] = True
            add(near)
        kept = token >= 0
        ids, offsets = token[kept], np.append(0, np.cumsum(np.bincount(word[kept], minlength=len(words))))
        if again.any():
            odd = np.flatnonzero(again)
            new, at = self.encode([words[i] for i in odd], True)
            parts = np.split(ids, offsets[1:-1])
            for k, i in enumerate(odd):
                parts[i] = new[at[k]:at[k + 1]]
            ids, offsets = np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))
        return ids, offsets


def _encode(frames: Iterator[pa.RecordBatch], ranks: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Frames of (id, text) as smaller frames of (id, tokens)."""
    replay, split = MergeReplay(ranks), regex.compile(SPLIT_PATTERN).findall
    numbers, packed = defaultdict(count().__next__), []  # each word has a number, and there its tokens
    for frame in frames:
        if len(packed) > MOST_WORDS:
            numbers, packed = defaultdict(count().__next__), []
        # Numbers take a fraction of the memory of the words themselves.
        texts = [array("I", map(numbers.__getitem__, split(t.as_py() or ""))) for t in frame.column(1)]
        new = []
        for word in islice(numbers, len(packed), None):  # a token as a whole stays one, whatever its merges
            rank = ranks.get(data := word.encode())
            if rank is None:
                new.append((len(packed), data))
            packed.append(None if rank is None else rank.to_bytes(4, "little"))
        ids, at = replay.encode([data for _, data in new])
        tokens, at = ids.astype("<u4").tobytes(), (4 * at).tolist()
        for (number, _), start, end in zip(new, at, at[1:]):
            packed[number] = tokens[start:end]
        for i in range(0, len(texts), ROWS_OUT):
            part = [b"".join(map(packed.__getitem__, t)) for t in texts[i:i + ROWS_OUT]]
            yield pa.RecordBatch.from_arrays([frame.column(0).slice(i, ROWS_OUT), pa.array(part, pa.binary())], names=["id", "tokens"])


def _decode(frames: Iterator[pa.RecordBatch], ranks: dict[bytes, int], place: int) -> Iterator[pa.RecordBatch]:
    """Frames with the bytes of the ids in column ``place`` added."""
    words = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        words[rank] = token
    for frame in frames:
        out = [None if t is None else b"".join(map(words.__getitem__, memoryview(t).cast("I"))) for t in frame.column(place).to_pylist()]
        yield pa.RecordBatch.from_arrays([*frame.columns, pa.array(out, pa.binary())], names=[*frame.schema.names, "bytes"])


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of each text of ``docs`` (id long, text string) as (id, tokens).

    ``tokens`` holds little-endian unsigned 32-bit integers.  Special tokens
    are ordinary text.  A null or empty text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select("id", "text").mapInArrow(lambda frames: _encode(frames, shared.value), "id long, tokens binary")


def decoded(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``bytes``, what the ids in ``tokens`` stand for; null stays null."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    place = tokens.columns.index("tokens")
    return tokens.mapInArrow(lambda frames: _decode(frames, shared.value, place),
                             T.StructType([*tokens.schema.fields, T.StructField("bytes", T.BinaryType())]))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(id, tokens, bytes): :func:`encoded` and :func:`decoded` in one Python process for each task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return docs.select("id", "text").mapInArrow(lambda frames: _decode(_encode(frames, shared.value), shared.value, 1),
                                                "id long, tokens binary, bytes binary")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text that they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    out = round_trip(read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"), ranks)
    return out.select(F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                      F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
