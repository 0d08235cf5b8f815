"""Language of texts by a kernel on the n-grams that occur in them.

Two texts are as similar as the share of letter n-grams that both have.  The
kernel is approximated with landmark texts, and one ridge regression per
language scores whole batches of texts with matrix products.  Long texts would
have nearly every n-gram, so they are cut into pieces and scored by their mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.llm.rolling import batches, gram_hashes, text_bytes
from ecotable.llm.tables import read_documents

GRAMS = (1, 2, 3, 4)
BITS = 14
SAMPLE_PER_LANGUAGE = 500  # expected number of labelled texts that a model is fitted on
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-3
PIECE_BYTES = 4096
ENOUGH = 100  # labelled texts of like length, to say how well such texts fit
SLACK = 0.15  # a text fits clearly worse if its score is lower by so much than that of each of them
UNKNOWN = "und"
#: Letters in lower case; all other ASCII becomes a space.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:128] = 32
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


def _pieces(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of equal pieces of at most PIECE_BYTES of each text, and the text of each piece."""
    sizes = np.diff(offsets)
    count = np.maximum(-(-sizes // PIECE_BYTES), 1)
    text = np.repeat(np.arange(len(sizes)), count)
    number = np.arange(len(text)) - (np.cumsum(count) - count)[text]
    return np.append(offsets[text] + sizes[text] * number // count[text], offsets[-1]), text


def gram_presence(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text of each piece and its 0/1 row over hashed n-grams, in blocks of at most 256 pieces."""
    data, offsets = text_bytes(texts)
    offsets, text = _pieces(offsets)
    for first in range(0, len(text), 256):
        last = min(first + 256, len(text))
        out = np.zeros((last - first, 1 << BITS), np.float32)
        for a, b in batches(offsets[first:last + 1], 1_000_000):
            begin = offsets[first + a]
            part, at = LETTERS[data[begin:offsets[first + b]]], offsets[first + a:first + b + 1] - begin
            for n in GRAMS:
                if len(part) < n:
                    continue
                place = (gram_hashes(part, n) >> np.uint64(64 - BITS)).astype(np.int64)
                for row in range(b - a):
                    out[a + row, place[at[row]:max(at[row], at[row + 1] - n + 1)]] = 1
        yield text[first:last], out


class KernelModel:
    """One-versus-rest ridge regression on a presence kernel with landmarks."""

    def __init__(self, presence: np.ndarray, languages: list[str]):
        self.languages = sorted(set(languages))
        own = np.array([self.languages.index(x) for x in languages])
        picked = np.concatenate([np.flatnonzero(own == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(self.languages))])
        self.landmarks = self._unit(presence[picked]).T.copy()
        kernel = (self.landmarks.T @ self.landmarks).astype(np.float64)
        value, vector = np.linalg.eigh(kernel + 1e-6 * np.eye(len(picked)))
        self.root = vector / np.sqrt(np.maximum(value, 1e-6)) @ vector.T
        mapped = self._map(presence)
        target = np.where(own[:, None] == np.arange(len(self.languages)), 1.0, -1.0)
        weight = 1 / np.bincount(own)[own]  # every language counts alike
        left = mapped.T * weight
        self.weights = np.linalg.solve(left @ mapped + RIDGE * np.eye(mapped.shape[1]), left @ target)
        self.least = np.zeros(BITS + 1)
        scores, length = self._score(mapped @ self.weights), self._length(presence)
        for k in range(BITS + 1):  # where there are too few, the next shorter ones count
            like = scores[length == k]
            self.least[k] = like.min() - SLACK if len(like) >= ENOUGH else self.least[max(k - 1, 0)]

    @staticmethod
    def _unit(presence: np.ndarray) -> np.ndarray:
        return presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))

    def _map(self, presence: np.ndarray) -> np.ndarray:
        return np.column_stack([self._unit(presence) @ self.landmarks @ self.root, np.ones(len(presence))])

    @staticmethod
    def _length(presence: np.ndarray) -> np.ndarray:
        """Length of each row by its number of n-grams, as a power of two."""
        return np.log2(np.maximum(presence.sum(axis=1), 1)).astype(np.int64)

    @staticmethod
    def _score(fit: np.ndarray) -> np.ndarray:
        return np.clip((fit.max(axis=1) + 1) / 2, 0, 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language of each text, how well it fits from 0 to 1, and whether that is usual for its length."""
        fit, least, pieces = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts))
        for text, presence in gram_presence(texts):
            np.add.at(fit, text, self._map(presence) @ self.weights)
            np.add.at(least, text, self.least[self._length(presence)])
            np.add.at(pieces, text, 1)
        fit /= pieces[:, None]
        scores = self._score(fit)
        return [self.languages[k] for k in fit.argmax(axis=1)], scores, scores >= least / pieces


def fit(labelled: DataFrame) -> KernelModel | None:
    """Fit on a sample of ``labelled`` (id long, text string, lang string); None without labelled texts.

    About SAMPLE_PER_LANGUAGE texts per language are used, all if there are fewer;
    of a long text, a piece from a place given by a hash.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    if not counts:
        return None
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_PER_LANGUAGE / n)])
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("language")), 1) / F.lit(float(1 << 63))

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            rows: dict[int, bytes] = {}
            for text, presence in gram_presence(frame.column(1)):
                for k, row in zip(text.tolist(), presence):
                    if k not in rows:
                        rows[k] = np.packbits(row > 0).tobytes()
            yield pa.RecordBatch.from_arrays([frame.column(0), frame.column(2), pa.array(list(rows.values()), pa.binary())], names=["id", "lang", "grams"])

    start = 1 + F.pmod(F.xxhash64("id", F.lit("piece")), F.greatest(F.length("text") - PIECE_BYTES + 1, F.lit(1)))
    sample = labelled.where(draw < rate[F.col("lang")]).select("id", F.substring(F.col("text"), start.cast("int"), F.lit(PIECE_BYTES)).alias("text"), "lang").mapInArrow(run, "id long, lang string, grams binary").collect()
    sample.sort(key=lambda r: r["id"])
    presence = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in sample), np.uint8).reshape(len(sample), -1), axis=1)
    return KernelModel(presence.astype(np.float32), [r["lang"] for r in sample])


def identified(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``fits`` to ``docs`` (text string and any other columns).

    ``fits`` is false for a text that fits its language clearly worse than
    labelled texts of like length do.  A text that is null or has no letter is
    ``und`` with score 0 and does not fit, as is every text without a model.
    Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "fits")
    place = docs.columns.index("text")

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for frame in frames:
            known = frame.column(frame.num_columns - 1).to_numpy(zero_copy_only=False)
            languages, scores, fits = model.predict(frame.column(place)) if model else ([UNKNOWN] * len(known), np.zeros(len(known)), known & False)
            languages = [x if k else UNKNOWN for x, k in zip(languages, known)]
            yield pa.RecordBatch.from_arrays([*frame.columns[:-1], pa.array(languages, pa.string()), pa.array(np.where(known, scores, 0.0)), pa.array(fits & known)],
                                             names=[*frame.schema.names[:-1], "lang_pred", "score", "fits"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields) + ", lang_pred string, score double, fits boolean"
    return docs.withColumn("__lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(run, schema)


def held_out(id_: Column) -> Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.crc32(id_.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that are not held out."""
    docs = read_documents(spark, data_dir)
    model = fit(docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identified(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text", "fits")
