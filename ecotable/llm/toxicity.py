"""Toxicity of texts by a linear classifier that does not hold mentions of a group against a text.

Features are words and beginnings of words, each as the root of its share in
the text.  A feature counts by how much more often it occurs in toxic texts.
Where a labelled text names a group of people, the score should stay the same
when another group is named instead: differences are penalised in training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.llm.languages import held_out
from ecotable.llm.rolling import BYTE_CODES, batches, span_hashes, text_bytes
from ecotable.llm.shingles import MARKS
from ecotable.llm.tables import read_documents

BITS = 18
BEGINNINGS = (5, 7)  # bytes
BATCH_BYTES = 2_000_000
SAMPLE_PER_LABEL = 2000  # expected number of labelled texts of each kind that a model is fitted on
LEAST_TEXTS = 5  # texts of the sample that must have a feature
RIDGE = 1e-4
FAIRNESS = 10.0  # weight of score changes between counterfactual texts
STEPS = 200
#: Terms for groups of people; each may stand in for the others of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"), ("immigrants", "refugees", "foreigners", "locals"), ("old", "young"), ("disabled", "deaf", "blind"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("schwarze", "weiße"), ("ausländer", "einheimische"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("noirs", "blancs"), ("immigrés", "étrangers"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("negros", "blancos"), ("inmigrantes", "extranjeros"),
)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of each text and their values."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    for a, b in batches(offsets, BATCH_BYTES):
        part, edges = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        ink, edge = ~MARKS[part], np.zeros(len(part) + 1, bool)
        edge[edges] = True
        start = np.flatnonzero(ink & (edge[:-1] | ~np.append(False, ink[:-1])[:len(ink)]))
        end = np.flatnonzero(ink & (edge[1:] | ~np.append(ink[1:], False)[:len(ink)])) + 1
        codes = BYTE_CODES[part]
        kinds = [span_hashes(codes, start, end)] + [span_hashes(codes, start, np.minimum(start + n, end)) * np.uint64(2 * n + 1) for n in BEGINNINGS]
        places = (np.stack(kinds, axis=1) >> np.uint64(64 - BITS)).astype(np.int32)
        at = np.searchsorted(start, edges)
        for first, last in zip(at[:-1], at[1:]):
            place, n = np.unique(places[first:last], return_counts=True)
            yield place, np.sqrt(n / max(last - first, 1))


def counterfactuals(text: str, terms: Sequence[Sequence[str]]) -> list[str]:
    """The text in lower case with each identity term replaced by the next of its row, the one after that, and so on."""
    place = {term: (row, k) for row in terms for k, term in enumerate(row)}
    text = text.lower()
    longest = max((len(place[w][0]) for w in re.findall(r"\w+", text) if w in place), default=1)

    def moved(by: int) -> str:
        return re.sub(r"\w+", lambda m: place[m[0]][0][(place[m[0]][1] + by) % len(place[m[0]][0])] if m[0] in place else m[0], text)

    return [moved(by) for by in range(1, longest)]


class Rows:
    """Sparse rows: the features of all rows one after another."""

    def __init__(self, rows: list[tuple[np.ndarray, np.ndarray]]):
        self.n = len(rows)
        self.row = np.repeat(np.arange(self.n), [len(r[0]) for r in rows])
        self.place = np.concatenate([r[0] for r in rows] + [np.zeros(0, np.int32)])
        self.value = np.concatenate([r[1] for r in rows] + [np.zeros(0)])

    def scaled(self, scale: np.ndarray) -> Rows:
        """Values times the scale of their feature, without features whose scale is 0."""
        kept = scale[self.place] != 0
        self.row, self.place, self.value = self.row[kept], self.place[kept], (self.value * scale[self.place])[kept]
        return self

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.place], self.n)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, self.value * values[self.row], 1 << BITS)


def trained(texts: Rows, toxic: np.ndarray, changes: Rows, fairness: float = FAIRNESS) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model; both labels count alike.

    ``changes`` holds counterfactual differences, whose squared scores are kept
    small.  Steps follow Nesterov's accelerated gradient.
    """
    n = np.array([np.bincount(texts.place, toxic[texts.row] == k, 1 << BITS) for k in (0, 1)])
    scale = np.log((n[1] + 1) / (toxic.sum() + 2)) - np.log((n[0] + 1) / ((1 - toxic).sum() + 2))
    scale[n.sum(axis=0) < LEAST_TEXTS] = 0
    texts, changes = texts.scaled(scale), changes.scaled(scale)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    pull = fairness / max(changes.n, 1)
    steepest = 0.25 * (share @ (np.bincount(texts.row, texts.value**2, texts.n) + 1)) + pull * (changes.value**2).sum() + RIDGE
    weights, bias = np.zeros(1 << BITS), 0.0
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(STEPS):
        error = share * (1 / (1 + np.exp(-texts.times(ahead) - ahead_bias)) - toxic)
        slope = texts.back(error) + RIDGE * ahead
        if changes.n:
            slope += pull * changes.back(changes.times(ahead))
        moved, moved_bias = ahead - slope / steepest, ahead_bias - error.sum() / steepest
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, ahead_bias = moved + (pace - 1) / faster * (moved - weights), moved_bias + (pace - 1) / faster * (moved_bias - bias)
        weights, bias, pace = moved, moved_bias, faster
    return (weights * scale).astype(np.float32), float(bias)


def fit(texts: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, fairness: float = FAIRNESS) -> tuple[np.ndarray, float] | None:
    """Fit on a sample of ``texts`` (id long, text string) with ``labels`` (id long, toxic int 0 or 1); None unless both labels occur.

    About SAMPLE_PER_LABEL whole texts of each label are used, all if there are fewer; null labels are left out.
    """
    labels = labels.select("id", "toxic").where(F.col("toxic").isin(0, 1))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("toxicity")), 1) / F.lit(float(1 << 63))
    rate = F.when(F.col("toxic") == 1, SAMPLE_PER_LABEL / counts[1]).otherwise(SAMPLE_PER_LABEL / counts[0])

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            ids, texts, toxic = frame.column(0).to_pylist(), [t or "" for t in frame.column(1).to_pylist()], frame.column(2).to_pylist()
            rows = [(i, y, *f) for i, y, f in zip(ids, toxic, text_features(pa.array(texts, pa.string())))]
            for i, (text, row) in enumerate(zip(texts, rows[:])):
                others = counterfactuals(text, terms)
                for place, value in text_features(pa.array(others, pa.string())) if others else ():
                    rows.append((ids[i], None, np.concatenate([row[2], place]), np.concatenate([row[3], -value])))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int32()),
                                              pa.array([r[2] for r in rows], pa.list_(pa.int32())), pa.array([r[3] for r in rows], pa.list_(pa.float64()))],
                                             names=["id", "toxic", "places", "values"])

    chosen = F.broadcast(labels.where(draw < rate))  # about 2 * SAMPLE_PER_LABEL rows
    sample = texts.select("id", "text").join(chosen, "id").select("id", "text", F.col("toxic").cast("int")).mapInArrow(run, "id long, toxic int, places array<int>, values array<double>")
    sample = sample.toArrow().combine_chunks().sort_by("id")  # bounded by the size of the sample
    rows = list(zip((x.values.to_numpy() for x in sample["places"]), (x.values.to_numpy() for x in sample["values"])))
    toxic = sample["toxic"].to_pylist()
    own = np.array([y for y in toxic if y is not None], float)
    if len(np.unique(own)) < 2:
        return None
    return trained(Rows([r for r, y in zip(rows, toxic) if y is not None]), own, Rows([r for r, y in zip(rows, toxic) if y is None]), fairness)


def scored(docs: DataFrame, model: tuple[np.ndarray, float] | None) -> DataFrame:
    """Adds ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to ``docs`` (text string and any other columns).

    Columns of these names are replaced.  A null text counts as empty and has
    the score of a text without known words; without a model all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")
    place = docs.columns.index("text")

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for frame in frames:
            score = np.zeros(len(frame))
            if model:
                weights, bias = model
                score = 1 / (1 + np.exp(-bias - np.array([weights[at] @ value for at, value in text_features(frame.column(place))], float)))
            yield pa.RecordBatch.from_arrays([*frame.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=[*frame.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields) + ", score double, predicted int"
    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = fit(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic"))
    return scored(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
