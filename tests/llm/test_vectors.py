"""Similar vectors against comparing all pairs."""

import numpy as np
import pytest

from ecotable.llm import vectors


def rows():
    rng = np.random.default_rng(2)
    out = []
    for _ in range(60):
        centre = rng.normal(size=8)
        out += [(int(rng.integers(3)), (centre + rng.normal(size=8) * rng.choice([0, 0.05, 0.15, 0.4])).astype(np.float32).tolist()) for _ in range(rng.integers(1, 12))]
    odd = [(1, None), (1, []), (1, [0.0] * 8), (1, [None] + [1.0] * 7), (1, [float("nan")] * 8), (1, [float("inf")] + [1.0] * 7), (None, out[0][1]), (1, [1.0, 2.0]), (1, [2.0, 4.0]), (1, [1e-30] * 8), (1, [1e30] * 8)]
    return out + odd + out[:5]


def plain(data, cosine):
    good = [label is not None and bool(v) and None not in v and np.isfinite(v).all() and any(v) for label, v in data]
    label, links = list(range(len(data))), [0] * len(data)
    for i in range(len(data)):
        for j in range(i):
            if good[i] and good[j] and data[i][0] == data[j][0] and len(data[i][1]) == len(data[j][1]):
                a, b = (np.array(x, np.float64) / np.abs(x).max() for x in (data[i][1], data[j][1]))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                    links[i] += 1
                    links[j] += 1
                    low, high = sorted((label[i], label[j]))
                    label = [low if x == high else x for x in label]
    return {i: (links[i], label[i]) for i in range(len(data))}


@pytest.mark.parametrize("cell,block", [(1024, 2048), (10, 7)])
def test_same_as_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell)
    monkeypatch.setattr(vectors, "BLOCK", block)
    data = rows()
    df = spark.createDataFrame([(i, label, v) for i, (label, v) in enumerate(data)], "id long, label int, vector array<float>")
    got = {r["id"]: (r["n_links"], r["component"]) for r in vectors.similar_vectors(df, 0.93).collect()}
    assert got == plain(data, 0.93)


def test_no_vectors(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], "id long, label int, vector array<float>")).count() == 0
