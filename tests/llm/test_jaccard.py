"""The similarity join against comparing all pairs."""

import re

import numpy as np
import pytest

from ecotable.llm import jaccard
from ecotable.llm.shingles import word_hashes


def texts():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [None, "", " \t\n", "one", "ONE ", "one two", "two one", "one two", "é É", "É É"]
    for _ in range(25):
        base = list(rng.choice(vocabulary, rng.integers(3, 150)))
        out.append(" ".join(base))
        for _ in range(rng.integers(0, 12)):
            copy = list(base)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(len(copy))] = "x" + str(rng.integers(50))
            out.append("\n".join(copy).upper() if rng.random() < 0.3 else "  ".join(copy))
    return out


def plain(rows, words, percent):
    sets = []
    for t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("words,percent,block", [(3, 90, 512), (5, 80, 512), (3, 90, 4)])
def test_same_as_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "TOKEN_BLOCK", block)
    monkeypatch.setattr(jaccard, "CLUSTER_BLOCK", block)
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "id long, text string")
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in jaccard.similar_texts(docs, words, percent).collect()}
    assert got == plain(rows, words, percent)


def test_long_words_with_equal_sums_differ():
    bits = np.array([i.bit_count() % 2 for i in range(4096)], np.uint8)  # sums of powers cancel out over this sequence
    words = [(bits + 97).tobytes(), (98 - bits).tobytes(), (98 - bits).tobytes().upper()]
    data = np.frombuffer(b" ".join(words), np.uint8)
    a, b, c = word_hashes(data, np.array([0, len(data)]))[0]
    assert a != b and b == c


def test_no_rows(spark):
    assert jaccard.similar_texts(spark.createDataFrame([], "id long, text string")).count() == 0
