"""Repeated passages against a count of every window."""

import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ecotable.llm.repeats import SHARD_ROWS, _repeats_in_shard, _segments, repeated_windows, without_repeats

LENGTH = 40


def texts():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdé "), rng.integers(2, 9)))
    passage = [" ".join(word() for _ in range(n)) for n in (8, 12, 30, 60)]
    out = [None, "", "x", "y" * 300, "y" * 41, passage[3], passage[3]]
    for i in range(120):
        parts = [" ".join(word() for _ in range(rng.integers(0, 30))), passage[i % 4][i % 7:], " ".join(word() for _ in range(rng.integers(0, 20)))]
        out.append("".join(parts))
    return out + [out[20]] * 5 + [out[21] * 40]


def plain(rows):
    data = [(t or "").encode() for t in rows]
    count = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - LENGTH + 1):
            if count[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        yield bytes(np.frombuffer(d, np.uint8)[~gone]), int(np.sum(np.diff(gone, prepend=False) & gone))


def test_same_as_counting_every_window(spark):
    rows = texts()
    docs = spark.createDataFrame(list(enumerate(rows)), "id long, text string")
    got = {r["id"]: (bytes(r["kept"]), len(r["spans"])) for r in without_repeats(docs, LENGTH).collect()}
    assert got == dict(enumerate(plain(rows)))


@pytest.mark.parametrize("hot", [0, 5])
def test_frequent_keys_give_the_same(spark, hot):
    docs = spark.createDataFrame(list(enumerate(texts())), "id long, text string")
    starts = lambda h: {(r["id"], i) for r in repeated_windows(docs, LENGTH, h).collect() for i in range(r["first"], r["first"] + r["n"])}
    assert starts(hot) == starts(10**6)


def test_periodic_text_that_stands_in_one_place(spark):
    rows = ["y" * 300, "-" * 41, "=" * 40, "queoi " * 30, "before it " + "ab, " * 20 + "and after it", "0123456789abcdefghijklmnopqrstuvwxyz!?" * 2]
    docs = spark.createDataFrame(list(enumerate(rows)), "id long, text string")
    got = {r["id"]: (bytes(r["kept"]), len(r["spans"])) for r in without_repeats(docs, LENGTH).collect()}
    assert got == dict(enumerate(plain(rows)))
    assert got[0] == (b"", 1) and got[2] == (b"=" * 40, 0)


def test_long_periodic_runs(spark):
    rng = np.random.default_rng(8)
    lines = "".join("-" * int(n) + "\n" for n in rng.integers(20, 700, 40))
    rows = ["y" * 5000, "y" * 45, lines, "start " + "ab, " * 900 + "end", "ab, " * 12, "0123456789abcdefghijklmnopqrstuvwxyz" * 30, lines[500:900] + "z" + "=" * 2000]
    docs = spark.createDataFrame(list(enumerate(rows)), "id long, text string")
    got = {r["id"]: (bytes(r["kept"]), len(r["spans"])) for r in without_repeats(docs, LENGTH).collect()}
    assert got == dict(enumerate(plain(rows)))


def test_megabytes_of_one_letter_stay_small():
    data = np.full(10_000_000, ord("-"), np.uint8)
    _, first, n, *_, settled = _segments(data, np.array([0, len(data)]), 200)
    assert n.sum() == len(data) - 199 and n[~settled].sum() < 1000


def test_no_rows(spark):
    assert without_repeats(spark.createDataFrame([], "id long, text string"), LENGTH).count() == 0


def test_a_shard_is_sorted_in_little_memory():
    data = np.random.default_rng(5).integers(97, 123, SHARD_ROWS * 284, np.uint8).tobytes()
    shard = pd.DataFrame({"id": range(SHARD_ROWS), "first": 0, "n": 85, "copies": 1, "bytes": [data[i * 284:(i + 1) * 284] for i in range(SHARD_ROWS)]})
    tracemalloc.start()
    try:
        found = sum(len(part) for part in _repeats_in_shard(200)(shard))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 0 and peak < 100e6
