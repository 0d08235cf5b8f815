"""Laws of the shards: nothing lost, near equal bytes, slots without gaps, equal texts together."""

import zlib
from collections import defaultdict

import pytest

from ecotable.llm import sharding


def shards(spark, texts, n=8):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    rows = sharding.assign_shards(docs, n).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(texts)))
    by = defaultdict(list)
    for r in rows:
        text = (texts[r["id"]] or "").encode()
        assert (r["size"], r["crc32"]) == (len(text) + 1, zlib.crc32(text))
        by[r["shard"]].append(r)
    for own in by.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    return by


@pytest.mark.parametrize("copies,range_rows", [([], 1_000_000), ([900, 500, 40], 1_000_000), ([900, 500, 40], 20), ([4000, 900], 1_000_000)])
def test_near_equal_bytes_and_equal_texts_together(spark, monkeypatch, copies, range_rows):
    monkeypatch.setattr(sharding, "RANGE_ROWS", range_rows)
    monkeypatch.setattr(sharding, "LEAST_RANGES", 16)
    texts = [None, "", ""] + [f"text {i} é" * (i % 40) for i in range(3000)]
    texts += [f"the same text again {k} " * 8 for k, n in enumerate(copies) for _ in range(n)]
    by = shards(spark, texts)
    sizes = [sum(r["size"] for r in by[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 0.03 * sum(sizes) / 8
    places, held = defaultdict(set), defaultdict(int)
    for s, rows in by.items():
        for r in rows:
            places[texts[r["id"]] or ""].add(s)
            held[texts[r["id"]] or ""] += r["size"]
    assert all(len(p) == 1 for t, p in places.items() if held[t] <= sum(sizes) / 8)


def test_overfull_ranges_are_divided(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 50)
    monkeypatch.setattr(sharding, "_splitters", lambda *_: [])  # a sample that missed everything
    by = shards(spark, [f"text {i // 2}" for i in range(1000)])
    sizes = [sum(r["size"] for r in by[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 50


def test_few_rows(spark):
    assert shards(spark, []) == {}
    assert sum(map(len, shards(spark, ["a", None, "a"]).values())) == 3
