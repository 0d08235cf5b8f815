"""Collocations against counts in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from ecotable.llm import phrases
from ecotable.llm.phrases import collocations
from ecotable.llm.trie import PhraseTrie


def plain(rows, least, longest, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    covered = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
               if j - i < len(p) - 1 and a >= frequent[(p[0], *p[i:j])]}
    out = []
    for p, a in frequent.items():
        if p not in covered:
            cuts = [(1000 * a * n[p[0]] // (f[p[:k + 1]] * f[(p[0], *p[k + 1:])]), k, f[p[:k + 1]], f[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            score, _, left, right = min(cuts)
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right))
    ranked = []
    for lang in n:
        own = sorted(x for x in out if x[0] == lang)[:top]
        ranked += [(lang, i + 1, x[3].decode(), -x[2], x[4], x[5], n[lang], -x[1]) for i, x in enumerate(own)]
    return sorted(ranked)


def sample(seed: int = 3) -> list[tuple]:
    draw = random.Random(seed)
    words = ["An", "to", "é", "Été", "x-y", "𝄞", "of", "the", "nul\0"]
    rows = []
    for _ in range(300):
        parts = [draw.choice([*words, "the end of it", "a a a a a a"]) for _ in range(draw.randrange(30))]
        rows.append((draw.choice(["en", "fr", None, "und"]), "".join(p + draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for p in parts)))
    return rows + [("en", None), ("en", ""), ("en", " . "), (None, "lone"), ("xx", "the end of it " * 3000)]


def test_equals_plain_counts(spark, monkeypatch):
    rows = sample()
    df = spark.createDataFrame([(lang, text, 1, "id") for lang, text in rows], "lang string, text string, id int, word string").repartition(3)
    for least, longest, top in ((12, 5, 50), (40, 3, 7)):
        got = sorted(tuple(r) for r in collocations(df, least, longest, top).collect())
        assert got == plain(rows, least, longest, top)
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 40)  # several tries, small chunks
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 500)
    monkeypatch.setattr(phrases, "WORD_BLOCK", 4)
    assert sorted(tuple(r) for r in collocations(df, 12, 5, 50).collect()) == plain(rows, 12, 5, 50)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert collocations(spark.createDataFrame([("en", "one two")], "lang string, text string")).count() == 0


def test_trie_counts_overlaps_of_many_words():
    draw = np.random.default_rng(5)
    phrases = np.unique(np.where(np.arange(4) < draw.integers(2, 5, (5000, 1)), draw.integers(0, 70_000, (5000, 4)) % draw.choice([7, 70_000], (5000, 1)), -1), axis=0)
    words = np.append(phrases.ravel(), draw.integers(-1, 7, 20_000)).astype(np.int32)
    want = Counter(tuple(words[i:i + k].tolist()) for k in (2, 3, 4) for i in range(len(words) - k + 1))
    assert PhraseTrie(phrases).count(words).tolist() == [want[tuple(p[p >= 0].tolist())] for p in phrases]


def test_counters_grow_with_the_texts(spark, monkeypatch):
    for words in (10**6, 10**9, 6 * 10**9):
        assert 4 * words / 2**phrases.counter_bits(words, 100) <= 50  # phrases of four lengths: most ranges stay below 100
    monkeypatch.setattr(phrases, "HELD_CODES", 1000)
    draw = np.random.default_rng(1)
    ids = [np.append(draw.integers(0, 40, 3000), -1).astype(np.int32) for _ in range(4)]
    texts = spark.createDataFrame([(phrases._packed(x),) for x in ids], "ids binary").repartition(2)
    bits = phrases.frequent_ranges(texts, 12, 3, 27)
    codes = np.concatenate([code[whole] for x in ids for _, code, whole in phrases._spans(x, 3)])
    place, n = np.unique(codes >> np.uint64(37), return_counts=True)
    assert np.flatnonzero(np.unpackbits(bits)).tolist() == place[n >= 12].tolist() != []
