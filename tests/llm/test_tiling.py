"""Greedy string tiling against the plain algorithm."""

import re

import numpy as np

from ecotable.llm.tiling import covered_items


def plain_coverage(item, text, least):
    a, b = (re.findall(r"[^\W_]+", t.lower()) for t in (item, text))
    free_a, free_b, total = [True] * len(a), [True] * len(b), 0
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return total / max(len(a), 1)
        total += n
        free_a[i:i + n] = free_b[j:j + n] = [False] * n


def test_same_as_plain_tiling(spark):
    rng = np.random.default_rng(4)
    text = lambda n, k=60: " ".join(f"w{x}" for x in rng.integers(0, k, n))
    items = [text(30), text(24), text(40, 4), "Two words", None, "", text(25) + ", end."]
    docs = [None, "", "one", "w1 " * 300]
    for item in items:
        w = (item or "").split()
        docs += [text(30) + " " + (item or ""), " ".join(w[15:] + ["x"] + w[:15]), " ".join(w[:18]), (item or "").upper().replace(" ", " - "),
                 " ".join(x if k % 7 else "y" for k, x in enumerate(w)), " ".join(w + w)]
    frame = lambda rows: spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "id long, text string, coverage int")
    got = {(r["id"], r["item"]): round(r["coverage"], 9) for r in covered_items(frame(docs), frame(items), 5, 0.6).collect()}
    want = {(d, i): round(c, 9) for i, item in enumerate(items) for d, doc in enumerate(docs)
            if (c := plain_coverage(item or "", doc or "", min(5, max(len((item or "").split()), 1)))) >= 0.6}
    assert got == want and len(want) > 15 and any(items[i] == "Two words" for _, i in want)
    assert covered_items(frame([]), frame(items)).count() == 0 == covered_items(frame(docs), frame([])).count()
