"""Similar vectors and mixed imputation against brute force, and CSV files with awkward texts."""

import datetime
import tracemalloc

import numpy as np
import pytest

from ecotable.operators import impute
from ecotable.plans import posts
from ecotable.sources.csv import read_csv, write_csv


def hits(rows, ids, x, k):
    """Share of rows no farther than the true k-th neighbour, after checks of order and repeats."""
    place, by_id, good = {i: n for n, i in enumerate(ids)}, {}, 0
    for r in rows:
        by_id.setdefault(r[0], []).append((r["rank"], r["distance"], r["neighbour_id"]))
    for i, near in by_id.items():
        near.sort()
        assert [n[0] for n in near] == list(range(1, min(k, len(ids) - 1) + 1)) and near == sorted(near, key=lambda n: n[1:])
        assert len({n[2] for n in near} | {i}) == len(near) + 1
        d = np.round(np.sqrt(((x - x[place[i]]) ** 2).sum(axis=1)), 9)
        assert all(abs(n[1] - d[place[n[2]]]) < 1e-8 for n in near)
        good += sum(n[1] <= np.sort(np.delete(d, place[i]))[len(near) - 1] + 1e-9 for n in near)
    return good / len(rows), len(by_id)


def test_similar_posts(spark, sf01):
    known = posts.document_embedding(spark, sf01).where("n_known > 0").toPandas()
    share, found = hits(posts.similar_posts(spark, sf01).collect(), known["tweet_id"].tolist(), np.array(known["embedding"].tolist()), 15)
    assert share >= 0.9 and found == len(known)


@pytest.mark.parametrize("block", [7, 2048])
def test_mixed_imputation(spark, monkeypatch, block):
    monkeypatch.setattr(impute, "MIXED_BLOCK", block)
    draw = np.random.default_rng(block)
    rows = []
    for i in range(60):
        row = [float(draw.integers(0, 5)), float(draw.integers(0, 9)), str(draw.choice(["x", "y"])), str(draw.choice(["p", "q", "r"])), None]
        rows.append([i, i % 4 > 0, *[v if draw.random() > 0.25 else None for v in row]])
    schema = "id long, train boolean, a double, b double, c string, d string, never string"
    df = spark.createDataFrame(rows, schema)
    donors = [r for r in rows if r[1]]
    spans = [max(r[k] for r in donors if r[k] is not None) - min(r[k] for r in donors if r[k] is not None) for k in (2, 3)]

    def distance(p, q):
        parts = [abs(p[k] - q[k]) / spans[k - 2] if k < 4 else float(p[k] != q[k]) for k in range(2, 7) if p[k] is not None and q[k] is not None]
        return round(sum(parts) / len(parts), 12) if parts else np.inf

    want = []
    for r in rows:
        new = list(r)
        for k in range(2, 7):
            if r[k] is None:
                near = sorted((distance(r, q), q[0], q[k]) for q in donors if q[0] != r[0] and q[k] is not None and distance(r, q) < np.inf)[:2]
                new[k] = None if not near else np.mean([n[2] for n in near]) if k < 4 else near[0][2]
        want.append(tuple(new))
    assert sorted(map(tuple, impute.mixed_impute(df, df.where("train"), "id", ["a", "b"], ["c", "d", "never"]).collect())) == want


def test_csv_keeps_awkward_texts(spark, tmp_path):
    """Made-up texts with everything that CSV files tend to lose."""
    at = datetime.datetime(2018, 3, 11, 2, 30, 0, 5)
    texts = ["", "NA", " a ", 'say "hi", \\ there\\', "line\nbreak\r\nand\rmore", '"', "\\", "émoji 🙂", "a,b", "\t", "#x"]
    df = spark.createDataFrame([(i, t, at if i % 2 else None, None if i % 3 else i) for i, t in enumerate(texts)], "id long, t string, at timestamp_ntz, n int")
    write_csv(df, str(tmp_path / "a"))
    assert {tuple(r) for r in read_csv(spark, str(tmp_path / "a"), df.schema).collect()} == {tuple(r) for r in df.collect()}
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "x.csv").write_text('id,t,at,n\n"7","x","NA","seven"\n')
    with pytest.raises(Exception, match="seven"):
        read_csv(spark, str(tmp_path / "b"), df.schema).collect()
