"""Operators against brute-force or closed-form answers on small inputs the tests build."""

from __future__ import annotations

import math
import struct
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ecotable.operators import image, linear, neighbors, text
from ecotable.operators.neighbors import knn_join
from ecotable.operators.sampling import smote
from ecotable.operators.splits import stratified_split


# ---- images ----------------------------------------------------------------------------------------------------


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def _encode_png(pixels: np.ndarray, filters: list[int]) -> bytes:
    """A PNG writer for the tests: 8-bit RGB, one given filter type per row."""
    h, w, c = pixels.shape
    raw = bytearray()
    prev = [0] * (w * c)
    for y in range(h):
        row = pixels[y].reshape(-1).astype(int).tolist()
        kind = filters[y % len(filters)]
        out = []
        for i, v in enumerate(row):
            left = row[i - c] if i >= c else 0
            up = prev[i]
            ul = prev[i - c] if i >= c else 0
            pred = [0, left, up, (left + up) // 2, _paeth(left, up, ul)][kind]
            out.append((v - pred) % 256)
        raw += bytes([kind] + out)
        prev = row

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b"")


@pytest.mark.parametrize("interlaced", [False, True])
@pytest.mark.parametrize("colour, channels, depth", [(0, 1, 1), (0, 1, 2), (0, 1, 4), (0, 1, 16), (2, 3, 8), (2, 3, 16), (6, 4, 16)])
def test_png_of_every_depth_and_interlaced(colour, channels, depth, interlaced):
    values = np.random.default_rng(depth).integers(0, 1 << depth, (11, 13, channels))
    steps = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]
    raw = b""
    for y, x, down, right in steps if interlaced else [(0, 0, 1, 1)]:
        for row in values[y::down, x::right]:
            bits = "".join(f"{v:0{depth}b}" for v in row.ravel().tolist())
            bits += "0" * (-len(bits) % 8)
            raw += b"\0" + int(bits, 2).to_bytes(len(bits) // 8, "big")
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    header = struct.pack(">IIBBBBB", 13, 11, depth, colour, 0, 0, int(interlaced))
    file = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    pixels, found = image.kernels().decode_png(file)
    assert found == channels and pixels.dtype == np.uint8
    assert np.array_equal(pixels, np.rint(values * (255 / ((1 << depth) - 1))))


def test_png_round_trip_every_filter():
    rng = np.random.default_rng(1)
    px = rng.integers(0, 256, (7, 5, 3), dtype=np.uint8)
    k = image.kernels()
    for filters in ([0], [1], [2], [3], [4], [0, 1, 2, 3, 4]):
        decoded, channels = k.decode_png(_encode_png(px, filters))
        assert channels == 3
        assert np.array_equal(decoded, px)


def test_damaged_files_are_flagged(spark):
    px = np.full((4, 4, 3), 9, dtype=np.uint8)
    good = _encode_png(px, [0])
    # Made-up damaged files: one truncated, one empty, one with a broken checksum.
    broken = bytearray(good)
    broken[40] ^= 0xFF
    rows = [("a", good), ("b", good[: len(good) // 2]), ("c", b""), ("d", bytes(broken))]
    df = spark.createDataFrame(rows, "path string, content binary")
    out = {r["path"]: r for r in image.decode(df, "content", ["path"]).collect()}
    assert out["a"]["ok"] and (out["a"]["width"], out["a"]["height"], out["a"]["channels"]) == (4, 4, 3)
    for p in "bcd":
        assert not out[p]["ok"] and out[p]["width"] is None


def test_bilinear_laws():
    k = image.kernels()
    flat = np.full((24, 24, 3), 77, dtype=np.uint8)
    assert np.allclose(k.resize_bilinear(flat, 32, 32), 77.0)
    same = np.random.default_rng(2).integers(0, 256, (32, 32, 3)).astype(np.uint8)
    assert np.array_equal(k.resize_bilinear(same, 32, 32), same.astype(float))
    # 2 -> 4 with half-pixel centres: source positions -0.25 (clamped to 0), 0.25, 0.75, 1.25 (clamped to 1).
    row = np.array([[[0], [100]]], dtype=np.uint8)
    out = k.resize_bilinear(row, 1, 4)[0, :, 0]
    assert np.allclose(out, [0, 25, 75, 100])


def test_edge_features_match_a_direct_loop():
    rng = np.random.default_rng(3)
    img = rng.random((32, 32, 3))
    k = image.kernels()
    feats = k.edge_features(img, [image.SOBEL_HORIZONTAL, image.SOBEL_VERTICAL])
    grey = img.mean(axis=2)
    expect = []
    for kern in (image.SOBEL_HORIZONTAL, image.SOBEL_VERTICAL):
        conv = np.zeros((32, 32))
        for y in range(32):
            for x in range(32):
                s = 0.0
                for dy in range(3):
                    for dx in range(3):
                        yy, xx = y + dy - 1, x + dx - 1
                        if 0 <= yy < 32 and 0 <= xx < 32:
                            s += kern[dy][dx] * grey[yy, xx]
                conv[y, x] = max(s, 0.0)
        expect += [max(conv[2 * i, 2 * j], conv[2 * i + 1, 2 * j], conv[2 * i, 2 * j + 1], conv[2 * i + 1, 2 * j + 1])
                   for i in range(16) for j in range(16)]
    assert feats.shape == (512,)
    assert np.allclose(feats, expect)


# ---- geometry and linear models --------------------------------------------------------------------------------


def test_ols_matches_least_squares(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.3, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    fit = linear.ols(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(200), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    se = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * (resid @ resid) / (200 - 4))
    assert np.allclose(fit["estimate"], beta) and np.allclose(fit["std_error"], se)
    assert math.isclose(fit["r2"], 1 - resid @ resid / ((y - y.mean()) ** 2).sum())


def test_elastic_net_limits():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(100, 4))
    x = (x - x.mean(0)) / x.std(0)
    y = x @ np.array([1.0, 0.0, -2.0, 0.5]) + rng.normal(size=100)
    y = y - y.mean()
    g, c = x.T @ x / 100, x.T @ y / 100
    ridge = linear.elastic_net(g, c, 0.3, 0.0)
    assert np.allclose(ridge, np.linalg.solve(g + 0.3 * np.eye(4), c), atol=1e-10)
    assert np.allclose(linear.elastic_net(g, c, 100.0, 1.0), 0.0)
    lasso = linear.elastic_net(g, c, 0.2, 1.0)
    # Optimality: |c - G b| <= lambda where b = 0, and = lambda * sign(b) elsewhere.
    grad = c - g @ lasso
    for j in range(4):
        if lasso[j] == 0:
            assert abs(grad[j]) <= 0.2 + 1e-9
        else:
            assert math.isclose(grad[j], 0.2 * np.sign(lasso[j]), abs_tol=1e-9)


# ---- neighbours, splits, resampling ----------------------------------------------------------------------------


def test_knn_join_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    pts = np.round(rng.random((300, 2)) * 20) / 2  # on a coarse lattice, so distances tie
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)], "id long, f array<double>")
    got = {}
    for r in knn_join(df, df, "id", "id", "f", 5, exclude_self=True).collect():
        got.setdefault(r["query_id"], []).append((r["neighbour_rank"], r["neighbour_id"], r["distance"]))
    for i in range(300):
        d = np.sqrt(((pts - pts[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(300) if j != i)[:5]
        mine = sorted(got[i])
        assert [j for _, j, _ in mine] == [j for _, j in order]
        assert np.allclose([x for _, _, x in mine], [x for x, _ in order])


def test_stratified_split_sizes(spark):
    rows = [(i, "a" if i % 7 else "b") for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, c string")
    out = stratified_split(df, "c", "id", 0.8, seed=42).collect()
    assert len(out) == 1000 and len({r["id"] for r in out}) == 1000
    for cls in "ab":
        n = sum(1 for _, c in rows if c == cls)
        train = sum(1 for r in out if r["c"] == cls and r["split"] == "train")
        assert train == (n * 8) // 10


def test_smote_rows_lie_between_parents(spark):
    rng = np.random.default_rng(7)
    rows = [(i, int(i < 30), [float(v) for v in rng.normal(size=3)]) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, y int, f array<double>")
    feats = {i: np.array(f) for i, _, f in rows}
    out = smote(df, "y", "id", "f", 1, k=5).collect()
    assert len(out) == 70 - 30
    for r in out:
        p, n, u = feats[r["parent_id"]], feats[r["neighbour_id"]], r["u"]
        assert 0 < u < 1 and np.allclose(r["features"], p + u * (n - p))


# ---- text ------------------------------------------------------------------------------------------------------


def test_cleaning_rules(spark):
    # Made-up posts covering the cleaning rules.
    msgs = [
        "RT @someone: reposted text",
        "RTX is not a repost &amp; #ClimateChangeNow https://t.example/abc @user ok",
        "Numbers 123 and émigré ÀÉÎ  spaces",
    ]
    df = spark.createDataFrame([(m,) for m in msgs], "m string")
    out = df.select(text.is_repost(F.col("m")).alias("rt"), text.clean_text(F.col("m")).alias("t")).collect()
    assert [r["rt"] for r in out] == [True, False, False]
    assert out[1]["t"] == "rtx is not a repost climate change now ok"
    assert out[2]["t"] == "numbers and émigré àéî spaces"


def test_top_k_per_group_matches_sorting(spark):
    rng = np.random.default_rng(8)
    rows = [(int(g), f"t{int(t)}", int(c)) for g, t, c in zip(rng.integers(0, 3, 2000), rng.integers(0, 400, 2000),
                                                               rng.integers(0, 30, 2000))]
    dedup = {}
    for g, t, c in rows:
        dedup[(g, t)] = c
    df = spark.createDataFrame([(g, t, c) for (g, t), c in dedup.items()], "g int, t string, c long")
    got = text.top_k_per_group(df, ["g"], [F.desc("c"), F.asc("t")], 7, spread_col="t", buckets=4).collect()
    for g in range(3):
        want = sorted([(-c, t) for (gg, t), c in dedup.items() if gg == g])[:7]
        mine = sorted((r["rank"], -r["c"], r["t"]) for r in got if r["g"] == g)
        assert [(a, b) for _, a, b in mine] == want


# ---- clustering ------------------------------------------------------------------------------------------------


def test_knn_join_in_more_dimensions_matches_brute_force(spark):
    rng = np.random.default_rng(12)
    pts = rng.normal(size=(400, 6)) * [3, 1, 1, 0.5, 0.5, 0.2]
    q = pts[:60]
    donors = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(pts)], "id long, f array<double>")
    queries = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(q)], "id long, f array<double>")
    got = {}
    for r in knn_join(queries, donors, "id", "id", "f", 4).collect():
        got.setdefault(r["query_id"], []).append((r["neighbour_rank"], r["neighbour_id"]))
    for i in range(60):
        d = np.sqrt(((pts - q[i]) ** 2).sum(axis=1))
        want = [j for _, j in sorted((d[j], j) for j in range(400))[:4]]
        assert [j for _, j in sorted(got[i])] == want


def test_knn_join_compares_no_query_with_far_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "CELL_ROWS", 40)
    monkeypatch.setattr(neighbors, "MOST_QUERIES", 30)
    rng = np.random.default_rng(3)
    pts = np.repeat(rng.integers(0, 4, size=(300, 12)), 3, axis=0) * np.append(50, np.ones(11))  # copies and ties in many dimensions
    df = spark.createDataFrame([(i, [float(v) for v in r]) for i, r in enumerate(pts)], "id long, f array<double>")
    df = df.union(spark.createDataFrame([(-1, [None] * 12)], df.schema))
    found = knn_join(df, df.where("id >= 0"), "id", "id", "f", 5, exclude_self=True).collect()
    got = {i: [] for i in range(-1, len(pts))}
    for r in sorted(found, key=lambda r: r["neighbour_rank"]):
        got[r["query_id"]].append(r["neighbour_id"])
    assert got.pop(-1) == [0, 1, 2, 3, 4]
    for i, near in got.items():
        d = ((pts - pts[i]) ** 2).sum(axis=1)
        assert near == sorted((j for j in range(len(pts)) if j != i), key=lambda j: (d[j], j))[:5]
    frame = pd.DataFrame({"id": range(20_000), "v": list(rng.normal(size=(20_000, 25))), "reach": np.inf, "donor": np.arange(20_000) % 5 == 0})
    tracemalloc.start()
    assert len(neighbors._near(frame, 5, True)) == 80_000
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()


def test_smote_with_many_features_takes_true_neighbours(spark):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 2, size=(900, 20)).astype(float)
    df = spark.createDataFrame([(i, int(i < 300), r.tolist()) for i, r in enumerate(x)], "id long, bad int, f array<double>")
    made = smote(df, "bad", "id", "f", 1).collect()
    assert len(made) == 300
    for r in made:
        d = ((x[:300] - x[r["parent_id"]]) ** 2).sum(axis=1)
        assert r["neighbour_id"] in sorted((j for j in range(300) if j != r["parent_id"]), key=lambda j: (d[j], j))[:5]
