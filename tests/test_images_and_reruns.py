"""Frozen networks, mask scores, flips, unscaled masks, reruns into one folder, and results at odd inputs."""

import struct
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ecotable.operators import image
from ecotable.plans import climate, images


def png(pixels: np.ndarray, depth: int, colour: int = 0, palette: bytes = b"") -> bytes:
    """A grey or palette file with samples of ``depth`` bits."""
    h, w = pixels.shape
    bits = (pixels[:, :, None] >> np.arange(depth)[::-1]) & 1
    rows = np.packbits(bits.reshape(h, -1).astype(np.uint8), axis=1)
    raw = b"".join(b"\0" + r.tobytes() for r in rows)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, depth, colour, 0, 0, 0)) + (chunk(b"PLTE", palette) if palette else b"")
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_masks_keep_their_numbers():
    mask, k = np.arange(12).reshape(3, 4) % 6, image.kernels()
    for data in (png(mask, 4), png(mask, 8), png(mask, 4, 3, bytes(range(18)))):
        assert (k.decode_png(data, stored=True)[0][:, :, 0] == mask).all()
    assert k.decode_png(png(mask, 4))[0].max() == 5 * 17


def test_flip_comes_before_the_turn():
    img, angle = np.random.default_rng(2).random((9, 9, 1)), 0.4
    moved = images.moved_image(img, True, False, angle, 1.0)
    assert np.allclose(moved, images.moved_image(img, False, False, angle, 1.0)[:, ::-1])  # an output at x takes what -x took


def test_network_equals_plain_loops(spark, sf001):
    network = images.read_table(spark, sf001, "frozen_networks").first().asDict(recursive=True)
    row = images.pretrained_feature_inference(spark, sf001).orderBy("path").first()
    k = image.kernels()
    src = images.good_landcover(spark, sf001).where(F.col("path") == row["path"]).first()
    x = k.resize_bilinear(k.rgb(np.frombuffer(src["data"], np.uint8).reshape(src["height"], src["width"], -1)), network["input_size"], network["input_size"]) / 255
    for layer in network["layers"]:
        n, size = x.shape[0], layer["size"]
        if layer["kind"] == "max_pool":
            x = np.array([[x[i:i + size, j:j + size].max(axis=(0, 1)) for j in range(0, n, size)] for i in range(0, n, size)])
            continue
        w, out = np.array(layer["weights"]).reshape(size, size, x.shape[2], -1), np.zeros((n, n, layer["channels_out"]))
        for i in range(n):
            for j in range(n):
                for di in range(size):
                    for dj in range(size):
                        a, b = i + di - size // 2, j + dj - size // 2
                        if 0 <= a < n and 0 <= b < n:
                            out[i, j] += x[a, b] @ w[di, dj]
        x = np.maximum(out + np.array(layer["bias"]), 0)
    assert row["features"] == pytest.approx(x.reshape(-1).tolist())


def test_masks_against_scores(spark):
    truth = np.array([[0, 5], [2, 9]], np.uint8)
    scores = np.zeros((4, 6), np.float32)
    scores[1, [3, 5]] = 0.5  # a tie goes to class 3
    scores[2, 2] = 1
    masks = spark.createDataFrame([("a", 2, 2, 1, bytearray(truth.tobytes()))], "stem string, height int, width int, channels int, data binary")
    rows = [("a", 2, 2, scores.reshape(-1).tolist()), ("b", 2, 2, scores.reshape(-1).tolist())]
    got = images.mask_confusion(masks, spark.createDataFrame(rows, "stem string, height int, width int, scores array<float>"))
    assert {tuple(r) for r in got.collect()} == {(0, 0, 1), (5, 3, 1), (2, 2, 1)}


def test_segmentation_scores(spark, sf01):
    out = {(r["metric"], r["class"]): r["value"] for r in images.segmentation_evaluation(spark, sf01).collect()}
    assert len(out) == 8 and 0 < out["pixel_accuracy", None] <= 1
    known = [v for (m, _), v in out.items() if m == "iou" and v is not None]
    assert out["mean_iou", None] == pytest.approx(np.mean(known))


def test_band_without_values_has_a_row(spark, sf001, monkeypatch):
    whole = climate.tiles(spark, sf001)
    blank = whole.withColumn("values", F.when(F.col("band") == 4, F.transform("values", lambda v: F.lit(float("nan")).cast("float"))).otherwise(F.col("values")))
    monkeypatch.setattr(climate, "tiles", lambda *_: blank)
    rows = {(r["scenario"], r["band"]): r for r in climate.climate_band_stats(spark, sf001).collect()}
    assert len(rows) == whole.select("scenario", "band").distinct().count()
    assert rows["current", 4]["cells"] == 0 and rows["current", 4]["mean"] is None and rows["current", 5]["cells"] > 0


def test_tasks_hold_the_pixels_of_few_images(spark, monkeypatch):
    files = pd.DataFrame({"path": [str(i) for i in range(1000)], "content": [png(np.full((2, 2), i % 7), 8) for i in range(1000)]})
    df = spark.createDataFrame([], "path string, content binary, data binary, width int, height int, channels int")
    monkeypatch.setattr(type(df), "mapInPandas", lambda self, fn, schema: fn)
    decoded = list(image.decode(df, "content", ["path"], stored=True)(iter([files])))
    made = list(image.map_pixels(df, ["path"], lambda px, rec: [{"v": int(px[0, 0, 0])}] * 3, "v int")(iter([pd.concat(decoded)])))
    assert max(map(len, decoded)) <= 128 and max(map(len, made)) <= 3 * 128
    assert pd.concat(made)["v"].tolist() == [i % 7 for i in range(1000) for _ in range(3)]
