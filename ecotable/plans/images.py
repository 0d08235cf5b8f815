"""Land-cover and aerial image jobs over a table of image files.

The files arrive as rows ``(path, modification_time, length, content)``, the
shape of Spark's binary-file source.  Land-cover pictures sit in one folder
per class; aerial tiles have masks under a parallel folder with the same
file stem.  Decoding and pixel arithmetic run per task in NumPy
(:mod:`ecotable.operators.image`); splitting, ranking, pairing, joins and
every aggregate are Spark operations.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecotable.functions.hashing import hash_unit
from ecotable.operators import image, metrics
from ecotable.operators.ranking import hash_rank
from ecotable.operators.splits import stratified_split
from ecotable.session import output_path
from ecotable.sources import read_table, write_table

LANDCOVER = "landcover/"
AERIAL_IMAGES = "aerial/images/"
AERIAL_MASKS = "aerial/masks/"
SIZE = 32
TILE = 16
MASK_CLASSES = 6
SPLIT_SEED = 42
HIDDEN_UNITS = 64


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def landcover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land-cover files with their class: the file-name prefix when it matches the folder up to case."""
    f = files(spark, data_dir).where(F.col("path").startswith(LANDCOVER))
    parts = F.split("path", "/")
    folder = F.element_at(parts, 2)
    prefix = F.regexp_extract(F.element_at(parts, -1), r"^(.*)_[^_]*$", 1)
    cls = F.when(F.lower(prefix) == F.lower(folder), prefix).otherwise(folder)
    return f.select("path", cls.alias("class"), "content")


def class_labels(classes: DataFrame) -> dict[str, int]:
    """Number of each class in a classifier, which has an output for each of them."""
    return {r["class"]: r["label"] for r in numbered_classes(classes).collect()}


def numbered_classes(classes: DataFrame) -> DataFrame:
    """Distinct classes numbered from 0 in the order of their names."""
    return classes.select("class").distinct().withColumn("label", F.row_number().over(Window.orderBy("class")) - 1)


def decoded_landcover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every land-cover file decoded: ok flag, header sizes, raw pixels, class and label."""
    lc = landcover_files(spark, data_dir)
    decoded = image.decode(lc, "content", ["path", "class"])
    return decoded.join(numbered_classes(lc), "class", "left").select(*decoded.columns, "label")


def good_landcover(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded_landcover(spark, data_dir).where(F.col("ok"))


def image_manifest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Labelled land-cover manifest with decoded sizes; undecodable files are also written apart."""
    decoded = decoded_landcover(spark, data_dir).drop("data").persist()
    rejects = decoded.where(~F.col("ok")).select("path", "class", "error")
    write_table(rejects, output_path(spark, "image_rejects", output_dir))
    return decoded.select("path", "class", "label", "width", "height", "channels", "ok")


def split_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good land-cover images split 80/20 within each class by hashed rank."""
    return stratified_split(good_landcover(spark, data_dir), "class", "path", 0.8, seed=SPLIT_SEED)


def image_split_store(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split good images 80/20 per class and store them, with pixels, partitioned by split and class."""
    split = split_images(spark, data_dir)
    stored = write_table(
        split.select("path", "label", "width", "height", "channels", "data", "split", "class"),
        output_path(spark, "landcover_split", output_dir), partition_by=["split", "class"],
    )
    return stored.select("path", "class", "split")


def resized(df: DataFrame, keep: list[str]) -> DataFrame:
    """32 x 32 bilinear RGB scaled to [0, 1] as a row-major float array."""
    k = image.kernels()

    def fn(px, rec):
        return {"pixels": (k.resize_bilinear(k.rgb(px), SIZE, SIZE) / 255.0).astype(np.float32).reshape(-1).tolist()}

    return image.map_pixels(df, keep, fn, "pixels array<float>")


def image_resize_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good land-cover image at 32 x 32, pixels in [0, 1]."""
    return resized(good_landcover(spark, data_dir), ["path", "label"])


def moved_image(img: np.ndarray, flip_x: bool, flip_y: bool, angle: float, zoom: float) -> np.ndarray:
    """``img`` flipped, then turned and scaled about its centre; bilinear, mirrored beyond its edges."""
    h, w = img.shape[:2]
    y, x = np.meshgrid(np.arange(h) + 0.5 - h / 2, np.arange(w) + 0.5 - w / 2, indexing="ij")
    x, y = -x if flip_x else x, -y if flip_y else y
    from_x = zoom * (x * np.cos(angle) - y * np.sin(angle)) + w / 2 - 0.5
    from_y = zoom * (x * np.sin(angle) + y * np.cos(angle)) + h / 2 - 0.5

    def mirrored(i: np.ndarray, n: int) -> np.ndarray:
        i = i % (2 * n)
        return np.where(i < n, i, 2 * n - 1 - i)

    x0, y0 = np.floor(from_x).astype(int), np.floor(from_y).astype(int)
    fx, fy = (from_x - x0)[..., None], (from_y - y0)[..., None]
    rows, cols = (mirrored(y0, h), mirrored(y0 + 1, h)), (mirrored(x0, w), mirrored(x0 + 1, w))
    top = img[rows[0], cols[0]] * (1 - fx) + img[rows[0], cols[1]] * fx
    bottom = img[rows[1], cols[0]] * (1 - fx) + img[rows[1], cols[1]] * fx
    return top * (1 - fy) + bottom * fy


def image_augment(spark: SparkSession, data_dir: str, epochs: int = 3) -> DataFrame:
    """A newly flipped, rotated and zoomed copy of every training image for each epoch, by seeded draws."""
    k = image.kernels()
    draws = F.array(*[hash_unit(f"{SPLIT_SEED}:{e}:{i}", "path") for e in range(1, epochs + 1) for i in range(1, 5)])
    train = split_images(spark, data_dir).where(F.col("split") == "train").withColumn("draws", draws)

    def fn(px, rec):
        img = k.resize_bilinear(k.rgb(px), SIZE, SIZE) / 255.0
        out = []
        for e in range(epochs):
            u = rec["draws"][4 * e:4 * e + 4]
            move = {"flip_x": bool(u[0] < 0.5), "flip_y": bool(u[1] < 0.5), "angle": 0.2 * np.pi * (2 * u[2] - 1),
                    "zoom": 1 + 0.2 * (2 * u[3] - 1)}
            out.append({"epoch": e + 1, **move, "pixels": moved_image(img, **move).astype(np.float32).reshape(-1).tolist()})
        return out

    made = image.map_pixels(train, ["path", "label"], fn, "epoch int, flip_x boolean, flip_y boolean, angle double, "
                            "zoom double, pixels array<float>", extra=["draws"])
    return made.select("path", "epoch", "label", "flip_x", "flip_y", "angle", "zoom", "pixels")


def image_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and colour channel: images, pixel values, mean and sample sd at original size."""

    def fn(px, rec):
        values = px[:, :, :3].reshape(-1, 3).astype(np.float64) if px.shape[2] >= 3 else \
            np.repeat(px[:, :, :1].reshape(-1, 1), 3, axis=1).astype(np.float64)
        n = values.shape[0]
        mean = values.mean(axis=0)
        m2 = ((values - mean) ** 2).sum(axis=0)
        return [{"channel": ch, "n": n, "m": float(mean[i]), "m2": float(m2[i])} for i, ch in enumerate("rgb")]

    per = image.map_pixels(good_landcover(spark, data_dir), ["class"], fn,
                           "channel string, n long, m double, m2 double")
    agg = per.groupBy("class", "channel").agg(
        F.count(F.lit(1)).alias("images"), F.sum("n").alias("pixels"),
        F.sum(F.col("n") * F.col("m")).alias("s1"), F.sum("m2").alias("m2"),
        F.sum(F.col("n") * F.col("m") * F.col("m")).alias("s2"),
    )
    mean = F.col("s1") / F.col("pixels")
    # Pooled sum of squares: within-image parts plus between-image spread around the class mean.
    total_m2 = F.col("m2") + F.col("s2") - F.col("pixels") * mean * mean
    return agg.select(
        "class", "channel", F.col("images").cast("long"), F.col("pixels").cast("long"), mean.alias("mean"),
        F.sqrt(F.greatest(total_m2, F.lit(0.0)) / (F.col("pixels") - 1)).alias("sd"),
    )


def balanced_image_subset(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """At most ``n`` good images per class, the first by hashed rank."""
    ranked = hash_rank(good_landcover(spark, data_dir), "class", SPLIT_SEED, "path", "path", "rank")
    return ranked.where(F.col("rank") <= n).select("path", "class", F.col("rank").cast("int"))


def mask_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    f = files(spark, data_dir).select("path")
    stem = F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"^(.*?)(\.[^.]*)?$", 1)
    images = f.where(F.col("path").startswith(AERIAL_IMAGES)).select(stem.alias("stem"), F.col("path").alias("image_path"))
    masks = f.where(F.col("path").startswith(AERIAL_MASKS)).select(stem.alias("stem"), F.col("path").alias("mask_path"))
    pairs = images.join(masks, "stem", "full")
    status = (F.when(F.col("image_path").isNotNull() & F.col("mask_path").isNotNull(), "paired")
              .when(F.col("image_path").isNotNull(), "image_only").otherwise("mask_only"))
    return pairs.select("stem", "image_path", "mask_path", status.alias("status"))


def image_mask_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aerial tiles paired with their masks by stem, with orphans of either kind."""
    return mask_pairs(spark, data_dir)


def decoded_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    paired = mask_pairs(spark, data_dir).where(F.col("status") == "paired")
    content = files(spark, data_dir).select(F.col("path").alias("mask_path"), "content")
    return image.decode(paired.join(content, "mask_path"), "content", ["stem", "image_path"], stored=True).where(F.col("ok"))


def mask_class_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel count and share of each mask class per paired mask, and totals over all masks (stem NULL)."""

    def fn(px, rec):
        counts = np.bincount(px[:, :, 0].reshape(-1), minlength=256)[:MASK_CLASSES]
        total = px.shape[0] * px.shape[1]
        return [{"class": c, "count": int(counts[c]), "pixels": total} for c in range(MASK_CLASSES)]

    per = image.map_pixels(decoded_masks(spark, data_dir), ["stem"], fn,
                           "class int, count long, pixels long").persist()
    rows = per.select("stem", "class", "count", (F.col("count") / F.col("pixels")).alias("share"))
    totals = per.groupBy("class").agg(F.sum("count").alias("count"), F.sum("pixels").alias("pixels")).select(
        F.lit(None).cast("string").alias("stem"), "class", "count", (F.col("count") / F.col("pixels")).alias("share")
    )
    return rows.unionByName(totals)


def image_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-overlapping 16 x 16 tiles of each good image; partial tiles dropped. tile_x, tile_y are tile indices."""

    def fn(px, rec):
        h, w = px.shape[:2]
        out = []
        for ty in range(h // TILE):
            for tx in range(w // TILE):
                tile = px[ty * TILE:(ty + 1) * TILE, tx * TILE:(tx + 1) * TILE]
                out.append({"tile_x": tx, "tile_y": ty, "pixels": tile.astype(np.int32).reshape(-1).tolist()})
        return out

    return image.map_pixels(good_landcover(spark, data_dir), ["path"], fn,
                            "tile_x int, tile_y int, pixels array<int>")


def filter_features(df: DataFrame, keep: list[str]) -> DataFrame:
    """Resize to 32 x 32, scale to [0, 1], then Sobel edges, ReLU and 2 x 2 max pooling: 512 values."""
    k = image.kernels()
    bank = [image.SOBEL_HORIZONTAL, image.SOBEL_VERTICAL]

    def fn(px, rec):
        img = k.resize_bilinear(k.rgb(px), SIZE, SIZE) / 255.0
        return {"features": k.edge_features(img, bank).tolist()}

    return image.map_pixels(df, keep, fn, "features array<double>")


def image_filter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed edge-filter features of every good land-cover image."""
    return filter_features(good_landcover(spark, data_dir), ["path", "label"])


def classifier_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, int]]:
    lc = landcover_files(spark, data_dir)
    labels = class_labels(lc)
    split = split_images(spark, data_dir)
    feats = filter_features(split, ["path", "class", "label", "split"])
    return feats.select("path", "class", "label", "split", array_to_vector("features").alias("fv")).persist(), labels


def fit_head(train: DataFrame, n_classes: int, seed: int = 42) -> PipelineModel:
    """Dense head: 512 inputs, one sigmoid hidden layer, softmax over the classes."""
    mlp = MultilayerPerceptronClassifier(featuresCol="fv", labelCol="label_d", layers=[512, HIDDEN_UNITS, n_classes],
                                         maxIter=300, seed=seed, solver="l-bfgs", tol=1e-6)
    return Pipeline(stages=[mlp]).fit(train.withColumn("label_d", F.col("label").cast("double")))


def landcover_classifier(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dense head on filter features of training images; per-class and averaged test scores."""
    data, labels = classifier_data(spark, data_dir)
    model = fit_head(data.where(F.col("split") == "train"), len(labels))
    path = output_path(spark, "landcover_head", output_dir)
    model.write().save(path)
    names = F.create_map(*[x for name, i in labels.items() for x in (F.lit(float(i)), F.lit(name))])
    scored = PipelineModel.load(path).transform(data.where(F.col("split") == "test"))
    report = scored.select(F.col("class").alias("truth"), names[F.col("prediction")].alias("predicted"))
    return metrics.classification_report(report, "truth", "predicted")


def network_features(df: DataFrame, keep: list[str], network: dict) -> DataFrame:
    """Run a frozen image network over decoded images: ``features`` are the values of its last layer, row by row.

    ``network`` has input_size and layers (kind, size, channels_in,
    channels_out, weights, bias).  Convolutions keep the size of their input
    and end in a ReLU; pooling windows do not overlap.
    """
    k, side, layers = image.kernels(), network["input_size"], []
    for layer in network["layers"]:
        shape = (layer["size"], layer["size"], layer["channels_in"], layer["channels_out"])
        conv = layer["kind"] == "conv"
        layers.append((layer["size"], np.array(layer["weights"], np.float64).reshape(shape) if conv else None, np.array(layer["bias"], np.float64)))

    def fn(px, rec):
        x = k.resize_bilinear(k.rgb(px), side, side) / 255.0
        for size, weights, bias in layers:
            x = k.max_pool(x, size) if weights is None else np.maximum(k.convolved(x, weights) + bias, 0.0)
        return {"features": x.reshape(-1).tolist()}

    return image.map_pixels(df, keep, fn, "features array<double>")


def pretrained_feature_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every good land-cover image from the supplied frozen network."""
    network = read_table(spark, data_dir, "frozen_networks").orderBy("network").first().asDict(recursive=True)  # one small network
    return network_features(good_landcover(spark, data_dir), ["path", "class", "label"], network).withColumn("network", F.lit(network["network"]))


def mask_confusion(masks: DataFrame, scores: DataFrame) -> DataFrame:
    """Pixels by true and predicted class, ``truth, pred, n``; the class with the highest score is predicted, the lowest on ties.

    Masks and scores are paired by stem; those of different sizes, and pixels of unknown class, are left out.
    """
    sized = masks.join(scores.withColumnRenamed("height", "rows").withColumnRenamed("width", "cols"), "stem").where("height = rows and width = cols")

    def fn(px, rec):
        truth = px[:, :, 0].reshape(-1).astype(int)
        pred = np.asarray(rec["scores"], np.float32).reshape(len(truth), -1).argmax(axis=1)
        known = truth < MASK_CLASSES
        counts = np.bincount(truth[known] * MASK_CLASSES + pred[known], minlength=MASK_CLASSES**2)
        return [{"truth": i // MASK_CLASSES, "pred": i % MASK_CLASSES, "n": int(n)} for i, n in enumerate(counts) if n]

    return image.map_pixels(sized, ["stem"], fn, "truth int, pred int, n long", ["scores"]).groupBy("truth", "pred").agg(F.sum("n").alias("n"))


def segmentation_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel accuracy, intersection over union per class and their mean, of the supplied mask scores against the true masks."""
    matrix = mask_confusion(decoded_masks(spark, data_dir), read_table(spark, data_dir, "mask_scores")).persist()
    hit = F.sum(F.when(F.col("truth") == F.col("pred"), F.col("n")).otherwise(0))
    accuracy = matrix.agg(F.try_divide(hit.cast("double"), F.sum("n")).alias("value")).select(
        F.lit("pixel_accuracy").alias("metric"), F.lit(None).cast("int").alias("class"), "value")
    sides = matrix.select("truth", "pred", "n", F.explode(F.array_distinct(F.array("truth", "pred"))).alias("class"))
    union = sides.groupBy("class").agg((hit.cast("double") / F.sum("n")).alias("value"))  # each pixel counts once for a class
    classes = spark.range(MASK_CLASSES).select(F.col("id").cast("int").alias("class"))
    iou = classes.join(union, "class", "left").select(F.lit("iou").alias("metric"), "class", "value")
    mean_iou = iou.agg(F.avg("value").alias("value")).select(F.lit("mean_iou").alias("metric"), F.lit(None).cast("int").alias("class"), "value")
    return accuracy.unionByName(iou).unionByName(mean_iou)


# Reference SQL (DuckDB, tables as views) for the jobs whose result SQL can state exactly.

IMAGE_MASK_PAIRS_SQL = r"""
WITH f AS (SELECT path, regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*?)(\.[^.]*)?$', 1) AS stem FROM image_files),
i AS (SELECT stem, path AS image_path FROM f WHERE starts_with(path, 'aerial/images/')),
m AS (SELECT stem, path AS mask_path FROM f WHERE starts_with(path, 'aerial/masks/'))
SELECT coalesce(i.stem, m.stem) AS stem, image_path, mask_path,
       CASE WHEN image_path IS NOT NULL AND mask_path IS NOT NULL THEN 'paired'
            WHEN image_path IS NOT NULL THEN 'image_only' ELSE 'mask_only' END AS status
FROM i FULL OUTER JOIN m ON i.stem = m.stem
"""
