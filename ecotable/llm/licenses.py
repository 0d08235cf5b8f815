"""Licences of files: statements matched to templates, and inherited from folders.

Passages that may state a licence are compared with licence templates by the
cosine of TF-IDF vectors.  A file without a statement takes the licence of the
licence file in the nearest folder above it.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ecotable.llm.tables import saved

MENTIONS = r"(?i)licen[sc]e|copyright|rights reserved|public domain|free software|permission is hereby|redistribution and use"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([.-][^/]*)?$"
TOKEN = r"[a-z]+|[0-9]+"
THRESHOLD = 0.6


def license_templates() -> dict[str, list[str]]:
    """Common licences with the statements that announce them."""
    return json.loads(Path(__file__).with_name("license_templates.json").read_text())


def _template_vectors(df: DataFrame, templates: dict[str, list[str]]) -> tuple[DataFrame, Column]:
    """Unit TF-IDF vectors of the statements as (license, statement, token, weight), and a map of token weights."""
    texts = [(name, Counter(re.findall(TOKEN, text.lower()))) for name, own in sorted(templates.items()) for text in own]
    frequency = Counter(token for _, counts in texts for token in counts)
    idf = {token: 1 + math.log(len(texts) / n) for token, n in frequency.items()}
    rows = []
    for k, (name, counts) in enumerate(texts):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        rows += [{"license": name, "statement": k, "token": t, "weight": n * idf[t] / norm} for t, n in sorted(counts.items())]
    kind = "array<struct<license string, statement int, token string, weight double>>"
    table = df.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))
    return table, F.from_json(F.lit(json.dumps(idf)), "map<string,double>"), 1 + math.log(len(texts))


def stated_licenses(files: DataFrame, templates: dict[str, list[str]], threshold: float = THRESHOLD) -> DataFrame:
    """The best matching licence of each file that states one, as (path, license, score).

    Every line and every paragraph that mentions a licence is compared with all
    templates.  Ties go to the licence that is first by name.
    """
    vectors, idf, unseen = _template_vectors(files, templates)
    mentioned = files.where(F.col("text").rlike(MENTIONS))
    passages = F.array_distinct(F.concat(F.split("text", r"\r?\n"), F.split("text", r"\r?\n[^\p{L}\p{N}]*\r?\n")))
    passages = mentioned.select("path", F.posexplode(F.filter(passages, lambda p: p.rlike(MENTIONS))).alias("passage", "words"))
    tokens = passages.select("path", "passage", F.explode(F.regexp_extract_all(F.lower("words"), F.lit(f"({TOKEN})"))).alias("token"))
    counted = tokens.groupBy("path", "passage", "token").agg(F.count("*").alias("n"))
    counted = counted.withColumn("weight_here", F.col("n") * F.coalesce(idf[F.col("token")], F.lit(unseen)))
    counted = saved(counted, "license-tokens")
    norms = counted.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("weight_here") ** 2)).alias("norm"))
    scores = counted.join(vectors, "token").groupBy("path", "passage", "license", "statement").agg(F.sum(F.col("weight_here") * F.col("weight")).alias("dot"))
    scores = scores.join(norms, ["path", "passage"]).withColumn("score", F.round(F.col("dot") / F.col("norm"), 9)).where(F.col("score") >= threshold)
    return scores.groupBy("path").agg(F.min(F.struct(-F.col("score"), "license")).alias("best")).select(
        "path", F.col("best.license").alias("license"), (-F.col("best.col1")).alias("score"))


def file_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """Licence of every file of ``files`` (unique path string, text string).

    Returns (path, license, score, found): ``found`` is ``stated`` for a
    statement in the file itself, ``inherited`` for one in the licence file of
    the nearest folder above, and null where there is neither.  Null and empty
    texts state nothing.  A file with a null path can only state its own.
    """
    stated = saved(stated_licenses(files, templates or license_templates(), threshold), "stated-licenses")
    folder = F.regexp_replace("path", "[^/]*$", "")
    own = files.select("path", folder.alias("folder")).join(stated, "path", "left")

    holding = stated.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(F.min(F.struct(-F.col("score"), "path", "license")).alias("best"))
    names = F.split(F.regexp_replace("folder", "/$", ""), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(names)), lambda k: F.when(k == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(names, 1, k), "/"), F.lit("/"))))
    folders = files.select(folder.alias("folder")).where("folder is not null").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(holding, "above").groupBy("folder").agg(F.max(F.struct(F.length("above"), "best")).alias("near"))
    nearest = nearest.select("folder", F.col("near.best.license").alias("from_folder"))
    return own.join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "from_folder").alias("license"), "score",
        F.when(F.col("license").isNotNull(), "stated").when(F.col("from_folder").isNotNull(), "inherited").alias("found"))
