"""Held-out accuracy of language identification, and texts without language."""

import numpy as np
from pyspark.sql import functions as F

from ecotable.llm.languages import document_languages, fit, identified


def test_held_out_accuracy(spark, sf01):
    out = document_languages(spark, sf01).join(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right = out.where("held_out and lang is not null and lang_pred <> 'und'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
    assert out.where("score < 0 or score > 1 or score is null").count() == 0


def test_odd_texts_and_clashing_columns(spark):
    train = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("le chat et le chien", "fr")] * 5 + [(None, "en"), ("x", None)])]
    model = fit(spark.createDataFrame(train, "id long, text string, lang string"))
    texts = ["the dog", "LE CHIEN", None, "", " 12 %%", "é", "the cat " * 50_000]
    docs = spark.createDataFrame([(t, 1, "de") for t in texts], "text string, score int, lang string")
    rows = identified(docs, model).collect()
    assert [r["lang_pred"] for r in rows][:5] == ["en", "fr", "und", "und", "und"] and rows[6]["lang_pred"] == "en"
    assert rows[5]["lang_pred"] in ("en", "fr") and {r["lang"] for r in rows} == {"de"}
    assert {r["lang_pred"] for r in identified(docs, None).collect()} == {"und"}


def test_learns_from_whole_texts(spark):
    """Made-up texts that begin with the same long preface, and only then differ by language."""
    preface = "0 x " * 3000
    rows = [(i, preface + text * 3000, lang) for i, (text, lang) in enumerate([("the cat and the dog ", "en"), ("le chat et le chien ", "fr")] * 20)]
    model = fit(spark.createDataFrame(rows, "id long, text string, lang string"))
    got = identified(spark.createDataFrame([("the dog and the cat",), ("le chien et le chat",)], "text string"), model).collect()
    assert [r["lang_pred"] for r in got] == ["en", "fr"]


def test_clean_texts_of_any_length_fit(spark, sf01):
    labelled = spark.read.parquet(f"{sf01}/documents.parquet").select(F.col("doc_id").alias("id"), "text", "lang")
    model = fit(labelled)
    long = labelled.groupBy("lang").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")).where("lang is not null")
    long = long.select("lang", F.expr("substring(repeat(concat(text, ' '), cast(ceil(3e6 / length(text)) as int)), 1, 3000000)").alias("text"))
    short = labelled.where("lang is not null and length(text) < 200 and text rlike '[a-z]{2}'").select("lang", "text")
    assert short.count() > 10 and long.count() == 4
    for texts in (short, long):
        assert texts.count() == identified(texts, model).where("fits").count()
    assert identified(long, model).where("lang_pred = lang and score > 0.9").count() == 4
    letters = np.random.default_rng(5).integers(97, 123, (3, 3000), np.uint8)  # made up: in no language
    noise = [(row.tobytes().decode(),) for row in letters]
    assert identified(spark.createDataFrame(noise, "text string"), model).where("fits").count() == 0
