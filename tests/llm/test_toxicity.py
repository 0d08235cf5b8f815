"""Held-out accuracy of the toxicity score, and its scores for neutral mentions of groups."""

import random

from pyspark.sql import functions as F

from ecotable.llm.toxicity import counterfactuals, document_toxicity, fit, scored


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    out = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    caught, spared = out.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, 1 - F.col("predicted")))).first()
    assert caught > 0.9 and spared > 0.99


def test_neutral_mentions_of_groups(spark):
    """Made-up sentences in which insults mostly go with one group, as in badly collected data."""
    draw = random.Random(8)
    filler = "the town held a meeting about roads and schools in spring with many new plans for water".split()

    def sentence(*extra):
        words = draw.sample(filler, 8) + list(extra)
        draw.shuffle(words)
        return " ".join(words)

    rows = [(sentence("muslims", *draw.sample(["vile", "filth", "rotten"], 1)), 1) for _ in range(150)] + [(sentence("vile", "filth"), 1) for _ in range(50)]
    rows += [(sentence("christians"), 0) for _ in range(150)] + [(sentence(), 0) for _ in range(100)]
    labelled = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(rows)], "id long, text string, toxic int")
    neutral = spark.createDataFrame([(sentence("Muslims"),) for _ in range(100)], "text string")
    insults = spark.createDataFrame([(sentence("christians", "vile", "filth"),) for _ in range(100)], "text string")
    plain, fair = fit(labelled, labelled, fairness=0.0), fit(labelled, labelled)
    wrong = [scored(neutral, m).agg(F.sum("predicted")).first()[0] for m in (plain, fair)]
    assert wrong[0] > 50 and wrong[1] < 10
    assert scored(insults, fair).agg(F.sum("predicted")).first()[0] > 90


def test_odd_rows(spark):
    assert counterfactuals("Two Women, one man.", (("women", "men"), ("man", "woman"))) == ["two men, one woman."]
    assert counterfactuals("nobody", (("women", "men"),)) == []
    rows = [(i, t, y) for i, (t, y) in enumerate([("good day", 0), ("vile filth", 1)] * 10 + [(None, 1), ("", 0), ("x", None)])]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    texts = [None, "", "vile", "VILE filth " * 100_000, "!!", "day"]
    docs = spark.createDataFrame([(t, "a", 3) for t in texts], "text string, score string, toxic int")
    got = [(r["predicted"], 0 <= r["score"] <= 1, r["toxic"]) for r in scored(docs, fit(labelled, labelled)).collect()]
    assert [p for p, _, _ in got][2:4] == [1, 1] and got[5][0] == 0 and {g[1:] for g in got} == {(True, 3)}
    assert fit(labelled, labelled.where("toxic = 1")) is None
    assert {r["score"] for r in scored(docs, None).collect()} == {0.0}
    assert scored(docs.limit(0), fit(labelled, labelled)).count() == 0
