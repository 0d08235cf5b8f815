"""Each stage of the corpus pipeline on small documents, and the whole of it."""

import os

import numpy as np
import pytest

import corpus_pipeline
from ecotable.llm.bpe import RANK_FILE, read_ranks

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id int, size int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 3 else None, None, None, 7, 7) for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def prose():
    rng = np.random.default_rng(8)
    words = [f"{a}{b}{c}" for a in "bdfgkm" for b in ("a", "e", "ou", "é") for c in ("n", "rt", "l", "st")]
    return lambda n: " ".join(rng.choice(words, n))


def test_stages_keep_clean_documents(spark, sf001, prose):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    clean = [prose(80) for _ in range(30)]
    shared = prose(60)
    texts = clean + [None, "", "123 456", clean[0], clean[1] + " end", prose(50) + shared + prose(50), prose(40) + shared, item + " " + prose(30)]
    docs = frame(spark, texts)
    ids = lambda df: {r["doc_id"] for r in df.collect()}
    stage = dict(corpus_pipeline.STAGES)
    assert ids(stage["language_id"](spark, docs, sf001)) == set(range(38)) - {30, 31, 32}
    assert ids(stage["near_duplicates"](spark, docs, sf001)) == set(range(38)) - {33, 34}
    assert ids(stage["benchmark_items"](spark, docs, sf001)) == set(range(37))
    out = stage["repeated_passages"](spark, docs.where("doc_id not in (33, 34)"), sf001)
    assert out.columns == docs.columns
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert {k: got[k] for k in range(30)} == dict(enumerate(clean))
    assert shared not in got[35] and shared not in got[36] and 31 not in got


def test_no_documents(spark, sf001):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), sf001).count() == 0


def test_whole_pipeline(spark, sf001):
    tokens = {rank: token for token, rank in read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)).items()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, sf001).collect()
    assert 0.7 * len(texts) < len(rows) < len(texts)
    whole = sum(b"".join(tokens[t] for t in np.frombuffer(r["tokens"], "<u4").tolist()).decode() == texts[r["doc_id"]] for r in rows)
    assert whole > 0.5 * len(rows)
