"""From raw documents to token ids: language, near copies, repeated passages, benchmark items, encoding.

Every stage takes the documents that the stage before has kept and returns
those that stay, with the columns they came with; the last returns their
tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.llm.bpe import RANK_FILE, encoded, read_ranks
from ecotable.llm.jaccard import similar_texts
from ecotable.llm.languages import UNKNOWN, fit, identified
from ecotable.llm.repeats import without_repeats
from ecotable.llm.tables import read_documents, saved
from ecotable.llm.tiling import covered_items


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), "text")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, null texts, and texts that fit clearly worse than labelled ones of like length.

    Where no text is labelled, all texts with letters stay.
    """
    model = fit(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rest = F.struct(*[c for c in docs.columns if c != "text"]).alias("rest")
    known = identified(docs.select("text", rest), model).where((F.col("lang_pred") != UNKNOWN) & F.col("fits"))
    return known.select(*["text" if c == "text" else f"rest.{c}" for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose sets of five-word shingles are similar by 0.8 or more."""
    first = similar_texts(_texts(docs), words=5, percent=80).where("id = component").select(F.col("id").alias("doc_id"))
    return docs.hint("merge").join(first, "doc_id", "left_semi").select(docs.columns)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out all passages of 200 bytes or more that occur more than once; drop what is blank then.

    Characters that a cut leaves incomplete go as well, and n_chars is counted again.
    """
    rest = [F.col(c).alias(f"rest_{c}") for c in docs.columns if c not in ("text", "n_chars")]
    cut = without_repeats(docs.select(F.col("doc_id").alias("id"), "text", *rest))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.size("spans") > 0, F.regexp_replace(text, "\ufffd", "")).otherwise(text)
    out = cut.select(text.alias("text"), *[F.col(f"rest_{c}").alias(c) for c in docs.columns if c not in ("text", "n_chars")])
    out = out.where(F.col("text").rlike(r"\S"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or in rearranged parts."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    found = covered_items(_texts(docs), items).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers, and their number."""
    out = encoded(_texts(docs), read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)))
    return out.select(F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language_id", language_id),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_items", benchmark_items),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
