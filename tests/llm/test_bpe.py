"""Token ids against the tiktoken library, and the way back."""

import os
import random

import numpy as np
import pytest
import tiktoken

from ecotable.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_words_as_the_library_encodes_them(ranks, library):
    draw = random.Random(1)
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(1, 40))) for letters in ("ab", "etaoin", "théçñß", "=-_*", "日本語のa", "0123") for _ in range(800)]
    words = [w for w in words + ["a" * n for n in range(1, 70)] + ["x" * 20_000, "ab" * 9_999] if w.encode() not in ranks]
    ids, at = bpe.MergeReplay(ranks).encode([w.encode() for w in words])
    plain = tiktoken.Encoding("one", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    for i, w in enumerate(words):
        assert ids[at[i]:at[i + 1]].tolist() == plain.encode_ordinary(w), w[:50]


def test_texts_and_back(spark, ranks, library, sf001):
    odd = [None, "", " ", "\n\n  a", "<|endoftext|> it's", "é  　x 1234", "🙂🙃 \r\n\t ", "the " * 5000]
    texts = odd + [r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    back = bpe.decoded(bpe.encoded(docs, ranks), ranks).collect()
    assert sorted(back) == sorted(bpe.round_trip(docs, ranks).collect())
    for row in back:
        text = texts[row["id"]] or ""
        assert np.frombuffer(row["tokens"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["bytes"]).decode() == text
