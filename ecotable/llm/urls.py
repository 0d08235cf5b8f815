"""Which web addresses to keep: rules for hosts and paths, and a word model for the rest.

Names in hosts are often several words written together.  They are cut into
the most probable words under a unigram model of all addresses, and a
multinomial naive Bayes model scores the words of host and path.  The counts of
all words stay in a table; each name is cut with the counts of its own parts.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST_WORD, LONGEST_WORD = 3, 24
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), UPPER, LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule, as (rule, verdict), whose host is ``host`` or a domain above it and whose path starts ``path``."""
    out = F.lit(None).cast("struct<rule string, verdict string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


class WordSplitter:
    """Cuts names into words so that the product of the words' frequencies is largest.

    ``counts`` come from names that may themselves be several words, so a whole
    name counts as a word only if it is one of ``words``.  ``total`` is the sum
    of all counts where ``counts`` has only those that the names need.
    """

    def __init__(self, counts: dict[str, int], words: set[str], total: int | None = None):
        total = (sum(counts.values()) if total is None else total) + 1
        self.cost = {word: -math.log(n / total) for word, n in counts.items() if len(word) >= SHORTEST_WORD or word in words}
        self.whole = words
        self.known: dict[str, list[str]] = {}

    def split(self, name: str) -> list[str]:
        """Words of ``name``.  A name that is not made of known words alone stays in one piece."""
        if name not in self.known:
            best = [0.0] + [math.inf] * len(name)
            back = [0] * (len(name) + 1)
            for end in range(1, len(name) + 1):
                for k in range(max(0, end - LONGEST_WORD), end):
                    cost = best[k] + self.cost.get(name[k:end], math.inf)
                    if cost < best[end] and (end - k < len(name) or name in self.whole):
                        best[end], back[end] = cost, k
            words, end = [], len(name)
            while end and best[-1] < math.inf:
                words.append(name[back[end]:end])
                end = back[end]
            self.known[name] = words[::-1] or [name] * bool(name)
        return self.known[name]

    def words(self, text: str) -> list[str]:
        return [w for name in re.findall("[a-z]+", text.lower()) for w in self.split(name)]


def parts(name: str) -> set[str]:
    """All strings in ``name`` that can be a word."""
    return {name[k:end] for k in range(len(name)) for end in range(k + 1, min(k + LONGEST_WORD, len(name)) + 1)}


def word_counts(pages: DataFrame) -> DataFrame:
    """How often each word stands between separators in the hosts and paths of ``pages``: (word, count).

    Names longer than any word are joined words and are not counted.
    """
    names = F.regexp_extract_all(F.lower(F.concat_ws("/", "host", "path")), F.lit(f"(?<![a-z])([a-z]{{1,{LONGEST_WORD}}})(?![a-z])"))
    return pages.select(F.explode(names).alias("word")).groupBy("word").count()


def name_odds(names: DataFrame, counts: DataFrame, total: int, words: set[str], odds: dict[str, float]) -> DataFrame:
    """Sum of the ``odds`` of the words in each of the distinct ``names`` (name string), where it is not 0."""

    def candidates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 1000):
                rows = [(key, w) for key, name in frame.iloc[first:first + 1000].itertuples(index=False) for w in parts(name) if len(w) >= SHORTEST_WORD or w in words]
                yield pd.DataFrame(rows, columns=["key", "word"])

    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for name, known in zip(frame["name"], frame["known"]):
                own = Counter({w["word"]: w["count"] for w in known} if known is not None else {})
                own.update(parts(name) & words)
                out.append(sum(odds.get(w, 0.0) for w in WordSplitter(own, words, total).split(name)))
            yield pd.DataFrame({"name": frame["name"], "odds": out})

    names = names.select(F.sha2("name", 256).alias("key"), "name")  # a name can be long, and has many parts
    known = names.mapInPandas(candidates, "key string, word string").join(counts, "word")
    known = known.groupBy("key").agg(F.collect_list(F.struct("word", "count")).alias("known"))
    return names.join(known, "key", "left").select("name", "known").mapInPandas(scored, "name string, odds double").where("odds <> 0")


def train(examples: dict[str, list[str]], splitter: WordSplitter) -> tuple[float, dict[str, float]]:
    """Log odds for ``block``: the prior, and what each word of the labelled ``examples`` adds."""
    counts = {label: Counter(w for text in examples[label] for w in splitter.words(text)) for label in ("block", "allow")}
    seen = set(counts["block"]) | set(counts["allow"])
    size = {label: sum(c.values()) + len(seen) for label, c in counts.items()}
    odds = {w: math.log((counts["block"][w] + 1) / size["block"]) - math.log((counts["allow"][w] + 1) / size["allow"]) for w in seen}
    return -0.5, odds  # most addresses are fine


def judged(pages: DataFrame, rules: list[tuple[str, str]] | None = None, examples: dict[str, list[str]] | None = None) -> DataFrame:
    """Verdict for every row of ``pages`` (id long, url string).

    Returns (id, host, path, rule, verdict, score): the longest matching rule
    decides; without one the word model does, and an address without known
    words is allowed.  ``score`` is the model's log odds for ``block``.
    """
    examples = examples or json.loads(Path(__file__).with_name("url_examples.json").read_text())
    host, path = host_and_path(F.col("url"))
    pages = pages.select("id", host.alias("host"), path.alias("path"))
    words = {w for own in examples.values() for text in own for w in text.split("-")}
    counts = word_counts(pages)
    total = (counts.agg(F.sum("count")).first()[0] or 0) + len(words)
    needed = {w for own in examples.values() for text in own for name in re.findall("[a-z]+", text.lower()) for w in parts(name)}
    needed = pages.sparkSession.createDataFrame([(w,) for w in sorted(needed)], "word string")
    own = Counter({r["word"]: r["count"] for r in counts.join(F.broadcast(needed), "word").collect()})  # no more than the examples have
    own.update(words)
    prior, odds = train(examples, WordSplitter(own, words, total))

    addresses = pages.select("host", "path").distinct()
    names = addresses.select("host", "path", F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit("([a-z]+)"))).alias("name"))
    found = names.join(name_odds(names.select("name").distinct(), counts, total, words, odds), "name")
    found = found.groupBy("host", "path").agg(F.array_sort(F.collect_list("odds")).alias("odds"))  # sorted: the same sum in every run
    score = F.aggregate(F.coalesce("odds", F.array().cast("array<double>")), F.lit(prior), lambda a, b: a + b)
    out = pages.join(found, ["host", "path"], "left").select("id", "host", "path", score.alias("score"))
    out = out.withColumn("match", matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    verdict = F.coalesce("match.verdict", F.when(F.col("score") > 0, "block").otherwise("allow"))
    return out.select("id", "host", "path", "match.rule", verdict.alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path and verdict of the address of every page."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    return judged(pages.select(F.col("page_id").alias("id"), "url")).withColumnRenamed("id", "page_id")
