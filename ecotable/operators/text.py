"""Text operators as column expressions and DataFrame joins.

Cleaning, hashtag splitting, tokenising, stop words, suffix stemming,
lexicon scores and word-vector means all stay inside the JVM: regular
expressions, higher-order array functions, ``posexplode`` and hash
aggregates.  Lookup tables (stop lists, lexicons, vectors) are joined, and
broadcast only when a row count proves them small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# HTML character references: named (&amp;) or decimal (&#39;).
ENTITY_PATTERN = r"&[A-Za-z]+;|&#[0-9]+;"
URL_PATTERN = r"https?://\S*"
MENTION_PATTERN = r"@\S*"
HASHTAG_BODY = r"[\p{L}\p{N}]+"
# A lower-case letter directly followed by an upper-case one: where CamelCase tags split.
CASE_BOUNDARY = r"(\p{Ll})(?=\p{Lu})"
# A repost starts with the whole word RT (case-sensitive).
REPOST_PATTERN = r"^RT(?![\p{L}\p{N}_])"
# Suffixes tried in order by the stemmer; one is removed if at least three characters remain.
STEM_SUFFIXES = ["ing", "ed", "es", "s", "th"]


def split_camel(tag: Column) -> Column:
    """Insert a space at every lower-to-upper case boundary."""
    return F.regexp_replace(tag, CASE_BOUNDARY, "$1 ")


def expand_hashtags(text: Column) -> Column:
    """Drop each ``#`` and split the tag after it at its case boundaries.

    The text is cut at ``#``; every piece after the first starts with the
    tag body, which is split and glued back to the rest of its piece.
    """
    pieces = F.split(text, "#", -1)

    def expand(piece: Column, i: Column) -> Column:
        body = F.regexp_extract(piece, "^" + HASHTAG_BODY, 0)
        rest = F.substring(piece, F.length(body) + 1, 2147483647)
        return F.when(i == 0, piece).otherwise(F.concat(split_camel(body), rest))

    return F.array_join(F.transform(pieces, expand), "")


def clean_text(message: Column) -> Column:
    """Entities, links and mentions out; hashtags split; letters only; lower case; single spaces."""
    t = F.regexp_replace(message, ENTITY_PATTERN, "")
    t = F.regexp_replace(t, URL_PATTERN, "")
    t = F.regexp_replace(t, MENTION_PATTERN, "")
    t = expand_hashtags(t)
    t = F.regexp_replace(t, r"[^\p{L}\s]", " ")
    t = F.lower(t)
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def is_repost(message: Column) -> Column:
    return F.trim(message).rlike(REPOST_PATTERN)


def hashtags(message: Column) -> Column:
    """Array of the tag bodies of ``message`` in order of appearance."""
    return F.regexp_extract_all(message, F.lit("#(" + HASHTAG_BODY + ")"), 1)


def tag_words(tag: Column) -> Column:
    """A tag split at case boundaries into lower-case words."""
    return F.split(F.lower(split_camel(tag)), " ")


def tokenize(df: DataFrame, text_col: str, keep: Sequence[str], position_col: str = "position",
             token_col: str = "token") -> DataFrame:
    """One row per space-separated word with its 0-based position; empty text gives no rows."""
    words = F.when(F.length(F.col(text_col)) > 0, F.split(F.col(text_col), " "))
    return df.select(*keep, F.posexplode(words).alias(position_col, token_col)).withColumn(
        position_col, F.col(position_col).cast("int")
    )


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", spread_col: str | None = None, buckets: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    Rows are first ranked inside ``(group, hash(spread_col) mod buckets)`` and
    cut to k there - any row of the group's top k is in the top k of its
    bucket - so the final window per group sees at most ``k * buckets`` rows
    however large or skewed the group is.
    """
    groups = list(group_cols)
    if spread_col is not None:
        bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
        inner = Window.partitionBy(*groups, bucket).orderBy(*order)
        df = df.withColumn("__inner", F.row_number().over(inner)).where(F.col("__inner") <= k).drop("__inner")
    outer = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(outer).cast("int")).where(F.col(rank_col) <= k)


def commonest_tokens(tokens: DataFrame, n: int, token_col: str = "token") -> DataFrame:
    """The n tokens with the highest count, ties by token; a top-n report of n rows."""
    counts = tokens.groupBy(token_col).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc(token_col)).limit(n)


def remove_stopwords(tokens: DataFrame, stop: DataFrame, token_col: str = "token") -> DataFrame:
    """Anti-join against a stop list (broadcast behind a row-count check)."""
    stop_words = stop.select(F.col(token_col).alias("__stop")).distinct()
    return tokens.join(stop_words, F.col(token_col) == F.col("__stop"), "left_anti")


def suffix_stem(token: Column, suffixes: Sequence[str] = STEM_SUFFIXES, min_stem: int = 3) -> Column:
    """Remove the first listed suffix that ends the token and leaves ``min_stem`` characters."""
    out = None
    for suffix in suffixes:
        hit = token.endswith(suffix) & (F.length(token) - len(suffix) >= min_stem)
        cut = F.substring(token, F.lit(1), F.length(token) - F.lit(len(suffix)))
        out = F.when(hit, cut) if out is None else out.when(hit, cut)
    return out.otherwise(token)


def mean_vectors(df: DataFrame, key_cols: Sequence[str], vector_col: str, count_col: str = "n",
                 out_col: str = "mean") -> DataFrame:
    """Element-wise mean of an array column per key, with the number of rows averaged.

    The mean is MLlib's ``Summarizer`` aggregate, which combines partial sums
    map-side, so a key with many rows never gathers its rows in one place.
    """
    vec = array_to_vector(F.col(vector_col).cast("array<double>"))
    agg = df.groupBy(*key_cols).agg(
        Summarizer.mean(vec).alias("__m"), F.count(F.lit(1)).alias(count_col)
    )
    return agg.select(*key_cols, F.col(count_col).cast("long"), vector_to_array("__m").alias(out_col))


def pearson_arrays(a: Column, b: Column) -> Column:
    """Pearson correlation of two equal-length arrays taken as paired samples; NULL if either is constant."""
    x = F.transform(a, lambda v: v.cast("double"))
    y = F.transform(b, lambda v: v.cast("double"))
    n = F.size(x).cast("double")
    mx = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v) / n
    my = F.aggregate(y, F.lit(0.0), lambda acc, v: acc + v) / n
    products = F.zip_with(x, y, lambda u, v: (u - mx) * (v - my))
    sxy = F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)
    sxx = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + (v - mx) * (v - mx))
    syy = F.aggregate(y, F.lit(0.0), lambda acc, v: acc + (v - my) * (v - my))
    constant = (F.array_max(x) == F.array_min(x)) | (F.array_max(y) == F.array_min(y))
    return F.when(~constant, sxy / F.sqrt(sxx * syy))
