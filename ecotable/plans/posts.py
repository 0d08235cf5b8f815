"""Social-media post jobs: cleaning, tokens, word tables, lexicon scores and vectors.

``clean_posts`` is the base of the text jobs: one row per distinct post,
reposts dropped, text normalised to lower-case letters and single spaces.
``tokens`` cuts it into words and removes the corpus's commonest words.
Everything downstream is joins and aggregates over those token rows, with
the lexicon and the word vectors joined as lookup tables.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecotable.operators import metrics, text
from ecotable.operators.models import reused
from ecotable.operators.neighbors import euclidean
from ecotable.operators.similar import nearest_vectors
from ecotable.operators.splits import stratified_split
from ecotable.session import output_path
from ecotable.sources import read_table, write_table
from ecotable.sources.csv import read_csv, write_csv

MIN_CLEAN_CHARS = 32
STOP_WORDS = 25
VECTOR_SIZE = 50
SENTIMENTS = [-1, 0, 1, 2]  # against, neutral, pro, news


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tweet_id (rows sharing a tweet_id are copies)."""
    return read_table(spark, data_dir, "posts").dropDuplicates(["tweet_id"])


def clean_from(posts: DataFrame, min_chars: int = MIN_CLEAN_CHARS) -> DataFrame:
    kept = posts.where(~text.is_repost(F.col("message")))
    cleaned = kept.select("tweet_id", "user_handle", "sentiment", text.clean_text(F.col("message")).alias("clean_text"))
    return cleaned.withColumn("n_chars", F.length("clean_text").cast("int")).where(F.col("n_chars") > min_chars)


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_from(distinct_posts(spark, data_dir))


def posts_clean(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Deduplicate, drop reposts, clean the text and write the clean post table."""
    return write_table(clean_posts(spark, data_dir), output_path(spark, "posts_clean", output_dir))


def all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of every clean post, with its 0-based position."""
    return text.tokenize(clean_posts(spark, data_dir), "clean_text", ["tweet_id", "sentiment"])


def tokens(spark: SparkSession, data_dir: str, stop_words: int = STOP_WORDS) -> DataFrame:
    """Words of clean posts without the corpus's ``stop_words`` commonest ones."""
    every = all_tokens(spark, data_dir)
    stop = text.commonest_tokens(every, stop_words)
    return text.remove_stopwords(every, stop).select("tweet_id", "position", "token", "sentiment")


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept word of each clean post, with its original position."""
    return tokens(spark, data_dir)


def hashtag_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hashtag occurrence of each distinct post with its lower-case words."""
    posts = distinct_posts(spark, data_dir)
    tagged = posts.select("tweet_id", F.posexplode(text.hashtags(F.col("message"))).alias("ordinal", "tag"))
    return tagged.select("tweet_id", F.col("ordinal").cast("int"), "tag", text.tag_words(F.col("tag")).alias("words"))


def term_frequency_by_sentiment(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` commonest tokens per sentiment label (the table behind word clouds)."""
    counts = (
        tokens(spark, data_dir).where(F.col("sentiment").isNotNull())
        .groupBy("sentiment", "token").agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = text.top_k_per_group(counts, ["sentiment"], [F.desc("count"), F.asc("token")], top, spread_col="token")
    return ranked.select("sentiment", "rank", "token", F.col("count").cast("long"))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def scores_from(token_rows: DataFrame, lex: DataFrame) -> DataFrame:
    matched = token_rows.join(lex, token_rows["token"] == lex["word"], "inner")
    per = matched.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("matched"), F.sum("value").alias("total"))
    score = F.col("total") / F.col("matched")
    polarity = F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    return per.select(
        "tweet_id", F.col("matched").cast("long"), F.col("total").cast("long"), score.cast("double").alias("score"),
        polarity.alias("polarity"),
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon value of each post's matched tokens; posts with no match drop out."""
    return scores_from(tokens(spark, data_dir), lexicon(spark, data_dir))


def polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of positive, negative and neutral tokens and the compound s / sqrt(s^2 + 15)."""
    lex = lexicon(spark, data_dir)
    rows = all_tokens(spark, data_dir).join(lex, F.col("token") == F.col("word"), "left")
    per = rows.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value") > 0).alias("npos"),
        F.count_if(F.col("value") < 0).alias("nneg"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("s"),
    )
    n = F.col("n").cast("double")
    return per.select(
        "tweet_id",
        (F.col("npos") / n).alias("pos"),
        (F.col("nneg") / n).alias("neg"),
        ((F.col("n") - F.col("npos") - F.col("nneg")) / n).alias("neu"),
        (F.col("s") / F.sqrt(F.col("s") * F.col("s") + F.lit(15.0))).alias("compound"),
    )


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of every clean post (50 zeros and n_known 0 when no word is known)."""
    vectors = read_table(spark, data_dir, "word_vectors")
    matched = tokens(spark, data_dir).join(vectors, F.col("token") == F.col("word"), "inner")
    means = text.mean_vectors(matched, ["tweet_id"], "vector", "n_known", "embedding")
    posts = clean_posts(spark, data_dir).select("tweet_id", "sentiment")
    zeros = F.array_repeat(F.lit(0.0), VECTOR_SIZE)
    return posts.join(means, "tweet_id", "left").select(
        "tweet_id", "sentiment", F.coalesce("n_known", F.lit(0).cast("long")).alias("n_known"),
        F.coalesce("embedding", zeros).alias("embedding"),
    )


def document_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean post as the mean of its known words' vectors, counting repeats."""
    return embeddings(spark, data_dir).drop("sentiment")


def document_term_matrix(spark: SparkSession, data_dir: str, min_posts: int = 5) -> DataFrame:
    """Binary post x token indicators over tokens found in at least ``min_posts`` posts."""
    pairs = tokens(spark, data_dir).select("tweet_id", "token").distinct()
    df = pairs.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= min_posts)
    return pairs.join(df, "token", "inner").select(
        "tweet_id", "token", F.lit(1).alias("present"), F.col("df").cast("long")
    )


def word_vector_correlation(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Pearson r between the vectors of each pair of the ``top`` commonest words that have vectors.

    The pair table has top * (top - 1) / 2 rows whatever the corpus size.
    """
    vectors = read_table(spark, data_dir, "word_vectors")
    vocabulary = vectors.select("word")
    known = tokens(spark, data_dir).join(vocabulary, F.col("token") == F.col("word"), "left_semi")
    words = text.commonest_tokens(known, top).join(vectors, F.col("token") == F.col("word")).select("word", "vector")
    a = words.select(F.col("word").alias("word_a"), F.col("vector").alias("va"))
    b = words.select(F.col("word").alias("word_b"), F.col("vector").alias("vb"))
    pairs = F.broadcast(a).join(F.broadcast(b), F.col("word_a") < F.col("word_b"))
    return pairs.select("word_a", "word_b", text.pearson_arrays(F.col("va"), F.col("vb")).alias("r"))


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct token with its suffix stem, its count and its stem's total count."""
    return stems_of(tokens(spark, data_dir))


def stems_of(words: DataFrame) -> DataFrame:
    counts = words.groupBy("token").agg(F.count(F.lit(1)).alias("token_count"))
    stemmed = counts.withColumn("stem", text.suffix_stem(F.col("token")))
    totals = stemmed.groupBy("stem").agg(F.sum("token_count").alias("stem_count"))
    return stemmed.join(totals, "stem").select(
        "token", "stem", F.col("token_count").cast("long"), F.col("stem_count").cast("long")
    )


def lemma_dictionary(stems: DataFrame) -> DataFrame:
    """``token, stem, lemma`` of tokens that share their stem: the lemma is the commonest of them, ties to the smallest."""
    best = stems.groupBy("stem").agg(F.count(F.lit(1)).alias("tokens"), F.min(F.struct(-F.col("token_count"), "token"))["token"].alias("lemma"))
    return stems.join(best.where("tokens > 1"), "stem").select("token", "stem", "lemma")


def post_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word of the clean posts with its dictionary form, and how many words have that form."""
    words = write_table(tokens(spark, data_dir), output_path(spark, "post_words"))
    found = words.join(lemma_dictionary(stems_of(words)).select("token", "lemma"), "token", "left").withColumn("lemma", F.coalesce("lemma", "token"))
    counts = found.groupBy("lemma").agg(F.count(F.lit(1)).alias("lemma_count"))
    return found.join(counts, "lemma").select("tweet_id", "position", "token", "lemma", "lemma_count", "sentiment")


def posts_csv_export(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all distinct posts as CSV files for other tools, and return the rows read back from them."""
    rows, path = read_table(spark, data_dir, "posts").distinct(), output_path(spark, "posts_csv", output_dir)
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def similar_posts(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The most similar posts of every clean post with a known word, by the distance of their mean word vectors."""
    return nearest_vectors(embeddings(spark, data_dir).where("n_known > 0"), "tweet_id", "embedding", k)


def post_topics(spark: SparkSession, data_dir: str, output_dir: str | None = None, topics: int = 4, words: int = 20) -> DataFrame:
    """Topic of every clean post with a known word, by k-means on mean word vectors, and its distance to the topic's centre.

    Equal vectors are clustered once, weighted by their posts.  Topics are
    numbered from the largest; their commonest words are written.
    """
    known = write_table(embeddings(spark, data_dir).where("n_known > 0").select("tweet_id", array_to_vector("embedding").alias("v")), output_path(spark, "post_vectors"))
    distinct = known.groupBy(vector_to_array("v").alias("e")).agg(F.count("*").cast("double").alias("posts")).select(array_to_vector("e").alias("v"), "posts")
    if distinct.isEmpty():
        return spark.createDataFrame([], "tweet_id bigint, topic int, distance double")
    model = KMeans(featuresCol="v", weightCol="posts", k=topics, seed=42, initSteps=5, maxIter=200, tol=1e-6).fit(distinct)
    found = model.transform(known)
    centres = found.groupBy("prediction").agg(F.count("*").alias("posts"), F.min("tweet_id").alias("first"), Summarizer.mean(F.col("v")).alias("centre"))
    order = Window.orderBy(F.desc("posts"), "first")  # one row for each topic
    centres = centres.select("prediction", (F.row_number().over(order) - 1).alias("topic"), vector_to_array("centre").alias("centre"))
    out = found.join(F.broadcast(centres), "prediction").select("tweet_id", "topic", euclidean(vector_to_array("v"), F.col("centre")).alias("distance"))
    out = write_table(out, output_path(spark, "post_topics", output_dir))
    counts = tokens(spark, data_dir).join(out, "tweet_id").groupBy("topic", "token").agg(F.count("*").alias("count"))
    listed = text.top_k_per_group(counts, ["topic"], [F.desc("count"), F.asc("token")], words, spread_col="token")
    write_table(listed.select("topic", "rank", "token", "count"), output_path(spark, "topic_words", output_dir))
    return out


def repost_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reposted post: distinct reposts, first and last repost time, and whether the source exists."""
    posts = distinct_posts(spark, data_dir)
    per = posts.where(F.col("retweet_of").isNotNull()).groupBy(F.col("retweet_of").alias("source_id")).agg(
        F.count(F.lit(1)).alias("reposts"), F.min("posted_at").alias("first_repost"),
        F.max("posted_at").alias("last_repost"),
    )
    ids = posts.select(F.col("tweet_id").alias("source_id"), F.lit(True).alias("source_present"))
    return per.join(ids, "source_id", "left").select(
        "source_id", F.col("reposts").cast("long"), "first_repost", "last_repost",
        F.coalesce("source_present", F.lit(False)).alias("source_present"),
    )


def sentiment_text_classifier(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                              trees: int = 200, depth: int = 10) -> DataFrame:
    """Random forest of sentiment on mean word vectors; 80/20 split per label; test predictions."""
    labelled = embeddings(spark, data_dir).where(F.col("sentiment").isNotNull())
    split = stratified_split(labelled, "sentiment", "tweet_id", 0.8, seed=42)
    data = reused(split.select(
        "tweet_id", "sentiment", "split", array_to_vector("embedding").alias("fv"),
        (F.col("sentiment") + 1).cast("double").alias("label"),
    ), "tweet_id")
    forest = RandomForestClassifier(featuresCol="fv", labelCol="label", numTrees=trees, maxDepth=depth,
                                    maxBins=32, featureSubsetStrategy="sqrt", seed=42, maxMemoryInMB=1024, cacheNodeIds=True)
    fitted = Pipeline(stages=[forest]).fit(data.where(F.col("split") == "train"))
    path = output_path(spark, "sentiment_forest", output_dir)
    fitted.write().save(path)
    model = PipelineModel.load(path)
    scored = model.transform(data.where(F.col("split") == "test"))
    prob = vector_to_array("probability")
    padded = F.concat(prob, F.array_repeat(F.lit(0.0), F.greatest(F.lit(0), F.lit(4) - F.size(prob))))
    best = F.array_position(padded, F.array_max(padded)).cast("int")  # first maximum: ties go to the lower label
    return scored.select(
        "tweet_id", "sentiment", (best - F.lit(2)).alias("predicted"),
        padded[0].alias("p_m1"), padded[1].alias("p_0"), padded[2].alias("p_1"), padded[3].alias("p_2"),
    )


def lexicon_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC of the lexicon score as a detector of pro posts: points, AUC and the Youden-best threshold."""
    scores = lexicon_sentiment(spark, data_dir)
    labels = clean_posts(spark, data_dir).where(F.col("sentiment").isNotNull()).select("tweet_id", "sentiment")
    rows = scores.join(labels, "tweet_id").select((F.col("sentiment") == 1).cast("int").alias("truth"), "score")
    rows = write_table(rows, output_path(spark, "lexicon_scores"))  # the curve and its area read them several times
    curve = metrics.roc_curve(rows, "truth", "score", positive=1).cache()
    auc = metrics.roc_auc(rows, "truth", "score", positive=1).first()["auc"]
    # Youden's J = tpr - fpr; ties go to the highest threshold (the origin's NULL threshold is lowest).
    j = F.col("tpr") - F.col("fpr")
    t = F.coalesce(F.col("threshold"), F.lit(float("-inf")))
    top = curve.agg(F.max(F.struct(j.alias("j"), t.alias("t"))).alias("b")).first()["b"]
    return curve.select(
        "threshold", "tpr", "fpr", F.lit(auc).cast("double").alias("auc"),
        ((j == F.lit(top["j"])) & (t == F.lit(top["t"]))).alias("best"),
    )


# Reference SQL (DuckDB, tables as views) for the jobs whose result SQL can state exactly.

CLEAN_POSTS_SQL = r"""
WITH d AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1),
kept AS (SELECT * FROM d WHERE NOT regexp_matches(trim(message), '^RT([^\p{L}\p{N}_]|$)')),
stripped AS (
    SELECT tweet_id, user_handle, sentiment,
           regexp_replace(regexp_replace(regexp_replace(message, '&[A-Za-z]+;|&#[0-9]+;', '', 'g'),
                                         'https?://\S*', '', 'g'), '@\S*', '', 'g') AS t
    FROM kept
),
tagged AS (
    SELECT tweet_id, user_handle, sentiment,
           array_to_string(list_transform(string_split(t, '#'), lambda p, i: CASE WHEN i = 1 THEN p ELSE
               regexp_replace(regexp_extract(p, '^[\p{L}\p{N}]+'), '(\p{Ll})(\p{Lu})', '\1 \2', 'g')
               || substr(p, length(regexp_extract(p, '^[\p{L}\p{N}]+')) + 1) END), '') AS t
    FROM stripped
),
cleaned AS (
    SELECT tweet_id, user_handle, sentiment,
           trim(regexp_replace(lower(regexp_replace(t, '[^\p{L}\s]', ' ', 'g')), '\s+', ' ', 'g')) AS clean_text
    FROM tagged
)
SELECT tweet_id, user_handle, sentiment, clean_text, length(clean_text)::INTEGER AS n_chars
FROM cleaned WHERE length(clean_text) > 32
"""

ALL_TOKENS_SQL = f"""
WITH c AS ({CLEAN_POSTS_SQL})
SELECT tweet_id, sentiment, (u.pos - 1)::INTEGER AS position, u.token
FROM c, LATERAL (SELECT unnest(string_split(clean_text, ' ')) AS token, generate_subscripts(string_split(clean_text, ' '), 1) AS pos) u
"""

POST_TOKENS_SQL = f"""
WITH t AS ({ALL_TOKENS_SQL}),
stop AS (SELECT token FROM t GROUP BY token ORDER BY count(*) DESC, token ASC LIMIT 25)
SELECT tweet_id, position, token, sentiment FROM t WHERE token NOT IN (SELECT token FROM stop)
"""

HASHTAG_TERMS_SQL = r"""
WITH d AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1),
tags AS (SELECT tweet_id, regexp_extract_all(message, '#([\p{L}\p{N}]+)', 1) AS tags FROM d)
SELECT tweet_id, (u.i - 1)::INTEGER AS ordinal, u.tag,
       string_split(lower(regexp_replace(u.tag, '(\p{Ll})(\p{Lu})', '\1 \2', 'g')), ' ') AS words
FROM tags, LATERAL (SELECT unnest(tags) AS tag, generate_subscripts(tags, 1) AS i) u
"""

TERM_FREQUENCY_BY_SENTIMENT_SQL = f"""
WITH t AS ({POST_TOKENS_SQL}),
c AS (SELECT sentiment, token, count(*) AS count FROM t WHERE sentiment IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, token ASC) AS rank FROM c)
SELECT sentiment, rank::INTEGER AS rank, token, count::BIGINT AS count FROM r WHERE rank <= 20
"""

LEXICON_SENTIMENT_SQL = f"""
WITH t AS ({POST_TOKENS_SQL}),
m AS (SELECT tweet_id, count(*) AS matched, sum(value) AS total FROM t JOIN lexicon ON t.token = lexicon.word GROUP BY ALL)
SELECT tweet_id, matched::BIGINT AS matched, total::BIGINT AS total, (total / matched)::DOUBLE AS score,
       CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'neutral' END AS polarity
FROM m
"""

POLARITY_SCORES_SQL = f"""
WITH t AS ({ALL_TOKENS_SQL}),
p AS (
    SELECT tweet_id, count(*) AS n, count(*) FILTER (WHERE value > 0) AS npos, count(*) FILTER (WHERE value < 0) AS nneg,
           coalesce(sum(value), 0)::DOUBLE AS s
    FROM t LEFT JOIN lexicon ON t.token = lexicon.word GROUP BY tweet_id
)
SELECT tweet_id, npos / n AS pos, nneg / n AS neg, (n - npos - nneg) / n AS neu, s / sqrt(s * s + 15.0) AS compound
FROM p
"""

DOCUMENT_TERM_MATRIX_SQL = f"""
WITH pairs AS (SELECT DISTINCT tweet_id, token FROM ({POST_TOKENS_SQL})),
df AS (SELECT token, count(*) AS df FROM pairs GROUP BY token HAVING count(*) >= 5)
SELECT tweet_id, token, 1 AS present, df::BIGINT AS df FROM pairs JOIN df USING (token)
"""

STEM_CORPUS_SQL = f"""
WITH c AS (SELECT token, count(*) AS token_count FROM ({POST_TOKENS_SQL}) GROUP BY token),
s AS (
    SELECT token, token_count,
           CASE WHEN suffix(token, 'ing') AND length(token) - 3 >= 3 THEN substr(token, 1, length(token) - 3)
                WHEN suffix(token, 'ed') AND length(token) - 2 >= 3 THEN substr(token, 1, length(token) - 2)
                WHEN suffix(token, 'es') AND length(token) - 2 >= 3 THEN substr(token, 1, length(token) - 2)
                WHEN suffix(token, 's') AND length(token) - 1 >= 3 THEN substr(token, 1, length(token) - 1)
                WHEN suffix(token, 'th') AND length(token) - 2 >= 3 THEN substr(token, 1, length(token) - 2)
                ELSE token END AS stem
    FROM c
)
SELECT token, stem, token_count::BIGINT AS token_count, (sum(token_count) OVER (PARTITION BY stem))::BIGINT AS stem_count
FROM s
"""

POST_LEMMAS_SQL = f"""
WITH s AS ({STEM_CORPUS_SQL}),
d AS (SELECT stem, first(token ORDER BY token_count DESC, token) AS lemma FROM s GROUP BY stem HAVING count(*) > 1),
w AS (SELECT t.tweet_id, t.position, t.token, coalesce(d.lemma, t.token) AS lemma, t.sentiment
      FROM ({POST_TOKENS_SQL}) t JOIN s USING (token) LEFT JOIN d USING (stem))
SELECT tweet_id, position, token, lemma, (count(*) OVER (PARTITION BY lemma))::BIGINT AS lemma_count, sentiment FROM w
"""

REPOST_COUNTS_SQL = """
WITH d AS (SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY tweet_id) = 1),
r AS (SELECT retweet_of AS source_id, count(*) AS reposts, min(posted_at) AS first_repost, max(posted_at) AS last_repost
      FROM d WHERE retweet_of IS NOT NULL GROUP BY ALL)
SELECT source_id, reposts::BIGINT AS reposts, first_repost, last_repost,
       source_id IN (SELECT tweet_id FROM d) AS source_present
FROM r
"""
