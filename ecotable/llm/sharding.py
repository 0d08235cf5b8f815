"""Shards of nearly equal bytes by range partitioning on sampled splitters.

Texts are ordered by a hash, so equal texts stand together.  A sample of keys,
drawn in proportion to bytes and rows, gives quantiles that cut the order into
ranges, each small enough for one task; ranges that turn out overfull are
divided.  Exact sums per range then place every row in the whole order.  Large
groups of equal texts are taken out first: each goes as a whole into a shard
with room for it, and its rows are dealt over ranges of their own.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ecotable.llm.tables import read_documents, saved

RANGE_ROWS = 1_000_000
LEAST_RANGES = 64
SAMPLES_PER_RANGE = 100
LARGE_GROUP = 0.01  # of a shard; half a range counts as large too


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _splitters(rows: DataFrame, weight: Column, ranges: int) -> list[int]:
    """Quantile boundaries of a sample in which a row is drawn in proportion to its weight; all weights sum to 1."""
    draw = F.shiftrightunsigned(F.xxhash64("id", F.lit("sample")), 1) / F.lit(float(1 << 63))
    sample = rows.where(draw < weight * F.lit(float(ranges * SAMPLES_PER_RANGE)))
    cuts = sample.agg(F.percentile_approx("key", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    return list(cuts or [])


def _range_of(splitters: list[int]) -> Column:
    """Number of splitters below the key of a row, looked up by its first bits."""
    if not splitters:
        return F.lit(0)
    bits = len(splitters).bit_length()
    first = [0] * ((1 << bits) + 1)
    for s in splitters:
        first[(s >> 63 - bits) + 1] += 1
    for b in range(1 << bits):
        first[b + 1] += first[b]
    bucket = F.shiftright("key", 63 - bits).cast("int")
    begin, end = _longs(first)[bucket].cast("int"), _longs(first)[bucket + 1].cast("int")
    near = F.slice(_longs(splitters), begin + 1, end - begin)
    return (begin + F.size(F.filter(near, lambda s: s < F.col("key")))).cast("int")


def _homes(groups: list[Row], shards: int, total: int) -> tuple[list[int], list[int]]:
    """Shard of each group, largest first, or -1 where none has room for all of it; and the bytes so placed in each shard."""
    held, homes = [0] * shards, []
    for group in groups:
        shard = held.index(min(held))
        fits = (held[shard] + group["bytes"]) * shards <= total
        homes.append(shard if fits else -1)
        held[shard] += group["bytes"] if fits else 0
    return homes, held


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal all rows of ``docs`` (unique id long, text string) into ``shards`` shards of nearly equal bytes.

    A row counts the UTF-8 bytes of its text, null as none, plus one.  Returns
    (id, size, crc32, shard, slot); slots count from 0 without gaps in each
    shard; other columns are left out.  Shard sizes differ by little more than
    the largest row or a hundredth.  Equal texts share a shard, unless together
    they hold more bytes than any shard has room for.
    """
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("crc32"),
                             F.shiftrightunsigned(F.xxhash64(text), 1).alias("key")), "sizes")
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    n, total = n or 1, total or 1
    ranges = max(LEAST_RANGES, -(-n // RANGE_ROWS))

    # at most a hundred groups a shard and four a range are large
    groups = rows.groupBy("key").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).where(
        (F.col("rows") > 1) & ((F.col("bytes") > min(LARGE_GROUP / shards, 0.5 / ranges) * total) | (F.col("rows") > 0.5 / ranges * n)))
    groups = sorted(groups.collect(), key=lambda g: (-g["bytes"], g["key"]))
    homes, held = _homes(groups, shards, total)
    pieces = [max(g["bytes"] * ranges // total, g["rows"] * ranges // n) + 1 for g in groups]
    begin = [ranges + before for before in accumulate(pieces, initial=0)][:-1]

    if groups:
        columns = {"key": [g["key"] for g in groups], "home": homes, "begin": begin, "pieces": pieces}
        large = rows.sparkSession.range(1).select(F.explode(F.arrays_zip(*[_longs(v).alias(c) for c, v in columns.items()])).alias("g")).select("g.*")
        rows = rows.join(F.broadcast(large), "key", "left")
    else:
        rows = rows.select("*", *[F.lit(None).cast("long").alias(c) for c in ("home", "begin", "pieces")])
    splitters = _splitters(rows.where("begin is null"), F.col("size") / (2.0 * total) + F.lit(0.5 / n), ranges)
    rows = rows.withColumn("range", F.when(F.col("begin").isNull(), _range_of(splitters)).otherwise(
        F.col("begin") + F.pmod(F.xxhash64("id"), "pieces")).cast("int"))
    overfull = rows.where("begin is null").groupBy("range").agg(F.count("*").alias("n")).where(F.col("n") > 2 * RANGE_ROWS)
    rows = rows.join(F.broadcast(overfull.select("range", F.ceil(F.col("n") / RANGE_ROWS).alias("parts"))), "range", "left")
    rows = rows.withColumn("part", F.coalesce(F.pmod(F.xxhash64("key"), "parts"), F.lit(0)).cast("int"))

    of_range = ["range", "part"]
    in_order = Window.partitionBy(of_range).orderBy("key", "id")
    placed = saved(rows.select(
        "id", "size", "crc32", *of_range, "home", F.row_number().over(in_order).alias("row"),
        F.when(F.col("begin").isNull(), F.sum("size").over(Window.partitionBy(of_range).orderBy("key")) - F.sum("size").over(
            Window.partitionBy(*of_range, "key")) / 2).otherwise(
            F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2).alias("middle")), "ranges")
    in_turn = placed.where("home is null or home < 0").groupBy(of_range).agg(F.sum("size").alias("bytes"))
    in_turn = in_turn.select(*of_range, (F.sum("bytes").over(Window.orderBy(of_range)) - F.col("bytes")).alias("before"))

    filled = [sum(total / shards - h for h in held[:s + 1]) for s in range(shards - 1)]  # room up to each shard
    place = F.col("before") + F.col("middle")
    shard = F.size(F.filter(F.array(*map(F.lit, filled)), lambda f: f <= place)) if filled else F.lit(0)
    placed = placed.join(in_turn, of_range, "left").withColumn("shard", F.when(F.col("home") >= 0, F.col("home")).otherwise(shard).cast("int"))

    parts = placed.groupBy(*of_range, "shard").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    earlier = F.sum("rows").over(Window.partitionBy("shard").orderBy(of_range)) - F.col("rows")
    parts = parts.select(*of_range, "shard", (earlier - F.col("first")).alias("shift"))
    return placed.join(parts, [*of_range, "shard"]).select("id", "size", "crc32", "shard", (F.col("row") + F.col("shift")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents, nearly equal in bytes."""
    out = assign_shards(read_documents(spark, data_dir).select(F.col("doc_id").alias("id"), "text"))
    return out.select(F.col("id").alias("doc_id"), "size", F.col("crc32").alias("text_crc32"), F.lit("bytes").alias("law"),
                      "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
