"""Collocations: phrases whose words stand together more often than their parts would by chance.

Texts are turned into numbers of frequent words once.  Every part of a frequent
phrase is frequent, so only phrases whose parts may all be frequent are
candidates; counters, whose number grows with the texts, rule out most others.  Tries of the
candidates go to all tasks, one block after another, and count exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecotable.llm.rolling import batches, mix, text_bytes
from ecotable.llm.tables import read_documents, saved
from ecotable.llm.trie import PhraseTrie
from ecotable.operators.ranking import hash_rank
from ecotable.operators.text import top_k_per_group

CHUNK_BYTES = 2_000_000
COUNTER_BITS = (16, 31)  # fewest and most counters, as powers of two
COUNTER_BLOCK = 1 << 18  # counters that are summed together
HELD_CODES = 1 << 22  # hashes that a task holds before it counts them
HELD_PHRASES = 1 << 18  # candidates of one length that a task holds
BLOCK = 1 << 14  # counts of phrases in a row
SHARES = 64  # candidates are gathered by so many ranges of their hashes
WORD_BLOCK = 1 << 20  # frequent words that are broadcast at once, some 20 MB
TRIE_PHRASES = 1 << 18  # phrases in one broadcast trie, about 50 MB at most; more phrases take more passes
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PARTS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
GAPS = PARTS | np.isin(np.arange(256), list(b" \t"))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte, the lowest bytes first; few have high bytes."""
    planes = np.ascontiguousarray(numbers.astype(np.int32)).view(np.uint8).reshape(-1, 4).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts, and which of them begin a new piece."""
    data, edge = LOWER[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    ink = ~GAPS[data]
    before = np.append(False, ink[:-1]) & ~edge[:-1] if len(ink) else ink
    start = np.flatnonzero(ink & ~before)
    letters = np.add.reduceat(ink, start, dtype=np.int64) if len(start) else start
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(np.append(0, np.cumsum(letters))), pa.py_buffer(data[ink])])
    piece = np.cumsum(PARTS[data] | edge[:-1], dtype=np.int32)[start]
    return words, np.append(True, piece[1:] != piece[:-1])[:len(start)]


def encoded_texts(texts: DataFrame) -> DataFrame:
    """Chunks of texts of one language: word codes with -1 before each piece, and the chunk's words with their counts."""

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            languages = frame.column(0)
            for lang in pc.unique(languages):
                data, offsets = text_bytes(frame.column(1).filter(pc.equal(languages, lang)))
                for a, b in batches(offsets, CHUNK_BYTES):
                    words, first = _words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                    if not len(words):
                        continue
                    coded = words.dictionary_encode()
                    codes = coded.indices.to_numpy().astype(np.int32)
                    counts = np.bincount(codes, minlength=len(coded.dictionary))
                    codes = np.insert(codes, np.flatnonzero(first), -1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()]), pa.array([_packed(codes)], pa.binary()),
                         pa.array([coded.dictionary.cast(pa.large_string()).to_pylist()], pa.list_(pa.string())), pa.array([counts], pa.list_(pa.int64()))],
                        names=["lang", "codes", "words", "counts"])

    return texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        run, "lang string, codes binary, words array<string>, counts array<long>")


def numbered_texts(chunks: DataFrame, words: DataFrame) -> DataFrame:
    """Each chunk as numbers of its frequent words, with -1 in place of anything else.

    The frequent words go to the tasks in blocks of about WORD_BLOCK; only the dictionaries of the chunks are looked up.
    """
    blocks = max(1, -(-words.count() // WORD_BLOCK))
    state = chunks.select("lang", "codes", "words", F.lit(None).cast("binary").alias("numbers"))
    for block in range(blocks):
        own = words.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == block).select("lang", "word", "id").toArrow().combine_chunks()
        shared = words.sparkSession.sparkContext.broadcast({
            lang: (part["word"].combine_chunks(), part["id"].to_numpy()) for lang in pc.unique(own["lang"]).to_pylist() for part in [own.filter(pc.equal(own["lang"], lang))]})

        def run(frames: Iterator[pa.RecordBatch], shared=shared, last=block == blocks - 1) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for frame in frames:
                for row in range(len(frame)):
                    part = frame.slice(row, 1)
                    lang, own, numbers = part.column(0)[0].as_py(), part.column(2)[0].values, part.column(3)[0].as_py()
                    numbers = np.frombuffer(numbers, np.int32).copy() if numbers else np.full(len(own), -1, np.int32)
                    if lang in known:
                        place = pc.index_in(own, known[lang][0].cast(own.type)).fill_null(-1).to_numpy()
                        numbers[place >= 0] = known[lang][1][place[place >= 0]]
                    if last:
                        ids = np.append(numbers, np.int32(-1))[_unpacked(part.column(1)[0])]  # the last place stands for -1
                        ids = ids[np.append(ids[1:], -1) + ids != -2]  # runs of -1 become one
                        yield pa.RecordBatch.from_arrays([pa.array([_packed(ids)], pa.binary())], names=["ids"])
                    else:
                        yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array([numbers.tobytes()], pa.binary())], names=part.schema.names)

        columns = "ids binary" if block == blocks - 1 else "lang string, codes binary, words array<string>, numbers binary"
        state = state.mapInArrow(run, columns)
        if block < blocks - 1:  # one block of words in a task at a time
            state = saved(state, "numbered")
    return state


def _spans(ids: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2, the hash of the phrase at every position and whether it lies within a piece."""
    known, code = ids >= 0, mix(ids.astype(np.uint64))
    whole, joined = known, code
    for k in range(2, longest + 1):
        n = max(len(ids) - k + 1, 0)
        whole, joined = whole[:n] & known[k - 1:], joined[:n] * np.uint64(0xD6E8FEB86659FD93) + code[k - 1:]
        yield k, mix(joined), whole


def _numbers(frames: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for frame in frames:
        for ids in frame.column(0):
            yield _unpacked(ids)


def _blocks(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts in compressed blocks, without empty ones."""
    for block, first in enumerate(range(0, len(total), BLOCK)):
        part = total[first:first + BLOCK]
        if part.any():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([_packed(part)], pa.binary())], names=["block", "counts"])


def _summed(frames: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    total: dict[int, np.ndarray] = {}
    for frame in frames:
        for block, counts in zip(frame.column(0).to_pylist(), frame.column(1)):
            total[block] = total.get(block, 0) + _unpacked(counts).astype(np.int64)
    return total


def counter_bits(words: int, least: int) -> int:
    """Number of hash ranges as a power of two: on average, a range holds at most half of ``least`` occurrences."""
    return min(max((8 * words // least).bit_length(), COUNTER_BITS[0]), COUNTER_BITS[1])


def _counted_places(places: list[np.ndarray], least: int) -> pa.RecordBatch:
    """How often each place occurs, by blocks of counters, as steps from one place to the next."""
    place, n = np.unique(np.concatenate(places), return_counts=True)
    block, n = place // COUNTER_BLOCK, np.minimum(n, least)
    cuts = np.flatnonzero(np.diff(block)) + 1
    parts = list(zip(np.split(place % COUNTER_BLOCK, cuts), np.split(n, cuts)))
    return pa.RecordBatch.from_arrays(
        [pa.array(block[np.append(0, cuts)].astype(np.int32)), pa.array([_packed(np.diff(p.astype(np.int32), prepend=0)) for p, _ in parts], pa.binary()),
         pa.array([_packed(c) for _, c in parts], pa.binary())], names=["block", "steps", "counts"])


def frequent_ranges(texts: DataFrame, least: int, longest: int, bits: int) -> np.ndarray:
    """For each range of phrase hashes, a bit that tells whether it holds ``least`` occurrences; no frequent phrase lies outside."""

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for ids in _numbers(frames):
            for _, code, whole in _spans(ids, longest):
                held.append((code[whole] >> np.uint64(64 - bits)).astype(np.uint32))
                if sum(map(len, held)) >= HELD_CODES:
                    yield _counted_places(held, least)
                    held = []
        if any(map(len, held)):
            yield _counted_places(held, least)

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for frame in frames:
            for block, steps, counts in zip(frame.column(0).to_pylist(), frame.column(1), frame.column(2)):
                own, place = total.setdefault(block, np.zeros(COUNTER_BLOCK, np.int32)), np.cumsum(_unpacked(steps))
                own[place] = np.minimum(own[place] + _unpacked(counts), least)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([np.packbits(t >= least).tobytes() for t in total.values()], pa.binary())],
                                         names=["block", "bits"])

    summed = texts.mapInArrow(count, "block int, steps binary, counts binary").repartition("block").mapInArrow(add, "block int, bits binary")
    out = np.zeros((-(-(1 << bits) // COUNTER_BLOCK), COUNTER_BLOCK // 8), np.uint8)
    for row in summed.collect():  # 32 kB each, a bit for every range
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _distinct(rows: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows without repeats; rows that only share their hash all stay."""
    order = np.argsort(code)
    rows, code = rows[order], code[order]
    new = np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[:len(rows)]
    return rows[new], code[new]


def candidate_phrases(texts: DataFrame, ranges: np.ndarray, longest: int, bits: int) -> DataFrame:
    """Phrases that lie in a frequent range, as do all their parts."""
    shared = texts.sparkSession.sparkContext.broadcast(ranges)

    def shares(k: int, rows: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        cuts = np.searchsorted(code, np.arange(1, SHARES, dtype=np.uint64) << np.uint64(58))
        parts = [(share, _packed(part.ravel())) for share, part in enumerate(np.split(rows, cuts)) if len(part)]
        return pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts], pa.int32()), pa.array([k] * len(parts), pa.int32()), pa.array([p[1] for p in parts], pa.binary())],
                                          names=["share", "k", "rows"])

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for ids in _numbers(frames):
            safe = np.ones(len(ids), bool)
            for k, code, whole in _spans(ids, longest):
                at = np.flatnonzero(safe[:-1] & safe[1:] & whole)
                place = (code[at] >> np.uint64(64 - bits)).astype(np.int64)
                at = at[(frequent[place >> 3] << (place & 7).astype(np.uint8)) & 128 > 0]
                safe = np.zeros(len(whole), bool)
                safe[at] = True
                found = _distinct(np.column_stack([ids[at + j] for j in range(k)]), code[at])
                held[k] = _distinct(*(np.concatenate(x) for x in zip(held[k], found))) if k in held else found
                if len(held[k][0]) > HELD_PHRASES:
                    yield shares(k, *held.pop(k))
        for k, (rows, code) in held.items():
            yield shares(k, rows, code)

    def gather(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for frame in frames:
            for share, k, packed in zip(frame.column(0).to_pylist(), frame.column(1).to_pylist(), frame.column(2)):
                rows = _unpacked(packed).reshape(-1, k)
                held[share, k] = np.unique(np.concatenate([held[share, k], rows]), axis=0) if (share, k) in held else rows
        for (_, k), rows in held.items():
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.arange(0, rows.size + 1, k, np.int32), rows.ravel())], names=["phrase"])

    return texts.mapInArrow(run, "share int, k int, rows binary").repartition("share", "k").mapInArrow(gather, "phrase array<int>")


def counted_phrases(texts: DataFrame, candidates: DataFrame, longest: int) -> DataFrame:
    """Occurrences ``a`` of each of at most about TRIE_PHRASES candidates."""
    wide = candidates.select(*[F.coalesce(F.try_element_at("phrase", F.lit(k + 1)), F.lit(-1)).alias(f"w{k}") for k in range(longest)]).toArrow()
    phrases = np.column_stack([c.to_numpy() for c in wide.columns]).astype(np.int32)
    shared = texts.sparkSession.sparkContext.broadcast((PhraseTrie(phrases), phrases))

    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, _ = shared.value
        total = np.zeros(trie.size, np.int64)
        for ids in _numbers(frames):
            total += trie.count(ids)
        yield from _blocks(total)

    def add(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, phrases = shared.value
        for block, total in _summed(frames).items():
            rows = phrases[block * BLOCK:(block + 1) * BLOCK]
            ends = np.append(0, np.cumsum((rows >= 0).sum(axis=1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, rows[rows >= 0]), pa.array(total)], names=["phrase", "a"])

    return texts.mapInArrow(run, "block int, counts binary").repartition("block").mapInArrow(add, "phrase array<int>, a long")


def frequent_phrases(texts: DataFrame, least: int = 100, longest: int = 5) -> tuple[DataFrame, DataFrame]:
    """Phrases of 2 to ``longest`` words that occur at least ``least`` times in their language, and the frequent words.

    ``texts`` (lang string, text string) may have other columns.  Returns
    phrases (phrase array of word numbers, a) and words (lang, word, id, f, n),
    n being the number of all words of the language.  On a larger corpus
    ``least`` should grow too, or the phrases need more tries and passes.
    """
    chunks = saved(encoded_texts(texts), "word-codes")
    counts = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f"))
    totals = chunks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    frequent = saved(counts.where(F.col("f") >= least), "frequent-words")
    words = saved(hash_rank(frequent, None, 1, F.concat_ws(" ", "lang", "word"), ["lang", "word"], "id").join(totals, "lang")
                  .select("lang", "word", (F.col("id") - 1).cast("int").alias("id"), "f", "n"), "words")
    ids = saved(numbered_texts(chunks, words.select("lang", "word", "id")), "word-numbers")
    all_words = totals.agg(F.sum("n")).first()[0] or 0
    bits = counter_bits(all_words, least)
    candidates = saved(candidate_phrases(ids, frequent_ranges(ids, least, longest, bits), longest, bits), "candidates")
    blocks = max(1, -(-candidates.count() // TRIE_PHRASES))
    counted = [saved(counted_phrases(ids, candidates.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == b), longest).where(F.col("a") >= least), "phrases")
               for b in range(blocks)]
    return reduce(DataFrame.union, counted), words


def collocations(texts: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their two parts would by chance.

    ``texts`` needs lang and text; a null language is ``und``, a null text is
    empty, and other columns are ignored.  Words are in lower case (A-Z) and
    parted by spaces and tabs, and phrases end at punctuation and line ends.
    A phrase (a times) cut in two parts (l and r times) among n words scores
    1000 a n / (l r), rounded down; its lowest cut counts.  A phrase that only
    occurs inside one longer phrase is left out.  Returns lang, rank, phrase,
    a, l, r, n and score; without phrases, no rows.
    """
    phrases, words = frequent_phrases(texts, least, longest)
    parts = saved(phrases.union(words.select(F.array("id"), "f")).toDF("part", "f"), "parts")
    size = F.size("phrase")
    inner = phrases.where(size > 2).select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(phrase) - 1), n -> transform(sequence(1, size(phrase) - n + 1), i -> slice(phrase, i, n))))")).alias("phrase"))
    covered = inner.groupBy("phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(covered, "phrase", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")
    spelt = kept.select("phrase", F.posexplode("phrase").alias("at", "id")).join(words, "id").groupBy("phrase").agg(
        F.first("lang").alias("lang"), F.first("n").alias("n"), F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("phrase", F.lit(1), F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size)})
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right").join(spelt, "phrase")
    score = F.expr("(1000 * cast(a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    best = cuts.withColumn("score", score).groupBy("lang", F.col("text").alias("phrase"), "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = top_k_per_group(best, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, spread_col="phrase")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collocations of all documents by language."""
    return collocations(read_documents(spark, data_dir).select("lang", "text"))
