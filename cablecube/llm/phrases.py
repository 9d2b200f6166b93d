"""Phrases of two or three words that occur together more than by chance.

A phrase scores by its count squared over the counts of its two parts, at the cut
where that is lowest. Phrases grow from their prefixes: the count of a pair bounds
the score of every triple that begins with it. The most promising pairs grow first,
and growth ends for a language when enough phrases score above every bound left.

Counting runs over whole texts. Words are 64-bit hashes there; each task counts its
own phrases and hands on sorted blocks of them, which are merged by hash range.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, settled

#: Every byte as it counts: A-Z in lower case, marks that end a piece as a byte no text has.
_END = 0xFF
_FOLD = bytes(_END if chr(i) in ".,;:!?\n\v\f\r" else i for i in range(256)).lower()
#: Words that a task counts at once, and phrases that a merging task should hold.
SPAN, MERGED = 2_000_000, 20_000_000
#: Filters of phrases have this many bits, whatever the corpus; wrong hits cost time only.
FILTER_BITS = 26
_MIX = np.uint64(0x9E3779B97F4A7C15)


def piece_words(text: str | None) -> list[bytes]:
    """Words of a text, with a byte 0xFF between its pieces and at its end."""
    end = bytes([_END])
    return ((text or "").encode().translate(_FOLD) + end).replace(end, b" " + end + b" ").split()


def _language_seed(lang: str) -> int:
    return crc32(lang.encode())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(bytes([_END]), None)
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(_language_seed(lang))), np.uint64, len(words))
            columns = [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()), pa.array(hashes.view(np.int64)), pa.array(words.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "hash", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts.setdefault(lang, Counter()).update(piece_words(text.as_py()))
        if sum(map(len, counts.values())) > SPAN:
            yield from rows()
    yield from rows()


def phrase_key(hashes: list[np.ndarray]) -> np.ndarray:
    """One 64-bit key for phrases given by the hashes of their words."""
    key = hashes[0]
    for other in hashes[1:]:
        key = (key ^ key >> np.uint64(29)) * _MIX + other
    return key


def _summed(hashes: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Equal phrases as one, sorted by their words."""
    if not len(counts):
        return hashes, counts
    order = np.lexsort(hashes[::-1])
    hashes = [h[order] for h in hashes]
    first = np.zeros(len(order), bool)
    first[0] = True
    for h in hashes:
        first[1:] |= h[1:] != h[:-1]
    starts = np.flatnonzero(first)
    return [h[starts] for h in hashes], np.add.reduceat(counts[order], starts)


def _filter(keys: DataFrame) -> Broadcast:
    """A table of bits in which those of all ``key`` values are set: 8 MB for any number of them."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    cells = keys.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = cells.toArrow()  # at most one row for every 64 bits
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found.column("cell").to_numpy()] = found.column("bits").to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - FILTER_BITS)
    return bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def count_phrases(texts: DataFrame, length: int, parts: Broadcast, growing: Broadcast | None, least: int, partitions: int) -> DataFrame:
    """Counts of phrases of ``length`` words that occur at least ``least`` times: h1, h2, ..., key, a.

    ``texts`` has lang and text. Phrases need both their parts of one word less in
    the filter ``parts``, and one of them in ``growing`` if that is given.
    """
    names = [f"h{i + 1}" for i in range(length)]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words = np.concatenate(held)
            sides = [phrase_key([words[i + side : len(words) - length + 1 + i + side] for i in range(length - 1)]) for side in (0, 1)]
            good = _holds(parts.value, sides[0]) & _holds(parts.value, sides[1])
            if growing is not None:
                good &= _holds(growing.value, sides[0]) | _holds(growing.value, sides[1])
            for i in range(length):
                good &= words[i : len(words) - length + 1 + i] != 0
            at = np.flatnonzero(good)
            hashes, counts = _summed([words[at + i] for i in range(length)], np.ones(len(at), np.int64))
            ranges = (phrase_key(hashes) % np.uint64(partitions)).astype(np.int32)
            order = np.argsort(ranges, kind="stable")
            cuts = np.flatnonzero(np.diff(ranges[order], prepend=-1))
            rows = np.column_stack([*(h[order] for h in hashes), counts[order].astype(np.uint64)])
            packed = [np.ascontiguousarray(part.T).tobytes() for part in np.split(rows, cuts[1:])] if len(order) else []
            return pa.RecordBatch.from_arrays([pa.array(ranges[order][cuts]), pa.array(packed, pa.binary())], names=["range", "phrases"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words, seed = piece_words(text.as_py()), _language_seed(lang)
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words))
                hashes[hashes == np.uint64(xxhash.xxh3_64_intdigest(bytes([_END]), seed))] = 0
                held.append(hashes)
                size += len(words)
                if size >= SPAN:
                    yield counted()
                    held, size = [], 0
        if size >= length:
            yield counted()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, most = [], 0, SPAN
        for batch in batches:
            for packed in batch.column(1):
                held.append(np.frombuffer(packed.as_buffer(), np.uint64).reshape(length + 1, -1))
                size += held[-1].shape[1]
                if size > most:  # the sums of what came so far
                    rows = np.concatenate(held, axis=1)
                    hashes, counts = _summed(list(rows[:-1]), rows[-1])
                    held, size = [np.stack([*hashes, counts])], len(counts)
                    most = max(SPAN, 2 * size)
        if held:
            rows = np.concatenate(held, axis=1)
            hashes, counts = _summed(list(rows[:-1]), rows[-1])
            often = counts >= least
            columns = [*(h[often] for h in hashes), phrase_key(hashes)[often], counts[often]]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns], names=[*names, "key", "a"])

    shuffled = texts.mapInArrow(blocks, "range int, phrases binary").repartition(partitions, "range")
    return shuffled.mapInArrow(merged, ", ".join(f"{name} long" for name in [*names, "key", "a"]))


def _score(a: str, left: str, right: str) -> Column:
    """Millionths of a * a / (left * right), rounded down, in exact arithmetic."""
    long = "cast({} as decimal(16, 0))".format
    return F.expr(f"cast(1000000 as decimal(7, 0)) * ({long(a)} * {long(a)}) div ({long(left)} * {long(right)})")


def _least_scores(scored: DataFrame, reach: int) -> DataFrame:
    """lang and ``least``: a score that about ``reach`` pairs of the language have, 0 if it has fewer."""
    steps = scored.groupBy("lang", F.floor(F.col("score") / 100).alias("step")).count()  # at most 10,001 a language
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    reached = steps.withColumn("above", above).groupBy("lang").agg(F.max(F.when(F.col("above") >= reach, F.col("step"))).alias("step"))
    return reached.select("lang", F.coalesce(F.col("step") * 100, F.lit(0)).alias("least"))


def find_phrases(documents: DataFrame, top: int = 2000, least_count: int = 10, absorbed_percent: int = 50) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of the ``top`` phrases of every language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut that scores lowest,
    ``n`` all words of the language. Phrases occur at least ``least_count`` times and
    lie within a piece of text between punctuation marks or line breaks. A pair is
    left out if a triple around it has ``absorbed_percent`` percent of its count or
    more. Ties in score go to the higher count, then to the phrase in byte order. A
    null lang is ``und``, a null text is empty. Repeated rows count as often as they
    occur, other columns are ignored, and an empty table gives an empty table.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(_word_counts, "lang string, word binary, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))
    words = settled(words)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least_count).select("lang", F.col("word").cast("string").alias("word"), "hash", "n")
    size = totals.agg(F.sum("n")).first()[0] or 0
    partitions = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // MERGED + 1)
    named = lambda i: frequent.select("lang", F.col("hash").alias(f"h{i}"), F.col("word").alias(f"w{i}"), F.col("n").alias(f"f{i}"))

    pairs = count_phrases(texts, 2, _filter(frequent.select(F.col("hash").alias("key"))), None, least_count, partitions)
    pairs = pairs.join(named(1), "h1").join(named(2), ["lang", "h2"])
    pairs = settled(pairs.withColumn("score", _score("a", "f1", "f2")).withColumn("bound", F.expr("1000000 * a div f1")))
    known = _filter(pairs.select("key"))
    reach = 4 * top
    while True:
        least = settled(_least_scores(pairs, reach))
        open_pairs = pairs.join(least, "lang").where("score >= least or bound >= least")
        found = count_phrases(texts, 3, known, _filter(open_pairs.select("key")), least_count, partitions)
        left = pairs.select("lang", "h1", "h2", "w1", "w2", "f1", F.col("a").alias("f12"))
        right = pairs.select(F.col("h1").alias("h2"), F.col("h2").alias("h3"), F.col("w2").alias("w3"), F.col("f2").alias("f3"), F.col("a").alias("f23"))
        triples = found.select("h1", "h2", "h3", "a").join(left, ["h1", "h2"]).join(right, ["h2", "h3"])
        triples = settled(triples.withColumn("early", _score("a", "f1", "f23")).withColumn("late", _score("a", "f12", "f3")))

        around = triples.select(F.explode(F.array(F.struct("h1", "h2"), F.struct(F.col("h2").alias("h1"), F.col("h3").alias("h2")))).alias("pair"), "a")
        around = around.groupBy("pair.h1", "pair.h2").agg(F.max("a").alias("longer"))
        alone = pairs.join(around, ["h1", "h2"], "left").where(f"longer is null or 100 * longer < {absorbed_percent} * a")
        second = F.col("late") < F.col("early")
        whole = triples.select(
            "lang",
            F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"),
            "a",
            F.when(second, F.col("f12")).otherwise(F.col("f1")).alias("l"),
            F.when(second, F.col("f3")).otherwise(F.col("f23")).alias("r"),
            F.least("early", "late").alias("score"),
        )
        phrases = alone.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"), "score").unionByName(whole)
        # Every phrase that scores at least this much is known by now.
        phrases = settled(phrases.join(least, "lang").where("score >= least"))
        short = least.where("least > 0").join(phrases.groupBy("lang").count(), "lang", "left").where(F.coalesce("count", F.lit(0)) < top)
        if short.isEmpty():
            break
        reach *= 8
    # Many phrases can share the highest score: the best of each part first, then the best of those.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = lambda df, by: df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= top)
    parted = phrases.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(partitions)))
    best = ranked(ranked(parted, ["lang", "part"]), ["lang"]).join(totals, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language among all documents of a source folder."""
    return find_phrases(read_table(spark, source_dir, "documents"))
