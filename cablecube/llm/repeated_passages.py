"""Removing passages that repeat across a corpus.

A passage repeats if some window of consecutive words occurs earlier: in a
document with a smaller doc_id, or further up in the same one. Each document
nominates short phrases so that equal windows nominate equal phrases, and
phrases nominated more than once are confirmed as recurring. Documents are dealt
out in shards; every shard compiles the recurring phrases of its documents to an
Aho-Corasick automaton and streams the documents through it, which locates every
occurrence. Only the windows around those are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, settled
from cablecube.llm.shingles import window_hashes, word_hashes

#: Words of a window and of a phrase. A phrase code has ten bits for each word.
WINDOW, PHRASE = 20, 6
_ROW = "shard int, kind int, doc_id long, codes array<long>, words binary"
_PHRASES, _FIRSTS, _DOCUMENT = 0, 1, 2


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """Minimum or maximum (``best``) of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _phrase_codes(hashes: np.ndarray) -> np.ndarray:
    """The code of the phrase that starts at each word."""
    letters = hashes >> np.uint64(54)
    n = len(hashes) - PHRASE + 1
    codes = np.zeros(max(n, 0), np.uint64)
    for i in range(PHRASE if n > 0 else 0):
        codes = (codes << np.uint64(10)) | letters[i : i + n]
    return codes


def nominated(hashes: np.ndarray, window: int) -> np.ndarray:
    """Codes of the phrases whose mixed code is lowest in some window.

    Which phrases a window nominates depends on its words alone.
    """
    codes = _phrase_codes(hashes)
    span = window - PHRASE + 1
    if len(codes) < span:
        return codes[:0]
    order = codes * np.uint64(0x9E3779B97F4A7C15)
    order ^= order >> np.uint64(32)
    lowest = _sliding(order, span, np.minimum)
    # A phrase is the lowest of a window if the highest of its windows' minima is its own value.
    edge = np.zeros(span - 1, np.uint64)
    return codes[_sliding(np.concatenate([edge, lowest, edge]), span, np.maximum) == order]


def _letters(codes: np.ndarray, words: int) -> str:
    """One letter of a 32-letter alphabet for each word of the given codes."""
    shifts = np.arange(10 * words - 5, 0, -10, dtype=np.uint64)
    return ((codes[:, None] >> shifts & np.uint64(31)).astype(np.uint8) + 64).tobytes().decode("ascii")


class _Shard:
    """The automaton of a shard's phrases."""

    def __init__(self, phrases: np.ndarray):
        self.phrases = np.unique(phrases)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        text = _letters(self.phrases, PHRASE)
        for i in range(0, len(text), PHRASE):
            self.automaton.add_word(text[i : i + PHRASE])
        self.automaton.make_automaton()

    def windows(self, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows that hold a recurring phrase."""
        none = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        starts = len(hashes) - window + 1
        if starts < 1 or not len(self.phrases):
            return none
        words = hashes >> np.uint64(54)
        first = np.fromiter((end for end, _ in self.automaton.iter(_letters(words, 1))), np.int64) - PHRASE + 1
        if not len(first):
            return none
        # A letter has half of a word's code, so what the automaton finds is checked on whole codes.
        codes = np.zeros(len(first), np.uint64)
        for i in range(PHRASE):
            codes = (codes << np.uint64(10)) | words[first + i]
        place = np.minimum(np.searchsorted(self.phrases, codes), len(self.phrases) - 1)
        first = first[self.phrases[place] == codes]
        marks = np.bincount(np.maximum(first - window + PHRASE, 0), minlength=starts + 1)[: starts + 1]
        marks[: starts + 1] -= np.bincount(np.minimum(first + 1, starts), minlength=starts + 1)
        found = np.flatnonzero(np.cumsum(marks)[:starts] > 0)
        return found, window_hashes(hashes, window)[found]


def _streamed(batches: Iterator[pa.RecordBatch], visit) -> Iterator[pa.RecordBatch]:
    """Compile each shard's automaton, then hand its documents to ``visit(doc_id, words, hashes, shard, firsts)``."""
    current, phrases, firsts, shard = None, [], {}, None
    unzip = zstandard.ZstdDecompressor()
    for batch in batches:
        for i in range(batch.num_rows):
            number, kind, doc_id = (batch.column(c)[i].as_py() for c in range(3))
            if number != current:
                current, phrases, firsts, shard = number, [], {}, None
            if kind == _DOCUMENT:
                if shard is None:
                    shard = _Shard(np.concatenate(phrases) if phrases else np.zeros(0, np.uint64))
                words = unzip.decompress(batch.column(4)[i].as_py()).split()
                visit(doc_id, words, word_hashes(words), shard, firsts)
                continue
            codes = batch.column(3)[i].values.to_numpy().view(np.uint64)
            if kind == _PHRASES:
                phrases.append(codes.copy())
            else:
                firsts[doc_id] = codes.copy()
        yield from visit.flush()


class _Windows:
    """Collects the distinct candidate windows of each document."""

    def __init__(self, window: int):
        self.window, self.hashes, self.ids = window, [], []

    def __call__(self, doc_id, words, hashes, shard, firsts) -> None:
        found = np.unique(shard.windows(hashes, self.window)[1])
        self.hashes.append(found.view(np.int64))
        self.ids.append(np.full(len(found), -1 if doc_id is None else doc_id, np.int64))

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.hashes:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(self.hashes)), pa.array(np.concatenate(self.ids))], names=["window", "doc_id"])
        self.hashes, self.ids = [], []


class _Removal:
    """Removes the words of repeated windows and reports each document."""

    def __init__(self, window: int, with_text: bool):
        self.window, self.with_text, self.rows = window, with_text, []

    def __call__(self, doc_id, words, hashes, shard, firsts) -> None:
        starts, found = shard.windows(hashes, self.window)
        keep = np.ones(len(words), bool)
        if len(starts):
            once = np.zeros(len(found), bool)
            once[np.unique(found, return_index=True)[1]] = True
            own = np.isin(found, firsts.get(doc_id, found[:0]))
            marks = np.zeros(len(words) + 1, np.int64)
            again = starts[~(once & own)]
            marks[again] += 1
            marks[again + self.window] -= 1
            keep = np.cumsum(marks)[:-1] == 0
        text = b" ".join(w for w, k in zip(words, keep.tolist()) if k)
        self.rows.append((doc_id, len(words), int(len(words) - keep.sum()), hashlib.sha256(text).hexdigest(), text.decode() if self.with_text else None))

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            names = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*self.rows), types)], names=names)
        self.rows = []


def _nominations(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [nominated(word_hashes((text or "").encode().split()), window) for text in batch.column(1).to_pylist()]
            shards = np.repeat(batch.column(0).to_numpy(), [len(c) for c in codes]) if codes else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*codes, np.zeros(0, np.uint64)]).view(np.int64)), pa.array(shards, pa.int32())], names=["code", "shard"])

    return run


def _zipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document rows with their words joined by spaces and compressed, which halves what is shuffled."""
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        n = batch.num_rows
        words = [pack.compress(b" ".join((text or "").encode().split())) for text in batch.column(2).to_pylist()]
        columns = [batch.column(0), pa.array([_DOCUMENT] * n, pa.int32()), batch.column(1), pa.nulls(n, pa.list_(pa.int64())), pa.array(words, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["shard", "kind", "doc_id", "codes", "words"])


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and kept_text of every document.

    A word goes if it lies in a window of ``window`` words whose sequence starts
    earlier, judged on the input. Words are compared unchanged; the kept ones are
    joined by one space. A null text has no words. Rows that repeat a doc_id do
    not count as earlier than each other, only what repeats within each. A null
    doc_id counts as -1. Other columns are ignored.
    """
    spark = documents.sparkSession
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard"), F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), "text")
    recurring = (
        dealt.select("shard", "text")
        .mapInArrow(_nominations(window), "code long, shard int")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("shard").alias("shards"))
        .where("n > 1")
        .select(F.explode("shards").alias("shard"), "code")
    )
    empty = F.lit(None)
    phrases = settled(
        recurring.groupBy("shard", F.pmod(F.xxhash64("code"), F.lit(64)).alias("part"))
        .agg(F.collect_list("code").alias("codes"))
        .select("shard", F.lit(_PHRASES).alias("kind"), F.lit(0).cast("long").alias("doc_id"), "codes", empty.cast("binary").alias("words"))
    )
    texts = dealt.mapInArrow(_zipped, _ROW)

    def streamed(rows: DataFrame, visitor, schema: str) -> DataFrame:
        ordered = rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "kind")
        return ordered.mapInArrow(lambda batches: _streamed(batches, visitor()), schema)

    windows = streamed(phrases.unionByName(texts), lambda: _Windows(window), "window long, doc_id long")
    firsts = (
        windows.groupBy("window")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("codes"))
        .select(F.lit(0).alias("shard"), F.lit(_FIRSTS).alias("kind"), "doc_id", "codes", empty.cast("binary").alias("words"))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    )
    report = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    return streamed(phrases.unionByName(settled(firsts)).unionByName(texts), lambda: _Removal(window, with_text), report)


def passage_removals(spark: SparkSession, source_dir: str) -> DataFrame:
    """What repeated passages take from each document of a source folder."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents"), with_text=False).drop("kept_text")
