"""Finding benchmark passages in documents, paraphrases included.

Benchmark items and windows of the documents become TF-IDF vectors. A randomised
SVD of the benchmark's vectors, computed over Spark partitions, gives a latent
space in which document windows are compared with items by cosine; long items are
compared by overlapping passages. Candidates are confirmed on the words themselves:
the longest common subsequence must cover most of the item, and its last sentence,
where the answer stands, must be there too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, settled

#: Term buckets, latent dimensions and passes of the SVD.
BUCKETS, RANK, PASSES = 1 << 16, 128, 3
#: A window has PARTS parts of PART words and starts at every part.
PART, PARTS = 16, 3
#: Cosine of a candidate, relative to what the latent space keeps of the item; shares of the item's and its answer's words to be found in order.
MIN_COSINE, MIN_COMMON, MIN_ANSWER = 0.25, 0.7, 0.5
#: Words of a passage of a long item; each begins in the middle of the one before.
PASSAGE = PART * PARTS
#: A task holds at most about this many words of the benchmark; a larger one is looked for in parts.
MOST_WORDS = 10_000_000
_SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())


def plain_words(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII signs."""
    return (text or "").lower().encode().translate(None, _SIGNS).split()


def buckets_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).astype(np.int64) % BUCKETS


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of this partition each bucket occurs."""
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts[np.unique(buckets_of(plain_words(text)))] += 1
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["bucket", "n"])


def term_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket, over all documents."""
    counts = documents.select("text").mapInArrow(_document_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(BUCKETS)
    found[counts["bucket"]] = counts["n"]
    return np.log((documents.count() + 1) / (found + 1)).astype(np.float32) + np.float32(0.01)


def latent_terms(passages: DataFrame, weights: np.ndarray, rank: int = RANK, passes: int = PASSES) -> np.ndarray:
    """An orthonormal basis (buckets x rank) of the strongest directions of the passages.

    Subspace iteration from a random start: each pass multiplies the basis by the
    passages' Gram matrix, a sum over passages that the partitions add up.
    """
    basis = np.random.default_rng(5).standard_normal((BUCKETS, rank)).astype(np.float32)
    for _ in range(passes):

        def multiply(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    terms, n = np.unique(buckets_of(plain_words(text)), return_counts=True)
                    values = n * weights[terms]
                    values /= max(float(np.linalg.norm(values)), 1e-9)
                    image = values @ basis[terms]
                    for term, value in zip(terms.tolist(), values):
                        total[term] = total.get(term, 0) + value * image
            if total:
                rows = [np.asarray(v, np.float32).tobytes() for v in total.values()]
                yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(rows, pa.binary())], names=["bucket", "part"])

        product = np.zeros((BUCKETS, rank), np.float32)
        for row in passages.select("text").mapInArrow(multiply, "bucket long, part binary").toLocalIterator():
            product[row["bucket"]] += np.frombuffer(row["part"], np.float32)
        used = np.flatnonzero(np.abs(product).sum(axis=1))
        basis = np.zeros_like(product)
        if len(used):
            left, strength, _ = np.linalg.svd(product[used], full_matrices=False)
            left[:, strength <= 1e-6 * max(float(strength[0]), 1e-30)] = 0
            basis[used, : left.shape[1]] = left
    return basis


@dataclass
class BenchmarkIndex:
    """What a task needs to look for benchmark items in a text."""

    item_ids: list
    words: list[list[bytes]]
    answers: list[int]  # words of the last sentence
    weights: np.ndarray  # by bucket; the last one fills up texts
    rows: np.ndarray  # bucket to row of terms; row 0 is for buckets that no item has
    terms: np.ndarray
    passages: np.ndarray  # latent vectors, scaled so that a score of MIN_COSINE makes a candidate
    owners: np.ndarray  # the item of each passage
    offsets: np.ndarray  # and its first word there

    def candidates(self, buckets: np.ndarray) -> Iterator[tuple[int, int]]:
        """(first part of the window, passage) for all windows and passages close enough."""
        starts = np.arange(0, len(buckets), PART)
        weights = self.weights[buckets]
        parts = np.zeros((len(starts) + PARTS - 1, self.terms.shape[1]), np.float32)
        known = np.flatnonzero(self.rows[buckets])
        if not len(known):
            return
        vectors = self.terms[self.rows[buckets[known]]]
        own, first = np.unique(known // PART, return_index=True)
        parts[own] = np.add.reduceat(vectors, first, axis=0)
        squares = np.concatenate([np.add.reduceat(weights * weights, starts), np.zeros(PARTS - 1, np.float32)])
        n = len(starts)
        window = sum(parts[i : i + n] for i in range(PARTS))
        norm = np.sqrt(sum(squares[i : i + n] for i in range(PARTS)))
        # A window's cosine with any passage is at most the share of it that the latent space keeps.
        longest = float(np.linalg.norm(self.passages, axis=1).max())
        near = np.flatnonzero((norm > 0) & (np.linalg.norm(window, axis=1) * longest >= MIN_COSINE * norm))
        for i in range(0, len(near), 4096):
            some = near[i : i + 4096]
            at, passage = np.nonzero(window[some] @ self.passages.T >= MIN_COSINE * norm[some, None])
            yield from zip(some[at].tolist(), passage.tolist())

    def confirmed(self, item: int, region: list[bytes]) -> float:
        """Share of the item's words found in order, or 0 if too few or the answer is missing."""
        words = self.words[item]
        if len(set(words).difference(region)) > (1 - MIN_COMMON) * len(words) + 1e-9:
            return 0.0
        common = common_subsequence(words, region) / len(words)
        answer = words[-self.answers[item] :]
        return common if common >= MIN_COMMON and common_subsequence(answer, region) >= MIN_ANSWER * len(answer) else 0.0

    def leaks(self, texts: list[str | None]) -> list[dict]:
        """For each text, item_id to the share of its words found, for each item in the text."""
        found: list[dict] = [{} for _ in texts]
        if not self.item_ids:
            return found
        split = [plain_words(text) for text in texts]
        # All texts lie one after the other, each filled up so that no window reaches into the next.
        room = [-(-len(words) // PART) * PART + PASSAGE for words in split]
        firsts = np.cumsum([0, *room])
        buckets = np.full(firsts[-1], BUCKETS)
        for words, first in zip(split, firsts):
            buckets[first : first + len(words)] = buckets_of(words)
        seen, step = set(), PART * 2048
        for start in range(0, len(buckets), step):
            for part, passage in self.candidates(buckets[start : start + step + PASSAGE]):
                at, item = start + part * PART, int(self.owners[passage])
                text = int(np.searchsorted(firsts, at, "right")) - 1
                at, reach = at - int(firsts[text]), len(self.words[item])
                if reach > 2 * PASSAGE:  # where the whole item would begin, to a quarter of its length
                    at = max(0, at - int(self.offsets[passage]))
                    at -= at % (reach // 4)
                    region = slice(max(0, at - reach // 4), at + reach * 3 // 2 + PASSAGE)
                else:
                    region = slice(max(0, at - reach), at + PASSAGE + reach)
                key = text, item, region.start, region.stop
                if key not in seen:
                    seen.add(key)
                    share = self.confirmed(item, split[text][region])
                    if share > found[text].get(self.item_ids[item], 0):
                        found[text][self.item_ids[item]] = share
        return found


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, one machine step for each word of ``b``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    open_places = every
    for word in b:
        if here := places.get(word):
            taken = open_places & here
            open_places = ((open_places + taken) | (open_places - taken)) & every
    return len(a) - open_places.bit_count()


def _index(passages: DataFrame, weights: np.ndarray) -> BenchmarkIndex:
    rows = [(r["item_id"], r["text"], plain_words(r["text"])) for r in passages.collect()]  # one part of the benchmark
    rows = [r for r in rows if r[2]]
    basis = latent_terms(passages, weights) * weights[:, None]
    used = np.flatnonzero(np.abs(basis).sum(axis=1))
    number = np.zeros(BUCKETS, np.int32)
    number[used] = np.arange(1, len(used) + 1)
    terms = np.concatenate([np.zeros((1, basis.shape[1]), np.float32), basis[used]]).astype(np.float32)
    vectors, owners, offsets = [], [], []
    for i, (_, _, words) in enumerate(rows):
        buckets = buckets_of(words)
        for first in range(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2) if len(words) > 2 * PASSAGE else (0,):
            own = buckets[first : first + PASSAGE] if len(words) > 2 * PASSAGE else buckets
            latent = basis[own].sum(axis=0)
            # Its own score is 1, however much of the passage the latent space keeps.
            vectors.append(latent * np.linalg.norm(weights[own]) / max(float(latent @ latent), 1e-9))
            owners.append(i)
            offsets.append(first)
    answers = [len(plain_words(re.split(r"(?<=[.?!])\s+", text.strip())[-1])) or len(words) for _, text, words in rows]
    vectors = np.array(vectors, np.float32).reshape(-1, basis.shape[1])
    return BenchmarkIndex([r[0] for r in rows], [r[2] for r in rows], answers, np.append(weights, np.float32(0)), np.append(number, np.int32(0)), terms, vectors, np.array(owners, np.int64), np.array(offsets, np.int64))


def index_benchmark(benchmark: DataFrame, documents: DataFrame, most_words: int = MOST_WORDS) -> Iterator[BenchmarkIndex]:
    """Index a benchmark (item_id, text) in as many parts as its size asks for.

    Term weights come from all documents. Items without words are left out; an empty
    benchmark gives one empty part. Each part is made when it is asked for.
    """
    passages = settled(benchmark.select("item_id", "text").where("text is not null"))
    parts = (passages.agg(F.sum(F.length("text"))).first()[0] or 0) // (6 * most_words) + 1
    weights = term_weights(documents)
    for part in range(parts):
        yield _index(passages.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part), weights)


def mark_leaks(documents: DataFrame, indexes: Iterable[BenchmarkIndex]) -> DataFrame:
    """The documents with ``leaks``: an array of (item_id, common) for each benchmark item found.

    Whole texts are searched. A null or empty text has no leaks, and without
    documents or items there are none. Rows and other columns stay as they are; a
    column named ``leaks`` is replaced.
    """
    rest = documents.drop("leaks")
    names = rest.columns
    found = rest.withColumn("leaks", F.expr("cast(array() as array<struct<item_id: bigint, common: double>>)"))
    schema = found.schema
    for field in schema:
        field.nullable = True
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("common", pa.float64())]))

    def search(shared: Broadcast):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = BenchmarkIndex(**shared.value)
            for batch in batches:
                for first in range(0, len(batch), 256):
                    part = batch.slice(first, 256)
                    texts, before = part.column(names.index("text")).to_pylist(), part.column(len(names)).to_pylist()
                    leaks = [[*old, *({"item_id": k, "common": v} for k, v in sorted(new.items()))] for old, new in zip(before, index.leaks(texts))]
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(leaks, kind)], names=[*names, "leaks"])

        return run

    for index in indexes:
        found = found.mapInArrow(search(documents.sparkSession.sparkContext.broadcast(vars(index))), schema)  # one part of the benchmark
    return found


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """doc_id, item_id and the share of the item's words found, for every benchmark item in a document of a source folder."""
    documents = read_table(spark, source_dir, "documents")
    index = index_benchmark(read_table(spark, source_dir, "benchmark"), documents)
    return mark_leaks(documents.select("doc_id", "text"), index).select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.common")
