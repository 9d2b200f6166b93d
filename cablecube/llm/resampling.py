"""Drawing documents that resemble a target corpus, by importance weights.

Runs of one to three words fall into buckets by their checksum. A bucket's gain is
the logarithm of how much more common it is in the target than in the corpus, and a
document's weight is the sum of the gains of all its runs. Counts and gains are held
as bit planes, one bit for each bucket: AND and a count of the ones left give the sum
exactly. Random noise of the right kind turns the highest weights into a sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, settled
from cablecube.operators.keys import assign_dense_keys

BUCKETS = 10_000
#: Words of a text whose runs are counted at once.
SPAN = 200_000

#: Every byte as it counts in a word: A-Z in lower case, other ASCII characters but digits as a space.
_FOLD = bytes(i if chr(i).isalnum() or i > 127 else 32 for i in range(256)).lower()
_BYTES = -(-BUCKETS // 64) * 8


def bucket_counts(text: str | None) -> tuple[np.ndarray, int]:
    """How many runs of one to three words of a text fall into each bucket, and its number of words."""
    words = (text or "").encode().translate(_FOLD).split()
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(words), SPAN):
        part = words[start : start + SPAN + 2]
        tails = [b" " + word for word in part]
        one = list(map(crc32, part[:SPAN]))
        two = list(map(crc32, tails[1:], one))  # a checksum goes on from that of the words before
        three = list(map(crc32, tails[2:], two))
        counts += np.bincount(np.array(one + two + three, np.uint32) % np.uint32(BUCKETS), minlength=BUCKETS)
    return counts, len(words)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """The lowest ``bits`` bits of every value, a row of 64-bit words for each, lowest first."""
    planes = np.zeros((bits, _BYTES), np.uint8)
    for i in range(bits):
        row = np.packbits((values >> i & 1).astype(np.uint8))
        planes[i, : len(row)] = row
    return planes.view(np.uint64)


class SlicedGains:
    """Gains of all buckets as bit planes in two's complement."""

    def __init__(self, gains: np.ndarray):
        bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains, bits)
        self.worth = 1 << np.arange(bits, dtype=np.int64)
        self.worth[-1] *= -1  # the sign

    def weight(self, counts: np.ndarray) -> int:
        """The sum of counts times gains."""
        planes = bit_planes(counts, int(counts.max()).bit_length())
        ones = np.array([np.bitwise_count(plane & self.planes).sum(axis=1, dtype=np.int64) for plane in planes]).reshape(-1, len(self.worth))
        return int((1 << np.arange(len(planes), dtype=np.int64)) @ ones @ self.worth)


def corpus_counts(texts: DataFrame) -> np.ndarray:
    """Runs of all texts of a table in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += bucket_counts(text.as_py())[0]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(counts)], names=["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target to corpus, each count raised by one, rounded down."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(documents: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document against the texts of ``target``."""
    gains = documents.sparkSession.sparkContext.broadcast(bucket_gains(corpus_counts(documents), corpus_counts(target)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sliced = SlicedGains(gains.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                counts, n_words = bucket_counts(text.as_py())
                rows.append((n_words, int(counts.sum()), sliced.weight(counts) if n_words else 0))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resample_documents(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document.

    Of the documents with at least ``least_words`` words, ``percent`` percent with
    the highest scores are drawn; ``rank`` counts them from 1, ties go to the smaller
    doc_id, and it is null for all others. The score is the weight plus noise that
    depends on seed and doc_id, so reruns agree. A text that is null or has no word
    has no features and weight 0. A row without doc_id has no score and is never
    drawn; rows that repeat one are drawn by their own weights. Other columns are
    ignored, and an empty table gives an empty table.
    """
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = settled(weigh_documents(documents, target).withColumn("score", F.col("weight") + noise))
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(fit).count() * percent // 100
    ranked = assign_dense_keys(scored.where(fit).withColumn("_order", -F.col("score")), ["_order", "doc_id"], "rank").drop("_order")
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weigh all documents of a source folder by its benchmark and draw 5 percent."""
    return resample_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
