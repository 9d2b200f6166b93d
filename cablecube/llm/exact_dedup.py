"""Exact duplicate removal with a separate path for the most repeated texts.

A Misra-Gries style sketch over the digests names the texts that may hold a
large share of the rows. Their groups are counted exactly with map-side
combining, and the few results are broadcast, so rows of a heavily copied text
never meet in one task. All other digests go through an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.llm.common import read_table, settled

#: Digests resolved by broadcast, and counters of the sketch that finds them.
FREQUENT, COUNTERS = 1000, 10_000


def normalised_digest(text: str):
    """SHA-256 of a text with every run of ASCII white space made one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def duplicate_groups(documents: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """One row per document with the row that stays for its text.

    Returns doc_id, keep_id (smallest doc_id with an equal text), group_size,
    kept and text_sha256. Null texts equal empty ones. Rows that repeat a doc_id
    are all returned and all count. A null doc_id never stays where its text has
    another id. Other columns are ignored; an empty table gives an empty result.
    """
    digests = settled(documents.select("doc_id", normalised_digest("text").alias("text_sha256")))
    heavy = digests.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {counters})").alias("top")).select(F.explode("top.item").alias("text_sha256"))
    group = (F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    winners = settled(digests.join(F.broadcast(heavy), "text_sha256", "left_semi").groupBy("text_sha256").agg(*group))
    # At most `frequent` rows, whatever the size of the corpus.
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    rest = marked.where(F.col("group_size").isNull()).select(
        "doc_id", F.min("doc_id").over(same).alias("keep_id"), F.count(F.lit(1)).over(same).alias("group_size"), "text_sha256"
    )
    both = marked.where(F.col("group_size").isNotNull()).select("doc_id", "keep_id", "group_size", "text_sha256").unionByName(rest)
    return both.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate groups of all documents of a source folder."""
    return duplicate_groups(read_table(spark, source_dir, "documents"))


#: The same result stated as SQL.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
