"""From raw documents to a sharded training corpus.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir), works on
all documents that the step before kept, and returns a DataFrame, which is written
to the cluster's shared folder and read again for the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.llm import decontaminate, language, mixing, near_dedup, sharding
from cablecube.llm.common import read_table
from cablecube.sources.store import fresh_folder


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that no column of the documents meets one that a step adds."""
    return docs.select("text", F.struct("*").alias("document"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; learned from the labelled documents.

    Without any label there is nothing to learn from, and all documents stay.
    """
    samples = language.language_samples(docs)
    if not samples:
        return docs
    return language.identify_languages(_packed(docs), samples).where("accepted").select("document.*")


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    groups = near_dedup.near_duplicate_groups(docs)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def benchmark_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    index = decontaminate.index_benchmark(read_table(spark, sf_dir, "benchmark"), docs)
    return decontaminate.mark_leaks(_packed(docs), index).where(F.size("leaks") == 0).select("document.*")


def sources_mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its target weight asks for."""
    return mixing.mixed_documents(docs)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the documents to shards of even size, linked ones together; adds shard and slot."""
    return sharding.sharded_documents(docs)


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates_removed),
    ("decontamination", benchmark_removed),
    ("source mix", sources_mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a source folder.

    Returns the documents left, with all their columns, the shard and the slot in it.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        step = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(step)
        docs = spark.read.parquet(step)
    return docs
