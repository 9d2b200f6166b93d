"""The stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Some documents with columns whose names the steps use themselves, null and repeated rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    source = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(os.path.join(source, "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (3, "", "en", "s", 0)], documents.select("doc_id", "text", "lang", "source", "n_chars").schema)
    named = documents.select("doc_id", "text", "lang", "source", "n_chars").unionByName(odd)
    for name in ("score", "lang_pred", "accepted", "leaks"):
        named = named.withColumn(name, F.concat(F.lit(f"{name} of "), F.coalesce(F.col("doc_id"), F.lit(-1))))
    named.write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(os.path.join(source, "benchmark.parquet")).write.parquet(f"{path}/benchmark.parquet")
    return path


def test_result_holds_texts_and_shards(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*documents.columns, "shard", "slot"]
    rows = found.collect()
    assert rows and all(r.text for r in rows)
    assert all(r[name] == f"{name} of {r.doc_id}" for r in rows for name in ("score", "lang_pred", "accepted", "leaks"))
    sizes = [sum(r.shard == s for r in rows) for s in range(24)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1


def test_documents_without_labels_stay(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, documents, folder).count() == documents.count()


def test_stages_keep_columns_and_take_empty_tables(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, documents, folder)
        assert kept.columns == documents.columns and 0 < kept.count()
        assert stage(spark, documents.limit(0), folder).isEmpty()
    assert corpus_pipeline.sharded(spark, documents.limit(0), folder).isEmpty()


def test_last_stage_links_by_any_line(spark):
    # Made-up documents of 20 lines of their own; families of 8 share one more.
    line = lambda *key: F.concat_ws(" ", *[F.concat(F.lit("w"), F.pmod(F.xxhash64(*key, F.lit(i)), F.lit(997))) for i in range(12)])
    family = F.pmod("doc_id", F.lit(300))
    documents = spark.range(2400).withColumnRenamed("id", "doc_id").withColumn("text", F.concat_ws("\n", *[line("doc_id", F.lit(-j - 1)) for j in range(20)], line(family)))
    shards = corpus_pipeline.sharded(spark, documents, "").groupBy(family.alias("family")).agg(F.count_distinct("shard").alias("shards"))
    # Families are cut only where shards meet.
    assert shards.where("shards > 1").count() < 24
