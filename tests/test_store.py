"""The versioned table store: replace, append, batches, staging and threads."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from cablecube.sources.store import TableStore, fresh_folder


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_replace_and_append_versions(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    store.replace("t", spark.range(3))
    store.append("t", spark.range(10, 12))
    assert _ids(store.read("t")) == [0, 1, 2, 10, 11]
    store.replace("t", spark.range(5, 6))
    assert _ids(store.read("t")) == [5]
    # A fresh instance reads the same state from the commit log.
    again = TableStore(spark, store.root)
    assert _ids(again.read("t")) == [5] and again.tables() == ["t"]


def test_failed_batch_keeps_previous_versions(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    store.replace("a", spark.range(2))
    with pytest.raises(RuntimeError):
        with store.batch():
            store.replace("a", spark.range(100, 101))
            store.replace("b", spark.range(1))
            raise RuntimeError("stop inside the batch")
    assert _ids(store.read("a")) == [0, 1] and not store.exists("b")
    assert _ids(TableStore(spark, store.root).read("a")) == [0, 1]


def test_staged_versions_are_invisible_until_committed(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    entry = store.stage("s", spark.range(4))
    assert not store.exists("s") and not TableStore(spark, store.root).exists("s")
    store.commit([entry])
    assert _ids(store.read("s")) == [0, 1, 2, 3]


def test_concurrent_writers_each_commit(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(lambda i: store.replace(f"t{i}", spark.range(i, i + 1)), range(6)))
    fresh = TableStore(spark, store.root)
    assert fresh.tables() == [f"t{i}" for i in range(6)]
    assert all(_ids(fresh.read(f"t{i}")) == [i] for i in range(6))


def test_tags_mark_finished_steps(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    store.replace("t", spark.range(1), tag="run-1")
    assert store.has_tag("t", "run-1") and not store.has_tag("t", "run-2")


def test_parts_are_replaced_one_by_one(spark):
    store = TableStore(spark, fresh_folder(spark, "test-store"))
    part = (F.col("id") / 10).cast("int").cast("string")
    schema = spark.range(1).schema
    store.append("t", spark.range(3))  # stored without parts
    store.write_parts("t", spark.range(10, 13), part)
    assert _ids(store.read("t")) == [0, 1, 2, 10, 11, 12]
    store.write_parts("t", store.read_parts("t", schema, ["0"]).where("id > 0"), part, ["0"])
    ones = [f for f in store.live_folders("t") if f.endswith("part=1")]
    store.write_parts("t", spark.range(20, 22), part, ["0", "2"])
    assert _ids(store.read("t")) == [10, 11, 12, 20, 21]
    assert [f for f in store.live_folders("t") if f.endswith("part=1")] == ones
    for i in range(13, 16):
        store.write_parts("t", spark.range(i, i + 1), part)
    store.compact("t", schema, part, most=2)
    assert len(store.live_folders("t")) == 2 and _ids(TableStore(spark, store.root).read("t", schema)) == [10, 11, 12, 13, 14, 15, 20, 21]
