"""Physical plans: no cartesian products, nested-loop joins or Python UDFs,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import re

import pytest

from cablecube.plans import cube, rentals, subscriptions

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_cube_scan_reads_only_needed_columns(spark, sf0001, capsys):
    plan = _plan(cube.revenue_by_year_genre(spark, sf0001), capsys)
    assert "ReadSchema: struct<order_id:bigint,movie_id:bigint,order_date:timestamp_ntz,amount:decimal(10,2)>" in plan
    assert "subscriber_id" not in plan


def test_billed_months_are_not_gathered(spark, sf0001, capsys):
    """The months of all subscriptions are neither grouped before they move nor broadcast."""
    plan = _plan(rentals.unbilled_usage(spark, sf0001), capsys)
    above = plan[: plan.index("Generate explode(sequence")].splitlines()
    moved = max(i for i, line in enumerate(above) if "Exchange" in line)
    assert "Exchange hashpartitioning" in above[moved] and not [line for line in above[moved:] if "Aggregate" in line], plan


def test_payment_copies_are_removed_by_hash(spark, sf0001, capsys):
    from cablecube.plans.facts import distinct_payments_with_method
    from cablecube.sources.tables import scan_table

    plan = _plan(distinct_payments_with_method(scan_table(spark, sf0001, "payments")), capsys)
    assert "HashAggregate" in plan and "Sort" not in plan


def test_rows_of_one_reference_spread_over_tasks(spark):
    """Without a broadcast, the rows of a hot key must not meet in one task."""
    from pyspark.sql import functions as F

    from cablecube.operators.quality import flag_missing, missing_references

    rentals = spark.range(4000).select(F.col("id").alias("order_id"), F.when(F.col("id") % 4 > 0, 7).cast("bigint").alias("subscriber_id"))
    subscribers = spark.createDataFrame([(1,)], "subscriber_id bigint")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        flagged = flag_missing(rentals, "subscriber_id", subscribers, "subscriber_id", "orphan")
        for orphan, rows in ((True, 3000), (False, 1000)):
            tasks = [r["count"] for r in flagged.where(F.col("orphan") == orphan).groupBy(F.spark_partition_id()).count().collect()]
            assert sum(tasks) == rows and max(tasks) < 0.6 * rows
        missing = missing_references(rentals, "rentals", "order_id", "subscriber_id", subscribers, "subscriber_id")
        assert missing.count() == 3000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_months_of_terms_are_not_broadcast(spark, sf0001, capsys):
    """They are many more than the subscriptions, by whose size Spark would judge them."""
    plan = _plan(subscriptions.overlapping_subscriptions(spark, sf0001), capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_names_meet_at_several_parts(spark, capsys):
    """Any one part is in so many names that the names sharing it could not all be compared."""
    from cablecube.operators.similarity import similar_sets

    sets = spark.createDataFrame([("a", [1, 2, 3, 4]), ("b", [1, 2, 3, 5])], "name string, items array<int>")
    plan = _plan(similar_sets(sets, 0.6), capsys)
    assert re.search(r"SortMergeJoin \[\w+#\d+, \w+#\d+, \w+#\d+\]", plan) and "Broadcast" not in plan


def test_choices_of_parts_move_without_the_whole_name(spark, capsys):
    """A name has many choices of three parts, so what one of them carries is shuffled that often."""
    from cablecube.operators.similarity import similar_sets

    sets = spark.createDataFrame([("a", [1, 2, 3, 4]), ("b", [1, 2, 3, 5])], "name string, items array<int>")
    found = similar_sets(sets, 0.6)
    capsys.readouterr()
    found.explain("formatted")
    moved = re.findall(r"Input \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(i1#", capsys.readouterr().out)
    assert len(moved) == 2 and not any("items" in columns or "name" in columns for columns in moved)
