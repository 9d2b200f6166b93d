"""Generic operators on small built rows, odd rows included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cablecube.functions.dates import date_key, iso_weekday, month_diff
from cablecube.functions.draws import seeded_draw, weighted_choice
from cablecube.functions.text import fold_label, normalize_label
from cablecube.operators.lookups import lookup_match, lookup_no_match, one_row_per_key, update_by_key, update_where_exists
from cablecube.operators.split import conditional_split


def test_lookup_match_never_fans_out_and_null_keys_miss(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, k string")
    ref = spark.createDataFrame([("a", 10), ("a", 5), ("c", 7)], "k string, key long")
    matched, unmatched = lookup_match(facts, one_row_per_key(ref, "k", "key"), "k", "k", ["key"])
    assert {(r.id, r.key) for r in matched.collect()} == {(1, 5)}
    assert sorted(r.id for r in unmatched.collect()) == [2, 3]
    assert sorted(r.id for r in lookup_no_match(facts, ref, "k").collect()) == [2, 3]


def test_updates_write_nulls_and_keep_others(spark):
    target = spark.createDataFrame([(1, "x", 5), (2, "y", 6)], "id long, name string, n int")
    changes = spark.createDataFrame([(1, None, 9)], "id long, name string, n int")
    out = {r.id: (r.name, r.n) for r in update_by_key(target, changes, "id", ["name", "n"]).collect()}
    assert out == {1: (None, 9), 2: ("y", 6)}
    flags = spark.createDataFrame([(1, False), (2, True)], "id long, paid boolean")
    other = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    got = {r.id: r.paid for r in update_where_exists(flags, other, "id", "paid", True).collect()}
    assert got == {1: True, 2: True}


def test_split_routes_to_first_true_case(spark):
    df = spark.createDataFrame([(1, True, None), (2, None, 1), (3, False, None)], "id long, a boolean, b int")
    routed, outputs = conditional_split(df, [("first", F.col("a")), ("second", F.col("b").isNotNull())], "rest")
    assert {r.id: r.route for r in routed.collect()} == {1: "first", 2: "second", 3: "rest"}
    assert sum(o.count() for o in outputs.values()) == 3


def test_calendar_functions(spark):
    row = spark.createDataFrame([("2024-01-31", "2024-02-01")], "a string, b string").select(
        date_key(F.to_date("a")).alias("k"), iso_weekday(F.to_date("b")).alias("w"), month_diff(F.to_date("a"), F.to_date("b")).alias("m"),
        date_key(F.lit(None).cast("date")).alias("none"),
    ).first()
    assert (row.k, row.w, row.m, row.none) == (20240131, 4, 1, None)


def test_labels_and_draws(spark):
    # Method names with edge spaces and a tab, made up for the test.
    df = spark.createDataFrame([(" Card ",), ("Online\t",), ("cash",)], "m string")
    rows = df.select(normalize_label("m").alias("n"), fold_label("m").alias("f")).collect()
    assert [(r.n, r.f) for r in rows] == [("CARD", "CARD"), ("ONLINE\t", "ONLINE"), ("CASH", "CASH")]
    keys = spark.range(1, 4).select(seeded_draw("id", "x", 42).alias("d"))
    assert [r.d for r in keys.collect()] == [3812197163, 1533064267, 2750725572]
    many = spark.range(0, 20000).select(weighted_choice(seeded_draw("id", "w"), ["a", "b"], [3, 1]).alias("c"))
    share = many.where("c = 'a'").count() / 20000
    assert share == pytest.approx(0.75, abs=0.02)


def test_skew_join_equals_plain_join_with_a_hot_key(spark):
    from cablecube.operators.joins import hot_keys, skew_join

    # Key 1 holds most rows; key 9 has no dimension row; one key is NULL.
    facts = spark.createDataFrame([(i, 1 if i % 4 else (i % 7) + 2) for i in range(400)] + [(1000, None), (1001, 9)], "id long, k long")
    dim = spark.createDataFrame([(k, f"m{k}") for k in range(1, 9)], "k long, label string")
    assert hot_keys(facts, "k", 0.2) == [1]
    for how in ("inner", "left"):
        got = sorted(tuple(r) for r in skew_join(facts, dim, "k", how, hot_fraction=0.2).select("id", "k", "label").collect())
        want = sorted(tuple(r) for r in facts.join(dim, "k", how).select("id", "k", "label").collect())
        assert got == want
