"""Pairs of sets that share most of their items, without comparing all pairs."""

from __future__ import annotations

import functools
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablecube.operators.keys import assign_dense_keys
from cablecube.sources.store import ensure_checkpoint_dir

_KEY = ["i1", "i2", "i3"]


def _choices(sets: DataFrame, start: Column, width: int) -> DataFrame:
    """Every choice of ``width`` of a set's first ``start`` items, in order. The other items stay behind."""
    found = sets.select("*", start.alias("start"), F.lit(-1).alias("at"), *[F.lit(0).alias(i) for i in _KEY])
    for i in _KEY[:width]:
        rest = F.slice("items", F.col("at") + 2, F.col("start") - F.col("at") - 1)
        found = found.drop(i).select("*", F.posexplode(rest).alias("skipped", i)).withColumn("at", F.col("at") + F.col("skipped") + 1).drop("skipped")
    return found.select(*_KEY, "id", "size", "marks")


def similar_sets(sets: DataFrame, least: float) -> DataFrame:
    """a, b and similarity of sets whose intersection is at least ``least`` of their union.

    ``sets`` has a unique ``name`` and ``items``, an array without repeats. Each set's
    items are put in one order, rarest first. Two sets that are similar enough share
    several items among the first few of both, so only sets that have the same three
    there are compared; any one item is in far more sets. Tiny sets, and large ones with
    too many choices of three, meet at one or two items.

    A set has many such choices, so they carry its size and a number of 64 bits instead of
    its items. Every item flips one bit. Items that both sets have cancel out, so the sets
    differ in at least as many items as bits. Pairs that may be similar by that count are
    compared item by item. A pair comes once, with a < b.
    """
    share = Fraction(str(least))
    top, bottom = share.numerator, share.denominator
    counts = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    ranks = assign_dense_keys(counts, ["n", "item"], "rank").select("item", F.col("rank").cast("int").alias("rank"))
    placed = sets.select("name", F.explode("items").alias("item")).join(ranks, "item")
    ensure_checkpoint_dir(sets.sparkSession)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("rank") % 64)
    ordered = placed.groupBy("name").agg(F.sort_array(F.collect_list("rank")).alias("items"), F.bit_xor(bit).alias("marks"))
    ordered = ordered.select(F.monotonically_increasing_id().alias("id"), "*", F.size("items").alias("size")).checkpoint()

    # Items that a set of n shares at least with one as large or larger, and how many of them a pair meets at.
    shared_least = lambda n: f"cast(({2 * top} * {n} + {top + bottom - 1}) div {top + bottom} as int)"
    width = lambda n: f"least({shared_least(n)}, CASE WHEN {n} <= 24 THEN 3 WHEN {n} <= 48 THEN 2 ELSE 1 END)"
    smallest = f"cast(({top} * size + {bottom - 1}) div {bottom} as int)"
    widths = range(1, len(_KEY) + 1)
    smaller = [_choices(ordered.where(f"{width('size')} = {w}"), F.expr(f"size - {shared_least('size')} + {w}"), w) for w in widths]
    larger = [_choices(ordered.where(f"exists(sequence({smallest}, size), n -> {width('n')} = {w})"), F.expr(f"size - {smallest} + {w}"), w) for w in widths]
    side = lambda x, parts: functools.reduce(DataFrame.unionByName, parts).select(*_KEY, *[F.col(c).alias(f"{x}_{c}") for c in ("id", "size", "marks")])

    sizes = F.col("a_size") + F.col("b_size")
    possible = (
        ((F.col("a_size") < F.col("b_size")) | ((F.col("a_size") == F.col("b_size")) & (F.col("a_id") < F.col("b_id"))))
        & (F.col("a_size") * bottom >= F.col("b_size") * top)
        & (F.bit_count(F.col("a_marks").bitwiseXOR(F.col("b_marks"))) * (top + bottom) <= sizes * (bottom - top))
    )
    # The choices are many more than the sets, which Spark does not foresee when it picks what to broadcast.
    met = side("a", smaller).hint("merge").join(side("b", larger), _KEY).where(possible).select("a_id", "b_id").distinct()
    whole = lambda x: ordered.select(*[F.col(c).alias(f"{x}_{c}") for c in ("id", "name", "size", "items")]).hint("merge")
    shared = F.size(F.array_intersect("a_items", "b_items"))
    found = met.join(whole("a"), "a_id").join(whole("b"), "b_id").select("a_name", "b_name", sizes.alias("sizes"), shared.alias("shared"))
    return found.where(F.col("shared") * (top + bottom) >= F.col("sizes") * top).select(
        F.least("a_name", "b_name").alias("a"),
        F.greatest("a_name", "b_name").alias("b"),
        (F.col("shared") / (F.col("sizes") - F.col("shared"))).alias("similarity"),
    )
