"""Repeatable samples: exact count, exact percent and Bernoulli.

``DataFrame.sample`` is approximate and partition dependent, and a large
``orderBy().limit(n)`` ends in one task. An exact sample here keeps the n
rows with the smallest (draw, key): draws are counted per prefix, whole
prefixes below the cut are kept outright, and only the one boundary prefix
is ranked. The prefix length grows with the row count so that the boundary
prefix holds about a million rows at most and the prefix counts stay a few
million rows.
"""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablecube.functions.draws import seeded_draw

_TARGET_BUCKET_ROWS = 1_000_000


def _prefix_shift(total: int) -> int:
    """Bits to drop from a 32-bit draw: between 8 and 22 prefix bits."""
    bits = 8
    while bits < 22 and total / (1 << bits) > _TARGET_BUCKET_ROWS:
        bits += 1
    return 32 - bits


def with_draw(df: DataFrame, key: str, tag: str, seed: int = 42, name: str = "draw") -> DataFrame:
    return df.withColumn(name, seeded_draw(key, tag, seed))


def smallest_by_draw(df: DataFrame, key: str, n: int, draw: str = "draw", total: int | None = None) -> DataFrame:
    """The ``n`` rows with the smallest (draw, key); all rows if fewer."""
    if n <= 0:
        return df.limit(0)
    total = df.count() if total is None else total
    prefix = F.shiftright(F.col(draw), _prefix_shift(total))
    tagged = df.withColumn("_prefix", prefix)
    # One row per prefix (at most about four million): the running count is small.
    counts = tagged.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_n"))
    cum = counts.select(
        "_prefix",
        "_n",
        F.sum("_n").over(Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
    )
    cut = cum.where(F.col("_cum") >= n).orderBy("_prefix").limit(1).collect()
    if not cut:
        return df
    boundary, through = cut[0]["_prefix"], cut[0]["_cum"]
    before = through - cut[0]["_n"]
    whole = tagged.where(F.col("_prefix") < boundary)
    edge = (
        tagged.where(F.col("_prefix") == boundary)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_prefix").orderBy(draw, key)))
        .where(F.col("_rank") <= n - before)
        .drop("_rank")
    )
    return whole.unionByName(edge).drop("_prefix")


def sample_exact(df: DataFrame, key: str, n: int, tag: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement, with their draw."""
    return smallest_by_draw(with_draw(df, key, tag, seed), key, n)


def percent_count(count: int, pct) -> int:
    """``ceil(count * pct / 100)`` in exact arithmetic."""
    frac = Fraction(Decimal(str(pct))) * count / 100
    return math.ceil(frac)


def sample_percent(df: DataFrame, key: str, pct, tag: str, seed: int = 42) -> DataFrame:
    """Exactly ``pct`` percent of the rows, the count rounded up."""
    total = df.count()
    return smallest_by_draw(with_draw(df, key, tag, seed), key, percent_count(total, pct), total=total)


def sample_bernoulli(df: DataFrame, key: str, pct, tag: str, seed: int = 42) -> DataFrame:
    """Keep each row independently when its draw mod 100 is below ``pct``."""
    drawn = with_draw(df, key, tag, seed)
    return drawn.where(F.pmod(F.col("draw"), F.lit(100)) < F.lit(pct))
