"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablecube.llm.common import narrowed, settled


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) from links of a and b.

    Alternating stars: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. The number of links never grows, and a
    chain shortens by a factor in each round. Nodes without links to another, and
    nodes that are the smallest of theirs, are not listed.
    """
    smallest = lambda df: df.groupBy("u").agg(F.min("v").alias("m"))
    stars = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        stars = narrowed(stars, state[0])
        both = narrowed(stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v"))), state[0])
        large = both.where("v > u").join(smallest(both), "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct()
        large = narrowed(large, state[0])
        lower = smallest(large)
        small = large.join(lower, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = settled(narrowed(narrowed(small.unionByName(lower.select("u", F.col("m").alias("v"))), state[0]).distinct(), state[0]))
