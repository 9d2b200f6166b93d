"""Parent-child hierarchies resolved by joining ancestor pairs to themselves.

Each round doubles the distance covered, so a chain of n nodes takes about
log2(n) distributed joins, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablecube.sources.store import ensure_checkpoint_dir


def ancestors(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Every node with each of its ancestors and the distance.

    A node is its own ancestor at depth 0. The chain ends at a NULL parent
    or a parent that is not itself a node. In a cycle each ancestor is
    listed once, at its smallest depth.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    links = nodes.select(F.col(node).alias("node"), F.col(parent).alias("ancestor")).where(F.col("node").isNotNull())
    known = links.select(F.col("node").alias("ancestor")).distinct()
    pairs = (
        links.join(known, "ancestor", "left_semi")
        .select("node", "ancestor", F.lit(1).alias("depth"))
        .unionByName(links.select("node", F.col("node").alias("ancestor"), F.lit(0).alias("depth")))
    )
    seen = None
    while True:
        pairs = pairs.groupBy("node", "ancestor").agg(F.min("depth").alias("depth")).checkpoint(eager=True)
        state = pairs.agg(F.count(F.lit(1)), F.sum("depth")).first()
        if state == seen:
            break
        seen = state
        further = pairs.select(F.col("node").alias("ancestor"), F.col("ancestor").alias("further"), F.col("depth").alias("more"))
        # Depth 0 pairs keep what is known already.
        pairs = pairs.join(further, "ancestor").select("node", F.col("further").alias("ancestor"), (F.col("depth") + F.col("more")).alias("depth"))
    return pairs.select(F.col("node").alias(node), F.col("ancestor").alias(f"ancestor_{node}"), F.col("depth").cast("int").alias("depth"))
