"""Skew-aware joins of a fact to a dimension on a possibly hot key.

When one key holds a large share of the fact's rows, a shuffle join sends
all of them to one task. The hot keys are found with an aggregate (combined
map-side), and since a key above ``hot_fraction`` of the rows can occur at
most ``1 / hot_fraction`` times, the dimension rows of the hot keys form a
small side of proven size that is broadcast to the fact's hot rows. The
remaining rows use an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, hot_fraction: float = 0.01) -> list:
    """Keys holding more than ``hot_fraction`` of the rows (at most 1/fraction).

    One pass over ``df``: the per-key counts (one row per key) are kept
    while their total and the keys above the threshold are read from them.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = counts.agg(F.sum("_n")).first()[0] or 0
        limit = max(1, int(hot_fraction * total))
        return [r[key] for r in counts.where(F.col(key).isNotNull() & (F.col("_n") > limit)).select(key).collect()]
    finally:
        counts.unpersist()


def skew_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", hot_fraction: float = 0.01, max_dim_rows: int = 100_000) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys served by a broadcast.

    ``how`` is ``inner`` or ``left``. The dimension rows of the hot keys are
    counted before they are broadcast; beyond ``max_dim_rows`` the hot rows
    fall back to the shuffle join.
    """
    hot = hot_keys(fact, key, hot_fraction)
    if not hot:
        return fact.join(dim, key, how)
    dim_hot = dim.where(F.col(key).isin(hot))
    if dim_hot.count() > max_dim_rows:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim_hot), key, how)
    cold_part = fact.where(~is_hot | F.col(key).isNull()).join(dim.where(~F.col(key).isin(hot)), key, how)
    return hot_part.unionByName(cold_part)
