"""Lookups, key-based updates and duplicate removal as joins.

A cached lookup with match and no-match outputs becomes an inner join and
an anti join; an ``UPDATE`` becomes a left join and a ``when``. Reference
tables are first cut to one row per key, so a lookup never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose repeated keys are exact copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def one_row_per_key(ref: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep, for each key, the row with the smallest ``order_col``.

    An aggregate (not a window), so it combines map-side before the shuffle
    and a key held by many rows costs no more than any other.
    """
    others = [c for c in ref.columns if c not in (key, order_col)]
    best = F.min(F.struct(F.col(order_col), *[F.col(c) for c in others])).alias("_best")
    return ref.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *others]])


def lookup_match(df: DataFrame, ref: DataFrame, left_on, right_on, copy: list[str]):
    """Split ``df`` into rows whose key is found in ``ref`` (with ``copy``
    columns attached) and rows whose key is not. ``ref`` must hold one row
    per key; NULL keys never match."""
    left_on = [left_on] if isinstance(left_on, str) else list(left_on)
    right_on = [right_on] if isinstance(right_on, str) else list(right_on)
    renamed = ref.select(*[F.col(r).alias(f"_lk{i}") for i, r in enumerate(right_on)], *copy)
    cond = None
    for i, l in enumerate(left_on):
        c = df[l] == renamed[f"_lk{i}"]
        cond = c if cond is None else cond & c
    matched = df.join(renamed, cond, "inner").drop(*[f"_lk{i}" for i in range(len(right_on))])
    unmatched = df.join(renamed, cond, "left_anti")
    return matched, unmatched


def lookup_no_match(df: DataFrame, ref: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``ref``."""
    on = [on] if isinstance(on, str) else list(on)
    return df.join(ref.select(*on), on, "left_anti")


def update_by_key(target: DataFrame, changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of target rows whose key is in ``changes``, NULLs
    included; other rows keep their values. ``changes`` holds one row per key."""
    src = changes.select(F.col(key).alias("_ukey"), F.lit(True).alias("_matched"), *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = target.join(src, target[key] == src["_ukey"], "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(target[c]).alias(c) if c in cols else target[c]
        for c in target.columns
    ]
    return joined.select(*out)


def update_where_exists(target: DataFrame, other: DataFrame, on: str, column: str, value, otherwise=None) -> DataFrame:
    """Set ``column`` to ``value`` on target rows with a match in ``other``.

    Other rows get ``otherwise`` if given, else keep their value. ``other``
    is cut to distinct keys first, so repeated matches never add rows.
    """
    keys = other.select(F.col(on).alias("_ekey")).where(F.col("_ekey").isNotNull()).distinct()
    flagged = target.join(keys, target[on] == keys["_ekey"], "left")
    fallback = target[column] if otherwise is None else F.lit(otherwise)
    new = F.when(F.col("_ekey").isNotNull(), F.lit(value)).otherwise(fallback).cast(target.schema[column].dataType)
    return flagged.select(*[new.alias(c) if c == column else target[c] for c in target.columns])


def update_all(target: DataFrame, column: str, value) -> DataFrame:
    """Set a column on every row."""
    return target.withColumn(column, F.lit(value).cast(target.schema[column].dataType))
