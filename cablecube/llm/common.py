"""Shared helpers of the corpus operators.

Words are runs of characters other than the ASCII white space
``\\x20 \\x09-\\x0D``; ``bytes.split`` and ``WORD`` agree on that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.sources.store import ensure_checkpoint_dir
from cablecube.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"

#: Rows of a few numbers that one task works through in a second or two.
ROWS_PER_TASK = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a corpus table of a source folder with the schema it was written with."""
    return spark.read.parquet(table_path(source_dir, table))


def settled(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    The rows survive the loss of executors and later steps do not repeat the
    work behind them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def narrowed(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows of a few numbers, in as few partitions as those need.

    Links and labels are much smaller than the documents they come from. Without this
    they would take a task and a file for every partition of those, in every round.
    """
    return df.coalesce(rows // ROWS_PER_TASK + 1)


def settled_narrowed(df: DataFrame, rows: int) -> DataFrame:
    """``settled`` and ``narrowed``: one stored partition is known as such, so joins of such tables need no shuffle."""
    return narrowed(settled(narrowed(df, rows)), rows)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character alone."""
    return F.translate(text, _UPPER, _LOWER)


def join_lookup(df: DataFrame, lookup: DataFrame, key: str, most: int = 100_000) -> DataFrame:
    """Inner join to a table of one row per key, broadcast if it has at most ``most`` rows.

    A larger lookup is joined by an ordinary shuffle, whose skewed partitions
    adaptive execution splits.
    """
    return df.join(F.broadcast(lookup) if lookup.count() <= most else lookup, key)


def running_total(df: DataFrame, group: str, order: list[str], value: Column, name: str, chunks: int = 4096) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come before.

    The order is by a hash of ``order``, then by ``order`` itself: fixed by the
    data, the same in every run. A group is cut into ``chunks`` hash ranges whose
    sums are accumulated first, so no task holds a whole group. ``group`` must
    not be null. Rows equal in ``order`` get distinct totals in either order.
    """
    cut = df.withColumn("_value", value).withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    sums = cut.groupBy(group, "_chunk").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_chunk", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .join(offsets, [group, "_chunk"])
        .withColumn(name, F.col("_offset") + F.col("_inside"))
        .drop("_value", "_chunk", "_offset", "_inside")
    )
