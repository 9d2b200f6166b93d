"""Dense surrogate keys without funnelling rows through one task.

A global ``row_number()`` moves every row into one partition, and
``monotonically_increasing_id()`` is neither dense nor stable. Instead the
rows are range-partitioned on the ordering columns, sorted within each
range, and numbered locally; a tiny table of per-range counts then gives
each range its offset. The result is dense and in global order whatever
the partition count, because every range holds a contiguous slice of the
order and ties are broken by the caller's unique ordering columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cablecube.sources.store import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def max_key(df: DataFrame, key: str) -> int:
    """Largest existing key, 0 for an empty table (one number to the driver)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_keys(
    df: DataFrame,
    order_cols: list[str],
    key_col: str,
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key_col`` = start + 1, start + 2, ... in ascending ``order_cols``.

    ``order_cols`` must be unique per row for the numbering to be repeatable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
        # The range boundaries come from a sample, so the numbered rows are
        # materialized once: counts and offsets must see the same ranges.
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: a window over it runs in one small task.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = ranged.join(F.broadcast(offsets), part == F.col("_part"))
    key = F.lit(start) + F.col("_offset") + local + F.lit(1)
    return numbered.withColumn(key_col, key.cast("bigint")).drop("_row_id", "_part", "_offset")
