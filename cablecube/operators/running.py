"""Running sums that no single task has to hold a whole group for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, by: str, chunk: Column, order: list, sums: dict[str, Column]) -> DataFrame:
    """Add a running sum per name in ``sums`` within the groups of ``by``, this row included.

    Rows are ordered by ``chunk``, then by ``order``, which must be unique in a
    chunk. Chunks are summed first and passed on as offsets, so a group that
    holds much of the table is spread over as many tasks as it has chunks.
    """
    cut = df.withColumn("_chunk", chunk)
    totals = cut.groupBy(F.col(by).alias("_by"), F.col("_chunk").alias("_at")).agg(*[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    earlier = Window.partitionBy("_by").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_by", "_at", *[F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in sums])
    inside = Window.partitionBy(by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = cut.select("*", *[F.sum(c).over(inside).alias(n) for n, c in sums.items()])
    joined = summed.join(offsets, F.col(by).eqNullSafe(F.col("_by")) & F.col("_chunk").eqNullSafe(F.col("_at")))
    return joined.select(*df.columns, *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums])
