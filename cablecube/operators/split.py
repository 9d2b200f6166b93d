"""Conditional split: route each row to the first true case, else a default."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_column(cases: list[tuple[str, Column]], default: str) -> Column:
    """An ordered ``when`` chain naming the first case whose condition is true.
    A NULL condition counts as false."""
    expr = None
    for name, cond in cases:
        test = F.coalesce(cond, F.lit(False))
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def conditional_split(df: DataFrame, cases: list[tuple[str, Column]], default: str, route: str = "route"):
    """Return ``df`` with a route column and one filtered DataFrame per output."""
    routed = df.withColumn(route, route_column(cases, default))
    names = [name for name, _ in cases] + [default]
    return routed, {name: routed.where(F.col(route) == name) for name in names}
