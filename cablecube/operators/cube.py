"""Multidimensional query helpers: measures, roll-ups, cross tabs, drill-across.

A cube here is plain metadata over DataFrames: a fact, the dimensions it
relates to, and additive measures. Queries aggregate the fact at the
requested grain first and only then join the (much smaller) aggregate to
dimension attributes, so a skewed member never meets a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_TYPE = "decimal(20,2)"


@dataclass(frozen=True)
class Measure:
    """An additive measure: how to compute it from fact rows and how to
    re-aggregate partial results of it (sum of sums, sum of counts, min of
    mins, max of maxes)."""

    name: str
    kind: str  # "sum", "count", "min" or "max"
    column: str | None = None
    cast: str | None = None

    def from_rows(self) -> Column:
        if self.kind == "count":
            expr = F.count(F.lit(1))
        else:
            expr = getattr(F, self.kind)(F.col(self.column))
        return (expr.cast(self.cast) if self.cast else expr).alias(self.name)

    def from_partials(self) -> Column:
        kind = "sum" if self.kind in ("sum", "count") else self.kind
        expr = getattr(F, kind)(F.col(self.name))
        target = self.cast or ("bigint" if self.kind == "count" else None)
        return (expr.cast(target) if target else expr).alias(self.name)


ORDER_MEASURES = (
    Measure("orders_count", "count", cast="bigint"),
    Measure("amount", "sum", "amount", SUM_TYPE),
)

PAYMENT_MEASURES = (
    Measure("amount_paid", "sum", "amount_paid", SUM_TYPE),
    Measure("payments_count", "count", cast="bigint"),
    Measure("min_amount_paid", "min", "amount_paid"),
    Measure("max_amount_paid", "max", "amount_paid"),
)


def aggregate(df: DataFrame, by: list, measures) -> DataFrame:
    """Aggregate fact rows at the grain ``by``."""
    return df.groupBy(*by).agg(*[m.from_rows() for m in measures])


def reaggregate(df: DataFrame, by: list, measures) -> DataFrame:
    """Roll partial aggregates up to the coarser grain ``by``."""
    return df.groupBy(*by).agg(*[m.from_partials() for m in measures])


def rollup_levels(df: DataFrame, levels: list[str], level_names: list[str], measures, all_name: str = "all") -> DataFrame:
    """Drill through a hierarchy: one grouping per prefix of ``levels``.

    ``level_names[i]`` names the grouping that stops at ``levels[i]``; the
    empty grouping is ``all_name``. Uses ``rollup`` and ``grouping_id`` so a
    NULL member is never confused with a subtotal.
    """
    gid = F.grouping_id(*levels)
    n = len(levels)
    label = F.when(gid == 0, F.lit(level_names[-1]))
    for depth in range(n - 1, 0, -1):
        mask = (1 << (n - depth)) - 1
        label = label.when(gid == mask, F.lit(level_names[depth - 1]))
    label = label.otherwise(F.lit(all_name))
    agg = df.rollup(*levels).agg(*[m.from_partials() for m in measures], label.alias("level"))
    return agg


def crosstab(df: DataFrame, rows: str, cols: str, measures, rows_flag: str, cols_flag: str) -> DataFrame:
    """Cross two attributes with all subtotals; flags mark summed-away attributes."""
    return df.cube(rows, cols).agg(
        *[m.from_partials() for m in measures],
        (F.grouping(rows) == 1).alias(rows_flag),
        (F.grouping(cols) == 1).alias(cols_flag),
    )


def drill_across(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Place two facts' aggregates side by side on shared attributes.

    Each side must already be aggregated to ``keys``; they are joined as
    aggregates (full outer, NULL-safe), never row to row, so neither fact
    is multiplied. A side without facts for a key keeps NULL measures.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, "full_outer")
    merged = [F.coalesce(left[k], r[f"_r_{k}"]).alias(k) for k in keys]
    rest = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*merged, *rest)


# ------------------------------------------------------------ generic query


@dataclass(frozen=True)
class Dimension:
    """A dimension related to a fact through ``fact_key``.

    ``table`` holds the members keyed by ``key``; repeated keys are cut to
    one row (the smallest attribute tuple) before joining, so a fact never
    fans out. ``attributes``
    maps attribute names to columns of that table. A dimension without a
    table derives its attributes from the fact key itself (the calendar
    from a yyyymmdd key).
    """

    name: str
    fact_key: str
    attributes: dict
    table: DataFrame | None = None
    key: str | None = None


class Cube:
    """Measures of one fact along its related dimensions."""

    def __init__(self, fact: DataFrame, measures, dimensions: list[Dimension]):
        self.fact = fact
        self.measures = {m.name: m for m in measures}
        self.dimensions = dimensions

    def _dimension_of(self, attribute: str) -> Dimension:
        for dim in self.dimensions:
            if attribute in dim.attributes:
                return dim
        raise KeyError(f"no related dimension has attribute {attribute!r}")

    def query(self, by=(), measures=None, where=None, totals: str | None = None, unknown: bool = False) -> DataFrame:
        """Aggregate ``measures`` by the attributes ``by``.

        ``where`` maps attributes to allowed member values (a slice);
        ``totals`` is ``None``, ``"rollup"`` (subtotals along ``by`` in
        order) or ``"cube"`` (all subtotals), with ``grouping_<attr>`` flags
        telling subtotals from NULL members. With ``unknown``, facts whose
        key finds no member stay in, under NULL attributes and
        ``unknown_<dimension>`` true.
        """
        chosen = [self.measures[m] for m in (measures or list(self.measures))]
        where = where or {}
        needed = list(dict.fromkeys([*by, *where]))
        dims = list(dict.fromkeys(self._dimension_of(a).name for a in needed))
        dims = [d for d in self.dimensions if d.name in dims]
        derived = {a: c for d in dims if d.table is None for a, c in d.attributes.items() if a in needed}
        grain = [d.fact_key for d in dims if d.table is not None]
        fact = self.fact
        for dim in dims:
            if dim.table is not None and dim.fact_key in where:  # a slice on the member key itself
                fact = fact.where(F.col(dim.fact_key).isin(list(where[dim.fact_key])))
        partial = aggregate(fact, [*grain, *[c.alias(a) for a, c in derived.items()]], chosen)
        for dim in dims:
            if dim.table is None:
                continue
            attrs = {a: c for a, c in dim.attributes.items() if a in needed and a != dim.fact_key}
            cols = [(F.col(c) if isinstance(c, str) else c).alias(a) for a, c in attrs.items()]
            member = F.min(F.struct(*cols)) if cols else F.lit(None)
            members = dim.table.groupBy(F.col(dim.key).alias("_member_key")).agg(member.alias("_m"))
            members = members.select("_member_key", *[F.col(f"_m.{a}").alias(a) for a in attrs])
            for a in attrs:
                if a in where:
                    members = members.where(F.col(a).isin(list(where[a])))
            members = members.withColumn(f"_found_{dim.name}", F.lit(True))
            how = "left" if unknown and not any(a in where for a in attrs) else "inner"
            partial = partial.join(members, partial[dim.fact_key] == members["_member_key"], how).drop("_member_key")
            partial = partial.withColumn(f"unknown_{dim.name}", F.col(f"_found_{dim.name}").isNull()).drop(f"_found_{dim.name}")
        for a, values in where.items():
            if a in derived:
                partial = partial.where(F.col(a).isin(list(values)))
        keys = list(by) + ([f"unknown_{d.name}" for d in dims if d.table is not None] if unknown else [])
        if totals is None:
            return reaggregate(partial, keys, chosen)
        grouped = partial.rollup(*keys) if totals == "rollup" else partial.cube(*keys)
        flags = [(F.grouping(a) == 1).alias(f"grouping_{a}") for a in keys]
        return grouped.agg(*[m.from_partials() for m in chosen], *flags)
