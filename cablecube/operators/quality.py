"""Constraint checks as DataFrame jobs.

Spark's Parquet tables enforce no NOT NULL, length, unique, foreign-key or
CHECK constraint, so each rule is a query returning its violations as
``(table_name, rule, row_key)`` rows. Row-level rules of one table are
evaluated in a single scan: every row gets an array of the rules it
breaks, and only breaking rows are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablecube.functions.text import char_length

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]
#: Parts that the rows of one referenced value are dealt to.
SALTS = 32


def not_null_rules(columns) -> list[tuple[str, Column]]:
    """(rule name, failing condition) for required columns."""
    return [(f"not_null:{c}", F.col(c).isNull()) for c in columns]


def max_length_rules(limits: dict[str, int]) -> list[tuple[str, Column]]:
    """(rule name, failing condition) for text length limits; NULL passes."""
    return [(f"max_length:{c}", char_length(c) > F.lit(n)) for c, n in limits.items()]


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of rules whose condition is true (NULL is false)."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    )


def row_rule_violations(df: DataFrame, table: str, key: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per distinct (table_name, rule, row_key) whose rule fails."""
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key bigint")
    return (
        df.select(F.col(key).cast("bigint").alias("row_key"), failed_rules(rules).alias("_failed"))
        .where(F.size("_failed") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("_failed").alias("rule"), "row_key")
        .distinct()
    )


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` carried by more than one row (binary comparison).

    Counting is a partial aggregate, so even a value held by a third of the
    rows is combined map-side before the shuffle."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(f"unique:{column}").alias("rule"), "key_value", "row_count")
    )


def missing_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL values of ``child.column`` absent from the parent.

    Child values are made distinct first (combined map-side), so a value
    carried by a third of the rows is one row before it meets the parent.
    """
    values = child.select(F.col(column).alias("_value")).where(F.col("_value").isNotNull()).distinct()
    parent_keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    return values.join(parent_keys, F.col("_value") == F.col("_pk"), "left_anti")


def _salt(*columns: str) -> Column:
    """A number below ``SALTS`` drawn from a row's own values, so repeated runs agree."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS))


def _for_every_salt(missing: DataFrame) -> DataFrame:
    """Each missing value once per salt, to meet the rows of a hot value in several tasks."""
    salts = F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint"))
    return missing.select("_value", F.explode(salts).alias("_salt"))


def flag_missing(child: DataFrame, column: str, parent: DataFrame, parent_column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's non-NULL reference has no parent row.

    Only the (usually tiny) set of missing values is joined back to the
    child rows; the optimizer broadcasts it when it is small. Otherwise the
    rows of one value, or of none, are dealt to ``SALTS`` parts.
    """
    missing = _for_every_salt(missing_values(child, column, parent, parent_column)).withColumn(flag, F.lit(True))
    salted = child.withColumn("_row_salt", _salt(*child.columns))
    same = (salted[column] == missing["_value"]) & (salted["_row_salt"] == missing["_salt"])
    joined = salted.join(missing, same, "left").drop("_value", "_salt", "_row_salt")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def missing_references(child: DataFrame, table: str, key: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL reference is absent from the parent."""
    missing = _for_every_salt(missing_values(child, column, parent, parent_column))
    refs = child.select(F.col(key).cast("bigint").alias("row_key"), F.col(column).alias("_ref")).withColumn("_row_salt", _salt("row_key"))
    return (
        refs.join(missing, (F.col("_ref") == F.col("_value")) & (F.col("_row_salt") == F.col("_salt")), "inner")
        .select(
            F.lit(table).alias("table_name"),
            F.lit(f"fk:{column}").alias("rule"),
            "row_key",
            F.col("_ref").cast("bigint").alias("missing_value"),
        )
        .distinct()
    )


def violation_counts(*violations: DataFrame) -> DataFrame:
    """Number of violation rows per (table_name, rule)."""
    frames = [v.select("table_name", "rule") for v in violations]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def assert_no_violations(violations: DataFrame, rules=None) -> None:
    """Fail when any violation (of the chosen rules, if given) exists."""
    chosen = violations if rules is None else violations.where(F.col("rule").isin(list(rules)))
    first = chosen.limit(1).collect()
    if first:
        raise ValueError(f"constraint violated: {first[0].asDict()}")
