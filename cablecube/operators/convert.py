"""Strict type conversion, column defaults and validated inserts.

A load converts source columns to the target types and must fail (or
reject the row) on overflow or truncation instead of silently changing a
value. ``try_cast`` finds the offenders in one pass; text limits are tested
by length because ``varchar(n)`` casts enforce nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cablecube.sources.schemas import OPERATIONAL_SCHEMAS


#: Target types that must hold a number exactly, and the type it is compared in.
_EXACT, _WIDE = ("decimal", "tinyint", "smallint", "int", "bigint", "long"), "decimal(38,10)"


def conversion_failures(df: DataFrame, types: dict[str, str], lengths: dict[str, int] | None = None) -> Column:
    """Array of the columns a row cannot be converted without loss."""
    checks = []
    for column, target in types.items():
        converted = F.col(column).try_cast(target)
        lossy = F.col(column).isNotNull() & converted.isNull()
        if target.lower().startswith(_EXACT):  # rounding is a loss too
            lossy |= F.coalesce(F.col(column).try_cast(_WIDE) != converted.cast(_WIDE), F.lit(False))
        checks.append(F.when(lossy, F.lit(column)))
    for column, limit in (lengths or {}).items():
        checks.append(F.when(F.char_length(F.col(column)) > limit, F.lit(column)))
    return F.array_distinct(F.array_compact(F.array(*checks))) if checks else F.array().cast("array<string>")


def convert_strict(df: DataFrame, types: dict[str, str], lengths: dict[str, int] | None = None):
    """Converted rows and rejected rows (with ``failed_columns``).

    A value fails when its cast yields NULL from a non-NULL input (overflow,
    bad format), when a number would be rounded, or when a text exceeds its
    length limit.
    """
    checked = df.withColumn("failed_columns", conversion_failures(df, types, lengths))
    good = checked.where(F.size("failed_columns") == 0).drop("failed_columns")
    converted = good.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
    rejected = checked.where(F.size("failed_columns") > 0)
    return converted, rejected


def convert_or_fail(df: DataFrame, types: dict[str, str], lengths: dict[str, int] | None = None) -> DataFrame:
    """Convert, or fail the job on the first lossy value (``raise_error``)."""
    failures = conversion_failures(df, types, lengths)
    error = F.raise_error(F.concat(F.lit("lossy conversion of "), F.array_join(failures, ", ")))
    # Every column carries the check: one that no query reads would be optimized away.
    checked = lambda value: F.when(F.size(failures) > 0, error).otherwise(value)
    return df.select(*[checked(F.col(c).try_cast(types[c]) if c in types else F.col(c)).alias(c) for c in df.columns])


def column_defaults(as_of: _dt.date | None = None, now: _dt.datetime | None = None) -> dict[str, dict[str, Column]]:
    """Declared defaults of omitted columns: registration date today, active
    subscribers and subscriptions, order and payment time now, unpaid invoices."""
    today = F.lit(as_of) if as_of is not None else F.current_date()
    # A text timestamp casts to timestamp_ntz without any time zone.
    moment = F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz") if now is not None else F.localtimestamp()
    return {
        "subscribers": {"registration_date": today, "is_active": F.lit(True)},
        "subscriptions": {"is_active": F.lit(True)},
        "rentals": {"order_date": moment},
        "invoices": {"is_paid": F.lit(False)},
        "payments": {"payment_date": moment},
    }


def apply_defaults(df: DataFrame, table: str, as_of: _dt.date | None = None, now: _dt.datetime | None = None) -> DataFrame:
    """Shape ``df`` to a table's declared columns, filling omitted columns with
    their defaults and the rest with NULL; columns present keep their values."""
    schema: StructType = OPERATIONAL_SCHEMAS[table]
    defaults = column_defaults(as_of, now).get(table, {})
    out = []
    for field in schema.fields:
        dtype: DataType = field.dataType
        if field.name in df.columns:
            out.append(F.col(field.name).cast(dtype).alias(field.name))
        elif field.name in defaults:
            out.append(defaults[field.name].cast(dtype).alias(field.name))
        else:
            out.append(F.lit(None).cast(dtype).alias(field.name))
    return df.select(*out)
