"""Calendar column functions. All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """``yyyymmdd`` integer of a date or timestamp's calendar day; NULL stays NULL."""
    d = F.to_date(_col(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k) -> Column:
    """The date of a ``yyyymmdd`` integer key."""
    return F.to_date(_col(k).cast("string"), "yyyyMMdd")


def month_part(k) -> Column:
    """The month of a ``yyyymmdd`` integer key as ``yyyymm`` text, ``none`` for NULL: names a part of a stored table."""
    return F.coalesce(F.floor(_col(k) / 100).cast("string"), F.lit("none"))


def date_only(ts) -> Column:
    """Drop the time of day."""
    return F.to_date(_col(ts))


def month_start(d) -> Column:
    """First day of the month."""
    return F.trunc(F.to_date(_col(d)), "month")


def month_index(d) -> Column:
    """Months since year 0: consecutive months differ by one."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def month_from_index(i) -> Column:
    """First day of the month of a ``month_index`` value."""
    i = _col(i)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def month_diff(a, b) -> Column:
    """Month boundaries crossed from ``a`` to ``b``: Jan 31 to Feb 1 is 1."""
    return month_index(b) - month_index(a)


def iso_weekday(d) -> Column:
    """Monday is 1, Sunday is 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def month_name(d) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def day_name(d) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(d), "EEEE")


def as_of(value=None) -> Column:
    """A fixed date when given, else the current date of the query."""
    if value is None:
        return F.current_date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def to_date_value(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def month_window(as_of_value, n: int = 60) -> tuple[_dt.date, _dt.date]:
    """First and last month (first days) of the ``n`` months ending with ``as_of``'s month."""
    d = to_date_value(as_of_value)
    last = d.year * 12 + d.month - 1
    first = last - (n - 1)
    return _dt.date(first // 12, first % 12 + 1, 1), _dt.date(last // 12, last % 12 + 1, 1)
