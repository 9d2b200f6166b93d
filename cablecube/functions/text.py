"""Text column functions for labels and lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space at either end of a string.
_EDGE_WHITESPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_label(s, trim: bool = True) -> Column:
    """``UPPER(TRIM(s))`` or ``UPPER(s)``. The trim removes only space
    characters (U+0020); tabs and other white space stay."""
    s = _col(s)
    return F.upper(F.trim(s) if trim else s)


def strip_whitespace(s) -> Column:
    """Remove every leading and trailing white space character (any Unicode
    white space, tabs included)."""
    return F.regexp_replace(_col(s), _EDGE_WHITESPACE, "")


def fold_label(s) -> Column:
    """Strip edge white space of any kind, then upper-case."""
    return F.upper(strip_whitespace(s))


def fold_email(s) -> Column:
    """Strip edge white space of any kind, then lower-case."""
    return F.lower(strip_whitespace(s))


def char_length(s) -> Column:
    """Length in Unicode characters."""
    return F.char_length(_col(s))


def format_label(*parts, title_case: bool = False) -> Column:
    """Concatenate columns and literal strings, optionally in title case."""
    out = F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    return F.initcap(out) if title_case else out
