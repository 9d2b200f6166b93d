"""Repeatable random draws keyed by row id.

``rand(seed)`` depends on partitioning, so every random choice here hashes
the row's key instead: the first 8 hex digits of ``md5("SEED:TAG:KEY")``
read as an unsigned 32-bit integer. A draw depends only on seed, tag and
key, so results are the same under any partitioning, order or retry, and
the same value can be computed in any SQL engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 4294967296  # 2**32 distinct draw values


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_draw(key, tag: str, seed: int = 42) -> Column:
    """Uniform integer in [0, 2**32) from seed, tag and key."""
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def draw_fraction(draw) -> Column:
    """Uniform fraction in [0, 1) of a draw."""
    return _col(draw).cast("double") / F.lit(float(DRAW_RANGE))


def draw_below(draw, n: int) -> Column:
    """Uniform integer in [0, n) of a draw."""
    return F.pmod(_col(draw), F.lit(n))


def draw_days(draw, days: int) -> Column:
    """Uniform day offset in [0, days)."""
    return draw_below(draw, days).cast("int")


def weighted_choice(draw, values, weights) -> Column:
    """Pick one of ``values`` with the given relative weights, from one draw.

    The draw is compared against cumulative weights, so a single draw per
    row decides the category (no re-drawing per branch).
    """
    total = float(sum(weights))
    frac = draw_fraction(draw)
    expr = None
    cumulative = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        branch = frac < F.lit(cumulative)
        expr = F.when(branch, F.lit(value)) if expr is None else expr.when(branch, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)
