"""Property tests against brute-force Python on generated small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cablecube.plans import subscriptions

BASE = dt.date(2024, 1, 1)
SUBS = "subscription_id long, subscriber_id long, group_id long, start_date date, end_date date, is_active boolean"


@st.composite
def terms(draw):
    n = draw(st.integers(min_value=1, max_value=14))
    rows = []
    for i in range(1, n + 1):
        # Most terms belong to subscriber 1, the hot one.
        subscriber = draw(st.sampled_from([1, 1, 1, 2, 3]))
        start = BASE + dt.timedelta(days=draw(st.integers(0, 400)))
        end = None if draw(st.booleans()) else start + dt.timedelta(days=draw(st.integers(-10, 300)))
        rows.append((i, subscriber, 1, start, end, draw(st.booleans())))
    return rows


def _brute_overlaps(rows):
    valid = [r for r in rows if r[4] is None or r[4] >= r[3]]
    out = set()
    for a in valid:
        for b in valid:
            if a[1] != b[1] or a[0] >= b[0]:
                continue
            if (a[4] is None or b[3] <= a[4]) and (b[4] is None or a[3] <= b[4]):
                ends = [e for e in (a[4], b[4]) if e is not None]
                out.add((a[1], a[0], b[0], max(a[3], b[3]), min(ends) if ends else None))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=terms())
def test_overlaps_equal_brute_force(spark, rows):
    got = subscriptions.overlapping_pairs_of(spark.createDataFrame(rows, SUBS)).collect()
    assert {tuple(r) for r in got} == _brute_overlaps(rows)


def _brute_invoices(rows, as_of: dt.date, from_window: bool):
    w1 = as_of.year * 12 + as_of.month - 1
    w0 = w1 - 59
    out = set()
    for sid, sub, group, start, _end, active in rows:
        if not active or group != 1:
            continue
        term = {0: 60, 1: 60, 2: 60, 3: 36, 4: 36, 5: 36, 6: 24, 7: 24, 8: 18, 9: 18}[sid % 10]
        s = start.year * 12 + start.month - 1
        lo = max(s, w0)
        hi = min((lo if from_window else s) + term - 1, w1)
        for m in range(lo, hi + 1):
            out.add((sid, dt.date(m // 12, m % 12 + 1, 1), Decimal("100.00")))
    return out
