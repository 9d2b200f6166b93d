"""One-to-one matching of payments to invoices against offers made in turn."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from cablecube.plans import matching


def stable(payments, invoices):
    """Payments make offers down their list; an invoice keeps the best it has had."""
    lists = {
        p: sorted((i for i, (day, amount) in invoices.items() if amount == paid > 0 and day <= time.date()), key=lambda i: (-invoices[i][0].toordinal(), i)) for p, (time, paid) in payments.items()
    }
    held, free = {}, list(payments)
    while free:
        p = free.pop()
        while lists[p]:
            i = lists[p].pop(0)
            rival = held.get(i)
            if rival is None or (payments[p][0], p) < (payments[rival][0], rival):
                held[i] = p
                free += [] if rival is None else [rival]
                break
    found = dict.fromkeys(payments)
    return found | {p: i for i, p in held.items()}


@pytest.mark.parametrize("seed", range(4))
def test_matching_is_stable(spark, seed):
    draw = random.Random(seed)
    day = lambda: dt.date(2024, draw.randint(1, 6), draw.choice([1, 1, 15, 28]))
    amount = lambda: Decimal(draw.choice([100, 100, 100, 160, 0, -5]))
    invoices = {i: (day(), amount()) for i in range(300)}
    payments = {p: (dt.datetime.combine(day(), dt.time(draw.randint(0, 3))), amount()) for p in range(1000, 1000 + draw.choice([100, 300, 500]))}
    found = matching.match_payments(
        spark.createDataFrame([(p, *v) for p, v in payments.items()], "payment_id long, payment_date timestamp_ntz, amount_paid decimal(10,2)").repartition(5),
        spark.createDataFrame([(i, *v) for i, v in invoices.items()], "invoice_id long, invoice_date date, open_amount decimal(21,2)"),
    ).collect()
    assert len(found) == len(payments) and {r.payment_id: r.invoice_id for r in found} == stable(payments, invoices)


def test_known_payments_lower_the_open_amount(spark):
    invoices = spark.createDataFrame([(1, dt.date(2024, 1, 1), Decimal(100)), (2, dt.date(2024, 1, 1), Decimal(60))], "invoice_id long, invoice_date date, total_amount decimal(10,2)")
    at = dt.datetime(2024, 1, 9)
    rows = [(11, 1, at, Decimal(40)), (11, 1, at, Decimal(40)), (20, 1, at, Decimal(60)), (12, 99, at, Decimal(60)), (13, 98, at, Decimal(100))]
    payments = spark.createDataFrame(rows, "payment_id long, invoice_id long, payment_date timestamp_ntz, amount_paid decimal(10,2)")
    found = matching.match_unassigned_payments_of(invoices, payments).collect()
    assert {r.payment_id: r.invoice_id for r in found} == {12: 1, 20: 2, 13: None}


def test_reruns_agree(spark, sf001):
    first, second = (sorted(map(str, matching.match_unassigned_payments(spark, sf001).collect())) for _ in range(2))
    assert first == second
