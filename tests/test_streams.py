"""Streams keep stored tables current after each arrival, whatever the delay."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cablecube.sources.schemas import OPERATIONAL_SCHEMAS
from cablecube.sources.store import fresh_folder
from cablecube.streaming import jobs


def _rental(order, day, amount, subscriber=1):
    values = {"order_id": order, "subscriber_id": subscriber, "movie_id": 1, "order_date": dt.datetime.fromisoformat(day), "amount": Decimal(amount)}
    return tuple(values[f] for f in OPERATIONAL_SCHEMAS["rentals"].fieldNames())


def test_invoice_flags_are_current_after_each_arrival(spark):
    work = fresh_folder(spark, "test-stream")
    day = dt.date(2024, 1, 1)
    invoices = spark.createDataFrame(
        [(i, 1, day, Decimal("5.00"), day, i == 3) for i in (1, 2, 3)],
        "invoice_id long, subscriber_id long, invoice_date date, total_amount decimal(10,2), due_date date, is_paid boolean",
    )

    def arrive(*ids):
        rows = [tuple(i if f == "invoice_id" else None for f in OPERATIONAL_SCHEMAS["payments"].fieldNames()) for i in ids]
        spark.createDataFrame(rows, OPERATIONAL_SCHEMAS["payments"]).write.mode("append").parquet(f"{work}/in")
        jobs.run_paid_invoices(spark, f"{work}/in", invoices, f"{work}/store", f"{work}/checkpoint")
        return {r.invoice_id for r in jobs.invoice_result(spark, f"{work}/store").where("is_paid").collect()}

    assert arrive(1, 1, None, 99) == {1}
    assert arrive(2, 1) == {1, 2}
