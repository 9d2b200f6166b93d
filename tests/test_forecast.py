"""The cash forecast learns only from what was known and stays within what is open."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cablecube.plans import forecast
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables


def test_forecast_ignores_the_future(spark, sf001):
    invoices, payments = scan_tables(spark, sf001, ["archive_invoices", "archive_payments"]).values()
    store = TableStore(spark, fresh_folder(spark, "test-forecast"))
    rows = forecast.forecast_cash(store, invoices, payments).orderBy("week_start").collect()
    assert [r.week_start for r in rows] == [dt.date(2024, 4, 1) + dt.timedelta(weeks=i) for i in range(13)]
    assert all(r.expected_amount >= 0 for r in rows) and 0 < sum(r.expected_amount for r in rows) <= rows[0].open_amount
    assert store.read("forecast_error").first().received > 0
    known = invoices.where("invoice_date < '2024-04-01'").withColumn("is_paid", ~F.col("is_paid"))
    cut = payments.where(F.to_date("payment_date") < "2024-04-01")
    assert forecast.forecast_cash(store, known, cut).orderBy("week_start").collect() == rows


def test_earlier_date_is_the_same_day_of_a_month():
    for at in (dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 5, 31)):
        start = forecast.earlier_date(at)
        assert at - start >= forecast.PERIOD and start.day == min(at.day, 29)
