"""Cash forecast: what open invoices will bring in over the coming weeks.

The rates come from the invoices that were open on the same day of an earlier month:
which share of their open amount arrived in each following week, by the invoice's
age and its account's habit. All of that was known at the forecast's date.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.functions.dates import to_date_value
from cablecube.plans.facts import distinct_payments
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

WEEKS = 13
PERIOD = _dt.timedelta(weeks=WEEKS)
#: Invoices of this many weeks and more share one rate.
OLD = 26
AMOUNT = "decimal(20,2)"


def earlier_date(at: _dt.date) -> _dt.date:
    """The latest same day of a month at least 13 weeks before: bills are monthly, so ages compare."""
    start = at - PERIOD
    year, month = divmod(start.year * 12 + start.month - 1 - (start.day < at.day), 12)
    return _dt.date(year, month + 1, min(at.day, calendar.monthrange(year, month + 1)[1]))


def open_invoices(invoices: DataFrame, payments: DataFrame, at: _dt.date) -> DataFrame:
    """Invoices not fully paid before ``at``, with age class and the account's habit.

    The habit is the share, in quarters, that the account had paid of its
    invoices older than the forecast's period; -1 if it had none.
    """
    paid = payments.where(F.to_date("payment_date") < F.lit(at)).groupBy("invoice_id").agg(F.sum("amount_paid").alias("_paid"))
    known = invoices.where(F.col("invoice_date") < F.lit(at)).join(paid, "invoice_id", "left").withColumn("_paid", F.coalesce("_paid", F.lit(0)))
    older = known.where((F.col("invoice_date") < F.lit(at - PERIOD)) & (F.col("total_amount") > 0))
    share = F.sum(F.least("_paid", "total_amount")) / F.sum("total_amount")
    habits = older.groupBy("subscriber_id").agg(F.round(share * 4).cast("int").alias("_habit"))
    age = F.least(F.floor(F.datediff(F.lit(at), "invoice_date") / 7), F.lit(OLD)).cast("int")
    return (
        known.withColumn("open_amount", (F.col("total_amount") - F.col("_paid")).cast(AMOUNT))
        .where("open_amount > 0")
        .join(habits, "subscriber_id", "left")
        .select("invoice_id", "open_amount", age.alias("age"), F.coalesce("_habit", F.lit(-1)).alias("habit"))
    )


def weekly_receipts(opened: DataFrame, payments: DataFrame, at: _dt.date) -> DataFrame:
    """Money per week from ``at`` on open invoices, at most their open amount, as columns w0, w1, ..."""
    day = F.to_date("payment_date")
    later = payments.where((day >= F.lit(at)) & (day < F.lit(at + PERIOD)) & (F.col("amount_paid") > 0))
    week = F.floor(F.datediff(day, F.lit(at)) / 7)
    weeks = [F.sum(F.when(week == i, F.col("amount_paid"))).alias(f"w{i}") for i in range(WEEKS)]
    received = later.groupBy("invoice_id").agg(F.sum("amount_paid").alias("_all"), *weeks)
    within = F.least(F.lit(1.0), F.col("open_amount").cast("double") / F.col("_all"))
    amounts = [F.coalesce(F.col(f"w{i}").cast("double") * within, F.lit(0.0)).alias(f"w{i}") for i in range(WEEKS)]
    return opened.join(received, "invoice_id", "left").select(*opened.columns, *amounts)


def expected_receipts(invoices: DataFrame, payments: DataFrame, at: _dt.date) -> DataFrame:
    """Open invoices at ``at`` with the amounts expected in each coming week."""
    start = earlier_date(at)
    past = payments.where(F.to_date("payment_date") < F.lit(at))
    learned = weekly_receipts(open_invoices(invoices, past, start), past, start)
    rate = F.array(*[F.sum(f"w{i}") / F.sum("open_amount").cast("double") for i in range(WEEKS)])
    # One row per class of age and habit; classes not seen before take the rate of all.
    rates = learned.groupBy("age", "habit").agg(rate.alias("_rate"))
    overall = learned.agg(rate.alias("_rate")).first()[0]
    fallback = F.array(*[F.lit(r or 0.0) for r in overall])
    opened = open_invoices(invoices, past, at).join(F.broadcast(rates), ["age", "habit"], "left")
    return opened.select("invoice_id", "open_amount", F.transform(F.coalesce("_rate", fallback), lambda r: r * F.col("open_amount").cast("double")).alias("expected"))


def forecast_cash(store: TableStore, invoices: DataFrame, payments: DataFrame, as_of="2024-04-01") -> DataFrame:
    """Expected money per week on the invoices open at ``as_of``.

    ``expected_receipts`` keeps the forecast per invoice. ``forecast_error`` holds the
    same forecast made for an earlier date beside what was then received.
    """
    at = to_date_value(as_of)
    spark, start = invoices.sparkSession, earlier_date(at)
    paid = distinct_payments(payments.select("payment_id", "invoice_id", "payment_date", "amount_paid"))
    stored = store.replace("expected_receipts", expected_receipts(invoices, paid, at))
    total = F.aggregate("expected", F.lit(0.0), lambda a, b: a + b)
    before = expected_receipts(invoices, paid, start).agg(F.sum(total).alias("expected"))
    came = weekly_receipts(open_invoices(invoices, paid, start), paid, start).agg(F.sum(sum(F.col(f"w{i}") for i in range(WEEKS))).alias("received"))
    store.replace("forecast_error", before.crossJoin(came).withColumn("error", F.when(F.col("received") > 0, F.col("expected") / F.col("received") - 1)))  # one row each
    opened = stored.agg(F.coalesce(F.sum("open_amount"), F.lit(0)).cast(AMOUNT)).first()[0]
    weekly = stored.select(F.posexplode("expected").alias("_week", "_amount")).groupBy("_week").agg(F.sum("_amount").alias("_amount"))
    cents = F.coalesce(F.floor(F.col("_amount") * 100), F.lit(0))  # rounded down, so the weeks never exceed what is open
    weeks = spark.range(WEEKS).select(F.col("id").cast("int").alias("_week"))
    return weeks.join(weekly, "_week", "left").select(
        F.date_add(F.lit(at), F.col("_week") * 7).alias("week_start"), F.lit(opened).cast(AMOUNT).alias("open_amount"), (cents / 100).cast(AMOUNT).alias("expected_amount")
    )


def cash_forecast(spark: SparkSession, source_dir: str, as_of="2024-04-01") -> DataFrame:
    """Money that open invoices of the archive will bring in, week by week."""
    t = scan_tables(spark, source_dir, ["archive_invoices", "archive_payments"])
    return forecast_cash(TableStore(spark, fresh_folder(spark, "forecast")), t["archive_invoices"], t["archive_payments"], as_of)
