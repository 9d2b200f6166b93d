"""Payments without a usable invoice number, matched one to one to open invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.functions.dates import date_only, month_index
from cablecube.operators.running import running_sums
from cablecube.plans.facts import distinct_payments
from cablecube.sources.tables import scan_tables


def match_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Match payments to invoices of the same open amount that are not dated later.

    ``payments`` has payment_id, payment_date and amount_paid; ``invoices`` has
    invoice_id, invoice_date and open_amount. Payments prefer the latest invoice,
    then the lowest id; invoices the earliest payment, then the lowest id. As all
    invoices rank payments alike, the stable matching gives each payment in turn the
    latest invoice still open: among the events of one amount in time order, invoices
    open a bracket and payments close one. Brackets that belong together cross the
    same level of the running count one after the other. An amount's events are
    handled by month, so a very common amount is spread over many tasks.
    """
    due = invoices.select(
        F.col("open_amount").alias("amount"), F.col("invoice_date").alias("day"), F.lit(1).alias("step"), F.lit(None).cast("timestamp_ntz").alias("time"), (-F.col("invoice_id")).alias("id")
    )
    money = payments.select(F.col("amount_paid").alias("amount"), date_only("payment_date").alias("day"), F.lit(-1).alias("step"), F.col("payment_date").alias("time"), F.col("payment_id").alias("id"))
    events = due.unionByName(money).where("amount > 0 AND day IS NOT NULL")
    order = [F.col("day"), F.desc("step"), F.col("time"), F.col("id")]
    counted = running_sums(events, "amount", month_index("day"), order, {"_depth": F.col("step")})
    # An invoice rises to its level, a payment falls from it.
    levels = counted.select("*", month_index("day").alias("month"), F.when(F.col("step") < 0, F.col("_depth") + 1).otherwise(F.col("_depth")).alias("level"))
    place = ["amount", "level", "month"]
    opened = F.when(F.col("step") > 0, -F.col("id")).otherwise(-1)  # -1: closed
    inside = levels.withColumn("_before", F.lag(opened).over(Window.partitionBy(*place).orderBy(*order)))
    last = levels.groupBy(*place).agg(F.max_by(opened, F.struct("day", -F.col("step"), "time", "id")).alias("_last"))
    earlier = last.select(*place, F.lag("_last").over(Window.partitionBy("amount", "level").orderBy("month")).alias("_earlier"))
    found = inside.where("step < 0").join(earlier, place).withColumn("_found", F.coalesce("_before", "_earlier"))
    matched = found.where("_found >= 0").select(F.col("id").alias("payment_id"), F.col("_found").alias("invoice_id"))
    return payments.select("payment_id", "payment_date", "amount_paid").join(matched, "payment_id", "left")


def match_unassigned_payments_of(invoices: DataFrame, payments: DataFrame, stand_in: int = 20) -> DataFrame:
    """Find invoices for payments whose invoice is unknown.

    Payments with an id divisible by ``stand_in`` are treated as if their invoice
    number had been lost.
    """
    single = distinct_payments(payments)
    known = single.where(F.col("payment_id") % stand_in != 0).join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    paid = known.groupBy("invoice_id").agg(F.sum("amount_paid").alias("_paid"))
    open_amount = (F.col("total_amount") - F.coalesce("_paid", F.lit(0))).cast("decimal(21,2)")
    due = invoices.join(paid, "invoice_id", "left").select("invoice_id", "invoice_date", open_amount.alias("open_amount"))
    return match_payments(single.join(known.select("payment_id"), "payment_id", "left_anti"), due)


def match_unassigned_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign payments without a usable invoice number to open invoices."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return match_unassigned_payments_of(t["invoices"], t["payments"])
