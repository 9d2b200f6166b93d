"""The warehouse facts as DataFrames, shared by loads and cube queries.

Rentals and payments may arrive more than once as exact copies; every fact
is built from one row per business key. Copies are removed with a shuffle on
the unique key (order_id, payment_id), which spreads evenly however skewed
subscribers or movies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cablecube.functions.dates import date_key
from cablecube.functions.text import normalize_label
from cablecube.operators.keys import assign_dense_keys, max_key
from cablecube.operators.lookups import distinct_by_key, one_row_per_key


def distinct_orders(rentals: DataFrame) -> DataFrame:
    """One row per order_id of the rentals."""
    return distinct_by_key(rentals, "order_id")


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment_id of the payments, for uses that need no text column."""
    return distinct_by_key(payments, "payment_id")


def distinct_payments_with_method(payments: DataFrame) -> DataFrame:
    """One row per payment_id with all columns.

    Copies are equal rows. Comparing them whole keeps the aggregate on hashes;
    by key alone, the text column would make it sort all payments.
    """
    return payments.distinct()


def order_fact_rows(rentals: DataFrame) -> DataFrame:
    """Order fact rows: one per distinct order_id, dated by a yyyymmdd key."""
    return distinct_orders(rentals).select(
        "order_id",
        date_key("order_date").alias("date_key"),
        "subscriber_id",
        "movie_id",
        "amount",
    )


def method_names(payments: DataFrame) -> DataFrame:
    """Distinct member names: method with edge spaces removed, upper-cased."""
    return (
        payments.select(normalize_label("payment_method", trim=True).alias("method_name"))
        .where(F.col("method_name").isNotNull())
        .distinct()
    )


def payment_method_members(payments: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The payment-method dimension after adding names it lacks.

    New keys continue after the existing maximum in ascending name order.
    """
    names = method_names(payments)
    start = 0
    if existing is not None:
        names = names.join(existing.select("method_name"), "method_name", "left_anti")
        start = max_key(existing, "payment_method_key")
    added = assign_dense_keys(names, ["method_name"], "payment_method_key", start).select(
        "payment_method_key", "method_name"
    )
    return added if existing is None else existing.select("payment_method_key", "method_name").unionByName(added)


def payment_lookup(payments: DataFrame, invoices: DataFrame, methods: DataFrame, trim: bool = False) -> DataFrame:
    """Distinct payments that have an invoice, with its subscriber and the
    method key of the member whose name equals the upper-cased method
    (trimmed only when ``trim``); the key is NULL when no member matches."""
    pays = distinct_payments_with_method(payments)
    inv = invoices.select(F.col("invoice_id").alias("_inv_id"), F.col("subscriber_id"))
    with_invoice = pays.join(inv, pays["invoice_id"] == inv["_inv_id"], "inner").drop("_inv_id")
    staged = with_invoice.withColumn("_lookup", normalize_label("payment_method", trim=trim))
    members = one_row_per_key(methods, "method_name", "payment_method_key").select(
        F.col("method_name").alias("_member"), "payment_method_key"
    )
    return staged.join(members, staged["_lookup"] == members["_member"], "left").drop("_member")


def split_payment_lookup(looked_up: DataFrame):
    """Payment fact rows (a member matched) and rejected payments (none did)."""
    matched = F.col("payment_method_key").isNotNull()
    fact = looked_up.where(matched).select(
        "payment_id",
        date_key("payment_date").alias("date_key"),
        "subscriber_id",
        "invoice_id",
        "payment_method_key",
        "amount_paid",
    )
    rejects = looked_up.where(~matched).select(
        "payment_id", "invoice_id", "payment_date", "amount_paid", "payment_method", F.col("_lookup").alias("lookup_name")
    )
    return fact, rejects


def payment_fact_rows(payments: DataFrame, invoices: DataFrame, methods: DataFrame, trim: bool = False):
    """Payment fact rows and the rejected payments.

    A payment needs its invoice (for the subscriber) and a method member
    whose name equals the upper-cased method, trimmed only when ``trim``.
    Payments without an invoice are dropped; those with an invoice but no
    matching member are returned as rejects, so matched plus rejected rows
    equal the distinct payments that have an invoice.
    """
    return split_payment_lookup(payment_lookup(payments, invoices, methods, trim))


def payment_fact_from_sources(payments: DataFrame, invoices: DataFrame, trim: bool = False) -> DataFrame:
    """The payment fact with the method dimension built from the same payments."""
    fact, _ = payment_fact_rows(payments, invoices, payment_method_members(payments), trim)
    return fact


def matched_payment_rows(payments: DataFrame, invoices: DataFrame, trim: bool = False) -> DataFrame:
    """Payment fact rows without the method key, for measures that need only
    to know that the method matches a member.

    A payment matches when its upper-cased method (trimmed only when
    ``trim``) is one of the member names; the names are a small distinct set
    met with a semi join, so no keys are assigned.
    """
    pays = distinct_payments_with_method(payments)
    inv = invoices.select(F.col("invoice_id").alias("_inv_id"), F.col("subscriber_id"))
    with_invoice = pays.join(inv, pays["invoice_id"] == inv["_inv_id"], "inner").drop("_inv_id")
    staged = with_invoice.withColumn("_lookup", normalize_label("payment_method", trim=trim))
    names = method_names(payments).withColumnRenamed("method_name", "_lookup")
    return staged.join(names, "_lookup", "left_semi").select(
        "payment_id", date_key("payment_date").alias("date_key"), "subscriber_id", "invoice_id", "amount_paid"
    )
