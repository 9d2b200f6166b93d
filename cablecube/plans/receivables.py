"""Receivables: invoice balances, double payments, aging, payment mix,
punctuality and per-subscriber lifetime value.

Payments are cut to one row per payment_id and aggregated per invoice
before they meet the invoices, so each join is one-to-one on invoice_id.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.functions.dates import month_start, to_date_value
from cablecube.functions.text import fold_label
from cablecube.operators.running import running_sums
from cablecube.plans.facts import distinct_orders, distinct_payments
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

SUM_TYPE = "decimal(20,2)"
BALANCE_TYPE = "decimal(21,2)"


def _paid_per_invoice(payments: DataFrame) -> DataFrame:
    return distinct_payments(payments).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum("amount_paid").cast(SUM_TYPE).alias("paid_amount")
    )


def invoice_balances_of(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    paid = _paid_per_invoice(payments)
    joined = invoices.select("invoice_id", "subscriber_id", "total_amount").join(paid, "invoice_id", "left")
    count = F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint")
    amount = F.coalesce(F.col("paid_amount"), F.lit(0)).cast(SUM_TYPE)
    status = (
        F.when(count == 0, "unpaid")
        .when(amount > F.col("total_amount"), "overpaid")
        .when(amount == F.col("total_amount"), "paid")
        .otherwise("partial")
    )
    return joined.select(
        "invoice_id",
        "subscriber_id",
        "total_amount",
        count.alias("payment_count"),
        amount.alias("paid_amount"),
        (F.col("total_amount") - amount).cast(BALANCE_TYPE).alias("balance"),
        status.alias("status"),
    )


def invoice_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid sum, balance and payment status per invoice."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return invoice_balances_of(t["invoices"], t["payments"])


def multiple_payment_invoices_of(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    paid = _paid_per_invoice(payments).where(F.col("payment_count") >= 2)
    joined = paid.join(invoices.select("invoice_id", "total_amount"), "invoice_id", "inner")
    return joined.select(
        "invoice_id",
        "payment_count",
        "paid_amount",
        "total_amount",
        (F.col("paid_amount") - F.col("total_amount")).cast(BALANCE_TYPE).alias("excess"),
    )


def multiple_payment_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices paid two or more times."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return multiple_payment_invoices_of(t["invoices"], t["payments"])


AGING_BUCKETS = (("current", None, 0), ("1-30", 1, 30), ("31-60", 31, 60), ("61-90", 61, 90))


def receivables_aging_of(invoices: DataFrame, payments: DataFrame, as_of="2026-01-01") -> DataFrame:
    day = to_date_value(as_of)
    # Midnight after as_of, as a zone-free timestamp (a date cast, not a Python datetime).
    cutoff = F.lit(day + _dt.timedelta(days=1)).cast("timestamp_ntz")
    paid = _paid_per_invoice(payments.where(F.col("payment_date") < cutoff))
    open_ = (
        invoices.where(F.col("invoice_date") <= F.lit(day))
        .join(paid, "invoice_id", "left")
        .select(
            (F.col("total_amount") - F.coalesce(F.col("paid_amount"), F.lit(0))).cast(BALANCE_TYPE).alias("balance"),
            F.datediff(F.lit(day), F.col("due_date")).alias("days"),
        )
        .where(F.col("balance") > 0)
    )
    bucket = None
    for name, _lo, hi in AGING_BUCKETS:
        bucket = F.when(F.col("days") <= hi, name) if bucket is None else bucket.when(F.col("days") <= hi, name)
    bucket = bucket.otherwise("90+")
    return open_.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("balance").cast(BALANCE_TYPE).alias("open_balance")
    )


def receivables_aging(spark: SparkSession, source_dir: str, as_of="2026-01-01") -> DataFrame:
    """Open balances as of a date in buckets of days past due."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return receivables_aging_of(t["invoices"], t["payments"], as_of)


def payment_method_mix_of(payments: DataFrame) -> DataFrame:
    return (
        distinct_payments(payments)
        .groupBy(month_start("payment_date").alias("month"), fold_label("payment_method").alias("method"))
        .agg(F.count(F.lit(1)).alias("payments_count"), F.sum("amount_paid").cast(SUM_TYPE).alias("amount_paid"))
    )


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment count and amount by cleaned method name."""
    return payment_method_mix_of(scan_tables(spark, source_dir, ["payments"])["payments"])


def late_payment_rate_of(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    inv = invoices.where(F.col("total_amount") > 0).select("invoice_id", "invoice_date", "due_date", "total_amount")
    pays = distinct_payments(payments).select("invoice_id", "payment_date", "amount_paid")
    dated = pays.join(inv.select("invoice_id", "due_date"), "invoice_id", "inner")
    per_invoice = dated.groupBy("invoice_id").agg(
        F.sum(F.when(F.to_date("payment_date") <= F.col("due_date"), F.col("amount_paid")).otherwise(0)).alias("_on_time"),
        F.sum("amount_paid").alias("_all"),
    )
    joined = inv.join(per_invoice, "invoice_id", "left")
    on_time = F.coalesce(F.col("_on_time"), F.lit(0)) >= F.col("total_amount")
    late = ~on_time & (F.coalesce(F.col("_all"), F.lit(0)) >= F.col("total_amount"))
    out = joined.groupBy(F.col("invoice_date").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(on_time, 1)).alias("paid_on_time"),
        F.count(F.when(late, 1)).alias("paid_late"),
        F.count(F.when(~on_time & ~late, 1)).alias("not_fully_paid"),
    )
    return out.withColumn("on_time_rate", F.col("paid_on_time") / F.col("invoices"))


def late_payment_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice month: paid on time, paid late and not fully paid."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return late_payment_rate_of(t["invoices"], t["payments"])


def subscriber_lifetime_value_of(subscribers: DataFrame, rentals: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    rent = distinct_orders(rentals).groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("rentals_count"),
        F.sum("amount").alias("rental_amount"),
        F.min("order_date").alias("first_rental"),
        F.max("order_date").alias("last_rental"),
    )
    billed = invoices.groupBy("subscriber_id").agg(F.sum("total_amount").alias("invoiced_amount"))
    paid = (
        distinct_payments(payments)
        .join(invoices.select("invoice_id", "subscriber_id"), "invoice_id", "inner")
        .groupBy("subscriber_id")
        .agg(F.sum("amount_paid").alias("paid_amount"))
    )
    joined = subscribers.select("subscriber_id").join(rent, "subscriber_id", "left").join(billed, "subscriber_id", "left").join(paid, "subscriber_id", "left")
    zero = F.lit(0)
    return joined.select(
        "subscriber_id",
        F.coalesce("rentals_count", zero).cast("bigint").alias("rentals_count"),
        F.coalesce("rental_amount", zero).cast(SUM_TYPE).alias("rental_amount"),
        F.coalesce("invoiced_amount", zero).cast(SUM_TYPE).alias("invoiced_amount"),
        F.coalesce("paid_amount", zero).cast(SUM_TYPE).alias("paid_amount"),
        "first_rental",
        "last_rental",
    )


def subscriber_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per subscriber: rentals, invoiced and paid totals, first and last rental."""
    t = scan_tables(spark, source_dir, ["subscribers", "rentals", "invoices", "payments"])
    return subscriber_lifetime_value_of(t["subscribers"], t["rentals"], t["invoices"], t["payments"])


def collections_by_month_of(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per invoice month: what was invoiced, what its payments brought in,
    what stays outstanding (positive balances) and what was overpaid."""
    per_invoice = invoices.join(_paid_per_invoice(payments), "invoice_id", "left").select(
        "invoice_date",
        "total_amount",
        F.coalesce("paid_amount", F.lit(0)).alias("paid"),
        (F.col("total_amount") - F.coalesce("paid_amount", F.lit(0))).alias("balance"),
    )
    out = per_invoice.groupBy(F.col("invoice_date").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total_amount").cast(SUM_TYPE).alias("invoiced_amount"),
        F.sum("paid").cast(SUM_TYPE).alias("collected_amount"),
        F.sum(F.greatest("balance", F.lit(0))).cast(BALANCE_TYPE).alias("outstanding_amount"),
        F.sum(F.greatest(-F.col("balance"), F.lit(0))).cast(BALANCE_TYPE).alias("overpaid_amount"),
    )
    rate = F.when(F.col("invoiced_amount") != 0, F.col("collected_amount").cast("double") / F.col("invoiced_amount").cast("double"))
    return out.withColumn("collection_rate", rate)


def collections_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoiced, collected, outstanding and overpaid amounts per invoice month."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return collections_by_month_of(t["invoices"], t["payments"])


# ------------------------------------------------------------ statements


def account_statement_of(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    owner = invoices.select("invoice_id", "subscriber_id")
    paid = distinct_payments(payments).join(owner, "invoice_id")
    entries = invoices.select(
        "subscriber_id", F.col("invoice_date").alias("entry_date"), F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"), F.col("total_amount").alias("amount")
    ).unionByName(
        paid.select(
            "subscriber_id",
            F.to_date("payment_date").alias("entry_date"),
            F.lit("payment").alias("entry_type"),
            F.col("payment_id").alias("entry_id"),
            (-F.col("amount_paid")).cast("decimal(10,2)").alias("amount"),
        )
    )
    # "invoice" sorts before "payment".
    sums = {"entry_no": F.lit(1).cast("bigint"), "balance": F.col("amount")}
    numbered = running_sums(entries, "subscriber_id", month_start("entry_date"), ["entry_date", "entry_type", "entry_id"], sums)
    return numbered.select("subscriber_id", "entry_no", "entry_date", "entry_type", "entry_id", "amount", F.col("balance").cast(SUM_TYPE).alias("balance"))


def account_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every subscriber's invoices and payments in date order with the running balance."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return account_statement_of(t["invoices"], t["payments"])


def apply_cash(store: TableStore, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Settle invoices with their own payments, then with their subscriber's credit.

    Credit is what was paid beyond an invoice's due amount, and credit notes
    (negative totals). It fills the subscriber's short invoices, earliest due date
    first. Payments of no positive amount or without an invoice go to
    ``quarantine_payments`` with the reason, credit that is left to
    ``unused_credit``; the applied cash is stored as ``cash_application``.
    """
    known = invoices.select("invoice_id", F.lit(True).alias("_known"))
    reason = F.when(~F.coalesce(F.col("amount_paid") > 0, F.lit(False)), "amount not positive").when(F.col("_known").isNull(), "invoice missing")
    checked = distinct_payments(payments.select("payment_id", "invoice_id", "payment_date", "amount_paid")).join(known, "invoice_id", "left")
    checked = checked.withColumn("reason", reason).drop("_known")
    paid = checked.where(F.col("reason").isNull()).groupBy("invoice_id").agg(F.sum("amount_paid").alias("_paid"))
    zero = F.lit(0).cast(SUM_TYPE)
    due = F.greatest(F.col("total_amount"), zero)
    settled = (
        invoices.select("invoice_id", "subscriber_id", "due_date", "total_amount")
        .join(paid, "invoice_id", "left")
        .withColumn("_paid", F.coalesce("_paid", zero))
        .withColumn("own_paid", F.least("_paid", due).cast(SUM_TYPE))
        .withColumn("_short", due - F.col("own_paid"))
        .withColumn("_credit", F.col("_paid") - F.col("own_paid") + F.greatest(-F.col("total_amount"), zero))
    )
    with store.batch():
        store.replace("quarantine_payments", checked.where(F.col("reason").isNotNull()))
        stored = store.replace("settled_invoices", settled.drop("_paid", "total_amount"))
        credit = stored.groupBy(F.col("subscriber_id").alias("_owner")).agg(F.sum("_credit").alias("_total"))
        queued = running_sums(stored, "subscriber_id", month_start("due_date"), ["due_date", "invoice_id"], {"_needed": F.col("_short")})
        left = F.col("_total") - (F.col("_needed") - F.col("_short"))
        applied = (
            queued.join(credit, F.col("subscriber_id").eqNullSafe(F.col("_owner")))
            .withColumn("credit_applied", F.greatest(F.least(left, F.col("_short")), zero).cast(SUM_TYPE))
            .select("invoice_id", "subscriber_id", "own_paid", "credit_applied", (F.col("_short") - F.col("credit_applied")).cast(SUM_TYPE).alias("open_balance"))
        )
        result = store.replace("cash_application", applied)
        used = result.groupBy(F.col("subscriber_id")).agg(F.sum("credit_applied").alias("_used"))
        rest = credit.join(used, F.col("subscriber_id").eqNullSafe(F.col("_owner"))).select("subscriber_id", (F.col("_total") - F.col("_used")).cast(SUM_TYPE).alias("unused_credit"))
        store.replace("unused_credit", rest.where(F.col("unused_credit") > 0))
    return result


def cash_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all payments and credit notes to the invoices and report what stays open."""
    t = scan_tables(spark, source_dir, ["invoices", "payments"])
    return apply_cash(TableStore(spark, fresh_folder(spark, "cash")), t["invoices"], t["payments"])


# ------------------------------------------------------- result SQL

_PAID = "(SELECT invoice_id, count(*) AS n, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments) GROUP BY 1)"

INVOICE_BALANCES_SQL = f"""
SELECT i.invoice_id, i.subscriber_id, i.total_amount, coalesce(p.n, 0) AS payment_count,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(i.total_amount - coalesce(p.paid, 0) AS DECIMAL(21,2)) AS balance,
       CASE WHEN p.n IS NULL THEN 'unpaid' WHEN p.paid > i.total_amount THEN 'overpaid'
            WHEN p.paid = i.total_amount THEN 'paid' ELSE 'partial' END AS status
FROM invoices i LEFT JOIN {_PAID} p ON p.invoice_id = i.invoice_id
"""

MULTIPLE_PAYMENT_INVOICES_SQL = f"""
SELECT i.invoice_id, p.n AS payment_count, CAST(p.paid AS DECIMAL(20,2)) AS paid_amount, i.total_amount,
       CAST(p.paid - i.total_amount AS DECIMAL(21,2)) AS excess
FROM invoices i JOIN {_PAID} p ON p.invoice_id = i.invoice_id WHERE p.n >= 2
"""

RECEIVABLES_AGING_SQL = """
SELECT CASE WHEN days <= 0 THEN 'current' WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60'
            WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
       count(*) AS invoice_count, CAST(sum(balance) AS DECIMAL(21,2)) AS open_balance
FROM (
    SELECT i.total_amount - coalesce(p.paid, 0) AS balance, date_diff('day', i.due_date, DATE '2026-01-01') AS days
    FROM invoices i
    LEFT JOIN (SELECT invoice_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments)
               WHERE payment_date < TIMESTAMP '2026-01-02 00:00:00' GROUP BY 1) p ON p.invoice_id = i.invoice_id
    WHERE i.invoice_date <= DATE '2026-01-01'
) WHERE balance > 0 GROUP BY 1
"""

PAYMENT_METHOD_MIX_SQL = r"""
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       upper(regexp_replace(payment_method, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS method,
       count(*) AS payments_count, CAST(sum(amount_paid) AS DECIMAL(20,2)) AS amount_paid
FROM (SELECT DISTINCT * FROM payments) GROUP BY 1, 2
"""

LATE_PAYMENT_RATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
per AS (
    SELECT i.invoice_id, i.invoice_date, i.total_amount,
           coalesce(sum(CASE WHEN CAST(p.payment_date AS DATE) <= i.due_date THEN p.amount_paid END), 0) AS on_time,
           coalesce(sum(p.amount_paid), 0) AS paid
    FROM invoices i LEFT JOIN p ON p.invoice_id = i.invoice_id
    WHERE i.total_amount > 0
    GROUP BY 1, 2, 3
)
SELECT invoice_date AS invoice_month, count(*) AS invoices,
       count(*) FILTER (WHERE on_time >= total_amount) AS paid_on_time,
       count(*) FILTER (WHERE on_time < total_amount AND paid >= total_amount) AS paid_late,
       count(*) FILTER (WHERE paid < total_amount) AS not_fully_paid,
       count(*) FILTER (WHERE on_time >= total_amount) / count(*) AS on_time_rate
FROM per GROUP BY 1
"""

SUBSCRIBER_LIFETIME_VALUE_SQL = """
SELECT s.subscriber_id, coalesce(r.n, 0) AS rentals_count, CAST(coalesce(r.amount, 0) AS DECIMAL(20,2)) AS rental_amount,
       CAST(coalesce(b.total, 0) AS DECIMAL(20,2)) AS invoiced_amount, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid_amount,
       r.first_rental, r.last_rental
FROM subscribers s
LEFT JOIN (SELECT subscriber_id, count(*) AS n, sum(amount) AS amount, min(order_date) AS first_rental,
                  max(order_date) AS last_rental FROM (SELECT DISTINCT * FROM rentals) GROUP BY 1) r
       ON r.subscriber_id = s.subscriber_id
LEFT JOIN (SELECT subscriber_id, sum(total_amount) AS total FROM invoices GROUP BY 1) b ON b.subscriber_id = s.subscriber_id
LEFT JOIN (SELECT i.subscriber_id, sum(p.amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments) p
           JOIN invoices i ON i.invoice_id = p.invoice_id GROUP BY 1) p ON p.subscriber_id = s.subscriber_id
"""

COLLECTIONS_BY_MONTH_SQL = f"""
SELECT invoice_date AS invoice_month, count(*) AS invoices,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS invoiced_amount,
       CAST(sum(paid) AS DECIMAL(20,2)) AS collected_amount,
       CAST(sum(greatest(total_amount - paid, 0)) AS DECIMAL(21,2)) AS outstanding_amount,
       CAST(sum(greatest(paid - total_amount, 0)) AS DECIMAL(21,2)) AS overpaid_amount,
       CASE WHEN sum(total_amount) <> 0 THEN CAST(sum(paid) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) END AS collection_rate
FROM (SELECT i.invoice_date, i.total_amount, coalesce(p.paid, 0) AS paid FROM invoices i LEFT JOIN {_PAID} p ON p.invoice_id = i.invoice_id)
GROUP BY 1
"""

ACCOUNT_STATEMENT_SQL = """
WITH e AS (
    SELECT subscriber_id, invoice_date AS entry_date, 'invoice' AS entry_type, invoice_id AS entry_id, total_amount AS amount FROM invoices
    UNION ALL
    SELECT i.subscriber_id, CAST(p.payment_date AS DATE), 'payment', p.payment_id, -p.amount_paid
    FROM (SELECT DISTINCT * FROM payments) p JOIN invoices i ON i.invoice_id = p.invoice_id
)
SELECT subscriber_id, row_number() OVER w AS entry_no, entry_date, entry_type, entry_id, amount, sum(amount) OVER w AS balance
FROM e WINDOW w AS (PARTITION BY subscriber_id ORDER BY entry_date NULLS FIRST, entry_type, entry_id ROWS UNBOUNDED PRECEDING)
"""

CASH_APPLICATION_SQL = """
WITH p AS (SELECT invoice_id, sum(amount_paid) AS paid FROM (SELECT DISTINCT * FROM payments) d WHERE amount_paid > 0 GROUP BY 1),
     s AS (SELECT i.invoice_id, i.subscriber_id, i.due_date, greatest(total_amount, 0) AS due,
                  coalesce(paid, 0) AS paid, greatest(-total_amount, 0) AS note
           FROM invoices i LEFT JOIN p ON p.invoice_id = i.invoice_id),
     q AS (SELECT *, least(paid, due) AS own_paid, due - least(paid, due) AS short,
                  sum(paid - least(paid, due) + note) OVER (PARTITION BY subscriber_id) AS credit FROM s),
     r AS (SELECT *, coalesce(sum(short) OVER (PARTITION BY subscriber_id ORDER BY due_date NULLS FIRST, invoice_id
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM q)
SELECT invoice_id, subscriber_id, own_paid, greatest(least(credit - before, short), 0) AS credit_applied,
       short - greatest(least(credit - before, short), 0) AS open_balance
FROM r
"""
