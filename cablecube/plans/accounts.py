"""Subscribers' accounts month by month, and stored invoices against the billing rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.functions.dates import month_from_index, month_index, month_start, to_date_value
from cablecube.plans.billing import DEFAULT_AS_OF, billing_terms_of, invoices_of
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_query, scan_tables

#: The query that reads each source of the account snapshot. A caller can replace any of them.
ACCOUNT_SOURCES = {
    "subscribers": "SELECT DISTINCT subscriber_id, registration_date AS day FROM subscribers",
    "subscriptions": """SELECT s.subscriber_id, s.start_date, s.end_date, g.monthly_price
        FROM subscriptions s LEFT JOIN (SELECT DISTINCT group_id, monthly_price FROM channel_groups) g ON g.group_id = s.group_id""",
    "rentals": "SELECT DISTINCT order_id, subscriber_id, order_date AS day, amount FROM rentals",
    "invoices": "SELECT subscriber_id, invoice_date AS day, total_amount AS amount FROM invoices",
    "payments": """SELECT i.subscriber_id, p.payment_date AS day, p.amount_paid AS amount
        FROM (SELECT DISTINCT payment_id, invoice_id, payment_date, amount_paid FROM payments) p JOIN invoices i ON i.invoice_id = p.invoice_id""",
}
_TABLES = ("subscribers", "subscriptions", "channel_groups", "rentals", "invoices", "payments")
_SUMS = {"_price": "decimal(30,2)", "rentals_count": "bigint", "rental_amount": "decimal(20,2)", "invoiced_amount": "decimal(20,2)", "paid_amount": "decimal(20,2)"}


def account_months_of(sources: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per subscriber and month from its first event to the month of ``as_of``.

    ``sources`` has the columns of ``ACCOUNT_SOURCES``. Events are summed per
    subscriber and month first, so a busy account adds one row a month to all that
    follows; months without events are filled in from the month before.
    """
    day = to_date_value(as_of)
    last = day.year * 12 + day.month - 1

    def events(df: DataFrame, month: Column, **values: Column) -> DataFrame:
        return df.select("subscriber_id", month.alias("_m"), *[values.get(c, F.lit(0)).cast(t).alias(c) for c, t in _SUMS.items()])

    terms = sources["subscriptions"]
    valid = (F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))) & F.col("monthly_price").isNotNull()
    price = F.col("monthly_price")
    found = (
        events(sources["subscribers"], month_index("day"))
        .unionByName(events(terms, month_index("start_date"), _price=F.when(valid, price).otherwise(0)))
        .unionByName(events(terms.where(valid & F.col("end_date").isNotNull()), month_index("end_date") + 1, _price=-price))
        .unionByName(events(sources["rentals"], month_index("day"), rentals_count=F.lit(1), rental_amount=F.col("amount")))
        .unionByName(events(sources["invoices"], month_index("day"), invoiced_amount=F.col("amount")))
        .unionByName(events(sources["payments"], month_index("day"), paid_amount=F.col("amount")))
    )
    months = found.where(F.col("_m") <= last).groupBy("subscriber_id", "_m").agg(*[F.sum(c).cast(t).alias(c) for c, t in _SUMS.items()])
    months = months.join(sources["subscribers"].select("subscriber_id"), "subscriber_id", "left_semi")
    order = Window.partitionBy("subscriber_id").orderBy("_m")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    running = months.select(
        "*",
        F.sum("_price").over(so_far).cast("decimal(30,2)").alias("recurring_revenue"),
        F.sum(F.col("invoiced_amount") - F.col("paid_amount")).over(so_far).cast("decimal(21,2)").alias("balance"),
        F.coalesce(F.lead("_m").over(order) - 1, F.lit(last)).alias("_until"),
    )
    filled = running.withColumn("_month", F.explode(F.sequence("_m", "_until")))
    own = lambda c: F.when(F.col("_month") == F.col("_m"), F.col(c)).otherwise(0).cast(_SUMS[c]).alias(c)
    return filled.select("subscriber_id", month_from_index("_month").alias("month"), "recurring_revenue", *[own(c) for c in list(_SUMS)[1:]], "balance")


def account_months(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, queries: dict[str, str] | None = None, store: TableStore | None = None) -> DataFrame:
    """Build the monthly account snapshot and write it, in place of an earlier one.

    ``queries`` replaces the text of any query in ``ACCOUNT_SOURCES``, for instance
    to read a subset or a renamed column.
    """
    texts = {**ACCOUNT_SOURCES, **(queries or {})}
    sources = {name: scan_query(spark, source_dir, _TABLES, text) for name, text in texts.items()}
    store = store or TableStore(spark, fresh_folder(spark, "accounts"))
    return store.replace("account_months", account_months_of(sources, as_of))


ACCOUNT_MONTHS_SQL = f"""
WITH pays AS (
    SELECT i.subscriber_id, date_trunc('month', p.payment_date) AS m, p.amount_paid AS amount
    FROM (SELECT DISTINCT * FROM payments) p JOIN invoices i USING (invoice_id)
), orders AS (SELECT DISTINCT * FROM rentals),
firsts AS (
    SELECT subscriber_id, min(m) AS m FROM (
        SELECT subscriber_id, date_trunc('month', registration_date) AS m FROM subscribers
        UNION ALL SELECT subscriber_id, date_trunc('month', start_date) FROM subscriptions
        UNION ALL SELECT subscriber_id, date_trunc('month', order_date) FROM orders
        UNION ALL SELECT subscriber_id, date_trunc('month', invoice_date) FROM invoices
        UNION ALL SELECT subscriber_id, m FROM pays)
    WHERE subscriber_id IN (SELECT subscriber_id FROM subscribers) GROUP BY 1
), spine AS (
    SELECT subscriber_id, CAST(unnest(generate_series(CAST(m AS TIMESTAMP), date_trunc('month', TIMESTAMP '{DEFAULT_AS_OF}'), INTERVAL 1 MONTH)) AS DATE) AS month FROM firsts
), revenue AS (
    SELECT x.subscriber_id, x.month, sum(g.monthly_price) AS amount FROM spine x JOIN subscriptions s ON s.subscriber_id = x.subscriber_id
     AND date_trunc('month', s.start_date) <= x.month AND (s.end_date IS NULL OR (s.end_date >= s.start_date AND date_trunc('month', s.end_date) >= x.month))
    JOIN (SELECT DISTINCT * FROM channel_groups) g ON g.group_id = s.group_id GROUP BY ALL
), rented AS (SELECT subscriber_id, date_trunc('month', order_date) AS month, count(*) AS n, sum(amount) AS amount FROM orders GROUP BY ALL),
invoiced AS (SELECT subscriber_id, date_trunc('month', invoice_date) AS month, sum(total_amount) AS amount FROM invoices GROUP BY ALL),
paid AS (SELECT subscriber_id, m AS month, sum(amount) AS amount FROM pays GROUP BY ALL)
SELECT x.subscriber_id, x.month, coalesce(v.amount, 0), coalesce(r.n, 0), coalesce(r.amount, 0), coalesce(i.amount, 0), coalesce(p.amount, 0),
       sum(coalesce(i.amount, 0) - coalesce(p.amount, 0)) OVER (PARTITION BY x.subscriber_id ORDER BY x.month)
FROM spine x LEFT JOIN revenue v USING (subscriber_id, month) LEFT JOIN rented r USING (subscriber_id, month)
LEFT JOIN invoiced i USING (subscriber_id, month) LEFT JOIN paid p USING (subscriber_id, month)
"""


# ---------------------------------------------------------------- audit


def billing_audit_of(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Subscribers and months in which stored and expected invoices differ in number or amount."""
    first, last = stored.agg(F.min(month_start("invoice_date")), F.max(month_start("invoice_date"))).first()
    totals = lambda df, side: (
        df.where(F.col("invoice_date").between(F.lit(first), F.last_day(F.lit(last))))
        .groupBy("subscriber_id", month_start("invoice_date").alias("month"))
        .agg(F.count(F.lit(1)).alias(f"{side}_count"), F.sum("total_amount").cast("decimal(30,2)").alias(f"{side}_amount"))
    )
    both = totals(expected, "expected").join(totals(stored, "stored"), ["subscriber_id", "month"], "full_outer").na.fill(0)
    finding = (
        F.when(F.col("stored_count") == 0, "missing")
        .when(F.col("expected_count") == 0, "unexpected")
        .when(F.col("expected_count") != F.col("stored_count"), "count")
        .when(F.col("expected_amount") != F.col("stored_amount"), "amount")
    )
    difference = (F.col("stored_amount") - F.col("expected_amount")).cast("decimal(31,2)")
    sides = ["expected_count", "stored_count", "expected_amount", "stored_amount"]
    return both.select("subscriber_id", "month", *sides, difference.alias("difference"), finding.alias("finding")).where("finding IS NOT NULL")


def billing_audit(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Compare the stored invoices with what the billing rule would charge."""
    t = scan_tables(spark, source_dir, ["invoices", "subscriptions", "channel_groups", "rentals"])
    return billing_audit_of(t["invoices"], invoices_of(billing_terms_of(t["subscriptions"], t["channel_groups"]), t["rentals"], as_of))
