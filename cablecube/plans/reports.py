"""Profiling and distribution reports run after each load, and the
row-numbering and arrival-order reports on rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.operators.keys import assign_dense_keys
from cablecube.operators.split import conditional_split
from cablecube.plans.facts import distinct_orders
from cablecube.sources.store import TableStore, ensure_checkpoint_dir, fresh_folder
from cablecube.sources.tables import scan_tables


def subscription_coverage_of(subscribers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Counts over the subscriber-to-subscription left join: several
    subscriptions of one subscriber count several times in both.

    Subscriptions are counted per subscriber first (a partial aggregate), so
    the join meets one row per subscriber however many terms one holds. A
    subscriber with k matching rows adds k joined rows (one when k is 0).
    """
    per_subscriber = subscriptions.groupBy(F.col("subscriber_id").alias("_sid")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count("subscription_id").alias("_ids")
    )
    joined = subscribers.select("subscriber_id").join(per_subscriber, F.col("subscriber_id") == F.col("_sid"), "left")
    return joined.agg(
        F.coalesce(F.sum("_ids"), F.lit(0)).cast("bigint").alias("with_subscription"),
        F.coalesce(F.sum(F.when(F.col("subscriber_id").isNotNull(), F.coalesce(F.col("_rows"), F.lit(1)))), F.lit(0))
        .cast("bigint")
        .alias("total_subscribers"),
    )


def subscription_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many subscribers have a subscription, counted over the left join."""
    t = scan_tables(spark, source_dir, ["subscribers", "subscriptions"])
    return subscription_coverage_of(t["subscribers"], t["subscriptions"])


def subscriptions_by_package_of(subscriptions: DataFrame, groups: DataFrame) -> DataFrame:
    per_group = subscriptions.groupBy("group_id").agg(F.count(F.lit(1)).alias("cnt"))
    named = per_group.join(groups.select("group_id", "group_name"), "group_id", "inner")
    return named.groupBy("group_name").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def subscriptions_by_package(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions per package name."""
    t = scan_tables(spark, source_dir, ["subscriptions", "channel_groups"])
    return subscriptions_by_package_of(t["subscriptions"], t["channel_groups"])


def invoices_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices per invoice year, ascending."""
    inv = scan_tables(spark, source_dir, ["invoices"])["invoices"]
    return inv.groupBy(F.year("invoice_date").cast("int").alias("year")).agg(F.count(F.lit(1)).alias("cnt")).orderBy("year")


def invoices_by_paid_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices per stored paid flag."""
    inv = scan_tables(spark, source_dir, ["invoices"])["invoices"]
    return inv.groupBy("is_paid").agg(F.count(F.lit(1)).alias("cnt"))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last rental time over all rentals."""
    r = scan_tables(spark, source_dir, ["rentals"])["rentals"]
    return r.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def open_subscription_counts_of(subscriptions: DataFrame) -> DataFrame:
    """All subscriptions and those without an end date (NULL on empty input)."""
    return subscriptions.agg(
        F.count(F.lit(1)).alias("total_subscriptions"),
        F.sum(F.when(F.col("end_date").isNull(), 1).otherwise(0)).cast("bigint").alias("open_subscriptions"),
    )


def open_subscription_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count all subscriptions and the open ones."""
    return open_subscription_counts_of(scan_tables(spark, source_dir, ["subscriptions"])["subscriptions"])


def preview_subscribers(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` subscribers by id, every column."""
    subs = scan_tables(spark, source_dir, ["subscribers"])["subscribers"]
    return subs.orderBy("subscriber_id").limit(n)


SUBSCRIPTION_ROUTES = ("active", "ended", "dormant")


def subscription_routes(subscriptions: DataFrame):
    """Route each subscription: active, else ended (has an end date), else dormant."""
    cases = [("active", F.col("is_active")), ("ended", F.col("end_date").isNotNull())]
    return conditional_split(subscriptions, cases, "dormant")


def subscription_status_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one table per route and return every subscription with its route."""
    subs = scan_tables(spark, source_dir, ["subscriptions"])["subscriptions"]
    routed, outputs = subscription_routes(subs)
    store = TableStore(spark, fresh_folder(spark, "subscription_routes"))
    with store.batch():
        stored = [store.replace(f"subscriptions_{name}", df).select("subscription_id", "route") for name, df in outputs.items()]
    result = stored[0]
    for df in stored[1:]:
        result = result.unionByName(df)
    return result


def dense_surrogate_keys_of(rentals: DataFrame, start: int = 0) -> DataFrame:
    orders = distinct_orders(rentals).select("order_id", "order_date")
    return assign_dense_keys(orders, ["order_date", "order_id"], "order_key", start).select("order_id", "order_key")


def dense_surrogate_keys(spark: SparkSession, source_dir: str, start: int = 0) -> DataFrame:
    """Dense keys for distinct rentals in time order, after ``start``."""
    return dense_surrogate_keys_of(scan_tables(spark, source_dir, ["rentals"])["rentals"], start)


def late_arrivals_of(rentals: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """Rentals dated earlier than some rental with a smaller order_id.

    The running maximum of order_date in arrival order is computed per
    order_id range (range-partitioned, so each range is one task), and each
    range is seeded with the maximum of all earlier ranges from a small
    table of per-range maxima.
    """
    spark = rentals.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = (
        distinct_orders(rentals)
        .select("order_id", "order_date")
        .repartitionByRange(n, "order_id")
        .withColumn("_range", F.spark_partition_id())
        # Range boundaries come from a sample: materialize once so that the
        # per-range maxima and the running maxima see the same ranges.
        .checkpoint(eager=True)
    )
    range_max = orders.groupBy("_range").agg(F.max("order_date").alias("_range_max"))
    before = range_max.select(
        "_range",
        F.max("_range_max").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_seed"),
    )
    running = Window.partitionBy("_range").orderBy("order_id").rowsBetween(Window.unboundedPreceding, -1)
    scored = orders.withColumn("_run", F.max("order_date").over(running)).join(F.broadcast(before), "_range")
    prior = F.greatest(F.col("_run"), F.col("_seed"))
    return (
        scored.select("order_id", "order_date", prior.alias("prior_max"))
        .where(F.col("order_date") < F.col("prior_max"))
        .select(
            "order_id",
            "order_date",
            "prior_max",
            F.expr("timestampdiff(SECOND, order_date, prior_max)").cast("bigint").alias("lateness_seconds"),
        )
    )


def late_rental_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals that arrived after newer ones, with their lateness."""
    return late_arrivals_of(scan_tables(spark, source_dir, ["rentals"])["rentals"])


# ------------------------------------------------------- result SQL

SUBSCRIPTION_COVERAGE_SQL = """
SELECT count(t.subscription_id) AS with_subscription, count(s.subscriber_id) AS total_subscribers
FROM subscribers s LEFT JOIN subscriptions t ON t.subscriber_id = s.subscriber_id
"""

SUBSCRIPTIONS_BY_PACKAGE_SQL = """
SELECT g.group_name, count(*) AS cnt FROM subscriptions s JOIN channel_groups g ON g.group_id = s.group_id GROUP BY 1
"""

INVOICES_BY_YEAR_SQL = "SELECT CAST(year(invoice_date) AS INT) AS year, count(*) AS cnt FROM invoices GROUP BY 1 ORDER BY 1"

INVOICES_BY_PAID_STATUS_SQL = "SELECT is_paid, count(*) AS cnt FROM invoices GROUP BY 1"

ORDER_DATE_RANGE_SQL = "SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM rentals"

OPEN_SUBSCRIPTION_COUNTS_SQL = """
SELECT count(*) AS total_subscriptions, sum(CASE WHEN end_date IS NULL THEN 1 ELSE 0 END) AS open_subscriptions
FROM subscriptions
"""

PREVIEW_SUBSCRIBERS_SQL = "SELECT * FROM subscribers ORDER BY subscriber_id LIMIT 20"

SUBSCRIPTION_STATUS_SPLIT_SQL = """
SELECT subscription_id,
       CASE WHEN coalesce(is_active, false) THEN 'active' WHEN end_date IS NOT NULL THEN 'ended' ELSE 'dormant' END AS route
FROM subscriptions
"""

DENSE_SURROGATE_KEYS_SQL = """
SELECT order_id, row_number() OVER (ORDER BY order_date, order_id) AS order_key
FROM (SELECT DISTINCT order_id, order_date FROM rentals)
"""

LATE_RENTAL_ARRIVALS_SQL = """
SELECT order_id, order_date, prior_max, date_diff('second', order_date, prior_max) AS lateness_seconds
FROM (
    SELECT order_id, order_date,
           max(order_date) OVER (ORDER BY order_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
    FROM (SELECT DISTINCT order_id, order_date FROM rentals)
) WHERE order_date < prior_max
"""
