"""Rental analytics: anomalies, top movies, retention, unbilled usage,
approximate summaries and the clustered rewrite of the rentals table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cablecube.operators.sampling import percent_count
from cablecube.functions.dates import month_diff, month_start
from cablecube.operators.joins import skew_join
from cablecube.plans.billing import DEFAULT_AS_OF, MONTHLY_INVOICING_SQL, billing_terms_of, invoices_of
from cablecube.plans.facts import distinct_orders
from cablecube.sources.schemas import OPERATIONAL_SCHEMAS
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

SUM_TYPE = "decimal(20,2)"


def rentals_before_registration_of(rentals: DataFrame, subscribers: DataFrame) -> DataFrame:
    orders = distinct_orders(rentals).select("order_id", "subscriber_id", "order_date")
    joined = skew_join(orders, subscribers.select("subscriber_id", "registration_date"), "subscriber_id", "inner")
    day = F.to_date("order_date")
    return joined.where(day < F.col("registration_date")).select(
        "order_id", "subscriber_id", "order_date", "registration_date", F.datediff("registration_date", day).alias("days_before")
    )


def rentals_before_registration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals dated before their subscriber registered."""
    t = scan_tables(spark, source_dir, ["rentals", "subscribers"])
    return rentals_before_registration_of(t["rentals"], t["subscribers"])


def rental_price_mismatch_of(rentals: DataFrame, movies: DataFrame) -> DataFrame:
    orders = distinct_orders(rentals).select("order_id", "movie_id", "amount")
    joined = skew_join(orders, movies.select("movie_id", "rental_price"), "movie_id", "inner")
    return joined.where(F.col("amount") != F.col("rental_price")).select(
        "order_id", "movie_id", "amount", "rental_price", (F.col("amount") - F.col("rental_price")).cast("decimal(11,2)").alias("difference")
    )


def rental_price_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals charged differently from the movie's rental price."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    return rental_price_mismatch_of(t["rentals"], t["movies"])


def top_movies_per_genre_month_of(rentals: DataFrame, movies: DataFrame, k: int = 3) -> DataFrame:
    """The k most rented movies per (month, genre); counts are aggregated
    per movie and month before the movie join, so ranking sorts catalog
    rows, not rentals."""
    counts = distinct_orders(rentals).groupBy("movie_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders_count")
    )
    genres = movies.where(F.col("genre").isNotNull()).select("movie_id", "genre")
    ranked = counts.join(genres, "movie_id", "inner").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("month", "genre").orderBy(F.desc("orders_count"), F.asc("movie_id"))),
    )
    return ranked.where(F.col("rank") <= k).select("month", "genre", F.col("rank").cast("int").alias("rank"), "movie_id", "orders_count")


def top_movies_per_genre_month(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The k most rented movies in each genre and month."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    return top_movies_per_genre_month_of(t["rentals"], t["movies"], k)


def cohort_retention_of(subscribers: DataFrame, rentals: DataFrame) -> DataFrame:
    cohorts = subscribers.select("subscriber_id", month_start("registration_date").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    # Distinct (subscriber, month) pairs: a heavy renter is one row per month.
    active = rentals.select("subscriber_id", month_start("order_date").alias("month")).distinct()
    joined = active.join(cohorts, "subscriber_id", "inner").where(F.col("month") >= F.col("cohort"))
    per_cell = joined.groupBy("cohort", month_diff("cohort", "month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_subscribers")
    )
    return per_cell.join(sizes, "cohort", "inner").select(
        "cohort", "months_since", "active_subscribers", "cohort_size", (F.col("active_subscribers") / F.col("cohort_size")).alias("retention")
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each registration cohort renting in each later month."""
    t = scan_tables(spark, source_dir, ["subscribers", "rentals"])
    return cohort_retention_of(t["subscribers"], t["rentals"])


def unbilled_usage_of(rentals: DataFrame, subscriptions: DataFrame, groups: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    usage = distinct_orders(rentals).groupBy("subscriber_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rentals_count"), F.sum("amount").cast(SUM_TYPE).alias("unbilled_amount")
    )
    invoices = invoices_of(billing_terms_of(subscriptions, groups), rentals, as_of)
    # Removing repeated months would hold all months of a task's subscriptions in memory; a merge join needs neither
    # that nor, as a broadcast would, the months of all subscriptions at once.
    billed = invoices.select("subscriber_id", F.col("invoice_date").alias("month")).hint("merge")
    return usage.join(billed, ["subscriber_id", "month"], "left_anti")


def unbilled_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber months with rentals but no invoice from the billing run."""
    t = scan_tables(spark, source_dir, ["rentals", "subscriptions", "channel_groups"])
    return unbilled_usage_of(t["rentals"], t["subscriptions"], t["channel_groups"])


# ------------------------------------------------------ approximate summaries


def approx_distinct_renters_of(rentals: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct renters per month: each month keeps
    a fixed-size register array, merged across partitions, and repeated
    rows or a heavy renter do not change the registers."""
    return rentals.groupBy(month_start("order_date").alias("month")).agg(
        F.approx_count_distinct("subscriber_id", rsd).cast("double").alias("renters_estimate")
    )


def approx_distinct_renters_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct renting subscribers per month."""
    return approx_distinct_renters_of(scan_tables(spark, source_dir, ["rentals"])["rentals"])


def approx_quantiles_of(invoices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of invoice totals per month from a
    mergeable quantile summary (rank error about 1 / accuracy)."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return invoices.groupBy(F.col("invoice_date").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoice_count"), q.alias("_q")
    ).select("invoice_month", "invoice_count", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_invoice_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of totals per invoice month."""
    return approx_quantiles_of(scan_tables(spark, source_dir, ["invoices"])["invoices"])


def heavy_movies_of(rentals: DataFrame, share: float = 0.001) -> DataFrame:
    """Movies with at least ``share`` of all rentals.

    Counts per movie are a partial aggregate over one row per order, so
    they are exact (well inside the allowed error) at the cost of one row
    per movie; the threshold needs only the total, one number.
    """
    orders = distinct_orders(rentals).select("movie_id")
    total = orders.count()
    counts = orders.groupBy("movie_id").agg(F.count(F.lit(1)).alias("orders_estimate"))
    return counts.where(F.col("orders_estimate") >= percent_count(total, Decimal(str(share)) * 100)).select(
        "movie_id", F.col("orders_estimate").cast("double").alias("orders_estimate")
    )


def approx_top_movies(spark: SparkSession, source_dir: str, share: float = 0.001) -> DataFrame:
    """The heavily rented movies with their rental counts."""
    return heavy_movies_of(scan_tables(spark, source_dir, ["rentals"])["rentals"], share)


# ----------------------------------------------------------- clustered write


def write_clustered_rentals(store: TableStore, rentals: DataFrame, name: str = "rentals_clustered", max_records_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite rentals partitioned by order month and sorted by subscriber.

    Rows are range-partitioned on (order_month, subscriber_id, order_id), so
    each task writes one slice of one month, files hold contiguous
    subscriber ranges (row-group statistics skip the rest), and a subscriber
    with many rentals spans several files instead of one huge one.
    """
    rows = distinct_orders(rentals).withColumn("order_month", month_start("order_date"))
    spark = rentals.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clustered = rows.repartitionByRange(n, "order_month", "subscriber_id", "order_id").sortWithinPartitions(
        "order_month", "subscriber_id", "order_id"
    )
    store.replace(name, clustered, partition_by=["order_month"], maxRecordsPerFile=max_records_per_file)
    schema = StructType([*OPERATIONAL_SCHEMAS["rentals"].fields, StructField("order_month", DateType(), True)])
    return store.read(name, schema)


def rentals_clustered_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rentals rewritten by order month and subscriber, read back."""
    t = scan_tables(spark, source_dir, ["rentals"])
    return write_clustered_rentals(TableStore(spark, fresh_folder(spark, "rentals_clustered")), t["rentals"])


# ------------------------------------------------------- result SQL

RENTALS_BEFORE_REGISTRATION_SQL = """
SELECT r.order_id, r.subscriber_id, r.order_date, s.registration_date,
       CAST(date_diff('day', CAST(r.order_date AS DATE), s.registration_date) AS INT) AS days_before
FROM (SELECT DISTINCT * FROM rentals) r JOIN subscribers s ON s.subscriber_id = r.subscriber_id
WHERE CAST(r.order_date AS DATE) < s.registration_date
"""

RENTAL_PRICE_MISMATCH_SQL = """
SELECT r.order_id, r.movie_id, r.amount, m.rental_price, CAST(r.amount - m.rental_price AS DECIMAL(11,2)) AS difference
FROM (SELECT DISTINCT * FROM rentals) r JOIN movies m ON m.movie_id = r.movie_id
WHERE r.amount <> m.rental_price
"""

TOP_MOVIES_PER_GENRE_MONTH_SQL = """
SELECT month, genre, CAST(rank AS INT) AS rank, movie_id, orders_count FROM (
    SELECT c.month, m.genre, c.movie_id, c.n AS orders_count,
           row_number() OVER (PARTITION BY c.month, m.genre ORDER BY c.n DESC, c.movie_id) AS rank
    FROM (SELECT movie_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS n
          FROM (SELECT DISTINCT * FROM rentals) GROUP BY 1, 2) c
    JOIN movies m ON m.movie_id = c.movie_id
    WHERE m.genre IS NOT NULL
) WHERE rank <= 3
"""

COHORT_RETENTION_SQL = """
WITH c AS (SELECT subscriber_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort FROM subscribers),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (SELECT DISTINCT subscriber_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM rentals)
SELECT c.cohort, CAST(date_diff('month', c.cohort, a.month) AS INT) AS months_since,
       count(*) AS active_subscribers, s.cohort_size, count(*) / s.cohort_size AS retention
FROM act a JOIN c ON c.subscriber_id = a.subscriber_id JOIN sizes s ON s.cohort = c.cohort
WHERE a.month >= c.cohort
GROUP BY 1, 2, s.cohort_size
"""

UNBILLED_USAGE_SQL = f"""
WITH inv AS ({MONTHLY_INVOICING_SQL}),
usage AS (SELECT subscriber_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS rentals_count,
                 CAST(sum(amount) AS DECIMAL(20,2)) AS unbilled_amount
          FROM (SELECT DISTINCT * FROM rentals) GROUP BY 1, 2)
SELECT * FROM usage u
WHERE NOT EXISTS (SELECT 1 FROM inv i WHERE i.subscriber_id = u.subscriber_id AND i.invoice_date = u.month)
"""
