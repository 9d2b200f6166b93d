"""Cube queries over the order and payment facts.

The order fact relates to the calendar, subscriber and movie dimensions;
the payment fact to the calendar, subscriber and payment-method dimensions.
Every query aggregates its fact first (partial aggregation combines rows
map-side), then joins the small aggregate to dimension attributes.

Each public job takes ``(spark, source_dir)`` and reads the operational
tables of that folder; the ``*_of`` functions take DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.operators.cube import (
    ORDER_MEASURES,
    Cube,
    Dimension,
    PAYMENT_MEASURES,
    SUM_TYPE,
    aggregate,
    crosstab,
    drill_across,
    reaggregate,
    rollup_levels,
)
from cablecube.operators.keys import assign_dense_keys
from cablecube.plans.facts import (
    distinct_orders,
    matched_payment_rows,
    order_fact_rows,
    payment_fact_from_sources,
    payment_fact_rows,
    payment_method_members,
)
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables


def _year(ts) -> F.Column:
    return F.year(ts).cast("int")


def _key_year(k: str) -> F.Column:
    return (F.col(k) / 10000).cast("int")


def _key_month(k: str) -> F.Column:
    return ((F.col(k) / 100).cast("int") % 100).cast("int")


def _key_quarter(k: str) -> F.Column:
    return (((F.col(k) / 100).cast("int") % 100 - 1) / 3 + 1).cast("int")


def _orders_by_movie(rentals: DataFrame, *grain) -> DataFrame:
    """Order measures per movie and the given grain columns."""
    return aggregate(distinct_orders(rentals), ["movie_id", *grain], ORDER_MEASURES)


# ------------------------------------------------------------ cube models


def calendar_dimension(fact_key: str = "date_key") -> Dimension:
    """Calendar attributes derived from a yyyymmdd fact key."""
    return Dimension(
        "date",
        fact_key,
        {
            "date_key": F.col(fact_key),
            "full_date": F.to_date(F.col(fact_key).cast("string"), "yyyyMMdd"),
            "year": _key_year(fact_key),
            "quarter": _key_quarter(fact_key),
            "month": _key_month(fact_key),
        },
    )


def order_cube(rentals: DataFrame, movies: DataFrame, subscribers: DataFrame) -> Cube:
    """The order measure group: calendar, subscriber and movie dimensions."""
    return Cube(
        order_fact_rows(rentals),
        ORDER_MEASURES,
        [
            calendar_dimension(),
            Dimension(
                "movie",
                "movie_id",
                {"movie_id": "movie_id", "title": "title", "genre": "genre", "release_year": "release_year", "rental_price": "rental_price"},
                movies,
                "movie_id",
            ),
            Dimension(
                "subscriber",
                "subscriber_id",
                {"subscriber_id": "subscriber_id", "email": "email", "full_name": "full_name", "registration_date": "registration_date"},
                subscribers,
                "subscriber_id",
            ),
        ],
    )


def payment_cube(payments: DataFrame, invoices: DataFrame, subscribers: DataFrame) -> Cube:
    """The payment measure group: calendar, subscriber and payment-method dimensions."""
    members = payment_method_members(payments)
    fact, _ = payment_fact_rows(payments, invoices, members)
    return Cube(
        fact,
        PAYMENT_MEASURES,
        [
            calendar_dimension(),
            Dimension("method", "payment_method_key", {"payment_method_key": "payment_method_key", "method_name": "method_name"}, members, "payment_method_key"),
            Dimension(
                "subscriber",
                "subscriber_id",
                {"subscriber_id": "subscriber_id", "email": "email", "full_name": "full_name", "registration_date": "registration_date"},
                subscribers,
                "subscriber_id",
            ),
        ],
    )


def drill_across_cubes(orders: Cube, payments: Cube, by: list[str]) -> DataFrame:
    """Order and payment measures side by side on shared attributes; each
    cube is aggregated on its own and the aggregates are joined."""
    left = orders.query(by=by).withColumnRenamed("amount", "order_amount")
    right = payments.query(by=by, measures=["payments_count", "amount_paid"])
    return drill_across(left, right, list(by))


# ---------------------------------------------------------------- order cube


def revenue_by_year_genre_of(rentals: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = _orders_by_movie(rentals, _year("order_date").alias("year"))
    joined = per_movie.join(movies.select("movie_id", "genre"), "movie_id", "inner")
    return reaggregate(joined, ["year", "genre"], ORDER_MEASURES).select("year", "genre", "orders_count", "amount")


def revenue_by_year_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental revenue and order count by calendar year and movie genre."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    return revenue_by_year_genre_of(t["rentals"], t["movies"])


def order_measures_by_movie_of(rentals: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = _orders_by_movie(rentals)
    return per_movie.join(movies.select("movie_id", "title"), "movie_id", "inner").select(
        "movie_id", "title", "orders_count", "amount"
    )


def order_measures_by_movie(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order measures per movie member (the id, so namesakes stay apart)."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    return order_measures_by_movie_of(t["rentals"], t["movies"])


def order_measures_by_subscriber_of(rentals: DataFrame, subscribers: DataFrame) -> DataFrame:
    per_sub = aggregate(distinct_orders(rentals), ["subscriber_id"], ORDER_MEASURES)
    attrs = subscribers.select("subscriber_id", "email", "registration_date")
    return per_sub.join(attrs, "subscriber_id", "left").select(
        "subscriber_id", "email", "registration_date", "orders_count", "amount"
    )


def order_measures_by_subscriber(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order measures per subscriber with e-mail and registration date."""
    t = scan_tables(spark, source_dir, ["rentals", "subscribers"])
    return order_measures_by_subscriber_of(t["rentals"], t["subscribers"])


def calendar_rollup_orders_of(rentals: DataFrame) -> DataFrame:
    daily = aggregate(distinct_orders(rentals), [F.to_date("order_date").alias("full_date")], ORDER_MEASURES)
    dated = daily.select(
        _year("full_date").alias("year"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.month("full_date").cast("int").alias("month"),
        "full_date",
        "orders_count",
        "amount",
    )
    rolled = rollup_levels(dated, ["year", "quarter", "month", "full_date"], ["year", "quarter", "month", "day"], ORDER_MEASURES)
    return rolled.select("level", "year", "quarter", "month", "full_date", "orders_count", "amount")


def calendar_rollup_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order measures at every level of year > quarter > month > day, with totals."""
    t = scan_tables(spark, source_dir, ["rentals"])
    return calendar_rollup_orders_of(t["rentals"])


def unknown_member_orders_of(rentals: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = _orders_by_movie(rentals)
    members = movies.select(F.col("movie_id").alias("_mid"), "genre", F.lit(True).alias("_known"))
    joined = per_movie.join(members, per_movie["movie_id"] == members["_mid"], "left")
    labelled = joined.select(
        F.when(F.col("_known").isNull(), F.lit(None).cast("string")).otherwise(F.col("genre")).alias("genre"),
        F.col("_known").isNull().alias("is_unknown"),
        "orders_count",
        "amount",
    )
    return reaggregate(labelled, ["genre", "is_unknown"], ORDER_MEASURES)


def unknown_member_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order measures by genre, unresolvable movies in a visible Unknown member."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    return unknown_member_orders_of(t["rentals"], t["movies"])


def genre_members_of(movies: DataFrame) -> DataFrame:
    counts = movies.where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))
    keyed = assign_dense_keys(counts, ["genre"], "member_order")
    return keyed.select("genre", F.col("member_order").cast("int").alias("member_order"), "movie_count")


def genre_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of the genre attribute in display (code-point) order."""
    t = scan_tables(spark, source_dir, ["movies"])
    return genre_members_of(t["movies"])


def cube_slice_genres_of(rentals: DataFrame, movies: DataFrame, genres=("Drama", "Comedy")) -> DataFrame:
    chosen = movies.where(F.col("genre").isin(list(genres))).select("movie_id", "genre")
    orders = distinct_orders(rentals)
    per_movie = aggregate(
        orders,
        ["movie_id", _year("order_date").alias("year"), F.month("order_date").cast("int").alias("month")],
        ORDER_MEASURES,
    )
    joined = per_movie.join(chosen, "movie_id", "inner")
    return reaggregate(joined, ["genre", "year", "month"], ORDER_MEASURES)


def cube_slice_genres(spark: SparkSession, source_dir: str, genres=("Drama", "Comedy")) -> DataFrame:
    """Order measures of chosen genres by year and month."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    return cube_slice_genres_of(t["rentals"], t["movies"], genres)


def crosstab_genre_year_of(rentals: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = _orders_by_movie(rentals, _year("order_date").alias("year"))
    joined = per_movie.join(movies.select("movie_id", "genre"), "movie_id", "inner")
    detail = reaggregate(joined, ["genre", "year"], ORDER_MEASURES)
    tab = crosstab(detail, "genre", "year", ORDER_MEASURES, "all_genres", "all_years")
    return tab.select("genre", "year", "all_genres", "all_years", "orders_count", "amount")


def crosstab_genre_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre by year revenue with row, column and grand subtotals."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    return crosstab_genre_year_of(t["rentals"], t["movies"])


# -------------------------------------------------------------- payment cube


def payment_measures_by_month_of(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    fact = matched_payment_rows(payments, invoices)
    return aggregate(fact, [_key_year("date_key").alias("year"), _key_month("date_key").alias("month")], PAYMENT_MEASURES)


def payment_measures_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment measures by calendar year and month of payment."""
    t = scan_tables(spark, source_dir, ["payments", "invoices"])
    return payment_measures_by_month_of(t["payments"], t["invoices"])


def payment_measures_by_method_of(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    members = payment_method_members(payments)
    fact, _ = payment_fact_rows(payments, invoices, members)
    per_key = aggregate(fact, ["payment_method_key"], PAYMENT_MEASURES)
    return per_key.join(members, "payment_method_key", "inner").select(
        "payment_method_key", "method_name", "amount_paid", "payments_count", "min_amount_paid", "max_amount_paid"
    )


def payment_measures_by_method(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment measures per payment-method member."""
    t = scan_tables(spark, source_dir, ["payments", "invoices"])
    return payment_measures_by_method_of(t["payments"], t["invoices"])


def id_sum_measures_of(payments: DataFrame, invoices: DataFrame, rentals: DataFrame) -> DataFrame:
    wide = "decimal(38,0)"
    pay = matched_payment_rows(payments, invoices).select(
        F.col("payment_id").cast(wide).alias("p"), F.col("invoice_id").cast(wide).alias("i"), F.lit(None).cast(wide).alias("o")
    )
    orders = distinct_orders(rentals).select(
        F.lit(None).cast(wide).alias("p"), F.lit(None).cast(wide).alias("i"), F.col("order_id").cast(wide).alias("o")
    )
    return pay.unionByName(orders).agg(
        F.sum("p").cast(wide).alias("payment_id_sum"),
        F.sum("i").cast(wide).alias("invoice_id_sum"),
        F.sum("o").cast(wide).alias("order_id_sum"),
    )


def id_sum_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact sums of payment, invoice and order ids over the two facts."""
    t = scan_tables(spark, source_dir, ["payments", "invoices", "rentals"])
    return id_sum_measures_of(t["payments"], t["invoices"], t["rentals"])


def drill_across_month_of(rentals: DataFrame, payments: DataFrame, invoices: DataFrame) -> DataFrame:
    orders = aggregate(
        distinct_orders(rentals),
        [_year("order_date").alias("year"), F.month("order_date").cast("int").alias("month")],
        ORDER_MEASURES,
    ).withColumnRenamed("amount", "order_amount")
    fact = matched_payment_rows(payments, invoices)
    pays = aggregate(
        fact, [_key_year("date_key").alias("year"), _key_month("date_key").alias("month")], PAYMENT_MEASURES[:2]
    )
    both = drill_across(orders, pays, ["year", "month"])
    return both.select("year", "month", "orders_count", "order_amount", "payments_count", "amount_paid")


def drill_across_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders beside payments per calendar month, each fact aggregated alone."""
    t = scan_tables(spark, source_dir, ["rentals", "payments", "invoices"])
    return drill_across_month_of(t["rentals"], t["payments"], t["invoices"])


def payments_by_unrelated_genre_of(payments: DataFrame, invoices: DataFrame, movies: DataFrame) -> DataFrame:
    fact = matched_payment_rows(payments, invoices)
    # A grand total is one row by construction; its values become literals.
    total = aggregate(fact, [], PAYMENT_MEASURES[:2]).first()
    members = movies.where(F.col("genre").isNotNull()).select("genre").distinct()
    return members.select(
        "genre",
        F.lit(total["amount_paid"]).cast(SUM_TYPE).alias("amount_paid"),
        F.lit(total["payments_count"]).cast("bigint").alias("payments_count"),
    )


def payments_by_unrelated_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment totals along the unrelated genre dimension (total repeats)."""
    t = scan_tables(spark, source_dir, ["payments", "invoices", "movies"])
    return payments_by_unrelated_genre_of(t["payments"], t["invoices"], t["movies"])


# ------------------------------------------------------------ materialized


PAYMENT_GRAIN = ["date_key", "subscriber_id", "payment_method_key"]
ORDER_GRAIN = ["date_key", "subscriber_id", "movie_id"]


def payment_summary_of(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    fact = payment_fact_from_sources(payments, invoices)
    return aggregate(fact, PAYMENT_GRAIN, PAYMENT_MEASURES)


def order_summary_of(rentals: DataFrame) -> DataFrame:
    return aggregate(order_fact_rows(rentals), ORDER_GRAIN, ORDER_MEASURES).select(*ORDER_GRAIN, "amount", "orders_count")


def materialize_payment_summary(store: TableStore, payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Write the payment summary at fact grain and return it as stored."""
    return store.replace("payment_summary", payment_summary_of(payments, invoices))


def materialize_order_summary(store: TableStore, rentals: DataFrame) -> DataFrame:
    """Write the order summary at fact grain and return it as stored."""
    return store.replace("order_summary", order_summary_of(rentals))


def payment_summary_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize payment measures at (date, subscriber, method) grain."""
    t = scan_tables(spark, source_dir, ["payments", "invoices"])
    store = TableStore(spark, fresh_folder(spark, "payment_summary"))
    return materialize_payment_summary(store, t["payments"], t["invoices"])


def order_summary_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize order measures at (date, subscriber, movie) grain."""
    t = scan_tables(spark, source_dir, ["rentals"])
    store = TableStore(spark, fresh_folder(spark, "order_summary"))
    return materialize_order_summary(store, t["rentals"])


def payment_measures_by_quarter_from_summary(summary: DataFrame) -> DataFrame:
    """Roll the stored payment summary up to (year, quarter)."""
    return reaggregate(
        summary, [_key_year("date_key").alias("year"), _key_quarter("date_key").alias("quarter")], PAYMENT_MEASURES
    )


def payment_measures_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment measures by year and quarter, answered from the stored summary."""
    summary = payment_summary_materialize(spark, source_dir)
    return payment_measures_by_quarter_from_summary(summary)


# ------------------------------------------------------- result SQL
# Independent statements of what the queries return, for DuckDB over the
# operational tables registered as views under their own names. They join
# row to row and aggregate once, unlike the jobs above.

_ORDERS = "(SELECT DISTINCT * FROM rentals)"

_PAYMENT_FACT = """(
    SELECT p.payment_id, p.invoice_id, i.subscriber_id, p.amount_paid,
           CAST(strftime(p.payment_date, '%Y%m%d') AS INT) AS date_key, d.payment_method_key
    FROM (SELECT DISTINCT * FROM payments) p
    JOIN invoices i ON i.invoice_id = p.invoice_id
    JOIN (SELECT row_number() OVER (ORDER BY method_name) AS payment_method_key, method_name
          FROM (SELECT DISTINCT upper(trim(payment_method, ' ')) AS method_name FROM payments
                WHERE payment_method IS NOT NULL)) d
      ON d.method_name = upper(p.payment_method)
)"""

REVENUE_BY_YEAR_GENRE_SQL = f"""
SELECT CAST(year(o.order_date) AS INT) AS year, m.genre, COUNT(*) AS orders_count,
       CAST(SUM(o.amount) AS DECIMAL(20,2)) AS amount
FROM {_ORDERS} o JOIN movies m ON m.movie_id = o.movie_id
GROUP BY 1, 2
"""

ORDER_MEASURES_BY_MOVIE_SQL = f"""
SELECT m.movie_id, m.title, COUNT(*) AS orders_count, CAST(SUM(o.amount) AS DECIMAL(20,2)) AS amount
FROM {_ORDERS} o JOIN movies m ON m.movie_id = o.movie_id
GROUP BY m.movie_id, m.title
"""

ORDER_MEASURES_BY_SUBSCRIBER_SQL = f"""
SELECT o.subscriber_id, s.email, s.registration_date, COUNT(*) AS orders_count,
       CAST(SUM(o.amount) AS DECIMAL(20,2)) AS amount
FROM {_ORDERS} o LEFT JOIN subscribers s ON s.subscriber_id = o.subscriber_id
GROUP BY o.subscriber_id, s.email, s.registration_date
"""

CALENDAR_ROLLUP_ORDERS_SQL = f"""
WITH d AS (SELECT CAST(order_date AS DATE) AS full_date, amount FROM {_ORDERS} o)
SELECT 'day' AS level, CAST(year(full_date) AS INT) AS year, CAST(quarter(full_date) AS INT) AS quarter,
       CAST(month(full_date) AS INT) AS month, full_date, COUNT(*) AS orders_count,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount FROM d GROUP BY full_date
UNION ALL
SELECT 'month', CAST(year(full_date) AS INT), CAST(quarter(full_date) AS INT), CAST(month(full_date) AS INT),
       NULL, COUNT(*), CAST(SUM(amount) AS DECIMAL(20,2)) FROM d GROUP BY 2, 3, 4
UNION ALL
SELECT 'quarter', CAST(year(full_date) AS INT), CAST(quarter(full_date) AS INT), NULL, NULL, COUNT(*),
       CAST(SUM(amount) AS DECIMAL(20,2)) FROM d GROUP BY 2, 3
UNION ALL
SELECT 'year', CAST(year(full_date) AS INT), NULL, NULL, NULL, COUNT(*),
       CAST(SUM(amount) AS DECIMAL(20,2)) FROM d GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, COUNT(*), CAST(SUM(amount) AS DECIMAL(20,2)) FROM d
"""

UNKNOWN_MEMBER_ORDERS_SQL = f"""
SELECT CASE WHEN m.movie_id IS NULL THEN NULL ELSE m.genre END AS genre, m.movie_id IS NULL AS is_unknown,
       COUNT(*) AS orders_count, CAST(SUM(o.amount) AS DECIMAL(20,2)) AS amount
FROM {_ORDERS} o LEFT JOIN movies m ON m.movie_id = o.movie_id
GROUP BY 1, 2
"""

GENRE_MEMBERS_SQL = """
SELECT genre, CAST(row_number() OVER (ORDER BY genre) AS INT) AS member_order, movie_count
FROM (SELECT genre, COUNT(*) AS movie_count FROM movies WHERE genre IS NOT NULL GROUP BY genre)
"""

CUBE_SLICE_GENRES_SQL = f"""
SELECT m.genre, CAST(year(o.order_date) AS INT) AS year, CAST(month(o.order_date) AS INT) AS month,
       COUNT(*) AS orders_count, CAST(SUM(o.amount) AS DECIMAL(20,2)) AS amount
FROM {_ORDERS} o JOIN movies m ON m.movie_id = o.movie_id
WHERE m.genre IN ('Drama', 'Comedy')
GROUP BY 1, 2, 3
"""

CROSSTAB_GENRE_YEAR_SQL = f"""
SELECT m.genre, CAST(year(o.order_date) AS INT) AS year,
       grouping(m.genre) = 1 AS all_genres, grouping(year(o.order_date)) = 1 AS all_years,
       COUNT(*) AS orders_count, CAST(SUM(o.amount) AS DECIMAL(20,2)) AS amount
FROM {_ORDERS} o JOIN movies m ON m.movie_id = o.movie_id
GROUP BY CUBE (m.genre, year(o.order_date))
"""

PAYMENT_MEASURES_BY_MONTH_SQL = f"""
SELECT CAST(date_key // 10000 AS INT) AS year, CAST(date_key // 100 % 100 AS INT) AS month,
       CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS amount_paid, COUNT(*) AS payments_count,
       MIN(amount_paid) AS min_amount_paid, MAX(amount_paid) AS max_amount_paid
FROM {_PAYMENT_FACT} f GROUP BY 1, 2
"""

PAYMENT_MEASURES_BY_METHOD_SQL = f"""
SELECT f.payment_method_key, d.method_name,
       CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS amount_paid, COUNT(*) AS payments_count,
       MIN(amount_paid) AS min_amount_paid, MAX(amount_paid) AS max_amount_paid
FROM {_PAYMENT_FACT} f
JOIN (SELECT row_number() OVER (ORDER BY method_name) AS payment_method_key, method_name
      FROM (SELECT DISTINCT upper(trim(payment_method, ' ')) AS method_name FROM payments
            WHERE payment_method IS NOT NULL)) d ON d.payment_method_key = f.payment_method_key
GROUP BY 1, 2
"""

PAYMENT_MEASURES_BY_QUARTER_SQL = f"""
SELECT CAST(date_key // 10000 AS INT) AS year, CAST((date_key // 100 % 100 - 1) // 3 + 1 AS INT) AS quarter,
       CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS amount_paid, COUNT(*) AS payments_count,
       MIN(amount_paid) AS min_amount_paid, MAX(amount_paid) AS max_amount_paid
FROM {_PAYMENT_FACT} f GROUP BY 1, 2
"""

ID_SUM_MEASURES_SQL = f"""
SELECT (SELECT CAST(SUM(CAST(payment_id AS DECIMAL(38,0))) AS DECIMAL(38,0)) FROM {_PAYMENT_FACT} f) AS payment_id_sum,
       (SELECT CAST(SUM(CAST(invoice_id AS DECIMAL(38,0))) AS DECIMAL(38,0)) FROM {_PAYMENT_FACT} f) AS invoice_id_sum,
       (SELECT CAST(SUM(CAST(order_id AS DECIMAL(38,0))) AS DECIMAL(38,0)) FROM {_ORDERS} o) AS order_id_sum
"""

DRILL_ACROSS_MONTH_SQL = f"""
WITH o AS (SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
                  COUNT(*) AS orders_count, CAST(SUM(amount) AS DECIMAL(20,2)) AS order_amount
           FROM {_ORDERS} r GROUP BY 1, 2),
     p AS (SELECT CAST(date_key // 10000 AS INT) AS year, CAST(date_key // 100 % 100 AS INT) AS month,
                  COUNT(*) AS payments_count, CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS amount_paid
           FROM {_PAYMENT_FACT} f GROUP BY 1, 2)
SELECT COALESCE(o.year, p.year) AS year, COALESCE(o.month, p.month) AS month,
       o.orders_count, o.order_amount, p.payments_count, p.amount_paid
FROM o FULL OUTER JOIN p ON o.year = p.year AND o.month = p.month
"""

PAYMENTS_BY_UNRELATED_GENRE_SQL = f"""
SELECT g.genre, t.amount_paid, t.payments_count
FROM (SELECT DISTINCT genre FROM movies WHERE genre IS NOT NULL) g,
     (SELECT CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS amount_paid, COUNT(*) AS payments_count
      FROM {_PAYMENT_FACT} f) t
"""

PAYMENT_SUMMARY_SQL = f"""
SELECT date_key, subscriber_id, payment_method_key, CAST(SUM(amount_paid) AS DECIMAL(20,2)) AS amount_paid,
       COUNT(*) AS payments_count, MIN(amount_paid) AS min_amount_paid, MAX(amount_paid) AS max_amount_paid
FROM {_PAYMENT_FACT} f GROUP BY 1, 2, 3
"""

ORDER_SUMMARY_SQL = f"""
SELECT CAST(strftime(order_date, '%Y%m%d') AS INT) AS date_key, subscriber_id, movie_id,
       CAST(SUM(amount) AS DECIMAL(20,2)) AS amount, COUNT(*) AS orders_count
FROM {_ORDERS} o GROUP BY 1, 2, 3
"""
