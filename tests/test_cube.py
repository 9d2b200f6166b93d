"""Cube queries against independent DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cablecube.plans import cube
from tests.compare import assert_same_rows

CASES = [
    (cube.revenue_by_year_genre, cube.REVENUE_BY_YEAR_GENRE_SQL),
    (cube.order_measures_by_movie, cube.ORDER_MEASURES_BY_MOVIE_SQL),
    (cube.order_measures_by_subscriber, cube.ORDER_MEASURES_BY_SUBSCRIBER_SQL),
    (cube.calendar_rollup_orders, cube.CALENDAR_ROLLUP_ORDERS_SQL),
    (cube.unknown_member_orders, cube.UNKNOWN_MEMBER_ORDERS_SQL),
    (cube.genre_members, cube.GENRE_MEMBERS_SQL),
    (cube.cube_slice_genres, cube.CUBE_SLICE_GENRES_SQL),
    (cube.crosstab_genre_year, cube.CROSSTAB_GENRE_YEAR_SQL),
    (cube.payment_measures_by_month, cube.PAYMENT_MEASURES_BY_MONTH_SQL),
    (cube.payment_measures_by_method, cube.PAYMENT_MEASURES_BY_METHOD_SQL),
    (cube.payment_measures_by_quarter, cube.PAYMENT_MEASURES_BY_QUARTER_SQL),
    (cube.id_sum_measures, cube.ID_SUM_MEASURES_SQL),
    (cube.drill_across_month, cube.DRILL_ACROSS_MONTH_SQL),
    (cube.payments_by_unrelated_genre, cube.PAYMENTS_BY_UNRELATED_GENRE_SQL),
    (cube.payment_summary_materialize, cube.PAYMENT_SUMMARY_SQL),
    (cube.order_summary_materialize, cube.ORDER_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _cubes(spark, source_dir):
    from cablecube.sources.tables import scan_tables

    t = scan_tables(spark, source_dir, ["rentals", "movies", "subscribers", "payments", "invoices"])
    return cube.order_cube(t["rentals"], t["movies"], t["subscribers"]), cube.payment_cube(t["payments"], t["invoices"], t["subscribers"])


def test_generic_query_equals_dedicated_queries(spark, sf001):
    from tests.compare import rows_of

    orders, payments = _cubes(spark, sf001)
    assert rows_of(orders.query(by=["year", "genre"]).select("year", "genre", "orders_count", "amount")) == rows_of(
        cube.revenue_by_year_genre(spark, sf001)
    )
    sliced = orders.query(by=["genre", "year", "month"], where={"genre": ["Drama", "Comedy"]})
    assert rows_of(sliced.select("genre", "year", "month", "orders_count", "amount")) == rows_of(cube.cube_slice_genres(spark, sf001))
    assert rows_of(payments.query(by=["year", "month"])) == rows_of(cube.payment_measures_by_month(spark, sf001))
    unknown = orders.query(by=["genre"], unknown=True).select("genre", F.col("unknown_movie").alias("is_unknown"), "orders_count", "amount")
    assert rows_of(unknown) == rows_of(cube.unknown_member_orders(spark, sf001))


def test_generic_rollup_subtotals_add_up(spark, sf001):
    orders, _ = _cubes(spark, sf001)
    rolled = orders.query(by=["year", "quarter"], measures=["orders_count"], totals="rollup").collect()
    grand = [r.orders_count for r in rolled if r.grouping_year]
    years = [r.orders_count for r in rolled if not r.grouping_year and r.grouping_quarter]
    quarters = [r.orders_count for r in rolled if not r.grouping_quarter]
    assert len(grand) == 1 and grand[0] == sum(years) == sum(quarters)


def test_duplicate_dimension_rows_do_not_multiply_facts(spark):
    import datetime as dt
    from decimal import Decimal

    rentals = spark.createDataFrame(
        [(1, 1, 7, dt.datetime(2024, 1, 1), Decimal("10.00")), (2, 1, None, dt.datetime(2024, 1, 2), Decimal("5.00")),
         (3, 1, 99, dt.datetime(2024, 1, 3), Decimal("1.00"))],
        "order_id long, subscriber_id long, movie_id long, order_date timestamp_ntz, amount decimal(10,2)",
    )
    movies = spark.createDataFrame(
        [(7, "A", "Drama", 2000, Decimal("10.00")), (7, "A", "Drama", 2000, Decimal("10.00"))],
        "movie_id long, title string, genre string, release_year int, rental_price decimal(10,2)",
    )
    subs = spark.createDataFrame([], "subscriber_id long, email string, full_name string, registration_date date")
    out = {(r.genre, r.unknown_movie): (r.orders_count, r.amount) for r in cube.order_cube(rentals, movies, subs).query(by=["genre"], unknown=True).collect()}
    assert out == {("Drama", False): (1, Decimal("10.00")), (None, True): (2, Decimal("6.00"))}


def test_generic_query_by_member_key(spark, sf001):
    from tests.compare import rows_of

    orders, _ = _cubes(spark, sf001)
    got = orders.query(by=["movie_id", "title"]).select("movie_id", "title", "orders_count", "amount")
    assert rows_of(got) == rows_of(cube.order_measures_by_movie(spark, sf001))


def test_drill_across_cubes_equals_dedicated_query(spark, sf001):
    from tests.compare import rows_of

    orders, payments = _cubes(spark, sf001)
    got = cube.drill_across_cubes(orders, payments, ["year", "month"]).select(
        "year", "month", "orders_count", "order_amount", "payments_count", "amount_paid"
    )
    assert rows_of(got) == rows_of(cube.drill_across_month(spark, sf001))


def test_month_with_orders_but_no_payments_keeps_null_measures(spark):
    import datetime as dt
    from decimal import Decimal

    rentals = spark.createDataFrame(
        [(1, 1, 7, dt.datetime(2024, 1, 5), Decimal("10.00")), (2, 1, 7, dt.datetime(2024, 2, 5), Decimal("4.00"))],
        "order_id long, subscriber_id long, movie_id long, order_date timestamp_ntz, amount decimal(10,2)",
    )
    payments = spark.createDataFrame(
        [(1, 10, dt.datetime(2024, 2, 9), Decimal("3.00"), "Card")],
        "payment_id long, invoice_id long, payment_date timestamp_ntz, amount_paid decimal(10,2), payment_method string",
    )
    invoices = spark.createDataFrame([(10, 1)], "invoice_id long, subscriber_id long")
    out = {(r.year, r.month): r for r in cube.drill_across_month_of(rentals, payments, invoices).collect()}
    assert out[(2024, 1)].payments_count is None and out[(2024, 1)].amount_paid is None
    assert out[(2024, 2)].orders_count == 1 and out[(2024, 2)].payments_count == 1
