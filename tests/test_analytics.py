"""Profiling reports, receivables, subscription and rental analytics."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from cablecube.plans import receivables, rentals, reports, subscriptions
from tests.compare import assert_same_rows

CASES = [
    (reports.subscription_coverage, reports.SUBSCRIPTION_COVERAGE_SQL),
    (reports.subscriptions_by_package, reports.SUBSCRIPTIONS_BY_PACKAGE_SQL),
    (reports.invoices_by_year, reports.INVOICES_BY_YEAR_SQL),
    (reports.invoices_by_paid_status, reports.INVOICES_BY_PAID_STATUS_SQL),
    (reports.order_date_range, reports.ORDER_DATE_RANGE_SQL),
    (reports.open_subscription_counts, reports.OPEN_SUBSCRIPTION_COUNTS_SQL),
    (reports.preview_subscribers, reports.PREVIEW_SUBSCRIBERS_SQL),
    (reports.subscription_status_split, reports.SUBSCRIPTION_STATUS_SPLIT_SQL),
    (reports.dense_surrogate_keys, reports.DENSE_SURROGATE_KEYS_SQL),
    (reports.late_rental_arrivals, reports.LATE_RENTAL_ARRIVALS_SQL),
    (receivables.invoice_balances, receivables.INVOICE_BALANCES_SQL),
    (receivables.multiple_payment_invoices, receivables.MULTIPLE_PAYMENT_INVOICES_SQL),
    (receivables.receivables_aging, receivables.RECEIVABLES_AGING_SQL),
    (receivables.payment_method_mix, receivables.PAYMENT_METHOD_MIX_SQL),
    (receivables.late_payment_rate, receivables.LATE_PAYMENT_RATE_SQL),
    (receivables.subscriber_lifetime_value, receivables.SUBSCRIBER_LIFETIME_VALUE_SQL),
    (subscriptions.recurring_revenue_by_package, subscriptions.RECURRING_REVENUE_BY_PACKAGE_SQL),
    (subscriptions.churn_by_month, subscriptions.CHURN_BY_MONTH_SQL),
    (subscriptions.package_ancestry, subscriptions.PACKAGE_ANCESTRY_SQL),
    (subscriptions.package_subtree_subscriptions, subscriptions.PACKAGE_SUBTREE_SUBSCRIPTIONS_SQL),
    (subscriptions.overlapping_subscriptions, subscriptions.OVERLAPPING_SUBSCRIPTIONS_SQL),
    (rentals.rentals_before_registration, rentals.RENTALS_BEFORE_REGISTRATION_SQL),
    (rentals.rental_price_mismatch, rentals.RENTAL_PRICE_MISMATCH_SQL),
    (rentals.top_movies_per_genre_month, rentals.TOP_MOVIES_PER_GENRE_MONTH_SQL),
    (rentals.cohort_retention, rentals.COHORT_RETENTION_SQL),
    (rentals.unbilled_usage, rentals.UNBILLED_USAGE_SQL),
    (receivables.collections_by_month, receivables.COLLECTIONS_BY_MONTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def _duck(source_dir, sql):
    con = duckdb.connect()
    for t in ("rentals", "invoices"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_distinct_renters_within_five_percent(spark, sf001):
    exact = dict(_duck(sf001, "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT subscriber_id) FROM rentals GROUP BY 1"))
    got = {r.month: r.renters_estimate for r in rentals.approx_distinct_renters_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_are_values_within_rank_tolerance(spark, sf001):
    totals = {}
    for month, amount in _duck(sf001, "SELECT invoice_date, total_amount FROM invoices"):
        totals.setdefault(month, []).append(float(amount))
    for row in rentals.approx_invoice_total_quantiles(spark, sf001).collect():
        values = sorted(totals[row.invoice_month])
        n = len(values)
        assert row.invoice_count == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_movies_threshold(spark, sf001):
    rows = _duck(sf001, "SELECT movie_id, count(*) FROM (SELECT DISTINCT * FROM rentals) GROUP BY 1")
    n = sum(c for _, c in rows)
    got = {r.movie_id: r.orders_estimate for r in rentals.approx_top_movies(spark, sf001).collect()}
    for movie, count in rows:
        if count >= 0.001 * n:
            assert abs(got[movie] - count) <= 0.01 * count
        if count < 0.0009 * n:
            assert movie not in got


def test_clustered_write_round_trip_and_filters(spark, sf001):
    from cablecube.sources.tables import scan_table

    out = rentals.rentals_clustered_write(spark, sf001)
    src = scan_table(spark, sf001, "rentals").dropDuplicates(["order_id"]).withColumn("order_month", F.trunc(F.to_date("order_date"), "month"))
    assert out.count() == src.count() and out.exceptAll(src.select(*out.columns)).count() == 0
    month = dt.date(2023, 3, 1)
    assert out.where(F.col("order_month") == month).count() == src.where(F.col("order_month") == month).count()
    assert out.where(F.col("subscriber_id") == 1).count() == src.where(F.col("subscriber_id") == 1).count()
    plan = out.where(F.col("order_month") == month)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "order_month" in plan
    files = out.where(F.col("subscriber_id") == 1).select(F.input_file_name()).distinct().count()
    assert files > 1


def test_overlap_pairs_edge_cases(spark):
    subs = spark.createDataFrame(
        [(1, 7, 1, dt.date(2024, 1, 1), None, True), (2, 7, 1, dt.date(2024, 5, 1), dt.date(2024, 6, 1), True),
         (3, 7, 1, dt.date(2024, 6, 1), dt.date(2024, 6, 30), False), (4, 7, 1, dt.date(2024, 9, 1), dt.date(2024, 8, 1), True),
         (5, 8, 1, dt.date(2024, 1, 1), dt.date(2024, 1, 31), True), (6, 8, 1, dt.date(2024, 2, 1), None, True)],
        "subscription_id long, subscriber_id long, group_id long, start_date date, end_date date, is_active boolean",
    )
    got = {(r.subscription_id_a, r.subscription_id_b): (r.overlap_start, r.overlap_end) for r in subscriptions.overlapping_pairs_of(subs).collect()}
    assert got == {
        (1, 2): (dt.date(2024, 5, 1), dt.date(2024, 6, 1)),
        (1, 3): (dt.date(2024, 6, 1), dt.date(2024, 6, 30)),
        (2, 3): (dt.date(2024, 6, 1), dt.date(2024, 6, 1)),
    }


def test_ancestry_stops_at_missing_parent_and_handles_cycles(spark):
    groups = spark.createDataFrame(
        [(1, "A", Decimal("1.00"), None), (2, "B", Decimal("1.00"), 1), (3, "C", Decimal("1.00"), 99),
         (4, "D", Decimal("1.00"), 5), (5, "E", Decimal("1.00"), 4)],
        "group_id long, group_name string, monthly_price decimal(10,2), parent_group_id long",
    )
    got = {(r.group_id, r.ancestor_group_id): r.depth for r in subscriptions.package_ancestry_of(groups).collect()}
    assert got == {(1, 1): 0, (2, 2): 0, (2, 1): 1, (3, 3): 0, (4, 4): 0, (4, 5): 1, (5, 5): 0, (5, 4): 1}


def test_late_arrivals_do_not_depend_on_range_count(spark, sf001):
    from cablecube.sources.tables import scan_table

    r = scan_table(spark, sf001, "rentals")
    a = reports.late_arrivals_of(r, num_ranges=3)
    b = reports.late_arrivals_of(r, num_ranges=11)
    assert a.count() > 0 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dense_keys_do_not_depend_on_partitioning(spark, sf001):
    from cablecube.operators.keys import assign_dense_keys
    from cablecube.sources.tables import scan_table

    r = scan_table(spark, sf001, "rentals").dropDuplicates(["order_id"]).select("order_id", "order_date")
    a = assign_dense_keys(r, ["order_date", "order_id"], "k", 100, num_partitions=2)
    b = assign_dense_keys(r.repartition(7), ["order_date", "order_id"], "k", 100, num_partitions=13)
    assert a.exceptAll(b).count() == 0
    stats = a.agg(F.min("k"), F.max("k"), F.count("k")).first()
    assert stats[0] == 101 and stats[1] == 100 + stats[2]
