"""Warehouse loads: result SQL, re-runs, resumption and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cablecube.plans import warehouse as wh
from cablecube.sources.schemas import WAREHOUSE_SCHEMAS
from cablecube.sources.store import TableStore, fresh_folder
from tests.compare import assert_same_rows, rows_of

CASES = [
    (wh.dim_subscribers_load, wh.DIM_SUBSCRIBERS_SQL),
    (wh.dim_channel_group_upsert, wh.DIM_CHANNEL_GROUP_SQL),
    (wh.dim_movie_load, wh.DIM_MOVIE_SQL),
    (wh.dim_payment_method_load, wh.DIM_PAYMENT_METHOD_SQL),
    (wh.dim_channel_load, wh.DIM_CHANNEL_SQL),
    (wh.fact_orders_load, wh.FACT_ORDERS_SQL),
    (wh.fact_subscriptions_load, wh.FACT_SUBSCRIPTIONS_SQL),
    (wh.fact_invoices_reload, wh.FACT_INVOICES_SQL),
    (wh.fact_payments_load, wh.FACT_PAYMENTS_SQL),
    (wh.warehouse_build, wh.WAREHOUSE_BUILD_SQL),
    (wh.check_dimension_keys, wh.CHECK_DIMENSION_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_second_build_and_resume_change_nothing(spark, sf0001):
    root = fresh_folder(spark, "test-build")
    first = wh.build_warehouse(spark, sf0001, root, run_tag="a")
    counts = rows_of(wh.warehouse_row_counts(first))
    snapshot = {t: rows_of(first.read(t)) for t in wh.WAREHOUSE_TABLES}
    # Same tag: every step is already committed and is skipped.
    wh.build_warehouse(spark, sf0001, root, run_tag="a")
    # New tag: every load runs again against the stored tables.
    second = wh.build_warehouse(spark, sf0001, root, run_tag="b")
    assert rows_of(wh.warehouse_row_counts(second)) == counts
    for t in wh.WAREHOUSE_TABLES:
        assert rows_of(second.read(t)) == snapshot[t], t


def test_calendar_row(spark):
    row = wh.dim_date_rows(spark, "2024-01-07", "2024-01-07").first()
    assert row.date_key == 20240107 and row.quarter == 1 and row.day_of_week == 7
    assert row.month_name == "January" and row.day_name == "Sunday" and row.is_weekend


def test_type0_keeps_old_row_and_keys_new_after_max(spark):
    existing = spark.createDataFrame(
        [(7, 1, "Old Name", "a@x", "Old street", dt.date(2020, 1, 1), None, True)], WAREHOUSE_SCHEMAS["dim_subscribers"]
    )
    subs = spark.createDataFrame(
        [(1, "New Name", "a@x", "New street", dt.date(2020, 1, 1), True), (2, "B", "b@x", None, dt.date(2021, 1, 1), False)],
        "subscriber_id long, full_name string, email string, address string, registration_date date, is_active boolean",
    )
    store = TableStore(spark, fresh_folder(spark, "test-type0"))
    out = {r.subscriber_id: r for r in wh.load_dim_subscribers(store, subs, existing).collect()}
    assert out[1].full_name == "Old Name" and out[1].subscriber_key == 7
    assert out[2].subscriber_key == 8 and out[2].registration_date_key is None


def test_type1_overwrites_with_null_and_keeps_missing_group(spark):
    existing = spark.createDataFrame(
        [(1, 1, "Basic", Decimal("100.00"), None), (2, 2, "Light", Decimal("150.00"), 1), (3, 9, "Gone", Decimal("1.00"), None)],
        WAREHOUSE_SCHEMAS["dim_channel_group"],
    )
    groups = spark.createDataFrame(
        [(1, "Basic", Decimal("100.00"), None), (2, "Light", Decimal("160.00"), None), (5, "New", Decimal("5.00"), 1)],
        "group_id long, group_name string, monthly_price decimal(10,2), parent_group_id long",
    )
    out = {r.group_id: r for r in wh.dim_channel_group_rows(groups, existing).collect()}
    assert out[2].parent_group_id is None and out[2].monthly_price == Decimal("160.00") and out[2].group_key == 2
    assert out[9].group_name == "Gone" and out[5].group_key == 4


def test_methods_fold_and_padded_lookup_is_rejected(spark):
    pays = spark.createDataFrame(
        [(1, 10, dt.datetime(2024, 1, 2), Decimal("5.00"), "Card"), (2, 10, dt.datetime(2024, 1, 2), Decimal("5.00"), "card"),
         (3, 10, dt.datetime(2024, 1, 2), Decimal("5.00"), " Card "), (3, 10, dt.datetime(2024, 1, 2), Decimal("5.00"), " Card ")],
        "payment_id long, invoice_id long, payment_date timestamp_ntz, amount_paid decimal(10,2), payment_method string",
    )
    invoices = spark.createDataFrame([(10, 77)], "invoice_id long, subscriber_id long")
    methods = wh.dim_payment_method_rows(pays, None)
    assert [r.method_name for r in methods.collect()] == ["CARD"]
    fact, rejects = wh.fact_payments_rows(pays, invoices, methods)
    assert sorted(r.payment_id for r in fact.collect()) == [1, 2]
    assert [r.payment_id for r in rejects.collect()] == [3]
    trimmed, none = wh.fact_payments_rows(pays, invoices, methods, trim=True)
    assert trimmed.count() == 3 and none.count() == 0


def test_movie_reload_skips_and_append_mode_doubles(spark):
    movies = spark.createDataFrame(
        [(1, "A", "Drama", 2000, Decimal("40.00")), (2, "A", "x" * 51, 2000, Decimal("40.00"))],
        "movie_id long, title string, genre string, release_year int, rental_price decimal(10,2)",
    )
    store = TableStore(spark, fresh_folder(spark, "test-movies"))
    assert wh.load_dim_movie(store, movies).count() == 1
    assert wh.load_dim_movie(store, movies).count() == 1
    assert wh.load_dim_movie(store, movies, mode="append").count() == 2
    assert [r.failing_column for r in store.read("dim_movie_rejects").collect()] == ["genre"]


def test_subscription_fact_keeps_active_only(spark):
    subs = spark.createDataFrame(
        [(1, 1, 1, dt.date(2024, 1, 1), None, True), (2, 1, 1, dt.date(2024, 1, 1), dt.date(2024, 6, 1), True),
         (3, 1, 1, dt.date(2024, 1, 1), None, False)],
        "subscription_id long, subscriber_id long, group_id long, start_date date, end_date date, is_active boolean",
    )
    empty = spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_subscriptions"])
    out = {r.subscription_id: r for r in wh.fact_subscriptions_rows(subs, empty).collect()}
    assert set(out) == {1, 2} and out[1].end_date_key is None and out[2].end_date_key == 20240601


def test_merge_replaces_matched_and_inserts_new(spark):
    store = TableStore(spark, fresh_folder(spark, "test-merge"))
    schema = WAREHOUSE_SCHEMAS["fact_orders"]
    store.replace("fact_orders", spark.createDataFrame([(1, 20240101, 1, 1, Decimal("1.00")), (2, 20240101, 1, 1, Decimal("2.00"))], schema))
    batch = spark.createDataFrame([(2, 20240102, 1, 1, Decimal("9.00")), (3, 20240103, 1, 1, Decimal("3.00")), (3, 20240103, 1, 1, Decimal("3.00"))], schema)
    out = {r.order_id: r.amount for r in wh.merge_orders(store, batch).collect()}
    assert out == {1: Decimal("1.00"), 2: Decimal("9.00"), 3: Decimal("3.00")}
    again = {r.order_id: r.amount for r in wh.merge_orders(store, batch).collect()}
    assert again == out


def test_null_and_absent_fact_keys_are_reported(spark):
    from decimal import Decimal

    orders = spark.createDataFrame(
        [(1, 20240101, 1, None, Decimal("1.00")), (2, 20240101, 1, 99, Decimal("1.00")), (3, 20240101, 1, 7, Decimal("1.00"))],
        WAREHOUSE_SCHEMAS["fact_orders"],
    )
    pays = spark.createDataFrame([], WAREHOUSE_SCHEMAS["fact_payments"])
    dims = {
        "dim_date": wh.dim_date_rows(spark, "2024-01-01", "2024-01-31"),
        "dim_subscribers": spark.createDataFrame([(1, 1, None, None, None, None, None, None)], WAREHOUSE_SCHEMAS["dim_subscribers"]),
        "dim_movie": spark.createDataFrame([(1, 7, "A", None, None, None), (2, 7, "A", None, None, None)], WAREHOUSE_SCHEMAS["dim_movie"]),
        "dim_payment_method": spark.createDataFrame([], WAREHOUSE_SCHEMAS["dim_payment_method"]),
    }
    got = {(r.relation, r.rule, r.key_value): r.row_count for r in wh.dimension_key_violations({"fact_orders": orders, "fact_payments": pays}, dims).collect()}
    assert got == {
        ("fact_orders.movie_id", "null", None): 1,
        ("fact_orders.movie_id", "missing", 99): 1,
        ("fact_orders.movie_id", "duplicate", 7): 2,
    }
