"""Statements, cash, revenue movements, cube members, profiles and drift."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cablecube.plans import inventory, receivables, subscriptions, warehouse
from cablecube.plans.quality import insert_unseen
from cablecube.sources.schemas import OPERATIONAL_SCHEMAS
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables
from tests.compare import assert_same_rows

CASES = [
    (receivables.account_statement, receivables.ACCOUNT_STATEMENT_SQL),
    (receivables.cash_application, receivables.CASH_APPLICATION_SQL),
    (subscriptions.recurring_revenue_movements, subscriptions.RECURRING_REVENUE_MOVEMENTS_SQL),
    (inventory.warehouse_drift, inventory.WAREHOUSE_DRIFT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_result_equals_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source), source, sql)


def test_credit_fills_the_earliest_due_invoice(spark):
    day = lambda m: dt.date(2024, m, 1)
    invoices = spark.createDataFrame(
        [(1, 7, day(1), Decimal("10"), day(3), False), (2, 7, day(1), Decimal("10"), day(2), False), (3, 7, day(1), Decimal("-4"), day(1), False), (4, 8, day(1), Decimal("5"), day(1), False)],
        OPERATIONAL_SCHEMAS["invoices"],
    )
    paid = lambda i, invoice, amount: (i, invoice, dt.datetime(2024, 5, 1), Decimal(amount), "Card")
    payments = spark.createDataFrame([paid(1, 1, "3"), paid(2, 4, "30"), paid(2, 4, "30"), paid(3, 99, "1"), paid(4, 1, "0")], OPERATIONAL_SCHEMAS["payments"])
    store = TableStore(spark, fresh_folder(spark, "test-cash"))
    got = {r.invoice_id: (r.own_paid, r.credit_applied, r.open_balance) for r in receivables.apply_cash(store, invoices, payments).collect()}
    assert got == {1: (3, 0, 7), 2: (0, 4, 6), 3: (0, 0, 0), 4: (5, 0, 0)}
    assert {r.payment_id: r.reason for r in store.read("quarantine_payments").collect()} == {3: "invoice missing", 4: "amount not positive"}
    assert [tuple(r) for r in store.read("unused_credit").collect()] == [(8, 25)]


def test_members_are_numbered_by_key(spark, sf0001):
    by_attribute = {}
    for r in inventory.cube_members_by_key(spark, sf0001).collect():
        by_attribute.setdefault((r.dimension, r.attribute), []).append(r)
    assert len(by_attribute) >= 17  # all but attributes without any value
    text = {("dim_movie", "genre"), ("dim_date", "full_date"), ("dim_subscribers", "registration_date")}
    for attribute, members in by_attribute.items():
        members.sort(key=lambda r: r.member_order)
        assert [r.member_order for r in members] == list(range(1, len(members) + 1))
        keys = [r.member_key.encode() if attribute in text else Decimal(r.member_key) for r in members]
        assert keys == sorted(set(keys)), attribute
    quarter = by_attribute["dim_date", "quarter"][1]
    assert (quarter.member_key, quarter.label) == ("201502", "2")


def test_profile_reads_the_warehouse_by_name(spark, sf0001):
    profile = {(r.table_name, r.column_name): r for r in inventory.warehouse_column_profile(spark, sf0001).collect()}
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_build(spark, sf0001).collect()}
    assert all(r.row_count == counts[r.table_name] for r in profile.values()) and {t for t, _ in profile} == set(counts)
    weekend = profile["dim_date", "is_weekend"]
    assert (weekend.data_type, weekend.distinct_count, weekend.min_value, weekend.max_value) == ("boolean", 2, "false", "true")
    assert profile["fact_orders", "order_id"].distinct_count == counts["fact_orders"]


def test_profile_counts_columns_one_by_one(spark, capsys):
    rows = spark.createDataFrame([(1, "b", True), (1, None, None), (3, "a", None), (None, "b", None)], "id bigint, name string, flag boolean")
    profile = inventory.column_profile("t", rows)
    assert [tuple(r)[1:] for r in profile.orderBy("position").collect()] == [
        ("id", 1, "bigint", 4, 1, 2, "1", "3"),
        ("name", 2, "string", 4, 1, 2, "a", "b"),
        ("flag", 3, "boolean", 4, 3, 1, "true", "true"),
    ]
    assert [tuple(r)[4:] for r in inventory.column_profile("t", rows.limit(0)).collect()] == [(0, 0, 0, None, None)] * 3
    # Distinct values of several columns in one aggregate would repeat every row for each column.
    capsys.readouterr()
    profile.explain()
    assert "Expand" not in capsys.readouterr().out


def test_taken_names_are_refused(spark):
    store = TableStore(spark, fresh_folder(spark, "test-insert"))
    rows = lambda *r: spark.createDataFrame([(i, name, Decimal("1"), None) for i, name in r], OPERATIONAL_SCHEMAS["channel_groups"])
    store.replace("channel_groups", rows((5, "Basic"), (6, "basic ")))
    batch = rows((1, " BASIC\u0085"), (2, "Gold"), (3, "gold"), (4, None), (7, None))
    report = lambda: {r.row_id: r.holder_id for r in insert_unseen(store, "channel_groups", batch).collect()}
    assert report() == {1: 5, 2: None, 3: 2, 4: None, 7: None}
    assert report() == {1: 5, 2: 2, 3: 2, 4: 4, 7: 7}
    assert store.read("channel_groups").count() == 5
    assert {r.failed_column for r in store.read("refused_channel_groups").collect()} == {"group_name"}


def test_processed_cube_equals_plain_sums(spark, sf0001, tmp_path):
    names = ["subscribers", "warehouse_subscribers", "movies", "rentals", "payments", "invoices"]
    t, store = scan_tables(spark, sf0001, names), TableStore(spark, str(tmp_path / "cube"))
    dimensions = inventory.cube_dimensions(store, t)
    orders, payments = warehouse.load_fact_orders(store, t["rentals"]), warehouse.load_fact_payments(store, t["payments"], t["invoices"])
    # Without some of its rows, each dimension has an Unknown member.
    dimensions = {n: d.where(f"{inventory.ROW_ATTRIBUTES[n][0]} % 7 != 3") for n, d in dimensions.items()}
    facts = {"orders": (orders.toPandas(), "amount"), "payments": (payments.toPandas(), "amount_paid")}
    wanted = {}
    for group, related in inventory.RELATIONS.items():
        fact, amount = facts[group]
        for name, (fact_key, row_key) in related.items():
            rows = {}
            members = dimensions[name].select(row_key, F.array(*inventory.attribute_members(name)).alias("m")).orderBy(inventory.ROW_ATTRIBUTES[name][0]).collect()
            for r in members:
                rows.setdefault(r[0], [(m.attribute, m.member_key, False) for m in r.m])
            unknown = [(a, None, True) for a in inventory.attribute_names(name)]
            for key, value in zip(fact[fact_key], fact[amount]):
                for member in rows.get(key, unknown):
                    wanted.setdefault((group, name, *member), []).append(value)
    found = inventory.process_cube(orders, payments, dimensions).collect()
    assert {tuple(r[:5]): tuple(r[5:]) for r in found} == {k: (len(v), sum(v), min(v), max(v)) for k, v in wanted.items()}
    assert len(found) == len(wanted) and {r.attribute for r in found if r.is_unknown} >= {"movie_key", "subscriber_key", "registration_date_key"}
