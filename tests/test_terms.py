"""What subscribers held at a day, their accounts by month, and audits of stored invoices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from cablecube.plans import accounts, terms
from cablecube.sources.store import TableStore
from tests.compare import assert_same_rows

DAY = dt.date.fromisoformat


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(terms.package_at_rental, terms.PACKAGE_AT_RENTAL_SQL), (terms.channel_reach, terms.CHANNEL_REACH_SQL), (accounts.account_months, accounts.ACCOUNT_MONTHS_SQL)],
)
def test_statements_in_sql(spark, data_dir, folder, job, sql):
    assert_same_rows(job(spark, f"{data_dir}/{folder}"), f"{data_dir}/{folder}", sql)


def test_an_ended_term_hides_no_earlier_one(spark):
    subscriptions = spark.createDataFrame(
        [
            (1, 7, 10, DAY("2024-01-10"), None),
            (2, 7, 20, DAY("2024-03-05"), DAY("2024-03-20")),
            (3, 7, 30, DAY("2024-03-05"), DAY("2024-03-06")),
            (4, 7, 40, DAY("2024-05-01"), DAY("2024-04-01")),  # ends before it begins
        ],
        "subscription_id long, subscriber_id long, group_id long, start_date date, end_date date",
    )
    days = ["2024-01-09", "2024-01-10", "2024-02-15", "2024-03-05", "2024-03-07", "2024-03-20", "2024-03-21", "2024-05-01"]
    rentals = spark.createDataFrame([(i, 7, 1, dt.datetime.fromisoformat(f"{d}T23:59:59"), Decimal(1)) for i, d in enumerate(days)], "order_id long, subscriber_id long, movie_id long, order_date timestamp_ntz, amount decimal(10,2)")
    found = {r.order_id: r.subscription_id for r in terms.package_at_rental_of(rentals, subscriptions).collect()}
    assert [found[i] for i in range(len(days))] == [None, 1, 1, 3, 2, 2, 1, 1]


def cheapest_cuts(values):
    """Every way to cut the series, by cost, then fewer and earlier cuts."""
    n = len(values)
    fine = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    ways = [cuts for k in range(n) for cuts in combinations(range(1, n), k)]
    cost = lambda cuts: sum(np.var(values[a:b]) * (b - a) for a, b in zip((0, *cuts), (*cuts, n))) + fine * len(cuts)
    return list(min(ways, key=lambda cuts: (round(cost(cuts), 6), len(cuts), cuts)))


def test_breaks_equal_brute_force():
    draw = np.random.default_rng(4)
    for _ in range(60):
        values = np.repeat(draw.integers(0, 50, 3), draw.integers(1, 5, 3)) + draw.integers(0, 6, 1)[0] * draw.integers(0, 3)
        values = (values + draw.integers(0, 4, len(values))).astype(float)
        assert terms.level_breaks(values) == cheapest_cuts(values), values


def test_breaks_follow_levels_alone():
    flat, noise = np.full(40, 17.25), np.random.default_rng(1).normal(0, 3, 40)
    assert terms.level_breaks(flat) == [] and terms.level_breaks(np.array([3.0])) == []
    step = np.where(np.arange(40) < 25, 100, 160) + noise
    assert terms.level_breaks(step) == terms.level_breaks(step * 1e6) == terms.level_breaks(step / 1e6) == [25]


def test_breaks_of_package_revenue(spark):
    # Package 1 doubles its revenue in May; package 2 has none in two months.
    month = lambda i: dt.datetime(2024, i + 1, 3)
    amounts = {1: [10, 11, 10, 11, 30, 31, 30, 31], 2: [5, 0, 5, 5, 0, 5, 5, 5]}
    rows = [(g * 100 + i, g, 1, month(i), Decimal(a)) for g, series in amounts.items() for i, a in enumerate(series) if a]
    rentals = spark.createDataFrame(rows, "order_id long, subscriber_id long, movie_id long, order_date timestamp_ntz, amount decimal(10,2)")
    subscriptions = spark.createDataFrame([(g, g, g, DAY("2023-01-01"), None) for g in amounts], "subscription_id long, subscriber_id long, group_id long, start_date date, end_date date")
    assert [tuple(r) for r in terms.revenue_breaks_of(rentals, subscriptions).collect()] == [(1, DAY("2024-05-01"), 10.5, 30.5)]


def test_account_sources_can_be_replaced(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path / "accounts"))
    everything = accounts.account_months(spark, sf0001, store=store).count()
    none = accounts.ACCOUNT_SOURCES["rentals"] + " WHERE amount < 0"
    again = accounts.account_months(spark, sf0001, queries={"rentals": none}, store=store)
    assert again.where("rentals_count > 0").isEmpty() and again.count() <= everything
    assert store.read("account_months").count() == again.count()  # replaced, not appended


def test_audit_names_each_difference(spark):
    schema = "invoice_id long, subscriber_id long, invoice_date date, total_amount decimal(20,2)"
    row = lambda i, who, month, amount: (i, who, DAY(f"2024-{month:02}-01"), Decimal(amount))
    stored = [row(1, 1, 2, 100), row(2, 2, 2, 100), row(3, 2, 2, 5), row(4, 3, 3, 70), row(5, 4, 3, 50)]
    expected = [row(1, 1, 2, 100), row(2, 2, 2, 105), row(4, 3, 3, 60), row(6, 5, 3, 40), row(7, 1, 1, 100), row(8, 1, 4, 100)]
    found = accounts.billing_audit_of(spark.createDataFrame(stored, schema), spark.createDataFrame(expected, schema)).collect()
    assert {r.subscriber_id: (r.finding, r.difference) for r in found} == {
        2: ("count", Decimal(0)),
        3: ("amount", Decimal(10)),
        4: ("unexpected", Decimal(50)),
        5: ("missing", Decimal(-40)),
    }


def test_audit_differences_add_up(spark, sf001):
    found = accounts.billing_audit(spark, sf001).selectExpr("sum(difference)", "sum(stored_amount - expected_amount)").first()
    assert found[0] == found[1]
