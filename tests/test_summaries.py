"""Stored summaries answer as the fact does, from fewer rows."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest
from pyspark.sql import functions as F

from cablecube.plans import summaries
from cablecube.plans.facts import order_fact_rows
from cablecube.sources.store import TableStore
from cablecube.sources.tables import scan_tables

GROUPINGS = list(product(summaries.DATE_LEVELS, summaries.SUBSCRIBER_LEVELS, summaries.MOVIE_LEVELS))


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    t = scan_tables(spark, sf0001, ["rentals", "movies"])
    store = TableStore(spark, str(tmp_path_factory.mktemp("summaries")))
    return store, summaries.store_summaries(store, t["rentals"], t["movies"]), t


def test_answers_equal_the_fact(stored):
    store, chosen, t = stored
    rows = {g: n for g, n, _ in chosen}
    fact = order_fact_rows(t["rentals"]).withColumn("period", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")).join(t["movies"].select("movie_id", "genre"), "movie_id", "left").persist()
    for asked in GROUPINGS:
        answer = summaries.answer_from_summaries(store, rows, asked)
        direct = fact.groupBy(*summaries._columns(asked)).agg(F.count(F.lit(1)).alias("orders_count"), F.sum("amount").cast("decimal(20,2)").alias("amount"))
        assert sorted(map(str, answer.collect())) == sorted(map(str, direct.select(answer.columns).collect())), asked
    fact.unpersist()


def test_rows_of_each_grouping(stored):
    store, chosen, _ = stored
    finest = store.read(summaries._name(summaries.FINEST))
    counted = summaries.summary_rows(finest)
    assert counted == {g: finest.select(F.lit(1), *summaries._columns(g)).distinct().count() for g in GROUPINGS}
    for grouping, rows, _ in chosen:
        assert store.read(summaries._name(grouping)).count() == rows == counted[grouping]
    read = lambda kept: sum(kept[summaries.smallest_fit(kept, q)] for q in GROUPINGS)
    every = {g: n for g, n, _ in chosen}
    without = read({summaries.FINEST: every[summaries.FINEST]})
    assert without - read(every) == sum(saving for _, _, saving in chosen)


def test_choice_stops_when_nothing_saves():
    rows = {g: 10 for g in GROUPINGS}
    assert summaries.choose_summaries(rows) == [(summaries.FINEST, 0)]
    rows[("all", "all", "all")] = 1
    assert summaries.choose_summaries(rows) == [(summaries.FINEST, 0), (("all", "all", "all"), 9)]


def test_no_orders(spark, stored, tmp_path):
    _, _, t = stored
    chosen = summaries.store_summaries(TableStore(spark, str(tmp_path / "none")), t["rentals"].limit(0), t["movies"])
    assert chosen == [(summaries.FINEST, 0, 0)]


def test_rows_over_years_and_without_a_date(spark):
    """Periods of one combination fall in any months of several years, or have no date."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(days=n) for n in range(0, 800, 13)] + [dt.date(2024, 2, 29), dt.date(2024, 12, 31), None]
    finest = spark.createDataFrame([(d, n % 3 or None, n % 5, "ab"[n % 5 % 2]) for d in days for n in range(7)], "period date, subscriber_id bigint, movie_id bigint, genre string").distinct()
    wanted = {g: finest.select(F.lit(1), *summaries._columns(g)).distinct().count() for g in GROUPINGS}
    assert summaries.summary_rows(finest) == wanted
