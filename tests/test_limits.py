"""Chains, dates, shares and values at the edges of what a job accepts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from cablecube.functions.text import strip_whitespace
from cablecube.operators.convert import convert_or_fail, convert_strict
from cablecube.operators.hierarchy import ancestors
from cablecube.plans import cube
from cablecube.plans.rentals import heavy_movies_of
from cablecube.sources.tables import scan_tables


def test_long_chain_and_cycle(spark):
    chain = spark.createDataFrame([(i, i + 1 if i < 130 else None) for i in range(1, 131)], "id long, up long")
    found = {(r.id, r.ancestor_id): r.depth for r in ancestors(chain, "id", "up").collect()}
    assert found == {(i, j): j - i for i in range(1, 131) for j in range(i, 131)}
    cycle = spark.createDataFrame([(1, 2), (2, 1), (3, 1), (4, 99)], "id long, up long")
    found = {(r.id, r.ancestor_id): r.depth for r in ancestors(cycle, "id", "up").collect()}
    assert found == {(1, 1): 0, (1, 2): 1, (2, 2): 0, (2, 1): 1, (3, 3): 0, (3, 1): 1, (3, 2): 2, (4, 4): 0}


def test_exact_share_is_reached(spark):
    rows = [(i, 1, 1 if i < 7 else 100 + i, dt.datetime(2025, 1, 1), 1) for i in range(100)]
    rentals = spark.createDataFrame(rows, "order_id long, subscriber_id long, movie_id long, order_date timestamp_ntz, amount int")
    assert [r.movie_id for r in heavy_movies_of(rentals, 0.07).collect()] == [1]


def test_edge_white_space(spark):
    row = spark.createDataFrame([("\u0085\t a b  \n", "\ufeffa")], "a string, b string").select(strip_whitespace("a"), strip_whitespace("b")).first()
    assert tuple(row) == ("a b", "\ufeffa")


def test_rounding_and_long_text_are_refused(spark):
    df = spark.createDataFrame([("1.23", "ab"), ("1.239", "ab"), ("2", "abc")], "price string, name string")
    good, bad = convert_strict(df, {"price": "decimal(10,2)"}, {"name": 2})
    assert [str(r.price) for r in good.collect()] == ["1.23"]
    assert {r.price: r.failed_columns for r in bad.collect()} == {"1.239": ["price"], "2": ["name"]}
    with pytest.raises(PySparkException):
        convert_or_fail(df.where("price = '2'"), {"price": "decimal(10,2)"}, {"name": 2}).select("price").collect()


def test_slice_on_a_member_key(spark, sf001):
    t = scan_tables(spark, sf001, ["rentals", "movies", "subscribers"])
    orders = cube.order_cube(t["rentals"], t["movies"], t["subscribers"])
    wanted = t["rentals"].where("movie_id = 1").select("order_id").distinct().count()
    assert orders.query(by=["year"], where={"movie_id": [1]}).agg({"orders_count": "sum"}).first()[0] == wanted
