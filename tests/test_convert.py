"""Strict conversion, defaults and checked inserts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cablecube.operators.convert import apply_defaults, convert_or_fail, convert_strict
from cablecube.plans.quality import insert_checked
from cablecube.sources.store import TableStore, fresh_folder


def test_overflow_and_long_text_are_rejected(spark):
    df = spark.createDataFrame(
        [(1, "Drama", "40.00"), (2, "x" * 51, "50.00"), (3, "Comedy", "123456789.00"), (4, None, None)],
        "movie_id long, genre string, rental_price string",
    )
    good, bad = convert_strict(df, {"rental_price": "decimal(10,2)"}, {"genre": 50})
    assert sorted(r.movie_id for r in good.collect()) == [1, 4]
    assert {r.movie_id: r.failed_columns for r in bad.collect()} == {2: ["genre"], 3: ["rental_price"]}
    assert good.schema["rental_price"].dataType.simpleString() == "decimal(10,2)"


def test_convert_or_fail_raises(spark):
    df = spark.createDataFrame([("123456789.00",)], "amount string")
    with pytest.raises(Exception):
        convert_or_fail(df, {"amount": "decimal(10,2)"}).collect()


def test_defaults_fill_omitted_columns(spark):
    df = spark.createDataFrame([(5, "A", "a@x")], "subscriber_id long, full_name string, email string")
    row = apply_defaults(df, "subscribers", as_of=dt.date(2024, 3, 1)).first()
    assert row.registration_date == dt.date(2024, 3, 1) and row.is_active is True and row.address is None


def test_checked_insert_numbers_keys_and_rejects_bad_rows(spark):
    store = TableStore(spark, fresh_folder(spark, "test-insert"))
    groups = spark.createDataFrame([("Basic", Decimal("100.00"), None)], "group_name string, monthly_price decimal(10,2), parent_group_id long")
    out = insert_checked(store, "channel_groups", groups, key_start=0)
    assert [(r.group_id, r.group_name) for r in out.collect()] == [(1, "Basic")]
    negative = spark.createDataFrame([("Bad", Decimal("-1.00"), None)], "group_name string, monthly_price decimal(10,2), parent_group_id long")
    with pytest.raises(ValueError):
        insert_checked(store, "channel_groups", negative, key_start=1)
    again = spark.createDataFrame([(1, "Dup", Decimal("1.00"), None)], "group_id long, group_name string, monthly_price decimal(10,2), parent_group_id long")
    with pytest.raises(ValueError):
        insert_checked(store, "channel_groups", again)
    assert store.read("channel_groups").count() == 1
