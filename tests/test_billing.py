"""Billing, payment passes, reconciliation and samples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cablecube.operators.sampling import percent_count, sample_percent


SUBS = "subscription_id long, subscriber_id long, group_id long, start_date date, end_date date, is_active boolean"
GROUPS = "group_id long, group_name string, monthly_price decimal(10,2), parent_group_id long"
RENTALS = "order_id long, subscriber_id long, movie_id long, order_date timestamp_ntz, amount decimal(10,2)"


def test_percent_sample_rounds_up_and_ignores_partitioning(spark):
    assert percent_count(11, 70) == 8 and percent_count(10, 70) == 7 and percent_count(3, 33.4) == 2
    df = spark.range(1, 12).withColumnRenamed("id", "invoice_id")
    a = {r.invoice_id for r in sample_percent(df, "invoice_id", 70, "t").collect()}
    b = {r.invoice_id for r in sample_percent(df.repartition(5), "invoice_id", 70, "t").collect()}
    assert len(a) == 8 and a == b


def test_exact_sample_only_grows_by_pushing_out_larger_draws(spark):
    small = spark.range(1, 2001).withColumnRenamed("id", "subscriber_id")
    big = spark.range(1, 4001).withColumnRenamed("id", "subscriber_id")
    from cablecube.operators.sampling import sample_exact

    a = sample_exact(small, "subscriber_id", 100, "s").collect()
    b = sample_exact(big, "subscriber_id", 100, "s").collect()
    assert len(a) == 100 and len(b) == 100
    cut = max(r.draw for r in b)
    assert {r.subscriber_id for r in b} - {r.subscriber_id for r in a} <= set(range(2001, 4001))
    assert all(r.subscriber_id in {x.subscriber_id for x in b} for r in a if r.draw < cut)
