"""Similar names and sketches of renters and payers."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cablecube.operators.similarity import similar_sets
from cablecube.plans import people
from cablecube.plans.facts import matched_payment_rows
from cablecube.sources.store import TableStore
from cablecube.sources.tables import scan_tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("least", [0.3, 0.5, 0.6, 0.8, 1.0])
def test_similar_sets_equal_brute_force(spark, least):
    draw = random.Random(least)
    items = [f"i{i}" for i in range(25)]
    sets = {f"s{i}": draw.sample(items, min(25, int(draw.expovariate(0.15)) + 1)) for i in range(150)}
    found = similar_sets(spark.createDataFrame(list(sets.items()), "name string, items array<string>").repartition(4), least).collect()
    share = lambda a, b: Fraction(len(set(a) & set(b)), len(set(a) | set(b)))
    wanted = {(a, b): float(share(sets[a], sets[b])) for a in sets for b in sets if a < b and share(sets[a], sets[b]) >= Fraction(str(least))}
    assert {(r.a, r.b): r.similarity for r in found} == wanted and len(found) == len(wanted)


def test_similar_sets_of_many_different_items(spark):
    """Also sets with more items than a number has bits, one of them empty and one alone."""
    draw = random.Random(5)
    sets = {"empty": [], "one": ["i0"]}
    for i, size in enumerate([3, 8, 15, 30, 70, 140] * 5):
        first = draw.sample(range(400), size)
        for part in (0.05, 0.12, 0.2, 0.3):  # of the items changed
            kept = draw.sample(first, size - round(part * size))
            sets[f"s{i}_{part}"] = [f"i{x}" for x in kept] + [f"i{x}" for x in draw.sample(range(400, 900), size - len(kept))]
    found = similar_sets(spark.createDataFrame(list(sets.items()), "name string, items array<string>").repartition(4), 0.6).collect()
    share = lambda a, b: Fraction(len(set(a) & set(b)), len(set(a) | set(b)) or 1)
    wanted = {(a, b): float(share(sets[a], sets[b])) for a in sets for b in sets if a < b and share(sets[a], sets[b]) >= Fraction("0.6")}
    assert {(r.a, r.b): r.similarity for r in found} == wanted and len(found) == len(wanted) > 50


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_in_sql(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    assert_same_rows(people.same_person_accounts(spark, path), path, people.SAME_PERSON_ACCOUNTS_SQL)


def test_misspelt_names_are_found(spark):
    # Made-up people.
    rows = [
        (1, "Margarethe Holzinger", "m.holzinger@x.org", None),
        (2, " margarete  HOLZINGER ", "other@x.org", None),
        (3, "Ivo Brandt", "ivo@x.org", "Lake Road 1"),
        (4, "ivo\tbrandt", "IVO@x.org ", "lake  road 1"),
        (5, "Anna", None, None),
        (6, None, None, None),
        (7, None, None, None),
    ]
    found = people.same_person_accounts_of(spark.createDataFrame(rows, "subscriber_id long, full_name string, email string, address string")).collect()
    assert {(r.subscriber_id_a, r.subscriber_id_b): (r.name_similarity > 0.99, r.same_email, r.same_address) for r in found} == {(1, 2): (False, False, False), (3, 4): (True, True, True)}


def test_estimates_are_close(spark, data_dir, tmp_path):
    t = scan_tables(spark, f"{data_dir}/sf0.1", ["rentals", "payments", "invoices"])
    daily = people.store_daily_subscribers(TableStore(spark, str(tmp_path / "daily")), t["rentals"], t["payments"], t["invoices"])
    assert daily.groupBy("day", "fact").count().where("count > 1").isEmpty()
    assert daily.agg(F.max(F.length("subscribers"))).first()[0] < 8 * (2 << people.SKETCH_SIZE)
    found = {(r.level, r.period_start): r[2:] for r in people.renters_who_paid_of(daily).collect()}
    rented = t["rentals"].select(F.to_date("order_date").alias("d"), "subscriber_id", F.lit(1).alias("r"), F.lit(0).alias("p"))
    paid = matched_payment_rows(t["payments"], t["invoices"]).select(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("d"), "subscriber_id", F.lit(0).alias("r"), F.lit(1).alias("p"))
    both = rented.unionByName(paid)
    for level in ("day", "month", "year"):
        start = F.col("d") if level == "day" else F.trunc("d", level)
        one = both.groupBy(start.alias("start"), "subscriber_id").agg(F.max("r").alias("r"), F.max("p").alias("p"))
        for r in one.groupBy("start").agg(F.sum("r").alias("r"), F.sum("p").alias("p"), F.sum(F.col("r") * F.col("p")).alias("b"), F.count(F.lit(1)).alias("n")).collect():
            renters, payers, same = found.pop((level, r.start))
            assert abs(renters - r.r) <= 0.05 * r.r and abs(payers - r.p) <= 0.05 * r.p and abs(same - r.b) <= 0.05 * r.n
    assert not found
