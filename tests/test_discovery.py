"""References, dependencies and item sets found from the data, against checks of every case."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from cablecube.plans import discovery
from cablecube.sources.schemas import FOREIGN_KEYS
from cablecube.sources.tables import scan_tables


@pytest.mark.parametrize("share", [0.5, 0.99, 1.0])
def test_references_equal_a_check_of_every_pair(spark, sf0001, share):
    tables = {n: df.toPandas().drop_duplicates() for n, df in scan_tables(spark, sf0001, discovery.REFERENCE_TABLES).items()}
    keys = {f"{n}.{df.columns[0]}": set(df.iloc[:, 0].dropna()) for n, df in tables.items()}
    types = {f"{n}.{c}": t for n, df in scan_tables(spark, sf0001, discovery.REFERENCE_TABLES).items() for c, t in df.dtypes}
    wanted = {}
    for n, df in tables.items():
        for c in df.columns[1:]:
            values = df[c].dropna()
            if types[f"{n}.{c}"] not in ("int", "bigint") or not len(values):
                continue
            for key, held in keys.items():
                matched = values.isin(held).sum() / len(values)
                if matched >= share:
                    wanted[f"{n}.{c}", key] = (matched, len(held & set(values)) / len(held))
    found = {(r.column_name, r.key_name): r for r in discovery.undeclared_references(spark, sf0001, share).collect()}
    assert found.keys() == wanted.keys()
    assert all((r.matched_share, r.key_coverage) == pytest.approx(wanted[k]) for k, r in found.items())
    declared = {(f"{a}.{b}", f"{c}.{d}") for a, b, c, d in FOREIGN_KEYS}
    assert {k for k, r in found.items() if r.declared} == declared & found.keys()
    assert share == 1.0 or declared <= found.keys()


def test_references_gather_no_lists_of_columns(spark, sf0001):
    plan = discovery.undeclared_references(spark, sf0001)._jdf.queryExecution().toString()
    assert "bit_or" in plan and "collect_list" not in plan


def determinants(rows, columns):
    found = []
    for c, dependent in enumerate(columns):
        minimal = []
        others = [i for i in range(len(columns)) if i != c]
        for size in range(len(columns)):
            for s in combinations(others, size):
                if not any(set(m) <= set(s) for m in minimal) and len({tuple(r[i] for i in s) for r in rows}) == len({tuple(r[i] for i in (*s, c)) for r in rows}):
                    minimal.append(s)
        found += [(dependent, tuple(columns[i] for i in s)) for s in minimal]
    return found


@pytest.mark.parametrize("seed", range(3))
def test_dependencies_equal_brute_force(spark, seed):
    draw, columns = random.Random(seed), ["a", "b", "c", "d", "e"]
    rows = []
    for _ in range(draw.choice([6, 40, 120])):
        a, b = draw.randint(0, 6), draw.choice([None, 0, 1, 2])
        rows.append((a, b, a % 3, 7, draw.randint(0, 40)))
    frame = spark.createDataFrame([*rows, rows[0]], ", ".join(f"{c} int" for c in columns))
    assert sorted(discovery.minimal_determinants(frame)) == sorted(determinants(rows, columns))


def test_dependencies_are_counted_in_tasks_of_few_rows(spark, monkeypatch):
    tasks, count = set(), discovery._distinct_counts
    monkeypatch.setattr(discovery, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(discovery, "_distinct_counts", lambda rows, sets: tasks.add(rows.rdd.getNumPartitions()) or count(rows, sets))
    assert discovery.minimal_determinants(spark.range(100).selectExpr("id AS a", "id % 5 AS b").coalesce(1)) == [("b", ("a",))]
    assert tasks == {11}


def test_dependencies_of_the_calendar(spark, sf0001):
    found = {(r.dependent, r.determinant) for r in discovery.attribute_relationships(spark, sf0001).where("dimension = 'dim_date'").collect()}
    assert ("quarter", "month") in found and ("quarter", "month,year") not in found and ("is_weekend", "day_of_week") in found


def test_sets_of_movies_equal_brute_force(spark):
    draw = random.Random(2)
    baskets = {s: set(draw.choices(range(12), [12 - i for i in range(12)], k=draw.randint(1, 6))) for s in range(60)}
    baskets[99] = set(range(12)) | set(range(50, 90))  # one renter of everything
    rows = [(s, m) for s, movies in baskets.items() for m in movies for _ in range(draw.randint(1, 2))]
    found = discovery.movies_rented_together_of(spark.createDataFrame(rows, "subscriber_id long, movie_id long"), 0.1)
    n, wanted = len(baskets), {}
    for size in range(2, 13):
        for s in combinations(range(12), size):
            renters = sum(set(s) <= b for b in baskets.values())
            if renters >= 0.1 * n:
                chance = 1.0
                for m in s:
                    chance *= sum(m in b for b in baskets.values()) / n
                wanted[",".join(map(str, s))] = (renters, renters / n / chance)
    got = {r.movie_ids: (r.renters, r.lift) for r in found.collect()}
    assert got.keys() == wanted.keys() and all(got[k] == pytest.approx(wanted[k]) for k in wanted)
    assert discovery.movies_rented_together_of(spark.createDataFrame([], "subscriber_id long, movie_id long")).isEmpty()
