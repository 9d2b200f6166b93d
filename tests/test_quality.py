"""Constraint checks, the operational load and the quality scorecard."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cablecube.plans import quality
from cablecube.sources.store import TableStore, fresh_folder
from tests.compare import assert_same_rows

CASES = [
    (quality.check_required_lengths, quality.CHECK_REQUIRED_LENGTHS_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    (quality.check_business_rules, quality.CHECK_BUSINESS_RULES_SQL),
    (quality.data_quality_summary, quality.DATA_QUALITY_SUMMARY_SQL),
    (quality.email_duplicates_ci, quality.EMAIL_DUPLICATES_CI_SQL),
    (quality.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (quality.operational_load, quality.OPERATIONAL_LOAD_SQL),
    (quality.operational_table_list, quality.OPERATIONAL_TABLE_LIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_release_year_rule_passes_null(spark):
    movies = spark.createDataFrame(
        [(1, "A", None, None, Decimal("1.00")), (2, "B", None, 1899, Decimal("1.00")), (3, "C", None, 1900, Decimal("1.00"))],
        "movie_id long, title string, genre string, release_year int, rental_price decimal(10,2)",
    )
    from cablecube.operators.quality import row_rule_violations

    out = row_rule_violations(movies, "movies", "movie_id", quality.business_rules("movies")).collect()
    assert [(r.rule, r.row_key) for r in out] == [("release_year_range", 2)]


def test_length_counts_characters_not_bytes(spark):
    # Cyrillic text: 51 characters is over, 50 two-byte characters is not.
    groups = spark.createDataFrame(
        [(1, "ж" * 50, Decimal("1.00"), None), (2, "ж" * 51, Decimal("1.00"), None)],
        "group_id long, group_name string, monthly_price decimal(10,2), parent_group_id long",
    )
    from cablecube.operators.quality import max_length_rules, row_rule_violations

    out = row_rule_violations(groups, "channel_groups", "group_id", max_length_rules({"group_name": 50})).collect()
    assert [r.row_key for r in out] == [2]


def test_failing_rule_stops_the_run_after_writing(spark, sf001):
    from cablecube.sources.tables import scan_tables

    store = TableStore(spark, fresh_folder(spark, "test-quality"))
    tables = scan_tables(spark, sf001, quality.TABLES)
    with pytest.raises(ValueError):
        quality.run_quality_checks(store, tables, fail_on=["fk:movie_id"])
    assert store.exists("violations_foreign_keys")


def test_quarantine_keeps_one_copy_and_names_rules(spark):
    rentals = spark.createDataFrame(
        [(1, 1, 1, dt.datetime(2024, 1, 1), Decimal("5.00")), (1, 1, 1, dt.datetime(2024, 1, 1), Decimal("5.00")),
         (2, 1, 9, dt.datetime(2024, 1, 1), Decimal("0.00"))],
        "order_id long, subscriber_id long, movie_id long, order_date timestamp_ntz, amount decimal(10,2)",
    )
    subs = spark.createDataFrame([(1,)], "subscriber_id long")
    movies = spark.createDataFrame([(1,)], "movie_id long")
    clean, held = quality.quarantine_split("rentals", rentals, {"subscribers": subs, "movies": movies})
    assert [r.order_id for r in clean.collect()] == [1]
    [bad] = held.collect()
    assert bad.row_key == 2 and sorted(bad.failed_rules) == ["amount_positive", "fk:movie_id"]
