"""Subscribers who may be one person, and how many of them both rent and pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.functions.dates import date_from_key, date_only
from cablecube.functions.text import strip_whitespace
from cablecube.operators.similarity import similar_sets
from cablecube.plans.facts import matched_payment_rows
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

#: Day summaries keep at most 2 ** 14 hashed subscribers, for an error of about 0.8 percent.
SKETCH_SIZE = 14


def _folded(text: str) -> Column:
    """Lower case, without edge white space, each run of white space as one space."""
    return F.regexp_replace(F.lower(strip_whitespace(text)), r"\p{IsWhite_Space}+", " ")


def name_parts(name: str) -> Column:
    """Distinct runs of three characters of a name, its beginning and end marked by spaces."""
    padded = F.concat(F.lit("  "), F.col(name), F.lit(" "))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.char_length(name) + 1), lambda i: padded.substr(i, F.lit(3))))


def same_person_accounts_of(subscribers: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of subscribers with similar names, and whether they share an e-mail or an address.

    Names are compared once each, however many subscribers bear them.
    """
    people = subscribers.select("subscriber_id", _folded("full_name").alias("name"), _folded("email").alias("email"), _folded("address").alias("address")).where("name IS NOT NULL")
    names = people.select("name").distinct()
    pairs = similar_sets(names.select("name", name_parts("name").alias("items")), min_similarity)
    both = pairs.unionByName(names.select(F.col("name").alias("a"), F.col("name").alias("b"), F.lit(1.0).alias("similarity")))
    side = lambda x: people.select(F.col("name").alias(x), *[F.col(c).alias(f"{x}_{c}") for c in ("subscriber_id", "email", "address")])
    found = both.join(side("a"), "a").join(side("b"), "b").where((F.col("a") != F.col("b")) | (F.col("a_subscriber_id") < F.col("b_subscriber_id")))
    same = lambda c: F.coalesce(F.col(f"a_{c}") == F.col(f"b_{c}"), F.lit(False)).alias(f"same_{c}")
    return found.select(
        F.least("a_subscriber_id", "b_subscriber_id").alias("subscriber_id_a"),
        F.greatest("a_subscriber_id", "b_subscriber_id").alias("subscriber_id_b"),
        F.col("similarity").alias("name_similarity"),
        same("email"),
        same("address"),
    )


def same_person_accounts(spark: SparkSession, source_dir: str, min_similarity: float = 0.6) -> DataFrame:
    """Pairs of subscribers whose names are so alike that they may be one person."""
    return same_person_accounts_of(scan_tables(spark, source_dir, ["subscribers"])["subscribers"], min_similarity)


SAME_PERSON_ACCOUNTS_SQL = r"""
WITH people AS (
    SELECT DISTINCT subscriber_id, regexp_replace(regexp_replace(lower(full_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS name,
           regexp_replace(regexp_replace(lower(email), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS email,
           regexp_replace(regexp_replace(lower(address), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS address
    FROM subscribers
), parted AS (
    SELECT *, list_distinct(list_transform(range(1, length(name) + 2), lambda i: substr('  ' || name || ' ', i, 3))) AS parts FROM people
), compared AS (
    SELECT a.subscriber_id AS a, b.subscriber_id AS b, len(list_intersect(a.parts, b.parts)) AS shared, len(a.parts) + len(b.parts) AS sizes,
           coalesce(a.email = b.email, false) AS same_email, coalesce(a.address = b.address, false) AS same_address
    FROM parted a JOIN parted b ON a.subscriber_id < b.subscriber_id
)
SELECT a, b, shared / (sizes - shared), same_email, same_address FROM compared WHERE shared * 10 >= (sizes - shared) * 6
"""


# ------------------------------------------------------- renters and payers


def store_daily_subscribers(store: TableStore, rentals: DataFrame, payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Write one summary of bounded size per day and fact of the subscribers in it."""
    rented = rentals.select(date_only("order_date").alias("day"), F.lit("rented").alias("fact"), "subscriber_id")
    paid = matched_payment_rows(payments, invoices).select(date_from_key("date_key").alias("day"), F.lit("paid").alias("fact"), "subscriber_id")
    daily = rented.unionByName(paid).groupBy("day", "fact").agg(F.theta_sketch_agg("subscriber_id", F.lit(SKETCH_SIZE)).alias("subscribers"))
    return store.replace("daily_subscribers", daily)


def renters_who_paid_of(daily: DataFrame) -> DataFrame:
    """Estimates per day, month and year of subscribers who rented, paid, and did both, from the daily summaries alone."""
    levels = [F.struct(F.lit(level).alias("level"), F.trunc("day", level).alias("period_start")) for level in ("month", "year")]
    periods = F.array(F.struct(F.lit("day").alias("level"), F.col("day").alias("period_start")), *levels)
    side = lambda fact: F.theta_union_agg(F.when(F.col("fact") == fact, F.col("subscribers")), F.lit(SKETCH_SIZE)).alias(fact)
    merged = daily.select("fact", "subscribers", F.explode(periods).alias("_p")).groupBy("_p.level", "_p.period_start").agg(side("rented"), side("paid"))
    estimate = lambda sketch, name: F.theta_sketch_estimate(sketch).cast("double").alias(name)
    return merged.select("level", "period_start", estimate("rented", "renters_estimate"), estimate("paid", "payers_estimate"), estimate(F.theta_intersection("rented", "paid"), "both_estimate"))


def renters_who_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct subscribers both rented and paid, per day, month and year."""
    t = scan_tables(spark, source_dir, ["rentals", "payments", "invoices"])
    store = TableStore(spark, fresh_folder(spark, "daily-subscribers"))
    return renters_who_paid_of(store_daily_subscribers(store, t["rentals"], t["payments"], t["invoices"]))
