"""What the data alone says about its structure: references, dependencies, movies rented by the same people."""

from __future__ import annotations

import functools
from fractions import Fraction
from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.plans.inventory import cube_dimensions
from cablecube.sources.schemas import FOREIGN_KEYS
from cablecube.sources.store import TableStore, ensure_checkpoint_dir, fresh_folder
from cablecube.sources.tables import scan_tables

REFERENCE_TABLES = (
    "channel_groups",
    "channels",
    "subscribers",
    "subscriptions",
    "movies",
    "rentals",
    "invoices",
    "payments",
    "warehouse_groups",
    "warehouse_subscribers",
    "archive_invoices",
    "archive_payments",
)
#: Rows whose combinations of columns one task looks at.
ROWS_PER_TASK = 25_000
_DECLARED = {(f"{child}.{column}", f"{parent}.{key}") for child, column, parent, key in FOREIGN_KEYS}


def undeclared_references_of(tables: dict[str, DataFrame], min_share: float = 0.99) -> DataFrame:
    """Columns whose values occur in the first column of a table, declared as references or not.

    Every value of a column is counted once. A value's keys are the bits of one
    number (so at most 64 tables), which its columns meet in a single join.
    """
    share = Fraction(str(min_share))
    keys = [f"{name}.{rows.columns[0]}" for name, rows in tables.items()]
    names, listed = list(keys), []  # columns by number, keys first
    for name, rows in tables.items():
        numbers = [f.name for f in rows.schema.fields[1:] if f.dataType.simpleString() in ("int", "bigint")]
        places = {rows.columns[0]: keys.index(f"{name}.{rows.columns[0]}"), **{c: len(names) + i for i, c in enumerate(numbers)}}
        names += [f"{name}.{c}" for c in numbers]
        entries = [F.struct(F.lit(place).alias("place"), F.col(c).cast("bigint").alias("value")) for c, place in places.items()]
        listed.append(rows.distinct().select(F.inline(F.array(*entries))))
    counts = functools.reduce(DataFrame.unionByName, listed).where("value IS NOT NULL").groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint()
    is_key = F.col("place") < len(keys)
    named = F.array(*[F.lit(n) for n in names])
    totals = counts.groupBy("place").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"))  # one row a column
    held = counts.where(is_key).groupBy("value").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("place"))).alias("bits"))
    met = counts.where(~is_key).join(held, "value").groupBy("place", "bits").agg(F.sum("n").alias("matched"), F.count(F.lit(1)).alias("common"))
    places = F.array(*[F.lit(i) for i in range(len(keys))])
    pairs = met.select("place", "matched", "common", F.explode(F.filter(places, lambda i: F.getbit("bits", i) == 1)).alias("key_place"))
    found = pairs.groupBy("place", "key_place").agg(F.sum("matched").alias("matched"), F.sum("common").alias("common"))
    columns = totals.where(~is_key).select("place", "rows")
    sizes = totals.where(is_key).select(F.col("place").alias("key_place"), "values")
    declared = F.concat_ws(">", "column_name", "key_name").isin([">".join(pair) for pair in _DECLARED])
    return (
        found.join(columns, "place")
        .join(sizes, "key_place")
        .where(F.col("matched") * share.denominator >= F.col("rows") * share.numerator)
        .select(named[F.col("place")].alias("column_name"), named[F.col("key_place")].alias("key_name"), (F.col("matched") / F.col("rows")).alias("matched_share"), (F.col("common") / F.col("values")).alias("key_coverage"))
        .withColumn("declared", declared)
    )


def undeclared_references(spark: SparkSession, source_dir: str, min_share: float = 0.99) -> DataFrame:
    """Which columns refer to which table keys, found from the values."""
    return undeclared_references_of(scan_tables(spark, source_dir, REFERENCE_TABLES), min_share)


# --------------------------------------------------------- dependencies


def _distinct_counts(rows: DataFrame, sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """Distinct combinations of values in each set of columns, all in one pass."""
    if not sets:
        return {}
    # Values are told apart by two independent hashes over value and null flag.
    parts = lambda s: [x for c in s for x in (F.col(c).isNull(), F.col(c))]
    entries = [F.struct(F.lit(i).alias("i"), F.xxhash64(*parts(s)).alias("h"), F.xxhash64(F.lit("second"), *reversed(parts(s))).alias("g")) for i, s in enumerate(sets)]
    counted = rows.select(F.inline(F.array(*entries))).distinct().groupBy("i").count().collect()  # one row a set
    return {**dict.fromkeys(sets, 0), **{sets[r.i]: r["count"] for r in counted}}


def minimal_determinants(rows: DataFrame) -> list[tuple[str, tuple[str, ...]]]:
    """(dependent, determinant) for every column and smallest set of other columns that determines it.

    A set determines a column if adding the column gives no new combinations. Sets
    grow by one column a round. A set is looked at for a column only while no part of
    it determines that column, and all sets around one that tells all rows apart do so too.
    """
    # A row counts once for each of up to a hundred sets in a round, so a task gets few rows.
    rows = rows.repartition(rows.count() // ROWS_PER_TASK + 1)
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    columns, whole = sorted(rows.columns), rows.distinct().count()
    found: dict[str, list[tuple[str, ...]]] = {c: [] for c in columns}
    counts: dict[tuple[str, ...], int] = {(): min(whole, 1)}
    level: list[tuple[str, ...]] = [()]
    while level:
        open_for = {s: [c for c in columns if c not in s and not any(set(d) <= set(s) for d in found[c])] for s in level}
        wider = {tuple(sorted((*s, c))) for s, free in open_for.items() for c in free}
        telling = [set(s) for s in level if counts[s] == whole]
        counts |= {w: whole for w in wider if any(s <= set(w) for s in telling)}
        counts |= _distinct_counts(rows, sorted(wider - counts.keys()))
        for s, free in open_for.items():
            for c in free:
                if counts[tuple(sorted((*s, c)))] == counts[s]:
                    found[c].append(s)
        # A set with a column that its others determine is no smallest one.
        level = sorted(w for w in wider if not any(set(d) < set(w) for c in w for d in found[c] if c not in d))
    return [(c, s) for c, sets in found.items() for s in sets]


def attribute_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which columns of the cube's dimensions determine which others."""
    t = scan_tables(spark, source_dir, ["subscribers", "warehouse_subscribers", "movies", "payments"])
    dimensions = cube_dimensions(TableStore(spark, fresh_folder(spark, "relationships")), t)
    rows = [(name, dependent, ",".join(determinant)) for name, table in dimensions.items() for dependent, determinant in minimal_determinants(table)]
    return spark.createDataFrame(rows, "dimension string, dependent string, determinant string")


# ------------------------------------------------------- movies together


def movies_rented_together_of(rentals: DataFrame, min_share: float = 0.03) -> DataFrame:
    """Sets of two or more movies that at least ``min_share`` of all renters have rented.

    Movies too rare to be in any set are left out first, so a renter of everything
    adds no more than the common movies.
    """
    pairs = rentals.select("subscriber_id", "movie_id").distinct()
    everyone = pairs.select("subscriber_id").distinct().count()
    needed = max(1, -(-Fraction(str(min_share)) * everyone // 1))
    common = pairs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") >= int(needed))
    baskets = pairs.join(common, "movie_id").groupBy("subscriber_id").agg(F.collect_list("movie_id").alias("items"))
    size = baskets.count()
    if not size:
        return rentals.sparkSession.createDataFrame([], "movie_ids string, renters bigint, lift double")
    sets = FPGrowth(itemsCol="items", minSupport=(int(needed) - 0.5) / size).fit(baskets).freqItemsets
    fans = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("movie_id"), F.col("freq").alias("fans"))
    named = sets.where(F.size("items") > 1).select(F.array_join(F.array_sort("items").cast("array<string>"), ",").alias("movie_ids"), F.col("freq").alias("renters"), F.explode("items").alias("movie_id"))
    by_chance = F.aggregate(F.collect_list(F.col("fans") / everyone), F.lit(1.0), lambda a, x: a * x)
    return named.join(fans, "movie_id").groupBy("movie_ids", "renters").agg((F.col("renters") / everyone / by_chance).alias("lift"))


def movies_rented_together(spark: SparkSession, source_dir: str, min_share: float = 0.03) -> DataFrame:
    """The sets of movies that many of the same subscribers rent."""
    return movies_rented_together_of(scan_tables(spark, source_dir, ["rentals"])["rentals"], min_share)
