"""Which summaries of the order fact to store, and answers from the smallest that fits.

A grouping combines a level of the calendar, of subscribers and of movies. It can
answer every grouping that is nowhere finer. Starting from the finest, the grouping
that saves most rows over all questions is stored next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.functions.dates import date_from_key, date_key
from cablecube.operators.cube import ORDER_MEASURES, aggregate, reaggregate
from cablecube.operators.lookups import distinct_by_key
from cablecube.plans.facts import order_fact_rows
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

#: Levels of each axis, fine to coarse.
DATE_LEVELS = ("day", "month", "quarter", "year", "all")
SUBSCRIBER_LEVELS = ("subscriber", "all")
MOVIE_LEVELS = ("movie", "genre", "all")
Grouping = tuple[str, str, str]
FINEST: Grouping = ("day", "subscriber", "movie")


def _fineness(grouping: Grouping) -> tuple[int, int, int]:
    return tuple(levels.index(level) for levels, level in zip((DATE_LEVELS, SUBSCRIBER_LEVELS, MOVIE_LEVELS), grouping))


def answers(stored: Grouping, asked: Grouping) -> bool:
    """Whether a summary by ``stored`` holds all that a question by ``asked`` needs."""
    return all(s <= a for s, a in zip(_fineness(stored), _fineness(asked)))


def _period(level: str) -> Column:
    return F.col("period") if level == "day" else F.trunc("period", level)


def _columns(grouping: Grouping) -> list[Column]:
    """Columns of a grouping: the period's first day, the subscriber, the movie with its genre, or the genre."""
    date, subscriber, movie = grouping
    columns = [] if date == "all" else [_period(date).alias("period")]
    columns += [F.col("subscriber_id")] if subscriber == "subscriber" else []
    return columns + [F.col(c) for c in {"movie": ["movie_id", "genre"], "genre": ["genre"], "all": []}[movie]]


def _pair_rows(finest: DataFrame) -> dict[Grouping, int]:
    """Rows of the summaries by subscriber and movie and by subscriber and genre.

    These pairs have few rows each. All rows move once, are sorted by day within
    each pair, and a row counts for every level at which it begins a new period.
    """
    rows = finest.select(F.coalesce(date_key("period"), F.lit(0)).alias("_day"), "subscriber_id", "genre", "movie_id").repartition("subscriber_id", "genre")
    period = {
        "day": "{0}",
        "month": "{0} div 100",
        "quarter": "{0} div 10000 * 4 + ({0} div 100 % 100 + 2) div 3",
        "year": "{0} div 10000",
    }
    begins = {}
    for movie, keys in {"genre": ["subscriber_id", "genre"], "movie": ["subscriber_id", "genre", "movie_id"]}.items():
        last = f"_last_{movie}"
        rows = rows.withColumn(last, F.lag("_day").over(Window.partitionBy(*keys).orderBy("_day")))
        for level, p in period.items():
            begins[level, "subscriber", movie] = F.expr(f"{last} IS NULL OR {p.format('_day')} != {p.format(last)}")
        begins["all", "subscriber", movie] = F.col(last).isNull()
    return dict(zip(begins, rows.agg(*[F.count_if(b) for b in begins.values()]).first()))


def summary_rows(finest: DataFrame) -> dict[Grouping, int]:
    """Rows of a summary by every grouping.

    Of a subscriber, movie or genre, a year is one row with a bit for each of its
    months and days; the periods are counted from these bits.
    """
    two_months = F.expr("shiftleft(1L, (month(period) - 1) % 2 * 31 + day(period) - 1)")
    days = [F.bit_or(F.when(F.expr(f"(month(period) - 1) div 2 = {i}"), two_months).otherwise(F.lit(0).cast("bigint"))).alias(f"_d{i}") for i in range(6)]
    months = F.bit_or(F.expr("shiftleft(1, month(period) - 1)")).alias("_m")
    # No period at all counts as one period of every level.
    sizes = {
        "day": F.greatest(F.expr(" + ".join(f"bit_count(_d{i})" for i in range(6))), F.lit(1)),
        "month": F.coalesce(F.bit_count("_m"), F.lit(1)),
        "quarter": F.coalesce(F.expr("bit_count((_m | shiftright(_m, 1) | shiftright(_m, 2)) & 585)"), F.lit(1)),  # 585: the first month of each quarter
        "year": F.lit(1),
    }
    found = _pair_rows(finest)
    for subscriber, movie, keys in [("subscriber", "all", ["subscriber_id"]), ("all", "movie", ["movie_id"]), ("all", "genre", ["genre"]), ("all", "all", [])]:
        years = finest.groupBy(*keys, F.year("period").alias("_y")).agg(*days, months)
        members = years.groupBy(*keys).agg(*[F.sum(size).alias(level) for level, size in sizes.items()]).where(F.col("year") > 0)
        row = members.agg(*[F.sum(level) for level in sizes], F.count(F.lit(1))).first()
        found |= {(level, subscriber, movie): n or 0 for level, n in zip(DATE_LEVELS, row)}
    return found


def choose_summaries(rows: dict[Grouping, int], k: int = 5) -> list[tuple[Grouping, int]]:
    """The finest grouping and up to ``k`` more with what each saves, in the order chosen."""
    chosen = [(FINEST, 0)]
    cheapest = dict.fromkeys(rows, rows[FINEST])
    while len(chosen) <= k:
        saving = {g: sum(max(0, cheapest[q] - rows[g]) for q in rows if answers(g, q)) for g in rows}
        best = min(rows, key=lambda g: (-saving[g], rows[g], _fineness(g)))
        if not saving[best]:
            break
        chosen.append((best, saving[best]))
        cheapest = {q: min(n, rows[best]) if answers(best, q) else n for q, n in cheapest.items()}
    return chosen


def _name(grouping: Grouping) -> str:
    return "orders_by_" + "_".join(grouping)


def store_summaries(store: TableStore, rentals: DataFrame, movies: DataFrame, k: int = 5) -> list[tuple[Grouping, int, int]]:
    """Choose summaries of the order fact and write them; returns each with its rows and saving.

    Every summary is made from the smallest one stored before it that can answer it.
    """
    genres = distinct_by_key(movies, "movie_id").select("movie_id", "genre")
    orders = order_fact_rows(rentals).withColumn("period", date_from_key("date_key"))
    finest = aggregate(orders, ["period", "subscriber_id", "movie_id"], ORDER_MEASURES).join(genres, "movie_id", "left")
    stored = store.replace(_name(FINEST), finest)
    rows = summary_rows(stored)
    chosen = choose_summaries(rows, k)
    done = {FINEST: rows[FINEST]}
    for grouping, _ in chosen[1:]:
        store.replace(_name(grouping), answer_from_summaries(store, done, grouping))
        done[grouping] = rows[grouping]
    return [(g, rows[g], saving) for g, saving in chosen]


def smallest_fit(stored: dict[Grouping, int], asked: Grouping) -> Grouping:
    return min((g for g in stored if answers(g, asked)), key=lambda g: (stored[g], _fineness(g)))


def answer_from_summaries(store: TableStore, stored: dict[Grouping, int], asked: Grouping) -> DataFrame:
    """Order count and revenue by ``asked``, read from the smallest stored summary that fits.

    ``stored`` maps the groupings written by ``store_summaries`` to their rows.
    """
    return reaggregate(store.read(_name(smallest_fit(stored, asked))), _columns(asked), ORDER_MEASURES)


def summary_choice(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Choose and store summaries of the order fact, and list them."""
    t = scan_tables(spark, source_dir, ["rentals", "movies"])
    chosen = store_summaries(TableStore(spark, fresh_folder(spark, "summaries")), t["rentals"], t["movies"], k)
    rows = [(i, *grouping, n, saving) for i, (grouping, n, saving) in enumerate(chosen)]
    return spark.createDataFrame(rows, "choice_no int, date_level string, subscriber_level string, movie_level string, summary_rows bigint, saving bigint")
