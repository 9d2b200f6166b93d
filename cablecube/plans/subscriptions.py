"""Subscription analytics: package hierarchy, recurring revenue, churn and
overlapping terms.

Monthly counts of active subscriptions are computed from change events
(+1 when a term starts counting, -1 after it stops) summed per month and
accumulated in month order: work grows with the number of subscriptions,
not with subscriptions times months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cablecube.functions.dates import month_from_index, month_index, month_window
from cablecube.operators.hierarchy import ancestors
from cablecube.operators.lookups import distinct_by_key
from cablecube.sources.tables import scan_tables

DEFAULT_AS_OF = "2025-12-15"


def _valid_terms(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions whose end is not before their start."""
    return subscriptions.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))


def _window_indices(as_of, n: int) -> tuple[int, int]:
    first, last = month_window(as_of, n)
    return first.year * 12 + first.month - 1, last.year * 12 + last.month - 1


def active_by_month(terms: DataFrame, first: Column, last: Column, w0: int, w1: int, by: list[str]) -> DataFrame:
    """Count of terms active in each month ``w0..w1`` per ``by`` group.

    A term counts in months ``first..last`` (month indices; NULL ``last``
    means open). Each term yields at most two change events; events are
    summed per (group, month), every group gets a zero event in each window
    month, and a running sum in month order gives the count.
    """
    starts = terms.select(*by, first.alias("_m"), F.lit(1).alias("_d"))
    stops = terms.where(last.isNotNull()).select(*by, (last + 1).alias("_m"), F.lit(-1).alias("_d"))
    events = starts.unionByName(stops).where(F.col("_m") <= w1).groupBy(*by, "_m").agg(F.sum("_d").alias("_d"))
    groups = events.select(*by).distinct()
    spine = groups.select(*by, F.explode(F.sequence(F.lit(w0), F.lit(w1))).alias("_m"), F.lit(0).cast("bigint").alias("_d"))
    running = Window.partitionBy(*by).orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    counted = events.unionByName(spine).groupBy(*by, "_m").agg(F.sum("_d").alias("_d"))
    return (
        counted.withColumn("active", F.sum("_d").over(running))
        .where(F.col("_m").between(w0, w1))
        .select(*by, "_m", F.col("active").cast("bigint").alias("active"))
    )


def recurring_revenue_of(subscriptions: DataFrame, groups: DataFrame, as_of=DEFAULT_AS_OF, n: int = 60) -> DataFrame:
    w0, w1 = _window_indices(as_of, n)
    packages = distinct_by_key(groups, "group_id").select("group_id", "monthly_price")
    terms = _valid_terms(subscriptions).join(packages.select("group_id"), "group_id", "left_semi")
    active = active_by_month(terms, month_index("start_date"), month_index("end_date"), w0, w1, ["group_id"])
    priced = active.where(F.col("active") > 0).join(packages, "group_id", "inner")
    return priced.select(
        month_from_index(F.col("_m")).alias("month"),
        "group_id",
        F.col("active").alias("active_subscriptions"),
        (F.col("active") * F.col("monthly_price")).cast("decimal(30,2)").alias("recurring_revenue"),
    )


def recurring_revenue_by_package(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = 60) -> DataFrame:
    """Monthly recurring revenue and active subscriptions per package."""
    t = scan_tables(spark, source_dir, ["subscriptions", "channel_groups"])
    return recurring_revenue_of(t["subscriptions"], t["channel_groups"], as_of, n)


def revenue_movements_of(subscriptions: DataFrame, groups: DataFrame, as_of=DEFAULT_AS_OF, n: int = 60) -> DataFrame:
    w0, w1 = _window_indices(as_of, n)
    packages = distinct_by_key(groups, "group_id").select("group_id", "monthly_price")
    terms = _valid_terms(subscriptions).where(F.col("start_date").isNotNull()).join(packages, "group_id")
    starts = terms.select("subscriber_id", month_index("start_date").alias("_m"), F.col("monthly_price").alias("_d"))
    stops = terms.where(F.col("end_date").isNotNull()).select("subscriber_id", (month_index("end_date") + 1).alias("_m"), (-F.col("monthly_price")).alias("_d"))
    # At most one row per subscriber and month with a change, however many terms there are.
    changes = starts.unionByName(stops).where(F.col("_m") <= w1).groupBy("subscriber_id", "_m").agg(F.sum("_d").cast("decimal(30,2)").alias("_d")).where("_d != 0")
    so_far = Window.partitionBy("subscriber_id").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    now = changes.withColumn("_now", F.sum("_d").over(so_far))
    # The first change of a subscriber starts its first revenue.
    first = F.row_number().over(Window.partitionBy("subscriber_id").orderBy("_m")) == 1
    kind = (
        F.when(F.col("_now") == 0, "lost")
        .when(F.col("_now") == F.col("_d"), F.when(first, "new").otherwise("returned"))
        .when(F.col("_d") > 0, "expansion")
        .otherwise("contraction")
    )
    kinds = ["new", "returned", "expansion", "contraction", "lost"]
    by_month = now.withColumn("_kind", kind).groupBy("_m").pivot("_kind", kinds).agg(F.sum("_d"))
    months = subscriptions.sparkSession.range(w0, w1 + 1).select(F.col("id").cast("int").alias("_m"))
    amount = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(30,2)")
    filled = by_month.join(months, "_m", "full_outer").select("_m", *[amount(k).alias(k) for k in kinds])
    # One row per month of history: the running total over all of them is small.
    closing = F.sum(sum((F.col(k) for k in kinds[1:]), F.col(kinds[0]))).over(Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0))
    summed = filled.withColumn("closing", closing.cast("decimal(30,2)")).where(F.col("_m") >= w0)
    opening = (F.col("closing") - sum((F.col(k) for k in kinds[1:]), F.col(kinds[0]))).cast("decimal(30,2)")
    return summed.select(month_from_index(F.col("_m")).alias("month"), opening.alias("opening"), *kinds, "closing")


def recurring_revenue_movements(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = 60) -> DataFrame:
    """Each month's change in recurring revenue by new, returning, growing, shrinking and lost subscribers."""
    t = scan_tables(spark, source_dir, ["subscriptions", "channel_groups"])
    return revenue_movements_of(t["subscriptions"], t["channel_groups"], as_of, n)


def churn_of(subscriptions: DataFrame, as_of=DEFAULT_AS_OF, n: int = 60) -> DataFrame:
    w0, w1 = _window_indices(as_of, n)
    terms = _valid_terms(subscriptions).withColumn("_all", F.lit(1))
    # Active at the start of month m: started in an earlier month, not ended before m.
    active = active_by_month(terms, month_index("start_date") + 1, month_index("end_date"), w0, w1, ["_all"])
    ended = (
        terms.where(F.col("end_date").isNotNull())
        .groupBy(month_index("end_date").alias("_m"))
        .agg(F.count(F.lit(1)).alias("ended"))
        .where(F.col("_m").between(w0, w1))
    )
    spine = active.select("_m").distinct().unionByName(
        ended.sparkSession.range(w0, w1 + 1).select(F.col("id").cast("int").alias("_m"))
    ).distinct()
    joined = spine.join(active.drop("_all"), "_m", "left").join(ended, "_m", "left")
    active_col = F.coalesce(F.col("active"), F.lit(0)).cast("bigint")
    ended_col = F.coalesce(F.col("ended"), F.lit(0)).cast("bigint")
    return joined.select(
        month_from_index(F.col("_m")).alias("month"),
        active_col.alias("active_at_start"),
        ended_col.alias("ended"),
        F.when(active_col > 0, ended_col / active_col).alias("churn_rate"),
    )


def churn_by_month(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, n: int = 60) -> DataFrame:
    """Subscriptions ending in each month over those active at its start."""
    return churn_of(scan_tables(spark, source_dir, ["subscriptions"])["subscriptions"], as_of, n)


def package_ancestry_of(groups: DataFrame) -> DataFrame:
    return ancestors(distinct_by_key(groups, "group_id"), "group_id", "parent_group_id")


def package_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every package with each ancestor through the parent links and the distance."""
    return package_ancestry_of(scan_tables(spark, source_dir, ["channel_groups"])["channel_groups"])


def package_subtree_of(groups: DataFrame, subscriptions: DataFrame) -> DataFrame:
    own = subscriptions.where(F.col("is_active")).groupBy("group_id").agg(F.count(F.lit(1)).alias("own"))
    lineage = package_ancestry_of(groups)
    subtree = (
        lineage.join(own, "group_id", "inner")
        .groupBy(F.col("ancestor_group_id").alias("group_id"))
        .agg(F.sum("own").alias("subtree"))
    )
    packages = distinct_by_key(groups, "group_id").select("group_id", "group_name")
    return packages.join(own, "group_id", "left").join(subtree, "group_id", "left").select(
        "group_id",
        "group_name",
        F.coalesce("own", F.lit(0)).cast("bigint").alias("own_subscriptions"),
        F.coalesce("subtree", F.lit(0)).cast("bigint").alias("subtree_subscriptions"),
    )


def package_subtree_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active subscriptions per package, own and including extending packages."""
    t = scan_tables(spark, source_dir, ["channel_groups", "subscriptions"])
    return package_subtree_of(t["channel_groups"], t["subscriptions"])


def overlapping_pairs_of(subscriptions: DataFrame) -> DataFrame:
    """Pairs of one subscriber's subscriptions whose ranges share a day.

    Of each pair, the one starting first (ties by id) is spread over the
    months it covers, and the other is keyed by its start month: an
    equi-join on (subscriber, month) finds exactly the pairs where the later
    start falls inside the earlier term, so candidate pairs track the
    overlaps found instead of every pair of a subscriber's terms. Only
    subscribers with several terms have months made for them. Spark takes
    the months for as small as the terms and would broadcast them; the
    merge join keeps them out of the driver.
    """
    terms = _valid_terms(subscriptions).select("subscriber_id", "subscription_id", "start_date", "end_date")
    horizon = terms.agg(F.max("start_date")).first()[0]
    if horizon is None:
        return subscriptions.sparkSession.createDataFrame(
            [], "subscriber_id bigint, subscription_id_a bigint, subscription_id_b bigint, overlap_start date, overlap_end date"
        )
    several = terms.groupBy("subscriber_id").count().where("count > 1")
    last = F.least(F.coalesce(F.col("end_date"), F.lit(horizon)), F.lit(horizon))
    earlier = terms.join(several.hint("merge"), "subscriber_id", "left_semi").select(
        "subscriber_id",
        F.col("subscription_id").alias("id_a"),
        F.col("start_date").alias("start_a"),
        F.col("end_date").alias("end_a"),
        F.explode(F.sequence(month_index("start_date"), month_index(last))).alias("_m"),
    )
    later = terms.select(
        "subscriber_id",
        F.col("subscription_id").alias("id_b"),
        F.col("start_date").alias("start_b"),
        F.col("end_date").alias("end_b"),
        month_index("start_date").alias("_m"),
    )
    first_is_a = (F.col("start_a") < F.col("start_b")) | ((F.col("start_a") == F.col("start_b")) & (F.col("id_a") < F.col("id_b")))
    inside = F.col("end_a").isNull() | (F.col("start_b") <= F.col("end_a"))
    pairs = earlier.hint("merge").join(later, ["subscriber_id", "_m"]).where(first_is_a & inside)
    return pairs.select(
        "subscriber_id",
        F.least("id_a", "id_b").alias("subscription_id_a"),
        F.greatest("id_a", "id_b").alias("subscription_id_b"),
        F.col("start_b").alias("overlap_start"),
        F.least("end_a", "end_b").alias("overlap_end"),
    )


def overlapping_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of one subscriber's subscriptions with overlapping date ranges."""
    return overlapping_pairs_of(scan_tables(spark, source_dir, ["subscriptions"])["subscriptions"])


# ------------------------------------------------------- result SQL

_SPINE = "(SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS m)"

RECURRING_REVENUE_BY_PACKAGE_SQL = f"""
SELECT mo.m AS month, s.group_id, count(*) AS active_subscriptions,
       CAST(count(*) * g.monthly_price AS DECIMAL(30,2)) AS recurring_revenue
FROM {_SPINE} mo
JOIN subscriptions s ON s.start_date <= last_day(mo.m) AND (s.end_date IS NULL OR s.end_date >= mo.m)
JOIN channel_groups g ON g.group_id = s.group_id
WHERE s.end_date IS NULL OR s.end_date >= s.start_date
GROUP BY mo.m, s.group_id, g.monthly_price
"""

CHURN_BY_MONTH_SQL = f"""
WITH v AS (SELECT * FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date),
c AS (
    SELECT mo.m AS month,
           (SELECT count(*) FROM v WHERE v.start_date < mo.m AND (v.end_date IS NULL OR v.end_date >= mo.m)) AS active_at_start,
           (SELECT count(*) FROM v WHERE date_trunc('month', v.end_date) = mo.m) AS ended
    FROM {_SPINE} mo
)
SELECT month, active_at_start, ended, CASE WHEN active_at_start = 0 THEN NULL ELSE ended / active_at_start END AS churn_rate
FROM c
"""

PACKAGE_ANCESTRY_SQL = """
WITH RECURSIVE walk(group_id, ancestor_group_id, depth) AS (
    SELECT group_id, group_id, 0 FROM channel_groups
    UNION ALL
    SELECT w.group_id, g.parent_group_id, w.depth + 1
    FROM walk w JOIN channel_groups g ON g.group_id = w.ancestor_group_id
    JOIN channel_groups p ON p.group_id = g.parent_group_id
    WHERE w.depth < (SELECT count(*) FROM channel_groups)
)
SELECT group_id, ancestor_group_id, CAST(min(depth) AS INT) AS depth FROM walk GROUP BY 1, 2
"""

PACKAGE_SUBTREE_SUBSCRIPTIONS_SQL = f"""
WITH anc AS ({PACKAGE_ANCESTRY_SQL}),
own AS (SELECT group_id, count(*) AS n FROM subscriptions WHERE is_active GROUP BY 1)
SELECT g.group_id, g.group_name, coalesce(o.n, 0) AS own_subscriptions,
       coalesce((SELECT sum(o2.n) FROM anc a JOIN own o2 ON o2.group_id = a.group_id
                 WHERE a.ancestor_group_id = g.group_id), 0) AS subtree_subscriptions
FROM channel_groups g LEFT JOIN own o ON o.group_id = g.group_id
"""

OVERLAPPING_SUBSCRIPTIONS_SQL = """
WITH v AS (SELECT * FROM subscriptions WHERE end_date IS NULL OR end_date >= start_date)
SELECT a.subscriber_id, a.subscription_id AS subscription_id_a, b.subscription_id AS subscription_id_b,
       greatest(a.start_date, b.start_date) AS overlap_start,
       CASE WHEN a.end_date IS NULL THEN b.end_date WHEN b.end_date IS NULL THEN a.end_date
            ELSE least(a.end_date, b.end_date) END AS overlap_end
FROM v a JOIN v b ON a.subscriber_id = b.subscriber_id AND a.subscription_id < b.subscription_id
WHERE (a.end_date IS NULL OR b.start_date <= a.end_date) AND (b.end_date IS NULL OR a.start_date <= b.end_date)
"""

RECURRING_REVENUE_MOVEMENTS_SQL = """
WITH m AS (SELECT CAST(unnest(generate_series(DATE '1990-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
     r AS (SELECT s.subscriber_id, m.month, sum(g.monthly_price) AS revenue
           FROM subscriptions s JOIN channel_groups g ON g.group_id = s.group_id
           JOIN m ON s.start_date <= last_day(m.month) AND (s.end_date IS NULL OR s.end_date >= m.month)
           WHERE s.end_date IS NULL OR s.end_date >= s.start_date
           GROUP BY 1, 2 HAVING sum(g.monthly_price) != 0),
     f AS (SELECT subscriber_id, min(month) AS first_month FROM r GROUP BY 1),
     c AS (SELECT coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month, coalesce(a.revenue, 0) AS now,
                  coalesce(b.revenue, 0) AS before, a.month = f.first_month AS is_first
           FROM r a FULL JOIN r b ON a.subscriber_id IS NOT DISTINCT FROM b.subscriber_id AND a.month = b.month + INTERVAL 1 MONTH
           LEFT JOIN f ON f.subscriber_id IS NOT DISTINCT FROM a.subscriber_id)
SELECT m.month, coalesce(sum(before), 0) AS opening,
       coalesce(sum(now) FILTER (before = 0 AND is_first), 0) AS new,
       coalesce(sum(now) FILTER (before = 0 AND NOT is_first), 0) AS returned,
       coalesce(sum(now - before) FILTER (before != 0 AND now > before), 0) AS expansion,
       coalesce(sum(now - before) FILTER (now != 0 AND now < before), 0) AS contraction,
       coalesce(sum(-before) FILTER (now = 0), 0) AS lost, coalesce(sum(now), 0) AS closing
FROM m LEFT JOIN c ON c.month = m.month WHERE m.month >= DATE '2021-01-01' GROUP BY 1
"""
