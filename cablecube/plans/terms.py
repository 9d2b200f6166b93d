"""What subscribers held at a given day: the package behind each rental, its revenue levels, channel reach."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.functions.dates import date_only, month_from_index, month_index, month_start
from cablecube.functions.text import format_label
from cablecube.operators.expand import expand_month_range
from cablecube.plans.facts import distinct_orders
from cablecube.plans.subscriptions import package_ancestry_of
from cablecube.sources.tables import scan_tables


def terms_by_month(subscriptions: DataFrame, until) -> DataFrame:
    """subscriber_id, month, whole and days: the latest begun subscription of each day.

    ``whole`` is the latest of those in force all month, ``days`` maps days of the
    month to the latest of those that begin or end in it. The later of the two is in
    force on a day. Open subscriptions run to the month of the date ``until``.
    """
    latest = F.struct("start_date", "subscription_id", "group_id")
    end = F.coalesce("end_date", F.last_day(F.lit(until)))
    terms = subscriptions.select("subscriber_id", "start_date", latest.alias("latest"), end.alias("end"))
    months = expand_month_range(terms, month_index("start_date"), month_index("end"), "month")
    first, last = F.greatest("start_date", "month"), F.least("end", F.last_day("month"))
    complete = (first == F.col("month")) & (last == F.last_day("month"))
    # Day 0 stands for the whole month, so a term adds at most two months of single days.
    covered = F.when(complete, F.array(F.lit(0))).when(first <= last, F.sequence(F.dayofmonth(first), F.dayofmonth(last)))
    by_day = months.select("subscriber_id", "month", "latest", F.explode(covered).alias("day")).groupBy("subscriber_id", "month", "day").agg(F.max("latest").alias("latest"))
    single = F.collect_list(F.when(F.col("day") > 0, F.struct("day", "latest")))  # 31 at most
    return by_day.groupBy("subscriber_id", "month").agg(F.max(F.when(F.col("day") == 0, F.col("latest"))).alias("whole"), F.map_from_entries(single).alias("days"))


def package_at_rental_of(rentals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each order with the subscription in force on its day.

    Of several in force the one begun last counts, then the highest id. Orders meet
    the terms by subscriber and month, so a subscriber with many orders is spread
    over as many tasks as there are months.
    """
    orders = distinct_orders(rentals).select("order_id", "subscriber_id", "order_date", month_start("order_date").alias("month"))
    until = rentals.agg(F.max(date_only("order_date"))).first()[0]
    found = orders.join(terms_by_month(subscriptions, until), ["subscriber_id", "month"], "left")
    held = F.greatest("whole", F.try_element_at("days", F.dayofmonth("order_date")))
    return found.withColumn("_held", held).select("order_id", "subscriber_id", "order_date", "_held.subscription_id", "_held.group_id")


def package_at_rental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The subscription and package in force at each rental."""
    t = scan_tables(spark, source_dir, ["rentals", "subscriptions"])
    return package_at_rental_of(t["rentals"], t["subscriptions"])


PACKAGE_AT_RENTAL_SQL = """
SELECT order_id, subscriber_id, order_date, subscription_id, group_id FROM (
    SELECT o.order_id, o.subscriber_id, o.order_date, s.subscription_id, s.group_id,
           row_number() OVER (PARTITION BY o.order_id ORDER BY s.start_date DESC NULLS LAST, s.subscription_id DESC) AS nth
    FROM (SELECT DISTINCT * FROM rentals) o LEFT JOIN subscriptions s
      ON s.subscriber_id = o.subscriber_id AND s.start_date <= CAST(o.order_date AS DATE)
     AND (s.end_date IS NULL OR s.end_date >= CAST(o.order_date AS DATE))
) WHERE nth = 1
"""


# -------------------------------------------------------- revenue levels


def level_breaks(values: np.ndarray) -> list[int]:
    """Where a series is best cut into stretches of one level.

    The cost is each value's squared distance from its stretch's mean, plus
    ``3 ln(n) v`` per cut, ``v`` being half the mean squared step between neighbours.
    Of equal costs, fewer and then earlier cuts win.
    """
    n = len(values)
    if n < 2:
        return []
    values = values - values.mean()
    fine = 3 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    sums, squares = np.cumsum([0, *values]), np.cumsum([0, *values**2])
    slack = 1e-9 * max(squares[-1], 1e-300)  # costs closer than this are equal
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, n + 1):
        starts = np.arange(end)
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        costs = np.array([best[i][0] + (fine if i else 0) for i in starts]) + inside
        equal = np.flatnonzero(costs <= costs.min() + slack)
        cuts = min(([*best[i][1], int(i)] if i else [] for i in equal), key=lambda c: (len(c), c))
        best.append((float(costs.min()), cuts))
    return best[n][1]


def revenue_breaks_of(rentals: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Months in which a package's rental revenue moved to a new level, with the levels on either side."""
    span = rentals.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    months = span.select(F.explode(F.sequence(month_index("lo"), month_index("hi"))).alias("_m"))
    held = package_at_rental_of(rentals, subscriptions).where("group_id IS NOT NULL").select("order_id", "group_id")
    sums = distinct_orders(rentals).join(held, "order_id").groupBy("group_id", month_index("order_date").alias("_m")).agg(F.sum("amount").alias("_amount"))
    series = sums.groupBy("group_id").agg(F.map_from_entries(F.collect_list(F.struct("_m", "_amount"))).alias("_by_month"))  # one entry a month
    calendar = months.agg(F.sort_array(F.collect_list("_m")).alias("_months"))
    filled = F.transform("_months", lambda m: F.coalesce(F.try_element_at("_by_month", m), F.lit(0)).cast("double"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for group, first, values in zip(batch["group_id"], batch["_first"], batch["_values"]):
                edges = [0, *level_breaks(np.asarray(values)), len(values)]
                levels = [float(np.mean(values[a:b])) for a, b in zip(edges, edges[1:])]
                rows += [(group, first + at, before, after) for at, before, after in zip(edges[1:], levels, levels[1:])]
            yield pd.DataFrame(rows, columns=["group_id", "_m", "level_before", "level_after"])

    whole = series.join(F.broadcast(calendar)).select("group_id", F.element_at("_months", 1).alias("_first"), filled.alias("_values"))
    found = whole.mapInPandas(cut, "group_id long, _m int, level_before double, level_after double")
    return found.select("group_id", month_from_index("_m").alias("month"), "level_before", "level_after")


def revenue_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a package's rental revenue moved to a new level."""
    t = scan_tables(spark, source_dir, ["rentals", "subscriptions"])
    return revenue_breaks_of(t["rentals"], t["subscriptions"])


# ---------------------------------------------------------------- reach


def channel_reach_of(channels: DataFrame, groups: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Subscribers who can watch each channel, through its package or one that extends it."""
    viewers = subscriptions.where("is_active").select("subscriber_id", "group_id").distinct()
    lineage = package_ancestry_of(groups).select("group_id", "ancestor_group_id")
    reached = viewers.join(lineage, "group_id").select(F.col("ancestor_group_id").alias("group_id"), "subscriber_id").distinct().groupBy("group_id").agg(F.count(F.lit(1)).alias("reach"))
    name = F.regexp_replace(F.trim("channel_name"), "(?i) TV$", "")
    label = format_label(format_label(name, title_case=True), " TV")
    return channels.join(reached, "group_id", "left").select("channel_id", label.alias("channel_label"), "group_id", F.coalesce("reach", F.lit(0)).alias("reach"))


def channel_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many subscribers can watch each channel."""
    t = scan_tables(spark, source_dir, ["channels", "channel_groups", "subscriptions"])
    return channel_reach_of(t["channels"], t["channel_groups"], t["subscriptions"])


CHANNEL_REACH_SQL = """
WITH RECURSIVE up(group_id, ancestor) AS (
    SELECT group_id, group_id FROM channel_groups
    UNION
    SELECT u.group_id, g.parent_group_id FROM up u JOIN channel_groups g ON g.group_id = u.ancestor
    WHERE g.parent_group_id IN (SELECT group_id FROM channel_groups)
), reach AS (
    SELECT u.ancestor, count(DISTINCT s.subscriber_id) AS n FROM subscriptions s JOIN up u ON u.group_id = s.group_id WHERE s.is_active GROUP BY 1
)
SELECT DISTINCT c.channel_id,
       array_to_string(list_transform(string_split(regexp_replace(trim(c.channel_name, ' '), '(?i) TV$', ''), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') || ' TV' AS channel_label,
       c.group_id, coalesce(r.n, 0) AS reach
FROM channels c LEFT JOIN reach r ON r.ancestor = c.group_id
"""
