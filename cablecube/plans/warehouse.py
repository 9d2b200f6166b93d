"""Star-schema loads: calendar, dimensions with surrogate keys, and facts.

Each load is a function from DataFrames to DataFrames followed by a write
to a ``TableStore``. Dimension keys are dense and continue after the
existing maximum; appending loads skip business keys already loaded, so
re-runs and restarts never double rows (``mode="append"`` keeps the literal
append-everything behaviour). ``build_warehouse`` runs every load in
dependency order and can resume after a stop without redoing finished loads.
"""

from __future__ import annotations

import datetime as _dt
import functools
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.functions.dates import date_key, day_name, iso_weekday, month_name, month_part, to_date_value
from cablecube.operators.keys import assign_dense_keys, max_key
from cablecube.operators.lookups import distinct_by_key, lookup_no_match, update_by_key
from cablecube.plans.facts import order_fact_rows, payment_fact_rows, payment_lookup, payment_method_members, split_payment_lookup
from cablecube.sources.schemas import WAREHOUSE_SCHEMAS
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

DEFAULT_CALENDAR = (_dt.date(2015, 1, 1), _dt.date(2030, 12, 31))

WAREHOUSE_TABLES = (
    "dim_date",
    "dim_subscribers",
    "dim_channel_group",
    "dim_movie",
    "dim_payment_method",
    "dim_channel",
    "fact_orders",
    "fact_subscriptions",
    "fact_invoices",
    "fact_payments",
)


def _shape(df: DataFrame, table: str) -> DataFrame:
    """Select and cast to a warehouse table's declared columns."""
    schema = WAREHOUSE_SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])


# ------------------------------------------------------------------ calendar


def dim_date_rows(spark: SparkSession, start=DEFAULT_CALENDAR[0], end=DEFAULT_CALENDAR[1]) -> DataFrame:
    """Ten calendar columns per day from ``start`` to ``end``, both included."""
    bounds = spark.createDataFrame([(to_date_value(start), to_date_value(end))], "lo date, hi date")
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    wd = iso_weekday("full_date")
    return _shape(
        days.select(
            date_key("full_date").alias("date_key"),
            "full_date",
            F.year("full_date").alias("year"),
            F.month("full_date").alias("month"),
            month_name("full_date").alias("month_name"),
            F.quarter("full_date").alias("quarter"),
            F.dayofmonth("full_date").alias("day_of_month"),
            wd.alias("day_of_week"),
            day_name("full_date").alias("day_name"),
            (wd >= 6).alias("is_weekend"),
        ),
        "dim_date",
    )


# ---------------------------------------------------------------- dimensions


def dim_subscribers_rows(subscribers: DataFrame, existing: DataFrame) -> DataFrame:
    """New dimension rows for subscriber ids the dimension lacks (type 0)."""
    new = lookup_no_match(subscribers, existing, "subscriber_id")
    keyed = assign_dense_keys(new, ["subscriber_id"], "subscriber_key", max_key(existing, "subscriber_key"))
    return _shape(keyed.withColumn("registration_date_key", F.lit(None).cast("int")), "dim_subscribers")


def dim_channel_group_rows(groups: DataFrame, existing: DataFrame) -> DataFrame:
    """The whole package dimension after an upsert from the source (type 1).

    Matched rows keep their key and take every attribute from the source,
    NULLs included; unmatched old rows stay; new packages get new keys.
    """
    source = distinct_by_key(groups, "group_id")
    cols = ["group_name", "monthly_price", "parent_group_id"]
    updated = update_by_key(existing, source, "group_id", cols)
    new = lookup_no_match(source, existing, "group_id")
    keyed = assign_dense_keys(new, ["group_id"], "group_key", max_key(existing, "group_key"))
    return _shape(updated, "dim_channel_group").unionByName(_shape(keyed, "dim_channel_group"))


def movie_rejects(movies: DataFrame) -> DataFrame:
    """Movies whose text does not fit the dimension, one row per failing column."""
    failing = F.array_compact(
        F.array(
            F.when(F.char_length("title") > 255, F.lit("title")),
            F.when(F.char_length("genre") > 50, F.lit("genre")),
        )
    )
    return (
        movies.withColumn("_failing", failing)
        .where(F.size("_failing") > 0)
        .select("movie_id", "title", "genre", "release_year", "rental_price", F.explode("_failing").alias("failing_column"))
    )


def dim_movie_rows(movies: DataFrame, existing: DataFrame, mode: str = "skip") -> DataFrame:
    """New movie dimension rows: strict lengths, unseen ids (or all in append mode)."""
    fits = movies.where(
        F.coalesce(F.char_length("title") <= 255, F.lit(True)) & F.coalesce(F.char_length("genre") <= 50, F.lit(True))
    )
    if mode == "skip":
        fits = lookup_no_match(distinct_by_key(fits, "movie_id"), existing, "movie_id")
    order = ["movie_id"] if mode == "skip" else ["movie_id", "title", "genre", "release_year", "rental_price"]
    keyed = assign_dense_keys(fits, order, "movie_key", max_key(existing, "movie_key"))
    return _shape(keyed, "dim_movie")


def dim_payment_method_rows(payments: DataFrame, existing: DataFrame | None) -> DataFrame:
    """The whole method dimension: existing members plus names it lacks."""
    return _shape(payment_method_members(payments, existing), "dim_payment_method")


def dim_channel_rows(channels: DataFrame, existing: DataFrame) -> DataFrame:
    new = lookup_no_match(distinct_by_key(channels, "channel_id"), existing, "channel_id")
    keyed = assign_dense_keys(new, ["channel_id"], "channel_key", max_key(existing, "channel_key"))
    return _shape(keyed, "dim_channel")


# --------------------------------------------------------------------- facts


def fact_orders_rows(rentals: DataFrame, existing: DataFrame, mode: str = "skip") -> DataFrame:
    """Order fact rows for order ids the fact lacks (every row in append mode)."""
    if mode == "append":
        return _shape(rentals.select("order_id", date_key("order_date").alias("date_key"), "subscriber_id", "movie_id", "amount"), "fact_orders")
    return _shape(lookup_no_match(order_fact_rows(rentals), existing, "order_id"), "fact_orders")


def fact_subscriptions_rows(subscriptions: DataFrame, existing: DataFrame) -> DataFrame:
    """Active subscriptions the fact lacks, with start and end date keys."""
    active = subscriptions.where(F.col("is_active"))
    rows = distinct_by_key(active, "subscription_id").select(
        "subscription_id",
        "subscriber_id",
        "group_id",
        date_key("start_date").alias("start_date_key"),
        date_key("end_date").alias("end_date_key"),
        "is_active",
    )
    return _shape(lookup_no_match(rows, existing, "subscription_id"), "fact_subscriptions")


def fact_invoices_rows(invoices: DataFrame) -> DataFrame:
    """The invoice fact: a date key instead of the invoice and due dates."""
    return _shape(
        invoices.select("invoice_id", date_key("invoice_date").alias("date_key"), "subscriber_id", "total_amount", "is_paid"),
        "fact_invoices",
    )


def fact_payments_rows(payments: DataFrame, invoices: DataFrame, methods: DataFrame, trim: bool = False):
    """The payment fact and its rejected payments."""
    fact, rejects = payment_fact_rows(payments, invoices, methods, trim)
    return _shape(fact, "fact_payments"), rejects


# ------------------------------------------------------------- stored loads


def load_dim_subscribers(store: TableStore, subscribers: DataFrame, existing: DataFrame | None = None, tag=None) -> DataFrame:
    """Append unseen subscribers; existing rows are never touched."""
    # Both writes become visible together, so a stopped run leaves no half-loaded table under its tag.
    with store.batch():
        if not store.exists("dim_subscribers"):
            base = existing if existing is not None else _empty(subscribers.sparkSession, "dim_subscribers")
            store.replace("dim_subscribers", _shape(base, "dim_subscribers"), tag)
        current = store.read("dim_subscribers", WAREHOUSE_SCHEMAS["dim_subscribers"])
        return store.append("dim_subscribers", dim_subscribers_rows(subscribers, current), tag)


def load_dim_channel_group(store: TableStore, groups: DataFrame, existing: DataFrame | None = None, tag=None) -> DataFrame:
    """Upsert the package dimension in one replace."""
    if store.exists("dim_channel_group"):
        current = store.read("dim_channel_group", WAREHOUSE_SCHEMAS["dim_channel_group"])
    else:
        current = existing if existing is not None else _empty(groups.sparkSession, "dim_channel_group")
    rows = dim_channel_group_rows(groups, _shape(current, "dim_channel_group"))
    return store.replace("dim_channel_group", rows, tag)


def load_dim_movie(store: TableStore, movies: DataFrame, mode: str = "skip", tag=None) -> DataFrame:
    """Append fitting, unseen movies; rejected rows go to ``dim_movie_rejects``."""
    current = store.read_or_empty("dim_movie", WAREHOUSE_SCHEMAS["dim_movie"])
    with store.batch():
        store.replace("dim_movie_rejects", movie_rejects(movies), tag)
        stored = store.append("dim_movie", dim_movie_rows(movies, current, mode), tag)
    return stored


def load_dim_payment_method(store: TableStore, payments: DataFrame, tag=None) -> DataFrame:
    existing = store.read("dim_payment_method", WAREHOUSE_SCHEMAS["dim_payment_method"]) if store.exists("dim_payment_method") else None
    return store.replace("dim_payment_method", dim_payment_method_rows(payments, existing), tag)


def load_dim_channel(store: TableStore, channels: DataFrame, tag=None) -> DataFrame:
    current = store.read_or_empty("dim_channel", WAREHOUSE_SCHEMAS["dim_channel"])
    return store.append("dim_channel", dim_channel_rows(channels, current), tag)


def load_dim_date(store: TableStore, spark: SparkSession, start=DEFAULT_CALENDAR[0], end=DEFAULT_CALENDAR[1], tag=None) -> DataFrame:
    return store.replace("dim_date", dim_date_rows(spark, start, end), tag)


def load_fact_orders(store: TableStore, rentals: DataFrame, mode: str = "skip", tag=None) -> DataFrame:
    """Append unseen orders to the fact, which is stored by month."""
    schema = WAREHOUSE_SCHEMAS["fact_orders"]
    rows = fact_orders_rows(rentals, store.read_or_empty("fact_orders", schema), mode)
    store.write_parts("fact_orders", rows, month_part("date_key"), tag=tag)
    return store.read("fact_orders", schema)


def load_fact_subscriptions(store: TableStore, subscriptions: DataFrame, tag=None) -> DataFrame:
    current = store.read_or_empty("fact_subscriptions", WAREHOUSE_SCHEMAS["fact_subscriptions"])
    return store.append("fact_subscriptions", fact_subscriptions_rows(subscriptions, current), tag)


def load_fact_invoices(store: TableStore, invoices: DataFrame, tag=None) -> DataFrame:
    return store.replace("fact_invoices", fact_invoices_rows(invoices), tag)


def load_fact_payments(store: TableStore, payments: DataFrame, invoices: DataFrame, trim: bool = False, tag=None) -> DataFrame:
    """Reload the payment fact; the method dimension is built or extended first."""
    if tag is not None and store.has_tag("dim_payment_method", tag):
        methods = store.read("dim_payment_method", WAREHOUSE_SCHEMAS["dim_payment_method"])
    else:
        methods = load_dim_payment_method(store, payments, tag)
    # Both outputs come from one evaluation of the lookup.
    looked_up = payment_lookup(payments, invoices, methods, trim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fact, rejects = split_payment_lookup(looked_up)
        with store.batch():
            store.replace("fact_payments_rejects", rejects, tag)
            stored = store.replace("fact_payments", _shape(fact, "fact_payments"), tag)
    finally:
        looked_up.unpersist()
    return stored


SOURCE_TABLES = (
    "channel_groups",
    "warehouse_groups",
    "channels",
    "subscribers",
    "warehouse_subscribers",
    "subscriptions",
    "movies",
    "rentals",
    "invoices",
    "payments",
)


def build_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str, run_tag: str | None = None, parallel_loads: int = 4
) -> TableStore:
    """Run every load in dependency order into ``warehouse_dir``.

    Loads already committed under ``run_tag`` are skipped, so a stopped run
    resumes where it stopped when called again with the same tag. Up to
    ``parallel_loads`` independent loads are submitted at once from driver
    threads, so small loads share the cluster instead of queueing.
    """
    tag = run_tag or uuid.uuid4().hex
    store = TableStore(spark, warehouse_dir)
    t = scan_tables(spark, source_dir, SOURCE_TABLES)
    steps = [
        ("dim_date", lambda: load_dim_date(store, spark, tag=tag)),
        ("dim_subscribers", lambda: load_dim_subscribers(store, t["subscribers"], t["warehouse_subscribers"], tag)),
        ("dim_channel_group", lambda: load_dim_channel_group(store, t["channel_groups"], t["warehouse_groups"], tag)),
        ("dim_movie", lambda: load_dim_movie(store, t["movies"], tag=tag)),
        ("dim_payment_method", lambda: load_dim_payment_method(store, t["payments"], tag)),
        ("dim_channel", lambda: load_dim_channel(store, t["channels"], tag)),
        ("fact_orders", lambda: load_fact_orders(store, t["rentals"], tag=tag)),
        ("fact_subscriptions", lambda: load_fact_subscriptions(store, t["subscriptions"], tag)),
        ("fact_invoices", lambda: load_fact_invoices(store, t["invoices"], tag)),
        ("fact_payments", lambda: load_fact_payments(store, t["payments"], t["invoices"], tag=tag)),
    ]
    # Loads that depend on nothing else run concurrently; the payment fact
    # waits for the method dimension it extends.
    independent = [(t, run) for t, run in steps if t not in ("dim_payment_method", "fact_payments")]
    dependent = [(t, run) for t, run in steps if t in ("dim_payment_method", "fact_payments")]
    todo = [(t, run) for t, run in independent if not store.has_tag(t, tag)]
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_loads, len(todo) or 1))) as pool:
        for future in [pool.submit(run) for _, run in todo]:
            future.result()
    for table, run in dependent:
        if not store.has_tag(table, tag):
            run()
    return store


def warehouse_row_counts(store: TableStore) -> DataFrame:
    """Row count of each warehouse table, as one lazy union of counts."""
    counts = [
        store.read(name, WAREHOUSE_SCHEMAS[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in WAREHOUSE_TABLES
    ]
    return functools.reduce(DataFrame.unionByName, counts)


# ------------------------------------------------------------- entry jobs


def _fresh(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, fresh_folder(spark, job))


def dim_subscribers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriber dimension after adding unseen subscribers to the given one."""
    t = scan_tables(spark, source_dir, ["subscribers", "warehouse_subscribers"])
    return load_dim_subscribers(_fresh(spark, "dim_subscribers"), t["subscribers"], t["warehouse_subscribers"])


def dim_channel_group_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Package dimension after a type 1 upsert of the given one."""
    t = scan_tables(spark, source_dir, ["channel_groups", "warehouse_groups"])
    return load_dim_channel_group(_fresh(spark, "dim_channel_group"), t["channel_groups"], t["warehouse_groups"])


def dim_movie_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie dimension loaded with strict lengths into an empty dimension."""
    t = scan_tables(spark, source_dir, ["movies"])
    return load_dim_movie(_fresh(spark, "dim_movie"), t["movies"])


def dim_payment_method_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment-method dimension from the distinct cleaned method names."""
    t = scan_tables(spark, source_dir, ["payments"])
    return load_dim_payment_method(_fresh(spark, "dim_payment_method"), t["payments"])


def dim_channel_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel dimension loaded into an empty dimension."""
    t = scan_tables(spark, source_dir, ["channels"])
    return load_dim_channel(_fresh(spark, "dim_channel"), t["channels"])


def fact_orders_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact: one row per distinct order id with its date key."""
    t = scan_tables(spark, source_dir, ["rentals"])
    return load_fact_orders(_fresh(spark, "fact_orders"), t["rentals"])


def fact_subscriptions_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription fact of the active subscriptions."""
    t = scan_tables(spark, source_dir, ["subscriptions"])
    return load_fact_subscriptions(_fresh(spark, "fact_subscriptions"), t["subscriptions"])


def fact_invoices_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoice fact reloaded from the invoices table."""
    t = scan_tables(spark, source_dir, ["invoices"])
    return load_fact_invoices(_fresh(spark, "fact_invoices"), t["invoices"])


def fact_payments_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact with subscriber, date key and method key attached."""
    t = scan_tables(spark, source_dir, ["payments", "invoices"])
    return load_fact_payments(_fresh(spark, "fact_payments"), t["payments"], t["invoices"])


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all loads into a fresh warehouse and report each table's row count."""
    store = build_warehouse(spark, source_dir, fresh_folder(spark, "warehouse"))
    return warehouse_row_counts(store)


# ------------------------------------------------------ cube key checks

DIMENSION_RELATIONS = (
    ("fact_orders", "date_key", "dim_date", "date_key"),
    ("fact_orders", "subscriber_id", "dim_subscribers", "subscriber_id"),
    ("fact_orders", "movie_id", "dim_movie", "movie_id"),
    ("fact_payments", "date_key", "dim_date", "date_key"),
    ("fact_payments", "subscriber_id", "dim_subscribers", "subscriber_id"),
    ("fact_payments", "payment_method_key", "dim_payment_method", "payment_method_key"),
)


def dimension_key_violations(facts: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    """Duplicate dimension keys and fact keys that are NULL or missing.

    Fact keys are counted first (a partial aggregate, so a hot key is
    combined map-side); only the distinct fact keys meet the dimension.
    """
    out = []
    for fact, column, dim, key in DIMENSION_RELATIONS:
        relation = F.lit(f"{fact}.{column}").alias("relation")
        dim_counts = dims[dim].groupBy(F.col(key).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        dup = dim_counts.where(F.col("key_value").isNotNull() & (F.col("row_count") > 1)).select(
            relation, F.lit("duplicate").alias("rule"), "key_value", "row_count"
        )
        fact_counts = facts[fact].groupBy(F.col(column).cast("bigint").alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        nulls = fact_counts.where(F.col("key_value").isNull()).select(relation, F.lit("null").alias("rule"), "key_value", "row_count")
        missing = (
            fact_counts.where(F.col("key_value").isNotNull())
            .join(dim_counts.select("key_value"), "key_value", "left_anti")
            .select(relation, F.lit("missing").alias("rule"), "key_value", "row_count")
        )
        out += [dup, nulls, missing]
    return functools.reduce(DataFrame.unionByName, out)


def check_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, then report key problems that would stop cube processing."""
    store = build_warehouse(spark, source_dir, fresh_folder(spark, "warehouse"))
    facts = {n: store.read(n, WAREHOUSE_SCHEMAS[n]) for n in ("fact_orders", "fact_payments")}
    dims = {n: store.read(n, WAREHOUSE_SCHEMAS[n]) for n in ("dim_date", "dim_subscribers", "dim_movie", "dim_payment_method")}
    return dimension_key_violations(facts, dims)


# ---------------------------------------------------------- incremental


def merge_orders(store: TableStore, batch: DataFrame, tag=None) -> DataFrame:
    """Upsert a batch of order fact rows by order_id, rewriting only the months it touches.

    A batch row replaces the stored row with its order_id, other batch rows
    are inserted and unmatched stored rows stay. Touched are the months of the
    batch and those that its stored rows leave. They change together and only
    when fully written, so readers never see a half merge, and re-running the
    same merge gives the same table.
    """
    schema = WAREHOUSE_SCHEMAS["fact_orders"]
    month = month_part("date_key")
    incoming = _shape(distinct_by_key(batch, "order_id"), "fact_orders")
    left = store.read("fact_orders", schema).join(incoming.select("order_id"), "order_id", "left_semi")
    touched = [row[0] for row in incoming.select(month).union(left.select(month)).distinct().collect()]
    if touched:
        kept = store.read_parts("fact_orders", schema, touched).join(incoming.select("order_id"), "order_id", "left_anti")
        store.write_parts("fact_orders", kept.unionByName(incoming), month, touched, tag)
    return store.read("fact_orders", schema)


# ------------------------------------------------------- result SQL
# Independent statements of the loads' results for DuckDB, over the
# source tables registered as views under their own names.

DIM_SUBSCRIBERS_SQL = """
SELECT subscriber_key, subscriber_id, full_name, email, address, registration_date,
       registration_date_key, is_active FROM warehouse_subscribers
UNION ALL
SELECT (SELECT coalesce(max(subscriber_key), 0) FROM warehouse_subscribers)
         + row_number() OVER (ORDER BY s.subscriber_id),
       s.subscriber_id, s.full_name, s.email, s.address, s.registration_date, CAST(NULL AS INT), s.is_active
FROM subscribers s
WHERE s.subscriber_id NOT IN (SELECT subscriber_id FROM warehouse_subscribers WHERE subscriber_id IS NOT NULL)
"""

DIM_CHANNEL_GROUP_SQL = """
SELECT w.group_key, w.group_id,
       CASE WHEN g.group_id IS NULL THEN w.group_name ELSE g.group_name END AS group_name,
       CASE WHEN g.group_id IS NULL THEN w.monthly_price ELSE g.monthly_price END AS monthly_price,
       CASE WHEN g.group_id IS NULL THEN w.parent_group_id ELSE g.parent_group_id END AS parent_group_id
FROM warehouse_groups w LEFT JOIN channel_groups g ON g.group_id = w.group_id
UNION ALL
SELECT (SELECT coalesce(max(group_key), 0) FROM warehouse_groups) + row_number() OVER (ORDER BY g.group_id),
       g.group_id, g.group_name, g.monthly_price, g.parent_group_id
FROM channel_groups g
WHERE g.group_id NOT IN (SELECT group_id FROM warehouse_groups WHERE group_id IS NOT NULL)
"""

DIM_MOVIE_SQL = """
SELECT row_number() OVER (ORDER BY movie_id) AS movie_key, movie_id, title, genre, release_year, rental_price
FROM movies
WHERE coalesce(length(title) <= 255, true) AND coalesce(length(genre) <= 50, true)
"""

DIM_PAYMENT_METHOD_SQL = """
SELECT row_number() OVER (ORDER BY method_name) AS payment_method_key, method_name
FROM (SELECT DISTINCT upper(trim(payment_method, ' ')) AS method_name FROM payments WHERE payment_method IS NOT NULL)
"""

DIM_CHANNEL_SQL = """
SELECT row_number() OVER (ORDER BY channel_id) AS channel_key, channel_id, channel_name, genre, group_id
FROM channels
"""

FACT_ORDERS_SQL = """
SELECT DISTINCT order_id, CAST(strftime(order_date, '%Y%m%d') AS INT) AS date_key, subscriber_id, movie_id, amount
FROM rentals
"""

FACT_SUBSCRIPTIONS_SQL = """
SELECT subscription_id, subscriber_id, group_id, CAST(strftime(start_date, '%Y%m%d') AS INT) AS start_date_key,
       CAST(strftime(end_date, '%Y%m%d') AS INT) AS end_date_key, is_active
FROM subscriptions WHERE is_active
"""

FACT_INVOICES_SQL = """
SELECT invoice_id, CAST(strftime(invoice_date, '%Y%m%d') AS INT) AS date_key, subscriber_id, total_amount, is_paid
FROM invoices
"""

FACT_PAYMENTS_SQL = """
SELECT p.payment_id, CAST(strftime(p.payment_date, '%Y%m%d') AS INT) AS date_key, i.subscriber_id, p.invoice_id,
       d.payment_method_key, p.amount_paid
FROM (SELECT DISTINCT * FROM payments) p
JOIN invoices i ON i.invoice_id = p.invoice_id
JOIN (SELECT row_number() OVER (ORDER BY method_name) AS payment_method_key, method_name
      FROM (SELECT DISTINCT upper(trim(payment_method, ' ')) AS method_name FROM payments
            WHERE payment_method IS NOT NULL)) d
  ON d.method_name = upper(p.payment_method)
"""

WAREHOUSE_BUILD_SQL = f"""
SELECT 'dim_date' AS table_name, CAST(date_diff('day', DATE '2015-01-01', DATE '2030-12-31') + 1 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_subscribers', count(*) FROM ({DIM_SUBSCRIBERS_SQL})
UNION ALL SELECT 'dim_channel_group', count(*) FROM ({DIM_CHANNEL_GROUP_SQL})
UNION ALL SELECT 'dim_movie', count(*) FROM ({DIM_MOVIE_SQL})
UNION ALL SELECT 'dim_payment_method', count(*) FROM ({DIM_PAYMENT_METHOD_SQL})
UNION ALL SELECT 'dim_channel', count(*) FROM ({DIM_CHANNEL_SQL})
UNION ALL SELECT 'fact_orders', count(*) FROM ({FACT_ORDERS_SQL})
UNION ALL SELECT 'fact_subscriptions', count(*) FROM ({FACT_SUBSCRIPTIONS_SQL})
UNION ALL SELECT 'fact_invoices', count(*) FROM ({FACT_INVOICES_SQL})
UNION ALL SELECT 'fact_payments', count(*) FROM ({FACT_PAYMENTS_SQL})
"""

CHECK_DIMENSION_KEYS_SQL = f"""
WITH dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key
    FROM (SELECT unnest(generate_series(DATE '2015-01-01', DATE '2030-12-31', INTERVAL 1 DAY)) AS d)
),
dim_subscribers AS ({DIM_SUBSCRIBERS_SQL}),
dim_movie AS ({DIM_MOVIE_SQL}),
dim_payment_method AS ({DIM_PAYMENT_METHOD_SQL}),
fact_orders AS ({FACT_ORDERS_SQL}),
fact_payments AS ({FACT_PAYMENTS_SQL}),
rel(relation, fact_key, dim_key) AS (
    SELECT 'fact_orders.date_key', CAST(f.date_key AS BIGINT), NULL FROM fact_orders f
    UNION ALL SELECT 'fact_orders.subscriber_id', f.subscriber_id, NULL FROM fact_orders f
    UNION ALL SELECT 'fact_orders.movie_id', f.movie_id, NULL FROM fact_orders f
    UNION ALL SELECT 'fact_payments.date_key', CAST(f.date_key AS BIGINT), NULL FROM fact_payments f
    UNION ALL SELECT 'fact_payments.subscriber_id', f.subscriber_id, NULL FROM fact_payments f
    UNION ALL SELECT 'fact_payments.payment_method_key', f.payment_method_key, NULL FROM fact_payments f
),
dims(relation, dim_key) AS (
    SELECT 'fact_orders.date_key', date_key FROM dim_date
    UNION ALL SELECT 'fact_orders.subscriber_id', subscriber_id FROM dim_subscribers
    UNION ALL SELECT 'fact_orders.movie_id', movie_id FROM dim_movie
    UNION ALL SELECT 'fact_payments.date_key', date_key FROM dim_date
    UNION ALL SELECT 'fact_payments.subscriber_id', subscriber_id FROM dim_subscribers
    UNION ALL SELECT 'fact_payments.payment_method_key', payment_method_key FROM dim_payment_method
)
SELECT relation, 'duplicate' AS rule, dim_key AS key_value, count(*) AS row_count
FROM dims WHERE dim_key IS NOT NULL GROUP BY relation, dim_key HAVING count(*) > 1
UNION ALL
SELECT relation, 'null', NULL, count(*) FROM rel WHERE fact_key IS NULL GROUP BY relation
UNION ALL
SELECT r.relation, 'missing', r.fact_key, count(*) FROM rel r
WHERE r.fact_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dims d WHERE d.relation = r.relation AND d.dim_key = r.fact_key)
GROUP BY r.relation, r.fact_key
"""
