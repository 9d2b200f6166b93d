"""What the warehouse holds: members of cube attributes and their measures, column profiles and drift from the source."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.functions.dates import date_key
from cablecube.operators.cube import SUM_TYPE, Measure, aggregate, reaggregate
from cablecube.operators.keys import assign_dense_keys
from cablecube.operators.lookups import distinct_by_key, one_row_per_key
from cablecube.plans.warehouse import (
    WAREHOUSE_TABLES,
    build_warehouse,
    load_dim_date,
    load_dim_movie,
    load_dim_payment_method,
    load_dim_subscribers,
    load_fact_orders,
    load_fact_payments,
)
from cablecube.sources.catalog import create_namespace, create_view
from cablecube.sources.schemas import WAREHOUSE_SCHEMAS
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

#: Surrogate key of each dimension and its attributes whose members are the dimension's rows.
ROW_ATTRIBUTES = {
    "dim_date": ("date_key", ()),
    "dim_subscribers": ("subscriber_key", ("email", "full_name")),
    "dim_movie": ("movie_key", ("title",)),
    "dim_payment_method": ("payment_method_key", ("method_name",)),
}
#: Attributes with one member per distinct value.
VALUE_ATTRIBUTES = {
    "dim_date": ("date_key", "full_date", "year"),
    "dim_subscribers": ("subscriber_key", "subscriber_id", "registration_date_key", "registration_date"),
    "dim_movie": ("movie_key", "movie_id", "genre", "release_year", "rental_price"),
    "dim_payment_method": ("payment_method_key",),
}


def _member(attribute: str, key: Column, label: Column, kind: str) -> Column:
    """One member with a number and a text to order it by."""
    number = date_key(key) if kind == "date" else key * 100 if kind.startswith("decimal") else None if kind == "string" else key
    number = F.lit(None) if number is None else number
    text = key.cast("string")
    return F.struct(F.lit(attribute).alias("attribute"), number.cast("bigint").alias("_number"), text.alias("member_key"), label.cast("string").alias("label"))


def attribute_members(name: str) -> list[Column]:
    """The member that a dimension row has in each attribute of a warehouse dimension."""
    types = {f.name: f.dataType.simpleString() for f in WAREHOUSE_SCHEMAS[name].fields}
    key, by_row = ROW_ATTRIBUTES[name]
    members = [_member(a, F.col(a), F.col(a), types[a]) for a in VALUE_ATTRIBUTES[name]]
    members += [_member(a, F.col(key), F.col(a), types[key]) for a in by_row]
    if name == "dim_date":
        members += [_member(a, F.col("year") * 100 + F.col(a), F.col(a), "int") for a in ("quarter", "month")]
    return members


def attribute_names(name: str) -> list[str]:
    """Attributes in the order of ``attribute_members``."""
    return [*VALUE_ATTRIBUTES[name], *ROW_ATTRIBUTES[name][1], *(("quarter", "month") if name == "dim_date" else ())]


def dimension_members(name: str, rows: DataFrame) -> DataFrame:
    """Distinct members of every attribute of a warehouse dimension, in one pass over its rows."""
    listed = rows.select(F.explode(F.array(*attribute_members(name))).alias("_m")).select(F.lit(name).alias("dimension"), "_m.*")
    return listed.where(F.col("member_key").isNotNull()).distinct()


def numbered_members(members: DataFrame) -> DataFrame:
    """Number each attribute's members by ascending key without gathering an attribute in one task."""
    keyed = assign_dense_keys(members, ["dimension", "attribute", "_number", "member_key"], "_nth")
    first = keyed.groupBy("dimension", "attribute").agg(F.min("_nth").alias("_first"))  # one row per attribute
    order = (F.col("_nth") - F.col("_first") + 1).alias("member_order")
    return keyed.join(F.broadcast(first), ["dimension", "attribute"]).select("dimension", "attribute", order, "member_key", "label")


def cube_dimensions(store: TableStore, t: dict[str, DataFrame], tag: str | None = None) -> dict[str, DataFrame]:
    """Load the dimensions that the cube relates to its facts."""
    return {
        "dim_date": load_dim_date(store, t["movies"].sparkSession),
        "dim_subscribers": load_dim_subscribers(store, t["subscribers"], t["warehouse_subscribers"]),
        "dim_movie": load_dim_movie(store, t["movies"]),
        "dim_payment_method": load_dim_payment_method(store, t["payments"], tag),
    }


def cube_members_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of every cube attribute in key order, with their labels."""
    t = scan_tables(spark, source_dir, ["subscribers", "warehouse_subscribers", "movies", "payments"])
    dimensions = cube_dimensions(TableStore(spark, fresh_folder(spark, "members")), t)
    return numbered_members(functools.reduce(DataFrame.unionByName, [dimension_members(n, rows) for n, rows in dimensions.items()]))


# ------------------------------------------------------------ processing

#: Fact column and dimension column that relate each measure group to its dimensions.
RELATIONS = {
    "orders": {"dim_date": ("date_key", "date_key"), "dim_subscribers": ("subscriber_id", "subscriber_id"), "dim_movie": ("movie_id", "movie_id")},
    "payments": {
        "dim_date": ("date_key", "date_key"),
        "dim_subscribers": ("subscriber_id", "subscriber_id"),
        "dim_payment_method": ("payment_method_key", "payment_method_key"),
    },
}
_PROCESSED = (Measure("fact_count", "count", cast="bigint"), Measure("amount", "sum", "_amount", SUM_TYPE), Measure("min_amount", "min", "_amount"), Measure("max_amount", "max", "_amount"))


def member_measures(group: str, name: str, fact: DataFrame, amount: str, rows: DataFrame) -> DataFrame:
    """Count, sum and extremes of ``amount`` for every member of every attribute of one dimension.

    The fact is summed per dimension key before it meets the dimension, once for
    all attributes. Facts whose key finds no row go to the Unknown member.
    """
    fact_key, row_key = RELATIONS[group][name]
    summed = aggregate(fact.withColumn("_amount", F.col(amount)), [F.col(fact_key).alias("_fact_key")], _PROCESSED)
    surrogate = ROW_ATTRIBUTES[name][0]
    single = distinct_by_key(rows, row_key) if row_key == surrogate else one_row_per_key(rows, row_key, surrogate)
    members = single.select(F.col(row_key).alias("_row_key"), F.array(*attribute_members(name)).alias("_members"))
    unknown = F.array(*[F.struct(F.lit(a).alias("attribute"), F.lit(None).cast("string").alias("member_key"), F.lit(True).alias("is_unknown")) for a in attribute_names(name)])
    known = F.transform("_members", lambda m: F.struct(m.attribute.alias("attribute"), m.member_key.alias("member_key"), F.lit(False).alias("is_unknown")))
    placed = summed.join(members, F.col("_fact_key") == F.col("_row_key"), "left").withColumn("_m", F.explode(F.coalesce(known, unknown)))
    grain = [F.lit(group).alias("measure_group"), F.lit(name).alias("dimension"), F.col("_m.attribute").alias("attribute"), F.col("_m.member_key").alias("member_key"), F.col("_m.is_unknown").alias("is_unknown")]
    return reaggregate(placed, grain, _PROCESSED)


def process_cube(orders: DataFrame, payments: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The measures of both facts for every member of every attribute."""
    facts = {"orders": (orders, "amount"), "payments": (payments, "amount_paid")}
    parts = [member_measures(group, name, *facts[group], dimensions[name]) for group, related in RELATIONS.items() for name in related]
    return functools.reduce(DataFrame.unionByName, parts)


def cube_process(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the cube's facts and dimensions and process all members, surrogate keys included."""
    t = scan_tables(spark, source_dir, ["subscribers", "warehouse_subscribers", "movies", "rentals", "payments", "invoices"])
    store = TableStore(spark, fresh_folder(spark, "cube"))
    dimensions = cube_dimensions(store, t, "process")  # the payment fact uses the methods loaded under the same tag
    return process_cube(load_fact_orders(store, t["rentals"]), load_fact_payments(store, t["payments"], t["invoices"], tag="process"), dimensions)


# ------------------------------------------------------------- profiles


def register_warehouse(store: TableStore, namespace: str) -> None:
    """Make the current version of every warehouse table readable by name in SQL."""
    create_namespace(store.spark, namespace)
    for name in WAREHOUSE_TABLES:
        create_view(store.spark, f"{namespace}.{name}", store.live_folders(name), WAREHOUSE_SCHEMAS[name])


def column_profile(name: str, rows: DataFrame) -> DataFrame:
    """Type, rows, NULLs, exact distinct values and range of every column of a table.

    Each column is counted by value on its own, so a task holds the values of one column at a time.
    """
    profiles = []
    for i, field in enumerate(rows.schema.fields):
        values = rows.groupBy(F.col(field.name).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        none = F.lit(0).cast("bigint")
        profiles.append(
            values.agg(
                F.coalesce(F.sum("_n"), none).alias("row_count"),
                F.coalesce(F.sum(F.when(F.col("_value").isNull(), F.col("_n"))), none).alias("null_count"),
                F.count("_value").alias("distinct_count"),
                F.min("_value").cast("string").alias("min_value"),
                F.max("_value").cast("string").alias("max_value"),
            ).select(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                "row_count",
                "null_count",
                "distinct_count",
                "min_value",
                "max_value",
            )
        )
    return functools.reduce(DataFrame.unionByName, profiles)


def warehouse_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse, register its tables and profile every column, reading them by name."""
    store = build_warehouse(spark, source_dir, fresh_folder(spark, "warehouse"))
    namespace = f"warehouse_{uuid.uuid4().hex[:8]}"
    register_warehouse(store, namespace)
    return functools.reduce(DataFrame.unionByName, [column_profile(n, spark.table(f"{namespace}.{n}")) for n in WAREHOUSE_TABLES])


# ---------------------------------------------------------------- drift


def dimension_drift(table: str, stored: DataFrame, source: DataFrame, key: str, surrogate: str, columns: list[str]) -> DataFrame:
    """Changed values, members gone from the source and members not yet loaded.

    Every stored row is compared with the source row of its id; NULL equals only NULL.
    """
    old = stored.select(F.col(key).alias("_old"), F.col(surrogate).alias("surrogate_key"), F.struct(*columns).alias("_stored"))
    new = distinct_by_key(source, key).select(F.col(key).alias("_new"), F.struct(*columns).alias("_source"))
    both = old.join(new, F.col("_old") == F.col("_new"), "full_outer")
    none = F.lit(None).cast("string")
    entry = lambda change, column=none, was=none, now=none: F.struct(
        F.lit(change).alias("change"), column.alias("column_name"), was.cast("string").alias("old_value"), now.cast("string").alias("new_value")
    )
    pairs = [(c, F.col(f"_stored.{c}"), F.col(f"_source.{c}")) for c in columns]
    changed = F.filter(F.array(*[F.when(~a.eqNullSafe(b), entry("changed", F.lit(c), a, b)) for c, a, b in pairs]), lambda e: e.isNotNull())
    found = F.when(F.col("_source").isNull(), F.array(entry("gone"))).when(F.col("_stored").isNull(), F.array(entry("missing"))).otherwise(changed)
    return both.select(F.coalesce("_old", "_new").alias("source_id"), "surrogate_key", F.explode(found).alias("_e")).select(
        F.lit(table).alias("table_name"), "source_id", "surrogate_key", "_e.*"
    )


def warehouse_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the subscriber and package dimensions no longer match their source."""
    t = scan_tables(spark, source_dir, ["subscribers", "warehouse_subscribers", "channel_groups", "warehouse_groups"])
    subscribers = ["full_name", "email", "address", "registration_date", "is_active"]
    packages = ["group_name", "monthly_price", "parent_group_id"]
    return dimension_drift("warehouse_subscribers", t["warehouse_subscribers"], t["subscribers"], "subscriber_id", "subscriber_key", subscribers).unionByName(
        dimension_drift("warehouse_groups", t["warehouse_groups"], t["channel_groups"], "group_id", "group_key", packages)
    )


def _drift_sql(table: str, source: str, key: str, surrogate: str, columns: list[str]) -> str:
    changed = " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, w.{key} AS source_id, w.{surrogate} AS surrogate_key, 'changed' AS change, '{c}' AS column_name, "
        f"CAST(w.{c} AS VARCHAR) AS old_value, CAST(s.{c} AS VARCHAR) AS new_value "
        f"FROM {table} w JOIN (SELECT DISTINCT * FROM {source}) s ON s.{key} = w.{key} WHERE w.{c} IS DISTINCT FROM s.{c}"
        for c in columns
    )
    return f"""{changed}
UNION ALL SELECT '{table}', {key}, {surrogate}, 'gone', NULL, NULL, NULL FROM {table} w WHERE NOT EXISTS (SELECT 1 FROM {source} s WHERE s.{key} = w.{key})
UNION ALL SELECT '{table}', {key}, NULL, 'missing', NULL, NULL, NULL FROM (SELECT DISTINCT * FROM {source}) s
WHERE NOT EXISTS (SELECT 1 FROM {table} w WHERE w.{key} = s.{key})"""


WAREHOUSE_DRIFT_SQL = (
    _drift_sql("warehouse_subscribers", "subscribers", "subscriber_id", "subscriber_key", ["full_name", "email", "address", "registration_date", "is_active"])
    + " UNION ALL "
    + _drift_sql("warehouse_groups", "channel_groups", "group_id", "group_key", ["group_name", "monthly_price", "parent_group_id"])
)
