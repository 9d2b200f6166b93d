"""Structured Streaming jobs over arriving rentals and payments.

Sources are folders of Parquet files that grow as data arrives; each run
(``availableNow``) processes every file not yet seen, in arrival order, and
stops, keeping its progress in a checkpoint so the next run resumes there.

Each micro-batch is merged into stored tables, which are current after every
batch. The order fact itself tells which orders are already counted, so there is
no watermark: a row counts in its own month however late it comes. Everything a
micro-batch changes is committed at once, and a batch that is replayed after a
failure finds its orders stored and changes nothing. Tables are stored by month,
so the cost of a batch follows the months it touches, not the history.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cablecube.functions.dates import date_from_key, date_key, month_part
from cablecube.operators.lookups import lookup_no_match
from cablecube.plans.facts import order_fact_rows
from cablecube.sources.schemas import OPERATIONAL_SCHEMAS, WAREHOUSE_SCHEMAS
from cablecube.sources.store import TableStore

#: Result tables of the rental stream, each with its keys first and its sums last.
TOTALS = {
    "monthly_usage": StructType().add("subscriber_id", "long").add("month", "date").add("movie_sum", "decimal(20,2)"),
    "daily_revenue": StructType().add("order_day", "date").add("orders_count", "long").add("amount", "decimal(20,2)"),
}


def read_arrivals(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table's files from ``folder`` with its declared schema."""
    reader = spark.readStream.schema(OPERATIONAL_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _merge_each_batch(stream: DataFrame, merge, checkpoint: str) -> None:
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge(batch))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


# ------------------------------------------------------------- rentals


def _append_orders(store: TableStore, rentals: DataFrame) -> DataFrame:
    """Store the orders that the fact lacks and return them.

    Copies of an order have its date, so only the months of the batch are searched.
    """
    months = [row[0] for row in rentals.select(month_part(date_key("order_date"))).distinct().collect()]
    known = store.read_parts("fact_orders", WAREHOUSE_SCHEMAS["fact_orders"], months)
    return store.write_parts("fact_orders", lookup_no_match(order_fact_rows(rentals), known, "order_id"), month_part("date_key"))


def _add_totals(store: TableStore, table: str, orders: DataFrame) -> None:
    """Add new orders to the stored sums of their months."""
    day = date_from_key("date_key")
    if table == "monthly_usage":
        keys, added = ["subscriber_id", "month"], orders.select("subscriber_id", F.trunc(day, "month").alias("month"), F.col("amount").alias("movie_sum"))
    else:
        keys, added = ["order_day"], orders.select(day.alias("order_day"), F.lit(1).cast("long").alias("orders_count"), "amount")
    schema = TOTALS[table]
    months = [row.part for row in orders.select("part").distinct().collect()]
    if not months:
        return
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in keys]
    merged = store.read_parts(table, schema, months).unionByName(added).groupBy(*keys).agg(*sums)
    store.write_parts(table, merged, month_part(date_key(keys[-1])), months)


def run_rentals(
    spark: SparkSession, source: str, store_dir: str, checkpoint: str, totals: Collection[str] = tuple(TOTALS), files_per_batch: int | None = None
) -> None:
    """Append arriving rentals to ``fact_orders``, once per order id, and keep ``totals`` current.

    ``monthly_usage`` is rental spend per subscriber and month, ``daily_revenue``
    order count and revenue per day. One stream writes to a store folder; its
    ``totals`` stay the same from the first run on.
    """
    store = TableStore(spark, store_dir)

    def merge(batch: DataFrame) -> None:
        with store.batch():
            orders = _append_orders(store, batch)
            for table in totals:
                _add_totals(store, table, orders)

    _merge_each_batch(read_arrivals(spark, source, "rentals", files_per_batch), merge, checkpoint)
    store.compact("fact_orders", WAREHOUSE_SCHEMAS["fact_orders"], month_part("date_key"))


def rental_result(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """``fact_orders`` or one of the totals as last committed."""
    return TableStore(spark, store_dir).read_or_empty(table, TOTALS.get(table) or WAREHOUSE_SCHEMAS[table])


# ------------------------------------------------------------ payments


def run_paid_invoices(spark: SparkSession, source: str, invoices: DataFrame, store_dir: str, checkpoint: str, files_per_batch: int | None = None) -> None:
    """Mark stored invoices paid as payments that name them arrive.

    The first run stores ``invoices`` with all flags cleared. Copies, second
    payments and payments for absent invoices change nothing.
    """
    store = TableStore(spark, store_dir)
    schema = OPERATIONAL_SCHEMAS["invoices"]
    month = month_part(date_key("invoice_date"))
    if not store.exists("invoices"):
        store.write_parts("invoices", invoices.select(*schema.fieldNames()).withColumn("is_paid", F.lit(False)), month)

    def merge(batch: DataFrame) -> None:
        named = batch.select("invoice_id").distinct()
        newly = store.read("invoices", schema).where(~F.col("is_paid")).join(named, "invoice_id", "left_semi")
        months = [row[0] for row in newly.select(month).distinct().collect()]
        if months:
            rows = store.read_parts("invoices", schema, months).join(named.withColumn("_named", F.lit(True)), "invoice_id", "left")
            flagged = rows.withColumn("is_paid", F.col("is_paid") | F.col("_named").isNotNull()).select(*schema.fieldNames())
            store.write_parts("invoices", flagged, month, months)

    _merge_each_batch(read_arrivals(spark, source, "payments", files_per_batch), merge, checkpoint)


def invoice_result(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored invoices with their current flags."""
    return TableStore(spark, store_dir).read("invoices", OPERATIONAL_SCHEMAS["invoices"])
