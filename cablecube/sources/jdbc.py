"""Reading operational tables from, and appending to, a relational database.

Reads are split into ``num_partitions`` ranges of a numeric column, so each
task pulls one slice over its own connection; a query (rather than a table)
is pushed to the database, so joins and filters it can do run there.
Appends go in batches inside each task. The declared schema is applied on
read, so a database column type never changes a table's Spark type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.sources.tables import declared_schema


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int = 1,
    name: str | None = None,
) -> DataFrame:
    """Read a whole table, in ``num_partitions`` ranges of ``partition_column``.

    ``name`` selects the declared schema to apply (the table name by default).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    schema = declared_schema(name or table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def scan_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """Read the result of a query run by the database."""
    return spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load()


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Append rows to a table, ``batch_size`` rows per insert batch."""
    df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size)).options(
        **properties
    ).mode("append").save()
