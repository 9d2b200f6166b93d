"""Reading source tables with their declared schemas.

A source is a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``). Reads never infer types: the declared
schema is passed to the reader, so Parquet column pruning and filter
pushdown work on exactly the declared columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cablecube.sources.schemas import (
    EXISTING_WAREHOUSE_SCHEMAS,
    OPERATIONAL_SCHEMAS,
    WAREHOUSE_SCHEMAS,
)


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def declared_schema(table: str):
    """Columns of a table; archives of billing have those of the tables they come from."""
    table = table.removeprefix("archive_")
    for schemas in (OPERATIONAL_SCHEMAS, EXISTING_WAREHOUSE_SCHEMAS, WAREHOUSE_SCHEMAS):
        if table in schemas:
            return schemas[table]
    raise KeyError(f"no declared schema for table {table!r}")


def scan_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a whole table of a source folder with its declared schema."""
    return spark.read.schema(declared_schema(table)).parquet(table_path(source_dir, table))


def scan_tables(spark: SparkSession, source_dir: str, tables) -> dict[str, DataFrame]:
    return {name: scan_table(spark, source_dir, name) for name in tables}


def scan_query(spark: SparkSession, source_dir: str, tables, sql: str) -> DataFrame:
    """Run a SQL query over tables of a source folder, exposed under their names.

    The views are scoped to the session; the optimizer sees through them, so
    pruning and pushdown reach the Parquet scans.
    """
    for name in tables:
        scan_table(spark, source_dir, name).createOrReplaceTempView(name)
    return spark.sql(sql)
