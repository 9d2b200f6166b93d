"""Catalog namespaces and typed external tables over Parquet folders.

Tables are external: the catalog names a folder, so a table can be
re-pointed at a new version and columns can be added without rewriting
files. Files written before a column was added read it as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def create_table(spark: SparkSession, table: str, folder: str, schema: StructType) -> None:
    """Declare a typed external Parquet table over ``folder``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{folder}'")


def add_columns(spark: SparkSession, table: str, columns: StructType) -> None:
    """Add nullable columns to a table's declared schema; files stay as they are."""
    spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
    spark.catalog.refreshTable(table)


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Names of the permanent tables of a namespace."""
    return spark.sql(f"SHOW TABLES IN {namespace}").where("NOT isTemporary").selectExpr("tableName AS table_name")


def read_evolved(spark: SparkSession, table: str, folder: str, base: StructType, added: StructType) -> DataFrame:
    """Declare ``table`` over ``folder`` with its original columns, add the
    later columns, and read it: rows of older files get NULL in them."""
    create_table(spark, table, folder, base)
    current = {f.name for f in spark.table(table).schema.fields}
    missing = StructType([f for f in added.fields if f.name not in current])
    if missing.fields:
        add_columns(spark, table, missing)
    return spark.table(table)


def create_view(spark: SparkSession, name: str, folders: list[str], schema: StructType) -> None:
    """Name a table that is stored in several Parquet folders, without copying it."""
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    # One scan over all folders, as a pattern below the folder they share.
    root = os.path.commonpath([os.path.dirname(f) for f in folders])
    pattern = root + "/{" + ",".join(os.path.relpath(f, root) for f in folders) + "}"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{pattern}`")
