"""Operational load with quarantine, constraint checks and a quality scorecard.

The operational tables declare NOT NULL columns, text lengths, unique keys,
foreign keys and value rules, none of which Parquet enforces. Each check is
a job that returns its violations; the operational load applies all row
rules at once, quarantines breaking rows with the names of the rules they
break, and writes the clean tables into a catalog namespace.
"""

from __future__ import annotations

import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cablecube.functions.text import fold_email
from cablecube.operators.lookups import distinct_by_key
from cablecube.operators.quality import (
    assert_no_violations,
    duplicate_values,
    failed_rules,
    flag_missing,
    max_length_rules,
    missing_references,
    not_null_rules,
    row_rule_violations,
    violation_counts,
)
from cablecube.sources.schemas import (
    FOREIGN_KEYS,
    OPERATIONAL_SCHEMAS,
    PARENT_FIRST_ORDER,
    REQUIRED_COLUMNS,
    TEXT_LIMITS,
    UNIQUE_COLUMNS,
    primary_key,
)
from cablecube.sources.store import TableStore, fresh_folder
from cablecube.sources.tables import scan_tables

DEFAULT_AS_OF = "2026-01-01"
TABLES = PARENT_FIRST_ORDER


def _union(frames: list[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def business_rules(table: str, as_of=DEFAULT_AS_OF) -> list[tuple[str, Column]]:
    """(rule name, failing condition) of the declared value rules of a table."""
    year = int(str(as_of)[:4])
    rules = {
        "channel_groups": [("price_nonnegative", F.col("monthly_price") < 0)],
        "subscriptions": [("end_after_start", F.col("end_date") < F.col("start_date"))],
        "movies": [
            ("release_year_range", (F.col("release_year") < 1900) | (F.col("release_year") > year)),
            ("rental_price_positive", F.col("rental_price") <= 0),
        ],
        "rentals": [("amount_positive", F.col("amount") <= 0)],
        "invoices": [("total_nonnegative", F.col("total_amount") < 0)],
        "payments": [("amount_paid_positive", F.col("amount_paid") <= 0)],
    }
    return rules.get(table, [])


# -------------------------------------------------------------------- checks


def required_length_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = []
    for name in TABLES:
        rules = not_null_rules(REQUIRED_COLUMNS.get(name, ())) + max_length_rules(TEXT_LIMITS.get(name, {}))
        out.append(row_rule_violations(tables[name], name, primary_key(name), rules))
    return _union(out)


def check_required_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns that are NULL and texts over their declared length."""
    return required_length_violations(scan_tables(spark, source_dir, TABLES))


def unique_violations(tables: dict[str, DataFrame]) -> DataFrame:
    out = []
    for name in TABLES:
        for column in (primary_key(name), *UNIQUE_COLUMNS.get(name, ())):
            out.append(duplicate_values(tables[name], name, column))
    return _union(out)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key and unique-column values carried by more than one row."""
    return unique_violations(scan_tables(spark, source_dir, TABLES))


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            missing_references(tables[child], child, primary_key(child), column, tables[parent], parent_col)
            for child, column, parent, parent_col in FOREIGN_KEYS
        ]
    )


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose non-NULL reference has no parent row."""
    return foreign_key_violations(scan_tables(spark, source_dir, TABLES))


def business_rule_violations(tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    return _union(
        [
            row_rule_violations(tables[name], name, primary_key(name), business_rules(name, as_of))
            for name in TABLES
            if business_rules(name, as_of)
        ]
    )


def check_business_rules(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows breaking the declared rules on prices, amounts, dates and years."""
    return business_rule_violations(scan_tables(spark, source_dir, TABLES), as_of)


def quality_checks(tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return {
        "required_lengths": required_length_violations(tables),
        "unique_keys": unique_violations(tables),
        "foreign_keys": foreign_key_violations(tables),
        "business_rules": business_rule_violations(tables, as_of),
    }


def run_quality_checks(store: TableStore, tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF, fail_on=None) -> DataFrame:
    """Write each check's violations, then return counts per table and rule.

    ``fail_on`` names rules that must have no violations; the run fails
    after writing if any of them has.
    """
    with store.batch():
        stored = [store.replace(f"violations_{name}", df) for name, df in quality_checks(tables, as_of).items()]
    summary = violation_counts(*stored)
    if fail_on:
        assert_no_violations(_union([s.select("table_name", "rule") for s in stored]), fail_on)
    return summary


def data_quality_summary(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Number of violations per table and rule across the four checks."""
    store = TableStore(spark, fresh_folder(spark, "quality"))
    return run_quality_checks(store, scan_tables(spark, source_dir, TABLES), as_of)


def email_duplicates_ci_of(subscribers: DataFrame) -> DataFrame:
    return (
        subscribers.where(F.col("email").isNotNull())
        .groupBy(fold_email("email").alias("email_norm"))
        .agg(F.count(F.lit(1)).alias("subscriber_count"), F.min("subscriber_id").alias("first_subscriber_id"))
        .where(F.col("subscriber_count") >= 2)
    )


def email_duplicates_ci(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mails that collide when case and edge white space are ignored."""
    return email_duplicates_ci_of(scan_tables(spark, source_dir, ["subscribers"])["subscribers"])


# ---------------------------------------------------------- operational load


def checked_rows(name: str, raw: DataFrame, parents: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """A table's distinct rows with ``_failed``, the names of the rules they break.

    Reference rules test against the parent's keys in the input.
    """
    rows = raw.distinct()
    key = primary_key(name)
    rules = (
        not_null_rules((key, *REQUIRED_COLUMNS.get(name, ())))
        + max_length_rules(TEXT_LIMITS.get(name, {}))
        + business_rules(name, as_of)
    )
    flags = []
    for child, column, parent, parent_col in FOREIGN_KEYS:
        if child == name:
            flag = f"_missing_{column}"
            rows = flag_missing(rows, column, parents[parent], parent_col, flag)
            rules.append((f"fk:{column}", F.col(flag)))
            flags.append(flag)
    return rows.withColumn("_failed", failed_rules(rules)).drop(*flags)


def split_checked(name: str, checked: DataFrame):
    """Clean rows (declared columns) and quarantined rows (table, key, rules)."""
    columns = OPERATIONAL_SCHEMAS[name].fieldNames()
    clean = checked.where(F.size("_failed") == 0).select(*columns)
    quarantined = checked.where(F.size("_failed") > 0).select(
        F.lit(name).alias("table_name"),
        F.col(primary_key(name)).cast("bigint").alias("row_key"),
        F.col("_failed").alias("failed_rules"),
        *columns,
    )
    return clean, quarantined


def quarantine_split(name: str, raw: DataFrame, parents: dict[str, DataFrame], as_of=DEFAULT_AS_OF):
    """Split a table's distinct rows into clean rows and quarantined rows."""
    return split_checked(name, checked_rows(name, raw, parents, as_of))


def load_operational(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    namespace: str = "operational",
    as_of=DEFAULT_AS_OF,
    parallel_loads: int = 4,
) -> DataFrame:
    """Validate, quarantine and write the eight operational tables.

    Clean tables are registered as typed tables of ``namespace``; quarantined
    rows go to ``<namespace>_quarantine``. A re-run replaces every table.
    """
    raw = scan_tables(spark, source_dir, TABLES)
    parents = {name: df.select(primary_key(name)) for name, df in raw.items()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}_quarantine")

    def load(name: str):
        # Both outputs come from one evaluation of the checks.
        checked = checked_rows(name, raw[name], parents, as_of).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            clean, quarantined = split_checked(name, checked)
            entries = [store.stage(name, clean), store.stage(f"quarantine_{name}", quarantined)]
            split = checked.agg(
                F.count(F.when(F.size("_failed") == 0, 1)).alias("loaded"), F.count(F.when(F.size("_failed") > 0, 1)).alias("held")
            ).first()
            return entries, (name, raw[name].count(), split.loaded, split.held)
        finally:
            checked.unpersist()

    # Tables are checked and written concurrently (each reads only the raw
    # input), then committed together: all eight replace at once or none.
    with ThreadPoolExecutor(max_workers=max(1, parallel_loads)) as pool:
        results = list(pool.map(load, TABLES))
    store.commit([entry for entries, _ in results for entry in entries])
    stats = [row for _, row in results]
    for name in TABLES:
        _register(spark, f"{namespace}.{name}", store.live_folders(name)[0], OPERATIONAL_SCHEMAS[name])
        _register(spark, f"{namespace}_quarantine.{name}", store.live_folders(f"quarantine_{name}")[0], None)
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")


def _register(spark: SparkSession, table: str, folder: str, schema) -> None:
    """Point a catalog table at a written folder (external table)."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if schema is None:
        spark.catalog.createTable(table, path=folder, source="parquet")
    else:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=schema)


def operational_load(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load the operational tables with quarantine; per-table row counts."""
    store = TableStore(spark, fresh_folder(spark, "operational"))
    return load_operational(spark, source_dir, store, "operational", as_of)


def operational_table_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Table names of the operational namespace after the operational load."""
    operational_load(spark, source_dir)
    return spark.sql("SHOW TABLES IN operational").where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def table_row_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored rows of every operational table, repeats included."""
    return table_row_counts_of(scan_tables(spark, source_dir, TABLES))


# ------------------------------------------------------- result SQL

_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, CAST({primary_key(t)} AS BIGINT) AS row_key FROM {t} WHERE {c} IS NULL"
    for t in TABLES
    for c in REQUIRED_COLUMNS.get(t, ())
)
_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{t}', 'max_length:{c}', CAST({primary_key(t)} AS BIGINT) FROM {t} WHERE length({c}) > {n}"
    for t in TABLES
    for c, n in TEXT_LIMITS.get(t, {}).items()
)
CHECK_REQUIRED_LENGTHS_SQL = f"SELECT DISTINCT * FROM ({_REQUIRED_SQL} UNION ALL {_LENGTH_SQL})"

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'unique:{c}' AS rule, CAST({c} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t in TABLES
    for c in (primary_key(t), *UNIQUE_COLUMNS.get(t, ()))
)

CHECK_FOREIGN_KEYS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, 'fk:{col}' AS rule, CAST(c.{primary_key(child)} AS BIGINT) AS row_key, "
    f"CAST(c.{col} AS BIGINT) AS missing_value FROM {child} c WHERE c.{col} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in FOREIGN_KEYS
) + ")"

CHECK_BUSINESS_RULES_SQL = """
SELECT DISTINCT * FROM (
    SELECT 'channel_groups' AS table_name, 'price_nonnegative' AS rule, group_id AS row_key FROM channel_groups WHERE monthly_price < 0
    UNION ALL SELECT 'subscriptions', 'end_after_start', subscription_id FROM subscriptions WHERE end_date < start_date
    UNION ALL SELECT 'movies', 'release_year_range', movie_id FROM movies WHERE release_year < 1900 OR release_year > 2026
    UNION ALL SELECT 'movies', 'rental_price_positive', movie_id FROM movies WHERE rental_price <= 0
    UNION ALL SELECT 'rentals', 'amount_positive', order_id FROM rentals WHERE amount <= 0
    UNION ALL SELECT 'invoices', 'total_nonnegative', invoice_id FROM invoices WHERE total_amount < 0
    UNION ALL SELECT 'payments', 'amount_paid_positive', payment_id FROM payments WHERE amount_paid <= 0
)
"""

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT table_name, rule, count(*) AS violations FROM (
    SELECT table_name, rule FROM ({CHECK_REQUIRED_LENGTHS_SQL})
    UNION ALL SELECT table_name, rule FROM ({CHECK_UNIQUE_KEYS_SQL})
    UNION ALL SELECT table_name, rule FROM ({CHECK_FOREIGN_KEYS_SQL})
    UNION ALL SELECT table_name, rule FROM ({CHECK_BUSINESS_RULES_SQL})
) GROUP BY table_name, rule
"""

EMAIL_DUPLICATES_CI_SQL = r"""
SELECT lower(regexp_replace(email, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS email_norm,
       count(*) AS subscriber_count, min(subscriber_id) AS first_subscriber_id
FROM subscribers WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in TABLES)

OPERATIONAL_TABLE_LIST_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name" for t in TABLES)

_BUSINESS_SQL = {
    "channel_groups": ["monthly_price < 0"],
    "subscriptions": ["end_date < start_date"],
    "movies": ["release_year < 1900 OR release_year > 2026", "rental_price <= 0"],
    "rentals": ["amount <= 0"],
    "invoices": ["total_amount < 0"],
    "payments": ["amount_paid <= 0"],
}


def _operational_conditions(t: str) -> list[str]:
    conds = [f"r.{c} IS NULL" for c in (primary_key(t), *REQUIRED_COLUMNS.get(t, ()))]
    conds += [f"length(r.{c}) > {n}" for c, n in TEXT_LIMITS.get(t, {}).items()]
    conds += [f"({c})" for c in _BUSINESS_SQL.get(t, [])]
    conds += [
        f"(r.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = r.{col}))"
        for child, col, parent, pcol in FOREIGN_KEYS
        if child == t
    ]
    return [f"coalesce({c}, false)" for c in conds]


OPERATIONAL_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_quarantined "
    f"FROM (SELECT ({' OR '.join(_operational_conditions(t))}) AS bad FROM (SELECT DISTINCT * FROM {t}) r)"
    for t in TABLES
)


def insert_unseen(store: TableStore, table: str, rows: DataFrame) -> DataFrame:
    """Insert the rows whose package name or e-mail nobody holds yet, and report every row.

    Names are compared without edge white space and in lower case. A row is
    refused if a stored row or an arriving row with a lower id has its value;
    ``holder_id`` tells which. Refused rows go to ``refused_<table>`` with the
    column that failed. Rows already stored are refused too, so a batch can be
    inserted again. A missing value clashes with nothing.
    """
    key, (column,) = primary_key(table), UNIQUE_COLUMNS[table]
    schema = OPERATIONAL_SCHEMAS[table]
    stored = store.read_or_empty(table, schema)
    arriving = distinct_by_key(rows.select(*schema.fieldNames()), key)
    values = stored.select(key, column, F.lit(True).alias("_old")).unionByName(arriving.select(key, column, F.lit(False).alias("_old")))
    first = values.groupBy(fold_email(column).alias("_value")).agg(
        F.min(F.when(F.col("_old"), F.col(key))).alias("_stored"), F.min(F.when(~F.col("_old"), F.col(key))).alias("_arriving")
    )
    again = stored.select(F.col(key).alias("_again")).distinct()
    holder = F.coalesce("_stored", F.when(F.col("_arriving") < F.col(key), F.col("_arriving")), "_again")
    judged = arriving.join(first, fold_email(column) == F.col("_value"), "left").join(again, F.col(key) == F.col("_again"), "left")
    with store.batch():
        decided = store.replace(f"arrived_{table}", judged.select(*schema.fieldNames(), holder.alias("holder_id")))
        store.append(table, decided.where(F.col("holder_id").isNull()).drop("holder_id"))
        store.append(f"refused_{table}", decided.where(F.col("holder_id").isNotNull()).withColumn("failed_column", F.lit(column)))
    return decided.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.col("holder_id").isNull().alias("inserted"), "holder_id")


def insert_checked(
    store: TableStore,
    table: str,
    rows: DataFrame,
    key_start: int | None = None,
    as_of=None,
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Insert rows into an operational table with its constraints checked.

    Omitted columns take their declared defaults; when ``key_start`` is
    given, the first column is numbered densely after it (an identity
    column). The insert fails, writing nothing, if any inserted row breaks a
    NOT NULL, length, value or (given ``parents``) reference rule, or
    repeats an existing or inserted key or other unique value.
    """
    from cablecube.operators.convert import apply_defaults
    from cablecube.operators.keys import assign_dense_keys

    key = primary_key(table)
    shaped = rows
    if key_start is not None:
        shaped = assign_dense_keys(rows.drop(key) if key in rows.columns else rows, [c for c in rows.columns if c != key], key, key_start)
    shaped = apply_defaults(shaped, table, as_of)
    checked = checked_rows(table, shaped, parents or {}, as_of or DEFAULT_AS_OF) if parents else shaped.withColumn(
        "_failed",
        failed_rules(
            not_null_rules((key, *REQUIRED_COLUMNS.get(table, ())))
            + max_length_rules(TEXT_LIMITS.get(table, {}))
            + business_rules(table, as_of or DEFAULT_AS_OF)
        ),
    )
    assert_no_violations(checked.where(F.size("_failed") > 0).select(F.lit(table).alias("table_name"), F.explode("_failed").alias("rule")))
    existing = store.read_or_empty(table, OPERATIONAL_SCHEMAS[table])
    for column in (key, *UNIQUE_COLUMNS.get(table, ())):
        new = shaped.select(column)
        held = existing.select(column).unionByName(new)
        # Values that stored rows repeat among themselves do not concern the insert.
        assert_no_violations(duplicate_values(held.join(new.distinct(), column, "left_semi"), table, column))
    return store.append(table, shaped)
