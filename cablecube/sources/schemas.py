"""Declared schemas and table rules of the operational and warehouse tables.

Every table is read with the schema declared here; nothing is inferred. Ids
and surrogate keys are ``bigint``, money is ``decimal(10,2)``, dates are
``date`` and event times ``timestamp_ntz`` (no time zone).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


OPERATIONAL_SCHEMAS: dict[str, StructType] = {
    "channel_groups": _schema(
        ("group_id", LongType()),
        ("group_name", StringType()),
        ("monthly_price", MONEY),
        ("parent_group_id", LongType()),
    ),
    "channels": _schema(
        ("channel_id", LongType()),
        ("channel_name", StringType()),
        ("group_id", LongType()),
        ("genre", StringType()),
    ),
    "subscribers": _schema(
        ("subscriber_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("address", StringType()),
        ("registration_date", DateType()),
        ("is_active", BooleanType()),
    ),
    "subscriptions": _schema(
        ("subscription_id", LongType()),
        ("subscriber_id", LongType()),
        ("group_id", LongType()),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("is_active", BooleanType()),
    ),
    "movies": _schema(
        ("movie_id", LongType()),
        ("title", StringType()),
        ("genre", StringType()),
        ("release_year", IntegerType()),
        ("rental_price", MONEY),
    ),
    "rentals": _schema(
        ("order_id", LongType()),
        ("subscriber_id", LongType()),
        ("movie_id", LongType()),
        ("order_date", TimestampNTZType()),
        ("amount", MONEY),
    ),
    "invoices": _schema(
        ("invoice_id", LongType()),
        ("subscriber_id", LongType()),
        ("invoice_date", DateType()),
        ("total_amount", MONEY),
        ("due_date", DateType()),
        ("is_paid", BooleanType()),
    ),
    "payments": _schema(
        ("payment_id", LongType()),
        ("invoice_id", LongType()),
        ("payment_date", TimestampNTZType()),
        ("amount_paid", MONEY),
        ("payment_method", StringType()),
    ),
}

# Earlier warehouse state handed over by a previous load.
EXISTING_WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "warehouse_groups": _schema(
        ("group_key", LongType()),
        ("group_id", LongType()),
        ("group_name", StringType()),
        ("monthly_price", MONEY),
        ("parent_group_id", LongType()),
    ),
    "warehouse_subscribers": _schema(
        ("subscriber_key", LongType()),
        ("subscriber_id", LongType()),
        ("full_name", StringType()),
        ("email", StringType()),
        ("address", StringType()),
        ("registration_date", DateType()),
        ("registration_date_key", IntegerType()),
        ("is_active", BooleanType()),
    ),
}

WAREHOUSE_SCHEMAS: dict[str, StructType] = {
    "dim_date": _schema(
        ("date_key", IntegerType()),
        ("full_date", DateType()),
        ("year", IntegerType()),
        ("month", IntegerType()),
        ("month_name", StringType()),
        ("quarter", IntegerType()),
        ("day_of_month", IntegerType()),
        ("day_of_week", IntegerType()),
        ("day_name", StringType()),
        ("is_weekend", BooleanType()),
    ),
    "dim_subscribers": EXISTING_WAREHOUSE_SCHEMAS["warehouse_subscribers"],
    "dim_channel_group": EXISTING_WAREHOUSE_SCHEMAS["warehouse_groups"],
    "dim_channel": _schema(
        ("channel_key", LongType()),
        ("channel_id", LongType()),
        ("channel_name", StringType()),
        ("genre", StringType()),
        ("group_id", LongType()),
    ),
    "dim_movie": _schema(
        ("movie_key", LongType()),
        ("movie_id", LongType()),
        ("title", StringType()),
        ("genre", StringType()),
        ("release_year", IntegerType()),
        ("rental_price", MONEY),
    ),
    "dim_payment_method": _schema(
        ("payment_method_key", LongType()),
        ("method_name", StringType()),
    ),
    "fact_orders": _schema(
        ("order_id", LongType()),
        ("date_key", IntegerType()),
        ("subscriber_id", LongType()),
        ("movie_id", LongType()),
        ("amount", MONEY),
    ),
    "fact_subscriptions": _schema(
        ("subscription_id", LongType()),
        ("subscriber_id", LongType()),
        ("group_id", LongType()),
        ("start_date_key", IntegerType()),
        ("end_date_key", IntegerType()),
        ("is_active", BooleanType()),
    ),
    "fact_invoices": _schema(
        ("invoice_id", LongType()),
        ("date_key", IntegerType()),
        ("subscriber_id", LongType()),
        ("total_amount", MONEY),
        ("is_paid", BooleanType()),
    ),
    "fact_payments": _schema(
        ("payment_id", LongType()),
        ("date_key", IntegerType()),
        ("subscriber_id", LongType()),
        ("invoice_id", LongType()),
        ("payment_method_key", LongType()),
        ("amount_paid", MONEY),
    ),
}

OPERATIONAL_TABLES: tuple[str, ...] = tuple(OPERATIONAL_SCHEMAS)

# Load order of the operational tables: parents before children.
PARENT_FIRST_ORDER: tuple[str, ...] = (
    "channel_groups",
    "channels",
    "subscribers",
    "subscriptions",
    "movies",
    "rentals",
    "invoices",
    "payments",
)


def primary_key(table: str) -> str:
    """The first column of a table is its primary key."""
    schema = OPERATIONAL_SCHEMAS.get(table) or WAREHOUSE_SCHEMAS.get(table) or EXISTING_WAREHOUSE_SCHEMAS[table]
    return schema.fields[0].name


# Columns declared NOT NULL, apart from the identity keys of the first column.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "channel_groups": ("group_name", "monthly_price"),
    "channels": ("channel_name", "group_id"),
    "subscribers": ("full_name", "email", "registration_date", "is_active"),
    "subscriptions": ("subscriber_id", "group_id", "start_date", "is_active"),
    "movies": ("title", "rental_price"),
    "rentals": ("subscriber_id", "movie_id", "order_date", "amount"),
    "invoices": ("invoice_id", "subscriber_id", "invoice_date", "total_amount", "due_date", "is_paid"),
    "payments": ("payment_id", "invoice_id", "payment_date", "amount_paid", "payment_method"),
}

# Declared maximum text lengths, in characters.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "channel_groups": {"group_name": 50},
    "channels": {"channel_name": 100, "genre": 50},
    "subscribers": {"full_name": 200, "email": 100, "address": 255},
    "movies": {"title": 255, "genre": 50},
    "payments": {"payment_method": 50},
}

# Declared unique columns besides the primary keys.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "channel_groups": ("group_name",),
    "subscribers": ("email",),
}

# Declared foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("channel_groups", "parent_group_id", "channel_groups", "group_id"),
    ("channels", "group_id", "channel_groups", "group_id"),
    ("subscriptions", "subscriber_id", "subscribers", "subscriber_id"),
    ("subscriptions", "group_id", "channel_groups", "group_id"),
    ("rentals", "subscriber_id", "subscribers", "subscriber_id"),
    ("rentals", "movie_id", "movies", "movie_id"),
    ("invoices", "subscriber_id", "subscribers", "subscriber_id"),
    ("payments", "invoice_id", "invoices", "invoice_id"),
)

# Tables whose rows may arrive more than once as exact copies.
COPY_TOLERANT_TABLES: frozenset[str] = frozenset({"rentals", "payments"})
