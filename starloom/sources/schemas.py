"""Declared schemas of the six raw tables of the trading platform.

The raw layer keeps exactly these columns in this order.  IDs are BIGINT,
quantity and batch_id INT, price DOUBLE, days DATE.  ``trades.trade_timestamp``
is epoch microseconds (BIGINT) in the raw layer, while the change feed keeps
the source's ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CUSTOMERS = _schema(
    ("customer_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("date_of_birth", DateType()),
    ("email", StringType()),
    ("address_line", StringType()),
    ("city", StringType()),
    ("postcode", StringType()),
    ("country", StringType()),
    ("joined_date", DateType()),
)

CUSTOMER_HISTORY = _schema(
    ("customer_history_id", LongType()),
    ("customer_id", LongType()),
    ("email", StringType()),
    ("address_line", StringType()),
    ("city", StringType()),
    ("postcode", StringType()),
    ("valid_from", DateType()),
)

ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("customer_id", LongType()),
    ("account_type", StringType()),
    ("account_status", StringType()),
    ("opened_date", DateType()),
)

SECURITIES = _schema(
    ("security_id", LongType()),
    ("ticker", StringType()),
    ("security_name", StringType()),
    ("asset_class", StringType()),
    ("sector", StringType()),
    ("currency", StringType()),
)

TRADES = _schema(
    ("trade_id", LongType()),
    ("account_id", LongType()),
    ("security_id", LongType()),
    ("trade_type", StringType()),
    ("quantity", IntegerType()),
    ("price", DoubleType()),
    ("trade_timestamp", LongType()),
)

TRADE_INCREMENTS = _schema(
    ("trade_id", LongType()),
    ("account_id", LongType()),
    ("security_id", LongType()),
    ("trade_type", StringType()),
    ("quantity", IntegerType()),
    ("price", DoubleType()),
    ("trade_timestamp", TimestampNTZType()),
    ("batch_id", IntegerType()),
    ("extracted_at", TimestampNTZType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "customer_history": CUSTOMER_HISTORY,
    "accounts": ACCOUNTS,
    "securities": SECURITIES,
    "trades": TRADES,
    "trade_increments": TRADE_INCREMENTS,
}

# The five tables the warehouse models read, and the change feed.
MODEL_SOURCES = ("customers", "customer_history", "accounts", "securities", "trades")
OPERATIONAL_TABLES = MODEL_SOURCES + ("trade_increments",)

#: The column that tells the rows of each operational table apart, by convention.
ROW_KEYS = {
    "customers": "customer_id", "customer_history": "customer_history_id", "accounts": "account_id",
    "securities": "security_id", "trades": "trade_id", "trade_increments": "trade_id",
}
