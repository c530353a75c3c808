"""The warehouse's dimensions and trade fact, composed from the generic operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from starloom.functions.dates import calendar_labels, calendar_parts, date_spine, date_spine_between
from starloom.functions.keys import date_key, surrogate_key
from starloom.operators.lookup import KeyLookup, lookup_surrogate_keys
from starloom.operators.scd import attach_static_attributes, scd2_intervals

DIM_ACCOUNT_COLUMNS = ["account_sk", "account_bk", "customer_bk", "account_type",
                       "account_status", "opened_date"]
DIM_SECURITY_COLUMNS = ["security_sk", "security_bk", "ticker", "security_name",
                        "asset_class", "sector", "currency"]
DIM_CUSTOMER_COLUMNS = ["customer_sk", "customer_bk", "first_name", "last_name", "date_of_birth",
                        "joined_date", "email", "address_line", "city", "postcode", "valid_from",
                        "valid_to", "is_current"]
DIM_DATE_COLUMNS = ["date_sk", "date_day", "year", "quarter", "month", "month_name",
                    "day_of_month", "day_of_week", "day_name", "is_weekend"]
FACT_COLUMNS = ["trade_bk", "account_sk", "security_sk", "date_sk", "trade_type", "quantity",
                "price", "gross_amount", "trade_timestamp"]

FACT_SCHEMA = StructType([
    StructField("trade_bk", LongType()), StructField("account_sk", StringType()),
    StructField("security_sk", StringType()), StructField("date_sk", IntegerType()),
    StructField("trade_type", StringType()), StructField("quantity", IntegerType()),
    StructField("price", DoubleType()), StructField("gross_amount", DoubleType()),
    StructField("trade_timestamp", TimestampNTZType()),
])

CALENDAR_START = _dt.date(2020, 1, 1)
CALENDAR_END = _dt.date(2028, 1, 1)  # exclusive


def dim_account(accounts: DataFrame) -> DataFrame:
    """Type 1 account dimension: hashed key, both IDs as ``*_bk``, every status kept."""
    return accounts.select(
        surrogate_key("account_id").alias("account_sk"),
        F.col("account_id").alias("account_bk"),
        F.col("customer_id").alias("customer_bk"),
        "account_type", "account_status", "opened_date",
    )


def dim_security(securities: DataFrame) -> DataFrame:
    """Type 1 instrument dimension: hashed key, attributes copied unchanged."""
    return securities.select(
        surrogate_key("security_id").alias("security_sk"),
        F.col("security_id").alias("security_bk"),
        "ticker", "security_name", "asset_class", "sector", "currency",
    )


def dim_customer(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Type 2 customer dimension, one row per contact version.

    The key hashes customer ID and ``valid_from``, so two versions on one day
    share it (the quality checks report that).  Static attributes come from
    the customers table by a left join.
    """
    versions = scd2_intervals(history, ["customer_id"], "valid_from", tiebreak="customer_history_id")
    static = attach_static_attributes(
        versions, customers, "customer_id",
        ["first_name", "last_name", "date_of_birth", "joined_date"])
    return static.select(
        surrogate_key("customer_id", "valid_from").alias("customer_sk"),
        F.col("customer_id").alias("customer_bk"),
        "first_name", "last_name", "date_of_birth", "joined_date",
        "email", "address_line", "city", "postcode",
        "valid_from", "valid_to", "is_current",
    )


def calendar_from_days(days: DataFrame, col: str = "date_day", month_style: str = "number") -> DataFrame:
    """The ten calendar columns for a frame of days."""
    out = calendar_labels(calendar_parts(days, col), col, month_style)
    return out.select(date_key(col).alias("date_sk"), F.col(col).alias("date_day"),
                      *DIM_DATE_COLUMNS[2:])


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END,
             month_style: str = "number") -> DataFrame:
    """Calendar from ``start`` up to ``end`` (exclusive), one row per day."""
    return calendar_from_days(date_spine(spark, start, end), "date_day", month_style)


def dim_date_between(bounds: DataFrame, start_col: str, last_col: str) -> DataFrame:
    """Calendar whose bounds come from a one-row frame (both days included)."""
    return calendar_from_days(date_spine_between(bounds, start_col, last_col), "date_day")


def month_key(day: str) -> Column:
    """A day's month as the number yyyymm."""
    return (F.year(day) * 100 + F.month(day)).cast("int")


def fact_trades(staged_trades: DataFrame, dim_acc: DataFrame, dim_sec: DataFrame, spread: Column | None = None) -> DataFrame:
    """Trade fact: one row per staged trade, with looked-up account and security keys.

    ``date_sk`` is computed from the trade date, not looked up.  Orphan trades
    keep NULL keys; nothing is dropped or repaired.  Both dimensions hash
    their business key, so only the business keys are looked up.  With
    ``spread`` the rows are dealt out by its value, before their long
    surrogate keys are computed.
    """
    keyed = lookup_surrogate_keys(staged_trades, [
        KeyLookup("account_id", dim_acc, "account_bk", "account_sk", "__account", derive=lambda key: key),
        KeyLookup("security_id", dim_sec, "security_bk", "security_sk", "__security", derive=lambda key: key),
    ])
    if spread is not None:
        keyed = keyed.withColumn("__spread", spread).hint("rebalance", "__spread")
    return keyed.select(
        F.col("trade_id").alias("trade_bk"),
        F.when(F.col("__account").isNotNull(), surrogate_key("__account")).alias("account_sk"),
        F.when(F.col("__security").isNotNull(), surrogate_key("__security")).alias("security_sk"),
        date_key("trade_date").alias("date_sk"),
        "trade_type", "quantity", "price", "gross_amount", "trade_timestamp",
    )
