"""Staging: select the declared columns of each raw table and derive trade fields.

Staging renames and casts nothing except the trade time; values keep their
case, spaces and dirt so that the checks downstream can see it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import ntz_literal, trade_time
from starloom.functions.measures import gross_amount

CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "date_of_birth", "email",
                    "address_line", "city", "postcode", "country", "joined_date"]
HISTORY_COLUMNS = ["customer_history_id", "customer_id", "email", "address_line", "city",
                   "postcode", "valid_from"]
ACCOUNT_COLUMNS = ["account_id", "customer_id", "account_type", "account_status", "opened_date"]
SECURITY_COLUMNS = ["security_id", "ticker", "security_name", "asset_class", "sector", "currency"]
TRADE_COLUMNS = ["trade_id", "account_id", "security_id", "trade_type", "quantity", "price"]
STAGED_TRADE_COLUMNS = TRADE_COLUMNS + ["gross_amount", "trade_timestamp", "trade_date"]


def stage_customers(raw: DataFrame) -> DataFrame:
    return raw.select(*CUSTOMER_COLUMNS)


def stage_customer_history(raw: DataFrame) -> DataFrame:
    return raw.select(*HISTORY_COLUMNS)


def stage_accounts(raw: DataFrame) -> DataFrame:
    return raw.select(*ACCOUNT_COLUMNS)


def stage_securities(raw: DataFrame) -> DataFrame:
    return raw.select(*SECURITY_COLUMNS)


def stage_trades(raw: DataFrame, ts_col: str = "trade_timestamp") -> DataFrame:
    """Six trade columns plus gross_amount, trade_timestamp and trade_date.

    The raw time may be epoch microseconds or a timestamp; it is decoded once
    to ``TIMESTAMP_NTZ`` and its date, neither depending on the session zone.
    """
    ts = trade_time(ts_col, raw.schema[ts_col].dataType)
    return raw.select(
        *TRADE_COLUMNS,
        gross_amount("quantity", "price").alias("gross_amount"),
        ts.alias("trade_timestamp"),
    ).withColumn("trade_date", F.col("trade_timestamp").cast("date"))


def stage_trade_increments(raw: DataFrame) -> DataFrame:
    """The change feed in the staged-trade shape plus batch_id; extracted_at dropped.

    Feed times already are timestamps and are kept as given.
    """
    ts = trade_time("trade_timestamp", raw.schema["trade_timestamp"].dataType)
    return raw.select(
        *TRADE_COLUMNS,
        gross_amount("quantity", "price").alias("gross_amount"),
        ts.alias("trade_timestamp"),
        ts.cast("date").alias("trade_date"),
        F.col("batch_id"),
    )


def newer_than_mark(df: DataFrame, ts: str, mark) -> DataFrame:
    """Rows strictly later than the high-water mark; NULL times never pass.

    A NULL mark keeps nothing, as a SQL comparison with NULL would.
    """
    if mark is None:
        return df.where(F.lit(False))
    bound = ntz_literal(mark) if isinstance(mark, _dt.datetime) else F.lit(mark)
    return df.where(F.col(ts) > bound)
