"""Jobs that stage the raw tables and build the five marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import date_key
from starloom.operators import dimensions as dims
from starloom.operators.placeholders import complete_key, missing_keys, with_placeholders
from starloom.operators.staging import (
    stage_accounts,
    stage_customer_history,
    stage_customers,
    stage_securities,
    stage_trade_increments as _stage_feed,
    stage_trades as _stage_trades,
)
from starloom.functions.dates import trade_time
from starloom.plans.common import table
from starloom.sources import storage
from starloom.sources.publish import materialize_table


def build_dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_account(stage_accounts(table(spark, source_dir, "accounts")))


def build_dim_security(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_security(stage_securities(table(spark, source_dir, "securities")))


def build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.dim_customer(stage_customer_history(table(spark, source_dir, "customer_history")),
                             stage_customers(table(spark, source_dir, "customers")))


def build_fact_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    return dims.fact_trades(_stage_trades(table(spark, source_dir, "trades")),
                            build_dim_account(spark, source_dir),
                            build_dim_security(spark, source_dir))


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    root = storage.new_run_folder(spark, name)
    return materialize_table(df, f"{root}/{name}")


def dim_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 account dimension, stored and read back."""
    return _stored(spark, build_dim_account(spark, source_dir), "dim_account")


def dim_security(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 1 instrument dimension, stored and read back."""
    return _stored(spark, build_dim_security(spark, source_dir), "dim_security")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 customer dimension, stored and read back."""
    return _stored(spark, build_dim_customer(spark, source_dir), "dim_customer")


def fact_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of the trade fact, stored and read back."""
    return _stored(spark, build_fact_trades(spark, source_dir), "fact_trades")


def add_missing_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a star in which every trade finds its account and security, and list the placeholders that it took.

    Both dimensions get a row for each key that trades name but the source
    lacks.  As every key is then present, the fact computes its keys and joins
    nothing.
    """
    root = storage.new_run_folder(spark, "complete_star")
    trades = _stage_trades(table(spark, source_dir, "trades"))
    listed = []
    for name, key, source, dimension in (("account", "account_id", "accounts", build_dim_account(spark, source_dir)),
                                         ("security", "security_id", "securities", build_dim_security(spark, source_dir))):
        missing = materialize_table(missing_keys(trades, key, table(spark, source_dir, source)), f"{root}/missing_{source}")
        materialize_table(with_placeholders(dimension, missing, f"{name}_bk", f"{name}_sk"), f"{root}/dim_{name}")
        listed.append(missing.select(F.lit(f"dim_{name}").alias("dimension"), "business_key", "surrogate_key",
                                     F.col("facts").alias("trades")))
    keyed = {"trade_bk": F.col("trade_id"), "account_sk": complete_key("account_id"),
             "security_sk": complete_key("security_id"), "date_sk": date_key("trade_date")}
    materialize_table(trades.withColumns(keyed).select(*dims.FACT_COLUMNS), f"{root}/fact_trades")
    return listed[0].unionByName(listed[1])


def stage_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trades staged: six columns, gross amount, decoded time and date."""
    return _stage_trades(table(spark, source_dir, "trades"))


def stage_trade_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change feed staged like trades, with its batch number."""
    return _stage_feed(table(spark, source_dir, "trade_increments"))


def dim_date_for_trade_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar from the earliest to the latest trade date in trades and the feed."""
    t = table(spark, source_dir, "trades")
    f = table(spark, source_dir, "trade_increments")
    days = (t.select(trade_time("trade_timestamp", t.schema["trade_timestamp"].dataType)
                     .cast("date").alias("d"))
            .unionByName(f.select(trade_time("trade_timestamp", f.schema["trade_timestamp"].dataType)
                                  .cast("date").alias("d"))))
    bounds = days.agg(F.min("d").alias("start"), F.max("d").alias("last"))
    return dims.dim_date_between(bounds, "start", "last")


# Result SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to state each result independently of the Spark code.

DIM_ACCOUNT_SQL = """
select md5(cast(account_id as varchar)) as account_sk, account_id as account_bk,
       customer_id as customer_bk, account_type, account_status, opened_date
from accounts
"""

DIM_SECURITY_SQL = """
select md5(cast(security_id as varchar)) as security_sk, security_id as security_bk,
       ticker, security_name, asset_class, sector, currency
from securities
"""

DIM_CUSTOMER_SQL = """
with h as (
  select *, lead(valid_from) over (partition by customer_id
                                   order by valid_from, customer_history_id) as nxt
  from customer_history)
select md5(cast(h.customer_id as varchar) || '-' || strftime(h.valid_from, '%Y-%m-%d')) as customer_sk,
       h.customer_id as customer_bk, c.first_name, c.last_name, c.date_of_birth, c.joined_date,
       h.email, h.address_line, h.city, h.postcode, h.valid_from,
       coalesce(h.nxt, date '9999-12-31') as valid_to, h.nxt is null as is_current
from h left join customers c on h.customer_id = c.customer_id
"""

FACT_TRADES_SQL = """
select t.trade_id as trade_bk,
       case when exists (select 1 from accounts a where a.account_id = t.account_id)
            then md5(cast(t.account_id as varchar)) end as account_sk,
       case when exists (select 1 from securities s where s.security_id = t.security_id)
            then md5(cast(t.security_id as varchar)) end as security_sk,
       cast(strftime(make_timestamp(t.trade_timestamp), '%Y%m%d') as integer) as date_sk,
       t.trade_type, t.quantity, t.price, t.quantity * t.price as gross_amount,
       make_timestamp(t.trade_timestamp) as trade_timestamp
from trades t
"""

ADD_MISSING_DIMENSION_ROWS_SQL = """
select 'dim_account' as dimension, account_id as business_key,
       md5(coalesce(cast(account_id as varchar), '')) as surrogate_key, count(*) as trades
from trades t where not exists (select 1 from accounts a where a.account_id = t.account_id) group by account_id
union all
select 'dim_security', security_id, md5(coalesce(cast(security_id as varchar), '')), count(*)
from trades t where not exists (select 1 from securities s where s.security_id = t.security_id) group by security_id
"""

STAGE_TRADES_SQL = """
select trade_id, account_id, security_id, trade_type, quantity, price,
       quantity * price as gross_amount,
       make_timestamp(trade_timestamp) as trade_timestamp,
       cast(make_timestamp(trade_timestamp) as date) as trade_date
from trades
"""

STAGE_TRADE_INCREMENTS_SQL = """
select trade_id, account_id, security_id, trade_type, quantity, price,
       quantity * price as gross_amount, trade_timestamp,
       cast(trade_timestamp as date) as trade_date, batch_id
from trade_increments
"""

DIM_DATE_FOR_TRADE_RANGE_SQL = """
with b as (
  select min(d) as s, max(d) as e from (
    select cast(make_timestamp(trade_timestamp) as date) as d from trades
    union all select cast(trade_timestamp as date) from trade_increments)),
days as (select cast(unnest(generate_series(s, e, interval 1 day)) as date) as date_day from b)
select cast(strftime(date_day, '%Y%m%d') as integer) as date_sk, date_day,
       cast(year(date_day) as integer) as year, cast(quarter(date_day) as integer) as quarter,
       cast(month(date_day) as integer) as month, strftime(date_day, '%m') as month_name,
       cast(day(date_day) as integer) as day_of_month, cast(dayofweek(date_day) as integer) as day_of_week,
       strftime(date_day, '%A') as day_name, dayofweek(date_day) in (0, 6) as is_weekend
from days
"""
