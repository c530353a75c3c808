"""Quality jobs: the warehouse's rules on its marts, and checks of the raw trades."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import trade_time
from starloom.operators import dimensions as dims
from starloom.operators import quality as Q
from starloom.operators.profiling import summarize_tables
from starloom.operators.lookup import join_lookup
from starloom.operators.scd import OPEN_END
from starloom.operators.staging import stage_accounts, stage_trades
from starloom.operators.windows import month_chunk, neighbour_in_order
from starloom.plans import marts
from starloom.plans.common import table, trades_timed
from starloom.sources import storage
from starloom.sources.publish import PublishedTable
from starloom.sources.schemas import OPERATIONAL_TABLES

MART_NAMES = ("dim_account", "dim_security", "dim_customer", "dim_date", "fact_trades")


def build_marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The five marts as lazy DataFrames built from the raw tables."""
    return {
        "dim_account": marts.build_dim_account(spark, source_dir),
        "dim_security": marts.build_dim_security(spark, source_dir),
        "dim_customer": marts.build_dim_customer(spark, source_dir),
        "dim_date": dims.dim_date(spark),
        "fact_trades": marts.build_fact_trades(spark, source_dir),
    }


def stored_marts(spark: SparkSession, source_dir: str, names=MART_NAMES) -> dict[str, DataFrame]:
    """Build the marts in ``names``, store them once, and return the stored tables.

    Checks then read narrow columns of stored Parquet instead of recomputing
    the joins and windows of every mart for every rule.
    """
    root = storage.new_run_folder(spark, "marts")
    out = {}
    marts = build_marts(spark, source_dir)
    for name in names:
        df = marts[name]
        t = PublishedTable(spark, f"{root}/{name}", df.schema)
        out[name] = t.read(t.publish(df))
    return out


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 24 warehouse rules on freshly built marts, one row per rule."""
    return Q.quality_report(stored_marts(spark, source_dir))


#: Checks beside the 24 rules; each selects the rows that break it.
MART_CHECKS = {
    "assert_no_trades_before_account_opened":
        "select trade_bk from {fact_trades} f join {dim_account} a on f.account_sk = a.account_sk "
        "where cast(trade_timestamp as date) < opened_date",
    "trade_without_units": "select trade_bk from {fact_trades} where quantity is null or quantity <= 0",
    "account_without_customer":
        "select account_bk from {dim_account} a left anti join {dim_customer} c on a.customer_bk = c.customer_bk",
    "shared_ticker":
        "select security_bk from (select security_bk, count(*) over (partition by lower(trim(ticker))) as sharing "
        "from {dim_security} where ticker is not null) where sharing > 1",
    "security_without_currency": "select security_bk from {dim_security} where currency is null",
}


def custom_quality_checks(spark: SparkSession, source_dir: str, checks: dict[str, str] = MART_CHECKS) -> DataFrame:
    """Any queries that select bad rows from freshly built marts, one row each."""
    named = [m for m in MART_NAMES if any(f"{{{m}}}" in query for query in checks.values())]
    return Q.run_checks(stored_marts(spark, source_dir, named or MART_NAMES[:1]), checks)


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicated keys across the five marts, one row per duplicated value."""
    m = build_marts(spark, source_dir)
    cols = [("dim_security", "security_sk"), ("dim_account", "account_sk"),
            ("dim_customer", "customer_sk"), ("dim_date", "date_sk"), ("fact_trades", "trade_bk")]
    parts = [Q.check_unique(m[t], c).select(F.lit(t).alias("table"), F.lit(c).alias("column"),
                                            "value", "n_records") for t, c in cols]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_not_null_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the eleven mart columns that must be filled, one row each."""
    m = build_marts(spark, source_dir)
    rules = [r for r in Q.WAREHOUSE_RULES if r.check == "not_null"]
    report = Q.quality_report(m, rules)
    return report.select("table", "column", F.col("failures").alias("null_rows"))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside each mart column's allowed list, one row per distinct bad value."""
    m = build_marts(spark, source_dir)
    rules = [r for r in Q.WAREHOUSE_RULES if r.check == "accepted_values"]
    parts = [Q.check_accepted_values(m[r.table], r.column, list(r.values)).select(
        F.lit(r.table).alias("table"), F.lit(r.column).alias("column"), "value", "n_records")
        for r in rules]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys that point to no dimension row."""
    m = build_marts(spark, source_dir)
    rules = [r for r in Q.WAREHOUSE_RULES if r.check == "relationships"]
    parts = [Q.check_relationships(m[r.table], r.column, m[r.parent], r.parent_field).select(
        F.lit(r.column).alias("column"), "value", "child_rows") for r in rules]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_trades_before_account_opened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows dated before their account opened.

    Fact and dimension derive their account key from the same ID, so the ID
    itself joins them.
    """
    trades = stage_trades(table(spark, source_dir, "trades")).withColumnRenamed("trade_id", "trade_bk")
    return Q.check_not_before(trades, stage_accounts(table(spark, source_dir, "accounts")), "account_id",
                              "trade_timestamp", "opened_date", ["trade_bk", "trade_timestamp"])


def check_scd2_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose versions do not form one gap-free chain ending in one current row."""
    dc = marts.build_dim_customer(spark, source_dir).select(
        "customer_bk", "valid_from", "valid_to", "is_current")
    nxt = neighbour_in_order(dc, ["customer_bk"], ["valid_from", "valid_to"], ["valid_from"],
                             month_chunk("valid_from"), "__next")
    open_end = F.lit(OPEN_END).cast("date")
    broken = F.when(F.col("__next").isNull(), F.col("valid_to") != open_end).otherwise(
        F.col("valid_to") != F.col("__next").getField("valid_from"))
    out = nxt.groupBy("customer_bk").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(F.col("is_current"), 1)).alias("current_rows"),
        F.count(F.when(broken, 1)).alias("breaks"))
    return out.where((F.col("current_rows") != 1) | (F.col("breaks") > 0))


# -- raw trades ----------------------------------------------------------------

CALENDAR_FROM = _dt.date(2020, 1, 1)
CALENDAR_UNTIL = _dt.date(2028, 1, 1)


def _reasons(t: DataFrame, acc: DataFrame, sec: DataFrame, dup_ids: DataFrame | None,
             ts: str = "ts") -> DataFrame:
    """Tag each trade with the first rule it breaks (``reason``), NULL when it passes."""
    x = join_lookup(t, "account_id", acc, F.min("opened_date").alias("__opened"), F.lit(True).alias("__acc"))
    x = join_lookup(x, "security_id", sec, F.lit(True).alias("__sec"))
    if dup_ids is not None:
        x = x.join(dup_ids.withColumn("__dup", F.lit(True)), "trade_id", "left")
    d = F.col(ts).cast("date")
    rules = []
    if dup_ids is not None:
        rules.append(("duplicate_trade_id", F.coalesce(F.col("__dup"), F.lit(False))))
    rules += [
        ("null_field", F.col("trade_id").isNull() | F.col("account_id").isNull()
         | F.col("security_id").isNull() | F.col(ts).isNull()),
        ("bad_trade_type", ~F.coalesce(F.col("trade_type").isin("BUY", "SELL"), F.lit(False))),
        ("unknown_account", F.col("__acc").isNull()),
        ("unknown_security", F.col("__sec").isNull()),
        ("outside_calendar", (d < F.lit(CALENDAR_FROM)) | (d >= F.lit(CALENDAR_UNTIL))),
        ("before_account_opened", F.coalesce(d < F.col("__opened"), F.lit(False))),
    ]
    return x.withColumn("reason", Q.first_broken_rule(rules))


def tag_raw_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trades with the ``reason`` column (NULL for rows fit for the fact)."""
    raw = table(spark, source_dir, "trades")
    t = trades_timed(spark, source_dir)
    dup_ids = (raw.groupBy("trade_id").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > 1).select("trade_id"))
    tagged = _reasons(t, table(spark, source_dir, "accounts"), table(spark, source_dir, "securities"),
                      dup_ids)
    return tagged.select(*raw.columns, "reason")


def validate_raw_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split raw trades into a valid table and a quarantine; return the quarantine.

    Rows are tagged once and written once, into one folder per outcome, so the
    valid table and the quarantine come from a single pass.
    """
    path = f"{storage.new_run_folder(spark, 'validate_raw_trades')}/trades"
    tagged = tag_raw_trades(spark, source_dir)
    tagged.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine")).write.partitionBy("outcome").parquet(path)
    stored = spark.read.schema(tagged.schema.add("outcome", "string")).parquet(path)
    return stored.where("outcome = 'quarantine'").select("trade_id", "reason")


def profile_raw_trades(spark: SparkSession, source_dir: str, log_size: int = 14) -> DataFrame:
    """Exact NULL count and approximate distinct count of every raw trades column, in one pass.

    The distinct counts are sketches of ``2 ** log_size`` registers merged
    across tasks; at 14 a 5% error is about six standard errors.
    """
    t = table(spark, source_dir, "trades")
    aggs = []
    for c, kind in t.dtypes:
        value = F.col(c) if kind in ("int", "bigint", "string") else F.col(c).cast("string")
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"), F.hll_sketch_agg(value, log_size).alias(f"d_{c}")]
    one = t.agg(*aggs)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"),
                 F.hll_sketch_estimate(f"d_{c}").alias("approx_distinct")) for c in t.columns])).alias("r")
    ).select("r.*")


def check_raw_duplicate_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trade IDs on several raw rows: how many rows and how many distinct images."""
    t = table(spark, source_dir, "trades")
    images = t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("n"))
    out = images.groupBy("trade_id").agg(F.sum("n").alias("rows"),
                                         F.count(F.lit(1)).alias("distinct_images"))
    return out.where(F.col("rows") >= 2).select("trade_id", F.col("rows").cast("long"),
                                                 F.col("distinct_images").cast("long"))


def table_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source table, observed trade time range, and tracked customer changes."""
    tables = {name: table(spark, source_dir, name) for name in OPERATIONAL_TABLES}
    times = {name: trade_time("trade_timestamp", tables[name].schema["trade_timestamp"].dataType)
             for name in ("trades", "trade_increments")}
    return summarize_tables(tables, times, tracked=("customer_history", "customers"))


# Result SQL for the checks (DuckDB dialect).

_MARTS_SQL = """
with dim_account as (select md5(cast(account_id as varchar)) as account_sk, account_id as account_bk,
                            customer_id as customer_bk, account_type, account_status, opened_date from accounts),
dim_security as (select md5(cast(security_id as varchar)) as security_sk, security_id as security_bk from securities),
h as (select *, lead(valid_from) over (partition by customer_id order by valid_from, customer_history_id) as nxt
      from customer_history),
dim_customer as (
  select md5(cast(h.customer_id as varchar) || '-' || strftime(h.valid_from, '%Y-%m-%d')) as customer_sk,
         h.customer_id as customer_bk, h.valid_from, coalesce(h.nxt, date '9999-12-31') as valid_to,
         h.nxt is null as is_current
  from h left join customers c on h.customer_id = c.customer_id),
dim_date as (select cast(strftime(d, '%Y%m%d') as integer) as date_sk
             from (select cast(unnest(generate_series(date '2020-01-01', date '2027-12-31', interval 1 day)) as date) as d)),
fact_trades as (
  select t.trade_id as trade_bk,
         case when exists (select 1 from accounts a where a.account_id = t.account_id)
              then md5(cast(t.account_id as varchar)) end as account_sk,
         case when exists (select 1 from securities s where s.security_id = t.security_id)
              then md5(cast(t.security_id as varchar)) end as security_sk,
         cast(strftime(make_timestamp(t.trade_timestamp), '%Y%m%d') as integer) as date_sk,
         t.trade_type, make_timestamp(t.trade_timestamp) as trade_timestamp
  from trades t)
"""

CHECK_UNIQUE_KEYS_SQL = _MARTS_SQL + """
select 'dim_security' as "table", 'security_sk' as "column", security_sk as value, count(*) as n_records
from dim_security where security_sk is not null group by 3 having count(*) > 1
union all select 'dim_account', 'account_sk', account_sk, count(*) from dim_account
  where account_sk is not null group by 3 having count(*) > 1
union all select 'dim_customer', 'customer_sk', customer_sk, count(*) from dim_customer
  where customer_sk is not null group by 3 having count(*) > 1
union all select 'dim_date', 'date_sk', cast(date_sk as varchar), count(*) from dim_date
  where date_sk is not null group by 3 having count(*) > 1
union all select 'fact_trades', 'trade_bk', cast(trade_bk as varchar), count(*) from fact_trades
  where trade_bk is not null group by 3 having count(*) > 1
"""

CHECK_NOT_NULL_COLUMNS_SQL = _MARTS_SQL + """
select 'dim_security' as "table", 'security_sk' as "column", count(*) filter (where security_sk is null) as null_rows from dim_security
union all select 'dim_security', 'security_bk', count(*) filter (where security_bk is null) from dim_security
union all select 'dim_account', 'account_sk', count(*) filter (where account_sk is null) from dim_account
union all select 'dim_customer', 'customer_sk', count(*) filter (where customer_sk is null) from dim_customer
union all select 'dim_customer', 'customer_bk', count(*) filter (where customer_bk is null) from dim_customer
union all select 'dim_customer', 'is_current', count(*) filter (where is_current is null) from dim_customer
union all select 'dim_date', 'date_sk', count(*) filter (where date_sk is null) from dim_date
union all select 'fact_trades', 'trade_bk', count(*) filter (where trade_bk is null) from fact_trades
union all select 'fact_trades', 'account_sk', count(*) filter (where account_sk is null) from fact_trades
union all select 'fact_trades', 'security_sk', count(*) filter (where security_sk is null) from fact_trades
union all select 'fact_trades', 'date_sk', count(*) filter (where date_sk is null) from fact_trades
"""

CHECK_ACCEPTED_VALUES_SQL = _MARTS_SQL + """
select 'dim_account' as "table", 'account_type' as "column", account_type as value, count(*) as n_records
from dim_account where account_type not in ('ISA', 'Pension', 'Dealing') group by 3
union all select 'dim_account', 'account_status', account_status, count(*) from dim_account
  where account_status not in ('Active', 'Closed') group by 3
union all select 'dim_customer', 'is_current', cast(is_current as varchar), count(*) from dim_customer
  where is_current not in (true, false) group by 3
union all select 'fact_trades', 'trade_type', trade_type, count(*) from fact_trades
  where trade_type not in ('BUY', 'SELL') group by 3
"""

CHECK_RELATIONSHIPS_SQL = _MARTS_SQL + """
select 'account_sk' as "column", account_sk as value, count(*) as child_rows from fact_trades f
where account_sk is not null and account_sk not in (select account_sk from dim_account) group by 2
union all select 'security_sk', security_sk, count(*) from fact_trades
  where security_sk is not null and security_sk not in (select security_sk from dim_security) group by 2
union all select 'date_sk', cast(date_sk as varchar), count(*) from fact_trades
  where date_sk is not null and date_sk not in (select date_sk from dim_date) group by 2
"""

CHECK_TRADES_BEFORE_ACCOUNT_OPENED_SQL = _MARTS_SQL + """
select f.trade_bk, f.trade_timestamp, a.opened_date
from fact_trades f join dim_account a on f.account_sk = a.account_sk
where cast(f.trade_timestamp as date) < a.opened_date
"""

CHECK_SCD2_INTERVALS_SQL = _MARTS_SQL + """
, o as (select *, lead(valid_from) over (partition by customer_bk order by valid_from, valid_to) as nf,
               row_number() over (partition by customer_bk order by valid_from, valid_to desc) as rn
        from dim_customer)
select customer_bk, count(*) as versions, count(*) filter (where is_current) as current_rows,
       count(*) filter (where (nf is null and valid_to <> date '9999-12-31') or (nf is not null and valid_to <> nf)) as breaks
from o group by customer_bk
having count(*) filter (where is_current) <> 1
    or count(*) filter (where (nf is null and valid_to <> date '9999-12-31') or (nf is not null and valid_to <> nf)) > 0
"""

QUALITY_REPORT_SQL = _MARTS_SQL + """
select 'dim_security' as "table", 'security_sk' as "column", 'unique' as "check",
       (select count(*) from (select security_sk from dim_security where security_sk is not null group by 1 having count(*) > 1)) as failures
union all select 'dim_security', 'security_sk', 'not_null', (select count(*) from dim_security where security_sk is null)
union all select 'dim_security', 'security_bk', 'not_null', (select count(*) from dim_security where security_bk is null)
union all select 'dim_account', 'account_sk', 'unique', (select count(*) from (select account_sk from dim_account where account_sk is not null group by 1 having count(*) > 1))
union all select 'dim_account', 'account_sk', 'not_null', (select count(*) from dim_account where account_sk is null)
union all select 'dim_account', 'account_type', 'accepted_values', (select count(distinct account_type) from dim_account where account_type not in ('ISA', 'Pension', 'Dealing'))
union all select 'dim_account', 'account_status', 'accepted_values', (select count(distinct account_status) from dim_account where account_status not in ('Active', 'Closed'))
union all select 'dim_customer', 'customer_sk', 'unique', (select count(*) from (select customer_sk from dim_customer where customer_sk is not null group by 1 having count(*) > 1))
union all select 'dim_customer', 'customer_sk', 'not_null', (select count(*) from dim_customer where customer_sk is null)
union all select 'dim_customer', 'customer_bk', 'not_null', (select count(*) from dim_customer where customer_bk is null)
union all select 'dim_customer', 'is_current', 'not_null', (select count(*) from dim_customer where is_current is null)
union all select 'dim_customer', 'is_current', 'accepted_values', (select count(distinct is_current) from dim_customer where is_current not in (true, false))
union all select 'dim_date', 'date_sk', 'unique', (select count(*) from (select date_sk from dim_date where date_sk is not null group by 1 having count(*) > 1))
union all select 'dim_date', 'date_sk', 'not_null', (select count(*) from dim_date where date_sk is null)
union all select 'fact_trades', 'trade_bk', 'unique', (select count(*) from (select trade_bk from fact_trades where trade_bk is not null group by 1 having count(*) > 1))
union all select 'fact_trades', 'trade_bk', 'not_null', (select count(*) from fact_trades where trade_bk is null)
union all select 'fact_trades', 'account_sk', 'not_null', (select count(*) from fact_trades where account_sk is null)
union all select 'fact_trades', 'account_sk', 'relationships', (select count(*) from fact_trades where account_sk is not null and account_sk not in (select account_sk from dim_account))
union all select 'fact_trades', 'security_sk', 'not_null', (select count(*) from fact_trades where security_sk is null)
union all select 'fact_trades', 'security_sk', 'relationships', (select count(*) from fact_trades where security_sk is not null and security_sk not in (select security_sk from dim_security))
union all select 'fact_trades', 'date_sk', 'not_null', (select count(*) from fact_trades where date_sk is null)
union all select 'fact_trades', 'date_sk', 'relationships', (select count(*) from fact_trades where date_sk is not null and date_sk not in (select date_sk from dim_date))
union all select 'fact_trades', 'trade_type', 'accepted_values', (select count(distinct trade_type) from fact_trades where trade_type not in ('BUY', 'SELL'))
union all select 'fact_trades', 'trade_timestamp', 'before_account_opened', (select count(*) from fact_trades f join dim_account a on f.account_sk = a.account_sk where cast(f.trade_timestamp as date) < a.opened_date)
"""

QUALITY_REPORT_SQL = "select *, failures = 0 as passed from (" + QUALITY_REPORT_SQL + ")"

VALIDATE_RAW_TRADES_SQL = """
with d as (select trade_id from trades group by 1 having count(*) > 1),
a as (select account_id, min(opened_date) as opened from accounts group by 1),
t as (select t.*, cast(make_timestamp(t.trade_timestamp) as date) as td,
             t.trade_id in (select trade_id from d) as dup,
             exists (select 1 from securities s where s.security_id = t.security_id) as has_sec,
             a.account_id is not null as has_acc, a.opened
      from trades t left join a on a.account_id = t.account_id)
select trade_id, case
  when dup then 'duplicate_trade_id'
  when trade_id is null or account_id is null or security_id is null or trade_timestamp is null then 'null_field'
  when trade_type is null or trade_type not in ('BUY', 'SELL') then 'bad_trade_type'
  when not has_acc then 'unknown_account'
  when not has_sec then 'unknown_security'
  when td < date '2020-01-01' or td >= date '2028-01-01' then 'outside_calendar'
  when td < opened then 'before_account_opened' end as reason
from t
where dup or trade_id is null or account_id is null or security_id is null or trade_timestamp is null
   or trade_type is null or trade_type not in ('BUY', 'SELL') or not has_acc or not has_sec
   or td < date '2020-01-01' or td >= date '2028-01-01' or coalesce(td < opened, false)
"""

CHECK_RAW_DUPLICATE_TRADES_SQL = """
select trade_id, sum(n)::bigint as rows, count(*) as distinct_images
from (select trade_id, account_id, security_id, trade_type, quantity, price, trade_timestamp, count(*) as n
      from trades group by all) x
group by trade_id having sum(n) >= 2
"""

TABLE_SUMMARY_SQL = """
select 'customers' as table_name, count(*) as rows, null::timestamp as first_trade_time, null::timestamp as last_trade_time from customers
union all select 'customer_history', count(*), null, null from customer_history
union all select 'accounts', count(*), null, null from accounts
union all select 'securities', count(*), null, null from securities
union all select 'trades', count(*), min(make_timestamp(trade_timestamp)), max(make_timestamp(trade_timestamp)) from trades
union all select 'trade_increments', count(*), min(trade_timestamp), max(trade_timestamp) from trade_increments
union all select 'tracked_changes', (select count(*) from customer_history) - (select count(*) from customers), null, null
"""

CUSTOM_QUALITY_CHECKS_SQL = """
with v as (
  select 'assert_no_trades_before_account_opened' as "check", count(*) as failures
  from trades t join accounts a on a.account_id = t.account_id
  where cast(make_timestamp(t.trade_timestamp) as date) < a.opened_date
  union all select 'trade_without_units', count(*) from trades where quantity is null or quantity <= 0
  union all select 'account_without_customer', count(*) from accounts
            where customer_id not in (select customer_id from customer_history)
  union all select 'shared_ticker', coalesce(sum(n), 0)::bigint from (
              select count(*) as n from securities group by lower(trim(ticker)) having count(*) > 1)
  union all select 'security_without_currency', count(*) from securities where currency is null)
select "check", failures, failures = 0 as passed from v
"""
