"""Reporting queries over the raw trading tables.

Trade times are raw epoch microseconds read without a zone.  Wherever a
report groups trades, the trades are first aggregated to the grain of the
join key (account, security, day or month); partial aggregation collapses a
hot account or security on every task before anything is shuffled, and the
joins to accounts and securities then see one row per key and period.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import month_label, month_number, ntz_literal
from starloom.functions.keys import date_key
from starloom.functions.measures import gross_amount, signed_quantity
from starloom.operators.sampling import weighted_sample
from starloom.operators.windows import hour_chunk, lower_median, running_total
from starloom.plans.common import table, trades_timed

CURRENCIES = ("GBP", "USD", "EUR")


def _valued(col="gross"):
    """quantity * price when both are non-null, else NULL."""
    return F.when(F.col("quantity").isNotNull() & F.col("price").isNotNull(),
                  gross_amount("quantity", "price")).alias(col)


def _currency_sums(currency_col="currency", value="gross"):
    return [F.coalesce(F.sum(F.when(F.col(currency_col) == c, F.col(value))), F.lit(0.0))
            .alias(f"gross_{c.lower()}") for c in CURRENCIES]


def _securities(spark, d, *cols):
    return table(spark, d, "securities").select("security_id", *cols)


# -- per account ---------------------------------------------------------------

def account_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account: trade count, first and last trade, days to first trade, value per currency."""
    t = trades_timed(spark, source_dir)
    per_sec = (t.groupBy("account_id", "security_id")
               .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                    F.max("ts").alias("last_ts"), F.sum(_valued()).alias("gross")))
    per_sec = per_sec.join(_securities(spark, source_dir, "currency"), "security_id", "left")
    per_acc = per_sec.groupBy("account_id").agg(
        F.sum("n").alias("trades"), F.min("first_ts").alias("first_trade"),
        F.max("last_ts").alias("last_trade"), *_currency_sums())
    acc = table(spark, source_dir, "accounts").select("account_id", "opened_date")
    out = acc.join(per_acc, "account_id", "left")
    return out.select(
        "account_id",
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        "first_trade", "last_trade",
        F.datediff(F.col("first_trade").cast("date"), F.col("opened_date")).alias("days_to_first_trade"),
        *[F.coalesce(F.col(f"gross_{c.lower()}"), F.lit(0.0)).alias(f"gross_{c.lower()}")
          for c in CURRENCIES],
    )


ACCOUNT_ACTIVITY_SUMMARY_SQL = """
with t as (select t.*, make_timestamp(t.trade_timestamp) as ts, s.currency,
                  case when quantity is not null and price is not null then quantity * price end as g
           from trades t left join securities s using (security_id))
select a.account_id, count(t.account_id) as trades, min(t.ts) as first_trade, max(t.ts) as last_trade,
       cast(datediff('day', a.opened_date, cast(min(t.ts) as date)) as integer) as days_to_first_trade,
       coalesce(sum(case when currency = 'GBP' then g end), 0) as gross_gbp,
       coalesce(sum(case when currency = 'USD' then g end), 0) as gross_usd,
       coalesce(sum(case when currency = 'EUR' then g end), 0) as gross_eur
from accounts a left join t on t.account_id = a.account_id
group by a.account_id, a.opened_date
"""


def dormant_accounts(spark: SparkSession, source_dir: str,
                     cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Active accounts with no trade at or after ``cutoff``; last trade time, if any."""
    cut = ntz_literal(_dt.datetime.fromisoformat(cutoff))
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    per_acc = t.groupBy("account_id").agg(F.max("ts").alias("last_trade"))
    acc = table(spark, source_dir, "accounts").where(F.col("account_status") == "Active")
    out = acc.join(per_acc, "account_id", "left")
    return out.where(F.col("last_trade").isNull() | (F.col("last_trade") < cut)).select(
        "account_id", "customer_id", "last_trade")


DORMANT_ACCOUNTS_SQL = """
select a.account_id, a.customer_id, max(make_timestamp(t.trade_timestamp)) as last_trade
from accounts a left join trades t on t.account_id = a.account_id
where a.account_status = 'Active'
group by a.account_id, a.customer_id
having coalesce(max(make_timestamp(t.trade_timestamp)) >= timestamp '2026-01-01 00:00:00', false) = false
"""


def trades_on_closed_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed accounts that still carry trades: count and latest time."""
    t = trades_timed(spark, source_dir)
    per_acc = t.groupBy("account_id").agg(F.count(F.lit(1)).alias("trades"),
                                          F.max("ts").alias("last_trade"))
    closed = (table(spark, source_dir, "accounts").where(F.col("account_status") == "Closed")
              .select("account_id"))
    return closed.join(per_acc, "account_id", "inner").select("account_id", "trades", "last_trade")


TRADES_ON_CLOSED_ACCOUNTS_SQL = """
select a.account_id, count(*) as trades, max(make_timestamp(t.trade_timestamp)) as last_trade
from accounts a join trades t on t.account_id = a.account_id
where a.account_status = 'Closed'
group by a.account_id
"""


def customer_account_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts of each product type per customer; variants count as other."""
    acc = table(spark, source_dir, "accounts")
    typ = F.col("account_type")
    known = typ.isin("ISA", "Pension", "Dealing")
    return acc.groupBy("customer_id").agg(
        F.count(F.when(typ == "ISA", 1)).alias("isa"),
        F.count(F.when(typ == "Pension", 1)).alias("pension"),
        F.count(F.when(typ == "Dealing", 1)).alias("dealing"),
        F.count(F.when(typ.isNull() | ~known, 1)).alias("other"),
        F.count(F.when(F.col("account_status") == "Active", 1)).alias("active"),
    )


CUSTOMER_ACCOUNT_MIX_SQL = """
select customer_id,
       count(*) filter (where account_type = 'ISA') as isa,
       count(*) filter (where account_type = 'Pension') as pension,
       count(*) filter (where account_type = 'Dealing') as dealing,
       count(*) filter (where account_type is null or account_type not in ('ISA', 'Pension', 'Dealing')) as other,
       count(*) filter (where account_status = 'Active') as active
from accounts group by customer_id
"""


# -- per customer --------------------------------------------------------------

def _account_owner(spark, d):
    return table(spark, d, "accounts").select("account_id", "customer_id")


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers and trades per month."""
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    per_acc = t.groupBy("account_id", month_number("trade_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_acc.join(_account_owner(spark, source_dir), "account_id", "inner")
    return joined.groupBy("month").agg(F.countDistinct("customer_id").alias("customers"),
                                       F.sum("n").alias("trades")).withColumn("month", month_label("month"))


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
select strftime(make_timestamp(t.trade_timestamp), '%Y-%m') as month,
       count(distinct a.customer_id) as customers, count(*) as trades
from trades t join accounts a on a.account_id = t.account_id
where t.trade_timestamp is not null
group by 1
"""


def approx_monthly_active_customers(spark: SparkSession, source_dir: str,
                                    rsd: float = 0.01) -> DataFrame:
    """Distinct customers per month estimated with HyperLogLog++; trades exact.

    The sketch is merged partially on every task, so the cost does not grow
    with the number of customers in a month.
    """
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    per_acc = t.groupBy("account_id", month_number("trade_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    joined = per_acc.join(_account_owner(spark, source_dir), "account_id", "inner")
    return joined.groupBy("month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
        F.sum("n").alias("trades")).withColumn("month", month_label("month"))


def customer_portfolio_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: accounts, trades and traded value per currency over all accounts."""
    t = trades_timed(spark, source_dir)
    per_sec = t.groupBy("account_id", "security_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(_valued()).alias("gross"))
    per_sec = per_sec.join(_securities(spark, source_dir, "currency"), "security_id", "left")
    per_acc = per_sec.groupBy("account_id").agg(F.sum("n").alias("n"), *_currency_sums())
    acc = _account_owner(spark, source_dir)
    per_cust_trades = (acc.join(per_acc, "account_id", "inner").groupBy("customer_id")
                       .agg(F.sum("n").alias("trades"),
                            *[F.sum(f"gross_{c.lower()}").alias(f"gross_{c.lower()}") for c in CURRENCIES]))
    per_cust_accounts = acc.groupBy("customer_id").agg(F.count(F.lit(1)).alias("accounts"))
    cust = table(spark, source_dir, "customers").select("customer_id").distinct()
    out = cust.join(per_cust_accounts, "customer_id", "left").join(per_cust_trades, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"),
        F.coalesce("trades", F.lit(0)).cast("long").alias("trades"),
        *[F.coalesce(f"gross_{c.lower()}", F.lit(0.0)).alias(f"gross_{c.lower()}") for c in CURRENCIES])


CUSTOMER_PORTFOLIO_SUMMARY_SQL = """
with c as (select distinct customer_id from customers),
acc as (select customer_id, count(*) as accounts from accounts group by customer_id),
tr as (select a.customer_id, count(*) as trades,
              sum(case when s.currency = 'GBP' and t.quantity is not null and t.price is not null then t.quantity * t.price end) as g,
              sum(case when s.currency = 'USD' and t.quantity is not null and t.price is not null then t.quantity * t.price end) as u,
              sum(case when s.currency = 'EUR' and t.quantity is not null and t.price is not null then t.quantity * t.price end) as e
       from trades t join accounts a on a.account_id = t.account_id
       left join securities s on s.security_id = t.security_id
       group by a.customer_id)
select c.customer_id, coalesce(acc.accounts, 0) as accounts, coalesce(tr.trades, 0) as trades,
       coalesce(g, 0) as gross_gbp, coalesce(u, 0) as gross_usd, coalesce(e, 0) as gross_eur
from c left join acc using (customer_id) left join tr using (customer_id)
"""


def customer_trading_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers and trades per joining-year cohort and trading year."""
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    per_acc = t.groupBy("account_id", F.year("trade_date").alias("trade_year")).agg(
        F.count(F.lit(1)).alias("n"))
    cust = (table(spark, source_dir, "customers").where(F.col("joined_date").isNotNull())
            .select("customer_id", F.year("joined_date").alias("join_year"), "joined_date")
            .distinct().drop("joined_date"))
    joined = (per_acc.join(_account_owner(spark, source_dir), "account_id", "inner")
              .join(cust, "customer_id", "inner"))
    return joined.groupBy("join_year", "trade_year").agg(
        F.countDistinct("customer_id").alias("customers"), F.sum("n").alias("trades")
    ).select(F.col("join_year").cast("int"), F.col("trade_year").cast("int"), "customers", "trades")


CUSTOMER_TRADING_COHORTS_SQL = """
with c as (select distinct customer_id, joined_date from customers where joined_date is not null)
select cast(year(c.joined_date) as integer) as join_year,
       cast(year(make_timestamp(t.trade_timestamp)) as integer) as trade_year,
       count(distinct c.customer_id) as customers, count(*) as trades
from trades t join accounts a on a.account_id = t.account_id
join c on c.customer_id = a.customer_id
where t.trade_timestamp is not null
group by 1, 2
"""


# -- calendar slices -----------------------------------------------------------

def weekend_trading_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of trades on Saturdays and Sundays per year."""
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    weekend = F.dayofweek("trade_date").isin(1, 7)
    out = t.groupBy(F.year("trade_date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("trades"), F.count(F.when(weekend, 1)).alias("weekend_trades"))
    return out.withColumn("share", F.col("weekend_trades") / F.col("trades"))


WEEKEND_TRADING_SHARE_SQL = """
select cast(year(make_timestamp(trade_timestamp)) as integer) as year, count(*) as trades,
       count(*) filter (where dayofweek(make_timestamp(trade_timestamp)) in (0, 6)) as weekend_trades,
       (count(*) filter (where dayofweek(make_timestamp(trade_timestamp)) in (0, 6)))::double / count(*) as share
from trades where trade_timestamp is not null group by 1
"""


def quarterly_turnover_by_account_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traded value per quarter, stored account type and currency."""
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    per = t.groupBy("account_id", "security_id", F.year("trade_date").alias("year"),
                    F.quarter("trade_date").alias("quarter")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(_valued()).alias("gross"))
    acc = table(spark, source_dir, "accounts").select("account_id", "account_type")
    per = (per.join(acc, "account_id", "left")
           .join(_securities(spark, source_dir, "currency"), "security_id", "left"))
    return per.groupBy("year", "quarter", "account_type", "currency").agg(
        F.sum("n").alias("trades"), F.coalesce(F.sum("gross"), F.lit(0.0)).alias("turnover")
    ).select(F.col("year").cast("int"), F.col("quarter").cast("int"), "account_type", "currency",
             "trades", "turnover")


QUARTERLY_TURNOVER_BY_ACCOUNT_TYPE_SQL = """
select cast(year(make_timestamp(t.trade_timestamp)) as integer) as year,
       cast(quarter(make_timestamp(t.trade_timestamp)) as integer) as quarter,
       a.account_type, s.currency, count(*) as trades,
       coalesce(sum(case when t.quantity is not null and t.price is not null then t.quantity * t.price end), 0) as turnover
from trades t left join accounts a on a.account_id = t.account_id
left join securities s on s.security_id = t.security_id
where t.trade_timestamp is not null
group by 1, 2, 3, 4
"""


def daily_trading_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buy and sell value per day and currency, keyed by the calendar's date key."""
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    typ = F.col("trade_type")
    per = t.groupBy("security_id", "trade_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(typ == "BUY", _valued())).alias("buy"),
        F.sum(F.when(typ == "SELL", _valued())).alias("sell"))
    per = per.join(_securities(spark, source_dir, "currency"), "security_id", "left")
    return per.groupBy(date_key("trade_date").alias("date_sk"), "currency").agg(
        F.sum("n").alias("trades"),
        F.coalesce(F.sum("buy"), F.lit(0.0)).alias("buy_gross"),
        F.coalesce(F.sum("sell"), F.lit(0.0)).alias("sell_gross"))


DAILY_TRADING_BY_CURRENCY_SQL = """
select cast(strftime(make_timestamp(t.trade_timestamp), '%Y%m%d') as integer) as date_sk, s.currency,
       count(*) as trades,
       coalesce(sum(case when trade_type = 'BUY' and quantity is not null and price is not null then quantity * price end), 0) as buy_gross,
       coalesce(sum(case when trade_type = 'SELL' and quantity is not null and price is not null then quantity * price end), 0) as sell_gross
from trades t left join securities s on s.security_id = t.security_id
where t.trade_timestamp is not null
group by 1, 2
"""


def monthly_flows_by_asset_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buys minus sells per month, asset class and currency."""
    t = trades_timed(spark, source_dir).where(F.col("ts").isNotNull())
    sign = F.when(F.col("trade_type") == "BUY", 1.0).when(F.col("trade_type") == "SELL", -1.0)
    per = t.groupBy("security_id", month_number("trade_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(sign * _valued()).alias("flow"))
    per = per.join(_securities(spark, source_dir, "asset_class", "currency"), "security_id", "inner")
    return per.groupBy("month", "asset_class", "currency").agg(
        F.sum("n").alias("trades"), F.coalesce(F.sum("flow"), F.lit(0.0)).alias("net_flow")
    ).withColumn("month", month_label("month"))


MONTHLY_FLOWS_BY_ASSET_CLASS_SQL = """
select strftime(make_timestamp(t.trade_timestamp), '%Y-%m') as month, s.asset_class, s.currency,
       count(*) as trades,
       coalesce(sum(case when quantity is not null and price is not null then
                   case trade_type when 'BUY' then quantity * price when 'SELL' then -(quantity * price) end end), 0) as net_flow
from trades t join securities s on s.security_id = t.security_id
where t.trade_timestamp is not null
group by 1, 2, 3
"""


def feed_lateness_by_batch(spark: SparkSession, source_dir: str,
                           first_batch_month: str = "2026-07-01") -> DataFrame:
    """Per feed batch: rows, rows dated before the batch's month, worst lag, null times.

    Batch ``b`` covers the month ``b - 1`` months after ``first_batch_month``.
    """
    f = table(spark, source_dir, "trade_increments")
    month_start = F.add_months(F.lit(_dt.date.fromisoformat(first_batch_month)), F.col("batch_id") - 1)
    d = F.col("trade_timestamp").cast("date")
    late = d < month_start
    return f.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, F.datediff(month_start, d))).alias("max_lag_days"),
        F.count(F.when(F.col("trade_timestamp").isNull(), 1)).alias("null_times"),
    )


FEED_LATENESS_BY_BATCH_SQL = """
with f as (select *, make_date(2026, 6 + batch_id, 1) as ms, cast(trade_timestamp as date) as d
           from trade_increments)
select batch_id, count(*) as rows, count(*) filter (where d < ms) as late_rows,
       cast(max(case when d < ms then datediff('day', d, ms) end) as integer) as max_lag_days,
       count(*) filter (where trade_timestamp is null) as null_times
from f group by batch_id
"""


# -- per security --------------------------------------------------------------

def _buy_sell(t: DataFrame) -> DataFrame:
    return t.where(F.col("trade_type").isin("BUY", "SELL"))


def net_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units bought minus units sold per account and security."""
    t = _buy_sell(table(spark, source_dir, "trades")).where(
        F.col("account_id").isNotNull() & F.col("security_id").isNotNull() & F.col("quantity").isNotNull())
    return t.groupBy("account_id", "security_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(signed_quantity().cast("long")).alias("net_quantity"))


NET_POSITIONS_SQL = """
select account_id, security_id, count(*) as trades,
       sum(case trade_type when 'BUY' then quantity else -quantity end)::bigint as net_quantity
from trades
where account_id is not null and security_id is not null and quantity is not null
  and trade_type in ('BUY', 'SELL')
group by 1, 2
"""


def holdings_at_last_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-zero positions valued at the security's last traded price."""
    pos = net_positions(spark, source_dir).where(F.col("net_quantity") != 0)
    t = trades_timed(spark, source_dir).where(
        F.col("price").isNotNull() & F.col("ts").isNotNull() & F.col("security_id").isNotNull())
    last = t.groupBy("security_id").agg(
        F.max(F.struct("ts", "trade_id", "price")).getField("price").alias("last_price"))
    sec = _securities(spark, source_dir, "currency")
    out = pos.join(last, "security_id", "inner").join(sec, "security_id", "inner")
    return out.select("account_id", "security_id", "currency", "net_quantity", "last_price",
                      (F.col("net_quantity") * F.col("last_price")).alias("market_value"))


HOLDINGS_AT_LAST_PRICE_SQL = """
with pos as (
  select account_id, security_id,
         sum(case trade_type when 'BUY' then quantity else -quantity end)::bigint as net_quantity
  from trades
  where account_id is not null and security_id is not null and quantity is not null
    and trade_type in ('BUY', 'SELL')
  group by 1, 2),
lp as (
  select security_id, arg_max(price, (trade_timestamp, trade_id, price)) as last_price
  from trades where price is not null and trade_timestamp is not null and security_id is not null
  group by 1)
select p.account_id, p.security_id, s.currency, p.net_quantity, lp.last_price,
       p.net_quantity * lp.last_price as market_value
from pos p join lp using (security_id) join securities s using (security_id)
where p.net_quantity <> 0
"""


def security_buy_sell_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units bought and sold per security and month, with the buy share."""
    t = _buy_sell(trades_timed(spark, source_dir)).where(
        F.col("security_id").isNotNull() & F.col("quantity").isNotNull() & F.col("ts").isNotNull())
    out = t.groupBy("security_id", month_number("trade_date").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("trade_type") == "BUY", F.col("quantity").cast("long"))), F.lit(0))
        .alias("bought"),
        F.coalesce(F.sum(F.when(F.col("trade_type") == "SELL", F.col("quantity").cast("long"))), F.lit(0))
        .alias("sold"))
    total = F.col("bought") + F.col("sold")
    return out.withColumn("month", month_label("month")).withColumn(
        "buy_share", F.when(total != 0, F.col("bought") / total))


SECURITY_BUY_SELL_BALANCE_SQL = """
select security_id, strftime(make_timestamp(trade_timestamp), '%Y-%m') as month,
       coalesce(sum(quantity) filter (where trade_type = 'BUY'), 0)::bigint as bought,
       coalesce(sum(quantity) filter (where trade_type = 'SELL'), 0)::bigint as sold,
       case when coalesce(sum(quantity), 0) <> 0 then
         coalesce(sum(quantity) filter (where trade_type = 'BUY'), 0)::double / sum(quantity) end as buy_share
from trades
where security_id is not null and quantity is not null and trade_timestamp is not null
  and trade_type in ('BUY', 'SELL')
group by 1, 2
"""


def security_daily_ohlc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open, high, low, close, volume and count per security and day."""
    t = trades_timed(spark, source_dir).where(
        F.col("security_id").isNotNull() & F.col("price").isNotNull() & F.col("ts").isNotNull())
    key = F.struct("ts", "trade_id", "price")
    return t.groupBy("security_id", F.col("trade_date")).agg(
        F.min(key).getField("price").alias("open"),
        F.max("price").alias("high"), F.min("price").alias("low"),
        F.max(key).getField("price").alias("close"),
        F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


SECURITY_DAILY_OHLC_SQL = """
select security_id, cast(make_timestamp(trade_timestamp) as date) as trade_date,
       arg_min(price, (trade_timestamp, trade_id, price)) as open, max(price) as high, min(price) as low,
       arg_max(price, (trade_timestamp, trade_id, price)) as close,
       coalesce(sum(quantity), 0)::bigint as volume, count(*) as trades
from trades
where security_id is not null and price is not null and trade_timestamp is not null
group by 1, 2
"""


def top_securities_by_month(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` securities with the most traded value per month and currency."""
    t = trades_timed(spark, source_dir).where(
        F.col("ts").isNotNull() & F.col("quantity").isNotNull() & F.col("price").isNotNull())
    per = t.groupBy("security_id", month_number("trade_date").alias("month")).agg(
        F.sum(gross_amount()).alias("turnover"))
    per = per.join(_securities(spark, source_dir, "currency"), "security_id", "inner")
    w = Window.partitionBy("month", "currency").orderBy(F.desc("turnover"), F.asc("security_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(month_label("month").alias("month"), "currency", F.col("rank").cast("int"), "security_id", "turnover")


TOP_SECURITIES_BY_MONTH_SQL = """
with per as (
  select strftime(make_timestamp(t.trade_timestamp), '%Y-%m') as month, s.currency, t.security_id,
         sum(t.quantity * t.price) as turnover
  from trades t join securities s on s.security_id = t.security_id
  where t.trade_timestamp is not null and t.quantity is not null and t.price is not null
  group by 1, 2, 3),
r as (select *, row_number() over (partition by month, currency order by turnover desc, security_id) as rank from per)
select month, currency, cast(rank as integer) as rank, security_id, turnover from r where rank <= 10
"""


def price_outliers(spark: SparkSession, source_dir: str, band: float = 0.3) -> DataFrame:
    """Trades priced more than ``band`` away from their security's monthly lower median."""
    t = trades_timed(spark, source_dir).where(
        F.col("security_id").isNotNull() & F.col("price").isNotNull() & F.col("ts").isNotNull()
    ).withColumn("month", month_number("trade_date"))
    med = lower_median(t, ["security_id", "month"], "price", "median_price", null_keys=False).drop("n")
    out = t.join(med.where(F.col("median_price") > 0), ["security_id", "month"], "inner")
    out = out.withColumn("ratio", F.col("price") / F.col("median_price"))
    return out.where((F.col("ratio") > 1 + band) | (F.col("ratio") < 1 - band)).select(
        "trade_id", "security_id", month_label("month").alias("month"), "price", "median_price", "ratio")


PRICE_OUTLIERS_SQL = """
with t as (select trade_id, security_id, price,
                  strftime(make_timestamp(trade_timestamp), '%Y-%m') as month
           from trades where security_id is not null and price is not null and trade_timestamp is not null),
r as (select *, row_number() over (partition by security_id, month order by price) as rn,
             count(*) over (partition by security_id, month) as n from t),
m as (select security_id, month, price as median_price from r where rn = cast(ceil(n / 2.0) as bigint))
select t.trade_id, t.security_id, t.month, t.price, m.median_price, t.price / m.median_price as ratio
from t join m using (security_id, month)
where m.median_price > 0 and (t.price / m.median_price > 1.3 or t.price / m.median_price < 0.7)
"""


def approx_price_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile price per security.

    ``percentile_approx`` keeps a mergeable quantile sketch per security, so a
    hot security costs memory bounded by ``accuracy``, not by its rows.  The
    rank error is at most n / accuracy.
    """
    t = table(spark, source_dir, "trades").where(
        F.col("security_id").isNotNull() & F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    out = t.groupBy("security_id").agg(F.count(F.lit(1)).alias("trades"), q.alias("q"))
    return out.select("security_id", "trades", F.col("q")[0].alias("p05"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


def account_running_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running net units per account and security after every trade, in time order.

    The running sum is computed per account, security and hour of trading and
    offset by earlier hours, so a hot account never sits in one task.
    """
    t = _buy_sell(trades_timed(spark, source_dir)).where(
        F.col("account_id").isNotNull() & F.col("security_id").isNotNull()
        & F.col("quantity").isNotNull() & F.col("ts").isNotNull())
    t = t.select("trade_id", "account_id", "security_id", F.col("ts").alias("trade_timestamp"),
                 signed_quantity().cast("int").alias("signed_quantity"))
    out = running_total(t, ["account_id", "security_id"], ["trade_timestamp", "trade_id"],
                        "signed_quantity", hour_chunk("trade_timestamp"), "running_quantity", null_keys=False)
    return out.select("trade_id", "account_id", "security_id", "trade_timestamp", "signed_quantity",
                      F.col("running_quantity").cast("long"))


ACCOUNT_RUNNING_POSITION_SQL = """
with t as (select trade_id, account_id, security_id, make_timestamp(trade_timestamp) as trade_timestamp,
                  cast(case trade_type when 'BUY' then quantity else -quantity end as integer) as signed_quantity
           from trades
           where account_id is not null and security_id is not null and quantity is not null
             and trade_timestamp is not null and trade_type in ('BUY', 'SELL'))
select trade_id, account_id, security_id, trade_timestamp, signed_quantity,
       sum(signed_quantity) over (partition by account_id, security_id order by trade_timestamp, trade_id
                                  range between unbounded preceding and current row)::bigint as running_quantity
from t
"""


def recent_trades(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The newest ``k`` trades with their security's ticker (a top-k report)."""
    t = trades_timed(spark, source_dir)
    sec = _securities(spark, source_dir, "ticker")
    out = t.join(sec, "security_id", "inner")
    return out.orderBy(F.col("ts").desc_nulls_last(), F.col("trade_id").asc()).limit(k).select(
        "trade_id", "trade_type", "ticker", "quantity", "price", F.col("ts").alias("trade_timestamp"))


RECENT_TRADES_SQL = """
select t.trade_id, t.trade_type, s.ticker, t.quantity, t.price, make_timestamp(t.trade_timestamp) as trade_timestamp
from trades t join securities s on s.security_id = t.security_id
order by t.trade_timestamp desc nulls last, t.trade_id asc limit 5
"""


def sample_accounts_by_age(spark: SparkSession, source_dir: str, k: int = 50_000, seed: int = 42,
                           as_of: str = "2026-06-30") -> DataFrame:
    """Exactly ``k`` accounts drawn with replacement, weighted by age in days plus one."""
    acc = table(spark, source_dir, "accounts")
    age = F.datediff(F.lit(_dt.date.fromisoformat(as_of)), F.col("opened_date")) + 1
    return weighted_sample(spark, acc, "account_id", age, k, seed)


def positions_as_of(spark: SparkSession, source_dir: str, as_of: str = "2025-12-31") -> DataFrame:
    """Net units per account and security from trades up to the end of ``as_of``.

    Same rules as net positions (exact BUY and SELL, non-null keys and
    quantity), restricted to trades with a time on or before the day; zero
    positions are kept so a reader can tell flat from never traded.
    """
    day = _dt.date.fromisoformat(as_of)
    t = _buy_sell(trades_timed(spark, source_dir)).where(
        F.col("account_id").isNotNull() & F.col("security_id").isNotNull()
        & F.col("quantity").isNotNull() & (F.col("trade_date") <= F.lit(day)))
    return t.groupBy("account_id", "security_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum(signed_quantity().cast("long")).alias("net_quantity"),
        F.max("ts").alias("last_trade"))


POSITIONS_AS_OF_SQL = """
select account_id, security_id, count(*) as trades,
       sum(case trade_type when 'BUY' then quantity else -quantity end)::bigint as net_quantity,
       max(make_timestamp(trade_timestamp)) as last_trade
from trades
where account_id is not null and security_id is not null and quantity is not null
  and trade_type in ('BUY', 'SELL') and cast(make_timestamp(trade_timestamp) as date) <= date '2025-12-31'
group by 1, 2
"""
