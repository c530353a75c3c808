"""Queries over the customer contact history and the versioned joins to trades."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import date_key
from starloom.functions.measures import gross_amount
from starloom.operators import dimensions as dims
from starloom.operators.extract_merge import apply_changes, split_conflicting, extract_changes
from starloom.operators.scd import latest_version, scd2_intervals, version_changes, version_in_force
from starloom.operators.staging import stage_trades
from starloom.operators.windows import month_chunk, neighbour_in_order
from starloom.plans.common import table, trades_timed
from starloom.sources import storage
from starloom.sources.publish import materialize_table

HISTORY = ["customer_history_id", "customer_id", "email", "address_line", "city", "postcode", "valid_from"]
CONTACT = ["email", "address_line", "city", "postcode"]


def current_customer_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's latest contact version (greatest valid_from, then history id)."""
    h = table(spark, source_dir, "customer_history").select(*HISTORY)
    latest = latest_version(h, ["customer_id"], ["valid_from", "customer_history_id"])
    return latest.select("customer_id", "customer_history_id", *CONTACT, "valid_from")


CURRENT_CUSTOMER_CONTACTS_SQL = """
select customer_id, customer_history_id, email, address_line, city, postcode, valid_from
from customer_history
qualify row_number() over (partition by customer_id order by valid_from desc, customer_history_id desc) = 1
"""


def customer_snapshot_as_of(spark: SparkSession, source_dir: str, as_of: str = "2024-12-31") -> DataFrame:
    """Contact details in force on ``as_of`` for every customer, with static attributes."""
    day = _dt.date.fromisoformat(as_of)
    h = table(spark, source_dir, "customer_history").select(*HISTORY).where(F.col("valid_from") <= F.lit(day))
    latest = latest_version(h, ["customer_id"], ["valid_from", "customer_history_id"])
    # Whole rows: copies collapse, rows that differ anywhere stay apart.
    static = (table(spark, source_dir, "customers").distinct()
              .select("customer_id", "first_name", "last_name", "date_of_birth"))
    out = latest.join(static, "customer_id", "left")
    return out.select("customer_id", "customer_history_id", "valid_from", *CONTACT,
                      "first_name", "last_name", "date_of_birth")


CUSTOMER_SNAPSHOT_AS_OF_SQL = """
with v as (
  select * from customer_history where valid_from <= date '2024-12-31'
  qualify row_number() over (partition by customer_id order by valid_from desc, customer_history_id desc) = 1),
s as (select distinct * from customers)
select v.customer_id, v.customer_history_id, v.valid_from, v.email, v.address_line, v.city, v.postcode,
       s.first_name, s.last_name, s.date_of_birth
from v left join s using (customer_id)
"""


def customer_attribute_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each version after a customer's first: did the email, did the address change."""
    h = table(spark, source_dir, "customer_history").select(*HISTORY)
    out = version_changes(h, ["customer_id"], ["valid_from", "customer_history_id"],
                          {"email_changed": ["email"],
                           "address_changed": ["address_line", "city", "postcode"]})
    return out.select("customer_history_id", "customer_id", "valid_from", "email_changed",
                      "address_changed")


CUSTOMER_ATTRIBUTE_CHANGES_SQL = """
with h as (
  select *, lag(email) over w as p_email, lag(address_line) over w as p_addr, lag(city) over w as p_city,
         lag(postcode) over w as p_pc, row_number() over w as rn
  from customer_history
  window w as (partition by customer_id order by valid_from, customer_history_id))
select customer_history_id, customer_id, valid_from,
       email is distinct from p_email as email_changed,
       (address_line is distinct from p_addr) or (city is distinct from p_city) or (postcode is distinct from p_pc) as address_changed
from h where rn > 1
"""


def reconcile_customers_with_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose stored contact differs from their latest version, or that miss the other side."""
    h = table(spark, source_dir, "customer_history").select(*HISTORY)
    latest = latest_version(h, ["customer_id"], ["valid_from", "customer_history_id"]).select(
        "customer_id", *[F.col(c).alias(f"h_{c}") for c in CONTACT], F.lit(True).alias("has_history"))
    cust = (table(spark, source_dir, "customers").select("customer_id", *CONTACT).distinct()
            .withColumn("has_customer", F.lit(True)))
    j = cust.join(latest, "customer_id", "full")
    differs = None
    for c in CONTACT:
        d = ~F.col(c).eqNullSafe(F.col(f"h_{c}"))
        differs = d if differs is None else (differs | d)
    status = (F.when(F.col("has_history").isNull(), "no_history")
              .when(F.col("has_customer").isNull(), "no_customer")
              .when(differs, "contact_differs"))
    return (j.select("customer_id", status.alias("status")).where(F.col("status").isNotNull())
            .groupBy("customer_id").agg(F.max("status").alias("status")))


RECONCILE_CUSTOMERS_WITH_HISTORY_SQL = """
with l as (
  select * from customer_history
  qualify row_number() over (partition by customer_id order by valid_from desc, customer_history_id desc) = 1),
c as (select distinct customer_id, email, address_line, city, postcode from customers)
select customer_id, max(status) as status from (
  select coalesce(c.customer_id, l.customer_id) as customer_id,
         case when l.customer_id is null then 'no_history'
              when c.customer_id is null then 'no_customer'
              when c.email is distinct from l.email or c.address_line is distinct from l.address_line
                or c.city is distinct from l.city or c.postcode is distinct from l.postcode then 'contact_differs'
         end as status
  from c full join l on c.customer_id = l.customer_id) x
where status is not null group by customer_id
"""


def check_accounts_opened_before_joining(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts opened before their owner joined."""
    acc = table(spark, source_dir, "accounts")
    cust = table(spark, source_dir, "customers").distinct().select("customer_id", "joined_date")
    j = acc.join(cust, "customer_id", "inner")
    return j.where(F.col("opened_date") < F.col("joined_date")).select(
        "account_id", "customer_id", "opened_date", "joined_date")


CHECK_ACCOUNTS_OPENED_BEFORE_JOINING_SQL = """
with c as (select distinct * from customers)
select a.account_id, a.customer_id, a.opened_date, c.joined_date
from accounts a join c on c.customer_id = a.customer_id
where a.opened_date < c.joined_date
"""


def _versions(spark, source_dir):
    h = table(spark, source_dir, "customer_history").select(*HISTORY)
    return scd2_intervals(h, ["customer_id"], "valid_from", tiebreak="customer_history_id")


def trades_with_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trade with the owner's contact version in force on the trade date."""
    t = trades_timed(spark, source_dir).select("trade_id", "account_id", "trade_date")
    owner = table(spark, source_dir, "accounts").select("account_id", "customer_id")
    t = t.join(owner, "account_id", "left")
    out = version_in_force(t, _versions(spark, source_dir), "customer_id", "trade_date",
                           version_cols=["customer_history_id", "valid_from", "city"])
    return out.select("trade_id", "account_id", "customer_id", "customer_history_id", "valid_from", "city")


TRADES_WITH_CUSTOMER_VERSION_SQL = """
with v as (select *, lead(valid_from) over (partition by customer_id order by valid_from, customer_history_id) as valid_to
           from customer_history),
t as (select t.trade_id, t.account_id, a.customer_id, cast(make_timestamp(t.trade_timestamp) as date) as d
      from trades t left join accounts a on a.account_id = t.account_id)
select t.trade_id, t.account_id, t.customer_id, v.customer_history_id, v.valid_from, v.city
from t left join v on v.customer_id = t.customer_id and v.valid_from <= t.d
                   and (v.valid_to is null or t.d < v.valid_to)
"""


def gross_by_city_at_trade_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traded value per customer city as it stood on the trade date, per currency.

    Trades are first summed per account, security and day, so the versioned
    join sees one row per account-day instead of one per trade.
    """
    t = trades_timed(spark, source_dir)
    valued = F.when(F.col("quantity").isNotNull() & F.col("price").isNotNull(), gross_amount())
    per = t.groupBy("account_id", "security_id", "trade_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(valued).alias("gross"))
    owner = table(spark, source_dir, "accounts").select("account_id", "customer_id")
    per = per.join(owner, "account_id", "left")
    per = version_in_force(per, _versions(spark, source_dir), "customer_id", "trade_date",
                           version_cols=["city"])
    sec = table(spark, source_dir, "securities").select("security_id", "currency")
    per = per.join(sec, "security_id", "left")
    return per.groupBy(F.upper(F.trim(F.col("city"))).alias("city"), "currency").agg(
        F.sum("n").alias("trades"), F.sum("gross").alias("gross_amount"))


GROSS_BY_CITY_AT_TRADE_TIME_SQL = """
with v as (select *, lead(valid_from) over (partition by customer_id order by valid_from, customer_history_id) as valid_to
           from customer_history),
t as (select t.*, a.customer_id, cast(make_timestamp(t.trade_timestamp) as date) as d
      from trades t left join accounts a on a.account_id = t.account_id)
select upper(trim(v.city)) as city, s.currency, count(*) as trades,
       sum(case when t.quantity is not null and t.price is not null then t.quantity * t.price end) as gross_amount
from t left join v on v.customer_id = t.customer_id and v.valid_from <= t.d
                   and (v.valid_to is null or t.d < v.valid_to)
left join securities s on s.security_id = t.security_id
group by 1, 2
"""


def trades_star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per fact row with account, security and calendar attributes.

    The fact's surrogate keys are hashes of the business keys, so the account
    and security attributes are joined on the business keys directly: one
    join per dimension provides both the key and the attributes.
    """
    t = stage_trades(table(spark, source_dir, "trades"))
    acc = (dims.dim_account(table(spark, source_dir, "accounts"))
           .select(F.col("account_bk").alias("account_id"), "account_bk", "customer_bk", "account_type"))
    sec = (dims.dim_security(table(spark, source_dir, "securities"))
           .select(F.col("security_bk").alias("security_id"), "ticker", "asset_class", "currency"))
    cal = dims.dim_date(spark).select("date_sk", F.col("year").alias("cal_year"),
                                      F.col("month").alias("cal_month"), "day_name")
    out = (t.join(acc, "account_id", "left").join(sec, "security_id", "left")
           .withColumn("date_sk", date_key("trade_date"))
           .join(cal, "date_sk", "left"))
    return out.select(
        F.col("trade_id").alias("trade_bk"), "account_bk", "customer_bk", "account_type",
        "ticker", "asset_class", "currency", F.col("cal_year").alias("year"),
        F.col("cal_month").alias("month"), "day_name", "trade_type", "quantity", "price",
        "gross_amount", "trade_timestamp")


TRADES_STAR_VIEW_SQL = """
with f as (select trade_id, account_id, security_id, trade_type, quantity, price, quantity * price as gross_amount,
                  make_timestamp(trade_timestamp) as trade_timestamp,
                  cast(make_timestamp(trade_timestamp) as date) as d from trades)
select f.trade_id as trade_bk, a.account_id as account_bk, a.customer_id as customer_bk, a.account_type,
       s.ticker, s.asset_class, s.currency,
       case when f.d >= date '2020-01-01' and f.d < date '2028-01-01' then cast(year(f.d) as integer) end as year,
       case when f.d >= date '2020-01-01' and f.d < date '2028-01-01' then cast(month(f.d) as integer) end as month,
       case when f.d >= date '2020-01-01' and f.d < date '2028-01-01' then strftime(f.d, '%A') end as day_name,
       f.trade_type, f.quantity, f.price, f.gross_amount, f.trade_timestamp
from f left join accounts a on a.account_id = f.account_id
left join securities s on s.security_id = f.security_id
"""


def customer_city_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change of city between a customer's consecutive contact versions.

    Versions are ordered by valid_from, then history id.  Cities are compared
    trimmed and upper-cased (a missing city counts as a value of its own); one
    row per version whose city differs from its predecessor's, with both
    cities as stored.
    """
    h = table(spark, source_dir, "customer_history").select(*HISTORY)
    prev = neighbour_in_order(h, ["customer_id"], ["valid_from", "customer_history_id"], ["city"],
                              month_chunk("valid_from"), "__prev", direction="previous")
    city_now = F.upper(F.trim(F.col("city")))
    city_before = F.upper(F.trim(F.col("__prev.city")))
    moved = prev.where(F.col("__prev").isNotNull() & ~city_now.eqNullSafe(city_before))
    return moved.select("customer_id", "customer_history_id", "valid_from",
                        F.col("__prev.city").alias("from_city"), F.col("city").alias("to_city"))


CUSTOMER_CITY_MOVES_SQL = """
with h as (select *, lag(city) over w as prev_city, row_number() over w as rn
           from customer_history window w as (partition by customer_id order by valid_from, customer_history_id))
select customer_id, customer_history_id, valid_from, prev_city as from_city, city as to_city
from h where rn > 1 and upper(trim(city)) is distinct from upper(trim(prev_city))
"""


def merge_customer_extract(spark: SparkSession, source_dir: str, day: str = "2026-07-01") -> DataFrame:
    """Merge the customers table into the contact versions; return the new versions and those that they end.

    Stores the merged versions of all customers, and the customers left out
    because their rows contradict each other.
    """
    root = storage.new_run_folder(spark, "customer-versions")
    history = table(spark, source_dir, "customer_history").select(*HISTORY)
    versions = scd2_intervals(history, ["customer_id"], tiebreak="customer_history_id").drop("customer_history_id")
    extract, conflicting = split_conflicting(table(spark, source_dir, "customers"), "customer_id")
    changes = materialize_table(
        extract_changes(extract, versions, "customer_id", CONTACT, _dt.date.fromisoformat(day), "joined_date"), f"{root}/changes")
    materialize_table(apply_changes(versions, changes, "customer_id"), f"{root}/versions")
    materialize_table(conflicting, f"{root}/set_aside")
    return changes


MERGE_CUSTOMER_EXTRACT_SQL = """
with v as (
  select * from customer_history
  qualify row_number() over (partition by customer_id order by valid_from desc, customer_history_id desc) = 1),
rows as (select distinct * from customers),
c as (select * from rows qualify count(*) over (partition by customer_id) = 1),
changed as (
  select c.*, v.email as e, v.address_line as a, v.city as t, v.postcode as p, v.valid_from as since,
         case when v.customer_id is null then coalesce(c.joined_date, date '2026-07-01')
              else greatest(date '2026-07-01', v.valid_from) end as start
  from c left join v on v.customer_id = c.customer_id
  where v.customer_id is null or c.email is distinct from v.email or c.address_line is distinct from v.address_line
     or c.city is distinct from v.city or c.postcode is distinct from v.postcode)
select customer_id, email, address_line, city, postcode, start as valid_from, date '9999-12-31' as valid_to, true as is_current
from changed
union all
select customer_id, e, a, t, p, since, start, false from changed where since is not null
"""
