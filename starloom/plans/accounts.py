"""Reports on accounts over time: their life, their worth at month ends, and what their owners buy together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.pools import yearly_disposals
from starloom.plans.common import table, trades_timed
from starloom.sources import storage
from starloom.sources.publish import materialize_table


def account_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening, first and last trade and status of every account, with the days between."""
    traded = trades_timed(spark, source_dir).groupBy("account_id").agg(
        F.min("ts").alias("first_trade"), F.max("ts").alias("last_trade"))
    first, last = F.col("first_trade").cast("date"), F.col("last_trade").cast("date")
    return table(spark, source_dir, "accounts").join(traded, "account_id", "left").select(
        "account_id", "opened_date", "first_trade", "last_trade", "account_status",
        F.datediff(first, "opened_date").alias("days_to_first_trade"),
        F.datediff(last, first).alias("days_trading"))


ACCOUNT_LIFECYCLE_SQL = """
with t as (select account_id, min(make_timestamp(trade_timestamp)) as first_trade,
                  max(make_timestamp(trade_timestamp)) as last_trade
           from trades group by account_id)
select a.account_id, a.opened_date, t.first_trade, t.last_trade, a.account_status,
       cast(datediff('day', a.opened_date, cast(t.first_trade as date)) as integer) as days_to_first_trade,
       cast(datediff('day', cast(t.first_trade as date), cast(t.last_trade as date)) as integer) as days_trading
from accounts a left join t on t.account_id = a.account_id
"""


def _until_next(rows: DataFrame, keys: list[str], periods: int, period: str = "month") -> DataFrame:
    """Repeat each row for every period from its own up to that of the key's next row."""
    following = F.lead(period, 1, periods).over(Window.partitionBy(*keys).orderBy(period))
    return (rows.withColumn("until", following)
            .withColumn(period, F.explode(F.sequence(period, F.col("until") - 1))).drop("until"))


def _units() -> Column:
    """Units that a trade adds to its account; NULL for other trade types."""
    return F.when(F.col("trade_type") == "BUY", F.col("quantity")).when(F.col("trade_type") == "SELL", -F.col("quantity"))


#: A task gets the accounts of about so many trades, since it holds a row for each of their periods or days.
TASK_TRADES = 200_000


def _by_account(positions: DataFrame, trades: int, *more: str) -> DataFrame:
    """Deal positions out by account (and ``more``), to a number of tasks that follows that of the ``trades``."""
    tasks = max(positions.sparkSession.sparkContext.defaultParallelism, -(-trades // TASK_TRADES))
    return positions.repartition(tasks, "account_id", *more)


def _last_prices(trades: DataFrame, period: str) -> DataFrame:
    """The latest price of each security in every period that has one.

    The latest times, one per security and period, are found first and go to
    all tasks, so that only trades at these times are compared by ID and price.
    """
    priced = trades.where("price is not null and security_id is not null")
    latest = priced.groupBy(F.col("security_id").alias("__security"), F.col(period).alias("__period")).agg(F.max("ts").alias("__ts"))
    same = (F.col("security_id") == F.col("__security")) & (F.col(period) == F.col("__period")) & (F.col("ts") == F.col("__ts"))
    return (priced.join(F.broadcast(latest), same, "left_semi").groupBy("security_id", period)
            .agg(F.max(F.struct("trade_id", "price")).alias("latest"))
            .select("security_id", period, "latest.price"))


def month_end_account_values(spark: SparkSession, source_dir: str, first_year: int = 2021,
                             months: int = 66) -> DataFrame:
    """Positions of every account at each month end, at the last traded price, per currency.

    Trades are first summed per account, security and month, so that an
    account then has at most one row per security and month however much it
    trades.  They are dealt out for that first, as a task that sums what it
    reads would hold a row for nearly every trade in its part of the file.  The sums are dealt out by account once; carrying positions
    forward and adding them up needs no other shuffle, as the prices, one per
    security and month, go to all tasks.
    """
    month = F.year("trade_date") * 12 + F.month("trade_date") - (first_year * 12 + 1)
    trades = (trades_timed(spark, source_dir).where((month < months) & F.col("ts").isNotNull())
              .withColumn("month", F.greatest(month, F.lit(0))))
    listed = table(spark, source_dir, "securities").select("security_id", "currency")

    prices = _last_prices(trades, "month")
    held = Window.partitionBy("account_id", "security_id").orderBy("month")
    n = table(spark, source_dir, "trades").count()
    moves = trades.where("account_id is not null").select("account_id", "security_id", "month", _units().cast("long").alias("units"))
    changes = (_by_account(moves, n, "security_id", "month").groupBy("account_id", "security_id", "month")
               .agg(F.sum("units").alias("change")).where("change <> 0").join(listed, "security_id"))
    positions = (_by_account(changes, n)
                 .withColumn("units", F.sum("change").over(held)).drop("change"))
    worth = F.col("units") * F.col("price")
    return (_until_next(positions, ["account_id", "security_id"], months).where("units <> 0")
            .join(F.broadcast(_until_next(prices, ["security_id"], months)), ["security_id", "month"])
            .groupBy("month", "account_id", "currency").agg(
                F.count("*").alias("positions"),
                F.sum(F.when(F.col("units") > 0, worth).otherwise(0.0)).alias("held_value"),
                F.sum(F.when(F.col("units") < 0, worth).otherwise(0.0)).alias("short_value"))
            .select(F.last_day(F.add_months(F.make_date(F.lit(first_year), F.lit(1), F.lit(1)), F.col("month"))).alias("month_end"),
                    "account_id", "currency", "positions", "held_value", "short_value"))


MONTH_END_ACCOUNT_VALUES_SQL = """
with m as (select last_day(cast(unnest(generate_series(date '2021-01-01', date '2026-06-01', interval 1 month)) as date)) as month_end),
t as (select *, make_timestamp(trade_timestamp) as ts, cast(make_timestamp(trade_timestamp) as date) as day from trades),
units as (
  select month_end, account_id, security_id,
         sum(case trade_type when 'BUY' then quantity when 'SELL' then -quantity end) as units
  from m join t on t.day <= m.month_end where account_id is not null group by all),
prices as (
  select month_end, security_id, price from m join t on t.day <= m.month_end where price is not null
  qualify row_number() over (partition by month_end, security_id order by ts desc, trade_id desc, price desc) = 1)
select month_end, account_id, currency, count(*) as positions,
       sum(case when units > 0 then units * price else 0 end) as held_value,
       sum(case when units < 0 then units * price else 0 end) as short_value
from units join prices using (month_end, security_id) join securities using (security_id)
where units <> 0 group by all
"""


def monthly_account_returns(spark: SparkSession, source_dir: str, least_base: float = 1.0) -> DataFrame:
    """Growth of each account's holdings per month and currency, leaving out money that purchases and sales moved.

    Purchases and sales count towards the month's ``base`` by the share of the
    month that follows them.  Months whose base is below ``least_base`` are
    left out, as a rate on next to nothing says little.  Values at a month end
    serve as its closing and as the next month's opening; with the flows they
    are added up in one aggregation instead of being joined.
    """
    zero, value = F.lit(0.0), F.col("held_value") + F.col("short_value")
    values = month_end_account_values(spark, source_dir)
    following = F.last_day(F.add_months("month_end", 1))
    ends = values.select("account_id", "currency", F.inline(F.array(
        F.struct(F.col("month_end"), zero.alias("opening"), value.alias("closing")),
        F.struct(following.alias("month_end"), value.alias("opening"), zero.alias("closing")))))
    amount = F.col("quantity") * F.col("price")
    rest = F.datediff(F.last_day("trade_date"), "trade_date") / F.dayofmonth(F.last_day("trade_date"))
    flows = (trades_timed(spark, source_dir).where("account_id is not null and trade_type in ('BUY', 'SELL')")
             .select("account_id", "security_id", F.last_day("trade_date").alias("month_end"), rest.alias("rest"),
                     F.when(F.col("trade_type") == "SELL", -amount).otherwise(amount).alias("flow"))
             .where("flow is not null")
             .join(table(spark, source_dir, "securities").select("security_id", "currency"), "security_id")
             .select("account_id", "currency", "month_end", "flow", (F.col("flow") * F.col("rest")).alias("weighted")))
    total = {c: F.coalesce(F.sum(c), zero) for c in ("opening", "closing", "flow", "weighted")}
    base = total["opening"] + total["weighted"]
    gain = total["closing"] - total["opening"] - total["flow"]
    return (ends.unionByName(flows, allowMissingColumns=True)
            .where(F.col("month_end").between(dt.date(2021, 2, 28), dt.date(2026, 6, 30)))
            .groupBy("month_end", "account_id", "currency").agg(base.alias("base"), gain.alias("gain"))
            .where(F.col("base") >= least_base)
            .select("month_end", "account_id", "currency", "base", (1 + F.col("gain") / F.col("base")).alias("growth")))


MONTHLY_ACCOUNT_RETURNS_SQL = f"""
with v as (select month_end, account_id, currency, held_value + short_value as value from ({MONTH_END_ACCOUNT_VALUES_SQL})),
f as (select last_day(day) as month_end, account_id, currency, sum(flow) as flows,
             sum(flow * (last_day(day) - day) / day(last_day(day))) as weighted
      from (select *, cast(make_timestamp(trade_timestamp) as date) as day,
                   case trade_type when 'BUY' then quantity * price when 'SELL' then -quantity * price end as flow from trades)
      join securities using (security_id) where account_id is not null and flow is not null and day is not null group by all),
k as (select month_end, account_id, currency from v union select last_day(month_end + interval 1 month), account_id, currency from v
      union select month_end, account_id, currency from f),
r as (select k.*, coalesce(o.value, 0) as opening, coalesce(c.value, 0) as closing, coalesce(flows, 0) as flows, coalesce(weighted, 0) as weighted
      from k left join v c using (month_end, account_id, currency) left join f using (month_end, account_id, currency)
      left join v o on o.account_id = k.account_id and o.currency = k.currency and last_day(o.month_end + interval 1 month) = k.month_end)
select month_end, account_id, currency, opening + weighted as base, 1 + (closing - opening - flows) / (opening + weighted) as growth
from r where month_end between date '2021-02-28' and date '2026-06-30' and opening + weighted >= 1
"""


def account_value_at_risk(spark: SparkSession, source_dir: str, last_day: dt.date = dt.date(2026, 6, 30),
                          days: int = 250, nth_worst: int = 13) -> DataFrame:
    """What each account could lose in a day, had it held today's positions on each of the last ``days``.

    A security's price moves form one array, and these arrays go to all tasks.
    Positions are dealt out by account before they meet them.  Every day has a
    running sum, so a task holds one number per day for each of its accounts
    and never an array for each position.
    """
    day = F.datediff("trade_date", F.lit(last_day)) + days
    trades = (trades_timed(spark, source_dir).where(day <= days).withColumn("day", F.greatest(day, F.lit(0))))
    before = F.lag("price").over(Window.partitionBy("security_id").orderBy("day"))
    move = F.when(before > 0, F.col("price") / before - 1).otherwise(0.0)
    # Days before a security's first price have no entry.
    all_days = F.transform(F.sequence(F.lit(1), F.lit(days)), lambda d: F.coalesce(F.try_element_at("by_day", d), F.lit(0.0)))
    moves = (_until_next(_last_prices(trades, "day"), ["security_id"], days + 1, "day").withColumn("move", move)
             .groupBy("security_id").agg(F.map_from_entries(F.collect_list(F.struct("day", "move"))).alias("by_day"),
                                         F.max_by("price", "day").alias("price"))
             .select("security_id", "price", all_days.alias("moves"))
             .join(table(spark, source_dir, "securities").select("security_id", "currency"), "security_id"))
    positions = _by_account(
        trades.where("account_id is not null").groupBy("account_id", "security_id")
        .agg(F.sum(_units().cast("long")).alias("units")).where("units <> 0"), table(spark, source_dir, "trades").count())
    worth = F.col("units") * F.col("price")
    changes = F.array(*(F.sum(F.col("worth") * F.col("moves")[day]) for day in range(days)))
    # Adding zero turns a negative zero into a plain one.
    loss = {name: F.round(-F.col("changes")[place], 2) + 0.0 for name, place in (("value_at_risk", nth_worst - 1), ("worst_loss", 0))}
    return (positions.join(F.broadcast(moves), "security_id")
            .select("account_id", "currency", worth.alias("worth"), "moves")
            .groupBy("account_id", "currency").agg(F.sort_array(changes).alias("changes"))
            .select("account_id", "currency", *(column.alias(name) for name, column in loss.items())))


ACCOUNT_VALUE_AT_RISK_SQL = """
with d as (select cast(unnest(generate_series(date '2025-10-23', date '2026-06-30', interval 1 day)) as date) as close_day),
t as (select *, make_timestamp(trade_timestamp) as ts, cast(make_timestamp(trade_timestamp) as date) as day from trades),
p as (select close_day, security_id, price from d join t on t.day <= d.close_day where price is not null
      qualify row_number() over (partition by close_day, security_id order by ts desc, trade_id desc, price desc) = 1),
m as (select d.close_day, x.security_id, x.price, case when b.price > 0 then n.price / b.price - 1 else 0 end as move
      from d join p x on x.close_day = date '2026-06-30' left join p n on n.close_day = d.close_day and n.security_id = x.security_id
      left join p b on b.close_day = d.close_day - 1 and b.security_id = x.security_id where d.close_day > date '2025-10-23'),
u as (select account_id, security_id, sum(case trade_type when 'BUY' then quantity when 'SELL' then -quantity end) as units
      from t where day <= date '2026-06-30' and account_id is not null group by all),
c as (select account_id, currency, close_day, sum(units * price * move) as change
      from u join m using (security_id) join securities using (security_id) where units <> 0 group by all)
select account_id, currency, round(-list_sort(list(change))[13], 2) as value_at_risk, round(-min(change), 2) as worst_loss
from c group by all
"""


def securities_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who bought both securities of a pair, and how much more often than by chance.

    Each customer's purchases shrink to a set of securities, no longer than
    the list of securities, and the pairs of a set are counted where they arise.
    """
    bought = (table(spark, source_dir, "trades").where("trade_type = 'BUY' and security_id is not null")
              .select("account_id", "security_id").distinct())
    owners = table(spark, source_dir, "accounts").where("customer_id is not null").select("account_id", "customer_id")
    sets = materialize_table(
        bought.join(owners, "account_id").groupBy("customer_id").agg(F.sort_array(F.collect_set("security_id")).alias("securities")),
        f"{storage.new_run_folder(spark, 'bought')}/sets")
    buyers = sets.count()
    each = sets.select(F.explode("securities").alias("security")).groupBy("security").count()
    both = (sets.select("securities", F.posexplode("securities").alias("place", "security_a"))
            .select("security_a", F.explode(F.slice("securities", F.col("place") + 2, F.size("securities"))).alias("security_b"))
            .groupBy("security_a", "security_b").agg(F.count("*").alias("customers_both")))
    return (both.join(each.toDF("security_a", "customers_a"), "security_a")
            .join(each.toDF("security_b", "customers_b"), "security_b")
            .select("security_a", "security_b", "customers_a", "customers_b", "customers_both",
                    (F.col("customers_both") * F.lit(float(buyers))
                     / (F.col("customers_a").cast("double") * F.col("customers_b"))).alias("lift")))


SECURITIES_BOUGHT_TOGETHER_SQL = """
with b as (select distinct a.customer_id, t.security_id from trades t join accounts a on a.account_id = t.account_id
           where t.trade_type = 'BUY' and t.security_id is not null and a.customer_id is not null),
n as (select security_id, count(*) as customers from b group by security_id)
select x.security_id as security_a, y.security_id as security_b, any_value(nx.customers) as customers_a,
       any_value(ny.customers) as customers_b, count(*) as customers_both,
       count(*)::double * (select count(distinct customer_id) from b)
         / (any_value(nx.customers)::double * any_value(ny.customers)) as lift
from b x join b y on x.customer_id = y.customer_id and x.security_id < y.security_id
join n nx on nx.security_id = x.security_id join n ny on ny.security_id = y.security_id
group by x.security_id, y.security_id
"""


def realised_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Proceeds and average purchase cost of the units sold, per account, security and year."""
    trades = trades_timed(spark, source_dir).where(
        "account_id is not null and security_id is not null and ts is not null "
        "and trade_type in ('BUY', 'SELL') and quantity > 0 and price > 0")
    return yearly_disposals(trades.withColumn("buy", F.col("trade_type") == "BUY"), ["account_id", "security_id"],
                            ["trade_id", "trade_type"])
