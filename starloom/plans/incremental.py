"""Jobs around the incremental trade-fact load, its audit and its reconciliation."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import ntz_literal, trade_time
from starloom.operators.incremental import IncrementalFactLoad
from starloom.operators.merge import assert_unique_keys, high_water_mark, latest_images, merge_upsert
from starloom.operators.staging import stage_trade_increments, stage_trades
from starloom.plans import marts
from starloom.plans.common import table
from starloom.sources import storage
from starloom.sources.publish import PublishedTable, materialize_table

TRADE_COLUMNS = ["trade_id", "account_id", "security_id", "trade_type", "quantity", "price",
                 "trade_timestamp"]


def fact_loader(spark: SparkSession, source_dir: str, root: str) -> IncrementalFactLoad:
    """A loader for the fact stored at ``<root>/fact_trades`` with dimensions from the sources."""
    return IncrementalFactLoad(spark, f"{root}/fact_trades",
                               marts.build_dim_account(spark, source_dir),
                               marts.build_dim_security(spark, source_dir))


def run_incremental_load(spark: SparkSession, source_dir: str, loader: IncrementalFactLoad,
                         stop_after: int | None = None) -> list:
    """First run when the target is missing or empty, then every feed batch in order.

    Re-running applies the batches again; their rows all lie at or before
    the mark by then, so they change nothing.  ``stop_after`` stops after
    that batch, as an interrupted run would.
    """
    if IncrementalFactLoad.is_empty(loader.current()):
        loader.full_build(stage_trades(table(spark, source_dir, "trades")), kind="first")
    feed = stage_trade_increments(table(spark, source_dir, "trade_increments"))
    batch_ids = sorted(r["batch_id"] for r in feed.select("batch_id").distinct().collect()
                       if r["batch_id"] is not None)
    audits = []
    with loader.expecting(feed.select("trade_id")):
        for b in batch_ids:
            audits.append(loader.apply_batch(feed.where(F.col("batch_id") == b), b))
            if stop_after is not None and b >= stop_after:
                break
    return audits


def fact_trades_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact once, merge every feed batch past the mark, return the final target."""
    loader = fact_loader(spark, source_dir, storage.new_run_folder(spark, "fact_trades_incremental"))
    run_incremental_load(spark, source_dir, loader)
    return loader.read()


def resume_incremental_load(spark: SparkSession, source_dir: str, stop_after: int = 3) -> DataFrame:
    """Stop the load after batch ``stop_after``, restart it from the stored target, return the result."""
    loader = fact_loader(spark, source_dir, storage.new_run_folder(spark, "resume_incremental_load"))
    run_incremental_load(spark, source_dir, loader, stop_after=stop_after)
    restarted = fact_loader(spark, source_dir, loader.root.rsplit("/", 1)[0])
    run_incremental_load(spark, source_dir, restarted)
    return restarted.read()


AUDIT_COLUMNS = ("batch_id int, mark_before timestamp_ntz, mark_after timestamp_ntz, rows_received long, "
                 "rows_loaded long, rows_replaced long, rows_skipped long")


@dataclass
class Forecast:
    """What loading a feed past the high-water mark does, told without storing the fact."""
    marks: DataFrame  # batch_id, rows_received, mark_before, mark_after
    rows: DataFrame   # the feed's batch_id, trade_id and trade_timestamp with mark and kept
    held: DataFrame   # trade_id and its number of rows in trades, for the feed's trades


def forecast_load(spark: SparkSession, source_dir: str) -> Forecast:
    """Follow the mark through the feed's batches.

    A batch meets the greatest time of trades and all earlier batches: every
    earlier row beyond the mark was loaded, and no other can move it.  Trades
    without any time leave no mark, and then nothing is loaded.  Raises
    :class:`DuplicateKeyError` when a batch repeats a trade_id among the rows
    that it would keep, as the load does.
    """
    trades = stage_trades(table(spark, source_dir, "trades"))
    feed = stage_trade_increments(table(spark, source_dir, "trade_increments")).where("batch_id is not null")
    first = high_water_mark(trades, "trade_timestamp")
    start = F.lit(None).cast("timestamp_ntz") if first is None else ntz_literal(first)
    # One row per batch.
    so_far = Window.orderBy("batch_id")
    before, after = (F.when(start.isNotNull(), F.greatest(start, F.max("latest").over(so_far.rowsBetween(Window.unboundedPreceding, end))))
                     for end in (-1, 0))
    marks = feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows_received"), F.max("trade_timestamp").alias("latest")).select(
        "batch_id", "rows_received", before.alias("mark_before"), after.alias("mark_after"))
    rows = feed.join(marks, "batch_id").select(
        "batch_id", "trade_id", "trade_timestamp", F.col("mark_before").alias("mark"),
        F.coalesce(F.col("trade_timestamp") > F.col("mark_before"), F.lit(False)).alias("kept"))
    assert_unique_keys(rows.where("kept"), ["batch_id", "trade_id"])
    held = trades.join(feed.select("trade_id"), "trade_id", "left_semi").groupBy("trade_id").agg(F.count(F.lit(1)).alias("held"))
    return Forecast(marks, rows, held)


def incremental_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per batch: the marks before and after, rows received, loaded, replaced and skipped."""
    load = forecast_load(spark, source_dir)
    # A kept row replaces the one that an earlier batch brought, or else the trade's rows in trades.
    earlier = F.lag("batch_id").over(Window.partitionBy("trade_id").orderBy("batch_id"))
    kept = load.rows.where("kept").withColumn("earlier", earlier).join(load.held, "trade_id", "left")
    replaced = F.when(F.col("trade_id").isNull(), 0).when(F.col("earlier").isNotNull(), 1).otherwise(F.coalesce("held", F.lit(0)))
    loaded = kept.groupBy("batch_id").agg(F.count(F.lit(1)).alias("loaded"), F.sum(replaced).alias("replaced"))
    n = F.coalesce("loaded", F.lit(0))
    return load.marks.join(loaded, "batch_id", "left").select(
        "batch_id", "mark_before", "mark_after", "rows_received", n.alias("rows_loaded"),
        F.coalesce("replaced", F.lit(0)).alias("rows_replaced"), (F.col("rows_received") - n).alias("rows_skipped"))


def skipped_increment_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows the mark skipped, with the mark they met and whether the target knew them."""
    load = forecast_load(spark, source_dir)
    brought = load.rows.where("kept").groupBy("trade_id").agg(F.min("batch_id").alias("brought"))
    known = F.col("held").isNotNull() | F.coalesce(F.col("brought") < F.col("batch_id"), F.lit(False))
    return (load.rows.where(~F.col("kept")).join(load.held, "trade_id", "left").join(brought, "trade_id", "left")
            .select("trade_id", "batch_id", "trade_timestamp", "mark", known.alias("known")))


def _trades_and_feed(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw trades with their time decoded, and the feed's images of trades with their batch."""
    t = table(spark, source_dir, "trades")
    t = t.select(*TRADE_COLUMNS[:-1],
                 trade_time("trade_timestamp", t.schema["trade_timestamp"].dataType).alias("trade_timestamp"))
    return t, table(spark, source_dir, "trade_increments").select(*TRADE_COLUMNS, "batch_id")


def current_source_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trades with every feed change applied: the source's current state.

    Trades untouched by the feed stay as they are (repeats kept); every
    trade in the feed takes its image from the greatest batch.
    """
    t, f = _trades_and_feed(spark, source_dir)
    return merge_upsert(t, latest_images(f, "trade_id", "batch_id"), ["trade_id"], check=False)


def source_trades_by_batch(spark: SparkSession, source_dir: str, root: str) -> Callable[[int], DataFrame]:
    """The source's state as known after any feed batch, as a function of that batch.

    Trades meet the feed once: they are stored under ``root`` with the first
    batch that changes them, and each state is then picked without a join.
    """
    t, f = _trades_and_feed(spark, source_dir)
    changed = f.groupBy("trade_id").agg(F.min("batch_id").alias("changed"))
    marked = materialize_table(t.join(changed, "trade_id", "left"), f"{root}/marked")

    def known(batch: int) -> DataFrame:
        images = latest_images(f.where(F.col("batch_id") <= batch), "trade_id", "batch_id")
        return (marked.where(F.col("changed").isNull() | (F.col("changed") > batch)).select(*TRADE_COLUMNS)
                .unionByName(images.select(*TRADE_COLUMNS)))

    return known


def current_trades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every feed change into the raw trades and store the merged table."""
    root = storage.new_run_folder(spark, "current_trades")
    df = current_source_trades(spark, source_dir)
    t = PublishedTable(spark, f"{root}/trades", df.schema)
    return t.read(t.publish(df))


def turnover_restatements(spark: SparkSession, source_dir: str, batches: int = 6) -> DataFrame:
    """Turnover per month and currency as known after each of the feed's ``batches``; 0 is before the first.

    An image of a trade holds from the batch that brings it until the next one
    that names the trade.  Images are added up by that interval first, and only
    these sums, whose number does not depend on that of the trades, are
    repeated for every batch in between.
    """
    trades = stage_trades(table(spark, source_dir, "trades"))
    feed = (stage_trade_increments(table(spark, source_dir, "trade_increments"))
            .where(F.col("batch_id").between(1, batches)).dropDuplicates(["trade_id", "batch_id"]))
    changed = feed.groupBy("trade_id").agg(F.min("batch_id").alias("until"))
    following = F.lead("batch_id").over(Window.partitionBy("trade_id").orderBy("batch_id"))
    images = (trades.join(changed, "trade_id", "left").withColumn("batch_id", F.lit(0))
              .unionByName(feed.withColumn("until", following)).where("trade_date is not null"))
    month = F.trunc("trade_date", "month")
    sums = images.groupBy("security_id", month.alias("month"), "batch_id", F.coalesce("until", F.lit(batches + 1)).alias("until")).agg(
        F.count(F.lit(1)).alias("trades"), F.sum("gross_amount").alias("gross_amount"))
    currencies = table(spark, source_dir, "securities").select("security_id", "currency")
    return (sums.join(currencies, "security_id", "left")
            .withColumn("batch_id", F.explode(F.sequence("batch_id", F.col("until") - 1)))
            .groupBy("batch_id", F.date_format("month", "yyyy-MM").alias("month"), "currency")
            .agg(F.sum("trades").alias("trades"), F.sum("gross_amount").alias("gross_amount")))


def fact_trades_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fact in full from the current source, ignoring the mark."""
    loader = fact_loader(spark, source_dir, storage.new_run_folder(spark, "fact_trades_full_refresh"))
    return loader.read(loader.full_build(stage_trades(current_source_trades(spark, source_dir)),
                                         kind="refresh"))


def reconcile_incremental_with_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trades whose fact rows differ between the incremental load and a full refresh.

    Both sides are first counted per full row: partial aggregation collapses
    repeated copies on every task before the shuffle, so even a trade with
    very many identical rows costs one row per distinct image.  The second
    aggregation compares the two counts per trade.
    """
    inc = fact_trades_incremental(spark, source_dir).withColumn("__inc", F.lit(1)).withColumn("__full", F.lit(0))
    full = fact_trades_full_refresh(spark, source_dir).withColumn("__inc", F.lit(0)).withColumn("__full", F.lit(1))
    both = inc.unionByName(full)
    cols = [c for c in inc.columns if not c.startswith("__")]
    per_row = both.groupBy(*cols).agg(F.sum("__inc").alias("i"), F.sum("__full").alias("f"))
    per_trade = per_row.groupBy("trade_bk").agg(
        F.sum("i").cast("long").alias("incremental_rows"), F.sum("f").cast("long").alias("full_rows"),
        F.max((F.col("i") != F.col("f")).cast("int")).alias("__diff"))
    return per_trade.where(F.col("__diff") == 1).drop("__diff")


# Result SQL (DuckDB).  The mark met by batch b is the greatest time over
# trades and all earlier batches: every earlier row beyond the mark was
# loaded, and nothing earlier than the mark can move it.

_INCREMENTAL_SQL = """
with tr as (select trade_id, account_id, security_id, trade_type, quantity, price,
                   make_timestamp(trade_timestamp) as trade_timestamp from trades),
b as (select distinct batch_id from trade_increments),
marks as (select b.batch_id,
                 greatest(coalesce((select max(trade_timestamp) from tr), timestamp '0001-01-01'),
                          coalesce((select max(trade_timestamp) from trade_increments i where i.batch_id < b.batch_id),
                                   timestamp '0001-01-01')) as mark
          from b),
kept as (select i.* from trade_increments i join marks m using (batch_id) where i.trade_timestamp > m.mark),
latest_kept as (select * from kept qualify row_number() over (partition by trade_id order by batch_id desc) = 1),
src as (select * from tr where trade_id not in (select trade_id from kept)
        union all select trade_id, account_id, security_id, trade_type, quantity, price, trade_timestamp from latest_kept),
incremental as (
  select s.trade_id as trade_bk,
         case when exists (select 1 from accounts a where a.account_id = s.account_id) then md5(cast(s.account_id as varchar)) end as account_sk,
         case when exists (select 1 from securities x where x.security_id = s.security_id) then md5(cast(s.security_id as varchar)) end as security_sk,
         cast(strftime(s.trade_timestamp, '%Y%m%d') as integer) as date_sk,
         s.trade_type, s.quantity, s.price, s.quantity * s.price as gross_amount, s.trade_timestamp
  from src s)
"""

TURNOVER_RESTATEMENTS_SQL = """
with b as (select cast(unnest(range(0, 7)) as integer) as batch_id),
images as (
  select trade_id, 0 as brought, security_id, quantity * price as gross, make_timestamp(trade_timestamp) as ts from trades
  union all
  select distinct trade_id, batch_id, security_id, quantity * price, trade_timestamp from trade_increments),
known as (select b.batch_id, i.* from b join images i on i.brought <= b.batch_id
          qualify i.brought = max(i.brought) over (partition by b.batch_id, i.trade_id))
select batch_id, strftime(ts, '%Y-%m') as month, currency, count(*) as trades, sum(gross) as gross_amount
from known left join securities using (security_id) where ts is not null group by all
"""

FACT_TRADES_INCREMENTAL_SQL = _INCREMENTAL_SQL + "select * from incremental"

INCREMENTAL_LOAD_AUDIT_SQL = _INCREMENTAL_SQL.replace("incremental as (", "unused as (") + """
select m.batch_id, m.mark as mark_before,
       greatest(m.mark, coalesce((select max(trade_timestamp) from kept k where k.batch_id = m.batch_id), m.mark)) as mark_after,
       (select count(*) from trade_increments i where i.batch_id = m.batch_id) as rows_received,
       (select count(*) from kept k where k.batch_id = m.batch_id) as rows_loaded,
       (select count(*) from tr where tr.trade_id in (select trade_id from kept k where k.batch_id = m.batch_id)
                                and tr.trade_id not in (select trade_id from kept k2 where k2.batch_id < m.batch_id))
       + (select count(distinct trade_id) from kept k where k.batch_id < m.batch_id
              and k.trade_id in (select trade_id from kept k3 where k3.batch_id = m.batch_id)) as rows_replaced,
       (select count(*) from trade_increments i where i.batch_id = m.batch_id)
       - (select count(*) from kept k where k.batch_id = m.batch_id) as rows_skipped
from marks m
"""

SKIPPED_INCREMENT_ROWS_SQL = _INCREMENTAL_SQL.replace("incremental as (", "unused as (") + """
select i.trade_id, i.batch_id, i.trade_timestamp, m.mark,
       (i.trade_id in (select trade_id from tr)
        or i.trade_id in (select trade_id from kept k where k.batch_id < i.batch_id)) as known
from trade_increments i join marks m using (batch_id)
where not coalesce(i.trade_timestamp > m.mark, false)
"""

_FULL_SQL = """
with cur_src as (
  select trade_id, account_id, security_id, trade_type, quantity, price, make_timestamp(trade_timestamp) as trade_timestamp
  from trades where trade_id not in (select trade_id from trade_increments)
  union all
  select trade_id, account_id, security_id, trade_type, quantity, price, trade_timestamp from trade_increments
  qualify row_number() over (partition by trade_id order by batch_id desc) = 1),
full_fact as (
  select s.trade_id as trade_bk,
         case when exists (select 1 from accounts a where a.account_id = s.account_id) then md5(cast(s.account_id as varchar)) end as account_sk,
         case when exists (select 1 from securities x where x.security_id = s.security_id) then md5(cast(s.security_id as varchar)) end as security_sk,
         cast(strftime(s.trade_timestamp, '%Y%m%d') as integer) as date_sk,
         s.trade_type, s.quantity, s.price, s.quantity * s.price as gross_amount, s.trade_timestamp
  from cur_src s)
"""

CURRENT_TRADES_SQL = _FULL_SQL.replace("full_fact as (", "unused as (") + "select * from cur_src"

FACT_TRADES_FULL_REFRESH_SQL = _FULL_SQL + "select * from full_fact"

RECONCILE_INCREMENTAL_WITH_FULL_SQL = (
    _FULL_SQL.rstrip() + "," + _INCREMENTAL_SQL.strip()[len("with"):] + """
, a as (select *, 1 as i, 0 as f from incremental union all select *, 0, 1 from full_fact),
g as (select trade_bk, sum(i) as i, sum(f) as f from a
      group by trade_bk, account_sk, security_sk, date_sk, trade_type, quantity, price, gross_amount, trade_timestamp)
select trade_bk, sum(i)::bigint as incremental_rows, sum(f)::bigint as full_rows from g
group by trade_bk having max(case when i <> f then 1 else 0 end) = 1
""")


def trade_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every feed row that changes a trade already known, against its previous image.

    The raw trades row is image 0 of a trade (when a trade ID repeats in the
    raw table, its greatest row stands in); each feed batch adds an image.
    One row per feed row with a previous image: the price and time before and
    after, and whether each changed.  This is what the high-water mark may
    have skipped and a full refresh would apply.
    """
    t = table(spark, source_dir, "trades")
    base = (t.select("trade_id", "price",
                     trade_time("trade_timestamp", t.schema["trade_timestamp"].dataType).alias("ts"))
            .groupBy("trade_id").agg(F.max(F.struct("ts", "price")).alias("v"))
            .select("trade_id", F.lit(0).alias("batch_id"), F.col("v.price").alias("price"),
                    F.col("v.ts").alias("ts")))
    f = table(spark, source_dir, "trade_increments").select(
        "trade_id", "batch_id", "price", F.col("trade_timestamp").alias("ts"))
    images = base.unionByName(f).where(F.col("trade_id").isNotNull())
    # A trade has one raw image and at most one per batch, so its window is small.
    w = Window.partitionBy("trade_id").orderBy("batch_id")
    prev = images.select("*", F.lag(F.struct("price", "ts")).over(w).alias("p"))
    out = prev.where((F.col("batch_id") > 0) & F.col("p").isNotNull())
    return out.select(
        "trade_id", F.col("batch_id").cast("int"),
        F.col("p.price").alias("price_before"), F.col("price").alias("price_after"),
        F.col("p.ts").alias("time_before"), F.col("ts").alias("time_after"),
        (~F.col("price").eqNullSafe(F.col("p.price"))).alias("price_changed"),
        (~F.col("ts").eqNullSafe(F.col("p.ts"))).alias("time_changed"))


TRADE_CORRECTIONS_SQL = """
with base as (
  select trade_id, 0 as batch_id, arg_max(price, (make_timestamp(trade_timestamp), price)) as price,
         max(make_timestamp(trade_timestamp)) as ts
  from trades group by trade_id),
images as (select * from base union all
           select trade_id, batch_id, price, trade_timestamp from trade_increments),
p as (select *, lag(price) over w as pp, lag(ts) over w as pt, row_number() over w as rn
      from images where trade_id is not null window w as (partition by trade_id order by batch_id))
select trade_id, cast(batch_id as integer) as batch_id, pp as price_before, price as price_after,
       pt as time_before, ts as time_after,
       price is distinct from pp as price_changed, ts is distinct from pt as time_changed
from p where batch_id > 0 and rn > 1
"""
