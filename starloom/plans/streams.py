"""Streaming jobs over the change feed found beside the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.incremental import IncrementalFactLoad
from starloom.operators.staging import stage_trades
from starloom.plans.analytics import net_positions
from starloom.plans.checks import _reasons
from starloom.plans.common import table
from starloom.plans.incremental import fact_loader
from starloom.sources import storage
from starloom.sources.catalog import locate
from starloom.sources.publish import materialize_table
from starloom.streaming import feeds


def feed_path(spark: SparkSession, source_dir: str) -> str:
    """Where the feed lies, found as the batch jobs find it; a missing feed is an error.

    The file stream source accepts folders and globs, so a single file is
    named by a glob that fits only it.
    """
    loc = locate(spark, source_dir, "trade_increments")
    if not storage.exists(spark, loc):
        raise FileNotFoundError(f"no trade_increments table in {source_dir}")
    return f"{loc[:-1]}[{loc[-1]}]" if storage.is_file(spark, loc) else loc


def stream_trade_increments_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the feed into a table of each trade's newest image."""
    root = storage.new_run_folder(spark, "stream_upsert")
    out = feeds.upsert_latest_images(spark, feed_path(spark, source_dir), f"{root}/latest", f"{root}/_checkpoint")
    return out.select(*feeds.FEED_COLUMNS)


def stream_batch_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running totals of the feed per batch and currency."""
    root = storage.new_run_folder(spark, "stream_totals")
    return feeds.batch_totals(spark, feed_path(spark, source_dir), table(spark, source_dir, "securities"),
                              f"{root}/totals", f"{root}/_checkpoint")


def _tag_feed(stream: DataFrame, accounts: DataFrame, securities: DataFrame) -> DataFrame:
    return _reasons(stream, accounts, securities, None, ts="trade_timestamp").select(
        *feeds.FEED_COLUMNS, "extracted_at", "reason")


def stream_trade_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the feed as a stream; return the quarantined rows with their reason."""
    root = storage.new_run_folder(spark, "stream_validation")
    _, quarantine = feeds.validate_stream(
        spark, feed_path(spark, source_dir), table(spark, source_dir, "accounts"),
        table(spark, source_dir, "securities"), f"{root}/out", f"{root}/_checkpoint", _tag_feed)
    if quarantine is None:
        return spark.createDataFrame([], "trade_id bigint, batch_id int, reason string")
    return quarantine.select("trade_id", "batch_id", "reason")


def stream_fact_trades_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact from trades once, then feed it from the change feed as a stream."""
    root = storage.new_run_folder(spark, "stream_fact")
    loader = fact_loader(spark, source_dir, root)
    if IncrementalFactLoad.is_empty(loader.current()):
        loader.full_build(stage_trades(table(spark, source_dir, "trades")), kind="first")
    feeds.fact_stream(spark, feed_path(spark, source_dir), loader, f"{root}/_checkpoint")
    return loader.read()


def stream_feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lateness per batch, computed as a stream."""
    root = storage.new_run_folder(spark, "stream_lateness")
    return feeds.lateness_stream(spark, feed_path(spark, source_dir), f"{root}/out", f"{root}/_checkpoint")


def stream_oversold_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of more units than the account held, found as a stream."""
    root = storage.new_run_folder(spark, "stream_oversold")
    opening = materialize_table(net_positions(spark, source_dir), f"{root}/opening")
    return feeds.oversold_alerts(spark, feed_path(spark, source_dir), table(spark, source_dir, "trades"), opening,
                                 root, f"{root}/_checkpoint")


STREAM_OVERSOLD_ALERTS_SQL = """
with p as (select account_id, security_id, sum(case trade_type when 'BUY' then quantity else -quantity end) as opening
           from trades where trade_type in ('BUY', 'SELL') group by all),
f as (select distinct * from trade_increments i where trade_id not in (select trade_id from trades)
      and not exists (select 1 from trade_increments e where e.trade_id = i.trade_id and e.batch_id < i.batch_id)),
r as (select f.*, coalesce(opening, 0) + coalesce(sum(case f.trade_type when 'BUY' then quantity else -quantity end) over (
               partition by f.account_id, f.security_id order by batch_id, trade_timestamp, trade_id
               rows between unbounded preceding and 1 preceding), 0) as held
      from f left join p on p.account_id = f.account_id and p.security_id = f.security_id
      where f.account_id is not null and f.security_id is not null and trade_timestamp is not null
        and f.trade_type in ('BUY', 'SELL') and quantity > 0)
select trade_id, batch_id, account_id, security_id, quantity, cast(held as bigint) as units_held
from r where trade_type = 'SELL' and quantity > held
"""

STREAM_TRADE_INCREMENTS_UPSERT_SQL = """
select trade_id, account_id, security_id, trade_type, quantity, price, trade_timestamp, batch_id
from trade_increments
qualify row_number() over (partition by trade_id order by batch_id desc) = 1
"""

STREAM_BATCH_TOTALS_SQL = """
select i.batch_id, s.currency, count(*) as rows,
       sum(case when quantity is not null and price is not null then quantity * price end) as gross_amount
from trade_increments i left join securities s on s.security_id = i.security_id
group by 1, 2
"""

STREAM_TRADE_VALIDATION_SQL = """
with a as (select account_id, min(opened_date) as opened from accounts group by 1),
t as (select i.*, cast(i.trade_timestamp as date) as td, a.account_id is not null as has_acc, a.opened,
             exists (select 1 from securities s where s.security_id = i.security_id) as has_sec
      from trade_increments i left join a on a.account_id = i.account_id),
r as (select trade_id, batch_id, case
  when trade_id is null or account_id is null or security_id is null or trade_timestamp is null then 'null_field'
  when trade_type is null or trade_type not in ('BUY', 'SELL') then 'bad_trade_type'
  when not has_acc then 'unknown_account'
  when not has_sec then 'unknown_security'
  when td < date '2020-01-01' or td >= date '2028-01-01' then 'outside_calendar'
  when td < opened then 'before_account_opened' end as reason from t)
select * from r where reason is not null
"""
