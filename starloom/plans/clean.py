"""Publish a warehouse on which every quality rule passes, and keep aside what breaks one."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.dimensions import dim_date
from starloom.operators.quality import WAREHOUSE_RULES, Rule, tag_broken
from starloom.plans import marts
from starloom.plans.pipeline import MARTS
from starloom.sources import storage
from starloom.sources.publish import PublishedTable, Version

EMPTY_INTERVAL = "empty_interval"


def _checked(name: str, mart: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of a mart with ``copies``, how often each occurs, and the ``rule`` that it breaks.

    Only rows without a key of their own can be copies or share a value that
    must be unique, so the others are neither grouped nor compared.
    """
    rules = [r for r in WAREHOUSE_RULES if r.table == name]
    key, = (r.column for r in rules if r.check == "unique")
    repeated = mart.groupBy(key).count().where("count > 1").select(key)
    single = mart.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(*mart.columns, F.lit(1).cast("long").alias("copies"))
    others = mart.join(repeated, key, "left_semi").select(*mart.columns).unionByName(mart.where(F.col(key).isNull()))
    others = others.groupBy(*mart.columns).agg(F.count("*").alias("copies"))
    return (_tagged(name, single, [r for r in rules if r.check != "unique"], published)
            .unionByName(_tagged(name, others, rules, published)))


def _tagged(name: str, rows: DataFrame, rules: list[Rule], published: dict[str, DataFrame]) -> DataFrame:
    if name != "dim_customer":
        return tag_broken(rows, rules, published)
    # A version replaced on its first day was never in force; it doesn't count against the uniqueness of others.
    empty = F.col("valid_from").eqNullSafe(F.col("valid_to"))
    return tag_broken(rows.where(~empty), rules, published).unionByName(
        rows.where(empty).withColumn("rule", F.lit(EMPTY_INTERVAL)))


def publish_clean(spark: SparkSession, built: dict[str, DataFrame], out: str) -> Version:
    """Check the marts in ``built``, dimensions first, and publish all of them under ``out`` at once.

    Clean and broken rows are written in one pass, in a folder for each rule.
    One manifest, committed last, names the folders of all marts, so a failed
    run leaves the whole previous warehouse in place.
    """
    run, published, stored = f"{out.rstrip('/')}/data-{uuid.uuid4().hex[:12]}", {}, {}
    for name in MARTS:
        checked, path = _checked(name, built[name], published), f"{run}/{name}"
        checked.write.partitionBy("rule").parquet(path)
        stored[name] = {"path": path, "schema": checked.schema.json()}
        published[name] = _rows(spark, stored[name]).where("rule is null")
    return PublishedTable(spark, out).recommit(Version(0, []), {"marts": stored})


def _rows(spark: SparkSession, mart: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(json.loads(mart["schema"]))).parquet(mart["path"])


def read_clean(spark: SparkSession, out: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The published marts under ``out``, and the quarantined rows of each with the ``rule`` that they break."""
    version = PublishedTable(spark, out).current()
    if version is None:
        raise FileNotFoundError(f"no warehouse was published under {out}")
    rows = {name: _rows(spark, mart) for name, mart in version.meta["marts"].items()}
    return ({name: df.where("rule is null").drop("rule", "copies") for name, df in rows.items()},
            {name: df.where("rule is not null") for name, df in rows.items()})


def publish_clean_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish marts on which all rules pass; per mart, the rows built, repeated, quarantined and published."""
    built = {
        "dim_account": marts.build_dim_account(spark, source_dir),
        "dim_security": marts.build_dim_security(spark, source_dir),
        "dim_customer": marts.build_dim_customer(spark, source_dir),
        "dim_date": dim_date(spark),
        "fact_trades": marts.build_fact_trades(spark, source_dir),
    }
    version = publish_clean(spark, built, storage.new_run_folder(spark, "clean-warehouse"))
    counts = [_rows(spark, mart).agg(
        F.lit(name).alias("mart"), F.coalesce(F.sum("copies"), F.lit(0)).alias("built"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeats"), F.count("rule").alias("quarantined"),
        F.count(F.when(F.col("rule").isNull(), 1)).alias("published")) for name, mart in version.meta["marts"].items()]
    out = counts[0]
    for one in counts[1:]:
        out = out.unionByName(one)
    return out


PUBLISH_CLEAN_WAREHOUSE_SQL = f"""
with account_rows as ({marts.DIM_ACCOUNT_SQL}), security_rows as ({marts.DIM_SECURITY_SQL}),
customer_rows as ({marts.DIM_CUSTOMER_SQL}), fact_rows as ({marts.FACT_TRADES_SQL}),
accounts_once as (select distinct * from account_rows), securities_once as (select distinct * from security_rows),
customers_once as (select distinct * from customer_rows), facts_once as (select distinct * from fact_rows),
good_accounts as (
  select * from (select *, count(*) over (partition by account_sk) as n from accounts_once)
  where n = 1 and account_sk is not null and coalesce(account_type in ('ISA', 'Pension', 'Dealing'), true)
    and coalesce(account_status in ('Active', 'Closed'), true)),
good_securities as (
  select * from (select *, count(*) over (partition by security_sk) as n from securities_once)
  where n = 1 and security_sk is not null and security_bk is not null),
good_customers as (
  select * from (select *, count(*) over (partition by customer_sk) as n from customers_once where valid_from <> valid_to)
  where n = 1 and customer_sk is not null and customer_bk is not null and is_current is not null),
good_facts as (
  select f.* from (select *, count(*) over (partition by trade_bk) as n from facts_once) f
  join good_accounts a using (account_sk) join good_securities s using (security_sk)
  where f.n = 1 and trade_bk is not null and date_sk between 20200101 and 20271231
    and coalesce(trade_type in ('BUY', 'SELL'), true) and coalesce(cast(trade_timestamp as date) >= opened_date, true)),
counts as (
  select 'dim_account' as mart, (select count(*) from account_rows) as built, (select count(*) from accounts_once) as once,
         (select count(*) from good_accounts) as published
  union all select 'dim_security', (select count(*) from security_rows), (select count(*) from securities_once), (select count(*) from good_securities)
  union all select 'dim_customer', (select count(*) from customer_rows), (select count(*) from customers_once), (select count(*) from good_customers)
  union all select 'dim_date', 2922, 2922, 2922
  union all select 'fact_trades', (select count(*) from fact_rows), (select count(*) from facts_once), (select count(*) from good_facts))
select mart, built, built - once as repeats, once - published as quarantined, published from counts
"""
