"""End-to-end jobs: ingest the operational tables and build the warehouse in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starloom.operators import dimensions as dims
from starloom.operators.incremental import FactTable, IncrementalFactLoad
from starloom.operators.staging import (stage_accounts, stage_customer_history, stage_customers,
                                        stage_securities, stage_trades)
from starloom.sources import ingest, storage
from starloom.sources.catalog import Sources, source_scan
from starloom.sources.publish import PublishedTable, materialize_view
from starloom.sources.schemas import MODEL_SOURCES, OPERATIONAL_TABLES

MARTS = ("dim_account", "dim_security", "dim_customer", "dim_date", "fact_trades")


def build_warehouse(spark: SparkSession, sources, out: str, calendar=(dims.CALENDAR_START,
                                                                     dims.CALENDAR_END)) -> DataFrame:
    """One run from raw tables to the five stored marts; returns mart and stored row count.

    Staging models are exposed as views; the four dimensions are rebuilt and
    published as new versions; the fact is built in full when no stored fact
    exists (or it is empty) and merged past its high-water mark otherwise.
    Dimensions are published before the fact reads them.  Every mart is
    published whole, so a failed run leaves the previous marts readable.
    """
    src = Sources.folder(sources) if isinstance(sources, str) else sources
    raw = {n: source_scan(spark, src, n) for n in MODEL_SOURCES}
    staged = {
        "stg_customers": stage_customers(raw["customers"]),
        "stg_customer_history": stage_customer_history(raw["customer_history"]),
        "stg_accounts": stage_accounts(raw["accounts"]),
        "stg_securities": stage_securities(raw["securities"]),
        "stg_trades": stage_trades(raw["trades"]),
    }
    for name, df in staged.items():
        materialize_view(df, name)

    models = {
        "dim_account": dims.dim_account(spark.table("stg_accounts")),
        "dim_security": dims.dim_security(spark.table("stg_securities")),
        "dim_customer": dims.dim_customer(spark.table("stg_customer_history"), spark.table("stg_customers")),
        "dim_date": dims.dim_date(spark, *calendar),
    }
    counts = {}
    stored = {}
    for name, df in models.items():
        t = PublishedTable(spark, f"{out.rstrip('/')}/{name}", df.schema)
        obs = Observation(f"rows_{name}")
        v = t.publish(df.observe(obs, F.count(F.lit(1)).alias("rows")),
                      finalize=lambda _, o=obs: {"rows": int(o.get["rows"])})
        counts[name] = int(v.meta["rows"])
        stored[name] = t.read(v)

    loader = IncrementalFactLoad(spark, f"{out.rstrip('/')}/fact_trades",
                                 stored["dim_account"], stored["dim_security"])
    if IncrementalFactLoad.is_empty(loader.current()):
        v = loader.full_build(spark.table("stg_trades"), kind="first")
        counts["fact_trades"] = int(v.meta["rows"])
    else:
        loader.apply_batch(spark.table("stg_trades"), batch_id=0)
        counts["fact_trades"] = int(loader.current().meta["rows"])
    schema = StructType([StructField("mart", StringType()), StructField("rows", LongType())])
    return spark.createDataFrame([(m, counts[m]) for m in MARTS], schema)


def read_warehouse(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The committed version of each stored mart under ``out``, by mart name.

    Pass the result to :func:`starloom.operators.quality.quality_report` to
    check a stored warehouse without rebuilding it.
    """
    marts = {}
    for name in MARTS:
        root = f"{out.rstrip('/')}/{name}"
        df = (FactTable(spark, root) if name == "fact_trades" else PublishedTable(spark, root)).read()
        if df is None:
            raise FileNotFoundError(f"no stored {name} under {out}")
        marts[name] = df
    return marts


def build_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from the raw tables in ``source_dir`` into a fresh folder."""
    return build_warehouse(spark, source_dir, storage.new_run_folder(spark, "warehouse"))


def extract_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the six operational tables into a fresh folder."""
    out = storage.new_run_folder(spark, "snapshot")
    return ingest.extract_snapshot(spark, source_dir, out)


def land_raw_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot, then publish the snapshot to a landing zone under ``raw/``."""
    root = storage.new_run_folder(spark, "landing")
    ingest.extract_snapshot(spark, source_dir, f"{root}/snapshot")
    snap = Sources({n: f"{root}/snapshot/{n}" for n in OPERATIONAL_TABLES})
    return ingest.land_raw(spark, snap, f"{root}/zone")


def load_raw_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot, land and load the six tables into typed raw tables."""
    root = storage.new_run_folder(spark, "raw_load")
    ingest.extract_snapshot(spark, source_dir, f"{root}/snapshot")
    ingest.land_raw(spark, Sources({n: f"{root}/snapshot/{n}" for n in OPERATIONAL_TABLES}),
                    f"{root}/zone")
    return ingest.load_raw_tables(spark, Sources.landing(f"{root}/zone"), f"{root}/raw_tables")


def extract_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Snapshot the six tables, then report rows and bytes of what was written."""
    out = storage.new_run_folder(spark, "snapshot_audit")
    ingest.extract_snapshot(spark, source_dir, out)
    return ingest.extract_audit(spark, {n: f"{out}/{n}" for n in OPERATIONAL_TABLES})


# Result SQL (DuckDB).
_COUNTS = """
select 'customers' as table_name, count(*) as rows{c1} from customers
union all select 'customer_history', count(*){c2} from customer_history
union all select 'accounts', count(*){c3} from accounts
union all select 'securities', count(*){c4} from securities
union all select 'trades', count(*){c5} from trades
union all select 'trade_increments', count(*){c6} from trade_increments
"""
EXTRACT_SNAPSHOT_SQL = _COUNTS.format(c1=", 10::integer as columns", c2=", 7::integer", c3=", 5::integer",
                                      c4=", 6::integer", c5=", 7::integer", c6=", 9::integer")
LAND_RAW_SQL = _COUNTS.format(c1="", c2="", c3="", c4="", c5="", c6="")
LOAD_RAW_TABLES_SQL = LAND_RAW_SQL

BUILD_WAREHOUSE_SQL = """
select 'dim_account' as mart, count(*) as rows from accounts
union all select 'dim_security', count(*) from securities
union all select 'dim_customer', count(*) from customer_history h left join customers c using (customer_id)
union all select 'dim_date', 2922
union all select 'fact_trades', count(*) from trades
"""
