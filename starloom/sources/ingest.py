"""Moving operational tables into the warehouse's raw layer.

``extract_snapshot`` copies source tables to Parquet, ``land_raw`` publishes
snapshots under ``<root>/raw/<table>/`` and ``load_raw_tables`` loads landed
files into typed raw tables.  Every copy is a Spark read and write, so the
bytes move between executors and storage in parallel and never through the
driver.

A table folder is replaced by writing the new copy beside it and swapping
folders once the write has succeeded, so a failed copy leaves the previous
content in place, and readers find it there even after a stop between the two
moves.  The replaced folder is moved under ``_superseded/`` rather than deleted;
clearing it is left to the operator's retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType, TimestampType

from starloom.functions.dates import timestamp_to_epoch_micros
from starloom.sources import storage
from starloom.sources.catalog import Sources, source_scan
from starloom.sources.schemas import OPERATIONAL_TABLES, RAW_SCHEMAS


class MissingColumnError(ValueError):
    """A landed table lacks a declared column."""


def replace_folder(spark: SparkSession, df: DataFrame, target: str) -> str:
    """Write ``df`` as Parquet at ``target``, replacing its previous content only on success."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    _restore(spark, target)
    token = uuid.uuid4().hex[:12]
    staging = f"{parent}/_staging/{name}-{token}"
    try:
        df.write.mode("errorifexists").parquet(staging)
    except Exception:
        storage.delete_own(spark, staging)
        raise
    aside = f"{parent}/_superseded/{name}-{token}"
    had_content = storage.exists(spark, target)
    if had_content:
        storage.mkdirs(spark, f"{parent}/_superseded")
        if not storage.rename(spark, target, aside):
            raise OSError(f"could not move the previous {target} aside")
    try:
        published = storage.rename(spark, staging, target)
    except Exception:
        published = False
    if not published:
        if had_content:
            storage.rename(spark, aside, target)
        storage.delete_own(spark, staging)
        raise OSError(f"could not publish {target}")
    return target


def _restore(spark: SparkSession, target: str) -> None:
    """Bring back the content that a run moved aside before it was stopped."""
    if not storage.exists(spark, target) and (old := storage.moved_aside(spark, target)):
        storage.rename(spark, old, target)


def _as_sources(sources) -> Mapping[str, str] | Sources:
    return Sources.folder(sources) if isinstance(sources, str) else sources


def extract_snapshot(spark: SparkSession, sources, out: str,
                     tables=OPERATIONAL_TABLES) -> DataFrame:
    """Copy each table whole (rows, column names, order and types) to ``<out>/<table>/``.

    ``sources`` binds names to Parquet folders, catalog tables or database
    tables; the source is only read.  Returns table_name, rows and columns read back from the
    written snapshot.
    """
    src = _as_sources(sources)
    written = {}
    for name in tables:
        df = source_scan(spark, src, name)
        written[name] = replace_folder(spark, df, f"{out.rstrip('/')}/{name}")
    return _read_back(spark, written, with_columns=True)


def land_raw(spark: SparkSession, snapshots, root: str, prefix: str = "raw",
             tables=OPERATIONAL_TABLES) -> DataFrame:
    """Publish each snapshot table at ``<root>/<prefix>/<table>/``; returns rows read back."""
    src = _as_sources(snapshots)
    written = {}
    for name in tables:
        df = source_scan(spark, src, name)
        written[name] = replace_folder(spark, df, f"{root.rstrip('/')}/{prefix}/{name}")
    return _read_back(spark, written, with_columns=False)


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Exactly the declared columns, in order, cast to their declared types.

    Extra columns are dropped; a missing one raises :class:`MissingColumnError`.
    Values are cast, never cleaned.  A declared epoch-microsecond column that
    arrives as a timestamp is converted to microseconds.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks declared column(s) {missing}")
    cols = []
    for f in schema.fields:
        src_type = df.schema[f.name].dataType
        c = F.col(f.name)
        if isinstance(f.dataType, LongType) and isinstance(src_type, (TimestampType, TimestampNTZType)):
            c = timestamp_to_epoch_micros(c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def load_typed_table(spark: SparkSession, df: DataFrame, schema: StructType, name: str,
                     path: str, catalog_name: str | None = None) -> DataFrame:
    """Create or replace a typed table at ``path`` (and in the catalog) from ``df``.

    Loading the same input twice leaves the same table.
    """
    typed = conform(df, schema, name)
    replace_folder(spark, typed, path)
    if catalog_name:
        spark.sql(f"DROP TABLE IF EXISTS {catalog_name}")
        spark.catalog.createTable(catalog_name, path=path, source="parquet", schema=schema)
    return spark.read.schema(schema).parquet(path)


def load_raw_tables(spark: SparkSession, landed, out: str, tables=OPERATIONAL_TABLES,
                    schemas: Mapping[str, StructType] = RAW_SCHEMAS,
                    catalog_prefix: str | None = None) -> DataFrame:
    """Load every landed table into a typed raw table under ``<out>/<table>``.

    Returns table_name and rows loaded.  Fails on the first table that lacks a
    declared column, before anything of that table is written.
    """
    src = _as_sources(landed)
    written = {}
    for name in tables:
        cat = f"{catalog_prefix}{name}" if catalog_prefix else None
        load_typed_table(spark, source_scan(spark, src, name), schemas[name], name,
                         f"{out.rstrip('/')}/{name}", cat)
        written[name] = f"{out.rstrip('/')}/{name}"
    return _read_back(spark, written, with_columns=False)


def _read_back(spark: SparkSession, written: Mapping[str, str], with_columns: bool) -> DataFrame:
    rows = []
    for name, path in written.items():
        back = spark.read.parquet(path)
        part = back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        if with_columns:
            part = part.withColumn("columns", F.lit(len(back.columns)).cast("int"))
        rows.append(part)
    return reduce(lambda a, b: a.unionByName(b), rows)


def extract_audit(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Rows and stored bytes of each written table folder.

    Bytes come from the file listing, so the files of an empty table count too.
    """
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows",
                     F.lit(storage.total_bytes(spark, path)).cast("long").alias("bytes"))
             for name, path in folders.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)
