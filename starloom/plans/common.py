"""Shared reading and staging for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import trade_time
from starloom.sources.catalog import Sources, source_scan


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return source_scan(spark, Sources.folder(source_dir), name)


def trades_timed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw trades with ``ts`` (decoded ``TIMESTAMP_NTZ``) and ``trade_date`` added."""
    t = table(spark, source_dir, "trades")
    ts = trade_time("trade_timestamp", t.schema["trade_timestamp"].dataType)
    return t.withColumn("ts", ts).withColumn("trade_date", F.col("ts").cast("date"))
