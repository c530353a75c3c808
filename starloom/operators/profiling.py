"""Table-level summaries of source data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize_tables(tables: Mapping[str, DataFrame], times: Mapping[str, Column] | None = None,
                     tracked: tuple[str, str] | None = None) -> DataFrame:
    """Rows per table, with the observed time range of the tables in ``times``.

    ``times`` maps a table name to an expression of its time (as
    ``TIMESTAMP_NTZ``); other tables get NULL bounds.  ``tracked`` names a
    (history, current) pair: one more row, ``tracked_changes``, holds the
    history's rows minus the current table's rows.  Each table is one
    aggregate; only the small summary is combined.
    """
    times = times or {}
    parts = []
    for name, df in tables.items():
        if name in times:
            ts = times[name]
            part = df.agg(F.count(F.lit(1)).alias("rows"), F.min(ts).alias("first_trade_time"),
                          F.max(ts).alias("last_trade_time"))
        else:
            part = df.agg(F.count(F.lit(1)).alias("rows"),
                          F.lit(None).cast("timestamp_ntz").alias("first_trade_time"),
                          F.lit(None).cast("timestamp_ntz").alias("last_trade_time"))
        parts.append(part.select(F.lit(name).alias("table_name"), "*"))
    counts = reduce(lambda a, b: a.unionByName(b), parts)
    if tracked is None:
        return counts
    history, current = tracked
    extra = counts.agg(
        (F.sum(F.when(F.col("table_name") == history, F.col("rows")))
         - F.sum(F.when(F.col("table_name") == current, F.col("rows")))).alias("rows")
    ).select(F.lit("tracked_changes").alias("table_name"), "rows",
             F.lit(None).cast("timestamp_ntz").alias("first_trade_time"),
             F.lit(None).cast("timestamp_ntz").alias("last_trade_time"))
    return counts.unionByName(extra)
