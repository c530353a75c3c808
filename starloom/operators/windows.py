"""Ordered operations over keys that may be hot.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  When
one account or customer holds a large share of all rows, that task becomes the
whole job.  These helpers split each key's rows into ordered chunks (an hour or
a month of its time column), do the window work inside ``(key, chunk)``, and
stitch chunks together through a small per-chunk summary: one row per key and
chunk, whatever the number of rows in it.

The chunk expression must not decrease along the order, so that all rows of a
chunk sit between those of the previous and the next chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_to_epoch_micros


# Chunk number given to rows whose leading order value is NULL: such rows
# sort first in ascending order, so their chunk must come first as well.
_NULL_CHUNK = -(1 << 62)


def _split_null_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose keys are all non-NULL, and the rest (which take the plain path)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else (cond & c)
    return df.where(cond), df.where(~cond)


def _attach_summary(df: DataFrame, summary: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join a per-(key, chunk) summary back onto the rows.

    A plain equi-join on the window's own partition columns, so the rows are
    not shuffled a second time.
    """
    return df.join(summary, on=cols, how="left")


def neighbour_in_order(df: DataFrame, keys: list[str], order_cols: list[str],
                       carry: list[str], chunk: Column, out: str,
                       direction: str = "next") -> DataFrame:
    """Add struct column ``out`` holding ``carry`` columns of the next (or previous) row.

    Rows are ordered by ``order_cols`` (ascending, NULLs first) within
    ``keys``; the last (first) row gets NULL.  Equivalent to ``lead``/``lag``
    of a struct over ``Window.partitionBy(keys).orderBy(order_cols)``, without
    putting a hot key in one task.  Rows with a NULL key are few by nature and
    take a plain window.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction is 'next' or 'previous'")
    payload = F.struct(*[F.col(c) for c in carry])
    main, rest = _split_null_keys(df, keys)

    plain_w = Window.partitionBy(*keys).orderBy(*order_cols)
    plain = rest.withColumn(out, F.lead(payload).over(plain_w) if direction == "next"
                            else F.lag(payload).over(plain_w))

    part = keys + ["__chunk"]
    rows = main.withColumn("__chunk", F.coalesce(chunk, F.lit(_NULL_CHUNK)))
    w = Window.partitionBy(*part).orderBy(*order_cols)
    rows = rows.withColumn("__within", F.lead(payload).over(w) if direction == "next"
                           else F.lag(payload).over(w))

    # First (or last) row of every chunk in the order, carrying its values.
    if carry == order_cols[:1]:
        # The carried value is the leading order column: a plain min or max.
        c0 = order_cols[0]
        edge = (F.min(c0) if direction == "next" else F.max(c0))
        summary = rows.groupBy(*part).agg(F.struct(edge.alias(c0)).alias("__edge"))
    else:
        edge_struct = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_cols)],
                               *[F.col(c) for c in carry])
        edge = F.min(edge_struct) if direction == "next" else F.max(edge_struct)
        summary = rows.groupBy(*part).agg(edge.alias("__edge"))
        summary = summary.select(*part, F.struct(*[F.col(f"__edge.{c}").alias(c) for c in carry])
                                 .alias("__edge"))
    cw = Window.partitionBy(*keys).orderBy("__chunk")
    neighbour = F.lead("__edge").over(cw) if direction == "next" else F.lag("__edge").over(cw)
    summary = summary.select(*part, neighbour.alias("__adj"))
    joined = _attach_summary(rows, summary, part)
    chunked = joined.withColumn(out, F.coalesce(F.col("__within"), F.col("__adj"))).drop(
        "__within", "__adj", "__chunk")
    return chunked.unionByName(plain)


def running_total(df: DataFrame, keys: list[str], order_cols: list[str], value: str,
                  chunk: Column, out: str, null_keys: bool = True) -> DataFrame:
    """Running sum of ``value`` within ``keys`` in ``order_cols`` order, peers included.

    Rows tied on every order column get the same total (a RANGE frame).  The
    sum is computed inside each ``(key, chunk)`` and offset by the totals of
    the earlier chunks of the key, which come from a per-chunk summary.
    ``null_keys=False`` says that no row has a NULL key, which saves reading
    the rows once more.
    """
    main, rest = _split_null_keys(df, keys) if null_keys else (df, None)

    part = keys + ["__chunk"]
    rows = main.withColumn("__chunk", F.coalesce(chunk, F.lit(_NULL_CHUNK)))
    w = Window.partitionBy(*part).orderBy(*order_cols)  # default frame: RANGE up to peers
    rows = rows.withColumn("__within", F.sum(value).over(w))
    totals = rows.groupBy(*part).agg(F.sum(value).alias("__chunk_total"))
    cw = (Window.partitionBy(*keys).orderBy("__chunk")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*part, F.coalesce(F.sum("__chunk_total").over(cw), F.lit(0))
                            .alias("__offset"))
    joined = _attach_summary(rows, offsets, part)
    chunked = joined.withColumn(out, F.col("__within") + F.coalesce(F.col("__offset"), F.lit(0))).drop(
        "__within", "__offset", "__chunk")
    if not null_keys:
        return chunked
    return chunked.unionByName(
        rest.withColumn(out, F.sum(value).over(Window.partitionBy(*keys).orderBy(*order_cols))))


def hour_chunk(ts: str) -> Column:
    """Hours since the epoch of a ``TIMESTAMP_NTZ`` column: a chunk for trade times.

    Computed from the wall-clock fields, so it never depends on the session zone.
    """
    return F.floor(timestamp_to_epoch_micros(ts) / F.lit(3_600_000_000)).cast("long")


def month_chunk(date: str) -> Column:
    """Months since year 0 of a date column: a chunk for version dates."""
    d = F.col(date)
    return (F.year(d) * 12 + F.month(d)).cast("long")


def lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median", null_keys: bool = True) -> DataFrame:
    """Exact lower median of ``value`` per key: the ceil(n/2)-th smallest, repeats counted.

    Values are first counted per key and distinct value (partial aggregation
    collapses repeats before any shuffle).  The cumulative count over each
    key's distinct values is a chunked running total (chunks are whole units
    of the value, which keep the order), so a key with very many distinct
    values is still spread over many tasks.  The median is the smallest value
    whose cumulative count reaches half the key's rows.
    """
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")))
    cum = running_total(counts, keys, [value], "__n", F.floor(F.col(value)).cast("long"), "__cum", null_keys)
    totals = counts.groupBy(*keys).agg(F.sum("__n").alias("__total")).select(
        *[F.col(k).alias(f"__t_{k}") for k in keys], "__total")
    same_key = None
    for k in keys:
        c = cum[k].eqNullSafe(totals[f"__t_{k}"])
        same_key = c if same_key is None else (same_key & c)
    ranked = cum.join(totals, same_key).drop(*[f"__t_{k}" for k in keys])
    target = F.ceil(F.col("__total") / F.lit(2))
    return (ranked.where(F.col("__cum") >= target)
            .groupBy(*keys).agg(F.min(value).alias(out), F.max("__total").alias("n")))
