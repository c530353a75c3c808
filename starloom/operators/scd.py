"""Versioned (Type 2) history: validity intervals, latest and in-force versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.windows import month_chunk, neighbour_in_order

OPEN_END = "9999-12-31"


def scd2_intervals(history: DataFrame, keys: list[str], valid_from: str = "valid_from",
                   tiebreak: str | None = None, chunk: Column | None = None) -> DataFrame:
    """Add ``valid_to`` (the next version's start, or 9999-12-31) and ``is_current``.

    Versions are ordered by ``valid_from`` then ``tiebreak``.  Intervals are
    half-open; a version sharing its day with a later one gets an empty
    interval.  ``is_current`` marks the last version even when it starts in
    the future.  Identical consecutive versions stay separate.
    """
    order = [valid_from] + ([tiebreak] if tiebreak else [])
    chunk = chunk if chunk is not None else month_chunk(valid_from)
    with_next = neighbour_in_order(history, keys, order, [valid_from], chunk, "__next")
    nxt = F.col("__next").getField(valid_from)
    return with_next.withColumn(
        "valid_to", F.coalesce(nxt, F.lit(OPEN_END).cast("date"))
    ).withColumn("is_current", F.col("__next").isNull()).drop("__next")


def latest_version(history: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the version greatest on ``order_by`` (ties broken by later columns).

    Computed as a ``max`` of a struct, which aggregates partially on every task
    before the shuffle, so a key with many versions never gathers in one task.
    """
    rest = [c for c in history.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])
    return (history.groupBy(*keys).agg(F.max(packed).alias("__v"))
            .select(*keys, *[F.col(f"__v.{c}").alias(c) for c in order_by + rest])
            .select(*history.columns))


def attach_static_attributes(versions: DataFrame, static: DataFrame, key: str,
                             cols: list[str]) -> DataFrame:
    """Left join that copies unversioned attributes onto every version.

    Versions without a static row keep NULLs; several static rows give one
    output row each.
    """
    return versions.join(static.select(key, *cols), on=key, how="left")


def version_changes(history: DataFrame, keys: list[str], order: list[str],
                    compared: dict[str, list[str]]) -> DataFrame:
    """For every version that has a predecessor, flag which column groups changed.

    ``compared`` maps an output flag to the columns it covers.  Comparison is
    exact and null-safe: two NULLs are equal, NULL against a value differs.
    """
    carry = sorted({c for cols in compared.values() for c in cols})
    prev = neighbour_in_order(history, keys, order, carry, month_chunk(order[0]),
                              "__prev", direction="previous")
    prev = prev.where(F.col("__prev").isNotNull())
    for flag, cols in compared.items():
        changed = None
        for c in cols:
            d = ~F.col(c).eqNullSafe(F.col("__prev").getField(c))
            changed = d if changed is None else (changed | d)
        prev = prev.withColumn(flag, changed)
    return prev.drop("__prev")


def version_in_force(events: DataFrame, versions: DataFrame, key: str, event_date: str,
                     valid_from: str = "valid_from", valid_to: str = "valid_to",
                     version_cols: list[str] | None = None) -> DataFrame:
    """Left-join each event to the version of its key in force on ``event_date``.

    A version covers ``[valid_from, valid_to)``.  Events and versions of a key
    are put in date order and the latest version is carried forward: within a
    month by a window, and from month to month through one summary row each.
    No row is multiplied, and a key with many events is spread over its
    months.  Events with no key, no date or no covering version keep NULL
    version columns.
    """
    version_cols = version_cols or [c for c in versions.columns if c != key]
    kept = list(dict.fromkeys([valid_to, *version_cols]))
    version = F.struct(F.col(valid_from).alias("__from"), *[F.col(c) for c in kept])
    v = versions.where(F.col(key).isNotNull() & F.col(valid_from).isNotNull()).select(
        F.col(key).alias("__key"), F.col(valid_from).alias("__date"), version.alias("__version"))
    e = events.select(F.col(key).alias("__key"), F.col(event_date).alias("__date"), F.struct(*events.columns).alias("__event"))
    dated = F.col("__key").isNotNull() & F.col("__date").isNotNull()
    both = e.where(dated).unionByName(v, allowMissingColumns=True).withColumn("__month", month_chunk("__date"))
    # Versions that start on a day come before its events, the one that lasts longest last.
    in_order = Window.partitionBy("__key", "__month").orderBy(
        "__date", F.col("__event").isNotNull(), f"__version.{valid_to}")
    earlier = Window.partitionBy("__key").orderBy("__month").rowsBetween(Window.unboundedPreceding, -1)
    months = (both.groupBy("__key", "__month")
              .agg(F.max_by("__version", F.when(F.col("__version").isNotNull(),
                                                F.struct("__date", f"__version.{valid_to}"))).alias("__last"))
              .select("__key", "__month", F.last("__last", ignorenulls=True).over(earlier).alias("__before")))
    found = (both.withColumn("__here", F.last("__version", ignorenulls=True).over(in_order))
             .where(F.col("__event").isNotNull()).join(months, ["__key", "__month"])
             .withColumn("__version", F.coalesce("__here", "__before")))
    in_force = F.when(F.col("__date") < F.col(f"__version.{valid_to}"), F.col("__version"))
    out = found.select("__event", in_force.alias("__version")).unionByName(
        e.where(~dated).select("__event"), allowMissingColumns=True)
    return out.select("__event.*", *[F.col(f"__version.{c}").alias(c) for c in version_cols])
