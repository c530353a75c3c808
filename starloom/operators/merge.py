"""Upserts and high-water marks for tables without a MERGE statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.sources.publish import PublishedTable


class DuplicateKeyError(ValueError):
    """A batch carries the same key more than once; nothing was written."""


def high_water_mark(target: DataFrame, ts: str):
    """Greatest non-NULL ``ts`` in ``target``; ``None`` for an empty table."""
    return target.agg(F.max(ts).alias("m")).first()["m"]


def assert_unique_keys(delta: DataFrame, keys: list[str]) -> None:
    """Raise :class:`DuplicateKeyError` when a non-NULL key occurs twice in ``delta``."""
    nonnull = delta
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    dup = nonnull.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {[dup[0][k] for k in keys]} occurs {dup[0]['count']} times in the batch")


def merge_upsert(target: DataFrame, delta: DataFrame, keys: list[str], check: bool = True) -> DataFrame:
    """Replace target rows whose key is in ``delta`` and insert the rest; never delete otherwise.

    NULL keys never match: such target rows stay and such delta rows are
    inserted.  With ``check`` a key repeated in ``delta`` raises before
    anything is computed into the result.
    """
    if check:
        assert_unique_keys(delta, keys)
    cond = None
    for k in keys:
        c = target[k] == delta[k]
        cond = c if cond is None else (cond & c)
    kept = target.join(delta.select(*keys), cond, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def latest_images(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the image with the greatest ``order`` (partially aggregated)."""
    rest = [c for c in df.columns if c not in (key, order)]
    packed = F.max(F.struct(order, *rest)).alias("__v")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"__v.{c}").alias(c) for c in [order] + rest])


class UpsertTable:
    """A stored table of every key's newest image, cheap to add to.

    An upsert appends its rows as a part of their own and a reader merges the
    parts.  An upsert takes in the parts before it that are no larger than what
    it writes, so parts at least double in size from newest to oldest: there
    are few of them, and a row is rewritten only about as often as the table
    doubles.  An image with a lower ``order`` never replaces a newer one,
    whatever order they come in.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order: str):
        self.table = PublishedTable(spark, root)
        self.key, self.order = key, order

    def upsert(self, rows: DataFrame, meta: dict | None = None) -> None:
        """Add ``rows`` in one new version, whose manifest also gets ``meta``."""
        base = self.table.current()
        parts, sizes = (list(base.parts), list(base.meta["sizes"])) if base else ([], [])
        total, taken = rows.count(), []
        if base and not total:
            self.table.recommit(base, {**base.meta, **(meta or {})})
            return
        while sizes and sizes[-1] <= total:
            total += sizes.pop()
            taken.append(parts.pop())
        if taken:
            rows = rows.unionByName(rows.sparkSession.read.schema(rows.schema).parquet(*taken))
        written = Observation("upsert")
        rows = latest_images(rows, self.key, self.order).observe(written, F.count(F.lit(1)).alias("n"))
        self.table.append(rows, parts, meta, finalize=lambda _: {"sizes": [*sizes, int(written.get["n"])]})

    def read(self) -> DataFrame | None:
        """The newest image of every key; ``None`` before the first upsert."""
        stored, version = self.table.read(), self.table.current()
        return stored if version is None or len(version.parts) < 2 else latest_images(stored, self.key, self.order)
