"""Incremental load of the trade fact into a published, month-partitioned table.

The first run builds the fact in full.  Each later batch keeps the rows
strictly after the high-water mark (the greatest loaded trade time), replaces
the target rows that share their ``trade_bk`` and inserts them.  Rows at or
before the mark are skipped, so late arrivals and corrections that keep their
time wait for a full refresh.

The table is stored one folder per trade month.  For a small batch, an index of
each month's keys tells which months can hold the trades that it replaces, so
only those are searched.  For larger batches that come one after another, the
stored fact is searched once for the trades of all of them; each batch then
searches only the months that were written since.  A batch rewrites only the months
that receive kept rows or lose a good part of their own, and commits a manifest that points at the other months
of the previous version.  A month that loses only a few rows keeps its files;
the keys of these rows are stored beside them and readers leave the rows out.
So the cost of a batch follows its size, not the size of the fact.  The mark, the row count and the batch's audit are committed in the
same manifest as the data: readers see the previous or the new version, never a
mix, and a stopped run restarts from the last committed version.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.dimensions import FACT_COLUMNS, FACT_SCHEMA, fact_trades, month_key
from starloom.operators.key_index import TELLING, parts_with_keys, read_key_index, slices_for, write_key_index
from starloom.operators.merge import DuplicateKeyError, merge_upsert
from starloom.operators.staging import newer_than_mark
from starloom.sources import storage
from starloom.sources.publish import PublishedTable, Version

PARTITION = "trade_month"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: A month is rewritten once it has lost one row in so many.
REWRITE = 20
#: Up to so many keys of dimensions, new rows or replaced rows are sent to all tasks, so that trades need not be shuffled to meet them.
BROADCAST = 2_000_000


def _sent(keys: DataFrame, n: int) -> DataFrame:
    return F.broadcast(keys) if n <= BROADCAST else keys


@dataclass
class BatchAudit:
    batch_id: int
    mark_before: _dt.datetime | None
    mark_after: _dt.datetime | None
    rows_received: int
    rows_loaded: int
    rows_replaced: int
    rows_skipped: int


def _month() -> Column:
    return (F.col("date_sk") / 100).cast("int")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, _month())


def _part_name(month) -> str:
    return f"{PARTITION}={NULL_PARTITION if month is None else month}"


def _part_column(month: Column) -> Column:
    """The folder names (:func:`_part_name`) of a column of months."""
    return F.concat(F.lit(f"{PARTITION}="), F.coalesce(month.cast("string"), F.lit(NULL_PARTITION)))


def _month_of(part: str) -> str:
    return part.rsplit("/", 1)[-1]


def _ts_text(v: _dt.datetime | None) -> str | None:
    return None if v is None else v.isoformat(sep=" ", timespec="microseconds")


def _ts_parse(s: str | None) -> _dt.datetime | None:
    return None if s is None else _dt.datetime.fromisoformat(s)


class FactTable(PublishedTable):
    """The stored fact: its months' files, less the rows that later batches replaced."""

    def __init__(self, spark, root: str):
        super().__init__(spark, root, FACT_SCHEMA)

    def read(self, version: Version | None = None, parts: list[str] | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """The fact as of ``version``, or else the current one; ``parts`` names some of its months, ``keys`` (trade_bk) its trades."""
        version = version or self.current()
        if version is None:
            return None
        parts = version.parts if parts is None else parts
        rows = self._read_parts(parts)
        if keys is not None:
            rows = rows.join(keys, "trade_bk", "left_semi")
        return self.remaining(rows, version, parts)

    def remaining(self, rows: DataFrame, version: Version, parts: list[str]) -> DataFrame:
        """``rows`` (trade_bk, date_sk and any others) from the files of ``parts``, less those replaced by the time of ``version``."""
        removed = version.meta.get("removed")
        if not removed or not {_month_of(p) for p in parts} & set(removed["rows"]):
            return rows
        gone = _sent(self.removed(version), sum(removed["rows"].values()))
        return rows.join(gone, (rows["trade_bk"] == gone["trade_bk"]) & _month().eqNullSafe(gone[PARTITION]), "left_anti")

    def removed(self, version: Version) -> DataFrame:
        """Keys of the replaced rows that are still in the files of ``version``, with their month."""
        return self.spark.read.schema(f"{PARTITION} int, trade_bk long").parquet(version.meta["removed"]["path"])


class IncrementalFactLoad:
    """Loads fact rows into the published table at ``root``.

    ``dim_account`` and ``dim_security`` are the dimensions whose surrogate
    keys new rows look up.
    """

    def __init__(self, spark, root: str, dim_account: DataFrame, dim_security: DataFrame):
        self.spark = spark
        self.root = root
        self.dim_account = dim_account
        self.dim_security = dim_security
        self.table = FactTable(spark, root)
        self._coming: tuple[DataFrame, int] | None = None
        self._found: tuple[set[str], DataFrame] | None = None

    def _facts(self, staged: DataFrame) -> DataFrame:
        return fact_trades(staged, self.dim_account, self.dim_security).select(*FACT_COLUMNS)

    def current(self) -> Version | None:
        return self.table.current()

    def read(self, version: Version | None = None) -> DataFrame | None:
        return self.table.read(version)

    @staticmethod
    def is_empty(v: Version | None) -> bool:
        return v is None or int(v.meta.get("rows", 0)) == 0

    def full_build(self, staged_trades: DataFrame, kind: str = "full") -> Version:
        """Build the fact in full from staged trades and publish it as a new version."""
        obs = Observation(f"fact_{kind}")
        accounts, securities = (_sent(dim, dim.count()) for dim in (self.dim_account, self.dim_security))
        facts = fact_trades(staged_trades, accounts, securities, spread=month_key("trade_date"))
        observed = _with_month(facts.select(*FACT_COLUMNS)).observe(
            obs, F.count(F.lit(1)).alias("rows"), F.max("trade_timestamp").alias("mark"))

        def figures(parts: list[str]) -> dict:
            m = obs.get
            return {"rows": int(m["rows"]), "mark": _ts_text(m["mark"]), **self._index(parts, m["rows"])}

        return self.table.publish(observed, partition_by=PARTITION, spread=False,
                                  meta={"kind": kind, "audit": None}, finalize=figures)

    def _index(self, parts: list[str], rows: int) -> dict[str, dict]:
        """``index`` the keys of newly written months, beside them, and count the rows of each (``sizes``).

        Months may hold twice the average.
        """
        if not parts:
            return {"index": {}, "sizes": {}}
        folder = parts[0].rsplit("/", 1)[0]
        month = F.coalesce(_month().cast("string"), F.lit(NULL_PARTITION))
        written = self.spark.read.schema(FACT_SCHEMA).parquet(*parts).select(month.alias("part"), F.col("trade_bk").alias("key"))
        prefix = f"{folder}/{PARTITION}="
        return {"index": write_key_index(written, f"{folder}/_keys", slices_for(2 * rows // len(parts)), prefix),
                "sizes": {prefix + r["part"]: r["count"] for r in written.groupBy("part").count().collect()}}

    def months_with(self, ids: DataFrame, version: Version) -> list[str]:
        """Folders of the months of ``version`` that may hold any of ``ids`` (trade_id)."""
        bounds = version.meta.get("index", {})
        unknown = [p for p in version.parts if p not in bounds]
        if not bounds:
            return unknown
        folders = sorted({p.rsplit("/", 1)[0] for p in bounds})
        index = read_key_index(self.spark, [f"{f}/_keys" for f in folders])
        return unknown + parts_with_keys(ids.select(F.col("trade_id").alias("key")), index, bounds)

    @contextmanager
    def expecting(self, ids: DataFrame) -> Iterator[None]:
        """Search the stored fact once for ``ids`` (trade_id), the trades of all batches applied inside the ``with`` block.

        The search waits for the first batch that is too large for the index.
        Each batch searches for itself if its own keys can be sent to all tasks
        and those of all batches cannot: that spares shuffling the fact.
        """
        self._coming = ids.select(F.col("trade_id").alias("trade_bk")), ids.count()
        try:
            yield
        finally:
            if self._found is not None:
                self._found[1].unpersist()
            self._coming = self._found = None

    def _held(self, base: Version, parts: list[str], kept: DataFrame, n: int) -> DataFrame:
        """Month and key of the rows in ``parts`` of ``base`` that the ``n`` rows of a batch replace."""
        ids, expected = self._coming or (None, 0)
        if ids is not None and self._found is None and n > TELLING and (expected <= BROADCAST or n > BROADCAST):
            rows = self.table._read_parts(base.parts).select("trade_bk", "date_sk")
            self._found = set(base.parts), rows.join(_sent(ids, expected), "trade_bk", "left_semi").cache()
        keys = _sent(kept.select(F.col("trade_id").alias("trade_bk")), n)
        searched, found = self._found or (set(), None)
        known, written = [p for p in parts if p in searched], [p for p in parts if p not in searched]
        held = []
        if known:
            rows = found.where(_part_column(_month()).isin(*map(_month_of, known))).join(keys, "trade_bk", "left_semi")
            held.append(self.table.remaining(rows, base, known))
        if written:
            held.append(self.table.read(base, written, keys))
        return reduce(DataFrame.unionByName, [_with_month(rows).select(PARTITION, "trade_bk") for rows in held])

    def apply_batch(self, staged_batch: DataFrame, batch_id: int, mark: str | None = None,
                    meta: dict | None = None) -> BatchAudit:
        """Apply one batch of staged feed rows and return its audit.

        Rows count from ``mark`` (text, as the manifest has it) or else from
        the target's own mark.  ``meta`` adds entries to the manifest.

        Raises :class:`DuplicateKeyError`, leaving the target untouched, when a
        trade_id repeats among the kept rows.
        """
        base = self.current()
        if base is None:
            raise RuntimeError("the target has no committed version; build it first")
        reached = _ts_parse(base.meta.get("mark"))
        mark = _ts_parse(mark) if mark is not None else reached
        seen, written = Observation("received"), Observation("written")
        count = F.count(F.lit(1)).alias("n")
        kept = newer_than_mark(staged_batch, "trade_timestamp", mark)
        month = month_key("trade_date")

        # One pass over the batch: sizes, duplicate test, new mark, months touched.
        stats = newer_than_mark(staged_batch.observe(seen, count), "trade_timestamp", mark).agg(
            F.count(F.lit(1)).alias("kept"), F.count("trade_id").alias("ids"),
            F.countDistinct("trade_id").alias("distinct_ids"), F.max("trade_timestamp").alias("latest"),
            F.collect_set(F.coalesce(month, F.lit(-1))).alias("months")).first()
        received, kept_n = int(seen.get["n"]), int(stats["kept"])
        if stats["ids"] != stats["distinct_ids"]:
            raise DuplicateKeyError(f"batch {batch_id} repeats a trade_id among its kept rows")

        # Target rows that kept rows replace, counted in the months that can have any.
        searched, hits = base.parts if kept_n else [], None
        if 0 < kept_n <= TELLING:
            searched = self.months_with(kept, base)
        if searched:
            # Counted here and stored below.
            hits = self._held(base, searched, kept, kept_n).cache()
        try:
            lost = {r[PARTITION]: int(r["count"]) for r in hits.groupBy(PARTITION).count().collect()} if searched else {}
            replaced_n = sum(lost.values())
            months = {None if m == -1 else m for m in stats["months"]}
            # Months that lose few rows, and get none, keep their files.
            sizes = {_month_of(p): n for p, n in base.meta.get("sizes", {}).items()}
            removed = dict((base.meta.get("removed") or {"rows": {}})["rows"])
            for month, n in lost.items():
                removed[name] = removed.get(name := _part_name(month), 0) + n
                if removed[name] * REWRITE >= sizes.get(name, 0):
                    months.add(month)

            mark_after = max([m for m in (reached, stats["latest"]) if m is not None], default=None)
            audit = BatchAudit(batch_id, mark, mark_after, received, kept_n, replaced_n, received - kept_n)
            meta = {**(meta or {}), "kind": "batch", "rows": int(base.meta.get("rows", 0)) - replaced_n + kept_n,
                    "mark": _ts_text(mark_after), **{"index": {}, "sizes": {}}, **{k: base.meta[k] for k in ("index", "sizes", "removed") if k in base.meta},
                    "audit": {**asdict(audit), "mark_before": _ts_text(mark), "mark_after": _ts_text(mark_after)}}
            if not months:
                self.table.recommit(base, meta)
                return audit

            names = {_part_name(m) for m in months}
            old_parts = [p for p in base.parts if _month_of(p) in names]
            content = self._facts(kept)
            if old_parts:
                content = merge_upsert(self.table.read(base, old_parts), content, ["trade_bk"], check=False)
            removed = {name: n for name, n in removed.items() if name not in names}

            def figures(parts: list[str]) -> dict:
                new = {k: {p: x for p, x in meta[k].items() if p not in old_parts} | found
                       for k, found in self._index(parts, written.get["n"]).items()}
                return new | {"removed": self._store_removed(base, hits, removed, f"{parts[0].rsplit('/', 1)[0]}/_removed")}

            self.table.publish_partitions(_with_month(content).observe(written, count), PARTITION, names, base, meta, finalize=figures)
            return audit
        finally:
            if hits is not None:
                hits.unpersist()

    def _store_removed(self, base: Version, hits: DataFrame | None, rows: dict[str, int], path: str) -> dict | None:
        """Store the keys of all replaced rows in months that keep their files; ``rows`` counts them by month."""
        if not rows:
            return None
        found = [] if hits is None else [hits.select(PARTITION, "trade_bk").distinct()]
        if base.meta.get("removed"):
            found.append(self.table.removed(base))
        reduce(DataFrame.unionByName, found).where(_part_column(F.col(PARTITION)).isin(*rows)).write.parquet(path)
        return {"path": path, "rows": rows}

    def audits(self) -> list[dict]:
        """Audits of the committed batch versions, oldest first."""
        committed, _ = self.table._numbers()
        out = []
        for n in committed:
            doc = json.loads(storage.read_text(self.spark, f"{self.root}/v{n:06d}.commit"))
            if doc.get("meta", {}).get("audit"):
                out.append(doc["meta"]["audit"])
        return out
