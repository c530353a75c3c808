"""Publishing stored tables so that readers see a whole old or a whole new table.

A published table is a folder of numbered versions::

    <root>/v000001-<attempt>/...parquet...      data of version 1
    <root>/v000001.commit                       JSON manifest, written last
    <root>/v000002-<attempt>/trade_month=.../   data of version 2 (maybe partial)
    <root>/v000002.commit

A version becomes visible only when its commit file exists, and the commit
file is created once, atomically.  A manifest lists the data folders that make
up the table, so a merge can rewrite only the partitions it touches and point
at the untouched folders of the previous version.  A stopped or failed writer
leaves an uncommitted folder that readers never see; the next writer takes a
higher number.

Old versions stay until :meth:`PublishedTable.expire` removes those that nobody
reads.  A reader that must not lose its version holds it with
:meth:`PublishedTable.reading`, which leaves a small file beside the manifest
for as long as it reads.  Only folders that this process wrote are ever
removed; clearing those of other runs is left to whoever keeps the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starloom.sources import storage


@dataclass
class Version:
    number: int
    parts: list[str]
    meta: dict = field(default_factory=dict)


def _vname(n: int) -> str:
    return f"v{n:06d}"


#: Data folders that this process wrote, and whether their writer is still at work; and the commits it made.
_written: dict[str, bool] = {}
_committed: set[str] = set()


class PublishedTable:
    """A table at ``root`` whose versions are committed with a manifest."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # -- reading -------------------------------------------------------------
    def _numbers(self) -> tuple[list[int], list[int]]:
        names = storage.list_names(self.spark, self.root)
        committed, all_ = [], []
        for n in names:
            if n.startswith("v") and n[1:7].isdigit():
                num = int(n[1:7])
                all_.append(num)
                if n.endswith(".commit"):
                    committed.append(num)
        return sorted(set(committed)), sorted(set(all_))

    def current(self) -> Version | None:
        committed, _ = self._numbers()
        return self.version(committed[-1]) if committed else None

    def version(self, n: int) -> Version:
        doc = json.loads(storage.read_text(self.spark, f"{self.root}/{_vname(n)}.commit"))
        return Version(n, doc["parts"], doc.get("meta", {}))

    def versions(self) -> list[Version]:
        """Every committed version that is still there, oldest first."""
        return [self.version(n) for n in self._numbers()[0]]

    @contextmanager
    def reading(self, number: int | None = None) -> Iterator[DataFrame]:
        """The table's current version, or the one with this number, kept from expiry inside the ``with`` block."""
        while True:
            committed = self._numbers()[0]
            n = committed[-1] if number is None and committed else number
            if n not in committed:
                raise FileNotFoundError(f"{self.root} has no version {n}")
            hold = f"{self.root}/{_vname(n)}.reader-{uuid.uuid4().hex[:12]}"
            storage.write_text(self.spark, hold, "")
            try:
                if n in self._numbers()[0]:  # else it expired meanwhile
                    yield self.read(self.version(n))
                    return
            finally:
                storage.delete_own(self.spark, hold)

    def exists(self) -> bool:
        return self.current() is not None

    def read(self, version: Version | None = None) -> DataFrame | None:
        """The committed table, or ``None`` when nothing was ever published."""
        v = version or self.current()
        if v is None:
            return None
        return self._read_parts(v.parts)

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            if self.schema is None:
                raise ValueError("an empty version needs a schema to be read")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(*parts)

    # -- writing -------------------------------------------------------------
    def _next_number(self) -> int:
        _, all_ = self._numbers()
        return (all_[-1] + 1) if all_ else 1

    def _new_folder(self, n: int) -> str:
        """A data folder of this attempt alone, so that no writer touches another's."""
        folder = f"{self.root}/{_vname(n)}-{uuid.uuid4().hex[:12]}"
        _written[folder] = True
        return folder

    def _commit(self, n: int, parts: list[str], meta: dict) -> Version:
        doc = {"version": n, "parts": parts, "meta": meta}
        storage.write_text(self.spark, commit := f"{self.root}/{_vname(n)}.commit", json.dumps(doc))
        _committed.add(commit)
        return Version(n, parts, meta)

    def _write(self, df: DataFrame, folder: str, partition_by: str | None, spread: bool = True) -> None:
        if partition_by and spread:
            # Group rows of a partition into few tasks; adaptive execution
            # splits a large partition and merges small ones, so each folder
            # gets files of a sensible size instead of one per task.
            df = df.hint("rebalance", partition_by)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        try:
            writer.parquet(folder)
        except Exception:
            storage.delete_own(self.spark, folder)
            raise

    def publish(self, df: DataFrame, partition_by: str | None = None,
                meta: dict | None = None, finalize: Callable[[list[str]], dict] | None = None,
                spread: bool = True) -> Version:
        """Write ``df`` as the whole new version.

        With ``partition_by`` the data is written one folder per value and the
        manifest lists those folders, so later merges can replace single
        partitions.  The partition column is dropped from the files, so it
        must be derivable from the other columns.  ``finalize`` is called
        with the written folders before the commit; what it returns is merged
        into the manifest (for figures observed during the write).  ``spread``
        is false when the rows of a partition already are in few tasks.
        """
        storage.mkdirs(self.spark, self.root)
        return self._publish(df, partition_by, [], meta, finalize, spread)

    def _publish(self, df: DataFrame, partition_by: str | None, kept: list[str], meta: dict | None,
                 finalize: Callable[[list[str]], dict] | None, spread: bool = True) -> Version:
        """Write ``df`` and commit a version of its folders and the ``kept`` ones."""
        n = self._next_number()
        folder = self._new_folder(n)
        try:
            self._write(df, folder, partition_by, spread)
            parts = sorted(f"{folder}/{p}" for p in storage.list_names(self.spark, folder)
                           if p.startswith(partition_by + "=")) if partition_by else [folder]
            order = sorted if partition_by else list
            return self._commit(n, order(kept + parts), {**(meta or {}), **(finalize(parts) if finalize else {})})
        finally:
            _written[folder] = False

    def publish_partitions(self, df: DataFrame, partition_by: str, replaced: set[str],
                           base: Version, meta: dict | None = None,
                           finalize: Callable[[list[str]], dict] | None = None) -> Version:
        """Replace some partitions of ``base`` and keep the others.

        ``df`` holds the complete new content of every partition named in
        ``replaced`` (folder names such as ``trade_month=202607``).  A replaced
        partition for which ``df`` has no rows disappears.
        """
        storage.mkdirs(self.spark, self.root)
        kept = [p for p in base.parts if p.rstrip("/").rsplit("/", 1)[-1] not in replaced]
        return self._publish(df, partition_by, kept, meta, finalize)

    def append(self, df: DataFrame, kept: list[str], meta: dict | None = None,
               finalize: Callable[[list[str]], dict] | None = None) -> Version:
        """Commit a version of the data folders in ``kept``, followed by one with ``df``."""
        storage.mkdirs(self.spark, self.root)
        return self._publish(df, None, kept, meta, finalize)

    def recommit(self, base: Version, meta: dict) -> Version:
        """Commit a new version with the same data and new manifest figures."""
        storage.mkdirs(self.spark, self.root)
        return self._commit(self._next_number(), list(base.parts), meta)

    # -- clearing ------------------------------------------------------------
    def _held(self) -> set[int]:
        """Numbers of the versions that somebody is reading."""
        return {int(n[1:7]) for n in storage.list_names(self.spark, self.root) if ".reader-" in n and not n.startswith(("_", "."))}

    def expire(self) -> dict[int, str]:
        """Remove old versions that nobody holds, and what failed writers left; tells the status of each version.

        The status is ``current``, ``in_use`` (held by :meth:`reading`),
        ``removed``, or ``kept`` for a version that other runs wrote.  Folders
        that a remaining version shares with a removed one stay.
        """
        *old, current = self.versions() or [None]
        if current is None:
            return {}
        status, gone = {}, []
        for v in old:
            commit, hidden = (f"{self.root}/{_vname(v.number)}.{x}" for x in ("commit", "expired"))
            if v.number in self._held():
                status[v.number] = "in_use"
                continue
            if commit not in _committed:
                status[v.number] = "kept"
                continue
            # Hidden first: a reader either is seen here or no longer finds the version.
            storage.rename(self.spark, commit, hidden)
            if v.number in self._held():
                storage.rename(self.spark, hidden, commit)
                status[v.number] = "in_use"
                continue
            gone.append(hidden)
            status[v.number] = "removed"
        needed = {self._folder(p) for v in self.versions() for p in v.parts}
        for folder, busy in list(_written.items()):
            if folder.startswith(f"{self.root}/") and not busy and folder not in needed:
                storage.delete_own(self.spark, folder)
                del _written[folder]
        for hidden in gone:
            storage.delete_own(self.spark, hidden)
        return {**status, current.number: "current"}

    def _folder(self, part: str) -> str:
        """The data folder that a part lies in."""
        return f"{self.root}/{part[len(self.root) + 1:].split('/', 1)[0]}"


def materialize_table(df: DataFrame, root: str, partition_by: str | None = None,
                      meta: dict | None = None) -> DataFrame:
    """Store ``df`` in full as a new committed version and return the stored table."""
    table = PublishedTable(df.sparkSession, root, df.schema)
    v = table.publish(df, partition_by=partition_by, meta=meta)
    return table.read(v)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model by name without storing rows (a temporary view)."""
    df.createOrReplaceTempView(name)
    return df
