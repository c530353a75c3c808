"""Logical source names bound to storage locations.

Models read their inputs by name, so a table can move (a folder of Parquet
files, a landing zone, a catalog table, a database) without touching the models.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from starloom.sources import storage
from starloom.sources.schemas import OPERATIONAL_TABLES, ROW_KEYS


@dataclass(frozen=True)
class DatabaseTable:
    """A table of the database at ``url`` (a JDBC address), to be read in parallel.

    The values of the numeric column ``split_on`` are cut into ``partitions``
    ranges, one query each; without it one query reads the whole table.
    ``properties`` go to the database's driver (user, password, fetch size).
    """

    url: str
    table: str
    split_on: str | None = None
    partitions: int = 16
    properties: Mapping[str, str] = field(default_factory=dict)


class Sources:
    """Mapping of logical table name to a Parquet path, a catalog table or a database table.

    ``Sources.folder(root)`` binds every operational table to
    ``<root>/<name>.parquet`` (a file or folder of Parquet files); a location
    starting with ``table:`` names a catalog table instead, and a
    :class:`DatabaseTable` one that is read over JDBC.
    """

    def __init__(self, locations: Mapping[str, str | DatabaseTable]):
        self.locations = dict(locations)

    @classmethod
    def database(cls, url: str, names=OPERATIONAL_TABLES, partitions: int = 16,
                 properties: Mapping[str, str] | None = None) -> "Sources":
        """Every operational table in one database, split on its row key."""
        return cls({n: DatabaseTable(url, n, ROW_KEYS[n], partitions, properties or {}) for n in names})

    @classmethod
    def folder(cls, root: str, names=OPERATIONAL_TABLES, suffix: str = ".parquet") -> "Sources":
        root = root.rstrip("/")
        return cls({n: f"{root}/{n}{suffix}" for n in names})

    @classmethod
    def landing(cls, root: str, prefix: str = "raw", names=OPERATIONAL_TABLES) -> "Sources":
        root = root.rstrip("/")
        return cls({n: f"{root}/{prefix}/{n}" for n in names})

    def __getitem__(self, name: str) -> str | DatabaseTable:
        return self.locations[name]

    def __contains__(self, name: str) -> bool:
        return name in self.locations

    def names(self) -> list[str]:
        return list(self.locations)


def source_scan(spark: SparkSession, sources: Sources | Mapping[str, str] | str, name: str) -> DataFrame:
    """Read the raw table bound to ``name``.

    ``sources`` may be a :class:`Sources`, a plain mapping, or a folder that
    holds ``<name>.parquet`` (or a ``<name>/`` folder, as the typed raw load
    writes it).  Parquet scans are lazy, so later filters and projections
    reach the reader.
    """
    loc = locate(spark, sources, name)
    if isinstance(loc, DatabaseTable):
        return read_database(spark, loc)
    if loc.startswith("table:"):
        return spark.table(loc[len("table:"):])
    return spark.read.parquet(loc)


def read_database(spark: SparkSession, source: DatabaseTable) -> DataFrame:
    """Read a database table with SELECT alone, in ranges whose limits the database tells.

    Rows without a value in ``split_on`` come with the first range.  The ranges
    are separate queries, so a table that changes meanwhile may be read partly
    before and partly after a change.
    """
    def read(table: str, **split) -> DataFrame:
        return spark.read.jdbc(source.url, table, properties=dict(source.properties), **split)

    if source.split_on is None:
        return read(source.table)
    lowest, highest = read(f"(select min({source.split_on}) as lowest, max({source.split_on}) as highest from {source.table}) limits").first()
    if lowest is None or lowest == highest:
        return read(source.table)
    return read(source.table, column=source.split_on, lowerBound=int(lowest), upperBound=int(highest) + 1,
                numPartitions=min(source.partitions, int(highest) - int(lowest) + 1))


def locate(spark: SparkSession, sources: Sources | Mapping[str, str] | str, name: str) -> str | DatabaseTable:
    """Where the table bound to ``name`` lies: ``<name>.parquet`` or else the ``<name>/`` folder.

    If a run was stopped while it replaced the table's folder, this is where it
    had put the old content.
    """
    if isinstance(sources, str):
        sources = Sources.folder(sources)
    loc = sources[name]
    if isinstance(loc, DatabaseTable) or loc.startswith("table:") or storage.exists(spark, loc):
        return loc
    folder = loc.removesuffix(".parquet")
    if folder != loc and storage.exists(spark, folder):
        return folder
    return storage.moved_aside(spark, loc) or storage.moved_aside(spark, folder) or loc
