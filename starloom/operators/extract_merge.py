"""Merge a full extract without change times into a versioned history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.scd import OPEN_END


def split_conflicting(extract: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """One row for each key whose rows are all identical, and the other keys with their number of different rows."""
    rest = [c for c in extract.columns if c != key]
    keys = extract.where(F.col(key).isNotNull()).distinct().groupBy(key).agg(
        F.count("*").alias("different_rows"), F.max(F.struct(*rest)).alias("row"))
    return (keys.where("different_rows = 1").select(key, "row.*"),
            keys.where("different_rows > 1").select(key, "different_rows"))


def extract_changes(extract: DataFrame, versions: DataFrame, key: str, details: list[str], day: dt.date,
                       first_day: str) -> DataFrame:
    """New versions for keys whose ``details`` changed or that have none, and the versions that they end.

    ``extract`` has one row a key; ``versions`` has the key, the details,
    valid_from, valid_to and is_current.  A version starts on ``day``, but
    never before the one that it ends; a key's first starts on its
    ``first_day``, if that is known.  Keys missing from the extract don't change.
    """
    current = versions.where("is_current").select(F.col(key).alias("known"), F.struct(*details, "valid_from").alias("old"))
    same = F.lit(True)
    for c in details:
        same &= F.col(c).eqNullSafe(F.col(f"old.{c}"))
    unknown, forever = F.col("known").isNull(), F.lit(OPEN_END).cast("date")
    start = F.when(unknown, F.coalesce(first_day, F.lit(day))).otherwise(F.greatest(F.lit(day), "old.valid_from"))
    changed = extract.join(current, F.col(key) == F.col("known"), "left").where(unknown | ~same).withColumn("start", start)
    new = F.struct(*details, F.col("start").alias("valid_from"), forever.alias("valid_to"), F.lit(True).alias("is_current"))
    ended = F.struct(*[F.col(f"old.{c}").alias(c) for c in [*details, "valid_from"]], F.col("start").alias("valid_to"),
                     F.lit(False).alias("is_current"))
    return changed.select(key, F.inline(F.when(unknown, F.array(new)).otherwise(F.array(new, ended))))


def apply_changes(versions: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """All versions after the changes that ``extract_changes`` found."""
    ended = changes.where("not is_current").select(key, F.lit(True).alias("is_current"))
    return versions.join(ended, [key, "is_current"], "left_anti").select(*changes.columns).unionByName(changes)
