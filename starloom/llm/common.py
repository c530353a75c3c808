"""Small helpers that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.storage import new_run_folder

#: A word is a run of anything but a space, tab or line break (ASCII 9 to 13).
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def stored(df: DataFrame, purpose: str, **options: int | str) -> DataFrame:
    """``df`` written to the session's shared working folder, with Parquet's ``options``, and read back.

    Cuts the lineage, so later steps neither repeat the work nor depend on the
    executors that did it.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, purpose)}/data"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def word_count(text: Column | str) -> Column:
    """Number of words in a text; 0 for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """A repeatable draw from [0, 1) that depends only on the given values."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def sample_rate(bound: int, rows: int) -> float:
    """Share of ``rows`` to keep so that about ``bound`` remain."""
    return 1.0 if rows <= bound else bound / rows
