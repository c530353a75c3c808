"""Placeholder dimension rows for business keys that facts name but the source lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key


def complete_key(key: str) -> Column:
    """The surrogate key of a dimension that holds every key; rows without a business key share one."""
    return F.when(F.col(key).isNotNull(), surrogate_key(key)).otherwise(F.md5(F.lit("")))


def missing_keys(facts: DataFrame, key: str, source: DataFrame) -> DataFrame:
    """Each value of ``key`` that ``source`` lacks, NULL included, as business_key, surrogate_key and its number of facts.

    Facts are counted per key before they meet the source, so a key that
    carries much of the facts is one row by then.
    """
    return (facts.groupBy(key).agg(F.count(F.lit(1)).alias("facts")).join(source.select(key), key, "left_anti")
            .select(F.col(key).alias("business_key"), complete_key(key).alias("surrogate_key"), "facts"))


def with_placeholders(dimension: DataFrame, missing: DataFrame, business_key: str, surrogate: str) -> DataFrame:
    """``dimension`` and one row per missing key whose other columns are NULL.

    A real row has the same surrogate key, so it can take the placeholder's
    place later without a change to the facts.
    """
    rows = missing.select(F.col("business_key").alias(business_key), F.col("surrogate_key").alias(surrogate))
    return dimension.unionByName(rows, allowMissingColumns=True)
