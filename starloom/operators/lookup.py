"""Swapping business keys for surrogate keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyLookup:
    """Replace ``fact_col`` by ``out_col`` looked up as ``dim_bk -> dim_sk`` in ``dim``.

    When the dimension's surrogate key is a function of its business key
    (``derive``), only the business keys are looked up and the key is
    computed for the rows that match.
    """

    fact_col: str
    dim: DataFrame
    dim_bk: str
    dim_sk: str
    out_col: str
    derive: Callable[[Column], Column] | None = None


def join_lookup(rows: DataFrame, key: str, lookup: DataFrame, *values: Column) -> DataFrame:
    """``rows`` with the aggregated ``values`` of the ``lookup`` rows that share their ``key``, else NULL.

    The lookup is reduced to one row per key first, so it never multiplies a
    row, and Spark leaves the join out when no value is used.  That aggregation
    would leave its rows already placed for a join on the key alone, and
    adaptive execution only splits a hot key if both sides are shuffled for the
    join itself.  So the join also compares a number derived from the key.
    """
    found = lookup.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).agg(*values)
    found = found.withColumn("__spread", F.pmod(F.hash("__key"), F.lit(1024)))
    same = (F.col(key) == F.col("__key")) & (F.pmod(F.hash(key), F.lit(1024)) == F.col("__spread"))
    return rows.join(found, same, "left").drop("__key", "__spread")


def lookup_surrogate_keys(fact: DataFrame, lookups: list[KeyLookup]) -> DataFrame:
    """One left equi-join per dimension; orphans stay with a NULL key.

    The surrogate keys here are functions of the business key, so there is one
    per key.  Spark chooses broadcast or sort-merge from the dimension's
    measured size, adaptive execution splits a business key that carries a
    large share of the fact, and a lookup whose key is not used costs nothing.
    """
    for lk in lookups:
        dim = lk.dim.select(F.col(lk.dim_bk).alias(lk.fact_col), F.col(lk.dim_sk).alias("__sk"))
        if lk.derive is None:
            fact = join_lookup(fact, lk.fact_col, dim, F.max("__sk").alias(lk.out_col))
        else:
            fact = join_lookup(fact, lk.fact_col, dim, F.lit(True).alias("__found")).withColumn(
                lk.out_col, F.when(F.col("__found"), lk.derive(F.col(lk.fact_col)))).drop("__found")
    return fact
