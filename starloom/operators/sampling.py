"""Weighted sampling with replacement, exactly k draws, reproducible from a seed.

Each row owns an interval of the weight line ``[0, W)`` as long as its
integer weight; intervals follow the key order.  The line is cut into k equal
strata and each stratum holds one draw at a seeded pseudo-random point, so a
row with weight w receives k * w / W draws up to a fraction of one.  This is
a stratified sample with replacement: every row keeps its exact probability
while the counts stay much closer to their expectation than independent
draws would.  Draw numbers are assigned to strata by a seeded permutation.

Everything is value-based (hashes of the seed and the draw number, prefix
sums over key ranges), so the same seed and input give the same draws on any
partitioning.  The running sum of weights is computed per key range and then
offset by a small table of range totals.  The ranges' limits come from a sample
of the keys, so each holds about as many keys as the next, however far apart
keys lie.  Draws meet intervals through an equi-join on a bucket of the line,
so every draw compares with a few intervals only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources import storage

_TWO53 = float(1 << 53)


def _coprime_step(k: int, seed: int) -> int:
    a = (seed * 2654435761 + 40503) % k if k > 1 else 1
    a = max(a, 1)
    while math.gcd(a, k) != 1:
        a += 1
    return a


def in_ranges(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``rng``, the number of the range of ``key`` that they fall in, in key order.

    Spark samples the keys for the limits, and adaptive execution merges small
    ranges.  The rows are stored, so that every later step sees the same limits.
    """
    path = f"{storage.new_run_folder(rows.sparkSession, 'key-ranges')}/rows"
    rows.repartitionByRange(key).withColumn("rng", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def weighted_sample(spark: SparkSession, df: DataFrame, key: str, weight: Column | str, k: int,
                    seed: int = 42) -> DataFrame:
    """Exactly ``k`` rows ``(draw, key)`` drawn with replacement in proportion to ``weight``.

    Rows whose weight is NULL or below 1 are never drawn.  Keys must be
    integers; a repeated key is drawn as often as its rows' weights say together.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    rows = df.select(F.col(key).alias("k"), F.floor(w).cast("long").alias("w")).where((F.col("w") >= 1) & F.col("k").isNotNull())
    rows = in_ranges(rows.groupBy("k").agg(F.sum("w").alias("w")), "k")
    ranges = rows.groupBy("rng").agg(F.sum("w").alias("tot"), F.count(F.lit(1)).alias("n"))
    stats = ranges.agg(F.sum("n").alias("n"), F.sum("tot").alias("W")).first()
    total, n_rows = int(stats["W"] or 0), int(stats["n"] or 0)
    if total == 0 or k <= 0:
        return spark.createDataFrame([], f"draw int, {key} bigint")
    within = Window.partitionBy("rng").orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("off", F.coalesce(F.sum("w").over(within), F.lit(0)))
    # One row per range, and so per task of the shuffle that made them.
    before = Window.orderBy("rng").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("base", F.coalesce(F.sum("tot").over(before), F.lit(0)))
    bucket = max(1, total // max(n_rows, 1))

    intervals = rows.join(ranges.select("rng", "base"), "rng").select(
        "k", (F.col("base") + F.col("off")).alias("start"), "w")
    first_b = F.floor(F.col("start") / bucket).cast("long")
    last_b = F.floor((F.col("start") + F.col("w") - 1) / bucket).cast("long")
    intervals = intervals.withColumn("b", F.explode(F.sequence(first_b, last_b)))

    step = _coprime_step(k, seed)
    offset = (seed * 97 + 13) % k
    draws = spark.range(k).select(F.col("id").alias("stratum"))
    r = (F.pmod(F.xxhash64(F.lit(seed), F.col("stratum")), F.lit(1 << 53)).cast("double") / _TWO53)
    pos = F.floor(((F.col("stratum").cast("double") + r) / F.lit(float(k))) * F.lit(float(total))).cast("long")
    draws = draws.select(
        ((F.col("stratum") * F.lit(step) + F.lit(offset)) % F.lit(k)).cast("int").alias("draw"),
        F.least(F.greatest(pos, F.lit(0)), F.lit(total - 1)).alias("u"))
    draws = draws.withColumn("b", F.floor(F.col("u") / bucket).cast("long"))
    hit = draws.join(intervals, "b").where((F.col("start") <= F.col("u")) & (F.col("u") < F.col("start") + F.col("w")))
    return hit.select("draw", F.col("k").alias(key))
