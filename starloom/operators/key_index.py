"""An index of which keys each part of a stored table may hold.

Finding the few parts that hold some keys would otherwise read the key column
of the whole table.  The index is a Bloom filter for every part, stored as
64-bit words: each key sets ``HASHES`` bits in one word, and a part has enough
words for about ``BITS_PER_KEY`` bits a key.  Words are put together by a plain
hash aggregation, so building an index neither sorts nor repeats the keys.  A
filter never misses a key that is there, and takes one for present that is not
in about one case in fifty (more often in a part of far more than its share).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of a slice, the unit in which filters grow, and of a word.
SLICE, WORD = 32_768, 64
BITS_PER_KEY, HASHES = 16, 2
#: Of more keys than this, some pass nearly every part's filter by chance, so the index tells nothing.
TELLING = 200


def slices_for(keys: int) -> int:
    """Slices for so many keys, as a power of two so that parts of like size share probes."""
    return 1 << max(0, -(-keys * BITS_PER_KEY // SLICE) - 1).bit_length()


def _word(key: Column, slices: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(0), key), slices * (SLICE // WORD))


def _mask(key: Column) -> Column:
    """The bits that a key sets in its word."""
    one, mask = F.lit(1).cast("long"), F.lit(0).cast("long")
    for i in range(HASHES):
        place = F.pmod(F.xxhash64(F.lit(i + 1), key), F.lit(WORD)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, place))
    return mask


def write_key_index(rows: DataFrame, path: str, slices: int, prefix: str = "") -> dict[str, list[int]]:
    """Store the index of ``rows`` (part, key) at ``path``; returns smallest key, largest key and slices by part.

    NULL keys are left out, since nothing equals them.  ``prefix`` is put before
    the names of the parts, which are best kept short in ``rows``.
    """
    keys = rows.where(F.col("key").isNotNull())
    (keys.groupBy("part", _word(F.col("key"), F.lit(slices)).alias("word")).agg(F.bit_or(_mask(F.col("key"))).alias("bits"))
     .select(F.concat(F.lit(prefix), "part").alias("part"), F.lit(slices).alias("slices"), "word", "bits").write.parquet(path))
    bounds = keys.groupBy("part").agg(F.min("key").alias("lo"), F.max("key").alias("hi")).collect()
    return {prefix + r["part"]: [r["lo"], r["hi"], slices] for r in bounds}


def read_key_index(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.schema("part string, slices int, word long, bits long").parquet(*paths)


def parts_with_keys(keys: DataFrame, index: DataFrame, bounds: dict[str, list[int]]) -> list[str]:
    """The parts among ``bounds`` that may hold any of ``keys`` (key), by the stored ``index``."""
    if not bounds:
        return []
    key, sizes = F.col("key"), sorted({b[2] for b in bounds.values()})
    probes = (keys.where(key.between(min(b[0] for b in bounds.values()), max(b[1] for b in bounds.values())))
              .select("key", _mask(key).alias("mask"), F.explode(F.array(*map(F.lit, sizes))).alias("slices"))
              .withColumn("word", _word(key, F.col("slices"))))
    limits = F.create_map(*[x for part, b in bounds.items() for x in (F.lit(part), F.array(*[F.lit(v).cast("long") for v in b[:2]]))])
    found = index.where(F.col("part").isin(*bounds)).join(probes, ["slices", "word"])
    found = found.where((F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
                        & key.between(limits[F.col("part")][0], limits[F.col("part")][1]))
    return [r["part"] for r in found.select("part").distinct().collect()]
