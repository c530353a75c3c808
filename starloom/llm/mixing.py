"""Mix sources to target weights by pivotal dependent rounding.

A source's documents are all taken the same fractional number of times, so
that their words add up to the source's target.  The fractions become whole
copies in pairs: words move at random from one document of a pair to the other
until one of the two is whole, which keeps both the expected copies of each
document and the words of the pair.  Groups of documents are settled side by
side; each leaves one fraction, and those are settled in turn, level by level,
until one document per source remains to be rounded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read, stored, uniform, word_count

#: No source gives more than this many times its own size.
MOST = 3
#: Documents that are settled one after the other.
GROUP = 256


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``place`` and ``target`` words to the rows of ``sources`` (source, source_size).

    Sources weigh 1, 2, 3, 1, ... in the order of their names by code point,
    NULL last, and share the sum of all sizes.  No target exceeds ``MOST``
    times its source; the others share the excess by weight.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy((F.col("source_size") / F.col("weight")), "place")
    until, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    room = MOST * F.col("source_size")
    placed = sources.withColumn("place", F.row_number().over(name)).withColumn("weight", (F.col("place") - 1) % 3 + 1)
    # In the order of room by weight, the sources that are held at their limit come first.
    shared = placed.withColumn("per_weight", (F.sum("source_size").over(everything)
                                              - F.coalesce(F.sum(room).over(until), F.lit(0)))
                               / F.sum("weight").over(onward))
    full = room <= F.col("per_weight") * F.col("weight")
    level = F.min(F.when(~full, F.struct(F.col("source_size") / F.col("weight"), "place", "per_weight"))).over(everything)
    return (shared.withColumn("level", level["per_weight"])
            .select(*sources.columns, "place",
                    F.when(full, room).otherwise(F.col("level") * F.col("weight")).cast("double").alias("target")))


def settle(units: Column) -> Column:
    """Settle an array of (size, doc_id, chance) pair by pair.

    Returns ``settled``, an array of (size, doc_id, extra) with an ``extra`` of
    0 or 1, and ``open``, the unit that is left.
    """
    def step(state: Column, unit: Column) -> Column:
        held = state["open"]
        give, take = held["chance"] * held["size"], (1 - held["chance"]) * held["size"]
        has, lacks = unit["chance"] * unit["size"], (1 - unit["chance"]) * unit["size"]
        up, down = F.least(take, has), F.least(give, lacks)
        rises = uniform(held["doc_id"], unit["doc_id"], seed=7) * (up + down) < down
        held_whole = F.when(rises, take <= has).otherwise(give <= lacks)
        moved = F.when(rises, up).otherwise(-down)
        rest = F.when(held_whole, unit["chance"] - moved / unit["size"]).otherwise(held["chance"] + moved / held["size"])
        left, whole = F.when(held_whole, unit).otherwise(held), F.when(held_whole, held).otherwise(unit)
        return F.struct(
            F.struct(left["size"].alias("size"), left["doc_id"].alias("doc_id"),
                     F.least(F.greatest(rest, F.lit(0.0)), F.lit(1.0)).alias("chance")).alias("open"),
            F.concat(state["settled"], F.array(F.struct(
                whole["size"].alias("size"), whole["doc_id"].alias("doc_id"),
                (held_whole == rises).cast("int").alias("extra")))).alias("settled"))

    none = F.filter(F.transform(units, lambda u: F.struct(u["size"].alias("size"), u["doc_id"].alias("doc_id"),
                                                          F.lit(0).alias("extra"))), lambda u: F.lit(False))
    start = F.struct(units[0].alias("open"), none.alias("settled"))
    return F.aggregate(F.slice(units, 2, F.size(units)), start, step)


def mix(sizes: DataFrame) -> DataFrame:
    """Whole copies of every row of ``sizes`` (doc_id, source, size).

    Returns doc_id, size, source_size, target and copies.  Rows without words
    and sources without words have no copies to give and get 0.  Repeated rows
    are mixed one by one; the same rows always give the same result.
    """
    # Rows alike are counted before they are told apart by number, so those without an id spread over all groups.
    alike = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    sizes = stored(alike.select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("number"))
                   .select(F.struct("doc_id", "number").alias("doc_id"), "source", "size"), "sizes")
    sources = stored(source_targets(sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("rows"))), "targets")
    share = F.col("target") / F.col("source_size")
    rows = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "place", "doc_id", "size", "rows", F.when(F.col("size") > 0, share - F.floor(share)).alias("chance"))
    units = rows.where("chance > 0").select(
        "place", "size", "doc_id", "chance",
        F.pmod(F.xxhash64("doc_id", F.lit(3)), F.ceil(F.col("rows") / GROUP)).alias("part"))
    done = [rows.where("chance is null or chance <= 0").select("place", "size", "doc_id", F.lit(0).alias("extra"))]
    parts = -(-(sources.agg(F.max("rows")).first()[0] or 1) // GROUP)
    while True:
        # Large documents first, so that a small one is likely to be left.
        group = F.transform(F.sort_array(F.collect_list(F.struct((-F.col("size")).alias("order"), "doc_id", "size", "chance"))),
                            lambda u: F.struct(u["size"].alias("size"), u["doc_id"].alias("doc_id"), u["chance"].alias("chance")))
        level = stored(units.groupBy("place", "part").agg(group.alias("units"))
                       .select("place", "part", settle(F.col("units")).alias("state")), "settled")
        done.append(level.select("place", F.inline("state.settled")))
        units = level.select("place", "state.open.*", F.floor(F.col("part") / GROUP).alias("part"))
        if parts == 1:
            break
        parts = -(-parts // GROUP)
    done.append(units.select("place", "size", "doc_id", (uniform("doc_id", seed=11) < F.col("chance")).cast("int").alias("extra")))
    return reduce(DataFrame.unionByName, done).join(sources, "place").select(
        "doc_id.doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, F.floor(share) + F.col("extra")).otherwise(0).cast("long").alias("copies"))


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document, repeats counted."""
    docs = read(spark, source_dir, "documents")
    return mix(docs.select("doc_id", "source", word_count("text").alias("size"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
