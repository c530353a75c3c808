"""Pack documents into fixed-size sequences by conflict-constrained best fit.

Each bin keeps a bitmap of the sources and one of the duplicate clusters that
it holds.  Bins are ordered by the room that they have left.  A piece goes to
the tightest bin that has room for it and shares no bit with it: the search
starts at the first bin with enough room and moves on to the next larger one
until the bitmaps agree.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import WORD, read, stored, word_count
from starloom.llm.simhash import near_duplicates

#: Words in a sequence.
CAPACITY = 2048
#: Pieces that one task call packs.
GROUP = 4096


def best_fit(sizes: list[int], conflicts: list[tuple[int, int]], capacity: int) -> list[int]:
    """Bin number of each piece; ``conflicts`` has the source bit and the cluster bit of each."""
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    rooms: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[tuple[int, int]] = []
    placed = [0] * len(sizes)
    for i in order:
        source, cluster = conflicts[i]
        for at in range(bisect_left(rooms, (sizes[i], -1)), len(rooms)):
            room, number = rooms[at]
            sources, clusters = held[number]
            if not (sources & source or clusters & cluster):
                del rooms[at]
                held[number] = (sources | source, clusters | cluster)
                break
        else:
            room, number = capacity, len(held)
            held.append((source, cluster))
        placed[i] = number
        if room > sizes[i]:
            insort(rooms, (room - sizes[i], number))
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Bins for every row of ``pieces`` (doc_id, source, cluster, size).

    Returns one row for each part of a document: ``bin_id``, ``doc_id``,
    ``start`` and ``size`` in words.  A document longer than ``capacity`` fills
    bins of its own, and its rest is packed like any other piece.  A bin never
    holds two pieces of one cluster.  It holds as many pieces of a source as
    matches the source's share of all pieces, at least one: a source has that
    many bits, and its documents are dealt to them.  Pieces without words take
    no room.  Groups of about ``GROUP`` pieces are packed independently.  Rows
    that repeat a ``doc_id``, or have none, are packed as documents of their own.
    """
    pieces = pieces.select("doc_id", "source", F.col("cluster").cast("string"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    # ``row`` and ``copy`` together tell all rows apart, and are the same however the rows are dealt.
    same = Window.partitionBy("row").orderBy(*pieces.columns)
    pieces = stored(pieces.withColumn("row", F.xxhash64(*pieces.columns)).withColumn("copy", F.row_number().over(same)), "pieces")
    whole = F.floor(F.col("size") / capacity)
    rest = pieces.where((F.col("size") % capacity > 0) | (F.col("size") == 0)).select(
        F.col("doc_id").cast("string"), "source", "cluster", "row", "copy",
        (whole * capacity).alias("start"), (F.col("size") % capacity).alias("size"))
    full = pieces.where(F.col("size") >= capacity).select(
        "doc_id", "row", "copy", F.explode(F.sequence(F.lit(0).cast("long"), whole - 1)).alias("n")).select(
        F.concat_ws("-", F.lit("full"), "row", "copy", "n").alias("bin_id"), "doc_id",
        (F.col("n") * capacity).alias("start"), F.lit(capacity).cast("long").alias("size"))
    groups = pieces.count() // GROUP + 1

    def one_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "row", "copy"], ascending=[False, True, True], ignore_index=True)
        per_bin = max(1.0, len(rows) * capacity / max(1, rows["size"].sum()))
        sources = rows["source"].fillna("").astype(str)
        share = sources.value_counts() / len(rows)
        slots = {s: max(1, round(x * per_bin)) for s, x in share.items()}
        first = dict(zip(slots, [0, *pd.Series(slots.values()).cumsum()]))
        clusters = Counter(rows["cluster"].dropna())
        shared = {c: 1 << i for i, c in enumerate(c for c, n in clusters.items() if n > 1)}
        seen: Counter = Counter()
        conflicts = []
        for source, cluster in zip(sources, rows["cluster"]):
            conflicts.append((1 << first[source] + seen[source] % slots[source], shared.get(cluster, 0)))
            seen[source] += 1
        bins = best_fit(rows["size"].tolist(), conflicts, capacity)
        return pd.DataFrame({"bin_id": [f"{rows['call'][0]}-{b}" for b in bins], "doc_id": rows["doc_id"],
                             "start": rows["start"], "size": rows["size"]})

    mixed = rest.withColumn("call", F.pmod(F.xxhash64("row", "copy"), F.lit(groups)))
    # Ids travel as text: pandas would turn whole numbers beside a NULL into floats.
    packed = mixed.groupBy("call").applyInPandas(one_group, "bin_id string, doc_id string, start long, size long")
    return full.unionByName(packed.withColumn("doc_id", F.col("doc_id").cast("long")))


def copies_cluster(text: str) -> F.Column:
    """Number that documents with the same words, whatever their case and spacing, share."""
    return F.xxhash64(F.lower(F.array_join(F.regexp_extract_all(text, F.lit(f"({WORD})")), " ")))


def near_clusters(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, source, text) as pieces to pack; near duplicates, whatever their case, share a cluster."""
    piece = F.struct("doc_id", "source", word_count("text").alias("size"))
    found = near_duplicates(docs.select(piece.alias("doc_id"), F.lower("text").alias("text")))
    return found.select("doc_id.*", F.xxhash64("component_id").alias("cluster"))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences for all documents; copies and near copies never share one."""
    return pack(near_clusters(read(spark, source_dir, "documents")))
