"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which
is stored before the next stage reads it.  All but the last return the columns
of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm import language_id, mixing, packing, simhash, toxicity
from starloom.llm.common import read, stored, word_count


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.fit(docs, read(spark, source_dir, "labels"))
    return docs.where(toxicity.toxicity(model, "text")["toxic"] < 0.5)


def keep_identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that could be told with a probability of at least one half."""
    model = language_id.fit(docs, language_id.default_pieces())
    return docs.where(language_id.identify(model, "text")["score"] >= 0.5)


def own_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, or one without an id if none has any.

    Only texts decide what is a duplicate, so unrelated documents stay even if
    they share an id or have none.
    """
    row = own_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"), F.col(row).alias("row"))
    kept = simhash.near_duplicates(rows.select(key.alias("doc_id"), "text")).where("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id.row").alias(row)), row, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document as often as the mix takes it.

    Rows that share id, source and text are alike to the mix and share their copies.
    """
    key, copies, row, rows = (own_name(docs, x) for x in ("key", "copies", "row", "rows"))
    size = word_count("text").alias("size")
    docs_by_key = docs.withColumn(key, F.struct("doc_id", "source", size, F.xxhash64("text").alias("text")))
    mixed = mixing.mix(docs_by_key.select(F.col(key).alias("doc_id"), "source", F.col(key)["size"].alias("size")))
    total = mixed.groupBy(F.col("doc_id").alias(key)).agg(F.sum("copies").alias(copies)).where(F.col(copies) > 0)
    same = Window.partitionBy(key)
    own = F.floor((F.col(copies) + F.col(rows) - F.col(row)) / F.col(rows)).cast("int")
    return (docs_by_key.join(total, key)
            .withColumn(row, F.row_number().over(same.orderBy(key))).withColumn(rows, F.count("*").over(same))
            .withColumn(copies, F.explode(F.array_repeat(F.lit(1), own))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The sequence, and the place in its document, of every piece."""
    return packing.pack(docs.select("doc_id", "source", packing.copies_cluster("text").alias("cluster"), word_count("text").alias("size")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
