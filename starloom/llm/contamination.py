"""Find passages of test sets in training documents with a positional inverted index.

The index has a posting for every place where a document has a searched word.
Each task writes the postings of its own documents, sorted by word, so a search
for some words reads little else.  A phrase is found from its rarest words on:
the lists of the two rarest are shifted by the words' offsets in the phrase and
intersected, and only what is left asks for the postings of the other words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read, stored

#: What parts words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Stands for the document itself among its postings; no word is empty.
DOCUMENT = ""


def words(text: Column | str) -> Column:
    """The words of a text in order, A-Z in lower case; none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    # lower() also changes other letters, which only texts with other than ASCII characters have.
    plain = F.octet_length(text) == F.char_length(text)
    text = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(text, GAP), ""), F.array().cast("array<string>"))


def build_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store the postings of ``docs`` (doc_id, text) for the words in ``vocabulary`` (word).

    A posting has ``word``, the number ``row`` of its document and its ``place``
    there, from 1.  Every document also has a posting of the empty word at place
    0, with its ``doc_id`` and ``n_words``.  Documents that share an id or have
    none stay apart.
    """
    listed = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words("text").alias("words"))
    posted = listed.select("row", "doc_id", F.size("words").alias("n_words"),
                           F.posexplode(F.concat(F.array(F.lit(DOCUMENT)), "words")).alias("place", "word"))
    wanted = vocabulary.select("word").unionByName(docs.sparkSession.range(1).select(F.lit(DOCUMENT).alias("word")))
    itself = F.col("place") == 0
    return stored(posted.join(stored(wanted.distinct(), "searched-words"), "word", "left_semi").select(
        "word", "row", "place", F.when(itself, F.col("doc_id")).alias("doc_id"), F.when(itself, F.col("n_words")).alias("n_words"))
        .sortWithinPartitions("word", "row", "place"), "postings")


def find_phrases(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where each of ``phrases`` (phrase, a number, and words, an array) occurs: ``phrase``, ``row`` and ``start``.

    With ``slack`` it also finds near matches, whose words lie at most so many
    places from where the phrase has them, counted from its rarest word; the
    rarest is the first of those with the fewest postings.  ``start`` is where
    the phrase would begin.
    """
    postings = index.where(F.col("place") > 0).select("word", "row", "place")
    offsets = phrases.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("offset", "word"))
    known = postings.groupBy("word").agg(F.count("*").alias("n")).join(offsets, "word")
    ranked = stored(known.select(
        "*", F.row_number().over(Window.partitionBy("phrase").orderBy("n", "offset")).alias("rank"),
        F.count("*").over(Window.partitionBy("phrase")).alias("found")).where("found = size").drop("found", "n"), "ranked-words")
    shifts = F.explode(F.sequence(F.lit(-slack), F.lit(slack)))

    def shifted(rank: int) -> DataFrame:
        """Where phrases would begin by the postings of their words of a rank."""
        return postings.join(ranked.where(F.col("rank") == rank), "word").select(
            "phrase", "row", (F.col("place") - F.col("offset")).alias("start"), "size")

    rarest = shifted(1)
    second = shifted(2).withColumn("shift", shifts).select("phrase", "row", (F.col("start") + F.col("shift")).alias("start"))
    both = rarest.join(second.distinct() if slack else second, ["phrase", "row", "start"], "left_semi")
    left = stored(rarest.where("size = 1").unionByName(both), "phrase-candidates")
    others = ranked.where("rank > 2").select("phrase", "offset", "word")
    asked = left.where("size > 2").join(others, "phrase").withColumn("shift", shifts).select(
        "phrase", "row", "start", "size", "offset", "word", (F.col("start") + F.col("offset") + F.col("shift")).alias("place"))
    seen = asked.join(postings, ["row", "place", "word"]).groupBy("phrase", "row", "start", "size")
    whole = seen.agg(F.count_distinct("offset").alias("seen") if slack else F.count("*").alias("seen")).where("seen = size - 2")
    return left.where("size <= 2").select("phrase", "row", "start").unionByName(whole.select("phrase", "row", "start"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) also stands in ``items`` (item_id, text).

    Every ``window`` consecutive words of an item are searched, and an item of
    fewer words as a whole.  Returns ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence), ``n_items`` and ``items`` (the ids, as sorted
    strings, of the items found).  NULL texts have no words.  Items that share
    an id count once; what items without an id say is searched, but they are
    not listed.
    """
    listed = items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = stored(listed.select("item_id", "words", F.explode(starts).alias("at"))
                 .select("item_id", F.slice("words", F.col("at"), F.lit(window)).alias("words")).distinct(), "item-windows")
    phrases = stored(cut.select("words").distinct().withColumn("phrase", F.monotonically_increasing_id()), "phrases")
    index = build_index(docs, phrases.select(F.explode("words").alias("word")))
    found = find_phrases(index, phrases.select("phrase", "words"))
    found = stored(found, "phrase-occurrences")

    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = found.join(phrases.select("phrase", F.size("words").alias("size")), "phrase").select(
        "row", "start", (F.col("start") + F.col("size")).alias("end")).distinct()
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = spans.select("row", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    named = phrases.join(cut, "words").select("phrase", "item_id")
    sources = (found.select("row", "phrase").distinct().join(named, "phrase").groupBy("row")
               .agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    rows = index.where(F.col("word") == DOCUMENT).select("row", "doc_id", "n_words")
    return rows.join(hits, "row", "left").join(sources, "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.greatest(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with what it shares with the benchmark's items."""
    found = contamination(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
