"""Allow or block pages by lists of hosts and paths.

A page matches a rule if its host is the rule's or lies below it and its path
begins with the rule's path.  Each url is expanded into the host suffixes and
path prefixes that a rule could name; these meet the rules in an equi-join on
a short prefix of their digests, and full digests confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read

#: Hexadecimal digits of a digest that the join compares.
SHORT = 8
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash; A-Z lower-cased."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), capitals, capitals.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", digits: int = SHORT) -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url) by ``rules`` (host, path, verdict).

    Returns page_id, host, path, rule and verdict.  The longest matching rule
    wins, then the longer host; of rules for the same host and path, ``block``
    wins.  Pages without a matching rule have a NULL rule and the ``default``.
    Repeated pages give repeated rows.  The join compares the first ``digits``
    hexadecimal digits of the digests.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null")
    sizes = rules.agg(F.collect_set(F.length("host")).alias("hosts"), F.collect_set(F.length("path")).alias("paths"),
                      F.collect_set(F.when(~F.col("path").endswith("/"), F.length("path"))).alias("inside")).first()

    def lengths(values: list[int]) -> Column:
        return F.array(*map(F.lit, sorted(values))).cast("array<int>")

    host, path = F.col("host"), F.col("path")
    suffixes = F.transform(
        F.filter(lengths(sizes["hosts"]), lambda n: (n == F.length(host)) | (F.substr(host, F.length(host) - n, F.lit(1)) == ".")
                 & (n < F.length(host))),
        lambda n: F.right(host, n))
    prefixes = F.transform(
        F.filter(lengths(sizes["paths"]), lambda n: (n <= F.length(path)) & (
            (n == 0) | (F.substr(path, n, F.lit(1)) == "/") | F.array_contains(lengths(sizes["inside"]), n))),
        lambda n: F.left(path, n))
    named = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, F.lit(" "), p))))
    split = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # The first, empty expression matches no rule; it keeps and counts every page.
    asked = split.select("*", F.explode(F.concat(F.array(F.lit("")), named)).alias("expression")).withColumn(
        "digest", F.sha2("expression", 256))
    listed = rules.select(
        F.sha2(F.concat("host", F.lit(" "), "path"), 256).alias("listed"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.col("verdict").alias("verdict"), F.concat("host", "path").alias("rule")).alias("match"))
    short = F.when(F.col("expression") != "", F.left("digest", F.lit(digits)))
    met = asked.join(listed, short == F.left("listed", F.lit(digits)), "left")
    # Different expressions may share a short digest; only the full one confirms a rule.
    confirmed = F.when(F.col("digest") == F.col("listed"), F.col("match"))
    best = met.groupBy("page_id", "url", "host", "path").agg(
        F.max(confirmed).alias("best"), F.sum((F.col("expression") == "").cast("int")).alias("copies"))
    return best.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
                       F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict for every page by the rules above."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(read(spark, source_dir, "pages"), rules)
