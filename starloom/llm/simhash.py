"""Near-duplicate documents by SimHash and an index over fingerprint bytes.

A fingerprint has eight bytes.  If two fingerprints differ in at most three
bits, at least five of their bytes agree, so three agree within the first or
within the last four positions.  The index therefore posts each fingerprint
under the eight triples of positions that lie in one half.  Single bytes as
posting keys would be too common: their lists would grow with the square of
the corpus.  Pairs that meet in a list are tallied by the bytes they share,
those below the guaranteed number are dropped, and the rest is verified by
their exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read, stored
from starloom.llm.components import connected_components
from starloom.operators.lookup import join_lookup

SEED = 42
#: Fingerprints of one list that a task compares with as many others.
BLOCK = 2048
#: Postings that one task call receives, besides those of its last block.
CALL = 20_000
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words] if words else []
    hashes = (xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams)
    ones, n = np.zeros(64, np.int64), 0
    while (part := np.fromiter(islice(hashes, 50_000), ">u8")).size:
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        n += part.size
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def simhash(text: Column | str, shingle: int = 3) -> Column:
    """Fingerprint of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words split at ASCII white space.  A text with
    fewer words than ``shingle`` is one shingle.
    """
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(prints, "long")(text)


def linked(lists: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Fingerprints of the same list within ``max_bits``, as a forest: ``a`` and its tree's root ``b``."""
    lists = lists.sort_values(["list", "fp"])
    values, node = np.unique(lists["fp"].to_numpy(), return_inverse=True)
    key, bits = lists["list"].to_numpy(), lists["fp"].to_numpy().view(np.uint64)
    octets = np.ascontiguousarray(bits).view(np.uint8).reshape(-1, 8)
    root, left, step = np.arange(len(values)), np.arange(len(key)), 0
    while left.size:
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        # Few pairs of a list share enough bytes; only those have their bits counted.
        shared = (octets[left] == octets[left + step]).sum(axis=1)
        near = left[shared >= 8 - max_bits]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= max_bits]
        a, b = root[node[near]], root[node[near + step]]
        for x, y in zip(a[a != b], b[a != b]):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while (root != root[root]).any():
            root = root[root]
    other = root != np.arange(len(values))
    return pd.DataFrame({"a": values[other], "b": values[root[other]]})


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` (up to 3) of each other.

    ``prints`` holds distinct numbers in ``fp``.  Long lists are cut into blocks
    and every pair of blocks is compared in a call of its own; a call returns a
    spanning forest of what it links, never all pairs.
    """
    def byte(i: int) -> Column:
        return F.shiftrightunsigned("fp", 56 - 8 * i).bitwiseAND(255)

    keys = [sum((byte(i) * (1 << 8 * k) for k, i in enumerate(t)), F.lit(n << 24)) for n, t in enumerate(TRIPLES)]
    posted = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    counted = join_lookup(posted, "key", posted, F.count("*").alias("count")).where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    mine = F.pmod(F.xxhash64("fp"), blocks)
    units = stored(
        counted.select("fp", "key", mine.alias("mine"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
        .select("fp", F.xxhash64("key", F.least("mine", "other"), F.greatest("mine", "other")).alias("list")), "postings")
    calls = units.count() // CALL + 1
    return (units.groupBy(F.pmod("list", F.lit(calls)).alias("call"))
            .applyInPandas(lambda x: linked(x[["list", "fp"]], max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Documents link if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included.  NULL and empty texts have fingerprint 0 and link like any other.
    Copies share one fingerprint, so links are sought between distinct ones.
    """
    rows = stored(docs.select("doc_id", simhash("text", shingle).alias("fp")), "fingerprints")
    prints = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(prints.select("fp"), max_bits))
    groups = prints.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    groups = stored(groups, "groups")
    named = stored(join_lookup(groups, "root", groups, F.min("first").alias("component_id")).select("fp", "component_id"), "components")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, source_dir, "documents"))
