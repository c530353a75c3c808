"""Find phrases whose words keep closer company than chance would have it.

Phrase counts come from suffix trees of the whole corpus, which are built in
parts.  Every word begins a suffix; suffixes are cut to the longest phrase.
A first pass counts how many suffixes begin with each word, by a fixed number
of cells that words fall into.  Cells are then grouped so that the suffixes of
a group fit in a given memory, and each group's subtree is built by itself:
its leaves are distinct suffixes, and a phrase occurs as often as the leaves
under it say.  The words of a cell too large for one group are told apart by
the words that follow, and the totals of such parts are added up afterwards.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read, stored

#: What ends a piece of a text, and a byte that stands for it, which UTF-8 never has.
BREAKS, BREAK = b".,;:!?\n\x0b\x0c\r", b"\xff"
PIECES = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
CELLS = 4096
#: Suffixes of a group at most, and those that a worker gathers before it passes them on.
GROUP, GATHERED = 1_000_000, 3_000_000
#: Language of documents without one.
UNDETERMINED = "und"


def tokens(text: str) -> list[bytes]:
    """The words of a text, A-Z in lower case, with ``BREAK`` after each piece."""
    return (text.encode().lower().translate(PIECES).replace(BREAK, b" \xff ") + b" \xff").split()


def numbering() -> defaultdict[bytes, int]:
    """Numbers words from 1 in the order in which they are first looked up; ``BREAK`` is 0."""
    numbers = defaultdict(count(1).__next__)
    numbers[BREAK] = 0
    return numbers


def checksums(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words))


def count_cells(docs: DataFrame) -> DataFrame:
    """Number of words ``n`` of ``docs`` (lang, text) for each ``lang`` and ``cell``."""
    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter()
                for text in texts:
                    words.update(tokens(text))
                del words[BREAK]
                cells = np.bincount(checksums(list(words)) % CELLS, list(words.values()), CELLS).astype(np.int64)
                yield pd.DataFrame({"lang": lang, "cell": np.flatnonzero(cells), "n": cells[cells > 0]})

    return docs.mapInPandas(tally, "lang string, cell int, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))


def group_cells(sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """First group of each cell and how many groups it has.

    Cells share groups of up to ``most`` suffixes, largest first; a larger cell
    gets as many groups of its own as it needs.
    """
    first, groups = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // most))
    used = filled = 0
    for c in np.argsort(-sizes, kind="stable"):
        if groups[c] > 1 or filled + sizes[c] > most:
            used, filled = used + (filled > 0), 0
        first[c] = used
        if groups[c] > 1:
            used += int(groups[c])
        else:
            filled += int(sizes[c])
    return first, groups


def suffixes(numbers: np.ndarray, longest: int) -> np.ndarray:
    """What begins at each word, a row of ``longest`` numbers, with 0 after the end of its piece."""
    padded = np.concatenate([numbers, np.zeros(longest, numbers.dtype)])
    out = np.stack([padded[k:k + len(numbers)] for k in range(longest)], axis=1)
    for k in range(1, longest):
        out[out[:, k - 1] == 0, k] = 0
    return out[out[:, 0] > 0]


def merge_equal(rows: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` of numbers below ``size``, with the sums of their ``counts``."""
    key = rows[:, 0].astype(np.int64)
    for column in rows.T[1:]:
        if len(key) and int(key.max()) >= 2 ** 62 // size:
            key = np.unique(key, return_inverse=True)[1]
        key = key * size + column
    order = np.argsort(key)
    key = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
    return rows[order[starts]], np.add.reduceat(counts[order], starts) if len(key) else counts


def gather_suffixes(docs: DataFrame, first: np.ndarray, groups: np.ndarray, longest: int) -> DataFrame:
    """Distinct suffixes of ``docs`` (lang, text) with their counts, in blocks for each ``part`` and ``lang``.

    A block has its words and, for each suffix, their numbers in that list.
    """
    def blocks(lang: str, found: list[np.ndarray], numbers: defaultdict[bytes, int]) -> pd.DataFrame:
        rows = suffixes(np.concatenate(found), longest)
        rows, counts = merge_equal(rows, np.ones(len(rows), np.int64), len(numbers))
        words, sums = np.array(list(numbers), object), checksums(list(numbers))
        own = sums[rows[:, 0]] % CELLS
        mixed = sums[rows] @ np.arange(1, 2 * longest, 2)
        part = first[own] + mixed % groups[own]
        order = np.argsort(part, kind="stable")
        rows, counts, part = rows[order], counts[order], part[order]
        pack, out = zstandard.ZstdCompressor(level=1).compress, []
        for start, stop in zip(borders := np.flatnonzero(np.diff(part, prepend=-1)), [*borders[1:], len(part)]):
            used, places = np.unique(rows[start:stop], return_inverse=True)
            out.append((part[start], lang, pack(b" ".join(words[used])), pack(places.astype("<u4").T.tobytes()), pack(counts[start:stop].tobytes())))
        return pd.DataFrame(out, columns=["part", "lang", "words", "suffixes", "counts"])

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[np.ndarray]] = defaultdict(list)
        numbers: dict[str, defaultdict[bytes, int]] = defaultdict(numbering)
        held: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                words = tokens(text)
                found[lang].append(np.fromiter(map(numbers[lang].__getitem__, words), np.uint32, len(words)))
                held[lang] += len(words)
                if held.total() >= GATHERED:
                    yield from (blocks(x, found[x], numbers[x]) for x in found)
                    for kept in (found, numbers, held):
                        kept.clear()
        yield from (blocks(x, found[x], numbers[x]) for x in found)

    return docs.mapInPandas(gather, "part long, lang string, words binary, suffixes binary, counts binary")


def read_blocks(blocks: pd.DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all ``blocks``, their suffixes as rows of numbers in that list, and the suffixes' counts."""
    unpack, numbers, rows = zstandard.ZstdDecompressor().decompress, numbering(), []
    for words, own in zip(blocks["words"], blocks["suffixes"]):
        known = unpack(words).split(b" ")
        places = np.frombuffer(unpack(own), "<u4").reshape(longest, -1).T
        rows.append(np.fromiter(map(numbers.__getitem__, known), np.uint32, len(known))[places])
    counts = np.concatenate([np.frombuffer(unpack(c), np.int64) for c in blocks["counts"]])
    return np.array(list(numbers), object), np.concatenate(rows), counts


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in its language, and the words of each language.

    The first result has ``lang``, ``phrase`` and ``f``, the second ``lang``
    and ``n``.  Phrases lie within a piece of a text (see ``BREAKS``); equal
    ones may overlap.  A NULL text has no words, and a NULL language is ``und``.
    """
    docs = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text").where(F.col("text").isNotNull())
    cells = stored(count_cells(docs), "word-cells")
    sizes = np.zeros(CELLS, np.int64)
    for r in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():  # CELLS rows at most
        sizes[r["cell"]] = r["n"]
    first, groups = group_cells(sizes, GROUP)

    def build(part: pd.DataFrame) -> pd.DataFrame:
        out = []
        for lang, blocks in part.groupby("lang"):
            words, nodes, totals = read_blocks(blocks, longest)
            spread = groups[checksums(list(words)) % CELLS] > 1
            # From the leaves up: a node's total is the sum of those under it.
            for depth in range(longest, 0, -1):
                nodes, totals = merge_equal(nodes[:, :depth], totals, len(words))
                # Totals above the leaves are parts of a sum yet if the first word's suffixes lie in several groups.
                kept = (nodes[:, depth - 1] > 0) & ((totals >= least) | (spread[nodes[:, 0]] & (depth < longest)))
                phrases = [b" ".join(p).decode() for p in words[nodes[kept]]]
                out.append(pd.DataFrame({"lang": lang, "phrase": phrases, "f": totals[kept]}))
        return pd.concat(out)

    found = gather_suffixes(docs, first, groups, longest).groupBy("part").applyInPandas(build, "lang string, phrase string, f long")
    return (found.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least),
            cells.groupBy("lang").agg(F.sum("n").alias("n")))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, within: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose parts meet most often for how often they occur.

    ``docs`` has ``lang`` and ``text``.  Candidates have 2 to ``longest`` words
    and occur ``a >= least`` times.  Cutting one in two gives parts that occur
    ``l`` and ``r`` times and the score ``1000000 * a * a / (l * r)``, rounded
    down; the cut with the lowest score counts, the first of equal ones.  A
    candidate is left out if a longer one that holds its words occurs at least
    ``within`` percent as often.  Equal scores are ranked by ``a``, then by the
    phrase's bytes.  Repeated rows count as often as they occur.
    """
    counts, totals = phrase_counts(docs, longest, least)
    counts = stored(counts, "phrase-counts").withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    candidates = counts.where(size > 1).withColumnRenamed("f", "a")

    def part(start: int, n: int):
        return F.array_join(F.slice("words", start, n), " ")

    spans = [(start, n) for n in range(2, longest) for start in range(1, longest - n + 2)]
    inner = [F.when((size > n) & (start + n - 1 <= size), part(start, n)) for start, n in spans]
    if inner:
        covering = (candidates.where(size > 2).select("lang", "a", F.explode(F.array(*inner)).alias("phrase"))
                    .where(F.col("phrase").isNotNull()).groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
        candidates = (candidates.join(covering, ["lang", "phrase"], "left")
                      .where(F.coalesce(100 * F.col("longer") < within * F.col("a"), F.lit(True))))
    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    exact = {x: f"cast({x} as decimal(15, 0))" for x in "alr"}
    score = F.expr("1000000 * {a} * {a} div ({l} * {r})".format(**exact))
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so its best are first sought in shares of them.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest collocations of each language, over all documents."""
    return collocations(read(spark, source_dir, "documents"))
