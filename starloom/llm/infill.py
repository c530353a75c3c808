"""Rearrange documents so that a model learns to fill in their middle.

A text is cut at two places between its units (lines, by default) into prefix,
middle and suffix, which are written with markers in another order.  Cuts are
found on eight bytes at a time: the UTF-8 of a whole batch is viewed as 64-bit
words, the bytes that end a unit are marked by arithmetic on each word, a
running count of marks finds the word that holds a wanted unit's end, and only
that word is looked into.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read

#: Markers before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
ONES, HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
LOW = ~HIGH
#: Bytes of text that are looked at together.
CALL_BYTES = 16 << 20


def equal_bytes(words: np.ndarray, byte: int) -> np.ndarray:
    """The highest bit of every byte that equals ``byte``, all other bits 0."""
    differ = words ^ (ONES * np.uint64(byte))
    return ~(((differ & LOW) + LOW) | differ | LOW)


def inner_bytes(words: np.ndarray) -> np.ndarray:
    """The highest bit of every byte that continues a character."""
    return words & ~(words << np.uint64(1)) & HIGH


class Marks:
    """Marked bytes of a text, to be counted up to a place or found by their number."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def count(self, places: np.ndarray) -> np.ndarray:
        """Marks before each place."""
        word, inside = places >> 3, (places & 7).astype(np.uint64)
        below = (np.uint64(1) << (inside * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Place of each mark, given its number from 1."""
        word = np.searchsorted(self.before, numbers) - 1
        left, marks = numbers - self.before[word], self.marks[word]
        for _ in range(7):
            marks = np.where(left > 1, marks & (marks - np.uint64(1)), marks)
            left = left - 1
        return 8 * word + (np.bitwise_count((marks & -marks) - np.uint64(1)) >> 3)


def cut(texts: list[str], draws: np.ndarray, end: str = "\n") -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """Texts as UTF-8, their numbers of units, two byte places each to cut at, and the characters before the first and between both.

    A unit ends after the character ``end`` (ASCII) or with the text.  ``draws``
    has two numbers for each text; a text of ``n`` units is cut after as many
    units as they leave when divided by ``n + 1``, the smaller first.
    """
    parts = [t.encode() for t in texts]
    stops = np.cumsum([len(p) for p in parts], dtype=np.int64)
    starts = np.concatenate([[0], stops[:-1]])
    data = np.frombuffer(b"".join(parts).ljust((int(stops[-1]) // 8 + 1) * 8, b"\0"), "<u8")
    ends, inner = Marks(equal_bytes(data, ord(end))), Marks(inner_bytes(data))
    before = ends.count(starts)
    ended = ends.count(stops) - before
    units = ended + [not p.endswith(end.encode()) if p else False for p in parts]
    after = np.sort(draws % (units + 1)[:, None], axis=1)
    places = np.repeat(starts[:, None], 2, axis=1)
    inside = (after > 0) & (after <= ended[:, None])
    places[inside] = ends.find((before[:, None] + after)[inside]) + 1
    places[after > ended[:, None]] = np.repeat(stops[:, None], 2, axis=1)[after > ended[:, None]]
    borders = np.column_stack([starts, places])
    chars = np.diff(borders - inner.count(borders), axis=1)
    return parts, units, places - starts[:, None], chars


def digest_number(digest: Column, i: int) -> Column:
    """The ``i``-th group of eight hex digits (from 0) as a number."""
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(text: Column | str, key: Column | str, seed: int = 7, rate: int = 100, suffix_first: int = 50,
                   end: str = "\n", markers: tuple[str, str, str] = MARKERS) -> Column:
    """Struct of ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text ``output``.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    those as suffix, prefix, middle (``spm``) and the others as prefix, suffix,
    middle (``psm``).  The rest stay as they are (``plain``, without lengths),
    and so do empty texts and those that hold a marker.  All draws come from
    the SHA-256 of seed and key, so reruns agree and rows with equal keys and
    texts get equal outputs.  A NULL text is an empty one, and a NULL key an
    empty string.
    """
    text, key = (F.col(c) if isinstance(c, str) else c for c in (text, key))
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    plain = (text == "") | (digest_number(digest, 2) % 100 >= rate)
    for marker in markers:
        plain |= text.contains(marker)
    form = F.when(plain, "plain").when(digest_number(digest, 3) % 100 < suffix_first, "spm").otherwise("psm")
    p, s, m = (x.encode() for x in markers)

    def rearrange(texts: pd.Series, first: pd.Series, second: pd.Series, forms: pd.Series) -> pd.DataFrame:
        texts, draws, out, start = texts.tolist(), np.column_stack([first, second]), [], 0
        while start < len(texts):
            stop, size = start + 1, len(texts[start])
            while stop < len(texts) and size + len(texts[stop]) <= CALL_BYTES // 4:
                size, stop = size + len(texts[stop]), stop + 1
            for data, n, (a, b), (before, between), form in zip(*cut(texts[start:stop], draws[start:stop], end), forms[start:stop]):
                if form == "plain":
                    out.append((n, form, None, None, data.decode()))
                    continue
                parts = (s, data[b:], p, data[:a]) if form == "spm" else (p, data[:a], s, data[b:])
                out.append((n, form, before, between, b"".join((*parts, m, data[a:b])).decode()))
            start = stop
        found = pd.DataFrame(out, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    kind = "n long, form string, prefix_chars long, middle_chars long, output string"
    return F.pandas_udf(rearrange, kind)(text, digest_number(digest, 0), digest_number(digest, 1), form)


def restore(output: Column | str, form: Column | str, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` was given, from its output and form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    p, s, m = (re.escape(x) for x in markers)
    return (F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*){s}(.*){m}(.*)$", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*){p}(.*){m}(.*)$", "$2$3$1")).otherwise(output))


def rearrange_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document was rearranged, with checksums of the output and of the text restored from it."""
    docs = read(spark, source_dir, "documents")
    found = docs.select("doc_id", fill_in_middle("text", "doc_id").alias("fim")).select("doc_id", "fim.*")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restore("output", "form"), 256).alias("restored_sha256"))
