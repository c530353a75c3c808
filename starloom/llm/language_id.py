"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability in a language is the sum over every way to cut the word
into pieces, which a forward pass computes exactly; the piece probabilities are
learned by expectation maximisation over the same segmentations.  A text's
score is the product over its words.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read, sample_rate, stored, uniform

#: Letters, and signs such as one half or a circled two, which regular expressions take for them.
LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"
#: Rows of the probability table that stand for no piece and for a character outside the vocabulary.
NO_PIECE, UNKNOWN = 0, 1
#: Words whose scores a worker keeps before it starts afresh.
KEPT_WORDS = 500_000


#: Odd multiplier of the polynomial that turns a piece into one 64-bit number.
BASE = np.uint64(0x9E3779B97F4A7C15)


def piece_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """Number of each run of ``size`` characters in the rows of ``codes``, by its end."""
    keys = np.zeros((codes.shape[0], codes.shape[1] - size + 1), np.uint64)
    for k in range(size):
        keys = keys * BASE + codes[:, k:codes.shape[1] - size + 1 + k]
    return keys


def char_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


#: Characters of a common piece at most; few words hold a longer one.
COMMON = 8


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` is in the sorted array ``known``."""
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys if len(known) else np.zeros(keys.shape, bool)


@dataclass
class Pieces:
    """A fixed vocabulary: the sorted numbers of its pieces and of what its long pieces begin with, and its longest piece."""
    keys: np.ndarray
    beginnings: np.ndarray
    longest: int

    @staticmethod
    def of(pieces: list[str]) -> Pieces:
        def numbers(texts: list[str]) -> np.ndarray:
            return np.unique(np.array([piece_keys(char_codes([t]), len(t))[0, 0] for t in texts], np.uint64))

        return Pieces(numbers(pieces), numbers([p[:COMMON] for p in pieces if len(p) > COMMON]), max(map(len, pieces)))

    def groups(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """The words in groups of one length with their :meth:`rows`, those that may hold a long piece apart."""
        for group in same_length(words):
            rare = np.zeros(len(group), bool)
            if len(group[0]) >= COMMON:
                rare = among(piece_keys(char_codes([f"▁{w}" for w in group]), COMMON), self.beginnings).any(axis=1)
            for part, longest in (([w for w, r in zip(group, rare) if not r], COMMON), ([w for w, r in zip(group, rare) if r], self.longest)):
                if part:
                    yield part, self.rows(part, longest)

    def rows(self, words: list[str], longest: int | None = None) -> np.ndarray:
        """For words of one length: ``[word, end, size - 1]``, the table row of the piece that ends there."""
        codes = char_codes([f"▁{w}" for w in words])
        longest = min(longest or self.longest, self.longest, codes.shape[1])
        out = np.full((*codes.shape, longest), NO_PIECE, np.int32)
        for size in range(1, longest + 1):
            keys = piece_keys(codes, size)
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            missing = UNKNOWN if size == 1 else NO_PIECE
            out[:, size - 1:, size - 1] = np.where(self.keys[at] == keys, at + UNKNOWN + 1, missing)
        return out


def load_pieces(model_file: str) -> Pieces:
    """The lower-case letter pieces of a sentencepiece vocabulary."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return Pieces.of([p for p in pieces if p == p.lower() and (p == "▁" or p.removeprefix("▁").isalpha())])


def forward(rows: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Log probability of each word's first 0, 1, ... characters: ``[word, end, language]``.

    The last few sums are kept relative to the newest, so words of any length
    neither underflow nor need logarithms inside the sum.
    """
    n, length, longest = rows.shape
    recent = np.zeros((longest, n, probs.shape[1]))
    recent[0] = 1
    out = np.zeros((n, length + 1, probs.shape[1]))
    for end in range(length):
        total = sum(recent[k] * probs[rows[:, end, k]] for k in range(min(longest, end + 1)))
        out[:, end + 1] = out[:, end] + np.log(total)
        recent[1:] = recent[:-1] / total
        recent[0] = 1
    return out


def backward(rows: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Log probability of each word's remaining characters after 0, 1, ... of them."""
    n, length, longest = rows.shape
    recent = np.zeros((longest, n, probs.shape[1]))
    recent[0] = 1
    out = np.zeros((n, length + 1, probs.shape[1]))
    for start in range(length - 1, -1, -1):
        total = sum(recent[k] * probs[rows[:, start + k, k]] for k in range(min(longest, length - start)))
        out[:, start] = out[:, start + 1] + np.log(total)
        recent[1:] = recent[:-1] / total
        recent[0] = 1
    return out


def same_length(words: list[str], cells: int = 400_000) -> Iterator[list[str]]:
    """The words in groups of one length, small enough for about ``cells`` table cells."""
    for length, group in groupby(sorted(words, key=len), key=len):
        group = list(group)
        step = max(1, cells // (8 * (length + 1)))
        for i in range(0, len(group), step):
            yield group[i:i + step]


def expected_counts(words: list[str], counts: np.ndarray, pieces: Pieces, probs: np.ndarray) -> np.ndarray:
    """How often each piece is expected in each language, over all segmentations of the words."""
    at = {w: i for i, w in enumerate(words)}
    out = np.zeros_like(probs)
    for group, rows in pieces.groups(words):
        before, after = forward(rows, probs), backward(rows, probs)
        weight = counts[[at[w] for w in group]][:, None, :]
        total = before[:, -1:, :]
        for k in range(rows.shape[2]):
            row = rows[:, k:, k]
            there = row != NO_PIECE
            share = np.exp(before[:, :rows.shape[1] - k] + after[:, k + 1:] - total) * probs[row] * weight
            for language in range(probs.shape[1]):
                out[:, language] += np.bincount(row[there], share[:, :, language][there], len(out))
    return out


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    found = LETTERS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return [run for w in found for run in "".join(c if c.isalpha() else " " for c in w).split()]


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: Pieces
    probs: np.ndarray  # [piece, language]

    def word_scores(self, words: list[str]) -> dict[str, np.ndarray]:
        """Log probability of each word in each language."""
        return {w: s for group, rows in self.pieces.groups(words) for w, s in zip(group, forward(rows, self.probs)[:, -1])}


def count_words(docs: DataFrame, languages: list[str]) -> DataFrame:
    """Distinct lower-case words of ``docs`` (lang, text) with their count in each language."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter()
                for text in texts:
                    words.update(letter_runs(text))
                yield pd.DataFrame({"lang": lang, "word": list(words), "n": list(words.values())})

    counted = docs.select("lang", "text").mapInPandas(count, "lang string, word string, n long")
    return counted.groupBy("word").agg(F.array(*[
        F.sum(F.when(F.col("lang") == x, F.col("n")).otherwise(0)).cast("double") for x in languages]).alias("counts"))


def fit(docs: DataFrame, pieces: Pieces, documents: int = 1500, rounds: int = 3,
        smoothing: float = 0.1) -> LanguageModel:
    """Learn each language's piece probabilities from ``docs`` (doc_id, text, lang).

    Rows without text or language are left out.  About ``documents`` rows of
    each language are used, drawn by a hash of their id; the word table and the
    expected counts are computed in Spark, and only the sums per piece and
    language, whose number the vocabulary bounds, reach the driver.
    """
    docs = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages, size = sorted(sizes), len(pieces.keys)
    probs = np.full((size + UNKNOWN + 1, len(languages)), 1 / (size + 1))
    probs[NO_PIECE] = 0
    if not languages:
        return LanguageModel(languages, pieces, probs)
    wanted = F.lit(False)
    for lang, rows in sizes.items():
        wanted |= (F.col("lang") == lang) & (uniform("doc_id", seed=1) < sample_rate(documents, rows))
    words = stored(count_words(docs.where(wanted), languages), "language-words")
    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], probs: np.ndarray = probs) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(probs)
            for batch in batches:
                total += expected_counts(list(batch["word"]), np.stack(batch["counts"]), pieces, probs)
            row, lang = np.nonzero(total)
            yield pd.DataFrame({"row": row, "lang": lang, "n": total[row, lang]})

        sums = (words.mapInPandas(expect, "row int, lang int, n double")
                .groupBy("row", "lang").agg(F.sum("n").alias("n")).toPandas())
        counts = np.full_like(probs, smoothing)
        np.add.at(counts, (sums["row"].to_numpy(), sums["lang"].to_numpy()), sums["n"].to_numpy())
        counts[NO_PIECE] = 0
        probs = counts / counts.sum(axis=0)
    return LanguageModel(languages, pieces, probs)


def identify(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang`` and ``score`` (its posterior, 0 to 1) for a text.

    Texts that are NULL or have no letters, and every text if no language was
    learned, give ``und`` with score 0.  Equal scores go to the language that
    comes first by name.
    """
    index: dict[str, int] = {}
    tables = [np.zeros((0, len(model.languages)))]

    def totals(texts: list[str]) -> Iterator[np.ndarray | None]:
        """Each text's log probability in every language; None without letters."""
        found = [letter_runs(t) for t in texts]
        new = {w for words in found for w in words if w not in index}
        if len(index) + len(new) > KEPT_WORDS and index:
            index.clear()
            tables[0] = tables[0][:0]
            new = {w for words in found for w in words}
        if new:
            fresh = model.word_scores(list(new))
            start = len(index)
            index.update(zip(fresh, range(start, start + len(fresh))))
            if len(index) > len(tables[0]):
                tables[0] = np.concatenate([tables[0][:start], np.empty((len(index), len(model.languages)))])
            tables[0][start:len(index)] = list(fresh.values())
        for words in found:
            rows = np.fromiter(map(index.__getitem__, words), np.int64, len(words))
            yield tables[0][rows].sum(axis=0) if words else None

    def score(texts: pd.Series) -> pd.DataFrame:
        found = []
        texts = texts.fillna("").tolist() if model.languages else [""] * len(texts)
        # Few texts at a time, so that their words fit in memory whatever the size of a batch.
        for start in range(0, len(texts), 100):
            for total in totals(texts[start:start + 100]):
                if total is None:
                    found.append((UNDETERMINED, 0.0))
                else:
                    best = int(total.argmax())
                    found.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(found, columns=["lang", "score"])

    return F.pandas_udf(score, "lang string, score double")(text)


def default_pieces() -> Pieces:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """The fifth of all documents, by checksum of the id, that no model learns from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = read(spark, source_dir, "documents")
    model = fit(docs.where(~held_out()), default_pieces())
    found = docs.select("doc_id", held_out().alias("held_out"), identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
