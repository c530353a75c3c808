"""Toxicity by a chain of linear classifiers.

The chain predicts one category after another; each model sees the words of a
text and the probabilities of all earlier categories.  While it is trained,
those come from models that did not see the row, nor chose their terms by it
(out of fold), so that later models learn how far to trust them.

Words count by their stems too: toxic words take endings, and most of the
forms that a corpus holds are missing from any sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read, sample_rate, stored, uniform
from starloom.llm.linear import Linear, fit_linear, logit

LETTERS = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
#: Labelled documents that the models learn from, and words and stems that they use.
DOCUMENTS, TERMS = 8000, 256
#: Toxic words that make a toxic document a severe one.
SEVERE = 3
FOLDS = 4
KEPT_WORDS = 500_000


def word_terms(word: str) -> list[str]:
    """The word itself, if it isn't very long, and its stems, marked by a star."""
    return [word] * (len(word) <= 24) + [f"{word[:n]}*" for n in STEMS if len(word) >= n]


def document_words(text: str | None) -> set[str]:
    return set(LETTERS.findall((text or "").lower()))


def count_terms(docs: DataFrame) -> DataFrame:
    """Toxic and clean documents that hold each ``term``, in all and by fold.

    ``docs`` has text, toxic (0 or 1) and fold.  Terms of a single toxic document are left out.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                seen = {0: Counter(), 1: Counter()}
                for text, toxic in zip(rows["text"], rows["toxic"]):
                    seen[toxic].update({t for w in document_words(text) for t in word_terms(w)})
                terms = list(seen[0] | seen[1])
                yield pd.DataFrame({"fold": fold, "term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]})

    by_fold = [F.sum(F.when(F.col("fold") == f, F.col(c)).otherwise(0)).alias(f"{c}_{f}") for f in range(FOLDS) for c in ("toxic", "clean")]
    return stored(docs.select("text", "toxic", "fold").mapInPandas(count, "fold int, term string, toxic long, clean long")
                  .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), *by_fold)
                  .where("toxic > 1"), "terms")


def telling_terms(counted: DataFrame, toxic_rows: int, clean_rows: int, most: int = TERMS) -> list[str]:
    """Terms that toxic documents hold more often than chance explains, the clearest first.

    ``counted`` has term, toxic and clean, the documents of either kind that
    hold the term.  The bar for its likelihood ratio rises with the number of
    terms, so that hardly any passes by luck.
    """
    if not toxic_rows or not clean_rows:
        return []
    counted = counted.where("toxic > 1")
    n, share = F.col("toxic") + F.col("clean"), toxic_rows / (toxic_rows + clean_rows)

    def part(seen: str, expected: float) -> Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) / (n * expected))).otherwise(0.0)

    ratio = 2 * (part("toxic", share) + part("clean", 1 - share))
    bar = 2 * np.log(max(2, counted.count()))
    found = (counted.withColumn("ratio", ratio).where((F.col("ratio") > float(bar)) & (F.col("toxic") > 2 * share * n))
             .orderBy(F.desc("ratio"), "term").limit(most).collect())
    return [r["term"] for r in found]


class TermFinder:
    """Which of the chosen terms a text holds, and how many of its words hold one."""

    def __init__(self, terms: list[str]):
        self.place = {t: i for i, t in enumerate(terms)}
        self.known: dict[str, tuple[int, ...]] = {}

    def __getstate__(self) -> dict:
        return {"place": self.place, "known": {}}

    def find(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        held, words_with = np.zeros((len(texts), len(self.place))), np.zeros(len(texts), int)
        for i, text in enumerate(texts):
            for word in document_words(text):
                hits = self.known.get(word)
                if hits is None:
                    if len(self.known) >= KEPT_WORDS:
                        self.known.clear()
                    hits = self.known[word] = tuple(self.place[t] for t in word_terms(word) if t in self.place)
                if hits:
                    held[i, hits] = 1
                    words_with[i] += 1
        return held, words_with


def fit_chain(x: np.ndarray, unseen: list[np.ndarray], labels: dict[str, np.ndarray], folds: np.ndarray) -> dict[str, Linear]:
    """A model for each category, in order; each also sees the logits of those before it.

    ``unseen[f]`` describes all rows by terms that were chosen without fold ``f``.
    """
    chain = {}
    for name, y in labels.items():
        chain[name] = fit_linear(x, y)
        found = np.zeros(len(x))
        for fold, other in enumerate(unseen):
            out = folds == fold
            if out.any() and not out.all():
                found[out] = logit(fit_linear(other[~out], y[~out]).predict(other[out]))
        x, unseen = np.column_stack([x, found]), [np.column_stack([other, found]) for other in unseen]
    return chain


def predict_chain(chain: dict[str, Linear], x: np.ndarray) -> dict[str, np.ndarray]:
    found = {}
    for name, model in chain.items():
        found[name] = model.predict(x)
        x = np.column_stack([x, logit(found[name])])
    return found


@dataclass
class ToxicityModel:
    finder: TermFinder
    chain: dict[str, Linear]


def fit(docs: DataFrame, labels: DataFrame, documents: int = DOCUMENTS) -> ToxicityModel:
    """Learn from about ``documents`` labelled rows, drawn by a hash of their id.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).  The
    labels name no kinds of toxicity, so two categories are derived: ``severe``
    for toxic documents with at least ``SEVERE`` different toxic words, by terms
    chosen without the document's fold, then ``toxic`` for all.  Unless the labels show both toxic and clean documents,
    nothing can be learned and the model calls every text clean.
    """
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    drawn = labels.where(uniform("doc_id", seed=5) < sample_rate(documents, labels.count()))
    fold = F.pmod(F.xxhash64("doc_id", F.lit(13)), F.lit(FOLDS)).cast("int")
    sample = stored(docs.select("doc_id", "text").join(drawn, "doc_id").withColumn("fold", fold), "labelled")
    rows = {(r["fold"], r["toxic"]): r["count"] for r in sample.groupBy("fold", "toxic").count().collect()}
    if len({toxic for _, toxic in rows}) < 2:
        return ToxicityModel(TermFinder([]), {})
    counted = count_terms(sample)

    def without(fold: int | None) -> TermFinder:
        toxic, clean = (sum(n for (f, kind), n in rows.items() if kind == k and f != fold) for k in (1, 0))
        seen = counted if fold is None else counted.select(
            "term", *((F.col(c) - F.col(f"{c}_{fold}")).alias(c) for c in ("toxic", "clean")))
        return TermFinder(telling_terms(seen, toxic, clean))

    finder, *others = [without(f) for f in (None, *range(FOLDS))]
    every = TermFinder(sorted({t for f in (finder, *others) for t in f.place}))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, rows in batch.groupby("fold"):
                held, words = every.find(rows["text"])[0], others[fold].find(rows["text"])[1]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "toxic": rows["toxic"], "fold": fold, "words": words,
                                    "held": [np.flatnonzero(h).astype(np.int32) for h in held]})

    learned = (sample.mapInPandas(describe, "doc_id long, toxic int, fold int, words int, held array<int>").toPandas()
               .sort_values("doc_id", ignore_index=True))
    terms = np.zeros((len(learned), len(every.place)))
    for i, held in enumerate(learned["held"]):
        terms[i, held] = 1
    x, *unseen = [terms[:, [every.place[t] for t in f.place]] for f in (finder, *others)]
    toxic = learned["toxic"].to_numpy(float)
    severe = toxic * (learned["words"].to_numpy() >= SEVERE)
    return ToxicityModel(finder, fit_chain(x, unseen, {"severe": severe, "toxic": toxic}, learned["fold"].to_numpy()))


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Struct of the probabilities ``severe`` and ``toxic``; a NULL or empty text has no toxic words.

    Both are 0 if the model had nothing to learn from.
    """
    def score(texts: pd.Series) -> pd.DataFrame:
        if not model.chain:
            return pd.DataFrame({"severe": np.zeros(len(texts)), "toxic": 0.0})
        return pd.DataFrame(predict_chain(model.chain, model.finder.find(texts)[0]))

    return F.pandas_udf(score, "severe double, toxic double")(text)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its toxicity; ``toxic`` is true from a probability of one half."""
    docs = read(spark, source_dir, "documents")
    found = toxicity(fit(docs, read(spark, source_dir, "labels")), "text")
    return docs.select("doc_id", found.alias("p")).select(
        "doc_id", (F.col("p.toxic") >= 0.5).alias("toxic"), F.col("p.toxic").alias("p_toxic"), F.col("p.severe").alias("p_severe"))
