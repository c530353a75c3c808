"""Document quality by co-training two views.

One classifier reads the text's characters, the other only what describes the
page: source, language, length and layout figures.  Over several rounds each
labels all documents that it is sure of, for the other to learn from.  The classifiers are fitted by least squares, for which Spark sums a small
matrix over any number of documents.
In the end both are calibrated on labelled documents that neither has seen, and
their calibrated views are combined into one score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read, sample_rate, stored, uniform
from starloom.llm.linear import Linear, fit_linear, logit, probability

#: Labelled documents that the models learn from.
LABELLED = 4000
ROUNDS, SURE = 3, 0.95
#: Hashed character triples of the text view.
TRIPLES = 256


def text_view(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte triples."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    out = np.zeros(TRIPLES)
    for start in range(0, len(data) - 2, 1 << 20):
        part = data[start:start + (1 << 20) + 2].astype(np.uint32)
        triples = (part[:-2] * 0x9E3779B1 + part[1:-1] * 0x85EBCA77 + part[2:] * 0xC2B2AE3D).astype(np.uint32)
        out += np.bincount(triples >> 24, minlength=TRIPLES)
    return np.sqrt(out / max(1, len(data) - 2))


def page_view(text: str | None, source: str | None, lang: str | None) -> np.ndarray:
    """Length and layout figures, then hashed source and language."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words, n = data.split(), max(1, len(data))
    letters = max(1, counts[65:91].sum() + counts[97:123].sum())
    symbols = counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()
    out = np.zeros(7 + 32)
    out[:7] = (np.log1p(n), counts[65:91].sum() / letters, symbols / n, counts[48:58].sum() / n,
               np.log1p(counts[10]) / np.log1p(n), len(set(words)) / max(1, len(words)), len(words) / n)
    out[7 + zlib.crc32(f"source {source}".encode()) % 16] = 0.2
    out[7 + 16 + zlib.crc32(f"language {lang}".encode()) % 16] = 0.2
    return out


def views(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both views of the rows (text, source, lang)."""
    if not len(rows):
        return np.zeros((0, TRIPLES)), np.zeros((0, 39))
    return (np.stack([text_view(t) for t in rows["text"]]),
            np.stack([page_view(*r) for r in zip(rows["text"], rows["source"], rows["lang"])]))


PENALTY = 5.0


@dataclass
class View:
    """A least-squares classifier of one view on standardised features, with its calibration."""
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray = None
    calibration: Linear = None

    @staticmethod
    def of(x: np.ndarray) -> View:
        """A view with the scale of the features ``x``, not fitted yet."""
        return View(x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else View(np.zeros(x.shape[1]), np.ones(x.shape[1]))

    def rows(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.spread, np.ones(len(x))])

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """What these rows add to the fit: products of the features with each other and, in the last column, with the label."""
        rows = self.rows(x)
        return rows.T @ np.column_stack([rows, y - 0.5])

    def fitted(self, sums: np.ndarray, x: np.ndarray, y: np.ndarray) -> View:
        """This view fitted to ``sums`` and calibrated on the rows given."""
        ridge = np.full(len(sums), PENALTY)
        ridge[-1] = 1e-6
        view = View(self.mean, self.spread, np.linalg.solve(sums[:, :-1] + np.diag(ridge), sums[:, -1]))
        return view.calibrate(x, y)

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> View:
        return replace(self, calibration=fit_linear((self.rows(x) @ self.weights)[:, None], y))

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.calibration.predict((self.rows(x) @ self.weights)[:, None])


def pseudo_sums(models: list[View], both: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """What rows add to each view's fit, with the labels that the other view is sure of."""
    p = [m.predict(v) for m, v in zip(models, both)]
    return [m.sums(v[sure], other[sure] > 0.5) for m, v, other in zip(models, both, p[::-1])
            for sure in [np.maximum(other, 1 - other) >= SURE]]


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows' labels (NULL if none) and both views."""
    for batch in batches:
        text, page = views(batch)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                            "text": list(text.astype(np.float32)), "page": list(page.astype(np.float32))})


def both_views(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array(rows[v].tolist(), float).reshape(len(rows), n) for v, n in (("text", TRIPLES), ("page", 39)))


def all_pseudo_sums(rows: DataFrame, models: list[View]) -> list[np.ndarray]:
    """:func:`pseudo_sums` over all ``rows``, added up in Spark."""
    shapes = [(len(m.weights), len(m.weights) + 1) for m in models]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = [np.zeros(shape) for shape in shapes]
        for batch in batches:
            total = [a + b for a, b in zip(total, pseudo_sums(models, both_views(batch)))]
        for i, sums in enumerate(total):
            yield pd.DataFrame({"view": i, "place": np.arange(sums.size), "value": sums.ravel()})

    found = (rows.mapInPandas(add, "view int, place int, value double").groupBy("view", "place")
             .agg(F.sum("value").alias("value")).toPandas())
    out = [np.zeros(shape) for shape in shapes]
    for i, own in found.groupby("view"):
        out[i].ravel()[own["place"]] = own["value"]
    return out


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, rounds: int = ROUNDS) -> list[View]:
    """Learn from about ``labelled`` labelled documents, drawn by a hash of their id, and from what the views say of all documents.

    ``docs`` has doc_id, text, source and lang; ``labels`` has doc_id and
    quality, 1 for good documents.  With labels of one kind only, every score
    is that kind's smoothed share, and without labels it is one half.
    """
    labels = labels.where("quality is not null").select("doc_id", "quality")
    some = labels.where(uniform("doc_id", seed=21) < sample_rate(labelled, labels.count()))
    docs, kind = docs.select("doc_id", "text", "source", "lang"), "doc_id long, quality double, text array<float>, page array<float>"
    rows = docs.join(some, "doc_id").mapInPandas(describe, kind).toPandas().sort_values("doc_id", ignore_index=True)
    y, both = rows["quality"].to_numpy(float), both_views(rows)
    held = np.arange(len(y)) % 5 == 0
    known, y_known = [v[~held] for v in both], y[~held]
    scaled = [View.of(v) for v in known]
    own = [m.sums(v, y_known) for m, v in zip(scaled, known)]
    models = [m.fitted(sums, v, y_known) for m, sums, v in zip(scaled, own, known)]
    if len(set(y_known)) < 2:
        return [m.calibrate(v, y) for m, v in zip(models, both)]
    everything = stored(docs.withColumn("quality", F.lit(None).cast("double")).mapInPandas(describe, kind).select("text", "page"), "page-views")
    for _ in range(rounds):
        models = [m.fitted(sums + more, v, y_known) for m, sums, more, v in zip(models, own, all_pseudo_sums(everything, models), known)]
    return [m.calibrate(v[held], y[held]) for m, v in zip(models, both)]


def quality(models: list[View], text: Column | str, source: Column | str, lang: Column | str) -> Column:
    """Probability that a document is good: the mean of both calibrated views, as logits."""
    def score(text: pd.Series, source: pd.Series, lang: pd.Series) -> pd.Series:
        found = views(pd.DataFrame({"text": text, "source": source, "lang": lang}))
        return pd.Series(probability(sum(logit(m.predict(v)) for m, v in zip(models, found)) / 2))

    return F.pandas_udf(score, "double")(text, source, lang)


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; ``keep`` is true from a probability of one half."""
    docs = read(spark, source_dir, "documents")
    found = docs.select("doc_id", quality(fit(docs, read(spark, source_dir, "labels")), "text", "source", "lang").alias("quality"))
    return found.withColumn("keep", F.col("quality") >= 0.5)
