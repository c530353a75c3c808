"""Stages of the corpus pipeline on documents with missing and repeated ids, made up for the tests."""

import random
from collections import Counter

import corpus_pipeline


def made_up_texts(n, words=60):
    rng = random.Random(12)
    return [" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(900)}" for _ in range(words)) for _ in range(n)]


def test_near_duplicates_are_dropped_by_text_alone(spark):
    a, b, c, d, e = made_up_texts(5)
    rows = [(None, a), (None, b), (7, c), (7, d), (7, d), (3, e), (2, e), (None, e), (None, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()))
    assert got == Counter([(None, a), (None, b), (7, c), (7, d), (2, e)])


def test_documents_without_an_id_are_mixed_and_packed(spark):
    texts = made_up_texts(12)
    rows = [(None if i % 3 else 5, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    taken = Counter(map(tuple, mixed.collect()))
    # Sources of equal size that weigh 1 and 2 get a third and two thirds of all words.
    assert set(taken) <= set(rows) and sum(n for r, n in taken.items() if r[2] == "b") == 8
    assert sum(taken.values()) == 12
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert sum(r["size"] for r in packed) == 12 * 60
    assert sum(r["doc_id"] is None for r in packed) == sum(n for r, n in taken.items() if r[0] is None)
