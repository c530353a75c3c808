"""Benchmark passages in documents against a plain version on made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.llm import contamination


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain(docs, items, size):
    out = []
    for doc_id, text in docs:
        words, hit, sources = split(text), set(), set()
        for item_id, passage in items:
            asked = split(passage)
            for i in range(max(len(asked) - size + 1, 1) if asked else 0):
                window = asked[i:i + size]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        sources |= {str(item_id)} if item_id is not None else set()
        out.append((doc_id, len(words), len(hit), len(sources), sorted(sources)))
    return sorted(out, key=str)


def made_rows():
    rng = random.Random(2)
    vocabulary = ["the"] * 30 + ["of"] * 9 + ["Été", "été", "漢字", "x1"] + [f"w{i}" for i in range(80)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", ", ", "\n", "-", "'"]) for _ in range(n))
    items = [(i, text(rng.choice([3, 12, 25]))) for i in range(20)] + [(7, text(14)), (None, text(15)), (21, None), (22, "..."), (23, "the the the the")]
    docs = []
    for i in range(150):
        parts = [text(rng.choice([0, 5, 40]))]
        for _ in range(rng.choice([0, 0, 1, 3])):
            passage = rng.choice(items)[1] or ""
            parts += [passage[rng.randrange(20):].upper() if rng.random() < 0.3 else passage, text(2)]
        docs.append((i, " ".join(parts)))
    return [*docs, *docs[:9], (None, items[1][1]), (None, items[2][1]), (999, None), (998, ""), (997, "the " * 3000)], items


@pytest.mark.parametrize("size", [10, 4, 2, 1])
def test_matches_plain_version(spark, size):
    docs, items = made_rows()
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, word string").repartition(5)
    got = contamination.contamination(table, spark.createDataFrame(items, "item_id long, text string"), size)
    assert sorted(map(tuple, got.collect()), key=str) == plain(docs, items, size)


def test_near_matches(spark):
    docs, _ = made_rows()
    lists = {i: split(t) for i, (_, t) in enumerate(docs)}
    counts = Counter(w for words in lists.values() for w in words)
    rng = random.Random(8)
    phrases = [lists[i][a:a + 5] for i in range(0, 150, 3) if len(lists[i]) > 9 for a in [rng.randrange(len(lists[i]) - 5)]]
    want = Counter()
    for k, phrase in enumerate(phrases):
        anchor = min(range(5), key=lambda o: (counts[phrase[o]], o))
        for words in lists.values():
            for at, word in enumerate(words):
                near = lambda o: any(words[p] == phrase[o] for p in range(max(0, at - anchor + o - 2), min(len(words), at - anchor + o + 3)))
                want[k, at - anchor + 1] += word == phrase[anchor] and all(near(o) for o in range(5) if o != anchor)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    index = contamination.build_index(table, table.select(F.explode(contamination.words("text")).alias("word")))
    asked = spark.createDataFrame(list(enumerate(phrases)), "phrase long, words array<string>")
    near = contamination.find_phrases(index, asked, slack=2).collect()
    assert Counter((r["phrase"], r["start"]) for r in near) == +want
    exact = contamination.find_phrases(index, asked).collect()
    assert set(exact) < set(near) and {r["phrase"] for r in exact} == set(range(len(phrases)))


def test_documents_table(spark, tmp_path):
    docs, items = made_rows()
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    want = [(i, n, h, k, hashlib.sha256(",".join(s).encode()).hexdigest(), h > 0) for i, n, h, k, s in plain(docs, items, 10)]
    got = contamination.contaminated_documents(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_nothing_to_search(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in contamination.contamination(docs, none).collect()] == [(1, 2, 0, 0, [])]
    assert contamination.contamination(docs.limit(0), none).count() == 0
