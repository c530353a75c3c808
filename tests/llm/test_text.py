"""Language, near duplicates, toxicity and quality on rows made up for the tests."""

import itertools
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import language_id, quality, simhash, toxicity
from starloom.llm.common import read
from starloom.llm.components import connected_components, with_least


@pytest.fixture(scope="module")
def languages():
    rng = random.Random(3)
    syllables = {"aa": ["lor", "em", "ip", "sum", "do"], "bb": ["kra", "schn", "ung", "tz", "ei"]}
    return [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)), lang)
            for i in range(60) for lang in [("aa", "bb")[i % 2]]]


def test_forward_sums_all_segmentations():
    pieces = language_id.Pieces.of(["▁", "▁a", "a", "b", "ab", "ba", "aba"])
    rng = np.random.default_rng(0)
    probs = rng.random((len(pieces.keys) + 2, 2))
    probs[language_id.NO_PIECE] = 0
    word = "abab"
    text = f"▁{word}"
    total = np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
        p, start = np.ones(2), 0
        for end in ends:
            key = language_id.piece_keys(language_id.char_codes([text[start:end]]), end - start)[0, 0]
            at = np.flatnonzero(pieces.keys == key)
            p = p * (probs[at[0] + 2] if len(at) else 0)
            start = end
        total += p
    rows = pieces.rows([word])
    assert np.allclose(language_id.forward(rows, probs)[0, -1], np.log(total))
    assert np.allclose(language_id.backward(rows, probs)[0, 0], np.log(total))


def test_words_with_long_pieces_are_told_apart():
    pieces = language_id.default_pieces()
    words = ["different", "information", "differentinformation", "unstone", "xdifferentx", "zzzzzzzzzzzz", "a", "pourraient"]
    model = language_id.LanguageModel(["x"], pieces, np.random.default_rng(1).random((len(pieces.keys) + 2, 1)) * [[1.0]])
    model.probs[language_id.NO_PIECE] = 0
    got = model.word_scores(words)
    assert pieces.longest > language_id.COMMON and set(got) == set(words)
    assert all(np.allclose(got[w], language_id.forward(pieces.rows([w]), model.probs)[0, -1]) for w in words)


def test_language_of_unseen_and_odd_texts(spark, languages):
    docs = spark.createDataFrame(languages, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 40"), language_id.default_pieces())
    odd = spark.createDataFrame([(100, None, None), (101, "", "aa"), (102, "12 !?", "aa"), (103, "schnungtz" * 5000, "bb"), (104, "\u00bd \u2461 _ \u0664", "aa")], docs.schema)
    got = {r["doc_id"]: r for r in docs.where("doc_id >= 40").unionByName(odd)
           .select("doc_id", "lang", language_id.identify(model, "text").alias("found")).collect()}
    assert all(r["found"]["lang"] == r["lang"] for i, r in got.items() if i < 100)
    assert [tuple(got[i]["found"]) for i in (100, 101, 102, 104)] == [("und", 0.0)] * 4
    assert got[103]["found"]["lang"] == "bb" and 0 <= got[103]["found"]["score"] <= 1


def test_language_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    model = language_id.fit(docs, language_id.default_pieces())
    assert docs.select(language_id.identify(model, "text")["lang"]).first()[0] == "und"


def test_registered_languages_are_right_on_held_out_documents(spark, small_dir):
    rows = {r["doc_id"]: r for r in read(spark, small_dir, "documents").collect()}
    got = language_id.predict_languages(spark, small_dir).collect()
    assert len(got) == len(rows) and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in got)
    unseen = [r["lang_pred"] == rows[r["doc_id"]]["lang"] for r in got if r["held_out"] and rows[r["doc_id"]]["lang"]]
    assert len(unseen) > 20 and sum(unseen) >= 0.9 * len(unseen)


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(g), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefghij") * 3 + str(rng.randrange(50)) for _ in range(400)]
    texts = [None, "", " \t", "one", "ONE", "two words", "Été É"]
    for i in range(60):
        words = list(base)
        words[rng.randrange(400)] = f"new{i}"
        texts += [" ".join(words)] * (i % 3) + [" ".join(rng.choices(base, k=40))]
    rows = [(1000 - i, t, "extra") for i, t in enumerate(texts)] + [(1000, None, "again")]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, root string")).collect()
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        before = dict(group)
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert len(got) == len(rows)
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert len({g for g in group.values()}) < len(group)


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    near = [(0x0123456789ABCDEF ^ (1 << i) ^ (1 << j)) for i in range(0, 40, 4) for j in range(1, 40, 7)]
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in near})
    roots = connected_components(simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long")))
    assert {tuple(r) for r in roots.collect()} == {(p, min(prints)) for p in prints}


def test_components_of_paths_and_empty_graph(spark):
    path = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (103, 102)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(path, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 102, 103: 102}
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_hot_node_is_split_over_tasks(spark):
    edges = spark.range(200_000).select(F.when(F.col("id") % 100 > 0, 1).otherwise(F.col("id") + 2).alias("a"), (F.col("id") + 3).alias("b")).repartition(8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = with_least(edges)
        rows = found.collect()
        assert len(rows) == 200_000 and all(r["least"] == (4 if r["a"] == 1 else r["b"]) for r in rows)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_terms_are_counted_by_fold(spark):
    rng = random.Random(8)
    rows = [(" ".join(rng.choices(["ab", "cde", "mnopq", "rstuvwx"], k=3)), rng.randrange(2), rng.randrange(toxicity.FOLDS)) for _ in range(80)]
    got = {r["term"]: r for r in toxicity.count_terms(spark.createDataFrame(rows, "text string, toxic int, fold int")).collect()}
    held = [({t for w in toxicity.document_words(text) for t in toxicity.word_terms(w)}, toxic, fold) for text, toxic, fold in rows]
    assert set(got) == {t for terms, _, _ in held for t in terms}
    for term, r in got.items():
        assert r["clean"] == sum(term in terms and not toxic for terms, toxic, _ in held)
        assert all(r[f"toxic_{f}"] == sum(term in terms and toxic and fold == f for terms, toxic, fold in held) for f in range(toxicity.FOLDS))


def test_later_models_learn_from_unseen_predictions():
    # The labels are noise: only predictions of models that saw the rows would seem to tell the second category.
    rng = np.random.default_rng(5)
    x, folds = rng.integers(0, 2, (400, 150)).astype(float), rng.integers(0, 4, 400)
    noise = rng.integers(0, 2, 400).astype(float)
    chain = toxicity.fit_chain(x, [x] * 4, {"noise": noise, "again": noise}, folds)
    assert chain["again"].weights.shape == (151,) and chain["again"].weights[-1] < 0
    seen = np.column_stack([x, chain["noise"].logit(x)])
    assert toxicity.fit_linear(seen, noise).weights[-1] > 0


def test_toxic_documents_are_found(spark):
    # Made-up words stand for abuse; "grobnik" takes endings that training has not seen.
    rng = random.Random(1)
    words = [a + b for a in ("mel", "tar", "sov", "lin", "pur") for b in ("ka", "to", "ren", "dis", "mu")]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=40)
        toxic = i % 6 == 0
        if toxic:
            text[3:3] = [f"grobnik{rng.choice(words)}" for _ in range(1 + i % 5)]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    assert list(model.chain) == ["severe", "toxic"]
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0), (902, "melka " * 100_000, 0)], docs.schema)
    got = docs.where("doc_id >= 400").unionByName(odd).select("toxic", toxicity.toxicity(model, "text")["toxic"].alias("p")).collect()
    assert all((r["p"] >= 0.5) == bool(r["toxic"]) for r in got)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    for labels in ([], [(1, None)], [(1, 0)], [(1, 1)]):
        model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert docs.select(toxicity.toxicity(model, "text")["toxic"]).first()[0] == 0


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    rows = []
    for i in range(500):
        good = i % 4 > 0
        text = " ".join(rng.choice(["river", "stone", "walks", "under", "light"]) + ("" if good else "###") for _ in range(30))
        rows.append((i, text, f"s{i % 3}", "en" if i % 7 else None, int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int")
    models = quality.fit(docs.drop("quality"), docs.where("doc_id < 200").select("doc_id", "quality"))
    odd = spark.createDataFrame([(900, None, None, None, None), (901, "", "", "", None)], docs.schema)
    got = docs.where("doc_id >= 200").unionByName(odd).select(
        "quality", quality.quality(models, "text", "source", "lang").alias("p")).collect()
    assert sum((r["p"] >= 0.5) == bool(r["quality"]) for r in got if r["quality"] is not None) > 290
    assert all(0 <= r["p"] <= 1 for r in got)


def test_quality_with_too_few_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "s", "en") for i in range(9)], "doc_id long, text string, source string, lang string")
    for labels, low, high in (([], 0.5, 0.5), ([(1, 1)], 0.6, 1), ([(1, 0), (2, 0)], 0, 0.4), ([(1, 0), (2, 1)], 0, 1)):
        models = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        scores = [r[0] for r in docs.select(quality.quality(models, "text", "source", "lang")).collect()]
        assert len(scores) == 9 and all(low <= p <= high for p in scores)


def test_sums_over_tasks_equal_those_of_one_table(spark):
    rng = np.random.default_rng(4)
    both = [rng.random((300, n)).astype(np.float32).astype(float) for n in (quality.TRIPLES, 39)]
    y = both[0][:, 0] > 0.5
    both[1][:, 0] = both[0][:, 0]
    models = [m.fitted(m.sums(v, y), v, y) for v in both for m in [quality.View.of(v)]]
    rows = spark.createDataFrame([(a.tolist(), b.tolist()) for a, b in zip(*both)], "text array<float>, page array<float>").repartition(5)
    want = quality.pseudo_sums(models, both)
    assert min(np.abs(w).max() for w in want) > 0
    assert all(np.allclose(a, b, atol=1e-3) for a, b in zip(quality.all_pseudo_sums(rows, models), want))


def test_sample_rates_keep_all_small_tables(spark):
    assert quality.sample_rate(10, 10) == 1 and quality.sample_rate(10, 40) == 0.25
    assert spark.range(3).select(F.max(quality.uniform("id"))).first()[0] < 1
