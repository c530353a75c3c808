"""Mixing, token storage, url rules, vector searches and packing against plain versions."""

import math
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import common, mixing, neighbours, packing, token_store, topk, url_filter


def test_word_count(spark):
    rows = spark.createDataFrame([("a  b\tc\n",), ("",), (None,), ("x\u00a0y z",)], "t string")
    assert [r[0] for r in rows.select(common.word_count("t")).collect()] == [3, 0, 0, 2]


def slow_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    held, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in held]
        level = (total - sum(held.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if level * weight[s] >= 3 * sizes[s]]
        if not over:
            return held | {s: level * weight[s] for s in free}
        held |= {s: 3 * sizes[s] for s in over}


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 16)
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "b", "é", "z", "small"] if i % 9 == 0 else ["b", "b", "z"]), rng.choice([0, 5, 20, 90, 300]))
            for i in range(900)] + [(5000, "no words", 0), (5001, "b", 7), (5001, "b", 7)]
    sizes = defaultdict(int)
    for _, s, n in rows:
        sizes[s] += n
    want = slow_targets(dict(sizes))
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    assert sorted(got) == sorted(mixing.mix(docs.repartition(3)).collect())
    of, taken = {i: s for i, s, _ in rows}, defaultdict(int)
    for r in got:
        s = of[r["doc_id"]]
        assert r["source_size"] == sizes[s] and math.isclose(r["target"], want[s], rel_tol=1e-9)
        assert 0 <= r["copies"] <= 3
        taken[s] += r["copies"] * r["size"]
    assert all(abs(taken[s] - want[s]) <= 300 for s in sizes)


def test_rows_without_an_id_are_mixed_in_small_groups(spark, monkeypatch):
    sizes = []

    def watched(df, purpose):
        if purpose == "settled":
            sizes.append(df.select(F.max(F.size("state.settled"))).first()[0])
        return common.stored(df, purpose)

    monkeypatch.setattr(mixing, "stored", watched)
    docs = spark.range(20_000).select(F.lit(None).cast("long").alias("doc_id"), F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"),
                                      F.lit(10).cast("long").alias("size"))
    got = mixing.mix(docs).groupBy("source_size", "target").agg(F.count("*").alias("rows"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert max(sizes) < 2 * mixing.GROUP and sum(r["rows"] for r in got) == 20_000
    assert all(abs(r["taken"] - r["target"]) <= 10 for r in got)


def test_registered_mix_takes_whole_copies(spark, small_dir):
    rows = mixing.mix_documents(spark, small_dir).collect()
    words = {r["doc_id"]: len(re.findall(common.WORD, r["text"] or "")) for r in common.read(spark, small_dir, "documents").collect()}
    source = {r["doc_id"]: r["source"] for r in common.read(spark, small_dir, "documents").collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["size"] == words[r["doc_id"]] and r["taken"] in {n * r["size"] for n in range(4)}
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
    want = slow_targets(dict(sizes))
    assert len(rows) == len(words) and all(abs(taken[s] - want[s]) <= max(words.values()) for s in sizes)


def test_mix_of_nothing(spark):
    assert mixing.mix(spark.createDataFrame([], "doc_id long, source string, size long")).count() == 0


@pytest.mark.parametrize("unit", ["bit", "byte"])
@pytest.mark.parametrize("n", [1, 7, 1000])
def test_planes_round_trip(unit, n):
    ids = np.random.default_rng(n).integers(0, 2 ** 32, n, dtype=np.uint32)
    assert (token_store.from_planes(token_store.to_planes(ids, unit), n) == ids).all()


def test_stored_tokens_equal_direct_encoding(spark, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    texts = [None, "", "Hello, WORLD's end.", "<|endoftext|> <|ENDOFTEXT|>x", "e\u0301 É ΑΣ\u00a0b\x85c\x1cd", "\"" * 90_000,
             "word " * 70_000, "\" \"", "don't  stop\n\n\tnow 12345 ½ 漢字 🎉",
             "THE*** end.'s a.b, x...y!!?é. z.\u0301 it's.,#1 q%%%$$$ word|.end"]
    rows = [(10 * i - 20, t) for i, t in enumerate(texts)] + [(60, "repeated id"), (None, "no id"), (None, None), (2 ** 60 + 1, "large id")]
    path = str(tmp_path / "blocks")
    token_store.write_tokens(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, tokenizer)
    got = sorted(token_store.read_documents(spark, path).collect(), key=lambda r: r["start"])
    encoder, start = Tokenizer.from_str(tokenizer), 0
    for r, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert len(got) == len(rows)


def test_index_tells_where_blocks_begin(spark, tmp_path, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    docs = spark.createDataFrame([(i, "word " * 30_000) for i in range(9)], "doc_id long, text string")
    token_store.write_tokens(docs, str(tmp_path), tokenizer)
    start = 0
    for r in spark.read.parquet(str(tmp_path / "index")).orderBy("shard", "block").collect():
        assert r["start"] == start
        start += r["n_ids"]
    assert start == sum(r["n_tokens"] for r in token_store.read_documents(spark, str(tmp_path)).collect())


@pytest.mark.parametrize("digits", [1, url_filter.SHORT])
def test_url_rules_match_plain_version(spark, digits):
    rules = [*url_filter.RULES, ("a.org", "", "block"), ("a.org", "/x", "allow"), ("a.org", "/x", "block")]
    urls = [None, "", "no scheme.com/en/", "http://example.com/en/1", "https://WWW.Example.com/en/?q", "http://myexample.com/en/2",
            "http://example.com", "http://b.net/es/a#f", "http://net/fr/", "x://a.org?://b.net/es/", "http://sub.a.org/xyz", "http://a.org/y",
            "http://.com/", "http://b.net/esx/", "http://a.org.net/fr/x/" + "y/" * 3000, "http://example.com/en/1"]
    rows = [(i % 14, u, "x") for i, u in enumerate(urls)]

    def plain(url):
        m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
        fit = [(len(h) + len(p), len(h), v, h + p) for h, p, v in rules if (host == h or host.endswith(f".{h}")) and path.startswith(p)]
        return (host, path, *((max(fit)[3], max(fit)[2]) if fit else (None, "allow")))

    got = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, host string"),
                           spark.createDataFrame(rules, "host string, path string, verdict string"), digits=digits).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, *plain(u))) for i, u, _ in rows)


def vector_rows(n, size):
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(np.round(rng.normal(size=(n, size)), 3).astype(np.float32))]
    rows += [(n + i, rows[i][1]) for i in range(40)]  # equal vectors: ties
    return rows, [(n + 100, None), (n + 200, []), (n + 300, [None] * size), (n + 400, [float("nan")] * size), (n + 500, [float("inf")] * size)]


def test_nearest_neighbours_recall(spark):
    rows, odd = vector_rows(3000, 32)
    vectors = spark.createDataFrame([*rows, *odd, (9900, [0.0] * 32)], "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    hits = 0
    assert set(got) == {i for i in ids if i % 100 == 0}
    for query, found in got.items():
        apart = np.sqrt(((matrix - matrix[ids == query]) ** 2).sum(axis=1))
        want = sorted((a, i) for a, i in zip(apart, ids) if i != query)[:10]
        assert found == sorted(found) and len(found) == 10
        assert all(math.isclose(s, apart[ids == i][0], rel_tol=1e-12) for s, i in found)
        hits += len({i for _, i in found} & {i for _, i in want})
    assert hits >= 0.9 * 10 * len(got)


def test_every_length_gets_pivots(spark):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(3000)] + [(5000 + i, [float(i), 1.0]) for i in range(5)]
    pivots = neighbours.choose_pivots(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {size: len(drawn) for size, drawn in pivots.items()} == {3: neighbours.PIVOTS, 2: 5}


def test_every_vector_is_posted_under_its_nearest_pivots():
    nearest = np.array([[2, 0], [0, 3], [2, 3], [3, 2]])
    posted = {(pivot, row, rank) for pivot, x in enumerate(neighbours.inverted_lists(nearest, 5))
              for row, rank in zip(np.frombuffer(x["rows"], "<i4"), np.frombuffer(x["ranks"], "<i2"), strict=True)}
    assert posted == {(pivot, row, rank) for row, order in enumerate(nearest) for rank, pivot in enumerate(order)}


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_largest_products_are_exact(spark, scale):
    rows, odd = vector_rows(700, 20)
    rows = [(i, [x * scale for x in v]) for i, v in rows]
    rows = [(i, np.array(v, np.float32).tolist()) for i, v in rows]
    vectors = spark.createDataFrame([*rows, *odd, (9900, [0.0] * 20)], "vec_id long, embedding array<float>")
    got = topk.largest_products(vectors, vectors.where("vec_id % 100 = 0")).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in [*rows, (9900, [0.0] * 20)]}
    want = set()
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got} == want


def test_products_beyond_64_bits(spark):
    rows = [(0, [1e10, 1e10]), (1, [1e10, 1e10]), (2, [1e11, 1.0]), (3, [-1e10, 0.0]), (4, [0.0, 0.0]), (5, [1e-3, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = topk.largest_products(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()
    most = 2 ** 63 - 1
    assert [(r["vec_id"], r["score"]) for r in got] == [(1, most), (2, most), (5, 1024 * 10 ** 10), (4, 0), (3, -most)]


def test_searches_of_few_or_no_vectors(spark):
    for search in (neighbours.nearest_neighbours, topk.largest_products):
        few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<float>")
        assert [(r["query_id"], r["vec_id"]) for r in search(few, few.where("vec_id = 0")).collect()] == [(0, 1)]
        assert search(few.limit(0), few.limit(0)).count() == 0


def test_packing_keeps_everything_and_separates_clusters(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 200)
    rng = random.Random(6)
    rows = [(i, rng.choice(["hot"] * 5 + ["a", "b", None]), i % 50 if i % 3 else None, rng.choice([0, 3, 40, 99, 100, 101, 350, None]))
            for i in range(900)]
    got = packing.pack(spark.createDataFrame(rows, "doc_id long, source string, cluster long, size long"), 100).collect()
    cluster, held, covered = {r[0]: r[2] for r in rows}, defaultdict(list), defaultdict(list)
    for r in got:
        held[r["bin_id"]].append(r)
        covered[r["doc_id"]].append((r["start"], r["size"]))
    assert all(sum(r["size"] for r in b) <= 100 for b in held.values())
    for b in held.values():
        shared = [cluster[r["doc_id"]] for r in b if cluster[r["doc_id"]] is not None]
        assert len(shared) == len(set(shared))
    for doc_id, _, _, size in rows:
        end = 0
        for start, n in sorted(covered[doc_id]):
            assert start == end
            end += n
        assert end == (size or 0)
    assert packing.pack(spark.createDataFrame([], "doc_id long, source string, cluster long, size long")).count() == 0


def test_repeated_and_missing_ids_are_packed_apart(spark):
    large = 2 ** 60 + 1
    rows = [(large, "a", 1, 250)] * 3 + [(large, "b", 2, 210)] + [(None, "a", 3, 230), (None, "a", 4, 230)]
    pieces = spark.createDataFrame(rows, "doc_id long, source string, cluster long, size long")
    got = packing.pack(pieces, 100).collect()
    held = defaultdict(int)
    for r in got:
        held[r["bin_id"]] += r["size"]
    assert max(held.values()) <= 100
    assert sorted(n for n in held.values() if n == 100) == [100] * 12
    assert sum(r["size"] for r in got if r["doc_id"] == large) == 960 and sum(r["size"] for r in got if r["doc_id"] is None) == 460
    assert len({r["bin_id"] for r in got if r["doc_id"] == large and r["size"] == 50}) == 3
    assert sorted(map(str, got)) == sorted(map(str, packing.pack(pieces.repartition(3), 100).collect()))


def test_best_fit_takes_tightest_compatible_bin():
    # Bins are left with 10, 20 and 30; the first holds the piece's source, the second its cluster.
    sizes, bits = [90, 80, 70, 10], [(1, 1), (2, 2), (4, 4), (1, 2)]
    assert packing.best_fit(sizes, bits, 100) == [0, 1, 2, 2]


def test_best_fit_equals_a_search_of_all_bins():
    rng = random.Random(11)
    for _ in range(40):
        sizes = [rng.randrange(1, 100) for _ in range(120)]
        bits = [(1 << rng.randrange(6), rng.choice([0, 0, 1, 2, 4])) for _ in sizes]
        bins, want = [], [0] * len(sizes)
        for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            fit = [(room - sizes[i], b) for b, (room, s, c) in enumerate(bins) if room >= sizes[i] and not (s & bits[i][0] or c & bits[i][1])]
            if not fit:
                bins.append((100, 0, 0))
                fit = [(100 - sizes[i], len(bins) - 1)]
            want[i] = min(fit)[1]
            room, s, c = bins[want[i]]
            bins[want[i]] = (room - sizes[i], s | bits[i][0], c | bits[i][1])
        assert packing.best_fit(sizes, bits, 100) == want


def test_copies_share_a_cluster(spark):
    rows = spark.createDataFrame([("A b\n c",), ("a  B c",), ("ab c",), (None,)], "t string")
    a, b, c, d = (r[0] for r in rows.select(packing.copies_cluster("t")).collect())
    assert a == b != c and F.lit(d) is not None


def test_near_copies_share_a_cluster(spark):
    rng = random.Random(9)
    words = [f"w{rng.randrange(5000)}" for _ in range(2000)]
    near = [*words[:-1], "other"]
    rows = [(1, "a", " ".join(words)), (None, "b", " ".join(near).upper()), (3, None, " ".join(words[::-1])), (4, "a", "\u00c9t\u00e9"), (5, "a", "\u00e9t\u00e9 ")]
    got = {r["doc_id"]: r for r in packing.near_clusters(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[1]["cluster"] == got[None]["cluster"] != got[3]["cluster"]
    assert got[4]["cluster"] == got[5]["cluster"] and got[None]["size"] == 2000 and got[3]["source"] is None
