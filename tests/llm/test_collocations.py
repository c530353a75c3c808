"""Collocations against a plain version on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from starloom.llm import collocations


def plain(rows, longest, least, within, top):
    counts, out = defaultdict(Counter), []
    n = Counter()
    for lang, text in rows:
        lang, text = lang or "und", (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in found.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= within * f[p[i:i + k]]}
        ranked = []
        for p, a in found.items():
            if p not in covered:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_rows():
    rng = random.Random(5)
    words = ["the", "The", "of", "a", "new", "york", "city", "é", "É", "漢字", "x y", "don't", "\x85"] + [f"w{i}" for i in range(60)]
    rows = []
    for i in range(700):
        text = "".join(rng.choice(words[:9] if rng.random() < 0.6 else words) + rng.choice([" "] * 9 + ["  ", "\t", ", ", ".", "\n", "\r\n"])
                       for _ in range(rng.choice([0, 1, 2, 30, 60])))
        rows.append((rng.choice(["en"] * 5 + ["fr", None, "und"]), text))
    return rows + [("en", None), ("de", "one two"), ("en", "new york city " * 3000)] + rows[:50]


@pytest.mark.parametrize("longest, group, gathered, top", [(3, 400_000, 600_000, 2000), (3, 500, 300, 25), (4, 2000, 5000, 2000), (2, 900, 900, 2000)])
def test_matches_plain_version(spark, monkeypatch, longest, group, gathered, top):
    monkeypatch.setattr(collocations, "GROUP", group)
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(3)
    got = collocations.collocations(docs, longest, 10, 50, top).collect()
    assert sorted(map(tuple, got)) == plain(rows, longest, 10, 50, top)


def test_products_beyond_64_bits(spark, monkeypatch):
    big = 10 ** 12 + 7
    counts = [("en", "a b", big), ("en", "a", big + 5), ("en", "b", 3 * big)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: (
        spark.createDataFrame(counts, "lang string, phrase string, f long"), spark.createDataFrame([("en", 9)], "lang string, n long")))
    got = collocations.collocations(None).collect()
    assert [tuple(r) for r in got] == [("en", 1, "a b", big, big + 5, 3 * big, 9, 10 ** 6 * big * big // ((big + 5) * 3 * big))]


def test_groups_hold_what_they_may():
    sizes = np.array([5, 0, 30, 9, 1, 12, 3, 3, 10])
    first, groups = collocations.group_cells(sizes, 10)
    assert groups.tolist() == [1, 1, 3, 1, 1, 2, 1, 1, 1]
    held = Counter()
    for c, n in enumerate(sizes):
        for g in range(groups[c]):
            held[first[c] + g] += n / groups[c]
    assert max(held.values()) <= 10 and len(held) == 9


def test_no_documents(spark):
    for rows in ([], [("en", None)], [("en", " . ")]):
        assert collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0
