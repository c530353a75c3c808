"""Fill-in-middle outputs against a plain version on made-up texts."""

import hashlib
import random
import re

import numpy as np

from starloom.llm import infill


def plain(doc_id, text, rate, suffix_first):
    """n, form, prefix length, middle length and output, one character at a time."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice("ab\n é漢🎉<SPM>$1\\\0\r") for _ in range(rng.choice([1, 5, 9, 60, 700]))) for _ in range(600)]
    odd = [None, "", "\n", "\n\n\n", "x", "x\n", "one <P> marker", "<", "<S\n>", "é\n" * 9000, "long " * 40_000, "a\nb\n" * 30_000 + "end"]
    return odd + made


def test_outputs_match_plain_version(spark, monkeypatch):
    monkeypatch.setattr(infill, "CALL_BYTES", 50_000)
    rows = [(i, t) for i, t in enumerate(texts())] + [(None, "no\nid\nat all"), (7, "x\ny"), (7, "x\ny"), (2 ** 60 + 1, "1\n2\n3")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, output string")
    for rate, suffix_first in ((100, 50), (60, 0)):
        found = docs.select("doc_id", "text", infill.fill_in_middle("text", "doc_id", rate=rate, suffix_first=suffix_first).alias("fim"))
        got = found.select("doc_id", "text", "fim.*", infill.restore("fim.output", "fim.form").alias("restored")).collect()
        assert len(got) == len(rows)
        for doc_id, text, *values, restored in got:
            assert tuple(values) == plain(doc_id, text, rate, suffix_first)
            assert restored == (text or "")
    assert {r["form"] for r in got} == {"plain", "psm"}


def test_documents_table(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(texts()[:40])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {(i, *(v := plain(i, t, 100, 50))[:4], sha(v[4]), sha(t or "")) for i, t in rows}
    assert {tuple(r) for r in infill.rearrange_documents(spark, str(tmp_path)).collect()} == want


def test_marked_bytes():
    data = bytes(np.random.default_rng(1).integers(0, 256, 8000, dtype=np.uint8)) + bytes(range(256)) * 4
    words = np.frombuffer(data, "<u8")
    for byte in (0, 10, 127, 128, 255):
        places = np.array([i for i, x in enumerate(data) if x == byte])
        marks = infill.Marks(infill.equal_bytes(words, byte))
        assert (marks.find(np.arange(1, len(places) + 1)) == places).all()
        assert (marks.count(places) == np.arange(len(places))).all()
    assert infill.Marks(infill.inner_bytes(words)).before[-1] == sum(0x80 <= x < 0xC0 for x in data)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert empty.select(infill.fill_in_middle("text", "doc_id")).count() == 0
