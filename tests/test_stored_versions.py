"""Upserts that append, and expiry of old versions beside slow readers and failed writers."""

import os
import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.merge import UpsertTable
from starloom.sources import publish, storage
from starloom.sources.publish import PublishedTable


def data_folders(root):
    return sorted(n for n in os.listdir(root) if n.startswith("v") and os.path.isdir(f"{root}/{n}"))


def test_upserts_in_any_order_keep_the_newest_image(spark, tmp_path):
    rng = random.Random(1)
    table, want, written = UpsertTable(spark, str(tmp_path), "k", "version"), {}, []
    assert table.read() is None
    append = table.table.append
    table.table.append = lambda df, kept, *a, **b: written.append(df.count()) or append(df, kept, *a, **b)
    for n in [400, 30, 5, 0, 5, 20, 3, 3, 3]:
        rows = {rng.randrange(500): (rng.randrange(100), rng.random()) for _ in range(n)}
        table.upsert(spark.createDataFrame([(k, *v) for k, v in rows.items()], "k long, version int, x double"), {"last": n})
        for k, v in rows.items():
            want[k] = max(v, want.get(k, v))
        assert {r["k"]: (r["version"], r["x"]) for r in table.read().collect()} == want
        assert table.table.current().meta["last"] == n
    sizes = table.table.current().meta["sizes"]
    assert all(a > b for a, b in zip(sizes, sizes[1:]))
    # Small upserts never rewrote the first, large one.
    assert max(written[1:]) < 100


def test_expiry_spares_readers_and_the_current_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path))
    for n in range(5):
        table.publish(spark.range(n + 1))
    with table.reading(3) as slow:
        for _ in range(2):
            assert table.expire() == ({1: "removed", 2: "removed", 3: "in_use", 4: "removed", 5: "current"} if _ == 0 else {3: "in_use", 5: "current"})
            assert slow.count() == 3 and len(data_folders(tmp_path)) == 2
    assert table.expire() == {3: "removed", 5: "current"}
    assert len(data_folders(tmp_path)) == 1 and table.read().count() == 5
    with pytest.raises(FileNotFoundError):
        with table.reading(3):
            pass
    assert not [n for n in os.listdir(tmp_path) if ".reader-" in n or ".expired" in n]


def test_expiry_clears_what_a_failed_writer_left(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    monkeypatch.setattr(storage, "write_text", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.publish(spark.range(9))
    monkeypatch.undo()
    assert len(data_folders(tmp_path)) == 2
    assert table.expire() == {1: "current"}
    assert len(data_folders(tmp_path)) == 1 and table.read().count() == 3


def test_shared_and_foreign_folders_stay(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path))
    rows = spark.range(20).withColumn("p", F.col("id") % 2)
    base = table.publish(rows, partition_by="p")
    table.publish_partitions(rows.where("p = 1"), "p", {"p=1"}, base)
    assert table.expire() == {1: "removed", 2: "current"}
    assert table.read().count() == 20  # the new version still uses a folder of the old one
    table.publish(spark.range(2))
    monkeypatch.setattr(publish, "_written", {})
    monkeypatch.setattr(publish, "_committed", set())  # as in a later run
    assert table.expire() == {2: "kept", 3: "current"}
    assert len(data_folders(tmp_path)) == 3


def test_a_reader_that_comes_too_late_gets_the_current_version(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path))
    table.publish(spark.range(1))
    write = storage.write_text

    def publish_meanwhile(s, path, text):
        if ".reader-" in path and table.current().number == 1:
            table.publish(spark.range(2))
            table.expire()
        write(s, path, text)

    monkeypatch.setattr(storage, "write_text", publish_meanwhile)
    with table.reading() as rows:
        assert rows.count() == 2
