"""Stopped and failing writers leave stored tables readable."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.lookup import KeyLookup, lookup_surrogate_keys
from starloom.operators.scd import version_in_force
from starloom.plans import customers
from starloom.sources import ingest, storage
from starloom.sources.catalog import Sources, source_scan
from starloom.sources.publish import PublishedTable


def test_a_commit_file_appears_whole_and_once(spark, tmp_path):
    path = f"{tmp_path}/v000001.commit"
    storage.write_text(spark, path, "first")
    with pytest.raises(Exception):
        storage.write_text(spark, path, "second")
    assert storage.read_text(spark, path) == "first"
    assert [n for n in os.listdir(tmp_path) if not n.endswith(".crc")] == ["v000001.commit"]


def test_a_stop_during_the_commit_keeps_the_old_version(spark, tmp_path, monkeypatch):
    table = PublishedTable(spark, str(tmp_path))
    table.publish(spark.range(3))
    rows = spark.range(5)
    monkeypatch.setattr(storage, "write_text", lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
    with pytest.raises(KeyboardInterrupt):
        table.publish(rows)
    monkeypatch.undo()
    assert table.read().count() == 3
    table.publish(rows)
    assert table.read().count() == 5


def test_a_failing_second_writer_leaves_the_first_alone(spark, tmp_path, monkeypatch):
    first, second = PublishedTable(spark, str(tmp_path)), PublishedTable(spark, str(tmp_path))
    monkeypatch.setattr(PublishedTable, "_next_number", lambda self: 1)
    first.publish(spark.range(3))
    with pytest.raises(Exception):
        second.publish(spark.range(9))
    with pytest.raises(Exception):
        second.publish(spark.range(9).select(F.raise_error(F.lit("stop")).cast("long").alias("id")))
    assert first.read().count() == 3


def test_failed_and_stopped_landing_keep_the_table(spark, tmp_path, monkeypatch):
    target = f"{tmp_path}/raw/t"
    ingest.replace_folder(spark, spark.range(3), target)
    rename = storage.rename
    monkeypatch.setattr(storage, "rename", lambda s, a, b: "_staging" not in a and rename(s, a, b))
    with pytest.raises(OSError):
        ingest.replace_folder(spark, spark.range(5), target)
    assert spark.read.parquet(target).count() == 3

    def stop(s, a, b):
        if "_staging" in a:
            raise KeyboardInterrupt
        return rename(s, a, b)

    monkeypatch.setattr(storage, "rename", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest.replace_folder(spark, spark.range(5), target)
    monkeypatch.undo()
    landed = Sources.landing(str(tmp_path), names=["t"])
    assert not storage.exists(spark, target) and source_scan(spark, landed, "t").count() == 3
    ingest.replace_folder(spark, spark.range(7), target)
    assert source_scan(spark, landed, "t").count() == 7


def test_bytes_of_an_empty_table(spark, tmp_path):
    spark.range(0).write.parquet(f"{tmp_path}/t")
    row = ingest.extract_audit(spark, {"t": f"{tmp_path}/t"}).first()
    assert row["rows"] == 0 and row["bytes"] > 0


def test_customers_that_differ_in_any_column_stay_apart(spark, tmp_path):
    spark.sql("""select 1L customer_id, 'A' first_name, 'B' last_name, date'1990-01-01' date_of_birth, e email
                 from values ('x'), ('y'), ('y') t(e)""").write.parquet(f"{tmp_path}/customers.parquet")
    spark.sql("""select 5L customer_history_id, 1L customer_id, 'x' email, 'a' address_line, 'c' city, 'p' postcode,
                 date'2020-01-01' valid_from""").write.parquet(f"{tmp_path}/customer_history.parquet")
    assert customers.customer_snapshot_as_of(spark, str(tmp_path)).count() == 2


def test_a_hot_key_is_split_in_the_lookup(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        fact = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id")).alias("k"), F.uuid().alias("x"))
        dim = spark.range(500).selectExpr("id % 400 bk", "concat('s', id % 400) sk")
        found = lookup_surrogate_keys(fact, [KeyLookup("k", dim, "bk", "sk", "sk")])
        assert len(found.where("sk = 's7'").collect()) == 100_001
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_versions_of_far_future_and_undated_events(spark):
    versions = spark.sql("""select * from values (1, date'2020-01-10', date'2020-03-01', 'a'), (1, date'2020-03-01', date'2020-03-01', 'b'),
                            (1, date'2020-03-01', date'9999-12-31', 'c') t(k, valid_from, valid_to, v)""")
    events = spark.sql("""select k, cast(d as date) d from values (1, '2020-01-09'), (1, '2020-02-29'), (1, '2020-03-01'), (1, '2262-01-01'),
                          (1, null), (null, '2021-01-01'), (2, '2021-01-01'), (1, '2020-02-29') t(k, d)""")
    got = version_in_force(events, versions, "k", "d", version_cols=["v"])
    assert sorted((str(r["k"]), str(r["d"]), str(r["v"])) for r in got.collect()) == sorted([
        ("1", "2020-01-09", "None"), ("1", "2020-02-29", "a"), ("1", "2020-02-29", "a"), ("1", "2020-03-01", "c"), ("1", "2262-01-01", "c"),
        ("1", "None", "None"), ("None", "2021-01-01", "None"), ("2", "2021-01-01", "None")])
    undated = events.where("d is null")
    assert version_in_force(undated, versions, "k", "d", version_cols=["v"]).count() == 1
