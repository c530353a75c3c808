"""Operator edge cases on small rows built here (all values are made up for the tests)."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.functions import calendar_labels, calendar_parts, date_key, date_spine, surrogate_key
from starloom.functions.dates import epoch_micros_to_timestamp
from starloom.operators import quality as Q
from starloom.operators.merge import DuplicateKeyError, high_water_mark, merge_upsert
from starloom.operators.staging import newer_than_mark
from starloom.operators.scd import latest_version, scd2_intervals, version_in_force
from starloom.operators.windows import (hour_chunk, lower_median, month_chunk, neighbour_in_order,
                                        running_total)


def test_surrogate_key_known_values(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 15))], "id bigint, d date")
    row = df.select(surrogate_key("id").alias("a"), surrogate_key("id", "d").alias("b"),
                    surrogate_key(F.lit(None).cast("bigint")).alias("c")).first()
    assert row.a == "c4ca4238a0b923820dcc509a6f75849b"
    assert row.b == "6e5f4904a2efb7a71843cecf261f2c92"
    assert row.c == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_surrogate_key_null_position_matters(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert keys[0] != keys[1]


def test_epoch_micros_keep_microseconds_and_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1710498600123456,), (1710464400000000,), (None,)], "m bigint")
        rows = df.select(epoch_micros_to_timestamp("m").alias("ts")).select(
            "ts", F.col("ts").cast("date").alias("d")).collect()
        assert rows[0].ts == dt.datetime(2024, 3, 15, 10, 30, 0, 123456)
        assert rows[1].d == dt.date(2024, 3, 15)
        assert rows[2].ts is None and rows[2].d is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_timestamp_to_micros_ignores_session_zone_in_dst_gap(spark):
    from starloom.functions.dates import timestamp_to_epoch_micros

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        wall = [dt.datetime(2024, 3, 10, 2, 30, 0, 123456), dt.datetime(2024, 11, 3, 1, 30),
                dt.datetime(1969, 12, 31, 23, 59, 59, 500000)]
        df = spark.createDataFrame([(w,) for w in wall], "ts timestamp_ntz")
        got = [r.m for r in df.select(timestamp_to_epoch_micros("ts").alias("m")).collect()]
        want = [(w - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1) for w in wall]
        assert got == want
        back = [r.t for r in df.select(epoch_micros_to_timestamp(timestamp_to_epoch_micros("ts")).alias("t")).collect()]
        assert back == wall
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_calendar_parts_and_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15),), (dt.date(2024, 3, 17),)], "date_day date")
    rows = calendar_labels(calendar_parts(df)).withColumn("k", date_key("date_day")).collect()
    fri, sun = rows
    assert (fri.k, fri.quarter, fri.month_name, fri.day_of_week, fri.day_name, fri.is_weekend) == (
        20240315, 1, "03", 5, "Friday", False)
    assert (sun.day_of_week, sun.is_weekend) == (0, True)


def test_date_spine_bounds(spark):
    days = date_spine(spark, "2020-01-01", "2028-01-01")
    assert days.count() == 2922
    assert days.agg(F.max("date_day")).first()[0] == dt.date(2027, 12, 31)
    assert date_spine(spark, "2021-05-01", "2021-05-01").count() == 0


def test_scd2_intervals_same_day_and_current(spark):
    rows = [(1, 10, dt.date(2022, 1, 1)), (2, 10, dt.date(2022, 6, 1)),
            (3, 20, dt.date(2023, 1, 1)), (4, 20, dt.date(2023, 1, 1))]
    df = spark.createDataFrame(rows, "hid bigint, cid bigint, valid_from date")
    out = {r.hid: r for r in scd2_intervals(df, ["cid"], "valid_from", "hid").collect()}
    assert out[1].valid_to == dt.date(2022, 6, 1) and not out[1].is_current
    assert out[2].valid_to == dt.date(9999, 12, 31) and out[2].is_current
    assert out[3].valid_to == dt.date(2023, 1, 1) and not out[3].is_current
    assert out[4].is_current


def _random_events(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([1, 1, 1, 1, 2, 3, None])  # key 1 is hot
        sub = rnd.choice([7, 8])
        hour = rnd.randrange(0, 200)
        ts = None if rnd.random() < 0.02 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, seconds=rnd.randrange(0, 5))
        tid = rnd.randrange(0, n // 3)
        rows.append((key, sub, ts, tid, rnd.randrange(-5, 6)))
    return spark.createDataFrame(rows, "k bigint, s bigint, ts timestamp_ntz, tid bigint, v int")


def test_running_total_matches_plain_window(spark):
    df = _random_events(spark)
    got = running_total(df, ["k", "s"], ["ts", "tid"], "v", hour_chunk("ts"), "run")
    w = Window.partitionBy("k", "s").orderBy("ts", "tid")
    want = df.withColumn("run", F.sum("v").over(w))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.exceptAll(got).count() == 0


@pytest.mark.parametrize("direction", ["next", "previous"])
def test_neighbour_matches_lead_and_lag(spark, direction):
    df = _random_events(spark).dropDuplicates(["k", "s", "ts", "tid"])
    got = neighbour_in_order(df, ["k", "s"], ["ts", "tid"], ["tid", "v"], hour_chunk("ts"), "nb", direction)
    w = Window.partitionBy("k", "s").orderBy("ts", "tid")
    payload = F.struct("tid", "v")
    want = df.withColumn("nb", F.lead(payload).over(w) if direction == "next" else F.lag(payload).over(w))
    cols = want.columns
    got_rows = sorted((tuple(r[c] for c in cols) for r in got.select(*cols).collect()), key=repr)
    want_rows = sorted((tuple(r[c] for c in cols) for r in want.collect()), key=repr)
    assert got_rows == want_rows


def test_lower_median_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randrange(-300, 2000) / 100) for _ in range(501)]
    df = spark.createDataFrame(rows + [("a", None)], "g string, p double")
    got = {r.g: r.median for r in lower_median(df, ["g"], "p").collect()}
    for g in ["a", "b", "c", None]:
        vals = sorted(p for k, p in rows if k == g)
        assert got[g] == vals[(len(vals) + 1) // 2 - 1]


def test_latest_version_prefers_later_id_on_ties(spark):
    df = spark.createDataFrame([(1, 5, dt.date(2024, 1, 1), "x"), (2, 5, dt.date(2024, 1, 1), "y"),
                                (3, 5, dt.date(2023, 1, 1), "z")], "hid bigint, cid bigint, vf date, e string")
    row = latest_version(df, ["cid"], ["vf", "hid"]).first()
    assert (row.hid, row.e) == (2, "y")


def test_version_in_force_picks_covering_version(spark):
    versions = spark.createDataFrame(
        [(1, 1, dt.date(2024, 1, 10), dt.date(2024, 3, 5)), (1, 2, dt.date(2024, 3, 5), dt.date(9999, 12, 31))],
        "cid bigint, vid bigint, valid_from date, valid_to date")
    events = spark.createDataFrame(
        [(1, dt.date(2024, 1, 9)), (1, dt.date(2024, 3, 4)), (1, dt.date(2024, 3, 5)), (1, dt.date(2025, 7, 1)),
         (2, dt.date(2024, 3, 5)), (None, dt.date(2024, 3, 5)), (1, None)], "cid bigint, d date")
    got = [(r.cid, r.d, r.vid) for r in version_in_force(events, versions, "cid", "d", version_cols=["vid"]).collect()]
    assert (1, dt.date(2024, 1, 9), None) in got
    assert (1, dt.date(2024, 3, 4), 1) in got
    assert (1, dt.date(2024, 3, 5), 2) in got
    assert (1, dt.date(2025, 7, 1), 2) in got
    assert len(got) == 7


def test_check_unique_counts_repeats_and_ignores_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "x bigint")
    assert [tuple(r) for r in Q.check_unique(df, "x").collect()] == [("1", 3)]


def test_check_accepted_values(spark):
    df = spark.createDataFrame([("BUY",), ("HOLD",), ("HOLD",), (None,)], "t string")
    assert [tuple(r) for r in Q.check_accepted_values(df, "t", ["BUY", "SELL"]).collect()] == [("HOLD", 2)]


def test_check_relationships_date_outside_calendar(spark):
    from starloom.operators.dimensions import dim_date

    fact = spark.createDataFrame([(20280101,), (20240315,), (None,)], "date_sk int")
    out = Q.check_relationships(fact, "date_sk", dim_date(spark), "date_sk").collect()
    assert [tuple(r) for r in out] == [("20280101", 1)]


def test_check_not_before_same_day_passes(spark):
    fact = spark.createDataFrame([(1, "a", dt.datetime(2024, 3, 15, 0, 0, 0)),
                                  (2, "a", dt.datetime(2024, 3, 14, 23, 59, 59)),
                                  (3, "zz", dt.datetime(2000, 1, 1))],
                                 "trade_bk bigint, account_sk string, trade_timestamp timestamp_ntz")
    dim = spark.createDataFrame([("a", dt.date(2024, 3, 15))], "account_sk string, opened_date date")
    out = Q.check_not_before(fact, dim, "account_sk", "trade_timestamp", "opened_date",
                             ["trade_bk", "trade_timestamp"]).collect()
    assert [r.trade_bk for r in out] == [2]
    rule = Q.Rule("fact", "trade_timestamp", "before_account_opened", parent="dim")
    assert Q.quality_report({"fact": fact, "dim": dim}, [rule]).first()["failures"] == 1


def test_merge_upsert_replaces_inserts_and_rejects_repeats(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep"), (None, "nullkey")], "k bigint, v string")
    delta = spark.createDataFrame([(1, "new"), (3, "ins"), (None, "nullnew")], "k bigint, v string")
    out = sorted((r.k or -1, r.v) for r in merge_upsert(target, delta, ["k"]).collect())
    assert out == [(-1, "nullkey"), (-1, "nullnew"), (1, "new"), (2, "keep"), (3, "ins")]
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, delta.unionByName(delta.where("k = 1")), ["k"])


def test_month_chunk_is_monotonic(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),)], "d date")
    a, b = [r.c for r in df.select(month_chunk("d").alias("c")).collect()]
    assert b == a + 1


def test_lookup_with_derived_key_equals_lookup_of_stored_key(spark):
    from starloom.operators.lookup import KeyLookup, lookup_surrogate_keys

    fact = spark.createDataFrame([(1,), (2,), (None,), (1,)], "account_id bigint")
    dim = spark.createDataFrame([(1,), (1,), (3,)], "account_bk bigint").withColumn(
        "account_sk", surrogate_key("account_bk"))
    a = lookup_surrogate_keys(fact, [KeyLookup("account_id", dim, "account_bk", "account_sk", "sk")])
    b = lookup_surrogate_keys(fact, [KeyLookup("account_id", dim, "account_bk", "account_sk", "sk",
                                               derive=surrogate_key)])
    rows_a = sorted((r.account_id or -1, r.sk or "") for r in a.collect())
    rows_b = sorted((r.account_id or -1, r.sk or "") for r in b.collect())
    assert rows_a == rows_b and len(rows_a) == 4


def test_rows_past_the_mark(spark):
    times = [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 2, 0, 0, 0, 1), None]
    rows = spark.createDataFrame(list(enumerate(times)), "i int, t timestamp_ntz")
    mark = high_water_mark(rows.where("i < 2"), "t")
    assert mark == times[1] and high_water_mark(rows.where("t is null"), "t") is None
    assert [r.i for r in newer_than_mark(rows, "t", mark).collect()] == [2]
    assert newer_than_mark(rows, "t", None).count() == 0
    assert [r.i for r in newer_than_mark(rows, "i", 1).collect()] == [2, 3]


def test_lookups_that_nobody_uses_cost_no_join(spark):
    from starloom.operators.lookup import KeyLookup, lookup_surrogate_keys

    fact, dim = spark.range(9).withColumnRenamed("id", "k"), spark.range(5).selectExpr("id bk", "id sk")
    for derive in (None, surrogate_key):
        found = lookup_surrogate_keys(fact, [KeyLookup("k", dim, "bk", "sk", "sk", derive)])
        plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" in plan(found) and "Join" not in plan(found.select("k"))
