import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.operators.merge import latest_images
from starloom.plans import analytics as A
from starloom.plans import incremental as I
from starloom.plans import streams as S
from starloom.streaming import feeds
from tests.compare import assert_matches, rows_equal

CASES = [
    (S.stream_trade_increments_upsert, S.STREAM_TRADE_INCREMENTS_UPSERT_SQL),
    (S.stream_batch_totals, S.STREAM_BATCH_TOTALS_SQL),
    (S.stream_trade_validation, S.STREAM_TRADE_VALIDATION_SQL),
    (S.stream_fact_trades_incremental, I.FACT_TRADES_INCREMENTAL_SQL),
    (S.stream_oversold_alerts, S.STREAM_OVERSOLD_ALERTS_SQL),
    (S.stream_feed_lateness, A.FEED_LATENESS_BY_BATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stream_matches_sql(spark, data_dir, job, sql, which):
    d = f"{data_dir}/{which}"
    assert_matches(job(spark, d), sql, d)


def _land_feed_in_pieces(spark, source_dir, folder, order):
    """Write the feed as several files, batches in the given order, one write each."""
    feed = spark.read.parquet(f"{source_dir}/trade_increments.parquet")
    for b in order:
        feed.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(folder)


def test_upsert_keeps_newest_image_whatever_the_arrival_order(spark, small_dir):
    root = tempfile.mkdtemp(prefix="upsert-")
    _land_feed_in_pieces(spark, small_dir, f"{root}/feed", [6, 2, 5, 1, 3, 4])
    out = feeds.upsert_latest_images(spark, f"{root}/feed", f"{root}/t", f"{root}/ck",
                                     max_files_per_trigger=1)
    expected = spark.read.parquet(f"{small_dir}/trade_increments.parquet")
    expected = latest_images(expected.select(*feeds.FEED_COLUMNS), "trade_id", "batch_id")
    ok, msg = rows_equal(out.select(*feeds.FEED_COLUMNS).collect(),
                         expected.select(*feeds.FEED_COLUMNS).collect(), feeds.FEED_COLUMNS)
    assert ok, msg


def test_upsert_restart_neither_loses_nor_repeats(spark, small_dir):
    root = tempfile.mkdtemp(prefix="restart-")
    _land_feed_in_pieces(spark, small_dir, f"{root}/feed", [1, 2, 3])
    feeds.upsert_latest_images(spark, f"{root}/feed", f"{root}/t", f"{root}/ck", max_files_per_trigger=1)
    _land_feed_in_pieces(spark, small_dir, f"{root}/feed", [4, 5, 6])
    out = feeds.upsert_latest_images(spark, f"{root}/feed", f"{root}/t", f"{root}/ck", max_files_per_trigger=1)
    expected = latest_images(
        spark.read.parquet(f"{small_dir}/trade_increments.parquet").select(*feeds.FEED_COLUMNS), "trade_id", "batch_id")
    assert out.count() == expected.count()
    assert out.select(*feeds.FEED_COLUMNS).exceptAll(expected.select(*feeds.FEED_COLUMNS)).count() == 0


def test_validation_restart_does_not_repeat_rows(spark, small_dir):
    from starloom.plans.streams import _tag_feed

    root = tempfile.mkdtemp(prefix="validate-")
    acc = spark.read.parquet(f"{small_dir}/accounts.parquet")
    sec = spark.read.parquet(f"{small_dir}/securities.parquet")
    _land_feed_in_pieces(spark, small_dir, f"{root}/feed", [1, 2, 3])
    feeds.validate_stream(spark, f"{root}/feed", acc, sec, f"{root}/out", f"{root}/ck", _tag_feed,
                          max_files_per_trigger=1)
    _land_feed_in_pieces(spark, small_dir, f"{root}/feed", [4, 5, 6])
    valid, quarantine = feeds.validate_stream(spark, f"{root}/feed", acc, sec, f"{root}/out", f"{root}/ck",
                                              _tag_feed, max_files_per_trigger=1)
    total = spark.read.parquet(f"{small_dir}/trade_increments.parquet").count()
    assert valid.count() + quarantine.count() == total
    assert quarantine.groupBy("trade_id", "batch_id").count().where("count > 1").count() == 0


def test_batch_totals_over_several_files_match_sql(spark, small_dir):
    root = tempfile.mkdtemp(prefix="totals-")
    _land_feed_in_pieces(spark, small_dir, f"{root}/feed", [3, 1, 2, 6, 4, 5])
    sec = spark.read.parquet(f"{small_dir}/securities.parquet")
    out = feeds.batch_totals(spark, f"{root}/feed", sec, f"{root}/totals", f"{root}/ck", max_files_per_trigger=2)
    from tests.compare import duck

    want = duck(small_dir).execute(S.STREAM_BATCH_TOTALS_SQL).fetchall()
    ok, msg = rows_equal([tuple(r) for r in out.collect()], want, out.columns)
    assert ok, msg


def test_lateness_does_not_depend_on_the_order_of_files(spark, small_dir):
    from tests.compare import duck

    root = tempfile.mkdtemp(prefix="late-")
    _land_feed_in_pieces(spark, small_dir, f"{root}/feed", [6, 2, 3, 1, 5, 4])
    out = feeds.lateness_stream(spark, f"{root}/feed", f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    want = duck(small_dir).execute(A.FEED_LATENESS_BY_BATCH_SQL).fetchall()
    ok, msg = rows_equal([tuple(r) for r in out.collect()], want, out.columns)
    assert ok, msg


def _fact_of_stream(spark, source_dir, pieces):
    """The fact after streaming the feed in the given pieces, one per micro-batch."""
    from starloom.operators.staging import stage_trades

    root = tempfile.mkdtemp(prefix="fact-")
    for piece in pieces:
        piece.coalesce(1).write.mode("append").parquet(f"{root}/feed")
    loader = I.fact_loader(spark, source_dir, root)
    loader.full_build(stage_trades(spark.read.parquet(f"{source_dir}/trades.parquet")), kind="first")
    feeds.fact_stream(spark, f"{root}/feed", loader, f"{root}/ck", max_files_per_trigger=1)
    return loader.read()


def test_fact_of_split_batches_equals_the_batch_load(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/trade_increments.parquet")
    halves = [feed.where((F.col("batch_id") == b) & (F.col("trade_id") % 2 == half)) for b in (1, 2, 3, 4, 5, 6) for half in (0, 1)]
    assert_matches(_fact_of_stream(spark, small_dir, halves), I.FACT_TRADES_INCREMENTAL_SQL, small_dir)


def test_an_older_batch_never_replaces_newer_rows(spark, small_dir):
    feed = spark.read.parquet(f"{small_dir}/trade_increments.parquet")
    one = feed.where("batch_id = 5 and trade_timestamp is not null").limit(1)
    trade = one.first()["trade_id"]
    older = one.withColumn("batch_id", F.lit(4)).withColumn("quantity", F.lit(123456))
    fresh = one.withColumn("batch_id", F.lit(4)).withColumn("trade_id", F.lit(10 ** 12))
    fact = _fact_of_stream(spark, small_dir, [one, older.unionByName(fresh)])
    assert [r["quantity"] for r in fact.where(F.col("trade_bk") == trade).collect()] == [one.first()["quantity"]]
    assert fact.where(F.col("trade_bk") == 10 ** 12).count() == 1


def test_streams_find_the_feed_like_batch_jobs(spark, small_dir):
    root = tempfile.mkdtemp(prefix="layout-")
    for name in ("accounts", "securities", "trade_increments"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(2).write.parquet(f"{root}/{name}")
    assert S.stream_trade_validation(spark, root).count() == S.stream_trade_validation(spark, small_dir).count() > 0
    with pytest.raises(FileNotFoundError):
        S.stream_feed_lateness(spark, tempfile.mkdtemp(prefix="empty-"))


def test_late_rows_correct_alerts(spark, tmp_path):
    feed = ("trade_id long, account_id long, security_id long, trade_type string, quantity int, price double, "
            "trade_timestamp timestamp_ntz, batch_id int, extracted_at timestamp_ntz")
    day = [dt.datetime(2026, 7, d) for d in range(1, 6)]
    pieces = [  # made up: each list arrives as a file of its own
        [(1, 10, 1, "SELL", 8, None, day[2], 1, None), (2, 10, 1, "SELL", 3, None, day[3], 1, None), (9, 10, 1, "SELL", 99, None, day[0], 1, None)],
        [(4, 11, 1, "SELL", 2, None, day[0], 2, None), (5, 12, 1, "SELL", 1, None, day[0], 2, None)],
        [(3, 10, 1, "BUY", 2, None, day[1], 1, None), (4, 12, 2, "BUY", 1, None, day[4], 1, None)],
    ]
    trades = spark.createDataFrame([(9,)], "trade_id long")
    opening = spark.createDataFrame([(10, 1, 5)], "account_id long, security_id long, net_quantity long")
    want = [
        {(1, 5), (2, -3)},
        {(1, 5), (2, -3), (4, 0), (5, 0)},
        {(1, 7), (2, -1), (5, 0)},  # more was held, and trade 4 turns out to be a correction
    ]
    for rows, alerts in zip(pieces, want):
        spark.createDataFrame(rows, feed).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        got = feeds.oversold_alerts(spark, f"{tmp_path}/feed", trades, opening, f"{tmp_path}/out", f"{tmp_path}/ck")
        assert {(r.trade_id, r.units_held) for r in got.collect()} == alerts
