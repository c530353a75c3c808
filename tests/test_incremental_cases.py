"""Incremental fact load on tiny tables built here (every row is made up for the test)."""

import datetime as dt
import tempfile

import pytest

from starloom.operators import key_index
from starloom.operators.merge import DuplicateKeyError
from starloom.plans import incremental as I
from starloom.sources import publish, storage
from tests.compare import assert_matches

EPOCH = dt.datetime(1970, 1, 1)


def _micros(t):
    return None if t is None else int((t - EPOCH).total_seconds() * 1_000_000)


def _source(spark, trades, feed):
    d = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame([(1, 1, "ISA", "Active", dt.date(2020, 1, 1))],
                          "account_id bigint, customer_id bigint, account_type string, account_status string, "
                          "opened_date date").write.parquet(f"{d}/accounts.parquet")
    spark.createDataFrame([(1, "AAA", "A plc", "Equity", "Tech", "GBP")],
                          "security_id bigint, ticker string, security_name string, asset_class string, "
                          "sector string, currency string").write.parquet(f"{d}/securities.parquet")
    spark.createDataFrame([(tid, 1, 1, "BUY", 1, price, _micros(ts)) for tid, price, ts in trades],
                          "trade_id bigint, account_id bigint, security_id bigint, trade_type string, "
                          "quantity int, price double, trade_timestamp bigint").write.parquet(f"{d}/trades.parquet")
    spark.createDataFrame([(tid, 1, 1, "BUY", 1, price, ts, b, dt.datetime(2026, 12, 31)) for tid, price, ts, b in feed],
                          "trade_id bigint, account_id bigint, security_id bigint, trade_type string, quantity int, "
                          "price double, trade_timestamp timestamp_ntz, batch_id int, extracted_at timestamp_ntz"
                          ).write.parquet(f"{d}/trade_increments.parquet")
    return d


MARK = dt.datetime(2026, 6, 30, 12, 0, 0)


def _rows(df):
    return sorted((r.trade_bk, r.price, r.trade_timestamp) for r in df.collect())


def test_mark_rules(spark):
    trades = [(1, 10.0, dt.datetime(2026, 3, 1)), (2, 20.0, MARK)]
    feed = [
        (3, 30.0, MARK + dt.timedelta(seconds=1), 1),   # new, after the mark: inserted
        (4, 40.0, MARK, 1),                              # new, at the mark: skipped
        (5, 50.0, MARK - dt.timedelta(days=1), 1),       # new, before: skipped
        (1, 11.0, dt.datetime(2026, 3, 1), 1),           # correction keeping its time: skipped
        (2, 21.0, dt.datetime(2026, 8, 2), 2),           # correction moved past the mark: replaced
        (6, 60.0, None, 2),                              # null time: skipped
    ]
    d = _source(spark, trades, feed)
    rows = _rows(I.fact_trades_incremental(spark, d))
    assert rows == [(1, 10.0, dt.datetime(2026, 3, 1)), (2, 21.0, dt.datetime(2026, 8, 2)),
                    (3, 30.0, MARK + dt.timedelta(seconds=1))]
    audit = {r.batch_id: r for r in I.incremental_load_audit(spark, d).collect()}
    assert (audit[1].rows_received, audit[1].rows_loaded, audit[1].rows_skipped) == (4, 1, 3)
    assert (audit[2].rows_loaded, audit[2].rows_replaced) == (1, 1)
    assert audit[2].mark_before == MARK + dt.timedelta(seconds=1)
    assert audit[2].mark_after == dt.datetime(2026, 8, 2)
    skipped = {(r.trade_id, r.batch_id): r.known for r in I.skipped_increment_rows(spark, d).collect()}
    assert skipped == {(4, 1): False, (5, 1): False, (1, 1): True, (6, 2): False}


def test_repeated_key_in_batch_is_rejected_and_target_untouched(spark):
    trades = [(1, 10.0, MARK)]
    feed = [(7, 70.0, MARK + dt.timedelta(days=1), 1), (7, 71.0, MARK + dt.timedelta(days=2), 1)]
    d = _source(spark, trades, feed)

    root = storage.new_run_folder(spark, "dup")
    loader = I.fact_loader(spark, d, root)
    with pytest.raises(DuplicateKeyError):
        I.run_incremental_load(spark, d, loader)
    v = loader.current()
    assert v.meta["kind"] == "first"
    assert _rows(loader.read()) == [(1, 10.0, MARK)]


def test_stop_between_write_and_commit_then_restart(spark, monkeypatch):
    trades = [(1, 10.0, MARK), (2, 20.0, dt.datetime(2026, 1, 5))]
    feed = [(3, 30.0, dt.datetime(2026, 7, 3), 1), (2, 22.0, dt.datetime(2026, 8, 9), 2),
            (4, 40.0, dt.datetime(2026, 9, 1), 3), (3, 33.0, dt.datetime(2026, 9, 2), 3)]
    d = _source(spark, trades, feed)
    expected = _rows(I.fact_trades_incremental(spark, d))


    root = storage.new_run_folder(spark, "crash")
    loader = I.fact_loader(spark, d, root)
    real_commit = publish.PublishedTable._commit
    calls = {"n": 0}

    def failing_commit(self, n, parts, meta):
        calls["n"] += 1
        if meta.get("audit") and meta["audit"]["batch_id"] == 2:
            raise RuntimeError("stopped before the commit")
        return real_commit(self, n, parts, meta)

    monkeypatch.setattr(publish.PublishedTable, "_commit", failing_commit)
    with pytest.raises(RuntimeError):
        I.run_incremental_load(spark, d, loader)
    # Readers still see the target as it was after batch 1.
    assert _rows(loader.read()) == sorted([(1, 10.0, MARK), (2, 20.0, dt.datetime(2026, 1, 5)),
                                           (3, 30.0, dt.datetime(2026, 7, 3))])
    monkeypatch.setattr(publish.PublishedTable, "_commit", real_commit)
    restarted = I.fact_loader(spark, d, root)
    I.run_incremental_load(spark, d, restarted)
    assert _rows(restarted.read()) == expected
    # Running the whole load again changes nothing.
    I.run_incremental_load(spark, d, restarted)
    assert _rows(restarted.read()) == expected


def test_empty_target_loads_everything(spark):
    trades = [(1, 10.0, MARK)]
    d = _source(spark, trades, [(2, 20.0, MARK - dt.timedelta(days=400), 1)])
    from starloom.operators.staging import stage_trades
    from starloom.plans.common import table

    root = storage.new_run_folder(spark, "empty")
    loader = I.fact_loader(spark, d, root)
    loader.full_build(stage_trades(table(spark, d, "trades")).limit(0), kind="first")
    assert loader.current().meta["rows"] == 0
    I.run_incremental_load(spark, d, loader)
    # An empty target counts as a first run: trades load, then the batch meets the new mark.
    assert _rows(loader.read()) == [(1, 10.0, MARK)]


def test_batch_rewrites_only_the_months_it_touches(spark):
    trades = [(1, 10.0, dt.datetime(2026, 1, 5)), (2, 20.0, dt.datetime(2026, 2, 5)),
              (3, 30.0, dt.datetime(2026, 3, 5)), (4, 40.0, MARK)]
    # Batch 1: a new trade in July and a correction that moves trade 2 out of February.
    feed = [(5, 50.0, dt.datetime(2026, 7, 1), 1), (2, 21.0, dt.datetime(2026, 7, 2), 1)]
    d = _source(spark, trades, feed)

    root = storage.new_run_folder(spark, "parts")
    loader = I.fact_loader(spark, d, root)
    from starloom.operators.staging import stage_trades
    from starloom.plans.common import table

    first = loader.full_build(stage_trades(table(spark, d, "trades")), kind="first")
    I.run_incremental_load(spark, d, loader)
    after = loader.current()

    def by_month(parts):
        return {p.rsplit("/", 1)[-1]: p.rsplit("/", 2)[-2] for p in parts}

    before_m, after_m = by_month(first.parts), by_month(after.parts)
    # January and March are untouched: the new version points at the first build's folders.
    assert after_m["trade_month=202601"] == before_m["trade_month=202601"]
    assert after_m["trade_month=202603"] == before_m["trade_month=202603"]
    # February lost its only row and disappears; July is new.
    assert "trade_month=202602" not in after_m
    assert after_m["trade_month=202607"] != before_m.get("trade_month=202607")
    assert after.meta["rows"] == 5


def test_batch_searches_only_months_that_can_hold_its_keys(spark, monkeypatch):
    trades = [(100 * m + i, 10.0, dt.datetime(2025, m, 1 + i)) for m in range(1, 13) for i in range(20)] + [(5000, 1.0, MARK)]
    # One correction of a trade in March, one of a trade in September, and new trades.
    feed = [(305, 11.0, MARK + dt.timedelta(days=1), 1), (907, 12.0, MARK + dt.timedelta(days=2), 1)] + [
        (6000 + i, 1.0, MARK + dt.timedelta(days=3), 1) for i in range(50)]
    d = _source(spark, trades, feed)
    loader = I.fact_loader(spark, d, storage.new_run_folder(spark, "searched"))
    searched, months_with = [], loader.months_with
    monkeypatch.setattr(loader, "months_with", lambda *a: searched.append(months_with(*a)) or searched[-1])
    audit, = I.run_incremental_load(spark, d, loader)
    assert sorted(p.rsplit("=", 1)[-1] for p in searched[0]) == ["202503", "202509"]
    assert (audit.rows_loaded, audit.rows_replaced) == (52, 2)
    assert loader.read().count() == len(trades) + 50
    # The index follows the data: the moved trades are now found in July.
    ids = spark.createDataFrame([(305,), (6001,), (None,)], "trade_id bigint")
    assert [p.rsplit("=", 1)[-1] for p in months_with(ids, loader.current())] == ["202607"]


def test_a_large_batch_goes_to_the_fact_without_the_index(spark, monkeypatch):
    trades = [(i, 10.0, dt.datetime(2026, 1 + i % 5, 5)) for i in range(500)] + [(999, 1.0, MARK)]
    day = lambda n: MARK + dt.timedelta(days=n)
    feed = [(i if i < 4 else 1000 + i, 2.0, day(1), 1) for i in range(key_index.TELLING + 1)] + [(0, 3.0, day(2), 2), (4, 3.0, day(2), 2)]
    d = _source(spark, trades, feed)
    loader = I.fact_loader(spark, d, storage.new_run_folder(spark, "large"))
    asked, months_with = [], loader.months_with
    monkeypatch.setattr(loader, "months_with", lambda *a: asked.append(a) or months_with(*a))
    assert [a.rows_replaced for a in I.run_incremental_load(spark, d, loader)] == [4, 2]
    assert len(asked) == 1  # for the second batch
    newest = {t[0]: t[:3] for t in trades + feed}
    assert _rows(loader.read()) == sorted(newest.values())


def test_large_batches_search_the_stored_months_once(spark, monkeypatch):
    trades = [(i, 10.0, dt.datetime(2026, 1 + i % 5, 5)) for i in range(500)] + [(7, 11.0, dt.datetime(2026, 3, 9)), (998, 1.0, None), (999, 1.0, MARK)]
    day = lambda n: MARK + dt.timedelta(days=n)
    many = key_index.TELLING + 1
    # Trade 7 occurs twice and moves with every batch, 998 has no time at first, and 2000 comes with the first batch.
    feed = [(1000 * b + i, 2.0, day(40 * b), b) for b in (1, 2, 3) for i in range(many)] + [
        (t, float(b), day(40 * b + 1), b) for t, b in [(7, 1), (7, 2), (7, 3), (8, 2), (998, 2), (1000, 3), (2001, 3)]]
    d = _source(spark, trades, feed)
    loader = I.fact_loader(spark, d, storage.new_run_folder(spark, "once"))
    searched, read = [], loader.table.read
    monkeypatch.setattr(loader.table, "read", lambda version=None, parts=None, keys=None: (
        searched.extend(parts if keys is not None else []), read(version, parts, keys))[1])
    assert [a.rows_replaced for a in I.run_incremental_load(spark, d, loader)] == [2, 3, 3]
    assert searched and not set(searched) & set(loader.table.versions()[0].parts)
    newest = {t[0]: t[:3] for t in trades + feed}
    assert sorted(_rows(loader.read())) == sorted(newest.values())


def test_first_build_does_not_shuffle_trades_to_look_up_their_keys(spark, small_dir, monkeypatch):
    loader = I.fact_loader(spark, small_dir, storage.new_run_folder(spark, "sent"))
    plans, publish_whole = [], loader.table.publish
    monkeypatch.setattr(loader.table, "publish", lambda df, **k: plans.append(df._jdf.queryExecution().executedPlan().toString()) or publish_whole(df, **k))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        I.run_incremental_load(spark, small_dir, loader, stop_after=1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans[0].count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plans[0]


def test_index_never_misses_a_key(spark, tmp_path):
    rows = spark.range(0, 60_000, 3).selectExpr("concat('p', id % 7) part", "id * 7919 key").unionByName(
        spark.createDataFrame([("p0", None), ("small", 5), (None, 1)], "part string, key bigint").where("part is not null"))
    bounds = key_index.write_key_index(rows, f"{tmp_path}/keys", key_index.slices_for(2858))
    assert bounds["small"] == [5, 5, 2]
    index = key_index.read_key_index(spark, [f"{tmp_path}/keys"])
    for i in (0, 3, 6, 59_997):
        found = key_index.parts_with_keys(spark.createDataFrame([(i * 7919,)], "key bigint"), index, bounds)
        assert f"p{i % 7}" in found
    absent = spark.range(1, 3000, 3).selectExpr("id * 7919 key")
    passed = sum(len(key_index.parts_with_keys(absent.where(f"key = {i * 7919}"), index, bounds)) for i in range(1, 60, 3))
    assert passed <= 20 * 7 * 0.1
    assert key_index.parts_with_keys(absent, index, {}) == []


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_either_join_gives_the_same_fact(spark, small_dir, broadcast):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        assert_matches(I.fact_trades_incremental(spark, small_dir), I.FACT_TRADES_INCREMENTAL_SQL, small_dir)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_reports_of_the_load_agree_with_the_load(spark):
    trades = [(1, 10.0, dt.datetime(2026, 3, 1)), (1, 10.0, dt.datetime(2026, 3, 1)), (2, 20.0, MARK), (9, 1.0, None)]
    day = lambda n: MARK + dt.timedelta(days=n)
    feed = [(1, 1.0, day(1), 1), (3, 1.0, day(2), 1), (3, 2.0, day(1), 2), (1, 3.0, day(3), 2), (4, 1.0, None, 2), (3, 4.0, day(9), 4), (2, 1.0, day(9), 5)]
    d = _source(spark, trades, feed)
    loader = I.fact_loader(spark, d, storage.new_run_folder(spark, "audited"))
    want = [tuple(vars(a).values()) for a in I.run_incremental_load(spark, d, loader)]
    assert sorted(map(tuple, I.incremental_load_audit(spark, d).collect())) == want
    assert {(r.trade_id, r.batch_id, r.mark, r.known) for r in I.skipped_increment_rows(spark, d).collect()} == {
        (3, 2, day(2), True), (4, 2, day(2), False), (2, 5, day(9), True)}
    undated = _source(spark, [(1, 1.0, None)], feed)
    assert {r.rows_loaded for r in I.incremental_load_audit(spark, undated).collect()} == {0}
    with pytest.raises(DuplicateKeyError):
        I.incremental_load_audit(spark, _source(spark, trades, [*feed, (1, 2.0, day(1), 1)]))


def test_a_month_that_loses_few_rows_keeps_its_files(spark):
    trades = [(i, 10.0, dt.datetime(2026, 1 + i % 3, 5)) for i in range(300)] + [(300, 1.0, dt.datetime(2026, 1, 9)), (300, 2.0, dt.datetime(2026, 1, 9)), (999, 1.0, MARK)]
    day = lambda n: MARK + dt.timedelta(days=n)
    # Trade 300, which occurs twice in January, moves to July and then on to August.
    feed = [(300, 3.0, day(1), 1), (1, 3.0, day(2), 1), (500, 1.0, day(3), 1), (300, 4.0, day(40), 2), (2, 4.0, day(41), 2)]
    d = _source(spark, trades, feed)
    loader = I.fact_loader(spark, d, storage.new_run_folder(spark, "few"))
    audits = I.run_incremental_load(spark, d, loader)
    assert [a.rows_replaced for a in audits] == [3, 2]
    first, *_, last = loader.table.versions()
    old = {p for p in first.parts if "2026" in p}
    assert old <= set(last.parts)
    moved = {300, 1, 2}
    want = sorted([t for t in trades if t[0] not in moved] + [(1, 3.0, day(2)), (500, 1.0, day(3)), (300, 4.0, day(40)), (2, 4.0, day(41))])
    assert _rows(loader.read()) == want and last.meta["rows"] == len(want)
    # Versions in between stay as they were, and clearing them leaves the current one whole.
    assert loader.read(first).count() == len(trades)
    loader.table.expire()
    assert _rows(loader.read()) == want


def test_states_by_batch_are_picked_without_a_join(spark, tmp_path):
    trades = [(1, 1.0, MARK), (1, 1.0, MARK), (2, 2.0, MARK), (3, 3.0, None)]
    feed = [(2, 2.5, MARK, 1), (4, 4.0, MARK, 2), (1, 1.5, MARK, 3), (2, 2.9, None, 3)]
    known = I.source_trades_by_batch(spark, _source(spark, trades, feed), str(tmp_path))
    want = [[1.0, 1.0, 2.0, 3.0], [1.0, 1.0, 2.5, 3.0], [1.0, 1.0, 2.5, 3.0, 4.0], [1.5, 2.9, 3.0, 4.0]]
    assert [sorted(r.price for r in known(batch).collect()) for batch in range(4)] == want
    assert "Join" not in known(3)._jdf.queryExecution().optimizedPlan().toString()


def test_surrogate_keys_are_computed_after_rows_are_dealt_out(spark, small_dir):
    from starloom.operators.dimensions import fact_trades, month_key
    from starloom.operators.staging import stage_trades
    from starloom.plans import marts
    from starloom.plans.common import table

    fact = fact_trades(stage_trades(table(spark, small_dir, "trades")), marts.build_dim_account(spark, small_dir),
                       marts.build_dim_security(spark, small_dir), spread=month_key("trade_date"))
    above, below = fact._jdf.queryExecution().optimizedPlan().toString().split("RebalancePartitions")
    assert above.count("md5") == 2 and "md5" not in below
