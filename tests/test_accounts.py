import datetime as dt

import pytest

from starloom.plans import accounts as A
from tests.compare import assert_matches

CASES = [
    (A.account_lifecycle, A.ACCOUNT_LIFECYCLE_SQL),
    (A.month_end_account_values, A.MONTH_END_ACCOUNT_VALUES_SQL),
    (A.monthly_account_returns, A.MONTHLY_ACCOUNT_RETURNS_SQL),
    (A.account_value_at_risk, A.ACCOUNT_VALUE_AT_RISK_SQL),
    (A.securities_bought_together, A.SECURITIES_BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_dir, job, sql, which):
    d = f"{data_dir}/{which}"
    assert_matches(job(spark, d), sql, d)


TRADES = ("trade_id long, account_id long, security_id long, trade_type string, quantity int, price double, "
          "trade_timestamp long")


def micros(text: str) -> int:
    return int(dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """Three accounts of two customers; made up for the test."""
    root = tmp_path_factory.mktemp("tables")
    trades = [
        (1, 10, 1, "BUY", 5, 2.0, micros("2020-12-30T10:00:00")),
        (2, 10, 1, "SELL", 5, 3.0, micros("2021-02-01T00:00:00")),
        (3, 10, 2, "SELL", 4, 10.0, micros("2021-01-31T23:59:59")),
        (4, 11, 2, "BUY", 1, None, micros("2026-06-30T12:00:00")),
        (4, 11, 2, "BUY", 1, None, micros("2026-06-30T12:00:00")),
        (5, 11, 9, "BUY", 1, 1.0, None),
        (6, None, 1, "BUY", 1, 1.0, micros("2020-01-01T00:00:00")),
    ]
    spark.createDataFrame(trades, TRADES).write.parquet(f"{root}/trades.parquet")
    day = dt.date(2021, 1, 1)
    spark.createDataFrame([(10, 100, "ISA", "Active", day), (11, 100, None, "Closed", None), (12, 101, "ISA", None, day)],
                          "account_id long, customer_id long, account_type string, account_status string, opened_date date"
                          ).write.parquet(f"{root}/accounts.parquet")
    spark.createDataFrame([(1, "A", "a", "Equity", None, "GBP"), (2, "B", "b", "Equity", None, "USD")],
                          "security_id long, ticker string, security_name string, asset_class string, sector string, currency string"
                          ).write.parquet(f"{root}/securities.parquet")
    return str(root)


def test_lifecycle_keeps_accounts_without_trades_or_dates(spark, small_tables):
    got = {r.account_id: (r.days_to_first_trade, r.days_trading, r.account_status)
           for r in A.account_lifecycle(spark, small_tables).collect()}
    assert got == {10: (-2, 33, "Active"), 11: (None, 0, "Closed"), 12: (None, None, None)}


def test_positions_are_carried_until_they_close(spark, small_tables):
    rows = A.month_end_account_values(spark, small_tables).collect()
    got = {(r.month_end.isoformat(), r.account_id, r.currency): tuple(r[3:]) for r in rows}
    assert got[("2021-01-31", 10, "GBP")] == (1, 10.0, 0.0)
    assert [k[0] for k in got if k[2] == "GBP"] == ["2021-01-31"]
    assert len([k for k in got if k[1:] == (10, "USD")]) == 66
    assert got[("2026-06-30", 10, "USD")] == (1, 0.0, -40.0)
    assert got[("2026-06-30", 11, "USD")] == (1, 20.0, 0.0)


def test_accounts_of_one_customer_count_together(spark, small_tables):
    got = {(r.security_a, r.security_b): tuple(r[2:]) for r in A.securities_bought_together(spark, small_tables).collect()}
    assert got == {(1, 2): (1, 1, 1, 1.0), (1, 9): (1, 1, 1, 1.0), (2, 9): (1, 1, 1, 1.0)}


@pytest.fixture
def priced_trades(spark, small_tables, tmp_path):
    """Writes made-up trades beside the small tables' securities."""
    def write(rows):
        spark.read.parquet(f"{small_tables}/securities.parquet").write.parquet(f"{tmp_path}/securities.parquet")
        spark.createDataFrame([(i, *r[:-1], micros(r[-1])) for i, r in enumerate(rows)], TRADES).write.parquet(f"{tmp_path}/trades.parquet")
        return str(tmp_path)
    return write


def test_money_put_in_is_no_growth(spark, priced_trades):
    d = priced_trades([
        (10, 1, "BUY", 10, 10.0, "2021-01-05T10:00:00"),
        (10, 1, "BUY", 10, 10.0, "2021-04-15T10:00:00"),  # half of April follows
        (None, 1, "TRANSFER", 1, 12.0, "2021-04-30T10:00:00"),
        (10, 1, "SELL", 20, 12.0, "2021-05-31T10:00:00"),
    ])
    got = {str(r.month_end): (r.base, r.growth) for r in A.monthly_account_returns(spark, d).collect()}
    assert got == {"2021-02-28": (100.0, 1.0), "2021-03-31": (100.0, 1.0), "2021-04-30": (150.0, pytest.approx(1 + 40 / 150)),
                   "2021-05-31": (240.0, 1.0)}


def test_value_at_risk_counts_equal_days_separately(spark, priced_trades):
    prices = [100.0, 90.0] * 13  # thirteen falls of a tenth, twelve rises
    days = [(dt.date(2026, 1, 1) + dt.timedelta(i)).isoformat() for i in range(26)]
    d = priced_trades([(None, 1, "BUY", 1, p, f"{day}T09:00:00") for p, day in zip(prices, days)]
                      + [(10, 1, "BUY", 10, None, "2024-01-01T00:00:00"), (11, 1, "SELL", 10, None, "2026-06-30T23:00:00"),
                         (12, 2, "BUY", 1, None, "2025-01-01T00:00:00")])
    got = {r.account_id: (r.value_at_risk, r.worst_loss) for r in A.account_value_at_risk(spark, d).collect()}
    assert got == {10: (90.0, 90.0), 11: (0.0, 100.0)}


def test_value_at_risk_keeps_running_sums_and_no_lists_of_moves(spark, small_dir):
    plan = A.account_value_at_risk(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list(moves" not in plan and "sum((worth" in plan


def test_tasks_follow_the_number_of_trades(spark):
    rows = spark.range(10).withColumnRenamed("id", "account_id")
    few = spark.sparkContext.defaultParallelism
    assert [A._by_account(rows, n).rdd.getNumPartitions() for n in (0, 100 * A.TASK_TRADES)] == [few, 100]


def test_month_end_values_are_dealt_out_by_the_number_of_trades(spark, small_dir, monkeypatch):
    monkeypatch.setattr(A, "TASK_TRADES", 100)
    trades = spark.read.parquet(f"{small_dir}/trades.parquet").count()
    for report in (A.month_end_account_values, A.monthly_account_returns):
        plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression [account_id" in plan and f", {-(-trades // 100)}" in plan


def test_last_price_of_trades_at_one_time_is_that_of_the_greatest_id(spark):
    t = dt.datetime(2026, 1, 5, 12)
    rows = [(1, 1, 1, t, 1.0), (2, 1, 1, t, 2.0), (2, 1, 1, t, 3.0), (9, 1, 1, t - dt.timedelta(1), 4.0), (10, 1, 1, t, None), (3, 1, 2, t, 5.0)]
    prices = A._last_prices(spark.createDataFrame(rows, "trade_id long, security_id long, month int, ts timestamp_ntz, price double"), "month")
    assert sorted(map(tuple, prices.collect())) == [(1, 1, 3.0), (1, 2, 5.0)]
    # Only the trades at the latest times are sorted.
    assert "Join LeftSemi" in prices._jdf.queryExecution().optimizedPlan().toString()


def test_trades_are_dealt_out_before_they_are_summed(spark, small_dir):
    plan = A.month_end_account_values(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [account_id" in plan.split("sum(units", 1)[1]
