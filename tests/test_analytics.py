import pytest

from starloom.plans import analytics as A
from tests.compare import assert_matches

CASES = [
    (A.account_activity_summary, A.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    (A.dormant_accounts, A.DORMANT_ACCOUNTS_SQL),
    (A.trades_on_closed_accounts, A.TRADES_ON_CLOSED_ACCOUNTS_SQL),
    (A.customer_account_mix, A.CUSTOMER_ACCOUNT_MIX_SQL),
    (A.monthly_active_customers, A.MONTHLY_ACTIVE_CUSTOMERS_SQL),
    (A.customer_portfolio_summary, A.CUSTOMER_PORTFOLIO_SUMMARY_SQL),
    (A.customer_trading_cohorts, A.CUSTOMER_TRADING_COHORTS_SQL),
    (A.weekend_trading_share, A.WEEKEND_TRADING_SHARE_SQL),
    (A.quarterly_turnover_by_account_type, A.QUARTERLY_TURNOVER_BY_ACCOUNT_TYPE_SQL),
    (A.daily_trading_by_currency, A.DAILY_TRADING_BY_CURRENCY_SQL),
    (A.monthly_flows_by_asset_class, A.MONTHLY_FLOWS_BY_ASSET_CLASS_SQL),
    (A.feed_lateness_by_batch, A.FEED_LATENESS_BY_BATCH_SQL),
    (A.net_positions, A.NET_POSITIONS_SQL),
    (A.holdings_at_last_price, A.HOLDINGS_AT_LAST_PRICE_SQL),
    (A.security_buy_sell_balance, A.SECURITY_BUY_SELL_BALANCE_SQL),
    (A.security_daily_ohlc, A.SECURITY_DAILY_OHLC_SQL),
    (A.top_securities_by_month, A.TOP_SECURITIES_BY_MONTH_SQL),
    (A.price_outliers, A.PRICE_OUTLIERS_SQL),
    (A.account_running_position, A.ACCOUNT_RUNNING_POSITION_SQL),
    (A.recent_trades, A.RECENT_TRADES_SQL),
    (A.positions_as_of, A.POSITIONS_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_report_matches_sql(spark, data_dir, job, sql, which):
    d = f"{data_dir}/{which}"
    assert_matches(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_monthly_active_customers_within_5_percent(spark, data_dir, which):
    from tests.compare import duck

    d = f"{data_dir}/{which}"
    got = {r.month: (r.customers, r.trades) for r in A.approx_monthly_active_customers(spark, d).collect()}
    exact = {m: (c, t) for m, c, t in duck(d).execute(A.MONTHLY_ACTIVE_CUSTOMERS_SQL).fetchall()}
    assert set(got) == set(exact)
    for m, (c, t) in exact.items():
        assert got[m][1] == t
        assert abs(got[m][0] - c) <= 0.05 * c, (m, got[m][0], c)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_price_quantiles_rank_error(spark, data_dir, which):
    import math

    from tests.compare import duck

    d = f"{data_dir}/{which}"
    got = {r.security_id: r for r in A.approx_price_quantiles(spark, d).collect()}
    con = duck(d)
    prices = {}
    for sid, p in con.execute("select security_id, price from trades "
                              "where security_id is not null and price is not null").fetchall():
        prices.setdefault(sid, []).append(p)
    assert set(got) == set(prices)
    for sid, ps in prices.items():
        ps.sort()
        n = len(ps)
        row = got[sid]
        assert row.trades == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * n)
            assert v in ps
            lo = ps.index(v) + 1
            hi = n - ps[::-1].index(v)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9, (sid, q, v)
