"""Properties of the physical plans: built-in expressions only, pushdown, no single-task windows."""

import json

import pytest

from starloom.plans import analytics as A
from starloom.plans import checks as K
from starloom.plans import customers as C
from starloom.plans import marts as M


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [A.account_activity_summary, A.account_running_position, A.price_outliers, A.security_daily_ohlc,
        A.top_securities_by_month, A.monthly_active_customers, C.gross_by_city_at_trade_time,
        C.trades_with_customer_version, C.trades_star_view, K.check_scd2_intervals, M.build_fact_trades,
        M.build_dim_customer, K.tag_raw_trades]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _windows(df):
    """Window nodes of the optimized logical plan, from its JSON form."""
    nodes = json.loads(df._jdf.queryExecution().optimizedPlan().toJSON())
    return [n for n in nodes if n.get("class", "").endswith("logical.Window")]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_window_without_partition_keys(spark, small_dir, job):
    # A window with no PARTITION BY moves every row into one task.
    for w in _windows(job(spark, small_dir)):
        assert w["partitionSpec"], w


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(A.dormant_accounts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(account_status), EqualTo(account_status,Active)]" in plan
    scan = [line for line in plan.splitlines() if "trades.parquet" in line][0]
    assert "ReadSchema: struct<account_id:bigint,trade_timestamp:bigint>" in scan
