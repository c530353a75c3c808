import pytest

from starloom.operators import placeholders
from starloom.operators.dimensions import dim_account
from starloom.plans import marts
from tests.compare import assert_matches

CASES = [
    (marts.dim_account, marts.DIM_ACCOUNT_SQL),
    (marts.dim_security, marts.DIM_SECURITY_SQL),
    (marts.dim_customer, marts.DIM_CUSTOMER_SQL),
    (marts.fact_trades, marts.FACT_TRADES_SQL),
    (marts.add_missing_dimension_rows, marts.ADD_MISSING_DIMENSION_ROWS_SQL),
    (marts.stage_trades, marts.STAGE_TRADES_SQL),
    (marts.stage_trade_increments, marts.STAGE_TRADE_INCREMENTS_SQL),
    (marts.dim_date_for_trade_range, marts.DIM_DATE_FOR_TRADE_RANGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_mart_matches_sql(spark, data_dir, job, sql, which):
    d = f"{data_dir}/{which}"
    assert_matches(job(spark, d), sql, d)


def test_late_account_takes_its_placeholders_key(spark):
    schema = "account_id long, customer_id long, account_type string, account_status string, opened_date date"
    known, late = ([(1, 7, "ISA", "Active", None)], [(2, 8, "ISA", "Active", None)])
    trades = spark.createDataFrame([(1,), (2,), (2,), (None,)], "account_id long")
    accounts = spark.createDataFrame(known, schema)
    missing = placeholders.missing_keys(trades, "account_id", accounts)
    assert {(r.business_key, r.facts) for r in missing.collect()} == {(2, 2), (None, 1)}
    rows = placeholders.with_placeholders(dim_account(accounts), missing, "account_bk", "account_sk").collect()
    keys = {r.account_bk: r.account_sk for r in rows}
    assert len(rows) == 3 and {r.customer_bk for r in rows} == {7, None}
    assert {r[0] for r in trades.select(placeholders.complete_key("account_id")).collect()} == set(keys.values())
    assert dim_account(spark.createDataFrame(late, schema)).first().account_sk == keys[2]
