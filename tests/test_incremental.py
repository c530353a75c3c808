import pytest

from starloom.plans import incremental as I
from tests.compare import assert_matches

CASES = [
    (I.fact_trades_incremental, I.FACT_TRADES_INCREMENTAL_SQL),
    (I.resume_incremental_load, I.FACT_TRADES_INCREMENTAL_SQL),
    (I.incremental_load_audit, I.INCREMENTAL_LOAD_AUDIT_SQL),
    (I.skipped_increment_rows, I.SKIPPED_INCREMENT_ROWS_SQL),
    (I.current_trades, I.CURRENT_TRADES_SQL),
    (I.fact_trades_full_refresh, I.FACT_TRADES_FULL_REFRESH_SQL),
    (I.reconcile_incremental_with_full, I.RECONCILE_INCREMENTAL_WITH_FULL_SQL),
    (I.trade_corrections, I.TRADE_CORRECTIONS_SQL),
    (I.turnover_restatements, I.TURNOVER_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_incremental_matches_sql(spark, data_dir, job, sql, which):
    d = f"{data_dir}/{which}"
    assert_matches(job(spark, d), sql, d)
