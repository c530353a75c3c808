import pytest
from pyspark.errors import AnalysisException

from starloom.operators.quality import quality_report, run_checks
from starloom.plans import checks as K
from tests.compare import assert_matches, duck

CASES = [
    (K.check_unique_keys, K.CHECK_UNIQUE_KEYS_SQL),
    (K.check_not_null_columns, K.CHECK_NOT_NULL_COLUMNS_SQL),
    (K.check_accepted_values, K.CHECK_ACCEPTED_VALUES_SQL),
    (K.check_relationships, K.CHECK_RELATIONSHIPS_SQL),
    (K.check_trades_before_account_opened, K.CHECK_TRADES_BEFORE_ACCOUNT_OPENED_SQL),
    (K.check_scd2_intervals, K.CHECK_SCD2_INTERVALS_SQL),
    (K.quality_report, K.QUALITY_REPORT_SQL),
    (K.custom_quality_checks, K.CUSTOM_QUALITY_CHECKS_SQL),
    (K.validate_raw_trades, K.VALIDATE_RAW_TRADES_SQL),
    (K.check_raw_duplicate_trades, K.CHECK_RAW_DUPLICATE_TRADES_SQL),
    (K.table_summary, K.TABLE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_check_matches_sql(spark, data_dir, job, sql, which):
    d = f"{data_dir}/{which}"
    assert_matches(job(spark, d), sql, d)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_profile_within_tolerance(spark, data_dir, which):
    d = f"{data_dir}/{which}"
    got = {r.column_name: (r.nulls, r.approx_distinct) for r in K.profile_raw_trades(spark, d).collect()}
    con = duck(d)
    cols = ["trade_id", "account_id", "security_id", "trade_type", "quantity", "price", "trade_timestamp"]
    assert sorted(got) == sorted(cols)
    for c in cols:
        nulls, distinct = con.execute(
            f"select count(*) filter (where {c} is null), count(distinct {c}) from trades").fetchone()
        assert got[c][0] == nulls, c
        assert abs(got[c][1] - distinct) <= 0.05 * distinct, (c, got[c][1], distinct)


def test_queries_given_as_text_decide_what_fails(spark):
    marts = {"fact_trades": spark.createDataFrame([(1, 5), (2, -1), (2, -1)], "trade_bk long, quantity int")}
    got = run_checks(marts, {"negative": "select * from {fact_trades} where quantity < 0",
                             "huge": "select * from {fact_trades} where quantity > 1000"}).collect()
    assert {tuple(r) for r in got} == {("negative", 2, False), ("huge", 0, True)}
    with pytest.raises(AnalysisException):
        run_checks(marts, {"broken": "select no_such_column from {fact_trades}"})


def test_report_reads_each_table_once_beside_its_unique_columns(spark, tmp_path):
    # made-up marts: every rule fails in a known number of cases
    tables = {
        "fact_trades": """select * from values (1L, 'a', 's', 20240101, 'BUY', timestamp_ntz'2024-01-01 10:00:00'), (1L, 'a', 'x', 20240101, 'HOLD', timestamp_ntz'2023-01-01 10:00:00'),
            (1L, 'b', 'x', 1, 'HOLD', null), (null, null, null, null, null, timestamp_ntz'2020-01-01 10:00:00')
            t(trade_bk, account_sk, security_sk, date_sk, trade_type, trade_timestamp)""",
        "dim_account": "select 'a' account_sk, 'isa' account_type, 'Active' account_status, date'2024-01-01' opened_date",
        "dim_security": "select * from values ('s', 1L), ('s', 1L), (null, null) t(security_sk, security_bk)",
        "dim_customer": "select * from values ('c', 1L, true), ('d', 2L, null) t(customer_sk, customer_bk, is_current)",
        "dim_date": "select 20240101 date_sk"}
    for name, query in tables.items():
        spark.sql(query).write.parquet(f"{tmp_path}/{name}")
    report = quality_report({name: spark.read.parquet(f"{tmp_path}/{name}") for name in tables})
    failed = {(r["table"], r["column"], r["check"]): r["failures"] for r in report.collect() if not r["passed"]}
    assert failed == {
        ("fact_trades", "trade_bk", "unique"): 1, ("fact_trades", "trade_bk", "not_null"): 1, ("fact_trades", "account_sk", "not_null"): 1,
        ("fact_trades", "security_sk", "not_null"): 1, ("fact_trades", "date_sk", "not_null"): 1, ("fact_trades", "account_sk", "relationships"): 1,
        ("fact_trades", "security_sk", "relationships"): 2, ("fact_trades", "date_sk", "relationships"): 1, ("fact_trades", "trade_type", "accepted_values"): 1,
        ("fact_trades", "trade_timestamp", "before_account_opened"): 1, ("dim_account", "account_type", "accepted_values"): 1,
        ("dim_security", "security_sk", "unique"): 1, ("dim_security", "security_sk", "not_null"): 1, ("dim_security", "security_bk", "not_null"): 1,
        ("dim_customer", "is_current", "not_null"): 1}
    assert report.count() == 24
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line and "trade_timestamp" in line]
    assert len(scans) == 2  # all other rules, and the unique trade_bk


@pytest.mark.parametrize("job, joins", [(K.check_accepted_values, 2), (K.check_relationships, 5), (K.check_unique_keys, 1), (K.check_trades_before_account_opened, 1)])
def test_checks_join_only_what_they_need(spark, small_dir, job, joins):
    assert job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().count("Join ") == joins
