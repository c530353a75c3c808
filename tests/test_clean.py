import pytest

from starloom.operators.quality import quality_report
from starloom.plans import clean
from starloom.sources import storage
from tests.compare import assert_matches


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_counts_match_sql(spark, data_dir, which):
    d = f"{data_dir}/{which}"
    assert_matches(clean.publish_clean_warehouse(spark, d), clean.PUBLISH_CLEAN_WAREHOUSE_SQL, d)


def test_published_marts_pass_and_survive_a_failed_run(spark, small_dir, monkeypatch):
    folders = []
    new = storage.new_run_folder
    monkeypatch.setattr(storage, "new_run_folder", lambda *a: folders.append(new(*a)) or folders[-1])
    counts = {r["mart"]: r for r in clean.publish_clean_warehouse(spark, small_dir).collect()}
    published, quarantined = clean.read_clean(spark, folders[0])
    assert all(r["passed"] for r in quality_report(published).collect())
    for name, r in counts.items():
        assert r["built"] == r["repeats"] + r["quarantined"] + r["published"]
        assert (quarantined[name].count(), published[name].count()) == (r["quarantined"], r["published"])
    assert "account_type_accepted_values" in {r[0] for r in quarantined["dim_account"].select("rule").distinct().collect()}

    with pytest.raises(Exception):
        clean.publish_clean(spark, {**published, "fact_trades": published["fact_trades"].drop("trade_bk")}, folders[0])
    assert clean.read_clean(spark, folders[0])[0]["dim_account"].count() == counts["dim_account"]["published"]


def test_only_rows_without_a_key_of_their_own_are_compared(spark):
    rows = [("a", 1), ("b", 2), ("b", 2), ("c", 3), ("c", 4), (None, 5), (None, 5), ("d", None)]
    mart = spark.createDataFrame([(k, b, "T", "n", "Equity", "s", "GBP") for k, b in rows],
                                 "security_sk string, security_bk long, ticker string, security_name string, "
                                 "asset_class string, sector string, currency string")
    checked = clean._checked("dim_security", mart, {})
    shared, empty = "security_sk_unique", "security_sk_not_null"
    assert {(r.security_sk, r.security_bk, r.copies, r.rule) for r in checked.collect()} == {
        ("a", 1, 1, None), ("b", 2, 2, None), ("c", 3, 1, shared), ("c", 4, 1, shared), (None, 5, 2, empty),
        ("d", None, 1, "security_bk_not_null")}
    assert "Join LeftAnti" in checked._jdf.queryExecution().optimizedPlan().toString()
