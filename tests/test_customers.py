import datetime as dt

import pytest

from starloom.operators.extract_merge import apply_changes, split_conflicting, extract_changes
from starloom.plans import customers as C
from tests.compare import assert_matches

CASES = [
    (C.current_customer_contacts, C.CURRENT_CUSTOMER_CONTACTS_SQL),
    (C.customer_snapshot_as_of, C.CUSTOMER_SNAPSHOT_AS_OF_SQL),
    (C.customer_attribute_changes, C.CUSTOMER_ATTRIBUTE_CHANGES_SQL),
    (C.reconcile_customers_with_history, C.RECONCILE_CUSTOMERS_WITH_HISTORY_SQL),
    (C.check_accounts_opened_before_joining, C.CHECK_ACCOUNTS_OPENED_BEFORE_JOINING_SQL),
    (C.trades_with_customer_version, C.TRADES_WITH_CUSTOMER_VERSION_SQL),
    (C.gross_by_city_at_trade_time, C.GROSS_BY_CITY_AT_TRADE_TIME_SQL),
    (C.trades_star_view, C.TRADES_STAR_VIEW_SQL),
    (C.customer_city_moves, C.CUSTOMER_CITY_MOVES_SQL),
    (C.merge_customer_extract, C.MERGE_CUSTOMER_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_customer_query_matches_sql(spark, data_dir, job, sql, which):
    d = f"{data_dir}/{which}"
    assert_matches(job(spark, d), sql, d)


def test_merging_an_extract_twice_changes_nothing(spark):
    day, later, end = dt.date(2026, 7, 1), dt.date(2027, 1, 1), dt.date(9999, 12, 31)
    extract, conflicting = split_conflicting(spark.createDataFrame(
        [(1, "a", None), (1, "a", None), (2, "b", None), (3, "new", day), (4, "x", day), (4, "y", day), (5, None, None), (6, "late", None)],
        "id long, email string, joined date"), "id")
    versions = spark.createDataFrame(
        [(1, "old", dt.date(2020, 1, 1), end, True), (2, "b", dt.date(2020, 1, 1), end, True), (4, "z", dt.date(2020, 1, 1), end, True),
         (6, "early", later, end, True), (7, "gone", dt.date(2020, 1, 1), end, True)],
        "id long, email string, valid_from date, valid_to date, is_current boolean")
    changes = extract_changes(extract, versions, "id", ["email"], day, "joined")
    assert {tuple(r) for r in changes.collect()} == {
        (1, "a", day, end, True), (1, "old", dt.date(2020, 1, 1), day, False), (3, "new", day, end, True),
        (5, None, day, end, True), (6, "late", later, end, True), (6, "early", later, later, False)}
    assert [tuple(r) for r in conflicting.collect()] == [(4, 2)]
    merged = apply_changes(versions, changes, "id")
    assert merged.count() == 9
    assert extract_changes(extract, merged, "id", ["email"], later, "joined").count() == 0
