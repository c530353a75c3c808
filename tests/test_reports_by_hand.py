"""Reports over a few rows, made up for the test, against results worked out by hand.

The rows hold unknown accounts and securities, missing times, prices and
quantities, a repeated trade, trades at one moment, and contact versions of one day.
"""

import datetime as dt
from collections import Counter

import pytest

from starloom.plans import analytics as A
from starloom.plans import customers as C

DAY = dt.date.fromisoformat
TIME = dt.datetime.fromisoformat


def micros(text):
    return text and int(TIME(text).replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


TABLES = {
    "customers": (
        "customer_id long, first_name string, last_name string, date_of_birth date, email string, address_line string, "
        "city string, postcode string, country string, joined_date date",
        [(1, "Ann", "Ash", DAY("1980-01-01"), "a@x", "1 Rd", "Leeds", "L1", "UK", DAY("2021-01-10"))] * 2
        + [(2, "Bob", "Box", None, "b@x", "2 Rd", "York", "Y1", "UK", DAY("2022-06-01")),
           (3, "Cy", None, None, None, None, None, None, None, None)]),
    "customer_history": (
        "customer_history_id long, customer_id long, email string, address_line string, city string, postcode string, valid_from date",
        [(11, 1, "old@x", "1 Rd", "Leeds", "L1", DAY("2021-01-01")),
         (12, 1, "a@x", "1 Rd", " leeds", "L1", DAY("2023-03-01")),
         (13, 1, "a@x", "1 Rd", "Leeds", "L1", DAY("2023-03-01")),
         (21, 2, "b@x", "2 Rd", None, "Y1", DAY("2025-02-01")),
         (41, 4, "d@x", "4 Rd", "Hull", "H1", DAY("2022-01-01")),
         (42, 4, "d@x", "4 Rd", "Derby", "H1", DAY("2023-01-01"))]),
    "accounts": (
        "account_id long, customer_id long, account_type string, account_status string, opened_date date",
        [(10, 1, "ISA", "Active", DAY("2021-01-05")), (20, 2, "isa", "Closed", DAY("2022-06-02")),
         (21, 2, None, "active", None), (30, 9, "Pension", "Active", DAY("2022-01-01"))]),
    "securities": (
        "security_id long, ticker string, security_name string, asset_class string, sector string, currency string",
        [(1, "AAA", "a", "Equity", None, "GBP"), (2, "BBB", "b", "Bond", None, "USD"), (3, "CCC", "c", "Fund", None, None)]),
    "trades": (
        "trade_id long, account_id long, security_id long, trade_type string, quantity int, price double, trade_timestamp long",
        [(1, 10, 1, "BUY", 10, 2.0, micros("2021-01-02T10:00:00")),
         (2, 10, 1, "SELL", 4, 3.0, micros("2021-01-02T12:00:00")),
         (2, 10, 1, "SELL", 4, 3.0, micros("2021-01-02T12:00:00")),
         (3, 20, 2, "BUY", 5, 10.0, micros("2026-03-02T09:00:00")),
         (4, 20, 1, "buy", 1, 2.5, micros("2026-03-02T09:00:00")),
         (5, 99, 3, "BUY", None, 7.0, micros("2021-04-04T00:00:00")),
         (6, 10, 7, "SELL", 2, 1.0, None),
         (7, 21, 1, "BUY", 2, None, micros("2026-03-01T23:59:59"))]),
    "trade_increments": (
        "trade_id long, account_id long, security_id long, trade_type string, quantity int, price double, "
        "trade_timestamp timestamp_ntz, batch_id int, extracted_at timestamp_ntz",
        [(n, 10, 1, "BUY", 1, 1.0, time and TIME(time), batch, TIME("2026-08-31T00:00:00")) for n, time, batch in
         [(1, "2026-06-30T23:00:00", 1), (2, "2026-07-01T00:00:00", 1), (3, None, 1), (4, "2026-08-05T00:00:00", 2)]]),
}

NOON, MARCH, LATE = TIME("2021-01-02T12:00:00"), TIME("2026-03-02T09:00:00"), TIME("2026-03-01T23:59:59")
JANUARY, EASTER, MONDAY = DAY("2021-01-02"), DAY("2021-04-04"), DAY("2026-03-02")
END, EXTRACT = DAY("9999-12-31"), DAY("2026-07-01")

WANTED = [
    (A.account_activity_summary, [
        (10, 4, TIME("2021-01-02T10:00:00"), NOON, -3, 44.0, 0.0, 0.0), (20, 2, MARCH, MARCH, 1369, 2.5, 50.0, 0.0),
        (21, 1, LATE, LATE, None, 0.0, 0.0, 0.0), (30, 0, None, None, None, 0.0, 0.0, 0.0)]),
    (A.dormant_accounts, [(10, 1, NOON), (30, 9, None)]),
    (A.trades_on_closed_accounts, [(20, 2, MARCH)]),
    (A.monthly_active_customers, [("2021-01", 1, 3), ("2026-03", 1, 3)]),
    (A.customer_account_mix, [(1, 1, 0, 0, 0, 1), (2, 0, 0, 0, 2, 0), (9, 0, 1, 0, 0, 1)]),
    (A.customer_portfolio_summary, [(1, 1, 4, 44.0, 0.0, 0.0), (2, 2, 3, 2.5, 50.0, 0.0), (3, 0, 0, 0.0, 0.0, 0.0)]),
    (A.customer_trading_cohorts, [(2021, 2021, 1, 3), (2022, 2026, 1, 3)]),
    (A.weekend_trading_share, [(2021, 4, 4, 1.0), (2026, 3, 1, 1 / 3)]),
    (A.quarterly_turnover_by_account_type, [
        (2021, 1, "ISA", "GBP", 3, 44.0), (2021, 2, None, None, 1, 0.0), (2026, 1, "isa", "USD", 1, 50.0),
        (2026, 1, "isa", "GBP", 1, 2.5), (2026, 1, None, "GBP", 1, 0.0)]),
    (A.daily_trading_by_currency, [
        (20210102, "GBP", 3, 20.0, 24.0), (20210404, None, 1, 0.0, 0.0), (20260301, "GBP", 1, 0.0, 0.0),
        (20260302, "GBP", 1, 0.0, 0.0), (20260302, "USD", 1, 50.0, 0.0)]),
    (A.monthly_flows_by_asset_class, [
        ("2021-01", "Equity", "GBP", 3, -4.0), ("2021-04", "Fund", None, 1, 0.0), ("2026-03", "Bond", "USD", 1, 50.0),
        ("2026-03", "Equity", "GBP", 2, 0.0)]),
    (A.feed_lateness_by_batch, [(1, 3, 1, 1, 1), (2, 1, 0, None, 0)]),
    (A.net_positions, [(10, 1, 3, 2), (10, 7, 1, -2), (20, 2, 1, 5), (21, 1, 1, 2)]),
    (A.holdings_at_last_price, [(10, 1, "GBP", 2, 2.5, 5.0), (20, 2, "USD", 5, 10.0, 50.0), (21, 1, "GBP", 2, 2.5, 5.0)]),
    (A.security_buy_sell_balance, [(1, "2021-01", 10, 8, 10 / 18), (1, "2026-03", 2, 0, 1.0), (2, "2026-03", 5, 0, 1.0)]),
    (A.security_daily_ohlc, [
        (1, JANUARY, 2.0, 3.0, 2.0, 3.0, 18, 3), (1, MONDAY, 2.5, 2.5, 2.5, 2.5, 1, 1), (2, MONDAY, 10.0, 10.0, 10.0, 10.0, 5, 1),
        (3, EASTER, 7.0, 7.0, 7.0, 7.0, 0, 1)]),
    (A.top_securities_by_month, [("2021-01", "GBP", 1, 1, 44.0), ("2026-03", "GBP", 1, 1, 2.5), ("2026-03", "USD", 1, 2, 50.0)]),
    (A.price_outliers, [(1, 1, "2021-01", 2.0, 3.0, 2 / 3)]),
    (A.account_running_position, [
        (1, 10, 1, TIME("2021-01-02T10:00:00"), 10, 10), (2, 10, 1, NOON, -4, 2), (2, 10, 1, NOON, -4, 2),
        (3, 20, 2, MARCH, 5, 5), (7, 21, 1, LATE, 2, 2)]),
    (A.recent_trades, [
        (3, "BUY", "BBB", 5, 10.0, MARCH), (4, "buy", "AAA", 1, 2.5, MARCH), (7, "BUY", "AAA", 2, None, LATE),
        (5, "BUY", "CCC", None, 7.0, TIME("2021-04-04T00:00:00")), (2, "SELL", "AAA", 4, 3.0, NOON)]),
    (A.positions_as_of, [(10, 1, 3, 2, NOON)]),
    (C.customer_city_moves, [(4, 42, DAY("2023-01-01"), "Hull", "Derby")]),
    (C.trades_star_view, [
        (1, 10, 1, "ISA", "AAA", "Equity", "GBP", 2021, 1, "Saturday", "BUY", 10, 2.0, 20.0, TIME("2021-01-02T10:00:00")),
        *[(2, 10, 1, "ISA", "AAA", "Equity", "GBP", 2021, 1, "Saturday", "SELL", 4, 3.0, 12.0, NOON)] * 2,
        (3, 20, 2, "isa", "BBB", "Bond", "USD", 2026, 3, "Monday", "BUY", 5, 10.0, 50.0, MARCH),
        (4, 20, 2, "isa", "AAA", "Equity", "GBP", 2026, 3, "Monday", "buy", 1, 2.5, 2.5, MARCH),
        (5, None, None, None, "CCC", "Fund", None, 2021, 4, "Sunday", "BUY", None, 7.0, None, TIME("2021-04-04T00:00:00")),
        (6, 10, 1, "ISA", None, None, None, None, None, None, "SELL", 2, 1.0, 2.0, None),
        (7, 21, 2, None, "AAA", "Equity", "GBP", 2026, 3, "Sunday", "BUY", 2, None, None, LATE)]),
    (C.current_customer_contacts, [
        (1, 13, "a@x", "1 Rd", "Leeds", "L1", DAY("2023-03-01")), (2, 21, "b@x", "2 Rd", None, "Y1", DAY("2025-02-01")),
        (4, 42, "d@x", "4 Rd", "Derby", "H1", DAY("2023-01-01"))]),
    (C.customer_snapshot_as_of, [
        (1, 13, DAY("2023-03-01"), "a@x", "1 Rd", "Leeds", "L1", "Ann", "Ash", DAY("1980-01-01")),
        (4, 42, DAY("2023-01-01"), "d@x", "4 Rd", "Derby", "H1", None, None, None)]),
    (C.customer_attribute_changes, [
        (12, 1, DAY("2023-03-01"), True, True), (13, 1, DAY("2023-03-01"), False, True), (42, 4, DAY("2023-01-01"), False, True)]),
    (C.reconcile_customers_with_history, [(2, "contact_differs"), (3, "no_history"), (4, "no_customer")]),
    (C.check_accounts_opened_before_joining, [(10, 1, DAY("2021-01-05"), DAY("2021-01-10"))]),
    (C.trades_with_customer_version, [
        (1, 10, 1, 11, DAY("2021-01-01"), "Leeds"), (2, 10, 1, 11, DAY("2021-01-01"), "Leeds"), (2, 10, 1, 11, DAY("2021-01-01"), "Leeds"),
        (3, 20, 2, 21, DAY("2025-02-01"), None), (4, 20, 2, 21, DAY("2025-02-01"), None), (5, 99, None, None, None, None),
        (6, 10, 1, None, None, None), (7, 21, 2, 21, DAY("2025-02-01"), None)]),
    (C.gross_by_city_at_trade_time, [("LEEDS", "GBP", 3, 44.0), (None, "USD", 1, 50.0), (None, "GBP", 2, 2.5), (None, None, 2, 2.0)]),
    (C.merge_customer_extract, [
        (2, "b@x", "2 Rd", "York", "Y1", EXTRACT, END, True), (2, "b@x", "2 Rd", None, "Y1", DAY("2025-02-01"), EXTRACT, False),
        (3, None, None, None, None, EXTRACT, END, True)]),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("by-hand")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def rounded(rows):
    return Counter(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows)


@pytest.mark.parametrize("job,wanted", WANTED, ids=[job.__name__ for job, _ in WANTED])
def test_report_of_few_rows(spark, tables, job, wanted):
    assert rounded(job(spark, tables).collect()) == rounded(wanted)
