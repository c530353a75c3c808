"""Results do not depend on how the data is partitioned."""

import pytest

from starloom.plans import analytics as A
from starloom.plans import checks as K
from starloom.plans import customers as C
from starloom.plans import marts as M

JOBS = [A.account_running_position, A.price_outliers, M.build_dim_customer, C.customer_attribute_changes,
        C.trades_with_customer_version, K.check_scd2_intervals, A.security_daily_ohlc]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_shuffle_partitioning(spark, odd_dir, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = [tuple(r) for r in job(spark, odd_dir).collect()]
            results.append(sorted(rows, key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_dim_customer_intervals_chain_per_customer(spark, small_dir):
    # Every customer's versions form one chain: each version ends where the next starts,
    # and exactly one (the last) is current.
    dc = M.build_dim_customer(spark, small_dir).dropDuplicates(["customer_bk", "valid_from", "valid_to"])
    rows = sorted((r.customer_bk, r.valid_from, r.valid_to, r.is_current) for r in dc.collect())
    by_customer = {}
    for r in rows:
        by_customer.setdefault(r[0], []).append(r)
    for versions in by_customer.values():
        versions.sort(key=lambda v: (v[1], v[2]))
        for a, b in zip(versions, versions[1:]):
            assert a[2] == b[1]
        assert [v[3] for v in versions].count(True) == 1 and versions[-1][3]
