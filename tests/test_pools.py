import math
import random
from collections import defaultdict

import pytest

from starloom.plans.accounts import realised_gains
from starloom.plans.common import trades_timed

TRADES = "trade_id long, account_id long, security_id long, trade_type string, quantity int, price double, trade_timestamp long"
HOUR = 3_600_000_000


def one_by_one(rows):
    """Yearly sums from applying every trade in turn."""
    pools, years = defaultdict(lambda: [0, 0.0]), defaultdict(lambda: [0, 0.0, 0.0, 0])
    usable = [r for r in rows if None not in (r.account_id, r.security_id, r.ts, r.quantity, r.price)
              and r.trade_type in ("BUY", "SELL") and r.quantity > 0 and r.price > 0]
    for r in sorted(usable, key=lambda r: (r.ts, r.trade_id, r.trade_type, r.quantity, r.price)):
        pool = pools[r.account_id, r.security_id]
        if r.trade_type == "BUY":
            pool[0] += r.quantity
            pool[1] += r.quantity * r.price
            continue
        out = min(r.quantity, pool[0])
        cost = pool[1] * out / pool[0] if out else 0.0
        pool[0] -= out
        pool[1] = pool[1] - cost if pool[0] else 0.0
        year = years[r.account_id, r.security_id, r.ts.year]
        for i, x in enumerate((out, out * r.price, cost, r.quantity - out)):
            year[i] += x
    return years


def assert_same(spark, source):
    want = one_by_one(trades_timed(spark, source).collect())
    got = {tuple(r)[:3]: tuple(r)[3:] for r in realised_gains(spark, source).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(row, want[key])), (key, row, want[key])


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_gains_of_tables(spark, data_dir, which):
    assert_same(spark, f"{data_dir}/{which}")


def test_gains_of_a_busy_pool(spark, tmp_path):
    """Made-up trades with ties, repeats and pools that run empty, over several years."""
    rng = random.Random(9)
    rows = [(rng.randrange(400), 1 + i % 7 // 6, 1, rng.choice(["BUY", "SELL", "SELL", "sell", None]), rng.choice([1, 5, 40, 0, None]),
             rng.choice([1.5, 20.0, None, -1.0]), rng.randrange(4000) * 6 * HOUR // rng.choice([1, 7])) for i in range(6000)]
    spark.createDataFrame(rows + rows[:500] + [(1, None, 1, "BUY", 1, 1.0, 5), (1, 1, 1, "SELL", 1, 1.0, None)], TRADES
                          ).write.parquet(f"{tmp_path}/trades.parquet")
    assert_same(spark, str(tmp_path))
