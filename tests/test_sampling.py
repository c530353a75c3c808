from pyspark.sql import functions as F

from starloom.operators.sampling import in_ranges, weighted_sample
from starloom.plans import analytics as A
from tests.compare import duck


def test_exactly_k_and_proportional(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    out = A.sample_accounts_by_age(spark, d)
    rows = out.collect()
    assert len(rows) == 50_000
    assert sorted(r.draw for r in rows) == list(range(50_000))
    con = duck(d)
    weights = dict(con.execute(
        "select account_id, datediff('day', opened_date, date '2026-06-30') + 1 from accounts "
        "where opened_date is not null and datediff('day', opened_date, date '2026-06-30') + 1 >= 1").fetchall())
    total = sum(weights.values())
    counts = {}
    for r in rows:
        counts[r.account_id] = counts.get(r.account_id, 0) + 1
    assert set(counts) <= set(weights)
    # Sets of accounts by age decile each expect thousands of draws.
    ordered = sorted(weights, key=lambda a: weights[a])
    n = len(ordered)
    for i in range(10):
        group = ordered[i * n // 10:(i + 1) * n // 10]
        expected = 50_000 * sum(weights[a] for a in group) / total
        observed = sum(counts.get(a, 0) for a in group)
        if expected >= 1000:
            assert abs(observed - expected) <= 0.05 * expected, (i, observed, expected)


def test_same_seed_same_draws_whatever_the_partitioning(spark, small_dir):
    acc = spark.read.parquet(f"{small_dir}/accounts.parquet")
    age = F.datediff(F.lit("2026-06-30").cast("date"), F.col("opened_date")) + 1
    a = weighted_sample(spark, acc.repartition(1), "account_id", age, 3000, seed=7)
    b = weighted_sample(spark, acc.repartition(7), "account_id", age, 3000, seed=7)
    assert sorted(a.collect()) == sorted(b.collect())


def test_zero_weight_never_drawn_and_ratio(spark):
    # made-up rows for the test: weights 0, 1 and 3
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 3)], "id bigint, w int")
    out = weighted_sample(spark, df, "id", "w", 4000, seed=1).collect()
    assert len(out) == 4000
    counts = {}
    for r in out:
        counts[r.id] = counts.get(r.id, 0) + 1
    assert 1 not in counts
    assert abs(counts[3] / counts[2] - 3) < 0.05


def test_an_outlying_key_leaves_the_others_spread(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(20_000).unionByName(spark.createDataFrame([(2 ** 62,), (-2 ** 62,)], "id long"))
        sizes = [r["count"] for r in in_ranges(rows, "id").groupBy("rng").count().collect()]
        assert len(sizes) == 4 and max(sizes) < 10_000
        drawn = [r["id"] for r in weighted_sample(spark, rows, "id", F.lit(1), 5000).collect()]
        assert len(drawn) == 5000 and all(900 < sum(a <= i < a + 4000 for i in drawn) < 1100 for a in range(0, 20_000, 4000))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
