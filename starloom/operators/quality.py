"""Data-quality checks.  Each returns its violations; no rows means the check passes.

Checks pre-aggregate before they shuffle: a uniqueness test counts values with
partial aggregation, a relationship test collapses the child column to its
distinct values (with counts) before the anti-join, and the report collapses
trades to one row per account and day before it looks up when accounts opened.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.when(c.isNull(), None).otherwise(c.cast("string"))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per duplicated non-NULL value: ``value`` (as text) and ``n_records``."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1).select(_text(F.col(col)).alias("value"), "n_records"))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """One row per NULL in ``col``."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """One row per distinct non-NULL value outside ``values`` (exact match), with its count."""
    c = F.col(col)
    return (df.where(c.isNotNull() & ~c.isin(*values)).groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .select(_text(F.col(col)).alias("value"), "n_records"))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One row per distinct non-NULL child value with no parent: ``value`` and ``child_rows``."""
    counted = (child.where(F.col(col).isNotNull()).groupBy(col)
               .agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull())
    orphans = counted.join(keys, counted[col] == keys["__parent"], "left_anti")
    return orphans.select(_text(F.col(col)).alias("value"), "child_rows")


def check_not_before(fact: DataFrame, dim: DataFrame, key: str, ts: str, start_date: str,
                     fact_cols: list[str]) -> DataFrame:
    """Fact rows whose ``ts`` date is earlier than the dimension's ``start_date``.

    Inner join on ``key``: orphans pass, NULL times or dates pass, and a row
    on the start day passes whatever its time.
    """
    d = dim.select(key, start_date)
    j = fact.select(*fact_cols, key).join(d, key, "inner")
    return j.where(F.col(ts).cast("date") < F.col(start_date)).select(*fact_cols, start_date)


@dataclass(frozen=True)
class Rule:
    """One quality rule on a named table."""

    table: str
    column: str
    check: str  # unique | not_null | accepted_values | relationships | before_account_opened
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None


# The warehouse's 24 rules.
WAREHOUSE_RULES: tuple[Rule, ...] = (
    Rule("dim_security", "security_sk", "unique"),
    Rule("dim_security", "security_sk", "not_null"),
    Rule("dim_security", "security_bk", "not_null"),
    Rule("dim_account", "account_sk", "unique"),
    Rule("dim_account", "account_sk", "not_null"),
    Rule("dim_account", "account_type", "accepted_values", ("ISA", "Pension", "Dealing")),
    Rule("dim_account", "account_status", "accepted_values", ("Active", "Closed")),
    Rule("dim_customer", "customer_sk", "unique"),
    Rule("dim_customer", "customer_sk", "not_null"),
    Rule("dim_customer", "customer_bk", "not_null"),
    Rule("dim_customer", "is_current", "not_null"),
    Rule("dim_customer", "is_current", "accepted_values", (True, False)),
    Rule("dim_date", "date_sk", "unique"),
    Rule("dim_date", "date_sk", "not_null"),
    Rule("fact_trades", "trade_bk", "unique"),
    Rule("fact_trades", "trade_bk", "not_null"),
    Rule("fact_trades", "account_sk", "not_null"),
    Rule("fact_trades", "account_sk", "relationships", parent="dim_account", parent_field="account_sk"),
    Rule("fact_trades", "security_sk", "not_null"),
    Rule("fact_trades", "security_sk", "relationships", parent="dim_security", parent_field="security_sk"),
    Rule("fact_trades", "date_sk", "not_null"),
    Rule("fact_trades", "date_sk", "relationships", parent="dim_date", parent_field="date_sk"),
    Rule("fact_trades", "trade_type", "accepted_values", ("BUY", "SELL")),
    Rule("fact_trades", "trade_timestamp", "before_account_opened", parent="dim_account"),
)


def _doubt(rule: Rule) -> Column:
    """The value of a row that may break ``rule``, as text; NULL if the row alone shows that it does not."""
    value = F.col(rule.column)
    if rule.check == "not_null":
        return F.when(value.isNull(), "null")
    if rule.check == "accepted_values":
        return F.when(~value.isin(*rule.values), value.cast("string"))
    return (F.col("account_sk") if rule.check == "before_account_opened" else value).cast("string")


def _value_failures(tables: dict[str, DataFrame], rules: list[tuple[int, Rule]]) -> DataFrame:
    """Failures of the numbered ``rules`` that judge values one by one: ``rule`` and ``failures``.

    Each table is read once.  A row gives each rule of its table the value that
    may break it (and a day, where the rule compares one); equal ones are
    counted together on each task before they are shuffled, so a hot key costs
    one row per task.
    """
    tallies, known = [], []
    for name in dict.fromkeys(r.table for _, r in rules):
        doubts = [F.struct(F.lit(i).alias("rule"), _doubt(r).alias("value"),
                           (F.col(r.column) if r.check == "before_account_opened" else F.lit(None)).cast("date").alias("day"))
                  for i, r in rules if r.table == name]
        tallies.append(tables[name].select(F.explode(F.array(*doubts)).alias("v")).select("v.*").where("value is not null")
                       .groupBy("rule", "value", "day").agg(F.count(F.lit(1)).alias("n")))
    for i, r in rules:
        if r.check == "relationships":
            known.append(tables[r.parent].select(F.lit(i).alias("rule"), F.col(r.parent_field).cast("string").alias("value"),
                                                 F.lit(None).cast("date").alias("since")).distinct())
        elif r.check == "before_account_opened":
            known.append(tables[r.parent].select(F.lit(i).alias("rule"), F.col("account_sk").alias("value"),
                                                 F.col("opened_date").alias("since")))
    found = reduce(DataFrame.unionByName, tallies)
    if known:
        found = found.join(reduce(DataFrame.unionByName, known).withColumn("known", F.lit(True)), ["rule", "value"], "left")
    failures = {"not_null": F.col("n"), "accepted_values": F.lit(1), "relationships": F.when(F.col("known").isNull(), F.col("n")),
                "before_account_opened": F.when(F.col("day") < F.col("since"), F.col("n"))} if known else {
                "not_null": F.col("n"), "accepted_values": F.lit(1)}
    return found.groupBy("rule").agg(F.sum(F.coalesce(*[
        F.when(F.col("rule").isin([i for i, r in rules if r.check == check]), n) for check, n in failures.items()])).alias("failures"))


def quality_report(tables: dict[str, DataFrame], rules=WAREHOUSE_RULES) -> DataFrame:
    """One row per rule: table, column, check, failures and passed.

    All rules form a single plan, which reads a table once for its unique
    columns each and once for all its other rules.
    """
    numbered = list(enumerate(rules))
    unique = [(i, r) for i, r in numbered if r.check == "unique"]
    others = [(i, r) for i, r in numbered if r.check != "unique"]
    parts = [check_unique(tables[r.table], r.column).agg(F.count(F.lit(1)).alias("failures")).select(F.lit(i).alias("rule"), "failures")
             for i, r in unique] + ([_value_failures(tables, others)] if others else [])
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame([(i, r.table, r.column, r.check) for i, r in numbered], "rule int, table string, column string, check string")
    found = listed.join(reduce(DataFrame.unionByName, parts), "rule", "left")
    return found.select("table", "column", "check", F.coalesce("failures", F.lit(0)).cast("long").alias("failures")).withColumn(
        "passed", F.col("failures") == 0)


def run_checks(tables: dict[str, DataFrame], checks: dict[str, str]) -> DataFrame:
    """Run queries that each select bad rows: ``check``, ``failures`` and ``passed`` per query.

    A query names its tables in braces, as in ``select * from {fact_trades}
    where quantity < 0``.  One that cannot run raises its error.
    """
    spark = next(iter(tables.values())).sparkSession
    counted = [spark.sql(query, **tables).agg(F.count(F.lit(1)).alias("failures"))
               .select(F.lit(name).alias("check"), "failures") for name, query in checks.items()]
    none = spark.createDataFrame([], "check string, failures long")
    return reduce(DataFrame.unionByName, counted, none).withColumn("passed", F.col("failures") == 0)


def first_broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    expr = None
    for name, cond in reversed(rules):
        expr = F.when(cond, F.lit(name)) if expr is None else F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def tag_broken(rows: DataFrame, rules: list[Rule], parents: dict[str, DataFrame]) -> DataFrame:
    """Adds ``rule``: the name of the first of ``rules`` that each row breaks, else NULL.

    Every row that shares a value of a unique column breaks its rule.
    ``parents`` has the tables, without repeated keys, that the rules refer to.
    """
    columns, broken = rows.columns, []
    for i, rule in enumerate(rules):
        value, other = F.col(rule.column), F.col(f"__other{i}")
        if rule.check == "not_null":
            test = value.isNull()
        elif rule.check == "accepted_values":
            test = ~value.isin(*rule.values)
        elif rule.check == "unique":
            shared = rows.groupBy(rule.column).count().where("count > 1").select(value.alias(f"__other{i}"))
            rows, test = rows.join(shared, value == other, "left"), other.isNotNull()
        elif rule.check == "relationships":
            keys = parents[rule.parent].select(F.col(rule.parent_field).alias(f"__other{i}"))
            rows, test = rows.join(keys, value == other, "left"), value.isNotNull() & other.isNull()
        elif rule.check == "before_account_opened":
            opened = parents[rule.parent].select(F.col("account_sk").alias(f"__key{i}"), F.col("opened_date").alias(f"__other{i}"))
            rows, test = rows.join(opened, F.col("account_sk") == F.col(f"__key{i}"), "left"), value.cast("date") < other
        else:
            raise ValueError(f"unknown check {rule.check}")
        broken.append((f"{rule.column}_{rule.check}", test))
    return rows.select(*columns, first_broken_rule(broken).cast("string").alias("rule"))
