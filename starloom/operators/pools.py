"""Average-cost pools: what the units that leave a pool had cost.

Purchases add units and their cost to a pool; sales take units out, and the
same share of the cost.  Each step depends on the one before, yet no key is
gathered in one task.  A key's trades are cut into hours.  The units left
after an hour follow from two figures of it.  Once the units are known, an
hour turns the cost that it starts with into the cost that it ends with by a
straight line, and so does the cost taken out; lines are chained from hours to
years and from years to the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.windows import hour_chunk

#: With a pool that starts at cost c, ``keep * c + add`` is left and ``part * c + taken`` has left it.
LINE = {"keep": 1.0, "add": 0.0, "part": 0.0, "taken": 0.0}


def _apply_trades(trades: Column, units: Column) -> Column:
    """Fold ordered trades (buy, quantity, price) over a pool of ``units``."""
    def step(s: Column, t: Column) -> Column:
        out = F.when(t["buy"], 0).otherwise(F.least(t["quantity"], s["units"]))
        share = F.when(out > 0, out / s["units"]).otherwise(0.0)
        bought = F.when(t["buy"], t["quantity"]).otherwise(0)
        return F.struct(
            (s["units"] - out + bought).alias("units"),
            (s["keep"] * (1 - share)).alias("keep"),
            (s["add"] * (1 - share) + bought * t["price"]).alias("add"),
            (s["part"] + s["keep"] * share).alias("part"),
            (s["taken"] + s["add"] * share).alias("taken"),
            (s["sold"] + out).alias("sold"),
            (s["proceeds"] + out * t["price"]).alias("proceeds"))

    start = F.struct(units.alias("units"), *[F.lit(v).alias(k) for k, v in LINE.items()],
                     F.lit(0).cast("long").alias("sold"), F.lit(0.0).alias("proceeds"))
    return F.aggregate(trades, start, step)


def _chain(lines: Column) -> Column:
    """One line for an ordered array of them."""
    return F.aggregate(lines, F.struct(*[F.lit(v).alias(k) for k, v in LINE.items()]), lambda s, t: F.struct(
        (t["keep"] * s["keep"]).alias("keep"), (t["keep"] * s["add"] + t["add"]).alias("add"),
        (s["part"] + t["part"] * s["keep"]).alias("part"), (s["taken"] + t["part"] * s["add"] + t["taken"]).alias("taken")))


def yearly_disposals(trades: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key and year with a sale: units_sold, proceeds, cost and units_uncovered.

    ``trades`` has the keys, ``ts``, ``buy`` (true or false), a positive
    ``quantity`` and ``price``, and the columns of ``order``, which apply after
    ``ts``.  A sale takes no more than its pool holds; the rest is uncovered.
    """
    change = F.when(F.col("buy"), F.col("quantity")).otherwise(-F.col("quantity"))
    hours = (trades.withColumn("quantity", F.col("quantity").cast("long")).withColumn("hour", hour_chunk("ts"))
             .groupBy(*keys, "hour").agg(
                 F.sort_array(F.collect_list(F.struct("ts", *order, "buy", "quantity", "price"))).alias("trades"),
                 F.sum(change).alias("change"), F.sum(F.when(~F.col("buy"), F.col("quantity"))).alias("offered")))

    # An hour that starts with u units ends with the greater of u + change and what it leaves of an empty pool.
    from_empty = F.aggregate("trades", F.lit(0).cast("long"), lambda u, t: F.greatest(
        u + F.when(t["buy"], t["quantity"]).otherwise(-t["quantity"]), F.lit(0).cast("long")))
    by_hour = Window.partitionBy(*keys).orderBy("hour")
    units = (hours.select(*keys, "hour", "change", from_empty.alias("from_empty"))
             .withColumn("total", F.sum("change").over(by_hour))
             .withColumn("left", F.col("total") + F.max(F.col("from_empty") - F.col("total")).over(by_hour))
             .select(*keys, "hour", F.lag("left", 1, 0).over(by_hour).alias("units")))

    line = [f"pool.{k}" for k in LINE]
    years = (hours.join(units, [*keys, "hour"])
             .select(*keys, "hour", F.year(F.col("trades")[0]["ts"]).alias("year"), "offered",
                     _apply_trades(F.col("trades"), F.col("units")).alias("pool"))
             .groupBy(*keys, "year").agg(
                 _chain(F.sort_array(F.collect_list(F.struct("hour", *line)))).alias("pool"),
                 F.sum("pool.sold").alias("units_sold"), F.sum("pool.proceeds").alias("proceeds"), F.sum("offered").alias("offered")))

    def year(s: Column, t: Column) -> Column:
        return F.struct((t["keep"] * s["cost"] + t["add"]).alias("cost"), F.concat(s["years"], F.array(F.struct(
            t["year"].alias("year"), t["units_sold"].alias("units_sold"), t["proceeds"].alias("proceeds"),
            (t["part"] * s["cost"] + t["taken"]).alias("cost"), (t["offered"] - t["units_sold"]).alias("units_uncovered")))).alias("years"))

    none = F.array().cast("array<struct<year:int,units_sold:bigint,proceeds:double,cost:double,units_uncovered:bigint>>")
    return (years.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
                "year", *line, "units_sold", "proceeds", "offered"))).alias("list"))
            .select(*keys, F.inline(F.aggregate("list", F.struct(F.lit(0.0).alias("cost"), none.alias("years")), year)["years"]))
            .where("units_uncovered is not null"))
