"""The trade change feed read as a stream.

Each job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` with writes that are idempotent per micro-batch: a replayed
micro-batch (after a failure between the write and the offset commit)
rewrites the same output instead of adding to it.  So a restart neither loses
nor repeats input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.merge import UpsertTable
from starloom.operators.staging import stage_trade_increments
from starloom.operators.windows import hour_chunk, running_total
from starloom.sources import storage
from starloom.sources.publish import PublishedTable
from starloom.sources.schemas import TRADE_INCREMENTS

FEED_COLUMNS = ["trade_id", "account_id", "security_id", "trade_type", "quantity", "price",
                "trade_timestamp", "batch_id"]


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of the change feed found at ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(TRADE_INCREMENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def upsert_latest_images(spark: SparkSession, feed_path: str, table_root: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into a table of latest trade images and return the table."""
    latest = UpsertTable(spark, table_root, "trade_id", "batch_id")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        done = latest.table.current()
        if done is None or done.meta["epoch"] < epoch_id:  # else this micro-batch is already in the table
            latest.upsert(batch.select(*FEED_COLUMNS), {"epoch": epoch_id})

    q = (feed_stream(spark, feed_path, max_files_per_trigger).writeStream
         .foreachBatch(upsert).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    return latest.read()


def batch_totals(spark: SparkSession, feed_path: str, securities: DataFrame, out_root: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running rows and traded value per feed batch and currency.

    A streaming aggregation without a watermark keeps every group open, so
    late rows are never dropped; the group count is batches times
    currencies.  Each trigger publishes the complete totals as a new version.
    """
    sec = securities.groupBy("security_id").agg(F.max("currency").alias("currency"))
    stream = feed_stream(spark, feed_path, max_files_per_trigger).join(sec, "security_id", "left")
    valued = F.when(F.col("quantity").isNotNull() & F.col("price").isNotNull(),
                    F.col("quantity").cast("double") * F.col("price"))
    totals = stream.groupBy("batch_id", "currency").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(valued).alias("gross_amount"))
    return publish_totals(spark, totals, out_root, checkpoint)


def publish_totals(spark: SparkSession, totals: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Run a streaming aggregation to the end of its input and return its complete result."""
    table = PublishedTable(spark, out_root, totals.schema)

    def publish(df: DataFrame, epoch_id: int) -> None:
        table.publish(df, meta={"epoch": epoch_id})

    q = (totals.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    stored = table.read()
    return spark.createDataFrame([], totals.schema) if stored is None else stored


def validate_stream(spark: SparkSession, feed_path: str, accounts: DataFrame, securities: DataFrame,
                    out_root: str, checkpoint: str, tag, max_files_per_trigger: int | None = None
                    ) -> tuple[DataFrame | None, DataFrame | None]:
    """Split the feed into valid rows and a quarantine with reasons.

    ``tag(stream, accounts, securities)`` adds the ``reason`` column (NULL for
    valid rows).  Each micro-batch writes ``valid/epoch=<n>`` and
    ``quarantine/epoch=<n>``, replaced if the micro-batch is replayed.
    """
    tagged = tag(feed_stream(spark, feed_path, max_files_per_trigger), accounts, securities)

    def write(df: DataFrame, epoch_id: int) -> None:
        df = df.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantine"))
        df.write.mode("overwrite").partitionBy("outcome").parquet(f"{out_root}/epoch={epoch_id}")

    q = (tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    run_to_end(q)
    if not storage.exists(spark, out_root):
        return None, None  # the feed has no files yet
    everything = spark.read.parquet(out_root)
    valid = everything.where(F.col("outcome") == "valid").drop("outcome", "reason", "epoch")
    quarantine = everything.where(F.col("outcome") == "quarantine").drop("outcome", "epoch")
    return valid, quarantine


def fact_stream(spark: SparkSession, feed_path: str, loader, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Merge the feed into the fact, applying one high-water mark to each feed batch.

    Feed batches inside a micro-batch are applied in batch order.  A feed batch
    keeps the mark it first met, so its rows may arrive in any number of
    micro-batches.  A batch that arrives after a later one meets the mark that
    the later one met, and leaves alone the trades that a later one has sent.
    The fact's manifest names the last part applied, so a replayed micro-batch
    changes nothing.
    """
    sent = f"{checkpoint.rstrip('/')}-sent"

    def apply(df: DataFrame, epoch_id: int) -> None:
        staged = stage_trade_increments(df).cache()
        try:
            # The trades of each feed batch so far; a replay rewrites its own folder.
            staged.select("trade_id", "batch_id").write.mode("overwrite").parquet(f"{sent}/epoch={epoch_id}")
            ids = sorted(r["batch_id"] for r in staged.select("batch_id").distinct().collect()
                         if r["batch_id"] is not None)
            with loader.expecting(staged.select("trade_id")):
                for b in ids:
                    meta = loader.current().meta
                    marks = {int(k): v for k, v in meta.get("feed_marks", {}).items()}
                    if meta.get("feed_part", [-1, 0]) >= [epoch_id, b]:
                        continue
                    rows = staged.where(F.col("batch_id") == b)
                    later = [k for k in marks if k > b]
                    if later:
                        newer = spark.read.parquet(sent).where(F.col("batch_id") > b).select("trade_id").distinct()
                        rows = rows.join(newer, "trade_id", "left_anti").select(*rows.columns)
                    mark = marks.get(b, marks[min(later)] if later else meta.get("mark"))
                    loader.apply_batch(rows, b, mark=mark, meta={
                        "feed_marks": {**marks, b: mark}, "feed_part": [epoch_id, b]})
        finally:
            staged.unpersist()

    q = (feed_stream(spark, feed_path, max_files_per_trigger).writeStream.foreachBatch(apply)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)


def lateness_stream(spark: SparkSession, feed_path: str, out_root: str, checkpoint: str,
                    first_batch_month: str = "2026-07-01",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Per feed batch: rows, rows dated before the batch's month, worst lag, null times.

    The state is one row per feed batch, so it is kept for good and the figures
    are the same in whatever order the files arrive.  Each trigger publishes
    the figures of all batches.  Batch ``b`` covers the month ``b - 1`` months
    after ``first_batch_month``.
    """
    month_start = F.add_months(F.lit(dt.date.fromisoformat(first_batch_month)), F.col("batch_id") - 1)
    d = F.col("trade_timestamp").cast("date")
    late = d < month_start
    per_batch = feed_stream(spark, feed_path, max_files_per_trigger).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, F.datediff(month_start, d))).alias("max_lag_days"),
        F.count(F.when(F.col("trade_timestamp").isNull(), 1)).alias("null_times"))
    return publish_totals(spark, per_batch, out_root, checkpoint)


OVERSOLD = "trade_id long, batch_id int, account_id long, security_id long, quantity int, units_held long"
HOLDING = ["account_id", "security_id"]


def oversold_sales(opening: DataFrame, trades: DataFrame) -> DataFrame:
    """Sales among ``trades`` of more units than were held just before.

    Trades apply in order of batch, time and ID to the ``opening`` units
    (account_id, security_id, net_quantity), which come before all of them.
    """
    units = F.col("quantity").cast("long")
    moves = trades.select(*FEED_COLUMNS, F.when(F.col("trade_type") == "BUY", units).otherwise(-units).alias("change"))
    start = opening.select(*HOLDING, F.col("net_quantity").alias("change"))
    # Rows without a time, which only the opening ones are, make the first chunk.
    chunk = F.col("batch_id") * F.lit(100_000_000) + hour_chunk("trade_timestamp")
    held = running_total(moves.unionByName(start, allowMissingColumns=True), HOLDING,
                         ["batch_id", "trade_timestamp", "trade_id"], "change", chunk, "left_over", null_keys=False)
    return held.where("trade_type = 'SELL' and left_over < 0").select(
        "trade_id", "batch_id", *HOLDING, "quantity", (F.col("left_over") + F.col("quantity")).alias("units_held"))


def oversold_alerts(spark: SparkSession, feed_path: str, trades: DataFrame, opening: DataFrame, out_root: str,
                    checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the units held through the feed and return the sales that exceed them.

    A feed row whose trade is in ``trades`` or in an earlier feed batch is a
    correction and moves no units.  Rows may arrive in any order: each
    micro-batch is kept, and the holdings that it can change are worked out
    again, which corrects or withdraws alerts that a late row proves wrong.
    """
    alerts = PublishedTable(spark, f"{out_root}/alerts", spark.createDataFrame([], OVERSOLD).schema)
    kept = f"{out_root}/feed"

    def follow(df: DataFrame, epoch_id: int) -> None:
        done = alerts.current()
        if done is not None and done.meta["epoch"] >= epoch_id:
            return
        rows = df.select(*FEED_COLUMNS)
        # Only the few trades that the feed repeats are left to compare, so the large table is not shuffled.
        known = trades.select("trade_id").join(rows.select("trade_id"), "trade_id", "left_semi")
        rows.join(known, "trade_id", "left_anti").select(*FEED_COLUMNS).write.mode("overwrite").parquet(f"{kept}/epoch={epoch_id}")

        first = F.min("batch_id").over(Window.partitionBy("trade_id"))
        so_far = spark.read.parquet(kept).withColumn("first", first)
        arrived = spark.read.parquet(f"{kept}/epoch={epoch_id}").select("trade_id")
        touched = so_far.join(arrived, "trade_id", "left_semi").select(*HOLDING).distinct()
        counted = so_far.where("batch_id = first and account_id is not null and security_id is not null "
                               "and trade_timestamp is not null and trade_type in ('BUY', 'SELL') and quantity > 0")
        found = oversold_sales(opening.join(touched, HOLDING, "left_semi"), counted.join(touched, HOLDING, "left_semi"))
        if done is not None:
            found = alerts.read(done).join(touched, HOLDING, "left_anti").select(*found.columns).unionByName(found)
        alerts.publish(found, meta={"epoch": epoch_id})

    q = (feed_stream(spark, feed_path, max_files_per_trigger).writeStream.foreachBatch(follow)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(q)
    stored = alerts.read()
    return spark.createDataFrame([], OVERSOLD) if stored is None else stored
