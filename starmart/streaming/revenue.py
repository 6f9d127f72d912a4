"""Running revenue per purchase day from streams of order lines and orders.

Lines and orders arrive as separate file streams, in any order: a line may
arrive before its order or long after it, and no arrival is too late to
count.

Each micro-batch stores what arrived under ``<sink>/arrived/batch_id=N``: of a line
its order and amount, of an order its purchase day. Then it reads all that is stored
of the orders that it touched and works out what they add to their days. The progress
of the sources lives in the checkpoint, so a restart resumes where the last batch
ended and has no state to load first.

The batch adds this to the totals of the batch before it and writes the sum as a
new snapshot, ``<sink>/daily/batch_id=N``: one small file with a row per purchase
day. A batch that is run again replaces only its own arrivals and snapshot, so
nothing is counted twice, and readers take the newest complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import money_round
from starmart.schemas import MONEY, MONEY_SUM, RAW_SCHEMAS

_SUM_T = MONEY_SUM.simpleString()
_ARRIVED = f"order_id string, is_line boolean, purchase_date date, amount {MONEY.simpleString()}"


def _stream(spark: SparkSession, source_dir: str, table: str, file_format: str) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format(file_format)
    if file_format == "csv":
        from starmart.sources.csv import BASE_OPTIONS

        reader = reader.options(**BASE_OPTIONS)
    return reader.load(source_dir)


def arrivals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """A row per line, with its amount, and one per order, with its purchase day."""
    lines = items.select("order_id", F.lit(True).alias("is_line"), F.lit(None).cast("date").alias("purchase_date"),
                         money_round("price", "freight_value").alias("amount"))
    days = orders.select("order_id", F.lit(False).alias("is_line"), F.to_date("order_purchase_timestamp").alias("purchase_date"),
                         F.lit(None).cast(lines.schema["amount"].dataType).alias("amount"))
    return lines.unionByName(days)


def newly_matched(arrived: DataFrame, batch_id: int) -> DataFrame:
    """What the arrivals of ``batch_id`` add to the purchase days, given all ``arrived`` up to then.

    A row per touched order and purchase day: the order, if it had no line or no day
    before, its further matched lines and their total.
    """
    arrived = arrived.filter(F.col("batch_id") <= batch_id)
    touched = arrived.filter(F.col("batch_id") == batch_id).select("order_id").distinct()
    rows = arrived.join(touched, "order_id", "left_semi")
    old = F.col("batch_id") < batch_id
    lines = rows.filter("is_line").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(old).alias("old_lines"),
        F.sum("amount").cast(_SUM_T).alias("total"), F.sum(F.when(old, F.col("amount"))).cast(_SUM_T).alias("old_total"))
    days = rows.filter("NOT is_line").groupBy("order_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("copies"), F.count_if(old).alias("old_copies"))
    return lines.join(days, "order_id").select(
        "purchase_date", F.expr("IF(old_lines > 0 AND old_copies > 0, 0L, 1L)").alias("orders"),
        F.expr("lines * copies - old_lines * old_copies").alias("items"),
        F.expr("total * copies - coalesce(old_total, 0) * old_copies").cast(_SUM_T).alias("total_sum"))


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per purchase day: matched orders, matched lines and the exact total."""
    return rows.groupBy("purchase_date").agg(
        F.sum("orders").alias("orders"), F.sum("items").alias("items"),
        F.sum("total_sum").cast(_SUM_T).alias("total_sum"))


def _add_batch(sink_dir: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        totals = daily_totals(batch)
        if batch_id:
            before = batch.sparkSession.read.schema(totals.schema).parquet(f"{sink_dir}/daily/batch_id={batch_id - 1}")
            totals = daily_totals(totals.unionByName(before))
        totals.coalesce(1).write.mode("overwrite").parquet(f"{sink_dir}/daily/batch_id={batch_id}")

    return add


def _match_batch(spark: SparkSession, sink_dir: str):
    """Store a batch's arrivals, then match them in ``spark``, whose joins adapt to their sizes."""
    add = _add_batch(sink_dir)

    def match(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_dir}/arrived/batch_id={batch_id}")
        arrived = spark.read.schema(f"{_ARRIVED}, batch_id bigint").parquet(f"{sink_dir}/arrived")
        add(newly_matched(arrived, batch_id), batch_id)

    return match


def start_daily_revenue(spark: SparkSession, items_dir: str, orders_dir: str, sink_dir: str,
                        checkpoint_dir: str, file_format: str = "parquet",
                        available_now: bool = True,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Start the revenue stream over the two file folders; returns the running query.

    ``state_partitions`` sets how many files a batch's arrivals are stored in at
    most; by default one for each task that reads them. A new checkpoint needs a
    new sink, as its batches are numbered from 0 again.
    """
    rows = arrivals(_stream(spark, items_dir, "raw_order_items", file_format),
                    _stream(spark, orders_dir, "raw_orders", file_format))
    if state_partitions:
        rows = rows.coalesce(state_partitions)
    writer = (rows.writeStream.foreachBatch(_match_batch(spark, sink_dir))
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_revenue(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The current daily results, one row per purchase day."""
    snapshots = spark.read.parquet(f"{sink_dir}/daily")
    newest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.filter(F.col("batch_id") == F.lit(newest)).select(
        "purchase_date", "orders", "items", "total_sum")
