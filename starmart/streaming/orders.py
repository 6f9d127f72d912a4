"""Continuous staging of order files.

New raw order files land in a folder; a Structured Streaming query reads them
with the declared raw schema (no inference), applies the same staging
projection as the batch model, and appends the cleaned rows to a Parquet
table. The file source records which files it has taken and the file sink
commits each micro-batch once, both in the checkpoint, so a stop at any point
followed by a restart neither loses nor repeats a row, and a file delivered
again under the same name is not read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.staging import stg_orders
from starmart.schemas import RAW_SCHEMAS


def order_file_stream(spark: SparkSession, source_dir: str, file_format: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw order files arriving in ``source_dir`` as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_orders"]).format(file_format)
    if file_format == "csv":
        from starmart.sources.csv import BASE_OPTIONS

        reader = reader.options(**BASE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source_dir)


def start_orders_staging(spark: SparkSession, source_dir: str, sink_dir: str,
                         checkpoint_dir: str, file_format: str = "parquet",
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the staging stream; returns the running query.

    ``available_now`` processes every file present at start and stops, the
    mode for scheduled runs; otherwise the query keeps running with the given
    ``processing_time`` trigger.
    """
    staged = stg_orders(order_file_stream(spark, source_dir, file_format))
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", sink_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staged_orders(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed rows of the staging sink (uncommitted files are ignored)."""
    return spark.read.parquet(sink_dir)
