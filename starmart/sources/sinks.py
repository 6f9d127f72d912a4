"""Table and view sinks.

A table is a folder with room for two versions of it, ``a`` and ``b``. A write goes
to the one that isn't current, in a new folder ``_version=<number>``, and becomes
current by Spark's own mark of a finished job. So a write that fails at any point
leaves the rows of before, readers of these are not disturbed, and no more than one
older copy is kept. Names in the catalog are views of the current version's folder:
pointing one elsewhere is a single change, which every session sees at its next query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
#: Most of the bytes are ids, random digits that faster codecs leave at full length.
CODEC = "zstd"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}"


def versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folders of the table's finished versions by number; the greatest is current."""
    hadoop, found = spark.sparkContext._jvm.org.apache.hadoop.fs, {}
    for slot in "ab":
        folder = hadoop.Path(f"{path.rstrip('/')}/{slot}")
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(hadoop.Path(folder, "_SUCCESS")):
            for entry in files.listStatus(folder):
                name, _, number = entry.getPath().getName().partition("=")
                if name == VERSION:
                    found[int(number)] = entry.getPath().toString()
    return found


def current_path(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's current rows; ``path`` itself for plain Parquet data."""
    found = versions(spark, path)
    return found[max(found)] if found else path


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current rows of the table at ``path``."""
    return spark.read.parquet(current_path(spark, path))


def table_overwrite(df: DataFrame, path: str, name: str | None = None) -> None:
    """Replace the table at ``path`` with ``df``, which may read it; register it as ``name`` when given."""
    spark, found = df.sparkSession, versions(df.sparkSession, path)
    if name and found:
        register_table(spark, name, path)  # had a switch been interrupted, the name would still read the older version
    number = max(found, default=0) + 1
    slot = f"{path.rstrip('/')}/{'ab'[number % 2]}"
    df.withColumn(VERSION, F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "static") \
        .option("compression", CODEC).partitionBy(VERSION).parquet(slot)
    if number not in versions(spark, path):  # without rows, no folder was made
        df.limit(0).write.parquet(f"{slot}/{VERSION}={number}")
    if name:
        register_table(spark, name, path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Let ``name`` read the current rows of the Parquet data at ``path``."""
    return view_publish(spark, name, f"SELECT * FROM parquet.`{current_path(spark, path).replace('`', '``')}`")


def view_publish(spark: SparkSession, name: str, statement: str) -> DataFrame:
    """Create or replace the catalog view ``name``.

    It is kept as text and worked out at each query, so it shows the current rows of what
    it names, in any session, and outlives the one that published it.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {statement}")
    return spark.table(name)


def write_partitions(df: DataFrame, path: str, partition_by: list[str], spread_by: list[str],
                     dynamic: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Rows are first range-partitioned by the partition columns and then the
    ``spread_by`` columns, so small partition values share a task and large
    ones are spread over several: the number of files stays near the number
    of tasks instead of tasks times partition values, and no value's rows
    are forced into a single task. Without ``spread_by`` each task writes the
    rows it has, which suits rows of one partition value.
    """
    ordered = df.repartitionByRange(*[F.col(c) for c in partition_by + spread_by]) if spread_by else df
    writer = ordered.write.mode("overwrite").option("compression", CODEC).partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
