"""Access to the raw tables of one delivery.

A raw folder holds one Parquet table per raw entity, named
``<table>.parquet`` (``raw_orders.parquet``, ...). Tables are opened on first
use, so a job that needs two tables lists and plans only those two.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import RAW_SCHEMAS, RAW_TABLES
from starmart.sources.sinks import current_path


def raw_table_path(raw_dir: str, name: str) -> str:
    return f"{raw_dir.rstrip('/')}/{name}.parquet"


class RawTables(Mapping[str, DataFrame]):
    """Lazily opened raw tables of one folder, keyed by table name.

    Tables are read with their declared schemas, so opening a table of
    thousands of files needs no footer scan on the driver; ``declared=False``
    infers the schema from the files instead.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, names: tuple[str, ...] = RAW_TABLES,
                 declared: bool = True):
        self.spark = spark
        self.declared = declared
        self.raw_dir = raw_dir
        self._names = tuple(names)
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._opened:
            reader = self.spark.read
            if self.declared and name in RAW_SCHEMAS:
                reader = reader.schema(RAW_SCHEMAS[name])
            self._opened[name] = reader.parquet(current_path(self.spark, raw_table_path(self.raw_dir, name)))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def read_raw_tables(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables(spark, raw_dir)
