"""Differences between two loads of the same tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row that counts the rows of both tables and how many are kept, removed and added.

    Rows are equal if all columns are, NULL included, whatever their order. Copies pair off
    one to one: of three copies before and two now, two are kept and one is removed. Copies
    are counted before they are shuffled, so a row repeated very often costs no more than others.
    """
    before, now = F.sum(1 - F.col("_new")), F.sum("_new")
    rows = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    copies = rows.groupBy(*old.columns).agg(before.alias("_before"), now.alias("_now"))
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name)
    kept = F.least("_before", "_now")
    return copies.agg(total("_before", "old_rows"), total("_now", "new_rows"), total(kept, "kept_rows"),
                      total(F.col("_before") - kept, "removed_rows"), total(F.col("_now") - kept, "added_rows"))


def load_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """``table_changes`` of each table of the new load, by ``table_name``.

    A changed row counts once as removed and once as added.
    """
    parts = [table_changes(old[name], new[name]).select(F.lit(name).alias("table_name"), "*") for name in new]
    return reduce(DataFrame.unionByName, parts)
