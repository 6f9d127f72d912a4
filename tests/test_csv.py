"""CSV policies on small files written by the tests (ids and texts made up for the tests)."""

import os

import pytest
from pyspark.sql import types as T

REVIEW_HEADER = ('"review_id","order_id","review_score","review_comment_title",'
                 '"review_comment_message","review_creation_date","review_answer_timestamp"')


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    return path


def test_partitioned_writes_replace_only_their_partitions(spark, tmp_dir):
    from starmart.sources.sinks import write_partitions

    path = os.path.join(tmp_dir, "parts")
    first = spark.createDataFrame([("2018-01", "a", 1), ("2018-02", "b", 2)], "m string, k string, v long")
    write_partitions(first, path, ["m"], ["k"])
    write_partitions(spark.createDataFrame([("2018-02", "c", 3)], "m string, k string, v long"),
                     path, ["m"], ["k"])
    rows = sorted((r.m, r.k, r.v) for r in spark.read.parquet(path).collect())
    assert rows == [("2018-01", "a", 1), ("2018-02", "c", 3)]
