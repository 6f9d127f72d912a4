"""Approximate aggregates with stated error bounds.

All are mergeable aggregates that Spark computes partially per task and
combines after the shuffle, so their cost and memory do not grow with a hot
group, and their results do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(c: "str | Column", rsd: float = 0.01) -> Column:
    """HyperLogLog++ distinct count; ``rsd`` is the relative standard deviation.

    With the default 1% a 5% relative bound holds at five standard deviations.
    """
    return F.approx_count_distinct(c, rsd=rsd).cast("double")


def approx_quantiles(c: "str | Column", probabilities: Sequence[float],
                     accuracy: int = 10_000) -> Column:
    """Greenwald-Khanna quantiles: an array of values of the column.

    The rank error is at most n / ``accuracy``; the default keeps it within
    0.01% of the group size.
    """
    return F.percentile_approx(c, list(probabilities), accuracy)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys carrying at least ``min_share`` of all rows, with their share.

    Counts are aggregated per key with map-side combining, so each task ships
    at most one partial count per key; the total is a one-row aggregate of
    those counts. The shares are exact, which satisfies any error bound on
    the estimate. NULL keys are not counted as a key but do count in the total.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    return (counts.filter(F.col(key).isNotNull())
            .crossJoin(F.broadcast(total))
            .select(key, (F.col("__n") / F.col("__total")).alias("item_share"))
            .filter(F.col("item_share") >= min_share))
