"""Data-quality operators.

A rule is broken only where its predicate is TRUE, so NULL values pass
(three-valued logic). Each row-level rule exists in two forms:

* a *metric*: an aggregate Column (``count_if`` of the violation predicate)
  that the suite fuses with every other metric of the same table into one
  aggregation, i.e. one scan per table;
* an *operator*: a DataFrame with the rule's one-row result, for running a
  single check on its own.

``count_if`` returns 0, never NULL, on empty input, so an empty table passes
every violation count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import date_key, str_length
from starmart.functions._col import as_col
from starmart.schemas import COUNTRY_BOX

PASS, FAIL, INFO = "PASS", "FAIL", "INFO"


def _any(preds: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds)


# --- violation predicates (TRUE marks a broken row) ---------------------------

def null_predicate(cols: Sequence[str]) -> Column:
    return _any([F.col(c).isNull() for c in cols])


def fixed_length_predicate(col: str, n: int) -> Column:
    return str_length(col) != n


def range_predicate(cols: Sequence[str], min_value=None, max_value=None,
                    min_exclusive: bool = False, max_exclusive: bool = False) -> Column:
    """TRUE when any column lies outside the bounds; bounds may be numbers or dates."""
    if min_value is None and max_value is None:
        raise ValueError("a range needs at least one bound")
    preds = []
    for c in cols:
        col = F.col(c)
        parts = []
        if min_value is not None:
            lo = F.lit(min_value)
            parts.append(col <= lo if min_exclusive else col < lo)
        if max_value is not None:
            hi = F.lit(max_value)
            parts.append(col >= hi if max_exclusive else col > hi)
        preds.append(_any(parts))
    return _any(preds)


def bounding_box_predicate(lat: str, lng: str, box=COUNTRY_BOX) -> Column:
    lat_min, lat_max, lng_min, lng_max = box
    return (~F.col(lat).between(lat_min, lat_max)) | (~F.col(lng).between(lng_min, lng_max))


def accepted_values_predicate(col: str, values: Sequence[str]) -> Column:
    return ~F.col(col).isin(list(values))


def date_order_predicate(earlier: str, later: str) -> Column:
    """The later date precedes the calendar date of the earlier stamp."""
    return F.to_date(F.col(later)) < F.to_date(F.col(earlier))


def derived_amount_predicate(total: str, parts: Sequence[str]) -> Column:
    summed = reduce(lambda a, b: a + b, [F.col(p) for p in parts])
    return F.round(F.col(total), 2) != F.round(summed, 2)


def flagged_without_cause_predicate(flag: str, actual: str, promised: str) -> Column:
    """Flag TRUE while a date is missing or the actual date is not later."""
    a, p = F.to_date(F.col(actual)), F.to_date(F.col(promised))
    return F.col(flag) & (a.isNull() | p.isNull() | (a <= p))


def late_unflagged_predicate(flag: str, actual: str, promised: str) -> Column:
    """Flag FALSE while both dates exist and the actual date is later."""
    return (~F.col(flag)) & (F.to_date(F.col(actual)) > F.to_date(F.col(promised)))


def date_key_predicate(key: str, date: str) -> Column:
    return F.col(key) != date_key(date)


def violations(pred: Column) -> Column:
    """Number of rows where the predicate is TRUE (0 on empty input)."""
    return F.count_if(pred).cast("bigint")


# --- single-check operators -----------------------------------------------------

def _violations_frame(df: DataFrame, pred: Column, name: str = "violations") -> DataFrame:
    return df.agg(violations(pred).alias(name))


def dq_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any listed column is NULL, each row counted once."""
    return _violations_frame(df, null_predicate(cols))


def dq_fixed_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Non-NULL strings whose length in characters differs from ``n``."""
    return _violations_frame(df, fixed_length_predicate(col, n))


def dq_range(df: DataFrame, cols: Sequence[str], min_value=None, max_value=None,
             min_exclusive: bool = False, max_exclusive: bool = False) -> DataFrame:
    """Rows with any listed column outside the bounds; NULLs pass."""
    return _violations_frame(df, range_predicate(cols, min_value, max_value,
                                                 min_exclusive, max_exclusive))


def dq_bounding_box(df: DataFrame, lat: str, lng: str, box=COUNTRY_BOX) -> DataFrame:
    """Rows with a non-NULL coordinate outside the box."""
    return _violations_frame(df, bounding_box_predicate(lat, lng, box))


def dq_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the allowed set (compared exactly)."""
    return _violations_frame(df, accepted_values_predicate(col, values))


def dq_date_order(df: DataFrame, earlier: str, later: str) -> DataFrame:
    """Rows whose later date precedes the date of the earlier stamp."""
    return _violations_frame(df, date_order_predicate(earlier, later))


def dq_derived_amount(df: DataFrame, total: str, parts: Sequence[str]) -> DataFrame:
    """Totals that differ from the sum of their parts at two decimal places."""
    return _violations_frame(df, derived_amount_predicate(total, parts))


def dq_flag_consistency(df: DataFrame, flag: str, actual: str, promised: str) -> DataFrame:
    """Two counts: flagged without cause, and late but unflagged."""
    return df.agg(
        violations(flagged_without_cause_predicate(flag, actual, promised))
        .alias("flagged_without_cause"),
        violations(late_unflagged_predicate(flag, actual, promised)).alias("late_unflagged"))


def dq_date_key(df: DataFrame, key: str, date: str) -> DataFrame:
    """Keys that do not encode the calendar date of their stamp."""
    return _violations_frame(df, date_key_predicate(key, date))


def dq_row_count_parity(upstream: DataFrame, downstream: DataFrame) -> DataFrame:
    """Both row counts and whether they match (catches lost rows and fan-out)."""
    up = upstream.agg(F.count(F.lit(1)).alias("upstream_rows"))
    down = downstream.agg(F.count(F.lit(1)).alias("downstream_rows"))
    return up.crossJoin(down).withColumn(
        "rows_match", F.col("upstream_rows") == F.col("downstream_rows"))


def dq_grain_parity(upstream: DataFrame, key: "str | Column", downstream: DataFrame,
                    op: str = "==") -> DataFrame:
    """Distinct non-NULL upstream keys against downstream rows.

    ``op`` is ``"=="`` (one row per key) or ``"<="`` (at most one row per key).
    """
    up = upstream.agg(F.count_distinct(as_col(key)).alias("distinct_upstream"))
    down = downstream.agg(F.count(F.lit(1)).alias("downstream_rows"))
    test = (F.col("downstream_rows") == F.col("distinct_upstream") if op == "=="
            else F.col("downstream_rows") <= F.col("distinct_upstream"))
    return up.crossJoin(down).withColumn("grain_match", test)


def dq_row_count(df: DataFrame, op: str, n: int) -> DataFrame:
    """Row count and whether it satisfies ``op`` against ``n`` (``'>'`` or ``'=='``)."""
    rows = F.count(F.lit(1))
    test = rows > n if op == ">" else rows == n
    return df.agg(rows.alias("row_count"), test.alias("holds"))


def dq_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeated key values with how many rows share each; NULLs form one group."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicates"))
            .filter(F.col("duplicates") > 1))


def dq_referential(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                   broadcast_parent: bool = False) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL key is an orphan."""
    from starmart.operators.transforms import join_anti_orphans

    return join_anti_orphans(child, parent, fk, pk, broadcast_parent) \
        .agg(F.count(F.lit(1)).alias("orphans"))


def dq_span(df: DataFrame, col: str, min_value, max_value) -> DataFrame:
    """Observed minimum and maximum and whether they equal the expected ones."""
    return df.agg(F.min(col).alias("observed_min"), F.max(col).alias("observed_max")) \
        .withColumn("span_match", F.coalesce(
            (F.col("observed_min") == F.lit(min_value)) & (F.col("observed_max") == F.lit(max_value)),
            F.lit(False)))


def profile_distinct(df: DataFrame, col: str) -> DataFrame:
    """Sorted distinct values, NULL first when present."""
    return df.select(col).distinct().orderBy(F.col(col).asc_nulls_first())


def profile_frequency(df: DataFrame, col: str) -> DataFrame:
    """Row count per value, sorted by value with NULL first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.col(col).asc_nulls_first()))


def profile_numeric_metrics(col: str, thresholds: Sequence[int] = (60, 180),
                            label: str = "days") -> list[Column]:
    c = F.col(col)
    return [F.min(c).alias(f"min_{label}"),
            F.round(F.avg(c), 1).cast("double").alias(f"mean_{label}"),
            F.max(c).alias(f"max_{label}"),
            *[violations(c > t).alias(f"over_{t}") for t in thresholds]]


def profile_numeric(df: DataFrame, col: str, thresholds: Sequence[int] = (60, 180),
                    label: str = "days") -> DataFrame:
    """Minimum, mean (1 place, half away from zero), maximum and counts above thresholds."""
    return df.agg(*profile_numeric_metrics(col, thresholds, label))


def profile_volume(df: DataFrame, condition: Column, name: str = "fallback_rows") -> DataFrame:
    """How many rows meet a condition (a fallback taken, an enrichment missed)."""
    return df.agg(violations(condition).alias(name))


# --- verdict of any check result ----------------------------------------------

def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                           T.FloatType, T.DoubleType))


def dq_verdict(result: DataFrame, informational: bool = False) -> DataFrame:
    """Judge any check result (a DataFrame, e.g. from Spark SQL) as PASS, FAIL or INFO.

    Rules, first match wins: informational -> INFO; no rows -> PASS; two or
    more rows -> FAIL; one row with a non-NULL boolean -> PASS if all such are
    true; one row with a non-NULL integer or float -> PASS if all such are 0;
    any other single row -> INFO. The result is aggregated on the executors;
    its rows are never collected.
    """
    return judged(result, informational).select("status")


def judged(result: DataFrame, informational: bool = False) -> DataFrame:
    """The verdict of ``dq_verdict`` as ``status``, with ``result_rows``, the rows that the check returned."""
    bools = [f.name for f in result.schema.fields if isinstance(f.dataType, T.BooleanType)]
    nums = [f.name for f in result.schema.fields if _is_numeric(f.dataType)]
    aggs = [F.count(F.lit(1)).alias("n")]
    if bools:
        aggs += [F.max(_any([F.col(b).isNotNull() for b in bools])).alias("has_bool"),
                 F.min(reduce(lambda a, b: a & b,
                              [F.coalesce(F.col(b), F.lit(True)) for b in bools])).alias("bools_ok")]
    else:
        aggs += [F.lit(False).alias("has_bool"), F.lit(True).alias("bools_ok")]
    if nums:
        aggs += [F.max(_any([F.col(c).isNotNull() for c in nums])).alias("has_num"),
                 F.min(reduce(lambda a, b: a & b,
                              [F.coalesce(F.col(c) == 0, F.lit(True)) for c in nums])).alias("nums_ok")]
    else:
        aggs += [F.lit(False).alias("has_num"), F.lit(True).alias("nums_ok")]
    summary = result.agg(*aggs)
    status = (F.when(F.lit(informational), INFO).when(F.col("n") == 0, PASS).when(F.col("n") > 1, FAIL)
              .when(F.col("has_bool"), F.when(F.col("bools_ok"), PASS).otherwise(FAIL))
              .when(F.col("has_num"), F.when(F.col("nums_ok"), PASS).otherwise(FAIL))
              .otherwise(INFO))
    return summary.select(status.alias("status"), F.col("n").alias("result_rows"))


def is_informational(comment: str) -> bool:
    """A check whose description says it is for eyeballing is informational."""
    return "eyeball" in comment.lower()


def dq_sql_check(spark, comment: str, statement: str) -> DataFrame:
    """Judge a check written as Spark SQL; its comment marks it informational.

    A check whose comment mentions eyeballing is INFO; any other is judged
    by ``dq_verdict`` on the statement's result, computed on the executors.
    """
    return dq_verdict(spark.sql(statement), is_informational(comment))


def dq_sql_checks(spark, checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Judge several SQL checks: (name, comment, statement) in, (check_no, check, status, result_rows) rows out.

    The statements are judged together in one Spark job; only one status row
    per check reaches the driver when the result is collected. ``check_no`` is
    the check's place in the list, from 1.
    """
    parts = [judged(spark.sql(sql), is_informational(comment))
             .select(F.lit(number).cast("bigint").alias("check_no"), F.lit(name).alias("check"), "status", "result_rows")
             for number, (name, comment, sql) in enumerate(checks, 1)]
    if not parts:
        return spark.createDataFrame([], "check_no bigint, check string, status string, result_rows bigint")
    return reduce(DataFrame.unionByName, parts)
