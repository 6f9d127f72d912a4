"""Relational building blocks of the models.

All operators are compositions of built-in DataFrame operations. Grouped
top-1 selections use aggregation over a struct instead of a window, so Spark
combines map-side: a key holding a third of all rows still leaves each map
task with one candidate row per key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import id_pack, id_unpack
from starmart.schemas import COUNTRY_BOX


def date_spine(spark: SparkSession, start: str, end: str, name: str = "full_date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    The row count is fixed by the two bounds, so the result is small and safe
    to broadcast. A reversed range is rejected up front.
    """
    import datetime as dt

    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if last < first:
        raise ValueError(f"calendar end {end} precedes start {start}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias(name))


def inside_box(lat: "str | Column", lng: "str | Column", box=COUNTRY_BOX) -> Column:
    """TRUE when both coordinates lie in the box (ends inclusive); NULL-safe false."""
    lat_c = F.col(lat) if isinstance(lat, str) else lat
    lng_c = F.col(lng) if isinstance(lng, str) else lng
    lat_min, lat_max, lng_min, lng_max = box
    return F.coalesce(lat_c.between(lat_min, lat_max) & lng_c.between(lng_min, lng_max),
                      F.lit(False))


def filter_bounding_box(df: DataFrame, lat: str, lng: str, box=COUNTRY_BOX) -> DataFrame:
    """Keep rows whose point lies in the box; NULL coordinates are dropped."""
    return df.filter(inside_box(lat, lng, box))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, reorder and rename columns: ``{old: new}`` in output order."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def join_lookup_fallback(df: DataFrame, lookup: DataFrame, key: str, value: str,
                         out: str, default: str = "unknown") -> DataFrame:
    """Left-join a code lookup and replace the code by its value.

    ``out`` = looked-up value, else the original code, else ``default``.
    A code matching several lookup rows fans out to one row per match.
    The join strategy is left to Spark, which broadcasts the lookup when its
    estimated size is under the broadcast threshold (and adaptive execution
    re-checks the measured size).
    """
    small = lookup.select(F.col(key).alias("__lk"), F.col(value).alias("__lv"))
    joined = df.join(small, df[key] == small["__lk"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__lv"), F.col(key), F.lit(default))) \
        .drop("__lk", "__lv")


def id_columns(df: DataFrame) -> list[str]:
    """Text columns that hold ids, by their names."""
    return [name for name, kind in df.dtypes if kind == "string" and name.endswith("_id")]


def pack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its ids packed, as most of what a join or a grouping shuffles are ids."""
    return df.withColumns({c: id_pack(c) for c in id_columns(df)})


def unpack_ids(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """``df`` with those of its columns that are in ``ids`` as text again."""
    return df.withColumns({c: id_unpack(c) for c in df.columns if c in ids})


def join_packed(left: DataFrame, right: DataFrame, on: "str | list[str]", how: str = "inner") -> DataFrame:
    """The join of ``left`` and ``right`` on columns of the same name, which shuffles packed ids."""
    return unpack_ids(pack_ids(left).join(pack_ids(right), on, how), id_columns(left) + id_columns(right))


def join_resolve_customer(child: DataFrame, order_person: DataFrame,
                          on: str = "order_id") -> DataFrame:
    """Inner-join child rows to their order's person; orphans drop silently."""
    return join_packed(child, order_person, on)


def join_enrich_geo(df: DataFrame, geo: DataFrame, zip_col: str = "zip_code_prefix",
                    lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Left-join one point per zip; rows without a point keep NULL lat and lng.

    Spark broadcasts the points while they are few, which they are as long as
    zip prefixes are numeric.
    """
    points = geo.select(F.col(zip_col).alias("__zip"), F.col(lat).alias(lat),
                        F.col(lng).alias(lng))
    return df.join(points, df[zip_col] == F.col("__zip"), "left").drop("__zip")


def join_star(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[tuple[str, str]]]],
              how: str = "inner") -> DataFrame:
    """Join a fact to dimensions: each entry is (dimension, [(fact_col, dim_col)])."""
    out = fact
    for dim, keys in dims:
        cond = None
        for fact_col, dim_col in keys:
            c = out[fact_col] == dim[dim_col]
            cond = c if cond is None else cond & c
        out = out.join(dim, cond, how)
        for fact_col, dim_col in keys:
            if fact_col == dim_col:
                out = out.drop(dim[dim_col])
    return out


def join_anti_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                      broadcast_parent: bool = False) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL key is an orphan.

    ``broadcast_parent`` is for parents whose size is bounded by construction
    (the calendar); otherwise Spark picks the strategy from sizes.
    """
    keys = parent.select(F.col(pk).alias("__pk")).distinct()
    if broadcast_parent:
        keys = F.broadcast(keys)
    return child.join(keys, child[fk] == keys["__pk"], "left_anti")


def agg_centroid(df: DataFrame, keys: Sequence[str], lat: str, lng: str) -> DataFrame:
    """Arithmetic mean of the points per key; repeated points each count."""
    return df.groupBy(*keys).agg(F.avg(lat).alias(lat), F.avg(lng).alias(lng))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """The whole row with the greatest ``order_by`` tuple per key (top-1 per group).

    Comparison is lexicographic over ``order_by``, with NULL below every value,
    so a NULL time loses to any time and the later columns break ties
    deterministically. Computed as ``max(struct)`` aggregation, which Spark
    combines map-side.
    """
    picked = df.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in values])).alias("__top"))
    return picked.select(*keys, *[F.col(f"__top.{c}").alias(c) for c in values])


def most_frequent_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                          count_col: str | None = None) -> DataFrame:
    """The most frequent tuple of ``cols`` per key, chosen together.

    Ties on the count go to the greatest tuple (NULL lowest), which is one of
    the tied tuples. Both steps are aggregations with map-side combining.
    """
    counted = df.groupBy(*keys, *cols).agg(F.count(F.lit(1)).alias("__n"))
    picked = counted.groupBy(*keys).agg(
        F.max(F.struct(F.col("__n"), *[F.col(c) for c in cols])).alias("__top"))
    out = [*keys, *[F.col(f"__top.{c}").alias(c) for c in cols]]
    if count_col:
        out.append(F.col("__top.__n").alias(count_col))
    return picked.select(*out)


def agg_count_having(df: DataFrame, keys: Sequence[str], min_count: int | None = None,
                     name: str = "count") -> DataFrame:
    """Rows per key (one or several columns), keeping groups with at least ``min_count``."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return counted if min_count is None else counted.filter(F.col(name) >= min_count)


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys carrying at least ``min_share`` of the rows of ``df`` (at most 1/min_share).

    A map-side-combined count per key; only the few hot keys reach the driver.
    """
    return hot_keys_of(df, [key], min_share)[key]


def hot_keys_of(df: DataFrame, keys: Sequence[str], min_share: float) -> dict[str, list]:
    """Hot values of several key columns in one job (grouping sets, map-side combined).

    Returns, per column, the non-NULL values carrying at least ``min_share``
    of all rows; at most 1/min_share values per column reach the driver.
    """
    sets = [[k] for k in keys] + [[]]
    counts = df.groupingSets(sets, *keys).agg(F.count(F.lit(1)).alias("__n"),
                                              F.grouping_id().alias("__g"))
    everything = (1 << len(keys)) - 1
    total = counts.filter(F.col("__g") == everything).select(F.col("__n").alias("__total"))
    hot = counts.filter(F.col("__g") != everything).crossJoin(F.broadcast(total)) \
        .filter(F.col("__n") >= F.col("__total") * min_share)
    found: dict[str, list] = {k: [] for k in keys}
    for row in hot.collect():
        for i, k in enumerate(keys):
            if row["__g"] == everything ^ (1 << (len(keys) - 1 - i)) and row[k] is not None:
                found[k].append(row[k])
    return found


def salted_join(fact: DataFrame, dim: DataFrame, key: str, hot: list, salts: int,
                how: str = "inner", salt_by: Sequence[str] | None = None) -> DataFrame:
    """Join a fact to a dimension (one row per key), spreading hot keys over ``salts`` tasks.

    Fact rows of a ``hot`` key get a salt from a hash of the row, or of the
    ``salt_by`` columns when given (so a retried task salts the same way); all
    other rows get salt 0. The dimension rows
    of the hot keys are repeated once per salt (at most ``len(hot) * salts``
    extra rows), the others kept once with salt 0, and the two sides join on
    (key, salt). The fact is read once, and a key holding a third of all rows
    is split evenly instead of landing in one task. NULL keys never match.
    """
    if not hot or salts <= 1:
        return fact.join(dim, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    row_hash = F.xxhash64(*[F.col(c) for c in (salt_by or fact.columns)])
    salted_fact = fact.withColumn(
        "__salt", F.when(is_hot, F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0)).cast("int"))
    salted_dim = dim.withColumn(
        "__salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0)))))
    return salted_fact.join(salted_dim, [key, "__salt"], how).drop("__salt")
