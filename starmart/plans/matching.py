"""Making sources fit together: one name for every city, and columns that refer to each other."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from starmart.functions.text import WHITESPACE
from starmart.plans.sql import with_models


@F.pandas_udf(StringType())
def decomposed(texts: pd.Series) -> pd.Series:
    """Letters and their accents as characters of their own."""
    return texts.str.normalize("NFD")


def city_spellings(stg_customers: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Every spelling of a city in a state, with the most frequent one as the agreed name.

    Spellings that differ only in accents and white space are the same city. Rows are counted
    before names are compared, so that work is by spelling, not by buyer.
    """
    cities = stg_customers.select("state", "city", F.lit(1).alias("buyers"), F.lit(0).alias("sellers")) \
        .unionByName(stg_sellers.select("state", "city", F.lit(0).alias("buyers"), F.lit(1).alias("sellers")))
    counted = cities.filter(F.btrim("city", F.lit(WHITESPACE)) != "").groupBy("state", F.col("city").alias("spelling")) \
        .agg(F.sum("buyers").alias("buyers"), F.sum("sellers").alias("sellers"))
    plain = F.regexp_replace(F.regexp_replace(decomposed("spelling"), r"\p{M}+", ""), f"[{WHITESPACE}]+", " ")
    city = Window.partitionBy("state", "plain")
    agreed = F.max(F.struct(F.col("buyers") + F.col("sellers"), "spelling")).over(city)["spelling"]
    return counted.withColumn("plain", plain).select("state", "spelling", agreed.alias("agreed_city"), "buyers", "sellers")


CITY_SPELLINGS_SQL = with_models(("stg_customers", "stg_sellers"), f"""
WITH named AS (SELECT state, city, 1 AS buyer FROM stg_customers UNION ALL SELECT state, city, 0 FROM stg_sellers),
spelt AS (SELECT state, city AS spelling, sum(buyer) AS buyers, count(*) - sum(buyer) AS sellers FROM named WHERE city <> '' GROUP BY state, city)
SELECT state, spelling, first_value(spelling) OVER (
         PARTITION BY state, regexp_replace(strip_accents(spelling), '[{WHITESPACE}]+', ' ', 'g')
         ORDER BY buyers + sellers DESC, spelling DESC) AS agreed_city, buyers, sellers
FROM spelt""")


def column_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of text or whole-number columns that share values, with how much of the child's values the parent covers.

    Each distinct value is reduced to the set of columns that hold it, and equal sets are
    counted together. Pairs are then made from these few sets, not from values. A parent is
    unique if it has no value twice. Texts and numbers never match each other.
    """
    cells = []
    for name, table in tables.items():
        fields = [f for f in table.schema if isinstance(f.dataType, (StringType, IntegralType))]
        if fields:
            cells.append(table.select(F.lit(name).alias("table"), F.inline(F.array(*[
                F.struct(F.lit(f.name).alias("column"), F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
                         F.col("`{}`".format(f.name.replace("`", "``"))).cast("string").alias("value")) for f in fields]))))
    column = F.struct("table", "column", (F.col("n") > 1).alias("repeats"))
    sets = (reduce(DataFrame.unionByName, cells).filter("value IS NOT NULL")
            .groupBy("is_text", "value", "table", "column").agg(F.count("*").alias("n"))
            .groupBy("is_text", "value").agg(F.sort_array(F.collect_list(column)).alias("columns"))
            .groupBy("columns").agg(F.count("*").alias("n")))
    pairs = sets.select("n", "columns", F.explode("columns").alias("child")).select("n", "child", F.explode("columns").alias("parent")) \
        .groupBy(*[F.col(f"{side}.{part}").alias(f"{side}_{part}") for side in ("child", "parent") for part in ("table", "column")]) \
        .agg(F.sum("n").alias("shared_values"), F.max("parent.repeats").alias("repeats"))
    itself = (F.col("child_table") == F.col("parent_table")) & (F.col("child_column") == F.col("parent_column"))
    child, parent = (Window.partitionBy(f"{side}_table", f"{side}_column") for side in ("child", "parent"))
    return (pairs.withColumn("itself", itself)
            .withColumn("child_values", F.max(F.when(F.col("itself"), F.col("shared_values"))).over(child))
            .withColumn("parent_unique", ~F.max("repeats").over(parent)).filter("NOT itself")
            .select("child_table", "child_column", "parent_table", "parent_column", "child_values", "shared_values",
                    (F.col("shared_values") / F.col("child_values")).alias("coverage"), "parent_unique"))


#: The supply chain's tables, a source beside the marketplace's raw tables.
SUPPLY_CHAIN = ("customer", "supplier", "part", "orders", "lineitem")

#: Text and whole-number columns of the marketplace's and the supply chain's tables.
LINKABLE = {
    "raw_orders": ("order_id customer_id order_status", ""),
    "raw_customers": ("customer_id customer_unique_id customer_city customer_state", "customer_zip_code_prefix"),
    "raw_order_items": ("order_id product_id seller_id", "order_item_id"),
    "raw_order_payments": ("order_id payment_type", "payment_sequential payment_installments"),
    "raw_order_reviews": ("review_id order_id review_comment_title review_comment_message", "review_score"),
    "raw_products": ("product_id product_category_name", "product_name_lenght product_description_lenght product_photos_qty"),
    "raw_sellers": ("seller_id seller_city seller_state", "seller_zip_code_prefix"),
    "raw_geolocation": ("geolocation_city geolocation_state", "geolocation_zip_code_prefix"),
    "raw_category_translation": ("product_category_name product_category_name_english", ""),
    "customer": ("c_name c_mktsegment", "c_custkey c_nationkey"),
    "supplier": ("s_name", "s_suppkey s_nationkey"),
    "part": ("p_name p_brand p_type", "p_partkey p_size"),
    "orders": ("o_orderstatus o_orderpriority", "o_orderkey o_custkey"),
    "lineitem": ("l_returnflag l_linestatus", "l_orderkey l_partkey l_suppkey l_linenumber"),
}

COLUMN_LINKS_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS t, '{column}' AS c, {kind} AS kind, CAST({column} AS VARCHAR) AS v FROM {table} WHERE {column} IS NOT NULL"
    for table, kinds in LINKABLE.items() for kind, columns in enumerate(kinds) for column in columns.split()) + """),
held AS (SELECT t, c, kind, v, count(*) AS n FROM cells GROUP BY ALL),
columns AS (SELECT t, c, count(*) AS n, max(n) = 1 AS is_unique FROM held GROUP BY t, c),
shared AS (SELECT a.t AS child_table, a.c AS child_column, b.t AS parent_table, b.c AS parent_column, count(*) AS shared_values
           FROM held a JOIN held b ON a.kind = b.kind AND a.v = b.v AND (a.t, a.c) <> (b.t, b.c) GROUP BY ALL)
SELECT child_table, child_column, parent_table, parent_column, x.n AS child_values, shared_values, shared_values / x.n AS coverage,
       y.is_unique AS parent_unique
FROM shared JOIN columns x ON x.t = child_table AND x.c = child_column JOIN columns y ON y.t = parent_table AND y.c = parent_column"""
