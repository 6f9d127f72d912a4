"""Figures to plan ahead with: expected demand, and sales totals along every set of dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.sql import with_models
from starmart.schemas import MONEY_SUM

#: The first week to forecast, a Sunday: sales are complete up to here.
FORECAST_START = dt.date(2018, 8, 5)


def demand_forecast(fact_items: DataFrame, dim_products: DataFrame, start: dt.date = FORECAST_START, weeks: int = 8) -> DataFrame:
    """Items that each product category is expected to sell in each of the ``weeks`` from ``start`` on, beside those it did sell.

    Single categories sell too little for a steady level of their own. So the forecast takes the
    level of all sales from the last eight weeks, and the category's share of them from the last 26.
    Only sales before ``start`` count for it. Categories that never sold before are left out.
    """
    week = F.floor(F.datediff(F.col("purchased_at").cast("date"), F.lit(start)) / 7)
    sold = fact_items.groupBy("product_id", week.alias("week")).agg(F.count("*").alias("items"))
    names = dim_products.select("product_id", "category_name")

    def items(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("items"))), F.lit(0))

    by_category = (sold.join(names, "product_id", "left").groupBy(F.coalesce("category_name", F.lit("unknown")).alias("category_name"))
                   .agg(items(F.col("week") < 0).alias("before"), items(F.col("week").between(-26, -1)).alias("half_year"),
                        items(F.col("week").between(-8, -1)).alias("recent"),
                        F.array(*[items(F.col("week") == k) for k in range(weeks)]).alias("actual")))
    every = Window.partitionBy()
    share = F.try_divide("half_year", F.sum("half_year").over(every))
    return (by_category.withColumn("forecast", F.coalesce(share * F.sum("recent").over(every) / 8, F.lit(0.0)))
            .filter("before > 0").select("category_name", "forecast", F.posexplode("actual").alias("week", "items"))
            .select("category_name", F.date_add(F.lit(start), F.col("week") * 7).alias("week_start"), "items", "forecast"))


DEMAND_FORECAST_SQL = with_models(("fact_order_items", "dim_products"), f"""
WITH sold AS (
  SELECT coalesce(category_name, 'unknown') AS category_name, floor(date_diff('day', DATE '{FORECAST_START}', CAST(purchased_at AS DATE)) / 7) AS week
  FROM fact_order_items LEFT JOIN dim_products USING (product_id))
SELECT category_name, CAST(DATE '{FORECAST_START}' + INTERVAL 7 DAY * k AS DATE) AS week_start, count(*) FILTER (week = k) AS items,
       coalesce(count(*) FILTER (week BETWEEN -26 AND -1) / (SELECT nullif(count(*), 0) FROM sold WHERE week BETWEEN -26 AND -1)
                * (SELECT count(*) FROM sold WHERE week BETWEEN -8 AND -1) / 8, 0) AS forecast
FROM sold, range(8) weeks(k) GROUP BY category_name, k HAVING min(week) < 0""")


CUBE = ("order_month", "product_category", "customer_state", "seller_state")


def _with_levels(df: DataFrame, *dimensions: str) -> DataFrame:
    """Each row once for every subset of ``dimensions``: those outside it are NULL, those inside add their bit to ``level``."""
    for name in dimensions:
        df = df.withColumn("inside", F.explode(F.array(F.lit(1), F.lit(0)))) \
            .withColumn("level", F.col("level") + F.col("inside") * (1 << CUBE.index(name))) \
            .withColumn(name, F.when(F.col("inside") == 1, F.col(name))).drop("inside")
    return df


def sales_cube(lines: DataFrame) -> DataFrame:
    """Items, orders, people and money for every combination of month, category, customer state and seller state, on all sixteen levels.

    Orders and people can't be added up over a dimension that one of them may have several
    values of, so they are told apart again on those levels. An order has one month and one
    customer state, a person one customer state: along these their counts are added, which
    repeats a line's keys four and eight times instead of sixteen. ``lines`` is the reporting model;
    what is needed of it is checkpointed, as it is read three times.
    """
    month = F.trunc(F.col("purchased_at").cast("date"), "month")
    cells = ["level", *CUBE]
    base = lines.withColumn("order_month", month).groupBy(*CUBE, "order_id", "customer_unique_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("price_sum"), F.sum("total_amount").alias("total_sum")) \
        .withColumn("level", F.lit(0)).checkpoint()

    def told_apart(key: str, name: str, several: tuple[str, ...]) -> DataFrame:
        single = [c for c in CUBE if c not in several]
        found = _with_levels(base.select(*cells, key).distinct(), *several).distinct()
        return _with_levels(found.groupBy(*cells).agg(F.count(key).alias(name)), *single)

    added = _with_levels(base.groupBy(*cells).agg(*[F.sum(c).alias(c) for c in ("items", "price_sum", "total_sum")]), *CUBE)
    orders = told_apart("order_id", "orders", ("product_category", "seller_state"))
    people = told_apart("customer_unique_id", "people", ("order_month", "product_category", "seller_state"))
    totals = added.unionByName(orders, allowMissingColumns=True).unionByName(people, allowMissingColumns=True).groupBy(*cells).agg(
        *[F.sum(c).alias(c) for c in ("items", "orders", "people")], *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("price_sum", "total_sum")])
    inside = [F.when(F.col("level").bitwiseAND(1 << i) > 0, F.lit(name)) for i, name in enumerate(CUBE)]
    return totals.withColumn("level", F.concat_ws(",", *inside))


SALES_CUBE_SQL = with_models(("rpt_order_items_summary",), """
WITH lines AS (SELECT * REPLACE (CAST(date_trunc('month', purchased_at) AS DATE) AS order_month) FROM rpt_order_items_summary)
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END, CASE WHEN grouping(seller_state) = 0 THEN 'seller_state' END) AS level,
       order_month, product_category, customer_state, seller_state, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS people, sum(price) AS price_sum, sum(total_amount) AS total_sum
FROM lines GROUP BY CUBE (order_month, product_category, customer_state, seller_state) HAVING count(*) > 0""")
