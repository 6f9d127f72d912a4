"""Reporting aggregates over the flat reporting model and the facts.

Distinct counts are computed by nested aggregation: first to the grain being
counted (for example one row per order), then up to the report grain. Both
levels combine map-side, so a month or category holding a third of all rows
is reduced per task before any shuffle, and no row is expanded the way a
multi-distinct aggregate would expand it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.sql import with_models
from starmart.schemas import MONEY_SUM

_SUM_T = MONEY_SUM.simpleString()


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(_SUM_T)


def report_revenue_trend(rpt: DataFrame) -> DataFrame:
    """Per purchase year and month: orders, items and sums of price, freight and total."""
    per_order = rpt.groupBy("order_year", "order_month", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("p"),
        F.sum("freight_value").alias("f"), F.sum("total_amount").alias("t"))
    return per_order.groupBy("order_year", "order_month").agg(
        F.count("order_id").alias("orders"), F.sum("items").alias("items"),
        _money_sum("p").alias("price_sum"), _money_sum("f").alias("freight_sum"),
        _money_sum("t").alias("total_sum"))


REPORT_REVENUE_TREND_SQL = with_models(("rpt_order_items_summary",), f"""
SELECT order_year, order_month, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(sum(price) AS {_SUM_T}) AS price_sum,
       CAST(sum(freight_value) AS {_SUM_T}) AS freight_sum,
       CAST(sum(total_amount) AS {_SUM_T}) AS total_sum
FROM rpt_order_items_summary GROUP BY order_year, order_month""")


def report_product_performance(rpt: DataFrame) -> DataFrame:
    """Per display category: items, distinct orders, price revenue and mean item price."""
    per_order = rpt.groupBy("product_category", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("p"),
        F.count("price").alias("priced"))
    return per_order.groupBy("product_category").agg(
        F.sum("items").alias("items"), F.count("order_id").alias("orders"),
        _money_sum("p").alias("price_revenue"),
        F.try_divide(F.sum("p").cast("double"), F.sum("priced")).alias("mean_price"))


REPORT_PRODUCT_PERFORMANCE_SQL = with_models(("rpt_order_items_summary",), f"""
SELECT product_category, count(*) AS items, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS {_SUM_T}) AS price_revenue,
       CAST(sum(price) AS DOUBLE) / count(price) AS mean_price
FROM rpt_order_items_summary GROUP BY product_category""")


def delivered_orders(rpt: DataFrame, *columns: str) -> DataFrame:
    """One row per delivered order (status DELIVERED, delivery date known) with its days and further ``columns``.

    Order-level columns repeat on every line of an order, so the reduction is
    a distinct over them; the filter runs before it.
    """
    return (rpt.filter((F.col("order_status") == "DELIVERED")
                       & F.col("delivered_to_customer_date").isNotNull())
            .select("order_id", "order_year", "order_month", "is_late_delivery", *columns,
                    F.datediff(F.col("delivered_to_customer_date"),
                               F.to_date("purchased_at")).cast("bigint").alias("days"))
            .distinct())


def report_delivery_sla(rpt: DataFrame) -> DataFrame:
    """Per purchase month over delivered orders: count, late share and mean days."""
    return delivered_orders(rpt).groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.col("is_late_delivery")).alias("late_orders"),
        (F.count_if(F.col("is_late_delivery")) / F.count(F.lit(1))).alias("late_share"),
        F.avg("days").alias("mean_days"))


REPORT_DELIVERY_SLA_SQL = with_models(("rpt_order_items_summary",), """
SELECT order_year, order_month, count(*) AS delivered_orders,
       CAST(count_if(is_late_delivery) AS BIGINT) AS late_orders,
       count_if(is_late_delivery) / count(*) AS late_share, avg(days) AS mean_days
FROM (SELECT DISTINCT order_id, order_year, order_month, is_late_delivery,
             date_diff('day', CAST(purchased_at AS DATE), delivered_to_customer_date) AS days
      FROM rpt_order_items_summary
      WHERE order_status = 'DELIVERED' AND delivered_to_customer_date IS NOT NULL)
GROUP BY order_year, order_month""")


def report_customer_geography(rpt: DataFrame) -> DataFrame:
    """Per customer state (latest address): distinct people, distinct orders, revenue.

    Each order belongs to one person and each person has one state, so the
    counts nest: order, then person, then state.
    """
    per_order = rpt.groupBy("customer_state", "customer_unique_id", "order_id").agg(
        F.sum("total_amount").alias("t"))
    per_person = per_order.groupBy("customer_state", "customer_unique_id").agg(
        F.count("order_id").alias("orders"), F.sum("t").alias("t"))
    return per_person.groupBy("customer_state").agg(
        F.count("customer_unique_id").alias("people"), F.sum("orders").alias("orders"),
        _money_sum("t").alias("revenue"))


REPORT_CUSTOMER_GEOGRAPHY_SQL = with_models(("rpt_order_items_summary",), f"""
SELECT customer_state, count(DISTINCT customer_unique_id) AS people,
       count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS {_SUM_T}) AS revenue
FROM rpt_order_items_summary GROUP BY customer_state""")


def report_review_trend(fact_reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per review creation month: volume, mean score and mean response days.

    Reviews dated outside the calendar drop; the calendar is broadcast.
    """
    cal = F.broadcast(calendar.select(F.col("date_key").alias("review_date_key"),
                                      F.col("year").alias("review_year"),
                                      F.col("month").alias("review_month")))
    return fact_reviews.join(cal, "review_date_key", "inner").groupBy(
        "review_year", "review_month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"),
        F.avg("response_time_days").alias("mean_response_days"))


REPORT_REVIEW_TREND_SQL = with_models(("fact_reviews", "dim_date"), """
SELECT d.year AS review_year, d.month AS review_month, count(*) AS reviews,
       avg(r.score) AS mean_score, avg(r.response_time_days) AS mean_response_days
FROM fact_reviews r JOIN dim_date d ON r.review_date_key = d.date_key
GROUP BY d.year, d.month""")
