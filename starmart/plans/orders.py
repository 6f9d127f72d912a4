"""Orders with all that belongs to them, the daily backlog, and one sales fact over two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import date_key
from starmart.functions.money import money
from starmart.plans.sql import with_models
from starmart.schemas import MONEY_SUM


def order_overview(stg_orders: DataFrame, stg_customers: DataFrame, stg_order_items: DataFrame,
                   stg_order_payments: DataFrame, stg_order_reviews: DataFrame) -> DataFrame:
    """One row per order with its buyer and the totals of its lines, payments and reviews.

    Lines, payments and reviews are each brought to one row per order before they meet, so
    none is counted once for each of the others. Orders without them have counts of 0.
    """
    items = stg_order_items.groupBy("order_id", "seller_id").agg(F.count("*").alias("items"), F.sum("total_amount").alias("total")) \
        .groupBy("order_id").agg(F.sum("items").alias("items"), F.count("seller_id").alias("sellers"), F.sum("total").alias("items_total"))
    payments = stg_order_payments.groupBy("order_id").agg(F.count("*").alias("payments"), F.sum("payment_value").alias("paid_total"))
    reviews = stg_order_reviews.groupBy("order_id", "review_id").agg(F.max("score").alias("score")) \
        .groupBy("order_id").agg(F.count("review_id").alias("reviews"), F.avg("score").alias("mean_score"))
    buyers = stg_customers.select("customer_id", "customer_unique_id")
    joined = stg_orders.join(buyers, "customer_id", "left").join(items, "order_id", "left") \
        .join(payments, "order_id", "left").join(reviews, "order_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    total = lambda name: F.coalesce(F.col(name).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM)).alias(name)
    return joined.select("order_id", "customer_unique_id", "order_status", "purchased_at", "is_late_delivery", count("items"),
                         count("sellers"), total("items_total"), count("payments"), total("paid_total"), count("reviews"), "mean_score")


ORDER_OVERVIEW_SQL = with_models(("stg_orders", "stg_customers", "stg_order_items", "stg_order_payments", "stg_order_reviews"), """
SELECT order_id, (SELECT customer_unique_id FROM stg_customers c WHERE c.customer_id = o.customer_id) AS customer_unique_id,
       order_status, purchased_at, is_late_delivery,
       (SELECT count(*) FROM stg_order_items i WHERE i.order_id = o.order_id) AS items,
       (SELECT count(DISTINCT seller_id) FROM stg_order_items i WHERE i.order_id = o.order_id) AS sellers,
       (SELECT coalesce(sum(total_amount), 0) FROM stg_order_items i WHERE i.order_id = o.order_id) AS items_total,
       (SELECT count(*) FROM stg_order_payments p WHERE p.order_id = o.order_id) AS payments,
       (SELECT coalesce(sum(payment_value), 0) FROM stg_order_payments p WHERE p.order_id = o.order_id) AS paid_total,
       (SELECT count(DISTINCT review_id) FROM stg_order_reviews r WHERE r.order_id = o.order_id) AS reviews,
       (SELECT avg(score) FROM (SELECT DISTINCT order_id, review_id, score FROM stg_order_reviews) r WHERE r.order_id = o.order_id) AS mean_score
FROM stg_orders o""")


def fact_sales_all_sources(fact_items: DataFrame, lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Sales of the marketplace and of a supply chain as one fact, one row per line of either.

    The supply chain's ids are whole numbers and become text; its price is that after the
    discount. ``lineitem`` and ``orders`` meet by the order's key; a NULL elsewhere drops no line.
    """
    marketplace = fact_items.select(
        F.lit("marketplace").alias("source"), "order_id", F.col("item_sequence_number").alias("line_number"), "product_id", "seller_id",
        F.col("customer_unique_id").alias("customer_id"), "order_date_key", "price")
    text = lambda column, name: F.col(column).cast("string").alias(name)
    supply_chain = lineitem.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.lit("supply_chain").alias("source"), text("l_orderkey", "order_id"), F.col("l_linenumber").cast("bigint").alias("line_number"),
        text("l_partkey", "product_id"), text("l_suppkey", "seller_id"), text("o_custkey", "customer_id"),
        date_key("o_orderdate").alias("order_date_key"), money(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("price"))
    return marketplace.unionByName(supply_chain)


FACT_SALES_ALL_SOURCES_SQL = with_models(("fact_order_items",), """
SELECT 'marketplace' AS source, order_id, item_sequence_number AS line_number, product_id, seller_id, customer_unique_id AS customer_id,
       order_date_key, price FROM fact_order_items
UNION ALL
SELECT 'supply_chain', CAST(l_orderkey AS VARCHAR), l_linenumber, CAST(l_partkey AS VARCHAR), CAST(l_suppkey AS VARCHAR),
       CAST(o_custkey AS VARCHAR), year(o_orderdate) * 10000 + month(o_orderdate) * 100 + day(o_orderdate),
       CAST(round(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(18,6)), 2) AS DECIMAL(18,2))
FROM lineitem JOIN orders ON l_orderkey = o_orderkey""")


def open_orders_daily(stg_orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Orders opened, closed, still open and overdue for every day of ``calendar``.

    An order opens on its purchase date and closes when it is delivered; cancelled and
    unavailable orders, and those whose delivery date is missing or impossible, don't count.
    Every order becomes at most four changes of a day's counts. Only the sums of each day are
    added up in order, so the one task that does so reads a row a day, whatever the number of orders.
    """
    bought, delivered = F.col("purchased_at").cast("date"), F.col("delivered_to_customer_date")
    counted = ~F.col("order_status").isin("CANCELED", "UNAVAILABLE") & (delivered.isNotNull() | (F.col("order_status") != "DELIVERED")) \
        & (delivered.isNull() | (delivered >= bought))
    late_from = F.greatest(bought, F.date_add("estimated_delivery_date", 1))
    was_late = F.col("estimated_delivery_date").isNotNull() & (delivered.isNull() | (late_from < delivered))
    orders = stg_orders.filter(counted).select(bought.alias("opens"), delivered.alias("closes"), F.when(was_late, late_from).alias("late_from"))

    def change(day, opened: int, closed: int, overdue: int):
        return F.struct(day.alias("full_date"), *[F.lit(n).cast("bigint").alias(name) for name, n in
                                                  (("opened", opened), ("closed", closed), ("overdue", overdue))])
    late_until = F.when(F.col("late_from").isNotNull(), F.col("closes"))
    changes = orders.select(F.inline(F.array(
        change(F.col("opens"), 1, 0, 0), change(F.col("closes"), 0, 1, 0),
        change(F.col("late_from"), 0, 0, 1), change(late_until, 0, 0, -1)))).filter("full_date IS NOT NULL")
    days = calendar.select("full_date", F.lit(True).alias("listed"))
    daily = changes.groupBy("full_date").agg(*[F.sum(c).alias(c) for c in ("opened", "closed", "overdue")]) \
        .join(days, "full_date", "full").fillna(0, ["opened", "closed", "overdue"])
    so_far = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("full_date", "opened", "closed", F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("open_orders"),
                        F.sum("overdue").over(so_far).alias("overdue_orders"), "listed").filter("listed").drop("listed")


OPEN_ORDERS_DAILY_SQL = with_models(("stg_orders", "dim_date"), """
WITH counted AS (
  SELECT CAST(purchased_at AS DATE) AS opens, coalesce(delivered_to_customer_date, DATE '9999-12-31') AS closes, estimated_delivery_date AS due
  FROM stg_orders WHERE order_status NOT IN ('CANCELED', 'UNAVAILABLE')
    AND (order_status <> 'DELIVERED' OR delivered_to_customer_date IS NOT NULL))
SELECT full_date, count(*) FILTER (opens = full_date) AS opened, count(*) FILTER (closes = full_date) AS closed,
       count(*) FILTER (closes > full_date) AS open_orders, count(*) FILTER (closes > full_date AND due < full_date) AS overdue_orders
FROM dim_date LEFT JOIN counted ON opens <= full_date AND opens <= closes GROUP BY full_date""")
