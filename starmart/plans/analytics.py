"""Business analytics on the warehouse: categories, delivery, reviews, payments, people.

As in ``reporting``, distinct counts nest through the grain being counted
instead of using multi-distinct aggregates, and every global scalar (a total
or a reference date) is a one-row aggregate joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import date_key_month, date_key_year
from starmart.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from starmart.plans.reporting import delivered_orders
from starmart.plans.sql import with_models
from starmart.schemas import MONEY_SUM

_SUM_T = MONEY_SUM.simpleString()
EARTH_RADIUS_KM = 6371.0
# Distance bands in km: (label, lower bound inclusive, upper bound exclusive).
DISTANCE_BANDS = (("0-100", 0.0, 100.0), ("100-500", 100.0, 500.0),
                  ("500-1000", 500.0, 1000.0), ("1000+", 1000.0, None))


def _money_sum(c) -> F.Column:
    return F.sum(c).cast(_SUM_T)


# --- categories --------------------------------------------------------------

def top_categories_per_month(rpt: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` display categories by price revenue per purchase month, ties kept.

    rank = 1 + number of categories of the month with strictly larger
    revenue. The window runs over the month-by-category aggregate, which has
    one row per pair, never over item rows.
    """
    revenue = (rpt.groupBy("order_year", "order_month", "product_category")
               .agg(_money_sum("price").alias("price_revenue"))
               .filter(F.col("price_revenue").isNotNull()))
    w = Window.partitionBy("order_year", "order_month").orderBy(F.col("price_revenue").desc())
    return (revenue.withColumn("rank", F.rank().over(w).cast("bigint"))
            .filter(F.col("rank") <= k))


TOP_CATEGORIES_PER_MONTH_SQL = with_models(("rpt_order_items_summary",), f"""
SELECT * FROM (
  SELECT order_year, order_month, product_category, price_revenue,
         CAST(rank() OVER (PARTITION BY order_year, order_month
                           ORDER BY price_revenue DESC) AS BIGINT) AS rank
  FROM (SELECT order_year, order_month, product_category,
               CAST(sum(price) AS {_SUM_T}) AS price_revenue
        FROM rpt_order_items_summary GROUP BY 1, 2, 3)
  WHERE price_revenue IS NOT NULL)
WHERE rank <= 3""")


def freight_ratio_by_category(rpt: DataFrame) -> DataFrame:
    """Per display category: items, price and freight sums and freight / price."""
    sums = rpt.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("items"), _money_sum("price").alias("price_sum"),
        _money_sum("freight_value").alias("freight_sum"))
    ratio = F.when(F.col("price_sum") != 0,
                   F.col("freight_sum").cast("double") / F.col("price_sum").cast("double"))
    return sums.select("product_category", "items", "price_sum", "freight_sum",
                       ratio.alias("freight_ratio"))


FREIGHT_RATIO_BY_CATEGORY_SQL = with_models(("rpt_order_items_summary",), f"""
SELECT product_category, items, price_sum, freight_sum,
       CASE WHEN price_sum <> 0 THEN CAST(freight_sum AS DOUBLE) / CAST(price_sum AS DOUBLE)
       END AS freight_ratio
FROM (SELECT product_category, count(*) AS items,
             CAST(sum(price) AS {_SUM_T}) AS price_sum,
             CAST(sum(freight_value) AS {_SUM_T}) AS freight_sum
      FROM rpt_order_items_summary GROUP BY product_category)""")


# --- delivery ----------------------------------------------------------------

def delivery_route_times(rpt: DataFrame) -> DataFrame:
    """Per (seller state, customer state): delivered shipments, mean days, late ones.

    A shipment is a distinct (order, seller) pair of a delivered order.
    """
    shipments = (rpt.filter((F.col("order_status") == "DELIVERED")
                            & F.col("delivered_to_customer_date").isNotNull())
                 .select("order_id", "seller_id", "seller_state", "customer_state",
                         "is_late_delivery",
                         F.datediff(F.col("delivered_to_customer_date"),
                                    F.to_date("purchased_at")).alias("days"))
                 .distinct())
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("shipments"), F.avg("days").alias("mean_days"),
        F.count_if(F.col("is_late_delivery")).alias("late_shipments"))


DELIVERY_ROUTE_TIMES_SQL = with_models(("rpt_order_items_summary",), """
SELECT seller_state, customer_state, count(*) AS shipments, avg(days) AS mean_days,
       CAST(count_if(is_late_delivery) AS BIGINT) AS late_shipments
FROM (SELECT DISTINCT order_id, seller_id, seller_state, customer_state, is_late_delivery,
             date_diff('day', CAST(purchased_at AS DATE), delivered_to_customer_date) AS days
      FROM rpt_order_items_summary
      WHERE order_status = 'DELIVERED' AND delivered_to_customer_date IS NOT NULL)
GROUP BY seller_state, customer_state""")


def haversine_km(lat1, lng1, lat2, lng2, radius: float = EARTH_RADIUS_KM) -> F.Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2) - F.radians(lat1)
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(a))


def distance_band(distance: F.Column) -> F.Column:
    expr = None
    for label, low, high in DISTANCE_BANDS:
        cond = distance >= low if high is None else (distance >= low) & (distance < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def delivery_distance_bands(rpt: DataFrame) -> DataFrame:
    """Delivered items by seller-to-customer distance band: items, mean days and km."""
    located = rpt.filter((F.col("order_status") == "DELIVERED")
                         & F.col("delivered_to_customer_date").isNotNull()
                         & F.col("seller_lat").isNotNull() & F.col("seller_lng").isNotNull()
                         & F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull())
    dist = haversine_km(F.col("seller_lat"), F.col("seller_lng"),
                        F.col("customer_lat"), F.col("customer_lng"))
    rows = located.select(
        dist.alias("distance_km"),
        F.datediff(F.col("delivered_to_customer_date"), F.to_date("purchased_at")).alias("days"))
    return rows.groupBy(distance_band(F.col("distance_km")).alias("band")).agg(
        F.count(F.lit(1)).alias("items"), F.avg("days").alias("mean_days"),
        F.avg("distance_km").alias("mean_distance_km"))


DELIVERY_DISTANCE_BANDS_SQL = with_models(("rpt_order_items_summary",), f"""
SELECT CASE WHEN distance_km < 100 THEN '0-100' WHEN distance_km < 500 THEN '100-500'
            WHEN distance_km < 1000 THEN '500-1000' ELSE '1000+' END AS band,
       count(*) AS items, avg(days) AS mean_days, avg(distance_km) AS mean_distance_km
FROM (SELECT {2 * EARTH_RADIUS_KM} * asin(sqrt(
               pow(sin((radians(customer_lat) - radians(seller_lat)) / 2), 2)
               + cos(radians(seller_lat)) * cos(radians(customer_lat))
                 * pow(sin((radians(customer_lng) - radians(seller_lng)) / 2), 2))) AS distance_km,
             date_diff('day', CAST(purchased_at AS DATE), delivered_to_customer_date) AS days
      FROM rpt_order_items_summary
      WHERE order_status = 'DELIVERED' AND delivered_to_customer_date IS NOT NULL
        AND seller_lat IS NOT NULL AND seller_lng IS NOT NULL
        AND customer_lat IS NOT NULL AND customer_lng IS NOT NULL)
GROUP BY 1""")


def approx_delivery_days_quantiles(rpt: DataFrame) -> DataFrame:
    """Per customer state over delivered orders: exact count, approximate median and p90."""
    q = approx_quantiles("days", [0.5, 0.9])
    return delivered_orders(rpt, "customer_state").groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"), q.alias("q")).select(
        "customer_state", "delivered_orders", F.col("q")[0].cast("bigint").alias("median_days"),
        F.col("q")[1].cast("bigint").alias("p90_days"))


# --- reviews -----------------------------------------------------------------

def review_score_by_lateness(fact_reviews: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Review scores of delivered orders, split by the late-delivery flag."""
    orders = stg_orders.filter(F.col("order_status") == "DELIVERED").select(
        "order_id", "is_late_delivery")
    joined = fact_reviews.select("order_id", "score").join(orders, "order_id", "inner")
    return joined.groupBy("is_late_delivery").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("score").alias("mean_score"),
        F.try_divide(F.count_if(F.col("score").isin(1, 2)), F.count("score")).alias("low_share"))


REVIEW_SCORE_BY_LATENESS_SQL = with_models(("fact_reviews", "stg_orders"), """
SELECT o.is_late_delivery, count(*) AS reviews, avg(r.score) AS mean_score,
       count_if(r.score IN (1, 2)) / count(r.score) AS low_share
FROM fact_reviews r JOIN stg_orders o ON r.order_id = o.order_id
WHERE o.order_status = 'DELIVERED'
GROUP BY o.is_late_delivery""")


# --- sellers -----------------------------------------------------------------

def approx_heavy_sellers(stg_order_items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers carrying at least ``min_share`` of all item rows, with their share."""
    return heavy_hitters(stg_order_items, "seller_id", min_share)


def seller_scorecard(fact_items: DataFrame, fact_reviews: DataFrame) -> DataFrame:
    """Per seller: items, orders, price revenue, late share of delivered orders, mean score.

    Lines reduce to one row per (seller, order) first. Review scores reduce
    to one sum and count per order over distinct (order, review, score)
    triples and join on ``order_id``, so a review counts once per seller of
    its order, never once per line.
    """
    per_order = fact_items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("p"),
        F.max("order_status").alias("order_status"),
        F.max("is_late_delivery").alias("is_late_delivery"))
    scores = (fact_reviews.select("order_id", "review_id", "score").distinct()
              .groupBy("order_id").agg(F.sum("score").alias("score_sum"),
                                       F.count("score").alias("score_n")))
    joined = per_order.join(scores, "order_id", "left")
    delivered = F.col("order_status") == "DELIVERED"
    agg = joined.groupBy("seller_id").agg(
        F.sum("items").alias("items"), F.count("order_id").alias("orders"),
        _money_sum("p").alias("price_revenue"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & F.col("is_late_delivery")).alias("late"),
        F.sum("score_sum").alias("score_sum"), F.sum("score_n").alias("score_n"))
    return agg.select(
        "seller_id", "items", "orders", "price_revenue",
        F.when(F.col("delivered") > 0, F.col("late") / F.col("delivered")).alias("late_share"),
        F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n")).alias("mean_score"))


SELLER_SCORECARD_SQL = with_models(("fact_order_items", "fact_reviews"), f"""
WITH so AS (SELECT DISTINCT seller_id, order_id, order_status, is_late_delivery
            FROM fact_order_items),
     tr AS (SELECT DISTINCT order_id, review_id, score FROM fact_reviews),
     base AS (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders,
                     CAST(sum(price) AS {_SUM_T}) AS price_revenue
              FROM fact_order_items GROUP BY seller_id),
     late AS (SELECT seller_id,
                     count_if(is_late_delivery) / count(*) AS late_share
              FROM so WHERE order_status = 'DELIVERED' GROUP BY seller_id),
     sc AS (SELECT so.seller_id, avg(tr.score) AS mean_score
            FROM (SELECT DISTINCT seller_id, order_id FROM so) so
            JOIN tr ON so.order_id = tr.order_id GROUP BY so.seller_id)
SELECT b.seller_id, b.items, b.orders, b.price_revenue, l.late_share, s.mean_score
FROM base b LEFT JOIN late l ON b.seller_id = l.seller_id
LEFT JOIN sc s ON b.seller_id = s.seller_id""")


# --- payments ----------------------------------------------------------------

def payment_mix_monthly(fact_payments: DataFrame) -> DataFrame:
    """Per purchase month and payment type: payments, orders, paid value, mean installments."""
    keyed = fact_payments.select(
        date_key_year("order_date_key").alias("order_year"),
        date_key_month("order_date_key").alias("order_month"),
        "payment_type", "order_id", "payment_value", "payment_installments")
    per_order = keyed.groupBy("order_year", "order_month", "payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("v"),
        F.sum("payment_installments").alias("inst_sum"),
        F.count("payment_installments").alias("inst_n"))
    agg = per_order.groupBy("order_year", "order_month", "payment_type").agg(
        F.sum("payments").alias("payments"), F.count("order_id").alias("orders"),
        _money_sum("v").alias("paid_value"), F.sum("inst_sum").alias("inst_sum"),
        F.sum("inst_n").alias("inst_n"))
    return agg.select(
        "order_year", "order_month", "payment_type", "payments", "orders", "paid_value",
        F.when(F.col("inst_n") > 0, F.col("inst_sum") / F.col("inst_n"))
        .alias("mean_installments"))


PAYMENT_MIX_MONTHLY_SQL = with_models(("fact_order_payments",), f"""
SELECT CAST(order_date_key // 10000 AS BIGINT) AS order_year,
       CAST((order_date_key // 100) % 100 AS BIGINT) AS order_month,
       payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS {_SUM_T}) AS paid_value,
       avg(payment_installments) AS mean_installments
FROM fact_order_payments GROUP BY 1, 2, 3""")


def order_payment_reconciliation(stg_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from their item total, with the difference.

    Both sides are stacked and aggregated once per order (no join); a side
    without rows or with only NULL amounts counts as 0.00.
    """
    items = stg_items.select("order_id", F.col("total_amount").alias("i"),
                             F.lit(None).cast("decimal(18,2)").alias("p"))
    pays = stg_payments.select("order_id", F.lit(None).cast("decimal(18,2)").alias("i"),
                               F.col("payment_value").alias("p"))
    zero = F.lit(0).cast(_SUM_T)
    totals = items.unionByName(pays).groupBy("order_id").agg(
        F.coalesce(_money_sum("i"), zero).alias("items_total"),
        F.coalesce(_money_sum("p"), zero).alias("paid_total"))
    return (totals.filter(F.col("items_total") != F.col("paid_total"))
            .select("order_id", "items_total", "paid_total",
                    (F.col("paid_total") - F.col("items_total")).cast(_SUM_T).alias("difference")))


ORDER_PAYMENT_RECONCILIATION_SQL = with_models(("stg_order_items", "stg_order_payments"), f"""
SELECT order_id, items_total, paid_total, CAST(paid_total - items_total AS {_SUM_T}) AS difference
FROM (SELECT order_id,
             CAST(coalesce(sum(i), 0) AS {_SUM_T}) AS items_total,
             CAST(coalesce(sum(p), 0) AS {_SUM_T}) AS paid_total
      FROM (SELECT order_id, total_amount AS i, NULL AS p FROM stg_order_items
            UNION ALL
            SELECT order_id, NULL AS i, payment_value AS p FROM stg_order_payments)
      GROUP BY order_id)
WHERE items_total <> paid_total""")


# --- people ------------------------------------------------------------------

def approx_distinct_people_monthly(fact_items: DataFrame) -> DataFrame:
    """Per purchase month: exact item rows and an HLL++ estimate of distinct people."""
    return fact_items.groupBy(
        date_key_year("order_date_key").alias("order_year"),
        date_key_month("order_date_key").alias("order_month")).agg(
        F.count(F.lit(1)).alias("items"),
        approx_distinct("customer_unique_id").alias("people_estimate"))


def customer_rfm(fact_items: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person.

    The reference date is the latest purchase date of the whole fact, a
    one-row aggregate broadcast back to the per-person rows.
    """
    per_order = fact_items.groupBy("customer_unique_id", "order_id").agg(
        F.max(F.to_date("purchased_at")).alias("d"), F.sum("total_amount").alias("t"))
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.max("d").alias("last_purchase_date"), F.count("order_id").alias("frequency"),
        _money_sum("t").alias("monetary"))
    ref = per_person.agg(F.max("last_purchase_date").alias("__ref"))
    return per_person.crossJoin(F.broadcast(ref)).select(
        "customer_unique_id", "last_purchase_date",
        F.datediff("__ref", "last_purchase_date").cast("bigint").alias("recency_days"),
        "frequency", "monetary")


CUSTOMER_RFM_SQL = with_models(("fact_order_items",), f"""
SELECT customer_unique_id, last_purchase_date,
       CAST(date_diff('day', last_purchase_date,
                      (SELECT max(CAST(purchased_at AS DATE)) FROM fact_order_items)) AS BIGINT)
         AS recency_days,
       frequency, monetary
FROM (SELECT customer_unique_id, max(CAST(purchased_at AS DATE)) AS last_purchase_date,
             count(DISTINCT order_id) AS frequency,
             CAST(sum(total_amount) AS {_SUM_T}) AS monetary
      FROM fact_order_items GROUP BY customer_unique_id)""")


def repeat_purchase_cohorts(order_person: DataFrame) -> DataFrame:
    """Cohorts by month of a person's first purchase: people and repeat buyers."""
    per_person = order_person.groupBy("customer_unique_id").agg(
        F.min("purchased_at").alias("first"), F.count_distinct("order_id").alias("orders"))
    cohorts = per_person.groupBy(
        F.year("first").cast("bigint").alias("cohort_year"),
        F.month("first").cast("bigint").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("orders") >= 2).alias("repeat_people"))
    return cohorts.withColumn("repeat_share", F.col("repeat_people") / F.col("people"))


REPEAT_PURCHASE_COHORTS_SQL = with_models(("order_person",), """
SELECT cohort_year, cohort_month, count(*) AS people,
       CAST(count_if(orders >= 2) AS BIGINT) AS repeat_people,
       count_if(orders >= 2) / count(*) AS repeat_share
FROM (SELECT customer_unique_id, CAST(year(min(purchased_at)) AS BIGINT) AS cohort_year,
             CAST(month(min(purchased_at)) AS BIGINT) AS cohort_month,
             count(DISTINCT order_id) AS orders
      FROM order_person GROUP BY customer_unique_id)
GROUP BY cohort_year, cohort_month""")


# --- operations ----------------------------------------------------------------

def order_status_mix_monthly(stg_orders: DataFrame) -> DataFrame:
    """Orders per purchase month and normalised status, with the status's share of the month.

    Watches cancellations and orders stuck before delivery. The share is a
    window over the month-by-status aggregate (one row per pair).
    """
    counts = stg_orders.groupBy(
        F.year("purchased_at").cast("bigint").alias("order_year"),
        F.month("purchased_at").cast("bigint").alias("order_month"),
        "order_status").agg(F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("order_year", "order_month")
    return counts.withColumn("share", F.col("orders") / F.sum("orders").over(month))


ORDER_STATUS_MIX_MONTHLY_SQL = with_models(("stg_orders",), """
SELECT order_year, order_month, order_status, orders,
       orders / sum(orders) OVER (PARTITION BY order_year, order_month) AS share
FROM (SELECT CAST(year(purchased_at) AS BIGINT) AS order_year,
             CAST(month(purchased_at) AS BIGINT) AS order_month, order_status,
             count(*) AS orders
      FROM stg_orders GROUP BY 1, 2, 3)""")


def seller_state_revenue(rpt: DataFrame) -> DataFrame:
    """Per seller state and purchase month: items, distinct orders, price and freight sums."""
    per_order = rpt.groupBy("seller_state", "order_year", "order_month", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("p"),
        F.sum("freight_value").alias("f"))
    return per_order.groupBy("seller_state", "order_year", "order_month").agg(
        F.sum("items").alias("items"), F.count("order_id").alias("orders"),
        _money_sum("p").alias("price_revenue"), _money_sum("f").alias("freight_sum"))


SELLER_STATE_REVENUE_SQL = with_models(("rpt_order_items_summary",), f"""
SELECT seller_state, order_year, order_month, count(*) AS items,
       count(DISTINCT order_id) AS orders, CAST(sum(price) AS {_SUM_T}) AS price_revenue,
       CAST(sum(freight_value) AS {_SUM_T}) AS freight_sum
FROM rpt_order_items_summary GROUP BY seller_state, order_year, order_month""")
