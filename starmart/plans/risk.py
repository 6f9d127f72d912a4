"""Late-delivery risk: learn from delivered orders, score open orders.

Each order becomes one feature row built with DataFrame aggregations: the
promised delivery window, approval delay, basket size and value, freight,
total weight, number of sellers, the longest seller-to-buyer distance,
whether any seller ships from another state, and the purchase month and
weekday. Delivered orders (status DELIVERED with a delivery date) carry the
label ``is_late_delivery``. A logistic regression from Spark MLlib is fitted
on them, distributed like any other Spark job, and every open order (not
delivered, canceled or unavailable, and without a delivery date) receives
its probability of arriving late.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.transforms import hot_keys_of, join_enrich_geo, salted_join
from starmart.plans.analytics import haversine_km
from starmart.plans.warehouse import Models

FEATURES = ("promised_days", "approval_hours", "approval_missing", "items", "sellers",
            "price_sum", "freight_sum", "weight_sum", "distance_km", "distance_missing",
            "cross_state", "purchase_month", "purchase_dow")
CLOSED_STATUSES = ("DELIVERED", "CANCELED", "UNAVAILABLE")
# Sellers and products with at least this share of the order lines are
# salted across all shuffle partitions in the feature joins.
HOT_SHARE = 0.01


def order_features(m: Models) -> DataFrame:
    """One row per order with its features, label (NULL when open) and status."""
    sellers = m.dim_sellers.select("seller_id", F.col("lat").alias("s_lat"),
                                   F.col("lng").alias("s_lng"), F.col("state").alias("s_state"))
    products = m.dim_products.select("product_id", "weight_g")
    buyers = join_enrich_geo(m.stg_customers.select("customer_id", "state", "zip_code_prefix"),
                             m.stg_geolocation).select(
        "customer_id", F.col("state").alias("c_state"), F.col("lat").alias("c_lat"),
        F.col("lng").alias("c_lng"))
    orders = m.stg_orders.join(buyers, "customer_id", "left")
    items = m.stg_order_items.select("order_id", "seller_id", "product_id", "price",
                                     "freight_value")
    salts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot = hot_keys_of(items, ["seller_id", "product_id"], HOT_SHARE)
    line = ["order_id", "product_id", "price"]
    with_sellers = salted_join(items, sellers, "seller_id", hot["seller_id"], salts, "left",
                               salt_by=line)
    with_products = salted_join(with_sellers, products, "product_id", hot["product_id"], salts,
                                "left", salt_by=line)
    lines = with_products.join(orders.select("order_id", "c_lat", "c_lng", "c_state"),
                               "order_id", "inner")
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    basket = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("seller_id").alias("sellers"),
        F.sum("price").cast("double").alias("price_sum"),
        F.sum("freight_value").cast("double").alias("freight_sum"),
        F.sum("weight_g").alias("weight_sum"), F.max(dist).alias("distance_km"),
        F.max((F.col("s_state") != F.col("c_state")).cast("int")).alias("cross_state"))
    approval = (F.unix_timestamp(F.col("approved_at").cast("timestamp"))
                - F.unix_timestamp(F.col("purchased_at").cast("timestamp"))) / 3600.0
    delivered = (F.col("order_status") == "DELIVERED") & \
        F.col("delivered_to_customer_date").isNotNull()
    rows = orders.join(basket, "order_id", "left").select(
        "order_id", "order_status", "purchased_at", "estimated_delivery_date",
        F.datediff("estimated_delivery_date", F.to_date("purchased_at"))
        .cast("double").alias("promised_days"),
        F.coalesce(approval, F.lit(0.0)).alias("approval_hours"),
        F.col("approved_at").isNull().cast("double").alias("approval_missing"),
        F.coalesce(F.col("items"), F.lit(0)).cast("double").alias("items"),
        F.coalesce(F.col("sellers"), F.lit(0)).cast("double").alias("sellers"),
        F.coalesce(F.col("price_sum"), F.lit(0.0)).alias("price_sum"),
        F.coalesce(F.col("freight_sum"), F.lit(0.0)).alias("freight_sum"),
        F.coalesce(F.col("weight_sum"), F.lit(0.0)).alias("weight_sum"),
        F.coalesce(F.col("distance_km"), F.lit(0.0)).alias("distance_km"),
        F.col("distance_km").isNull().cast("double").alias("distance_missing"),
        F.coalesce(F.col("cross_state"), F.lit(0)).cast("double").alias("cross_state"),
        F.month("purchased_at").cast("double").alias("purchase_month"),
        F.dayofweek("purchased_at").cast("double").alias("purchase_dow"),
        F.when(delivered, F.col("is_late_delivery").cast("double")).alias("label"))
    return rows.na.fill(0.0, subset=["promised_days", "purchase_month", "purchase_dow"])


def open_orders(features: DataFrame) -> DataFrame:
    return features.filter(~F.col("order_status").isin(*CLOSED_STATUSES)
                           & F.col("label").isNull())


def fit_late_delivery_model(history: DataFrame, reg_param: float = 0.01,
                            max_iter: int = 50) -> PipelineModel:
    """Fit a scaled logistic regression on labelled order features."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=max_iter)])
    return pipeline.fit(history.filter(F.col("label").isNotNull()))


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Probability of a late delivery for each order row."""
    scored = model.transform(orders)
    return scored.select(
        "order_id", "order_status", "purchased_at", "estimated_delivery_date",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"))


def late_delivery_risk(m: Models) -> DataFrame:
    """Score every open order with a model fitted on all delivered orders."""
    features = order_features(m).checkpoint(eager=True)
    model = fit_late_delivery_model(features)
    return score_orders(model, open_orders(features))
