"""Staging models: one cleaned row per raw row.

Each model is a pure function of raw DataFrames. They are narrow
projections (no shuffle) except ``stg_geolocation``, which aggregates points
per zip, and ``stg_products``, which joins the small category lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (date_diff_days, date_from_timestamp, flag_late, money,
                                money_round, str_normalize, str_trim, str_zero_pad)
from starmart.operators.transforms import filter_bounding_box, join_lookup_fallback
from starmart.plans.sql import model_sql
from starmart.schemas import COUNTRY_BOX

STG_CUSTOMERS_SQL = model_sql("stg_customers")
STG_GEOLOCATION_SQL = model_sql("stg_geolocation")
STG_ORDERS_SQL = model_sql("stg_orders")
STG_ORDER_ITEMS_SQL = model_sql("stg_order_items")
STG_ORDER_PAYMENTS_SQL = model_sql("stg_order_payments")
STG_ORDER_REVIEWS_SQL = model_sql("stg_order_reviews")
STG_PRODUCTS_SQL = model_sql("stg_products")
STG_SELLERS_SQL = model_sql("stg_sellers")


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Buyer rows with normalised city and state and the 5-character zip."""
    return raw_customers.select(
        "customer_id", "customer_unique_id",
        str_normalize("customer_city").alias("city"),
        str_normalize("customer_state").alias("state"),
        str_zero_pad("customer_zip_code_prefix").alias("zip_code_prefix"))


def stg_geolocation(raw_geolocation: DataFrame, box=COUNTRY_BOX) -> DataFrame:
    """One row per zip: mean of its in-box points and its most frequent (city, state).

    Points outside the box (or without coordinates) are dropped first; zips
    left with no point, and the NULL zip, produce no row. Counts and
    coordinate sums are aggregated once per (zip, city, state) with map-side
    combining, so a zip carrying a large share of all points costs no more
    than any other; the mean and the winning pair both derive from that one
    aggregate. Ties on the count go to the greatest (city, state) pair.
    """
    points = filter_bounding_box(raw_geolocation, "geolocation_lat", "geolocation_lng", box) \
        .filter(F.col("geolocation_zip_code_prefix").isNotNull()) \
        .select(str_zero_pad("geolocation_zip_code_prefix").alias("zip_code_prefix"),
                str_normalize("geolocation_city").alias("city"),
                str_normalize("geolocation_state").alias("state"),
                F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    pairs = points.groupBy("zip_code_prefix", "city", "state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("lat").alias("lat_sum"),
        F.sum("lng").alias("lng_sum"))
    per_zip = pairs.groupBy("zip_code_prefix").agg(
        F.sum("n").alias("n"), F.sum("lat_sum").alias("lat_sum"),
        F.sum("lng_sum").alias("lng_sum"),
        F.max(F.struct("n", "city", "state")).alias("top"))
    return per_zip.select(
        "zip_code_prefix",
        (F.col("lat_sum") / F.col("n")).alias("lat"),
        (F.col("lng_sum") / F.col("n")).alias("lng"),
        F.col("top.city").alias("city"), F.col("top.state").alias("state"))


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with normalised status, delivery dates and the late-delivery flag."""
    delivered = date_from_timestamp("order_delivered_customer_date")
    estimated = date_from_timestamp("order_estimated_delivery_date")
    return raw_orders.select(
        "order_id", "customer_id",
        str_normalize("order_status").alias("order_status"),
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_approved_at").alias("approved_at"),
        date_from_timestamp("order_delivered_carrier_date").alias("delivered_to_carrier_date"),
        delivered.alias("delivered_to_customer_date"),
        estimated.alias("estimated_delivery_date"),
        flag_late(delivered, estimated).alias("is_late_delivery"))


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order lines with money rounded to cents and the line total.

    The total adds the unrounded amounts and rounds once, in the same
    projection as the rounded parts.
    """
    return raw_order_items.select(
        "order_id", F.col("order_item_id").alias("item_sequence_number"),
        "product_id", "seller_id",
        date_from_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        money("price").alias("price"), money("freight_value").alias("freight_value"),
        money_round("price", "freight_value").alias("total_amount"))


def stg_order_payments(raw_order_payments: DataFrame) -> DataFrame:
    """Payments with normalised type and the value rounded to cents."""
    return raw_order_payments.select(
        "order_id", F.col("payment_sequential").alias("payment_sequence_number"),
        str_normalize("payment_type").alias("payment_type"),
        "payment_installments", money("payment_value").alias("payment_value"))


def stg_order_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """Reviews with trimmed texts and response time in calendar days; repeats kept."""
    return raw_order_reviews.select(
        "review_id", "order_id", F.col("review_score").alias("score"),
        str_trim("review_comment_title").alias("comment_title"),
        str_trim("review_comment_message").alias("comment_message"),
        date_from_timestamp("review_creation_date").alias("created_date"),
        F.col("review_answer_timestamp").alias("answered_at"),
        date_diff_days("review_answer_timestamp", "review_creation_date")
        .alias("response_time_days"))


def stg_products(raw_products: DataFrame, raw_category_translation: DataFrame) -> DataFrame:
    """Products with an English category (else the raw code, else 'unknown')."""
    translated = join_lookup_fallback(
        raw_products, raw_category_translation, key="product_category_name",
        value="product_category_name_english", out="category_name")
    return translated.select(
        "product_id", "category_name",
        F.col("product_name_lenght").alias("product_name_length"),
        F.col("product_description_lenght").alias("product_description_length"),
        F.col("product_photos_qty").alias("photos_qty"),
        F.col("product_weight_g").alias("weight_g"),
        F.col("product_length_cm").alias("length_cm"),
        F.col("product_height_cm").alias("height_cm"),
        F.col("product_width_cm").alias("width_cm"))


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with normalised city and state and the 5-character zip."""
    return raw_sellers.select(
        "seller_id", str_normalize("seller_city").alias("city"),
        str_normalize("seller_state").alias("state"),
        str_zero_pad("seller_zip_code_prefix").alias("zip_code_prefix"))
