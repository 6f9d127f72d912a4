"""Raw input schemas, model output schemas and default parameters.

Raw schemas are typed as a CSV loader infers the marketplace files: ids and
labels as strings, counters as longs, amounts and sizes as doubles, stamps as
timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _struct(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "raw_customers": _struct(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S)),
    "raw_order_items": _struct(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "raw_order_payments": _struct(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "raw_order_reviews": _struct(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "raw_products": _struct(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)),
    "raw_sellers": _struct(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S),
        ("seller_state", S)),
    "raw_geolocation": _struct(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
    "raw_category_translation": _struct(
        ("product_category_name", S), ("product_category_name_english", S)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Load policy of each raw table: reviews carry free text with quoted line
# breaks and load leniently; the all-text translation file loads by a
# declared schema; every other file loads strictly with inferred types.
LOAD_POLICIES: dict[str, str] = {
    "raw_orders": "strict",
    "raw_customers": "strict",
    "raw_order_items": "strict",
    "raw_order_payments": "strict",
    "raw_order_reviews": "lenient",
    "raw_products": "strict",
    "raw_sellers": "strict",
    "raw_geolocation": "strict",
    "raw_category_translation": "explicit",
}

# Country bounding box for coordinates: (lat_min, lat_max, lng_min, lng_max),
# all ends inclusive.
COUNTRY_BOX = (-33.75, 5.27, -73.99, -34.79)

# Calendar dimension range, both ends included (1,827 days).
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2020-12-31"

# Malformed reviews a lenient load may skip before it fails.
BAD_RECORD_BUDGET = 1000

# The eight order statuses the business knows.
ORDER_STATUSES = ("APPROVED", "CANCELED", "CREATED", "DELIVERED", "INVOICED",
                  "PROCESSING", "SHIPPED", "UNAVAILABLE")

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

STAGING_MODELS = ("stg_customers", "stg_geolocation", "stg_orders", "stg_order_items",
                  "stg_order_payments", "stg_order_reviews", "stg_products", "stg_sellers")
DIMENSIONS = ("dim_customers", "dim_date", "dim_products", "dim_sellers")
FACTS = ("fact_order_items", "fact_order_payments", "fact_reviews")
REPORTS = ("rpt_order_items_summary",)
MODELS = STAGING_MODELS + DIMENSIONS + FACTS + REPORTS
