"""Statements of the published views, in Spark SQL.

The staging views read the raw tables and the reporting view the written dimensions and
facts, all by name, so each query sees their current rows. Their rows are those of the
models of the same names in ``staging`` and ``warehouse``.
"""

from __future__ import annotations

from starmart.functions.text import WHITESPACE
from starmart.schemas import COUNTRY_BOX, FACTS, REPORTS

_BLANK = "'" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "'"
_SOUTH, _NORTH, _WEST, _EAST = COUNTRY_BOX


def _trimmed(column: str) -> str:
    return f"btrim({column}, {_BLANK})"


def _label(column: str, name: str) -> str:
    return f"upper({_trimmed(column)}) AS {name}"


def _zip(column: str) -> str:
    return f"lpad(string({column}), 5, '0') AS zip_code_prefix"


def _cents(amount: str, name: str) -> str:
    exact = " + ".join(f"CAST({part} AS DECIMAL(18, 6))" for part in amount.split("+"))
    return f"CAST(round({exact}, 2) AS DECIMAL(18, 2)) AS {name}"


def _select(table: str, *columns: str) -> str:
    return f"SELECT {', '.join(columns)} FROM {table}"


_POINTS = _select("raw_geolocation", _zip("geolocation_zip_code_prefix"), _label("geolocation_city", "city"),
                  _label("geolocation_state", "state"), "geolocation_lat AS lat", "geolocation_lng AS lng") + f"""
    WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat BETWEEN {_SOUTH}D AND {_NORTH}D
      AND geolocation_lng BETWEEN {_WEST}D AND {_EAST}D"""

STAGING_VIEWS = {
    "stg_customers": _select("raw_customers", "customer_id", "customer_unique_id", _label("customer_city", "city"),
                             _label("customer_state", "state"), _zip("customer_zip_code_prefix")),
    "stg_geolocation": f"""
SELECT zip_code_prefix, sum(lats) / sum(points) AS lat, sum(lngs) / sum(points) AS lng, max(place).city AS city, max(place).state AS state
FROM (SELECT zip_code_prefix, count(*) AS points, sum(lat) AS lats, sum(lng) AS lngs,
             struct(count(*) AS points, city, state) AS place
      FROM ({_POINTS}) GROUP BY zip_code_prefix, city, state)
GROUP BY zip_code_prefix""",
    "stg_orders": _select(
        "raw_orders", "order_id", "customer_id", _label("order_status", "order_status"), "order_purchase_timestamp AS purchased_at",
        "order_approved_at AS approved_at", "date(order_delivered_carrier_date) AS delivered_to_carrier_date",
        "date(order_delivered_customer_date) AS delivered_to_customer_date",
        "date(order_estimated_delivery_date) AS estimated_delivery_date",
        "ifnull(date(order_delivered_customer_date) > date(order_estimated_delivery_date), false) AS is_late_delivery"),
    "stg_order_items": _select(
        "raw_order_items", "order_id", "order_item_id AS item_sequence_number", "product_id", "seller_id",
        "date(shipping_limit_date) AS shipping_limit_date", _cents("price", "price"), _cents("freight_value", "freight_value"),
        _cents("price+freight_value", "total_amount")),
    "stg_order_payments": _select(
        "raw_order_payments", "order_id", "payment_sequential AS payment_sequence_number", _label("payment_type", "payment_type"),
        "payment_installments", _cents("payment_value", "payment_value")),
    "stg_order_reviews": _select(
        "raw_order_reviews", "review_id", "order_id", "review_score AS score", f"{_trimmed('review_comment_title')} AS comment_title",
        f"{_trimmed('review_comment_message')} AS comment_message", "date(review_creation_date) AS created_date",
        "review_answer_timestamp AS answered_at",
        "bigint(datediff(date(review_answer_timestamp), date(review_creation_date))) AS response_time_days"),
    "stg_products": _select(
        "raw_products LEFT JOIN raw_category_translation USING (product_category_name)", "product_id",
        "coalesce(product_category_name_english, product_category_name, 'unknown') AS category_name",
        "product_name_lenght AS product_name_length", "product_description_lenght AS product_description_length",
        "product_photos_qty AS photos_qty", *(f"product_{size} AS {size}" for size in ("weight_g", "length_cm", "height_cm", "width_cm"))),
    "stg_sellers": _select("raw_sellers", "seller_id", _label("seller_city", "city"), _label("seller_state", "state"),
                           _zip("seller_zip_code_prefix")),
}


def _named(table: str, prefix: str, *columns: str) -> list[str]:
    return [f"{table}.{c} AS {prefix}_{c}" for c in columns]


_PLACE = ("city", "state", "zip_code_prefix", "lat", "lng")
#: The item fact with all four dimensions. The calendar's size is fixed by its dates, so it is broadcast.
REPORTING_VIEW = _select(
    """fact_order_items AS line
JOIN dim_date AS day ON line.order_date_key = day.date_key
JOIN dim_products AS product ON line.product_id = product.product_id
JOIN dim_sellers AS seller ON line.seller_id = seller.seller_id
JOIN dim_customers AS person ON line.customer_unique_id = person.customer_unique_id""",
    "/*+ BROADCAST(day) */ line.order_id", *(f"line.{c}" for c in (
        "item_sequence_number", "order_status", "is_late_delivery", "purchased_at", "approved_at", "delivered_to_carrier_date",
        "delivered_to_customer_date", "estimated_delivery_date", "shipping_limit_date")),
    *_named("day", "order", "year", "quarter", "month", "month_name", "day_name", "is_weekend"),
    "line.customer_unique_id", *_named("person", "customer", *_PLACE), "line.product_id",
    "initcap(translate(product.category_name, '_', ' ')) AS product_category", *(
        f"product.{c}" for c in ("weight_g", "length_cm", "height_cm", "width_cm")),
    "line.seller_id", *_named("seller", "seller", *_PLACE), "line.price", "line.freight_value", "line.total_amount")

#: What dashboards read: names by schema, each over the name that a refresh keeps current.
DASHBOARD_RELATIONS = {f"reporting.{name}": name for name in REPORTS} | {f"warehouse.{name}": name for name in FACTS}
