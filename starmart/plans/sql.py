"""Plain-SQL statements of the models, used as independent test oracles.

Each model is written once as a SQL common table expression in a portable
dialect (run by DuckDB in the tests). ``with_models`` prefixes a final SELECT
with the CTEs it depends on, in dependency order.
"""

from __future__ import annotations

from starmart.functions.text import WHITESPACE

_WS = WHITESPACE


def _norm(c: str) -> str:
    return f"upper(trim({c}, '{_WS}'))"


def _trim(c: str) -> str:
    return f"trim({c}, '{_WS}')"


def _pad(c: str) -> str:
    return f"lpad(CAST({c} AS VARCHAR), 5, '0')"


def _money(*cols: str) -> str:
    parts = " + ".join(f"CAST({c} AS DECIMAL(18,6))" for c in cols)
    return f"CAST(round({parts}, 2) AS DECIMAL(18,2))"


def _date_key(d: str) -> str:
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS BIGINT)"


def _label(c: str) -> str:
    return (f"array_to_string(list_transform(string_split(replace({c}, '_', ' '), ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


MODEL_CTES: dict[str, str] = {
    "stg_customers": f"""
SELECT customer_id, customer_unique_id, {_norm('customer_city')} AS city,
       {_norm('customer_state')} AS state, {_pad('customer_zip_code_prefix')} AS zip_code_prefix
FROM raw_customers""",
    "stg_geolocation": f"""
SELECT zip_code_prefix, sum(lat) / sum(points) AS lat, sum(lng) / sum(points) AS lng,
       max(place).city AS city, max(place).state AS state
FROM (SELECT *, {{'points': points, 'has_city': city IS NOT NULL, 'city': city,
                 'has_state': state IS NOT NULL, 'state': state}} AS place
      FROM (SELECT {_pad('geolocation_zip_code_prefix')} AS zip_code_prefix,
                   {_norm('geolocation_city')} AS city, {_norm('geolocation_state')} AS state,
                   count(*) AS points, sum(geolocation_lat) AS lat, sum(geolocation_lng) AS lng
            FROM raw_geolocation
            WHERE geolocation_lat BETWEEN -33.75 AND 5.27 AND geolocation_lng BETWEEN -73.99 AND -34.79
            GROUP BY ALL))
WHERE zip_code_prefix IS NOT NULL GROUP BY zip_code_prefix""",
    "stg_orders": f"""
SELECT order_id, customer_id, {_norm('order_status')} AS order_status,
       order_purchase_timestamp AS purchased_at, order_approved_at AS approved_at,
       CAST(order_delivered_carrier_date AS DATE) AS delivered_to_carrier_date,
       CAST(order_delivered_customer_date AS DATE) AS delivered_to_customer_date,
       CAST(order_estimated_delivery_date AS DATE) AS estimated_delivery_date,
       coalesce(CAST(order_delivered_customer_date AS DATE)
                > CAST(order_estimated_delivery_date AS DATE), false) AS is_late_delivery
FROM raw_orders""",
    "stg_order_items": f"""
SELECT order_id, order_item_id AS item_sequence_number, product_id, seller_id,
       CAST(shipping_limit_date AS DATE) AS shipping_limit_date,
       {_money('price')} AS price, {_money('freight_value')} AS freight_value,
       {_money('price', 'freight_value')} AS total_amount
FROM raw_order_items""",
    "stg_order_payments": f"""
SELECT order_id, payment_sequential AS payment_sequence_number,
       {_norm('payment_type')} AS payment_type, payment_installments,
       {_money('payment_value')} AS payment_value
FROM raw_order_payments""",
    "stg_order_reviews": f"""
SELECT review_id, order_id, review_score AS score,
       {_trim('review_comment_title')} AS comment_title,
       {_trim('review_comment_message')} AS comment_message,
       CAST(review_creation_date AS DATE) AS created_date,
       review_answer_timestamp AS answered_at,
       CAST(date_diff('day', CAST(review_creation_date AS DATE),
                      CAST(review_answer_timestamp AS DATE)) AS BIGINT) AS response_time_days
FROM raw_order_reviews""",
    "stg_products": """
SELECT p.product_id,
       coalesce(t.product_category_name_english, p.product_category_name, 'unknown') AS category_name,
       p.product_name_lenght AS product_name_length,
       p.product_description_lenght AS product_description_length,
       p.product_photos_qty AS photos_qty, p.product_weight_g AS weight_g,
       p.product_length_cm AS length_cm, p.product_height_cm AS height_cm,
       p.product_width_cm AS width_cm
FROM raw_products p
LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name""",
    "stg_sellers": f"""
SELECT seller_id, {_norm('seller_city')} AS city, {_norm('seller_state')} AS state,
       {_pad('seller_zip_code_prefix')} AS zip_code_prefix
FROM raw_sellers""",
    "order_person": """
SELECT o.*, c.customer_unique_id
FROM stg_orders o JOIN stg_customers c ON o.customer_id = c.customer_id""",
    "dim_customers": """
SELECT customer_unique_id, home.city, home.state, home.zip AS zip_code_prefix, lat, lng
FROM (SELECT customer_unique_id, arg_max({'city': city, 'state': state, 'zip': zip_code_prefix},
                                         {'timed': purchased_at IS NOT NULL, 'at': purchased_at, 'order': order_id}) AS home
      FROM stg_customers JOIN stg_orders USING (customer_id) GROUP BY customer_unique_id)
LEFT JOIN stg_geolocation ON zip_code_prefix = home.zip""",
    "dim_date": f"""
SELECT {_date_key('d')} AS date_key, d AS full_date,
       CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
       CAST(month(d) AS BIGINT) AS month, monthname(d) AS month_name,
       CAST(day(d) AS BIGINT) AS day_of_month, CAST(dayofweek(d) + 1 AS BIGINT) AS day_of_week,
       dayname(d) AS day_name, CAST(strftime(d, '%U') AS BIGINT) AS week_of_year,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2020-12-31',
                                         INTERVAL 1 DAY)) AS DATE) AS d)""",
    "dim_products": "SELECT * FROM stg_products",
    "dim_sellers": """
SELECT s.seller_id, s.city, s.state, s.zip_code_prefix, g.lat, g.lng
FROM stg_sellers s LEFT JOIN stg_geolocation g ON s.zip_code_prefix = g.zip_code_prefix""",
    "fact_order_items": f"""
SELECT i.order_id, i.item_sequence_number, o.order_status, o.is_late_delivery,
       i.product_id, i.seller_id, o.customer_unique_id,
       {_date_key('o.purchased_at')} AS order_date_key,
       o.purchased_at, o.approved_at, o.delivered_to_carrier_date,
       o.delivered_to_customer_date, o.estimated_delivery_date, i.shipping_limit_date,
       i.price, i.freight_value, i.total_amount
FROM stg_order_items i JOIN order_person o ON i.order_id = o.order_id""",
    "fact_order_payments": f"""
SELECT p.order_id, p.payment_sequence_number, p.payment_type, o.customer_unique_id,
       {_date_key('o.purchased_at')} AS order_date_key,
       p.payment_installments, p.payment_value
FROM stg_order_payments p JOIN order_person o ON p.order_id = o.order_id""",
    "fact_reviews": f"""
SELECT r.review_id, r.order_id, o.customer_unique_id,
       {_date_key('r.created_date')} AS review_date_key, r.score, r.comment_title,
       r.comment_message, r.created_date, r.answered_at, r.response_time_days
FROM stg_order_reviews r JOIN order_person o ON r.order_id = o.order_id""",
    "rpt_order_items_summary": f"""
SELECT f.order_id, f.item_sequence_number, f.order_status, f.is_late_delivery,
       f.purchased_at, f.approved_at, f.delivered_to_carrier_date,
       f.delivered_to_customer_date, f.estimated_delivery_date, f.shipping_limit_date,
       d.year AS order_year, d.quarter AS order_quarter, d.month AS order_month,
       d.month_name AS order_month_name, d.day_name AS order_day_name,
       d.is_weekend AS order_is_weekend,
       f.customer_unique_id, c.city AS customer_city, c.state AS customer_state,
       c.zip_code_prefix AS customer_zip_code_prefix, c.lat AS customer_lat,
       c.lng AS customer_lng,
       f.product_id, {_label('p.category_name')} AS product_category,
       p.weight_g, p.length_cm, p.height_cm, p.width_cm,
       f.seller_id, s.city AS seller_city, s.state AS seller_state,
       s.zip_code_prefix AS seller_zip_code_prefix, s.lat AS seller_lat, s.lng AS seller_lng,
       f.price, f.freight_value, f.total_amount
FROM fact_order_items f
JOIN dim_date d ON f.order_date_key = d.date_key
JOIN dim_customers c ON f.customer_unique_id = c.customer_unique_id
JOIN dim_products p ON f.product_id = p.product_id
JOIN dim_sellers s ON f.seller_id = s.seller_id""",
}

_DEPENDS: dict[str, tuple[str, ...]] = {
    "order_person": ("stg_orders", "stg_customers"),
    "dim_customers": ("stg_customers", "stg_orders", "stg_geolocation"),
    "dim_products": ("stg_products",),
    "dim_sellers": ("stg_sellers", "stg_geolocation"),
    "fact_order_items": ("stg_order_items", "order_person"),
    "fact_order_payments": ("stg_order_payments", "order_person"),
    "fact_reviews": ("stg_order_reviews", "order_person"),
    "rpt_order_items_summary": ("fact_order_items", "dim_date", "dim_customers",
                                "dim_products", "dim_sellers"),
}


def _closure(names: tuple[str, ...]) -> list[str]:
    ordered: list[str] = []

    def visit(n: str) -> None:
        for dep in _DEPENDS.get(n, ()):
            visit(dep)
        if n not in ordered:
            ordered.append(n)

    for n in names:
        visit(n)
    return ordered


def with_models(models: tuple[str, ...] | list[str], final_select: str) -> str:
    """``WITH <models and their dependencies> <final_select>``.

    A final statement with its own WITH clause has its CTEs appended after
    the models'.
    """
    ctes = ",\n".join(f"{n} AS ({MODEL_CTES[n]}\n)" for n in _closure(tuple(models)))
    body = final_select.strip()
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def model_sql(name: str) -> str:
    """The full statement that computes one model from the raw tables."""
    return with_models((name,), f"SELECT * FROM {name}")
