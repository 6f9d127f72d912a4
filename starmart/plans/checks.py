"""Stand-alone data-quality checks on the warehouse, one rule each.

Each function applies one quality operator to one model, the same rule the
suite runs for that model, and returns the rule's one-row (or listing)
result. The SQL constants state the same results in plain SQL over the raw
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import quality as q
from starmart.plans.sql import with_models
from starmart.plans.warehouse import Models
from starmart.schemas import COUNTRY_BOX, ORDER_STATUSES

_LAT_MIN, _LAT_MAX, _LNG_MIN, _LNG_MAX = COUNTRY_BOX
_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)


def item_fact_row_parity(m: Models) -> DataFrame:
    """Cleaned order lines against item fact rows: lost lines or fan-out."""
    return q.dq_row_count_parity(m.stg_order_items, m.fact_order_items)


ITEM_FACT_ROW_PARITY_SQL = with_models(("stg_order_items", "fact_order_items"), """
SELECT u.n AS upstream_rows, d.n AS downstream_rows, u.n = d.n AS rows_match
FROM (SELECT count(*) AS n FROM stg_order_items) u, (SELECT count(*) AS n FROM fact_order_items) d""")


def person_grain_parity(m: Models) -> DataFrame:
    """One person-dimension row per distinct person among cleaned buyer rows."""
    return q.dq_grain_parity(m.stg_customers, "customer_unique_id", m.dim_customers, "==")


PERSON_GRAIN_PARITY_SQL = with_models(("stg_customers", "dim_customers"), """
SELECT u.n AS distinct_upstream, d.n AS downstream_rows, u.n = d.n AS grain_match
FROM (SELECT count(DISTINCT customer_unique_id) AS n FROM stg_customers) u,
     (SELECT count(*) AS n FROM dim_customers) d""")

ITEM_FACT_KEYS = ("order_id", "product_id", "seller_id", "customer_unique_id", "order_date_key")


def item_fact_not_null(m: Models) -> DataFrame:
    """Item fact rows with any key column NULL."""
    return q.dq_not_null(m.fact_order_items, ITEM_FACT_KEYS)


ITEM_FACT_NOT_NULL_SQL = with_models(("fact_order_items",), f"""
SELECT CAST(count_if({' OR '.join(f'{c} IS NULL' for c in ITEM_FACT_KEYS)}) AS BIGINT) AS violations
FROM fact_order_items""")


def repeated_review_ids(m: Models) -> DataFrame:
    """Review ids carried by more than one cleaned review row."""
    return q.dq_unique(m.stg_order_reviews, ["review_id"])


REPEATED_REVIEW_IDS_SQL = with_models(("stg_order_reviews",), """
SELECT review_id, count(*) AS duplicates FROM stg_order_reviews
GROUP BY review_id HAVING count(*) > 1""")


def buyer_state_length(m: Models) -> DataFrame:
    """Cleaned buyer state codes that are not two characters long."""
    return q.dq_fixed_length(m.stg_customers, "state", 2)


BUYER_STATE_LENGTH_SQL = with_models(("stg_customers",), """
SELECT CAST(count_if(length(state) <> 2) AS BIGINT) AS violations FROM stg_customers""")

PRODUCT_SIZES = ("weight_g", "length_cm", "height_cm", "width_cm")


def product_sizes_range(m: Models) -> DataFrame:
    """Cleaned products with a negative weight or size."""
    return q.dq_range(m.stg_products, PRODUCT_SIZES, min_value=0)


PRODUCT_SIZES_RANGE_SQL = with_models(("stg_products",), f"""
SELECT CAST(count_if({' OR '.join(f'{c} < 0' for c in PRODUCT_SIZES)}) AS BIGINT) AS violations
FROM stg_products""")


def seller_box(m: Models) -> DataFrame:
    """Seller-dimension coordinates outside the country box."""
    return q.dq_bounding_box(m.dim_sellers, "lat", "lng")


SELLER_BOX_SQL = with_models(("dim_sellers",), f"""
SELECT CAST(count_if(lat NOT BETWEEN {_LAT_MIN} AND {_LAT_MAX}
                     OR lng NOT BETWEEN {_LNG_MIN} AND {_LNG_MAX}) AS BIGINT) AS violations
FROM dim_sellers""")


def order_status_values(m: Models) -> DataFrame:
    """Cleaned order statuses outside the eight known ones."""
    return q.dq_accepted_values(m.stg_orders, "order_status", ORDER_STATUSES)


ORDER_STATUS_VALUES_SQL = with_models(("stg_orders",), f"""
SELECT CAST(count_if(order_status NOT IN ({_STATUS_LIST})) AS BIGINT) AS violations
FROM stg_orders""")


def delivery_date_order(m: Models) -> DataFrame:
    """Cleaned orders delivered before the day they were purchased."""
    return q.dq_date_order(m.stg_orders, "purchased_at", "delivered_to_customer_date")


DELIVERY_DATE_ORDER_SQL = with_models(("stg_orders",), """
SELECT CAST(count_if(delivered_to_customer_date < CAST(purchased_at AS DATE)) AS BIGINT)
       AS violations FROM stg_orders""")


def line_total_check(m: Models) -> DataFrame:
    """Cleaned lines whose total differs from price plus freight at two places."""
    return q.dq_derived_amount(m.stg_order_items, "total_amount", ["price", "freight_value"])


LINE_TOTAL_CHECK_SQL = with_models(("stg_order_items",), """
SELECT CAST(count_if(round(total_amount, 2) <> round(price + freight_value, 2)) AS BIGINT)
       AS violations FROM stg_order_items""")


def late_flag_consistency(m: Models) -> DataFrame:
    """Late flags set without cause, and late deliveries left unflagged."""
    return q.dq_flag_consistency(m.stg_orders, "is_late_delivery", "delivered_to_customer_date",
                                 "estimated_delivery_date")


LATE_FLAG_CONSISTENCY_SQL = with_models(("stg_orders",), """
SELECT CAST(count_if(is_late_delivery AND (delivered_to_customer_date IS NULL
                      OR estimated_delivery_date IS NULL
                      OR delivered_to_customer_date <= estimated_delivery_date)) AS BIGINT)
         AS flagged_without_cause,
       CAST(count_if(NOT is_late_delivery
                     AND delivered_to_customer_date > estimated_delivery_date) AS BIGINT)
         AS late_unflagged
FROM stg_orders""")


def item_date_key_check(m: Models) -> DataFrame:
    """Item fact date keys that do not encode the purchase date."""
    return q.dq_date_key(m.fact_order_items, "order_date_key", "purchased_at")


ITEM_DATE_KEY_CHECK_SQL = with_models(("fact_order_items",), """
SELECT CAST(count_if(order_date_key <> year(purchased_at) * 10000 + month(purchased_at) * 100
                     + day(purchased_at)) AS BIGINT) AS violations
FROM fact_order_items""")


def item_date_key_orphans(m: Models) -> DataFrame:
    """Item fact rows whose date key is missing from the calendar."""
    return q.dq_referential(m.fact_order_items, "order_date_key", m.dim_date, "date_key",
                            broadcast_parent=True)


ITEM_DATE_KEY_ORPHANS_SQL = with_models(("fact_order_items", "dim_date"), """
SELECT count(*) AS orphans FROM fact_order_items f
WHERE NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.order_date_key)""")


def buyer_states(m: Models) -> DataFrame:
    """Distinct state codes of cleaned buyer rows, sorted."""
    return q.profile_distinct(m.stg_customers, "state")


BUYER_STATES_SQL = with_models(("stg_customers",), """
SELECT DISTINCT state FROM stg_customers ORDER BY state NULLS FIRST""")


def review_score_frequency(m: Models) -> DataFrame:
    """Cleaned review rows per score, sorted by score."""
    return q.profile_frequency(m.stg_order_reviews, "score")


REVIEW_SCORE_FREQUENCY_SQL = with_models(("stg_order_reviews",), """
SELECT score, count(*) AS row_count FROM stg_order_reviews
GROUP BY score ORDER BY score NULLS FIRST""")


def response_time_profile(m: Models) -> DataFrame:
    """Minimum, mean, maximum and long-tail counts of review response days."""
    return q.profile_numeric(m.stg_order_reviews, "response_time_days", (60, 180), "days")


RESPONSE_TIME_PROFILE_SQL = with_models(("stg_order_reviews",), """
SELECT min(response_time_days) AS min_days, round(avg(response_time_days), 1) AS mean_days,
       max(response_time_days) AS max_days,
       CAST(count_if(response_time_days > 60) AS BIGINT) AS over_60,
       CAST(count_if(response_time_days > 180) AS BIGINT) AS over_180
FROM stg_order_reviews""")


def category_fallbacks(m: Models) -> DataFrame:
    """Cleaned products whose category fell back to 'unknown'."""
    return q.profile_volume(m.stg_products, F.col("category_name") == "unknown", "fallback_rows")


CATEGORY_FALLBACKS_SQL = with_models(("stg_products",), """
SELECT CAST(count_if(category_name = 'unknown') AS BIGINT) AS fallback_rows FROM stg_products""")
