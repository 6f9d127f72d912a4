"""Every query with a SQL statement of its result, against DuckDB on the samples."""

import pytest

from starmart import jobs
from starmart.plans import analytics, checks, matching, orders, people, planning, refresh, reporting, reviews, staging, suites, warehouse
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = {
    "stg_customers": (jobs.stg_customers, staging.STG_CUSTOMERS_SQL),
    "stg_geolocation": (jobs.stg_geolocation, staging.STG_GEOLOCATION_SQL),
    "stg_orders": (jobs.stg_orders, staging.STG_ORDERS_SQL),
    "stg_order_items": (jobs.stg_order_items, staging.STG_ORDER_ITEMS_SQL),
    "stg_order_payments": (jobs.stg_order_payments, staging.STG_ORDER_PAYMENTS_SQL),
    "stg_order_reviews": (jobs.stg_order_reviews, staging.STG_ORDER_REVIEWS_SQL),
    "stg_products": (jobs.stg_products, staging.STG_PRODUCTS_SQL),
    "stg_sellers": (jobs.stg_sellers, staging.STG_SELLERS_SQL),
    "dim_customers": (jobs.dim_customers, warehouse.DIM_CUSTOMERS_SQL),
    "dim_date": (jobs.dim_date, warehouse.DIM_DATE_SQL),
    "dim_products": (jobs.dim_products, warehouse.DIM_PRODUCTS_SQL),
    "dim_sellers": (jobs.dim_sellers, warehouse.DIM_SELLERS_SQL),
    "fact_order_items": (jobs.fact_order_items, warehouse.FACT_ORDER_ITEMS_SQL),
    "fact_order_payments": (jobs.fact_order_payments, warehouse.FACT_ORDER_PAYMENTS_SQL),
    "fact_reviews": (jobs.fact_reviews, warehouse.FACT_REVIEWS_SQL),
    "rpt_order_items_summary": (jobs.rpt_order_items_summary,
                                warehouse.RPT_ORDER_ITEMS_SUMMARY_SQL),
    "report_revenue_trend": (jobs.report_revenue_trend, reporting.REPORT_REVENUE_TREND_SQL),
    "report_product_performance": (jobs.report_product_performance,
                                   reporting.REPORT_PRODUCT_PERFORMANCE_SQL),
    "report_delivery_sla": (jobs.report_delivery_sla, reporting.REPORT_DELIVERY_SLA_SQL),
    "report_customer_geography": (jobs.report_customer_geography,
                                  reporting.REPORT_CUSTOMER_GEOGRAPHY_SQL),
    "report_review_trend": (jobs.report_review_trend, reporting.REPORT_REVIEW_TREND_SQL),
    "top_categories_per_month": (jobs.top_categories_per_month,
                                 analytics.TOP_CATEGORIES_PER_MONTH_SQL),
    "freight_ratio_by_category": (jobs.freight_ratio_by_category,
                                  analytics.FREIGHT_RATIO_BY_CATEGORY_SQL),
    "delivery_route_times": (jobs.delivery_route_times, analytics.DELIVERY_ROUTE_TIMES_SQL),
    "delivery_distance_bands": (jobs.delivery_distance_bands,
                                analytics.DELIVERY_DISTANCE_BANDS_SQL),
    "review_score_by_lateness": (jobs.review_score_by_lateness,
                                 analytics.REVIEW_SCORE_BY_LATENESS_SQL),
    "seller_scorecard": (jobs.seller_scorecard, analytics.SELLER_SCORECARD_SQL),
    "payment_mix_monthly": (jobs.payment_mix_monthly, analytics.PAYMENT_MIX_MONTHLY_SQL),
    "order_payment_reconciliation": (jobs.order_payment_reconciliation,
                                     analytics.ORDER_PAYMENT_RECONCILIATION_SQL),
    "customer_rfm": (jobs.customer_rfm, analytics.CUSTOMER_RFM_SQL),
    "repeat_purchase_cohorts": (jobs.repeat_purchase_cohorts,
                                analytics.REPEAT_PURCHASE_COHORTS_SQL),
    "order_status_mix_monthly": (jobs.order_status_mix_monthly,
                                 analytics.ORDER_STATUS_MIX_MONTHLY_SQL),
    "seller_state_revenue": (jobs.seller_state_revenue, analytics.SELLER_STATE_REVENUE_SQL),
    "dq_row_count_parity": (jobs.dq_row_count_parity, checks.ITEM_FACT_ROW_PARITY_SQL),
    "dq_grain_parity": (jobs.dq_grain_parity, checks.PERSON_GRAIN_PARITY_SQL),
    "dq_not_null": (jobs.dq_not_null, checks.ITEM_FACT_NOT_NULL_SQL),
    "dq_unique": (jobs.dq_unique, checks.REPEATED_REVIEW_IDS_SQL),
    "dq_fixed_length": (jobs.dq_fixed_length, checks.BUYER_STATE_LENGTH_SQL),
    "dq_range": (jobs.dq_range, checks.PRODUCT_SIZES_RANGE_SQL),
    "dq_bounding_box": (jobs.dq_bounding_box, checks.SELLER_BOX_SQL),
    "dq_accepted_values": (jobs.dq_accepted_values, checks.ORDER_STATUS_VALUES_SQL),
    "dq_date_order": (jobs.dq_date_order, checks.DELIVERY_DATE_ORDER_SQL),
    "dq_derived_amount": (jobs.dq_derived_amount, checks.LINE_TOTAL_CHECK_SQL),
    "dq_flag_consistency": (jobs.dq_flag_consistency, checks.LATE_FLAG_CONSISTENCY_SQL),
    "dq_date_key": (jobs.dq_date_key, checks.ITEM_DATE_KEY_CHECK_SQL),
    "dq_referential": (jobs.dq_referential, checks.ITEM_DATE_KEY_ORPHANS_SQL),
    "profile_distinct": (jobs.profile_distinct, checks.BUYER_STATES_SQL),
    "profile_frequency": (jobs.profile_frequency, checks.REVIEW_SCORE_FREQUENCY_SQL),
    "profile_numeric": (jobs.profile_numeric, checks.RESPONSE_TIME_PROFILE_SQL),
    "profile_volume": (jobs.profile_volume, checks.CATEGORY_FALLBACKS_SQL),
    "warehouse_refresh": (jobs.warehouse_refresh, refresh.WAREHOUSE_REFRESH_SQL),
    "quality_suite": (jobs.quality_suite, suites.QUALITY_SUITE_SQL),
    "quality_gate": (jobs.quality_gate_summary, suites.QUALITY_GATE_SQL),
    "dim_customers_history": (jobs.dim_customers_history, people.DIM_CUSTOMERS_HISTORY_SQL),
    "also_bought": (jobs.also_bought, people.ALSO_BOUGHT_SQL),
    "order_overview": (jobs.order_overview, orders.ORDER_OVERVIEW_SQL),
    "fact_sales_all_sources": (jobs.fact_sales_all_sources, orders.FACT_SALES_ALL_SOURCES_SQL),
    "review_complaint_words": (jobs.review_complaint_words, reviews.REVIEW_COMPLAINT_WORDS_SQL),
    "open_orders_daily": (jobs.open_orders_daily, orders.OPEN_ORDERS_DAILY_SQL),
    "demand_forecast": (jobs.demand_forecast, planning.DEMAND_FORECAST_SQL),
    "sales_cube": (jobs.sales_cube, planning.SALES_CUBE_SQL),
    "city_spellings": (jobs.city_spellings, matching.CITY_SPELLINGS_SQL),
    "column_links": (jobs.column_links, matching.COLUMN_LINKS_SQL),
    "quality_trend": (jobs.quality_trend, suites.QUALITY_TREND_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(job(spark, folder), folder, sql)


def test_profiles_are_sorted(spark):
    rows = [r.state for r in jobs.profile_distinct(spark, data_dir("sf0.001")).collect()]
    assert rows == sorted(rows, key=lambda s: (s is not None, s))
