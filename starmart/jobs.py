"""Path-level jobs: each takes a session and a raw-table folder, returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds what
it needs from the raw tables in ``raw_dir`` (see ``starmart.sources.raw``)
and returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics, checks, matching, orders, people, planning, reporting, reviews, suites
from starmart.plans.warehouse import Models
from starmart.sources.raw import read_raw_tables


def models(spark: SparkSession, raw_dir: str) -> Models:
    """All models of the delivery in ``raw_dir``, built lazily."""
    return Models(spark, read_raw_tables(spark, raw_dir))


def warehouse_dir(spark: SparkSession, raw_dir: str) -> str:
    """The warehouse folder of a raw folder, under the cluster's work folder.

    Stable per raw folder, so writing a model again replaces its table.
    """
    import hashlib

    from starmart.session import work_dir

    digest = hashlib.sha1(raw_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_dir(spark)}/warehouse-{digest}"


def stored_model(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Write one dimension or fact as a table (replacing the previous one) and read it."""
    from starmart.sources.sinks import table_overwrite, table_path

    table_overwrite(models(spark, raw_dir)[name], table_path(warehouse_dir(spark, raw_dir), name),
                    name)
    return spark.table(name)


# --- staging -----------------------------------------------------------------

def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned buyer rows."""
    return models(spark, raw_dir).stg_customers


def stg_geolocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One point, city and state per zip prefix."""
    return models(spark, raw_dir).stg_geolocation


def stg_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned orders with the late-delivery flag."""
    return models(spark, raw_dir).stg_orders


def stg_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned order lines with money in cents and the line total."""
    return models(spark, raw_dir).stg_order_items


def stg_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned payments."""
    return models(spark, raw_dir).stg_order_payments


def stg_order_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned reviews with response time in days."""
    return models(spark, raw_dir).stg_order_reviews


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned products with English categories."""
    return models(spark, raw_dir).stg_products


def stg_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned sellers."""
    return models(spark, raw_dir).stg_sellers


# --- warehouse ---------------------------------------------------------------

def dim_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Person dimension: latest address per person, with coordinates."""
    return models(spark, raw_dir).dim_customers


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar dimension (2016-01-01 to 2020-12-31)."""
    return models(spark, raw_dir).dim_date


def dim_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension, written as a snapshot table that replaces the previous one."""
    return stored_model(spark, raw_dir, "dim_products")


def dim_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller dimension with coordinates, written as a table."""
    return stored_model(spark, raw_dir, "dim_sellers")


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item fact, written as a table."""
    return stored_model(spark, raw_dir, "fact_order_items")


def fact_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment fact, written as a table."""
    return stored_model(spark, raw_dir, "fact_order_payments")


def fact_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review fact, written as a table."""
    return stored_model(spark, raw_dir, "fact_reviews")


def rpt_order_items_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Flat reporting model at item grain, published as a live view.

    Refreshes the warehouse of ``raw_dir`` (tables written, views published)
    and returns the view, which reads the current warehouse tables.
    """
    from starmart.plans.refresh import warehouse_refresh as refresh

    refresh(spark, raw_dir, warehouse_dir(spark, raw_dir), count_rows=False)
    return spark.table("rpt_order_items_summary")


# --- reporting -----------------------------------------------------------------

def report_revenue_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly orders, items and money sums from the reporting model."""
    return reporting.report_revenue_trend(models(spark, raw_dir).sales_lines)


def report_product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, orders, revenue and mean price per display category."""
    return reporting.report_product_performance(models(spark, raw_dir).sales_lines)


def report_delivery_sla(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered orders, late share and mean days per purchase month."""
    return reporting.report_delivery_sla(models(spark, raw_dir).sales_lines)


def report_customer_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People, orders and revenue per customer state."""
    return reporting.report_customer_geography(models(spark, raw_dir).rpt_order_items_summary)


def report_review_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review volume, mean score and mean response days per review month."""
    m = models(spark, raw_dir)
    return reporting.report_review_trend(m.fact_reviews, m.dim_date)


# --- analytics -----------------------------------------------------------------

def top_categories_per_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Top three categories by price revenue per month, ties kept."""
    return analytics.top_categories_per_month(models(spark, raw_dir).sales_lines)


def freight_ratio_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight relative to price per display category."""
    return analytics.freight_ratio_by_category(models(spark, raw_dir).sales_lines)


def delivery_route_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered shipments and mean days per seller-state to customer-state route."""
    return analytics.delivery_route_times(models(spark, raw_dir).rpt_order_items_summary)


def delivery_distance_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered items per seller-to-customer distance band."""
    return analytics.delivery_distance_bands(models(spark, raw_dir).rpt_order_items_summary)


def approx_delivery_days_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and p90 delivery days per customer state."""
    return analytics.approx_delivery_days_quantiles(
        models(spark, raw_dir).rpt_order_items_summary)


def review_score_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review scores of delivered orders split by lateness."""
    m = models(spark, raw_dir)
    return analytics.review_score_by_lateness(m.fact_reviews, m.stg_orders)


def approx_heavy_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers with at least 1% of all item rows."""
    return analytics.approx_heavy_sellers(models(spark, raw_dir).stg_order_items)


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-seller items, orders, revenue, late share and mean review score."""
    m = models(spark, raw_dir)
    return analytics.seller_scorecard(m.fact_order_items, m.fact_reviews)


def payment_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments per purchase month and payment type."""
    return analytics.payment_mix_monthly(models(spark, raw_dir).fact_order_payments)


def order_payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments do not add up to their item totals."""
    m = models(spark, raw_dir)
    return analytics.order_payment_reconciliation(m.stg_order_items, m.stg_order_payments)


def approx_distinct_people_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct buyers per purchase month."""
    return analytics.approx_distinct_people_monthly(models(spark, raw_dir).fact_order_items)


def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per person."""
    return analytics.customer_rfm(models(spark, raw_dir).fact_order_items)


def repeat_purchase_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First-purchase cohorts and their repeat buyers."""
    return analytics.repeat_purchase_cohorts(models(spark, raw_dir).order_person)


# --- data quality ----------------------------------------------------------------

def dq_row_count_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleaned order lines against item fact rows."""
    return checks.item_fact_row_parity(models(spark, raw_dir))


def dq_grain_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One person-dimension row per distinct person."""
    return checks.person_grain_parity(models(spark, raw_dir))


def dq_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item fact rows with a NULL key."""
    return checks.item_fact_not_null(models(spark, raw_dir))


def dq_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Repeated review ids."""
    return checks.repeated_review_ids(models(spark, raw_dir))


def dq_fixed_length(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyer state codes that are not two characters."""
    return checks.buyer_state_length(models(spark, raw_dir))


def dq_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products with negative weight or sizes."""
    return checks.product_sizes_range(models(spark, raw_dir))


def dq_bounding_box(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller coordinates outside the country box."""
    return checks.seller_box(models(spark, raw_dir))


def dq_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Unknown order statuses."""
    return checks.order_status_values(models(spark, raw_dir))


def dq_date_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders delivered before their purchase date."""
    return checks.delivery_date_order(models(spark, raw_dir))


def dq_derived_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line totals that do not add up."""
    return checks.line_total_check(models(spark, raw_dir))


def dq_flag_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late flags inconsistent with the dates."""
    return checks.late_flag_consistency(models(spark, raw_dir))


def dq_date_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item fact date keys that do not encode the purchase date."""
    return checks.item_date_key_check(models(spark, raw_dir))


def dq_referential(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item fact date keys missing from the calendar."""
    return checks.item_date_key_orphans(models(spark, raw_dir))


def profile_distinct(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct buyer state codes."""
    return checks.buyer_states(models(spark, raw_dir))


def profile_frequency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review rows per score."""
    return checks.review_score_frequency(models(spark, raw_dir))


def profile_numeric(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review response-time profile."""
    return checks.response_time_profile(models(spark, raw_dir))


def profile_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose category fell back to 'unknown'."""
    return checks.category_fallbacks(models(spark, raw_dir))


def model_source(spark: SparkSession, raw_dir: str) -> suites.ModelSource:
    """Models refreshed from ``raw_dir`` and published, ready to be checked.

    The warehouse is built once into the raw folder's warehouse folder
    (dimensions and facts written, staging and reporting published as
    views), so the checks read each stored table instead of recomputing its
    joins for every check.
    """
    from starmart.plans.refresh import published_models
    from starmart.plans.refresh import warehouse_refresh as refresh

    refresh(spark, raw_dir, warehouse_dir(spark, raw_dir), count_rows=False)
    m = published_models(spark)
    return suites.ModelSource(m, m.raw)


def quality_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All 112 catalogue checks over the models refreshed from the raw tables.

    The run is stored with its evidence and gate under the warehouse folder.
    """
    from starmart.plans.refresh import check_models

    model_source(spark, raw_dir)
    return check_models(spark, f"{warehouse_dir(spark, raw_dir)}/quality")


def quality_gate_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """PASS / FAIL / INFO totals and the verdict of a new quality run, for callers that act on it themselves."""
    from starmart.sources.sinks import read_table

    quality_suite(spark, raw_dir)
    return read_table(spark, f"{warehouse_dir(spark, raw_dir)}/quality/gate")


def quality_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """As ``quality_gate_summary``, but raises ``QualityGateFailed`` when any check failed."""
    gate = quality_gate_summary(spark, raw_dir)
    suites.enforce_gate(gate.first())
    return gate


def quality_evidence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Evidence rows behind every FAIL and INFO check.

    Runs the suite first (its report is bounded by the catalogue, 112 rows)
    and then returns the evidence of the FAIL and INFO checks lazily.
    """
    src = model_source(spark, raw_dir)
    statuses = [(r["table_name"], r["check_no"], r["status"])
                for r in suites.quality_suite(src).collect()]
    return suites.quality_evidence(src, statuses)


# --- refresh -----------------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild all sixteen models into the raw folder's warehouse folder."""
    from starmart.plans.refresh import warehouse_refresh as refresh

    return refresh(spark, raw_dir, warehouse_dir(spark, raw_dir))


# --- models over the warehouse ---------------------------------------------------

def late_delivery_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Probability of a late delivery for every open order."""
    from starmart.plans.risk import late_delivery_risk
    from starmart.session import work_dir

    work_dir(spark)
    return late_delivery_risk(models(spark, raw_dir))


def order_status_mix_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders per purchase month and status, with the status's share of the month."""
    return analytics.order_status_mix_monthly(models(spark, raw_dir).stg_orders)


def seller_state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, orders and money per seller state and purchase month."""
    return analytics.seller_state_revenue(models(spark, raw_dir).sales_lines)


def quality_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pass, fail and info counts per stored quality run and model, with newly failing checks."""
    return suites.quality_trend(spark.read.parquet(f"{raw_dir.rstrip('/')}/quality_results.parquet"))


# --- orders, people and reviews ---------------------------------------------------

def dim_customers_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Address history per person with validity periods."""
    return people.dim_customers_history(models(spark, raw_dir).order_person)


def also_bought(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of products bought by the same people, for recommendations."""
    return people.also_bought(models(spark, raw_dir).fact_order_items)


def order_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per order with the totals of its lines, payments and reviews."""
    m = models(spark, raw_dir)
    return orders.order_overview(m.stg_orders, m.stg_customers, m.stg_order_items, m.stg_order_payments, m.stg_order_reviews)


def review_complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How often each word stands in bad reviews."""
    return reviews.review_complaint_words(models(spark, raw_dir).stg_order_reviews)


def fact_sales_all_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The marketplace's and the supply chain's sales as one fact, written as a table."""
    from starmart.sources.sinks import read_table, table_overwrite, table_path

    path = table_path(warehouse_dir(spark, raw_dir), "fact_sales_all_sources")
    lineitem, supply_orders = (spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet") for name in ("lineitem", "orders"))
    table_overwrite(orders.fact_sales_all_sources(models(spark, raw_dir).fact_order_items, lineitem, supply_orders), path,
                    "fact_sales_all_sources")
    return read_table(spark, path)


# --- planning and new sources --------------------------------------------------------

def open_orders_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open and overdue orders at the end of each day, to see a growing backlog."""
    m = models(spark, raw_dir)
    return orders.open_orders_daily(m.stg_orders, m.dim_date)


def demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected weekly sales per category, to plan stock."""
    m = models(spark, raw_dir)
    return planning.demand_forecast(m.fact_order_items, m.dim_products)


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales totals for every combination of month, category and states, for dashboards with filters."""
    from starmart.session import work_dir

    work_dir(spark)
    return planning.sales_cube(models(spark, raw_dir).rpt_order_items_summary)


def city_spellings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One agreed name for every spelling of a city."""
    m = models(spark, raw_dir)
    return matching.city_spellings(m.stg_customers, m.stg_sellers)


def column_links(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Columns of the marketplace's and the supply chain's tables that refer to each other."""
    supply_chain = {name: spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet") for name in matching.SUPPLY_CHAIN}
    return matching.column_links(dict(read_raw_tables(spark, raw_dir)) | supply_chain)
