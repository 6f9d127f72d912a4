"""Cross-layer invariants on the samples."""

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.warehouse import Models
from starmart.sources.raw import read_raw_tables
from tests.conftest import data_dir
from tests.oracle import canonical


def test_money_totals_agree_across_layers(spark):
    folder = data_dir("sf0.01")
    m = Models(spark, read_raw_tables(spark, folder))
    fact_total = m.fact_order_items.agg(F.sum("total_amount")).first()[0]
    staged = m.stg_order_items.join(m.fact_order_items.select("order_id").distinct(), "order_id",
                                    "left_semi").agg(F.sum("total_amount")).first()[0]
    assert fact_total == staged
    rpt_total = m.rpt_order_items_summary.agg(F.sum("total_amount")).first()[0]
    trend_total = jobs.report_revenue_trend(spark, folder).agg(F.sum("total_sum")).first()[0]
    assert rpt_total == trend_total


def test_declared_grains_are_unique(spark):
    m = Models(spark, read_raw_tables(spark, data_dir("sf0.01")))
    grains = {"fact_order_items": ["order_id", "item_sequence_number"],
              "fact_order_payments": ["order_id", "payment_sequence_number"],
              "dim_customers": ["customer_unique_id"], "dim_products": ["product_id"],
              "dim_sellers": ["seller_id"], "stg_geolocation": ["zip_code_prefix"],
              "rpt_order_items_summary": ["order_id", "item_sequence_number"]}
    for name, keys in grains.items():
        df = m[name]
        assert df.groupBy(*keys).count().filter("count > 1").count() == 0, name


def test_repartitioned_input_gives_the_same_rows(spark):
    folder = data_dir("odd")
    plain = read_raw_tables(spark, folder)
    shuffled = {t: plain[t].repartition(7, F.rand(3)) for t in plain}
    for name in ("stg_geolocation", "dim_customers", "rpt_order_items_summary"):
        a = canonical(Models(spark, plain)[name].collect())
        b = canonical(Models(spark, shuffled)[name].collect())
        assert a == b, name


def test_no_python_in_batch_plans(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.rpt_order_items_summary, jobs.report_customer_geography,
                jobs.seller_scorecard, jobs.dim_customers, jobs.stg_geolocation,
                jobs.order_payment_reconciliation, jobs.top_categories_per_month):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "CartesianProduct" not in plan, job.__name__
