"""Approximate queries against brute-force answers on the samples."""

import math

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.analytics import delivered_orders
from tests.conftest import data_dir


def test_distinct_people_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {(r.order_year, r.order_month): r for r in
           jobs.approx_distinct_people_monthly(spark, folder).collect()}
    fact = jobs.fact_order_items(spark, folder)
    exact = fact.groupBy((F.col("order_date_key") / 10000).cast("int").alias("y"),
                         (F.floor(F.col("order_date_key") / 100) % 100).cast("int").alias("m")) \
        .agg(F.count_distinct("customer_unique_id").alias("n"), F.count("*").alias("items"))
    for r in exact.collect():
        e = est[(r.y, r.m)]
        assert e.items == r["items"]
        assert abs(e.people_estimate - r.n) <= 0.05 * r.n


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r.customer_state: r for r in
           jobs.approx_delivery_days_quantiles(spark, folder).collect()}
    orders = delivered_orders(jobs.rpt_order_items_summary(spark, folder), "customer_state").collect()
    by_state = {}
    for o in orders:
        by_state.setdefault(o.customer_state, []).append(o.days)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].delivered_orders == n
        for q, v in ((0.5, got[state].median_days), (0.9, got[state].p90_days)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_sellers_brute_force(spark):
    folder = data_dir("sf0.01")
    got = {r.seller_id: r.item_share for r in jobs.approx_heavy_sellers(spark, folder).collect()}
    items = jobs.stg_order_items(spark, folder)
    n = items.count()
    shares = {r.seller_id: r["count"] / n for r in items.groupBy("seller_id").count().collect()
              if r.seller_id is not None}
    for seller, share in shares.items():
        if share >= 0.01:
            assert abs(got[seller] - share) <= 0.001
        if share < 0.009:
            assert seller not in got


def test_distinct_people_estimate_ignores_partitioning(spark):
    from starmart.plans.analytics import approx_distinct_people_monthly

    fact = jobs.fact_order_items(spark, data_dir("sf0.01"))
    a = {(r.order_year, r.order_month): r.people_estimate
         for r in approx_distinct_people_monthly(fact).collect()}
    b = {(r.order_year, r.order_month): r.people_estimate
         for r in approx_distinct_people_monthly(fact.repartition(5, F.rand(9))).collect()}
    assert a == b
