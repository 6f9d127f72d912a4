from starmart.plans.warehouse import Models
from tests.fixtures import buyer, line, order, raw, ts


def models(spark, **rows):
    return Models(spark, raw(spark, **rows))


def test_geolocation_drops_null_zip_and_outside_points(spark):
    geo = [(1001, -23.5, -46.6, "sao paulo", "sp"), (1001, -23.7, -46.4, " SAO PAULO", "SP"),
           (1002, 0.0, 0.0, "nowhere", "xx"), (None, -23.5, -46.6, "x", "sp")]
    out = {r.zip_code_prefix: r for r in models(spark, raw_geolocation=geo).stg_geolocation.collect()}
    assert set(out) == {"01001"}
    assert round(out["01001"].lat, 6) == -23.6 and out["01001"].city == "SAO PAULO"


def test_person_takes_latest_order_address(spark):
    m = models(spark,
               raw_customers=[buyer("c1", "u1", 1001, "old"), buyer("c2", "u1", 1002, "new"),
                              buyer("c3", "u2", 1003)],
               raw_orders=[order("o1", "c1", ts(2018, 1, 1)), order("o2", "c2", ts(2018, 2, 1))])
    rows = m.dim_customers.collect()
    assert [(r.customer_unique_id, r.city, r.zip_code_prefix) for r in rows] == \
        [("u1", "NEW", "01002")]


def test_facts_never_multiply(spark):
    m = models(spark,
               raw_customers=[buyer("c1", "u1", 1001)],
               raw_orders=[order("o1", "c1", ts(2018, 1, 1))],
               raw_order_items=[line("o1", 1), line("o1", 2), line("o1", 3)],
               raw_order_payments=[("o1", 1, "boleto", 1, 20.0), ("o1", 2, " voucher ", 1, 13.0)])
    assert m.fact_order_items.count() == 3
    payments = m.fact_order_payments.collect()
    assert len(payments) == 2 and {p.payment_type for p in payments} == {"BOLETO", "VOUCHER"}


def test_review_id_on_two_orders_kept(spark):
    reviews = [("r1", "o1", 5, None, " ok ", ts(2018, 1, 2), ts(2018, 1, 3, 1)),
               ("r1", "o2", 4, None, None, ts(2018, 1, 2), None)]
    m = models(spark, raw_customers=[buyer("c1", "u1", 1001), buyer("c2", "u2", 1002)],
               raw_orders=[order("o1", "c1", ts(2018, 1, 1)), order("o2", "c2", ts(2018, 1, 1))],
               raw_order_reviews=reviews)
    rows = sorted(m.fact_reviews.collect(), key=lambda r: r.order_id)
    assert [(r.review_id, r.comment_message, r.response_time_days) for r in rows] == \
        [("r1", "ok", 1), ("r1", None, None)]


def test_purchase_outside_calendar_drops_from_report(spark):
    m = models(spark,
               raw_customers=[buyer("c1", "u1", 1001)],
               raw_sellers=[("s1", 1001, "x", "sp")],
               raw_products=[("p1", "cama", 10, 100, 1, 100.0, 1.0, 1.0, 1.0)],
               raw_category_translation=[("cama", "bed_bath_table")],
               raw_orders=[order("o1", "c1", ts(2018, 1, 1)), order("o2", "c1", ts(2021, 2, 1))],
               raw_order_items=[line("o1", 1), line("o2", 1)])
    assert m.fact_order_items.count() == 2
    rpt = m.rpt_order_items_summary.collect()
    assert [(r.order_id, r.product_category) for r in rpt] == [("o1", "Bed Bath Table")]


def test_late_flag_and_status(spark):
    m = models(spark, raw_orders=[
        order("o1", "c1", ts(2018, 1, 1), " DELIVERED ", ts(2018, 1, 10, 23, 59), ts(2018, 1, 10)),
        order("o2", "c1", ts(2018, 1, 1), "delivered", ts(2018, 1, 11), ts(2018, 1, 10)),
        order("o3", "c1", ts(2018, 1, 1), "shipped", None, ts(2018, 1, 10))])
    out = {r.order_id: (r.order_status, r.is_late_delivery) for r in m.stg_orders.collect()}
    assert out == {"o1": ("DELIVERED", False), "o2": ("DELIVERED", True), "o3": ("SHIPPED", False)}


def test_groups_without_values_give_null_means(spark):
    from starmart.plans.analytics import review_score_by_lateness
    from starmart.plans.reporting import report_product_performance

    rpt = spark.createDataFrame([("Bed", "o1", None)], "product_category string, order_id string, "
                                "price decimal(18,2)")
    row = report_product_performance(rpt).first()
    assert (row.items, row.orders, row.price_revenue, row.mean_price) == (1, 1, None, None)
    reviews = spark.createDataFrame([("o1", None)], "order_id string, score bigint")
    orders = spark.createDataFrame([("o1", "DELIVERED", True)],
                                   "order_id string, order_status string, is_late_delivery boolean")
    row = review_score_by_lateness(reviews, orders).first()
    assert (row.reviews, row.mean_score, row.low_share) == (1, None, None)
