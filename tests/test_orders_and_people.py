"""Orders, people, reviews and loads on small hand-worked rows."""

from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import combinations

from pyspark.sql import Row

from starmart.operators.changes import load_changes, table_changes
from starmart.plans.orders import fact_sales_all_sources, order_overview
from starmart.plans.people import also_bought, dim_customers_history
from starmart.plans.reviews import review_complaint_words


def test_going_back_to_an_earlier_zip_starts_a_new_period(spark):
    day = lambda d: datetime(2018, 1, d)
    orders = spark.createDataFrame([
        ("p", "o1", day(1), "11", "A", "X"), ("p", "o2", day(2), "11", "B", "X"), ("p", "o3", day(3), "22", "C", "Y"),
        ("p", "o5", day(4), "11", "A", "X"), ("p", "o4", day(4), None, None, None), ("q", "o6", day(9), None, "D", "Z")],
        "customer_unique_id string, order_id string, purchased_at timestamp_ntz, zip_code_prefix string, city string, state string")
    got = sorted(tuple(r) for r in dim_customers_history(orders).collect())
    assert got == [
        ("p", 1, "11", "B", "X", day(1), day(3), False, 2), ("p", 2, "22", "C", "Y", day(3), day(4), False, 1),
        ("p", 3, None, None, None, day(4), day(4), False, 1), ("p", 4, "11", "A", "X", day(4), None, True, 1),
        ("q", 1, None, "D", "Z", day(9), None, True, 1)]


def test_large_buyers_are_cut_without_losing_pairs(spark):
    baskets = {"a": "klmnopqrstuvwxyz", "b": "kl", "c": "lz", "d": "k"}
    rows = [(person, product) for person, products in baskets.items() for product in products * 2] + [(None, "k")]
    got = {(r.product_a, r.product_b): r for r in also_bought(
        spark.createDataFrame(rows, "customer_unique_id string, product_id string"), most=3).collect()}
    want = Counter(pair for products in baskets.values() for pair in combinations(sorted(set(products)), 2))
    assert {pair: r.people for pair, r in got.items()} == want
    kl = got["k", "l"]
    assert (kl.people_a, kl.people_b, kl.lift) == (3, 3, 2 * 4 / 9)


def test_lines_payments_and_reviews_of_an_order_count_once(spark):
    money = lambda *v: [Decimal(x) for x in v]
    orders = spark.createDataFrame([("o1", "c1", "DELIVERED", None, False), ("o2", "c2", "CREATED", None, False)],
                                   "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz, is_late_delivery boolean")
    buyers = spark.createDataFrame([("c1", "p1")], "customer_id string, customer_unique_id string")
    lines = spark.createDataFrame([("o1", s, m) for s, m in zip("xxy", money("1.10", "2.20", "3.30"))],
                                  "order_id string, seller_id string, total_amount decimal(18,2)")
    payments = spark.createDataFrame([("o1", m) for m in money("6.00", "0.60")], "order_id string, payment_value decimal(18,2)")
    reviews = spark.createDataFrame([("o1", "r1", 4), ("o1", "r1", 4), ("o2", "r2", None)], "order_id string, review_id string, score long")
    got = {r.order_id: r.asDict() for r in order_overview(orders, buyers, lines, payments, reviews).collect()}
    assert got["o1"] | {"purchased_at": None} == dict(
        order_id="o1", customer_unique_id="p1", order_status="DELIVERED", purchased_at=None, is_late_delivery=False, items=3, sellers=2,
        items_total=Decimal("6.60"), payments=2, paid_total=Decimal("6.60"), reviews=1, mean_score=4.0)
    assert [got["o2"][c] for c in ("customer_unique_id", "items", "items_total", "payments", "reviews", "mean_score")] \
        == [None, 0, Decimal("0.00"), 0, 1, None]


def test_sales_of_two_sources_keep_every_line(spark):
    fact = spark.createDataFrame([("o", 1, "p", "s", None, 20180101, Decimal("1.00"))],
                                 "order_id string, item_sequence_number long, product_id string, seller_id string, "
                                 "customer_unique_id string, order_date_key long, price decimal(18,2)")
    lineitem = spark.createDataFrame([(7, None, 3, 1, 10.01, 0.5)] * 2 + [(8, 1, 1, 1, 1.0, 0.0)],
                                     "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_extendedprice double, l_discount double")
    orders = spark.createDataFrame([(7, 5, datetime(1998, 10, 3))], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    got = Counter(tuple(r) for r in fact_sales_all_sources(fact, lineitem, orders).collect())
    assert got == {("marketplace", "o", 1, "p", "s", None, 20180101, Decimal("1.00")): 1,
                   ("supply_chain", "7", 1, None, "3", "5", 19981003, Decimal("5.01")): 2}


def test_words_of_any_script_count_once_a_review(spark):
    # Made-up reviews.
    rows = [("r1", "o1", 1, "Péssimo", "PÉSSIMO!! não3veio 😡"), ("r1", "o1", 1, "Péssimo", "PÉSSIMO!! não3veio 😡"),
            ("r2", "o1", 5, None, "veio"), ("r3", "o2", None, None, "veio"), ("r4", "o2", 2, "5", "😡 123"), ("r5", "o3", 4, "Café", "дом")]
    reviews = spark.createDataFrame(rows, "review_id string, order_id string, score long, comment_title string, comment_message string")
    got = {r.word: (r.reviews, r.low_reviews, r.low_share, round(r.lift, 9)) for r in review_complaint_words(reviews).collect()}
    bad, fine = (1, 1, 1.0, 3.0), (1, 0, 0.0, 0.0)
    assert got == {"péssimo": bad, "não": bad, "veio": (2, 1, 0.5, 1.5), "café": fine, "дом": fine}
    good = review_complaint_words(reviews.filter("score > 2")).collect()
    assert good and all(r.lift is None for r in good)


def test_copies_of_rows_pair_off(spark):
    rows = lambda *texts: spark.createDataFrame([(t, None) for t in texts], "a string, b long")
    assert table_changes(rows("x", "x", "x", "y"), rows("x", "x", "Y", "z")).first() == Row(4, 4, 2, 2, 2)
    assert table_changes(rows("x").filter("false"), rows("x").filter("false")).first() == Row(0, 0, 0, 0, 0)
    both = load_changes({"t": rows("a"), "u": rows("b")}, {"t": rows("a"), "u": rows("c", "b")})
    assert [tuple(r) for r in both.orderBy("table_name").collect()] == [("t", 1, 1, 1, 0, 0), ("u", 1, 2, 1, 0, 1)]
