"""Backlog, demand, sales cube, city names and linked columns on small hand-worked rows."""

from datetime import date, datetime
from decimal import Decimal

from starmart import jobs
from starmart.operators.transforms import date_spine
from starmart.plans.matching import city_spellings, column_links
from starmart.plans.orders import open_orders_daily
from starmart.plans.planning import demand_forecast, sales_cube
from tests.conftest import data_dir


def test_orders_are_open_from_purchase_to_delivery(spark):
    day = lambda d: date(2018, 1, d)
    at = lambda d: datetime(2018, 1, d, 23, 59)
    rows = [("SHIPPED", datetime(2017, 12, 30), None, day(2)),  # opened before the calendar, overdue from the 3rd
            ("DELIVERED", at(2), day(4), day(2)),  # overdue on the 3rd only
            ("DELIVERED", at(3), day(3), day(1)),  # never open
            ("DELIVERED", at(4), day(5), None), ("CREATED", at(5), None, day(1)),  # due before it was bought
            ("CANCELED", at(1), None, day(1)), ("UNAVAILABLE", at(1), None, day(1)), ("DELIVERED", at(1), None, day(1)),
            ("DELIVERED", at(3), day(2), day(1))]
    orders = spark.createDataFrame(rows, "order_status string, purchased_at timestamp_ntz, delivered_to_customer_date date, estimated_delivery_date date")
    calendar = date_spine(spark, "2018-01-01", "2018-01-06")
    got = sorted(tuple(r) for r in open_orders_daily(orders, calendar).collect())
    assert got == [(day(1), 0, 0, 1, 0), (day(2), 1, 0, 2, 0), (day(3), 1, 1, 2, 2), (day(4), 1, 1, 2, 1), (day(5), 1, 1, 2, 2), (day(6), 0, 0, 2, 2)]
    assert {tuple(r)[1:] for r in open_orders_daily(orders.limit(0), calendar).collect()} == {(0, 0, 0, 0)}


def test_later_sales_change_no_forecast(spark):
    lines = [("a", datetime(2018, 8, 4))] * 6 + [("b", datetime(2018, 7, 1))] * 2 + [("z", datetime(2018, 7, 1))] * 8 + [("old", datetime(2017, 1, 1))]
    later = [("a", datetime(2018, 8, 5))] * 9 + [("new", datetime(2018, 8, 12))]
    products = spark.createDataFrame([("a", "toys"), ("b", "art"), ("old", "maps"), ("new", "tea")], "product_id string, category_name string")
    table = lambda rows: spark.createDataFrame(rows, "product_id string, purchased_at timestamp_ntz")
    read = lambda rows: {(r.category_name, r.week_start): (r["items"], r.forecast) for r in demand_forecast(table(rows), products).collect()}
    before, after = read(lines), read(lines + later)
    assert len(before) == 4 * 8 and {k: f for k, (_, f) in before.items()} == {k: f for k, (_, f) in after.items()}
    first = date(2018, 8, 5)
    assert (after["toys", first], after["art", first], after["unknown", first], after["maps", first]) == ((9, 0.75), (0, 0.25), (0, 1.0), (0, 0.0))


def test_forecast_is_closer_than_recent_means(spark):
    m = jobs.models(spark, data_dir("sf0.01"))
    sold = m.fact_order_items.join(m.dim_products, "product_id").filter("purchased_at >= '2018-06-10' AND purchased_at < '2018-08-05'")
    means = {r.category_name: r["count"] / 8 for r in sold.groupBy("category_name").count().collect()}
    rows = demand_forecast(m.fact_order_items, m.dim_products).collect()
    error = sum((r.forecast - r["items"]) ** 2 for r in rows)
    assert error < sum((means.get(r.category_name, 0) - r["items"]) ** 2 for r in rows)


def test_orders_and_people_count_once_on_every_level(spark):
    jan, feb, one = datetime(2018, 1, 31), datetime(2018, 2, 1), Decimal("1.00")
    rows = [("o1", "p", jan, "Toys", "SP", "RJ", one, one), ("o1", "p", jan, "Art", "SP", "RJ", None, one),
            ("o1", "p", jan, None, "SP", None, None, one), ("o2", "p", feb, "Toys", "SP", "RJ", one, one), ("o3", "q", feb, "Toys", None, "RJ", one, one)]
    lines = spark.createDataFrame(rows, "order_id string, customer_unique_id string, purchased_at timestamp_ntz, product_category string, "
                                        "customer_state string, seller_state string, price decimal(18,2), total_amount decimal(18,2)")
    cube = sales_cube(lines)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in cube.collect()}
    assert got["", None, None, None, None] == (5, 3, 2, 3 * one, 5 * one)
    assert got["product_category", None, "Toys", None, None] == (3, 3, 2, 3 * one, 3 * one)
    assert got["product_category", None, None, None, None] == (1, 1, 1, None, one)
    assert got["customer_state", None, None, "SP", None] == (4, 2, 1, 2 * one, 4 * one)
    assert got["order_month,seller_state", date(2018, 1, 1), None, None, "RJ"] == (2, 1, 1, one, 2 * one)
    assert len({key[0] for key in got}) == 16 and {sum(v[0] for k, v in got.items() if k[0] == level) for level in {k[0] for k in got}} == {5}
    assert sales_cube(lines.limit(0)).isEmpty()


def test_accents_and_spaces_do_not_split_a_city(spark):
    buyers = [("SP", "SÃO PAULO")] * 2 + [("SP", "SÃO  PAULO"), ("SP", "SAO PAULO"), ("RJ", "SAO PAULO"), (None, "X"), ("SP", ""), ("SP", None), ("SP", "SAO-PAULO")]
    sellers = [("SP", "SAO PAULO"), (None, "X́")]
    table = lambda rows: spark.createDataFrame(rows, "state string, city string")
    got = {tuple(r) for r in city_spellings(table(buyers), table(sellers)).collect()}
    assert got == {("SP", "SÃO PAULO", "SÃO PAULO", 2, 0), ("SP", "SÃO  PAULO", "SÃO PAULO", 1, 0), ("SP", "SAO PAULO", "SÃO PAULO", 1, 1),
                   ("RJ", "SAO PAULO", "SAO PAULO", 1, 0), ("SP", "SAO-PAULO", "SAO-PAULO", 1, 0), (None, "X", "X́", 1, 0), (None, "X́", "X́", 0, 1)}


def test_columns_link_by_shared_values_of_one_kind(spark):
    tables = {"a": spark.createDataFrame([(1, "1", 1.0), (2, "x", 1.0), (2, None, 1.0)], "id int, name string, size double"),
              "b": spark.createDataFrame([(2, "y"), (3, "X"), (None, "1"), (None, "1")], "a_id long, `odd.name` string"),
              "c": spark.createDataFrame([(1.0,)], "size double")}
    got = {tuple(r) for r in column_links(tables).collect()}
    assert got == {("a", "id", "b", "a_id", 2, 1, 0.5, True), ("b", "a_id", "a", "id", 2, 1, 0.5, False),
                   ("a", "name", "b", "odd.name", 2, 1, 0.5, False), ("b", "odd.name", "a", "name", 3, 1, 1 / 3, True)}
