"""Warehouse models: dimensions, facts and the flat reporting model.

``Models`` builds every model lazily from the raw tables and shares common
sub-plans: the order-to-person resolution (orders joined to buyer rows) is
defined once and feeds the person dimension and all three facts.

Join layout for scale:

* order-to-person is one shuffle join of orders and buyer rows on
  ``customer_id``; facts then join their child rows to it on ``order_id``, so
  the largest table (order lines) is shuffled once, never twice.
* the zip point table and the calendar are bounded by their code space and
  date range and are always broadcast.
* product, seller and person joins of the reporting model are left to
  adaptive execution (broadcast when measured small at runtime, else a
  sort-merge join); keys carrying a large share of the lines (one seller may
  hold a tenth or more) are found first by a one-column count and salted
  across all shuffle partitions, replicating only their dimension rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import date_key, date_names, date_parts, date_week_sunday
from starmart.functions.text import str_display_label
from starmart.operators.transforms import (date_spine, hot_keys, hot_keys_of, id_columns, join_enrich_geo, join_packed,
                                           latest_per_key, pack_ids, salted_join, unpack_ids)
from starmart.plans import staging
from starmart.plans.sql import model_sql
from starmart.schemas import CALENDAR_END, CALENDAR_START, MODELS

DIM_CUSTOMERS_SQL = model_sql("dim_customers")
DIM_DATE_SQL = model_sql("dim_date")
DIM_PRODUCTS_SQL = model_sql("dim_products")
DIM_SELLERS_SQL = model_sql("dim_sellers")
FACT_ORDER_ITEMS_SQL = model_sql("fact_order_items")
FACT_ORDER_PAYMENTS_SQL = model_sql("fact_order_payments")
FACT_REVIEWS_SQL = model_sql("fact_reviews")
RPT_ORDER_ITEMS_SUMMARY_SQL = model_sql("rpt_order_items_summary")


def order_person(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Orders matched to their buyer row (inner), with the person id and address."""
    buyers = stg_customers.select("customer_id", "customer_unique_id", "city", "state",
                                  "zip_code_prefix")
    return join_packed(stg_orders, buyers, "customer_id")


def dim_customers(order_person_df: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """One row per person with the address of their latest order, any status.

    A NULL purchase time loses to any time; ties on the time go to the greater
    order id. People with no matched order are absent.
    """
    latest = latest_per_key(pack_ids(order_person_df), ["customer_unique_id"],
                            order_by=["purchased_at", "order_id", "customer_id"],
                            values=["city", "state", "zip_code_prefix"])
    rows = join_enrich_geo(latest, stg_geolocation).select(
        "customer_unique_id", "city", "state", "zip_code_prefix", "lat", "lng")
    return unpack_ids(rows, id_columns(order_person_df))


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar: one row per day with key, parts, names, Sunday week and weekend flag."""
    days = date_spine(spark, start, end, "full_date")
    d = F.col("full_date")
    parts = date_parts(d)
    names = date_names(d)
    return days.select(
        date_key(d).alias("date_key"), d,
        parts["year"].alias("year"), parts["quarter"].alias("quarter"),
        parts["month"].alias("month"), names["month_name"].alias("month_name"),
        parts["day_of_month"].alias("day_of_month"), parts["day_of_week"].alias("day_of_week"),
        names["day_name"].alias("day_name"), date_week_sunday(d).alias("week_of_year"),
        parts["is_weekend"].alias("is_weekend"))


def dim_products(stg_products: DataFrame) -> DataFrame:
    """The product dimension: the cleaned products, unchanged."""
    return stg_products.select(*stg_products.columns)


def dim_sellers(stg_sellers: DataFrame, stg_geolocation: DataFrame) -> DataFrame:
    """Every seller with its zip's coordinates where known."""
    return join_enrich_geo(stg_sellers, stg_geolocation).select(
        "seller_id", "city", "state", "zip_code_prefix", "lat", "lng")


def fact_order_items(stg_order_items: DataFrame, order_person_df: DataFrame) -> DataFrame:
    """One row per order line with order status and dates, person, date key and money."""
    orders = order_person_df.select(
        "order_id", "order_status", "is_late_delivery", "customer_unique_id",
        date_key("purchased_at").alias("order_date_key"), "purchased_at", "approved_at",
        "delivered_to_carrier_date", "delivered_to_customer_date", "estimated_delivery_date")
    return join_packed(stg_order_items, orders, "order_id").select(
        "order_id", "item_sequence_number", "order_status", "is_late_delivery",
        "product_id", "seller_id", "customer_unique_id", "order_date_key", "purchased_at",
        "approved_at", "delivered_to_carrier_date", "delivered_to_customer_date",
        "estimated_delivery_date", "shipping_limit_date", "price", "freight_value",
        "total_amount")


def fact_order_payments(stg_order_payments: DataFrame, order_person_df: DataFrame) -> DataFrame:
    """One row per payment, keyed by the order's purchase date; never joined to lines."""
    orders = order_person_df.select("order_id", "customer_unique_id",
                                    date_key("purchased_at").alias("order_date_key"))
    return join_packed(stg_order_payments, orders, "order_id").select(
        "order_id", "payment_sequence_number", "payment_type", "customer_unique_id",
        "order_date_key", "payment_installments", "payment_value")


def fact_reviews(stg_order_reviews: DataFrame, order_person_df: DataFrame) -> DataFrame:
    """One row per cleaned review row, keyed by the review's own creation date."""
    orders = order_person_df.select("order_id", "customer_unique_id")
    return join_packed(stg_order_reviews, orders, "order_id").select(
        "review_id", "order_id", "customer_unique_id",
        date_key("created_date").alias("review_date_key"), "score", "comment_title",
        "comment_message", "created_date", "answered_at", "response_time_days")


LINE = ("order_id", "item_sequence_number")


def _salts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _described_lines(fact_items: DataFrame, calendar: DataFrame, products: DataFrame, sellers: DataFrame,
                     hot_products: list | None, hot_sellers: list | None) -> DataFrame:
    """The item fact joined (inner) to the calendar, products and sellers."""
    cal = F.broadcast(calendar.select(
        F.col("date_key").alias("order_date_key"), F.col("year").alias("order_year"),
        F.col("quarter").alias("order_quarter"), F.col("month").alias("order_month"),
        F.col("month_name").alias("order_month_name"), F.col("day_name").alias("order_day_name"),
        F.col("is_weekend").alias("order_is_weekend")))
    prod = products.select(
        "product_id", str_display_label("category_name").alias("product_category"),
        "weight_g", "length_cm", "height_cm", "width_cm")
    place = [c for c in ("city", "state", "zip_code_prefix", "lat", "lng") if c in sellers.columns]
    sell = sellers.select("seller_id", *[F.col(c).alias(f"seller_{c}") for c in place])
    salts = _salts(fact_items)
    dated = fact_items.join(cal, "order_date_key", "inner")
    with_products = salted_join(dated, prod, "product_id", hot_products or [], salts,
                                salt_by=LINE)
    return salted_join(with_products, sell, "seller_id", hot_sellers or [], salts, salt_by=LINE)


def sales_lines(fact_items: DataFrame, calendar: DataFrame, products: DataFrame, sellers: DataFrame,
                hot_products: list | None = None, hot_sellers: list | None = None) -> DataFrame:
    """The reporting model without the person's address, for reports that don't need it. Cleaned sellers do, too.

    A person in the item fact has an order, and so a row in the person dimension: joining
    that would drop the same lines as leaving out those without a person.
    """
    known = fact_items.filter(F.col("customer_unique_id").isNotNull())
    return _described_lines(known, calendar, products, sellers, hot_products, hot_sellers)


def rpt_order_items_summary(fact_items: DataFrame, calendar: DataFrame, customers: DataFrame,
                            products: DataFrame, sellers: DataFrame,
                            hot_products: list | None = None,
                            hot_sellers: list | None = None,
                            hot_people: list | None = None) -> DataFrame:
    """Flat item-grain view: the item fact joined (inner) to all four dimensions.

    Lines missing from any dimension drop, including purchases outside the
    calendar. The calendar is broadcast (its size is fixed by its range).
    Products, sellers and people listed as hot (carrying a large share of
    the lines) are salted across all shuffle partitions, so their rows never
    pile into one task.
    """
    cust = customers.select(
        "customer_unique_id", F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("customer_lat"), F.col("lng").alias("customer_lng"))
    lines = _described_lines(fact_items, calendar, products, sellers, hot_products, hot_sellers)
    joined = salted_join(lines, cust, "customer_unique_id", hot_people or [], _salts(fact_items), salt_by=LINE)
    return joined.select(
        "order_id", "item_sequence_number", "order_status", "is_late_delivery",
        "purchased_at", "approved_at", "delivered_to_carrier_date",
        "delivered_to_customer_date", "estimated_delivery_date", "shipping_limit_date",
        "order_year", "order_quarter", "order_month", "order_month_name", "order_day_name",
        "order_is_weekend", "customer_unique_id", "customer_city", "customer_state",
        "customer_zip_code_prefix", "customer_lat", "customer_lng", "product_id",
        "product_category", "weight_g", "length_cm", "height_cm", "width_cm", "seller_id",
        "seller_city", "seller_state", "seller_zip_code_prefix", "seller_lat", "seller_lng",
        "price", "freight_value", "total_amount")


class Models:
    """All sixteen models of one delivery, built lazily from its raw tables.

    ``tables`` may override any model with an already materialised copy
    (for example the written warehouse tables), in which case downstream
    models read that copy instead of recomputing it. Products and sellers
    carrying at least ``hot_share`` of the order lines (and people, once the
    item fact is stored) are salted in the reporting joins; a small counting
    job finds them. ``hot_share=None`` leaves those joins to adaptive
    execution alone.
    """

    def __init__(self, spark: SparkSession, raw: Mapping[str, DataFrame],
                 calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
                 tables: Mapping[str, DataFrame] | None = None,
                 hot_share: float | None = 0.01):
        self.spark = spark
        self.raw = raw
        self.calendar = calendar
        self._given = dict(tables or {})
        self.hot_share = hot_share

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if name not in MODELS and name != "order_person":
            raise KeyError(name)
        return getattr(self, name)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Models":
        return Models(self.spark, self.raw, self.calendar, {**self._given, **tables},
                      self.hot_share)

    @cached_property
    def _hot_line_keys(self) -> dict[str, list]:
        if not self.hot_share:
            return {"product_id": [], "seller_id": []}
        return hot_keys_of(self._get("stg_order_items"), ["product_id", "seller_id"],
                           self.hot_share)

    def _hot(self, key: str, model: str = "stg_order_items") -> list:
        """Keys of ``model`` above ``hot_share`` of its rows (none when splitting is off).

        Counting reads one column of the order lines; for a derived model
        (the item fact) it is only done once the model is stored, so finding
        hot keys never recomputes joins.
        """
        if not self.hot_share:
            return []
        if model == "stg_order_items" and key in self._hot_line_keys:
            return self._hot_line_keys[key]
        if model not in self._given:
            return []
        return hot_keys(self._get(model), key, self.hot_share)

    def _get(self, name: str) -> DataFrame:
        return self[name]

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["raw_customers"])

    @cached_property
    def stg_geolocation(self) -> DataFrame:
        return staging.stg_geolocation(self.raw["raw_geolocation"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["raw_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["raw_order_items"])

    @cached_property
    def stg_order_payments(self) -> DataFrame:
        return staging.stg_order_payments(self.raw["raw_order_payments"])

    @cached_property
    def stg_order_reviews(self) -> DataFrame:
        return staging.stg_order_reviews(self.raw["raw_order_reviews"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["raw_products"], self.raw["raw_category_translation"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["raw_sellers"])

    @cached_property
    def order_person(self) -> DataFrame:
        return order_person(self._get("stg_orders"), self._get("stg_customers"))

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dim_customers(self._get("order_person"), self._get("stg_geolocation"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dim_products(self._get("stg_products"))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dim_sellers(self._get("stg_sellers"), self._get("stg_geolocation"))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return fact_order_items(self._get("stg_order_items"), self._get("order_person"))

    @cached_property
    def fact_order_payments(self) -> DataFrame:
        return fact_order_payments(self._get("stg_order_payments"), self._get("order_person"))

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return fact_reviews(self._get("stg_order_reviews"), self._get("order_person"))

    @cached_property
    def sales_lines(self) -> DataFrame:
        return sales_lines(
            self._get("fact_order_items"), self._get("dim_date"), self._get("dim_products"),
            self._get("dim_sellers" if "dim_sellers" in self._given else "stg_sellers"),
            self._hot("product_id"), self._hot("seller_id"))

    @cached_property
    def rpt_order_items_summary(self) -> DataFrame:
        return rpt_order_items_summary(
            self._get("fact_order_items"), self._get("dim_date"), self._get("dim_customers"),
            self._get("dim_products"), self._get("dim_sellers"),
            self._hot("product_id"), self._hot("seller_id"),
            self._hot("customer_unique_id", "fact_order_items"))
