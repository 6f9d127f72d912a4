"""What people bought and where they lived: address history and products bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.sql import with_models


def dim_customers_history(order_person: DataFrame) -> DataFrame:
    """Every address of a person with the time it was valid.

    An address holds from a person's first order there until the next order with another
    zip prefix; going back to an earlier zip starts a new period. City and state are those
    of the period's last order. The last period has no end and is current.
    """
    orders = Window.partitionBy("customer_unique_id").orderBy("purchased_at", "order_id")
    moved = ~F.col("zip_code_prefix").eqNullSafe(F.lag("zip_code_prefix").over(orders)) | (F.row_number().over(orders) == 1)
    periods = (order_person.select("customer_unique_id", "order_id", "purchased_at", "zip_code_prefix", "city", "state")
               .withColumn("moved", moved.cast("bigint")).withColumn("version", F.sum("moved").over(orders))
               .groupBy("customer_unique_id", "version")
               .agg(F.first("zip_code_prefix").alias("zip_code_prefix"), F.min("purchased_at").alias("valid_from"),
                    F.max(F.struct("purchased_at", "order_id", "city", "state")).alias("last"), F.count("*").alias("orders")))
    later = Window.partitionBy("customer_unique_id").orderBy("version")
    return periods.select(
        "customer_unique_id", "version", "zip_code_prefix", "last.city", "last.state", "valid_from",
        F.lead("valid_from").over(later).alias("valid_to"), F.lead("version").over(later).isNull().alias("is_current"), "orders")


DIM_CUSTOMERS_HISTORY_SQL = with_models(("stg_customers", "stg_orders"), """
WITH placed AS (
  SELECT c.customer_unique_id, c.zip_code_prefix, c.city, c.state, o.purchased_at,
         row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.purchased_at, o.order_id) AS place,
         row_number() OVER (PARTITION BY c.customer_unique_id, c.zip_code_prefix ORDER BY o.purchased_at, o.order_id) AS place_in_zip
  FROM stg_customers c JOIN stg_orders o USING (customer_id)),
periods AS (
  SELECT customer_unique_id, zip_code_prefix, min(place) AS first_place, arg_max({'c': city, 's': state}, place) AS last,
         arg_min(purchased_at, place) AS valid_from, count(*) AS orders
  FROM placed GROUP BY customer_unique_id, zip_code_prefix, place - place_in_zip)
SELECT customer_unique_id, row_number() OVER person AS version, zip_code_prefix, last.c AS city, last.s AS state, valid_from,
       lead(valid_from) OVER person AS valid_to, lead(first_place) OVER person IS NULL AS is_current, orders
FROM periods WINDOW person AS (PARTITION BY customer_unique_id ORDER BY first_place)""")


def also_bought(fact_items: DataFrame, most: int = 1000) -> DataFrame:
    """Pairs of products that the same people bought, and how much more often than by chance.

    ``lift`` is the number of people who bought both, over the number to be expected if
    purchases were independent. All pairs of a person are made, so a person with very many
    products is cut into parts of about ``most`` products, and each two parts are joined by
    themselves: no task has to pair all of a large buyer's products.
    """
    bought = fact_items.filter("customer_unique_id IS NOT NULL AND product_id IS NOT NULL") \
        .select(F.col("customer_unique_id").alias("person"), "product_id").distinct()
    sizes = bought.groupBy("person").agg(F.ceil(F.count("*") / most).alias("parts"), F.count("*").alias("products"))
    cut = bought.join(sizes.filter("products > 1").drop("products"), "person") \
        .withColumn("part", F.pmod(F.xxhash64("product_id"), F.col("parts")))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    first = cut.select("person", F.col("part").alias("part_a"), every.alias("part_b"), F.col("product_id").alias("product_a"))
    second = cut.select("person", every.alias("part_a"), F.col("part").alias("part_b"), F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["person", "part_a", "part_b"]).filter("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("people"))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("people"))
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("people").alias(f"people_{side}")), f"product_{side}")
    everyone = sizes.agg(F.count("*").alias("n"))
    return pairs.crossJoin(F.broadcast(everyone)).select(
        "product_a", "product_b", "people", "people_a", "people_b",
        (F.col("people") * F.col("n") / (F.col("people_a") * F.col("people_b"))).alias("lift"))


ALSO_BOUGHT_SQL = with_models(("fact_order_items",), """
WITH bought AS (SELECT DISTINCT customer_unique_id AS person, product_id FROM fact_order_items),
buyers AS (SELECT product_id, count(*) AS people FROM bought GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS people, any_value(x.people) AS people_a,
       any_value(y.people) AS people_b,
       count(*) * (SELECT count(DISTINCT person) FROM bought) / (any_value(x.people) * any_value(y.people)) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.product_id < b.product_id
JOIN buyers x ON x.product_id = a.product_id JOIN buyers y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id""")
