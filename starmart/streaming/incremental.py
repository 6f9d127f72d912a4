"""Incremental upkeep of the item fact and the person dimension.

Instead of rebuilding from the full tables, each new delivery of orders,
order lines and buyer rows is merged into the warehouse:

* **State.** Every delivery's raw rows are stored append-only under
  ``state/<table>``, partitioned by delivery sequence number. Re-writing a
  delivery replaces exactly its own partition, so it is idempotent. The current
  version of a key is its row from the latest delivery (a ``max(struct)``
  aggregation, combined map-side).
* **Ids.** State, fact and dimension hold packed ids (``functions.id_pack``), as
  ids are most of what a merge shuffles and writes. Readers get them as text.
* **Affected keys.** A delivery touches the orders it carries, the orders of
  its lines, and the orders whose buyer row it carries; and the people of
  those orders, in any version of an order or buyer row. Semi-joins on the keys
  pick their rows; the first delivery touches everything and needs none.
* **Item fact.** Stored partitioned by purchase month. The touched orders are
  rebuilt with the batch model functions, and only the months that any version of
  them is in are rewritten (dynamic partition overwrite).
* **Person dimension.** Stored partitioned by a bucket of the person id. The
  touched people are recomputed from all their current (buyer, order) pairs, so the
  latest purchase wins even when an older order arrives late.
* **Ledger.** ``ledger`` records each merged delivery; merging a recorded
  delivery again is a no-op.
* **Restart.** What stays of the partitions that a merge is about to replace is
  stored under ``pending`` before they change; the rest comes from the state.
  A merge stopped at any point is run again with the same delivery and goes on from
  there. Another delivery has to wait until then.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import date_key
from starmart.operators.transforms import latest_per_key, pack_ids, unpack_ids
from starmart.plans import staging
from starmart.plans.warehouse import dim_customers, fact_order_items, order_person
from starmart.schemas import RAW_SCHEMAS
from starmart.session import work_dir
from starmart.sources.sinks import read_table, table_overwrite, versions, write_partitions

KEYS = {"raw_orders": ["order_id"], "raw_order_items": ["order_id", "order_item_id"],
        "raw_customers": ["customer_id"]}
FACT_COLUMNS = ("order_id", "item_sequence_number", "order_status", "is_late_delivery",
                "product_id", "seller_id", "customer_unique_id", "order_date_key",
                "purchased_at", "approved_at", "delivered_to_carrier_date",
                "delivered_to_customer_date", "estimated_delivery_date", "shipping_limit_date",
                "price", "freight_value", "total_amount")
FACT_IDS = ("order_id", "product_id", "seller_id", "customer_unique_id")
DIM_COLUMNS = ("customer_unique_id", "city", "state", "zip_code_prefix", "lat", "lng")


def _bucket(c: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")


def _month(key: F.Column) -> F.Column:
    """The month of a date key, as in 201803."""
    return F.floor(key / 100)


def _with_markers(rows: DataFrame, partition: str, values: list) -> DataFrame:
    """``rows`` and for each partition value an otherwise NULL row.

    Only partitions that get rows are replaced, so one whose last row left would
    keep its old content without the marker. Readers leave markers out.
    """
    kind = rows.schema[partition].dataType.simpleString()
    markers = rows.sparkSession.createDataFrame([(int(v),) for v in values if v is not None], f"{partition} long")
    return rows.unionByName(markers.select(F.col(partition).cast(kind)), allowMissingColumns=True)


@dataclass
class IncrementalWarehouse:
    """An item fact and person dimension kept current by merging deliveries."""

    spark: SparkSession
    target: str
    geolocation: DataFrame
    buckets: int = 16

    # --- paths ---------------------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.target.rstrip('/')}/{name}"

    def _exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self._path(name)).schema
            return True
        except AnalysisException as exc:
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return False

    # --- ledger --------------------------------------------------------------
    def merged_deliveries(self) -> DataFrame:
        """(delivery_id, seq, orders, lines, buyers) of every merged delivery."""
        if not self._exists("ledger"):
            return self.spark.createDataFrame(
                [], "delivery_id string, seq bigint, orders bigint, lines bigint, buyers bigint")
        return self.spark.read.parquet(self._path("ledger"))

    # --- state ---------------------------------------------------------------
    def _state(self, table: str) -> DataFrame:
        """All stored rows of ``table`` with packed ids and the number of their delivery."""
        if not self._exists(f"state/{table}"):
            return pack_ids(self.spark.createDataFrame([], RAW_SCHEMAS[table])).withColumn("seq", F.lit(0).cast("bigint"))
        return self.spark.read.parquet(self._path(f"state/{table}")).withColumn("seq", F.col("seq").cast("bigint"))

    def _store(self, table: str, rows: DataFrame, seq: int) -> None:
        stored = pack_ids(rows.select(*RAW_SCHEMAS[table].fieldNames())).withColumn("seq", F.lit(seq).cast("bigint"))
        write_partitions(stored, self._path(f"state/{table}"), ["seq"], [])

    def _current(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Latest stored row of each key, of those in ``keys`` (a one-column DataFrame) if given."""
        by, rows = KEYS[table], self._state(table)
        rows = rows.repartition(by[0]) if keys is None else rows.join(keys, by[0], "left_semi")
        cols = RAW_SCHEMAS[table].fieldNames()
        return latest_per_key(rows, by, ["seq"], [c for c in cols if c not in by]).select(*cols)

    # --- merge ---------------------------------------------------------------
    def merge(self, delivery_id: str, raw: Mapping[str, DataFrame]) -> bool:
        """Merge one delivery (raw_orders, raw_order_items, raw_customers).

        Returns False when the delivery was merged before (nothing changes).
        Fails when the merge of another delivery was begun and not finished.
        """
        ledger, begun = self.merged_deliveries(), self._unfinished()
        if not ledger.filter(F.col("delivery_id") == delivery_id).isEmpty():
            return False
        if begun not in (None, delivery_id) and ledger.filter(F.col("delivery_id") == begun).isEmpty():
            raise ValueError(f"the merge of delivery {begun} was stopped midway; merge it again first")
        seq = int(ledger.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]) + 1
        self._pending("begun", delivery_id, lambda: self.spark.createDataFrame([], "begun string"))
        for table in KEYS:
            self._store(table, raw[table], seq)

        with ExitStack() as after:
            def kept(rows: DataFrame) -> DataFrame:
                after.callback(rows.persist().unpersist)
                return rows

            touched = kept(self._touched(seq))
            people, buyers, orders = self._people_of(touched, kept) if seq > 1 else (None, None, None)
            o_p = kept(order_person(staging.stg_orders(self._current("raw_orders", orders)),
                                    staging.stg_customers(self._current("raw_customers", buyers))))
            lines = self._current("raw_order_items", touched.select("order_id") if seq > 1 else None)
            self._replace_months(delivery_id, touched, fact_order_items(staging.stg_order_items(lines), o_p))
            self._replace_people(delivery_id, people, o_p)

        counts = [self._state(table).filter(F.col("seq") == seq).count() for table in ("raw_orders", "raw_order_items", "raw_customers")]
        (self.spark.createDataFrame([(delivery_id, seq, *counts)],
                                    "delivery_id string, seq bigint, orders bigint, lines bigint, "
                                    "buyers bigint")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("seq").parquet(self._path("ledger")))
        return True

    def _touched(self, seq: int) -> DataFrame:
        """Every version (order_id, customer_id, order_month) of the orders carried, of carried lines, or buying through a carried buyer row."""
        orders = self._state("raw_orders")
        versions = orders.select("order_id", "customer_id", _month(date_key("order_purchase_timestamp")).alias("order_month"))
        if seq == 1:
            return versions
        new = F.col("seq") == seq
        ids = (orders.filter(new).select("order_id").unionByName(self._state("raw_order_items").filter(new).select("order_id"))
               .unionByName(orders.filter(~new).join(self._state("raw_customers").filter(new), "customer_id", "left_semi").select("order_id")))
        return versions.join(ids.distinct(), "order_id", "left_semi")

    def _pending(self, name: str, delivery_id: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The rows that ``make`` gives, stored; if this delivery's merge was stopped after that, as they were stored then."""
        path = self._path(f"pending/{name}")
        if not versions(self.spark, path) or read_table(self.spark, path).filter(F.col("_delivery") == delivery_id).isEmpty():
            rows = make().withColumn("_delivery", F.lit(None).cast("string"))
            mark = self.spark.createDataFrame([(delivery_id,)], "_delivery string")
            table_overwrite(rows.unionByName(mark, allowMissingColumns=True), path)
        return read_table(self.spark, path).filter("_delivery IS NULL").drop("_delivery")

    def _unfinished(self) -> str | None:
        """The last delivery whose merge was begun."""
        path = self._path("pending/begun")
        return read_table(self.spark, path).filter("_delivery IS NOT NULL").first()["_delivery"] if versions(self.spark, path) else None

    # --- item fact -----------------------------------------------------------
    def _replace_months(self, delivery_id: str, touched: DataFrame, new_rows: DataFrame) -> None:
        """Replace the lines of the touched orders by ``new_rows``, in each month that any version of these orders is in."""
        months = [r[0] for r in touched.select("order_month").distinct().collect()]
        content = new_rows.select(*FACT_COLUMNS, _month(F.col("order_date_key")).alias("order_month"))

        def others() -> DataFrame:
            if not self._exists("fact"):
                return content.limit(0)
            return (self.spark.read.parquet(self._path("fact"))
                    .filter(F.col("order_month").isin([m for m in months if m is not None]))
                    .join(touched, "order_id", "left_anti")
                    .select(*FACT_COLUMNS, F.col("order_month").cast("bigint").alias("order_month")))

        content = content.unionByName(self._pending("fact", delivery_id, others))
        write_partitions(_with_markers(content, "order_month", months), self._path("fact"),
                         ["order_month"], ["order_id", "item_sequence_number"])

    def fact(self) -> DataFrame:
        """The current item fact (same columns as the batch item fact)."""
        return unpack_ids(self.spark.read.parquet(self._path("fact")).filter("order_id IS NOT NULL")
                          .select(*FACT_COLUMNS), FACT_IDS)

    # --- person dimension ------------------------------------------------------
    def _people_of(self, touched: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The people of the touched orders, and the keys of all their buyer rows and orders.

        The keys may also be of other people, whose buyer rows were theirs before.
        """
        buyers = self._state("raw_customers").select("customer_id", "customer_unique_id")
        touching = kept(buyers.join(touched, "customer_id", "left_semi"))
        people = kept(touching.select("customer_unique_id").distinct())
        nobody = touching.filter(F.col("customer_unique_id").isNull())
        own = kept(buyers.join(people, "customer_unique_id", "left_semi").unionByName(nobody).select("customer_id").distinct())
        orders = self._state("raw_orders").select("order_id", "customer_id").join(own, "customer_id", "left_semi")
        return people, own, orders.select("order_id")

    def _replace_people(self, delivery_id: str, people: DataFrame | None, pairs: DataFrame) -> None:
        """Recompute ``people`` (all, if None), whose current (buyer, order) pairs are in ``pairs``, and replace the buckets that hold them."""
        bucket = _bucket("customer_unique_id", self.buckets)
        rows = dim_customers(pairs.filter(F.col("customer_unique_id").isNotNull()), staging.stg_geolocation(self.geolocation)) \
            .withColumn("bucket", bucket)
        buckets = list(range(self.buckets))
        if people is not None:
            people = people.filter(F.col("customer_unique_id").isNotNull())
            rows = rows.join(people, "customer_unique_id", "left_semi")
            buckets = [r[0] for r in people.select(bucket).distinct().collect()]

        def others() -> DataFrame:
            if people is None or not self._exists("dim_customers"):
                return rows.limit(0)
            return (self.spark.read.parquet(self._path("dim_customers"))
                    .filter(F.col("bucket").isin(buckets))
                    .join(people, "customer_unique_id", "left_anti").select(*DIM_COLUMNS, "bucket"))

        rows = rows.unionByName(self._pending("people", delivery_id, others))
        write_partitions(_with_markers(rows, "bucket", buckets), self._path("dim_customers"), ["bucket"], ["customer_unique_id"])

    def dim_customers(self) -> DataFrame:
        """The current person dimension (same columns as the batch dimension)."""
        return unpack_ids(self.spark.read.parquet(self._path("dim_customers"))
                          .filter("customer_unique_id IS NOT NULL").select(*DIM_COLUMNS), ["customer_unique_id"])


def incremental_warehouse(spark: SparkSession, target: str, geolocation: DataFrame,
                          buckets: int = 16) -> IncrementalWarehouse:
    """Open (or start) an incremental warehouse at ``target``."""
    work_dir(spark)
    return IncrementalWarehouse(spark, target, geolocation, buckets)
