"""Streaming and incremental jobs on small inputs built by the tests (ids made up)."""

import os
import shutil
import uuid

import pytest

from starmart.schemas import RAW_SCHEMAS
from starmart.sources.sinks import read_table, write_partitions
from starmart.streaming import incremental
from starmart.streaming.incremental import incremental_warehouse
from starmart.streaming.orders import read_staged_orders, start_orders_staging
from starmart.streaming.revenue import read_daily_revenue, start_daily_revenue
from tests.fixtures import buyer, line, order, ts


def drop(spark, rows, table, folder, name, tmp_dir):
    staging = os.path.join(tmp_dir, f"stage-{uuid.uuid4().hex}")
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(staging, part), os.path.join(folder, f".{name}"))
    os.replace(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def test_orders_stream_is_exactly_once_across_restarts(spark, tmp_dir):
    src, sink, ckpt = (os.path.join(tmp_dir, x) for x in ("src", "sink", "ckpt"))
    drop(spark, [order("o1", "c1", ts(2018, 1, 1))], "raw_orders", src, "a.parquet", tmp_dir)
    start_orders_staging(spark, src, sink, ckpt).awaitTermination()
    drop(spark, [order("o2", "c1", ts(2017, 1, 1), " SHIPPED")], "raw_orders", src, "b.parquet",
         tmp_dir)
    drop(spark, [order("o1", "c1", ts(2018, 1, 1))], "raw_orders", src, "a.parquet", tmp_dir)
    start_orders_staging(spark, src, sink, ckpt).awaitTermination()
    start_orders_staging(spark, src, sink, ckpt).awaitTermination()
    rows = sorted((r.order_id, r.order_status) for r in read_staged_orders(spark, sink).collect())
    assert rows == [("o1", "DELIVERED"), ("o2", "SHIPPED")]


def test_revenue_counts_lines_arriving_before_and_after_orders(spark, tmp_dir):
    items, orders = os.path.join(tmp_dir, "items"), os.path.join(tmp_dir, "orders")
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    os.makedirs(items)
    os.makedirs(orders)

    def run():
        start_daily_revenue(spark, items, orders, sink, ckpt, state_partitions=2) \
            .awaitTermination()

    drop(spark, [line("o1", 1, price=10.0, freight=1.0)], "raw_order_items", items, "1.parquet",
         tmp_dir)
    run()
    drop(spark, [order("o1", "c1", ts(2018, 1, 1, 10))], "raw_orders", orders, "1.parquet", tmp_dir)
    run()
    drop(spark, [line("o1", 2, price=5.0, freight=0.5)], "raw_order_items", items, "2.parquet",
         tmp_dir)
    run()
    rows = [tuple(r) for r in read_daily_revenue(spark, sink).collect()]
    assert len(rows) == 1
    day, n_orders, n_items, total = rows[0]
    assert (str(day), n_orders, n_items, float(total)) == ("2018-01-01", 1, 2, 16.5)


def test_revenue_keeps_arrivals_in_tables_and_counts_each_order_once(spark, tmp_dir):
    items, orders, sink, ckpt = (os.path.join(tmp_dir, x) for x in ("items", "orders", "sink", "ckpt"))
    os.makedirs(orders)
    drop(spark, [line("o1", 1), line("o2", 1), line("o3", 1)], "raw_order_items", items, "1.parquet", tmp_dir)
    start_daily_revenue(spark, items, orders, sink, ckpt).awaitTermination()
    drop(spark, [order("o1", "c1", ts(2018, 1, 1)), order("o2", "c2", ts(2018, 1, 1))], "raw_orders", orders, "1.parquet", tmp_dir)
    start_daily_revenue(spark, items, orders, sink, ckpt).awaitTermination()
    drop(spark, [line("o1", 2), line("o2", 2, price=None)], "raw_order_items", items, "2.parquet", tmp_dir)
    drop(spark, [order("o3", "c3", ts(2018, 1, 2))], "raw_orders", orders, "2.parquet", tmp_dir)
    query = start_daily_revenue(spark, items, orders, sink, ckpt)
    query.awaitTermination()
    assert sorted((str(r.purchase_date), r.orders, r.items, float(r.total_sum)) for r in read_daily_revenue(spark, sink).collect()) == [
        ("2018-01-01", 2, 4, 33.0), ("2018-01-02", 1, 1, 11.0)]
    assert not query.lastProgress["stateOperators"]  # a restart has no rows to load back into memory


def test_incremental_upsert_updates_in_place_and_is_idempotent(spark, tmp_dir):
    geo = spark.createDataFrame([(1001, -23.5, -46.6, "x", "sp")], RAW_SCHEMAS["raw_geolocation"])
    wh = incremental_warehouse(spark, os.path.join(tmp_dir, "wh"), geo, buckets=4)

    def delivery(orders, lines, buyers):
        return {"raw_orders": spark.createDataFrame(orders, RAW_SCHEMAS["raw_orders"]),
                "raw_order_items": spark.createDataFrame(lines, RAW_SCHEMAS["raw_order_items"]),
                "raw_customers": spark.createDataFrame(buyers, RAW_SCHEMAS["raw_customers"])}

    first = delivery([order("o1", "c1", ts(2018, 1, 1), "shipped")],
                     [line("o1", 1), line("o1", 2)], [buyer("c1", "u1", 1001, "old")])
    second = delivery([order("o1", "c1", ts(2018, 1, 1), "delivered", ts(2018, 1, 5)),
                       order("o2", "c2", ts(2018, 3, 1))],
                      [line("o2", 1)], [buyer("c2", "u1", 1002, "new")])
    assert wh.merge("d1", first)
    assert wh.merge("d2", second)
    assert not wh.merge("d2", second)
    fact = sorted((r.order_id, r.item_sequence_number, r.order_status) for r in wh.fact().collect())
    assert fact == [("o1", 1, "DELIVERED"), ("o1", 2, "DELIVERED"), ("o2", 1, "DELIVERED")]
    dim = [(r.customer_unique_id, r.city) for r in wh.dim_customers().collect()]
    assert dim == [("u1", "NEW")]
    assert wh.merged_deliveries().count() == 2


def test_incremental_lines_and_moved_orders(spark, tmp_dir):
    geo = spark.createDataFrame([(1001, -23.5, -46.6, "x", "sp")], RAW_SCHEMAS["raw_geolocation"])
    wh = incremental_warehouse(spark, os.path.join(tmp_dir, "wh"), geo, buckets=4)

    def merge(name, orders, lines, buyers):
        wh.merge(name, {t: spark.createDataFrame(rows, RAW_SCHEMAS[t]) for t, rows in (
            ("raw_orders", orders), ("raw_order_items", lines), ("raw_customers", buyers))})
        return sorted((r.order_id, r.item_sequence_number, r.order_date_key) for r in wh.fact().collect())

    merge("d1", [order("o1", "c1", ts(2018, 1, 1))], [line("o1", 1)], [buyer("c1", "u1", 1001, "x")])
    assert merge("d2", [], [line("o1", 2)], []) == [("o1", 1, 20180101), ("o1", 2, 20180101)]
    assert merge("d3", [order("o1", "c1", ts(2018, 2, 1))], [], []) == [("o1", 1, 20180201), ("o1", 2, 20180201)]


def test_merge_reads_a_delivery_once_and_keeps_packed_ids(spark, tmp_dir):
    geo = spark.createDataFrame([(1001, -23.5, -46.6, "x", "sp")], RAW_SCHEMAS["raw_geolocation"])
    wh = incremental_warehouse(spark, os.path.join(tmp_dir, "wh"), geo, buckets=2)
    read, key = spark.sparkContext.accumulator(0), "0a" * 16

    def counted(row):
        read.add(1)
        return row

    def delivery(orders, lines, buyers):
        return {t: spark.createDataFrame(spark.sparkContext.parallelize(rows, 1).map(counted), RAW_SCHEMAS[t])
                for t, rows in (("raw_orders", orders), ("raw_order_items", lines), ("raw_customers", buyers))}

    wh.merge("d1", delivery([order(key, "c1", ts(2018, 1, 1))], [line(key, 1)], [buyer("c1", "u1", 1001, "x")]))
    wh.merge("d2", delivery([order("o2", "c2", ts(2018, 1, 2))], [line("o2", 1), line(key, 2)], [buyer("c2", "u1", 1001, "y")]))
    assert read.value == 7
    assert sorted((r.order_id, r.item_sequence_number) for r in wh.fact().collect()) == [(key, 1), (key, 2), ("o2", 1)]
    assert [(r.customer_unique_id, r.city) for r in wh.dim_customers().collect()] == [("u1", "Y")]
    stored = spark.read.parquet(os.path.join(tmp_dir, "wh", "fact")).selectExpr("max(length(order_id))").first()[0]
    assert stored == 17


def test_merge_sets_aside_only_the_rows_that_stay(spark, tmp_dir):
    geo = spark.createDataFrame([(1001, -23.5, -46.6, "x", "sp")], RAW_SCHEMAS["raw_geolocation"])
    wh = incremental_warehouse(spark, os.path.join(tmp_dir, "wh"), geo, buckets=1)

    def merge(name, orders, lines, buyers):
        wh.merge(name, {t: spark.createDataFrame(rows, RAW_SCHEMAS[t]) for t, rows in (
            ("raw_orders", orders), ("raw_order_items", lines), ("raw_customers", buyers))})
        aside = [read_table(spark, os.path.join(tmp_dir, "wh", "pending", part)) for part in ("fact", "people")]
        return [rows.filter(f"{key} IS NOT NULL").count() for rows, key in zip(aside, ("order_id", "customer_unique_id"))]

    assert merge("d1", [order("o1", "c1", ts(2018, 1, 1)), order("o2", "c2", ts(2018, 1, 2))], [line("o1", 1), line("o2", 1)],
                 [buyer("c1", "u1", 1001, "x"), buyer("c2", None, 1001, "x")]) == [0, 0]
    assert merge("d2", [order("o2", "c2", ts(2018, 1, 3)), order("o3", "c3", ts(2018, 1, 3))], [line("o3", 1)],
                 [buyer("c3", "u3", 1001, "y")]) == [1, 1]
    assert sorted((r.order_id, r.order_date_key, r.customer_unique_id) for r in wh.fact().collect()) == [
        ("o1", 20180101, "u1"), ("o2", 20180103, None), ("o3", 20180103, "u3")]
    assert sorted((r.customer_unique_id, r.city) for r in wh.dim_customers().collect()) == [("u1", "X"), ("u3", "Y")]


def test_repeated_revenue_batch_counts_once(spark, tmp_dir):
    from starmart.streaming.revenue import _add_batch

    add = _add_batch(tmp_dir)
    rows = spark.sql("SELECT DATE'2018-01-01' AS purchase_date, 1L AS orders, 2L AS items, "
                     "CAST(16.5 AS DECIMAL(28,2)) AS total_sum")
    for batch_id in (0, 1, 1):
        add(rows, batch_id)
    assert [(r.orders, r.items, float(r.total_sum)) for r in read_daily_revenue(spark, tmp_dir).collect()] == [(2, 4, 33.0)]


@pytest.mark.parametrize("step", ["first line stored", "fact half replaced", "people half replaced", "ledger missing"])
def test_stopped_merge_goes_on_from_where_it_was(spark, tmp_dir, monkeypatch, step):
    geo = spark.createDataFrame([(1001, -23.5, -46.6, "x", "sp")], RAW_SCHEMAS["raw_geolocation"])
    wh = incremental_warehouse(spark, os.path.join(tmp_dir, "wh"), geo, buckets=2)
    delivery = lambda *rows: {t: spark.createDataFrame(r, RAW_SCHEMAS[t]) for t, r in
                              zip(("raw_orders", "raw_order_items", "raw_customers"), rows)}
    wh.merge("d1", delivery([order("o1", "c1", ts(2018, 1, 1)), order("o2", "c2", ts(2018, 1, 2))], [line("o1", 1), line("o2", 1)],
                            [buyer("c1", "u1", 1001, "one"), buyer("c2", "u2", 1001, "two")]))
    # The first order moves to another month and, by its buyer row, to another person.
    second = delivery([order("o1", "c1", ts(2018, 2, 1))], [line("o1", 2)], [buyer("c1", "u3", 1001, "three")])
    place = {"first line stored": "state/raw_order_items", "fact half replaced": "fact", "people half replaced": "dim_customers"}.get(step)

    def stopped(df, path, *more):
        if place and path.endswith(f"wh/{place}"):
            for part in os.listdir(path) if place[0] in "fd" else ():
                if "=" in part:
                    shutil.rmtree(os.path.join(path, part))  # as when old partitions are gone and new ones aren't there
            raise RuntimeError("stopped")
        write_partitions(df, path, *more)
        if step == "ledger missing" and path.endswith("wh/dim_customers"):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_partitions", stopped)
        with pytest.raises(RuntimeError):
            wh.merge("d2", second)
    with pytest.raises(ValueError, match="d2"):
        wh.merge("d3", second)
    assert wh.merge("d2", second) and not wh.merge("d2", second)
    assert sorted((r.order_id, r.item_sequence_number, r.order_date_key, r.customer_unique_id) for r in wh.fact().collect()) == [
        ("o1", 1, 20180201, "u3"), ("o1", 2, 20180201, "u3"), ("o2", 1, 20180102, "u2")]
    assert sorted((r.customer_unique_id, r.city) for r in wh.dim_customers().collect()) == [("u2", "TWO"), ("u3", "THREE")]
