import os

import pytest

from pyspark.sql import functions as F

from starmart.plans.refresh import check_models, publish_dashboards, stored_runs, warehouse_refresh
from starmart.plans.risk import fit_late_delivery_model, order_features, score_orders
from starmart.plans.suites import quality_trend
from starmart.plans.warehouse import Models
from starmart.schemas import RAW_TABLES, REPORTS, STAGING_MODELS
from starmart.sources import sinks
from starmart.sources.raw import raw_table_path, read_raw_tables
from starmart.sources.sinks import read_table, table_overwrite, view_publish
from tests.conftest import data_dir
from tests.oracle import canonical


def test_refresh_is_repeatable(spark, tmp_dir):
    folder = data_dir("sf0.001")
    target = os.path.join(tmp_dir, "wh")
    first = {r.model: r.row_count for r in warehouse_refresh(spark, folder, target).collect()}
    second = {r.model: r.row_count for r in warehouse_refresh(spark, folder, target).collect()}
    assert first == second and len(first) == 16
    assert first["dim_date"] == 1827


def test_refresh_reads_tables_that_lie_apart(spark, tmp_dir):
    paths = {name: raw_table_path(data_dir("sf0.001"), name) for name in RAW_TABLES}
    few = read_raw_tables(spark, data_dir("sf0.001"))["raw_orders"].limit(3)
    few.write.parquet(os.path.join(tmp_dir, "few"))
    warehouse_refresh(spark, paths | {"raw_orders": os.path.join(tmp_dir, "few")}, os.path.join(tmp_dir, "wh"), count_rows=False)
    assert spark.table("fact_order_payments").select("order_id").distinct().count() <= 3
    assert spark.table("stg_orders").count() == 3 and spark.table("stg_order_items").count() > 3


def test_views_show_replaced_tables_in_every_session(spark, tmp_dir):
    raw, target = f"{tmp_dir}/raw", f"{tmp_dir}/wh"

    def deliver(most: int) -> None:
        for name in RAW_TABLES:
            rows = read_raw_tables(spark, data_dir("sf0.001"))[name]
            table_overwrite(rows.orderBy(rows.columns[0]).limit(most) if name == "raw_orders" else rows, f"{raw}/{name}.parquet", name)

    deliver(20)
    warehouse_refresh(spark, raw, target, count_rows=False)
    names = publish_dashboards(spark)
    other = spark.newSession()
    seen = []
    for most in (60, 150, 10_000):
        deliver(most)
        assert other.table("stg_orders").count() == read_raw_tables(spark, raw)["raw_orders"].count()  # before any refresh
        warehouse_refresh(spark, raw, target, count_rows=False)
        seen.append([other.table(name).select("order_id").distinct().count() for name in names])
        built = Models(spark, read_raw_tables(spark, raw))
        assert seen[-1] == [built[name.split(".")[1]].select("order_id").distinct().count() for name in names]
    assert seen[0] < seen[1] < seen[2]
    assert sorted(os.listdir(f"{target}/fact_reviews")) == ["a", "b"]
    assert all(len([f for f in os.listdir(f"{target}/fact_reviews/{slot}") if f.startswith("_version")]) == 1 for slot in "ab")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_views_equal_the_models(spark, tmp_dir, folder):
    warehouse_refresh(spark, data_dir(folder), f"{tmp_dir}/wh", count_rows=False)
    built = Models(spark, read_raw_tables(spark, data_dir(folder)))
    for name in STAGING_MODELS + REPORTS:
        view = spark.table(name)
        assert [(f.name, f.dataType) for f in view.schema] == [(f.name, f.dataType) for f in built[name].schema]
        assert canonical(view.collect()) == canonical(built[name].collect()), name


def test_risk_model_beats_chance_on_held_out_orders(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    m = Models(spark, read_raw_tables(spark, data_dir("sf0.01")))
    labelled = order_features(m).filter(F.col("label").isNotNull()).cache()
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    model = fit_late_delivery_model(labelled.filter(~held_out))
    scored = model.transform(labelled.filter(held_out))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.6
    open_scores = score_orders(model, labelled.limit(5)).collect()
    assert all(0.0 <= r.late_probability <= 1.0 for r in open_scores)


def test_failed_write_keeps_the_table(spark, tmp_dir):
    path = f"{tmp_dir}/kept"
    broken = spark.range(9).selectExpr("if(id > 7, raise_error('stopped'), id) AS id")
    table_overwrite(spark.range(3), path, "kept_table")
    other = spark.newSession()
    for rows in (3, 5, 0, 4):
        table_overwrite(spark.range(rows), path, "kept_table")
        with pytest.raises(Exception, match="stopped"):
            table_overwrite(broken, path, "kept_table")
        assert other.table("kept_table").count() == read_table(spark, path).count() == rows
    table_overwrite(read_table(spark, path).filter("id > 0"), path)  # reads what it replaces
    assert read_table(spark, path).count() == 3


def test_write_after_an_interrupted_switch_leaves_readers_alone(spark, tmp_dir, monkeypatch):
    path = f"{tmp_dir}/switched"
    table_overwrite(spark.range(1), path, "switched")
    with monkeypatch.context() as patched:  # stops between the write and the switch of the name
        patched.setattr(sinks, "view_publish", lambda spark, name, text: (_ for _ in ()).throw(RuntimeError("stopped"))
                        if f"{sinks.VERSION}=2" in text else view_publish(spark, name, text))
        with pytest.raises(RuntimeError):
            table_overwrite(spark.range(2), path, "switched")
    assert spark.table("switched").count() == 1
    with pytest.raises(Exception, match="no more"):
        table_overwrite(spark.range(3).selectExpr("raise_error('no more') AS id"), path, "switched")
    assert spark.table("switched").count() == 2


def test_quality_runs_are_kept_by_id(spark, tmp_dir):
    warehouse_refresh(spark, data_dir("sf0.001"), f"{tmp_dir}/wh", count_rows=False)
    check = lambda ok: [("own", "a check", f"SELECT {ok} AS ok")]
    for run_id, ok in (("01", "true"), ("2", "false"), ("2", "false")):
        check_models(spark, f"{tmp_dir}/quality", check(ok), run_id)
    runs = stored_runs(spark, f"{tmp_dir}/quality")
    assert {r.run_id: r["count"] for r in runs.groupBy("run_id").count().collect()} == {"01": 113, "2": 113}
    trend = {r.run_id: r for r in quality_trend(runs).filter("table_name = 'own'").collect()}
    assert (trend["01"].pass_count, trend["2"].fail_count, trend["2"].newly_failing) == (1, 1, 1)


def test_quality_run_keeps_evidence_and_counts_sql_checks(spark, tmp_dir):
    warehouse_refresh(spark, data_dir("sf0.001"), f"{tmp_dir}/wh", count_rows=False)
    report = check_models(spark, f"{tmp_dir}/quality", [
        ("no_orders", "there are none", "SELECT order_id, NULL AS note FROM stg_orders LIMIT 2"),
        ("some_orders", "there are some", "SELECT count(*) > 0 AS ok FROM stg_orders")])
    own = {r.table_name: r.status for r in report.filter("table_name LIKE '%_orders' AND table_name <> 'stg_orders'").collect()}
    assert own == {"no_orders": "FAIL", "some_orders": "PASS"}
    assert report.count() == 114
    evidence = read_table(spark, f"{tmp_dir}/quality/evidence")
    kept = evidence.filter("table_name = 'no_orders'").collect()
    assert len(kept) == 2 and all('"note":null' in r.evidence for r in kept)
    failed = report.filter("status = 'FAIL'").count()
    gate = read_table(spark, f"{tmp_dir}/quality/gate").first()
    assert (gate.fail_count, gate.gate) == (failed, "FAILED")
