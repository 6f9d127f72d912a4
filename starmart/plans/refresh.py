"""End-to-end jobs: warehouse refresh and the daily load-refresh-check run.

``warehouse_refresh`` rebuilds all sixteen models from the raw tables:
dimensions and facts are written as tables that replace the previous ones,
staging models and the reporting model are published as views of current rows.
The order-to-person resolution, which the person dimension and all three
facts share, is checkpointed once to the cluster's checkpoint folder, so that
join runs once per refresh and each fact's lineage starts from stored data
that survives the loss of an executor.

``daily_load_refresh_check`` is the entry point of each delivery: ingest the
CSV files, refresh the warehouse, run the check catalogue over the written
models, store the report, evidence and gate summary, and fail when the gate
fails.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.plans import suites
from starmart.plans.sql import with_models
from starmart.plans.views import DASHBOARD_RELATIONS, REPORTING_VIEW, STAGING_VIEWS
from starmart.plans.warehouse import Models
from starmart.schemas import (CALENDAR_END, CALENDAR_START, DIMENSIONS, FACTS, LOAD_POLICIES,
                              RAW_TABLES, REPORTS, STAGING_MODELS)
from starmart.session import work_dir
from starmart.sources.ingest import ingest_raw_files
from starmart.sources.raw import raw_table_path
from starmart.sources.sinks import read_table, register_table, table_overwrite, table_path, view_publish

REFRESH_SCHEMA = "model string, kind string, row_count bigint"


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads; results in order.

    Spark schedules the jobs side by side, so small tables do not leave the
    cluster idle while they wait for each other. The first error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


WAREHOUSE_REFRESH_SQL = with_models(
    STAGING_MODELS + DIMENSIONS + FACTS + REPORTS,
    "\nUNION ALL\n".join(
        f"SELECT '{n}' AS model, '{k}' AS kind, count(*) AS row_count FROM {n}"
        for n, k in [(m, "view") for m in STAGING_MODELS]
        + [(m, "table") for m in DIMENSIONS + FACTS] + [(m, "view") for m in REPORTS]))


def warehouse_refresh(spark: SparkSession, raw_dir: str | Mapping[str, str], target: str,
                      calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
                      count_rows: bool = True) -> DataFrame:
    """Rebuild the warehouse from the raw tables in ``raw_dir`` into ``target``.

    ``raw_dir`` is their folder, or the path of each table when they lie apart.

    Returns one row per model: (model, kind, row_count). A rerun on the same
    input gives the same tables and counts; a refresh stopped part-way and
    run again ends in the same state.
    """
    paths = raw_dir if isinstance(raw_dir, Mapping) else {t: raw_table_path(raw_dir, t) for t in RAW_TABLES}
    raw = {t: register_table(spark, t, paths[t]) for t in RAW_TABLES}
    views = {name: view_publish(spark, name, STAGING_VIEWS[name]) for name in STAGING_MODELS}
    models = Models(spark, raw, calendar, views)

    work_dir(spark)
    models = models.with_tables({"order_person": models["order_person"].checkpoint(eager=True)})

    for name in DIMENSIONS + FACTS:
        table_overwrite(models[name], table_path(target, name), name)
    for name in REPORTS:
        view_publish(spark, name, REPORTING_VIEW)

    kinds = [(n, "view") for n in STAGING_MODELS] + [(n, "table") for n in DIMENSIONS + FACTS] \
        + [(n, "view") for n in REPORTS]
    counts = run_concurrently([lambda n=n: spark.table(n).count() if count_rows else None
                               for n, _ in kinds])
    rows = [(n, k, c) for (n, k), c in zip(kinds, counts)]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def publish_dashboards(spark: SparkSession) -> list[str]:
    """Give the reporting view and the facts of the refreshed warehouse the names that dashboards read.

    Once is enough: later refreshes show through, in every session that shares the catalog.
    """
    for name, model in DASHBOARD_RELATIONS.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
        view_publish(spark, name, f"SELECT * FROM {model}")
    return list(DASHBOARD_RELATIONS)


def published_models(spark: SparkSession, calendar: tuple[str, str] = (CALENDAR_START,
                                                                       CALENDAR_END)) -> Models:
    """The models as last published in this session (views and tables by name)."""
    raw = {t: spark.table(t) for t in RAW_TABLES}
    names = STAGING_MODELS + DIMENSIONS + FACTS + REPORTS
    return Models(spark, raw, calendar, {n: spark.table(n) for n in names})


RUN_SCHEMA = "run_at timestamp_ntz, table_name string, check_no bigint, status string, run_id string"


def stored_runs(spark: SparkSession, target: str) -> DataFrame:
    """The statuses of every quality run stored under ``target``, as ``suites.quality_trend`` reads them."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{target.rstrip('/')}/runs")


def check_models(spark: SparkSession, target: str,
                 sql_checks: Sequence[tuple[str, str, str]] = (),
                 run_id: str | None = None) -> DataFrame:
    """Check the published models, store the run and return its report.

    Under ``target``, ``report`` has the status of every check, ``evidence`` the
    rows behind each FAIL and INFO, and ``gate`` the totals and the verdict of the
    last run. ``runs`` keeps the statuses of all runs by ``run_id`` (by default a new
    one); a run that is repeated under its id replaces its own rows alone.
    ``sql_checks`` are (name, comment, statement) checks in Spark SQL that join
    the catalogue and count towards the gate; each is reported as check 1 of its
    name. A check that errors stops the run.
    """
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    models = published_models(spark)
    src = suites.ModelSource(models, models.raw)
    base = target.rstrip("/")
    own = quality.dq_sql_checks(spark, sql_checks).select(
        F.col("check").alias("table_name"), F.lit(1).cast("bigint").alias("check_no"), "status")
    table_overwrite(suites.quality_suite(src).unionByName(own), f"{base}/report")
    report = read_table(spark, f"{base}/report")
    statuses = [(r["table_name"], r["check_no"], r["status"]) for r in report.collect()]
    names = {name for name, _, _ in sql_checks}
    evidence = suites.quality_evidence(src, [s for s in statuses if s[0] not in names])
    judged = {name: status for name, _, status in statuses if name in names}
    for name, comment, statement in sql_checks:
        if judged[name] != quality.PASS:
            evidence = evidence.unionByName(spark.sql(statement).select(
                F.lit(name).alias("table_name"), F.lit(1).cast("bigint").alias("check_no"),
                F.lit(judged[name]).alias("status"), F.lit("sql").alias("kind"), F.lit(comment).alias("rule"),
                F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("evidence")))
    table_overwrite(evidence, f"{base}/evidence")
    table_overwrite(suites.quality_gate(report), f"{base}/gate")
    run_id = run_id or f"{started:%Y-%m-%dT%H-%M-%S}-{uuid.uuid4().hex[:8]}"
    report.coalesce(1).select(F.lit(started).alias("run_at"), "table_name", "check_no", "status", F.lit(run_id).alias("run_id")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{base}/runs")
    return report


@dataclass
class DailyRun:
    summary: DataFrame
    ingest_report: DataFrame
    refresh_report: DataFrame
    quality_report: DataFrame
    gate: dict


DAILY_SCHEMA = ("files_loaded bigint, files_failed bigint, models_built bigint, "
                "pass_count bigint, fail_count bigint, info_count bigint, gate string")


def daily_load_refresh_check(spark: SparkSession, csv_dir: str, target: str,
                             raise_on_failure: bool = True,
                             sql_checks: Sequence[tuple[str, str, str]] = ()) -> DailyRun:
    """Ingest, refresh, check and gate one delivery; outputs go under ``target``.

    Layout: ``raw/`` (raw tables), ``warehouse/`` (dimensions and facts),
    the quality run under ``quality/`` (see ``check_models``, also for
    ``sql_checks``) and ``quality/summary``, the totals of the whole run. With
    ``raise_on_failure`` a FAILED gate raises ``QualityGateFailed`` after all
    outputs are written.
    """
    base = target.rstrip("/")
    ingest = ingest_raw_files(spark, csv_dir, f"{base}/raw", LOAD_POLICIES)
    ingest_rows = ingest.collect()
    refresh = warehouse_refresh(spark, f"{base}/raw", f"{base}/warehouse")
    refresh_rows = refresh.collect()

    report = check_models(spark, f"{base}/quality", sql_checks)
    gate_row = read_table(spark, f"{base}/quality/gate").first().asDict()

    summary = spark.createDataFrame([(
        sum(r["status"] == "loaded" for r in ingest_rows),
        sum(r["status"] == "failed" for r in ingest_rows),
        len(refresh_rows), gate_row["pass_count"], gate_row["fail_count"],
        gate_row["info_count"], gate_row["gate"])], DAILY_SCHEMA)
    table_overwrite(summary, f"{base}/quality/summary")
    run = DailyRun(read_table(spark, f"{base}/quality/summary"), ingest, refresh, report, gate_row)
    if raise_on_failure:
        suites.enforce_gate(gate_row)
    return run
