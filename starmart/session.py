"""Spark session helpers.

``build_session`` returns a session configured for the warehouse workload:
adaptive execution (runtime coalescing, skew-join splitting, broadcast of
sides measured small at runtime), UTC session time, and no web UI.
``work_dir`` returns the shared folder that jobs use for lineage cuts and
intermediate tables: the one the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "starmart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's default configuration.

    ``master`` is only set when given, so a cluster launcher keeps control of
    it. Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session (or the directory already
    set on the SparkContext). When neither is set, a session on one machine gets
    a private folder; on a cluster, whose machines would not see each other's
    files there, this is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        configured = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(configured)
    else:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under ``work_dir`` for one run."""
    import uuid

    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
