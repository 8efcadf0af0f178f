"""Spark session settings suited to the jobs in this package."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time; UTC keeps dates and timestamps stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "carepanel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the package's settings. ``master`` is left
    to the launcher (spark-submit) when not given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder in use: the context's, else the one the
    session names in ``spark.checkpoint.dir`` (then applied to the context),
    else None."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    return None


def stored_folder(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps the table ``name`` that it makes of ``data_dir``: in
    the shared checkpoint folder, or the warehouse where none is set. Every run
    over the same folder gets the same place."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/stored/{name}-{key}"
