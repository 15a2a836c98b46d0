"""Session set-up and the shared working folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time rendering and day
# boundaries, adaptive execution for runtime join and partition choices.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tidepool", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Jobs render times and cut days in UTC; pin the session time zone.

    JSON objects may repeat a key, whose last value then counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  When that is unset and
    Spark runs in local mode, a fresh local folder is taken instead; on a
    cluster an unset setting is an error, since executors cannot share a
    machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is unset; point it at a folder all executors share")
        root = tempfile.mkdtemp(prefix="tidepool-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared working folder."""
    return f"{work_root(spark)}/tidepool/{label}/{uuid.uuid4().hex}"
