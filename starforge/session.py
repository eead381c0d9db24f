"""Spark session settings and the shared folder that jobs stage data in."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the warehouse jobs are written for: adaptive execution re-plans
# joins from measured sizes, splits skewed join partitions and coalesces small
# shuffle partitions; the UI stays off for batch runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "starforge", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Staged tables and streaming checkpoints must live where every executor can
    read them, so the folder is taken from the session and never invented.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a unique sub-folder; stage beside it.
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        # A local session has one machine, so a fresh local folder is shared by all its tasks.
        import tempfile

        folder = tempfile.mkdtemp(prefix="run-")
        spark.conf.set("spark.checkpoint.dir", folder)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder that all executors share"
    )


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/starforge/{label}-{uuid.uuid4().hex[:12]}"
