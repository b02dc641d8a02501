"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps and runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "spark.mizan.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "mizan", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session has no shared storage to name; a fresh
        # private folder serves as its checkpoint folder.
        configured = tempfile.mkdtemp(prefix="mizan-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables the library writes.

    Uses spark.mizan.warehouse.dir when set, else a 'warehouse' folder under
    the shared checkpoint folder.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/warehouse"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one run's outputs; never an existing path."""
    return f"{warehouse_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def over_all_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Spread few but costly rows over the cluster; by size alone they would share one or two tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def free_unused_files(spark: SparkSession) -> None:
    """Let Spark delete shuffle files, and checkpoints if so configured, that no DataFrame refers to any more.

    Spark does so when the driver's JVM collects garbage, which may not happen during a whole job.
    """
    spark.sparkContext._jvm.System.gc()
