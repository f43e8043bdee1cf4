"""Session settings and scratch locations shared by every job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All event times in these pipelines are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged tables and stream sinks.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only a local-mode session without that setting
    gets a fresh private folder, recorded back into the session so later calls
    agree.
    """
    root = (spark.conf.get(CHECKPOINT_CONF, None)
            or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
            or spark.sparkContext.getCheckpointDir())
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tidewater-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the scratch root for one run of ``name``."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written as a Parquet table in the shared scratch folder and
    read back, so every later use scans that table instead of re-running the
    plan, and a lost executor does not lose them.  Meant for aggregated
    results a query uses more than once.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Settings for long-running stateful jobs, applied only where the session
# leaves them unset: window and report state in RocksDB (off the JVM heap,
# incremental checkpoints of changed keys) and adaptive execution.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure_streams(spark: SparkSession) -> None:
    for key, value in STREAM_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
