"""Dashboard panels kept fresh by Spark's own trigger.

A tick stream with a processing-time trigger re-runs a panel query every few
seconds; each run publishes the whole panel as a new committed version of a
snapshot table, so readers always see one complete panel, and a re-run batch
after a failure finds its version already there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.streaming.runner import UPDATE, start_foreach_batch
from tidewater.streaming.sinks import KeyedTable

SPEND_PANEL = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("band", T.StringType()),
])


def snapshot_table(path: str, schema: T.StructType = SPEND_PANEL) -> KeyedTable:
    return KeyedTable(path, [f.name for f in schema.fields[:2]], schema)


def start_refresh(spark: SparkSession, panel: Callable[[SparkSession], DataFrame], table: KeyedTable,
                  checkpoint: str, every: str = "5 seconds"):
    """Recompute ``panel`` every ``every`` and publish it whole as the newest
    snapshot.  Returns the running query; stop it to stop refreshing."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()

    def refresh(_ticks: DataFrame, batch_id: int) -> None:
        table.replace(panel(spark), batch_id)

    return start_foreach_batch(ticks, refresh, checkpoint, UPDATE, {"processingTime": every})
