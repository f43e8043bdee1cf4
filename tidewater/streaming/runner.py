"""Starting, draining and restarting streaming queries."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import configure_streams

APPEND, UPDATE = "append", "update"


def _writer(df: DataFrame, checkpoint: str, mode: str, trigger: dict | None, name: str | None):
    configure_streams(df.sparkSession)
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or {"availableNow": True}))


def start_to_files(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   trigger: dict | None = None, name: str | None = None, partition_by: Sequence[str] = (),
                   max_records_per_file: int | None = None) -> StreamingQuery:
    """Append a stream to a file sink.  The sink's own log makes a replayed
    batch idempotent, so delivery into the folder is exactly once."""
    writer = _writer(df, checkpoint, APPEND, trigger, name).format(fmt).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    return writer.start()


def start_to_kafka(df: DataFrame, servers: str, topic: str, checkpoint: str,
                   trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream of records (``key``, ``value``) to a Kafka topic.
    Delivery is at least once: a replayed batch may write its records again."""
    return (_writer(df.select("key", "value"), checkpoint, APPEND, trigger, name).format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic).start())


def start_foreach_batch(df: DataFrame, fn, checkpoint: str, mode: str = UPDATE,
                        trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    return _writer(df, checkpoint, mode, trigger, name).foreachBatch(fn).start()


def await_all(*queries: StreamingQuery, timeout_s: float | None = None, poll_s: float = 1.0) -> None:
    """Wait until every query has stopped by itself (``availableNow``), or
    forever for continuous ones.  The first failure of any query stops the
    others and is raised, and so is running past ``timeout_s``."""
    deadline = None if timeout_s is None else time.time() + timeout_s
    try:
        while True:
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            active = [q for q in queries if q.isActive]
            if not active:
                return
            if deadline is not None and time.time() > deadline:
                raise TimeoutError(f"streams still running after {timeout_s} s")
            active[0].awaitTermination(poll_s)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def heartbeat(spark: SparkSession, time_col: str, rows_per_second: int = 1) -> DataFrame:
    """A tick stream of wall-clock times.

    Unioned with real input, it keeps a processing-time watermark moving while
    the input is idle, so windows close on time even when no record arrives.
    Tick rows carry ``_tick = true`` and no key.
    """
    return (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
            .select(F.col("timestamp").alias(time_col), F.lit(True).alias("_tick")))
