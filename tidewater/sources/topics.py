"""Message-log topics as tables of envelopes.

A topic row is ``key, value, topic, partition, offset, timestamp`` - the shape
of Spark's Kafka source - so every parser downstream works the same whether
records come from a broker or from a stored copy of the log in Parquet.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import ENVELOPE
from tidewater.sources.positions import from_positions
from tidewater.sources.tables import read_table, read_table_stream
from tidewater import fs

_ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]


def _envelope(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields])


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored topic, whole, as a bounded table of envelopes."""
    return _envelope(read_table(spark, folder, name))


def start_instant(spark: SparkSession, checkpoint: str | None) -> int:
    """Epoch microseconds of a job's first start.

    Kept in the job's checkpoint folder, so a restarted job keeps the
    position it started from instead of skipping what arrived while it was
    down.  Without a checkpoint it is simply now.
    """
    now = int(time.time() * 1_000_000)
    if not checkpoint:
        return now
    path = f"{checkpoint}/starting-after"
    if fs.exists(spark, path):
        return int(fs.read_text(spark, path).strip())
    fs.write_text(spark, path, str(now))
    return now


def read_topic_stream(spark: SparkSession, folder: str, name: str, *,
                      starting: str = "earliest", checkpoint: str | None = None,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A stored topic as an unbounded table of envelopes.

    ``starting`` is ``earliest`` (every stored record, then new ones),
    ``latest`` (only records appended after the job first started, judged by
    the append time in ``timestamp``; give the job's ``checkpoint`` so a
    restart keeps that position) or a text of positions as Kafka's source takes
    it (see ``positions.starting_offsets``).  The per-trigger limits bound each
    micro-batch; they change batch boundaries, never the records read.
    """
    df = read_table_stream(spark, folder, name,
                           max_files_per_trigger=max_files_per_trigger,
                           max_bytes_per_trigger=max_bytes_per_trigger)
    df = _envelope(df)
    if starting == "latest":
        since = start_instant(spark, checkpoint)
        df = df.where(F.col("timestamp") > F.timestamp_micros(F.lit(since)))
    elif starting.startswith("{"):
        df = from_positions(df, starting)
    elif starting != "earliest":
        raise ValueError(f"unknown start position {starting!r}")
    return df


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, *,
                      starting: str = "earliest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The same envelope table straight from a Kafka broker.

    Needs the spark-sql-kafka package on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(*_ENVELOPE_COLUMNS)


def read_kafka(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic, whole (earliest to latest offsets), as a bounded table of envelopes."""
    return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest")
            .option("endingOffsets", "latest").load().select(*_ENVELOPE_COLUMNS))


def topic_stream(spark: SparkSession, folder: str | None, name: str, *, kafka_servers: str | None = None,
                 starting: str = "earliest", checkpoint: str | None = None,
                 max_per_trigger: int | None = None) -> DataFrame:
    """The topic ``name`` as a stream: from Kafka when ``kafka_servers`` is
    given (``max_per_trigger`` counts records), else the stored copy in
    ``folder`` (``max_per_trigger`` counts files)."""
    if kafka_servers:
        return read_kafka_stream(spark, kafka_servers, name, starting=starting,
                                 max_offsets_per_trigger=max_per_trigger)
    return read_topic_stream(spark, folder, name, starting=starting, checkpoint=checkpoint,
                             max_files_per_trigger=max_per_trigger)


def topic_table(spark: SparkSession, folder: str | None, name: str, *, kafka_servers: str | None = None) -> DataFrame:
    """The topic ``name`` as a bounded table, from Kafka or the stored copy."""
    return read_kafka(spark, kafka_servers, name) if kafka_servers else read_topic(spark, folder, name)
