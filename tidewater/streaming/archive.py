"""An archive of raw topic records by topic and day, to rerun jobs from after
the log has dropped them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schemas import ENVELOPE
from tidewater.sources import topic_stream
from tidewater.streaming.runner import await_all, start_to_files

DAY = "day"


def run_archive(spark: SparkSession, input_folder: str, topics: Sequence[str], archive: str, checkpoint: str,
                trigger: dict | None = None, max_files_per_trigger: int | None = None,
                max_records_per_file: int | None = None, kafka_servers: str | None = None) -> None:
    """Store every record of ``topics`` as it is, in folders by topic and by the
    UTC day of its append time.

    One query reads all the topics, so the archive has one log, which keeps a
    record from being stored twice, and a restart goes on from ``checkpoint``.
    With ``max_records_per_file`` a stream over the archive that takes some
    files at a time takes that many times as many records at most.
    """
    streams = [topic_stream(spark, input_folder, name, kafka_servers=kafka_servers, max_per_trigger=max_files_per_trigger)
               for name in topics]
    records = reduce(DataFrame.unionByName, streams).withColumn(DAY, F.to_date("timestamp"))
    await_all(start_to_files(records, archive, checkpoint, trigger=trigger, partition_by=("topic", DAY),
                             max_records_per_file=max_records_per_file))


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The archived records with their ``day``.  A filter on topic and day
    leaves the files of all others unread."""
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in ENVELOPE.fields)
    return spark.read.schema(f"{schema}, {DAY} DATE").parquet(archive).select(*ENVELOPE.fieldNames(), DAY)


def manifest(records: DataFrame) -> DataFrame:
    """What an archive holds, per topic, partition and day."""
    return records.groupBy("topic", "partition", DAY).agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("value_bytes"))
