"""Shared loading steps of the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest
from tidewater.operators.publish import write_topic
from tidewater.session import scratch_dir, use_utc
from tidewater.sources import read_table, read_topic

CLICK_TOPIC = "click_topic"
TXN_TOPIC = "txn_topic"
PAY_TOPIC = "pay_topic"


def prepare(spark: SparkSession) -> None:
    use_utc(spark)


def parsed_clicks(spark: SparkSession, folder: str, twelve_hour: bool = False) -> DataFrame:
    prepare(spark)
    return ingest.parse_clicks(read_topic(spark, folder, CLICK_TOPIC), twelve_hour)


def parsed_transactions(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ingest.parse_transactions(read_topic(spark, folder, TXN_TOPIC))


def parsed_payments(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return ingest.parse_payments(read_topic(spark, folder, PAY_TOPIC))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, folder, name)


def newest_report_hour_end(report: DataFrame, column: str = "log_ts"):
    """A repeatable query time for a stored report: the end of its newest hour."""
    return report.select(F.max(column) + F.expr("INTERVAL 1 HOUR")).scalar()


def published(spark: SparkSession, records: DataFrame, name: str, topic: str,
              key: str | None = None, timestamp: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Append ``records`` (a text ``value``, an optional ``key`` and record
    ``timestamp``) to a new topic folder under the scratch root, with the
    ``keep`` columns (the source record id) stored beside each record, and
    return them as written, the value read back as text."""
    rows = records.select(
        *keep,
        (F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
        *([F.col(timestamp).alias("timestamp")] if timestamp else []))
    path = f"{scratch_dir(spark, name)}/topic"
    write_topic(rows, path)
    back = spark.read.parquet(path)
    return back.select(*keep, *(["key"] if key else []), F.col("value").cast("string").alias("value"),
                       *(["timestamp"] if timestamp else []))
