"""Typed rows back to wire records: JSON or CSV values, optional keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.records import long_key
from tidewater.functions.times import format_click_time, format_event_time

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_value(*fields: Column) -> Column:
    """A JSON object of ``fields`` in order; null fields are written as null."""
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def click_value(df: DataFrame) -> Column:
    return json_value(format_click_time(df["timestamp"]).alias("timestamp"), df["page"])


def click_stats_value(df: DataFrame) -> Column:
    return json_value(format_click_time(df["windowStart"]).alias("windowStart"),
                      format_click_time(df["windowEnd"]).alias("windowEnd"),
                      df["page"], df["count"])


def transaction_value(df: DataFrame) -> Column:
    """``account_id,amount,yyyy-MM-dd HH:mm:ss``: no spaces, fraction dropped."""
    return F.concat_ws(",", df["account_id"].cast("string"), df["amount"].cast("string"),
                       format_event_time(df["transaction_time"]))


def transaction_records(df: DataFrame) -> DataFrame:
    """Keyed CSV records: the account as an 8-byte big-endian key and the
    event time as the record timestamp."""
    return df.select(long_key(df["account_id"]).alias("key"),
                     transaction_value(df).alias("value"),
                     df["transaction_time"].alias("timestamp"))


def payment_value(df: DataFrame) -> Column:
    return json_value(df["createTime"], df["orderId"], df["payAmount"], df["payPlatform"], df["provinceId"])


def to_envelope(df: DataFrame, value: str = "value", key: str | None = None,
                timestamp: str | None = None, topic: str | None = None, offset: str | None = None) -> DataFrame:
    """Rows as records ready for a topic sink: binary ``key`` and ``value``,
    the topic name and an optional record timestamp.  ``offset`` names a column
    that numbers the rows: with it the records have all columns of a stored
    topic of one partition, and the present time if they have no other."""
    cols = [(F.col(key).cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
            F.encode(F.col(value), "UTF-8").alias("value")]
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    if timestamp is not None:
        cols.append(F.col(timestamp).alias("timestamp"))
    elif offset is not None:
        cols.append(F.current_timestamp().alias("timestamp"))
    if offset is not None:
        cols += [F.lit(0).alias("partition"), F.col(offset).cast("long").alias("offset")]
    return df.select(*cols)


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a topic kept as a Parquet folder."""
    records.write.mode(mode).parquet(path)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Append records to a Kafka topic (needs the spark-sql-kafka package)."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
