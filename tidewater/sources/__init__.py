"""Readers for stored tables and message-log topics, in batch and as streams."""

from tidewater.sources.tables import read_table, read_table_stream, table_path
from tidewater.sources.topics import (read_kafka, read_kafka_stream, read_topic, read_topic_stream, topic_stream,
                                     topic_table)

__all__ = ["read_table", "read_table_stream", "table_path", "read_topic", "read_topic_stream",
           "read_kafka", "read_kafka_stream", "topic_stream", "topic_table"]
