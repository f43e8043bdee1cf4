"""Positions in topics: where a stopped job was, and where its successor starts.

A position is the offset of the next record to read in a partition, in the
form that Spark's Kafka source logs and takes as ``startingOffsets``:
``{"topic": {"0": 17}}``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import fs

POSITIONS = "topic STRING, partition INT, position BIGINT"


def as_table(spark: SparkSession, positions: dict) -> DataFrame:
    """Positions as rows ``topic, partition, position``."""
    return spark.createDataFrame([(topic, int(partition), int(offset)) for topic, parts in positions.items()
                                  for partition, offset in parts.items()], POSITIONS)


def committed_positions(spark: SparkSession, checkpoint: str) -> dict:
    """How far a stopped query had read its topics, from its checkpoint.

    Only the last committed batch counts.  One that was begun but not committed
    is to be read again.  A query that committed nothing has no positions.
    """
    commits = [int(name) for name in fs.list_names(spark, f"{checkpoint}/commits", dirs=False) if name.isdigit()]
    if not commits:
        return {}
    version, _, *sources = fs.read_text(spark, f"{checkpoint}/offsets/{max(commits)}").splitlines()
    if version != "v1":
        raise ValueError(f"unknown offset log {version!r} in {checkpoint}")
    positions: dict = {}
    for source in sources:
        offsets = json.loads(source) if source.startswith("{") else {}
        for topic, parts in offsets.items():
            if not isinstance(parts, dict):
                raise ValueError(f"{checkpoint} did not read its input by topic and partition")
            positions.setdefault(topic, {}).update(parts)
    return positions


def handover(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per topic and partition: the ``start_offset`` for the next job, and how
    many records are ``waiting`` from there on.  A partition without a position
    starts at its first record, one that is read to its end after its last."""
    unread = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return (records.select("topic", "partition", "offset").join(positions, ["topic", "partition"], "left")
            .groupBy("topic", "partition").agg(
                F.coalesce(F.min(F.when(unread, F.col("offset"))), F.max("offset") + 1).alias("start_offset"),
                F.count_if(unread).alias("waiting")))


def starting_offsets(starts: DataFrame) -> str:
    """``handover`` rows in the form in which a new job takes its start."""
    positions: dict = {}
    for row in starts.select("topic", "partition", "start_offset").collect():  # one row per partition
        positions.setdefault(row["topic"], {})[str(row["partition"])] = row["start_offset"]
    return json.dumps(positions, sort_keys=True)


def from_positions(records: DataFrame, starting: str) -> DataFrame:
    """Records at or after the positions in ``starting``; partitions without one
    are read whole."""
    positions = as_table(records.sparkSession, json.loads(starting))
    return (records.join(positions, ["topic", "partition"], "left")
            .where("position IS NULL OR offset >= position").select(*records.columns))
