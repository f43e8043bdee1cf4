"""Stored figures that a stream keeps current by merging partial ones.

Each micro-batch is reduced to one row of partial figures per key, which is
merged with the stored row.  The checkpoint remembers which records are
counted, so a run reads only new ones, and the table knows a replayed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import ingest, windows
from tidewater.sources import topic_stream
from tidewater.streaming.clicks import parse_stats
from tidewater.streaming.runner import APPEND, await_all, start_foreach_batch, start_to_files
from tidewater.streaming.sinks import KeyedTable

PAGE_FIGURES = (T.StructType().add("page", T.StringType()).add("count", T.LongType())
                .add("first_click", T.TimestampType()).add("last_click", T.TimestampType()))
HOURLY_CLICKS = T.StructType().add("hour", T.TimestampType()).add("page", T.StringType()).add("count", T.LongType())


def total(new: Column, stored: Column) -> Column:
    """Merge two sums or counts; a missing one adds nothing."""
    return F.coalesce(new + stored, new, stored)


def merging(keys: list[str], merges: dict[str, Callable[[Column, Column], Column]]):
    """How a keyed table takes partial figures: every column is made from the
    new value and the stored one, which is null for a new key."""
    def how(stored: DataFrame, partial: DataFrame) -> DataFrame:
        stored = stored.select(*keys, *(F.col(name).alias(f"_{name}") for name in merges))
        return partial.join(stored, keys, "left").select(
            *keys, *(merge(F.col(name), F.col(f"_{name}")).alias(name) for name, merge in merges.items()))
    return how


def page_figures(clicks: DataFrame) -> DataFrame:
    """Per page: its clicks, and the times of the first and the last."""
    return clicks.groupBy("page").agg(F.count(F.lit(1)).alias("count"), F.min("timestamp").alias("first_click"),
                                      F.max("timestamp").alias("last_click"))


def run_page_figures(spark: SparkSession, input_folder: str, input_name: str, table_path: str, checkpoint: str,
                     quarantine: str | None = None, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None, kafka_servers: str | None = None) -> KeyedTable:
    """Keep a table of figures per page current.  Every run counts the records
    that arrived since the last one; the table is the same after any number of
    runs, and a run without new records leaves it alone."""
    table = KeyedTable(table_path, ["page"], PAGE_FIGURES)
    parsed = ingest.parse_clicks(topic_stream(spark, input_folder, input_name, kafka_servers=kafka_servers,
                                              max_per_trigger=max_files_per_trigger))
    sink = table.sink(page_figures, merging(["page"], {"count": total, "first_click": F.least, "last_click": F.greatest}))
    queries = [start_foreach_batch(ingest.valid_clicks(parsed), sink, f"{checkpoint}/figures", APPEND, trigger)]
    if quarantine:
        queries.append(start_to_files(ingest.quarantined(parsed), quarantine, f"{checkpoint}/quarantine", trigger=trigger))
    await_all(*queries)
    return table


def delivered_once(stats: DataFrame, within: str | None = None) -> DataFrame:
    """Window counts without those that were delivered again.

    A count is known by its window and page.  On a stream the state remembers
    every count, so it does not matter how late one is repeated.  If the topic
    repeats records only ``within`` some time, measured by the windows' ends,
    the state forgets older ones; counts that late are then dropped.
    """
    if within:
        return stats.withWatermark("windowEnd", within).dropDuplicatesWithinWatermark(["windowStart", "page"])
    return stats.dropDuplicates(["windowStart", "page"])


def run_hourly_clicks(records: DataFrame, table_path: str, checkpoint: str, within: str | None = None,
                      trigger: dict | None = None) -> KeyedTable:
    """Keep hourly clicks per page from ``records``, a stream of the click
    job's output topic that may deliver a count more than once."""
    table = KeyedTable(table_path, ["hour", "page"], HOURLY_CLICKS)
    stats = delivered_once(parse_stats(records).where("windowStart IS NOT NULL"), within)
    sink = table.sink(windows.hourly_rollup, merging(["hour", "page"], {"count": total}))
    await_all(start_foreach_batch(stats, sink, checkpoint, APPEND, trigger))
    return table
