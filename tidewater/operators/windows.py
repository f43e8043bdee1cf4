"""Keyed tumbling-window aggregation and the click counts built on it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_aggregate(df: DataFrame, time_col: str, size: str, keys: Sequence[str],
                     aggregates: Sequence[Column],
                     finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Run mergeable aggregates per key and tumbling window, then a finisher.

    Windows are epoch-aligned and half-open ``[start, end)``; only windows
    holding at least one row appear.  The aggregates are built-in column
    aggregates, so Spark computes partial results before the shuffle and
    merges them after it (a hot key costs one partial row per task, not one
    row per event).  ``finish`` receives ``windowStart, windowEnd, *keys,
    *aggregates`` and must return one row per input row.  The same call works
    on a bounded table and on a stream with a watermark on ``time_col``.
    """
    grouped = df.groupBy(F.window(F.col(time_col), size).alias("_w"), *keys).agg(*aggregates)
    out = grouped.select(F.col("_w.start").alias("windowStart"), F.col("_w.end").alias("windowEnd"),
                         *[c for c in grouped.columns if c != "_w"])
    return finish(out) if finish is not None else out


def click_counts(clicks: DataFrame, size: str = "15 seconds", time_col: str = "timestamp") -> DataFrame:
    """Clicks per page and window: ``windowStart, windowEnd, page, count``.

    Pages are compared byte for byte; every row counts, resent ones included.
    """
    return window_aggregate(clicks, time_col, size, ["page"], [F.count(F.lit(1)).alias("count")])


def hourly_rollup(stats: DataFrame, unit: str = "hour") -> DataFrame:
    """Merge window counts into counts per page and calendar ``unit`` by adding them."""
    return (stats.groupBy(F.date_trunc(unit, "windowStart").alias(unit), "page")
            .agg(F.sum("count").alias("count")))


def page_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per page over all time.  Partial counts add up per page."""
    return clicks.groupBy("page").agg(F.count(F.lit(1)).alias("count"))


def top_per_window(stats: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked pages of each window, ties by page ascending.

    Filtering on ``row_number`` lets Spark keep only the first ``k`` rows per
    window inside each task before the shuffle, so a window with many pages
    never moves more than ``k`` rows per task.
    """
    order = Window.partitionBy("windowStart").orderBy(F.desc("count"), F.asc("page"))
    return (stats.select("windowStart", "page", "count", F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k)
            .select("windowStart", F.col("rank").cast("int").alias("rank"), "page", "count"))
