"""Distributed generators of click, transaction and payment streams.

Every row is a pure function of its id (and a seed), computed from
``spark.range``, so the rows are the same at any partition count and any
size can be produced in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import long_key
from tidewater.functions.times import EVENT_TIME_PATTERN
from tidewater.operators.publish import json_value, click_value, transaction_value

# The six pages clicks rotate through, in order.
CLICK_PAGES = ["/help", "/index", "/shop", "/jobs", "/about", "/news"]

# Parameters of the deterministic draw: a Lehmer step modulo the prime 2^31 - 1,
# then a squaring, all in BIGINT so Spark and SQL engines agree.
_MODULUS = 2147483647
_MULTIPLIER = 48271
_SALT_STRIDE = 1000003


def draw(row_id: Column, seed: int, stream: int) -> Column:
    """A pseudo-random BIGINT in [0, 2^31 - 1) for (seed, stream, id).

    All arithmetic stays inside BIGINT for ids below about 1.9e14, far beyond
    any table these generators are meant to fill.
    """
    salt = seed * 97 + stream
    x = F.pmod((row_id + F.lit(salt * _SALT_STRIDE)) * F.lit(_MULTIPLIER), F.lit(_MODULUS))
    return F.pmod(x * x, F.lit(_MODULUS))


def id_stream(spark: SparkSession, rows_per_batch: int, num_partitions: int | None = None) -> DataFrame:
    """Consecutive ids 0, 1, 2, ... as a stream, ``rows_per_batch`` per
    micro-batch (Spark's ``rate-micro-batch`` source), for generators that
    keep producing."""
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", int(rows_per_batch))
    if num_partitions:
        reader = reader.option("numPartitions", int(num_partitions))
    return reader.load().select(F.col("value").alias("id"))


def generate_clicks(spark: SparkSession, n: int, pages: list[str] = CLICK_PAGES,
                    step_ms: int = 15, num_partitions: int | None = None) -> DataFrame:
    """``n`` clicks: page ``id mod len(pages)``; each page's clock starts at the
    epoch and steps ``step_ms``.  With six pages and 15 ms steps every full
    15 s window holds 1,000 clicks per page."""
    return clicks_from_ids(spark.range(0, n, 1, num_partitions), pages, step_ms)


def clicks_from_ids(ids: DataFrame, pages: list[str] = CLICK_PAGES, step_ms: int = 15) -> DataFrame:
    """The click of each id, on a bounded range or an id stream alike."""
    per = len(pages)
    df = ids.select(
        F.col("id"),
        F.timestamp_millis(F.floor(F.col("id") / per) * step_ms).alias("timestamp"),
        F.get(F.array(*[F.lit(p) for p in pages]), (F.col("id") % per).cast("int")).alias("page"))
    return df.withColumn("value", click_value(df))


def generate_transactions(spark: SparkSession, n: int, seed: int = 0,
                          start: dt.datetime = dt.datetime(2000, 1, 1, 1, 0, 0),
                          accounts: int = 5, block_rows: int = 1 << 20,
                          num_partitions: int | None = None) -> DataFrame:
    """``n`` transactions with rising times.

    Account ``id mod accounts + 1``; amount 0 to 999; the first time is
    ``start`` and each later row adds 300 s plus a drawn 1 to 58 s.  The
    running sum of the gaps is computed in two levels: a sum per block of
    ``block_rows`` ids, a running sum over the (few) block totals, and a
    running sum inside each block.  No window ever spans all rows.
    """
    ids = spark.range(0, n, 1, num_partitions)
    gap = F.when(F.col("id") == 0, F.lit(0)).otherwise(F.lit(300) + F.pmod(draw(F.col("id"), seed, 2), F.lit(58)) + 1)
    rows = ids.select("id", (F.col("id") / F.lit(block_rows)).cast("bigint").alias("block"), gap.alias("gap"))
    totals = rows.groupBy("block").agg(F.sum("gap").alias("block_total"))
    # One row per block: at most n / block_rows rows, so a single-task running sum is cheap.
    offsets = totals.select("block", (F.sum("block_total").over(Window.orderBy("block")) - F.col("block_total")).alias("before"))
    inside = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = (rows.join(offsets, "block")
             .select("id", (F.col("before") + F.sum("gap").over(inside)).alias("elapsed")))
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    df = timed.select(
        "id",
        (F.col("id") % accounts + 1).alias("account_id"),
        F.pmod(draw(F.col("id"), seed, 1), F.lit(1000)).alias("amount"),
        F.timestamp_seconds(F.lit(start_s) + F.col("elapsed")).alias("transaction_time"))
    return df.select("*", long_key(F.col("account_id")).alias("key"), transaction_value(df).alias("value"))


def generate_payments(spark: SparkSession, n: int, start: Column | dt.datetime, seed: int = 0,
                      num_partitions: int | None = None) -> DataFrame:
    """``n`` payments half a second apart from ``start``.

    ``orderId`` counts up from the start's epoch second + 1; ``payAmount`` in
    [0, 100000); platform 0 with probability 0.9; province uniform 0 to 6.
    """
    return payments_from_ids(spark.range(0, n, 1, num_partitions), start, seed)


def payments_from_ids(ids: DataFrame, start: Column | dt.datetime, seed: int = 0) -> DataFrame:
    """The payment of each id, on a bounded range or an id stream alike."""
    start_col = start if isinstance(start, Column) else F.lit(start).cast("timestamp")
    micros = F.unix_micros(start_col) + F.col("id") * 500_000
    df = ids.select(
        (F.unix_seconds(start_col) + 1 + F.col("id")).alias("orderId"),
        F.date_format(F.timestamp_micros(micros), EVENT_TIME_PATTERN).alias("createTime"),
        (draw(F.col("id"), seed, 1).cast("double") / F.lit(float(_MODULUS)) * 100000.0).alias("payAmount"),
        F.when(F.pmod(draw(F.col("id"), seed, 2), F.lit(10)) < 9, F.lit(0)).otherwise(F.lit(1)).cast("int").alias("payPlatform"),
        F.pmod(draw(F.col("id"), seed, 3), F.lit(7)).cast("int").alias("provinceId"))
    return df.select("*", json_value(*[F.col(c) for c in
                                       ["createTime", "orderId", "payAmount", "payPlatform", "provinceId"]]).alias("value"))
