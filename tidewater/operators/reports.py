"""The spend report: amounts summed per account and period, and its upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.times import period_start
from tidewater.schemas import SPEND_KEY


def complete_rows(df: DataFrame, columns: Sequence[str] = ("account_id", "amount", "transaction_time")) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def spend_report(transactions: DataFrame, period: str = "hour", with_count: bool = False) -> DataFrame:
    """Sum of amounts per account and period, labelled by the period's start.

    Rows with a null account, amount or time are left out; repeated rows
    count each time.  ``period`` is a calendar unit (``hour``, ``day``) or a
    fixed duration.  On a stream this truncation never closes a period, so
    no row is ever too late (state grows with accounts x periods).
    """
    aggs = [F.sum("amount").alias("amount")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return (complete_rows(transactions)
            .groupBy("account_id", period_start(F.col("transaction_time"), period).alias("log_ts"))
            .agg(*aggs))


def tumbling_spend_report(transactions: DataFrame, size: str = "1 hour",
                          delay: str | None = "5 seconds") -> DataFrame:
    """The report as final tumbling windows: with a watermark ``delay`` a
    stream emits each window once, when it closes, and then drops its state."""
    kept = complete_rows(transactions)
    if delay is not None:
        kept = kept.withWatermark("transaction_time", delay)
    return (kept.groupBy("account_id", F.window("transaction_time", size).alias("_w"))
            .agg(F.sum("amount").alias("amount"))
            .select("account_id", F.col("_w.start").alias("log_ts"), "amount"))


def refuse_nulls(df: DataFrame) -> DataFrame:
    """Rows with a null in any column never reach a keyed table."""
    return complete_rows(df, df.columns)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str] = SPEND_KEY) -> DataFrame:
    """The target after merging ``batch``: batch rows replace stored rows with
    the same key, new keys are added, other stored rows stay.

    Replacing (never adding) makes a replayed batch harmless.  Both sides are
    shuffled on the key columns; when the batch is small, adaptive execution
    turns the anti-join into a broadcast join after measuring it.
    """
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch)
