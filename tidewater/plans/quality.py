"""Data-quality queries over the topics: event-time lag, record keys and
duplicates from at-least-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import long_from_key
from tidewater.plans.common import CLICK_TOPIC, PAY_TOPIC, TXN_TOPIC, parsed_clicks, parsed_transactions, prepare
from tidewater.sources import read_topic

# Rows a 200 ms watermark may drop: event time trailing append time by more.
LATE_AFTER_MS = 200

TXN_KEY_CHECK_SQL = r"""
WITH f AS (SELECT key, string_split(decode(value), ',') AS p FROM txn_topic),
a AS (
  SELECT key, CASE WHEN len(p) = 3 AND regexp_full_match(p[1], '[+-]?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS account_id
  FROM f
)
SELECT CASE WHEN key IS NULL THEN 'no_key'
            WHEN account_id IS NULL THEN 'no_account'
            WHEN octet_length(key) = 8 AND key = unhex(lpad(hex(account_id), 16, '0')) THEN 'match'
            ELSE 'mismatch' END AS status,
       CAST(count(*) AS BIGINT) AS n
FROM a GROUP BY 1
"""

TOPIC_RESENT_VALUES_SQL = """
WITH t AS (
  SELECT topic, value FROM click_topic UNION ALL SELECT topic, value FROM txn_topic
  UNION ALL SELECT topic, value FROM pay_topic
), c AS (SELECT topic, value, count(*) AS copies FROM t GROUP BY topic, value HAVING count(*) > 1)
SELECT topic, CAST(count(*) AS BIGINT) AS resent_values, CAST(sum(copies - 1) AS BIGINT) AS extra_copies
FROM c GROUP BY topic
"""


def click_event_lag_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: how far click event times trail the append time.

    ``n`` clicks with both times and a page, ``late_n`` of them trailing by
    more than 200 ms (rows a 200 ms watermark may drop), the largest lag and
    an approximate 99th percentile lag, in milliseconds.  Negative lags are
    clicks dated after their append time.
    """
    p = parsed_clicks(spark, folder).where(
        F.col("reject_reason").isNull() & F.col("event_time").isNotNull() & F.col("page").isNotNull())
    lag = (F.unix_millis("timestamp") - F.unix_millis("event_time")).alias("lag_ms")
    return (p.select("page", lag).groupBy("page")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("lag_ms") > LATE_AFTER_MS).alias("late_n"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.percentile_approx("lag_ms", 0.99).alias("p99_lag_ms")))


def txn_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction records by whether the 8-byte record key equals the CSV
    account id: ``match``, ``mismatch``, ``no_key`` or ``no_account`` (the
    value has no readable account id)."""
    parsed = parsed_transactions(spark, folder)
    fields = F.split(F.col("value").cast("string"), ",", -1)
    account = F.when((F.size(fields) == 3) & F.get(fields, 0).rlike(r"^[+-]?[0-9]+\z"),
                     F.get(fields, 0).try_cast("bigint"))
    status = (F.when(F.col("key").isNull(), F.lit("no_key"))
              .when(account.isNull(), F.lit("no_account"))
              .when((F.octet_length("key") == 8) & (long_from_key(F.col("key")) == account), F.lit("match"))
              .otherwise(F.lit("mismatch")))
    return parsed.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def topic_resent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic: values that arrived more than once and the extra copies.

    At-least-once producers resend a record after a failure; the jobs count
    every copy, so this is the size of that effect.  Values are compared by
    their 256-bit digests, so no payload is shuffled.
    """
    prepare(spark)
    topics = [read_topic(spark, folder, t).select("topic", F.unhex(F.sha2("value", 256)).alias("digest")) for t in (CLICK_TOPIC, TXN_TOPIC, PAY_TOPIC)]
    allv = topics[0].unionByName(topics[1]).unionByName(topics[2])
    copies = allv.groupBy("topic", "digest").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return copies.groupBy("topic").agg(F.count(F.lit(1)).alias("resent_values"),
                                       F.sum(F.col("copies") - 1).alias("extra_copies"))
