"""What the ingest jobs set aside, counted per topic and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest
from tidewater.plans.common import parsed_clicks, parsed_payments, parsed_transactions

# Quarantined records per topic and reason, each record counted where it sits.
INGEST_REJECTS_SUMMARY_SQL = r"""
WITH c AS (
  SELECT topic, 'not_json' AS reason FROM click_topic
  WHERE coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END, '') <> 'OBJECT'
), p AS (
  SELECT topic,
         CASE WHEN coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END, '') <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(TRY_CAST(json_extract_string(decode(value), '$.provinceId') AS INTEGER) BETWEEN 0 AND 6, false) THEN NULL
              ELSE 'bad_province' END AS reason
  FROM pay_topic
), f AS (
  SELECT topic, string_split(decode(value), ',') AS p FROM txn_topic
), t AS (
  SELECT topic,
         CASE WHEN len(p) <> 3 THEN 'field_count'
              WHEN p[1] = '' OR p[2] = '' OR p[3] = '' THEN 'empty_field'
              WHEN NOT regexp_full_match(p[1], '[+-]?[0-9]+') OR TRY_CAST(p[1] AS BIGINT) IS NULL
                OR NOT regexp_full_match(p[2], '[+-]?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL
                OR NOT regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
                OR coalesce(try_strptime(p[3], '%Y-%m-%d %H:%M:%S.%g'), try_strptime(p[3], '%Y-%m-%d %H:%M:%S')) IS NULL
              THEN 'bad_value' END AS reason
  FROM f
), a AS (SELECT * FROM c UNION ALL SELECT * FROM p UNION ALL SELECT * FROM t)
SELECT topic, reason, CAST(count(*) AS BIGINT) AS n FROM a WHERE reason IS NOT NULL GROUP BY 1, 2
"""


# The quarantine of each topic: whole envelopes with the first reason.
_QUARANTINE_SQL = f"""
WITH r AS (
  SELECT *, CASE WHEN coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END, '') <> 'OBJECT'
                 THEN 'not_json' END AS reject_reason
  FROM {{topic}}
)
SELECT key, value, topic, "partition", "offset", "timestamp", reject_reason FROM r WHERE reject_reason IS NOT NULL
"""
CLICKS_QUARANTINE_SQL = _QUARANTINE_SQL.replace("{topic}", "click_topic")

PAYMENTS_QUARANTINE_SQL = """
WITH r AS (
  SELECT *,
         CASE WHEN coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END, '') <> 'OBJECT'
              THEN 'not_json'
              WHEN coalesce(TRY_CAST(json_extract_string(decode(value), '$.provinceId') AS INTEGER) BETWEEN 0 AND 6, false)
              THEN NULL
              ELSE 'bad_province' END AS reject_reason
  FROM pay_topic
)
SELECT key, value, topic, "partition", "offset", "timestamp", reject_reason FROM r WHERE reject_reason IS NOT NULL
"""

TRANSACTIONS_QUARANTINE_SQL = r"""
WITH f AS (SELECT *, string_split(decode(value), ',') AS p FROM txn_topic),
r AS (
  SELECT *,
         CASE WHEN len(p) <> 3 THEN 'field_count'
              WHEN p[1] = '' OR p[2] = '' OR p[3] = '' THEN 'empty_field'
              WHEN NOT regexp_full_match(p[1], '[+-]?[0-9]+') OR TRY_CAST(p[1] AS BIGINT) IS NULL
                OR NOT regexp_full_match(p[2], '[+-]?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL
                OR NOT regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
                OR coalesce(try_strptime(p[3], '%Y-%m-%d %H:%M:%S.%g'), try_strptime(p[3], '%Y-%m-%d %H:%M:%S')) IS NULL
              THEN 'bad_value' END AS reject_reason
  FROM f
)
SELECT key, value, topic, "partition", "offset", "timestamp", reject_reason FROM r WHERE reject_reason IS NOT NULL
"""


def all_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return (ingest.quarantined(parsed_clicks(spark, folder))
            .unionByName(ingest.quarantined(parsed_transactions(spark, folder)))
            .unionByName(ingest.quarantined(parsed_payments(spark, folder))))


def ingest_rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records each ingest job quarantines, per topic and reason."""
    return (all_rejects(spark, folder).groupBy("topic", F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("n")))
