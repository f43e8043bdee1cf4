"""Payment pipeline queries in batch: ingest, province lookup, totals, dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.provinces import province_name, register_province_function
from tidewater.functions.times import parse_event_time
from tidewater.operators import ingest, publish, serving, windows
from tidewater.operators.documents import totals_as_documents, upsert_documents
from tidewater.plans.common import parsed_payments, published, table
from tidewater.session import materialize

PAY_INDEX_DOCS = "pay_index_docs"

# Payments of every record whose value is a JSON object.
PAYMENTS_SQL = """
WITH obj AS (
  SELECT "partition", "offset", decode(value) AS v FROM pay_topic
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
)
SELECT "partition", "offset",
       json_extract_string(v, '$.createTime') AS "createTime",
       TRY_CAST(json_extract_string(v, '$.orderId') AS BIGINT) AS "orderId",
       TRY_CAST(json_extract_string(v, '$.payAmount') AS DOUBLE) AS "payAmount",
       TRY_CAST(json_extract_string(v, '$.payPlatform') AS INTEGER) AS "payPlatform",
       TRY_CAST(json_extract_string(v, '$.provinceId') AS INTEGER) AS "provinceId"
FROM obj
"""

PROVINCE_NAME_SQL = ("list_extract(['Beijing', 'Shanghai', 'Hangzhou', 'Shenzhen', 'Jiangxi', 'Chongqing', 'Xizang'], "
                 "\"provinceId\" + 1)")

PAYMENTS_WITH_PROVINCE_SQL = f"""
WITH p AS ({PAYMENTS_SQL})
SELECT "partition", "offset", {PROVINCE_NAME_SQL} AS province, "payAmount"
FROM p WHERE "provinceId" BETWEEN 0 AND 6
"""

# Every payment with the looked-up name; null for a null or unknown id.
PROVINCE_UDF_SQL_SQL = f"""
WITH p AS ({PAYMENTS_SQL})
SELECT "partition", "offset", CASE WHEN "provinceId" BETWEEN 0 AND 6 THEN {PROVINCE_NAME_SQL} END AS province, "payAmount"
FROM p
"""

PAYMENTS_PUBLISH_JSON_SQL = f"""
WITH p AS ({PAYMENTS_SQL})
SELECT "partition", "offset",
       json_object('createTime', "createTime", 'orderId', "orderId", 'payAmount', "payAmount",
                   'payPlatform', "payPlatform", 'provinceId', "provinceId")::VARCHAR AS value
FROM p
"""


PROVINCE_PAY_TOTAL_SQL = f"""
WITH p AS ({PAYMENTS_WITH_PROVINCE_SQL})
SELECT province, sum("payAmount") AS pay_amount FROM p GROUP BY province
"""

PROVINCE_PAY_TOTAL_DECIMAL_SQL = f"""
WITH p AS ({PAYMENTS_WITH_PROVINCE_SQL})
SELECT province, CAST(sum(CAST(round("payAmount", 2) AS DECIMAL(18, 2))) AS DOUBLE) AS pay_amount
FROM p GROUP BY province
"""

PLATFORM_PAY_TOTAL_SQL = f"""
WITH p AS ({PAYMENTS_SQL})
SELECT "payPlatform", sum("payAmount") AS pay_amount, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY 1
"""

_CREATE_TS_SQL = ("coalesce(try_strptime(\"createTime\", '%Y-%m-%d %H:%M:%S.%g'), "
                  "try_strptime(\"createTime\", '%Y-%m-%d %H:%M:%S'))")

PAYMENT_CREATE_TIME_PARSE_SQL = f"""
WITH p AS ({PAYMENTS_SQL})
SELECT "partition", "offset", "createTime",
       CASE WHEN regexp_full_match("createTime", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,3}})?')
            THEN {_CREATE_TS_SQL} END AS create_ts
FROM p
"""

PLATFORM_COUNTS_PER_MINUTE_BATCH_SQL = f"""
WITH p AS ({PAYMENT_CREATE_TIME_PARSE_SQL}), q AS (SELECT * FROM ({PAYMENTS_SQL}) x),
j AS (SELECT p.create_ts, q."payPlatform" FROM p JOIN q USING ("partition", "offset")
      WHERE p.create_ts IS NOT NULL AND q."payPlatform" IS NOT NULL)
SELECT date_trunc('minute', create_ts) AS "windowStart", date_trunc('minute', create_ts) + INTERVAL 1 MINUTE AS "windowEnd",
       "payPlatform", CAST(count(*) AS BIGINT) AS "count"
FROM j GROUP BY 1, 2, 3
"""

PROVINCE_PAY_PER_MINUTE_SQL = f"""
WITH t AS ({PAYMENT_CREATE_TIME_PARSE_SQL}), p AS ({PAYMENTS_WITH_PROVINCE_SQL}),
j AS (SELECT t.create_ts, p.province, p."payAmount" FROM t JOIN p USING ("partition", "offset") WHERE t.create_ts IS NOT NULL)
SELECT date_trunc('minute', create_ts) AS "windowStart", date_trunc('minute', create_ts) + INTERVAL 1 MINUTE AS "windowEnd",
       province, sum("payAmount") AS pay_amount, CAST(count(*) AS BIGINT) AS n
FROM j GROUP BY 1, 2, 3
"""

# Documents of the platform_pay_amount_* indices with their fields.
PAY_INDEX_WILDCARD_SCAN_SQL = """
SELECT _index, _id, json_extract_string(_source, '$.province') AS province,
       TRY_CAST(json_extract_string(_source, '$.pay_amount') AS DOUBLE) AS pay_amount
FROM pay_index_docs WHERE starts_with(_index, 'platform_pay_amount_')
"""

TOP_PROVINCES_BY_SUM_SQL = f"""
WITH d AS ({PAY_INDEX_WILDCARD_SCAN_SQL}),
s AS (SELECT province, sum(pay_amount) AS value FROM d WHERE province IS NOT NULL AND pay_amount IS NOT NULL GROUP BY 1),
r AS (SELECT province, value, row_number() OVER (ORDER BY value DESC, province ASC) AS rnk FROM s)
SELECT CAST(rnk AS INTEGER) AS rank, province, value FROM r WHERE rnk <= 7
"""

TOP_PROVINCES_BY_MAX_SQL = f"""
WITH d AS ({PAY_INDEX_WILDCARD_SCAN_SQL}),
s AS (SELECT province, max(pay_amount) AS value FROM d WHERE province IS NOT NULL AND pay_amount IS NOT NULL GROUP BY 1),
r AS (SELECT province, value, row_number() OVER (ORDER BY value DESC, province ASC) AS rnk FROM s)
SELECT CAST(rnk AS INTEGER) AS rank, province, value FROM r WHERE rnk <= 7
"""

PROVINCE_PAY_SHARE_SQL = f"""
WITH t AS ({TOP_PROVINCES_BY_SUM_SQL})
SELECT province, value, value / (SELECT sum(value) FROM t) AS share FROM t
"""


def payments_ingest_json(spark: SparkSession, folder: str, view: str = "payment_msg") -> DataFrame:
    """Payments from the JSON topic, registered as a named table; createTime stays text."""
    df = ingest.payments(parsed_payments(spark, folder))
    df.createOrReplaceTempView(view)
    return df


def payments_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Payment records set aside (not a JSON object, or a bad province id), with envelope and reason."""
    return ingest.quarantined(parsed_payments(spark, folder))


def payments_publish_json(spark: SparkSession, folder: str) -> DataFrame:
    """Payments written back out to a topic as UTF-8 JSON values with no key."""
    p = ingest.payments(parsed_payments(spark, folder))
    records = p.select("partition", "offset", publish.payment_value(p).alias("value"))
    return published(spark, records, "payments_publish_json", "pay-json", keep=("partition", "offset"))


def payments_with_province(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment's province id replaced by its name; bad ids set aside."""
    p = ingest.located_payments(parsed_payments(spark, folder))
    return p.select("partition", "offset", province_name(F.col("provinceId")).alias("province"), "payAmount")


def payment_create_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """createTime text parsed to a timestamp, whole seconds or a 1-3 digit fraction."""
    p = ingest.payments(parsed_payments(spark, folder))
    return p.select("partition", "offset", "createTime", parse_event_time(F.col("createTime")).alias("create_ts"))


def _timed_payments(p: DataFrame) -> DataFrame:
    return p.withColumn("create_ts", parse_event_time(F.col("createTime"))).where(F.col("create_ts").isNotNull())


def platform_counts_per_minute_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per platform in every one-minute window of createTime."""
    p = _timed_payments(ingest.payments(parsed_payments(spark, folder))).where(F.col("payPlatform").isNotNull())
    return windows.window_aggregate(p, "create_ts", "1 minute", ["payPlatform"], [F.count(F.lit(1)).alias("count")])


def platform_pay_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of payments per platform; a null platform is its own row."""
    p = ingest.payments(parsed_payments(spark, folder))
    return p.groupBy("payPlatform").agg(F.sum("payAmount").alias("pay_amount"), F.count(F.lit(1)).alias("n"))


def province_pay_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of payments per province in one-minute windows of createTime."""
    p = _timed_payments(ingest.located_payments(parsed_payments(spark, folder)))
    p = p.withColumn("province", province_name(F.col("provinceId")))
    return windows.window_aggregate(p, "create_ts", "1 minute", ["province"],
                                    [F.sum("payAmount").alias("pay_amount"), F.count(F.lit(1)).alias("n")])


def province_totals(located: DataFrame) -> DataFrame:
    """Sum of pay amounts per province name; nulls ignored."""
    named = located.select(province_name(F.col("provinceId")).alias("province"), "payAmount")
    return named.groupBy("province").agg(F.sum("payAmount").alias("pay_amount"))


def province_pay_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of pay amounts per province name."""
    return province_totals(ingest.located_payments(parsed_payments(spark, folder)))


def province_pay_total_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Per-province sums of amounts rounded to cents, added exactly as decimals,
    so the result does not depend on row order or partitioning."""
    p = ingest.located_payments(parsed_payments(spark, folder))
    cents = F.round(F.col("payAmount"), 2).cast("decimal(20,2)")
    return (p.select(province_name(F.col("provinceId")).alias("province"), cents.alias("cents"))
            .groupBy("province").agg(F.sum("cents").cast("double").alias("pay_amount")))


def province_udf_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Payments enriched by a province function registered by name and called from SQL."""
    payments_ingest_json(spark, folder, view="payment_msg")
    fn = register_province_function(spark, "province_id_to_name")
    return spark.sql(f"SELECT `partition`, `offset`, {fn}(provinceId) AS province, payAmount FROM payment_msg")


def pay_index_docs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, PAY_INDEX_DOCS)


def pay_index_wildcard_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of every platform_pay_amount_* index, with their fields."""
    return serving.index_scan(pay_index_docs(spark, folder))


def top_provinces_by_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Top seven provinces by stored pay_amount summed over all platform_pay_amount_* indices."""
    return serving.province_ranking(pay_index_wildcard_scan(spark, folder), "sum", 7)


def top_provinces_by_max(spark: SparkSession, folder: str) -> DataFrame:
    """Top seven provinces by their largest stored pay_amount over those indices."""
    return serving.province_ranking(pay_index_wildcard_scan(spark, folder), "max", 7)


def province_pay_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each of the top seven provinces' share of their summed total (the pie)."""
    return serving.province_shares(top_provinces_by_sum(spark, folder))


def payment_dashboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Both pie panels of the payment dashboard."""
    return serving.payment_dashboard(pay_index_wildcard_scan(spark, folder), 7)


def province_totals_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """pay_index_docs after upserting the province totals into platform_pay_amount_1."""
    batch = materialize(totals_as_documents(province_pay_total(spark, folder)))
    merged = upsert_documents(pay_index_docs(spark, folder), batch)
    return serving.document_fields(merged)
