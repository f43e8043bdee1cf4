"""Generator jobs: synthetic click, transaction and payment streams, sized
from a stored table and published as topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import generate
from tidewater.operators.publish import to_envelope, write_topic
from tidewater.plans.common import prepare, table
from tidewater.session import scratch_dir

SEED = 42

# Generated clicks, as many as the stored click topic holds.
CLICK_GENERATOR_JOB_SQL = """
WITH n AS (SELECT count(*) AS n FROM click_topic),
g AS (SELECT range AS id FROM n, range(n.n)),
r AS (SELECT id, make_timestamp((id // 6) * 15 * 1000) AS "timestamp",
             ['/help', '/index', '/shop', '/jobs', '/about', '/news'][(id % 6) + 1] AS page FROM g)
SELECT id, "timestamp", page,
       '{"timestamp":"' || strftime("timestamp", '%d-%m-%Y %H:%M:%S:%g') || '","page":"' || page || '"}' AS value
FROM r
"""

# Generated transactions for seed 42: the same draws, the running sum of the gaps.
TRANSACTION_GENERATOR_JOB_SQL = """
WITH n AS (SELECT count(*) AS n FROM account_txns),
g AS (SELECT range AS id FROM n, range(n.n)),
d AS (
  SELECT id,
         (((id + CAST(42 * 97 + 1 AS BIGINT) * 1000003) * 48271) % 2147483647) AS x1,
         (((id + CAST(42 * 97 + 2 AS BIGINT) * 1000003) * 48271) % 2147483647) AS x2
  FROM g
), r AS (
  SELECT id, id % 5 + 1 AS account_id, ((x1 * x1) % 2147483647) % 1000 AS amount,
         CASE WHEN id = 0 THEN 0 ELSE 300 + ((x2 * x2) % 2147483647) % 58 + 1 END AS gap
  FROM d
), t AS (
  SELECT id, account_id, amount,
         TIMESTAMP '2000-01-01 01:00:00' + to_seconds(sum(gap) OVER (ORDER BY id)) AS transaction_time
  FROM r
)
SELECT id, account_id, amount, transaction_time,
       unhex(lpad(hex(account_id), 16, '0')) AS key,
       CAST(account_id AS VARCHAR) || ',' || CAST(amount AS VARCHAR) || ',' || strftime(transaction_time, '%Y-%m-%d %H:%M:%S') AS value
FROM t
"""

# Generated payments for seed 42, half a second apart from the first append second.
PAYMENT_GENERATOR_JOB_SQL = """
WITH s AS (SELECT count(*) AS n, date_trunc('second', min(timezone('UTC', "timestamp"))) AS start FROM pay_topic),
g AS (SELECT range AS id, s.start FROM s, range(s.n)),
d AS (
  SELECT id, start,
         (((id + CAST(42 * 97 + 1 AS BIGINT) * 1000003) * 48271) % 2147483647) AS x1,
         (((id + CAST(42 * 97 + 2 AS BIGINT) * 1000003) * 48271) % 2147483647) AS x2,
         (((id + CAST(42 * 97 + 3 AS BIGINT) * 1000003) * 48271) % 2147483647) AS x3
  FROM g
), r AS (
  SELECT CAST(epoch(start) AS BIGINT) + 1 + id AS "orderId",
         strftime(start + to_microseconds(id * 500000), '%Y-%m-%d %H:%M:%S') AS "createTime",
         CAST((x1 * x1) % 2147483647 AS DOUBLE) / 2147483647.0 * 100000.0 AS "payAmount",
         CAST(CASE WHEN ((x2 * x2) % 2147483647) % 10 < 9 THEN 0 ELSE 1 END AS INTEGER) AS "payPlatform",
         CAST(((x3 * x3) % 2147483647) % 7 AS INTEGER) AS "provinceId"
  FROM d
)
SELECT *, json_object('createTime', "createTime", 'orderId', "orderId", 'payAmount', "payAmount",
                      'payPlatform', "payPlatform", 'provinceId', "provinceId")::VARCHAR AS value
FROM r
"""


def _publish(spark: SparkSession, rows: DataFrame, name: str, key: str | None = None,
             timestamp: str | None = None, topic: str | None = None, offset: str = "id") -> DataFrame:
    """Write the generated rows, then their records to a topic folder; return the rows as written."""
    work = scratch_dir(spark, name)
    rows.write.parquet(f"{work}/rows")
    written = spark.read.parquet(f"{work}/rows")
    write_topic(to_envelope(written, "value", key=key, timestamp=timestamp, topic=topic, offset=offset),
                f"{work}/topic")
    return written


def click_generator_job(spark: SparkSession, folder: str, topic: str = "click_topic") -> DataFrame:
    """As many generated clicks as the stored click topic holds, published as JSON with no key."""
    prepare(spark)
    n = table(spark, folder, topic).count()
    return _publish(spark, generate.generate_clicks(spark, n), "click_generator_job", topic="click-input")


def transaction_generator_job(spark: SparkSession, folder: str, source: str = "account_txns") -> DataFrame:
    """As many generated transactions as the stored table holds, published as
    keyed CSV records with the event time as record timestamp."""
    prepare(spark)
    n = table(spark, folder, source).count()
    return _publish(spark, generate.generate_transactions(spark, n, SEED), "transaction_generator_job",
                    key="key", timestamp="transaction_time", topic="txn-csv")


def payment_generator_job(spark: SparkSession, folder: str, topic: str = "pay_topic") -> DataFrame:
    """As many generated payments as the stored payment topic holds, starting
    at its first append time (to the second), published as JSON with no key."""
    prepare(spark)
    stored = table(spark, folder, topic)
    n = stored.count()
    start = stored.select(F.date_trunc("second", F.min("timestamp"))).scalar()
    rows = generate.generate_payments(spark, n, start, SEED)
    return _publish(spark, rows, "payment_generator_job", topic="pay-json", offset="orderId")
