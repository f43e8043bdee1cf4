"""Spend pipeline queries in batch: CSV ingest, hourly report, upsert, gauge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import ingest, publish, reports, serving, windows
from tidewater.operators.ranking import top_k
from tidewater.plans.common import newest_report_hour_end, parsed_transactions, published, table
from tidewater.session import materialize

ACCOUNT_TXNS = "account_txns"
SPEND_HISTORY = "spend_history"

# Transactions with no null field, times as naive UTC.
_COMPLETE_TXNS_SQL = """
SELECT account_id, amount, timezone('UTC', transaction_time) AS transaction_time FROM account_txns
WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL
"""

SPEND_REPORT_HOURLY_SQL = f"""
WITH t AS ({_COMPLETE_TXNS_SQL})
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM t GROUP BY 1, 2
"""

ACCOUNT_SPEND_DAILY_SQL = f"""
WITH t AS ({_COMPLETE_TXNS_SQL})
SELECT account_id, date_trunc('day', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM t GROUP BY 1, 2
"""

WINDOW_AGGREGATE_CUSTOM_SQL = f"""
WITH t AS ({_COMPLETE_TXNS_SQL})
SELECT account_id, date_trunc('hour', transaction_time) AS "windowStart",
       date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS "windowEnd",
       CAST(count(*) AS BIGINT) AS n, CAST(sum(amount) AS BIGINT) AS total
FROM t GROUP BY 1, 2
"""

SPEND_REPORT_SCAN_SQL = """
SELECT account_id, timezone('UTC', log_ts) AS log_ts, amount FROM spend_history
"""

SPEND_REPORT_UPSERT_SQL = f"""
WITH b AS ({SPEND_REPORT_HOURLY_SQL}), h AS ({SPEND_REPORT_SCAN_SQL})
SELECT * FROM b
UNION ALL
SELECT h.* FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.account_id = h.account_id AND b.log_ts = h.log_ts)
"""

TOP_ACCOUNTS_BY_SPEND_SQL = """
WITH s AS (SELECT account_id, CAST(sum(amount) AS BIGINT) AS value FROM spend_history GROUP BY 1),
r AS (SELECT account_id, value, row_number() OVER (ORDER BY value DESC, account_id ASC) AS rnk FROM s)
SELECT CAST(rnk AS INTEGER) AS rank, account_id, value FROM r WHERE rnk <= 10
"""

# One point per account; the query time is the end of the newest stored hour.
ACCOUNT_SPEND_TOTAL_SQL = f"""
WITH h AS ({SPEND_REPORT_SCAN_SQL})
SELECT (SELECT max(log_ts) FROM h) + INTERVAL 1 HOUR AS "time", CAST(account_id AS VARCHAR) AS metric,
       CAST(sum(amount) AS BIGINT) AS value
FROM h GROUP BY account_id
"""

ACCOUNT_SPEND_GAUGE_SQL = f"""
WITH s AS ({ACCOUNT_SPEND_TOTAL_SQL})
SELECT metric, avg(value) AS mean, CASE WHEN avg(value) >= 80 THEN 'red' ELSE 'green' END AS band
FROM s GROUP BY metric
"""

SPEND_DASHBOARD_JOB_SQL = f"""
WITH s AS ({ACCOUNT_SPEND_TOTAL_SQL})
SELECT "time", metric, value, CAST(value AS DOUBLE) AS mean, CASE WHEN value >= 80 THEN 'red' ELSE 'green' END AS band
FROM s
"""

SPEND_GAUGE_FROM_TRANSACTIONS_SQL = f"""
WITH h AS ({SPEND_REPORT_HOURLY_SQL})
SELECT (SELECT max(log_ts) FROM h) + INTERVAL 1 HOUR AS "time", CAST(account_id AS VARCHAR) AS metric,
       CAST(sum(amount) AS BIGINT) AS value,
       CASE WHEN sum(amount) >= 80 THEN 'red' ELSE 'green' END AS band
FROM h GROUP BY account_id
"""

# Complete transactions as keyed CSV records, to the second.
TRANSACTIONS_PUBLISH_CSV_SQL = f"""
WITH t AS ({_COMPLETE_TXNS_SQL})
SELECT unhex(lpad(hex(account_id), 16, '0')) AS key,
       CAST(account_id AS VARCHAR) || ',' || CAST(amount AS VARCHAR) || ',' || strftime(transaction_time, '%Y-%m-%d %H:%M:%S') AS value,
       transaction_time AS "timestamp"
FROM t
"""

# Transactions from the CSV topic: exactly three fields, all present and valid.
TOPIC_TRANSACTIONS_SQL = r"""
WITH f AS (
  SELECT string_split(decode(value), ',') AS p FROM txn_topic
), g AS (
  SELECT p[1] AS a, p[2] AS m, p[3] AS t FROM f WHERE len(p) = 3
)
SELECT TRY_CAST(a AS BIGINT) AS account_id, TRY_CAST(m AS BIGINT) AS amount,
       coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(t, '%Y-%m-%d %H:%M:%S')) AS transaction_time
FROM g
WHERE regexp_full_match(a, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
  AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
"""

# The typed table: three fields, each empty (null) or valid.
TRANSACTIONS_INGEST_CSV_SQL = r"""
WITH f AS (
  SELECT "partition", "offset", string_split(decode(value), ',') AS p FROM txn_topic
), g AS (
  SELECT "partition", "offset", p[1] AS a, p[2] AS m, p[3] AS t FROM f WHERE len(p) = 3
), v AS (
  SELECT "partition", "offset",
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS account_id,
         CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS amount,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?')
              THEN coalesce(try_strptime(t, '%Y-%m-%d %H:%M:%S.%g'), try_strptime(t, '%Y-%m-%d %H:%M:%S')) END
           AS transaction_time,
         a, m, t
  FROM g
)
SELECT "partition", "offset", account_id, amount, transaction_time FROM v
WHERE (a = '' OR account_id IS NOT NULL) AND (m = '' OR amount IS NOT NULL) AND (t = '' OR transaction_time IS NOT NULL)
"""

TRANSACTIONS_HOURLY_FROM_TOPIC_SQL = f"""
WITH t AS ({TOPIC_TRANSACTIONS_SQL})
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, CAST(sum(amount) AS BIGINT) AS amount,
       CAST(count(*) AS BIGINT) AS n
FROM t WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL GROUP BY 1, 2
"""


def account_txns(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, ACCOUNT_TXNS)


def spend_history(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, SPEND_HISTORY)


def spend_report_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Amounts per account and UTC hour, labelled with the hour's start."""
    return reports.spend_report(account_txns(spark, folder), "hour")


def spend_report_bounded_test(spark: SparkSession, folder: str) -> DataFrame:
    """The report transform run over the bounded transactions table."""
    return reports.spend_report(account_txns(spark, folder), "hour")


def account_spend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The same report with a one-day period."""
    return reports.spend_report(account_txns(spark, folder), "day")


def window_aggregate_custom(spark: SparkSession, folder: str) -> DataFrame:
    """A user's mergeable aggregate (row count and amount sum) per account and
    hour, then a finisher that sees the key and both window bounds."""
    txns = reports.complete_rows(account_txns(spark, folder))

    def finish(df: DataFrame) -> DataFrame:
        return df.select("account_id", "windowStart", "windowEnd", "n", "total")

    return windows.window_aggregate(txns, "transaction_time", "1 hour", ["account_id"],
                                    [F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total")], finish)


def transactions_ingest_csv(spark: SparkSession, folder: str, view: str = "transactions") -> DataFrame:
    """Typed transactions from the CSV topic, registered as a named table."""
    df = ingest.transactions(parsed_transactions(spark, folder))
    df.createOrReplaceTempView(view)
    return df


def transactions_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """CSV transaction records set aside, with their envelope and the first reason."""
    return ingest.quarantined(parsed_transactions(spark, folder))


def transactions_hourly_from_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly report straight from the CSV topic, with the record count."""
    txns = ingest.complete_transactions(parsed_transactions(spark, folder))
    return reports.spend_report(txns, "hour", with_count=True)


def transactions_publish_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Complete transactions written to a topic as keyed CSV records, with the
    event time as the record timestamp."""
    records = publish.transaction_records(reports.complete_rows(account_txns(spark, folder)))
    return published(spark, records, "transactions_publish_csv", "txn-csv", key="key", timestamp="timestamp")


def spend_report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report, read back unchanged."""
    return spend_history(spark, folder).select("account_id", "log_ts", "amount")


def spend_report_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report after merging the hourly report of the transactions."""
    batch = materialize(reports.refuse_nulls(spend_report_hourly(spark, folder)))
    return reports.upsert(spend_report_scan(spark, folder), batch)


def account_spend_total(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """One point per account over the whole stored report, at the query time
    ``as_of`` or else the end of the newest stored hour."""
    report = spend_report_scan(spark, folder)
    return serving.account_series(report, as_of or newest_report_hour_end(report))


def account_spend_gauge(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's series reduced to its mean and banded at 80."""
    return serving.gauge(account_spend_total(spark, folder))


def spend_dashboard_job(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The spend gauge panel: point, mean and band per account; ``as_of`` as above."""
    report = spend_report_scan(spark, folder)
    return serving.spend_dashboard(report, as_of or newest_report_hour_end(report))


def top_accounts_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts with the largest stored spend."""
    totals = spend_report_scan(spark, folder).groupBy("account_id").agg(F.sum("amount").alias("value"))
    return top_k(totals, "account_id", "value", 10).select("rank", "account_id", "value")


def spend_gauge_from_transactions(spark: SparkSession, folder: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Hourly report, per-account total and band, straight from transactions."""
    report = spend_report_hourly(spark, folder)
    series = serving.account_series(report, as_of or newest_report_hour_end(report))
    return series.select("time", "metric", "value", serving.band(F.col("value")).alias("band"))


SPEND_GAUGE_HISTORY_SQL = f"""
WITH h AS ({SPEND_REPORT_SCAN_SQL}),
r AS (SELECT log_ts AS time, CAST(account_id AS VARCHAR) AS metric,
             CAST(sum(amount) OVER (PARTITION BY account_id ORDER BY log_ts) AS BIGINT) AS value FROM h)
SELECT *, CASE WHEN value >= 80 THEN 'red' ELSE 'green' END AS band FROM r
"""


def spend_gauge_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each account's gauge moved: its running total and band after every
    stored hour."""
    so_far = F.sum("amount").over(Window.partitionBy("account_id").orderBy("log_ts"))
    series = spend_report_scan(spark, folder).select(
        F.col("log_ts").alias("time"), F.col("account_id").cast("string").alias("metric"), so_far.alias("value"))
    return series.withColumn("band", serving.band(F.col("value")))


SPEND_REPORT_AUDIT_SQL = f"""
WITH h AS ({SPEND_REPORT_SCAN_SQL}), t AS ({TRANSACTIONS_HOURLY_FROM_TOPIC_SQL})
SELECT account_id, log_ts, h.amount AS stored, t.amount AS recomputed,
       CASE WHEN h.amount IS NULL THEN 'missing' WHEN t.amount IS NULL THEN 'surplus' ELSE 'different' END AS status
FROM h FULL JOIN t USING (account_id, log_ts) WHERE h.amount IS DISTINCT FROM t.amount
"""


def spend_report_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts and hours where the stored report and the transaction topic
    disagree: not stored (``missing``), only stored (``surplus``) or with
    another amount (``different``)."""
    stored = spend_report_scan(spark, folder).withColumnRenamed("amount", "stored")
    recomputed = transactions_hourly_from_topic(spark, folder).select(
        "account_id", "log_ts", F.col("amount").alias("recomputed"))
    status = (F.when(F.col("stored").isNull(), "missing").when(F.col("recomputed").isNull(), "surplus")
              .otherwise("different"))
    return (stored.join(recomputed, ["account_id", "log_ts"], "full")
            .where(~F.col("stored").eqNullSafe(F.col("recomputed"))).withColumn("status", status))
