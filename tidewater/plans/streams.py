"""Streaming queries and jobs, run to the end of their input.

Each function starts the job on the stored tables in a fresh scratch folder
under the session's checkpoint root, lets it consume everything there (one
data micro-batch plus the trailing batch that moves the watermark), and
returns what its sink holds as a bounded DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.times import parse_event_time
from tidewater.plans import clicks as click_plans
from tidewater.plans import payments as pay_plans
from tidewater.plans import spend as spend_plans
from tidewater.operators import generate, ingest, publish, reports, windows
from tidewater.operators.accumulate import spend_bursts
from tidewater.operators.documents import TOTALS_INDEX
from tidewater.operators.serving import document_fields, index_scan
from tidewater.plans.common import CLICK_TOPIC, PAY_TOPIC, TXN_TOPIC, parsed_transactions, prepare, table
from tidewater.session import scratch_dir
from tidewater.sources import read_table_stream, read_topic_stream
from tidewater.streaming import archive
from tidewater.streaming import clicks as click_jobs
from tidewater.streaming import payments as pay_jobs
from tidewater.streaming import spend as spend_jobs
from tidewater.streaming.runner import UPDATE, await_all, start_foreach_batch, start_to_files


# What the streams hold once their input is consumed, stated over the tables.

TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp" FROM click_topic
"""

# Windows whose end is at most the largest valid event time minus 200 ms.
CLICK_COUNTS_EVENT_TIME_SQL = f"""
WITH s AS ({click_plans.CLICK_STATS_ROWS_SQL}),
v AS ({click_plans.CLICKS_SQL}),
m AS (SELECT max("timestamp") AS mx FROM v WHERE "timestamp" IS NOT NULL AND page IS NOT NULL)
SELECT s.* FROM s, m WHERE s."windowEnd" <= m.mx - INTERVAL 200 MILLISECOND
"""

# Clicks dated at most a minute after and an hour before their append time, in
# windows that no later one can fall into.
CLICK_COUNT_CLOCK_GUARD_SQL = f"""
WITH c AS (
  SELECT v."timestamp" AS t, v.page FROM ({click_plans.CLICKS_SQL}) v JOIN click_topic k USING ("partition", "offset")
  WHERE v.page IS NOT NULL AND v."timestamp" BETWEEN timezone('UTC', k."timestamp") - INTERVAL 1 HOUR
                                                 AND timezone('UTC', k."timestamp") + INTERVAL 1 MINUTE
), w AS (
  SELECT make_timestamp(CAST(floor(epoch_us(t) / 15000000) AS BIGINT) * 15000000) AS "windowStart", page,
         CAST(count(*) AS BIGINT) AS "count"
  FROM c GROUP BY 1, 2
)
SELECT "windowStart", "windowStart" + INTERVAL 15 SECOND AS "windowEnd", page, "count" FROM w
WHERE "windowStart" + INTERVAL 15 SECOND <= (SELECT max(t) FROM c) - INTERVAL 61 MINUTE
"""

# Every order once, as it was appended first, summed per province and day of creation.
PAYMENT_DAILY_INDEX_SQL = f"""
WITH p AS (
  SELECT q.*, c.create_ts, row_number() OVER (PARTITION BY "orderId" ORDER BY t."timestamp", "partition", "offset") AS place
  FROM ({pay_plans.PAYMENTS_SQL}) q JOIN pay_topic t USING ("partition", "offset")
  JOIN ({pay_plans.PAYMENT_CREATE_TIME_PARSE_SQL}) c USING ("partition", "offset")
  WHERE "orderId" IS NOT NULL AND "provinceId" BETWEEN 0 AND 6
)
SELECT 'platform_pay_amount_' || strftime(create_ts, '%Y-%m-%d') AS _index, province AS _id, province, sum("payAmount") AS pay_amount
FROM (SELECT *, {pay_plans.PROVINCE_NAME_SQL} AS province FROM p)
WHERE place = 1 AND create_ts IS NOT NULL GROUP BY ALL
"""

# The closed windows as JSON records of the output topic.
CLICK_STATS_PUBLISH_JSON_SQL = f"""
WITH s AS ({CLICK_COUNTS_EVENT_TIME_SQL})
SELECT "windowStart", page,
       '{{"windowStart":"' || strftime("windowStart", '%d-%m-%Y %H:%M:%S:%g') || '","windowEnd":"'
       || strftime("windowEnd", '%d-%m-%Y %H:%M:%S:%g') || '","page":' || to_json(page)::VARCHAR
       || ',"count":' || CAST("count" AS VARCHAR) || '}}' AS value
FROM s
"""

# Windows of the broker append time, every one emitted at the end of input.
CLICK_COUNTS_PROCESSING_TIME_SQL = """
WITH obj AS (
  SELECT timezone('UTC', "timestamp") AS arrival, decode(value) AS v FROM click_topic
  WHERE json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
), c AS (SELECT arrival, json_extract_string(v, '$.page') AS page FROM obj),
w AS (SELECT make_timestamp(CAST(floor(epoch_us(arrival) / 15000000) AS BIGINT) * 15000000) AS ws, page
      FROM c WHERE page IS NOT NULL)
SELECT ws AS "windowStart", ws + INTERVAL 15 SECOND AS "windowEnd", page, CAST(count(*) AS BIGINT) AS "count"
FROM w GROUP BY ws, page
"""

SPEND_REPORT_TUMBLING_SQL = f"""
WITH h AS ({spend_plans.SPEND_REPORT_HOURLY_SQL}),
m AS (SELECT max(timezone('UTC', transaction_time)) AS mx FROM account_txns
      WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL)
SELECT h.* FROM h, m WHERE h.log_ts + INTERVAL 1 HOUR <= m.mx - INTERVAL 5 SECOND
"""

# The stored report after upserting the hourly report of the CSV topic.
SPEND_REPORT_JOB_SQL = f"""
WITH b AS (SELECT account_id, log_ts, amount FROM ({spend_plans.TRANSACTIONS_HOURLY_FROM_TOPIC_SQL}) x),
h AS ({spend_plans.SPEND_REPORT_SCAN_SQL})
SELECT * FROM b
UNION ALL
SELECT h.* FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.account_id = h.account_id AND b.log_ts = h.log_ts)
"""

# The same with only the hours closed by a 5 s watermark behind the newest valid time.
SPEND_REPORT_TUMBLING_JOB_SQL = f"""
WITH t AS ({spend_plans.TOPIC_TRANSACTIONS_SQL}),
m AS (SELECT max(transaction_time) AS mx FROM t
      WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL),
r AS (SELECT account_id, log_ts, amount FROM ({spend_plans.TRANSACTIONS_HOURLY_FROM_TOPIC_SQL}) x),
b AS (SELECT r.* FROM r, m WHERE r.log_ts + INTERVAL 1 HOUR <= m.mx - INTERVAL 5 SECOND),
h AS ({spend_plans.SPEND_REPORT_SCAN_SQL})
SELECT * FROM b
UNION ALL
SELECT h.* FROM h WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.account_id = h.account_id AND b.log_ts = h.log_ts)
"""

# The stored report with the days from 10 to 16 February 2026 taken from the topic.
SPEND_REPORT_BACKFILL_SQL = f"""
WITH b AS (SELECT account_id, log_ts, amount FROM ({spend_plans.TRANSACTIONS_HOURLY_FROM_TOPIC_SQL}) x),
h AS ({spend_plans.SPEND_REPORT_SCAN_SQL})
SELECT * FROM b WHERE log_ts >= TIMESTAMP '2026-02-10' AND log_ts < TIMESTAMP '2026-02-17'
UNION ALL
SELECT * FROM h WHERE NOT (log_ts >= TIMESTAMP '2026-02-10' AND log_ts < TIMESTAMP '2026-02-17')
"""

# For every transaction: what the account spent in the same hour within ten minutes up to it.
SPEND_BURST_SQL = """
WITH t AS (
  SELECT account_id, amount, timezone('UTC', transaction_time) AS t FROM account_txns
  WHERE account_id IS NOT NULL AND amount IS NOT NULL AND transaction_time IS NOT NULL
), s AS (
  SELECT account_id, date_trunc('hour', t) AS "windowStart", t,
         sum(amount) OVER (PARTITION BY account_id, date_trunc('hour', t) ORDER BY t
                           RANGE BETWEEN INTERVAL 599999999 MICROSECOND PRECEDING AND CURRENT ROW)::BIGINT AS spent
  FROM t
), r AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, "windowStart" ORDER BY spent DESC, t) AS place FROM s
)
SELECT account_id, "windowStart", "windowStart" + INTERVAL 1 HOUR AS "windowEnd", spent AS peak, t AS peak_time FROM r WHERE place = 1
"""

TOPIC_ARCHIVE_SQL = """
WITH r AS (SELECT * FROM click_topic UNION ALL SELECT * FROM txn_topic UNION ALL SELECT * FROM pay_topic)
SELECT topic, "partition", CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*)::BIGINT AS records,
       min("offset") AS first_offset, max("offset") AS last_offset, sum(octet_length(value))::BIGINT AS value_bytes
FROM r GROUP BY 1, 2, 3
"""

PLATFORM_COUNTS_PER_MINUTE_SQL = f"""
WITH w AS ({pay_plans.PLATFORM_COUNTS_PER_MINUTE_BATCH_SQL}),
p AS ({pay_plans.PAYMENT_CREATE_TIME_PARSE_SQL}), q AS ({pay_plans.PAYMENTS_SQL}),
m AS (SELECT max(p.create_ts) AS mx FROM p JOIN q USING ("partition", "offset")
      WHERE p.create_ts IS NOT NULL AND q."payPlatform" IS NOT NULL)
SELECT w.* FROM w, m WHERE w."windowEnd" <= m.mx - INTERVAL 5 SECOND
"""


def topic_scan(spark: SparkSession, folder: str, topic: str = CLICK_TOPIC, starting: str = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored topic read as an unbounded table of envelopes, to its end."""
    prepare(spark)
    work = scratch_dir(spark, "topic_scan")
    df = read_topic_stream(spark, folder, topic, starting=starting, max_files_per_trigger=max_files_per_trigger)
    await_all(start_to_files(df, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(df.schema).parquet(f"{work}/out")


def click_counts_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Closed 15 s event-time windows per page, 200 ms watermark, append mode."""
    prepare(spark)
    work = scratch_dir(spark, "click_counts_event_time")
    parsed = ingest.parse_clicks(read_topic_stream(spark, folder, CLICK_TOPIC))
    counts = click_jobs.event_time_counts(ingest.valid_clicks(parsed))
    await_all(start_to_files(counts, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(counts.schema).parquet(f"{work}/out")


def _click_job(spark: SparkSession, folder: str, event_time: bool) -> tuple[str, DataFrame]:
    prepare(spark)
    work = scratch_dir(spark, "click_event_count_job")
    click_jobs.run_click_event_count(spark, folder, CLICK_TOPIC, f"{work}/output-topic", f"{work}/checkpoint",
                                     quarantine=f"{work}/quarantine", event_time=event_time, finished=True)
    return work, click_jobs.read_stats_records(spark, f"{work}/output-topic")


def click_event_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The click count job in event-time mode, read back from its output topic."""
    _, stats = _click_job(spark, folder, event_time=True)
    return stats.select("windowStart", "windowEnd", "page", "count")


def click_count_clock_guard_job(spark: SparkSession, folder: str, ahead: str = "1 minute",
                                behind: str = "1 hour") -> DataFrame:
    """The event-time click job with every late click counted, and clicks dated
    more than ``ahead`` after or ``behind`` before their append time set aside."""
    prepare(spark)
    work = scratch_dir(spark, "click_count_clock_guard_job")
    click_jobs.run_click_event_count(spark, folder, CLICK_TOPIC, f"{work}/output-topic", f"{work}/checkpoint",
                                     quarantine=f"{work}/quarantine", guard=(ahead, behind))
    return click_jobs.read_stats_records(spark, f"{work}/output-topic").drop("value")


def click_stats_publish_json(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON records the event-time click job appended to its output topic."""
    _, stats = _click_job(spark, folder, event_time=True)
    return stats.select("windowStart", "page", "value")


def click_event_count_processing_time_job(spark: SparkSession, folder: str) -> DataFrame:
    """The click count job in its default mode: windows of arrival time."""
    _, stats = _click_job(spark, folder, event_time=False)
    return stats.select("windowStart", "windowEnd", "page", "count")


def click_counts_processing_time(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks per page in 15 s windows of arrival (broker) time, every window emitted."""
    return click_event_count_processing_time_job(spark, folder)


def spend_report_tumbling(spark: SparkSession, folder: str) -> DataFrame:
    """Final hourly windows of the bounded transactions read as a stream."""
    prepare(spark)
    work = scratch_dir(spark, "spend_report_tumbling")
    txns = read_table_stream(spark, folder, "account_txns")
    report = reports.tumbling_spend_report(txns, "1 hour", "5 seconds")
    await_all(start_to_files(report, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(report.schema).parquet(f"{work}/out")


def spend_report_hourly_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly report kept current on a stream; the latest total per key."""
    prepare(spark)
    work = scratch_dir(spark, "spend_report_hourly_stream")
    txns = read_table_stream(spark, folder, "account_txns")
    out = spend_jobs.report_table(f"{work}/report")
    await_all(spend_jobs.start_report(spark, txns, out, f"{work}/checkpoint"))
    return out.read(spark)


def spend_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The spend job over the CSV topic, upserting into the stored report."""
    prepare(spark)
    work = scratch_dir(spark, "spend_report_job")
    out = spend_jobs.run_spend_report(spark, folder, TXN_TOPIC, f"{work}/report", f"{work}/checkpoint",
                                      history=table(spark, folder, "spend_history"),
                                      quarantine=f"{work}/quarantine")
    return out.read(spark)


def spend_report_tumbling_job(spark: SparkSession, folder: str) -> DataFrame:
    """The spend job with final hourly windows appended into the stored report."""
    prepare(spark)
    work = scratch_dir(spark, "spend_report_tumbling_job")
    out = spend_jobs.run_spend_report(spark, folder, TXN_TOPIC, f"{work}/report", f"{work}/checkpoint",
                                      history=table(spark, folder, "spend_history"),
                                      quarantine=f"{work}/quarantine", tumbling=True)
    return out.read(spark)


def spend_report_backfill_job(spark: SparkSession, folder: str, first: dt.date = dt.date(2026, 2, 10),
                              last: dt.date = dt.date(2026, 2, 16)) -> DataFrame:
    """The stored report after the days ``first`` to ``last`` were made anew
    from the transaction topic."""
    prepare(spark)
    work = scratch_dir(spark, "spend_report_backfill_job")
    report = spend_jobs.report_table(f"{work}/report")
    report.seed(spark, table(spark, folder, "spend_history"))
    spend_jobs.backfill_report(report, parsed_transactions(spark, folder), first, last, f"{work}/quarantine")
    return spend_jobs.stored_report(spark, report)


def spend_burst_job(spark: SparkSession, folder: str) -> DataFrame:
    """The largest spend within any ten minutes, per account and hour, by a
    user's own accumulator."""
    return spend_bursts(table(spark, folder, "account_txns"))


def topic_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of an archive of all three topics, taken from the archive."""
    prepare(spark)
    work = scratch_dir(spark, "topic_archive_job")
    archive.run_archive(spark, folder, [CLICK_TOPIC, TXN_TOPIC, PAY_TOPIC], f"{work}/archive", f"{work}/checkpoint")
    return archive.manifest(archive.read_archive(spark, f"{work}/archive"))


def platform_counts_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per platform in one-minute windows of createTime, 5 s watermark."""
    prepare(spark)
    work = scratch_dir(spark, "platform_counts_per_minute")
    p = ingest.payments(ingest.parse_payments(read_topic_stream(spark, folder, PAY_TOPIC)))
    timed = (p.withColumn("create_ts", parse_event_time(F.col("createTime")))
             .where(F.col("create_ts").isNotNull() & F.col("payPlatform").isNotNull())
             .withWatermark("create_ts", "5 seconds"))
    counts = windows.window_aggregate(timed, "create_ts", "1 minute", ["payPlatform"],
                                      [F.count(F.lit(1)).alias("count")])
    await_all(start_to_files(counts, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(counts.schema).parquet(f"{work}/out")


def province_pay_running(spark: SparkSession, folder: str) -> DataFrame:
    """Running province totals in update mode; the latest total per province."""
    prepare(spark)
    work = scratch_dir(spark, "province_pay_running")
    located = ingest.located_payments(ingest.parse_payments(read_topic_stream(spark, folder, PAY_TOPIC)))
    totals = pay_jobs.running_totals(spark, located)
    out = pay_jobs.province_table(f"{work}/totals")
    await_all(start_foreach_batch(totals, out.sink(), f"{work}/checkpoint", UPDATE))
    return out.read(spark)


def payment_province_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The payment job over the JSON topic, upserting province documents; the
    documents of its target index afterwards."""
    prepare(spark)
    work = scratch_dir(spark, "payment_province_totals_job")
    out = pay_jobs.run_province_totals(spark, folder, PAY_TOPIC, f"{work}/index", f"{work}/checkpoint",
                                       docs=table(spark, folder, "pay_index_docs"),
                                       quarantine=f"{work}/quarantine")
    return document_fields(out.read(spark).where(F.col("_index") == TOTALS_INDEX))


def payment_orders_job(spark: SparkSession, folder: str) -> DataFrame:
    """The order job over the JSON topic; its table of orders afterwards."""
    prepare(spark)
    work = scratch_dir(spark, "payment_orders_job")
    return pay_jobs.run_payment_orders(spark, folder, PAY_TOPIC, f"{work}/orders", f"{work}/checkpoint",
                                       f"{work}/quarantine").read(spark)


def payment_daily_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Province totals in one index per day, each order counted once; the
    documents of all days afterwards."""
    prepare(spark)
    work = scratch_dir(spark, "payment_daily_index_job")
    index = pay_jobs.run_daily_index(spark, folder, PAY_TOPIC, f"{work}/index", f"{work}/orders", f"{work}/checkpoint",
                                     f"{work}/quarantine")
    return index_scan(pay_jobs.read_daily_index(spark, index))


def click_generate_and_count_job(spark: SparkSession, folder: str, extra: int = 15_000) -> DataFrame:
    """Generated clicks, ``extra`` more than the stored topic has records,
    published as a topic, counted from there in event-time windows and read
    back from the output topic."""
    prepare(spark)
    work = scratch_dir(spark, "click_generate_and_count_job")
    clicks = generate.generate_clicks(spark, table(spark, folder, CLICK_TOPIC).count() + extra)
    publish.write_topic(publish.to_envelope(clicks, topic="click-input", offset="id"), f"{work}/{CLICK_TOPIC}.parquet")
    click_jobs.run_click_event_count(spark, work, CLICK_TOPIC, f"{work}/output-topic", f"{work}/checkpoint")
    return click_jobs.read_stats_records(spark, f"{work}/output-topic").drop("value")
