"""Streaming queries equal their batch definitions once the input is consumed."""

import datetime as dt
import glob

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tidewater.operators import ingest, reports
from tidewater.plans import payments, spend, streams
from tidewater.plans.common import parsed_clicks, parsed_payments
from tidewater.functions.times import parse_event_time
from tidewater.operators import windows


def closed(df, end_col, max_time, delay):
    return df.where(F.col(end_col) <= F.lit(max_time) - F.expr(f"INTERVAL {delay}"))


def test_published_stats_parse_back(spark, sf001):
    out = streams.click_stats_publish_json(spark, sf001)
    assert out.columns == ["windowStart", "page", "value"]
    sample = out.limit(50).collect()
    for row in sample:
        assert row.value.startswith('{"windowStart":"')
        assert '"count":' in row.value


def test_processing_time_counts_equal_batch_over_arrival_time(spark, sf001):
    stream = streams.click_counts_processing_time(spark, sf001)
    p = parsed_clicks(spark, sf001)
    arrivals = ingest.accepted(p.withColumnRenamed("timestamp", "arrival"), ["arrival", "page"]).where(
        F.col("page").isNotNull())
    batch = windows.click_counts(arrivals, "15 seconds", time_col="arrival")
    assert_same_rows(stream.toPandas(), batch.toPandas())


def test_tumbling_report_emits_closed_hours(spark, sf001):
    stream = streams.spend_report_tumbling(spark, sf001)
    batch = spend.spend_report_hourly(spark, sf001).withColumn("_end", F.col("log_ts") + F.expr("INTERVAL 1 HOUR"))
    m = reports.complete_rows(spend.account_txns(spark, sf001)).agg(F.max("transaction_time")).first()[0]
    expected = closed(batch, "_end", m, "5 SECONDS").drop("_end")
    assert_same_rows(stream.toPandas(), expected.toPandas())


def test_hourly_stream_latest_totals_equal_batch(spark, sf001):
    stream = streams.spend_report_hourly_stream(spark, sf001)
    assert_same_rows(stream.select("account_id", "log_ts", "amount").toPandas(),
                     spend.spend_report_hourly(spark, sf001).toPandas())


def test_spend_job_upserts_topic_report(spark, sf001):
    job = streams.spend_report_job(spark, sf001)
    report = spend.transactions_hourly_from_topic(spark, sf001).drop("n")
    expected = reports.upsert(spend.spend_report_scan(spark, sf001), report)
    assert_same_rows(job.toPandas(), expected.toPandas())


def test_platform_counts_stream_equal_closed_batch_windows(spark, sf001):
    stream = streams.platform_counts_per_minute(spark, sf001)
    batch = payments.platform_counts_per_minute_batch(spark, sf001)
    p = ingest.payments(parsed_payments(spark, sf001))
    m = (p.select(parse_event_time(F.col("createTime")).alias("t"), "payPlatform")
         .where("t IS NOT NULL AND payPlatform IS NOT NULL").agg(F.max("t")).first()[0])
    assert_same_rows(stream.toPandas(), closed(batch, "windowEnd", m, "5 SECONDS").toPandas())


def test_running_province_totals_equal_batch(spark, sf001):
    stream = streams.province_pay_running(spark, sf001)
    assert_same_rows(stream.toPandas(), payments.province_pay_total(spark, sf001).toPandas(), rel=1e-9)


def test_payment_job_documents_equal_batch_upsert(spark, sf001):
    job = streams.payment_province_totals_job(spark, sf001)
    batch = payments.province_totals_upsert(spark, sf001).where(F.col("_index") == "platform_pay_amount_1")
    assert_same_rows(job.toPandas(), batch.toPandas(), rel=1e-9)


def test_topic_scan_keeps_every_record(spark, sf001):
    scanned = streams.topic_scan(spark, sf001, topic="pay_topic", max_files_per_trigger=1)
    stored = spark.read.parquet(f"{sf001}/pay_topic.parquet")
    assert scanned.count() == stored.count()
    assert scanned.exceptAll(stored).count() == 0


def test_tumbling_spend_job_upserts_closed_hours(spark, sf001):
    job = streams.spend_report_tumbling_job(spark, sf001)
    report = spend.transactions_hourly_from_topic(spark, sf001).drop("n")
    from tidewater.plans.common import parsed_transactions
    m = ingest.complete_transactions(parsed_transactions(spark, sf001)).agg(F.max("transaction_time")).first()[0]
    closed_hours = closed(report.withColumn("_end", F.col("log_ts") + F.expr("INTERVAL 1 HOUR")), "_end", m,
                          "5 SECONDS").drop("_end")
    expected = reports.upsert(spend.spend_report_scan(spark, sf001), closed_hours)
    assert_same_rows(job.toPandas(), expected.toPandas())


def test_a_failing_stream_stops_its_siblings(spark, sf001, tmp_path):
    from tidewater.sources import read_topic_stream
    from tidewater.streaming.runner import await_all, heartbeat, start_to_files
    strict = ingest.strict(ingest.parse_clicks(read_topic_stream(spark, sf001, "click_topic")), "click")
    failing = start_to_files(strict.select("partition", "offset"), str(tmp_path / "a"), str(tmp_path / "ca"))
    running = start_to_files(heartbeat(spark, "t"), str(tmp_path / "b"), str(tmp_path / "cb"),
                             trigger={"processingTime": "1 second"})
    with pytest.raises(Exception, match="malformed click record"):
        await_all(running, failing, timeout_s=120)
    assert not running.isActive and not failing.isActive


def test_latest_start_reads_only_records_appended_after_the_first_start(spark, tmp_path):
    from tidewater.schemas import ENVELOPE
    from tidewater.sources import read_topic_stream
    from tidewater.streaming.runner import await_all, start_to_files
    folder, topic = str(tmp_path), str(tmp_path / "t.parquet")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def append(offset, appended):
        spark.createDataFrame([(None, b"{}", "t", 0, offset, appended)], ENVELOPE).write.mode("append").parquet(topic)

    append(0, now - dt.timedelta(hours=1))          # stored before the job starts: skipped
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")

    def run():
        df = read_topic_stream(spark, folder, "t", starting="latest", checkpoint=ck)
        await_all(start_to_files(df, out, f"{ck}/q"))

    run()
    append(1, now + dt.timedelta(seconds=30))       # arrives after the first start
    run()                                           # a restart keeps the first start position
    assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [1]


def _clicks_per_page(spark, folder):
    from tidewater.plans.common import parsed_clicks
    return ingest.accepted(parsed_clicks(spark, folder), ["page"]).where("page IS NOT NULL").groupBy("page").count()


def test_topic_scan_with_a_per_trigger_limit_keeps_every_record(spark, sf001, tmp_path):
    stored = spark.read.parquet(f"{sf001}/pay_topic.parquet")
    stored.repartition(7).write.parquet(str(tmp_path / "pay_topic.parquet"))
    scanned = streams.topic_scan(spark, str(tmp_path), topic="pay_topic", max_files_per_trigger=2)
    assert scanned.count() == stored.count()
    assert scanned.exceptAll(stored).count() == 0 and stored.exceptAll(scanned).count() == 0


def test_generated_clicks_are_counted_from_their_topic(spark, sf001):
    rows = streams.click_generate_and_count_job(spark, sf001).collect()
    assert len(rows) >= 12 and {r["count"] for r in rows} == {1000}
