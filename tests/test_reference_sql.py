"""Each query against the DuckDB SQL that states its result, at sf0.01."""

import pytest

from tests.compare import assert_same_rows
from tidewater.plans import generators, payments, spend, streams

# Jobs that write tables or run a user's Python code.
STORED_CASES = [
    (streams.spend_burst_job, streams.SPEND_BURST_SQL),
    (streams.payment_daily_index_job, streams.PAYMENT_DAILY_INDEX_SQL),
    (streams.spend_report_backfill_job, streams.SPEND_REPORT_BACKFILL_SQL),
    (streams.topic_archive_job, streams.TOPIC_ARCHIVE_SQL),
]

# Streams and jobs, run to the end of their input.
JOB_CASES = [
    (streams.topic_scan, streams.TOPIC_SCAN_SQL),
    (streams.click_counts_event_time, streams.CLICK_COUNTS_EVENT_TIME_SQL),
    (streams.click_stats_publish_json, streams.CLICK_STATS_PUBLISH_JSON_SQL),
    (streams.click_event_count_job, streams.CLICK_COUNTS_EVENT_TIME_SQL),
    (streams.click_counts_processing_time, streams.CLICK_COUNTS_PROCESSING_TIME_SQL),
    (streams.click_count_clock_guard_job, streams.CLICK_COUNT_CLOCK_GUARD_SQL),
    (streams.spend_report_tumbling, streams.SPEND_REPORT_TUMBLING_SQL),
    (streams.spend_report_hourly_stream, spend.SPEND_REPORT_HOURLY_SQL),
    (streams.spend_report_job, streams.SPEND_REPORT_JOB_SQL),
    (streams.spend_report_tumbling_job, streams.SPEND_REPORT_TUMBLING_JOB_SQL),
    (streams.platform_counts_per_minute, streams.PLATFORM_COUNTS_PER_MINUTE_SQL),
    (generators.click_generator_job, generators.CLICK_GENERATOR_JOB_SQL),
    (generators.transaction_generator_job, generators.TRANSACTION_GENERATOR_JOB_SQL),
    (generators.payment_generator_job, generators.PAYMENT_GENERATOR_JOB_SQL),
]


@pytest.mark.parametrize("query,sql", JOB_CASES, ids=[c[0].__name__ for c in JOB_CASES])
def test_jobs_match_reference_sql(spark, duck, sf001, query, sql):
    actual = query(spark, sf001).toPandas()
    expected = duck.execute(sql).df()
    assert_same_rows(actual, expected, rel=0)
