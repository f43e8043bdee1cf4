"""Queries without reference SQL: exact round trips and brute-force checks at sf0.01."""

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.functions.records import long_from_key
from tidewater.operators import ingest, reports
from tidewater.plans import payments, spend, streams
from tidewater.schemas import ENVELOPE


def as_topic(df, value_col="value"):
    """Rows with a text value as topic records, keeping their record id."""
    return df.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col(value_col), "UTF-8").alias("value"),
                     F.lit("t").alias("topic"), "partition", "offset",
                     F.lit(None).cast("timestamp").alias("timestamp")).select(*[f.name for f in ENVELOPE.fields])


def test_window_records_parse_back_to_the_window_rows(spark, sf001):
    from tidewater.schemas import CLICK_STATS
    out = streams.click_stats_publish_json(spark, sf001)
    parsed = out.select(F.from_json("value", CLICK_STATS, {"timestampFormat": "dd-MM-yyyy HH:mm:ss:SSS"}).alias("r"),
                        "windowStart", "page")
    assert parsed.where((F.col("r.windowStart") != F.col("windowStart")) | (F.col("r.page") != F.col("page"))).count() == 0
    assert_same_rows(parsed.select("r.*").toPandas(), streams.click_counts_event_time(spark, sf001).toPandas())
    assert out.where(~F.col("value").startswith('{"windowStart":')).count() == 0


def test_payment_records_parse_back_exactly(spark, sf001):
    published = payments.payments_publish_json(spark, sf001)
    back = ingest.payments(ingest.parse_payments(as_topic(published)))
    assert_same_rows(back.toPandas(), payments.payments_ingest_json(spark, sf001).toPandas(), rel=0)


def test_transaction_records_parse_back_to_the_second(spark, sf001):
    records = spend.transactions_publish_csv(spark, sf001)
    back = records.select(long_from_key(F.col("key")).alias("key_id"), F.split("value", ",").alias("f"), "timestamp")
    rows = back.select("key_id", F.col("f")[0].cast("bigint").alias("account_id"), F.col("f")[1].cast("bigint").alias("amount"),
                       F.to_timestamp(F.col("f")[2]).alias("t"), F.date_trunc("second", "timestamp").alias("event_second"))
    assert rows.where((F.col("key_id") != F.col("account_id")) | (F.col("t") != F.col("event_second"))).count() == 0
    expected = reports.complete_rows(spend.account_txns(spark, sf001)).select(
        "account_id", "amount", F.date_trunc("second", "transaction_time").alias("t"))
    assert_same_rows(rows.select("account_id", "amount", "t").toPandas(), expected.toPandas())


def test_spend_dashboard_rows_agree(spark, sf001):
    dash = spend.spend_dashboard_job(spark, sf001)
    assert dash.where((F.col("mean") != F.col("value").cast("double"))
                      | (F.col("band") != F.when(F.col("value") >= 80, "red").otherwise("green"))).count() == 0
    totals = spend.spend_report_scan(spark, sf001).groupBy(F.col("account_id").cast("string").alias("metric")).agg(
        F.sum("amount").alias("value"))
    assert_same_rows(dash.select("metric", "value").toPandas(), totals.toPandas())
    gauge = spend.account_spend_gauge(spark, sf001)
    assert_same_rows(gauge.toPandas(), dash.select("metric", "mean", "band").toPandas())


def test_gauge_from_transactions_equals_hourly_then_total(spark, sf001):
    got = spend.spend_gauge_from_transactions(spark, sf001)
    totals = reports.complete_rows(spend.account_txns(spark, sf001)).groupBy(
        F.col("account_id").cast("string").alias("metric")).agg(F.sum("amount").alias("value"))
    assert_same_rows(got.select("metric", "value").toPandas(), totals.toPandas())
    assert got.select("time").distinct().count() == 1


def test_udf_query_equals_lookup_query(spark, sf001):
    udf_rows = payments.province_udf_sql(spark, sf001)
    located = payments.payments_with_province(spark, sf001)
    kept = udf_rows.where(F.col("province").isNotNull())
    assert_same_rows(kept.toPandas(), located.toPandas(), rel=0)
    assert udf_rows.count() == payments.payments_ingest_json(spark, sf001).count()


def test_payment_dashboard_panels(spark, sf001):
    dash = payments.payment_dashboard_job(spark, sf001)
    by_sum = dash.where("panel = 'sum'").select("rank", "province", "value")
    by_max = dash.where("panel = 'max'").select("rank", "province", "value")
    assert_same_rows(by_sum.toPandas(), payments.top_provinces_by_sum(spark, sf001).toPandas())
    assert_same_rows(by_max.toPandas(), payments.top_provinces_by_max(spark, sf001).toPandas())
    shares = dash.where("panel = 'sum'").agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-12
