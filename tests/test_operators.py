"""Operators on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.provinces import province_name, register_province_function
from tidewater.functions.records import long_from_key
from tidewater.operators import generate, ingest, publish, reports, windows
from tidewater.operators.ranking import top_k
from tidewater.schemas import ENVELOPE

T = dt.datetime


def envelope(spark, values, topic="t", keys=None):
    rows = [(None if keys is None else keys[i], v.encode("utf-8") if v is not None else None, topic, 0, i,
             T(2026, 3, 2, 0, 0, 0)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


# --- spend report ---------------------------------------------------------

GOLDEN_TXNS = [(1, 188, T(2020, 1, 1, 0, 12)), (1, 379, T(2020, 1, 1, 0, 53)),
               (2, 374, T(2020, 1, 1, 0, 47)), (2, 351, T(2020, 1, 1, 0, 32)),
               (3, 112, T(2020, 1, 1, 0, 36)), (3, 320, T(2020, 1, 1, 0, 31)),
               (4, 478, T(2020, 1, 1, 0, 3)), (4, 259, T(2020, 1, 1, 0, 19)),
               (5, 208, T(2020, 1, 1, 0, 8)), (5, 273, T(2020, 1, 1, 0, 42))]


def txns(spark, rows):
    return spark.createDataFrame(rows, "account_id BIGINT, amount BIGINT, transaction_time TIMESTAMP")


def test_spend_report_golden_rows(spark):
    out = reports.spend_report(txns(spark, GOLDEN_TXNS)).collect()
    got = sorted((r.account_id, r.log_ts, r.amount) for r in out)
    assert got == [(1, T(2020, 1, 1), 567), (2, T(2020, 1, 1), 725), (3, T(2020, 1, 1), 432),
                   (4, T(2020, 1, 1), 737), (5, T(2020, 1, 1), 481)]


def test_spend_report_hour_boundaries_nulls_and_repeats(spark):
    rows = [(9, 1, T(2020, 1, 1, 0, 59, 59, 999000)), (9, 2, T(2020, 1, 1, 1)),
            (9, 4, T(2020, 1, 1, 1, 59, 59, 999000)), (9, 8, T(2020, 1, 1, 13)),
            (9, 8, T(2020, 1, 1, 13)),  # a repeated row counts again
            (None, 5, T(2020, 1, 1, 13)), (9, None, T(2020, 1, 1, 13)), (9, 7, None)]
    got = sorted((r.log_ts, r.amount) for r in reports.spend_report(txns(spark, rows)).collect())
    assert got == [(T(2020, 1, 1, 0), 1), (T(2020, 1, 1, 1), 6), (T(2020, 1, 1, 13), 16)]
    daily = reports.spend_report(txns(spark, rows), "day").collect()
    assert [(r.log_ts, r.amount) for r in daily] == [(T(2020, 1, 1), 23)]


def test_tumbling_report_on_batch_equals_truncation(spark):
    df = txns(spark, GOLDEN_TXNS)
    a = sorted(reports.tumbling_spend_report(df, delay=None).collect())
    b = sorted(reports.spend_report(df).collect())
    assert a == b


def test_upsert_replaces_never_adds_and_replay_is_harmless(spark):
    schema = "province STRING, pay_amount DOUBLE"
    target = spark.createDataFrame([("Beijing", 10.0), ("Xizang", 5.0)], schema)
    batch = spark.createDataFrame([("Beijing", 25.0)], schema)
    once = reports.upsert(target, batch, ["province"])
    twice = reports.upsert(once, batch, ["province"])
    assert sorted(once.collect()) == sorted(twice.collect()) == [("Beijing", 25.0), ("Xizang", 5.0)]


# --- clicks ---------------------------------------------------------------

def test_click_invariant_on_generated_stream(spark):
    gen = generate.generate_clicks(spark, 18000)
    counts = windows.click_counts(gen).collect()
    assert len(counts) == 18 and {r["count"] for r in counts} == {1000}
    assert sorted({r.page for r in counts}) == sorted(generate.CLICK_PAGES)


def test_generated_rows_do_not_depend_on_partitioning(spark):
    a = generate.generate_transactions(spark, 5000, seed=3, num_partitions=3, block_rows=700)
    b = generate.generate_transactions(spark, 5000, seed=3, num_partitions=7, block_rows=1 << 20)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    p1 = generate.generate_payments(spark, 3000, T(2020, 7, 27, 9, 25), seed=1, num_partitions=2)
    p2 = generate.generate_payments(spark, 3000, T(2020, 7, 27, 9, 25), seed=1, num_partitions=5)
    assert p1.exceptAll(p2).count() == 0


def test_generated_transactions_hold_their_ranges(spark):
    g = generate.generate_transactions(spark, 4000, seed=5, block_rows=333)
    rows = g.orderBy("id").collect()
    assert rows[0].transaction_time == T(2000, 1, 1, 1, 0, 0)
    gaps = {(b.transaction_time - a.transaction_time).total_seconds() for a, b in zip(rows, rows[1:])}
    assert min(gaps) >= 301 and max(gaps) <= 358
    assert all(r.account_id == r.id % 5 + 1 and 0 <= r.amount <= 999 for r in rows)
    assert rows[1].key == bytes.fromhex("0000000000000002")
    assert rows[0].value == f"1,{rows[0].amount},2000-01-01 01:00:00"


def test_generated_payments_hold_their_ranges(spark):
    p = generate.generate_payments(spark, 20000, T(2020, 7, 27, 9, 25), seed=2)
    s = p.agg(F.min("payAmount"), F.max("payAmount"), F.avg((F.col("payPlatform") == 0).cast("double")),
              F.min("provinceId"), F.max("provinceId"), F.min("orderId"), F.max("orderId")).first()
    assert 0 <= s[0] and s[1] < 100000 and 0.88 < s[2] < 0.92 and (s[3], s[4]) == (0, 6)
    start = int(T(2020, 7, 27, 9, 25, tzinfo=dt.timezone.utc).timestamp())
    assert (s[5], s[6]) == (start + 1, start + 20000)


def test_click_parsing_odd_records(spark):
    # Made-up records for this test: good, reordered, extra field, missing
    # fields, null page, truncated JSON, a JSON array, and non-object text.
    values = ['{"timestamp":"02-03-2026 13:00:00:015","page":"/help"}',
              '{"page":"/INDEX ","timestamp":"02-03-2026 00:00:00:000","x":1}',
              '{"x":1,"page":"/a"}', '{"timestamp":"02-03-2026 00:00:00:000","page":null}',
              '{"timestamp":"02-03-2026 00:0', '[1,2]', 'null', '']
    parsed = ingest.parse_clicks(envelope(spark, values))
    good = {r.offset: (r.timestamp, r.page) for r in ingest.clicks(parsed).collect()}
    assert good == {0: (T(2026, 3, 2, 13, 0, 0, 15000), "/help"), 1: (T(2026, 3, 2), "/INDEX "),
                    2: (None, "/a"), 3: (T(2026, 3, 2), None)}
    bad = {r.offset: r.reject_reason for r in ingest.quarantined(parsed).collect()}
    assert bad == {4: "not_json", 5: "not_json", 6: "not_json", 7: "not_json"}
    with pytest.raises(Exception, match="malformed click record"):
        ingest.clicks(ingest.strict(parsed, "click")).collect()


def test_twelve_hour_click_pattern(spark):
    values = ['{"timestamp":"01-01-1970 12:00:00:015","page":"/help"}',
              '{"timestamp":"01-01-1970 01:00:00:000","page":"/help"}',
              '{"timestamp":"01-01-1970 13:00:00:000","page":"/help"}',
              '{"timestamp":"01-01-1970 00:00:00:000","page":"/help"}']
    got = [r.timestamp for r in ingest.clicks(ingest.parse_clicks(envelope(spark, values), twelve_hour=True))
           .orderBy("offset").collect()]
    assert got == [T(1970, 1, 1, 0, 0, 0, 15000), T(1970, 1, 1, 1), None, None]


def test_click_json_round_trip(spark):
    df = spark.createDataFrame([(T(2026, 3, 2, 13, 5, 1, 7000), 'café "q" /x')], "timestamp TIMESTAMP, page STRING")
    value = df.select(publish.click_value(df).alias("v")).first().v
    assert value.startswith('{"timestamp":"02-03-2026 13:05:01:007","page":')
    back = ingest.clicks(ingest.parse_clicks(envelope(spark, [value]))).first()
    assert (back.timestamp, back.page) == (T(2026, 3, 2, 13, 5, 1, 7000), 'café "q" /x')


def test_top_pages_per_window_ties_by_page(spark):
    stats = spark.createDataFrame(
        [(T(2026, 1, 1), "/b", 5), (T(2026, 1, 1), "/a", 5), (T(2026, 1, 1), "/c", 9), (T(2026, 1, 1), "/d", 1),
         (T(2026, 1, 1, 0, 0, 15), "/z", 2)], "windowStart TIMESTAMP, page STRING, count BIGINT")
    got = [(r.windowStart.second, r.rank, r.page) for r in windows.top_per_window(stats, 3).orderBy("windowStart", "rank").collect()]
    assert got == [(0, 1, "/c"), (0, 2, "/a"), (0, 3, "/b"), (15, 1, "/z")]


# --- transactions ---------------------------------------------------------

def test_transaction_csv_parsing(spark):
    # Made-up records: good, fraction, empty fields, wrong field counts and bad values.
    values = ["1,188,2020-01-01 00:12:00", "-2,5,2020-01-01 00:12:00.5", ",333,2026-02-07 01:01:35",
              "4,,2026-02-14 12:30:30", "1,83", "1,83,2026-02-14 13:07:49,extra", "1,12.50,2026-02-14 13:07:49",
              "1,abc,2026-02-14 13:07:49", "1, 5,2026-02-14 13:07:49", "1,5,2026-02-30 10:00:00",
              "99999999999999999999,5,2026-02-14 13:07:49", ",abc,2026-02-14 13:07:49"]
    parsed = ingest.parse_transactions(envelope(spark, values))
    reasons = [r.reject_reason for r in parsed.orderBy("offset").collect()]
    assert reasons == [None, None, "empty_field", "empty_field", "field_count", "field_count", "bad_value",
                       "bad_value", "bad_value", "bad_value", "bad_value", "empty_field"]
    table = {r.offset: (r.account_id, r.amount, r.transaction_time) for r in ingest.transactions(parsed).collect()}
    assert table == {0: (1, 188, T(2020, 1, 1, 0, 12)), 1: (-2, 5, T(2020, 1, 1, 0, 12, 0, 500000)),
                     2: (None, 333, T(2026, 2, 7, 1, 1, 35)), 3: (4, None, T(2026, 2, 14, 12, 30, 30))}


def test_transaction_records_key_and_value(spark):
    df = txns(spark, [(1, 188, T(2020, 1, 1, 0, 12, 0, 999000)), (-1, 2, T(2020, 1, 1))])
    out = publish.transaction_records(df).collect()
    assert out[0].key == bytes.fromhex("0000000000000001") and out[0].value == "1,188,2020-01-01 00:12:00"
    assert out[1].key == bytes.fromhex("ffffffffffffffff")
    assert out[0].timestamp == T(2020, 1, 1, 0, 12, 0, 999000)
    back = spark.createDataFrame([(bytes.fromhex("ffffffffffffffff"),)], "k BINARY").select(long_from_key(F.col("k"))).first()[0]
    assert back == -1


# --- payments -------------------------------------------------------------

SAMPLE_PAYMENTS = [(3, 7732.44), (3, 75774.05), (0, 65908.55), (1, 15341.11), (0, 37504.42)]


def payment_values(rows):
    return ['{"createTime":"2020-07-27 09:25:%02d","orderId":%d,"payAmount":%s,"payPlatform":0,"provinceId":%d}'
            % (i, i + 1, amount, pid) for i, (pid, amount) in enumerate(rows)]


def test_payment_totals_and_lookup(spark):
    from tidewater.plans.payments import province_totals
    parsed = ingest.parse_payments(envelope(spark, payment_values(SAMPLE_PAYMENTS)))
    got = {r.province: round(r.pay_amount, 2) for r in province_totals(ingest.located_payments(parsed)).collect()}
    assert got == {"Beijing": 103412.97, "Shenzhen": 83506.49, "Shanghai": 15341.11}
    timed = ingest.payments(parsed).withColumn("t", F.to_timestamp("createTime"))
    per_minute = windows.window_aggregate(timed, "t", "1 minute", ["payPlatform"], [F.count(F.lit(1)).alias("count")]).collect()
    assert [(r.windowStart, r["count"]) for r in per_minute] == [(T(2020, 7, 27, 9, 25), 5)]


def test_bad_province_ids(spark):
    # Made-up payments with ids out of range and null.
    values = ['{"provinceId":4,"payAmount":12.5}', '{"provinceId":-1}', '{"provinceId":7}', '{"provinceId":null}',
              '{"payAmount":1}']
    parsed = ingest.parse_payments(envelope(spark, values))
    assert [r.reject_reason for r in parsed.orderBy("offset").collect()] == [None] + ["bad_province"] * 4
    names = parsed.select(province_name(F.col("provinceId")).alias("p")).orderBy("offset").collect()
    assert [r.p for r in names] == ["Jiangxi", None, None, None, None]
    with pytest.raises(Exception, match="unknown province id"):
        parsed.select(province_name(F.col("provinceId"), on_bad="error")).collect()
    fn = register_province_function(spark, "test_province_fn")
    assert spark.sql(f"SELECT {fn}(0), {fn}(6), {fn}(-1), {fn}(NULL)").first() == ("Beijing", "Xizang", None, None)


def test_python_province_function_agrees_with_sql_function(spark):
    from tidewater.functions.provinces import register_province_python_function
    py = register_province_python_function(spark, "test_province_py")
    sq = register_province_function(spark, "test_province_sql")
    ids = spark.createDataFrame([(i,) for i in [0, 3, 6, -1, 7, 12, None]], "provinceId INT")
    ids.createOrReplaceTempView("ids")
    rows = spark.sql(f"SELECT provinceId, {py}(provinceId) AS a, {sq}(provinceId) AS b FROM ids").collect()
    assert all(r.a == r.b for r in rows)
    assert [r.a for r in rows][:3] == ["Beijing", "Shenzhen", "Xizang"]


def test_payment_fraction_times(spark):
    from tidewater.functions.times import parse_event_time
    df = spark.createDataFrame([("2020-07-27 09:25:00",), ("2020-07-27 09:25:00.77",), ("2020-07-27 09:25:00.231",),
                                ("2020-07-27 09:25:00.1234",), (None,), ("bad",)], "t STRING")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got == [T(2020, 7, 27, 9, 25), T(2020, 7, 27, 9, 25, 0, 770000), T(2020, 7, 27, 9, 25, 0, 231000),
                   None, None, None]


def test_payment_json_keeps_exact_doubles_and_nulls(spark):
    parsed = ingest.parse_payments(envelope(spark, ['{"createTime":null,"orderId":1,"payAmount":15025.947619104996,"provinceId":2}']))
    p = ingest.payments(parsed)
    value = p.select(publish.payment_value(p)).first()[0]
    assert '"createTime":null' in value and '"payPlatform":null' in value
    back = ingest.payments(ingest.parse_payments(envelope(spark, [value]))).first()
    assert back.payAmount == 15025.947619104996 and back.orderId == 1


# --- serving --------------------------------------------------------------

def docs(spark):
    rows = [("platform_pay_amount_1", "Beijing", 1, '{"province":"Beijing","pay_amount":10}'),
            ("platform_pay_amount_1", "Shanghai", 1, '{"province":"Shanghai","pay_amount":15}'),
            ("platform_pay_amount_1", "Xizang", 1, '{"province":"Xizang","pay_amount":15}'),
            ("platform_pay_amount_1", "n/a", 1, '{"province":null,"pay_amount":99}'),
            ("platform_pay_amount_2", "Beijing", 1, '{"province":"Beijing","pay_amount":10}'),
            ("platform_pay_amount_3", "Jiangxi", 1, '{"province":"Jiangxi"}'),
            ("other", "Jiangxi", 1, '{"province":"Jiangxi","pay_amount":500}')]
    return spark.createDataFrame(rows, "_index STRING, _id STRING, _version BIGINT, _source STRING")


def test_top_k_ranks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 3), ("a", 3), ("c", 1)], "k STRING, v BIGINT")
    assert [(r.rank, r.k) for r in top_k(df, "k", "v", 2).orderBy("rank").collect()] == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("value", ["%sjunk", "%s%s", "%s]", "[%s]", "null", ""])
def test_only_a_single_json_object_is_a_click(spark, value):
    good = '{"timestamp":"02-03-2026 09:00:00:000","page":"/a"}'
    rows = [(None, text.encode(), "t", 0, 0, None) for text in (good, value.replace("%s", good), good.replace('"', "'"))]
    topic = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert [r["reject_reason"] for r in ingest.parse_clicks(topic).collect()] == [None, "not_json", "not_json"]


def test_line_break_in_a_number_is_a_bad_value(spark):
    topic = spark.createDataFrame(
        [(None, b"1,188\n,2020-01-01 00:12:00", "t", 0, 0, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert ingest.parse_transactions(topic).first()["reject_reason"] == "bad_value"
