"""The job entry points, run as a user would from the command line."""

import os

from pyspark.sql import functions as F
from tidewater.plans import cli


def test_kafka_input_reaches_the_kafka_reader(spark, tmp_path):
    import pytest
    # No broker and no Kafka connector here: the job must get as far as asking Spark for the Kafka source.
    with pytest.raises(Exception, match="(?i)kafka"):
        cli.main(["click-count", "--kafka-servers", "localhost:9", "--input-topic", "clicks",
                  "--output", "click-output", "--event-time", "--checkpointing", str(tmp_path / "ck")])


def test_generated_click_stream_matches_the_bounded_generator(spark, tmp_path):
    import time
    from tidewater.operators.generate import generate_clicks
    args = cli._parser().parse_args(["generate", "clicks", "--output", str(tmp_path / "topic"),
                                     "--checkpointing", str(tmp_path / "ck"), "--rows-per-batch", "600",
                                     "--every", "200 milliseconds"])
    q = cli.start_generator(spark, args)
    try:
        deadline = time.time() + 60
        while (q.lastProgress is None or q.lastProgress["batchId"] < 2) and time.time() < deadline:
            time.sleep(0.2)
    finally:
        q.stop()
    got = spark.read.parquet(str(tmp_path / "topic")).select(F.col("value").cast("string").alias("value"))
    n = got.count()
    assert n >= 1800 and n % 600 == 0
    expected = generate_clicks(spark, n).select("value")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
