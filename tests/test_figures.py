"""Stored figures that grow over many runs, and positions for a job's successor."""

import json

import pytest
from tidewater import fs
from tidewater.sources import positions
from tidewater.streaming import figures
from tidewater.streaming.runner import await_all, start_to_files


def stats_topic(spark, path, rows):
    """Made-up records of the click job's output topic: ``(hour, minute, page, count)``."""
    values = [(json.dumps({"windowStart": f"02-03-2026 {h:02}:{m:02}:00:000", "windowEnd": f"02-03-2026 {h:02}:{m:02}:15:000",
                           "page": page, "count": n}).encode(),) for h, m, page, n in rows]
    spark.createDataFrame([*values, (b"junk",)], "value BINARY").coalesce(1).write.mode("append").parquet(path)


@pytest.mark.parametrize("within", [None, "3 hours"])
def test_counts_delivered_again_add_once(spark, tmp_path, within):
    source = str(tmp_path / "topic")
    first = [(9, 0, "p", 3), (9, 1, "p", 4), (9, 1, "P", 1), (10, 0, "p", 5)]

    def run():
        stream = spark.readStream.schema("value BINARY").option("maxFilesPerTrigger", 1).parquet(source)
        table = figures.run_hourly_clicks(stream, str(tmp_path / "table"), str(tmp_path / "ck"), within)
        return sorted((r.hour.hour, r.page, r["count"]) for r in table.read(spark).collect())

    stats_topic(spark, source, first)
    stats_topic(spark, source, first + first[:1])
    assert run() == [(9, "P", 1), (9, "p", 7), (10, "p", 5)]
    stats_topic(spark, source, [(8, 59, "p", 2), (10, 1, "p", 1), *first])
    assert run() == run() == [(8, "p", 2), (9, "P", 1), (9, "p", 7), (10, "p", 6)]
    # Weeks of data later, a count from the first hour is still known, unless the state was bounded.
    if within is None:
        stats_topic(spark, source, [(23, 0, "q", 1)])
        stats_topic(spark, source, first)
        assert run() == [(8, "p", 2), (9, "P", 1), (9, "p", 7), (10, "p", 6), (23, "q", 1)]


def test_positions_of_unusual_checkpoints(spark, tmp_path):
    assert positions.committed_positions(spark, str(tmp_path / "none")) == {}
    source = str(tmp_path / "in")
    spark.range(3).write.parquet(source)
    await_all(start_to_files(spark.readStream.schema("id BIGINT").parquet(source), str(tmp_path / "out"), str(tmp_path / "ck")))
    with pytest.raises(ValueError, match="topic and partition"):
        positions.committed_positions(spark, str(tmp_path / "ck"))
    assert spark.createDataFrame([], "topic STRING, partition INT, offset BIGINT").transform(
        lambda records: positions.handover(records, positions.as_table(spark, {}))).count() == 0
