"""Data-quality queries on small topics built here."""

import datetime as dt

from tidewater.plans import quality
from tidewater.schemas import ENVELOPE

T = dt.datetime


def write_topic(spark, folder, name, rows):
    spark.createDataFrame(rows, ENVELOPE).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def click(ts_text, page):
    return ('{"timestamp":"%s","page":"%s"}' % (ts_text, page)).encode()


def test_click_lag_by_page_matches_a_direct_count(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up clicks: on time, 150 ms late, 250 ms late, 2 min late, dated after append, no time, not JSON.
    arrival = T(2026, 3, 2, 10, 0, 0)
    rows = [(None, click("02-03-2026 10:00:00:000", "/a"), "c", 0, 0, arrival),
            (None, click("02-03-2026 09:59:59:850", "/a"), "c", 0, 1, arrival),
            (None, click("02-03-2026 09:59:59:750", "/a"), "c", 0, 2, arrival),
            (None, click("02-03-2026 09:58:00:000", "/b"), "c", 1, 0, arrival),
            (None, click("03-03-2026 10:00:00:000", "/b"), "c", 1, 1, arrival),
            (None, b'{"page":"/b"}', "c", 1, 2, arrival),
            (None, b'{"timestamp":', "c", 1, 3, arrival)]
    write_topic(spark, folder, "click_topic", rows)
    got = {r.page: (r.n, r.late_n, r.max_lag_ms) for r in quality.click_event_lag_by_page(spark, folder).collect()}
    assert got == {"/a": (3, 1, 250), "/b": (2, 1, 120000)}


def test_key_check_statuses(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up records: keys that match, disagree, are missing or are not 8 bytes long.
    key1 = bytes.fromhex("0000000000000001")
    rows = [(key1, b"1,5,2026-02-01 00:00:00", "t", 0, 0, T(2026, 2, 1)),
            (key1, b"2,5,2026-02-01 00:00:00", "t", 0, 1, T(2026, 2, 1)),
            (None, b"3,5,2026-02-01 00:00:00", "t", 0, 2, T(2026, 2, 1)),
            (key1, b",5,2026-02-01 00:00:00", "t", 0, 3, T(2026, 2, 1)),
            (b"\x01", b"1,5,2026-02-01 00:00:00", "t", 0, 4, T(2026, 2, 1))]
    write_topic(spark, folder, "txn_topic", rows)
    got = {r.status: r.n for r in quality.txn_key_check(spark, folder).collect()}
    assert got == {"match": 1, "mismatch": 2, "no_key": 1, "no_account": 1}
