"""A user's own accumulator gives the same in batch, on a stream and by brute force."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.accumulate import Accumulator, accumulate, spend_bursts
from tidewater.session import materialize

SCHEMA = "account_id BIGINT, amount BIGINT, transaction_time TIMESTAMP, peak STRING"


def made_up(n: int) -> list[tuple]:
    """Transactions of a busy and a few quiet accounts, close to each other and
    to the ends of hours and spans."""
    draw = random.Random(n)
    steps = [0, 1, 599_999, 600_000, 600_001, 3_599_999, 3_600_000]
    rows = [(draw.choice([1, 1, 1, 2, 3]), draw.randint(-5, 99), 1_767_225_600_000 + draw.choice(steps) + draw.randint(0, 9) * 300_000)
            for _ in range(n)]
    rows = [(a, m, dt.datetime.fromtimestamp(t / 1000, dt.timezone.utc).replace(tzinfo=None), "x") for a, m, t in rows]
    when = rows[0][2]
    return [*rows, rows[0], (None, 5, when, "x"), (1, None, when, "x"), (1, 5, None, "x")]


def brute_bursts(rows):
    hours = defaultdict(list)
    for account, amount, time, _ in rows:
        if None not in (account, amount, time):
            hours[account, time.replace(minute=0, second=0, microsecond=0)].append((time, amount))
    span, hour = dt.timedelta(minutes=10), dt.timedelta(hours=1)
    for (account, start), spent in hours.items():
        sums = [(sum(amount for time, amount in spent if end - span < time <= end), end) for end, _ in spent]
        peak = max(total for total, _ in sums)
        yield account, start, start + hour, peak, min(end for total, end in sums if total == peak)


def test_bursts_equal_brute_force(spark):
    rows = made_up(400)
    assert sorted(map(tuple, spend_bursts(spark.createDataFrame(rows, SCHEMA)).collect())) == sorted(brute_bursts(rows))


class Longest(Accumulator):
    """The longest text, of equally long ones the first in order; null is none."""

    inputs = ("text",)
    outputs = T.StructType().add("longest", T.StringType())

    def create(self):
        return None

    def add(self, state, row):
        return self.merge(state, row[0])

    def merge(self, state, other):
        return min((text for text in (state, other) if text is not None), key=lambda text: (-len(text), text), default=None)

    def result(self, state):
        return (state,)


def test_any_accumulator_and_key(spark):
    table = spark.createDataFrame([(1, "a", "xx"), (2, "a", "yy"), (3, None, "z"), (4, None, None), (15, "a", None), (None, "a", "lost")],
                                  "s BIGINT, k STRING, text STRING").withColumn("at", F.timestamp_seconds("s"))
    found = accumulate(materialize(table.repartition(4)), "at", "15 seconds", ["k"], Longest())
    assert found.columns == ["windowStart", "windowEnd", "k", "longest"]
    assert sorted((r.windowStart.second, str(r.k), r.longest) for r in found.collect()) == [(0, "None", "z"), (0, "a", "xx"), (15, "a", None)]
    assert accumulate(table.limit(0), "at", "15 seconds", ["k"], Longest()).count() == 0
