"""A user's own accumulator per key and time window, in batch and on a stream.

For aggregates that no column expression gives.  Rows are first taken up by
partial accumulators where they lie, so a busy key sends one of them from each
task and not all its rows; these are then merged per key and window.
"""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewater.functions.times import duration_micros

HELD = 50_000  # partial accumulators that a task holds before it sends them on


class Accumulator(ABC):
    """What a user writes: how an accumulator starts, takes a row, merges with
    another and gives its result.  The order of rows and of merges must not
    matter.  ``inputs`` are the columns of a row, ``outputs`` the fields of the
    result.  Times go in and out as microseconds since 1970."""

    inputs: Sequence[str]
    outputs: T.StructType

    @abstractmethod
    def create(self) -> Any: ...

    @abstractmethod
    def add(self, state: Any, row: tuple) -> Any: ...

    @abstractmethod
    def merge(self, state: Any, other: Any) -> Any: ...

    @abstractmethod
    def result(self, state: Any) -> tuple: ...


class LargestBurst(Accumulator):
    """The largest sum of amounts within ``span``, and the earliest time at
    which it is reached; each span ends at a transaction, which counts, and
    starts just after the time one span before it."""

    inputs = ("transaction_time", "amount")
    outputs = T.StructType().add("peak", T.LongType()).add("peak_time", T.LongType())

    def __init__(self, span: str = "10 minutes"):
        self.span = duration_micros(span)

    def create(self) -> dict[int, int]:
        return {}

    def add(self, state, row):
        time, amount = row
        state[time] = state.get(time, 0) + amount
        return state

    def merge(self, state, other):
        for item in other.items():
            self.add(state, item)
        return state

    def result(self, state):
        times = np.array(sorted(state))
        sums = np.cumsum([0, *(state[time] for time in times.tolist())])
        spent = sums[1:] - sums[np.searchsorted(times, times - self.span, "right")]
        best = int(np.argmax(spent))
        return int(spent[best]), int(times[best])


def _partial(accumulator: Accumulator, width: int):
    """Take rows into one accumulator per key and window, their first ``width``
    columns."""
    def sent(states: dict, schema: pa.Schema) -> pa.RecordBatch:
        columns = [*zip(*states)]
        return pa.RecordBatch.from_arrays(
            [*(pa.array(column, field.type) for column, field in zip(columns, schema)),
             pa.array([pickle.dumps(state) for state in states.values()], pa.binary())], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(k) for k in range(width)), ("_state", pa.binary())])
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                key = row[:width]
                if key not in states:
                    states[key] = accumulator.create()
                states[key] = accumulator.add(states[key], row[width:])
            if len(states) >= HELD:
                yield sent(states, schema)
                states = {}
        if states:
            yield sent(states, schema)
    return run


def _merged(accumulator: Accumulator, states: Iterator[bytes]) -> Any:
    whole = accumulator.create()
    for state in states:
        whole = accumulator.merge(whole, pickle.loads(state))
    return whole


class _Merging(StatefulProcessor):
    """Keeps the merged accumulator of a key and gives its result each time."""

    def __init__(self, accumulator: Accumulator, fields: list[str]):
        self.accumulator = accumulator
        self.fields = fields

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stored = handle.getValueState("accumulator", "state BINARY")

    def handleInputRows(self, key, rows, timerValues):
        old = [self.stored.get()[0]] if self.stored.exists() else []
        state = _merged(self.accumulator, iter([*old, *(row["_state"] for row in rows)]))
        self.stored.update((pickle.dumps(state),))
        yield Row(**dict(zip(self.fields, (*key, *self.accumulator.result(state)))))

    def close(self) -> None:
        pass


def accumulate(rows: DataFrame, time_col: str, size: str, keys: Sequence[str], accumulator: Accumulator) -> DataFrame:
    """``windowStart, windowEnd, *keys`` and the accumulator's result for every
    key and tumbling window with a row; windows are epoch-aligned and half-open.

    On a stream each batch gives the new results of the windows it touched
    (update mode), for a sink that replaces by key.  Rows with a null in the
    time column are in no window and left out.
    """
    step = duration_micros(size)

    def plain(name: str):
        column = F.col(name)
        return F.unix_micros(column).alias(name) if rows.schema[name].dataType == T.TimestampType() else column

    start = F.floor(F.unix_micros(F.col(time_col)) / step).cast("long") * step
    placed = rows.where(F.col(time_col).isNotNull()).select(start.alias("_start"), *keys, *map(plain, accumulator.inputs))
    schema = T.StructType([*placed.schema.fields[:1 + len(keys)], T.StructField("_state", T.BinaryType())])
    partial = placed.mapInArrow(_partial(accumulator, 1 + len(keys)), schema)
    grouped = partial.groupBy("_start", *keys)
    if rows.isStreaming:
        result = T.StructType([*schema.fields[:-1], *accumulator.outputs.fields])
        merged = grouped.transformWithState(_Merging(accumulator, result.fieldNames()), result, "Update", "None")
        outputs = [F.col(name) for name in accumulator.outputs.fieldNames()]
    else:
        @F.arrow_udf(accumulator.outputs)
        def results(states: pa.Array) -> pa.Array:
            found = [accumulator.result(_merged(accumulator, parts)) for parts in states.to_pylist()]
            return pa.array([dict(zip(accumulator.outputs.fieldNames(), result)) for result in found],
                            to_arrow_type(accumulator.outputs))

        merged = grouped.agg(results(F.collect_list("_state")).alias("_result"))
        outputs = [F.col("_result")[name].alias(name) for name in accumulator.outputs.fieldNames()]
    return merged.select(F.timestamp_micros("_start").alias("windowStart"), F.timestamp_micros(F.col("_start") + step).alias("windowEnd"),
                         *keys, *outputs)


def spend_bursts(transactions: DataFrame, size: str = "1 hour", span: str = "10 minutes") -> DataFrame:
    """Per account and hour: the largest spend within ten minutes, and when it
    was reached.  Rows with a null are left out; repeated ones count."""
    complete = transactions.select("account_id", "amount", "transaction_time").dropna()
    return accumulate(complete, "transaction_time", size, ["account_id"], LargestBurst(span)).select(
        "account_id", "windowStart", "windowEnd", "peak", F.timestamp_micros("peak_time").alias("peak_time"))
