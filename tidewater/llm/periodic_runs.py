"""Runs of words that repeat with a period, such as a looping phrase.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are
equal) that holds at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words, and
that no neighbouring word extends.  A word is anything between spaces, tabs and
line breaks, compared byte for byte.

Words ``q`` apart agree over all but the last ``q`` words of a run.  So every
run has a stretch of a guaranteed length that occurs again exactly one period
later, with no occurrence between.  An index of the word sequences of that
length gives these pairs as seeds, one per position at most, and each is
extended along its lag until the words differ.  A table of how far each lag is
covered passes over seeds of a run that is already known.

A null or empty text has no words and no runs, and its collapsed text is empty.
Every row is handled by itself, so repeated rows and rows without an id get
their own results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import words as W

MIN_WORDS = 6
MIN_PERIODS = 4

RUN = "struct<start:long,length:long,period:long>"


def _agreeing(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The first and last-but-one position of the stretch around ``at`` where
    each word equals the one ``lag`` words on."""
    begin, end, size = at, at, 64
    while begin > 0:
        low = max(0, begin - size)
        differ = np.flatnonzero(words[low:begin] != words[low + lag:begin + lag])
        if len(differ):
            begin = low + int(differ[-1]) + 1
            break
        begin, size = low, size * 2
    last, size = len(words) - lag, 64
    while end < last:
        high = min(last, end + size)
        differ = np.flatnonzero(words[end:high] != words[end + lag:high + lag])
        if len(differ):
            end += int(differ[0])
            break
        end, size = high, size * 2
    return begin, end


def _joined(grams: np.ndarray, width: int) -> np.ndarray:
    """Hashes of ``2 * width`` words from those of ``width`` words."""
    return W.mix(grams[:-width] * np.uint64(W.BASE) + grams[width:])


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a text's word hashes, by
    start and period.

    Periods are looked up in octaves: those from ``lag`` to ``2 * lag - 1``
    share an index.  Its sequences are as long as the shortest overlap in the
    octave and never shorter than a period, so the next occurrence of one
    within a run lies one period on and not nearer.
    """
    found, covered = [], {}
    lag, width = 1, MIN_WORDS - 1
    grams, _, _ = W.shingle_hashes(words, np.array([0, len(words)]), width)
    while max(MIN_WORDS, MIN_PERIODS * lag) <= len(words):
        order = np.argsort(grams, kind="stable")
        again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
        at, gap = order[again], order[again + 1] - order[again]
        near = (gap >= lag) & (gap < 2 * lag)
        at, gap = at[near], gap[near]
        first = np.argsort(at)
        for start, period in zip(at[first].tolist(), gap[first].tolist()):
            if start < covered.get(period, 0):
                continue
            begin, covered[period] = _agreeing(words, start, period)
            length = covered[period] + period - begin
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                found.append((begin, length, period))
        if lag == 1:
            width = (MIN_PERIODS - 1) * 2
            grams, _, _ = W.shingle_hashes(words, np.array([0, len(words)]), width)
        else:
            grams, width = _joined(grams, width), width * 2
        lag *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def _loops(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows in which some sequence of ``MIN_WORDS - 1`` words occurs twice;
    the others have no run."""
    grams, _, begin = W.shingle_hashes(words, first, MIN_WORDS - 1)
    row = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.argsort(W.mix(grams + row.astype(np.uint64) * np.uint64(W.BASE)))
    again = (grams[order[1:]] == grams[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    return np.unique(row[order[1:][again]])


def _collapse(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
    hashes, first = W.word_hashes(data, offsets, W.LETTERS)
    runs: dict[int, list] = {int(row): find_runs(hashes[first[row]:first[row + 1]]) for row in _loops(hashes, first)}
    texts = []
    for row in range(len(offsets) - 1):
        words = data[offsets[row]:offsets[row + 1]].tobytes().split()
        if runs.get(row):
            keep = np.ones(len(words), bool)
            for start, length, period in runs[row]:
                keep[start + period:start + length] = False
            words = [words[k] for k in np.flatnonzero(keep)]
        texts.append(b" ".join(words))
    return {"doc_id": ids, "collapsed": pa.array(texts, pa.binary()).cast(pa.string()),
            "runs": pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs.get(row, ())]
                              for row in range(len(texts))],
                             pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])))}


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, collapsed, runs)`` for every document: its words joined by
    one space with each run cut to its first period, and the runs by start and
    period, positions counted in words."""
    return W.map_texts(docs.select(F.col("doc_id").cast("long"), "text"),
                       f"doc_id long, collapsed string, runs array<{RUN}>", _collapse)


def run_figures(collapsed: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one (of equally long
    ones the first, then that with the smallest period) and digests of all runs
    and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("short"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", *(run[name].cast("string") for name in (
        "start", "length", "period"))))
    return collapsed.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.short")).alias("period"),
        F.expr("1000 * longest.length div -longest.short").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed"), 256).alias("collapsed_sha256"))
