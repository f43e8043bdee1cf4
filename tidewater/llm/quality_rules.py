"""Quality rules that vote, weighed by how accurate they prove to be.

Each rule looks at one measure of a text and votes good, votes bad or
abstains.  No rule is trusted by itself: expectation-maximisation estimates,
from how the rules agree over the whole corpus and without any label, how often
each votes bad on good and on bad texts.  A document is kept when the
posterior probability that it is good reaches one half.

A null or empty text has no words; it fails the base limits and is not kept.
Rows are judged one by one, so repeated rows and null ids pass through, and
an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import words as W
from tidewater.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_closed_lines", "n_capitals", "n_small", "n_short_words",
            "n_bare_words")
MEASURES_TYPE = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

SYMBOLS = W.byte_set(*b"#*$%&|<>")
CAPITALS = W.byte_set(*range(ord("A"), ord("Z") + 1))
SMALL = W.byte_set(*range(ord("a"), ord("z") + 1))
LETTERS = CAPITALS | SMALL | W.byte_set(*range(0x80, 0x100))
CLOSING = W.byte_set(*b".!?:;\"')")


def repeats(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does its row hold it more than once, and is it the
    first of its kind there."""
    _, index, inverse, counts = np.unique(
        W.mix(values + row.astype(np.uint64) * np.uint64(W.BASE)),
        return_index=True, return_inverse=True, return_counts=True)
    first = np.zeros(len(values), bool)
    first[index] = True
    return counts[inverse] > 1, first


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of each text in a run of texts."""
    rows = len(offsets) - 1
    inside = ~W.SPACES[data]
    starts, ends, first = W.runs(inside, offsets)
    hashes = W.span_hashes(data, starts, ends)
    characters = np.concatenate([[0], np.cumsum(~W.CONTINUATION[data])])
    length = characters[ends] - characters[starts]
    letters = np.concatenate([[0], np.cumsum(LETTERS[data])])

    windows, at, begin = W.shingle_hashes(hashes, first, 3)
    again, _ = repeats(windows, np.repeat(np.arange(rows), np.diff(begin)))
    repeated = np.zeros(len(starts) + 3, bool)
    for k in range(3):
        repeated[at[again] + k] = True

    line_starts, line_ends, line_first = W.runs(data != ord("\n"), offsets)
    line_row = np.repeat(np.arange(rows), np.diff(line_first))
    last_word = np.searchsorted(starts, line_ends) - 1
    filled = (last_word >= 0) & (starts[last_word] >= line_starts) if len(starts) else np.zeros(len(line_starts), bool)
    line_starts, line_ends, line_row = line_starts[filled], line_ends[filled], line_row[filled]
    _, new = repeats(W.span_hashes(data, line_starts, line_ends), line_row)
    closed = CLOSING[data[ends[last_word[filled]] - 1]] if len(starts) else filled[:0]

    return {
        "n_words": np.diff(first),
        "word_chars": W.per_row(inside & ~W.CONTINUATION[data], offsets),
        "n_symbols": W.per_row(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_row[~new], minlength=rows),
        "n_repeat_words": W.per_row(repeated[:len(starts)], first),
        "n_lines": np.bincount(line_row, minlength=rows),
        "n_closed_lines": np.bincount(line_row[closed], minlength=rows),
        "n_capitals": W.per_row(CAPITALS[data], offsets),
        "n_small": W.per_row(SMALL[data], offsets),
        "n_short_words": W.per_row(length <= 4, first),
        "n_bare_words": W.per_row(letters[ends] == letters[starts], first),
    }


@F.arrow_udf(MEASURES_TYPE)
def text_measures(text: pa.Array) -> pa.Array:
    """All measures of each whole text."""
    parts = [measure(data, offsets) for _, _, data, offsets in W.chunks(text)]
    columns = [np.concatenate([part[name] for part in parts]) if parts else np.zeros(0) for name in MEASURES]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(MEASURES))


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote from the measures ``m``: -1 bad, 1 good, 0 abstains."""
    def rule(bad: Column, good: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")

    n, letters = m["n_words"], m["n_capitals"] + m["n_small"]
    return {
        "symbols": rule(m["n_symbols"] * 10 > n, m["n_symbols"] * 100 <= n),
        "repetition": rule(m["n_repeat_words"] * 10 > n * 3, m["n_repeat_words"] * 10 <= n),
        "same_lines": rule(m["n_dup_lines"] * 10 > m["n_lines"] * 4, (m["n_dup_lines"] == 0) & (m["n_lines"] > 3)),
        "open_lines": rule((m["n_closed_lines"] * 2 < m["n_lines"]) & (m["n_lines"] > 3),
                           m["n_closed_lines"] * 10 >= m["n_lines"] * 9),
        "capitals": rule(m["n_capitals"] * 10 > letters * 3, m["n_capitals"] * 10 <= letters),
        "word_length": rule((m["word_chars"] < n * 3) | (m["word_chars"] > n * 12),
                            (m["word_chars"] >= n * 4) & (m["word_chars"] <= n * 8)),
        "bare_words": rule(m["n_bare_words"] * 4 > n, m["n_bare_words"] * 20 <= n),
        "short_words": rule(m["n_short_words"] * 10 < n, m["n_short_words"] * 4 >= n),
    }


RULES = ("symbols", "repetition", "same_lines", "open_lines", "capitals", "word_length", "bare_words",
         "short_words")


def fit(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text is good for each row of votes.

    ``counts`` says how many texts cast each row of votes.  Starts from rules
    that seldom fault a good text and catch some of the bad ones; abstaining
    is no evidence.
    """
    bad_vote, good_vote = patterns < 0, patterns > 0
    false_alarm = np.full(patterns.shape[1], 0.02)
    catch = np.full(patterns.shape[1], 0.4)
    share_good = 0.8
    good = np.zeros(len(patterns))
    for _ in range(rounds):
        log_good = np.log(share_good) + bad_vote @ np.log(false_alarm) + good_vote @ np.log(1 - false_alarm)
        log_bad = np.log(1 - share_good) + bad_vote @ np.log(catch) + good_vote @ np.log(1 - catch)
        good = 1 / (1 + np.exp(np.clip(log_bad - log_good, -500, 500)))
        weight_good, weight_bad = counts * good, counts * (1 - good)
        cast = bad_vote | good_vote
        false_alarm = (weight_good @ bad_vote + 0.2) / (weight_good @ cast + 10)
        catch = (weight_bad @ bad_vote + 4) / (weight_bad @ cast + 10)
        # A rule that faults good texts as often as bad ones tells nothing.
        catch = np.maximum(catch, false_alarm)
        share_good = (weight_good.sum() + 8) / (counts.sum() + 10)
    return good


def with_verdict(measured: DataFrame, measures: str = "measures") -> DataFrame:
    """Add ``p_good``, ``base_failed`` and ``kept`` to rows that hold their
    measures.  The votes of all rows are counted first: at most 3 to the power
    of the number of rules different rows of votes, whatever the input."""
    m = F.col(measures)
    cast = F.array(*votes(m).values())
    rows = measured.groupBy(cast.alias("cast")).count().collect()
    good = fit(np.array([row["cast"] for row in rows]).reshape(-1, len(RULES)),
               np.array([row["count"] for row in rows], float)) if rows else []
    spark = measured.sparkSession
    table = spark.createDataFrame([(list(row["cast"]), float(p)) for row, p in zip(rows, good)],
                                  "_cast array<tinyint>, p_good double")
    base_failed = (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MAX_REPEATED_PERCENT)
    return (measured.join(F.broadcast(table), cast == F.col("_cast"))
            .drop("_cast")
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)))


def judge(docs: DataFrame) -> DataFrame:
    """Measures, probability of being good and verdict of every document."""
    measured = materialize(docs.select("doc_id", text_measures("text").alias("measures")), "text-measures")
    found = with_verdict(measured).select("doc_id", "measures.*", "p_good", "base_failed", "kept")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(name for name in found.columns if name not in first))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose verdict is to keep them, with their own columns."""
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    measured = docs.select(row, text_measures("text").alias("measures"))
    return with_verdict(measured).filter("kept").select("row.*")


def document_quality_rules(spark, folder: str) -> DataFrame:
    """The quality verdict on every document of the ``documents`` table."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet"))
