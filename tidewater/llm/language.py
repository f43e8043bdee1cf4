"""Language of a text, from its words first and character n-grams otherwise.

A word seen in training counts with its log frequency in each language.  An
unseen word is spelled out: at each of its bytes the longest n-gram known from
training counts, from ``LONGEST`` bytes down to one.

Learns from up to about ``TRAINING_DOCS`` documents of each language, so a rare
one is learned however large the corpus is.  A null text or one without a
letter is ``und`` with score 0; with no training rows every text is.  Repeated
rows and null ids are scored like any other row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.training import held_out, sample_each

TRAINING_DOCS = 2000
LONGEST = 4
TABLE_BITS = 16  # n-grams of one length are counted by hashes of this many bits
MIN_COUNT = 3  # a word seen less often is spelled out
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    words: np.ndarray  # sorted hashes of the known words
    word_scores: np.ndarray  # log frequency by word and language
    gram_scores: list[np.ndarray]  # the same by hash of n-gram, shortest first
    gram_known: list[np.ndarray]


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = W.runs(W.LETTER_BYTES[data], offsets)
    return starts, ends, first, W.span_hashes(data, starts, ends, W.FOLDED_LETTERS)


def train(texts: list[str], languages: list[str]) -> Model | None:
    names = sorted(set(languages))
    if not names:
        return None
    count = len(names)
    label = np.array([names.index(language) for language in languages])
    grams = [np.zeros((1 << TABLE_BITS) * count) for _ in range(LONGEST)]
    seen = []
    for row, end, data, offsets in W.chunks(pa.array(texts, pa.string())):
        starts, ends, first, hashes = _words(data, offsets)
        of_word = np.repeat(label[row:end], np.diff(first))
        seen.append(np.stack([hashes, of_word.astype(np.uint64)]))
        at, left, word = W.spelled(starts, ends)
        for length in range(1, LONGEST + 1):
            fits = left >= length
            grams[length - 1] += np.bincount(
                W.grams(data, length, TABLE_BITS)[at[fits]] * count + of_word[word[fits]], minlength=len(grams[0]))

    def log_frequency(counts: np.ndarray) -> np.ndarray:
        return np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts))).astype(np.float32)

    hashes, of_word = np.concatenate(seen, axis=1)
    known, inverse, total = np.unique(hashes, return_inverse=True, return_counts=True)
    counts = np.bincount(inverse * count + of_word.astype(np.int64), minlength=len(known) * count).reshape(-1, count)
    often = total >= MIN_COUNT
    tables = [table.reshape(-1, count) for table in grams]
    return Model(names, known[often], log_frequency(counts)[often], [log_frequency(table) for table in tables],
                 [table.sum(axis=1) >= MIN_COUNT for table in tables])


def score(model: Model, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best language of each row and its posterior probability."""
    starts, ends, first, hashes = _words(data, offsets)
    rows, count = len(offsets) - 1, len(model.languages)
    row = np.repeat(np.arange(rows), np.diff(first))
    place = np.minimum(np.searchsorted(model.words, hashes), max(0, len(model.words) - 1))
    known = model.words[place] == hashes if len(model.words) else np.zeros(len(hashes), bool)
    total = np.zeros((rows, count))

    def add(to: np.ndarray, scores: np.ndarray) -> None:
        # A common offset per entry keeps the sums small and changes no order.
        scores = scores - scores.max(axis=1, keepdims=True) if len(scores) else scores
        for k in range(count):
            total[:, k] += np.bincount(to, scores[:, k], minlength=rows)

    add(row[known], model.word_scores[place[known]])
    at, left, word = W.spelled(starts[~known], ends[~known])
    row = row[~known][word]
    for length in range(LONGEST, 0, -1):
        gram = W.grams(data, length, TABLE_BITS)[at]
        hit = (left >= length) & model.gram_known[length - 1][gram]
        add(row[hit], model.gram_scores[length - 1][gram[hit]] / length)
        at, left, row = at[~hit], left[~hit], row[~hit]
    total -= total.max(axis=1, keepdims=True)
    return total.argmax(axis=1), 1 / np.exp(total).sum(axis=1)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows that hold a letter of any script."""
    out = W.per_row(W.LETTER_BYTES[data] & (data < 0x80), offsets) > 0
    for row in np.flatnonzero(~out & (np.diff(offsets) > 0)):
        out[row] = any(map(str.isalpha, data[offsets[row]:offsets[row + 1]].tobytes().decode()))
    return out


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every document."""
    def rows(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
        names, sure = np.full(len(ids), UNKNOWN, object), np.zeros(len(ids))
        if model:
            best, probability = score(model, data, offsets)
            letters = has_letter(data, offsets)
            names[letters] = np.array(model.languages, object)[best[letters]]
            sure[letters] = probability[letters]
        return {"doc_id": ids, "lang_pred": pa.array(names, pa.string()), "score": sure}
    return W.map_texts(docs, "doc_id long, lang_pred string, score double", rows)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table, learned
    from two thirds of those whose language is known."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = sample_each(docs.filter(~held_out(3, 1) & F.col("lang").isNotNull() & F.col("text").isNotNull()),
                        "lang", TRAINING_DOCS).select("text", "lang").collect()
    model = train([row["text"] for row in known], [row["lang"] for row in known])
    return predict(docs, model).select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")
