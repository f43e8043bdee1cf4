"""Toxicity of a text from averaged subword embeddings.

A word is the average of the vectors of itself and of its character n-grams,
those at its start and end marked as such, so an unseen misspelling shares most of its vectors with the word it is made
from.  A passage of ``PASSAGE`` words is the average of its words and goes into
a linear softmax.  Vectors and softmax are trained together.  Labels are known
for whole documents only: training starts from whole documents, then turns to
the passage of each that looks most toxic.  A document scores as its worst
passage.

Learns from up to about ``TRAINING_DOCS`` documents of each class.  A null text
or one without words scores as the least toxic passage possible.  Without
training documents of both classes every score is 0.  Repeated rows and null
ids are scored like any other row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.training import held_out, labelled_texts

TRAINING_DOCS = 1500
PASSAGE = 2
LENGTHS = (4, 5, 6)
TABLE_BITS = 17
SIZE = 8  # of a vector
ROUNDS = 12
STEPS = 20
RATE = 0.3
CALIBRATION = 5  # every fifth training document only sets the scale of the scores


class Model(NamedTuple):
    scores: np.ndarray  # what each vector adds to the toxic side of the softmax
    slope: float
    offset: float


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The texts with one space in place of all that is no letter, and around
    each row; the words in there, the first of each row and their own vectors."""
    data = np.insert(np.where(W.LETTER_BYTES[data], data, np.uint8(0x20)), offsets, 0x20)
    starts, ends, first = W.runs(W.LETTER_BYTES[data], offsets + np.arange(1, len(offsets) + 1))
    own = (W.span_hashes(data, starts, ends, W.FOLDED_LETTERS) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return data, starts, ends, first, own


def worst_passage(scores: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The highest average word score of any ``PASSAGE`` words in a row, or of
    all words if there are fewer; -inf without words."""
    data, starts, ends, first, own = _words(data, offsets)
    total, count = scores[own].astype(float), np.ones(len(own))
    for length in LENGTHS:
        sums = np.concatenate([[0.0], np.cumsum(scores[W.grams(data, length, TABLE_BITS)], dtype=float)])
        made = np.maximum(0, ends - starts + 3 - length)  # the spaces around the word belong to it
        total += sums[starts - 1 + made] - sums[starts - 1]
        count += made
    sums = np.concatenate([[0.0], np.cumsum(total / count)])
    counts = np.diff(first)
    windows = np.where(counts > PASSAGE, counts - PASSAGE + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(counts)), windows)
    begin = first[:-1][row] + np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    size = np.minimum(counts[row], PASSAGE)
    out = np.full(len(counts), -np.inf)
    np.maximum.at(out, row, (sums[begin + size] - sums[begin]) / size)
    return out


def worst_passages(scores: np.ndarray, texts: list[str]) -> np.ndarray:
    """``worst_passage`` of each of many texts."""
    return np.concatenate([worst_passage(scores, data, offsets)
                           for _, _, data, offsets in W.chunks(pa.array(texts, pa.string()))])


class _Trainer:
    """Vectors and softmax weights, with the words of the training texts."""

    def __init__(self, texts: list[str]) -> None:
        hashes, counts, pieces, owners = [], [], [], []
        for _, _, data, offsets in W.chunks(pa.array(texts, pa.string())):
            data, starts, ends, first, own = _words(data, offsets)
            hashes.append(W.span_hashes(data, starts, ends, W.FOLDED_LETTERS))
            counts.append(np.diff(first))
            kind, index = np.unique(hashes[-1], return_index=True)
            at, left, of = W.spelled(starts[index] - 1, ends[index] + 1)
            pieces.append(own[index])
            owners.append(kind)
            for length in LENGTHS:
                fits = left >= length
                pieces.append(W.grams(data, length, TABLE_BITS)[at[fits]])
                owners.append(kind[of[fits]])
        self.first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        words, self.word = np.unique(np.concatenate(hashes), return_inverse=True)
        # A word of several chunks has all its pieces once for each of them.
        self.piece, self.owner = np.concatenate(pieces), np.searchsorted(words, np.concatenate(owners))
        self.pieces = np.bincount(self.owner, minlength=len(words))
        random = np.random.default_rng(7)
        self.weights = [random.normal(0, 0.1, (1 << TABLE_BITS, SIZE)), random.normal(0, 1, SIZE), np.zeros(1)]

    def word_scores(self) -> np.ndarray:
        one = (self.weights[0] @ self.weights[1])[self.piece]
        return np.bincount(self.owner, one, minlength=len(self.pieces)) / self.pieces

    def step(self, begin: np.ndarray, end: np.ndarray, toxic: np.ndarray) -> None:
        """One step on the passages ``begin`` to ``end`` (words)."""
        vectors, out, bias = self.weights
        size = end - begin
        passage = np.repeat(np.arange(len(size)), size)
        word = self.word[np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())]
        logit = np.bincount(passage, self.word_scores()[word], minlength=len(size)) / size + bias[0]
        share = np.where(toxic > 0, 0.5 / max(1, (toxic > 0).sum()), 0.5 / max(1, (toxic == 0).sum()))
        error = (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic) * share
        of_word = np.bincount(word, (error / size)[passage], minlength=len(self.pieces)) / self.pieces
        of_vector = np.bincount(self.piece, of_word[self.owner], minlength=len(vectors))
        # Steps are scaled by the largest slope, not one by one: vectors that many
        # passages agree on move, those of rare words hardly do.
        for weight, gradient, rate in ((vectors, np.outer(of_vector, out), RATE), (out, of_vector @ vectors, 0.1)):
            weight -= rate * gradient / (np.abs(gradient).max() + 1e-12)
        bias -= 0.2 * error.sum()


def train(texts: list[str], toxic: np.ndarray, share: float = 0.5) -> Model | None:
    """Fit the model to documents labelled 1 (toxic) or 0.  ``share`` of all
    documents are toxic, if the sample holds more of them."""
    held = np.arange(len(texts)) % CALIBRATION == 0
    if len(set(toxic[held])) < 2 or len(set(toxic[~held])) < 2:
        held = np.zeros(len(texts), bool)  # too few to set any aside
    trainer = _Trainer([text for text, aside in zip(texts, held) if not aside])
    filled = np.diff(trainer.first) > 0
    label = toxic[~held][filled]
    if len(set(label)) < 2:
        return None
    begin, end = trainer.first[:-1][filled], trainer.first[1:][filled]
    cuts, row = W.parts(np.append(begin, end[-1]), PASSAGE)
    for _ in range(ROUNDS):
        for _ in range(STEPS):
            trainer.step(begin, end, label)
        # Go on with the passage of each document that scores highest.
        sums = np.concatenate([[0.0], np.cumsum(trainer.word_scores()[trainer.word])])
        level = (sums[cuts[1:]] - sums[cuts[:-1]]) / np.diff(cuts)
        order = np.lexsort((-level, row))
        best = order[np.searchsorted(row[order], np.arange(len(label)))]
        begin, end = cuts[:-1][best], cuts[1:][best]
    scores = trainer.weights[0] @ trainer.weights[1]
    aside = held if held.any() else ~held
    level = worst_passages(scores, [text for text, chosen in zip(texts, aside) if chosen])
    slope, offset = calibrate(level[np.isfinite(level)], toxic[aside][np.isfinite(level)])
    in_sample = toxic.mean()
    return Model(scores.astype(np.float32), slope,
                 offset + float(np.log(share / (1 - share)) - np.log(in_sample / (1 - in_sample))))


def calibrate(level: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve from levels to labels."""
    mean, spread = level.mean(), level.std() + 1e-9
    x = np.stack([(level - mean) / spread, np.ones(len(level))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slack = x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * len(level) * np.eye(2)
        weights -= np.linalg.solve(slack, x.T @ (p - label) + 1e-3 * weights)
    return float(weights[0] / spread), float(weights[1] - weights[0] * mean / spread)


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, score)`` for every document: 0 harmless to 1 toxic."""
    def rows(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
        if model is None:
            return {"doc_id": ids, "score": np.zeros(len(ids))}
        level = np.maximum(worst_passage(model.scores, data, offsets), model.scores.min())
        return {"doc_id": ids, "score": 1 / (1 + np.exp(-np.clip(level * model.slope + model.offset, -50, 50)))}
    return W.map_texts(docs, "doc_id long, score double", rows)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learned from four
    fifths of its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    keep = ~held_out(5, 0)
    texts, toxic = labelled_texts(docs, labels, "toxic", keep, TRAINING_DOCS)
    share = labels.filter(keep & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    return score(docs, train(texts, toxic, share or 0.5)).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
