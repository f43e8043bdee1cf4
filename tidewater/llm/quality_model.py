"""Quality of a text by attention over its passages.

Every passage of ``PASSAGE`` words is encoded from measures of its characters
and words.  A gated attention network learns, from labels of whole documents,
how much each passage tells; the weighted average of the encodings is scored.

Learns from up to about ``TRAINING_DOCS`` documents of each class.  A null text
or one without words has no passage and gets the score of an empty average.
Without training documents of both classes every score is 0.5.  Repeated rows
and null ids are scored like any other row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.training import held_out, labelled_texts

TRAINING_DOCS = 1500
PASSAGE = 64
ENCODED = 12
STEPS = 400

CAPITALS = W.byte_set(*range(ord("A"), ord("Z") + 1))
DIGITS = W.byte_set(*b"0123456789")
SYMBOLS = W.byte_set(*b"#*$%&|<>{}[]=+~^_@\\/")
MARKS = W.byte_set(*b"!?")
STOPS = W.byte_set(*b".,;:!?")


def passages(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The measures of every passage and the row it belongs to."""
    starts, ends, first = W.runs(~W.SPACES[data], offsets)
    cuts, row = W.parts(first, PASSAGE)
    if not len(row):
        return np.zeros((0, 12)), row
    words = np.diff(cuts)

    def per_word(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[ends] - sums[starts]

    def share(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(float), cuts[:-1]) / words

    letters, size = per_word(W.LETTER_BYTES[data]), ends - starts
    hashes = W.span_hashes(data, starts, ends, W.FOLDED_LETTERS)
    passage = np.repeat(np.arange(len(words)), words)
    _, index = np.unique(W.mix(hashes + passage.astype(np.uint64) * np.uint64(W.BASE)), return_index=True)
    new = np.zeros(len(hashes), bool)
    new[index] = True
    follows = np.zeros(len(hashes), bool)
    follows[1:] = hashes[1:] == hashes[:-1]
    capitals = per_word(CAPITALS[data])
    return np.stack([
        share(per_word(SYMBOLS[data]) > 0), share(per_word(DIGITS[data]) > 0), share(per_word(MARKS[data]) > 0),
        share((capitals > 1) & (capitals * 2 > letters)), share(capitals > 0), share(letters == 0),
        share(size) / 10, share(size <= 4), share(STOPS[data[ends - 1]]), share(new), share(follows),
        np.log1p(words) / 4], axis=1), row


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _sum_rows(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    return np.stack([np.bincount(row, column, minlength=rows) for column in values.T], axis=1)


def _forward(model: dict, x: np.ndarray, row: np.ndarray, rows: int) -> tuple:
    encoded = np.tanh(x @ model["encode"] + model["shift"])
    look, gate = np.tanh(encoded @ model["look"]), _sigmoid(encoded @ model["gate"])
    weight = np.exp(np.clip((look * gate) @ model["attend"], -30, 30))
    weight /= np.bincount(row, weight, minlength=rows)[row]
    average = _sum_rows(encoded * weight[:, None], row, rows)
    return encoded, look, gate, weight, average, _sigmoid(average @ model["judge"] + model["bias"][0])


def _gradients(model: dict, x: np.ndarray, row: np.ndarray, good: np.ndarray) -> dict:
    rows = len(good)
    encoded, look, gate, weight, average, p = _forward(model, x, row, rows)
    error = (p - good) / rows
    to_encoded = np.outer(error, model["judge"])[row]
    gain = weight * (to_encoded * encoded).sum(axis=1)
    attention = gain - weight * np.bincount(row, gain, minlength=rows)[row]
    mixed = np.outer(attention, model["attend"])
    to_look, to_gate = mixed * gate * (1 - look ** 2), mixed * look * gate * (1 - gate)
    inner = (to_encoded * weight[:, None] + to_look @ model["look"].T + to_gate @ model["gate"].T) * (1 - encoded ** 2)
    return {"encode": x.T @ inner, "shift": inner.sum(axis=0), "look": encoded.T @ to_look, "gate": encoded.T @ to_gate,
            "attend": (look * gate).T @ attention, "judge": average.T @ error, "bias": np.array([error.sum()])}


def train(texts: list[str], good: np.ndarray) -> dict | None:
    """Fit the network to documents labelled 1 (good) or 0."""
    if len(set(good)) < 2:
        return None
    x, row = passages(*W.text_bytes(pa.array(texts, pa.string())))
    if not len(x):
        return None
    random = np.random.default_rng(5)
    shapes = {"encode": (x.shape[1], ENCODED), "shift": ENCODED, "look": (ENCODED, ENCODED),
              "gate": (ENCODED, ENCODED), "attend": ENCODED, "judge": ENCODED, "bias": 1}
    model = {name: random.normal(0, 0.3, shape) for name, shape in shapes.items()}
    moments = {name: [np.zeros(shape), np.zeros(shape)] for name, shape in shapes.items()}
    for step in range(1, STEPS + 1):
        for name, gradient in _gradients(model, x, row, good).items():
            mean, square = moments[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient ** 2 - square)
            model[name] = model[name] - 0.03 * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return model


def score(docs: DataFrame, model: dict | None) -> DataFrame:
    """``(doc_id, score)`` for every document: 0 poor to 1 good."""
    def rows(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
        if model is None:
            return {"doc_id": ids, "score": np.full(len(ids), 0.5)}
        return {"doc_id": ids, "score": _forward(model, *passages(data, offsets), len(ids))[-1]}
    return W.map_texts(docs, "doc_id long, score double", rows)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learned from three
    quarters of its ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts, good = labelled_texts(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality",
                                 ~held_out(4, 2), TRAINING_DOCS)
    return score(docs, train(texts, good)).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
