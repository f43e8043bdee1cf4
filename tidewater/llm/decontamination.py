"""Documents that hold passages of a benchmark, word substitutions included.

Fixed masks lie over every run of words and leave out some positions, so a
seed still matches where words at those positions were replaced.  The seeds of
documents and of benchmark items are joined by their hash.  Each one shared
says how a document and an item may line up, and the words around are then
compared one by one.  A leak is a stretch of at least ``MIN_STRETCH`` words (all
words of a shorter item) of which at least ``MIN_AGREEING`` percent agree.

A filter of fixed size holds which seeds the benchmark has.  Documents without
any of them, nearly all, go no further; of the others only the hashes of their
words do.

Words are runs of letters and digits with A-Z lower-cased.  Items of fewer than
``MIN_ITEM`` words are found word for word.  Null and empty texts, and items
without words, hold nothing.  Repeated rows and null ids are treated like any
other row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.session import materialize

MIN_STRETCH = 13
MIN_AGREEING = 80
MIN_ITEM = 8
# 1 marks a compared word.  Wherever a fifth of the words of a stretch is
# replaced, one of these masks still fits between them.
MASKS = ("111011", "11111", "11001011")
FILTER_BITS = 26  # the filter has 2 to this power bits, 8 MB


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash under ``mask`` at every word that has enough words behind it."""
    size = max(0, len(words) - len(mask) + 1)
    out = np.full(size, len(mask), np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            out = out * np.uint64(W.BASE) + words[k:k + size]
    return W.mix(out)


def best_stretch(agree: np.ndarray) -> tuple[int, int]:
    """The longest stretch of which ``MIN_AGREEING`` percent agree."""
    balance = np.concatenate([[0], np.cumsum(np.where(agree, 100 - MIN_AGREEING, -MIN_AGREEING))])
    ahead = np.maximum.accumulate(balance[::-1])[::-1]  # the highest balance still to come; never rises
    ends = len(ahead) - np.searchsorted(ahead[::-1], balance, "left") - 1
    start = int(np.argmax(ends - np.arange(len(ends))))
    return start, int(ends[start])


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of benchmark items, with their seeds and where they start."""
    for batch in batches:
        words, first = W.plain_words(*W.text_bytes(batch.column(1)))
        rows = []
        for item_id, begin, end in zip(batch.column(0).to_pylist(), first[:-1], first[1:]):
            item = words[begin:end]
            if len(item):
                found = [_seeds(item, mask) for mask in (MASKS if len(item) >= MIN_ITEM else ["1" * len(item)])]
                rows.append({"item_id": item_id, "n": len(item), "item": item.tobytes(),
                             "seeds": np.concatenate(found).view(np.int64).tolist(),
                             "starts": [k for part in found for k in range(len(part))]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("item_id", pa.int64()), ("n", pa.int32()), ("item", pa.binary()), ("seeds", pa.list_(pa.int64())),
            ("starts", pa.list_(pa.int64()))]))


def _places(seeds: np.ndarray) -> Iterator[np.ndarray]:
    """The two bits of the filter that a seed sets."""
    for shift in (0, FILTER_BITS):
        yield (seeds >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)


def known_seeds(seeds: DataFrame) -> np.ndarray:
    """A filter of the column ``seed``, ``FILTER_BITS`` wide whatever its length."""
    size = F.lit((1 << FILTER_BITS) - 1)
    place = F.explode(F.array(*(F.shiftrightunsigned("seed", shift).bitwiseAND(size) + 1 for shift in (0, FILTER_BITS))))
    parts = (seeds.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in parts.collect():
        begin = (row["part"] - 1) * len(row["bits"])
        out[begin:begin + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out


def _suspects(known: np.ndarray, masks: list[str]):
    """Documents with a seed that the filter knows: their word hashes, those
    seeds and where they start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, data, offsets in W.chunks(batch.column(2)):
                words, first = W.plain_words(data, offsets)
                found, starts = [], []
                for mask in masks:
                    seeds = _seeds(words, mask)
                    at = np.arange(len(seeds))
                    for places in _places(seeds):
                        bits = places[at].astype(np.int64)
                        at = at[(known[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1]
                    ends = first[np.searchsorted(first, at, "right")]
                    at = at[at + len(mask) <= ends]  # not across two documents
                    found.append(seeds[at])
                    starts.append(at)
                found, starts = np.concatenate(found).view(np.int64), np.concatenate(starts)
                order = np.argsort(starts, kind="stable")
                found, starts = found[order], starts[order]
                cuts = np.searchsorted(starts, first)
                rows = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column(0).take(pa.array(row + rows)), "text_key": batch.column(1).take(pa.array(row + rows)),
                    "words": pa.array([words[first[k]:first[k + 1]].tobytes() for k in rows], pa.binary()),
                    "seeds": pa.array([found[cuts[k]:cuts[k + 1]] for k in rows], pa.list_(pa.int64())),
                    "starts": pa.array([starts[cuts[k]:cuts[k + 1]] - first[k] for k in rows], pa.list_(pa.int64()))})
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest stretch of each item that a document holds, if it is a leak."""
    names = ("item_id", "first_word", "n_words", "n_agreeing")
    for batch in batches:
        rows = []
        for doc_id, key, words, lines in zip(*(column.to_pylist() for column in batch.columns)):
            words, best = np.frombuffer(words, np.uint64), {}
            for line in lines:
                item, shift = np.frombuffer(line["item"], np.uint64), line["shift"]
                low, high = max(0, -shift), min(len(item), len(words) - shift)
                agree = item[low:high] == words[low + shift:high + shift]
                start, stop = best_stretch(agree)
                if stop - start >= min(MIN_STRETCH, len(item)) and (len(item) >= MIN_ITEM or agree.all()):
                    stretch = (stop - start, int(agree[start:stop].sum()), -(low + shift + start))
                    best[line["row"]] = max(best.get(line["row"], ((), None)), (stretch, line["item_id"]))
            rows += [{"doc_id": doc_id, "text_key": key, **dict(zip(names, (item_id, -at, n, agreeing)))}
                     for (n, agreeing, at), item_id in best.values()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([(name, pa.int64()) for name in ("doc_id", "text_key", *names)]))


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``find_leaks`` with a hash of the document's text."""
    items = materialize(
        benchmark.select(F.col("item_id").cast("long"), "text")
        .mapInArrow(_items, "item_id long, n int, item binary, seeds array<long>, starts array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "benchmark-items")
    seeds = items.select("row", F.explode(F.arrays_zip("seeds", "starts")).alias("at")).select(
        F.col("at.seeds").alias("seed"), F.col("row").alias("item_row"), F.col("at.starts").alias("item_start"))
    short = [row["n"] for row in items.filter(F.col("n") < MIN_ITEM).select("n").distinct().collect()]  # 7 lengths at most
    suspects = materialize(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text")
        .mapInArrow(_suspects(known_seeds(seeds), [*MASKS, *("1" * n for n in short)]),
                    "doc_id long, text_key long, words binary, seeds array<long>, starts array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "suspect-documents")
    lines = (suspects.select("row", F.explode(F.arrays_zip("seeds", "starts")).alias("at"))
             .select("row", F.col("at.seeds").alias("seed"), F.col("at.starts").alias("start")).join(seeds, "seed")
             .select("row", "item_row", (F.col("start") - F.col("item_start")).alias("shift")).distinct()
             .join(items.select(F.col("row").alias("item_row"), "item_id", "item"), "item_row")
             .groupBy("row").agg(F.collect_list(F.struct(F.col("item_row").alias("row"), "item_id", "item", "shift")).alias("lines")))
    return suspects.join(lines, "row").select("doc_id", "text_key", "words", "lines").mapInArrow(
        _compare, "doc_id long, text_key long, item_id long, first_word long, n_words long, n_agreeing long")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, n_words, n_agreeing)``: the longest
    stretch of each benchmark item in each document that holds it."""
    return _leaks(docs, benchmark).drop("text_key")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark."""
    leaking = materialize(_leaks(docs, benchmark).select("text_key").distinct(), "leaking-texts")
    return docs.join(leaking, F.xxhash64(docs["text"]) == leaking["text_key"], "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
