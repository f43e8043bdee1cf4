"""Near duplicates by SimHash fingerprints that differ in few bits.

A document's fingerprint has 64 bits; one is set if more than half the hashes
of its word shingles have it set, repeats included.  Shingles are ``WIDTH``
words joined by a space, A-Z in lower case; fewer words make one shingle.

Fingerprints at most ``RADIUS`` bits apart are linked, and links are followed.
The different fingerprints are laid out in tiles by their population counts,
taken over equal parts of the 64 bits.  Each bit that differs changes one count
by one, so tiles whose counts differ by more than the radius are never
compared.  The others are compared in full, by exclusive-or and bit counts.  A
fingerprint has at most 2,080 others within two bits, so the links grow with
the documents, whatever the size of a group of copies.

A null or empty text has no shingles: its fingerprint is zero and links like
any other.  Repeated rows share a fingerprint.  A row without an id gets the
smallest id of its class, null if no other row is in it.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.components import components
from tidewater.session import materialize

WIDTH = 3
SEED = 42
RADIUS = 2
TILE = 1024  # fingerprints in a tile; a pair of full tiles takes 8 MB
COUNTED = 1 << 16  # hashes whose bits are counted at once


def fingerprint(text: bytes) -> np.uint64:
    """The fingerprint of a UTF-8 text."""
    words = text.lower().split()
    if not words:
        return np.uint64(0)
    width = min(WIDTH, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles), np.uint64,
                         len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNTED):
        part = hashes[at:at + COUNTED].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0]


def _fingerprints(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
    found = np.array([fingerprint(data[a:b].tobytes()) for a, b in zip(offsets[:-1], offsets[1:])], np.uint64)
    return {"doc_id": ids, "fingerprint": found.view(np.int64)}


def fingerprints(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint)`` for every document."""
    return W.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id long, fingerprint long", _fingerprints)


@lru_cache(maxsize=None)
def _steps(parts: int, radius: int) -> np.ndarray:
    """Every way in which the counts of two tiles may differ, once for each
    pair: the first count that differs is larger in the second tile."""
    near = {(0,) * parts}
    for _ in range(radius):
        near |= {(*step[:k], step[k] + way, *step[k + 1:]) for step in near for k in range(parts) for way in (-1, 1)}
    return np.array(sorted(step for step in near if step >= (0,) * parts), np.int64)


def _counts(found: np.ndarray, parts: int) -> np.ndarray:
    """The population counts of the ``parts`` of each fingerprint."""
    size = 64 // parts
    shifts = np.arange(parts, dtype=np.uint64) * np.uint64(size)
    return np.bitwise_count((found[:, None] >> shifts) & np.uint64((1 << size) - 1)).astype(np.int64)


def _laid_out(parts: int):
    """Number each fingerprint's tile by its population counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scale = (64 // parts + 1) ** np.arange(parts)
        for batch in batches:
            found = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_pydict({"counts": _counts(found.view(np.uint64), parts) @ scale,
                                              "fingerprint": found})
    return run


def _tiles(parts: int, radius: int):
    """Pack fingerprints, sorted by their counts, into tiles of ``TILE`` at
    most, each with the counts of the tiles to compare it with."""
    size = 64 // parts
    scale = (size + 1) ** np.arange(parts)

    def tile(counts: int, number: int, found: np.ndarray) -> dict:
        meets = _counts(found[:1].view(np.uint64), parts) + _steps(parts, radius)
        meets = meets[((meets >= 0) & (meets <= size)).all(axis=1)] @ scale
        return {"counts": counts, "number": number, "tile": found.tobytes(), "meets": meets.tolist()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("counts", pa.int64()), ("number", pa.int64()), ("tile", pa.binary()),
                            ("meets", pa.list_(pa.int64()))])
        counts, number, waiting = None, 0, np.zeros(0, np.int64)
        for batch in batches:
            out = []
            keys, found = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
            for begin, end in itertools.pairwise([*cuts, len(keys)]):
                if keys[begin] != counts:
                    if len(waiting):
                        out.append(tile(counts, number, waiting))
                    counts, number, waiting = int(keys[begin]), 0, waiting[:0]
                waiting = np.concatenate([waiting, found[begin:end]])
                while len(waiting) > TILE:
                    out.append(tile(counts, number, waiting[:TILE]))
                    number, waiting = number + 1, waiting[TILE:]
            yield pa.RecordBatch.from_pylist(out, schema)
        if len(waiting):
            yield pa.RecordBatch.from_pylist([tile(counts, number, waiting)], schema)
    return run


def _compare(radius: int):
    """The linked fingerprints of each pair of tiles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for one, other, same in zip(batch["tile"], batch["other"], batch["same"].to_pylist()):
                one, other = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                a, b = np.nonzero(np.bitwise_count(one[:, None] ^ other) <= radius)
                if same:
                    a, b = a[a < b], b[a < b]
                links.append((one[a], other[b]))
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*links)) if links else ([], [])
            yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def parts_for(fingerprints: int) -> int:
    """How finely to count: finer counts leave fewer fingerprints to compare
    and send each to more tiles.  The links are the same."""
    return 4 if fingerprints < 1 << 25 else 8 if fingerprints < 1 << 32 else 16


def close_pairs(found: DataFrame, radius: int = RADIUS, parts: int | None = None) -> DataFrame:
    """``(a, b)``: every two of the different values of ``found (fingerprint)``
    that differ in at most ``radius`` bits, once."""
    parts = parts or parts_for(found.count())
    tiles = materialize(
        found.select("fingerprint").mapInArrow(_laid_out(parts), "counts long, fingerprint long")
        .repartition("counts").sortWithinPartitions("counts")
        .mapInArrow(_tiles(parts, radius), "counts long, number long, tile binary, meets array<long>"), "tiles")
    others = tiles.select(F.col("counts").alias("meets"), F.col("number").alias("other_number"), F.col("tile").alias("other"))
    return (tiles.withColumn("meets", F.explode("meets")).join(others, "meets")
            .filter("meets != counts or number <= other_number")
            .select("tile", "other", F.expr("meets = counts and number = other_number").alias("same"))
            .mapInArrow(_compare(radius), "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document: its
    fingerprint in hexadecimal, and the smallest id that links reach."""
    rows = materialize(fingerprints(docs), "fingerprints")
    found = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    linked = components(materialize(close_pairs(found), "links")).withColumnRenamed("id", "fingerprint")
    found = found.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = found.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = found.join(smallest, "component").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document of the
    ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
