"""Words and word shingles of whole Arrow text columns, as numpy arrays.

A word is a run of bytes other than space, tab and the line breaks
(``[^\\x20\\x09-\\x0D]+``).  Words, lines and shingles are represented by
64-bit polynomial hashes taken from one running sum over the bytes, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
CHUNK_BYTES = 1 << 20  # text handled at once, to stay in the CPU cache


def byte_set(*values: int) -> np.ndarray:
    """A table of 256 booleans, true at ``values``."""
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


SPACES = byte_set(0x20, *range(0x09, 0x0E))
CONTINUATION = byte_set(*range(0x80, 0xC0))  # UTF-8 bytes that start no character
LETTER_BYTES = byte_set(*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100))
PLAIN_BYTES = LETTER_BYTES | byte_set(*b"0123456789")

LETTERS = np.random.default_rng(20_240_501).integers(1, 2**63, 256, np.uint64)
FOLDED_LETTERS = LETTERS.copy()  # A-Z count as a-z
FOLDED_LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below ``size``."""
    up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the offset of each row in them;
    a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about CHUNK_BYTES; a longer text
    stands alone.  Yields first row, end row, bytes and offsets of each."""
    data, offsets = text_bytes(column)
    row, rows = 0, len(column)
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def map_texts(docs: DataFrame, schema: str,
              function: Callable[[pa.Array, np.ndarray, np.ndarray], dict], key: str = "doc_id") -> DataFrame:
    """Run ``function(ids, bytes, offsets)`` over all texts, a chunk at a
    time; it returns the columns of the rows it makes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in chunks(batch.column(1)):
                yield pa.RecordBatch.from_pydict(function(batch.column(0)[row:end], data, offsets))
    return docs.select(key, "text").mapInArrow(run, schema)


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many ``flags`` are set in each row."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of set flags within a row, and the first run
    of each row."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(padded[1:] & (~padded[:-1] | cut))
    ends = np.flatnonzero(padded[:-1] & (~padded[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                letters: np.ndarray = LETTERS) -> np.ndarray:
    """A hash of the bytes of every span."""
    size = CHUNK_BYTES + 1
    while size <= len(data):
        size *= 2
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                letters: np.ndarray = FOLDED_LETTERS) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the first word of each row."""
    starts, ends, first = runs(~SPACES[data], offsets)
    return span_hashes(data, starts, ends, letters), first


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``word_hashes`` for runs of letters and digits only."""
    starts, ends, first = runs(PLAIN_BYTES[data], offsets)
    return span_hashes(data, starts, ends, FOLDED_LETTERS), first


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def shingle_hashes(words: np.ndarray, first: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every run of ``width`` words within a row, the word it starts
    at, and the first run of each row.  A row with fewer words is one run; a
    row without words has none."""
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], made)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])

    def combined(at: np.ndarray, length: np.ndarray | None) -> np.ndarray:
        out = np.zeros(len(at), np.uint64)
        for k in range(width):
            word = padded[at + k]
            out = out * np.uint64(BASE) + (word if length is None else np.where(length > k, word, np.uint64(k)))
        return mix(out)

    out = combined(at, None)
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        out[begin[short]] = combined(first[short], counts[short])
    return out, at, begin


def grams(data: np.ndarray, length: int, bits: int) -> np.ndarray:
    """A hash of ``bits`` bits of the ``length`` bytes from each byte on."""
    padded = np.concatenate([FOLDED_LETTERS[data], np.zeros(length, np.uint64)])
    out = np.zeros(len(data), np.uint64)
    for k in range(length):
        out = out * np.uint64(BASE) + padded[k:k + len(data)]
    return ((out ^ (out >> np.uint64(29))) * np.uint64(BASE) >> np.uint64(64 - bits)).astype(np.int64)


def spelled(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of some spans: where it is, how many bytes of its span are
    left, and which span it is."""
    size = ends - starts
    span = np.repeat(np.arange(len(size)), size)
    at = np.arange(len(span)) - np.repeat(np.cumsum(size) - size, size) + starts[span]
    return at, ends[span] - at, span


def parts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row's words into passages of ``size``, the last shorter: the
    first word of every passage, with the end, and the row of each."""
    counts = -(-np.diff(first) // size)
    row = np.repeat(np.arange(len(counts)), counts)
    begin = first[:-1][row] + size * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    return np.append(begin, first[-1]), row
