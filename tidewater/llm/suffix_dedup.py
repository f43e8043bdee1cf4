"""Removal of long byte strings that occur earlier in the corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or further up in the same one.

Equal strings have equal minima over the hashes of their short grams.  So the
minimum deals strings over tasks such that equal ones meet, and text none of
whose minima occurs twice is never moved.  A task concatenates the fragments
it gets, sorts their suffixes and walks their Burrows-Wheeler transform:
extending the intervals of all common prefixes backwards, one byte at a time
and all at once, finds where neighbouring suffixes differ, in order of rising
prefix length.  The walk stops at ``LENGTH``; suffixes not told apart by then
start with the same string.

A null or empty text has no bytes and loses none.  Rows with the same id count
as one document; a row without an id keeps all its text and takes none from
others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import words as W
from tidewater.session import materialize

LENGTH = 100
GRAM = 24
SPREAD = LENGTH - GRAM + 1  # grams in a string
PART_BYTES = 1 << 26  # text for each task of a shuffle
BATCH_BYTES = 1 << 20  # fragments sorted at once; those of one minimum stay together


def minima(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The gram hash at each byte, the least hash in the string that starts at
    each byte, and whether such a string fits in its row."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, bool)
    at = np.arange(len(data) - GRAM + 1)
    grams = W.span_hashes(data, at, at + GRAM)
    least = W.slide(grams, SPREAD, np.minimum)
    fits = np.zeros(len(least), bool)
    for start, end in zip(offsets[:-1], offsets[1:]):
        fits[start:max(start, end - LENGTH + 1)] = True
    return grams, least, fits


def _deal(buckets: int):
    """Deal the minima of all rows over ``buckets``, to find those that occur
    twice.  One that occurs twice in a batch is known at once and sent only
    once (not ``open``), so a common one does not pile up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, owners = batch.column(0).to_numpy(zero_copy_only=False), [], []
            for row, end, data, offsets in W.chunks(batch.column(1)):
                grams, least, fits = minima(data, offsets)
                if not fits.any():
                    continue
                # A gram counts where it is the least of a string that fits.
                padded = np.zeros(len(least) + 2 * (SPREAD - 1), np.uint64)
                padded[SPREAD - 1:SPREAD - 1 + len(least)] = np.where(fits, least, 0)
                chosen = np.flatnonzero(W.slide(padded, SPREAD, np.maximum) == grams)
                found.append(grams[chosen])
                owners.append(ids[row:end][np.searchsorted(offsets, chosen, "right") - 1])
            if not found:
                continue
            found, owners = np.concatenate(found), np.concatenate(owners)
            order = np.argsort(found)
            found, owners = found[order], owners[order]
            new = np.append(True, found[1:] != found[:-1])
            once = new & np.append(new[1:], True)
            yield from _packed(found[~once], owners[~once], once[~once], buckets, known=True)
            yield from _packed(found[new], owners[new], once[new], buckets, known=False)
    return run


def _packed(found: np.ndarray, owners: np.ndarray, open_: np.ndarray, buckets: int,
            known: bool) -> Iterator[pa.RecordBatch]:
    key = ((owners.astype(np.uint64) if known else found >> np.uint64(3)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(key, kind="stable")
    found, owners, open_, key = found[order], owners[order], open_[order], key[order]
    cuts = np.flatnonzero(np.diff(key)) + 1
    if len(key):
        yield pa.RecordBatch.from_pydict({
            "bucket": key[np.append(0, cuts)], "known": np.full(len(cuts) + 1, known),
            "found": [part.tobytes() for part in np.split(found, cuts)],
            "owners": [part.astype(np.int64).tobytes() for part in np.split(owners, cuts)],
            "open": [part.tobytes() for part in np.split(open_, cuts)]})


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, least)`` for the minima that occur twice or more."""
    blobs = [row for batch in batches for row in batch.to_pylist()]
    for known in (False, True):
        chosen = [row for row in blobs if row["known"] == known]
        found = np.frombuffer(b"".join(row["found"] for row in chosen), np.uint64)
        owners = np.frombuffer(b"".join(row["owners"] for row in chosen), np.int64)
        if not known:
            order = np.argsort(found)
            found, owners = found[order], owners[order]
            same = found[1:] == found[:-1]
            open_ = np.frombuffer(b"".join(row["open"] for row in chosen), bool)[order]
            again = (np.append(same, False) | np.insert(same, 0, False))[:len(found)] & open_
            found, owners = found[again], owners[again]
        if len(found):
            yield pa.RecordBatch.from_pydict({"doc_id": owners, "least": found.view(np.int64)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fragments of each text whose strings have a repeated minimum: runs
    of strings with the same one.  Of equal fragments in a batch only the
    first goes on; the others are repeats already, sent without their bytes."""
    for batch in batches:
        found: dict[str, list] = {name: [] for name in ("least", "doc_id", "start", "end")}
        fragments: list[bytes] = []
        for row, end, data, offsets in W.chunks(batch.column(1)):
            _, least, fits = minima(data, offsets)
            change = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (fits[1:] != fits[:-1]))) if len(
                least) else np.zeros(0, int)
            stop = np.append(change[1:], len(least))
            change, stop = change[fits[change]], stop[fits[change]]
            owner = np.searchsorted(offsets, change, "right") - 1
            value = least[change].view(np.int64)
            edges = np.searchsorted(owner, np.arange(end - row + 1))
            wanted = np.concatenate([np.isin(value[a:b], batch.column(2)[row + k].values.to_numpy())
                                     for k, (a, b) in enumerate(zip(edges[:-1], edges[1:]))])
            change, stop, owner, value = change[wanted], stop[wanted] + LENGTH - 1, owner[wanted], value[wanted]
            whole = data.tobytes()
            fragments.extend(whole[a:b] for a, b in zip(change, stop))
            for name, column in (("least", value), ("doc_id", batch.column(0).to_numpy()[row:end][owner]),
                                 ("start", change - offsets[owner]), ("end", stop - offsets[owner])):
                found[name].append(column)
        if not fragments:
            continue
        columns = {name: np.concatenate(parts) for name, parts in found.items()}
        first: dict[bytes, int] = {}
        again = np.zeros(len(fragments), bool)
        for k in np.lexsort((columns["start"], columns["doc_id"])):
            at = first.setdefault(fragments[k], k)
            again[k] = at != k and (columns["doc_id"][at], columns["start"][at]) != (columns["doc_id"][k], columns["start"][k])
        columns["least"] = np.where(again, columns["doc_id"], columns["least"])
        yield pa.RecordBatch.from_pydict(columns | {
            "fragment": pa.array([None if gone else part for part, gone in zip(fragments, again)], pa.binary())})


def sort_suffixes(text: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Suffixes of ``text`` (symbols from 0) in the order of their first
    ``length`` symbols at least.  Each round compares several neighbouring ranks
    of the last one at once, as many as fit in 63 bits."""
    size = len(text)
    bits = max(1, int(text.max()).bit_length())
    width = 62 // bits
    padded = np.concatenate([text, np.zeros(width, text.dtype)]).astype(np.int64)
    key = np.zeros(size, np.int64)
    for k in range(width):
        key = (key << bits) | padded[k:k + size]
    while True:
        order = np.argsort(key)
        if width >= length:
            return order
        ranks = np.empty(size, np.int64)
        ordered = key[order]
        ranks[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
        if ranks[order[-1]] == size - 1:
            return order
        rank_bits = size.bit_length()
        together = max(2, 63 // rank_bits)
        key = ranks + 1
        for k in range(1, together):
            key <<= rank_bits
            key[:max(0, size - k * width)] += ranks[k * width:] + 1
        width *= together


def equal_prefixes(text: np.ndarray, suffixes: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each sorted suffix: does it differ from the one before it within
    ``length`` symbols?

    Works on the Burrows-Wheeler transform alone.  Two suffixes that begin with
    the same symbol share a prefix of n + 1 symbols if the suffixes behind that
    symbol lie in one interval of suffixes that share n.
    """
    last = text[suffixes - 1]
    behind = np.argsort(last, kind="stable").astype(np.int32)
    symbol = last[behind]
    differs = np.append(True, symbol[1:] != symbol[:-1])
    open_ = np.flatnonzero(~differs).astype(np.int32)
    one, other = behind[open_], behind[open_ - 1]
    for step in range(length - 1):
        interval = np.cumsum(differs, dtype=np.int32)
        split = interval[one] != interval[other]
        differs[open_[split]] = True
        if step % 8 == 7:  # those told apart stay so, and are passed over from time to time
            open_, one, other = open_[~split], one[~split], other[~split]
            if not len(open_):
                break
    return differs


def repeated_strings(fragments: list[bytes]) -> np.ndarray:
    """Where a string of ``LENGTH`` bytes starts in the joined fragments that
    also starts before; each fragment is followed by one byte."""
    lengths = np.array([len(fragment) + 1 for fragment in fragments])
    text = np.frombuffer(b"\0".join([*fragments, b""]), np.uint8).astype(np.int16) + 1
    ends = np.cumsum(lengths)
    text[ends - 1] = 0
    suffixes = sort_suffixes(text)
    group = np.cumsum(equal_prefixes(text, suffixes)) - 1
    fits = np.ones(len(text), bool)
    for end in ends:
        fits[max(0, end - LENGTH):end] = False
    whole = fits[suffixes]
    suffixes, group = suffixes[whole], group[whole]
    if not len(group):
        return suffixes
    starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    first = np.repeat(np.minimum.reduceat(suffixes, starts), np.diff(np.append(starts, len(group))))
    return np.sort(suffixes[suffixes != first])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, start, end)``: bytes to remove, found among the fragments
    dealt to this task."""
    tables = []
    for batch in batches:
        known = pc.is_null(batch["fragment"])
        yield batch.filter(known).select(["doc_id", "start", "end"])
        tables.append(batch.filter(pc.invert(known)))
    if not sum(map(len, tables)):
        return
    table = pa.Table.from_batches(tables).sort_by(
        [("least", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
    least = table["least"].to_numpy()
    size = np.cumsum(pc.binary_length(table["fragment"]).to_numpy())
    first = 0
    while first < len(least):
        # As many whole groups as fit in a batch, one at least.
        end = int(np.searchsorted(size, (size[first - 1] if first else 0) + BATCH_BYTES, "right"))
        end = int(np.searchsorted(least, least[min(end, len(least) - 1)], "left")) if end < len(least) else end
        end = max(end, int(np.searchsorted(least, least[first], "right")))
        part = table.slice(first, end - first)
        ids, starts = part["doc_id"].to_numpy(), part["start"].to_numpy()
        order = np.lexsort((starts, ids))
        fragments = part["fragment"].to_pylist()
        seen: dict[bytes, int] = {}
        copies, kept = [], []
        for k in order:  # equal fragments are sorted only once
            at = seen.setdefault(fragments[k], k)
            if at == k:
                kept.append(k)
            elif (ids[at], starts[at]) != (ids[k], starts[k]):
                copies.append(k)
        kept = np.array(kept)
        begins = np.concatenate([[0], np.cumsum([len(fragments[k]) + 1 for k in kept])])
        found = repeated_strings([fragments[k] for k in kept])
        cut = np.flatnonzero(np.append(True, np.diff(found) != 1)) if len(found) else found
        head, tail = found[cut], found[np.append(cut[1:], len(found)) - 1] if len(found) else found
        owner = np.searchsorted(begins, head, "right") - 1
        offset = starts[kept[owner]] - begins[owner]
        copies = np.array(copies, int)
        yield pa.RecordBatch.from_pydict({
            "doc_id": np.concatenate([ids[kept[owner]], ids[copies]]),
            "start": np.concatenate([head + offset, starts[copies]]),
            "end": np.concatenate([tail + offset + LENGTH,
                                   starts[copies] + np.array([len(fragments[k]) for k in copies], int)])})
        first = end


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)``: sorted ``start, end`` byte offsets to remove from
    each document that repeats earlier text; they may overlap."""
    texts = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    # A task holds its part, so there are more of them for more text.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES)
    repeated = (texts.mapInArrow(_deal(buckets), "bucket int, known boolean, found binary, owners binary, open binary")
                .repartitionById(buckets, F.col("bucket"))
                .mapInArrow(_repeated, "doc_id long, least long")
                .groupBy("doc_id").agg(F.collect_set("least").alias("repeated")))
    return (texts.join(repeated, "doc_id").select("doc_id", "text", "repeated")
            .mapInArrow(_cut, "least long, doc_id long, start long, end long, fragment binary")
            .repartition(buckets, "least")
            .mapInArrow(_spans, "doc_id long, start long, end long")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def merged(spans) -> list[tuple[int, int]]:
    """Sorted spans with those that touch or overlap joined."""
    out: list[tuple[int, int]] = []
    for span in spans or ():
        if out and span["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["start"], span["end"]))
    return out


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """What is left of ``data`` without ``spans``."""
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data, spans = (text.as_py() or "").encode(), merged(spans.as_py())
            rows.append((doc_id, len(data), sum(b - a for a, b in spans), len(spans),
                         hashlib.sha256(without(data, spans)).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), *(pa.array(c, pa.int64()) for c in columns[1:4]),
             pa.array(columns[4], pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _with_spans(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``spans``."""
    spans = materialize(repeated_spans(docs), "repeated-spans")
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    return rows.join(spans, rows["row"]["doc_id"] == spans["doc_id"], "left").select("row", "spans")


@F.arrow_udf(T.StringType())
def kept_text(text: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text; a character cut in half goes with its cut."""
    return pa.array([t if not t or not s else without(t.encode(), merged(s)).decode(errors="ignore")
                     for t, s in zip(text.to_pylist(), spans.to_pylist())], pa.string())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated parts of their texts taken out.  A document
    that was nothing but a repeat goes; other columns stay as they are."""
    text = F.col("row.text")
    left = F.when(F.col("spans").isNull(), text).otherwise(kept_text(text, "spans"))
    return (_with_spans(docs).withColumn("row", F.col("row").withField("text", left))
            .filter(F.col("spans").isNull() | (F.length(F.trim("row.text")) > 0)).select("row.*"))


def removed_bytes(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and
    the SHA-256 of the rest."""
    return _with_spans(docs.select("doc_id", "text")).select("row.doc_id", "row.text", "spans").mapInArrow(
        _digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated text removed from every document of the ``documents`` table."""
    return removed_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
