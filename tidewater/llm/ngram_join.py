"""Exact Jaccard self-join of documents by their distinct word shingles.

Two sets of shingles link when their intersection is at least ``THRESHOLD``
percent of their union.  The join returns connected classes, not pairs.

How it stays small:

* Equal sets are one set from the start.
* Linked sets share most of their shingles, so among the ``HEAD`` percent of a
  set's shingles with the smallest hashes a known number must occur elsewhere.
  Only those heads are exchanged; sets with too few shared shingles are done.
* The remaining sets enter an inverted index under their rarest shingles, after
  those that no other of them holds.  Each index list is cut into blocks by set size, and entries carry their position;
  blocks and positions that cannot reach the threshold are skipped.
* Within a block every set is first compared with one leader.  A set that links
  to its leader takes over the leader's answers: its class.  Only sets of one
  block that are still in different classes are compared with each other, so a
  large group of near copies costs one comparison per set, not one per pair.

A null or empty text, or one without words, has an empty set, links with
nothing and is its own class.  A null id gets a null class.  Repeated rows are
copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import words as W
from tidewater.llm.components import components
from tidewater.session import materialize

WIDTH = 5
THRESHOLD = 80
HEAD = 40
FREQUENT = 100_000  # a shingle with over 1/FREQUENT of all shingles is frequent: there are fewer than this many
HOT = 2**31 - 1  # stands for the count of a frequent shingle


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in rising order, and where each row
    begins."""
    hashes, _, begin = W.shingle_hashes(*W.word_hashes(data, offsets), width)
    for start, end in zip(begin[:-1], begin[1:]):
        hashes[start:end].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[begin[:-1][np.diff(begin) > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[begin]


def set_ids(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """A hash of each row's whole set."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(W.mix(hashes + np.uint64(1)), out=sums[1:])
    return W.mix(sums[begin[1:]] - sums[begin[:-1]] + np.diff(begin).astype(np.uint64)).view(np.int64)


def _describe(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
    """A row for each document, and one for each shingle that several of these
    documents hold (without doc_id; its hash as set_id)."""
    hashes, begin = distinct_shingles(data, offsets)
    common, counts = np.unique(hashes, return_counts=True)
    often = counts > max(2, len(ids) // 100)
    none = pa.nulls(int(often.sum()), pa.int64())
    return {
        "doc_id": pa.concat_arrays([ids.cast(pa.int64()), none]),
        "n_shingles": np.concatenate([np.diff(begin), counts[often]]),
        "set_id": np.concatenate([set_ids(hashes, begin), common[often].view(np.int64)]),
        "is_set": np.repeat([True, False], [len(ids), len(none)]),
    }


def head_sizes(n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Of a set of ``n``: how many of its smallest hashes are exchanged, and how
    many of those any set that links with it must also hold in its own head."""
    head = -(-n * percent // 100)
    slack = 1 if percent < 100 else 0  # heads of two sets end at different hashes
    return head, np.maximum(1, head - n * (100 - THRESHOLD) // 100 - slack)


SET_ENTRY = np.dtype([("id", "<i8"), ("n", "<i4"), ("n_hot", "<i4"), ("k", "<i4")])
DEALT = pa.schema([("bucket", pa.int32()), ("hot", pa.bool_()), ("sets", pa.binary()), ("hashes", pa.binary())])


def _text_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets of a column of texts: shingles, size and id of each."""
    parts = [distinct_shingles(data, offsets) for _, _, data, offsets in W.chunks(texts)]
    return (np.concatenate([hashes for hashes, _ in parts]), np.concatenate([np.diff(begin) for _, begin in parts]),
            np.concatenate([set_ids(hashes, begin) for hashes, begin in parts]))


def _packed_sets(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same from a column of packed sets."""
    blobs = packed.to_pylist()
    hashes, n = np.frombuffer(b"".join(blobs), np.uint64), np.array([len(blob) // 8 for blob in blobs])
    return hashes, n, set_ids(hashes, np.concatenate([[0], np.cumsum(n)]))


def _deal(read, percent: int, frequent: np.ndarray, buckets: int):
    """Deal the heads of all sets over ``buckets`` by shingle, packed per
    bucket.  Frequent shingles stay out, but where a set has too few others
    to be indexed under; those are dealt by set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            hashes, n, ids = read(batch.column(0))
            head, needed = head_sizes(n, percent)
            once = np.zeros(len(n), bool)
            once[np.unique(ids, return_index=True)[1]] = True
            row = np.repeat(np.arange(len(n)), n)
            taken = (np.arange(len(hashes)) - np.repeat(np.cumsum(n) - n, n) < head[row]) & once[row]
            hashes, row = hashes[taken], row[taken]
            hot = np.isin(hashes, frequent)
            n_hot = np.bincount(row[hot], minlength=len(n))
            hot_before = np.concatenate([[0], np.cumsum(hot)])
            rank_hot = hot_before[:-1] - hot_before[np.searchsorted(row, np.arange(len(n)))][row]
            use = ~hot | (rank_hot < (n_hot + 1 - needed)[row])
            hashes, row, hot = hashes[use], row[use], hot[use]
            bucket = (np.where(hot, ids[row].view(np.uint64), hashes) >> np.uint64(3)) % np.uint64(buckets)
            key = bucket.astype(np.int64) * 2 + hot
            order = np.argsort(key, kind="stable")
            hashes, row, key = hashes[order], row[order], key[order]
            out, first = {name: [] for name in DEALT.names}, 0
            for end in np.append(np.flatnonzero(np.diff(key)) + 1, len(key)) if len(key) else []:
                rows, counts = np.unique(row[first:end], return_counts=True)
                table = np.empty(len(rows), SET_ENTRY)
                table["id"], table["n"], table["n_hot"], table["k"] = ids[rows], n[rows], n_hot[rows], counts
                out["bucket"].append(int(key[first]) // 2)
                out["hot"].append(bool(key[first] % 2))
                out["sets"].append(table.tobytes())
                out["hashes"].append(hashes[first:end].tobytes())
                first = end
            yield pa.RecordBatch.from_pydict(out, schema=DEALT)
    return run


def _find_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the shingles dealt to this task, those in two or more sets, with the
    number of sets; a row for each set that holds one."""
    blobs = [row for batch in batches for row in batch.to_pylist()]
    for hot in (False, True):
        chosen = [row for row in blobs if row["hot"] == hot]
        if not chosen:
            continue
        hashes = np.frombuffer(b"".join(row["hashes"] for row in chosen), np.uint64)
        sets = np.frombuffer(b"".join(row["sets"] for row in chosen), SET_ENTRY)
        entry = np.repeat(np.arange(len(sets)), sets["k"])
        if not hot:  # most occur once
            order = np.argsort(hashes)
            hashes, entry = hashes[order], entry[order]
            same = hashes[1:] == hashes[:-1]
            several = np.append(same, False) | np.insert(same, 0, False)
            hashes, entry = hashes[several], entry[several]
        order = np.lexsort((sets["id"][entry], hashes))
        hashes, entry = hashes[order], entry[order]
        ids = sets["id"][entry]
        new = np.ones(len(ids), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
        hashes, entry = hashes[new], entry[new]
        _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        count = np.full(len(hashes), HOT) if hot else counts[inverse]
        held = sets[entry[count > 1]]
        yield pa.RecordBatch.from_pydict({
            "set_id": held["id"], "n": held["n"], "n_hot": held["n_hot"],
            "hash": hashes[count > 1].view(np.int64), "count": count[count > 1].astype(np.int32)})


def frequent_shingles(described: DataFrame) -> np.ndarray:
    """The shingles that make up over 1/FREQUENT of all shingles, so fewer than
    FREQUENT."""
    total = described.filter("is_set").agg(F.sum("n_shingles")).first()[0] or 0
    rows = described.filter("not is_set").groupBy("set_id").agg(F.sum("n_shingles").alias("n")).filter(
        F.col("n") * FREQUENT > total).collect()
    return np.array([row["set_id"] for row in rows], np.int64).view(np.uint64)


def shared_shingles(column: DataFrame, read, percent: int, frequent: np.ndarray) -> DataFrame:
    """``(set_id, n, n_hot, hash, count)``: the shingles in the heads of these
    sets that ``count`` sets hold, two at least."""
    buckets = int(column.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (column.mapInArrow(_deal(read, percent, frequent, buckets),
                              "bucket int, hot boolean, sets binary, hashes binary")
            .repartitionById(buckets, F.col("bucket"))
            .mapInArrow(_find_shared, "set_id long, n int, n_hot int, hash long, count int"))


def _needed(n: Column, percent: int) -> tuple[Column, Column]:
    """As ``head_sizes``."""
    head = F.ceil(n * percent / 100).cast("int")
    slack = 1 if percent < 100 else 0
    return head, F.greatest(F.lit(1), head - F.floor(n * (100 - THRESHOLD) / 100).cast("int") - slack)


def candidates(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``set_id`` of the sets that share enough of their heads to have links."""
    shared = shared_shingles(docs.filter("doc_id is not null").select("text"), _text_sets, HEAD, frequent)
    _, needed = _needed(F.col("n"), HEAD)
    return (shared.groupBy("set_id", "n", "n_hot").agg(F.count(F.when(F.col("count") < HOT, 1)).alias("plain"))
            .filter(F.col("plain") + F.col("n_hot") >= needed).select("set_id"))


def index_entries(sets: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(hash, block, set_id, n, alone, position)``: the sets under each of the
    shingles that they are to be found by, their rarest.  ``alone`` counts the
    shingles that no other set holds; they come first in a set's order."""
    by_set = shared_shingles(sets.select("shingles"), _packed_sets, 100, frequent).groupBy(
        "set_id", "n", "n_hot").agg(F.sort_array(F.collect_list(F.struct("count", "hash"))).alias("shared"))
    plain = F.size(F.filter("shared", lambda s: s["count"] < HOT))
    head, needed = _needed(F.col("n"), 100)
    return (by_set.withColumn("alone", head - F.col("n_hot") - plain)
            .withColumn("keys", head - needed + 1 - F.col("alone"))
            .filter("keys > 0")
            .select("set_id", "n", "alone", F.posexplode(F.slice("shared", F.lit(1), F.col("keys"))))
            .select(F.col("col.hash").alias("hash"), "set_id", "n", "alone",
                    (F.col("pos") + F.col("alone")).alias("position"),
                    # The largest set that can link has n * 100 / THRESHOLD
                    # shingles: at most one block further.
                    F.floor(F.log("n") / F.log(F.lit(100.001 / THRESHOLD))).cast("int").alias("block")))


def may_link(n1: str, p1: str, n2: str, p2: str) -> Column:
    """Can sets of these sizes link if they first meet at these positions?"""
    least_common = F.ceil((F.col(n1) + F.col(n2)) * THRESHOLD / (100.0 + THRESHOLD) - 1e-6)
    return F.least(F.col(n1) - F.col(p1), F.col(n2) - F.col(p2)) >= least_common


@F.arrow_udf(T.BooleanType())
def linked(a: pa.Array, b: pa.Array) -> pa.Array:
    """Do two packed sets reach the threshold?"""
    out = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        out.append(100 * both >= THRESHOLD * (len(x) + len(y) - both))
    return pa.array(out, pa.bool_())


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("set_id").alias("x"), F.col("rep").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("set_id").alias("y"), F.col("rep").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "x").join(right, "y").filter(linked("left", "right")).select("a", "b")


def links_between(docs: DataFrame, described: DataFrame, reps: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between different sets, named by their first document,
    that join up every class."""
    frequent = frequent_shingles(described)
    wanted = candidates(docs, frequent).join(reps, "set_id").select("rep")
    sets = materialize(
        W.map_texts(docs.join(wanted, docs["doc_id"] == wanted["rep"]).select("rep", "text"),
                    "rep long, set_id long, shingles binary", _pack, key="rep").dropDuplicates(["rep"]),
        "shingle-sets")
    entries = materialize(index_entries(sets, frequent).join(sets.select("set_id", "rep"), "set_id"), "shingle-index")

    # The leader of a list's block is the set with the fewest shingles of its
    # own: among edited copies, the text that they were made from.
    leaders = entries.groupBy("hash", "block").agg(
        F.min(F.struct("alone", "set_id", "n", "position")).alias("leader")).select("hash", "block", "leader.*")
    near = entries.withColumn("block", F.explode(F.array(*(F.col("block") + k for k in (-1, 0, 1)))))
    to_leaders = materialize(_verified(_pairs(near, leaders), sets), "links")

    classes = components(to_leaders).withColumnRenamed("id", "rep")
    members = entries.join(classes, "rep", "left").withColumn("class", F.coalesce("component", "rep"))
    mixed = members.groupBy("hash").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low != high")
    members = materialize(members.join(mixed.select("hash"), "hash"), "open-entries")
    near = members.withColumn("block", F.explode(F.array("block", F.col("block") - 1)))
    return to_leaders.unionByName(_verified(_pairs(near, members, F.col("class") != F.col("class2")), sets))


def _pairs(entries: DataFrame, others: DataFrame, which: Column | None = None) -> DataFrame:
    """Different sets that meet in a block of an index list and may link."""
    others = others.select("hash", "block", *(F.col(name).alias(f"{name}2") for name in others.columns
                                              if name not in ("hash", "block")))
    pairs = entries.join(others, ["hash", "block"]).filter(
        (F.col("set_id") != F.col("set_id2")) & may_link("n", "position", "n2", "position2"))
    if which is not None:
        pairs = pairs.filter(which)
    return pairs.select(F.least("set_id", "set_id2").alias("x"), F.greatest("set_id", "set_id2").alias("y")).distinct()


def _pack(ids: pa.Array, data: np.ndarray, offsets: np.ndarray) -> dict:
    hashes, begin = distinct_shingles(data, offsets)
    return {"rep": ids, "set_id": set_ids(hashes, begin),
            "shingles": [hashes[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]}


def classes_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document."""
    described = materialize(
        W.map_texts(docs, "doc_id long, n_shingles long, set_id long, is_set boolean", _describe), "shingle-counts")
    rows = described.filter("is_set").drop("is_set")
    reps = rows.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("rep"))
    classes = components(links_between(docs, described, reps)).withColumnRenamed("id", "rep")
    return (rows.join(reps, "set_id", "left").join(classes, "rep", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(
                        F.when(F.col("n_shingles") > 0, F.coalesce("component", "rep")), "doc_id")
                           ).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of an earlier one: of each class the
    document with the smallest id stays."""
    copies = classes_of(docs).filter("component_id != doc_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document of the ``documents`` table."""
    return classes_of(spark.read.parquet(f"{folder}/documents.parquet"))
