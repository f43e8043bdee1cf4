"""Labelled samples of bounded size for the classifiers of this package."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(parts: int, part: int) -> Column:
    """Is a document kept from training: one fold of ``parts`` by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(True))


def sample(rows: DataFrame, bound: int) -> DataFrame:
    """About ``bound`` of the rows, or all if there are fewer, by a hash of
    their id, so the same rows each time."""
    share = bound / max(1, rows.count())
    return rows if share >= 1 else rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def sample_each(rows: DataFrame, column: str, bound: int) -> DataFrame:
    """As ``sample``, with about ``bound`` rows of each value of ``column``."""
    shares = rows.groupBy(column).agg((F.lit(float(bound)) / F.count("*")).alias("_share"))
    return rows.join(F.broadcast(shares), column).filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("_share") * (1 << 30)).drop("_share")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, keep: Column, bound: int) -> tuple[list, np.ndarray]:
    """The texts and labels of up to about ``bound`` training documents of each
    class.  The sampled labels are few enough to be sent to the texts."""
    rows = labels.filter(keep & F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("_label"))
    chosen = sample(rows.filter("_label = 1"), bound).unionByName(sample(rows.filter("_label = 0"), bound))
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "_label").collect()
    found.sort(key=lambda row: (row["doc_id"], row["text"] or ""))
    return [row["text"] or "" for row in found], np.array([row["_label"] for row in found], float)
