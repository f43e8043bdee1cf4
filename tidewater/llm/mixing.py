"""A training mix with given shares of sources, languages and topics.

Token counts of all combinations are raked: scaled in turn to the wanted share
of each source, of each language and of each topic, until all three hold at
once.  The factor by which a combination has to shrink is the probability
with which its documents are kept, so the sample has the wanted shares and is
as large as it can be without repeating a document.

Without targets, each value gets a share in proportion to its tokens to the
power ``FLATTEN``, which lifts small ones.  Values with less than ``MIN_SHARE``
of all tokens are weighed together, so there are fewer than 1 / MIN_SHARE
values in each dimension, however many sources exist; they are lifted no more
than the smallest of the others.  The scarcest combinations, with less than
``MIN_SHARE`` of all tokens between them, are kept whole and do not hold the
rest of the mix down to their size.  With targets the shares hold exactly, so
there the scarcest combination sets the size.

A null source or language is a value of its own; a null or empty text has no
tokens and is dropped.  The draw depends only on id and seed: repeated rows stay or go
together, and a null id draws like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize

FLATTEN = 0.7
MIN_SHARE = 0.005
ROUNDS = 200
DIMENSIONS = ("source", "lang", "topic")
REST = "(rest)"

# A text belongs to the first topic whose pattern it holds.
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|all rights reserved|warranty",
    "contact": r"[\w.]@[\w-]+\.\w|https?://",
    "figures": r"\d{3}",
}

Targets = dict[str, dict[str, float]]


def topic_of(text: Column, topics: dict[str, str] = TOPICS) -> Column:
    out = F.lit("general")
    for name, pattern in reversed(topics.items()):
        out = F.when(text.rlike(pattern), name).otherwise(out)
    return out


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_mix`` of each document's tokens and its value
    in each dimension; documents without tokens go."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_mix", F.struct(
        *(F.coalesce(F.col(name), F.lit("(none)")).alias(name) for name in ("source", "lang")),
        topic_of(text).alias("topic"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"))).filter("_mix.n_tokens > 0")


def rake(tokens: dict[tuple, float], targets: list[dict[str, float]]) -> dict[tuple, float]:
    """Scale ``tokens`` per combination until the shares of each dimension's
    values are in proportion to ``targets``; wanted values that no document has
    are left out."""
    weights = {cell: float(n) for cell, n in tokens.items()}
    for _ in range(ROUNDS):
        change = 0.0
        for k, target in enumerate(targets):
            sums: dict[str, float] = {}
            for cell, weight in weights.items():
                sums[cell[k]] = sums.get(cell[k], 0.0) + weight
            wanted = sum(target.get(value, 0.0) for value in sums)
            factor = {value: target.get(value, 0.0) / wanted / n if n and wanted else 0.0 for value, n in sums.items()}
            weights = {cell: weight * factor[cell[k]] for cell, weight in weights.items()}
            change = max([change, *(abs(factor[value] * n - n) for value, n in sums.items())])
        if change < 1e-9:
            break
    return weights


def flattened(frequent: dict[str, int], rest: int) -> dict[str, float]:
    """Shares in proportion to tokens to the power ``FLATTEN``.  ``rest``, the
    tokens of all rare values, is lifted like the smallest frequent value at
    most, however few they are."""
    lifted = {value: n ** FLATTEN for value, n in frequent.items()}
    if rest:
        lifted[REST] = rest * max(rest, min(frequent.values(), default=rest)) ** (FLATTEN - 1)
    return lifted


def kept_whole(ratio: dict[tuple, float], tokens: dict[tuple, int], spare: float) -> float:
    """The ratio from which on a combination is kept whole: the largest, after
    passing over the scarcest combinations with up to ``spare`` tokens in all."""
    for cell in sorted(ratio, key=ratio.get, reverse=True):
        spare -= tokens[cell]
        if spare < 0 and ratio[cell]:
            return ratio[cell]
    return max(ratio.values(), default=0.0) or 1.0


def with_probability(documents: DataFrame, counted: DataFrame, targets: Targets | None = None) -> DataFrame:
    """Add to ``documents`` the probability ``_p`` of being kept, from the token
    counts of ``counted`` (both as ``described``).  Only sums per frequent
    value and per combination of them reach the driver."""
    cells = materialize(counted.groupBy(*(F.col(f"_mix.{name}").alias(name) for name in DIMENSIONS)).agg(
        F.sum("_mix.n_tokens").alias("n")), "mix-cells")
    total = cells.agg(F.sum("n")).first()[0] or 0
    shares = []
    for name in DIMENSIONS:
        wanted = (targets or {}).get(name)
        if wanted is None:
            frequent = {row[name]: row["n"] for row in cells.groupBy(name).agg(F.sum("n").alias("n")).filter(
                F.col("n") >= total * MIN_SHARE).collect()}
            wanted = flattened(frequent, total - sum(frequent.values()))
        shares.append(wanted)

    def keys(prefix: str) -> list[Column]:
        return [F.when(F.col(prefix + name).isin(list(share)), F.col(prefix + name)).otherwise(REST).alias(f"_{name}")
                for name, share in zip(DIMENSIONS, shares)]

    tokens = {tuple(row)[:-1]: row["n"] for row in cells.groupBy(*keys("")).agg(F.sum("n").alias("n")).collect()}
    ratio = {cell: weight / tokens[cell] for cell, weight in rake(tokens, shares).items()}
    whole = kept_whole(ratio, tokens, 0 if targets else total * MIN_SHARE)
    names = [f"_{name}" for name in DIMENSIONS]
    table = documents.sparkSession.createDataFrame(
        [(*cell, min(1.0, r / whole)) for cell, r in ratio.items()], ", ".join(f"{name} string" for name in names) + ", _p double")
    return documents.select("*", *keys("_mix.")).join(F.broadcast(table), names).drop(*names)


def drawn(documents: DataFrame, seed: int) -> DataFrame:
    """The rows that a draw with their probability ``_p`` keeps."""
    return documents.filter(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) < F.col("_p") * (1 << 30))


def mix(docs: DataFrame, targets: Targets | None = None, seed: int = 1) -> DataFrame:
    """The documents that the mix keeps, with their own columns."""
    documents = described(docs)
    return drawn(with_probability(documents, documents, targets), seed).select(docs.columns)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """A flattened mix of the ``documents`` table: the documents kept, with the
    values they were weighed by and the probability they had."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    documents = materialize(described(docs).select("doc_id", "_mix"), "mix-documents")
    return drawn(with_probability(documents, documents), seed=1).select("doc_id", "_mix.*", F.col("_p").alias("p"))
