"""A Merkle manifest of a dataset, with a proof for every document.

Leaves are digests of whole rows.  Within each source they stand in order of
their id, and every ``FANOUT`` neighbours are hashed to one parent until one
node is left.  The nodes of the sources, in order of their name, are hashed in
the same way to the root of the dataset.  A document can then be checked
against the root with its proof alone: the siblings on its way up.

A level of the tree is one aggregation: conditional aggregates spread the
children of each parent into a column per slot.  The columns joined and hashed
give the parent; without a child's own column they give its siblings.

Digests are SHA-256 in lower-case hexadecimal.  Nulls are values of their own:
a null source is a source and comes first, a null id comes first in its source.
Rows with the same id stand in order of their digests, so equal rows may stand
either way round.  An empty table has no root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import materialize

FANOUT = 3
SLOTS = [f"slot{k}" for k in range(FANOUT)]


def row_digest(*columns: Column | str) -> Column:
    """The digest of a row: of each value its length in bytes, a colon and the
    value, or a hyphen for null, all joined."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
                             for value in values)), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Give each of ``nodes (tree, node)`` its position in the tree and the
    tree's size.  Rows are sorted over all tasks, so that a large tree is never
    in one of them; only the row counts of each task are added up."""
    nodes = materialize(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                        .withColumn("at", F.monotonically_increasing_id()), "sorted-nodes")
    nodes = nodes.withColumn("part", F.shiftright("at", 33))
    counts = nodes.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    counts = counts.select("tree", "part", (F.col("first") - before).alias("start"),
                           F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    return nodes.join(counts, ["tree", "part"]).select("tree", (F.col("at") - F.col("start")).alias("position"), "size", "node")


def _digest_of_slots() -> Column:
    return F.sha2(F.concat(*(F.coalesce(F.col(f"{slot}.digest"), F.lit("")) for slot in SLOTS)), 256)


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The parents of every level, with their children in slots, and each
    tree's top node with the height at which it is reached."""
    levels: list[DataFrame] = []
    tops = None
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        top = nodes.filter("size = 1").select("tree", F.col("node.digest").alias("digest"), F.lit(len(levels)).alias("height"))
        tops = tops.unionByName(top) if tops else top
        if largest <= 1:
            return levels, tops
        slots = [F.max(F.when(F.col("position") % FANOUT == k, F.col("node"))).alias(slot) for k, slot in enumerate(SLOTS)]
        parents = materialize(
            nodes.filter("size > 1").withColumn("parent", F.expr(f"position div {FANOUT}")).groupBy("tree", "parent")
            .agg(F.max("size").alias("size"), *slots), "tree-level")
        levels.append(parents)
        nodes = parents.select("tree", F.col("parent").alias("position"), F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"),
                               F.struct(_digest_of_slots().alias("digest")).alias("node"))
        largest = -(-largest // FANOUT)


def _descend(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``nodes`` below ``tops (tree, height, path, ...)`` with their paths: the
    digests left and right of each one on the way up.  Other columns of
    ``tops`` are passed down."""
    passed = ["path", *(name for name in tops.columns if name not in ("tree", "height", "path"))]

    def joined(slots: list[str]) -> Column:
        return F.concat(F.lit(""), *(F.coalesce(F.col(f"{slot}.digest"), F.lit("")) for slot in slots))

    children = F.explode(F.array(*(
        F.struct(F.lit(k).alias("slot"), F.col(slot).alias("node"),
                 F.struct(joined(SLOTS[:k]).alias("left"), joined(SLOTS[k + 1:]).alias("right")).alias("siblings"))
        for k, slot in enumerate(SLOTS))))

    def reached(height: int) -> DataFrame:
        return tops.filter(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("parent"), *passed)

    alone = nodes.filter("size = 1").join(reached(0), "tree").select("node", *passed)
    if not levels:
        return alone
    above = reached(len(levels))
    for height in reversed(range(len(levels))):
        below = (levels[height].join(above, ["tree", "parent"]).withColumn("child", children)
                 .filter("child.node is not null").withColumn("path", F.concat(F.array("child.siblings"), "path")))
        if height:
            above = below.select("tree", (F.col("parent") * FANOUT + F.col("child.slot")).alias("parent"), *passed
                                 ).unionByName(reached(height))
    return below.select("child.node", *passed).unionByName(alone)


def proofs(leaves: DataFrame) -> DataFrame:
    """Build the manifest over ``leaves (doc_id, source, leaf, copy)`` and check
    every document's copy against it.

    ``leaf`` is the digest of the row and ``copy`` that of the row as it came
    back from elsewhere.  Returns ``doc_id, leaf, subroot, root, proof_sha256,
    folded_root, verified, path``: the top of its source, the top of the
    dataset, the digest of all its siblings, the root that the copy leads to,
    whether that is the root, and the siblings left and right on each level.
    """
    # A source's tree is named so that null differs from all names and sorts first.
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    node = F.struct(F.col("leaf").alias("digest"), "doc_id", "copy")
    nodes = _numbered(materialize(leaves.select(tree.alias("tree"), node.alias("node")), "leaves"),
                      ["node.doc_id", "node.digest"])
    levels, subroots = _climb(nodes)
    sources = _numbered(materialize(subroots, "source-roots").select(
        F.lit("").alias("tree"), F.struct("digest", F.col("tree").alias("source"), "height").alias("node")), ["node.source"])
    source_levels, root = _climb(sources)
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    tops = _descend(sources, source_levels, root.select("tree", "height", no_path.alias("path"), F.col("digest").alias("root")))
    found = _descend(nodes, levels, materialize(tops.select(
        F.col("node.source").alias("tree"), "node.height", "path", F.col("node.digest").alias("subroot"), "root"), "source-proofs"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    folded = F.aggregate("path", F.col("node.copy"), lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
    return found.select("node.doc_id", F.col("node.digest").alias("leaf"), "subroot", "root",
                        F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root"),
                        F.coalesce(folded == F.col("root"), F.lit(False)).alias("verified"), "path")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of the ``documents`` table with a proof for each document."""
    row = row_digest("doc_id", "source", "lang", "n_chars", "text")
    return proofs(spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", row.alias("leaf"), row.alias("copy"))).drop("folded_root", "verified")
