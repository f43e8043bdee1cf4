"""Connected components of a distributed graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import materialize


def _hang_on_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it: its larger
    neighbours, or its smaller neighbours and itself."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    around = links.join(smallest, "a")
    if larger:
        moved = around.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = around.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select("a", F.col("m").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links (a, b)``, where component
    is the smallest id that its links reach.  Nulls and links of a node to
    itself say nothing and are passed over.

    Alternately hangs larger and smaller neighbours on the smallest node
    around, until every node hangs on its component's smallest.  A node with
    very many links is never gathered: its smallest neighbour is an aggregate,
    and the join deals its links over tasks.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before = None
    while True:
        links = materialize(_hang_on_smallest(_hang_on_smallest(links, larger=True), larger=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
