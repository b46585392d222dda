"""Connected components of a link table, on the cluster.

Links always point from a node to a smaller one of its component.  Each round
moves every node's links to the smallest neighbour it knows (first for its
larger neighbours, then for its smaller ones), which keeps components intact
and at least halves long chains, until every component is a star around its
smallest node.  Rounds read and write tables in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portfolake.llm.tables import kept


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One half of a round over links (a < b)."""
    up = links.select(F.col("a").alias("node"), F.col("b").alias("near"))
    down = links.select(F.col("b").alias("node"), F.col("a").alias("near"))
    around = up.union(down) if larger else down
    least = around.groupBy("node").agg(F.min("near").alias("least"))
    least = least.withColumn("least", F.least("node", "least"))
    moved = around.join(least, "node").filter("near > node" if larger else "near <= node")
    moved = moved.select(F.col("least").alias("a"), F.col("near").alias("b"))
    if not larger:
        moved = moved.union(least.select(F.col("least").alias("a"), F.col("node").alias("b")))
    return moved.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest member) of every node in ``links`` (columns a and b)."""
    current = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a <> b").distinct()
    state = None
    while True:
        current = kept(_towards_smallest(_towards_smallest(current, True), False), "components")
        now = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    leaves = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.union(current.select("a", "a").distinct())
