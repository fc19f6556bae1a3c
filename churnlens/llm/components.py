"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import checkpointed


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest member of the group of every linked node: `node`, `root`.

    links has the columns `a` and `b`. Each step hangs every node's neighbours,
    then the node itself, on the smallest of them, until nothing changes; that
    takes about as many steps as the longest chain has binary digits. All steps
    are joins and aggregates, so no group is gathered in one place.
    """
    edges = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
        seen = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("m", "a"))
        hung = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        edges = checkpointed(hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b")
                             .unionAll(lowest.select("a", F.col("m").alias("b"))).distinct())
