"""Contiguous shards of nearly equal size, cut from running totals of item sizes.

Items are put into ranges of their id. Each range knows the total of those
before it, so every item's place in the whole order follows from its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpointed


def balanced_shards(items: DataFrame, n_shards: int, tie: str | None = None) -> DataFrame:
    """Give every item (`doc_id`, `size`) a `shard` and its `slot` in it; other columns stay.

    Items keep the order of doc_id (nulls first; equal ids by the column `tie`),
    and an item belongs to the shard that the middle of its bytes falls into, so
    that a shard is off the equal target by at most one item at each end. Slots
    count from 0 without gaps. An empty table gives no rows; items of no size
    all go to the first shard.
    """
    order = ["doc_id", *([tie] if tie else []), "size"]
    n_parts = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(items.repartitionByRange(n_parts, *order).withColumn("__part", F.spark_partition_id()))
    parts = ranged.groupBy("__part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    before, every = Window.orderBy("__part"), Window.partitionBy()  # over one row per range
    bases = parts.select(
        "__part", (F.sum("bytes").over(before) - F.col("bytes")).alias("__bytes"),
        (F.sum("rows").over(before) - F.col("rows")).alias("__rows"), F.sum("bytes").over(every).alias("__total"))
    within = Window.partitionBy("__part").orderBy(*order)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = 2 * (F.col("__bytes") + F.sum("size").over(running)) - F.col("size")
    placed = (ranged.join(F.broadcast(bases), "__part")
              .withColumn("__row", F.col("__rows") + F.row_number().over(within) - 1)
              .withColumn("__middle", middle)
              .withColumn("shard", F.least(F.lit(n_shards - 1), F.coalesce(F.expr(
                  f"try_divide(__middle * {n_shards}, 2 * __total)"), F.lit(0.0)).cast("int"))))
    firsts = placed.groupBy("shard").agg(F.min("__row").alias("__first"))  # one row per shard
    return (placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("__row") - F.col("__first"))
            .select(*items.columns, "shard", "slot"))
