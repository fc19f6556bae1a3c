"""Exact-size seeded sampling and exact global row numbering without single-task windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import checkpointed

_UNIT = float(2 ** 53)
MERGE_TASKS = 16


def hash_order(key: str, seed: int):
    """A seeded pseudo-random order key in [0, 1), fixed by the key's value."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def _first_in_each_partition(df: DataFrame, n: int, *order) -> DataFrame:
    row_in_partition = F.col("__id").bitwiseAND((1 << 33) - 1)  # the lower bits of monotonically_increasing_id
    return (df.sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
            .filter(row_in_partition < n).drop("__id"))


def seeded_sample(df: DataFrame, n: int, seed: int = 42, key: str = "customer_id") -> DataFrame:
    """Exactly min(n, rows) rows without replacement, chosen by a seeded hash of the key.

    The rows with the n smallest hash values are kept, in one pass: every
    partition keeps its n smallest, a few tasks do so again with what those kept,
    and the last one reads only their results.
    """
    order = (hash_order(key, seed), F.col(key))
    kept = _first_in_each_partition(df, n, *order)
    return _first_in_each_partition(kept.repartition(MERGE_TASKS), n, *order).orderBy(*order).limit(n)


def global_row_number(df: DataFrame, order_col: str, name: str = "row_no") -> DataFrame:
    """0-based position of every row in ascending order_col, computed in parallel.

    Rows are range-partitioned on the order column; each range is numbered on
    its own and shifted by the row count of the ranges before it (a table with
    one row per partition), so no window runs over all rows in one task.
    """
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    # Written once: ranges found anew for each use could differ, and rows would then get wrong numbers.
    ranged = checkpointed(df.repartitionByRange(parts, F.col(order_col)).withColumn("__part", F.spark_partition_id()))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"))
    local = F.row_number().over(Window.partitionBy("__part").orderBy(F.col(order_col))) - 1
    numbered = ranged.withColumn("__local", local)
    return (numbered.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop("__part", "__local", "__offset"))
