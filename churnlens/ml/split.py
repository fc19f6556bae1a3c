"""Exact stratified 80/20 split without a per-class window over all rows.

Rows get a seeded hash in [0, 1). Per class the test quota is fixed exactly
(largest-remainder rounding, so the test set has ceil(share x n) rows and
each class is within one row of its share). Rows are counted per (class,
hash bucket); whole buckets below the quota go to test, whole buckets above
it to train, and only the one boundary bucket per class is ranked row by
row, so no task ever sorts a whole class.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.sampling import hash_order
from churnlens.schema import CHURN_CLASSES

# Hash buckets per class; only one bucket per class is ranked row by row.
BUCKETS = 1 << 16


def stratified_split(df: DataFrame, label: str = "churn_type", test_share: float = 0.2, seed: int = 42,
                     key: str = "customer_id", classes=CHURN_CLASSES, buckets: int = BUCKETS) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') to the rows whose label is one of ``classes``."""
    share = Fraction(test_share).limit_denominator(1000)
    num, den = share.numerator, share.denominator
    rows = (df.filter(F.col(label).isin(list(classes)))
            .withColumn("__u", hash_order(key, seed))
            .withColumn("__b", F.least(F.floor(F.col("__u") * buckets), F.lit(buckets - 1)).cast("int")))
    counts = rows.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    per_class = counts.groupBy(label).agg(F.sum("__n").alias("n_k"))
    all_rows = Window.partitionBy()
    quotas = (per_class
              .withColumn("base", F.floor(F.col("n_k") * num / den).cast("long"))
              .withColumn("rem", F.pmod(F.col("n_k") * num, F.lit(den)))
              .withColumn("total", F.sum("n_k").over(all_rows))
              .withColumn("target", F.floor((F.col("total") * num + den - 1) / den).cast("long"))
              .withColumn("extra", F.col("target") - F.sum("base").over(all_rows))
              .withColumn("order", F.row_number().over(Window.orderBy(F.col("rem").desc(), F.col(label)))))
    quotas = quotas.select(label, (F.col("base") + F.when(F.col("order") <= F.col("extra"), 1).otherwise(0))
                           .alias("quota"))
    cum = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, 0)
    status = (counts.join(quotas, label)
              .withColumn("__before", F.sum("__n").over(cum) - F.col("__n"))
              .select(label, "__b", "__before", "quota", "__n"))
    tagged = rows.join(F.broadcast(status), [label, "__b"])
    whole = tagged.filter((F.col("__before") + F.col("__n") <= F.col("quota")) | (F.col("__before") >= F.col("quota")))
    whole = whole.withColumn("split", F.when(F.col("__before") < F.col("quota"), "test").otherwise("train"))
    edge = tagged.filter((F.col("__before") < F.col("quota")) & (F.col("__before") + F.col("__n") > F.col("quota")))
    rank = F.row_number().over(Window.partitionBy(label, "__b").orderBy("__u", key))
    edge = edge.withColumn("split", F.when(F.col("__before") + rank <= F.col("quota"), "test").otherwise("train"))
    drop = ["__u", "__b", "__before", "quota", "__n"]
    return whole.drop(*drop).unionByName(edge.drop(*drop))
