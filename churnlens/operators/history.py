"""Every exported version of each subscriber, with its period of validity and what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def subscriber_history(exports: DataFrame, key: str = "customer_id", at: str = "exported_at") -> DataFrame:
    """All columns of each version plus `version`, `valid_from`, `valid_to` and `changed_columns`.

    A version holds from its export until the next one of the same subscriber;
    the latest has no end. `changed_columns` lists, by name, what differs from the
    version before (nulls equal each other); it is empty for the first. Rows
    that were sent again are dropped. All of a subscriber's exports are brought
    together first, so that whole rows are shuffled once for both steps.
    """
    order = Window.partitionBy(key).orderBy(at)
    values = sorted(c for c in exports.columns if c not in (key, at))
    before = F.lag(F.struct(*values)).over(order)
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(F.col("before")[c]), F.lit(c)) for c in values)))
    return (exports.repartition(key).dropDuplicates([key, at])
            .withColumns({"version": F.row_number().over(order), "valid_to": F.lead(at).over(order), "before": before})
            .withColumn("changed_columns", F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>")))
            .withColumnRenamed(at, "valid_from").drop("before"))
