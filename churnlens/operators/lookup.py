"""Joining small keyed lookup tables (rate cards, catalogue, calendar, regions) onto large row sets.

Lookup keys have very few values (a dozen months, a handful of plans and
bundles), so a shuffle join on them would send every row of one key to one
task. A lookup is therefore broadcast, but only after its row count has been
checked against a bound; a lookup beyond the bound is joined by key as usual
and left to adaptive execution, which splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup that is broadcast to every task (rows; lookups are a few columns wide).
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether the lookup has at most max_rows rows; reads at most max_rows + 1 rows to tell."""
    return lookup.limit(max_rows + 1).count() <= max_rows


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """df joined with a lookup table, broadcasting the lookup when its size is within the bound."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return df.join(side, on, how)


def constant_table(spark, columns: list[str], rows: list[tuple]) -> DataFrame:
    """A small fixed table (spines of known keys) built from literals inside the JVM plan.

    Unlike a table made from local Python rows, it needs no Python worker to
    scan, so plans that use it stay free of Python.
    """
    structs = [F.struct(*[F.lit(value).alias(name) for name, value in zip(columns, row)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
