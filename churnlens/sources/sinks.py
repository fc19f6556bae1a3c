"""Writers: tables, campaign exports and report sections.

Writes go to the path the caller gives. The default mode refuses to replace
an existing table; replacing one is the caller's explicit choice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV layout of exports: a header, every field quoted, quotes doubled (RFC 4180), white space kept,
# and null written as \N so that it stays apart from an empty string.
CSV_OPTIONS = {
    "header": "true", "quoteAll": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None, compression: str | None = None) -> str:
    """Write a table (parquet, csv with header, or json lines) and return its path."""
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.option("ignoreNullFields", False).json(path)
    else:
        writer.format(fmt).save(path)
    return path


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a new version of a named table, make it the current one, and return it as written.

    A version has a folder of its own and becomes current by a line in the table's
    log, added when all its rows are written. Jobs that still read the version
    before are not disturbed.
    """
    spark, path = df.sparkSession, f"{root}/{name}/version-{uuid.uuid4().hex[:12]}"
    write_table(df, path)
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    write_table(entry, f"{root}/{name}/log", mode="append")
    return spark.read.parquet(path)


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The version of a named table that was published last."""
    log = spark.read.parquet(f"{root}/{name}/log")
    return spark.read.parquet(log.agg(F.max_by("path", "published_at")).first()[0])


def export_rows(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Export rows as a headed CSV folder with every field quoted (null as \\N); write nothing when empty.

    Returns the exported rows read back from the folder (empty when nothing
    qualified), so the export itself can be checked.
    """
    spark = df.sparkSession
    if df.isEmpty():
        return spark.createDataFrame([], df.schema)
    write_table(df, path, "csv", mode)
    return read_csv(spark, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_table(..., 'csv')`` back with its schema."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", True).schema(schema).csv(path)
