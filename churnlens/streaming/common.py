"""Shared streaming helpers: file-stream sources, per-batch folders and run-to-completion."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stream(spark: SparkSession, path: str, schema: T.StructType, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over a folder; new files are picked up as they land."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int, folds_earlier: bool = False) -> None:
    """Add one micro-batch's rows to the table at root.

    Every attempt writes to a folder of its own and then adds a line to the table's
    log, so a replayed batch replaces the attempt before it without touching its
    files. Rows that `folds_earlier` marks stand for all batches up to batch_id.
    """
    path = f"{root}/rows/{batch_id}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    entry = df.sparkSession.range(1).select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(folds_earlier).alias("folds_earlier"),
        F.lit(path).alias("path"), F.current_timestamp().alias("written_at"))
    entry.write.mode("append").parquet(f"{root}/log")


def batch_paths(spark: SparkSession, root: str) -> list[str]:
    """The folders that make up the table at root now, in batch order: the last fold and the batches after it."""
    log = spark.read.parquet(f"{root}/log")
    fold = F.coalesce(log.filter("folds_earlier").agg(F.max("batch_id").alias("b")).select("b").scalar(), F.lit(-1))
    live = log.filter((F.col("batch_id") > fold) | (F.col("folds_earlier") & (F.col("batch_id") == fold)))
    last = live.groupBy("batch_id").agg(F.max_by("path", "written_at").alias("path"))
    return [r["path"] for r in last.orderBy("batch_id").collect()]


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the table at root."""
    return spark.read.parquet(*batch_paths(spark, root))


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available now, and wait for it to finish."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
