"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

The store is a table of deltas: one small set of rows per committed batch. Totals
are their sums, so inserts, deletes and revised counts never touch earlier rows.
A batch that is committed again, say by a restarted job, counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.token_files import WordEncoder

KEYS = ("source", "lang", "tokenizer")
SCHEMA = "batch_id string, attempt string, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, model_path: str, tokenizer: str) -> DataFrame:
    """Tokens of every whole text: `doc_id`, `source`, `lang`, `tokenizer`, `n_tokens` (0 for a null text)."""
    with open(model_path, encoding="utf-8") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(model, "<u4")
        for batch in batches:
            sizes = [counts for _, counts in encoder.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "source", "lang")),
                 pa.array(np.concatenate(sizes) if sizes else np.empty(0, dtype=np.int64))], ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
    return rows.mapInArrow(count, "doc_id long, source string, lang string, n_tokens long").select(
        "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "n_tokens")


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add documents with their counts."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), F.col("n_tokens").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take documents with their counts away again."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("n_tokens")).alias("tokens"))


def revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Changes that replace earlier counts of documents by new ones; their keys may change too."""
    return deletes(old).unionAll(inserts(new))


def commit_batch(store: str, batch_id: str, changes: DataFrame) -> None:
    """Add a batch of changes to the store. The first commit of a batch_id counts, later ones change nothing."""
    deltas = changes.groupBy(*KEYS).agg(F.sum("documents").cast("long").alias("documents"), F.sum("tokens").cast("long").alias("tokens"))
    stamped = deltas.select(F.lit(batch_id).alias("batch_id"), F.concat(F.date_format(F.current_timestamp(), "yyyyMMddHHmmssSSS"), F.lit(
        f"-{uuid.uuid4().hex[:8]}")).alias("attempt"), *KEYS, "documents", "tokens")
    stamped.coalesce(1).write.mode("append").parquet(store)  # one file, so that a batch appears as a whole


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer; groups that are empty by now are left out."""
    deltas = spark.read.schema(SCHEMA).parquet(store)
    first = F.min("attempt").over(Window.partitionBy("batch_id"))
    return (deltas.withColumn("first", first).filter("attempt = first").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .filter("documents <> 0 or tokens <> 0"))
