"""From raw documents to a clean, tokenized training corpus.

STAGES lists the steps in order. Each takes the documents that the step before
kept and returns those it keeps, with the same columns; the last returns token
counts and digests. `run` writes every step's result, so a lost executor costs
only the step it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontaminate, jobs, near_duplicates, quality, repeated_passages
from churnlens.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good_documents(docs, quality.fit_quality_model(docs, jobs.read(spark, sf_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near duplicates; repeated rows count as one."""
    groups = near_duplicates.near_duplicates(docs)
    others = groups.filter("doc_id <> group_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = repeated_passages.cut_repeats(docs)
    changed = cut.filter("n_removed > 0").select("doc_id", F.col("text").alias("left_text")).dropDuplicates(["doc_id"])
    text = F.coalesce("left_text", "text")
    return (docs.join(changed, "doc_id", "left").withColumn("text", text).filter("left_text is null or left_text <> ''")
            .withColumn("n_chars", F.when(F.col("left_text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast("long"))
            .select(*docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that are left, with digests that tell whether they decode to the same text."""
    return jobs.byte_bpe_digests(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, folder = jobs.read(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
