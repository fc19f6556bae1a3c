"""Shared inputs of the jobs: ingested subscribers, deduplicated scores, P and the scored table S."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.scored import customer_value, join_scores
from churnlens.sources.ingest import ingest_model_scores, ingest_subscribers
from churnlens.sources.tables import read_table


def subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest export row per subscriber."""
    return ingest_subscribers(read_table(spark, base_dir, "subscribers"))


def scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """One score row per subscriber."""
    return ingest_model_scores(read_table(spark, base_dir, "model_scores"))


def valued_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """P: scores with revenue at risk and lifetime value."""
    return customer_value(scores(spark, base_dir))


def scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """S: scores joined to subscribers."""
    return join_scores(subscribers(spark, base_dir), scores(spark, base_dir))


def lookup(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)
