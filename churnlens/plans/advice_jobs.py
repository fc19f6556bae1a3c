"""Advice jobs: hotspot requests and prompts, question prompts, model calls and reply splitting.

Without a hosted model the jobs use the deterministic offline advisor; pass
another client factory to the operators to call a real model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.advice import generate as G
from churnlens.advice import prompts as P
from churnlens.advice import replies as RP
from churnlens.operators import seasonality as SE
from churnlens.plans.inputs import lookup, scored
from churnlens.session import fresh_dir
from churnlens.sources.sinks import write_table
from churnlens.sources.tables import read_table


def hotspot_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.hotspot_stats_from_scored(scored(spark, base_dir), lookup(spark, base_dir, "season_calendar"))


def run_hotspot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return hotspot_requests(spark, base_dir)


def run_hotspot_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.hotspot_prompts(hotspot_requests(spark, base_dir))


def run_question_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    context = SE.insight_context(scored(spark, base_dir), lookup(spark, base_dir, "season_calendar"))
    return P.question_prompts(read_table(spark, base_dir, "advice_questions"), context)


def run_split_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.split_recommendations(read_table(spark, base_dir, "advice_replies"))


def run_generate_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model replies to every question prompt, written once so retried tasks never repeat calls."""
    replies = G.generate_text(run_question_prompts(spark, base_dir), G.offline_advisor, concurrency=4)
    path = write_table(replies, fresh_dir(spark, "generate_text"))
    return spark.read.parquet(path)


def run_answer_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reply (or error) per non-blank question, with the headline facts as context."""
    return run_generate_text(spark, base_dir).select("question_id", "session_id", "question", "response", "error")


def run_advise_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four strategies per hotspot, split into display lines."""
    replies = G.generate_text(run_hotspot_prompts(spark, base_dir), G.offline_advisor, concurrency=4)
    path = write_table(replies, fresh_dir(spark, "advise_hotspots"))
    written = spark.read.parquet(path)
    lines = RP.split_lines(written.withColumn("reply_key", F.concat_ws("|", "hotspot_type", "hotspot_value")),
                           key="reply_key", text="response")
    return (written.select(F.concat_ws("|", "hotspot_type", "hotspot_value").alias("reply_key"),
                           "hotspot_type", "hotspot_value", "error")
            .join(lines, "reply_key", "left").drop("reply_key"))


def run_unanswered_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions to ask again: those that never got a usable reply."""
    return RP.unanswered_questions(P.first_copies(read_table(spark, base_dir, "advice_questions")), read_table(spark, base_dir, "advice_replies"))


def run_rejected_advice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotspot replies to request again, as they are not four numbered strategies and nothing else."""
    return RP.rejected_advice(read_table(spark, base_dir, "advice_replies"))
