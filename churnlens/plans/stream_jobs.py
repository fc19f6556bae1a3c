"""Streaming jobs run over an input folder until all available files are processed.

Progress lives under the shared folder (``spark.checkpoint.dir``); each call
starts a new run with its own checkpoint and output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.seasonality import insight_context
from churnlens.plans.inputs import lookup, scored, subscribers
from churnlens.session import fresh_dir
from churnlens.sources.tables import table_stream_path
from churnlens.streaming import jobs as S
from churnlens.streaming.common import read_batches


def run_stream_question_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "stream_question_prompts")
    context = insight_context(scored(spark, base_dir), lookup(spark, base_dir, "season_calendar"))
    out = S.stream_question_prompts(spark, table_stream_path(base_dir, "advice_questions"), context, f"{run}/out",
                                    f"{run}/checkpoint")
    return S.question_prompts_table(spark, out)


def run_stream_reply_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "stream_reply_recommendations")
    lines, _failed = S.stream_reply_recommendations(spark, table_stream_path(base_dir, "advice_replies"), f"{run}/out",
                                                    f"{run}/checkpoint")
    return read_batches(spark, lines)


def run_stream_subscriber_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "stream_subscriber_upsert")
    table = S.stream_subscriber_upsert(spark, table_stream_path(base_dir, "subscribers"), f"{run}/subscribers",
                                       f"{run}/checkpoint")
    return S.current_subscribers(spark, table).select(
        "customer_id", "exported_at", "tenure_months", "monthly_arpu", "days_since_last_recharge",
        "total_revenue_ltv")


def run_stream_region_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "stream_region_risk")
    snaps = S.stream_region_risk(spark, table_stream_path(base_dir, "model_scores"), subscribers(spark, base_dir), f"{run}/out",
                                 f"{run}/checkpoint")
    return S.region_risk_table(spark, snaps)
