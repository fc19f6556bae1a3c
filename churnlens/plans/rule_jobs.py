"""Jobs for business rules, data quality, feature preparation and ingestion."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import enrich as EN
from churnlens.operators import quality as Q
from churnlens.operators.history import subscriber_history
from churnlens.plans.inputs import lookup, subscribers
from churnlens.session import fresh_dir, tables_dir
from churnlens.sources.ingest import ingest_model_scores, ingest_subscribers, validation_counts
from churnlens.sources.sinks import publish_table, write_table
from churnlens.sources.tables import read_table


def run_flag_metro(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.flag_metro(subscribers(spark, base_dir), lookup(spark, base_dir, "market_regions"))


def run_usage_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.usage_metrics(subscribers(spark, base_dir))


def run_apply_rate_card(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.apply_rate_card(subscribers(spark, base_dir), lookup(spark, base_dir, "plan_rates"),
                              lookup(spark, base_dir, "contract_terms"), lookup(spark, base_dir, "bundle_catalog"))


def run_monthly_billing(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.monthly_billing(subscribers(spark, base_dir), lookup(spark, base_dir, "plan_rates"))


def run_scorecard_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.scorecard_probability(subscribers(spark, base_dir), lookup(spark, base_dir, "plan_rates"),
                                    lookup(spark, base_dir, "contract_terms"),
                                    lookup(spark, base_dir, "season_calendar"))


def run_ott_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.ott_flags(subscribers(spark, base_dir), lookup(spark, base_dir, "ott_services"))


def run_ott_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.ott_token_counts(subscribers(spark, base_dir))


def run_engineer_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return EN.engineer_features(subscribers(spark, base_dir), lookup(spark, base_dir, "ott_services"))


def run_clamp_to_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.clamp_to_domains(subscribers(spark, base_dir))


def run_audit_derived_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing checks, written as a data-quality table and read back."""
    failures = Q.audit_derived_columns(subscribers(spark, base_dir), lookup(spark, base_dir, "market_regions"),
                                       lookup(spark, base_dir, "contract_terms"),
                                       lookup(spark, base_dir, "season_calendar"))
    path = write_table(failures, fresh_dir(spark, "audit_derived_columns"))
    return spark.read.parquet(path)


def run_label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.label_distribution(subscribers(spark, base_dir))


def run_ingest_subscribers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the export, publish the latest row per subscriber as the current table, and return it."""
    raw = read_table(spark, base_dir, "subscribers")
    out = fresh_dir(spark, "ingest_subscribers")
    # The quality report and the table are independent jobs over the same export; run them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        report = pool.submit(write_table, validation_counts(raw).coalesce(1), f"{out}/validation")
        table = pool.submit(publish_table, ingest_subscribers(raw), tables_dir(spark), "subscribers")
        report.result()
        return table.result()


def run_subscriber_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data quality of the raw export: nulls and out-of-domain values per column, repeats and superseded rows."""
    return validation_counts(read_table(spark, base_dir, "subscribers"))


def run_ingest_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish one score row per subscriber (old probability names accepted) as the current table, and return it."""
    raw = read_table(spark, base_dir, "model_scores")
    return publish_table(ingest_model_scores(raw), tables_dir(spark), "model_scores")


def run_label_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn flag and class of every subscriber, derived from the upstream risk score."""
    return EN.label_churn(subscribers(spark, base_dir), "churn_probability_score", "churn_type").select(
        "customer_id", "churn", "churn_type")


def run_subscriber_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish every exported version of each subscriber with all columns; returns what changed when."""
    history = subscriber_history(read_table(spark, base_dir, "subscribers"))
    return publish_table(history, tables_dir(spark), "subscriber_history").select(
        "customer_id", "version", "valid_from", "valid_to", "changed_columns")
