import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens.operators.quality import audit_derived_columns
from churnlens.plans.inputs import subscribers
from churnlens.schema import SUBSCRIBERS
from churnlens.sources.ingest import ingest_model_scores, ingest_subscribers, validation_counts
from churnlens.sources.sinks import current_table, export_rows, publish_table
from churnlens.sources.tables import SchemaMismatch, conform, read_path, read_table


def test_ingest_laws(spark, odd_dir):
    raw = read_table(spark, odd_dir, "subscribers")
    once = ingest_subscribers(raw)
    assert once.count() == raw.select("customer_id").distinct().count()
    assert ingest_subscribers(once).exceptAll(once).count() == 0
    counts = {(r["metric"], r["column"]): r["count"] for r in validation_counts(raw).collect()}
    assert counts[("rows_read", "")] == raw.count()
    assert counts[("rows_read", "")] - counts[("exact_repeats", "")] - counts[("superseded_rows", "")] == once.count()
    assert counts[("null", "region")] == raw.filter(F.col("region").isNull()).count()


def test_schema_is_enforced(spark, small_dir):
    raw = read_table(spark, small_dir, "subscribers")
    with pytest.raises(SchemaMismatch):
        conform(raw.drop("tenure_months"), SUBSCRIBERS, "subscribers")
    with pytest.raises(SchemaMismatch):
        conform(raw.withColumn("tenure_months", F.col("tenure_months").cast("string")), SUBSCRIBERS, "subscribers")


def test_legacy_probability_names(spark, small_dir):
    scores = read_table(spark, small_dir, "model_scores")
    legacy = scores.withColumnsRenamed({"p_bundle_switch": "P(Bundle_Switch)", "p_company_churn": "P(Company_Churn)"}) \
        .drop("p_stayed")
    folder = tempfile.mkdtemp(prefix="legacy-") + "/scores"
    legacy.write.option("header", True).csv(folder)
    back = ingest_model_scores(read_path(spark, folder, "model_scores", "csv"))
    assert back.filter(F.col("p_stayed").isNotNull()).count() == 0
    want = ingest_model_scores(scores).select("customer_id", "p_company_churn")
    assert back.select("customer_id", "p_company_churn").exceptAll(want).count() == 0


def test_export_round_trip_and_empty(spark, odd_dir):
    rows = subscribers(spark, odd_dir).select("customer_id", "region", "ott_platforms", "monthly_arpu")
    folder = tempfile.mkdtemp(prefix="export-")
    back = export_rows(rows, f"{folder}/all")
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    empty = export_rows(rows.filter(F.lit(False)), f"{folder}/none")
    assert empty.count() == 0
    import os
    assert not os.path.exists(f"{folder}/none")


def test_published_table_replaces_the_one_before(spark, tmp_path):
    root = str(tmp_path)
    before = publish_table(spark.range(5), root, "numbers")
    publish_table(spark.range(3), root, "numbers")
    assert current_table(spark, root, "numbers").count() == 3
    assert before.count() == 5


def test_audit_skips_usage_checks_without_usage(spark, small_dir):
    subs = subscribers(spark, small_dir).withColumns(
        {"avg_daily_data_used_gb": F.lit(None).cast("double"), "data_overuse_days_mo": F.lit(3)})
    lookups = [read_table(spark, small_dir, t) for t in ("market_regions", "contract_terms", "season_calendar")]
    failed = {r[0] for r in audit_derived_columns(subs, *lookups).select("check").distinct().collect()}
    assert not failed & {"data_usage_ratio", "total_data_used_gb_mo", "data_overuse_days_mo"}
