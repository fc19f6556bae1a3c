"""Report jobs over one folder of input tables: each returns the table a dashboard section shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import behaviour as BE
from churnlens.operators import campaigns as C
from churnlens.operators import cohorts as CO
from churnlens.operators import drift as DR
from churnlens.operators import outlook as OU
from churnlens.operators import reports as R
from churnlens.operators import seasonality as SE
from churnlens.operators import segmentation as SG
from churnlens.operators import targeting as TA
from churnlens.plans.inputs import lookup, scored, scores, subscribers, valued_scores
from churnlens.session import written_once


def run_top_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_regions(scored(spark, base_dir))


def run_overview_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.overview_kpis(scored(spark, base_dir))


def run_churn_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.churn_type_distribution(scored(spark, base_dir))


def run_arpu_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.histogram(scored(spark, base_dir), "monthly_arpu", 30)


def run_churn_rate_by(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.churn_rate_by(scored(spark, base_dir), "contract_type")


def run_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.correlation_matrix(scored(spark, base_dir))


def run_segment_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.segment_risk(scored(spark, base_dir))


def run_top_risk_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.top_risk_region(scored(spark, base_dir))


def run_best_worst_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.best_worst_bundle(scored(spark, base_dir))


def run_insight_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.insight_context(scored(spark, base_dir), lookup(spark, base_dir, "season_calendar"))


def run_explorer_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.explorer_rows(scored(spark, base_dir))


# A facet selection a user might make in the explorer: two contract types and the
# premium plans, every region and bundle.
EXAMPLE_SELECTION = {"contract_type": ["Monthly", "Quarterly"],
                     "plan_tier": ["Postpaid_Premium", "Postpaid_Family", "Prepaid_Unlimited"]}


def run_facet_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.facet_filter(R.explorer_rows(scored(spark, base_dir)), **EXAMPLE_SELECTION)


def run_facet_options(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.facet_options(R.explorer_rows(scored(spark, base_dir)))


def run_filtered_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.filtered_summary(R.facet_filter(R.explorer_rows(scored(spark, base_dir)), **EXAMPLE_SELECTION))


def run_monthly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.monthly_seasonality(scored(spark, base_dir), lookup(spark, base_dir, "season_calendar"))


def run_high_risk_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.high_risk_months(run_monthly_seasonality(spark, base_dir))


def run_quarterly_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.quarterly_seasonality(scored(spark, base_dir), lookup(spark, base_dir, "season_calendar"))


def run_peak_trough_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.peak_trough_month(scored(spark, base_dir))


def run_period_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    return SE.period_delta(scored(spark, base_dir))


def run_risk_value_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return SG.risk_value_medians(written_once(valued_scores(spark, base_dir).select("p_company_churn", "monthly_arpu")))


def run_approx_risk_value_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return SG.approx_risk_value_medians(valued_scores(spark, base_dir))


def run_assign_quadrants(spark: SparkSession, base_dir: str) -> DataFrame:
    return SG.assign_quadrants(valued_scores(spark, base_dir)).select(
        "customer_id", "churn_prob", "monthly_arpu", "quadrant")


def run_quadrant_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return SG.quadrant_summary(valued_scores(spark, base_dir))


def run_segmentation_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return SG.segmentation_points(valued_scores(spark, base_dir))


def run_sampled_quadrant_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return SG.sampled_quadrant_summary(valued_scores(spark, base_dir))


def run_customer_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return valued_scores(spark, base_dir).select("customer_id", "monthly_arpu", "tenure_months",
                                                 "p_company_churn", "revenue_at_risk", "clv")


def run_join_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored(spark, base_dir)


def run_retention_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.retention_base(valued_scores(spark, base_dir))


def run_retention_eligible(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.retention_eligible(run_retention_base(spark, base_dir))


def run_retention_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.retention_kpis(run_retention_base(spark, base_dir))


def run_retention_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.retention_scenarios(run_retention_base(spark, base_dir))


def run_top_retention_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.top_retention_targets(run_retention_eligible(spark, base_dir))


def run_retention_plot_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.retention_plot_sample(run_retention_eligible(spark, base_dir))


def run_upsell_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.upsell_scores(scored(spark, base_dir), lookup(spark, base_dir, "bundle_catalog"))


def run_upsell_eligible(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.upsell_eligible(run_upsell_scores(spark, base_dir))


def run_upsell_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.upsell_kpis(run_upsell_scores(spark, base_dir))


def run_upsell_scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.upsell_scenarios(run_upsell_scores(spark, base_dir))


def run_top_upsell_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.top_upsell_targets(run_upsell_eligible(spark, base_dir))


def run_migration_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.migration_flows(run_upsell_scores(spark, base_dir))


def run_flow_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.flow_nodes(run_upsell_scores(spark, base_dir))


def run_flow_links(spark: SparkSession, base_dir: str) -> DataFrame:
    moves = C.bundle_moves(run_upsell_scores(spark, base_dir))
    return C.flow_links(C.flows_of_moves(moves), C.nodes_of_moves(moves))


def run_flow_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.flow_shares(run_flow_links(spark, base_dir))


def run_priority_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.priority_bands_of_scored(scored(spark, base_dir), lookup(spark, base_dir, "bundle_catalog"))


def run_suggest_upgrade(spark: SparkSession, base_dir: str) -> DataFrame:
    from churnlens.plans.inputs import subscribers
    return C.suggest_upgrade(subscribers(spark, base_dir), lookup(spark, base_dir, "bundle_catalog"))


def run_churn_by_tenure_band(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.churn_by_tenure_band(scored(spark, base_dir))


def run_offer_response_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.offer_response_rates(scored(spark, base_dir))


def run_churn_by_network_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return CO.churn_by_network_quality(scored(spark, base_dir))


def run_reconcile_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers to score again, with the reason."""
    return CO.reconcile_scores(subscribers(spark, base_dir), scores(spark, base_dir))


def run_survival_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of subscribers still there after each month of tenure, per contract type."""
    return OU.survival_curves(subscribers(spark, base_dir))


def run_forecast_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every remaining subscriber is expected to pay over the next twelve months."""
    subs = written_once(subscribers(spark, base_dir).select("customer_id", "contract_type", "tenure_months", "monthly_arpu", "churn_type"))
    return OU.forecast_revenue(subs, OU.survival_curves(subs))


def run_retention_offer_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of subscribers that accepted retention offers keep, against similar subscribers who declined."""
    return OU.retention_offer_effect(subscribers(spark, base_dir))


def run_churn_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual leavers in each tenth of subscribers by predicted risk."""
    return TA.churn_lift(scored(spark, base_dir))


def run_calibrate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaving probabilities corrected to what really happened at each score."""
    s = scored(spark, base_dir).select("customer_id", "p_company_churn", "monthly_arpu", "churn_type")
    return TA.calibrate_scores(written_once(s))


def run_campaign_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One campaign for every subscriber on the retention or the upgrade list."""
    retention = run_retention_eligible(spark, base_dir).join(subscribers(spark, base_dir), "customer_id", "left_semi")
    return TA.campaign_plan(retention, run_upsell_eligible(spark, base_dir), scores(spark, base_dir))


def run_behaviour_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six segments of subscribers with similar spending, usage and service experience."""
    return BE.behaviour_segments(subscribers(spark, base_dir))


def run_feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each model feature has moved between earlier and later exports."""
    return DR.feature_drift(subscribers(spark, base_dir), lookup(spark, base_dir, "ott_services"))
