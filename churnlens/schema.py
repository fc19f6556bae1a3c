"""Declared schemas of the input tables and the fixed class vocabulary."""

from __future__ import annotations

from pyspark.sql import types as T

# The three churn classes, in the alphabetical order used for label indexes.
CHURN_CLASSES = ("Bundle_Switch", "Company_Churn", "Stayed")

# Probability column of each class.
PROB_COLUMNS = {
    "Bundle_Switch": "p_bundle_switch",
    "Company_Churn": "p_company_churn",
    "Stayed": "p_stayed",
}

# Older scoring runs name the probability columns after the class.
LEGACY_PROB_NAMES = {
    "P(Bundle_Switch)": "p_bundle_switch",
    "P(Company_Churn)": "p_company_churn",
    "P(Stayed)": "p_stayed",
}

_S, _I, _D, _TS, _B = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()

SUBSCRIBER_COLUMNS = [
    ("customer_id", _S), ("region", _S), ("age", _I), ("gender", _S), ("occupation", _S),
    ("is_metro", _I), ("plan_tier", _S), ("contract_type", _S), ("contract_length_months", _I),
    ("tenure_months", _I), ("network_type", _S), ("bundle_name", _S), ("ott_platforms", _S),
    ("num_ott_platforms", _I), ("monthly_bundle_cost", _I), ("bundle_switches_6mo", _I),
    ("daily_data_limit_gb", _D), ("avg_daily_data_used_gb", _D), ("data_usage_ratio", _D),
    ("total_data_used_gb_mo", _D), ("data_overuse_days_mo", _I), ("monthly_call_minutes", _I),
    ("monthly_sms_count", _I), ("roaming_calls_mo", _I), ("international_calls_mo", _I),
    ("monthly_arpu", _D), ("total_revenue_ltv", _D), ("payment_delays_6mo", _I),
    ("recharge_frequency", _S), ("days_since_last_recharge", _I), ("avg_network_score", _D),
    ("outage_incidents_mo", _I), ("support_tickets_6mo", _I), ("complaint_resolved", _S),
    ("app_logins_per_week", _I), ("competitor_sim_owned", _I), ("upgrade_offers_shown", _I),
    ("upgrade_offers_accepted", _I), ("retention_offers_6mo", _I), ("retention_offer_accepted", _I),
    ("loyalty_points_balance", _I), ("signup_month", _I), ("seasonal_churn_multiplier", _D),
    ("churn", _I), ("churn_type", _S), ("churn_probability_score", _D), ("exported_at", _TS),
]

SCORE_COLUMNS = [
    ("customer_id", _S), ("monthly_arpu", _D), ("tenure_months", _I), ("signup_month", _I),
    ("predicted_churn_type", _S), ("p_bundle_switch", _D), ("p_company_churn", _D),
    ("p_stayed", _D), ("scored_at", _TS),
]

QUESTION_COLUMNS = [
    ("question_id", T.LongType()), ("session_id", _S), ("asked_at", _TS), ("received_at", _TS),
    ("message", _S),
]

REPLY_COLUMNS = [
    ("reply_id", T.LongType()), ("request_kind", _S), ("question_id", T.LongType()),
    ("hotspot_type", _S), ("hotspot_value", _S), ("reply_text", _S), ("error", _S),
    ("replied_at", _TS),
]

LOOKUP_COLUMNS = {
    "plan_rates": [("plan_tier", _S), ("plan_rank", _I), ("base_cost", _I)],
    "contract_terms": [("contract_type", _S), ("contract_months", _I), ("contract_risk", _D)],
    "bundle_catalog": [("bundle_name", _S), ("addon_cost", _I), ("suggested_bundle", _S),
                       ("suggested_cost", _I)],
    "season_calendar": [("month", _I), ("month_name", _S), ("churn_multiplier", _D),
                        ("event_label", _S), ("is_high_risk", _B), ("event_note", _S),
                        ("quarter", _S), ("quarter_months", _S), ("quarter_risk", _S)],
    "market_regions": [("region", _S), ("is_metro", _I), ("market_tier", _S)],
    "ott_services": [("service_name", _S), ("monthly_fee", _I)],
}


def struct_of(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


SUBSCRIBERS = struct_of(SUBSCRIBER_COLUMNS)
MODEL_SCORES = struct_of(SCORE_COLUMNS)
ADVICE_QUESTIONS = struct_of(QUESTION_COLUMNS)
ADVICE_REPLIES = struct_of(REPLY_COLUMNS)
LOOKUPS = {name: struct_of(cols) for name, cols in LOOKUP_COLUMNS.items()}

TABLE_SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "model_scores": MODEL_SCORES,
    "advice_questions": ADVICE_QUESTIONS,
    "advice_replies": ADVICE_REPLIES,
    **LOOKUPS,
}
