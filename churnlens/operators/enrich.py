"""Subscriber business rules as column expressions: metro flag, usage, billing, scorecard, services.

Lookups (regions, rate cards, calendar, services) are small fixed tables;
they are joined by exact key and Spark broadcasts them when their measured
size is under the broadcast threshold, with a sort-merge join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import round_even
from churnlens.functions.text import token_list
from churnlens.operators.lookup import join_lookup
from churnlens.operators.scored import SCORED_CTES, sql_round

# Largest service catalogue turned into columns; a longer one is an input error.
MAX_SERVICES = 1000


def flag_metro(subscribers: DataFrame, regions: DataFrame) -> DataFrame:
    """is_metro from the exact-match region lookup; 0 when unknown or null."""
    lookup = regions.select("region", F.col("is_metro").alias("__metro"))
    return join_lookup(subscribers.select("customer_id", "region"), lookup, "region").select(
        "customer_id", "region", F.coalesce(F.col("__metro"), F.lit(0)).cast("int").alias("is_metro"))


def usage_ratio():
    """avg daily use / daily limit, 3 places; null when the limit is 0 or a value is null."""
    return round_even(F.try_divide(F.col("avg_daily_data_used_gb"),
                                   F.when(F.col("daily_data_limit_gb") != 0, F.col("daily_data_limit_gb"))), 3)


def usage_metrics(subscribers: DataFrame) -> DataFrame:
    """Recomputed usage ratio, monthly volume and overuse days."""
    ratio = usage_ratio()
    return subscribers.select(
        "customer_id",
        ratio.alias("data_usage_ratio"),
        round_even(F.col("avg_daily_data_used_gb") * 30.0, 1).alias("total_data_used_gb_mo"),
        F.when(ratio.isNull(), F.lit(None).cast("int"))
        .when(ratio > 1, F.col("data_overuse_days_mo")).otherwise(F.lit(0)).alias("data_overuse_days_mo"),
    )


def with_rate_card(subscribers: DataFrame, plans: DataFrame, contracts: DataFrame, bundles: DataFrame) -> DataFrame:
    """Attach contract months and risk, plan rank and base cost, and bundle add-on cost by exact key."""
    joined = join_lookup(subscribers, contracts.select("contract_type", "contract_months", "contract_risk"),
                         "contract_type")
    joined = join_lookup(joined, plans.select("plan_tier", "plan_rank", "base_cost"), "plan_tier")
    return join_lookup(joined, bundles.select("bundle_name", "addon_cost"), "bundle_name")


def apply_rate_card(subscribers: DataFrame, plans: DataFrame, contracts: DataFrame, bundles: DataFrame) -> DataFrame:
    return with_rate_card(subscribers, plans, contracts, bundles).select(
        "customer_id", "contract_months", "contract_risk", "plan_rank", "base_cost", "addon_cost")


def monthly_billing(subscribers: DataFrame, plans: DataFrame, adjustment: str | None = None) -> DataFrame:
    """ARPU = clip(plan base + max(bundle cost, 0) + adjustment, 50, 2500), and lifetime revenue."""
    adj = F.col(adjustment) if adjustment else F.lit(0)
    joined = join_lookup(subscribers, plans.select("plan_tier", "base_cost"), "plan_tier")
    raw = (F.col("base_cost") + F.greatest(F.col("monthly_bundle_cost"), F.lit(0)) + adj).cast("double")
    clipped = F.when(raw.isNull() | F.col("monthly_bundle_cost").isNull(), F.lit(None).cast("double")) \
        .otherwise(F.least(F.greatest(raw, F.lit(50.0)), F.lit(2500.0)))
    arpu = round_even(clipped, 0)
    return joined.select("customer_id", arpu.alias("monthly_arpu"),
                         round_even(arpu * F.col("tenure_months").cast("double"), 0).alias("total_revenue_ltv"))


def scorecard_logit(noise: str | None = None):
    """The 14-term risk scorecard, summed in a fixed order so floating results are reproducible."""
    def c(name):
        return F.col(name).cast("double")
    overuse = F.when(F.col("data_usage_ratio").isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(c("data_usage_ratio") - 1.0, F.lit(0.0)))
    terms = (
        F.lit(1.5) * (c("payment_delays_6mo") / 10.0)
        + F.lit(1.8) * (c("support_tickets_6mo") / 20.0)
        + F.lit(0.8) * c("competitor_sim_owned")
        - F.lit(1.5) * (c("tenure_months") / 120.0)
        - F.lit(1.2) * (c("avg_network_score") / 10.0)
        + F.lit(0.6) * overuse
        + F.lit(0.8) * (c("days_since_last_recharge") / 180.0)
        - F.lit(0.6) * (c("loyalty_points_balance") / 10000.0)
        + F.lit(0.7) * c("contract_risk")
        - F.lit(0.5) * (c("plan_rank") / 5.0)
        + F.lit(0.5) * (c("bundle_switches_6mo") / 5.0)
        - F.lit(0.4) * c("retention_offer_accepted")
        + F.lit(0.6) * (c("outage_incidents_mo") / 10.0)
        - F.lit(0.4) * (c("num_ott_platforms") / 6.0)
    )
    return terms + (c(noise) if noise else F.lit(0.0))


def scorecard_probability(subscribers: DataFrame, plans: DataFrame, contracts: DataFrame,
                          calendar: DataFrame, noise: str | None = None) -> DataFrame:
    """Seasonally scaled logistic churn probability from the scorecard, 4 places."""
    joined = join_lookup(subscribers, contracts.select("contract_type", "contract_risk"), "contract_type")
    joined = join_lookup(joined, plans.select("plan_tier", "plan_rank"), "plan_tier")
    joined = join_lookup(joined, calendar.select(F.col("month").alias("signup_month"), F.col("churn_multiplier")),
                         "signup_month")
    multiplier = F.coalesce(F.col("churn_multiplier"), F.lit(1.0))
    logit = scorecard_logit(noise)
    return joined.select("customer_id", logit.alias("logit"), multiplier.alias("multiplier")).withColumn(
        "probability", round_even(F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("logit") * F.col("multiplier"))), 4))


def label_churn(df: DataFrame, probability: str = "probability", subtype: str = "churn_subtype",
                cutoff: float = 0.42) -> DataFrame:
    """churn = probability >= cutoff; churners take their kind of churn from `subtype`, others are 'Stayed'.

    A churner whose subtype names no kind of churn gets none, and a null
    probability gives null in both columns.
    """
    churn = F.col(probability) >= F.lit(cutoff)
    kind = F.when(F.col(subtype).isin("Bundle_Switch", "Company_Churn"), F.col(subtype))
    return df.withColumns({"churn": churn.cast("int"), "churn_type": F.when(churn, kind).when(~churn, F.lit("Stayed"))})


LABEL_CHURN_SQL = SCORED_CTES + """
SELECT customer_id, (churn_probability_score >= 0.42::DOUBLE)::INTEGER AS churn,
  CASE WHEN churn_probability_score < 0.42::DOUBLE THEN 'Stayed'
    WHEN churn_probability_score IS NOT NULL AND churn_type IN ('Bundle_Switch', 'Company_Churn') THEN churn_type END AS churn_type
FROM subs
"""


def service_names(services: DataFrame) -> list[str]:
    """The service catalogue's names in catalogue order (a small, size-checked lookup)."""
    rows = services.select("service_name").limit(MAX_SERVICES + 1).collect()
    if len(rows) > MAX_SERVICES:
        raise ValueError(f"more than {MAX_SERVICES} services; flags would not fit as columns")
    return [r[0] for r in rows]


def ott_flag_columns(names: list[str], column: str = "ott_platforms"):
    """One 0/1 column per name: case-sensitive substring of the service list; null gives 0."""
    text = F.coalesce(F.col(column), F.lit(""))
    return [F.when(F.instr(text, F.lit(n)) > 0, F.lit(1)).otherwise(F.lit(0)).alias(f"ott_{n}") for n in names]


def ott_flags(subscribers: DataFrame, services: DataFrame) -> DataFrame:
    return subscribers.select("customer_id", *ott_flag_columns(service_names(services)))


def ott_token_counts(subscribers: DataFrame) -> DataFrame:
    """Service tokens in order (empty pieces dropped) and their count."""
    tokens = token_list("ott_platforms")
    return subscribers.select("customer_id", tokens.alias("tokens"), F.size(tokens).cast("int").alias("token_count"))


# Columns engineer_features drops: identifiers kept aside, leakage, replaced inputs.
DROPPED_FOR_FEATURES = ("churn", "churn_probability_score", "seasonal_churn_multiplier", "ott_platforms",
                        "total_revenue_ltv", "recharge_frequency", "exported_at")


def irregular_recharge_flag():
    """1 when the recharge frequency is 'Irregular', else 0 (null included)."""
    return F.when(F.col("recharge_frequency").eqNullSafe(F.lit("Irregular")), F.lit(1)).otherwise(F.lit(0))


def ratio_features():
    """ARPU per month of tenure (tenure + 1) and support tickets per month of the six, 4 places."""
    return [
        round_even(F.col("monthly_arpu") / (F.col("tenure_months") + 1).cast("double"), 4).alias("arpu_per_tenure"),
        round_even(F.col("support_tickets_6mo").cast("double") / 6.0, 4).alias("support_per_month"),
    ]


def feature_columns(columns, label: str = "churn_type", drop=DROPPED_FOR_FEATURES) -> list[str]:
    """Input columns kept as model features: all but the id, the label and the dropped ones."""
    return [c for c in columns if c not in drop and c not in ("customer_id", label)]


def engineer_features(subscribers: DataFrame, services: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The model's feature frame: id, label and the columns to keep aside, engineered flags and ratios added."""
    return subscribers.select(
        "customer_id", "churn_type", *keep, *feature_columns(subscribers.columns),
        irregular_recharge_flag().alias("is_irregular_recharge"),
        *ratio_features(),
        *ott_flag_columns(service_names(services)),
    )


# --- Reference SQL (DuckDB) over the raw tables ---
FLAG_METRO_SQL = SCORED_CTES + """
SELECT s.customer_id, s.region, coalesce(m.is_metro, 0)::INTEGER AS is_metro
FROM subs s LEFT JOIN market_regions m ON m.region = s.region
"""

_RATIO = sql_round("avg_daily_data_used_gb / nullif(daily_data_limit_gb, 0)", 3)

USAGE_METRICS_SQL = SCORED_CTES + f"""
SELECT customer_id, {_RATIO} AS data_usage_ratio, {sql_round("avg_daily_data_used_gb * 30.0", 1)} AS total_data_used_gb_mo,
  (CASE WHEN {_RATIO} IS NULL THEN NULL WHEN {_RATIO} > 1 THEN data_overuse_days_mo ELSE 0 END)::INTEGER
    AS data_overuse_days_mo
FROM subs
"""

APPLY_RATE_CARD_SQL = SCORED_CTES + """
SELECT s.customer_id, c.contract_months, c.contract_risk, p.plan_rank, p.base_cost, b.addon_cost
FROM subs s LEFT JOIN contract_terms c ON c.contract_type = s.contract_type
  LEFT JOIN plan_rates p ON p.plan_tier = s.plan_tier LEFT JOIN bundle_catalog b ON b.bundle_name = s.bundle_name
"""

MONTHLY_BILLING_SQL = SCORED_CTES + f"""
, a AS (
  SELECT s.customer_id, s.tenure_months,
    CASE WHEN s.monthly_bundle_cost IS NULL OR p.base_cost IS NULL THEN NULL ELSE
      {sql_round("least(greatest((p.base_cost + greatest(s.monthly_bundle_cost, 0) + 0)::DOUBLE, 50.0), 2500.0)", 0)}
    END AS arpu
  FROM subs s LEFT JOIN plan_rates p ON p.plan_tier = s.plan_tier)
SELECT customer_id, arpu AS monthly_arpu, {sql_round("arpu * tenure_months", 0)} AS total_revenue_ltv FROM a
"""

SCORECARD_PROBABILITY_SQL = SCORED_CTES + """
, j AS (
  SELECT s.*, c.contract_risk, p.plan_rank, coalesce(k.churn_multiplier, 1.0) AS multiplier
  FROM subs s LEFT JOIN contract_terms c ON c.contract_type = s.contract_type
    LEFT JOIN plan_rates p ON p.plan_tier = s.plan_tier LEFT JOIN season_calendar k ON k.month = s.signup_month
), l AS (
  SELECT customer_id, multiplier,
    1.5::DOUBLE * (payment_delays_6mo / 10.0::DOUBLE) + 1.8::DOUBLE * (support_tickets_6mo / 20.0::DOUBLE)
    + 0.8::DOUBLE * competitor_sim_owned - 1.5::DOUBLE * (tenure_months / 120.0::DOUBLE)
    - 1.2::DOUBLE * (avg_network_score / 10.0::DOUBLE)
    + 0.6::DOUBLE * (CASE WHEN data_usage_ratio IS NULL THEN NULL ELSE greatest(data_usage_ratio - 1.0::DOUBLE, 0.0::DOUBLE) END)
    + 0.8::DOUBLE * (days_since_last_recharge / 180.0::DOUBLE) - 0.6::DOUBLE * (loyalty_points_balance / 10000.0::DOUBLE)
    + 0.7::DOUBLE * contract_risk - 0.5::DOUBLE * (plan_rank / 5.0::DOUBLE)
    + 0.5::DOUBLE * (bundle_switches_6mo / 5.0::DOUBLE) - 0.4::DOUBLE * retention_offer_accepted
    + 0.6::DOUBLE * (outage_incidents_mo / 10.0::DOUBLE) - 0.4::DOUBLE * (num_ott_platforms / 6.0::DOUBLE)
    + 0.0::DOUBLE AS logit
  FROM j)
SELECT customer_id, logit, multiplier,
  (round_even((1.0::DOUBLE / (1.0::DOUBLE + exp(-logit * multiplier))) * 10000.0, 0) / 10000.0) AS probability
FROM l
"""

OTT_TOKEN_COUNTS_SQL = SCORED_CTES + """
, t AS (SELECT customer_id, list_filter(string_split(coalesce(ott_platforms, ''), '|'), lambda x: x <> '') AS tokens FROM subs)
SELECT customer_id, tokens, len(tokens)::INTEGER AS token_count FROM t
"""

# The six streaming services of the catalogue, as the feature frame names them.
_SERVICES_SQL_COLUMNS = ", ".join(
    f"(CASE WHEN contains(coalesce(ott_platforms, ''), '{n}') THEN 1 ELSE 0 END)::INTEGER AS ott_{n}"
    for n in ("Vidora", "Streamlet", "Kinoplex", "Reelmax", "Tamasha", "ReelmaxKids"))

OTT_FLAGS_SQL = SCORED_CTES + f"""
SELECT customer_id, {_SERVICES_SQL_COLUMNS} FROM subs
"""

ENGINEER_FEATURES_SQL = SCORED_CTES + f"""
SELECT customer_id, churn_type, region, age, gender, occupation, is_metro, plan_tier, contract_type,
  contract_length_months, tenure_months, network_type, bundle_name, num_ott_platforms, monthly_bundle_cost,
  bundle_switches_6mo, daily_data_limit_gb, avg_daily_data_used_gb, data_usage_ratio, total_data_used_gb_mo,
  data_overuse_days_mo, monthly_call_minutes, monthly_sms_count, roaming_calls_mo, international_calls_mo,
  monthly_arpu, payment_delays_6mo, days_since_last_recharge, avg_network_score, outage_incidents_mo,
  support_tickets_6mo, complaint_resolved, app_logins_per_week, competitor_sim_owned, upgrade_offers_shown,
  upgrade_offers_accepted, retention_offers_6mo, retention_offer_accepted, loyalty_points_balance, signup_month,
  (CASE WHEN recharge_frequency IS NOT DISTINCT FROM 'Irregular' THEN 1 ELSE 0 END)::INTEGER AS is_irregular_recharge,
  {sql_round("monthly_arpu / (tenure_months + 1)", 4)} AS arpu_per_tenure,
  {sql_round("support_tickets_6mo / 6.0", 4)} AS support_per_month,
  {_SERVICES_SQL_COLUMNS}
FROM subs
"""

ORDINAL_ENCODE_SQL = SCORED_CTES + """
SELECT s.customer_id, s.plan_tier, p.plan_rank::INTEGER AS plan_tier_index
FROM subs s LEFT JOIN plan_rates p ON p.plan_tier = s.plan_tier
"""
