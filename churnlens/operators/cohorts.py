"""Cohort views for retention planning: churn by tenure band and plan, and offer response rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import churned, exact_sum, round_even
from churnlens.operators.scored import SCORED_CTES, sql_round

# Tenure bands in months: (label, lowest month, highest month); None leaves the top open.
TENURE_BANDS = (("0-6", 0, 6), ("7-12", 7, 12), ("13-24", 13, 24), ("25-60", 25, 60), ("61+", 61, None))


def tenure_band(c="tenure_months"):
    x = F.col(c)
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(TENURE_BANDS):
        cond = x >= lo if hi is None else x.between(lo, hi)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def churn_by_tenure_band(s: DataFrame) -> DataFrame:
    """Per tenure band and plan tier: customers, actual churn rate, revenue at risk and mean ARPU."""
    return (s.withColumn("tenure_band", tenure_band())
            .filter(F.col("tenure_band").isNotNull() & F.col("plan_tier").isNotNull())
            .groupBy("tenure_band", "plan_tier")
            .agg(F.count(F.lit(1)).alias("customers"),
                 round_even(F.avg(churned()), 4).alias("churn_rate"),
                 round_even(F.coalesce(exact_sum("revenue_at_risk"), F.lit(0.0)), 0).alias("revenue_at_risk"),
                 round_even(F.avg("monthly_arpu"), 2).alias("avg_arpu")))


def offer_response_rates(s: DataFrame) -> DataFrame:
    """Per region and bundle: upgrade offers shown and accepted, acceptance rate, retention-offer uptake."""
    g = (s.filter(F.col("region").isNotNull() & F.col("bundle_name").isNotNull())
         .groupBy("region", "bundle_name")
         .agg(F.count(F.lit(1)).alias("customers"),
              F.sum("upgrade_offers_shown").cast("long").alias("offers_shown"),
              F.sum("upgrade_offers_accepted").cast("long").alias("offers_accepted"),
              F.avg("retention_offer_accepted").alias("retention_uptake")))
    rate = F.try_divide(F.col("offers_accepted").cast("double"), F.col("offers_shown").cast("double"))
    return g.select("region", "bundle_name", "customers", "offers_shown", "offers_accepted",
                    round_even(rate, 4).alias("acceptance_rate"),
                    round_even("retention_uptake", 4).alias("retention_uptake"))


# --- Reference SQL (DuckDB) over the raw tables ---
_BAND_SQL = "CASE " + " ".join(
    f"WHEN tenure_months >= {lo} THEN '{label}'" if hi is None else
    f"WHEN tenure_months BETWEEN {lo} AND {hi} THEN '{label}'" for label, lo, hi in TENURE_BANDS) + " END"

CHURN_BY_TENURE_BAND_SQL = SCORED_CTES + f"""
, b AS (SELECT *, {_BAND_SQL} AS tenure_band FROM s)
SELECT tenure_band, plan_tier, count(*)::BIGINT AS customers,
  {sql_round("avg(CASE WHEN churn_type IS NOT DISTINCT FROM 'Stayed' THEN 0 ELSE 1 END)", 4)} AS churn_rate,
  {sql_round("coalesce(sum(revenue_at_risk::DECIMAL(38,2))::DOUBLE, 0.0)", 0)} AS revenue_at_risk,
  {sql_round("avg(monthly_arpu)", 2)} AS avg_arpu
FROM b WHERE tenure_band IS NOT NULL AND plan_tier IS NOT NULL GROUP BY tenure_band, plan_tier
"""

OFFER_RESPONSE_RATES_SQL = SCORED_CTES + f"""
, g AS (
  SELECT region, bundle_name, count(*) AS customers, sum(upgrade_offers_shown)::BIGINT AS offers_shown,
    sum(upgrade_offers_accepted)::BIGINT AS offers_accepted, avg(retention_offer_accepted) AS uptake
  FROM s WHERE region IS NOT NULL AND bundle_name IS NOT NULL GROUP BY region, bundle_name)
SELECT region, bundle_name, customers::BIGINT AS customers, offers_shown, offers_accepted,
  {sql_round("offers_accepted::DOUBLE / nullif(offers_shown, 0)", 4)} AS acceptance_rate,
  {sql_round("uptake", 4)} AS retention_uptake
FROM g
"""


def churn_by_network_quality(s: DataFrame) -> DataFrame:
    """Per network-score band and monthly outage count: customers, actual churn rate and revenue at risk.

    A band holds scores from its number to below the next. Rows without a score
    or an outage count are left out; an unknown churn type counts as churned.
    """
    return (s.filter("avg_network_score is not null and outage_incidents_mo is not null")
            .groupBy(F.floor("avg_network_score").cast("int").alias("network_band"), "outage_incidents_mo")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 round_even(F.avg(F.when(F.col("churn_type") == "Stayed", 0.0).otherwise(1.0)), 4).alias("churn_rate"),
                 round_even(F.coalesce(exact_sum("revenue_at_risk"), F.lit(0.0)), 2).alias("total_revenue_at_risk")))


CHURN_BY_NETWORK_QUALITY_SQL = SCORED_CTES + f"""
SELECT floor(avg_network_score)::INTEGER AS network_band, outage_incidents_mo, count(*)::BIGINT AS customer_count,
  {sql_round("avg(CASE WHEN churn_type = 'Stayed' THEN 0.0 ELSE 1.0 END)", 4)} AS churn_rate,
  {sql_round("coalesce(sum(revenue_at_risk::DECIMAL(38,2))::DOUBLE, 0.0)", 2)} AS total_revenue_at_risk
FROM s WHERE avg_network_score IS NOT NULL AND outage_incidents_mo IS NOT NULL
GROUP BY ALL
"""


def reconcile_scores(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Subscribers without a score, scores without a subscriber, and scores from outdated figures."""
    copied = ("monthly_arpu", "tenure_months", "signup_month")
    a = subscribers.select("customer_id", F.struct(*copied).alias("a"))
    b = scores.select("customer_id", F.struct(*copied).alias("b"))
    stale = F.array_compact(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in copied]))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    issue = F.when(F.col("b").isNull(), "unscored").when(F.col("a").isNull(), "unknown").when(F.size(stale) > 0, "outdated")
    return (a.join(b, "customer_id", "full").select(
        "customer_id", issue.alias("issue"), F.when(both, stale).otherwise(F.array().cast("array<string>")).alias("stale_columns"))
        .filter("issue is not null"))


RECONCILE_SCORES_SQL = SCORED_CTES + """
, j AS (
  SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, a.customer_id AS ka, b.customer_id AS kb,
    list_filter([CASE WHEN a.monthly_arpu IS DISTINCT FROM b.monthly_arpu THEN 'monthly_arpu' END,
      CASE WHEN a.tenure_months IS DISTINCT FROM b.tenure_months THEN 'tenure_months' END,
      CASE WHEN a.signup_month IS DISTINCT FROM b.signup_month THEN 'signup_month' END], lambda x: x IS NOT NULL) AS stale
  FROM subs a FULL JOIN (SELECT DISTINCT ON (customer_id) * FROM model_scores) b ON a.customer_id = b.customer_id
)
SELECT customer_id, CASE WHEN kb IS NULL THEN 'unscored' WHEN ka IS NULL THEN 'unknown' ELSE 'outdated' END AS issue,
  CASE WHEN ka IS NULL OR kb IS NULL THEN []::VARCHAR[] ELSE stale END AS stale_columns
FROM j WHERE ka IS NULL OR kb IS NULL OR len(stale) > 0
"""
