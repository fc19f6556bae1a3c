"""How long subscribers stay, what they will still pay, and what retention offers really keep.

Everything is computed from counts per contract and month of tenure (a few
hundred rows), which are then looked up for each subscriber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import has_left
from churnlens.operators.lookup import join_lookup
from churnlens.operators.scored import SCORED_CTES

SIMILAR = ("plan_tier", "contract_type", "competitor_sim_owned")


def survival_curves(subscribers: DataFrame) -> DataFrame:
    """Share still subscribed after each month of tenure, per contract type (the Kaplan-Meier estimate).

    Only company churners have left; other labels, missing ones included, count
    as still subscribed at their tenure.
    """
    months = subscribers.groupBy("contract_type", "tenure_months").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(has_left()).alias("left_count"))
    by_contract = Window.partitionBy("contract_type")
    stays = 1 - F.col("left_count") / F.col("at_risk")
    return (months.withColumn("at_risk", F.sum("n").over(by_contract.orderBy(F.desc("tenure_months"))))
            .select("contract_type", "tenure_months", "at_risk", "left_count",
                    F.product(stays).over(by_contract.orderBy("tenure_months")).alias("survival")))


def expected_months(curves: DataFrame, months: int = 12) -> DataFrame:
    """Months that a subscriber of each contract type and listed tenure will stay, of the next `months`.

    The curve is a step function: between listed tenures, and after the last, it keeps its value.
    """
    until = F.lead("tenure_months").over(Window.partitionBy("contract_type").orderBy("tenure_months"))
    steps = curves.select("contract_type", F.col("tenure_months").alias("from"), until.alias("until"), F.col("survival").alias("later"))
    ahead = curves.select("contract_type", "tenure_months", "survival", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
    at = F.col("tenure_months") + F.col("k")
    found = ahead.join(steps, "contract_type").filter((at >= F.col("from")) & (F.col("until").isNull() | (at < F.col("until"))))
    stays = found.groupBy("contract_type", "tenure_months").agg(F.sum(F.try_divide("later", "survival")).alias("expected_months"))
    return curves.select("contract_type", "tenure_months").join(stays, ["contract_type", "tenure_months"], "left").fillna(0.0, ["expected_months"])


def forecast_revenue(subscribers: DataFrame, curves: DataFrame, months: int = 12) -> DataFrame:
    """Expected months and revenue over the next `months` of every subscriber who has not left."""
    remaining = subscribers.filter(~has_left()).select("customer_id", "contract_type", "tenure_months", "monthly_arpu")
    return join_lookup(remaining, expected_months(curves, months), ["contract_type", "tenure_months"]).select(
        "customer_id", "expected_months", (F.col("monthly_arpu") * F.col("expected_months")).alias("expected_revenue"))


def retention_offer_effect(subscribers: DataFrame) -> DataFrame:
    """Leave rates of subscribers who accepted a retention offer and of similar ones who declined, per plan tier.

    Similar means the same plan, contract and second SIM (nulls are values of
    their own); those who declined count by the number of similar ones who accepted.
    """
    accepted = F.col("retention_offer_accepted") == 1
    offered = subscribers.filter("retention_offers_6mo >= 1 and churn_type is not null and retention_offer_accepted in (0, 1)")
    groups = offered.groupBy(*SIMILAR).agg(
        F.count_if(accepted).alias("accepted"), F.count_if(~accepted).alias("declined"),
        F.count_if(accepted & has_left()).alias("accepted_left"), F.count_if(~accepted & has_left()).alias("declined_left"),
    ).filter("accepted > 0 and declined > 0")
    expected = F.sum(F.col("accepted") * F.col("declined_left") / F.col("declined")) / F.sum("accepted")
    return groups.groupBy("plan_tier").agg(
        F.sum("accepted").alias("accepted_count"), F.sum("declined").alias("declined_count"),
        (F.sum("accepted_left") / F.sum("accepted")).alias("accepted_leave_rate"), expected.alias("expected_leave_rate"),
    ).withColumn("kept_share", F.col("expected_leave_rate") - F.col("accepted_leave_rate"))


# --- Reference SQL (DuckDB) over the raw tables ---
_CURVES = SCORED_CTES + """, m AS (
  SELECT contract_type, tenure_months, count(*) AS n, count(*) FILTER (WHERE churn_type = 'Company_Churn') AS left_count
  FROM subs GROUP BY ALL
), r AS (
  SELECT *, (sum(n) OVER (PARTITION BY contract_type ORDER BY tenure_months DESC))::BIGINT AS at_risk FROM m
), c AS (
  SELECT contract_type, tenure_months, at_risk, left_count,
    product(1 - left_count / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure_months) AS survival FROM r
)"""

SURVIVAL_CURVES_SQL = _CURVES + "\nSELECT * FROM c"

FORECAST_REVENUE_SQL = _CURVES + """, e AS (
  SELECT c.contract_type, c.tenure_months, sum((SELECT arg_max(d.survival, d.tenure_months) FROM c AS d
      WHERE d.contract_type = c.contract_type AND d.tenure_months <= c.tenure_months + k.k) / c.survival) AS expected_months
  FROM c, (SELECT unnest(range(1, 13)) AS k) AS k WHERE c.survival > 0 GROUP BY ALL
)
SELECT customer_id, expected_months, monthly_arpu * expected_months AS expected_revenue
FROM subs LEFT JOIN e USING (contract_type, tenure_months) WHERE churn_type IS DISTINCT FROM 'Company_Churn'
"""

RETENTION_OFFER_EFFECT_SQL = SCORED_CTES + """, o AS (
  SELECT plan_tier, contract_type, competitor_sim_owned, retention_offer_accepted = 1 AS yes, churn_type = 'Company_Churn' AS gone
  FROM subs WHERE retention_offers_6mo >= 1 AND churn_type IS NOT NULL AND retention_offer_accepted IN (0, 1)
), g AS (
  SELECT plan_tier, count(*) FILTER (WHERE yes) AS a, count(*) FILTER (WHERE NOT yes) AS d,
    count(*) FILTER (WHERE yes AND gone) AS al, count(*) FILTER (WHERE NOT yes AND gone) AS dl
  FROM o GROUP BY plan_tier, contract_type, competitor_sim_owned
)
SELECT plan_tier, sum(a)::BIGINT AS accepted_count, sum(d)::BIGINT AS declined_count, sum(al) / sum(a) AS accepted_leave_rate,
  sum(a * dl / d) / sum(a) AS expected_leave_rate, sum(a * dl / d) / sum(a) - sum(al) / sum(a) AS kept_share
FROM g WHERE a > 0 AND d > 0 GROUP BY plan_tier
"""
