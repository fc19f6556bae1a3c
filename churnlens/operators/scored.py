"""The scored table: model scores with revenue at risk and lifetime value, joined to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import round_even
from churnlens.schema import SUBSCRIBERS

# Columns the scorer copies; on the joined table the scores side wins for them.
SCORE_SIDE_COLUMNS = ("monthly_arpu", "tenure_months", "signup_month")
SCORE_ADDED_COLUMNS = ("predicted_churn_type", "p_bundle_switch", "p_company_churn", "p_stayed")


def revenue_at_risk(arpu="monthly_arpu", p_company="p_company_churn"):
    """One month's revenue expected to leave: ARPU x P(company churn), 2 places; absent class is 0."""
    return round_even(F.col(arpu) * F.coalesce(F.col(p_company), F.lit(0.0)), 2)


def lifetime_value(arpu="monthly_arpu", tenure="tenure_months"):
    """Backward-looking, undiscounted lifetime value: ARPU x tenure, 2 places."""
    return round_even(F.col(arpu) * F.col(tenure).cast("double"), 2)


def customer_value(scores: DataFrame) -> DataFrame:
    """Add revenue_at_risk and clv to deduplicated scores (the table called P)."""
    return scores.withColumns({"revenue_at_risk": revenue_at_risk(), "clv": lifetime_value()})


def join_scores(subscribers: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner-join scores to subscribers by customer_id (the scored table, S).

    Both inputs are one row per customer_id and arrive hash-partitioned by it
    from ingestion, so the sort-merge join adds no exchange. The scores side
    wins for the columns the scorer copied.
    """
    keep = [c for c in SUBSCRIBERS.fieldNames() if c not in SCORE_SIDE_COLUMNS and c != "exported_at"]
    subs = subscribers.select(*keep)
    sc = customer_value(scores).select("customer_id", *SCORE_SIDE_COLUMNS, *SCORE_ADDED_COLUMNS,
                                       "revenue_at_risk", "clv")
    joined = sc.join(subs, "customer_id", "inner")
    order = [c for c in SUBSCRIBERS.fieldNames() if c != "exported_at"]
    return joined.select(*order, *SCORE_ADDED_COLUMNS, "revenue_at_risk", "clv")


def with_global_stats(df: DataFrame, aggs: dict) -> DataFrame:
    """Put table-wide scalars (name -> aggregate column) on every row as scalar subqueries.

    The aggregate is one row, evaluated once and inlined, so no join with the
    rows is needed.
    """
    stats = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return df.withColumns({name: stats.select(name).scalar() for name in aggs})


def with_churn_prob(p: DataFrame) -> DataFrame:
    """churn_prob = P(company churn), 0 when the class is absent."""
    return p.withColumn("churn_prob", F.coalesce(F.col("p_company_churn"), F.lit(0.0)))


# --- Reference SQL (DuckDB dialect, over the raw input tables registered as views) ---
# Shared definitions: the latest subscriber row, one score row per id, P and S.
# Money and probabilities are rounded half to even by scaling, like round_even.

def sql_round(expr: str, places: int) -> str:
    """DuckDB text of round_even(expr, places)."""
    if places == 0:
        return f"round_even(({expr}), 0)"
    scale = f"{10 ** places}.0"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


_S_COLUMNS = ", ".join(
    f"p.{c}" if c in SCORE_SIDE_COLUMNS else ("customer_id" if c == "customer_id" else f"subs.{c}")
    for c in SUBSCRIBERS.fieldNames() if c != "exported_at")

SCORED_CTES = f"""
WITH subs AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC) AS __rn
    FROM subscribers) WHERE __rn = 1
), sc AS (
  SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC) AS __rn
    FROM model_scores) WHERE __rn = 1
), p AS (
  SELECT *,
    {sql_round("monthly_arpu * coalesce(p_company_churn, 0.0)", 2)} AS revenue_at_risk,
    {sql_round("monthly_arpu * tenure_months", 2)} AS clv
  FROM sc
), s AS (
  SELECT {_S_COLUMNS}, p.predicted_churn_type,
    p.p_bundle_switch, p.p_company_churn, p.p_stayed, p.revenue_at_risk, p.clv
  FROM p JOIN subs USING (customer_id)
)
"""

CUSTOMER_VALUE_SQL = SCORED_CTES + """
SELECT customer_id, monthly_arpu, tenure_months, p_company_churn, revenue_at_risk, clv FROM p
"""

JOIN_SCORES_SQL = SCORED_CTES + """
SELECT * FROM s
"""

INGEST_SUBSCRIBERS_SQL = SCORED_CTES + """
SELECT * FROM subs
"""

INGEST_MODEL_SCORES_SQL = SCORED_CTES + """
SELECT * FROM sc
"""

STREAM_SUBSCRIBER_UPSERT_SQL = SCORED_CTES + """
SELECT customer_id, exported_at, tenure_months, monthly_arpu, days_since_last_recharge, total_revenue_ltv FROM subs
"""
