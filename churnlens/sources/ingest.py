"""Ingestion: keep the latest export per subscriber and one row per scored subscriber.

Both reductions are a window ``row_number() = 1`` per key. Spark plans the
filter as a partial group limit before the shuffle, so repeated rows are
dropped map-side, and the result is hash-partitioned by ``customer_id``, which
the join that builds the scored table reuses without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.schema import SUBSCRIBERS


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest order_col (ties are identical rows)."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def ingest_subscribers(raw: DataFrame) -> DataFrame:
    """Latest row per customer_id; values kept exactly as read, all 47 columns."""
    return latest_per_key(raw, "customer_id", "exported_at").select(*SUBSCRIBERS.fieldNames())


def ingest_model_scores(raw: DataFrame) -> DataFrame:
    """One row per customer_id (repeated deliveries are identical), values as read."""
    cols = ["customer_id", "monthly_arpu", "tenure_months", "signup_month", "predicted_churn_type",
            "p_bundle_switch", "p_company_churn", "p_stayed", "scored_at"]
    return latest_per_key(raw.select(*cols), "customer_id", "scored_at")


# Documented domains of subscriber measures: column -> (low, high); None is open.
SUBSCRIBER_DOMAINS = {
    "tenure_months": (1, 120),
    "bundle_switches_6mo": (0, 5),
    "monthly_call_minutes": (10, 3000),
    "monthly_sms_count": (0, 500),
    "roaming_calls_mo": (0, 50),
    "international_calls_mo": (0, 20),
    "monthly_arpu": (50, 2500),
    "payment_delays_6mo": (0, 10),
    "days_since_last_recharge": (0, 180),
    "avg_network_score": (1, 10),
    "outage_incidents_mo": (0, 10),
    "support_tickets_6mo": (0, 20),
    "app_logins_per_week": (0, 30),
    "upgrade_offers_shown": (0, 15),
    "upgrade_offers_accepted": (0, 5),
    "retention_offers_6mo": (0, 8),
    "loyalty_points_balance": (0, 10000),
    "monthly_bundle_cost": (0, None),
    "signup_month": (1, 12),
    "is_metro": (0, 1),
    "competitor_sim_owned": (0, 1),
    "retention_offer_accepted": (0, 1),
    "churn": (0, 1),
}

# Documented value sets of categorical subscriber columns.
SUBSCRIBER_CATEGORIES = {
    "churn_type": ("Stayed", "Bundle_Switch", "Company_Churn"),
    "complaint_resolved": ("Yes", "No", "Pending"),
    "network_type": ("2G", "3G", "4G", "5G"),
}


def validation_counts(raw: DataFrame) -> DataFrame:
    """Data-quality side output of an ingest, as (metric, column, count) rows.

    One pass computes nulls and out-of-domain values per column; a second,
    key-grouped pass counts rows read, exact repeats and superseded rows.
    """
    null_aggs = [F.count_if(F.col(c).isNull()).alias(f"null::{c}") for c in raw.columns]
    domain_aggs = []
    for c, (lo, hi) in SUBSCRIBER_DOMAINS.items():
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (F.col(c) < lo)
        if hi is not None:
            cond = cond | (F.col(c) > hi)
        domain_aggs.append(F.count_if(cond).alias(f"out_of_domain::{c}"))
    for c, values in SUBSCRIBER_CATEGORIES.items():
        domain_aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"out_of_domain::{c}"))
    per_column = raw.agg(*null_aggs, *domain_aggs)
    stack = ", ".join(f"'{name.split('::')[0]}', '{name.split('::')[1]}', `{name}`" for name in per_column.columns)
    per_column_long = per_column.selectExpr(
        f"stack({len(per_column.columns)}, {stack}) as (metric, column, count)")

    per_key = raw.groupBy("customer_id", "exported_at").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_key.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
    totals = per_id.agg(
        F.sum("rows").alias("rows_read"),
        (F.sum("rows") - F.sum("versions")).alias("exact_repeats"),
        F.sum(F.col("versions") - 1).alias("superseded_rows"),
        F.count(F.lit(1)).alias("distinct_customers"),
    ).selectExpr("stack(4, 'rows_read', '', rows_read, 'exact_repeats', '', exact_repeats, "
                 "'superseded_rows', '', superseded_rows, 'distinct_customers', '', distinct_customers) "
                 "as (metric, column, count)")
    return per_column_long.unionByName(totals).withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("long"))


def _quality_report_sql() -> str:
    """DuckDB text of validation_counts over the raw export."""
    from churnlens.schema import SUBSCRIBERS
    parts = [f"SELECT 'null' AS metric, '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS count FROM subscribers"
             for c in SUBSCRIBERS.fieldNames()]
    for c, (lo, hi) in SUBSCRIBER_DOMAINS.items():
        conds = ([f"{c} < {lo}"] if lo is not None else []) + ([f"{c} > {hi}"] if hi is not None else [])
        parts.append(f"SELECT 'out_of_domain', '{c}', count(*) FILTER (WHERE {' OR '.join(conds)}) FROM subscribers")
    for c, values in SUBSCRIBER_CATEGORIES.items():
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT 'out_of_domain', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({listed})) "
                     "FROM subscribers")
    parts.append("""SELECT m.metric, '', m.count FROM (
  SELECT count(*) AS rows_read,
    count(*) - count(DISTINCT (customer_id, exported_at)) AS exact_repeats,
    count(DISTINCT (customer_id, exported_at)) - count(DISTINCT customer_id) AS superseded_rows,
    count(DISTINCT customer_id) AS distinct_customers
  FROM subscribers) t,
  LATERAL (VALUES ('rows_read', t.rows_read), ('exact_repeats', t.exact_repeats),
                  ('superseded_rows', t.superseded_rows), ('distinct_customers', t.distinct_customers)) m(metric, count)""")
    union = "\nUNION ALL\n".join(parts)
    return f"SELECT metric, \"column\", count::BIGINT AS count FROM (\n{union}\n)"


# Reference SQL for the data-quality report of a raw subscriber export.
SUBSCRIBER_QUALITY_REPORT_SQL = _quality_report_sql()
