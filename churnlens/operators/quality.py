"""Data quality: clip measures into their domains, audit derived columns, and label balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import round_even
from churnlens.functions.text import token_count
from churnlens.operators.enrich import usage_ratio
from churnlens.operators.lookup import join_lookup
from churnlens.operators.scored import SCORED_CTES, sql_round
from churnlens.schema import SUBSCRIBERS

# Documented ranges of subscriber measures: column -> (low, high); None leaves that side open.
CLAMP_RANGES = {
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
}

CHURN_CUTOFF = 0.42


def clamp(c, low=None, high=None, upper_col=None):
    """min(max(c, low), high), also bounded by another column; null stays null."""
    x = F.col(c) if isinstance(c, str) else c
    out = x
    if low is not None:
        out = F.greatest(out, F.lit(low))
    if high is not None:
        out = F.least(out, F.lit(high))
    if upper_col is not None:
        out = F.when(upper_col.isNull(), out).otherwise(F.least(out, upper_col))
    return F.when(x.isNull(), x).otherwise(out)


def clamp_to_domains(subscribers: DataFrame, ranges: dict = CLAMP_RANGES) -> DataFrame:
    """Clip each listed measure into its range; accepted offers also stay within the clipped offers shown."""
    exprs = {}
    for c, (lo, hi) in ranges.items():
        exprs[c] = clamp(c, lo, hi).cast(subscribers.schema[c].dataType)
    if "upgrade_offers_accepted" in ranges and "upgrade_offers_shown" in ranges:
        lo, hi = ranges["upgrade_offers_accepted"]
        exprs["upgrade_offers_accepted"] = clamp("upgrade_offers_accepted", lo, hi,
                                                 upper_col=exprs["upgrade_offers_shown"]).cast("int")
    return subscribers.withColumns(exprs)


def audit_derived_columns(subscribers: DataFrame, regions: DataFrame, contracts: DataFrame,
                          calendar: DataFrame, cutoff: float = CHURN_CUTOFF) -> DataFrame:
    """(customer_id, check) for every stored derived value or label that breaks its rule.

    Checks are evaluated together per row and exploded into failures; a check
    whose operands include a null is skipped.
    """
    j = join_lookup(subscribers, regions.select("region", F.col("is_metro").alias("__metro")), "region")
    j = join_lookup(j, contracts.select("contract_type", F.col("contract_months").alias("__months")), "contract_type")
    j = join_lookup(j, calendar.select(F.col("month").alias("signup_month"), F.col("churn_multiplier").alias("__mult")),
                    "signup_month")
    ratio = usage_ratio()
    checks = {
        "is_metro": F.col("is_metro") != F.col("__metro"),
        "contract_length_months": F.col("contract_length_months") != F.col("__months"),
        "data_usage_ratio": F.col("data_usage_ratio") != ratio,
        "total_data_used_gb_mo": F.col("total_data_used_gb_mo") != round_even(F.col("avg_daily_data_used_gb") * 30.0, 1),
        "data_overuse_days_mo": F.when(ratio <= 1, F.col("data_overuse_days_mo") != 0),
        "total_revenue_ltv": F.col("total_revenue_ltv") != round_even(
            F.col("monthly_arpu") * F.col("tenure_months").cast("double"), 0),
        "num_ott_platforms": F.col("num_ott_platforms") != token_count("ott_platforms"),
        "upgrade_offers_accepted": F.col("upgrade_offers_accepted") > F.col("upgrade_offers_shown"),
        "seasonal_churn_multiplier": F.col("seasonal_churn_multiplier") != F.col("__mult"),
        "churn": (F.col("churn") == 1) != (F.col("churn_probability_score") >= F.lit(cutoff)),
        "churn_type": (F.col("churn_type") == "Stayed") != (F.col("churn") == 0),
    }
    flags = F.array(*[F.struct(F.lit(name).alias("check"), cond.alias("failed")) for name, cond in checks.items()])
    return (j.select("customer_id", F.explode(flags).alias("c"))
            .filter(F.col("c.failed")).select("customer_id", F.col("c.check").alias("check")))


def label_distribution(subscribers: DataFrame, cols=("churn_type", "seasonal_churn_multiplier")) -> DataFrame:
    """The label-balance check before training: value counts of the label and the seasonal multiplier."""
    return value_counts(subscribers, cols)


def value_counts(df: DataFrame, cols) -> DataFrame:
    """Rows per non-null value of each column, with table total and distinct count.

    All columns are counted in one pass: each row emits a (column, value) pair
    per column, and a partial aggregate reduces them before the shuffle.
    """
    cols = list(cols)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in cols]))
    counts = (df.select(pairs.alias("p")).select("p.column", "p.value")
              .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))
    total = df.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    kept = counts.filter(F.col("value").isNotNull())
    # One row per counted column, so the broadcast is bounded by the number of columns.
    distinct = kept.groupBy("column").agg(F.count(F.lit(1)).cast("long").alias("n_distinct"))
    return kept.join(F.broadcast(distinct), "column").select(
        "column", "value", F.col("rows").cast("long"), total.cast("long").alias("total_rows"), "n_distinct")


# --- Reference SQL (DuckDB) over the raw tables ---
def _clamp_sql(c: str, lo, hi) -> str:
    out = c
    if lo is not None:
        out = f"greatest({out}, {lo})"
    if hi is not None:
        out = f"least({out}, {hi})"
    return f"CASE WHEN {c} IS NULL THEN NULL ELSE {out} END"


def _clamp_select() -> str:
    cols = []
    for f in SUBSCRIBERS.fields:
        c = f.name
        if c == "upgrade_offers_accepted":
            shown = _clamp_sql("upgrade_offers_shown", 0, 15)
            inner = _clamp_sql(c, 0, 5)
            cols.append(f"(CASE WHEN {c} IS NULL THEN NULL WHEN upgrade_offers_shown IS NULL THEN {inner} "
                        f"ELSE least({inner}, {shown}) END)::INTEGER AS {c}")
        elif c in CLAMP_RANGES:
            lo, hi = CLAMP_RANGES[c]
            cast = "DOUBLE" if c == "monthly_arpu" or c == "avg_network_score" else "INTEGER"
            cols.append(f"({_clamp_sql(c, lo, hi)})::{cast} AS {c}")
        else:
            cols.append(c)
    return ", ".join(cols)


CLAMP_TO_DOMAINS_SQL = SCORED_CTES + f"SELECT {_clamp_select()} FROM subs"

_AUDIT_RATIO = sql_round("s.avg_daily_data_used_gb / nullif(s.daily_data_limit_gb, 0)", 3)

AUDIT_DERIVED_COLUMNS_SQL = SCORED_CTES + f"""
, j AS (
  SELECT s.*, m.is_metro AS m_metro, c.contract_months AS c_months, k.churn_multiplier AS k_mult,
    {_AUDIT_RATIO} AS r,
    len(list_filter(string_split(coalesce(s.ott_platforms, ''), '|'), lambda x: x <> '')) AS ntok
  FROM subs s LEFT JOIN market_regions m ON m.region = s.region
    LEFT JOIN contract_terms c ON c.contract_type = s.contract_type
    LEFT JOIN season_calendar k ON k.month = s.signup_month
)
SELECT customer_id, 'is_metro' AS "check" FROM j WHERE is_metro <> m_metro
UNION ALL SELECT customer_id, 'contract_length_months' FROM j WHERE contract_length_months <> c_months
UNION ALL SELECT customer_id, 'data_usage_ratio' FROM j WHERE data_usage_ratio <> r
UNION ALL SELECT customer_id, 'total_data_used_gb_mo' FROM j
  WHERE total_data_used_gb_mo <> {sql_round("avg_daily_data_used_gb * 30.0", 1)}
UNION ALL SELECT customer_id, 'data_overuse_days_mo' FROM j
  WHERE r <= 1 AND data_overuse_days_mo <> 0
UNION ALL SELECT customer_id, 'total_revenue_ltv' FROM j
  WHERE total_revenue_ltv <> {sql_round("monthly_arpu * tenure_months", 0)}
UNION ALL SELECT customer_id, 'num_ott_platforms' FROM j WHERE num_ott_platforms <> ntok
UNION ALL SELECT customer_id, 'upgrade_offers_accepted' FROM j WHERE upgrade_offers_accepted > upgrade_offers_shown
UNION ALL SELECT customer_id, 'seasonal_churn_multiplier' FROM j WHERE seasonal_churn_multiplier <> k_mult
UNION ALL SELECT customer_id, 'churn' FROM j WHERE (churn = 1) <> (churn_probability_score >= 0.42::DOUBLE)
UNION ALL SELECT customer_id, 'churn_type' FROM j WHERE (churn_type = 'Stayed') <> (churn = 0)
"""

LABEL_DISTRIBUTION_SQL = SCORED_CTES + """
, v AS (
  SELECT 'churn_type' AS "column", churn_type AS value FROM subs
  UNION ALL SELECT 'seasonal_churn_multiplier', seasonal_churn_multiplier::VARCHAR FROM subs
), g AS (SELECT "column", value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT "column", value, n::BIGINT AS rows, (SELECT count(*) FROM subs)::BIGINT AS total_rows,
  (count(*) OVER (PARTITION BY "column"))::BIGINT AS n_distinct
FROM g
"""
