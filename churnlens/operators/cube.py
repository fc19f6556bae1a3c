"""The summary cube: counts and sums per region, plan, contract, bundle and signup month.

Every dashboard summary is a sum over some of its rows, so reports read the cube
instead of the scored table. Two cubes add up row by row; a stored cube is
therefore brought up to date by adding what new and changed subscribers bring
and taking away what removed and changed ones had.

`measures` gives the aggregates that reports are made of, over the scored table
or over a cube, so each report is written once and works on both.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import churned, exact_sum, round_even
from churnlens.operators.scored import SCORED_CTES, sql_round
from churnlens.schema import CHURN_CLASSES

DIMENSIONS = ("region", "plan_tier", "contract_type", "bundle_name", "signup_month")
COUNTS = ("customer_count", "churned_count", "company_churn_count", "bundle_switch_count", "stayed_count",
          "arpu_count", "clv_count", "network_score_count")
# Sum and the column it adds up.
SUMS = {"churn_prob_sum": "p_company_churn", "revenue_at_risk_sum": "revenue_at_risk", "arpu_sum": "monthly_arpu",
        "clv_sum": "clv", "network_score_sum": "avg_network_score"}
# What the cube takes from a scored row.
SCORED_COLUMNS = (*DIMENSIONS, "churn_type", "predicted_churn_type", *SUMS.values())
COLUMNS = ("customer_count", "churned_count", "company_churn_count", "bundle_switch_count", "churn_prob_sum",
           "revenue_at_risk_sum", "arpu_count", "arpu_sum", "clv_count", "clv_sum", "network_score_count", "network_score_sum")
_EXACT = "decimal(38,6)"  # sums are kept as decimals, so that what was added can be taken away without a trace


def _entries(s: DataFrame, sign: int = 1) -> DataFrame:
    """Each row of the scored table as a cube row of its own; sign -1 takes it away."""
    one = F.lit(sign).cast("long")
    flag = lambda condition: F.when(condition, one).otherwise(F.lit(0))
    predicted = F.col("predicted_churn_type")
    counts = dict(zip(COUNTS, (
        one, churned() * one, *(flag(predicted == c) for c in ("Company_Churn", "Bundle_Switch", "Stayed")),
        *(flag(F.col(c).isNotNull()) for c in ("monthly_arpu", "clv", "avg_network_score")))))
    sums = {name: F.coalesce(F.col(c).cast(_EXACT), F.lit(0).cast(_EXACT)) * F.lit(sign).cast("decimal(1,0)") for name, c in SUMS.items()}
    return s.select(*DIMENSIONS, *(c.cast("long").alias(k) for k, c in counts.items()), *(c.cast(_EXACT).alias(k) for k, c in sums.items()))


def _added_up(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy(*DIMENSIONS).agg(*(F.sum(c).cast("long").alias(c) for c in COUNTS),
                                              *(F.sum(c).cast(_EXACT).alias(c) for c in SUMS))
    return totals.filter("customer_count <> 0")


def summary_cube(s: DataFrame) -> DataFrame:
    """The cube of a scored table; nulls are values of their own. Sums are exact decimals."""
    return _added_up(_entries(s))


def merge_changes(cube: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """The cube after a change: `before` are scored rows that no longer hold, `after` those that hold now.

    Rows of the same values on both sides cancel out; combinations left without
    subscribers go.
    """
    return _added_up(cube.unionByName(_entries(before, -1)).unionByName(_entries(after)))


def side_by_side(older: DataFrame, newer: DataFrame, key: str = "customer_id") -> DataFrame:
    """The rows of two exports (one row per key) by key: `was` and `now`, null where an export lacks the key."""
    columns = [c for c in newer.columns if c != key]
    return older.select(key, F.struct(*columns).alias("was")).join(newer.select(key, F.struct(*columns).alias("now")), key, "full")


def changed_rows(both: DataFrame, key: str = "customer_id") -> tuple[DataFrame, DataFrame]:
    """The rows of two exports laid side by side that differ: as they were, and as they are.

    A key in only one export is on that side only.
    """
    differ = both.filter(~F.col("was").eqNullSafe(F.col("now")))
    return tuple(differ.filter(F.col(side).isNotNull()).select(key, f"{side}.*") for side in ("was", "now"))


def cube_report(cube: DataFrame) -> DataFrame:
    """The cube as a report: sums as doubles of four places."""
    return cube.select(*DIMENSIONS, *(round_even(F.col(c).cast("double"), 4).alias(c) if c in SUMS else c for c in COLUMNS))


def is_cube(df: DataFrame) -> bool:
    return "customer_count" in df.columns


def measures(df: DataFrame) -> SimpleNamespace:
    """Aggregates over the rows of a scored table, or the same figures added up from a cube's rows."""
    if not is_cube(df):
        predicted = F.col("predicted_churn_type")
        return SimpleNamespace(
            count=F.count(F.lit(1)), churned=F.sum(churned()), churn_rate=F.avg(churned()),
            company_churn=F.count_if(predicted == "Company_Churn"), bundle_switch=F.count_if(predicted == "Bundle_Switch"),
            revenue_at_risk=exact_sum("revenue_at_risk"), arpu=F.avg("monthly_arpu"), clv=F.avg("clv"),
            churn_prob=F.avg(F.coalesce(F.col("p_company_churn"), F.lit(0.0))),
            network_score=F.avg("avg_network_score"))
    ratio = lambda total, count: F.try_divide(F.sum(total).cast("double"), F.sum(count).cast("double"))
    return SimpleNamespace(
        count=F.sum("customer_count"), churned=F.sum("churned_count"), churn_rate=ratio("churned_count", "customer_count"),
        company_churn=F.sum("company_churn_count"), bundle_switch=F.sum("bundle_switch_count"),
        revenue_at_risk=F.sum("revenue_at_risk_sum").cast("double"), arpu=ratio("arpu_sum", "arpu_count"),
        clv=ratio("clv_sum", "clv_count"), churn_prob=ratio("churn_prob_sum", "customer_count"),
        network_score=ratio("network_score_sum", "network_score_count"))


def predicted_counts(df: DataFrame) -> DataFrame:
    """Rows per predicted class (`predicted_churn_type`, `n`), from a scored table or a cube."""
    if not is_cube(df):
        return df.groupBy("predicted_churn_type").agg(F.count(F.lit(1)).alias("n"))
    names = {"Bundle_Switch": "bundle_switch_count", "Company_Churn": "company_churn_count", "Stayed": "stayed_count"}
    known = [F.struct(F.lit(c).alias("predicted_churn_type"), F.col(names[c]).alias("n")) for c in CHURN_CLASSES]
    other = F.struct(F.lit(None).cast("string").alias("predicted_churn_type"),
                     (F.col("customer_count") - sum(F.col(c) for c in names.values())).alias("n"))
    return (df.select(F.inline(F.array(*known, other))).groupBy("predicted_churn_type").agg(F.sum("n").alias("n"))
            .filter("n > 0"))


def _sql_sum(column: str) -> str:
    return sql_round(f"coalesce(sum({column}::DECIMAL(38,6)), 0)::DOUBLE", 4)


SUMMARY_CUBE_SQL = SCORED_CTES + f"""
SELECT region, plan_tier, contract_type, bundle_name, signup_month, count(*)::BIGINT AS customer_count,
  count(*) FILTER (WHERE churn_type IS DISTINCT FROM 'Stayed')::BIGINT AS churned_count,
  count(*) FILTER (WHERE predicted_churn_type = 'Company_Churn')::BIGINT AS company_churn_count,
  count(*) FILTER (WHERE predicted_churn_type = 'Bundle_Switch')::BIGINT AS bundle_switch_count,
  {_sql_sum("p_company_churn")} AS churn_prob_sum, {_sql_sum("revenue_at_risk")} AS revenue_at_risk_sum,
  count(monthly_arpu)::BIGINT AS arpu_count, {_sql_sum("monthly_arpu")} AS arpu_sum,
  count(clv)::BIGINT AS clv_count, {_sql_sum("clv")} AS clv_sum,
  count(avg_network_score)::BIGINT AS network_score_count, {_sql_sum("avg_network_score")} AS network_score_sum
FROM s GROUP BY ALL
"""
