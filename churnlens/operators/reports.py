"""Dashboard reports over the scored table S: overview, explorer and segment risk.

Summaries take S or its summary cube (``churnlens.operators.cube``) and give the same figures.

Each report is one scan of S with a partial (map-side) aggregate, so only one
row per group and partition crosses the shuffle; a hot region holding a third
of all rows costs no more than any other group. Sums of fixed-decimal money
are taken as decimals, so totals do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import round_even
from churnlens.operators.cube import measures, predicted_counts
from churnlens.operators.lookup import constant_table
from churnlens.operators.scored import SCORED_CTES, sql_round
from churnlens.session import written_once

CHURN_COMPANY, CHURN_SWITCH = "Company_Churn", "Bundle_Switch"

SEGMENT_DIMENSIONS = ("region", "plan_tier", "bundle_name", "contract_type")

CORRELATION_MEASURES = (
    "monthly_arpu", "tenure_months", "avg_network_score", "support_tickets_6mo",
    "payment_delays_6mo", "data_usage_ratio", "competitor_sim_owned", "monthly_bundle_cost",
)

EXPLORER_COLUMNS = (
    "customer_id", "region", "plan_tier", "contract_type", "bundle_name", "monthly_arpu",
    "tenure_months", "avg_network_score", "support_tickets_6mo", "payment_delays_6mo",
    "data_usage_ratio", "competitor_sim_owned", "monthly_bundle_cost", "churn_type",
)
FACETS = ("region", "plan_tier", "contract_type", "bundle_name")


def overview_kpis(s: DataFrame) -> DataFrame:
    """Customers, predicted churn and switch rates, revenue at risk, mean ARPU and CLV (one row)."""
    m = measures(s)
    return s.agg(
        F.coalesce(m.count, F.lit(0)).alias("total_customers"),
        round_even(F.try_divide(m.company_churn, m.count), 4).alias("company_churn_rate"),
        round_even(F.try_divide(m.bundle_switch, m.count), 4).alias("bundle_switch_rate"),
        round_even(F.coalesce(m.revenue_at_risk, F.lit(0.0)), 0).alias("total_revenue_at_risk"),
        round_even(m.arpu, 2).alias("avg_arpu"),
        round_even(m.clv, 2).alias("avg_clv"),
    )


def churn_type_distribution(s: DataFrame) -> DataFrame:
    """Share of each predicted class among all rows of S; absent classes have no row."""
    counts = predicted_counts(s)
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("share", round_even(F.col("n") / total, 4))
            .filter(F.col("predicted_churn_type").isNotNull())
            .select("predicted_churn_type", "share"))


def histogram(df: DataFrame, column: str = "monthly_arpu", bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; the last bin is closed; empty bins are kept.

    The column is written once; its bounds, then the count per bin, are
    aggregated from it without a shuffle of the values. A value's bin is checked against the edges
    themselves so that a value equal to an edge always opens the next bin.
    When min equals max the range is widened to min - 0.5 .. max + 0.5.
    """
    x = F.col(column).cast("double")
    values = written_once(df.select(x.alias("v")).filter(F.col("v").isNotNull()), "histogram")
    stats = values.agg(F.min("v").alias("a"), F.max("v").alias("b")).select(
        F.when(F.col("a") == F.col("b"), F.col("a") - 0.5).otherwise(F.col("a")).alias("lo"),
        F.when(F.col("a") == F.col("b"), F.col("b") + 0.5).otherwise(F.col("b")).alias("hi"))
    bounds = stats.select("lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("width"))
    lo, width = bounds.select("lo").scalar(), bounds.select("width").scalar()
    with_bounds = values.withColumns({"__lo": lo, "__w": width})
    counts = (with_bounds.select(_bin_of(F.col("v"), F.col("__lo"), F.col("__w"), bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spine = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")).withColumns(
        {"__lo": lo, "__w": width})
    return (spine.join(counts, "bin", "left")
            .select("bin",
                    round_even(F.col("__lo") + F.col("bin") * F.col("__w"), 1).alias("lower_edge"),
                    round_even(F.col("__lo") + (F.col("bin") + 1) * F.col("__w"), 1).alias("upper_edge"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def _bin_of(x, lo, width, bins):
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    below = x < lo + guess * width
    above = (guess < bins - 1) & (x >= lo + (guess + 1) * width)
    return F.when(below, guess - 1).when(above, guess + 1).otherwise(guess)


def churn_rate_by(s: DataFrame, dim: str = "contract_type") -> DataFrame:
    """Actual churn rate (label not 'Stayed'; null counts as churned) per non-null value of dim."""
    return (s.filter(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("value"))
            .agg(round_even(measures(s).churn_rate, 4).alias("churn_rate")))


def correlation_matrix(s: DataFrame, measures=CORRELATION_MEASURES) -> DataFrame:
    """Pairwise-complete Pearson correlations as a long table, one scan for all pairs.

    Each row emits one (pair, x, y) entry per measure pair, keeping only the
    pairs where both values are present, and the entries are grouped by pair.
    The aggregate carries a few moments per group, so it stays inside
    whole-stage code generation and its partial buffers (one per pair and
    partition) are all that crosses the shuffle; a single aggregate over
    every pair at once would exceed the code generator's field limit and run
    interpreted. A constant column or fewer than two rows gives null.
    """
    measures = list(measures)
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i:]]
    entries = F.array(*[
        F.struct(F.lit(k).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for k, (a, b) in enumerate(pairs)])
    stats = (s.select(F.inline(entries))
             .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
             .groupBy("pair")
             .agg(F.covar_samp("x", "y").alias("cov"), F.stddev_samp("x").alias("sx"),
                  F.stddev_samp("y").alias("sy")))
    cells = [(a, b, k) for k, (a, b) in enumerate(pairs)] + [(b, a, k) for k, (a, b) in enumerate(pairs) if a != b]
    spine = constant_table(s.sparkSession, ["feature_x", "feature_y", "pair"], cells)
    diagonal = F.col("feature_x") == F.col("feature_y")
    # A column with itself: 1 unless constant or fewer than two values.
    corr = F.when(diagonal, F.when(F.col("sx") > 0, F.lit(1.0))).otherwise(
        F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    # The stats hold at most one row per pair, so broadcasting them is bounded.
    return (spine.join(F.broadcast(stats), "pair", "left")
            .select("feature_x", "feature_y", round_even(corr, 3).alias("correlation")))


def top_regions(s: DataFrame, k: int = 10) -> DataFrame:
    """The k regions with the most revenue at risk, with mean ARPU and customer count."""
    m = measures(s)
    per_region = (s.filter(F.col("region").isNotNull()).groupBy("region")
                  .agg(m.revenue_at_risk.alias("total"), m.arpu.alias("avg_arpu"), m.count.alias("customer_count")))
    top = per_region.orderBy(F.col("total").desc_nulls_last(), F.col("region").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc_nulls_last(), F.col("region").asc()))
    return top.select(rank.cast("int").alias("rank"), "region",
                      round_even("total", 0).alias("revenue_at_risk"),
                      round_even("avg_arpu", 2).alias("avg_arpu"),
                      F.col("customer_count").cast("long"))


def segment_risk(s: DataFrame, dims=SEGMENT_DIMENSIONS) -> DataFrame:
    """Customers, mean churn probability, mean ARPU and revenue at risk per value of each dimension.

    One grouping-sets pass computes every dimension together; ranks are taken
    within each dimension over the small aggregated result.
    """
    dims, m = list(dims), measures(s)
    grouped = s.groupingSets([[d] for d in dims], *dims).agg(
        m.count.alias("customer_count"),
        m.churn_prob.alias("avg_churn_prob"),
        m.arpu.alias("avg_arpu"),
        m.revenue_at_risk.alias("total"),
        F.grouping_id(*dims).alias("__gid"),
    )
    n = len(dims)
    dimension = F.lit(None).cast("string")
    name = F.lit(None).cast("string")
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dimension = F.when(F.col("__gid") == gid, F.lit(d)).otherwise(dimension)
        name = F.when(F.col("__gid") == gid, F.col(d).cast("string")).otherwise(name)
    labelled = grouped.select(dimension.alias("dimension"), name.alias("name"), "customer_count",
                              "avg_churn_prob", "avg_arpu", "total").filter(F.col("name").isNotNull())
    rank = F.row_number().over(Window.partitionBy("dimension")
                               .orderBy(F.col("total").desc_nulls_last(), F.col("name").asc()))
    return labelled.select(
        "dimension", "name", rank.cast("int").alias("rank"), F.col("customer_count").cast("long"),
        round_even("avg_churn_prob", 4).alias("avg_churn_prob"),
        round_even("avg_arpu", 2).alias("avg_arpu"),
        round_even("total", 0).alias("total_revenue_at_risk"),
    )


def top_risk_region(s: DataFrame) -> DataFrame:
    """The region with the most revenue at risk (first name on ties) and that amount."""
    per_region = (s.filter(F.col("region").isNotNull()).groupBy("region")
                  .agg(measures(s).revenue_at_risk.alias("total")))
    return (per_region.orderBy(F.col("total").desc_nulls_last(), F.col("region").asc()).limit(1)
            .select("region", round_even("total", 0).alias("revenue_at_risk")))


def best_worst_bundle(s: DataFrame) -> DataFrame:
    """Bundles with the lowest and the highest actual churn rate; ties go to the first name."""
    rates = (s.filter(F.col("bundle_name").isNotNull()).groupBy("bundle_name")
             .agg(measures(s).churn_rate.alias("rate")))
    return rates.agg(
        F.min_by("bundle_name", F.struct(F.col("rate"), F.col("bundle_name"))).alias("best_bundle"),
        F.min_by("bundle_name", F.struct((-F.col("rate")).alias("r"), F.col("bundle_name"))).alias("worst_bundle"),
    )


def explorer_rows(s: DataFrame) -> DataFrame:
    """The data-explorer rows: descriptive columns, doubles to 3 places, and the actual label."""
    rounded = {"monthly_arpu", "avg_network_score", "data_usage_ratio"}
    return s.select(*[round_even(c, 3).alias(c) if c in rounded else F.col(c) for c in EXPLORER_COLUMNS])


def facet_filter(rows: DataFrame, region=None, plan_tier=None, contract_type=None,
                 bundle_name=None) -> DataFrame:
    """AND across facets, any value within a facet; None keeps all rows, an empty set keeps none."""
    cond = F.lit(True)
    for column, values in (("region", region), ("plan_tier", plan_tier),
                           ("contract_type", contract_type), ("bundle_name", bundle_name)):
        if values is None:
            continue
        values = list(values)
        cond = cond & (F.col(column).isin(values) if values else F.lit(False))
    return rows.filter(F.coalesce(cond, F.lit(False)))


def facet_options(rows: DataFrame, facets=FACETS) -> DataFrame:
    """Sorted distinct non-null values of each facet with their position and count."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"))
                                for f in facets]))
    values = (rows.select(pairs.alias("p")).select("p.facet", "p.value")
              .filter(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("facet")
    return values.select(
        "facet", "value",
        F.row_number().over(w.orderBy("value")).cast("int").alias("position"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_values"),
    )


def filtered_summary(rows: DataFrame) -> DataFrame:
    """Count, actual churn percent, mean ARPU and network score; no row for empty input."""
    m = measures(rows)
    return (rows.agg(
        m.count.alias("total"),
        round_even(m.churn_rate * 100.0, 1).alias("churn_pct"),
        round_even(m.arpu, 0).alias("avg_arpu"),
        round_even(m.network_score, 1).alias("avg_network_score"),
    ).filter(F.col("total") > 0))


# --- Reference SQL (DuckDB) for the reports, over the raw tables ---

_CHURNED = "(CASE WHEN churn_type IS NOT DISTINCT FROM 'Stayed' THEN 0 ELSE 1 END)"

TOP_REGIONS_SQL = SCORED_CTES + f"""
, g AS (
  SELECT region, sum(revenue_at_risk::DECIMAL(38,2))::DOUBLE AS total, avg(monthly_arpu) AS avg_arpu,
         count(*) AS customer_count
  FROM s WHERE region IS NOT NULL GROUP BY region
)
SELECT (row_number() OVER (ORDER BY total DESC NULLS LAST, region))::INTEGER AS rank, region,
       {sql_round("total", 0)} AS revenue_at_risk, {sql_round("avg_arpu", 2)} AS avg_arpu,
       customer_count::BIGINT AS customer_count
FROM g ORDER BY total DESC NULLS LAST, region LIMIT 10
"""

OVERVIEW_KPIS_SQL = SCORED_CTES + f"""
SELECT count(*)::BIGINT AS total_customers,
  {sql_round("count(*) FILTER (WHERE predicted_churn_type = 'Company_Churn') / count(*)", 4)} AS company_churn_rate,
  {sql_round("count(*) FILTER (WHERE predicted_churn_type = 'Bundle_Switch') / count(*)", 4)} AS bundle_switch_rate,
  {sql_round("coalesce(sum(revenue_at_risk::DECIMAL(38,2))::DOUBLE, 0.0)", 0)} AS total_revenue_at_risk,
  {sql_round("avg(monthly_arpu)", 2)} AS avg_arpu,
  {sql_round("avg(clv)", 2)} AS avg_clv
FROM s
"""

CHURN_TYPE_DISTRIBUTION_SQL = SCORED_CTES + f"""
SELECT predicted_churn_type, {sql_round("count(*) / (SELECT count(*) FROM s)", 4)} AS share
FROM s WHERE predicted_churn_type IS NOT NULL GROUP BY predicted_churn_type
"""

ARPU_HISTOGRAM_SQL = SCORED_CTES + f"""
, st AS (
  SELECT CASE WHEN min(monthly_arpu) = max(monthly_arpu) THEN min(monthly_arpu) - 0.5 ELSE min(monthly_arpu) END AS lo,
         CASE WHEN min(monthly_arpu) = max(monthly_arpu) THEN max(monthly_arpu) + 0.5 ELSE max(monthly_arpu) END AS hi
  FROM s
), w AS (SELECT lo, (hi - lo) / 30.0 AS width FROM st
), g AS (
  SELECT s.monthly_arpu AS x, least(greatest(floor((s.monthly_arpu - lo) / width), 0), 29)::INTEGER AS guess, lo, width
  FROM s, w WHERE s.monthly_arpu IS NOT NULL
), b AS (
  SELECT CASE WHEN x < lo + guess * width THEN guess - 1
              WHEN guess < 29 AND x >= lo + (guess + 1) * width THEN guess + 1
              ELSE guess END AS bin
  FROM g
), c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT r.bin::INTEGER AS bin, {sql_round("w.lo + r.bin * w.width", 1)} AS lower_edge,
       {sql_round("w.lo + (r.bin + 1) * w.width", 1)} AS upper_edge, coalesce(c.n, 0)::BIGINT AS count
FROM range(30) r(bin) CROSS JOIN w LEFT JOIN c ON c.bin = r.bin
"""

CHURN_RATE_BY_SQL = SCORED_CTES + f"""
SELECT contract_type AS value, {sql_round(f"avg({_CHURNED})", 4)} AS churn_rate
FROM s WHERE contract_type IS NOT NULL GROUP BY contract_type
"""


def _correlation_sql() -> str:
    parts = []
    for a in CORRELATION_MEASURES:
        for b in CORRELATION_MEASURES:
            both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
            xa, xb = f"CASE WHEN {both} THEN {a}::DOUBLE END", f"CASE WHEN {both} THEN {b}::DOUBLE END"
            corr = (f"covar_samp({xa}, {xb}) / nullif(stddev_samp({xa}) * stddev_samp({xb}), 0)")
            parts.append(f"SELECT '{a}' AS feature_x, '{b}' AS feature_y, {sql_round(corr, 3)} AS correlation FROM s")
    return SCORED_CTES + "\n UNION ALL \n".join(parts)


CORRELATION_MATRIX_SQL = _correlation_sql()


def _segment_risk_sql() -> str:
    parts = []
    for d in SEGMENT_DIMENSIONS:
        parts.append(f"""SELECT '{d}' AS dimension, {d} AS name, count(*) AS customer_count,
  avg(coalesce(p_company_churn, 0.0)) AS avg_churn_prob, avg(monthly_arpu) AS avg_arpu,
  sum(revenue_at_risk::DECIMAL(38,2))::DOUBLE AS total
FROM s WHERE {d} IS NOT NULL GROUP BY {d}""")
    union = "\n UNION ALL \n".join(parts)
    return SCORED_CTES + f""", g AS ({union})
SELECT dimension, name,
  (row_number() OVER (PARTITION BY dimension ORDER BY total DESC NULLS LAST, name))::INTEGER AS rank,
  customer_count::BIGINT AS customer_count, {sql_round("avg_churn_prob", 4)} AS avg_churn_prob,
  {sql_round("avg_arpu", 2)} AS avg_arpu, {sql_round("total", 0)} AS total_revenue_at_risk
FROM g"""


SEGMENT_RISK_SQL = _segment_risk_sql()

TOP_RISK_REGION_SQL = SCORED_CTES + f"""
, g AS (SELECT region, sum(revenue_at_risk::DECIMAL(38,2))::DOUBLE AS total FROM s
        WHERE region IS NOT NULL GROUP BY region)
SELECT region, {sql_round("total", 0)} AS revenue_at_risk FROM g ORDER BY total DESC NULLS LAST, region LIMIT 1
"""

BEST_WORST_BUNDLE_SQL = SCORED_CTES + f"""
, g AS (SELECT bundle_name, avg({_CHURNED}) AS rate FROM s WHERE bundle_name IS NOT NULL GROUP BY bundle_name)
SELECT (SELECT bundle_name FROM g ORDER BY rate, bundle_name LIMIT 1) AS best_bundle,
       (SELECT bundle_name FROM g ORDER BY rate DESC, bundle_name LIMIT 1) AS worst_bundle
"""

EXPLORER_ROWS_SQL = SCORED_CTES + f"""
SELECT customer_id, region, plan_tier, contract_type, bundle_name, {sql_round("monthly_arpu", 3)} AS monthly_arpu,
  tenure_months, {sql_round("avg_network_score", 3)} AS avg_network_score, support_tickets_6mo,
  payment_delays_6mo, {sql_round("data_usage_ratio", 3)} AS data_usage_ratio, competitor_sim_owned,
  monthly_bundle_cost, churn_type
FROM s
"""

# The example explorer selection of the facet jobs, as SQL.
_EXAMPLE_FILTER = ("contract_type IN ('Monthly', 'Quarterly') AND "
                   "plan_tier IN ('Postpaid_Premium', 'Postpaid_Family', 'Prepaid_Unlimited')")

FACET_FILTER_SQL = f"SELECT * FROM ({EXPLORER_ROWS_SQL}) WHERE {_EXAMPLE_FILTER}"

FACET_OPTIONS_SQL = f"""
WITH e AS ({EXPLORER_ROWS_SQL}), v AS (
  SELECT DISTINCT 'region' AS facet, region AS value FROM e WHERE region IS NOT NULL
  UNION ALL SELECT DISTINCT 'plan_tier', plan_tier FROM e WHERE plan_tier IS NOT NULL
  UNION ALL SELECT DISTINCT 'contract_type', contract_type FROM e WHERE contract_type IS NOT NULL
  UNION ALL SELECT DISTINCT 'bundle_name', bundle_name FROM e WHERE bundle_name IS NOT NULL
)
SELECT facet, value, (row_number() OVER (PARTITION BY facet ORDER BY value))::INTEGER AS position,
       (count(*) OVER (PARTITION BY facet))::INTEGER AS n_values
FROM v
"""

FILTERED_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total,
  {sql_round(f"avg({_CHURNED}) * 100.0", 1)} AS churn_pct,
  {sql_round("avg(monthly_arpu)", 0)} AS avg_arpu,
  {sql_round("avg(avg_network_score)", 1)} AS avg_network_score
FROM ({FACET_FILTER_SQL}) HAVING count(*) > 0
"""

STREAM_REGION_RISK_SQL = f"""
SELECT name, rank, customer_count, avg_churn_prob, avg_arpu, total_revenue_at_risk
FROM ({SEGMENT_RISK_SQL}) WHERE dimension = 'region'
"""
