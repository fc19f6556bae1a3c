"""Retention and upsell campaigns: eligibility, KPIs, every planner setting, targets and flows.

The scenario grids never multiply subscribers by settings. Each row is
reduced to the highest threshold and cost it still passes; rows are counted
per such cell (a few hundred cells at most), and each setting's totals are
suffix sums over the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import exact_sum, round_even
from churnlens.functions.text import priority_band, risk_intensity
from churnlens.operators.lookup import join_lookup
from churnlens.operators.sampling import global_row_number
from churnlens.operators.scored import SCORED_CTES, sql_round, with_churn_prob

RETENTION_COSTS = tuple(range(100, 5001, 100))
# Thresholds are whole hundredths, 0.10 to 0.90 by 0.05, kept as integers to stay exact.
THRESHOLD_HUNDREDTHS = tuple(range(10, 91, 5))
CONVERSION_PCTS = tuple(range(5, 51))


def retention_base(p: DataFrame) -> DataFrame:
    """Rounded per-subscriber figures for retention planning (from P, no subscriber join)."""
    return with_churn_prob(p).select(
        "customer_id",
        round_even("monthly_arpu", 0).alias("monthly_arpu"),
        round_even("clv", 0).alias("clv"),
        round_even("churn_prob", 4).alias("churn_prob"),
        round_even("revenue_at_risk", 2).alias("revenue_at_risk"),
        "tenure_months",
    )


def retention_eligible(base: DataFrame, cost: float = 500.0, threshold: float = 0.3) -> DataFrame:
    """Rows with churn_prob >= threshold and churn_prob x clv > cost; nulls fail."""
    cond = (F.col("churn_prob") >= F.lit(float(threshold))) & (
        F.col("churn_prob") * F.col("clv") > F.lit(float(cost)))
    return base.filter(F.coalesce(cond, F.lit(False)))


def retention_kpis(base: DataFrame, cost: float = 500.0, threshold: float = 0.3) -> DataFrame:
    """Offer count, revenue saved, spend and ROI over the eligible rows; one row always."""
    eligible = retention_eligible(base, cost, threshold)
    agg = eligible.agg(F.count(F.lit(1)).alias("count"),
                       F.coalesce(exact_sum("revenue_at_risk"), F.lit(0.0)).alias("saved"))
    return agg.select(F.lit(float(cost)).alias("cost"), F.lit(float(threshold)).alias("threshold"),
                      *_retention_figures(F.col("count"), F.col("saved"), F.lit(float(cost))))


def _retention_figures(count, saved, cost):
    spend = count.cast("double") * cost
    roi = F.when(spend == 0, F.lit(0.0)).otherwise((saved - spend) / spend * 100.0)
    return [count.cast("long").alias("count"), saved.alias("saved"), spend.alias("spend"), roi.alias("roi")]


def _threshold_level(prob) -> F.Column:
    """Index of the highest grid threshold (0.10 + 0.05 j) that prob reaches, or -1; exact at edges."""
    def t(j):
        return (F.lit(10) + F.lit(5) * j) / F.lit(100)
    guess = F.floor((prob * 100.0 - 10.0) / 5.0).cast("int")
    level = (F.when(prob >= t(guess + 1), guess + 1)
             .when(prob >= t(guess), guess)
             .otherwise(guess - 1))
    top = len(THRESHOLD_HUNDREDTHS) - 1
    return F.when(prob.isNull(), F.lit(-1)).otherwise(F.least(F.greatest(level, F.lit(-1)), F.lit(top)))


def _cost_level(value) -> F.Column:
    """Index of the highest grid cost (100 (i + 1)) strictly below value, or -1; exact at edges."""
    q = F.floor(value / 100.0).cast("long")
    below = (F.when(F.lit(100.0) * (q + 1) < value, q + 1)
             .when(F.lit(100.0) * q < value, q)
             .otherwise(q - 1))
    top = len(RETENTION_COSTS) - 1
    return F.when(value.isNull(), F.lit(-1)).otherwise(
        F.least(F.greatest(below - 1, F.lit(-1)), F.lit(top)).cast("int"))


def retention_scenarios(base: DataFrame) -> DataFrame:
    """Retention KPIs for every cost 100..5000 by 100 and threshold 0.10..0.90 by 0.05 (850 rows)."""
    cells = (base.select(_cost_level(F.col("churn_prob") * F.col("clv")).alias("ci"),
                         _threshold_level(F.col("churn_prob")).alias("tj"),
                         "revenue_at_risk")
             .filter((F.col("ci") >= 0) & (F.col("tj") >= 0))
             .groupBy("ci", "tj")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.col("revenue_at_risk").cast("decimal(38,2)")).alias("rar")))
    spark = base.sparkSession
    grid = (spark.range(len(RETENTION_COSTS)).select(F.col("id").cast("int").alias("ci"))
            .select("ci", F.explode(F.sequence(F.lit(0), F.lit(len(THRESHOLD_HUNDREDTHS) - 1))).alias("tj")))
    dense = grid.join(cells, ["ci", "tj"], "left").select(
        "ci", "tj", F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("rar"), F.lit(0).cast("decimal(38,2)")).alias("rar"))
    by_cost = Window.partitionBy("tj").orderBy(F.col("ci").desc()).rowsBetween(Window.unboundedPreceding, 0)
    by_threshold = Window.partitionBy("ci").orderBy(F.col("tj").desc()).rowsBetween(Window.unboundedPreceding, 0)
    step1 = dense.select("ci", "tj", F.sum("n").over(by_cost).alias("n"), F.sum("rar").over(by_cost).alias("rar"))
    totals = step1.select("ci", "tj", F.sum("n").over(by_threshold).alias("n"),
                          F.sum("rar").over(by_threshold).alias("rar"))
    cost = ((F.col("ci") + 1) * 100).cast("double")
    threshold = ((F.lit(10) + F.lit(5) * F.col("tj")) / F.lit(100)).cast("double")
    return totals.select(cost.alias("cost"), threshold.alias("threshold"),
                         *_retention_figures(F.col("n"), F.col("rar").cast("double"), cost))


def top_retention_targets(eligible: DataFrame, k: int = 50) -> DataFrame:
    """The k eligible rows with the most revenue at risk, ties by customer_id."""
    order = [F.col("revenue_at_risk").desc_nulls_last(), F.col("customer_id").asc()]
    top = eligible.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *eligible.columns)


def retention_plot_sample(eligible: DataFrame, max_rows: int = 5000) -> DataFrame:
    """Every ceil(n / max_rows)-th eligible row in customer_id order (all rows when n <= max_rows)."""
    return stride_sample(eligible, max_rows, "customer_id")


def stride_sample(df: DataFrame, max_rows: int = 5000, order: str = "customer_id") -> DataFrame:
    """All rows when n <= max_rows, else the rows whose 0-based position in ``order`` is a multiple of
    ceil(n / max_rows); positions are computed in parallel (see ``global_row_number``)."""
    numbered = global_row_number(df, order, "__row")  # reads df once; the count comes from the rows it wrote
    n = numbered.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    step = F.greatest(F.ceil(n / F.lit(float(max_rows))), F.lit(1))
    return numbered.filter(F.pmod(F.col("__row"), step) == 0).select(*df.columns)


def suggest_upgrade(subscribers: DataFrame, catalog: DataFrame) -> DataFrame:
    """One-hop upgrade per subscriber; an unknown or null bundle suggests itself at cost 0."""
    return with_upgrade_path(subscribers.select("customer_id", "bundle_name"), catalog)


def with_upgrade_path(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add suggested_bundle and suggested_cost to rows carrying bundle_name (a catalogue lookup)."""
    paths = catalog.select("bundle_name", F.col("suggested_bundle").alias("__next"),
                           F.col("suggested_cost").alias("__cost"))
    return join_lookup(df, paths, "bundle_name").select(
        *df.columns,
        F.when(F.col("__next").isNotNull(), F.col("__next")).otherwise(F.col("bundle_name")).alias("suggested_bundle"),
        F.coalesce(F.col("__cost"), F.lit(0)).cast("int").alias("suggested_cost"))


def upsell_scores(s: DataFrame, catalog: DataFrame, weights=(0.6, 0.2, 0.2), delta_cap: float = 500.0,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """Upgrade suggestion, ARPU gain and priority score per scored subscriber.

    Columns named in ``carry`` are passed through unchanged after the scores.
    """
    base = with_upgrade_path(s.select("customer_id", "bundle_name", "monthly_arpu", "monthly_bundle_cost",
                                      "p_bundle_switch", "p_company_churn", "clv", *carry), catalog)
    delta = F.when(F.col("monthly_bundle_cost").isNull(), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0), F.col("suggested_cost") - F.col("monthly_bundle_cost")).cast("double"))
    w_switch, w_stay, w_gain = weights
    bs = F.coalesce(F.col("p_bundle_switch"), F.lit(0.0))
    cc = F.coalesce(F.col("p_company_churn"), F.lit(0.0))
    scored = base.withColumns({"arpu_delta": delta, "bundle_switch_prob": bs, "company_churn_prob": cc})
    priority = (F.lit(w_switch) * F.col("bundle_switch_prob")
                + F.lit(w_stay) * (F.lit(1.0) - F.col("company_churn_prob"))
                + F.lit(w_gain) * F.least(F.col("arpu_delta") / F.lit(delta_cap), F.lit(1.0)))
    return scored.select(
        "customer_id", round_even("monthly_arpu", 0).alias("monthly_arpu"), "bundle_name", "suggested_bundle",
        "arpu_delta", "bundle_switch_prob", "company_churn_prob",
        round_even(priority, 4).alias("priority_score"), round_even("clv", 0).alias("clv"), *carry)


def upsell_eligible(scores: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Rows with bundle_switch_prob >= threshold, also when the ARPU gain is 0."""
    return scores.filter(F.col("bundle_switch_prob") >= F.lit(float(threshold)))


def _upsell_figures(count, delta_sum, risk_sum, pct):
    projected = F.when(count == 0, F.lit(0.0)).otherwise(delta_sum * pct / F.lit(100.0))
    avg_delta = F.when(count == 0, F.lit(0.0)).otherwise(delta_sum / count)
    return [count.cast("long").alias("count"), projected.alias("projected_revenue"),
            avg_delta.alias("avg_delta"), F.coalesce(risk_sum, F.lit(0.0)).alias("risk_from_inaction")]


def _risk_term():
    # company_churn_prob x monthly_arpu, summed as decimals so totals do not depend on row order
    return (F.col("company_churn_prob") * F.col("monthly_arpu")).cast("decimal(38,8)")


def upsell_kpis(scores: DataFrame, threshold: float = 0.3, conversion_pct: int = 20) -> DataFrame:
    """Eligible count, projected revenue at a conversion rate, mean gain and risk of inaction; one row."""
    agg = upsell_eligible(scores, threshold).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("arpu_delta").alias("delta"),
        F.sum(_risk_term()).cast("double").alias("risk"))
    return agg.select(F.lit(float(threshold)).alias("threshold"), F.lit(int(conversion_pct)).alias("conversion_pct"),
                      *_upsell_figures(F.col("n"), F.col("delta"), F.col("risk"), F.lit(float(conversion_pct))))


def upsell_scenarios(scores: DataFrame) -> DataFrame:
    """Upsell KPIs for thresholds 0.10..0.90 by 0.05 and conversion 5..50% (782 rows)."""
    cells = (scores.select(_threshold_level(F.col("bundle_switch_prob")).alias("tj"), "arpu_delta",
                           _risk_term().alias("risk"))
             .filter(F.col("tj") >= 0)
             .groupBy("tj").agg(F.count(F.lit(1)).alias("n"), F.sum("arpu_delta").alias("delta"),
                                F.sum("risk").alias("risk")))
    spark = scores.sparkSession
    levels = spark.range(len(THRESHOLD_HUNDREDTHS)).select(F.col("id").cast("int").alias("tj"))
    dense = levels.join(cells, "tj", "left").select(
        "tj", F.coalesce(F.col("n"), F.lit(0)).alias("n"), F.coalesce(F.col("delta"), F.lit(0.0)).alias("delta"),
        F.coalesce(F.col("risk"), F.lit(0).cast("decimal(38,8)")).alias("risk"))
    suffix = Window.orderBy(F.col("tj").desc()).rowsBetween(Window.unboundedPreceding, 0)
    totals = dense.select("tj", F.sum("n").over(suffix).alias("n"), F.sum("delta").over(suffix).alias("delta"),
                          F.sum("risk").over(suffix).cast("double").alias("risk"))
    threshold = ((F.lit(10) + F.lit(5) * F.col("tj")) / F.lit(100)).cast("double")
    with_pct = totals.select(threshold.alias("threshold"), "n", "delta", "risk",
                             F.explode(F.sequence(F.lit(CONVERSION_PCTS[0]), F.lit(CONVERSION_PCTS[-1])))
                             .alias("conversion_pct"))
    return with_pct.select("threshold", F.col("conversion_pct").cast("int"),
                           *_upsell_figures(F.col("n"), F.col("delta"), F.col("risk"),
                                            F.col("conversion_pct").cast("double")))


def top_upsell_targets(eligible: DataFrame, k: int = 100) -> DataFrame:
    """The k eligible rows with the highest priority score, ties by customer_id."""
    order = [F.col("priority_score").desc_nulls_last(), F.col("customer_id").asc()]
    top = eligible.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *eligible.columns)


def bundle_moves(scores: DataFrame) -> DataFrame:
    """Subscribers per (bundle_name, suggested_bundle), self-moves and nulls included.

    One partial aggregate over the scored rows; the result has at most one row
    per catalogue move, so flows and flow-chart nodes are derived from it
    without scanning the subscribers again.
    """
    return scores.groupBy("bundle_name", "suggested_bundle").agg(F.count(F.lit(1)).alias("customers"))


def migration_flows(scores: DataFrame) -> DataFrame:
    """Subscribers per (current, suggested) bundle move, self-moves excluded, ranked by size."""
    return flows_of_moves(bundle_moves(scores))


def flows_of_moves(moves: DataFrame) -> DataFrame:
    pairs = moves.filter(F.col("bundle_name").isNotNull() & F.col("suggested_bundle").isNotNull()
                         & (F.col("bundle_name") != F.col("suggested_bundle")))
    rank = F.row_number().over(Window.orderBy(F.col("customers").desc(), "bundle_name", "suggested_bundle"))
    return pairs.select("bundle_name", "suggested_bundle", F.col("customers").cast("long"),
                        rank.cast("int").alias("rank"))


def flow_nodes(scores: DataFrame) -> DataFrame:
    """Flow-chart nodes: sorted current bundles from 0, then sorted suggested bundles."""
    return nodes_of_moves(bundle_moves(scores))


def nodes_of_moves(moves: DataFrame) -> DataFrame:
    sources = moves.select(F.col("bundle_name").alias("bundle")).filter(F.col("bundle").isNotNull()).distinct()
    targets = (moves.select(F.col("suggested_bundle").alias("bundle"))
               .filter(F.col("bundle").isNotNull()).distinct())
    nodes = (sources.select(F.lit(0).alias("__side"), "bundle")
             .unionByName(targets.select(F.lit(1).alias("__side"), "bundle")))
    node_id = F.row_number().over(Window.orderBy("__side", "bundle")) - 1
    return nodes.select(node_id.cast("int").alias("node_id"),
                        F.when(F.col("__side") == 0, F.lit("source")).otherwise(F.lit("target")).alias("side"),
                        "bundle")


def flow_links(flows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Migration pairs as (source node, target node, customers)."""
    src = nodes.filter(F.col("side") == "source").select(F.col("bundle").alias("bundle_name"),
                                                         F.col("node_id").alias("source"))
    dst = nodes.filter(F.col("side") == "target").select(F.col("bundle").alias("suggested_bundle"),
                                                         F.col("node_id").alias("target"))
    return (flows.join(src, "bundle_name").join(dst, "suggested_bundle")
            .select("source", "target", F.col("customers").cast("long").alias("value")))


def flow_shares(links: DataFrame) -> DataFrame:
    """Node totals, the largest total, and each link's share and stacking offset at both ends."""
    by_source = Window.partitionBy("source")
    by_target = Window.partitionBy("target")
    totals = links.select(
        "source", "target", "value",
        F.sum("value").over(by_source).alias("source_total"),
        F.sum("value").over(by_target).alias("target_total"),
        (F.sum("value").over(by_source.orderBy(F.col("value").desc(), F.col("target").asc())
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("source_offset"),
        (F.sum("value").over(by_target.orderBy(F.col("value").desc(), F.col("source").asc())
                             .rowsBetween(Window.unboundedPreceding, -1))).alias("target_offset"),
    )
    overall = Window.partitionBy()
    return totals.select(
        "source", "target", F.col("value").cast("long"),
        F.col("source_total").cast("long"), F.col("target_total").cast("long"),
        F.greatest(F.max("source_total").over(overall), F.max("target_total").over(overall)).cast("long")
        .alias("max_total"),
        (F.col("value") / F.col("source_total")).alias("source_share"),
        (F.col("value") / F.col("target_total")).alias("target_share"),
        F.coalesce(F.col("source_offset"), F.lit(0)).cast("long").alias("source_offset"),
        F.coalesce(F.col("target_offset"), F.lit(0)).cast("long").alias("target_offset"),
    )


def priority_bands(scores: DataFrame, base: DataFrame) -> DataFrame:
    """Upsell priority band and retention risk intensity per subscriber (upsell scores joined to the base)."""
    joined = scores.select("customer_id", "priority_score").join(
        base.select("customer_id", "revenue_at_risk"), "customer_id")
    return _bands(joined)


def priority_bands_of_scored(s: DataFrame, catalog: DataFrame) -> DataFrame:
    """priority_bands from the scored table alone, in one pass.

    Every scored row already carries the revenue at risk of its valued score,
    so joining upsell scores to the retention base by customer_id gives the
    same rows as carrying that column through the upsell scoring.
    """
    ups = upsell_scores(s, catalog, carry=("revenue_at_risk",))
    return _bands(ups.withColumn("revenue_at_risk", round_even("revenue_at_risk", 2)))


def _bands(rows: DataFrame) -> DataFrame:
    return rows.select("customer_id", "priority_score", priority_band("priority_score").alias("priority_band"),
                       "revenue_at_risk", risk_intensity("revenue_at_risk").alias("risk_intensity"))


# --- Reference SQL (DuckDB) over the raw tables ---
_BASE_CTE = f""", base AS (
  SELECT customer_id, {sql_round("monthly_arpu", 0)} AS monthly_arpu, {sql_round("clv", 0)} AS clv,
    {sql_round("coalesce(p_company_churn, 0.0)", 4)} AS churn_prob, {sql_round("revenue_at_risk", 2)} AS revenue_at_risk,
    tenure_months
  FROM p
), elig AS (
  SELECT * FROM base WHERE churn_prob >= 0.3::DOUBLE AND churn_prob * clv > 500.0::DOUBLE
)"""

RETENTION_BASE_SQL = SCORED_CTES + _BASE_CTE + "\nSELECT * FROM base\n"

RETENTION_ELIGIBLE_SQL = SCORED_CTES + _BASE_CTE + "\nSELECT * FROM elig\n"

RETENTION_KPIS_SQL = SCORED_CTES + _BASE_CTE + """
, k AS (SELECT count(*) AS n, coalesce(sum(revenue_at_risk::DECIMAL(38,2))::DOUBLE, 0.0) AS saved FROM elig)
SELECT 500.0::DOUBLE AS cost, 0.3::DOUBLE AS threshold, n::BIGINT AS count, saved, n * 500.0::DOUBLE AS spend,
  CASE WHEN n = 0 THEN 0.0 ELSE (saved - n * 500.0::DOUBLE) / (n * 500.0::DOUBLE) * 100.0 END AS roi
FROM k
"""

RETENTION_SCENARIOS_SQL = SCORED_CTES + _BASE_CTE + """
, grid AS (
  SELECT (c * 100)::DOUBLE AS cost, ((10 + 5 * t) / 100)::DOUBLE AS threshold
  FROM range(1, 51) a(c) CROSS JOIN range(0, 17) b(t)
), k AS (
  SELECT g.cost, g.threshold, count(b.customer_id) AS n,
    coalesce(sum(b.revenue_at_risk::DECIMAL(38,2))::DOUBLE, 0.0) AS saved
  FROM grid g LEFT JOIN base b ON b.churn_prob >= g.threshold AND b.churn_prob * b.clv > g.cost
  GROUP BY g.cost, g.threshold
)
SELECT cost, threshold, n::BIGINT AS count, saved, n * cost AS spend,
  CASE WHEN n = 0 THEN 0.0 ELSE (saved - n * cost) / (n * cost) * 100.0 END AS roi
FROM k
"""

TOP_RETENTION_TARGETS_SQL = SCORED_CTES + _BASE_CTE + """
SELECT (row_number() OVER (ORDER BY revenue_at_risk DESC NULLS LAST, customer_id))::INTEGER AS rank, *
FROM elig ORDER BY revenue_at_risk DESC NULLS LAST, customer_id LIMIT 50
"""

RETENTION_PLOT_SAMPLE_SQL = SCORED_CTES + _BASE_CTE + """
, num AS (SELECT *, row_number() OVER (ORDER BY customer_id) - 1 AS i, count(*) OVER () AS n FROM elig)
SELECT * EXCLUDE (i, n) FROM num WHERE i % greatest(ceil(n / 5000.0), 1) = 0
"""

_UPSELL_CTE = f""", sug AS (
  SELECT s.*, CASE WHEN b.suggested_bundle IS NOT NULL THEN b.suggested_bundle ELSE s.bundle_name END AS suggested,
    coalesce(b.suggested_cost, 0) AS suggested_cost
  FROM s LEFT JOIN bundle_catalog b ON b.bundle_name = s.bundle_name
), u0 AS (
  SELECT customer_id, monthly_arpu, bundle_name, suggested AS suggested_bundle,
    CASE WHEN monthly_bundle_cost IS NULL THEN 0.0
         ELSE greatest(0, suggested_cost - monthly_bundle_cost)::DOUBLE END AS arpu_delta,
    coalesce(p_bundle_switch, 0.0) AS bundle_switch_prob, coalesce(p_company_churn, 0.0) AS company_churn_prob, clv
  FROM sug
), ups AS (
  SELECT customer_id, {sql_round("monthly_arpu", 0)} AS monthly_arpu, bundle_name, suggested_bundle, arpu_delta,
    bundle_switch_prob, company_churn_prob,
    {sql_round("0.6::DOUBLE * bundle_switch_prob + 0.2::DOUBLE * (1.0::DOUBLE - company_churn_prob) + 0.2::DOUBLE * least(arpu_delta / 500.0::DOUBLE, 1.0::DOUBLE)", 4)} AS priority_score,
    {sql_round("clv", 0)} AS clv
  FROM u0
), uel AS (SELECT * FROM ups WHERE bundle_switch_prob >= 0.3::DOUBLE)"""

UPSELL_SCORES_SQL = SCORED_CTES + _UPSELL_CTE + "\nSELECT * FROM ups\n"

UPSELL_ELIGIBLE_SQL = SCORED_CTES + _UPSELL_CTE + "\nSELECT * FROM uel\n"

UPSELL_KPIS_SQL = SCORED_CTES + _UPSELL_CTE + """
SELECT 0.3::DOUBLE AS threshold, 20 AS conversion_pct, count(*)::BIGINT AS count,
  coalesce(sum(arpu_delta) * 20.0 / 100.0, 0.0) AS projected_revenue, coalesce(avg(arpu_delta), 0.0) AS avg_delta,
  coalesce(sum(company_churn_prob * monthly_arpu), 0.0) AS risk_from_inaction
FROM uel
"""

UPSELL_SCENARIOS_SQL = SCORED_CTES + _UPSELL_CTE + """
, grid AS (
  SELECT ((10 + 5 * t) / 100)::DOUBLE AS threshold, c::INTEGER AS conversion_pct
  FROM range(0, 17) a(t) CROSS JOIN range(5, 51) b(c)
), k AS (
  SELECT g.threshold, g.conversion_pct, count(u.customer_id) AS n, sum(u.arpu_delta) AS d,
    sum(u.company_churn_prob * u.monthly_arpu) AS r
  FROM grid g LEFT JOIN ups u ON u.bundle_switch_prob >= g.threshold
  GROUP BY g.threshold, g.conversion_pct
)
SELECT threshold, conversion_pct, n::BIGINT AS count,
  CASE WHEN n = 0 THEN 0.0 ELSE d * conversion_pct / 100.0 END AS projected_revenue,
  CASE WHEN n = 0 THEN 0.0 ELSE d / n END AS avg_delta, coalesce(r, 0.0) AS risk_from_inaction
FROM k
"""

TOP_UPSELL_TARGETS_SQL = SCORED_CTES + _UPSELL_CTE + """
SELECT (row_number() OVER (ORDER BY priority_score DESC NULLS LAST, customer_id))::INTEGER AS rank, *
FROM uel ORDER BY priority_score DESC NULLS LAST, customer_id LIMIT 100
"""

_FLOWS_CTE = """, fl AS (
  SELECT bundle_name, suggested_bundle, count(*) AS customers FROM ups
  WHERE bundle_name IS NOT NULL AND suggested_bundle IS NOT NULL AND bundle_name <> suggested_bundle
  GROUP BY bundle_name, suggested_bundle
), nodes AS (
  SELECT (row_number() OVER (ORDER BY side_order, bundle) - 1)::INTEGER AS node_id,
    CASE WHEN side_order = 0 THEN 'source' ELSE 'target' END AS side, bundle
  FROM (SELECT DISTINCT 0 AS side_order, bundle_name AS bundle FROM ups WHERE bundle_name IS NOT NULL
        UNION ALL
        SELECT DISTINCT 1, suggested_bundle FROM ups WHERE suggested_bundle IS NOT NULL)
), links AS (
  SELECT a.node_id AS source, b.node_id AS target, fl.customers::BIGINT AS value
  FROM fl JOIN nodes a ON a.side = 'source' AND a.bundle = fl.bundle_name
          JOIN nodes b ON b.side = 'target' AND b.bundle = fl.suggested_bundle
)"""

MIGRATION_FLOWS_SQL = SCORED_CTES + _UPSELL_CTE + _FLOWS_CTE + """
SELECT bundle_name, suggested_bundle, customers::BIGINT AS customers,
  (row_number() OVER (ORDER BY customers DESC, bundle_name, suggested_bundle))::INTEGER AS rank
FROM fl
"""

FLOW_NODES_SQL = SCORED_CTES + _UPSELL_CTE + _FLOWS_CTE + "\nSELECT * FROM nodes\n"

FLOW_LINKS_SQL = SCORED_CTES + _UPSELL_CTE + _FLOWS_CTE + "\nSELECT * FROM links\n"

FLOW_SHARES_SQL = SCORED_CTES + _UPSELL_CTE + _FLOWS_CTE + """
, t AS (
  SELECT *, sum(value) OVER (PARTITION BY source) AS source_total, sum(value) OVER (PARTITION BY target) AS target_total,
    coalesce(sum(value) OVER (PARTITION BY source ORDER BY value DESC, target
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS source_offset,
    coalesce(sum(value) OVER (PARTITION BY target ORDER BY value DESC, source
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS target_offset
  FROM links)
SELECT source, target, value, source_total::BIGINT AS source_total, target_total::BIGINT AS target_total,
  greatest(max(source_total) OVER (), max(target_total) OVER ())::BIGINT AS max_total,
  value / source_total AS source_share, value / target_total AS target_share,
  source_offset::BIGINT AS source_offset, target_offset::BIGINT AS target_offset
FROM t
"""

PRIORITY_BANDS_SQL = SCORED_CTES + _BASE_CTE + _UPSELL_CTE + """
SELECT u.customer_id, u.priority_score,
  CASE WHEN u.priority_score IS NULL THEN NULL WHEN u.priority_score > 0.5::DOUBLE THEN 'high'
       WHEN u.priority_score > 0.3::DOUBLE THEN 'medium' ELSE 'low' END AS priority_band,
  b.revenue_at_risk,
  CASE WHEN b.revenue_at_risk IS NULL THEN NULL ELSE least(b.revenue_at_risk / 500.0::DOUBLE, 1.0::DOUBLE) END
    AS risk_intensity
FROM ups u JOIN base b USING (customer_id)
"""

SUGGEST_UPGRADE_SQL = SCORED_CTES + """
SELECT s.customer_id, s.bundle_name,
  CASE WHEN b.suggested_bundle IS NOT NULL THEN b.suggested_bundle ELSE s.bundle_name END AS suggested_bundle,
  coalesce(b.suggested_cost, 0)::INTEGER AS suggested_cost
FROM subs s LEFT JOIN bundle_catalog b ON b.bundle_name = s.bundle_name
"""
