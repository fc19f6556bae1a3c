"""Scenario grids equal the single-setting KPIs, and eligibility obeys its monotonic laws."""

from pyspark.sql import functions as F

from churnlens.operators import campaigns as C
from churnlens.plans.inputs import scored, valued_scores
from churnlens.sources.tables import read_table
from tests.conftest import assert_same_rows


def _approx(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_retention_grid_rows_equal_single_kpis(spark, small_dir):
    base = C.retention_base(valued_scores(spark, small_dir)).cache()
    grid = {(r["cost"], r["threshold"]): r for r in C.retention_scenarios(base).collect()}
    assert len(grid) == 850
    for cost, threshold in [(100.0, 0.1), (500.0, 0.3), (1200.0, 0.45), (5000.0, 0.9), (300.0, 0.15)]:
        one = C.retention_kpis(base, cost, threshold).first()
        row = grid[(cost, threshold)]
        assert row["count"] == one["count"]
        for k in ("saved", "spend", "roi"):
            assert _approx(row[k], one[k])


def test_retention_count_never_rises(spark, small_dir):
    base = C.retention_base(valued_scores(spark, small_dir))
    rows = C.retention_scenarios(base).collect()
    by = {(r["cost"], r["threshold"]): r["count"] for r in rows}
    costs = sorted({c for c, _ in by})
    thresholds = sorted({t for _, t in by})
    for t in thresholds:
        counts = [by[(c, t)] for c in costs]
        assert counts == sorted(counts, reverse=True)
    for c in costs:
        counts = [by[(c, t)] for t in thresholds]
        assert counts == sorted(counts, reverse=True)


def test_retention_edges_are_exact(spark):
    # Rows sitting exactly on a threshold or a cost boundary (made-up figures).
    base = spark.createDataFrame(
        [("a", 100.0, 1000.0, 0.3, 30.0, 5), ("b", 100.0, 2000.0, 0.25, 25.0, 5), ("c", 100.0, 1000.0, 0.5, 50.0, 2),
         ("d", None, None, None, None, None)],
        "customer_id string, monthly_arpu double, clv double, churn_prob double, revenue_at_risk double, "
        "tenure_months int")
    rows = base.collect()
    grid = {(r["cost"], r["threshold"]): r["count"] for r in C.retention_scenarios(base).collect()}
    assert len(grid) == 850
    # Every setting against the rule evaluated row by row.
    for (cost, threshold), n in grid.items():
        want = sum(1 for r in rows if r["churn_prob"] is not None and r["clv"] is not None
                   and r["churn_prob"] >= threshold and r["churn_prob"] * r["clv"] > cost)
        assert n == want, (cost, threshold)
    # The settings around the boundary rows against the single-setting operator.
    for cost in (200.0, 300.0, 400.0, 500.0, 600.0):
        for threshold in (0.25, 0.3, 0.5, 0.55):
            assert grid[(cost, threshold)] == C.retention_eligible(base, cost, threshold).count(), (cost, threshold)


def test_upsell_grid_rows_equal_single_kpis(spark, small_dir):
    scores = C.upsell_scores(scored(spark, small_dir), read_table(spark, small_dir, "bundle_catalog")).cache()
    grid = {(r["threshold"], r["conversion_pct"]): r for r in C.upsell_scenarios(scores).collect()}
    assert len(grid) == 782
    for threshold, pct in [(0.1, 5), (0.3, 20), (0.55, 50), (0.9, 33)]:
        one = C.upsell_kpis(scores, threshold, pct).first()
        row = grid[(threshold, pct)]
        assert row["count"] == one["count"]
        for k in ("projected_revenue", "avg_delta", "risk_from_inaction"):
            assert _approx(row[k], one[k])
    t = 0.3
    assert _approx(grid[(t, 40)]["projected_revenue"], 2 * grid[(t, 20)]["projected_revenue"])


def test_plot_sample_stride(spark):
    rows = [(f"C{i:06d}", 1.0, 1.0, 1.0, 1.0, 1) for i in range(12001)]
    eligible = spark.createDataFrame(rows, "customer_id string, monthly_arpu double, clv double, churn_prob double, "
                                           "revenue_at_risk double, tenure_months int").repartition(5)
    got = sorted(r[0] for r in C.retention_plot_sample(eligible, 5000).select("customer_id").collect())
    assert got == [f"C{i:06d}" for i in range(0, 12001, 3)]
    small = eligible.limit(10)
    assert C.retention_plot_sample(small, 5000).count() == 10


def test_flow_shares_offsets(spark):
    links = spark.createDataFrame([(0, 5, 10), (0, 6, 10), (1, 5, 3)], "source int, target int, value long")
    rows = {(r["source"], r["target"]): r for r in C.flow_shares(links).collect()}
    assert rows[(0, 5)]["source_offset"] == 0 and rows[(0, 6)]["source_offset"] == 10
    assert rows[(1, 5)]["target_offset"] == 10 and rows[(0, 5)]["target_offset"] == 0
    assert rows[(0, 5)]["max_total"] == 20
    assert rows[(1, 5)]["target_share"] == 3 / 13


def test_facet_filter_rules(spark):
    rows = spark.createDataFrame([("1", "A", "p", "c", "b"), ("2", None, "p", "c", "b"), ("3", "A ", "q", "c", "b")],
                                 "customer_id string, region string, plan_tier string, contract_type string, "
                                 "bundle_name string")
    from churnlens.operators.reports import facet_filter
    assert facet_filter(rows).count() == 3
    assert facet_filter(rows, region=[]).count() == 0
    assert [r[0] for r in facet_filter(rows, region=["A"]).collect()] == ["1"]
    assert facet_filter(rows, region=["A", "A "], plan_tier=["p"]).count() == 1
    assert facet_filter(rows, region=["A", "A "]).filter(F.col("customer_id") == "3").count() == 1


def test_priority_bands_in_one_pass_equal_the_join(spark, odd_dir):
    s = scored(spark, odd_dir)
    catalog = read_table(spark, odd_dir, "bundle_catalog")
    joined = C.priority_bands(C.upsell_scores(s, catalog), C.retention_base(valued_scores(spark, odd_dir)))
    assert_same_rows(C.priority_bands_of_scored(s, catalog).collect(), joined.collect())
