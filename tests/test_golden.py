"""A six-subscriber table worked out by hand, and the figures every report must give for it.

The rows are made up for the test. Lookups (bundle catalogue, calendar) come
from the smallest table folder.
"""

import datetime

import pytest
from churnlens.operators import campaigns as C
from churnlens.operators import reports as R
from churnlens.operators.scored import customer_value, join_scores
from churnlens.schema import SUBSCRIBERS
from churnlens.sources.tables import read_table

# customer_id, region, bundle_name, monthly_bundle_cost, monthly_arpu, tenure_months, signup_month,
# churn_type, p_bundle_switch, p_company_churn, p_stayed
ROWS = [
    ("C1", "North", "No_Bundle", 0, 200.0, 10, 1, "Stayed", 0.10, 0.10, 0.80),
    ("C2", "North", "OTT_Premium", 249, 1000.0, 24, 11, "Company_Churn", 0.20, 0.70, 0.10),
    ("C3", "South", "Entertainment_Premium", 299, 600.0, 5, 10, "Bundle_Switch", 0.60, 0.30, 0.10),
    ("C4", "South", "Fiber_OTT_Combo", 889, 1500.0, 2, 4, "Stayed", 0.30, 0.20, 0.50),
    ("C5", "East", "Data_Only", 49, 250.0, 4, 6, "Company_Churn", 0.25, 0.50, 0.25),
    ("C6", "East", "Fiber_Premium", 699, 900.0, 12, 5, "Bundle_Switch", 0.40, 0.10, 0.50),
]
CLASSES = ("Bundle_Switch", "Company_Churn", "Stayed")
WHEN = datetime.datetime(2026, 7, 1)


def _predicted(row):
    probs = dict(zip(CLASSES, row[8:11]))
    return max(CLASSES, key=lambda k: probs[k])


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    values = {name: None for name in SUBSCRIBERS.fieldNames()}
    subs = []
    for r in ROWS:
        row = dict(values, customer_id=r[0], region=r[1], bundle_name=r[2], monthly_bundle_cost=r[3],
                   monthly_arpu=r[4], tenure_months=r[5], signup_month=r[6], churn_type=r[7],
                   plan_tier="Basic", contract_type="Monthly", exported_at=WHEN)
        subs.append(tuple(row[name] for name in SUBSCRIBERS.fieldNames()))
    subscribers = spark.createDataFrame(subs, SUBSCRIBERS)
    scores = spark.createDataFrame(
        [(r[0], r[4], r[5], r[6], _predicted(r), r[8], r[9], r[10], WHEN) for r in ROWS],
        "customer_id string, monthly_arpu double, tenure_months int, signup_month int, "
        "predicted_churn_type string, p_bundle_switch double, p_company_churn double, p_stayed double, "
        "scored_at timestamp")
    p = customer_value(scores)
    s = join_scores(subscribers, scores)
    return {"p": p, "s": s, "catalog": read_table(spark, small_dir, "bundle_catalog"),
            "calendar": read_table(spark, small_dir, "season_calendar")}


def _by_id(df, *cols):
    return {r["customer_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_customer_value(tables):
    got = _by_id(tables["p"], "revenue_at_risk", "clv")
    assert [got[c] for c in ("C1", "C2", "C3", "C4", "C5", "C6")] == [
        (20.0, 2000.0), (700.0, 24000.0), (180.0, 3000.0), (300.0, 3000.0), (125.0, 1000.0), (90.0, 10800.0)]


def test_overview_and_top_regions(tables):
    kpi = R.overview_kpis(tables["s"]).first()
    assert kpi["total_customers"] == 6
    assert kpi["company_churn_rate"] == 0.3333 and kpi["bundle_switch_rate"] == 0.1667
    assert kpi["total_revenue_at_risk"] == 1415 and kpi["avg_arpu"] == 741.67 and kpi["avg_clv"] == 7300
    regions = [(r["region"], r["revenue_at_risk"]) for r in R.top_regions(tables["s"]).orderBy("rank").collect()]
    assert regions == [("North", 720), ("South", 480), ("East", 215)]


def test_retention_at_defaults(tables):
    base = C.retention_base(tables["p"])
    assert sorted(r["customer_id"] for r in C.retention_eligible(base).collect()) == ["C2", "C3"]
    kpi = C.retention_kpis(base).first()
    assert (kpi["count"], kpi["saved"], kpi["spend"], kpi["roi"]) == (2, 880.0, 1000.0, -12.0)


def test_upsell_at_defaults(tables):
    ups = C.upsell_scores(tables["s"], tables["catalog"])
    got = _by_id(ups, "arpu_delta", "priority_score")
    assert [got[c] for c in ("C1", "C2", "C3", "C4", "C5", "C6")] == [
        (49.0, 0.2596), (650.0, 0.38), (0.0, 0.5), (10.0, 0.344), (30.0, 0.262), (200.0, 0.5)]
    kpi = C.upsell_kpis(ups).first()
    assert kpi["count"] == 3 and kpi["projected_revenue"] == pytest.approx(42.0)
    assert kpi["avg_delta"] == pytest.approx(70.0) and kpi["risk_from_inaction"] == pytest.approx(570.0)
    order = [r["customer_id"] for r in C.top_upsell_targets(C.upsell_eligible(ups)).orderBy("rank").collect()]
    assert order == ["C3", "C6", "C4"]


def test_flow_chart(tables):
    ups = C.upsell_scores(tables["s"], tables["catalog"])
    flows = C.migration_flows(ups).collect()
    assert len(flows) == 5 and all(r["customers"] == 1 for r in flows)
    nodes = C.flow_nodes(ups).collect()
    assert sum(r["side"] == "source" for r in nodes) == 6 and sum(r["side"] == "target" for r in nodes) == 4
