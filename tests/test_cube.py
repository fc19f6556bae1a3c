"""The summary cube: reports read from it equal those over the scored table, and updates equal rebuilds."""

import pytest
from pyspark.sql import functions as F

from churnlens.operators import cube as CU
from churnlens.operators import reports as R
from churnlens.operators.scored import join_scores
from churnlens.plans import cube_jobs
from churnlens.plans.cube_jobs import FIGURES, build_cube, update_cube
from churnlens.plans.inputs import lookup, scored, scores, subscribers
from churnlens.session import fresh_dir
from tests.conftest import assert_same_rows, duck_views


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    s = scored(spark, odd_dir).checkpoint()
    return s, CU.summary_cube(s).checkpoint(), lookup(spark, odd_dir, "season_calendar")


@pytest.mark.parametrize("report", [
    lambda s, _: R.overview_kpis(s), lambda s, _: R.churn_type_distribution(s), lambda s, _: R.top_regions(s),
    lambda s, _: R.churn_rate_by(s), lambda s, _: R.segment_risk(s).drop("avg_churn_prob"), lambda s, _: R.top_risk_region(s),
    lambda s, _: R.best_worst_bundle(s), lambda s, _: R.facet_options(s),
    lambda s, _: R.filtered_summary(R.facet_filter(s, contract_type=["Monthly"]))
    ])
def test_reports_from_the_cube_equal_those_over_all_rows(tables, report):
    s, cube, calendar = tables
    assert_same_rows(report(cube, calendar).collect(), report(s, calendar).collect())


def test_mean_probabilities_from_the_cube_differ_at_most_by_rounding(tables):
    found = [{(r.dimension, r.name): r.avg_churn_prob for r in R.segment_risk(x).collect()} for x in tables[:2]]
    assert found[0] == pytest.approx(found[1], abs=1.01e-4)


def test_cubes_of_two_halves_add_up(tables):
    s, cube, _ = tables
    half = F.pmod(F.xxhash64("customer_id"), F.lit(2)) == 0
    merged = CU.merge_changes(CU.summary_cube(s.filter(half)), s.limit(0), s.filter(~half))
    assert_same_rows(merged.collect(), cube.collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cube_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = duck_views(path).execute(CU.SUMMARY_CUBE_SQL).fetchall()
    assert_same_rows(CU.cube_report(CU.summary_cube(scored(spark, path))).collect(), want)


def test_updated_cube_equals_a_rebuilt_one(spark, small_dir):
    subs, delivered = subscribers(spark, small_dir).checkpoint(), scores(spark, small_dir).checkpoint()
    part = F.pmod(F.xxhash64("customer_id"), F.lit(10))
    older = subs.filter(part < 8)
    newer = (subs.filter(part > 0)  # some are new, some gone; of the others some moved, lost their label or score
             .withColumn("region", F.when(part == 2, F.lit("Elsewhere")).otherwise(F.col("region")))
             .withColumn("churn_type", F.when(part != 3, F.col("churn_type")))
             .withColumn("avg_network_score", F.when(part != 4, F.col("avg_network_score"))))
    root = fresh_dir(spark, "cube-test")
    first = build_cube(older, delivered, root).collect()
    rebuilt = CU.summary_cube(join_scores(newer, delivered)).collect()
    assert_same_rows(update_cube(newer, delivered, root).collect(), rebuilt)
    assert_same_rows(update_cube(newer, delivered, root).collect(), rebuilt)
    assert_same_rows(update_cube(older, delivered, root).collect(), first)
    assert len(first) != len(rebuilt)


def test_update_with_missing_ids_and_figures_or_without_rows(spark, small_dir):
    subs, delivered = subscribers(spark, small_dir).checkpoint(), scores(spark, small_dir).checkpoint()
    part = F.pmod(F.xxhash64("customer_id"), F.lit(10))
    without = lambda *parts: subs.select(*(c if c == "customer_id" or c not in FIGURES else F.when(~part.isin(*parts), F.col(c)).alias(c) for c in subs.columns))
    older = without(1, 2)  # subscribers whose figures are all missing, before, after or both
    newer = without(2, 3).withColumn("customer_id", F.when(part != 4, F.col("customer_id")))
    root = fresh_dir(spark, "cube-test")
    first = build_cube(older, delivered, root).collect()
    assert_same_rows(update_cube(newer, delivered, root).collect(), CU.summary_cube(join_scores(newer, delivered)).collect())
    assert update_cube(subs.limit(0), delivered, root).collect() == []
    assert_same_rows(update_cube(older, delivered, root).collect(), first)


def test_cube_and_recorded_figures_come_from_rows_scored_once(spark, small_dir, monkeypatch):
    monkeypatch.setattr(cube_jobs, "_record", lambda cube, figures, _: (cube, figures))
    built = build_cube(subscribers(spark, small_dir), scores(spark, small_dir), fresh_dir(spark, "cube-test"))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in built]
    assert [plan.count("Exchange") for plan in plans] == [1, 0]  # only the totals are shuffled


def test_an_update_matches_the_two_exports_once(spark, small_dir, monkeypatch):
    subs, delivered = subscribers(spark, small_dir), scores(spark, small_dir).checkpoint()
    root = fresh_dir(spark, "cube-test")
    build_cube(subs, delivered, root)
    monkeypatch.setattr(cube_jobs, "_record", lambda cube, figures, _: (cube, figures))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in update_cube(subs, delivered, root)]
    assert [plan.count("Join") for plan in plans] == [2, 0]  # the old and the new rows of changed subscribers, each with their scores
    assert "Exchange" not in plans[1]
