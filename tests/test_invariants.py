"""Laws that tie the reports together and make them independent of partitioning."""

import pytest

from churnlens.operators import reports as R
from churnlens.plans.inputs import scored
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def s(spark, small_dir):
    table = scored(spark, small_dir).cache()
    yield table
    table.unpersist()


def test_segments_add_up_to_the_overview(s):
    total = R.overview_kpis(s).first()["total_customers"]
    segments = R.segment_risk(s).collect()
    for dim in R.SEGMENT_DIMENSIONS:
        rows = [r for r in segments if r["dimension"] == dim]
        present = s.filter(s[dim].isNotNull()).count()
        assert sum(r["customer_count"] for r in rows) == present <= total, dim
        # Rounded per-segment sums stay within half a rupee per segment of the rounded total.
        at_risk = sum(r["total_revenue_at_risk"] for r in rows)
        direct = s.filter(s[dim].isNotNull()).agg({"revenue_at_risk": "sum"}).first()[0]
        assert abs(at_risk - direct) <= 0.5 * len(rows) + 0.5, dim


def test_histogram_counts_add_up_to_the_rows(s):
    bins = R.histogram(s, "monthly_arpu", 30).collect()
    assert len(bins) == 30
    assert sum(r["count"] for r in bins) == s.filter(s["monthly_arpu"].isNotNull()).count()


@pytest.mark.parametrize("report", [R.top_regions, R.segment_risk, R.overview_kpis, R.correlation_matrix,
                                    R.churn_type_distribution])
def test_reports_do_not_depend_on_partitioning(s, report):
    one = report(s.coalesce(1)).collect()
    many = report(s.repartition(13, "region")).collect()
    assert_same_rows(one, many)


def test_value_counts_match_counting_rows(spark):
    # Made-up rows with nulls and repeated values.
    rows = [("a", 1), ("b", 1), ("a", None), (None, 2), ("a", 2), ("c", 2)]
    df = spark.createDataFrame(rows, "x string, y int")
    from churnlens.operators.quality import value_counts
    got = {(r["column"], r["value"]): (r["rows"], r["total_rows"], r["n_distinct"])
           for r in value_counts(df, ["x", "y"]).collect()}
    assert got == {("x", "a"): (3, 6, 3), ("x", "b"): (1, 6, 3), ("x", "c"): (1, 6, 3),
                   ("y", "1"): (2, 6, 2), ("y", "2"): (3, 6, 2)}
