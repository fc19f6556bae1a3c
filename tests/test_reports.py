import math

import pandas as pd

from churnlens.operators import reports as R

MEASURES = ("a", "b", "c", "d")


def _frame(spark, rows):
    return spark.createDataFrame(rows, "a double, b double, c double, d int")


def _expected(rows):
    pdf = pd.DataFrame(rows, columns=list(MEASURES), dtype="float64")
    corr = pdf.corr(min_periods=2)
    out = {}
    for x in MEASURES:
        for y in MEASURES:
            v = corr.loc[x, y]
            out[(x, y)] = None if v is None or (isinstance(v, float) and math.isnan(v)) else round(float(v), 3)
    return out


def test_correlations_are_pairwise_complete(spark):
    # Made-up measures: nulls in different rows per column, and a constant column d.
    rows = [(1.0, 2.0, None, 5), (2.0, None, 1.0, 5), (3.0, 7.0, 4.0, 5), (4.0, 1.0, 2.0, 5),
            (None, 3.0, 8.0, 5), (6.0, 9.0, 3.0, 5), (7.0, 2.5, 6.0, 5)]
    got = {(r.feature_x, r.feature_y): r.correlation
           for r in R.correlation_matrix(_frame(spark, rows), MEASURES).collect()}
    want = _expected(rows)
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] is not None and abs(got[key] - value) <= 1e-3, (key, got[key], value)


def test_correlations_of_empty_table_are_null(spark):
    got = R.correlation_matrix(_frame(spark, []), MEASURES).collect()
    assert len(got) == len(MEASURES) ** 2
    assert all(r.correlation is None for r in got)


def test_overview_of_empty_table_is_one_row_of_zero_totals(spark):
    empty = spark.createDataFrame([], "predicted_churn_type string, revenue_at_risk double, monthly_arpu double, clv double")
    row, = R.overview_kpis(empty).collect()
    assert row["total_customers"] == 0 and row["total_revenue_at_risk"] == 0 and row["company_churn_rate"] is None
