"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest
from churnlens.operators import enrich as EN
from churnlens.plans import rule_jobs as RJ
from tests.conftest import assert_same_rows, duck_views

# Service flags are checked by name, since their column order follows the service table's rows.
NAMED_CASES = [(RJ.run_ott_flags, EN.OTT_FLAGS_SQL), (RJ.run_engineer_features, EN.ENGINEER_FEATURES_SQL)]


@pytest.mark.parametrize("job,sql", NAMED_CASES, ids=[c[0].__name__ for c in NAMED_CASES])
def test_matches_reference_sql_by_name(spark, odd_dir, job, sql):
    df = job(spark, odd_dir)
    res = duck_views(odd_dir).execute(sql)
    names = [d[0] for d in res.description]
    assert sorted(df.columns) == sorted(names)
    got = [tuple(r[c] for c in names) for r in df.collect()]
    assert_same_rows(got, res.fetchall())
