"""Physical-plan checks: no Python in report plans, top-k without a global sort, pruned scans."""

import pytest

from churnlens.operators.history import subscriber_history
from churnlens.plans import report_jobs as J
from churnlens.plans import rule_jobs as RJ
from churnlens.sources.tables import read_table

# Plan nodes that run Python on the executors, or scan rows made in Python. A checkpointed table
# also scans as ExistingRDD, so only jobs without checkpoints are listed below.
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF",
                "ExistingRDD")


def _plan(df) -> str:
    return _formatted(df.sparkSession, df)


def _formatted(spark, df) -> str:
    import contextlib
    import io
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("job", [J.run_top_regions, J.run_segment_risk, J.run_insight_context,
                                 J.run_retention_scenarios, J.run_upsell_scenarios, J.run_monthly_seasonality,
                                 RJ.run_scorecard_probability, RJ.run_audit_derived_columns, J.run_flow_shares,
                                 J.run_correlation_matrix, J.run_quadrant_summary])
def test_no_python_in_report_plans(spark, small_dir, job):
    df = job(spark, small_dir)
    text = _plan(df)
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [J.run_top_regions, J.run_top_retention_targets, J.run_top_upsell_targets])
def test_top_k_uses_bounded_sort(spark, small_dir, job):
    df = job(spark, small_dir)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_scans_read_only_needed_columns(spark, small_dir):
    df = J.run_top_regions(spark, small_dir)
    formatted = _formatted(spark, df)
    assert "ReadSchema: struct<customer_id:string,region:string,exported_at:timestamp>" in formatted
    for schema_line in [line for line in formatted.splitlines() if line.startswith("ReadSchema")]:
        assert "age" not in schema_line and "occupation" not in schema_line


def test_dedup_limits_rows_before_the_shuffle(spark, small_dir):
    formatted = _formatted(spark, J.run_join_scores(spark, small_dir))
    assert "WindowGroupLimit" in formatted and "Partial" in formatted


@pytest.mark.parametrize("job", [J.run_upsell_scores, J.run_flow_links, J.run_top_upsell_targets,
                                 J.run_priority_bands])
def test_each_raw_table_is_scanned_once(spark, small_dir, job):
    import contextlib
    import io
    df = job(spark, small_dir)
    df.collect()
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    final = buffer.getvalue().split("== Initial Plan ==")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line]
    for table in ("subscribers.parquet", "model_scores.parquet"):
        assert sum(table in line for line in scans) == 1, table


def _unpartitioned_windows(plan_text: str) -> list[str]:
    """Window nodes without partition keys: they print two bracketed lists instead of three."""
    found = []
    for line in plan_text.splitlines():
        node = line.split("Window [", 1)
        if len(node) < 2 or "WindowGroupLimit" in line:
            continue
        depth, lists = 0, 0
        for ch in "[" + node[1]:
            if ch == "[":
                lists += depth == 0
                depth += 1
            elif ch == "]":
                depth -= 1
        if lists < 3:
            found.append(line.strip())
    return found


@pytest.mark.parametrize("job", [J.run_explorer_rows, J.run_retention_base, J.run_retention_eligible,
                                 J.run_upsell_scores, J.run_assign_quadrants, J.run_join_scores,
                                 J.run_priority_bands, RJ.run_engineer_features, RJ.run_scorecard_probability,
                                 RJ.run_ott_flags, RJ.run_audit_derived_columns])
def test_no_unpartitioned_window_over_customer_rows(spark, small_dir, job):
    import contextlib
    import io
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        job(spark, small_dir).explain()
    assert _unpartitioned_windows(buffer.getvalue()) == []


def test_window_detector_sees_the_bounded_global_rank(spark, small_dir):
    import contextlib
    import io
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        J.run_top_regions(spark, small_dir).explain()
    # The rank over the ten top regions is the one global window, above the bounded top-k.
    assert len(_unpartitioned_windows(buffer.getvalue())) == 1


def test_history_shuffles_whole_rows_once(spark, small_dir):
    text = _plan(subscriber_history(read_table(spark, small_dir, "subscribers")))
    tree = text[:text.index("\n\n")]
    assert tree.count("Exchange") == 1
