"""Survival, forecasts, lift, calibration, campaigns, history and reply follow-ups on small made-up rows."""

import datetime as dt
import random

import pytest

from churnlens.advice.replies import rejected_advice, unanswered_questions
from churnlens.operators import outlook as OU
from churnlens.operators.history import subscriber_history
from churnlens.plans import advice_jobs as AJ
from churnlens.plans import report_jobs as J
from churnlens.advice.replies import UNANSWERED_QUESTIONS_SQL
from tests.conftest import assert_same_rows, duck_views

SUBSCRIBER = "customer_id string, contract_type string, tenure_months int, monthly_arpu double, churn_type string"


@pytest.fixture(scope="module")
def subscribers(spark):
    rows = [("a", "Monthly", 1, 100.0, "Company_Churn"), ("b", "Monthly", 1, 100.0, None), ("c", "Monthly", 3, None, "Bundle_Switch"),
            ("d", "Monthly", 3, 50.0, "Company_Churn"), ("e", "Monthly", 9, 10.0, "Stayed"), ("f", "Annual", 5, 10.0, "Company_Churn")]
    return spark.createDataFrame(rows, SUBSCRIBER)


def test_survival_by_hand(subscribers):
    found = [tuple(r) for r in OU.survival_curves(subscribers).orderBy("contract_type", "tenure_months").collect()]
    assert found == [("Annual", 5, 1, 1, 0.0), ("Monthly", 1, 5, 1, 0.8), ("Monthly", 3, 3, 1, pytest.approx(0.8 * 2 / 3)),
                     ("Monthly", 9, 1, 0, pytest.approx(0.8 * 2 / 3))]


def test_forecast_by_hand(subscribers):
    """After month 1, one more month at 0.8 and two at 0.533; from month 3 on nothing changes, also past the last tenure."""
    found = {r.customer_id: r for r in OU.forecast_revenue(subscribers, OU.survival_curves(subscribers), 3).collect()}
    assert set(found) == {"b", "c", "e"}
    assert found["b"].expected_months == pytest.approx(1 + 2 * 2 / 3) and found["b"].expected_revenue == pytest.approx(700 / 3)
    assert found["c"].expected_months == found["e"].expected_months == 3.0
    assert found["c"].expected_revenue is None and found["e"].expected_revenue == 30.0


@pytest.mark.parametrize("job, sql", [
    (J.run_survival_curves, OU.SURVIVAL_CURVES_SQL), (J.run_forecast_revenue, OU.FORECAST_REVENUE_SQL),
    (J.run_retention_offer_effect, OU.RETENTION_OFFER_EFFECT_SQL),
    (AJ.run_unanswered_questions, UNANSWERED_QUESTIONS_SQL)])
def test_jobs_match_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duck_views(odd_dir).execute(sql).fetchall())


def test_rejected_advice(spark):
    good = "1. a\r\n\r\nmore\n 2. **b**\n3. c\n10 of them\n4. d\r\n \n"
    cases = {None: "failed", "": "empty", " \r\n\n": "empty", good: None, f"Sure:\n{good}": "preamble", f"{good}Good luck": "closing",
             good.replace("2.", "2)"): "not_four", good.replace("3.", "5."): "not_four", f"{good}5. e": "not_four", "none": "not_four"}
    rows = [(i, "hotspot", "region", None, text, None) for i, text in enumerate(cases)]
    rows += [(100, "hotspot", None, None, good, "timeout"), (101, "question", None, None, "", None)]
    replies = spark.createDataFrame(rows, "reply_id long, request_kind string, hotspot_type string, hotspot_value string, reply_text string, error string")
    want = {i: problem for i, problem in enumerate(cases.values()) if problem} | {100: "failed"}
    assert {r.reply_id: r.problem for r in rejected_advice(replies).collect()} == want


def test_a_usable_reply_removes_its_question(spark):
    day = dt.datetime(2026, 1, 1)
    questions = spark.createDataFrame([(1, "s", " Why? "), (2, "s", "How?"), (3, "s", " \n"), (4, "s", None)], "question_id long, session_id string, message string")
    replies = [(1, 1, None, "late", day), (2, 1, "text", "error", day), (3, 2, " ", None, day)]
    schema = "reply_id long, question_id long, reply_text string, error string, replied_at timestamp"
    found = unanswered_questions(questions, spark.createDataFrame(replies, schema)).collect()
    assert {tuple(r) for r in found} == {(1, "s", "Why?", 2, "error"), (2, "s", "How?", 1, None)}
    found = unanswered_questions(questions, spark.createDataFrame([*replies, (4, 1, "Because.", None, day)], schema)).collect()
    assert [r.question_id for r in found] == [2]


def test_history_of_versions(spark):
    days = [dt.datetime(2026, 1, d) for d in (1, 2, 3, 4)]
    rows = [("a", "x", None, days[0]), ("a", "x", None, days[0]), ("a", "y", 1, days[2]), ("a", "y", 1, days[3]), ("b", None, 1, days[1])]
    history = subscriber_history(spark.createDataFrame(rows, "customer_id string, region string, age int, exported_at timestamp"))
    found = {(r.customer_id, r.version, r.valid_from, r.valid_to, tuple(r.changed_columns), r.region) for r in history.collect()}
    assert found == {("a", 1, days[0], days[2], (), "x"), ("a", 2, days[2], days[3], ("age", "region"), "y"),
                     ("a", 3, days[3], None, (), "y"), ("b", 1, days[1], None, (), None)}
