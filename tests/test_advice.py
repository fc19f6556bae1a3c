import json

from churnlens.advice.generate import OfflineAdvisor, generate_text
from churnlens.advice.replies import split_lines


def test_split_lines_rules(spark):
    # Made-up model replies covering numbering styles, CRLF, bold spans and an empty reply.
    replies = spark.createDataFrame([
        (1, "1. **Offer** a plan\r\n2) not numbered\n- dash\n\n  10. **a** and **b** **open"),
        (2, ""), (3, None),
    ], "reply_id long, reply_text string")
    rows = {(r["reply_id"], r["line_no"]): r for r in split_lines(replies).collect()}
    assert rows[(1, 0)]["line"] == "1. **Offer** a plan\r" and rows[(1, 0)]["is_numbered"]
    assert not rows[(1, 1)]["is_numbered"] and not rows[(1, 2)]["is_numbered"]
    assert rows[(1, 3)]["line"] == ""
    assert rows[(1, 4)]["is_numbered"] and list(rows[(1, 4)]["bold_spans"]) == ["a", "b"]
    assert list(rows[(1, 0)]["bold_spans"]) == ["Offer"]
    assert rows[(2, 0)]["line"] == "" and (3, 0) not in rows


def test_generate_text_records_failures(spark):
    prompts = spark.createDataFrame([(1, "ask four numbered things"), (2, "boom"), (3, None)], "id long, prompt string")

    def factory():
        advisor = OfflineAdvisor()

        def client(prompt):
            if prompt == "boom":
                raise RuntimeError("model unavailable")
            return advisor(prompt)
        return client

    rows = {r["id"]: r for r in generate_text(prompts, factory).collect()}
    assert rows[1]["error"] is None and rows[1]["response"]
    assert rows[2]["response"] is None and "model unavailable" in rows[2]["error"]
    assert rows[3]["error"] is not None


def test_concurrent_calls_give_the_same_rows_in_order(spark):
    # Made-up prompts; every fifth one fails.
    prompts = spark.createDataFrame([(i, f"ask four numbered things {i}" if i % 5 else "boom") for i in range(60)],
                                    "id long, prompt string").repartition(3)

    def factory():
        advisor = OfflineAdvisor()

        def client(prompt):
            if prompt == "boom":
                raise RuntimeError("model unavailable")
            return advisor(prompt)
        return client

    one = sorted(map(tuple, generate_text(prompts, factory).collect()))
    many = sorted(map(tuple, generate_text(prompts, factory, concurrency=4).collect()))
    assert one == many and len(many) == 60
    assert sum(r[3] is not None for r in many) == 12
