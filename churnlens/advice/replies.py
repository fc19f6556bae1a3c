"""Split model replies into display lines with numbered-item flags and bold spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.advice.prompts import question_rows, strip_white

NUMBERED_ITEM = r"^[0-9]+\."
BOLD_SPAN = r"(?s)\*\*(.*?)\*\*"


def split_lines(replies: DataFrame, key: str = "reply_id", text: str = "reply_text") -> DataFrame:
    """One row per (key, line_no); lines split on '\\n' only, blank lines kept, '\\r' kept."""
    exploded = (replies.filter(F.col(text).isNotNull())
                .select(key, F.posexplode(F.split(F.col(text), "\n", -1)).alias("line_no", "line")))
    return exploded.select(
        key, F.col("line_no").cast("int"), "line",
        strip_white(F.col("line")).rlike(NUMBERED_ITEM).alias("is_numbered"),
        F.regexp_extract_all(F.col("line"), F.lit(BOLD_SPAN), 1).alias("bold_spans"),
    )


def split_recommendations(replies: DataFrame) -> DataFrame:
    """Reply lines of every reply with text: line number, line, numbered flag and bold spans."""
    return split_lines(replies)


def failed_replies(replies: DataFrame) -> DataFrame:
    """Replies that carry no text, with their error."""
    return replies.filter(F.col("reply_text").isNull()).select("reply_id", "request_kind", "question_id",
                                                               "hotspot_type", "hotspot_value", "error",
                                                               "replied_at")


def unanswered_questions(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Questions without a usable reply (no error, and text that is not blank), with their attempts and last error.

    `questions` has one row per question_id; null and blank ones are left out.
    """
    usable = F.col("error").isNull() & (F.length(strip_white(F.coalesce("reply_text", F.lit("")))) > 0)
    attempts = replies.filter(F.col("question_id").isNotNull()).groupBy("question_id").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(usable).alias("answered"),
        F.max_by("error", F.struct("replied_at", "reply_id")).alias("last_error"))
    return (question_rows(questions).join(attempts, "question_id", "left").filter(~F.coalesce("answered", F.lit(False)))
            .select("question_id", "session_id", "question", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_error"))


def rejected_advice(replies: DataFrame) -> DataFrame:
    """Hotspot replies that are not exactly four strategies numbered 1. to 4., with the first thing wrong."""
    lines = F.filter(F.transform(F.split("reply_text", "\n", -1), strip_white), lambda x: x != "")
    numbered = F.filter("lines", lambda x: x.rlike(NUMBERED_ITEM))
    in_order = (F.size("numbered") == 4) & F.forall(
        F.sequence(F.lit(1), F.lit(4)), lambda i: F.get("numbered", i - 1).startswith(F.concat(i.cast("string"), F.lit("."))))
    problem = (F.when(F.col("error").isNotNull() | F.col("reply_text").isNull(), "failed")
               .when(F.size("lines") == 0, "empty").when(~in_order, "not_four")
               .when(~F.get("lines", F.lit(0)).rlike(NUMBERED_ITEM), "preamble")
               .when(~F.element_at("lines", -1).rlike(NUMBERED_ITEM), "closing"))
    return (replies.filter("request_kind = 'hotspot'").withColumn("lines", lines).withColumn("numbered", numbered)
            .select("reply_id", "hotspot_type", "hotspot_value", problem.alias("problem")).filter("problem is not null"))


# --- Reference SQL (DuckDB) over the raw replies table ---
SPLIT_RECOMMENDATIONS_SQL = r"""
WITH r AS (SELECT reply_id, string_split(reply_text, chr(10)) AS lines FROM advice_replies WHERE reply_text IS NOT NULL),
l AS (SELECT reply_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM r)
SELECT reply_id, line_no::INTEGER AS line_no, line,
  regexp_matches(regexp_replace(line, '^[\s\p{Z}]+', ''), '^[0-9]+\.') AS is_numbered,
  regexp_extract_all(line, '(?s)\*\*(.*?)\*\*', 1) AS bold_spans
FROM l
"""

_BLANK = r"regexp_replace({}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

UNANSWERED_QUESTIONS_SQL = f"""
WITH q AS (SELECT * FROM advice_questions QUALIFY row_number() OVER (PARTITION BY question_id ORDER BY received_at) = 1),
r AS (
  SELECT question_id, count(*) AS attempts, arg_max(struct_pack(e := error), struct_pack(replied_at, reply_id)).e AS last_error,
    bool_or(error IS NULL AND coalesce({_BLANK.format("reply_text")}, '') <> '') AS answered
  FROM advice_replies GROUP BY question_id
)
SELECT question_id, session_id, {_BLANK.format("message")} AS question, coalesce(attempts, 0) AS attempts, last_error
FROM q LEFT JOIN r USING (question_id) WHERE {_BLANK.format("message")} <> '' AND NOT coalesce(answered, false)
"""
