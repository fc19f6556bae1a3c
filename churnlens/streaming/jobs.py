"""The four streaming jobs over file streams of questions, replies, subscriber exports and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.advice.prompts import question_rows, with_question_prompt
from churnlens.advice.replies import failed_replies, split_lines
from churnlens.functions.numeric import round_even
from churnlens.operators.scored import customer_value
from churnlens.schema import ADVICE_QUESTIONS, ADVICE_REPLIES, MODEL_SCORES, SUBSCRIBERS
from churnlens.session import checkpointed
from churnlens.sources.ingest import latest_per_key
from churnlens.streaming.common import batch_paths, read_batches, read_stream, run_available, write_batch


def first_copies_once(questions: DataFrame) -> DataFrame:
    """Streaming state for ``first_copies``: per question id, its earliest copy so far.

    A streaming aggregation keyed by question_id keeps the earliest copy
    (by received_at, then asked_at) and the micro-batch times at which the id
    was first and last seen; in update mode each batch emits only the ids it
    touched, so its cost does not grow with the ids seen before. An id is new
    in a batch exactly when its first and last batch times are equal.
    """
    copy_cols = [c for c in ADVICE_QUESTIONS.fieldNames() if c != "question_id"]
    stamped = questions.withColumn("__batch", F.current_timestamp())
    return stamped.groupBy("question_id").agg(
        F.min_by(F.struct(*copy_cols), F.struct("received_at", "asked_at")).alias("__first"),
        F.min("__batch").alias("__first_batch"), F.max("__batch").alias("__last_batch"))


def new_first_copies(updates: DataFrame) -> DataFrame:
    """The ids of one update batch of ``first_copies_once`` seen for the first time, as question rows."""
    return (updates.filter(F.col("__first_batch") == F.col("__last_batch"))
            .select("question_id", "__first.*"))


def stream_question_prompts(spark: SparkSession, source: str, context: DataFrame, out_dir: str,
                            checkpoint: str, glob: str | None = None, max_files_per_trigger: int | None = None):
    """Emit each question's prompt once as questions stream in; retries that come later add nothing.

    The earliest copy of each id is kept in keyed, checkpointed streaming state
    (``first_copies_once``); every batch appends the prompts of the non-blank
    questions it sees for the first time. The context is fixed when the job starts.
    """
    context_text = context.select(F.to_json(F.struct(*context.columns), {"ignoreNullFields": "false"})).first()[0]
    out_root = f"{out_dir}/prompts"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_question_prompt(question_rows(new_first_copies(batch)), F.lit(context_text)),
                    out_root, batch_id)

    stream = read_stream(spark, source, ADVICE_QUESTIONS, glob, max_files_per_trigger)
    run_available(first_copies_once(stream).writeStream.outputMode("update").foreachBatch(process), checkpoint)
    return out_root


def question_prompts_table(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, out_root)


def stream_reply_recommendations(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                                 glob: str | None = None, max_files_per_trigger: int | None = None):
    """Append the split lines of each arriving reply; failed replies go to a side output."""
    lines_root, failed_root = f"{out_dir}/lines", f"{out_dir}/failed"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(split_lines(batch), lines_root, batch_id)
        write_batch(failed_replies(batch), failed_root, batch_id)
        batch.unpersist()

    stream = read_stream(spark, source, ADVICE_REPLIES, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    return lines_root, failed_root


def stream_subscriber_upsert(spark: SparkSession, source: str, table_dir: str, checkpoint: str,
                             glob: str | None = None, max_files_per_trigger: int | None = None,
                             fold_every: int = 20):
    """Merge arriving export rows into the subscriber table by customer_id, newest export winning.

    Each batch appends its newest row per subscriber as a change set, and the
    table is the newest row per subscriber over all of them. Every `fold_every`
    batches they are folded into one, so a reader merges few change sets
    however long the stream has run.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_per_key(batch, "customer_id", "exported_at"), table_dir, batch_id)
        if (batch_id + 1) % fold_every == 0:
            write_batch(current_subscribers(spark, table_dir), table_dir, batch_id, folds_earlier=True)

    stream = read_stream(spark, source, SUBSCRIBERS, glob, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), checkpoint)
    return table_dir


def current_subscribers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The merged subscriber table: newest export per subscriber over all change sets."""
    return latest_per_key(read_batches(spark, table_dir), "customer_id", "exported_at")


def stream_region_risk(spark: SparkSession, source: str, subscribers: DataFrame, out_dir: str, checkpoint: str,
                       glob: str | None = None, max_files_per_trigger: int | None = None):
    """Running per-region totals as scores stream in, each subscriber counted once.

    Repeated deliveries are dropped by a stateful deduplication on
    customer_id; scores are joined to the static subscriber table for the
    region; the per-region sums live in the aggregation state, and every
    batch writes the complete (small) region table as a snapshot. The static
    (customer_id, region) table is written once before the stream starts, so
    micro-batches read it instead of re-deriving it from the raw export.
    """
    regions = checkpointed(subscribers.select("customer_id", "region"))
    scores = read_stream(spark, source, MODEL_SCORES, glob, max_files_per_trigger).dropDuplicates(["customer_id"])
    valued = customer_value(scores.join(regions, "customer_id"))
    sums = (valued.filter(F.col("region").isNotNull()).groupBy("region")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum(F.coalesce(F.col("p_company_churn"), F.lit(0.0))).alias("prob_sum"),
                 F.sum("monthly_arpu").alias("arpu_sum"),
                 F.count("monthly_arpu").alias("arpu_n"),
                 F.sum(F.col("revenue_at_risk").cast("decimal(38,2)")).alias("rar")))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/snapshots", batch_id)

    run_available(sums.writeStream.outputMode("complete").foreachBatch(process), checkpoint)
    return f"{out_dir}/snapshots"


def region_risk_table(spark: SparkSession, snapshots: str) -> DataFrame:
    """The latest region snapshot as ranked, rounded region rows."""
    rows = spark.read.parquet(batch_paths(spark, snapshots)[-1])
    rank = F.row_number().over(Window.orderBy(F.col("rar").desc_nulls_last(), F.col("region").asc()))
    return rows.select(
        F.col("region").alias("name"), rank.cast("int").alias("rank"), F.col("customer_count").cast("long"),
        round_even(F.col("prob_sum") / F.col("customer_count"), 4).alias("avg_churn_prob"),
        round_even(F.try_divide(F.col("arpu_sum"), F.col("arpu_n").cast("double")), 2).alias("avg_arpu"),
        round_even(F.col("rar").cast("double"), 0).alias("total_revenue_at_risk"))
