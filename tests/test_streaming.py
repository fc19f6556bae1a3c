"""Streaming jobs resume from saved progress without losing or repeating rows."""

import tempfile

import pytest
from pyspark.sql import functions as F
from churnlens.advice import replies as RP
from churnlens.plans import advice_jobs as AJ
from churnlens.plans import stream_jobs as SJ
from churnlens.plans.inputs import scored, subscribers
from churnlens.schema import TABLE_SCHEMAS
from churnlens.sources.tables import read_table
from churnlens.streaming import jobs as S
from churnlens.streaming.common import batch_paths, read_batches, write_batch


def _write_parts(df, folder, order_col, parts, start=0):
    """Split a table into ordered files part-0000.parquet... so a stream sees them one by one."""
    n = df.count()
    ordered = df.withColumn("__i", F.row_number().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    step = -(-n // parts)
    for p in range(parts):
        chunk = ordered.filter((F.col("__i") > p * step) & (F.col("__i") <= (p + 1) * step)).drop("__i")
        chunk.coalesce(1).write.parquet(f"{folder}/tmp-{start + p}")
        import glob
        import shutil
        src = glob.glob(f"{folder}/tmp-{start + p}/*.parquet")[0]
        shutil.copy(src, f"{folder}/part-{start + p:04d}.parquet")


def test_reply_stream_matches_batch_and_counts_failures(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="stream-r-")
    replies = read_table(spark, odd_dir, "advice_replies")
    _write_parts(replies, f"{run}/src", "reply_id", 3)
    lines, failed = S.stream_reply_recommendations(spark, f"{run}/src", f"{run}/out", f"{run}/ck",
                                                   glob="part-*.parquet", max_files_per_trigger=1)
    got = read_batches(spark, lines)
    want = RP.split_recommendations(replies)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert read_batches(spark, failed).count() == replies.filter(F.col("reply_text").isNull()).count()


def test_subscriber_upsert_equals_ingest(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="stream-s-")
    raw = read_table(spark, odd_dir, "subscribers").withColumn("__pos", F.monotonically_increasing_id())
    _write_parts(raw.drop("__pos"), f"{run}/src", "exported_at", 3)
    table = S.stream_subscriber_upsert(spark, f"{run}/src", f"{run}/t", f"{run}/ck", glob="part-*.parquet",
                                       max_files_per_trigger=1, fold_every=2)
    assert len(batch_paths(spark, table)) == 2  # the first two batches folded, and the third
    got = S.current_subscribers(spark, table)
    want = subscribers(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_region_risk_restart_counts_each_subscriber_once(spark, odd_dir):
    from churnlens.operators.reports import segment_risk
    run = tempfile.mkdtemp(prefix="stream-rr-")
    scores = read_table(spark, odd_dir, "model_scores")
    subs = subscribers(spark, odd_dir)
    _write_parts(scores, f"{run}/src", "scored_at", 2, 0)
    S.stream_region_risk(spark, f"{run}/src", subs, f"{run}/out", f"{run}/ck", glob="part-*.parquet",
                         max_files_per_trigger=1)
    # Re-deliver the whole table after the restart: repeated ids must not count twice.
    _write_parts(scores, f"{run}/src", "scored_at", 2, 2)
    snaps = S.stream_region_risk(spark, f"{run}/src", subs, f"{run}/out", f"{run}/ck", glob="part-*.parquet",
                                 max_files_per_trigger=1)
    got = S.region_risk_table(spark, snaps)
    want = (segment_risk(scored(spark, odd_dir)).filter(F.col("dimension") == "region")
            .select("name", "rank", "customer_count", "avg_churn_prob", "avg_arpu", "total_revenue_at_risk"))
    assert sorted(map(tuple, got.select("name", "customer_count", "total_revenue_at_risk").collect())) == \
        sorted(map(tuple, want.select("name", "customer_count", "total_revenue_at_risk").collect()))


def test_replayed_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="stream-replay-") + "/t"
    write_batch(spark.range(0, 5), root, 0)
    write_batch(spark.range(5, 9), root, 1)
    write_batch(spark.range(5, 9), root, 1)
    assert sorted(r[0] for r in read_batches(spark, root).collect()) == list(range(9))
    write_batch(read_batches(spark, root), root, 1, folds_earlier=True)
    write_batch(spark.range(9, 10), root, 2)
    assert len(batch_paths(spark, root)) == 2
    assert sorted(r[0] for r in read_batches(spark, root).collect()) == list(range(10))


@pytest.fixture(scope="module")
def parts_dir(spark, odd_dir):
    """The tables of a folder, each stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="stream-parts-")
    for name in TABLE_SCHEMAS:
        read_table(spark, odd_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_question_stream_reads_a_table_in_parts(spark, odd_dir, parts_dir):
    got, want = SJ.run_stream_question_prompts(spark, parts_dir), AJ.run_question_prompts(spark, odd_dir)
    assert sorted(r[0] for r in got.select("question_id").collect()) == sorted(r[0] for r in want.select("question_id").collect())


def test_region_risk_stream_reads_a_table_in_parts(spark, odd_dir, parts_dir):
    got, want = SJ.run_stream_region_risk(spark, parts_dir), SJ.run_stream_region_risk(spark, odd_dir)
    columns = ("name", "customer_count", "total_revenue_at_risk")
    assert got.count() > 0
    assert sorted(map(tuple, got.select(*columns).collect()), key=repr) == sorted(map(tuple, want.select(*columns).collect()), key=repr)


def test_reply_stream_reads_a_table_in_parts(spark, odd_dir, parts_dir):
    got, want = SJ.run_stream_reply_recommendations(spark, parts_dir), AJ.run_split_recommendations(spark, odd_dir)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_subscriber_stream_reads_a_table_in_parts(spark, odd_dir, parts_dir):
    got, want = SJ.run_stream_subscriber_upsert(spark, parts_dir), subscribers(spark, odd_dir)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want.select(*got.columns)).count() == 0
