"""The stored summary cube: built from an export, then kept up to date from what later exports change.

A version of the cube is recorded together with the subscriber figures it was
made from, in one line of a log that is written last. An interrupted update
therefore leaves the version before in place, and the next one starts from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import cube as CU
from churnlens.operators.scored import join_scores
from churnlens.plans.inputs import scored, scores
from churnlens.schema import SUBSCRIBERS
from churnlens.session import fresh_dir, tables_dir, written_once
from churnlens.sources.ingest import ingest_subscribers
from churnlens.sources.sinks import publish_table, write_table
from churnlens.sources.tables import read_table

# What the cube takes from subscribers; its other figures come with the scores.
FIGURES = ("customer_id", "region", "plan_tier", "contract_type", "bundle_name", "churn_type", "avg_network_score")


def _scored_figures(figures: DataFrame, scores: DataFrame) -> DataFrame:
    absent = [F.lit(None).cast(f.dataType).alias(f.name) for f in SUBSCRIBERS.fields if f.name not in figures.columns]
    return join_scores(figures.select("*", *absent), scores)


def build_cube(subscribers: DataFrame, scores: DataFrame, root: str) -> DataFrame:
    """Build the cube of an export (one row per subscriber) and record it under root.

    The scored rows are written first: the cube and the figures recorded with it are both read from them.
    """
    rows = written_once(_scored_figures(subscribers.select(*FIGURES), scores).select("customer_id", *CU.SCORED_COLUMNS), "scored")
    return _record(CU.summary_cube(rows), rows.select(*FIGURES), root)


def update_cube(subscribers: DataFrame, scores: DataFrame, root: str) -> DataFrame:
    """Bring the recorded cube up to date with a newer export; only subscribers that differ are added up.

    The scores must be those that the recorded cube was built with. Taking in an
    export again changes nothing. Both exports are written side by side, so that
    they are matched once for all that is read from them.
    """
    spark = subscribers.sparkSession
    version = spark.read.parquet(f"{root}/log").agg(F.max_by("path", "recorded_at")).first()[0]
    both = written_once(CU.side_by_side(spark.read.parquet(f"{version}/figures"), subscribers.select(*FIGURES)), "figures")
    before, after = CU.changed_rows(both)
    cube = CU.merge_changes(spark.read.parquet(f"{version}/cube"), _scored_figures(before, scores), _scored_figures(after, scores))
    return _record(cube, both.filter(F.col("now").isNotNull()).select("customer_id", "now.*"), root)


def _record(cube: DataFrame, figures: DataFrame, root: str) -> DataFrame:
    spark, path = cube.sparkSession, f"{root}/version-{uuid.uuid4().hex[:12]}"
    write_table(figures, f"{path}/figures")
    write_table(cube, f"{path}/cube")
    write_table(spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("recorded_at")), f"{root}/log", mode="append")
    return spark.read.parquet(f"{path}/cube")


def run_summary_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the summary cube of all scored subscribers and publish it in place of the one before."""
    return CU.cube_report(publish_table(CU.summary_cube(scored(spark, base_dir)), tables_dir(spark), "summary_cube"))


def run_update_summary_cube(spark: SparkSession, base_dir: str, older_before: str = "2026-05-01 00:00:00+00:00",
                            newer_from: str = "2026-02-01 00:00:00+00:00") -> DataFrame:
    """Take the step from an older to a newer export: the older one's stored cube with all changes since."""
    raw, exported = read_table(spark, base_dir, "subscribers"), F.col("exported_at")
    delivered = written_once(scores(spark, base_dir), "scores")
    root = fresh_dir(spark, "summary-cube")
    build_cube(ingest_subscribers(raw.filter(exported < F.lit(older_before).cast("timestamp"))), delivered, root)
    newer = ingest_subscribers(raw.filter(exported >= F.lit(newer_from).cast("timestamp")))
    return CU.cube_report(update_cube(newer, delivered, root))
