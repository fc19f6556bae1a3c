"""Build all dashboard report documents from the input tables, and read sections back.

The scored table is written once to the output folder and every section is
computed from that written table or from its summary cube, so the join runs
once and summaries read S only once; this also cuts the lineage, so a lost executor
costs at most one section. Each section is a folder of JSON lines next to a
schema file; summary sections are single files, customer-level sections stay
partitioned and are compressed, as they are many times the size of their input.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.advice import prompts as P
from churnlens.operators import campaigns as C
from churnlens.operators import reports as R
from churnlens.operators import seasonality as SE
from churnlens.operators import segmentation as SG
from churnlens.operators.cube import summary_cube
from churnlens.operators.scored import customer_value, join_scores
from churnlens.session import fresh_dir
from churnlens.sources.sinks import write_table

REPORTS = ("overview", "explorer", "segmentation", "segment_risk", "retention", "bundle", "seasonal", "context")


def report_sections(s: DataFrame, p: DataFrame, cube: DataFrame, catalog: DataFrame, calendar: DataFrame) -> dict:
    """(report, section) -> (DataFrame, is_customer_level) for every report section; summaries come from the cube."""
    ups = C.upsell_scores(s, catalog)
    moves = C.bundle_moves(ups)
    flows = C.flows_of_moves(moves)
    nodes = C.nodes_of_moves(moves)
    monthly = SE.monthly_seasonality(cube, calendar)
    return {
        ("overview", "kpis"): (R.overview_kpis(cube), False),
        ("overview", "churn_distribution"): (R.churn_type_distribution(cube), False),
        ("overview", "arpu_histogram"): (R.histogram(s, "monthly_arpu", 30), False),
        ("overview", "top_regions"): (R.top_regions(cube), False),
        ("overview", "churn_by_contract"): (R.churn_rate_by(cube, "contract_type"), False),
        ("overview", "correlation"): (R.correlation_matrix(s), False),
        ("explorer", "rows"): (R.explorer_rows(s), True),
        ("explorer", "facets"): (R.facet_options(cube), False),
        ("segmentation", "points"): (SG.segmentation_points(p), False),
        ("segmentation", "medians"): (SG.risk_value_medians(p), False),
        ("segmentation", "quadrants"): (SG.sampled_quadrant_summary(p), False),
        # From all rows: exact sums and sums of doubles can round the mean of two probabilities differently.
        ("segment_risk", "segments"): (R.segment_risk(s), False),
        ("retention", "base"): (C.retention_base(p), True),
        ("bundle", "scores"): (ups, True),
        ("bundle", "flows"): (flows, False),
        ("bundle", "nodes"): (nodes, False),
        ("bundle", "links"): (C.flow_links(flows, nodes), False),
        ("seasonal", "monthly"): (monthly, False),
        ("seasonal", "quarterly"): (SE.quarterly_seasonality(cube, calendar), False),
        ("context", "insights"): (SE.insight_context(cube, calendar), False),
    }


def write_reports(spark: SparkSession, subscribers: DataFrame, scores: DataFrame, catalog: DataFrame,
                  calendar: DataFrame, out_dir: str, parallel_sections: int = 8) -> DataFrame:
    """Write every report section under out_dir and return (report, section, path).

    Sections are independent Spark jobs over the written scored table; several
    run at a time so that small summary jobs do not leave executors idle.
    """
    s_path = write_table(join_scores(subscribers, scores), f"{out_dir}/_scored")
    p_path = write_table(customer_value(scores), f"{out_dir}/_valued_scores")
    s, p = spark.read.parquet(s_path), spark.read.parquet(p_path)
    cube = spark.read.parquet(write_table(summary_cube(s), f"{out_dir}/_summary_cube"))
    sections = report_sections(s, p, cube, catalog, calendar)

    def write(item):
        (report, section), (df, customer_level) = item
        path = f"{out_dir}/{report}/{section}"
        if customer_level:
            write_table(df, path, "json", compression="gzip")
        else:
            write_table(df.coalesce(1), path, "json")
        _write_schema(spark, df.schema, path)
        return report, section, path

    with ThreadPoolExecutor(max_workers=parallel_sections) as pool:
        index = list(pool.map(write, sections.items()))
    return spark.createDataFrame(index, "report string, section string, path string")


def _write_schema(spark: SparkSession, schema: T.StructType, path: str) -> None:
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.text(f"{path}_schema")


def read_report_section(spark: SparkSession, reports_dir: str, report: str, section: str) -> DataFrame:
    """Load a saved report section with the schema it was written with."""
    path = f"{reports_dir}/{report}/{section}"
    schema_text = spark.read.text(f"{path}_schema").first()[0]
    return spark.read.schema(T.StructType.fromJson(json.loads(schema_text))).json(path)


def hotspot_requests_from_reports(spark: SparkSession, reports_dir: str) -> DataFrame:
    """Advice requests built from saved report sections instead of recomputing them."""
    return P.hotspot_stats(read_report_section(spark, reports_dir, "overview", "top_regions"),
                           read_report_section(spark, reports_dir, "segment_risk", "segments"),
                           read_report_section(spark, reports_dir, "seasonal", "monthly"),
                           read_report_section(spark, reports_dir, "seasonal", "quarterly"))


def new_reports_dir(spark: SparkSession) -> str:
    return fresh_dir(spark, "reports")
