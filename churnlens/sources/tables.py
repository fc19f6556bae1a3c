"""Read the input tables with their declared schemas.

Every read checks the file's own schema against the declaration and fails
early on a missing or mistyped column, then projects the declared columns in
declared order, so column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.schema import LEGACY_PROB_NAMES, TABLE_SCHEMAS

# Widening casts accepted between a file's type and the declared type.
_COMPATIBLE = {
    (T.TimestampNTZType, T.TimestampType),
    (T.IntegerType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.LongType, T.DoubleType),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table",
            optional: tuple[str, ...] = ()) -> DataFrame:
    """Project df onto a declared schema, failing on missing or mistyped columns.

    Columns named in ``optional`` may be absent and then read as null.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems, cols = [], []
    for field in schema.fields:
        if field.name not in have:
            if field.name in optional:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            problems.append(f"missing column {field.name}")
            continue
        got = have[field.name]
        if got == field.dataType:
            cols.append(F.col(field.name))
        elif (type(got), type(field.dataType)) in _COMPATIBLE:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(base_dir: str, name: str) -> str:
    """Where a file stream finds a table that is one Parquet file or a folder of them.

    A stream takes a folder or a pattern, not a single file; this pattern matches the table alone.
    """
    return table_path(base_dir, f"{{{name}}}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named input table (Parquet) from a folder of tables, schema-checked."""
    df = spark.read.parquet(table_path(base_dir, name))
    optional = ()
    if name == "model_scores":
        df = rename_legacy_probabilities(df)
        optional = ("p_bundle_switch", "p_company_churn", "p_stayed")
    return conform(df, TABLE_SCHEMAS[name], name, optional)


def read_path(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a table of a known kind from any path and format (parquet, csv, json)."""
    schema = TABLE_SCHEMAS[name]
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("mode", "FAILFAST")
               .option("enforceSchema", False).csv(path, schema=_csv_schema(spark, path, schema)))
    elif fmt == "json":
        raw = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    else:
        raw = spark.read.format(fmt).load(path)
    optional = ()
    if name == "model_scores":
        raw = rename_legacy_probabilities(raw)
        optional = ("p_bundle_switch", "p_company_churn", "p_stayed")
    return conform(raw, schema, name, optional)


def read_subscribers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw subscriber export (parquet, or headed csv/json where an empty field is null)."""
    return read_path(spark, path, "subscribers", fmt)


def read_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A scoring run's output; class-named probability columns are accepted."""
    return read_path(spark, path, "model_scores", fmt)


def _csv_schema(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """Declared types for the columns the CSV header names (legacy names included)."""
    header = spark.read.option("header", True).csv(path).columns
    by_name = {f.name: f for f in schema.fields}
    fields = []
    for name in header:
        target = LEGACY_PROB_NAMES.get(name, name)
        dtype = by_name[target].dataType if target in by_name else T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def rename_legacy_probabilities(df: DataFrame) -> DataFrame:
    """Map the old class-named probability columns to p_bundle_switch, p_company_churn, p_stayed."""
    renames = {old: new for old, new in LEGACY_PROB_NAMES.items() if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, dir).subscribers``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
