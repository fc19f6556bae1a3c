"""Session helpers: a tuned local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, app: str = "churnlens", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured the way the library expects: UTC, AQE on, UI off.

    Streaming state (one key per subscriber in the running region totals) is
    kept in RocksDB, on disk and off the JVM heap, as it should be on a cluster.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Checkpoints, written tables and streaming progress live under it, so that
    they survive the loss of an executor. When the setting is absent and Spark
    runs in local mode, a fresh folder is created and registered as the
    checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="churnlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def tables_dir(spark: SparkSession) -> str:
    """Where jobs publish the tables that others find by name."""
    return f"{shared_dir(spark)}/tables"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_parent(path: str) -> None:
    """Create the parent folder of a local path (remote stores need no folders)."""
    if is_local_path(path):
        os.makedirs(os.path.dirname(path.replace("file:", "")) or ".", exist_ok=True)


def checkpointed(df):
    """df written to the shared checkpoint folder and read back, cutting its lineage (eager).

    Used for small intermediate tables that several branches of a plan read,
    so that they are computed once and survive the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written_once(df, label: str = "rows"):
    """df written as Parquet under the shared folder and read back (eager).

    For large inputs that several branches of a plan read: the source is read
    once, and each branch then reads only the columns it needs.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
