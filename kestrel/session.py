"""Spark session settings the catalog jobs are written for."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "kestrel", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    Adaptive execution coalesces small shuffle partitions, splits skewed join
    partitions and turns a sort-merge join into a broadcast join only after it
    has measured the smaller side, which is how the operators in this package
    expect broadcasts to be chosen. Small partitions are kept apart where cores
    are free, because decoding manifests costs far more than its bytes suggest.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver process found it.

    Workers do not see changes that the driver process made to its import path.
    On a cluster the package must be installed, or shipped, on every node.
    """
    context = _context(spark)
    if context is not None:
        context.environment.setdefault("PYTHONPATH", os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for tables written between steps.

    ``spark.checkpoint.dir`` names it. A session without that setting uses the
    checkpoint folder set on its context, or else its warehouse, which Spark
    also expects every executor to reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    context = _context(spark)
    checkpoints = context.getCheckpointDir() if context is not None else None
    return checkpoints or spark.conf.get("spark.sql.warehouse.dir")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job, below the shared root."""
    return f"{shared_root(spark).rstrip('/')}/kestrel/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used before a job overwrites a table it has just read, and wherever several
    branches of a plan read the same derived frame. The copy lives in reliable
    shared storage, so losing an executor afterwards costs a reread of it, not
    a recomputation from the inputs. Parquet keeps the write columnar, and the
    copy carries size statistics, so adaptive execution sees the real size of
    a small derived table before it picks a join strategy.
    """
    spark = df.sparkSession
    path = work_folder(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


def python_ready(df: DataFrame) -> DataFrame:
    """Spread rows evenly over tasks before a CPU-heavy Python step.

    A small input (one Parquet row group, or a join result that adaptive
    execution coalesced) would otherwise reach the step as one task and use one
    core. Rebalancing lets adaptive execution choose the number of tasks by the
    size of the rows, so that tasks stay alike however much data there is.
    """
    return df.hint("rebalance")
