"""Session settings and storage locations shared by every job.

The library works in UTC: event times are converted to UTC wall time and
stored as ``timestamp_ntz``. JSON objects with a repeated key keep the last
value, as common JSON readers do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Event rows are small but costly to process (JSON, variants): do not let
    # adaptive execution merge small shuffles into a single task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
    # HotSpot never compiles methods over 8,000 bytes. The wide projections that convert records
    # run several times faster as many small methods than as one large interpreted one.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    # Payload fields change from record to record: a column for each costs more than it saves.
    spark.conf.set("spark.sql.variant.writeShredding.enabled", "false")
    return spark


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the session's parallelism when its scan yields
    fewer partitions (a small file with one row group scans as one task).
    Large inputs already split into enough partitions and pass unchanged."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor sees. Only
    a local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="driftlake-")
        spark.conf.set(CHECKPOINT_CONF, base)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def keep_rows(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` worked out once and stored for this run, so that each reader takes only the columns it needs."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
