"""Writing results.

Every stored table is Parquet. Tables keyed by a date are partitioned by it
and written with dynamic partition overwrite, so a rerun replaces exactly
the dates it produces and leaves the others alone; a second identical run
leaves the same rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and stored tables.

    Taken from ``spark.checkpoint.dir``; when the cluster names none, the SQL
    warehouse folder is used. It never depends on what a session did before, so
    a restarted job finds its stored tables.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_target(spark: SparkSession, name: str, *run: object) -> str:
    """Where a job stores ``name`` by default: one folder per input folder and parameters."""
    key = hashlib.sha1(repr([str(x) for x in run]).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/{name}/{key}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return sc.getCheckpointDir()


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def stored_step(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder of the shared storage and read from there.

    Later steps then neither repeat its work nor depend on one executor, and
    plan with the table's real size, which matters in loops.
    """
    path = f"{shared_dir(df.sparkSession)}/trailcredit/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
