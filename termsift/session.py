"""Session helpers: shared work folders and input parallelism."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, taken from ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach
    (HDFS, object store). Only a local-mode session without the setting gets
    a fresh local folder, which is then also registered as its checkpoint
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        checkpoint = spark.sparkContext.getCheckpointDir()
        root = checkpoint
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="termsift-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A path that no run has used yet, under the shared work root."""
    return f"{work_root(spark)}/termsift/{purpose}-{uuid.uuid4().hex}"


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when it has fewer partitions than task slots.

    A small input often sits in one Parquet row group, which Spark reads as a
    single task; tokenizing it would then run on one core. Large inputs with
    many splits are returned unchanged, so no shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots, key)
    return df


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work root and return it read back.

    This cuts the lineage: a result that is both written somewhere else and
    returned is computed once, and a lost executor costs a re-read rather
    than a recomputation of the whole plan.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
