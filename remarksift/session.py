"""Session helpers shared by the jobs: table locations and durable scratch space."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and
    Spark runs in local mode does the library make a private folder of its own,
    because a machine-local folder is useless to executors on other hosts.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="remarksift-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, "remarksift", job, uuid.uuid4().hex)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Iterative jobs use this so that losing an executor costs a re-read of the
    checkpoint, not a re-run of the whole upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a scan of it.

    Used where one computed table feeds several outputs (a file and a returned
    result), so the plan behind it runs once and a lost executor costs only a
    re-read.
    """
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_narrow_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when its files give fewer splits than there are cores.

    CPU-heavy text parsing runs in the scan's tasks. A large table already has
    many more splits than cores and is returned unchanged (no shuffle); a table
    stored as one small file would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
