"""Where jobs write their state tables, checkpoints and quarantines.

Jobs write under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be a shared file system (HDFS, S3, ...) that every executor and
the driver can reach.  Each run takes a fresh sub-folder, so concurrent or
repeated runs never overwrite each other.

A session in local mode with no checkpoint folder gets a fresh one in the
machine's temporary folder, which is shared by its one JVM; on a cluster the
setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="trisketch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name``."""
    return f"{checkpoint_root(spark)}/trisketch/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the shared one and read back.

    Later steps read the files instead of computing the rows again, also after
    the loss of an executor.  Unlike a checkpoint, the read has no known
    partitioning, so a join on it shuffles both sides and Spark can split the
    partitions of hot keys.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
