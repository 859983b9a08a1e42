"""Session helpers: where jobs may write shared working data.

Jobs that need a place for intermediate or default outputs use the folder the cluster
names in `spark.checkpoint.dir`; that folder is shared by all executors, so a lost
executor never loses data written there. A local session without the setting gets a
fresh folder of its own; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set for a local session when unset."""
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"Set {CHECKPOINT_KEY} to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="scorewell-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root for one run's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    # Spark's writers create the folder; nothing is created here, so any file system works.
    return f"{root}/scorewell-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write `df` once as Parquet below the checkpoint root and return it read back.

    Used where a plan branches (for example a table feeding both a running sum and a
    join back onto it): every branch then reads the written table instead of recomputing
    the scan and scoring beneath it. The written table also cuts the lineage, so a lost
    executor never forces a recomputation from the source.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
