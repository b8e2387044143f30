"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set (a shared file system or object store).
    A local session without one gets a fresh folder of its own, as tests do.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="paysift-ckpt-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Cut lineage: write the frame as Parquet under the shared checkpoint folder and read it back.

    Later stages re-read it instead of recomputing its shuffle (and prune
    its columns), and a lost executor does not force a recompute from the
    source scan. The folder is new for every call and kept with the other
    checkpoint data.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, f"tables/{purpose}")
    df.write.parquet(path)
    return spark.read.parquet(path)
