"""Session-level helpers shared by every job: table access and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Spark configuration key that names the shared folder for checkpoints and job output.
CHECKPOINT_KEY = "spark.checkpoint.dir"
# Optional override for where jobs write their tables; defaults to a folder under the checkpoint dir.
OUTPUT_KEY = "spark.jobprep.outputDir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster the folder must be set (``spark.checkpoint.dir``) and shared by all
    executors.  Only in local mode, when nothing is set, a fresh folder is made and
    registered so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="jobprep-ckpt-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job that saves tables, under the shared output root."""
    root = spark.conf.get(OUTPUT_KEY, None) or os.path.join(checkpoint_dir(spark), "output")
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a checkpoint in the shared folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
