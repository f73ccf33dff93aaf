"""Where jobs keep their tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder shared by the cluster, from ``spark.checkpoint.dir``.

    Tables and stream checkpoints live under it, so they survive the loss
    of any executor.  Raises when the session names no such folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh folder under the shared folder and a matching catalog prefix."""
    tag = f"{name}_{uuid.uuid4().hex[:12]}"
    return f"{shared_folder(spark)}/ridelake/{tag}", f"{tag}_"


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in whatever file system its scheme names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` if it is missing."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)


def write_once(rows: DataFrame, path: str) -> None:
    """Store a batch's few rows as one file in ``path``, unless it already holds them.

    The file appears whole or not at all, so whoever follows the folder sees
    each batch once, even if the batch is run again.
    """
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/part-*")
    system = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.globStatus(pattern):
        rows.coalesce(1).write.mode("append").parquet(path)
