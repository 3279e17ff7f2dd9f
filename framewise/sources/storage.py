"""Where jobs keep tables they write: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach (HDFS, S3, ...).  Jobs write their tables and stream state beneath it,
each run in a folder of its own, so a lost executor can always re-read what
an earlier stage wrote.  Only a session on a ``local`` master, where the one
machine is the whole cluster, gets a fresh temporary folder of its own when
none is named; on a cluster jobs that write refuse to run without a shared
checkpoint folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` beneath the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "framewise", job, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result table; executors write their partitions in parallel."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_written(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system so any shared store works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path`` whose table was written to its end; none if ``path`` does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(jpath)]
    return [name for name in names if path_exists(spark, posixpath.join(path, name, "_SUCCESS"))]
