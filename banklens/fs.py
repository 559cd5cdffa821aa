"""Small file-system helpers over Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores.  Only metadata operations: no data passes through the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    p_src, fs = _path(spark, src)
    p_dst, _ = _path(spark, dst)
    return bool(fs.rename(p_src, p_dst))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the calling job created itself in this run."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    p, fs = _path(spark, path)
    fs.create(p, True).close()
