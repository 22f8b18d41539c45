"""File-system operations through Hadoop's FileSystem API, so the same code
works on local disk, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a staging or temporary folder)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def single_part_file(spark: SparkSession, folder: str, suffix: str) -> str:
    """The one data file Spark wrote into ``folder`` (written from one partition)."""
    fs, p = _fs_and_path(spark, folder)
    names = [s.getPath().toString() for s in fs.listStatus(p)
             if s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(suffix)]
    if len(names) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(names)}")
    return names[0]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target`` (a fresh path)."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not move {source} to {target}")
