"""Helpers for Spark's configured file system: local, HDFS or an object store. None of them delete files."""

import re
from itertools import islice
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from keepwell.errors import ConcurrentWriteError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob, fetched from the JVM as one string to avoid a Py4J call per path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    hadoop = spark._jvm.org.apache.hadoop
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return paths.mkString("\0").split("\0")


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def get_modification_time(spark: SparkSession, path: str) -> int | None:
    """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.getFileStatus(hadoop_path).getModificationTime()
        if fs.exists(hadoop_path)
        else None
    )


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it.

    Atomic on local disks, HDFS and object stores with conditional writes: only one concurrent caller gets True.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        if fs.getUri().getScheme() == "file":
            # Hadoop's local file system has a check-then-create race that lets two callers succeed.
            fs.mkdirs(hadoop_path.getParent())
            Path(fs.makeQualified(hadoop_path).toUri().getPath()).touch(exist_ok=False)
        else:
            fs.create(hadoop_path, False).close()
    except (FileExistsError, Py4JJavaError):
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory, failing if the target already exists."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise ConcurrentWriteError(
            f"{path} could not become {new_path}; is another job writing there?"
        )


def read_first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """Read the first line of each UTF-8 file, one task per file. Files may be compressed but not zero-length."""
    escaped_paths = (re.sub(r"[\\,]", r"\\\g<0>", literal_path(path)) for path in paths)
    hadoop_conf = {
        "mapreduce.input.fileinputformat.inputdir": ",".join(escaped_paths),
        "mapreduce.input.fileinputformat.split.minsize": str(1 << 62),
        # Multithreaded listing would not preserve path order.
        "mapreduce.input.fileinputformat.list-status.num-threads": "1",
    }
    classes = (
        f"org.apache.hadoop.{name}"
        for name in ("mapred.TextInputFormat", "io.LongWritable", "io.Text")
    )
    lines_rdd = spark.sparkContext.hadoopRDD(*classes, conf=hadoop_conf, batchSize=1)
    return lines_rdd.mapPartitions(
        lambda records: [line for _, line in islice(records, 1)] or [""]
    ).collect()
