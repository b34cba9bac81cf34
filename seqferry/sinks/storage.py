"""Folder operations through Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to `path` finished: its `_SUCCESS` marker is there."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Publish a finished folder under its final name."""
    fs, hsrc = _fs(spark, src)
    _, hdst = _fs(spark, dst)
    fs.mkdirs(hdst.getParent())
    if not fs.rename(hsrc, hdst):
        raise OSError(f"could not rename {src} to {dst}")


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names directly below a folder (used for the handful of snapshot folders of a store)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def qualified(spark: SparkSession, path: str) -> str:
    """`path` with its scheme; without one it belongs to the cluster's default file system."""
    if "://" in path:
        return path
    fs, hpath = _fs(spark, path)
    return fs.makeQualified(hpath).toString()


def mounted_path(spark: SparkSession, path: str) -> str:
    """`path` as a plain path for Python file I/O on executors.

    Refused unless it is a `file:` path to the cluster too: Python would write to each executor's own
    disk while Spark looks elsewhere.
    """
    uri = qualified(spark, path)
    if not uri.startswith("file:"):
        raise ValueError(f"single files can only be written to a mounted folder, not to {uri}")
    return "/" + uri[len("file:"):].lstrip("/")
