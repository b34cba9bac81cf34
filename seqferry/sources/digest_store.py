"""A stored inventory of file digests, so that a file is hashed once for as long as it stays the same.

Digests are keyed by run, path, size and modification time.  Each call adds one layer with what it hashed; a layer
counts once its write is finished, so a job that breaks off leaves nothing half done.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks import storage
from .inventory import ENTRY_KEY, source_bytes

DIGESTS = "dataset string, rel_path string, size bigint, mtime bigint, sha256 string"


def stored_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every digest known so far; one row per file state."""
    names = [n for n in storage.list_children(spark, folder) if n.startswith("layer=") and storage.is_committed(spark, f"{folder}/{n}")]
    if not names:
        return spark.createDataFrame([], DIGESTS)
    layers = spark.read.schema(DIGESTS).parquet(*[f"{folder}/{n}" for n in names])
    # Two jobs at once may hash the same file.
    return layers.groupBy(*ENTRY_KEY, "size", "mtime").agg(F.max("sha256").alias("sha256"))


def with_digests(src_entries: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """`files` (dataset, rel_path, size, mtime and others) with the `sha256` of their bytes, null if these cannot be read.

    Only files that are new or changed since the last call with this folder are read and hashed.
    """
    spark = src_entries.sparkSession

    def same(known: DataFrame) -> list:
        return [files[c].eqNullSafe(known[c]) for c in (*ENTRY_KEY, "size", "mtime")]

    number = time.time_ns()
    known = stored_digests(spark, folder)
    files.join(known, same(known), "left_anti").select(*ENTRY_KEY, "size", "mtime").write.parquet(f"{folder}/wanted={number}")
    wanted = spark.read.parquet(f"{folder}/wanted={number}")
    source_bytes(src_entries, wanted).select(*ENTRY_KEY, "size", "mtime", "sha256").write.parquet(f"{folder}/layer={number}")
    known = stored_digests(spark, folder)
    return files.join(known, same(known), "left").select(files["*"], known["sha256"])
