"""Spark session settings and the shared work folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job relies on: UTC clocks, adaptive execution with skew
# handling (one run can hold a large share of all files), variant JSON
# parsing that keeps the last of repeated keys, as Python's json module does,
# and streaming state kept in RocksDB (on local disk, checkpointed to the
# shared folder), since exact de-duplication of outcomes and events keeps
# state that grows with the feed.  Bloom filters on the keys of wanted files may be
# built from large plans, as they save reading and moving the bytes of all others.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "10g",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators depend on to a session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app: str = "seqferry", **conf: str) -> SparkSession:
    """A session for local runs; on a cluster use the cluster's own session and `configure`."""
    builder = SparkSession.builder.master(master).appName(app).config("spark.ui.enabled", "false")
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is the session's `spark.checkpoint.dir`; a job never falls back to a
    machine-local folder, since executors on other hosts must see its files.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark)}/seqferry/{job}-{uuid.uuid4().hex}"
