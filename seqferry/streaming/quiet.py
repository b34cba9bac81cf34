"""Runs that went quiet: sessions of change events per run, emitted once closed by the watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import run_available_now


def quiet_sessions(events: DataFrame, quiet_s: int, delay: str) -> DataFrame:
    """Streaming sessions of close/modify events per run; events less than `quiet_s` apart share one.

    Heartbeats pass the watermark step, so they move event time forward
    even when no run is written to.  Repeated event ids count once.
    """
    # A session's end is part of it, so the gap is one microsecond shorter.
    gap = f"{quiet_s - 1} seconds 999999 microseconds"
    return (
        events.withWatermark("event_time", delay)
        .dropDuplicatesWithinWatermark(["event_id"])
        .filter(F.col("kind").isin("close", "modify") & F.col("dataset").isNotNull())
        .groupBy("dataset", F.session_window("event_time", gap))
        .agg(
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
        )
        .select("dataset", "first_event", "last_event", "events")
    )


def stream_quiet_datasets(spark: SparkSession, events: DataFrame, out_dir: str, checkpoint: str,
                          quiet_s: int = 7200, delay: str = "6 hours") -> DataFrame:
    """Appends each closed session to a Parquet table exactly once and returns the table."""
    writer = quiet_sessions(events, quiet_s, delay).writeStream.format("parquet").option("path", out_dir).outputMode(
        "append"
    )
    run_available_now(writer, checkpoint)
    return spark.read.parquet(out_dir)
