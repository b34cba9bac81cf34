"""Change events that arrive for runs already declared complete by their flag file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import run_available_now
from .run_state import run_signs


def stream_late_events(spark: SparkSession, events: DataFrame, out_dir: str, checkpoint: str,
                       flag_name: str = "CopyComplete.txt") -> DataFrame:
    """Every `close` or `modify` event later than its run's flag, from the change feed.

    Late events and flag times are appended to `out_dir` as they are found; Spark's file sink lists each
    batch once, however often it is tried.  A flag can still move earlier, so events are reported
    with the earliest flag time known.
    """
    signs = run_signs(events, flag_name).filter(F.col("sign").isin("flag", "late"))
    run_available_now(signs.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    found = spark.read.parquet(out_dir)
    flags = found.filter(F.col("sign") == "flag").groupBy("dataset").agg(F.min("flag_time").alias("flag_time"))
    late = found.filter(F.col("sign") == "late").drop("flag_time").join(flags, "dataset")
    return late.select("event_id", "dataset", "rel_path", "event_time", "flag_time")
