"""Running totals per transfer run from outcomes read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_batches, run_available_now, write_batch

TOTALS_SCHEMA = (
    "run_id bigint, outcomes bigint, copied bigint, unchanged bigint, deferred bigint, failed bigint, bytes bigint"
)


def running_totals(outcomes: DataFrame) -> DataFrame:
    """Stateful per-run totals; identical repeated outcome rows count once.

    The de-duplication keeps every distinct row in the state store, which is
    what makes a late repeat impossible to count twice.
    """
    rows = outcomes.dropDuplicates()
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("outcomes"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("copied", "unchanged", "deferred", "failed")],
        F.coalesce(F.sum(F.when(F.col("status").isin("copied", "unchanged"), F.col("bytes"))), F.lit(0)).cast(
            "bigint"
        ).alias("bytes"),
    )


def stream_progress(spark: SparkSession, outcomes: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Writes the totals updated by each micro-batch; returns the latest totals per run."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*[c.split()[0] for c in TOTALS_SCHEMA.split(", ")]), out_dir, batch_id)

    writer = running_totals(outcomes).writeStream.outputMode("update").foreachBatch(sink)
    run_available_now(writer, checkpoint)
    updates = read_batches(spark, out_dir, TOTALS_SCHEMA)
    latest = updates.groupBy("run_id").agg(F.max_by(F.struct(*[F.col(c.split()[0]) for c in TOTALS_SCHEMA.split(", ")[1:]]), "batch").alias("t"))
    return latest.select("run_id", "t.*")
