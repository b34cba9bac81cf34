"""Running a stream to the end of its input and idempotent per-batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ..sinks import storage


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop; a rerun resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replayed batch overwrites its own folder instead of adding rows."""
    df.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows written by earlier batches (all, or those before `before`), with their `batch` number."""
    names = [n for n in storage.list_children(spark, root) if n.startswith("batch=")]
    if before is not None:
        names = [n for n in names if int(n.split("=", 1)[1]) < before]
    if not names:
        return spark.createDataFrame([], schema + ", batch int")
    return spark.read.option("basePath", root).parquet(*[f"{root}/{n}" for n in names])
