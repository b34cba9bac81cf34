"""Continuous ingest from the file-change feed.

Spark's keyed state (see `run_state`) tells what each event means for its run.  Per micro-batch:

1. while a run grows, files closed in the batch that the archive lacks are copied and verified
   (presence comparison, so a file is copied once);
2. once a run's flag file was closed, the whole run is planned by digest comparison, copied with retries, and
   marked complete when no file failed; a run that failed is tried again with the next batch;
3. events later than the flag are listed, not copied.

Runs that the archive already marks complete are left alone.  A batch writes its results under
its number, so a batch that is repeated after a failure replaces its own and copies nothing twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import archive_root
from ..operators import attributes as attrs
from ..operators.gates import completed_roots
from ..operators.rules import RuleSet
from ..plans import dry_run
from ..plans.ingest import materialise
from ..plans.transfer import copy_round, final_outcomes, transfer_with_retries
from ..sinks import storage
from ..sinks.archive import ArchiveStore
from ..sources import inventory
from .common import batch_dir, read_batches, run_available_now, write_batch
from .run_state import SIGNS, run_signs

VERDICTS = "dataset string, status string"
COPIES = "dataset string, rel_path string, phase string, status string"


def stream_ingest(spark: SparkSession, events: DataFrame, src_entries: DataFrame, store: ArchiveStore,
                  rules: RuleSet, excludes: Sequence[str], state_dir: str, checkpoint: str,
                  flag_name: str = "CopyComplete.txt", complete_attr: str = "ingest_complete",
                  complete_value: str = "yes", max_rounds: int = 2) -> DataFrame:
    """Follow the feed to its present end; a later call with the same folders goes on from there.

    Returns `ingest_summary`.
    """
    signs_dir, verdicts_dir, copies_dir = f"{state_dir}/signs", f"{state_dir}/verdicts", f"{state_dir}/copies"

    def process(batch: DataFrame, batch_id: int) -> None:
        work = f"{state_dir}/work/batch={batch_id}"
        write_batch(batch, signs_dir, batch_id)
        signs = spark.read.parquet(batch_dir(signs_dir, batch_id)).withColumn("dst_root", archive_root(F.col("dataset")))
        done = completed_roots(store.attributes(), complete_attr, complete_value)
        signs = signs.join(done, "dst_root", "left_anti")

        closed = signs.filter(F.col("sign") == "open").select("dataset", "rel_path").distinct()
        growing = dry_run.select_files(inventory.source_files(src_entries), excludes, rules).join(closed, ["dataset", "rel_path"], "left_semi")
        lacking = dry_run.plan_transfer(growing, store.objects(), 0, 0, "exists").filter(F.col("action") == "copy")
        grown = copy_round(spark, store, materialise(spark, lacking, f"{work}/grow/plan"), src_entries, 1, f"{work}/grow", run_id=batch_id)

        last_verdict = read_batches(spark, verdicts_dir, VERDICTS, before=batch_id).groupBy("dataset").agg(F.max_by("status", "batch").alias("status"))
        flagged = signs.filter(F.col("sign") == "flag").select("dataset")
        ready = flagged.unionByName(last_verdict.filter(F.col("status") == "failed").select("dataset")).distinct()
        runs = materialise(spark, dry_run.runs_to_plan(ready, store.objects()), f"{work}/runs")
        plan = materialise(spark, dry_run.dry_run_plan(src_entries, runs, store.object_digests(), rules, excludes, 0, 0), f"{work}/plan")
        last = final_outcomes(transfer_with_retries(spark, store, plan, src_entries, f"{work}/verify", max_rounds, run_id=batch_id))
        failed = last.filter(F.col("status") == "failed").select("dataset", F.lit("failed").alias("status")).distinct()
        write_batch(runs.join(failed, "dataset", "left").select("dataset", F.coalesce("status", F.lit("marked")).alias("status")), verdicts_dir, batch_id)
        marked = f"{work}/marked"
        if not storage.is_committed(spark, marked):
            newly = spark.read.parquet(batch_dir(verdicts_dir, batch_id)).filter(F.col("status") == "marked")
            updates = newly.select(archive_root(F.col("dataset")).alias("path"), F.lit(complete_attr).alias("attr"), F.lit(complete_value).alias("value"))
            store.write_attributes(attrs.upsert_attributes(store.attributes(), updates))
            spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(marked)
        write_batch(grown.select("dataset", "rel_path", F.lit("grow").alias("phase"), "status").unionByName(
            last.select("dataset", "rel_path", F.lit("verify").alias("phase"), "status")), copies_dir, batch_id)

    run_available_now(run_signs(events, flag_name).writeStream.outputMode("append").foreachBatch(process), checkpoint)
    return ingest_summary(spark, state_dir)


def ingest_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per run that the feed told something of: `marked`, `failed` or `open`, files copied in each phase, failures and late events.

    `open` runs have no flag yet, or the archive marked them complete before.
    """
    signs = read_batches(spark, f"{state_dir}/signs", SIGNS)
    verdicts = read_batches(spark, f"{state_dir}/verdicts", VERDICTS).groupBy("dataset").agg(F.max_by("status", "batch").alias("status"))
    copies = read_batches(spark, f"{state_dir}/copies", COPIES).groupBy("dataset").agg(
        F.count_if((F.col("phase") == "grow") & (F.col("status") == "copied")).alias("copied_growing"),
        F.count_if((F.col("phase") == "verify") & (F.col("status") == "copied")).alias("copied_verifying"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    seen = signs.groupBy("dataset").agg(F.count_if(F.col("sign") == "late").alias("late_events"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("copied_growing", "copied_verifying", "failed", "late_events")]
    return seen.join(verdicts, "dataset", "left").join(copies, "dataset", "left").select("dataset", F.coalesce("status", F.lit("open")).alias("status"), *counts)
