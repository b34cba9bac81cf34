"""Copy rounds over a transfer plan: copy, verify, record outcomes, retry failures.

The plan (dataset, rel_path, dst_path, size, action) is a table.  Each round
writes its outcomes as a table before the next starts, so a restarted job
reuses finished rounds instead of copying again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import replan_failures
from ..sinks import storage
from ..sinks.archive import ArchiveStore
from ..sources.inventory import source_bytes, source_files

FILE = ["dataset", "rel_path"]
# Actions that move bytes.  Any other action than these, `skip` and `defer` is an error of the plan row, such as `missing_source`.
MOVING = ("copy", "replace")
VERIFICATION_FAILED = "verification failed"


def copy_round(spark: SparkSession, store: ArchiveStore, plan: DataFrame, src_entries: DataFrame, round_no: int,
               work_dir: str, run_id: int, earlier: DataFrame | None = None) -> DataFrame:
    """One round: copy every `copy`/`replace` row, verify what landed, and return one outcome per row.

    `src_entries` is the source listing with file bytes.  Which listing row stands for a file is decided from
    metadata; bytes are then read once, for the files that move, and hashed on the way.  Every file is
    staged and verified under its own key, so files that share an archive path are all copied, and the path
    holds the one of the greatest dataset that did not fail; `earlier` holds the outcomes of earlier rounds, whose
    greater datasets keep their paths.  If `plan` has `wanted_sha256`, only bytes with that digest are copied.
    A file with bytes but no known mtime is copied with no modify time.  A round whose outcomes are already
    written is not run again.
    """
    final = f"{work_dir}/outcomes/round={round_no}"
    if storage.is_committed(spark, final):
        return spark.read.parquet(final)
    staging, pending = f"{work_dir}/staging/round={round_no}", f"{work_dir}/outcomes_pending/round={round_no}"
    wanted_dir = f"{work_dir}/wanted/round={round_no}"

    moving = F.col("action").isin(*MOVING)
    digest = F.col("wanted_sha256") if "wanted_sha256" in plan.columns else F.lit(None).cast("string")
    listed = source_files(src_entries).select(*FILE, F.col("size").alias("listed_size"), "mtime")
    plan.filter(moving).withColumn("wanted_sha256", digest).join(listed, FILE, "left").write.mode("overwrite").parquet(wanted_dir)
    wanted = spark.read.parquet(wanted_dir).filter(moving)
    keys = wanted.select(*FILE, "dst_path", F.col("listed_size").alias("size"), "mtime", "wanted_sha256")
    agrees = F.coalesce(F.col("wanted_sha256") == F.col("sha256"), F.col("wanted_sha256").isNull())
    landed = store.verify(store.stage(source_bytes(src_entries, keys).filter(agrees), staging))

    checked = wanted.join(landed, FILE, "left")
    good = (F.col("stored_sha256") == F.col("source_sha256")) & F.col("stored_mtime").eqNullSafe(F.col("mtime"))
    error = (
        F.when(F.col("stored_size").isNull() & F.col("wanted_sha256").isNotNull(), "source unreadable or not as listed")
        .when(F.col("stored_size").isNull(), "source unreadable")
        .when(~F.coalesce(good, F.lit(False)), VERIFICATION_FAILED)
    )
    moved = checked.select(
        *FILE, "dst_path",
        F.when(error.isNull(), "copied").otherwise("failed").alias("status"),
        F.when(error.isNull(), F.col("size")).cast("bigint").alias("bytes"),
        error.alias("error"),
    )
    kept = plan.filter(~moving).select(
        *FILE, "dst_path",
        F.when(F.col("action") == "skip", "unchanged").when(F.col("action") == "defer", "deferred").otherwise("failed").alias("status"),
        F.when(F.col("action") == "skip", F.col("size")).when(F.col("action") == "defer", F.lit(0)).cast("bigint").alias("bytes"),
        F.when(~F.col("action").isin("skip", "defer"), F.col("action")).alias("error"),
    )
    moved.unionByName(kept).select(
        F.lit(run_id).cast("bigint").alias("run_id"), *FILE, "dst_path",
        F.lit(round_no).cast("int").alias("round"), "status", "bytes",
        F.current_timestamp().alias("finished_at"), "error",
    ).write.mode("overwrite").parquet(pending)
    outcomes = spark.read.parquet(pending)
    refused = outcomes.filter(F.col("error") == VERIFICATION_FAILED).select(*FILE)
    if earlier is not None:
        holders = earlier.filter(F.col("status") == "copied").groupBy("dst_path").agg(F.max("dataset").alias("holder"))
        outdone = outcomes.filter(F.col("status") == "copied").join(holders, "dst_path").filter(F.col("holder") > F.col("dataset"))
        refused = refused.unionByName(outdone.select(*FILE))
    store.publish(staging, refused)
    storage.rename(spark, pending, final)
    return spark.read.parquet(final)


def transfer_with_retries(spark: SparkSession, store: ArchiveStore, plan: DataFrame, src_entries: DataFrame,
                          work_dir: str, max_rounds: int = 2, run_id: int | None = None) -> DataFrame:
    """Runs copy rounds until no file fails or `max_rounds` is reached; returns all outcomes.

    Files failed in the last round are written to `<work_dir>/dead_letter`, archive paths that several
    runs claim to `<work_dir>/shared_paths`.
    """
    run_id = run_id if run_id is not None else time.time_ns() // 1000
    rounds: list[DataFrame] = []
    todo = plan
    claims = plan.groupBy("dst_path").agg(F.collect_set("dataset").alias("datasets")).filter(F.size("datasets") > 1)
    claims.write.mode("overwrite").parquet(f"{work_dir}/shared_paths")
    for round_no in range(1, max_rounds + 1):
        outcomes = copy_round(spark, store, todo, src_entries, round_no, work_dir, run_id, _union(rounds) if rounds else None)
        rounds.append(outcomes)
        if outcomes.filter(F.col("status") == "failed").limit(1).count() == 0:
            break
        if round_no == max_rounds:
            break
        retry = replan_failures(_union(rounds), max_rounds).filter(F.col("next") == "retry").select("dataset", "rel_path")
        todo = plan.join(retry, ["dataset", "rel_path"], "left_semi")
    everything = _union(rounds)
    dead = replan_failures(everything, max_rounds).filter(F.col("next") == "dead_letter")
    dead.write.mode("overwrite").parquet(f"{work_dir}/dead_letter")
    return everything


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def final_outcomes(outcomes: DataFrame) -> DataFrame:
    """Per planned file: rounds attempted and the last outcome."""
    return outcomes.groupBy("dataset", "rel_path").agg(
        F.max("round").cast("int").alias("rounds"),
        F.max_by(F.struct("status", "bytes", "error"), "round").alias("_last"),
    ).select("dataset", "rel_path", "rounds", "_last.status", "_last.bytes", "_last.error")
