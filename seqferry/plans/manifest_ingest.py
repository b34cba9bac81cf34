"""Ingest driven by checksum manifests: alone, or together with a scan of the source.

A manifest names the files of a run and their digests.  A run is imported only if it has exactly one
manifest and that is free of faults; all runs are judged and copied in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import gates
from ..operators.manifest_checks import add_manifest_entry
from ..operators.rules import RuleSet
from ..sinks.archive import ArchiveStore
from ..sources import inventory
from ..sources.manifests import MANIFEST_KEY, validate_manifests
from . import dry_run
from .ingest import mark_runs, materialise
from .transfer import final_outcomes, transfer_with_retries


def gate_manifests(dst_runs: DataFrame, manifest_files: DataFrame, entries: DataFrame, object_avus: DataFrame,
                   complete_attr: str, complete_value: str | None) -> DataFrame:
    """Per run: its archive root, its manifest, and `ready` or why it is not imported.

    Order: collision, no_manifest, ambiguous, unreadable, invalid, complete.  `entries` are the
    manifests' entries as `add_manifest_entry` gives them.
    """
    found = manifest_files.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("manifests"), F.max("manifest_path").alias("manifest_path"), F.bool_and(F.col("body").isNotNull()).alias("readable"))
    faulty = validate_manifests(manifest_files).select(*MANIFEST_KEY, F.lit(True).alias("faulty")).distinct()
    usable = entries.filter(F.col("status") == "ok").select(*MANIFEST_KEY, F.lit(True).alias("usable")).distinct()
    done = gates.completed_roots(object_avus, complete_attr, complete_value).withColumn("done", F.lit(True))
    joined = dst_runs.join(found, "dataset", "left").join(faulty, MANIFEST_KEY, "left").join(usable, MANIFEST_KEY, "left").join(done, "dst_root", "left")
    status = (
        F.when(F.col("collision"), "collision")
        .when(F.col("manifests").isNull(), "no_manifest")
        .when(F.col("manifests") > 1, "ambiguous")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("faulty").isNotNull() | F.col("usable").isNull(), "invalid")
        .when(F.col("done").isNotNull(), "complete")
        .otherwise("ready")
    )
    return joined.select("dataset", "dst_root", "manifest_path", status.alias("status"))


def _listed_files(spark: SparkSession, store: ArchiveStore, dst_runs: DataFrame, manifest_files: DataFrame, work_dir: str,
                  complete_attr: str, complete_value: str | None) -> tuple[DataFrame, DataFrame]:
    """The gated runs, and what the manifests of ready runs list; manifests are parsed once."""
    entries = materialise(spark, add_manifest_entry(manifest_files), f"{work_dir}/entries")
    gated = materialise(
        spark, gate_manifests(dst_runs, manifest_files, entries, store.attributes(), complete_attr, complete_value), f"{work_dir}/gates")
    ready = gated.filter(F.col("status") == "ready").select(*MANIFEST_KEY)
    return gated, entries.filter(F.col("status") == "ok").join(ready, MANIFEST_KEY, "left_semi").select("dataset", "rel_path", "sha256")


def _transfer(spark: SparkSession, store: ArchiveStore, gated: DataFrame, plan: DataFrame, src_entries: DataFrame, templates: DataFrame,
              as_of: int, work_dir: str, max_rounds: int) -> DataFrame:
    """Carries out a plan and marks the ready runs of which no file failed; the final outcome per file."""
    last = final_outcomes(transfer_with_retries(spark, store, plan, src_entries, work_dir, max_rounds))
    failed = last.filter(F.col("status") == "failed").select("dataset")
    mark_runs(spark, store, gated.filter(F.col("status") == "ready").join(failed, "dataset", "left_anti"), templates, as_of, work_dir)
    return last


def ingest_from_manifests(spark: SparkSession, store: ArchiveStore, src_entries: DataFrame, dst_runs: DataFrame, manifest_files: DataFrame,
                          templates: DataFrame, rules: RuleSet, excludes: Sequence[str], as_of: int, work_dir: str,
                          complete_attr: str = "ingest_complete", complete_value: str | None = "yes", max_rounds: int = 2) -> DataFrame:
    """Import exactly the files that each run's manifest lists; one row per run with its counts.

    The listed digest is trusted: an archive object that has it is left alone, and source bytes are copied only if
    they have it.  A listed file that the run lacks fails, as does one whose bytes differ from the manifest.
    """
    gated, listed = _listed_files(spark, store, dst_runs, manifest_files, work_dir, complete_attr, complete_value)
    plan = materialise(spark, dry_run.manifest_plan(listed, src_entries, store.object_digests(), rules, excludes), f"{work_dir}/plan")
    last = _transfer(spark, store, gated, plan, src_entries, templates, as_of, work_dir, max_rounds)
    counts = last.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("planned"), *[F.count_if(F.col("status") == s).alias(s) for s in ("unchanged", "copied", "failed")])
    status = F.when(F.col("status") != "ready", F.col("status")).when(F.coalesce("failed", F.lit(0)) > 0, "failed").otherwise("success")
    return gated.join(counts, "dataset", "left").select(
        "dataset", status.alias("status"), *[F.coalesce(c, F.lit(0)).alias(c) for c in ("planned", "unchanged", "copied", "failed")])


def ingest_scan_and_manifest(spark: SparkSession, store: ArchiveStore, src_entries: DataFrame, dst_runs: DataFrame, manifest_files: DataFrame,
                             templates: DataFrame, scan_rules: RuleSet, manifest_rules: RuleSet, excludes: Sequence[str], as_of: int, work_dir: str,
                             complete_attr: str = "ingest_complete", complete_value: str | None = "yes", max_rounds: int = 2) -> DataFrame:
    """Import what a scan finds together with what the manifest lists; one row per file with its origin and outcome.

    Each side has its own rules.  Files are compared by size and modification time, so nothing is read to plan and the
    manifest's digests play no part.
    """
    gated, listed = _listed_files(spark, store, dst_runs, manifest_files, work_dir, complete_attr, complete_value)
    ready = gated.filter(F.col("status") == "ready").select("dataset")
    files = inventory.source_files(src_entries.join(ready, "dataset", "left_semi"))
    scanned = dry_run.select_files(files, excludes, scan_rules).select("dataset", "rel_path", F.lit(False).alias("listed"))
    from_manifest = dry_run.select_files(listed, excludes, manifest_rules).select("dataset", "rel_path", F.lit(True).alias("listed"))
    either = scanned.unionByName(from_manifest).groupBy("dataset", "rel_path").agg(F.bool_or("listed").alias("listed"))
    found = either.join(files.withColumn("present", F.lit(True)), ["dataset", "rel_path"], "left")
    compared = dry_run.plan_transfer(found, store.objects(), as_of, 0, "size_mtime")
    planned = compared.join(found.select("dataset", "rel_path", "listed", "present"), ["dataset", "rel_path"]).select(
        "dataset", "rel_path", "dst_path", "size", F.when(F.col("present").isNull(), "missing_source").otherwise(F.col("action")).alias("action"),
        F.when(F.col("listed"), "manifest").otherwise("scan").alias("origin"))
    plan = materialise(spark, planned, f"{work_dir}/plan")
    last = _transfer(spark, store, gated, plan, src_entries, templates, as_of, work_dir, max_rounds)
    return plan.join(last.select("dataset", "rel_path", "status"), ["dataset", "rel_path"]).select("dataset", "rel_path", "origin", "action", "status")
