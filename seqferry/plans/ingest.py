"""Ingest jobs: gate, plan, copy, verify and mark runs, all runs at once.

No step loops over runs on the driver.  Gates are small per-run tables
joined together; the plan, the outcomes of every round and the attribute
snapshot are written as tables, so a restarted job picks up finished work
instead of copying again, and a run that fails does not stop the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import ARCHIVE_ROOT, archive_root, strip_dot_slash
from ..operators import attributes as attrs
from ..operators import filters, gates, layout
from ..operators.rules import RuleSet
from ..sinks import storage
from ..sinks.archive import ArchiveStore
from ..sources import inventory
from . import dry_run
from .transfer import final_outcomes, transfer_with_retries


@dataclass(frozen=True)
class GateOptions:
    """The gates of search mode; a gate set to None is off."""

    as_of: int
    name_regex: str | None = None
    flag_pattern: str | None = None
    flag_age_s: int = 0
    folder_age: tuple[int, int] | None = None
    complete_attr: str = "ingest_complete"
    complete_value: str | None = "yes"
    ts_prefix: str = "ts_"
    folder_age_prefix: str = ""


def gate_runs(runs: DataFrame, src_entries: DataFrame, object_avus: DataFrame, required: DataFrame | None,
              options: GateOptions, dest: str = ARCHIVE_ROOT) -> DataFrame:
    """Per discovered run: its archive root and the first gate it fails, or `ready`.

    Order: collision, name, flag, folder age, timestamps, completion.
    """
    dst = layout.map_destinations(runs, dest)
    out = dst.join(runs.select("dataset", "name"), "dataset")
    status = F.when(F.col("collision"), F.lit("collision"))
    if options.name_regex is not None:
        named = filters.filter_dataset_names(runs, options.name_regex).select("dataset", F.lit(True).alias("_named"))
        out = out.join(named, "dataset", "left")
        status = status.when(F.col("_named").isNull(), F.lit("name"))
    if options.flag_pattern is not None:
        flag = gates.gate_flag_file(runs, src_entries, options.flag_pattern, options.flag_age_s, options.as_of)
        out = out.join(flag.select("dataset", F.col("status").alias("_flag")), "dataset", "left")
        status = status.when(F.col("_flag") == "no_flag", F.lit("no_flag")).when(
            F.col("_flag") == "too_new", F.lit("flag_too_new")
        )
    if options.folder_age is not None:
        lo, hi = options.folder_age
        age = gates.gate_folder_age(runs, src_entries, lo, hi, options.as_of)
        out = out.join(age.select("dataset", F.col("status").alias("_age")), "dataset", "left")
        status = status.when(F.col("_age") != "pass", F.concat(F.lit(options.folder_age_prefix), F.col("_age")))
    if required is not None:
        ts = gates.gate_timestamps(dst, object_avus, required, options.as_of).groupBy("dataset").agg(
            *[F.bool_or(F.col("status") == s).alias(f"_ts_{s}") for s in ("missing", "invalid", "too_new")]
        )
        out = out.join(ts, "dataset", "left")
        for s in ("missing", "invalid", "too_new"):
            status = status.when(F.coalesce(F.col(f"_ts_{s}"), F.lit(False)), F.lit(options.ts_prefix + s))
    done = gates.completed_roots(object_avus, options.complete_attr, options.complete_value).withColumn("_done", F.lit(True))
    out = out.join(done, "dst_root", "left")
    status = status.when(F.col("_done").isNotNull(), F.lit("complete")).otherwise(F.lit("ready"))
    return out.select("dataset", "name", "dst_root", status.alias("status"))


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a table once; a restarted job reads the finished table instead of recomputing it."""
    if not storage.is_committed(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def mark_runs(spark: SparkSession, store: ArchiveStore, succeeded: DataFrame, templates: DataFrame, as_of: int, work_dir: str) -> None:
    """Sets the rendered attributes on the archive roots of successful runs, once per work folder."""
    marked = f"{work_dir}/marked"
    if not storage.is_committed(spark, marked):
        updates = attrs.render_attributes(succeeded.select("dataset", "dst_root"), templates, as_of).select(
            F.col("dst_root").alias("path"), "attr", "value"
        )
        store.write_attributes(attrs.upsert_attributes(store.attributes(), updates))
        spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(marked)


def ingest_search(spark: SparkSession, store: ArchiveStore, src_entries: DataFrame, runs: DataFrame,
                  required: DataFrame, templates: DataFrame, rules: RuleSet, excludes: Sequence[str],
                  options: GateOptions, work_dir: str, quiet_s: int = 0, max_rounds: int = 2, compare: str = "digest") -> DataFrame:
    """Discover-to-mark ingest of every run: one status row per run with planned, failed and copied bytes.

    `compare` is `digest`, `size_mtime` or `exists`, as in `dry_run.plan_transfer`.
    """
    avus = store.attributes()
    gated = materialise(spark, gate_runs(runs, src_entries, avus, required, options), f"{work_dir}/gates")
    ready = gated.filter(F.col("status") == "ready")
    to_plan = materialise(spark, dry_run.runs_to_plan(ready, store.objects()), f"{work_dir}/runs")
    plan = materialise(
        spark,
        dry_run.dry_run_plan(src_entries, to_plan, store.object_digests(), rules, excludes, options.as_of, quiet_s, compare),
        f"{work_dir}/plan",
    )
    outcomes = transfer_with_retries(spark, store, plan, src_entries, work_dir, max_rounds)
    last = final_outcomes(outcomes).join(plan.select("dataset", "rel_path", "size", "action"), ["dataset", "rel_path"])
    moving = F.col("action").isin("copy", "replace")
    per_run = last.groupBy("dataset").agg(
        F.count_if(moving).alias("planned"),
        F.count_if(moving & (F.col("status") == "failed")).alias("failed"),
        F.count_if(F.col("status").isin("failed", "deferred")).alias("_blocked"),
        F.coalesce(F.sum(F.when(F.col("status") == "copied", F.col("size"))), F.lit(0)).alias("bytes"),
    )
    verdicts = materialise(
        spark,
        ready.join(per_run, "dataset", "left").select(
            "dataset", "dst_root",
            F.when(F.coalesce("_blocked", F.lit(0)) == 0, "success").otherwise("failed").alias("status"),
            F.coalesce("planned", F.lit(0)).cast("bigint").alias("planned"),
            F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
            F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        ),
        f"{work_dir}/verdicts",
    )
    mark_runs(spark, store, verdicts.filter(F.col("status") == "success"), templates, options.as_of, work_dir)
    gated_rows = gated.filter(F.col("status") != "ready").select(
        "dataset", "status", *[F.lit(0).cast("bigint").alias(c) for c in ("planned", "failed", "bytes")]
    )
    return gated_rows.unionByName(verdicts.select("dataset", "status", "planned", "failed", "bytes"))


def ingest_single(spark: SparkSession, store: ArchiveStore, src_entries: DataFrame, dataset: str, dest: str,
                  rules: RuleSet, excludes: Sequence[str], as_of: int, work_dir: str,
                  complete_attr: str = "ingest_complete", complete_value: str = "yes",
                  max_rounds: int = 2) -> DataFrame:
    """Import one run with only the completion gate; one row per planned file with its final outcome.

    The run is marked complete only when no file failed.  A run already
    marked complete plans nothing, so nothing is copied.
    """
    root = layout.single_destination_root(dataset, dest)
    avus = store.attributes()
    run = src_entries.filter(F.col("dataset") == dataset.rstrip("/"))
    files = dry_run.select_files(inventory.source_file_digests(run), excludes, rules)
    done = gates.completed_roots(avus, complete_attr, complete_value)
    files = (
        files.withColumn("dst_root", F.lit(root))
        .join(done, "dst_root", "left_anti")
        .withColumn("dst_path", F.concat(F.col("dst_root"), F.lit("/"), strip_dot_slash(F.col("rel_path"))))
        .drop("dst_root")
    )
    plan = materialise(
        spark,
        dry_run.plan_transfer(files, store.object_digests(), as_of, 0),
        f"{work_dir}/plan",
    )
    outcomes = transfer_with_retries(spark, store, plan, run, work_dir, max_rounds)
    result = materialise(
        spark,
        plan.select("dataset", "rel_path", "action").join(final_outcomes(outcomes), ["dataset", "rel_path"]).select(
            "rel_path", "action", "status"
        ),
        f"{work_dir}/result",
    )
    marked = f"{work_dir}/marked"
    if not storage.is_committed(spark, marked):
        failed = result.filter(F.col("status") == "failed").limit(1).count()
        planned = result.limit(1).count()
        if planned and not failed:
            update = spark.createDataFrame([(root, complete_attr, complete_value)], "path string, attr string, value string")
            store.write_attributes(attrs.upsert_attributes(avus, update))
        spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(marked)
    return result


def mark_completed_runs(store: ArchiveStore, verdicts: DataFrame, templates: DataFrame, as_of: int,
                        dest: str = ARCHIVE_ROOT) -> DataFrame:
    """Render and upsert the templates for runs whose last transfer succeeded; returns the new table.

    Of runs that share an archive folder, the greatest path gives the values, as it owns the folder's files.
    """
    done = verdicts.filter(F.col("verdict") == "success")
    runs = done.groupBy(archive_root(F.col("dataset"), dest).alias("dst_root")).agg(F.max("dataset").alias("dataset"))
    updates = attrs.render_attributes(runs, templates, as_of).select(F.col("dst_root").alias("path"), "attr", "value")
    return store.write_attributes(attrs.upsert_attributes(store.attributes(), updates))
