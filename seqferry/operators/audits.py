"""Audits after an ingest: whether archived runs are intact, deletable and rightly marked, and what is still to move."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.digests import sha256_hex
from ..functions.paths import ARCHIVE_ROOT, archive_path, archive_root, object_path
from ..sources.inventory import pick_latest
from ..sources.manifests import parse_sample_manifests
from .filters import excluded
from .gates import completed_roots
from .reports import dataset_verdict
from .rules import RuleSet, file_verdict

# What keeps a source run from being deleted.
BLOCKING = ("missing", "unreadable", "size_differs", "digest_differs")


def completed_runs(src_entries: DataFrame, object_avus: DataFrame, attr: str, value: str) -> DataFrame:
    """Listed runs whose archive root carries the completion mark: dataset and dst_root.

    To be stored before an audit, so that Spark knows how few they are and sends them to the bytes.
    """
    runs = src_entries.select("dataset").distinct().withColumn("dst_root", archive_root(F.col("dataset")))
    return runs.join(completed_roots(object_avus, attr, value), "dst_root", "left_semi").select("dataset", "dst_root")


def verify_runs(src_entries: DataFrame, arch_objects: DataFrame, runs: DataFrame, rules: RuleSet, excludes: Sequence[str]) -> DataFrame:
    """Every source file of the given runs against the bytes that the archive holds for it, with the file's listed size.

    Status: `excluded` or `missing` without an archive object, `unreadable` for source bytes that cannot be read,
    `size_differs`, `digest_differs` or `ok`.  Only bytes count; sizes, times and digests in either catalog
    may be wrong.  Both sides are hashed where they are read and only for these runs.
    """
    listed = src_entries.filter(~F.col("is_dir")).join(runs.select("dataset"), "dataset", "left_semi")
    hashed = listed.withColumn("sha256", sha256_hex(F.col("content"))).withColumn("length", F.octet_length("content"))
    files = pick_latest(hashed, ["size", "mtime", "readable", "sha256", "length"]).withColumn(
        "dst_path", archive_path(F.col("dataset"), F.col("rel_path"), ARCHIVE_ROOT))
    depth = ARCHIVE_ROOT.rstrip("/").count("/") + 2
    roots = runs.select(F.col("dst_root").alias("root")).distinct()
    objects = arch_objects.withColumn("root", F.substring_index("collection", "/", depth)).join(roots, "root", "left_semi")
    stored = objects.select(object_path(F.col("collection"), F.col("name")).alias("dst_path"), sha256_hex(F.col("content")).alias("stored_sha256"),
                            F.octet_length("content").alias("stored_length"))
    left_out = excluded(F.col("rel_path"), excludes) | ~file_verdict(F.col("rel_path"), rules)
    status = (
        F.when(F.col("stored_length").isNull(), F.when(left_out, "excluded").otherwise("missing"))
        .when(F.col("length").isNull(), "unreadable")
        .when(F.col("length") != F.col("stored_length"), "size_differs")
        .when(F.col("sha256") != F.col("stored_sha256"), "digest_differs")
        .otherwise("ok")
    )
    return files.join(stored, "dst_path", "left").select("dataset", "rel_path", "dst_path", "size", status.alias("status"))


def reclaimable_runs(src_entries: DataFrame, runs: DataFrame, verified: DataFrame) -> DataFrame:
    """Per run, whether its source folder can be deleted without losing data, and the space that frees.

    `verified` is the result of `verify_runs`.  An unreadable entry blocks too, since unlisted files may lie below it.
    """
    counts = verified.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"), F.count_if(F.col("status").isin(*BLOCKING)).alias("blocking"))
    readable = src_entries.groupBy("dataset").agg(F.bool_and("readable").alias("readable"))
    joined = runs.select("dataset").join(counts, "dataset", "left").join(readable, "dataset")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("files", "bytes", "blocking")]
    return joined.select("dataset", *numbers, ((F.coalesce("blocking", F.lit(0)) == 0) & F.col("readable")).alias("reclaimable"))


def transfer_forecast(ready: DataFrame, plan: DataFrame) -> DataFrame:
    """Files and bytes that the next ingest would copy or replace per ready run, and each run's share of all.

    Unreadable files count, although their copy will fail.
    """
    moving = plan.filter(F.col("action").isin("copy", "replace")).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    per_run = ready.select("dataset").join(moving, "dataset", "left").select("dataset", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("files", "bytes")])

    def share(column: str) -> Column:
        total = per_run.agg(F.sum(column)).scalar()
        return F.when(total > 0, F.col(column) / total).otherwise(0.0)

    return per_run.select("dataset", "files", "bytes", share("files").alias("file_share"), share("bytes").alias("byte_share"))


def audit_completion_marks(copy_results: DataFrame, object_avus: DataFrame, attr: str, value: str) -> DataFrame:
    """Completion marks against each run's last transfer.

    `unmarked` runs succeeded and would be imported again; `premature` ones failed and, being marked, are never visited again.
    """
    last = copy_results.groupBy("dataset").agg(F.max_by("run_id", F.struct("finished_at", "run_id")).alias("run_id"))
    verdicts = dataset_verdict(copy_results).select("run_id", "dataset", "verdict")
    marks = completed_roots(object_avus, attr, value).withColumn("mark", F.lit(True))
    judged = last.join(verdicts, ["dataset", "run_id"]).withColumn("dst_root", archive_root(F.col("dataset"))).join(marks, "dst_root", "left")
    marked = F.coalesce("mark", F.lit(False))
    finding = F.when((F.col("verdict") == "success") & ~marked, "unmarked").when((F.col("verdict") == "failed") & marked, "premature").otherwise("consistent")
    return judged.select("dataset", "run_id", "verdict", marked.alias("marked"), finding.alias("finding"))


def delivered_files(manifest_files: DataFrame) -> DataFrame:
    """Read files of every delivered sample with their listed digests and archive paths.

    To be stored before an audit, so that Spark can drop other objects before it reads and moves their bytes.
    """
    listed = parse_sample_manifests(manifest_files).filter(F.col("error").isNull()).select("dataset", "samplename", "rel_path", "sha256").distinct()
    return listed.withColumn("path", archive_path(F.col("dataset"), F.col("rel_path"), ARCHIVE_ROOT))


def sample_archive_status(delivered: DataFrame, arch_objects: DataFrame) -> DataFrame:
    """Per run and sample, how many of its read files the archive holds intact, damaged or not at all.

    `delivered` is the result of `delivered_files`.  A file with several listed digests is intact if its stored bytes have one of them.
    Only bytes count, not the catalog's own digests; those of other objects are not hashed.
    """
    objects = arch_objects.select(object_path(F.col("collection"), F.col("name")).alias("path"), "content")
    wanted = delivered.select("path").filter(F.col("path").isNotNull())
    stored = objects.join(wanted, "path", "left_semi").select("path", sha256_hex(F.col("content")).alias("stored_sha256"))
    files = delivered.join(stored, "path", "left").groupBy("dataset", "samplename", "rel_path").agg(
        F.max("stored_sha256").isNotNull().alias("found"), F.coalesce(F.bool_or(F.col("stored_sha256") == F.col("sha256")), F.lit(False)).alias("same"))
    return files.groupBy("dataset", "samplename").agg(
        F.count(F.lit(1)).alias("files"), F.count_if("same").alias("intact"), F.count_if(F.col("found") & ~F.col("same")).alias("damaged"),
        F.count_if(~F.col("found")).alias("missing"), F.bool_and("same").alias("complete"))
