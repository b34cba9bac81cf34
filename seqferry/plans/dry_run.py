"""Transfer plans computed from tables alone; planning never touches the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import ARCHIVE_ROOT, run_name
from ..operators.diff import diff_exists, diff_size_mtime, digest_action, resolve_digests
from ..operators.filters import excluded, settled
from ..operators.rules import RuleSet, file_verdict
from ..sources.catalog import archive_objects, destination_digests, read_catalog_digests
from ..sources.inventory import source_file_digests, source_files

PLAN_COLUMNS = ["dataset", "rel_path", "dst_path", "size", "action"]


def select_files(files: DataFrame, excludes: Sequence[str], rules: RuleSet) -> DataFrame:
    """Files kept by the exclude patterns and the rule set."""
    return files.filter(~excluded(F.col("rel_path"), excludes) & file_verdict(F.col("rel_path"), rules))


def plan_transfer(files: DataFrame, arch_objects: DataFrame, as_of: int, quiet_s: int, compare: str = "digest") -> DataFrame:
    """Action per selected file: defer unsettled files, else compare with the archive.

    `files` has dataset, rel_path, size, mtime, for a comparison by `digest` also `sha256` of the bytes, and
    optionally `dst_path`; without it files go to the search-mode archive path.  A comparison by `size_mtime` or
    `exists` needs no bytes of either side.
    """
    if compare == "digest":
        compared = resolve_digests(files, None, destination_digests(arch_objects)).withColumn("action", digest_action())
    elif compare == "size_mtime":
        compared = diff_size_mtime(files, read_catalog_digests(arch_objects))
    elif compare == "exists":
        compared = diff_exists(files, archive_objects(arch_objects))
    else:
        raise ValueError(f"unknown comparison {compare}")
    action = F.when(~settled(F.col("mtime"), quiet_s, as_of), "defer").otherwise(F.col("action"))
    return compared.select("dataset", "rel_path", "dst_path", "size", action.alias("action"))


def runs_to_plan(runs: DataFrame, arch_objects: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """`dataset` of each run and whether the archive holds anything below its folder; to be stored before planning.

    Nothing of a run that is new to the archive has to be compared, so none of its bytes are read to plan.
    """
    prefix = root.rstrip("/") + "/"
    below = F.substr(F.col("collection"), F.lit(len(prefix) + 1))
    known = arch_objects.filter(F.col("collection").startswith(prefix)).select(F.substring_index(below, "/", 1).alias("name")).distinct()
    named = runs.select("dataset", run_name(F.col("dataset")).alias("name"))
    return named.join(known.withColumn("archived", F.lit(True)), "name", "left").select("dataset", F.coalesce("archived", F.lit(False)).alias("archived"))


def dry_run_plan(src_entries: DataFrame, runs: DataFrame, arch_objects: DataFrame, rules: RuleSet,
                 excludes: Sequence[str], as_of: int, quiet_s: int, compare: str = "digest") -> DataFrame:
    """Plan for every file of the given runs: destination path and `copy`, `replace`, `skip` or `defer`.

    Runs, excludes, rules and the quiet period choose the listing rows first; only what is left is hashed, and with the
    column `archived` of `runs_to_plan` only in runs that the archive knows.  `runs` should be a stored table, so
    that Spark knows how small it is and sends it to the bytes.
    """
    chosen = src_entries.filter(~F.col("is_dir")).join(runs, "dataset")
    files = select_files(chosen, excludes, rules)
    if compare == "digest":
        known = F.col("archived") if "archived" in runs.columns else F.lit(True)
        files = source_file_digests(files, needed=known & settled(F.col("mtime"), quiet_s, as_of))
    else:
        files = source_files(files)
    return plan_transfer(files, arch_objects, as_of, quiet_s, compare)


def plan_volume_by_action(plan: DataFrame) -> DataFrame:
    """Files, bytes and runs per action of a plan."""
    return plan.groupBy("action").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
        F.countDistinct("dataset").alias("datasets"),
    )


def manifest_plan(entries: DataFrame, src_entries: DataFrame, arch_objects: DataFrame, rules: RuleSet,
                  excludes: Sequence[str]) -> DataFrame:
    """Plan driven by manifest entries: listed files that are absent at the source are `missing_source`.

    `entries` has dataset, rel_path and the entry's sha256 (null when the
    manifest gives none).  `wanted_sha256` is the digest that a copy must have.
    """
    kept = select_files(entries, excludes, rules)
    unlisted = kept.filter(F.col("sha256").isNull()).select("dataset", "rel_path")
    # Only files without a listed digest are hashed; most often these are the manifests themselves.
    hashed = source_file_digests(src_entries.join(unlisted, ["dataset", "rel_path"], "left_semi")).select(
        "dataset", "rel_path", F.col("sha256").alias("content_sha256")
    )
    files = source_files(src_entries).withColumn("present", F.lit(True))
    joined = kept.join(files, ["dataset", "rel_path"], "left").join(hashed, ["dataset", "rel_path"], "left").withColumn(
        "sha256", F.coalesce("sha256", "content_sha256")
    )
    resolved = resolve_digests(joined, None, destination_digests(arch_objects))
    action = F.when(~F.coalesce("present", F.lit(False)), "missing_source").otherwise(digest_action())
    return resolved.select("dataset", "rel_path", "dst_path", "size", action.alias("action"), F.col("src_sha256").alias("wanted_sha256"))
