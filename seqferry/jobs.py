"""Standard jobs of a sequencer-archive site, each a function of (spark, folder).

`folder` holds the site's tables as Parquet (see `sources.tables`).  The
parameters below are the site's standing configuration; the operators they
call take every parameter explicitly, so other sites call those directly.
Jobs that write (plans, copies, manifests, exports, attribute snapshots)
write below a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session
from .functions.paths import ARCHIVE_ROOT, archive_root
from .operators import attributes as attrs
from .operators import audits, feed_checks, filters, gates, layout, lookup, manifest_checks, reports, rules, worklist
from .operators import diff as diffs
from .plans import dry_run
from .sources import catalog, digest_store, inventory, manifests
from .sources.tables import read_table

# Planning clock, epoch seconds (2024-04-01 00:00:00 UTC).
AS_OF = 1711929600
# Source roots searched for runs, and how many folder levels lie between a root and a run.
SOURCE_ROOTS = ("/mnt/seq", "/data/ext")
SKIP_LEVELS = 1
# Quiet period after a file's last change before it may be copied.
QUIET_S = 3600
# Paths never copied: temporary files and partial copies (start of the relative path, any case).
PLAN_EXCLUDES = ("tmp/", r".*\._COPYING_")
MANIFEST_EXCLUDES = ("tmp", r".*\._COPYING_")
SCAN_EXCLUDES = ("tmp", r".*\._COPYING_", r"\.nfs")
# Run names accepted by the name filter of the standard run types.
RUN_NAME_REGEX = r"\d{6}_nv0[12]_\d+_[ab].*"
INGEST_NAME_REGEX = r"\d{6}_.*"
# Flag files written by the instruments when a run is complete.
FLAG_PATTERN = "*Complete.txt"
COPY_FLAG = "CopyComplete.txt"
FLAG_AGE_S = 86400
COPY_FLAG_AGE_S = 3600
# Folder age bounds.
MIN_AGE_S, MAX_AGE_S = 3600, 2592000
READY_MAX_AGE_S = 7776000
# Completion marker on the archive root.
COMPLETE_ATTR, COMPLETE_VALUE = "ingest_complete", "yes"
PROFILE = "standard"
MANIFEST_PATTERN = "sha256sums*.txt"
LOG_PATTERN = "Logs/*.log"
MAX_ROUNDS = 2
HOT_RUN = "/mnt/seq/nv01/240212_NV01_0421_BHQX7TDRX5"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, folder, name)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.discover_datasets(_t(spark, folder, "src_entries"), SOURCE_ROOTS, SKIP_LEVELS)


def _dst_runs(spark: SparkSession, folder: str) -> DataFrame:
    return layout.map_destinations(_runs(spark, folder), ARCHIVE_ROOT)


def _rules(spark: SparkSession, folder: str, rule_set: str) -> rules.RuleSet:
    return rules.load_rules(_t(spark, folder, "path_rules"), rule_set)


# --- sources -----------------------------------------------------------------

def scan_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Clean inventory of the source listing: one row per entry, with whether its run listed cleanly."""
    return inventory.scan_tree(_t(spark, folder, "src_entries"))


def discover_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Run folders at the configured depth below a source root whose root folder is readable."""
    return _runs(spark, folder)


def glob_files(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of every run whose relative path fits the log-file wildcard."""
    return inventory.glob_files(_t(spark, folder, "src_entries"), LOG_PATTERN)


def hash_content(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 and byte length of each readable source file."""
    return inventory.hash_content(_t(spark, folder, "src_entries"))


def read_catalog_digests(spark: SparkSession, folder: str) -> DataFrame:
    """The archive catalog with stored digests decoded to lower-case hex."""
    return catalog.read_catalog_digests(_t(spark, folder, "arch_objects"))


def compute_missing_catalog_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Archive objects lacking a usable stored digest, hashed from their stored bytes."""
    return catalog.compute_missing_catalog_digests(_t(spark, folder, "arch_objects"))


def stale_catalog_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Archive objects whose stored digest disagrees with their stored bytes."""
    return catalog.stale_catalog_digests(_t(spark, folder, "arch_objects"))


def parse_text_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text manifest as path and digest, or the reason it is unusable."""
    return manifests.parse_text_manifests(_t(spark, folder, "manifest_files"))


def parse_json_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Every data object of every generic JSON manifest with its hex digest."""
    return manifests.parse_json_manifests(_t(spark, folder, "manifest_files"))


def parse_sample_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Every read file of every sample delivery manifest with its path inside the run."""
    return manifests.parse_sample_manifests(_t(spark, folder, "manifest_files"))


def validate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Schema violations of JSON and sample manifests, one row per distinct violation."""
    return manifests.validate_manifests(_t(spark, folder, "manifest_files"))


# --- manifests -----------------------------------------------------------------

def resolve_manifest_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Clean entries of accepted manifests; repeated text lines resolve to the last one."""
    return manifest_checks.resolve_manifest_duplicates(_t(spark, folder, "manifest_files"))


def add_manifest_entry(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries plus the manifest file itself when it lies inside its run."""
    return manifest_checks.add_manifest_entry(_t(spark, folder, "manifest_files"))


def locate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the one readable manifest matching the pattern, or why there is none."""
    return manifest_checks.locate_manifests(_t(spark, folder, "src_entries"), MANIFEST_PATTERN)


def find_missing_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries naming a file its run does not have."""
    entries = manifest_checks.resolve_manifest_duplicates(_t(spark, folder, "manifest_files"))
    return manifest_checks.find_missing_sources(entries, _t(spark, folder, "src_entries"))


def manifest_digest_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries whose digest disagrees with the bytes on the source."""
    entries = manifest_checks.resolve_manifest_duplicates(_t(spark, folder, "manifest_files"))
    return manifest_checks.manifest_digest_mismatches(entries, _t(spark, folder, "src_entries"))


def manifest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, whether its manifest is usable, with entry and missing-source counts."""
    return manifest_checks.manifest_status(
        _t(spark, folder, "src_entries"), _t(spark, folder, "manifest_files"), MANIFEST_PATTERN
    )


# --- filters and rules ---------------------------------------------------------------

def filter_dataset_names(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered runs whose base name matches the run-name pattern, ignoring case."""
    return filters.filter_dataset_names(_runs(spark, folder), RUN_NAME_REGEX).select("dataset", "name")


def exclude_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Source files left after dropping temporary and partial-copy paths."""
    return filters.exclude_paths(inventory.file_keys(_t(spark, folder, "src_entries")), SCAN_EXCLUDES)


def apply_dir_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the directory rules of a rule set keep each source directory."""
    src = _t(spark, folder, "src_entries")
    dirs = src.filter(F.col("is_dir") & (F.col("rel_path") != ".")).select("dataset", "rel_path").distinct()
    return rules.apply_dir_rules(dirs, _rules(spark, folder, "interop_only"))


def apply_file_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the scan rule set keeps each source file."""
    files = inventory.file_keys(_t(spark, folder, "src_entries"))
    return rules.apply_file_rules(files, _rules(spark, folder, "scan_default"))


def find_rule_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Source files matched by more than one file-name rule."""
    files = inventory.file_keys(_t(spark, folder, "src_entries"))
    return rules.find_rule_conflicts(files, _rules(spark, folder, "manifest_default"))


def filter_settled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each source file has been quiet long enough to copy."""
    files = inventory.source_files(_t(spark, folder, "src_entries"))
    return filters.filter_settled_files(files, QUIET_S, AS_OF).select("dataset", "rel_path", "eligible")


# --- gates --------------------------------------------------------------------------

def folder_mtime(spark: SparkSession, folder: str) -> DataFrame:
    """Newest file modification time below every source directory."""
    return gates.folder_mtime(_t(spark, folder, "src_entries"))


def gate_folder_age(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose newest file is neither too recent nor too old."""
    return gates.gate_folder_age(_runs(spark, folder), _t(spark, folder, "src_entries"), MIN_AGE_S, MAX_AGE_S, AS_OF)


def gate_flag_file(spark: SparkSession, folder: str) -> DataFrame:
    """Runs carrying a completion flag file whose newest copy is old enough."""
    return gates.gate_flag_file(_runs(spark, folder), _t(spark, folder, "src_entries"), FLAG_PATTERN, FLAG_AGE_S, AS_OF)


def gate_not_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose archive root is not yet marked complete."""
    return gates.gate_not_complete(
        _dst_runs(spark, folder), _t(spark, folder, "object_avus"), COMPLETE_ATTR, COMPLETE_VALUE
    ).select("dataset", "dst_root")


def _required(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "age_gates").filter(F.col("profile") == PROFILE)


def gate_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and required timestamp attribute: present, numeric and old enough, or why not."""
    return gates.gate_timestamps(
        _dst_runs(spark, folder), _t(spark, folder, "object_avus"), _required(spark, folder), AS_OF
    )


def map_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Archive root of every discovered run, with base-name collisions flagged."""
    return _dst_runs(spark, folder)


def map_destination_single(spark: SparkSession, folder: str) -> DataFrame:
    """Destination paths of the hot run's files when it is imported on its own."""
    files = inventory.file_keys(_t(spark, folder, "src_entries"))
    return layout.map_destination_single(files, HOT_RUN, "/arch/incoming")


def strip_parent_dirs(spark: SparkSession, folder: str) -> DataFrame:
    """Export path of every archive object with its leading folders removed."""
    return layout.strip_parent_dirs(catalog.archive_objects(_t(spark, folder, "arch_objects")), 4, "/export")


# --- comparisons ------------------------------------------------------------------------

def _files_and_catalog(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return _t(spark, folder, "src_entries"), _t(spark, folder, "arch_objects")


def diff_size_mtime(spark: SparkSession, folder: str) -> DataFrame:
    """Copy, replace or skip per source file, judged by size and modification time."""
    src, arch = _files_and_catalog(spark, folder)
    out = diffs.diff_size_mtime(inventory.source_files(src), catalog.read_catalog_digests(arch))
    return out.select("dataset", "rel_path", "action")


def diff_checksum(spark: SparkSession, folder: str) -> DataFrame:
    """Copy, replace or skip per source file, judged by SHA-256 of the bytes alone."""
    src, arch = _files_and_catalog(spark, folder)
    files = inventory.source_file_digests(src).withColumnRenamed("sha256", "src_sha256")
    stored = catalog.content_digests(arch).withColumnRenamed("content_sha256", "dst_sha256")
    return diffs.diff_checksum(files, stored).select("dataset", "rel_path", "action")


def diff_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Copy or skip per source file, judged only by presence in the archive."""
    src, arch = _files_and_catalog(spark, folder)
    out = diffs.diff_exists(inventory.file_keys(src), catalog.archive_objects(arch).select("path"))
    return out.select("dataset", "rel_path", "action")


def archive_only_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Archive objects of the search-mode tree that no source file accounts for."""
    src, arch = _files_and_catalog(spark, folder)
    runs = src.select("dataset").distinct()
    return diffs.archive_only_objects(inventory.file_keys(src), runs, catalog.archive_objects(arch), ARCHIVE_ROOT)


def _single_manifest_entries(manifest_files: DataFrame) -> DataFrame:
    """Entries of runs that have exactly one manifest row, as trusted digests."""
    single = manifest_files.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).filter("n = 1").select("dataset")
    entries = manifest_checks.resolve_manifest_duplicates(manifest_files)
    return entries.join(single, "dataset", "left_semi")


def resolve_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Source and destination digest per source file, preferring trusted stored values."""
    src, arch = _files_and_catalog(spark, folder)
    entries = _single_manifest_entries(_t(spark, folder, "manifest_files")).select("dataset", "rel_path", F.col("sha256").alias("manifest_sha256"))
    listed = _written(spark, entries, "resolve_digests", "listed")
    files = inventory.source_files(src)
    trusted = listed.filter(F.col("manifest_sha256").isNotNull())
    unlisted = files.join(trusted, ["dataset", "rel_path"], "left_anti")
    # A site keeps one digest folder for all its jobs; this one starts its own.
    hashed = digest_store.with_digests(src, unlisted, f"{session.new_work_dir(spark, 'resolve_digests')}/digests")
    found = files.join(hashed.select("dataset", "rel_path", "sha256"), ["dataset", "rel_path"], "left")
    out = diffs.resolve_digests(found, listed, catalog.destination_digests(arch))
    return out.select("dataset", "rel_path", "src_sha256", "src_origin", "dst_sha256", "dst_origin")


def merge_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned and manifest-listed files as one keyed work list; the manifest row wins."""
    src = _t(spark, folder, "src_entries")
    scanned = dry_run.select_files(inventory.file_keys(src), SCAN_EXCLUDES, _rules(spark, folder, "scan_default"))
    listed = dry_run.select_files(
        _single_manifest_entries(_t(spark, folder, "manifest_files")), SCAN_EXCLUDES,
        _rules(spark, folder, "manifest_default"),
    )
    return worklist.merge_worklists(scanned, listed)


# --- lookups and attributes ---------------------------------------------------------------

def lookup_object_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Archive paths of objects carrying a requested object id."""
    return lookup.lookup_object_ids(_t(spark, folder, "export_requests"), _t(spark, folder, "object_avus"))


def find_missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Requested object ids that no archive object carries."""
    return lookup.find_missing_ids(_t(spark, folder, "export_requests"), _t(spark, folder, "object_avus"))


def merge_export_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive path to export: found by id or requested by path."""
    requests = _t(spark, folder, "export_requests")
    found = lookup.lookup_object_ids(requests, _t(spark, folder, "object_avus"))
    return lookup.merge_export_requests(found, requests)


def find_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Archive collections outside the trash matching a name and attribute predicates."""
    return lookup.find_collections(
        _t(spark, folder, "object_avus"), "%_NV0%", [("ingest_complete", "=", "yes"), ("processed_at", ">", "1706000000")]
    )


def render_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes each run would receive on success, with templates filled in."""
    templates = attrs.templates_for(_t(spark, folder, "attr_templates"), PROFILE)
    return attrs.render_attributes(_dst_runs(spark, folder), templates, AS_OF).select("dataset", "attr", "value")


def _successful_updates(spark: SparkSession, folder: str) -> DataFrame:
    verdicts = reports.dataset_verdict(_t(spark, folder, "copy_results"))
    done = verdicts.filter(F.col("verdict") == "success").select("dataset").distinct()
    runs = done.select("dataset", archive_root(F.col("dataset")).alias("dst_root"))
    templates = attrs.templates_for(_t(spark, folder, "attr_templates"), PROFILE)
    return attrs.render_attributes(runs, templates, AS_OF).select(F.col("dst_root").alias("path"), "attr", "value")


def upsert_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute table after setting rendered attributes on successfully transferred runs."""
    return attrs.upsert_attributes(_t(spark, folder, "object_avus"), _successful_updates(spark, folder))


def edit_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute table after removing one name everywhere and adding a value on complete runs."""
    avus = _t(spark, folder, "object_avus")
    targets = avus.filter(F.col("attr") == COMPLETE_ATTR).select("path").distinct()
    add = targets.select(
        "path", F.lit(True).alias("is_dir"), F.lit("processed_at").alias("attr"),
        F.lit(str(AS_OF)).alias("value"), F.lit("s").alias("units"),
    )
    return attrs.edit_attributes(avus, ["lane"], add)


def default_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Default completion attribute rows for collections that lack it."""
    return attrs.default_attributes(_t(spark, folder, "object_avus"), COMPLETE_ATTR, "no", "")


# --- transfer reports ------------------------------------------------------------------------

def dataset_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """Per transfer run and dataset: success when every file's last outcome is good."""
    return reports.dataset_verdict(_t(spark, folder, "copy_results"))


def transfer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Progress and throughput figures of each transfer run."""
    return reports.transfer_stats(_t(spark, folder, "copy_results"))


def replan_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose last attempt failed: retried next round, or dead-lettered after the last."""
    out = reports.replan_failures(_t(spark, folder, "copy_results"), MAX_ROUNDS)
    work = session.new_work_dir(spark, "replan_failures")
    out.filter(F.col("next") == "dead_letter").write.parquet(f"{work}/dead_letter")
    return out


# --- audits --------------------------------------------------------------------------------

def _completed_runs(spark: SparkSession, folder: str) -> DataFrame:
    runs = audits.completed_runs(_t(spark, folder, "src_entries"), _t(spark, folder, "object_avus"), COMPLETE_ATTR, COMPLETE_VALUE)
    return _written(spark, runs, "audit", "runs")


def _verified(spark: SparkSession, folder: str, runs: DataFrame) -> DataFrame:
    src, arch = _files_and_catalog(spark, folder)
    return audits.verify_runs(src, arch, runs, _rules(spark, folder, "scan_default"), PLAN_EXCLUDES)


def verify_completed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every source file of the runs marked complete, checked against the bytes in the archive."""
    return _verified(spark, folder, _completed_runs(spark, folder)).select("dataset", "rel_path", "dst_path", "status")


def reclaimable_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Completed runs that can be deleted from source storage without losing data."""
    runs = _completed_runs(spark, folder)
    return audits.reclaimable_runs(_t(spark, folder, "src_entries"), runs, _verified(spark, folder, runs))


def run_transfer_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes that the next ingest would move for each run that is ready."""
    from .plans import ingest

    src, arch = _files_and_catalog(spark, folder)
    gated = ingest.gate_runs(_runs(spark, folder), src, _t(spark, folder, "object_avus"), _required(spark, folder), _gate_options(folder_age=False))
    ready = _written(spark, dry_run.runs_to_plan(gated.filter(F.col("status") == "ready"), arch), "forecast", "runs")
    plan = dry_run.dry_run_plan(src, ready, arch, _rules(spark, folder, "scan_default"), PLAN_EXCLUDES, AS_OF, 0)
    return audits.transfer_forecast(ready, _written(spark, plan, "forecast"))


def audit_completion_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose completion mark contradicts the outcome of their last transfer."""
    return audits.audit_completion_marks(_t(spark, folder, "copy_results"), _t(spark, folder, "object_avus"), COMPLETE_ATTR, COMPLETE_VALUE)


def sample_archive_status(spark: SparkSession, folder: str) -> DataFrame:
    """For each delivered sample, how many of its read files are archived intact, damaged or not at all."""
    delivered = _written(spark, audits.delivered_files(_t(spark, folder, "manifest_files")), "samples", "files")
    return audits.sample_archive_status(delivered, _t(spark, folder, "arch_objects"))


def missed_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Files that continuous ingest would never copy, copy in an old version or look for in vain."""
    return feed_checks.missed_by_feed(_t(spark, folder, "src_entries"), _t(spark, folder, "fs_events"))


def archive_latency(spark: SparkSession, folder: str) -> DataFrame:
    """How long the files of each run wait between being written and being archived."""
    return feed_checks.archive_latency(_t(spark, folder, "fs_events"), _t(spark, folder, "copy_results"))


# --- plans ---------------------------------------------------------------------------------

def _plan(spark: SparkSession, folder: str, quiet_s: int) -> DataFrame:
    src = _t(spark, folder, "src_entries")
    arch = _t(spark, folder, "arch_objects")
    runs = _written(spark, dry_run.runs_to_plan(inventory.readable_runs(src), arch), "plan", "runs")
    return dry_run.dry_run_plan(
        src, runs, arch,
        _rules(spark, folder, "scan_default"), PLAN_EXCLUDES, AS_OF, quiet_s,
    )


def _written(spark: SparkSession, df: DataFrame, job: str, name: str = "plan") -> DataFrame:
    path = f"{session.new_work_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def dry_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer plan of every run without touching the archive: one action per candidate file."""
    return _written(spark, _plan(spark, folder, QUIET_S), "dry_run_plan")


def plan_volume_by_action(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and runs per action of the dry-run plan."""
    return dry_run.plan_volume_by_action(_plan(spark, folder, QUIET_S))


def plan_directories(spark: SparkSession, folder: str) -> DataFrame:
    """Archive folders to create before copying the planned files."""
    plan = _plan(spark, folder, QUIET_S).filter(F.col("action").isin("copy", "replace"))
    planned = plan.select(archive_root(F.col("dataset")).alias("dst_root"), "rel_path")
    collections = catalog.archive_objects(_t(spark, folder, "arch_objects")).select("collection").distinct()
    return layout.plan_directories(planned, collections)


def manifest_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer plan driven by usable manifests, including entries whose source is missing."""
    src, mf = _t(spark, folder, "src_entries"), _t(spark, folder, "manifest_files")
    usable = manifest_checks.manifest_status(src, mf, MANIFEST_PATTERN).filter(F.col("status") == "ok")
    located = manifest_checks.locate_manifests(src, MANIFEST_PATTERN).join(usable.select("dataset"), "dataset", "left_semi")
    entries = manifest_checks.add_manifest_entry(mf).filter(F.col("status") == "ok").join(
        located.select("dataset", "manifest_path"), ["dataset", "manifest_path"], "left_semi"
    )
    listed = _written(spark, entries.select("dataset", "rel_path", "sha256"), "manifest_plan", "entries")
    return dry_run.manifest_plan(
        listed, src, _t(spark, folder, "arch_objects"),
        _rules(spark, folder, "manifest_default"), MANIFEST_EXCLUDES,
    ).select("dataset", "rel_path", "dst_path", "action")


# --- jobs that write --------------------------------------------------------------------------

def _store(spark: SparkSession, folder: str, work: str):
    from .sinks.archive import ArchiveStore

    return ArchiveStore(spark, f"{work}/archive", _t(spark, folder, "arch_objects"), _t(spark, folder, "object_avus"))


def copy_verified(spark: SparkSession, folder: str) -> DataFrame:
    """One verified copy round of the dry-run plan into a fresh archive store."""
    from .plans.transfer import copy_round

    work = session.new_work_dir(spark, "copy_verified")
    plan = _written(spark, _plan(spark, folder, QUIET_S), "copy_verified")
    out = copy_round(spark, _store(spark, folder, work), plan, _t(spark, folder, "src_entries"), 1, work, run_id=1)
    return out.select("dataset", "rel_path", "round", "status", "bytes", "error")


def transfer_with_retries(spark: SparkSession, folder: str) -> DataFrame:
    """Copy rounds with retries until nothing fails or the round limit is reached."""
    from .plans import transfer

    work = session.new_work_dir(spark, "transfer_with_retries")
    plan = _written(spark, _plan(spark, folder, 0), "transfer_with_retries")
    outcomes = transfer.transfer_with_retries(
        spark, _store(spark, folder, work), plan, _t(spark, folder, "src_entries"), work, MAX_ROUNDS
    )
    return transfer.final_outcomes(outcomes).select("dataset", "rel_path", "rounds", "status")


def _gate_options(folder_age: bool) -> "ingest.GateOptions":
    from .plans import ingest

    return ingest.GateOptions(
        as_of=AS_OF, name_regex=INGEST_NAME_REGEX, flag_pattern=COPY_FLAG, flag_age_s=COPY_FLAG_AGE_S,
        folder_age=(MIN_AGE_S, READY_MAX_AGE_S) if folder_age else None,
        complete_attr=COMPLETE_ATTR, complete_value=COMPLETE_VALUE,
    )


def ready_for_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Per discovered run, the first gate it fails, or ready."""
    from .plans import ingest

    options = _gate_options(folder_age=True)
    gated = ingest.gate_runs(
        _runs(spark, folder), _t(spark, folder, "src_entries"), _t(spark, folder, "object_avus"),
        _required(spark, folder), options,
    )
    return gated.select("dataset", "status")


def ingest_search_run(spark: SparkSession, folder: str) -> DataFrame:
    """Discover, gate, plan, copy, verify and mark every run; one status row per run."""
    from .plans import ingest

    work = session.new_work_dir(spark, "ingest_search_run")
    return ingest.ingest_search(
        spark, _store(spark, folder, work), _t(spark, folder, "src_entries"), _runs(spark, folder),
        _required(spark, folder), attrs.templates_for(_t(spark, folder, "attr_templates"), PROFILE),
        _rules(spark, folder, "scan_default"), PLAN_EXCLUDES, _gate_options(folder_age=False), work,
        quiet_s=0, max_rounds=MAX_ROUNDS,
    )


def ingest_from_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Import the files that each run's checksum manifest lists, verified against its digests; one row per run."""
    from .plans import manifest_ingest

    work = session.new_work_dir(spark, "ingest_from_manifests")
    return manifest_ingest.ingest_from_manifests(
        spark, _store(spark, folder, work), _t(spark, folder, "src_entries"), _dst_runs(spark, folder), _t(spark, folder, "manifest_files"),
        attrs.templates_for(_t(spark, folder, "attr_templates"), PROFILE), _rules(spark, folder, "manifest_default"), PLAN_EXCLUDES, AS_OF, work,
        COMPLETE_ATTR, COMPLETE_VALUE, MAX_ROUNDS,
    )


def ingest_scan_and_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Import runs from a scan and their manifest together, compared by size and time; one row per file."""
    from .plans import manifest_ingest

    work = session.new_work_dir(spark, "ingest_scan_and_manifest")
    return manifest_ingest.ingest_scan_and_manifest(
        spark, _store(spark, folder, work), _t(spark, folder, "src_entries"), _dst_runs(spark, folder), _t(spark, folder, "manifest_files"),
        attrs.templates_for(_t(spark, folder, "attr_templates"), PROFILE), _rules(spark, folder, "scan_default"),
        _rules(spark, folder, "manifest_default"), PLAN_EXCLUDES, AS_OF, work, COMPLETE_ATTR, COMPLETE_VALUE, MAX_ROUNDS,
    )


def ingest_single_run(spark: SparkSession, folder: str) -> DataFrame:
    """Import the hot run alone behind the completion gate; final outcome per file."""
    from .plans import ingest

    work = session.new_work_dir(spark, "ingest_single_run")
    return ingest.ingest_single(
        spark, _store(spark, folder, work), _t(spark, folder, "src_entries"), HOT_RUN, ARCHIVE_ROOT + "/",
        _rules(spark, folder, "scan_default"), PLAN_EXCLUDES, AS_OF, work,
        complete_attr=COMPLETE_ATTR, complete_value=COMPLETE_VALUE, max_rounds=MAX_ROUNDS,
    )


def mark_completed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Render and upsert completion attributes for runs whose last transfer succeeded."""
    from .plans import ingest

    work = session.new_work_dir(spark, "mark_completed_runs")
    verdicts = reports.dataset_verdict(_t(spark, folder, "copy_results"))
    templates = attrs.templates_for(_t(spark, folder, "attr_templates"), PROFILE)
    table = ingest.mark_completed_runs(_store(spark, folder, work), verdicts, templates, AS_OF)
    roots = verdicts.filter(F.col("verdict") == "success").select(archive_root(F.col("dataset")).alias("path")).distinct()
    return table.join(roots, "path", "left_semi").select("path", "attr", "value", "units").distinct()


def create_text_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Hash every file of every run and write one text manifest per run."""
    from .plans import checksums

    work = session.new_work_dir(spark, "create_text_manifests")
    return checksums.create_text_manifests(spark, _t(spark, folder, "src_entries"), f"{work}/runs", work)


def create_json_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Hash every file of every run and write one JSON manifest document per run."""
    from .plans import checksums

    work = session.new_work_dir(spark, "create_json_manifests")
    return checksums.create_json_manifests(spark, _t(spark, folder, "src_entries"), f"{work}/runs", work)


def backfill_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Write a text manifest for every flagged run that has none yet."""
    from .plans import checksums

    work = session.new_work_dir(spark, "backfill_manifests")
    return checksums.backfill_manifests(
        spark, _t(spark, folder, "src_entries"), "RTAComplete.txt", MANIFEST_PATTERN, f"{work}/runs", work
    )


def write_manifest_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write the computed digests as one text manifest per run."""
    from .plans import checksums

    work = session.new_work_dir(spark, "write_manifest_text")
    lines = checksums.manifest_lines(inventory.hash_content(_t(spark, folder, "src_entries")))
    lines = _written(spark, lines, "write_manifest_text", "lines")
    checksums.write_text_manifests(spark, lines, f"{work}/runs", work)
    return lines.select("dataset", "rel_path", "line")


def write_manifest_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the computed digests as one JSON manifest document per run."""
    from .plans import checksums

    work = session.new_work_dir(spark, "write_manifest_json")
    hashes = inventory.hash_content(_t(spark, folder, "src_entries")).select("dataset", "rel_path", "sha256")
    return checksums.json_documents(spark, hashes, f"{work}/runs", work)


def export_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Copy requested archive objects to the export folder without overwriting."""
    from .plans import export

    work = session.new_work_dir(spark, "export_objects")
    return export.export_objects(
        spark, _t(spark, folder, "export_requests"), _t(spark, folder, "object_avus"), _t(spark, folder, "arch_objects"),
        "/export", 4, f"{work}/files", work,
    )


# --- streams -------------------------------------------------------------------------------------

def stream_quiet_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """From the change feed, emit each run once it has been quiet for the quiet period."""
    from .sources.tables import read_table_stream
    from .streaming import quiet

    work = session.new_work_dir(spark, "stream_quiet_datasets")
    return quiet.stream_quiet_datasets(spark, read_table_stream(spark, folder, "fs_events"), f"{work}/sessions",
                                       f"{work}/checkpoint")


def stream_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per transfer run from outcomes read as a stream."""
    from .sources.tables import read_table_stream
    from .streaming import progress

    work = session.new_work_dir(spark, "stream_progress")
    return progress.stream_progress(spark, read_table_stream(spark, folder, "copy_results"), f"{work}/totals",
                                    f"{work}/checkpoint")


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change events arriving for runs already declared complete by their flag file."""
    from .sources.tables import read_table_stream
    from .streaming import late_events

    work = session.new_work_dir(spark, "stream_late_events")
    return late_events.stream_late_events(spark, read_table_stream(spark, folder, "fs_events"), f"{work}/state",
                                          f"{work}/checkpoint", COPY_FLAG)


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Copy growing runs from the change feed, then verify and mark them once ready."""
    from .sources.tables import read_table_stream
    from .streaming import ingest

    work = session.new_work_dir(spark, "stream_ingest")
    return ingest.stream_ingest(
        spark, read_table_stream(spark, folder, "fs_events"), _t(spark, folder, "src_entries"),
        _store(spark, folder, work), _rules(spark, folder, "scan_default"), PLAN_EXCLUDES,
        f"{work}/state", f"{work}/checkpoint", COPY_FLAG, COMPLETE_ATTR, COMPLETE_VALUE, MAX_ROUNDS,
    )
