"""Manifest quality: locating, de-duplicating, completing and checking manifests.

Every check runs over the manifests of all runs at once and turns a defect
into a status or a row, so one bad manifest rejects only its own run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.digests import sha256_hex
from ..functions.paths import glob_regex
from ..sources.inventory import pick_latest
from ..sources.manifests import MANIFEST_KEY, parse_manifests, parse_text_manifests, parsed_manifest_list

ENTRY_KEY = MANIFEST_KEY + ["rel_path"]


def _self_entries(manifests: DataFrame) -> DataFrame:
    """The manifest file itself, as an entry of its run, when it lies inside the run."""
    prefix = F.concat(F.col("dataset"), F.lit("/"))
    inside = manifests.filter(F.col("manifest_path").startswith(prefix))
    return inside.select(
        *MANIFEST_KEY,
        F.lit(-1).cast("bigint").alias("pos"),
        F.substr(F.col("manifest_path"), F.length(prefix) + 1).alias("rel_path"),
        F.lit(None).cast("string").alias("sha256"),
        F.lit(None).cast("string").alias("error"),
        "format",
    )


def _path_rows(manifest_files: DataFrame, with_self: bool) -> DataFrame:
    """All manifests parsed once: one row per (manifest, path) with its winning digest.

    `n` counts the clean lines naming the path, `listed` those the manifest
    itself holds (not the added entry for the manifest file), `bad` the
    defective ones and `unsafe` those escaping the run.
    """
    rows = parse_manifests(manifest_files)
    if with_self:
        rows = rows.unionByName(_self_entries(parsed_manifest_list(manifest_files)))
    clean = F.col("error").isNull()
    return rows.groupBy(*MANIFEST_KEY, "format", "rel_path").agg(
        F.count_if(clean).alias("n"),
        F.count_if(clean & (F.col("pos") >= 0)).alias("listed"),
        F.count_if(~clean).alias("bad"),
        F.count_if(F.col("error") == "unsafe_path").alias("unsafe"),
        F.max_by(F.when(clean, F.col("sha256")), F.when(clean, F.col("pos"))).alias("sha256"),
    )


def _verdicts(path_rows: DataFrame) -> DataFrame:
    """Per manifest: rejected (a bad line, malformed JSON or a path repeated outside text),
    whether any line escapes the run, whether any text line is bad, and its entry count."""
    defect = (F.col("bad") > 0) | ((F.col("format") != "text") & (F.col("n") > 1))
    return path_rows.groupBy(*MANIFEST_KEY).agg(
        F.bool_or(defect).alias("rejected"),
        F.bool_or(F.col("unsafe") > 0).alias("unsafe"),
        F.bool_or((F.col("format") == "text") & (F.col("bad") > 0)).alias("text_bad"),
        F.count_if(F.col("n") > 0).alias("entries"),
    )


def _resolve(manifest_files: DataFrame, with_self: bool) -> tuple[DataFrame, DataFrame]:
    """Entries of accepted manifests and the list of accepted manifests.

    A manifest with a parse error is rejected; so is a JSON or sample
    manifest naming a path twice.  In a text manifest the last line wins.
    The verdict per manifest is an aggregate of the parsed rows, so
    rejection costs one small join instead of a second pass over the text.
    """
    path_rows = _path_rows(manifest_files, with_self)
    verdicts = _verdicts(path_rows)
    accepted = parsed_manifest_list(manifest_files).join(
        verdicts.filter(F.col("rejected")).select(*MANIFEST_KEY), MANIFEST_KEY, "left_anti"
    )
    entries = (
        path_rows.filter(F.col("n") > 0)
        .join(verdicts.filter(~F.col("rejected")).select(*MANIFEST_KEY), MANIFEST_KEY, "left_semi")
        .select(*ENTRY_KEY, "format", "sha256")
    )
    return entries, accepted


def resolve_manifest_duplicates(manifest_files: DataFrame) -> DataFrame:
    """Clean entries of every accepted manifest, one row per (manifest, run, path)."""
    entries, _ = _resolve(manifest_files, with_self=False)
    return entries


def add_manifest_entry(manifest_files: DataFrame) -> DataFrame:
    """Entries plus the manifest itself when inside its run; a manifest left empty gives one `empty` row."""
    entries, accepted = _resolve(manifest_files, with_self=True)
    ok = entries.select(*ENTRY_KEY, "sha256", F.lit("ok").alias("status"))
    empty = accepted.join(entries.select(*MANIFEST_KEY).distinct(), MANIFEST_KEY, "left_anti").select(
        *MANIFEST_KEY,
        F.lit(None).cast("string").alias("rel_path"),
        F.lit(None).cast("string").alias("sha256"),
        F.lit("empty").alias("status"),
    )
    return ok.unionByName(empty)


def locate_manifests(src_entries: DataFrame, pattern: str) -> DataFrame:
    """Per run: `ok` with the manifest path when exactly one readable top-level file matches,
    else `missing`, `ambiguous` or `unreadable`."""
    runs = src_entries.filter(F.col("rel_path") == ".").select("dataset").distinct()
    matches = (
        src_entries.filter(~F.col("is_dir") & F.col("rel_path").rlike(glob_regex(pattern)))
        .groupBy("dataset", "rel_path")
        .agg(F.bool_and("readable").alias("readable"))
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("n"), F.min("rel_path").alias("rel_path"), F.bool_and("readable").alias("readable"))
    )
    located = runs.join(matches, "dataset", "left")
    status = (
        F.when(F.coalesce("n", F.lit(0)) == 0, "missing")
        .when(F.col("n") > 1, "ambiguous")
        .when(~F.col("readable"), "unreadable")
        .otherwise("ok")
    )
    return located.select(
        "dataset",
        status.alias("status"),
        F.when(status == "ok", F.concat(F.col("dataset"), F.lit("/"), F.col("rel_path"))).alias("manifest_path"),
    )


def find_missing_sources(entries: DataFrame, src_entries: DataFrame) -> DataFrame:
    """Manifest entries naming a file the run does not have (unreadable files count as present)."""
    files = src_entries.filter(~F.col("is_dir")).select("dataset", "rel_path").distinct()
    return entries.join(files, ["dataset", "rel_path"], "left_anti").select(*ENTRY_KEY)


def manifest_digest_mismatches(entries: DataFrame, src_entries: DataFrame) -> DataFrame:
    """Entries whose digest differs from the SHA-256 of the file's bytes."""
    with_bytes = src_entries.filter(~F.col("is_dir") & F.col("content").isNotNull()).withColumn(
        "content_sha256", sha256_hex(F.col("content"))
    )
    files = pick_latest(with_bytes, ["content_sha256"])
    listed = entries.filter(F.col("sha256").isNotNull())
    return listed.join(files, ["dataset", "rel_path"]).filter(
        F.lower("sha256") != F.col("content_sha256")
    ).select(*ENTRY_KEY, F.col("sha256").alias("manifest_sha256"), "content_sha256")


def manifest_status(src_entries: DataFrame, manifest_files: DataFrame, pattern: str) -> DataFrame:
    """Per run: whether its manifest is usable, with entry and missing-source counts when it is.

    Status is the locating status when not `ok`; then `unreadable` for a
    manifest without readable body, `unsafe_path`, `invalid` (a bad line,
    malformed JSON or a repeated path), `empty`, or `ok`.  Entries include
    the manifest file itself; missing sources count only the paths the
    manifest lists.  Every manifest is parsed once for all of these.
    """
    located = locate_manifests(src_entries, pattern)
    known = manifest_files.select(*MANIFEST_KEY, F.col("body").isNotNull().alias("has_body")).distinct()
    path_rows = _path_rows(manifest_files, with_self=True)
    verdicts = parsed_manifest_list(manifest_files).join(_verdicts(path_rows), MANIFEST_KEY, "left").select(
        *MANIFEST_KEY,
        F.lit(True).alias("parsed"),
        F.coalesce("rejected", F.lit(False)).alias("rejected"),
        F.coalesce("unsafe", F.lit(False)).alias("unsafe"),
        F.coalesce("text_bad", F.lit(False)).alias("text_bad"),
        F.coalesce("entries", F.lit(0)).alias("entries"),
    )
    files = src_entries.filter(~F.col("is_dir")).select("dataset", "rel_path").distinct()
    missing = (
        path_rows.filter(F.col("listed") > 0)
        .join(files, ["dataset", "rel_path"], "left_anti")
        .groupBy(*MANIFEST_KEY)
        .agg(F.count(F.lit(1)).alias("missing_sources"))
    )
    joined = (
        located.join(known, MANIFEST_KEY, "left")
        .join(verdicts, MANIFEST_KEY, "left")
        .join(missing, MANIFEST_KEY, "left")
    )
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(~F.coalesce("has_body", F.lit(False)), "unreadable")
        .when(F.col("unsafe"), "unsafe_path")
        .when(F.col("text_bad") | F.col("rejected") | F.col("parsed").isNull(), "invalid")
        .when(F.col("entries") == 0, "empty")
        .otherwise("ok")
    )
    return joined.select(
        "dataset",
        status.alias("status"),
        F.when(status == "ok", F.col("entries")).otherwise(F.lit(0)).cast("bigint").alias("entries"),
        F.when(status == "ok", F.coalesce("missing_sources", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "missing_sources"
        ),
    )
