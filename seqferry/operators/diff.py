"""One-way comparison of source files with the archive: copy, replace or skip.

Source files and archive objects meet in one equi-join on the archive path.
The key holds the file's relative path, so a run with many files spreads
over many partitions.  Objects only in the archive are never visited by
the comparisons; `archive_only_objects` reports them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import ARCHIVE_ROOT, archive_path, run_name


def with_archive_path(files: DataFrame, root: str = ARCHIVE_ROOT) -> DataFrame:
    """Adds the search-mode archive path, unless the files already name their destination."""
    if "dst_path" in files.columns:
        return files
    return files.withColumn("dst_path", archive_path(F.col("dataset"), F.col("rel_path"), root))


def _against(files: DataFrame, destinations: DataFrame) -> DataFrame:
    """Left join of files with archive objects on the archive path; object columns get `dst_`."""
    dst = destinations.select(
        F.col("path").alias("dst_path"),
        *[F.col(c).alias(c if c.startswith("dst_") else f"dst_{c}") for c in destinations.columns if c != "path"],
        F.lit(True).alias("dst_exists"),
    )
    return files.join(dst, "dst_path", "left").withColumn("dst_exists", F.coalesce("dst_exists", F.lit(False)))


def size_mtime_action() -> Column:
    same = (F.col("size") == F.col("dst_size")) & (F.col("mtime") == F.col("dst_mtime"))
    return F.when(~F.col("dst_exists"), "copy").when(F.coalesce(same, F.lit(False)), "skip").otherwise("replace")


def digest_action(src: str = "src_sha256", dst: str = "dst_sha256") -> Column:
    return F.when(~F.col("dst_exists"), "copy").when(F.coalesce(F.col(src) == F.col(dst), F.lit(False)), "skip").otherwise(
        "replace"
    )


def diff_size_mtime(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Action by size and whole-second mtime: equal both gives skip, else replace.

    `files` has dataset, rel_path, size, mtime; `catalog` has path, size, mtime.
    """
    joined = _against(with_archive_path(files), catalog.select("path", "size", "mtime"))
    return joined.withColumn("action", size_mtime_action())


def diff_checksum(files: DataFrame, destinations: DataFrame) -> DataFrame:
    """Action by digest alone; two null digests are never equal.

    `files` has `src_sha256`; `destinations` has path and `dst_sha256`.
    """
    joined = _against(with_archive_path(files), destinations.select("path", "dst_sha256"))
    return joined.withColumn("action", digest_action())


def diff_exists(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Presence only: copy what the archive lacks, skip the rest."""
    joined = _against(with_archive_path(files), catalog.select("path"))
    return joined.withColumn("action", F.when(F.col("dst_exists"), "skip").otherwise("copy"))


def resolve_digests(files: DataFrame, listed: DataFrame | None, destinations: DataFrame) -> DataFrame:
    """Source and destination digests with where each came from.

    Source: a trusted manifest digest when listed, else the digest of the
    bytes.  Destination: the stored catalog digest, else the digest of the
    stored bytes.  `files` carries `sha256` of the bytes; `listed` has
    dataset, rel_path, manifest_sha256; `destinations` has path, dst_sha256,
    dst_origin.
    """
    src = files
    if listed is not None:
        src = src.join(listed.select("dataset", "rel_path", "manifest_sha256"), ["dataset", "rel_path"], "left")
    else:
        src = src.withColumn("manifest_sha256", F.lit(None).cast("string"))
    src = src.withColumn("src_sha256", F.coalesce("manifest_sha256", "sha256")).withColumn(
        "src_origin",
        F.when(F.col("manifest_sha256").isNotNull(), "manifest").when(F.col("sha256").isNotNull(), "computed"),
    )
    return _against(with_archive_path(src), destinations.select("path", "dst_sha256", "dst_origin"))


def archive_only_objects(files: DataFrame, runs: DataFrame, objects: DataFrame, root: str) -> DataFrame:
    """Archive objects below `root` that no source file maps to.

    The comparisons are one-way: they never visit objects that exist only in
    the archive, such as files deleted at the source after an earlier copy.
    This report lists them, with the run folder they sit in and whether any
    source run of that name still exists.  `files` has dataset and rel_path,
    `runs` has dataset, `objects` has path and size.
    """
    prefix = root.rstrip("/") + "/"
    mapped = files.select(archive_path(F.col("dataset"), F.col("rel_path"), root).alias("path"))
    known = runs.select(run_name(F.col("dataset")).alias("run_name")).distinct().withColumn(
        "source_run_known", F.lit(True)
    )
    below = objects.filter(F.col("path").startswith(prefix)).withColumn(
        "run_name", F.substring_index(F.substr(F.col("path"), F.lit(len(prefix) + 1)), "/", 1)
    )
    return (
        below.join(mapped, "path", "left_anti")
        .join(known, "run_name", "left")
        .select("path", "size", "run_name", F.coalesce("source_run_known", F.lit(False)).alias("source_run_known"))
    )
