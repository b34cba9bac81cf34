"""The source listing as an inventory: entries, files, runs and digests.

`src_entries` rows describe every entry below each run folder.  A path can be
listed more than once; the row with the greatest mtime (nulls lowest), then
the greatest size, stands for it.  All reductions here are keyed by
(dataset, rel_path) or aggregate with map-side combining, so one run holding
a large share of the listing does not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.digests import sha256_hex
from ..functions.paths import glob_regex, run_name

ENTRY_KEY = ["dataset", "rel_path"]


def _latest_order(columns: Sequence[str]) -> Column:
    # Greatest mtime first (nulls lowest), then greatest size; then a row
    # that is a directory, is readable and knows its bytes beats one that
    # does not, and the greater digest decides the rest, so every job picks
    # the same row.  Bytes enter the ordering only as their digest, and only
    # when they are picked, so a listing that does not ask for content never
    # reads it and no shuffle carries them twice.
    keys = ["is_dir", "readable", *[c for c in columns if c not in ("mtime", "size", "is_dir", "readable")]]
    rest = [F.sha2(F.col(c), 256) if c == "content" else F.col(c) for c in keys]
    return F.struct(F.col("mtime"), F.col("size"), *rest)


def pick_latest(entries: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (dataset, rel_path): the listing row that stands for the path."""
    picked = entries.groupBy(*ENTRY_KEY).agg(F.max_by(F.struct(*columns), _latest_order(columns)).alias("_row"))
    return picked.select(*ENTRY_KEY, *[F.col(f"_row.{c}").alias(c) for c in columns])


def source_files(src_entries: DataFrame, with_content: bool = False) -> DataFrame:
    """One row per source file (is_dir false) with size, mtime, readability and, on request, bytes."""
    columns = ["size", "mtime", "readable"] + (["content"] if with_content else [])
    return pick_latest(src_entries.filter(~F.col("is_dir")), columns)


def source_file_digests(src_entries: DataFrame, needed: Column | None = None) -> DataFrame:
    """Source files with the SHA-256 of their bytes (null when unreadable).

    The digest is computed before the shuffle, so only 64 characters per file
    cross the network instead of the file's bytes.  With `needed`, a condition on
    listing rows, the bytes of other rows are not hashed and their digest is null.
    """
    digest = sha256_hex(F.col("content"))
    files = src_entries.filter(~F.col("is_dir")).withColumn("sha256", digest if needed is None else F.when(needed, digest))
    return pick_latest(files, ["size", "mtime", "readable", "sha256"])


def source_bytes(src_entries: DataFrame, wanted: DataFrame) -> DataFrame:
    """`wanted` with the `content` of each file and its `sha256`; files without readable bytes are left out.

    `wanted` has dataset, rel_path, size and mtime of the listing row that stands for the file, as
    `source_files` gives them; of rows that agree in these the greatest digest counts.  Bytes are read and hashed
    for wanted files only.  Few of them are sent to where the bytes are.  Otherwise both sides meet on the file key,
    and a runtime Bloom filter on the keys drops unwanted rows where they are read; for Spark to build it,
    `wanted` must be a filter on a stored table.
    """
    rows = src_entries.filter(~F.col("is_dir") & F.col("content").isNotNull()).select(
        *ENTRY_KEY, F.col("size").alias("_size"), F.col("mtime").alias("_mtime"), "content"
    )
    matched = rows.join(wanted, ENTRY_KEY).filter(
        F.col("_mtime").eqNullSafe(F.col("mtime")) & F.col("_size").eqNullSafe(F.col("size"))
    )
    first = F.row_number().over(Window.partitionBy(*ENTRY_KEY).orderBy(F.desc("sha256")))
    hashed = matched.withColumn("sha256", sha256_hex(F.col("content"))).withColumn("_place", first)
    return hashed.filter("_place = 1").drop("_size", "_mtime", "_place")


def file_keys(src_entries: DataFrame) -> DataFrame:
    """Distinct (dataset, rel_path) of source files."""
    return src_entries.filter(~F.col("is_dir")).select(*ENTRY_KEY).distinct()


def scan_tree(src_entries: DataFrame) -> DataFrame:
    """One clean inventory row per entry of every run, with the run's listing verdict.

    listing_ok is false on every row of a run that has an unreadable entry.
    """
    latest = pick_latest(src_entries, ["is_dir", "size", "mtime", "readable"])
    verdict = src_entries.groupBy("dataset").agg(F.bool_and("readable").alias("listing_ok"))
    return latest.join(verdict, "dataset", "left").select(
        "dataset", "rel_path", "is_dir", "size", "mtime", "readable", "listing_ok"
    )


def hash_content(src_entries: DataFrame) -> DataFrame:
    """SHA-256 and byte length of every readable source file with content."""
    readable = src_entries.filter(~F.col("is_dir") & F.col("readable") & F.col("content").isNotNull())
    readable = readable.withColumn("sha256", sha256_hex(F.col("content"))).withColumn(
        "size", F.octet_length("content").cast("bigint")
    )
    return pick_latest(readable, ["size", "sha256"]).select("dataset", "rel_path", "size", "sha256")


def glob_files(src_entries: DataFrame, pattern: str, files_only: bool = False) -> DataFrame:
    """Entries whose whole relative path fits a case-sensitive shell wildcard."""
    matched = src_entries.filter(F.col("rel_path").rlike(glob_regex(pattern)))
    if files_only:
        matched = matched.filter(~F.col("is_dir"))
    return matched.select("dataset", "rel_path", "is_dir").distinct()


def run_roots(src_entries: DataFrame) -> DataFrame:
    """Every run with a root row (`.`), and whether all of its root rows are readable."""
    return (
        src_entries.filter(F.col("rel_path") == ".")
        .groupBy("dataset")
        .agg(F.bool_and("readable").alias("root_readable"))
    )


def readable_runs(src_entries: DataFrame) -> DataFrame:
    """Runs whose root rows are all readable."""
    return run_roots(src_entries).filter("root_readable").select("dataset")


def discover_datasets(src_entries: DataFrame, roots: Sequence[str], skip_levels: int) -> DataFrame:
    """Readable run folders lying exactly `skip_levels + 1` segments below one of the roots."""
    runs = run_roots(src_entries).filter("root_readable")
    root_col: Column = F.lit(None).cast("string")
    for root in reversed([r.rstrip("/") for r in roots]):
        below = F.substr(F.col("dataset"), F.lit(len(root) + 2))
        fits = F.col("dataset").startswith(root + "/") & (F.size(F.split(below, "/")) == skip_levels + 1)
        root_col = F.when(fits, F.lit(root)).otherwise(root_col)
    return (
        runs.withColumn("root", root_col)
        .filter(F.col("root").isNotNull())
        .select("dataset", "root", run_name(F.col("dataset")).alias("name"))
    )
