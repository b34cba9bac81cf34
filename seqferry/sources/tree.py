"""Folders on mounted storage as a source listing: entries level by level, and digests of files read in chunks.

The listing has the columns of `src_entries` without the bytes, so the operators on listings work on it.
The storage must be mounted under the same paths on all executors.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENTRIES = "dataset string, rel_path string, is_dir boolean, size bigint, mtime bigint, readable boolean"
# `trail` has the identities of a folder and all folders above it; it is null for entries that are not to be entered.
FOUND = ENTRIES + ", trail array<string>"
# Entries of one folder that a task holds at a time, and bytes of a file.
ENTRIES_HELD, BYTES_HELD = 10_000, 1 << 23


def _entry(path: str, dataset: str, rel_path: str, above: list[str]) -> tuple:
    """One row of the listing; links stand for what they lead to."""
    try:
        # A name that is not UTF-8 cannot be kept in a table, so nobody could read its file by its listed path.
        rel_path.encode()
        state = os.stat(path)
    except (OSError, UnicodeEncodeError):
        return dataset, rel_path.encode(errors="surrogateescape").decode(errors="replace"), False, None, None, False, None
    is_dir = os.path.isdir(path)
    readable = os.access(path, os.R_OK | os.X_OK if is_dir else os.R_OK)
    identity = f"{state.st_dev}:{state.st_ino}"
    trail = [*above, identity] if is_dir and readable and identity not in above else None
    return dataset, rel_path, is_dir, None if is_dir else state.st_size, int(state.st_mtime // 1), readable, trail


def _list_folder(dataset: str, rel_path: str, trail: list[str]) -> Iterator[tuple]:
    """Everything directly below a folder; if that cannot be listed to its end, the folder once more, as unreadable."""
    below = "" if rel_path == "." else rel_path + "/"
    try:
        with os.scandir(os.path.join(dataset, rel_path)) as found:
            for item in found:
                yield _entry(item.path, dataset, below + item.name, trail)
    except OSError:
        yield dataset, rel_path, True, None, None, False, None


def list_tree(spark: SparkSession, runs: DataFrame, work_dir: str, tasks: int | None = None) -> DataFrame:
    """Every entry of the run folders in `runs` (column `dataset`, full paths), the folders themselves as `.`.

    Each level of folders is dealt to `tasks` tasks (by default four per core) and written below `work_dir` before the next,
    so neither a deep tree nor a large folder is ever held in memory.  Links are followed, but a folder that a link
    finds below itself is listed and not entered again.  What cannot be listed or read, a missing run folder included, has `readable`
    false; a folder that fails while it is listed has a second such row.  `scan_tree` then marks the whole run.
    """
    tasks = tasks or 4 * spark.sparkContext.defaultParallelism
    columns = [name.split()[0] for name in ENTRIES.split(", ")] + ["trail"]

    def rows(function):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = (row for batch in batches for given in batch.itertuples(index=False) for row in function(given))
            for part in batched(found, ENTRIES_HELD):
                yield pd.DataFrame(part, columns=columns).astype({"size": "Int64", "mtime": "Int64"})
        return run

    level, found = 0, runs.select("dataset").distinct().repartition(tasks).mapInPandas(
        rows(lambda run: [_entry(run.dataset, run.dataset, ".", [])]), FOUND)
    while True:
        found.write.parquet(f"{work_dir}/level={level}")
        folders = spark.read.schema(FOUND).parquet(f"{work_dir}/level={level}").filter("trail IS NOT NULL")
        if folders.isEmpty():
            return spark.read.schema(ENTRIES).parquet(*[f"{work_dir}/level={n}" for n in range(level + 1)])
        level, found = level + 1, folders.select("dataset", "rel_path", "trail").repartition(tasks).mapInPandas(
            rows(lambda folder: _list_folder(folder.dataset, folder.rel_path, list(folder.trail))), FOUND)


def deal_by_size(files: DataFrame, tasks: int) -> DataFrame:
    """`files` in `tasks` partitions of about equal bytes: sorted by size, then dealt in turn like cards.

    The largest files come first and to different tasks.  `files` is evaluated twice, to find ranges and to sort, and should be a stored table.
    """
    order = [F.desc("size"), "dataset", "rel_path"]
    ranked = files.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return ranked.withColumn("_task", (place % tasks).cast("int")).repartitionById(tasks, "_task").drop("_task")


def hash_files(files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Adds the `sha256` of each file's bytes to `dataset`, `rel_path` and `size`; null if it cannot be read to its end.

    Files are read where they lie, in chunks, so a file of any size needs the same little memory.
    """

    def digest(path: str) -> str | None:
        total = hashlib.sha256()
        try:
            with open(path, "rb", buffering=0) as file:
                while chunk := file.read(BYTES_HELD):
                    total.update(chunk)
        except OSError:
            return None
        return total.hexdigest()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = batch["dataset"] + "/" + batch["rel_path"]
            yield batch.assign(size=batch["size"].astype("Int64"), sha256=[digest(path) for path in paths])

    dealt = deal_by_size(files.select("dataset", "rel_path", "size"), tasks or 4 * files.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInPandas(hashed, "dataset string, rel_path string, size bigint, sha256 string")
