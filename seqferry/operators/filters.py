"""Row filters on runs and files: name patterns, excluded paths and settled files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import full_match_regex, prefix_regex


def excluded(rel_path: Column, regexes: Sequence[str]) -> Column:
    """True when some regex matches a prefix of the path, ignoring case."""
    out: Column = F.lit(False)
    for r in regexes:
        out = out | F.rlike(rel_path, F.lit(prefix_regex(r)))
    return out


def exclude_paths(files: DataFrame, regexes: Sequence[str]) -> DataFrame:
    """Drops files whose relative path starts with any of the patterns."""
    return files.filter(~excluded(F.col("rel_path"), regexes))


def filter_dataset_names(runs: DataFrame, regex: str) -> DataFrame:
    """Keeps runs whose name matches the pattern from its first character to its end, ignoring case."""
    return runs.filter(F.col("name").rlike(full_match_regex(regex)))


def settled(mtime: Column, quiet_s: int, as_of: int) -> Column:
    """A file is settled when untouched for the quiet period (strictly); a zero period settles all."""
    if quiet_s <= 0:
        return F.lit(True)
    return F.coalesce(mtime < F.lit(as_of - quiet_s), F.lit(False))


def filter_settled_files(files: DataFrame, quiet_s: int, as_of: int) -> DataFrame:
    """Adds `eligible`: whether each file may be copied now."""
    return files.withColumn("eligible", settled(F.col("mtime"), quiet_s, as_of))
