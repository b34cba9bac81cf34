"""Hierarchical include/exclude path rules.

A rule set is a configuration table: a sign, a directory and an optional
file-name regex per rule.  Its rules are hash tables in constants, keyed by folder.  A path looks up only its own
folder and those above it, so deciding it costs no join and no shuffle, and hardly more with 100,000 rules than with ten.

* Directory rules: the rule on the nearest covering directory decides (the
  deepest one; ties go to the lowest position); with none, the path is kept.
  Directories compare by whole segments and case-sensitively; `/` covers
  everything, `/A/` does not cover `A` and `./` covers nothing.
* File rules apply only in their own directory.  Their regex matches the
  start of the file name, ignoring case.  A matching exclude wins over a
  matching include, which wins over the directory verdict.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.paths import file_name, parent_dir, prefix_regex


@dataclass(frozen=True)
class Rule:
    pos: int
    include: bool
    dir: str
    file_regex: str | None


class FolderTable:
    """Values by folder in one constant column: an array of small maps, indexed by the folder's CRC-32."""

    def __init__(self, values: dict[str, object], value_type: str):
        self.size, self.value_type = len(values), value_type
        buckets: list[dict[str, object]] = [{} for _ in range(max(self.size, 1))]
        for folder, value in values.items():
            buckets[crc32(folder.encode()) % len(buckets)][folder] = value
        self.buckets = F.from_json(F.lit(json.dumps(buckets)), f"array<map<string, {value_type}>>")

    def get(self, folder: Column) -> Column:
        """The value of a folder, or null."""
        if not self.size:
            return F.lit(None).cast(self.value_type)
        bucket = F.get(self.buckets, (F.crc32(folder.cast("binary")) % self.size).cast("int"))
        return F.try_element_at(bucket, folder)


class RuleSet:
    """The rules of one set, ready for the functions below."""

    def __init__(self, rules: Iterable[Rule]):
        included: dict[str, bool] = {}
        by_name: dict[str, list[dict]] = defaultdict(list)
        # A folder without its trailing slash; the empty string is the top.
        for pos, include, folder, regex in sorted({(r.pos, r.include, r.dir.rstrip("/"), r.file_regex) for r in rules}, key=lambda r: (*r[:3], r[3] or "")):
            if regex is None:
                included.setdefault(folder, include)
            else:
                by_name[folder].append({"include": include, "regex": prefix_regex(regex)})
        self.top = included.pop("", True)
        self.depths = sorted({folder.count("/") + 1 for folder in included}, reverse=True)
        self.folders = FolderTable(included, "boolean")
        self.names = FolderTable(by_name, "array<struct<include: boolean, regex: string>>")


def load_rules(path_rules: DataFrame, rule_set: str) -> RuleSet:
    """The rules of one set of a configuration table, which is read once, when a job is planned."""
    rows = path_rules.filter(F.col("rule_set") == rule_set).select("pos", "include", "dir", "file_regex").collect()
    return RuleSet(Rule(*row) for row in rows)


def dir_verdict(path: Column, rules: RuleSet) -> Column:
    """Whether the directory rules keep a directory (`""` is the top of the run)."""
    # The first n segments of a shallower path are the path itself, whose own rule is the nearest one too.
    above = [rules.folders.get(F.substring_index(path, "/", depth)) for depth in rules.depths]
    return F.coalesce(*above, F.lit(rules.top))


def _file_rules(rel_path: Column, rules: RuleSet) -> Column:
    """The file rules that match a file; null if its folder has none."""
    name = file_name(rel_path)
    return F.filter(rules.names.get(parent_dir(rel_path)), lambda r: F.rlike(name, r["regex"]))


def file_verdict(rel_path: Column, rules: RuleSet) -> Column:
    """Whether the rule set keeps a file."""
    matches = _file_rules(rel_path, rules)
    by_file_rule = F.when(F.size(matches) > 0, F.forall(matches, lambda r: r["include"]))
    return F.coalesce(by_file_rule, dir_verdict(parent_dir(rel_path), rules))


def apply_dir_rules(directories: DataFrame, rules: RuleSet) -> DataFrame:
    """Adds `included` to rows with a directory `rel_path`."""
    return directories.withColumn("included", dir_verdict(F.col("rel_path"), rules))


def apply_file_rules(files: DataFrame, rules: RuleSet) -> DataFrame:
    """Adds `included` to rows with a file `rel_path`."""
    return files.withColumn("included", file_verdict(F.col("rel_path"), rules))


def find_rule_conflicts(files: DataFrame, rules: RuleSet) -> DataFrame:
    """Files matched by two or more file rules, with whether one of them excludes."""
    matches = _file_rules(F.col("rel_path"), rules)
    return (
        files.withColumn("n_rules", F.size(matches).cast("bigint"))
        .withColumn("has_exclude", F.exists(matches, lambda r: ~r["include"]))
        .filter(F.col("n_rules") >= 2)
    )
