"""Path expressions: names, parents, ancestors, normalisation and patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Folder under which search-mode runs are archived, one sub-folder per run name.
ARCHIVE_ROOT = "/arch/home/seq"
# Attribute folders under this prefix belong to deleted collections.
TRASH_ROOT = "/arch/trash/"


def run_name(dataset: Column) -> Column:
    """Last segment of a run's source path."""
    return F.substring_index(dataset, "/", -1)


def file_name(rel_path: Column) -> Column:
    return F.substring_index(rel_path, "/", -1)


def parent_dir(rel_path: Column) -> Column:
    """Directory holding a relative path; the empty string for the top of the run."""
    # Cut by length: names may hold line breaks, at which patterns stop.
    above = F.length(rel_path) - F.length(file_name(rel_path)) - 1
    return F.when(above > 0, F.substr(rel_path, F.lit(1), above)).otherwise(F.when(rel_path.isNotNull(), F.lit("")))


def strip_dot_slash(path: Column) -> Column:
    """Remove leading `./` pieces from a relative path."""
    return F.regexp_replace(path, r"^(?:\./)+", "")


def join_path(*parts: Column) -> Column:
    return F.concat_ws("/", *parts)


def archive_root(dataset: Column, root: str = ARCHIVE_ROOT) -> Column:
    """Archive folder of a run in search mode: the root plus the run name."""
    return F.concat(F.lit(root.rstrip("/") + "/"), run_name(dataset))


def archive_path(dataset: Column, rel_path: Column, root: str = ARCHIVE_ROOT) -> Column:
    return F.concat(archive_root(dataset, root), F.lit("/"), rel_path)


def ancestors(path: Column) -> Column:
    """Proper ancestor directories of a relative path, shallowest first (`a/b/c` gives `a`, `a/b`)."""
    parts = F.split(path, "/")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    return F.slice(prefixes, 1, F.size(parts) - 1)


def object_path(collection: Column, name: Column) -> Column:
    return F.concat(collection, F.lit("/"), name)


def has_unsafe_segment(path: Column) -> Column:
    """True for absolute paths and paths with a `..` segment, which escape their run."""
    return path.startswith("/") | path.rlike(r"(^|/)\.\.(/|$)")


def prefix_regex(regex: str) -> str:
    """A Java regex matching `regex` at the start of a text, ignoring case (Unicode-aware)."""
    return f"(?iU)^(?:{regex})"


def full_match_regex(regex: str) -> str:
    """Start-anchored, end-anchored after the pattern, ignoring case.

    The end anchor is appended to the pattern text, so with top-level
    alternation only the last branch is end-anchored.
    """
    return rf"(?iU)^(?:{regex}\z)"


def glob_regex(pattern: str) -> str:
    """Translate a shell wildcard into an anchored, case-sensitive Java regex.

    `*` is any run of characters other than `/`, `?` one such character and
    `[...]` a character class (`[!...]` negated).  A segment that starts with
    a wildcard never matches a leading `.`.
    """
    out: list[str] = []
    i, n = 0, len(pattern)
    segment_start = True
    while i < n:
        c = pattern[i]
        wildcard = c in "*?" or (c == "[" and pattern.find("]", i + 2 if i + 1 < n and pattern[i + 1] in "!^" else i + 1) != -1)
        if segment_start and wildcard:
            out.append(r"(?!\.)")
        segment_start = False
        if c == "*":
            out.append("[^/]*")
            i += 1
        elif c == "?":
            out.append("[^/]")
            i += 1
        elif wildcard:
            j = i + 1
            negate = pattern[j] in "!^"
            if negate:
                j += 1
            close = pattern.find("]", j + 1 if pattern[j] == "]" else j)
            body = pattern[j:close].replace("\\", "\\\\").replace("[", "\\[").replace("&&", "\\&\\&")
            out.append(("[^/" if negate else "[") + body + "]")
            i = close + 1
        else:
            out.append(re.escape(c) if c != "/" else "/")
            if c == "/":
                segment_start = True
            i += 1
    return "^" + "".join(out) + r"\z"
