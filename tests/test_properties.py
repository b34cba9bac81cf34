"""Property tests: rule verdicts against a brute-force model, and manifest text round trips."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqferry.operators.rules import Rule, RuleSet, dir_verdict, file_verdict
from seqferry.plans.checksums import manifest_lines
from seqferry.sources.manifests import parse_text_manifests

SEGMENTS = ["A", "B", "a", "Logs", "f.txt", "F.TXT", "x.log"]
FOLDERS = ["/", "./", "A/", "A", "/A/", "A/B/", "a/", "Logs/", "A/B/a/", "B/"]
REGEXES = [None, None, ".*", r".*\.txt", "f", "x", r".*\.LOG", "F.*"]

rule_lists = st.lists(
    st.tuples(st.booleans(), st.sampled_from(FOLDERS), st.sampled_from(REGEXES)), max_size=6
).map(lambda specs: [Rule(pos, inc, folder, rx) for pos, (inc, folder, rx) in enumerate(specs, 1)])
path_lists = st.lists(st.lists(st.sampled_from(SEGMENTS), min_size=1, max_size=4).map("/".join),
                      min_size=1, max_size=12, unique=True)


def covers(folder: str, path: str) -> bool:
    return folder == "" or path == folder or path.startswith(folder + "/")


def model_dir(path: str, rules: list[Rule]) -> bool:
    """The nearest covering directory rule decides; the lowest position breaks ties; none keeps."""
    covering = [r for r in rules if r.file_regex is None and covers(r.dir.rstrip("/"), path)]
    if not covering:
        return True
    return min(covering, key=lambda r: (-len(r.dir.rstrip("/")), r.pos)).include


def model_file(rel_path: str, rules: list[Rule]) -> bool:
    """File rules of the file's own directory, start-anchored and caseless; exclude, then include, then directories."""
    folder, _, name = rel_path.rpartition("/")
    hits = [r for r in rules if r.file_regex is not None and r.dir.rstrip("/") == folder
            and re.match(r.file_regex, name, re.IGNORECASE)]
    if any(not r.include for r in hits):
        return False
    if hits:
        return True
    return model_dir(folder, rules)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rules=rule_lists, paths=path_lists)
def test_rules_agree_with_model(spark, rules, paths):
    df = spark.createDataFrame([(p,) for p in paths], "rel_path string")
    got = df.select("rel_path", file_verdict(F.col("rel_path"), RuleSet(rules)).alias("f"),
                    dir_verdict(F.col("rel_path"), RuleSet(rules)).alias("d")).collect()
    assert {r.rel_path: (r.f, r.d) for r in got} == {p: (model_file(p, rules), model_dir(p, rules)) for p in paths}


# Made-up file names: spaces, percent signs, brackets, commas, '=', non-ASCII and mixed case.
NAME_CHARS = st.sampled_from(list("abcXYZ019 %[](),=_-.é日"))
names = st.text(NAME_CHARS, min_size=1, max_size=12).filter(
    lambda s: s.strip() == s and "  " not in s and s not in (".", "..")
)
rel_paths = st.lists(names, min_size=1, max_size=3).map("/".join).filter(lambda p: not p.startswith("./"))
digests = st.binary(min_size=32, max_size=32).map(lambda b: b.hex())


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(entries=st.dictionaries(rel_paths, digests, min_size=1, max_size=10), crlf=st.booleans())
def test_text_manifest_round_trip(spark, entries, crlf):
    hashes = spark.createDataFrame([("/r", p, d) for p, d in entries.items()],
                                   "dataset string, rel_path string, sha256 string")
    lines = [r.line for r in manifest_lines(hashes).orderBy("rel_path").collect()]
    body = ("\r\n" if crlf else "\n").join(lines) + "\n"
    manifest = spark.createDataFrame([("/r/sha256sums.txt", "/r", "text", body, 0)],
                                     "manifest_path string, dataset string, format string, body string, mtime bigint")
    parsed = parse_text_manifests(manifest).collect()
    assert all(r.error is None for r in parsed)
    assert {r.rel_path: r.sha256 for r in parsed} == {p: d for p, d in entries.items() if p != "sha256sums.txt"}
