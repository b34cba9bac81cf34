"""Manifest-driven ingest against a plain reading of its rules, row by row."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest

from seqferry import jobs

EXCLUDED = re.compile(r"tmp/|.*\._COPYING_", re.IGNORECASE)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(data_root, request):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def site(spark, folder):
    """What the rules need to know: runs with their state, listed files, source files and archive objects."""
    read = lambda name: jobs._t(spark, folder, name)
    manifests = defaultdict(list)
    for m in read("manifest_files").collect():
        manifests[m.dataset].append(m)
    faulty = {(v.manifest_path, v.dataset) for v in jobs.validate_manifests(spark, folder).collect()}
    entries = defaultdict(dict)
    for e in jobs.add_manifest_entry(spark, folder).collect():
        if e.status == "ok":
            entries[e.manifest_path, e.dataset][e.rel_path] = e.sha256
    not_complete = {r.dataset for r in jobs.gate_not_complete(spark, folder).collect()}
    runs = {}
    for run in jobs.map_destinations(spark, folder).collect():
        own = manifests[run.dataset]
        key = (own[0].manifest_path, run.dataset) if own else None
        runs[run.dataset] = ("collision" if run.collision else "no_manifest" if not own else "ambiguous" if len(own) > 1 else "unreadable" if own[0].body is None
                             else "invalid" if key in faulty or key not in entries else "complete" if run.dataset not in not_complete else entries[key])
    files = {}
    for f in read("src_entries").filter("not is_dir").collect():
        order = tuple((x is not None, x) for x in (f.mtime, f.size, f.readable, f.content and hashlib.sha256(f.content).hexdigest()))
        if (f.dataset, f.rel_path) not in files or order > files[f.dataset, f.rel_path][0]:
            files[f.dataset, f.rel_path] = (order, f)
    objects = {f"{o.collection}/{o.name}": o for o in read("arch_objects").collect()}
    digests = {r.path: r.sha256 for r in jobs.read_catalog_digests(spark, folder).collect()}
    return runs, {k: f for k, (_, f) in files.items()}, objects, digests


def kept_by(spark, folder, rule_set, keys):
    frame = spark.createDataFrame(sorted(keys), "dataset string, rel_path string")
    ruled = jobs.rules.apply_file_rules(frame, jobs._rules(spark, folder, rule_set)).filter("included").collect()
    return {(r.dataset, r.rel_path) for r in ruled if not EXCLUDED.match(r.rel_path)}


def sha256(content):
    return None if content is None else hashlib.sha256(content).hexdigest()


def archive_path(dataset, rel_path):
    return f"/arch/home/seq/{dataset.rsplit('/', 1)[1]}/{rel_path}"


def test_ingest_from_manifests(spark, folder, site):
    runs, files, objects, digests = site
    listed = {(d, p): digest for d, entries in runs.items() if isinstance(entries, dict) for p, digest in entries.items()}
    counts = defaultdict(Counter)
    for dataset, rel_path in kept_by(spark, folder, "manifest_default", listed):
        file, stored = files.get((dataset, rel_path)), objects.get(archive_path(dataset, rel_path))
        wanted = listed[dataset, rel_path] or (file and sha256(file.content))
        held = stored and (digests[archive_path(dataset, rel_path)] or sha256(stored.content))
        status = "failed" if file is None or not wanted else "unchanged" if held == wanted else "copied" if sha256(file.content) == wanted else "failed"
        counts[dataset][status] += 1
    expected = {}
    for dataset, state in runs.items():
        c = counts[dataset]
        status = state if isinstance(state, str) else "failed" if c["failed"] else "success"
        expected[dataset] = (status, c.total(), c["unchanged"], c["copied"], c["failed"])
    assert {r.dataset: tuple(r[1:]) for r in jobs.ingest_from_manifests(spark, folder).collect()} == expected


def test_ingest_scan_and_manifest(spark, folder, site):
    runs, files, objects, _ = site
    ready = {d: e for d, e in runs.items() if isinstance(e, dict)}
    listed = kept_by(spark, folder, "manifest_default", {(d, p) for d, e in ready.items() for p in e})
    scanned = kept_by(spark, folder, "scan_default", {k for k in files if k[0] in ready})
    expected = {}
    for key in listed | scanned:
        file, stored = files.get(key), objects.get(archive_path(*key))
        same = file and stored and None not in (file.size, file.mtime) and (file.size, file.mtime) == (stored.size, int(stored.modify_time.timestamp() // 1))
        action = "missing_source" if file is None else "copy" if stored is None else "skip" if same else "replace"
        status = "unchanged" if action == "skip" else "copied" if file and file.content is not None else "failed"
        expected[key] = ("manifest" if key in listed else "scan", action, status)
    assert {(r.dataset, r.rel_path): tuple(r[2:]) for r in jobs.ingest_scan_and_manifest(spark, folder).collect()} == expected
