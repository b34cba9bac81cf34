"""Reconciliation reports: stale stored digests and objects only in the archive, on made-up rows."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib

from seqferry.operators.diff import archive_only_objects
from seqferry.sources.catalog import archive_objects, stale_catalog_digests

OBJECTS = "collection string, name string, size bigint, modify_time timestamp, checksum string, content binary"
T0 = dt.datetime(2024, 1, 1)


def stored(data: bytes) -> str:
    return "sha2:" + base64.b64encode(hashlib.sha256(data).digest()).decode()


def test_stale_catalog_digests(spark):
    root = "/arch/home/seq/run1"
    rows = [
        (root, "good", 1, T0, stored(b"a"), bytearray(b"a")),
        (root, "stale", 1, T0, stored(b"old"), bytearray(b"new")),
        (root, "stale", 1, T0, stored(b"old"), bytearray(b"new")),  # a repeated catalog row
        (root, "bare_hex", 1, T0, hashlib.sha256(b"x").hexdigest(), bytearray(b"y")),
        (root, "missing", 1, T0, None, bytearray(b"z")),
        (root, "garbled", 1, T0, "sha2:@@@", bytearray(b"z")),
    ]
    got = stale_catalog_digests(spark.createDataFrame(rows, OBJECTS)).collect()
    assert [(r.path, r.stored_sha256, r.content_sha256) for r in got] == [
        (f"{root}/stale", hashlib.sha256(b"old").hexdigest(), hashlib.sha256(b"new").hexdigest())
    ]


def test_archive_only_objects(spark):
    files = spark.createDataFrame(
        [("/mnt/seq/a/run1", "f1"), ("/mnt/seq/a/run1", "d/f2"), ("/data/ext/b/run1", "f3")],
        "dataset string, rel_path string",
    )
    runs = files.select("dataset").union(spark.createDataFrame([("/mnt/seq/a/empty_run",)], "dataset string"))
    rows = [
        ("/arch/home/seq/run1", "f1"),
        ("/arch/home/seq/run1/d", "f2"),
        ("/arch/home/seq/run1", "f3"),  # from the other run sharing the name
        ("/arch/home/seq/run1/d", "gone"),
        ("/arch/home/seq/old_run", "x"),
        ("/arch/home/seq/empty_run", "y"),
        ("/arch/other/run1", "f1"),  # outside the searched tree
    ]
    objects = archive_objects(spark.createDataFrame(
        [(c, n, 1, T0, None, bytearray(b"")) for c, n in rows], OBJECTS
    ))
    got = {(r.path, r.run_name, r.source_run_known)
           for r in archive_only_objects(files, runs, objects, "/arch/home/seq").collect()}
    assert got == {
        ("/arch/home/seq/run1/d/gone", "run1", True),
        ("/arch/home/seq/old_run/x", "old_run", False),
        ("/arch/home/seq/empty_run/y", "empty_run", True),
    }
