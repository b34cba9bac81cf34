"""Stored digests: a file is hashed again only when its size or modification time changes."""

from __future__ import annotations

import hashlib

from seqferry import session
from seqferry.sources.digest_store import with_digests
from seqferry.sources.inventory import source_files

LISTING = "dataset string, rel_path string, is_dir boolean, size bigint, mtime bigint, readable boolean, content binary"


def test_only_new_and_changed_files_are_hashed(spark):
    folder = session.new_work_dir(spark, "test-digests")
    rows = {name: ("/r/a", name, False, len(name), mtime, content is not None, content)
            for name, mtime, content in [("same", 5, b"1"), ("changes", 5, b"2"), ("no time", None, b"3"), ("unreadable", 5, None)]}

    def digests():
        """Digest of each file, and the files that were read for it."""
        listing = spark.createDataFrame([*rows.values(), rows["same"]], LISTING)
        found = {r.rel_path: r.sha256 for r in with_digests(listing, source_files(listing), folder).collect()}
        layers = spark.read.option("basePath", folder).parquet(f"{folder}/layer=*")
        last = layers.agg({"layer": "max"}).first()[0]
        return found, sorted(r.rel_path for r in layers.filter(layers["layer"] == last).collect())

    def expected():
        return {n: None if r[6] is None else hashlib.sha256(r[6]).hexdigest() for n, r in rows.items()}

    assert digests() == (expected(), ["changes", "no time", "same"])
    rows["changes"] = ("/r/a", "changes", False, 7, 6, True, b"new")
    rows["added"] = ("/r/a", "added", False, 1, 1, True, b"4")
    assert digests() == (expected(), ["added", "changes"])
