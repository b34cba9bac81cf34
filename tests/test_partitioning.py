"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from seqferry import jobs

JOBS = ["scan_tree", "dry_run_plan", "manifest_status", "resolve_digests", "merge_worklists", "gate_timestamps",
        "transfer_stats", "upsert_attributes"]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_for_any_partition_count(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    results = []
    for partitions in ("3", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(Counter(map(tuple, getattr(jobs, name)(spark, folder).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
