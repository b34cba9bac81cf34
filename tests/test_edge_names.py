"""File names with line breaks, events exactly one quiet period apart, and paths given as URIs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seqferry.functions.paths import glob_regex, parent_dir
from seqferry.sinks.storage import mounted_path
from seqferry.sources.tables import read_table_stream
from seqferry.streaming.quiet import stream_quiet_datasets


def test_parent_of_names_with_line_breaks(spark):
    paths = {"a\nb/c": "a\nb", "a/b\n": "a", "a\u2028/b/c": "a\u2028/b", "top": "", "x/": "x"}
    rows = spark.createDataFrame([(p,) for p in paths], "p string").select("p", parent_dir(F.col("p")).alias("d")).collect()
    assert {r.p: r.d for r in rows} == paths


def test_pattern_covers_the_whole_name(spark):
    rows = spark.createDataFrame([("a.txt",), ("a.txt\n",)], "p string").where(F.col("p").rlike(glob_regex("*.txt"))).collect()
    assert [r.p for r in rows] == ["a.txt"]


def test_events_a_full_quiet_period_apart_are_two_sessions(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    times = [0, 7199, 7199 + 7200, 200_000]
    rows = [(i, "run", "f", 1, start + dt.timedelta(seconds=t), "close") for i, t in enumerate(times)]
    spark.createDataFrame(rows, "event_id bigint, dataset string, rel_path string, size bigint, event_time timestamp, kind string").write.parquet(f"{tmp_path}/fs_events.parquet")
    counts = []
    for n, folder in enumerate((str(tmp_path), f"file:{tmp_path}")):  # a table kept as a folder, by path and by URI
        events = read_table_stream(spark, folder, "fs_events")
        found = stream_quiet_datasets(spark, events, f"{tmp_path}/out{n}", f"{tmp_path}/checkpoint{n}").orderBy("first_event").collect()
        counts.append([r.events for r in found])
    assert counts == [[2, 1], [2, 1]]


def test_single_files_are_only_written_to_mounted_folders(spark):
    assert mounted_path(spark, "file:///shared/x") == mounted_path(spark, "file:/shared/x") == mounted_path(spark, "/shared/x") == "/shared/x"
    with pytest.raises(ValueError):
        mounted_path(spark, "hdfs://name/shared/x")
