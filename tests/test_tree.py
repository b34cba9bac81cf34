"""Listing and hashing folders on storage."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from seqferry.plans.checksums import manifest_lines, write_text_manifests
from seqferry.session import new_work_dir
from seqferry.sources.inventory import scan_tree, source_files
from seqferry.sources.tree import deal_by_size, hash_files, list_tree

# Names as careless tools leave them; made up for the test.
FILES = {"RunInfo.xml": b"<run/>", ".hidden": b"h", "empty.txt": b"", "a b\tc%20 =,[1].txt ": b"odd", "Data/L001/é中.bcl": b"x" * 5000,
         "Data/line\nbreak": b"n", "Data/L001/.nfs0001": b"t"}


@pytest.fixture
def runs(spark, tmp_path):
    for name, content in FILES.items():
        path = tmp_path / "run1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (1_700_000_000, 1_700_000_000.75))
    (tmp_path / "run1" / "Empty folder").mkdir()
    (tmp_path / "run2").mkdir()
    return spark.createDataFrame([(str(tmp_path / name),) for name in ("run1", "run1", "run2", "gone")], "dataset string")


def listed(spark, runs):
    return list_tree(spark, runs, new_work_dir(spark, "tree"), tasks=3)


def test_a_real_tree_gives_its_listing(spark, runs, tmp_path):
    rows = scan_tree(listed(spark, runs)).collect()
    files = {r.rel_path: (r.size, r.mtime) for r in rows if r.dataset.endswith("run1") and not r.is_dir}
    assert files == {name: (len(content), 1_700_000_000) for name, content in FILES.items()}
    folders = sorted((os.path.basename(r.dataset), r.rel_path) for r in rows if r.is_dir)
    assert folders == [("run1", "."), ("run1", "Data"), ("run1", "Data/L001"), ("run1", "Empty folder"), ("run2", ".")]
    assert {(os.path.basename(r.dataset), r.listing_ok) for r in rows} == {("run1", True), ("run2", True), ("gone", False)}


def test_links_are_followed_but_never_in_circles(spark, runs, tmp_path):
    (tmp_path / "shared").mkdir()
    (tmp_path / "shared" / "s.txt").write_bytes(b"s")
    (tmp_path / "run2" / "to_shared").symlink_to(tmp_path / "shared")
    (tmp_path / "shared" / "back").symlink_to(tmp_path / "run2")
    (tmp_path / "run1" / "dangling").symlink_to(tmp_path / "nothing")
    rows = {(os.path.basename(r.dataset), r.rel_path): r.readable for r in listed(spark, runs).collect()}
    assert {path for run, path in rows if run == "run2"} == {".", "to_shared", "to_shared/s.txt", "to_shared/back"}
    assert rows["run1", "dangling"] is False


def test_names_outside_utf8_make_a_run_unreadable(spark, runs, tmp_path):
    with open(os.fsencode(tmp_path / "run2") + b"/bad\xff.txt", "wb"):
        pass
    rows = [r for r in listed(spark, runs).collect() if r.dataset.endswith("run2")]
    assert sorted((r.rel_path, r.readable) for r in rows) == [(".", True), ("bad�.txt", False)]


def test_no_runs_give_an_empty_listing(spark, runs):
    assert listed(spark, runs.limit(0)).count() == 0


def test_files_are_hashed_and_become_a_manifest(spark, runs, tmp_path):
    files = source_files(listed(spark, runs)).filter("readable")
    lost = files.limit(1).select("dataset", F.lit("lost.txt").alias("rel_path"), "size")
    digests = hash_files(files.select("dataset", "rel_path", "size").union(lost), tasks=3)
    expected = {name: hashlib.sha256(content).hexdigest() for name, content in FILES.items()}
    assert {r.rel_path: r.sha256 for r in digests.collect()} == expected | {"lost.txt": None}
    work = new_work_dir(spark, "tree")
    write_text_manifests(spark, manifest_lines(digests.filter("sha256 IS NOT NULL")), str(tmp_path / "out"), work)
    text = (tmp_path / "out" / str(tmp_path / "run1").lstrip("/") / "sha256sums.txt").read_bytes().decode()
    assert text == "".join(f"{expected[name]}  {name}\n" for name in sorted(FILES))


def test_a_file_beyond_two_gibibytes_is_hashed(spark, tmp_path):
    size = (1 << 31) + 5
    with open(tmp_path / "large", "wb") as file:
        file.truncate(size)
    zeros, expected = bytes(1 << 24), hashlib.sha256()
    for start in range(0, size, len(zeros)):
        expected.update(zeros[: size - start])
    files = spark.createDataFrame([(str(tmp_path), "large", size)], "dataset string, rel_path string, size bigint")
    assert hash_files(files, tasks=2).first().sha256 == expected.hexdigest()


def test_large_files_go_to_different_tasks(spark):
    sizes = [10**9 - n for n in range(6)] + [1000 + n for n in range(600)]
    files = spark.createDataFrame([("/run", f"f{n}", size) for n, size in enumerate(sizes)], "dataset string, rel_path string, size bigint")
    dealt = deal_by_size(files, 6).groupBy(F.spark_partition_id()).agg(F.count_if(F.col("size") > 10**6).alias("large"), F.sum("size").alias("bytes"))
    rows = dealt.collect()
    assert len(rows) == 6 and max(r.bytes for r in rows) < 2 * min(r.bytes for r in rows)
    assert {r.large for r in rows} == {1}
