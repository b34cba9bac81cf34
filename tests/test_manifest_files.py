"""Manifests written per run read back to exactly the digests they were made from."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seqferry import session
from seqferry.plans import checksums
from seqferry.sinks import files
from seqferry.sources import inventory, manifests
from seqferry.sources.tables import read_table


@pytest.fixture(scope="module")
def src(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.01"), "src_entries")


def as_manifest_rows(spark, root, name, fmt):
    found = []
    for folder, _, files in os.walk(root):
        if name in files:
            dataset = "/" + os.path.relpath(folder, root)
            with open(os.path.join(folder, name), encoding="utf-8") as fh:
                found.append((f"{dataset}/{name}", dataset, fmt, fh.read(), 0))
    return spark.createDataFrame(found, "manifest_path string, dataset string, format string, body string, mtime bigint")


def test_text_manifests_round_trip(spark, src):
    work = session.new_work_dir(spark, "test-text")
    lines = checksums.create_text_manifests(spark, src, f"{work}/runs", work)
    back = manifests.parse_text_manifests(as_manifest_rows(spark, f"{work}/runs", "sha256sums.txt", "text"))
    expected = lines.filter(~F.col("rel_path").rlike(r"(  |\s$)")).select("dataset", "rel_path", "sha256")
    got = back.filter(F.col("error").isNull()).select("dataset", "rel_path", "sha256")
    assert expected.exceptAll(got).count() == 0 and got.exceptAll(expected).count() == 0
    unreadable = inventory.source_files(src).filter(~F.col("readable")).select("dataset").distinct()
    assert lines.join(unreadable, "dataset", "left_semi").count() == 0


def test_json_manifests_round_trip_and_validate(spark, src):
    work = session.new_work_dir(spark, "test-json")
    docs = checksums.create_json_manifests(spark, src, f"{work}/runs", work)
    rows = docs.select(F.concat("dataset", F.lit("/checksums.json")).alias("manifest_path"), "dataset",
                       F.lit("json").alias("format"), F.col("doc").alias("body"), F.lit(0).cast("bigint").alias("mtime"))
    assert manifests.validate_manifests(rows).count() == 0
    back = manifests.parse_json_manifests(rows).select("dataset", "rel_path", "sha256")
    hashed = inventory.source_file_digests(src).join(docs.select("dataset"), "dataset", "left_semi").select(
        "dataset", "rel_path", "sha256")
    assert back.exceptAll(hashed).count() == 0 and hashed.exceptAll(back).count() == 0
    counts = {r.dataset: r.n_objects for r in docs.collect()}
    assert counts == {r.dataset: r["count"] for r in hashed.groupBy("dataset").count().collect()}


def test_a_large_run_is_joined_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PIECE_ITEMS", 100)
    lines = [("/r/large", f"{i:05}") for i in range(3000)] + [("/r/small", "1"), ("/r/a name 100%+", "1")]
    rows = spark.createDataFrame(lines, "dataset string, item string").select("dataset", F.lit("<").alias("head"), "item", F.lit(">").alias("tail")).cache()
    tasks = files.join_items(rows, "item", ",", partitions=6).filter("dataset = '/r/large'").select(F.spark_partition_id()).distinct().count()
    assert tasks >= 4
    written = {r.dataset: (r.path, r.n_items) for r in files.write_run_files(rows, str(tmp_path), "list.txt", "item", ",").collect()}
    for dataset in ("/r/large", "/r/small", "/r/a name 100%+"):
        items = [item for of, item in lines if of == dataset]
        assert (tmp_path / dataset[1:] / "list.txt").read_text() == f"<{','.join(items)}>"
        assert written[dataset] == (f"file:{tmp_path}{dataset}/list.txt", len(items))
        assert os.listdir(tmp_path / dataset[1:]) == ["list.txt"]
