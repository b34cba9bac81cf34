"""Copy rounds, ingest and export against an archive store in a scratch folder."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from seqferry import jobs, session
from seqferry.plans import dry_run, ingest, transfer
from seqferry.sinks.archive import ArchiveStore
from seqferry.sources import inventory
from seqferry.sources.tables import read_table


LISTING = "dataset string, rel_path string, is_dir boolean, size bigint, mtime bigint, readable boolean, content binary"


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def store_for(spark, folder):
    work = session.new_work_dir(spark, "test-store")
    return work, ArchiveStore(spark, f"{work}/archive", read_table(spark, folder, "arch_objects"),
                              read_table(spark, folder, "object_avus"))


def plan_of(spark, folder, store):
    src = read_table(spark, folder, "src_entries")
    rules = jobs._rules(spark, folder, "scan_default")
    return dry_run.dry_run_plan(src, inventory.readable_runs(src), store.objects(), rules, jobs.PLAN_EXCLUDES,
                                jobs.AS_OF, 0)


def test_second_transfer_finds_everything_unchanged(spark, sf0001):
    work, store = store_for(spark, sf0001)
    src = read_table(spark, sf0001, "src_entries")
    sources = inventory.source_files(src, with_content=True)
    plan = plan_of(spark, sf0001, store).cache()
    outcomes = transfer.transfer_with_retries(spark, store, plan, src, f"{work}/one", 2)
    final = transfer.final_outcomes(outcomes)
    unreadable = plan.join(sources.filter(F.col("content").isNull()), ["dataset", "rel_path"], "left_semi")
    failed = final.filter(F.col("status") == "failed")
    shared = plan.groupBy("dst_path").count().filter("count > 1").select("dst_path")
    # Files fail only when their bytes cannot be read.
    assert failed.join(unreadable, ["dataset", "rel_path"], "left_anti").count() == 0
    assert failed.filter(F.col("rounds") != 2).count() == 0
    assert plan.count() == final.count()
    dead = spark.read.parquet(f"{work}/one/dead_letter")
    assert dead.count() == failed.count()

    again = plan_of(spark, sf0001, store)
    # Paths targeted by two runs sharing a name hold one run's bytes; every other copied file is now unchanged.
    copied = final.filter(F.col("status") == "copied").join(plan, ["dataset", "rel_path"]).select("dataset", "rel_path", "dst_path")
    rechecked = again.join(copied, ["dataset", "rel_path"]).join(shared, "dst_path", "left_anti")
    assert rechecked.filter(F.col("action") != "skip").count() == 0
    assert rechecked.count() > 0


def test_replace_that_fails_keeps_old_object(spark, sf0001):
    work, store = store_for(spark, sf0001)
    objects = store.objects().withColumn("path", F.concat("collection", F.lit("/"), "name"))
    victim = objects.select("path").orderBy("path").first().path
    plan = spark.createDataFrame([("r", "f", victim, 1, "replace")],
                                 "dataset string, rel_path string, dst_path string, size bigint, action string")
    sources = spark.createDataFrame([("r", "f", False, 1, 1, True, None)], LISTING)
    out = transfer.copy_round(spark, store, plan, sources, 1, f"{work}/r", run_id=7).collect()
    assert [(o.status, o.bytes) for o in out] == [("failed", None)]
    assert out[0].error
    after = store.objects().withColumn("path", F.concat("collection", F.lit("/"), "name")).filter(F.col("path") == victim)
    before = objects.filter(F.col("path") == victim)
    assert after.select("checksum", "content").collect() == before.select("checksum", "content").collect()


def test_copy_sets_mtime_and_verifies(spark, sf0001):
    work, store = store_for(spark, sf0001)
    plan = spark.createDataFrame([("r", "a b%.txt", "/arch/new/a b%.txt", 3, "copy")],
                                 "dataset string, rel_path string, dst_path string, size bigint, action string")
    sources = spark.createDataFrame([("r", "a b%.txt", False, 3, 1700000000, True, bytearray(b"abc"))], LISTING)
    out = transfer.copy_round(spark, store, plan, sources, 1, f"{work}/c", run_id=1).collect()
    assert [(o.status, o.bytes, o.error) for o in out] == [("copied", 3, None)]
    obj = store.objects().filter((F.col("collection") == "/arch/new") & (F.col("name") == "a b%.txt")).collect()
    assert len(obj) == 1 and bytes(obj[0].content) == b"abc"
    assert obj[0].modify_time.timestamp() == 1700000000
    # The same round run again reuses its written outcomes instead of copying a second time.
    again = transfer.copy_round(spark, store, plan, sources, 1, f"{work}/c", run_id=1).collect()
    assert [(o.status, o.finished_at) for o in again] == [(o.status, o.finished_at) for o in out]
    assert store.objects().filter(F.col("name") == "a b%.txt").count() == 1


@pytest.fixture(params=["-1", "10m"])
def broadcast_limit(spark, request):
    """Wanted keys are sent to the bytes, or both sides are shuffled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copy_picks_one_listing_row_per_file(spark, sf0001, broadcast_limit):
    work, store = store_for(spark, sf0001)
    plan = spark.createDataFrame(
        [("r", "dup", "/arch/new/dup", 2, "copy"), ("r", "newer", "/arch/new/newer", 3, "copy"),
         ("r", "nobytes", "/arch/new/nobytes", 1, "copy")],
        "dataset string, rel_path string, dst_path string, size bigint, action string",
    )
    listing = spark.createDataFrame([
        ("r", "dup", False, 2, 100, True, bytearray(b"aa")),
        ("r", "dup", False, 2, 100, True, bytearray(b"aa")),  # listed twice
        ("r", "newer", False, 3, 100, True, bytearray(b"old")),
        ("r", "newer", False, 3, 200, True, bytearray(b"new")),  # the later listing wins
        ("r", "nobytes", False, 1, 100, False, None),
        ("r", "dir", True, None, 100, True, None),
    ], LISTING)
    out = {o.rel_path: (o.status, o.bytes) for o in
           transfer.copy_round(spark, store, plan, listing, 1, f"{work}/p", run_id=3).collect()}
    assert out == {"dup": ("copied", 2), "newer": ("copied", 3), "nobytes": ("failed", None)}
    objects = {o.name: bytes(o.content) for o in store.objects().filter(F.col("collection") == "/arch/new").collect()}
    assert objects == {"dup": b"aa", "newer": b"new"}
    assert store.objects().filter(F.col("collection") == "/arch/new").count() == 2


def test_ingest_twice_reports_complete(spark, sf0001):
    work, store = store_for(spark, sf0001)
    args = dict(
        src_entries=read_table(spark, sf0001, "src_entries"), runs=jobs._runs(spark, sf0001),
        required=jobs._required(spark, sf0001),
        templates=jobs.attrs.templates_for(read_table(spark, sf0001, "attr_templates"), jobs.PROFILE),
        rules=jobs._rules(spark, sf0001, "scan_default"), excludes=jobs.PLAN_EXCLUDES,
        options=jobs._gate_options(folder_age=False),
    )
    first = {r.dataset: r for r in ingest.ingest_search(spark, store, work_dir=f"{work}/1", **args).collect()}
    assert first
    second = {r.dataset: r for r in ingest.ingest_search(spark, store, work_dir=f"{work}/2", **args).collect()}
    for dataset, row in first.items():
        if row.status == "success":
            assert second[dataset].status == "complete"
            assert second[dataset].planned == 0
        else:
            assert second[dataset].status == row.status or row.status == "failed"
    # Restarting the first run from its written outcomes copies nothing new and gives the same answer.
    layers_before = sorted(os.listdir(f"{store.objects_dir}"))
    again = {r.dataset: (r.status, r.planned, r.failed, r.bytes)
             for r in ingest.ingest_search(spark, store, work_dir=f"{work}/1", **args).collect()}
    assert sorted(os.listdir(f"{store.objects_dir}")) == layers_before
    assert {d: r.status for d, r in first.items()} == {d: v[0] for d, v in again.items()}


def test_files_sharing_an_archive_path_are_all_copied(spark, sf0001):
    work, store = store_for(spark, sf0001)
    plan = spark.createDataFrame(
        [("/a/run9", "f", "/arch/shared/run9/f", 1, "copy"), ("/b/run9", "f", "/arch/shared/run9/f", 1, "copy"),
         ("/c/run9", "f", "/arch/shared/run9/f", 1, "copy"), ("/a/run9", "g", "/arch/shared/run9/g", 1, "copy")],
        "dataset string, rel_path string, dst_path string, size bigint, action string",
    )
    rows = [
        ("/a/run9", "f", False, 1, 100, True, bytearray(b"A")),
        ("/b/run9", "f", False, 1, 100, True, bytearray(b"B")),
        ("/c/run9", "f", False, 1, 100, False, None),
        ("/a/run9", "g", False, 1, None, True, bytearray(b"G")),  # bytes but no known mtime
    ]
    outcomes = transfer.transfer_with_retries(spark, store, plan, spark.createDataFrame(rows, LISTING), f"{work}/shared", 2)
    final = {(r.dataset, r.rel_path): (r.rounds, r.status) for r in transfer.final_outcomes(outcomes).collect()}
    assert final == {("/a/run9", "f"): (1, "copied"), ("/b/run9", "f"): (1, "copied"), ("/c/run9", "f"): (2, "failed"), ("/a/run9", "g"): (1, "copied")}

    def stored():
        return {r.name: (bytes(r.content), r.modify_time) for r in store.objects().filter(F.col("collection") == "/arch/shared/run9").collect()}

    # The greatest dataset that did not fail holds the path.
    assert stored()["f"][0] == b"B" and stored()["g"] == (b"G", None)
    assert spark.read.parquet(f"{work}/shared/shared_paths").select("dst_path").collect() == [("/arch/shared/run9/f",)]
    # A lesser dataset that is only copied in a later round does not take the path over.
    rows[0] = ("/a/run9", "f", False, 1, 100, True, bytearray(b"Z"))
    again = transfer.copy_round(spark, store, plan.filter("dataset = '/a/run9'"), spark.createDataFrame(rows, LISTING), 3, f"{work}/shared", 1, outcomes)
    assert again.filter("status = 'copied'").count() == 2
    assert stored()["f"][0] == b"B"


def test_unwanted_bytes_are_filtered_before_they_are_shuffled(spark, sf0001, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0"}
    src = read_table(spark, sf0001, "src_entries")
    plan = inventory.source_files(src).withColumn("action", F.when(F.col("rel_path").endswith("1"), "copy").otherwise("skip"))
    plan.write.parquet(str(tmp_path / "wanted"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        wanted = spark.read.parquet(str(tmp_path / "wanted")).filter(F.col("action").isin("copy", "replace"))
        found = inventory.source_bytes(src, wanted)
        text = found._jdf.queryExecution().optimizedPlan().toString()
        assert found.count() == wanted.join(src.filter("content is not null"), ["dataset", "rel_path"], "left_semi").count()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert "might_contain" in text


def test_only_bytes_with_the_wanted_digest_are_copied(spark, sf0001):
    work, store = store_for(spark, sf0001)
    plan = spark.createDataFrame(
        [("r", "good", "/arch/new/good", 1, "copy", hashlib.sha256(b"A").hexdigest()), ("r", "bad", "/arch/new/bad", 1, "copy", "0" * 64),
         ("r", "gone", "/arch/new/gone", None, "missing_source", None)],
        "dataset string, rel_path string, dst_path string, size bigint, action string, wanted_sha256 string",
    )
    listing = spark.createDataFrame([("r", n, False, 1, 5, True, bytearray(b"A")) for n in ("good", "bad")], LISTING)
    out = {o.rel_path: (o.status, o.error) for o in transfer.copy_round(spark, store, plan, listing, 1, f"{work}/w", run_id=1).collect()}
    assert out == {"good": ("copied", None), "bad": ("failed", "source unreadable or not as listed"), "gone": ("failed", "missing_source")}
