"""Streams agree with a brute-force batch answer, also when restarted from their checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from seqferry import session
from seqferry.operators.rules import RuleSet
from seqferry.sinks.archive import ArchiveStore
from seqferry.streaming.ingest import stream_ingest
from seqferry.streaming.late_events import stream_late_events
from seqferry.streaming.progress import stream_progress
from seqferry.streaming.quiet import stream_quiet_datasets

EVENTS = pa.schema([
    ("event_id", pa.int64()), ("dataset", pa.string()), ("rel_path", pa.string()), ("size", pa.int64()),
    ("event_time", pa.timestamp("us", tz="UTC")), ("kind", pa.string()),
])
EVENTS_DDL = "event_id bigint, dataset string, rel_path string, size bigint, event_time timestamp, kind string"
OUTCOMES = pa.schema([
    ("run_id", pa.int64()), ("dataset", pa.string()), ("rel_path", pa.string()), ("round", pa.int32()),
    ("status", pa.string()), ("bytes", pa.int64()), ("finished_at", pa.timestamp("us", tz="UTC")),
    ("error", pa.string()),
])
OUTCOMES_DDL = ("run_id bigint, dataset string, rel_path string, round int, status string, bytes bigint, "
                "finished_at timestamp, error string")
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
QUIET_S, DELAY_S = 600, 3600


def write_part(folder: str, name: str, rows: list[tuple], schema: pa.Schema) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pandas(pd.DataFrame(rows, columns=schema.names), schema=schema, preserve_index=False)
    pq.write_table(table, os.path.join(folder, name))


def event(i: int, dataset: str | None, minute: float, kind: str = "close") -> tuple:
    return (i, dataset, None if dataset is None else f"f{i}", None if dataset is None else i,
            T0 + dt.timedelta(minutes=minute), kind)


def brute_sessions(rows: list[tuple]) -> set[tuple]:
    """Sessions closed by the final watermark, computed by hand from the rows."""
    seen: dict[int, tuple] = {}
    for r in rows:
        seen.setdefault(r[0], r)
    latest = max(r[4] for r in seen.values())
    per_run: dict[str, list] = {}
    for r in seen.values():
        if r[1] is not None and r[5] in ("close", "modify"):
            per_run.setdefault(r[1], []).append(r[4])
    out = set()
    for dataset, times in per_run.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for t in times[1:] + [None]:
            if t is not None and (t - prev).total_seconds() < QUIET_S:
                prev, count = t, count + 1
                continue
            if prev + dt.timedelta(seconds=QUIET_S + DELAY_S) <= latest:
                out.add((dataset, start.replace(tzinfo=None), prev.replace(tzinfo=None), count))
            if t is not None:
                start = prev = t
                count = 1
    return out


def run_quiet(spark, source: str, work: str):
    stream = spark.readStream.schema(EVENTS_DDL).parquet(source)
    out = stream_quiet_datasets(spark, stream, f"{work}/out", f"{work}/checkpoint", quiet_s=QUIET_S,
                                delay=f"{DELAY_S} seconds")
    return {(r.dataset, r.first_event, r.last_event, r.events) for r in out.collect()}


def test_quiet_runs_match_batch_and_survive_restart(spark):
    work = session.new_work_dir(spark, "test-quiet")
    source = f"{work}/events"
    # Made-up change feed: two runs written in bursts, a repeated delivery and heartbeats.
    first = [event(1, "/r/a", 0), event(2, "/r/a", 5), event(2, "/r/a", 5), event(3, "/r/b", 1, "modify"),
             event(4, "/r/a", 30), event(5, None, 40, "heartbeat")]
    second = [event(6, "/r/b", 50), event(7, "/r/a", 55), event(8, None, 200, "heartbeat"),
              event(9, "/r/b", 201), event(10, None, 400, "heartbeat")]
    write_part(source, "part-0.parquet", first, EVENTS)
    after_first = run_quiet(spark, source, work)
    assert after_first <= brute_sessions(first + second)
    write_part(source, "part-1.parquet", second, EVENTS)
    after_second = run_quiet(spark, source, work)
    expected = brute_sessions(first + second)
    assert expected
    assert after_second == expected


def test_progress_totals_count_each_row_once_across_restart(spark):
    work = session.new_work_dir(spark, "test-progress")
    source = f"{work}/outcomes"
    t = T0
    first = [(1, "/r/a", "x", 1, "failed", None, t, "boom"), (1, "/r/a", "y", 1, "copied", 10, t, None),
             (1, "/r/a", "y", 1, "copied", 10, t, None), (2, "/r/b", "z", 1, "unchanged", 5, t, None)]
    second = [(1, "/r/a", "x", 2, "copied", 7, t, None), (1, "/r/a", "y", 1, "copied", 10, t, None),
              (2, "/r/b", "w", 1, "deferred", 0, t, None)]
    write_part(source, "part-0.parquet", first, OUTCOMES)

    def run():
        stream = spark.readStream.schema(OUTCOMES_DDL).parquet(source)
        return {r.run_id: (r.outcomes, r.copied, r.unchanged, r.deferred, r.failed, r.bytes)
                for r in stream_progress(spark, stream, f"{work}/totals", f"{work}/checkpoint").collect()}

    assert run() == {1: (2, 1, 0, 0, 1, 10), 2: (1, 0, 1, 0, 0, 5)}
    write_part(source, "part-1.parquet", second, OUTCOMES)
    assert run() == {1: (3, 2, 0, 0, 1, 17), 2: (2, 0, 1, 1, 0, 5)}


def test_late_events_match_batch_over_batches_and_restart(spark):
    work = session.new_work_dir(spark, "test-late")
    source, flag = f"{work}/events", "CopyComplete.txt"
    rng = random.Random(4)
    # Made-up feed of three runs in arrival order: repeated deliveries, late arrivals, and flags that come last or move earlier.
    rows = [event(i, rng.choice(["/r/a", "/r/b", "/r/c", None]), rng.randrange(600), rng.choice(["close", "modify", "heartbeat"])) for i in range(120)]
    for at, (i, run, minute) in {10: (500, "/r/a", 400), 70: (501, "/r/a", 200), 90: (502, "/r/b", 300)}.items():
        rows.insert(at, (i, run, flag, 0, T0 + dt.timedelta(minutes=minute), "close"))
    rows += rng.sample(rows, 15)

    def expected(rows):
        unique = {r[0]: r for r in rows if r[1] is not None}.values()
        flags = {}
        for r in unique:
            if r[2] == flag and r[5] == "close":
                flags[r[1]] = min(r[4], flags.get(r[1], r[4]))
        return sorted((r[0], r[1], r[2], r[4].replace(tzinfo=None), flags[r[1]].replace(tzinfo=None)) for r in unique
                      if r[5] in ("close", "modify") and r[1] in flags and r[4] > flags[r[1]])

    def run():
        stream = spark.readStream.schema(EVENTS_DDL).option("maxFilesPerTrigger", "1").parquet(source)
        return sorted(map(tuple, stream_late_events(spark, stream, f"{work}/late", f"{work}/checkpoint", flag).collect()))

    for number, start in enumerate(range(0, len(rows), 40)):
        write_part(source, f"part-{number}.parquet", rows[start : start + 40], EVENTS)
        if start == 40:  # two batches in the first call; each later call restarts from the checkpoint
            assert run() == expected(rows[:80])
    assert run() == run() == expected(rows)


def test_continuous_ingest_over_batches_and_restart(spark):
    work = session.new_work_dir(spark, "test-ingest")
    source, flag = f"{work}/events", "CopyComplete.txt"
    # Made-up runs: one that grows and is flagged, one with an unreadable file, one that was archived before, one without a flag.
    names = {"grows": ["f1", "f2", "f3", flag], "broken": ["f1", "bad", flag], "old": ["f1", flag], "open": ["f1"]}
    listing = [(f"/r/{run}", name, False, 1, 100, name != "bad", None if name == "bad" else name.encode()) for run, files in names.items() for name in files]
    listing = spark.createDataFrame(listing, "dataset string, rel_path string, is_dir boolean, size bigint, mtime bigint, readable boolean, content binary")
    objects = spark.createDataFrame([], "collection string, name string, size bigint, modify_time timestamp, checksum string, content binary")
    marks = spark.createDataFrame([("/arch/home/seq/old", True, "ingest_complete", "yes", "")], "path string, is_dir boolean, attr string, value string, units string")
    store = ArchiveStore(spark, f"{work}/archive", objects, marks)

    def closed(i, run, name, minute, kind="close"):
        return (i, f"/r/{run}", name, 1, T0 + dt.timedelta(minutes=minute), kind)

    def run():
        stream = spark.readStream.schema(EVENTS_DDL).option("maxFilesPerTrigger", "1").parquet(source)
        out = stream_ingest(spark, stream, listing, store, RuleSet([]), [], f"{work}/state", f"{work}/checkpoint", flag)
        return {r.dataset[3:]: tuple(r[1:]) for r in out.collect()}

    write_part(source, "part-0.parquet", [closed(1, "grows", "f1", 1), closed(1, "grows", "f1", 1), closed(2, "old", "f1", 1), closed(3, "open", "f1", 2)], EVENTS)
    write_part(source, "part-1.parquet", [closed(4, "grows", "f2", 3), closed(5, "broken", flag, 9)], EVENTS)
    # status, files copied while growing and when verified, failures, late events
    assert run() == {"grows": ("open", 2, 0, 0, 0), "old": ("open", 0, 0, 0, 0), "open": ("open", 1, 0, 0, 0), "broken": ("failed", 0, 2, 1, 0)}
    write_part(source, "part-2.parquet", [closed(6, "grows", flag, 5), closed(1, "grows", "f1", 1)], EVENTS)
    write_part(source, "part-3.parquet", [closed(7, "grows", "f2", 8, "modify"), closed(8, "grows", "f3", 4)], EVENTS)
    last = run()
    assert last["grows"] == ("marked", 2, 2, 0, 1)
    assert last["broken"][:3] == ("failed", 0, 2) and last["open"] == ("open", 1, 0, 0, 0)
    held = {(r.collection[15:], r.name) for r in store.objects().collect()}
    assert held == {("grows", n) for n in names["grows"]} | {("broken", "f1"), ("broken", flag), ("open", "f1")}
    marked = store.attributes().filter("attr = 'ingest_complete'")
    assert sorted(r.path for r in marked.collect()) == ["/arch/home/seq/grows", "/arch/home/seq/old"]
