"""Feed against listing and outcomes, on rows written by hand."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from statistics import median

from seqferry.operators.feed_checks import archive_latency, missed_by_feed

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
EVENTS = "event_id long, dataset string, rel_path string, size long, event_time timestamp, kind string"
LISTED = "dataset string, rel_path string, is_dir boolean, size long, mtime long, readable boolean"
OUTCOMES = "dataset string, rel_path string, status string, finished_at timestamp"


def at(seconds):
    return START + timedelta(seconds=seconds)


def test_missed_files(spark):
    second = int(START.timestamp())
    events = [(1, "r", "same", 5, at(0.9), "close"), (2, "r", "grown", 5, at(0), "close"), (3, "r", "touched", 5, at(0.9), "close"),
              (4, "r", "gone", 5, at(0), "close"), (5, "r", "open", 5, at(0), "modify"), (6, "r", "unknown", None, at(0), "close"),
              (8, "r", "tied", 5, at(0), "close"), (7, "r", "tied", 9, at(0), "close"), (9, None, None, None, at(0), "heartbeat")]
    listed = [("r", name, False, size, mtime, True) for name, size, mtime in (
        ("same", 5, second), ("grown", 6, second), ("touched", 5, second + 1), ("open", 5, second), ("unknown", 5, None), ("tied", 5, second))]
    entries = spark.createDataFrame([*listed, ("other run", "file", False, 5, second, True), ("r", ".", True, None, second, True)], LISTED)
    rows = missed_by_feed(entries, spark.createDataFrame(events + events, EVENTS)).collect()
    assert {r.rel_path: r.finding for r in rows} == {"grown": "changed", "touched": "changed", "gone": "vanished", "open": "unannounced"}
    assert len(rows) == 4


def test_waits_equal_those_of_a_sorted_list(spark):
    dice = random.Random(7)
    waits = {f"run{n}": [dice.choice([0.25, 1.5, dice.random() * 4, dice.random() * 900]) for _ in range(n)] for n in (1, 2, 19, 20, 21, 400)}
    events = [(0, run, f"f{i}", 1, at(i), "close") for run, own in waits.items() for i in range(len(own))]
    outcomes = [(run, f"f{i}", "copied", at(i + wait)) for run, own in waits.items() for i, wait in enumerate(own)]
    # Outcomes that must not count: of an older version, failed, and later than the first.
    noise = [(run, "f0", status, at(when)) for run in waits for status, when in (("copied", -5), ("failed", 0), ("unchanged", 5000))]
    events += [(1, "waiting", "a", 1, at(3), "close"), (2, "waiting", "b", 1, at(2), "close"), (3, "waiting", "b", 1, at(4), "close")]
    rows = archive_latency(spark.createDataFrame(events, EVENTS), spark.createDataFrame(outcomes + noise + outcomes, OUTCOMES)).collect()
    got = {r.dataset: r for r in rows}
    for run, own in waits.items():
        exact = sorted(round(wait * 1e6) / 1e6 for wait in own)
        place = next(i for i in range(len(exact)) if 100 * (i + 1) >= 95 * len(exact))
        row = got.pop(run)
        assert (row.files, row.archived, row.oldest_waiting) == (len(own), len(own), None)
        assert all(abs(a - b) < 3e-6 for a, b in zip((row.median_wait_s, row.p95_wait_s, row.max_wait_s), (median(exact), exact[place], exact[-1]), strict=True))
    (row,) = got.values()
    assert (row.files, row.archived, row.median_wait_s, row.p95_wait_s, row.max_wait_s) == (2, 0, None, None, None)
    assert row.oldest_waiting.timestamp() == at(3).timestamp()
