"""What the change feed announced, against the source listing and the outcomes of transfers.

A file is announced by its `close` events; `modify` events come while it is still being written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.inventory import ENTRY_KEY, source_files

SECOND = 1_000_000


def announced_files(fs_events: DataFrame) -> DataFrame:
    """Each announced file with the time and size of its latest `close` event."""
    closed = fs_events.filter((F.col("kind") == "close") & F.col("dataset").isNotNull() & F.col("rel_path").isNotNull())
    latest = F.max_by(F.struct("event_time", "size"), F.struct("event_time", "event_id"))
    return closed.groupBy(*ENTRY_KEY).agg(latest.alias("last")).select(
        *ENTRY_KEY, F.col("last.event_time").alias("announced_at"), F.col("last.size").alias("announced_size"))


def missed_by_feed(src_entries: DataFrame, fs_events: DataFrame) -> DataFrame:
    """Files on which feed and listing disagree: `unannounced`, `vanished` or `changed` since they were announced.

    Runs that the feed never mentions are left out.  An unknown size or modification time is no difference.
    """
    announced = announced_files(fs_events)
    followed = announced.select("dataset").distinct()
    listed = source_files(src_entries.join(followed, "dataset", "left_semi")).select(*ENTRY_KEY, "size", "mtime", F.lit(True).alias("listed"))
    differs = (F.col("size") != F.col("announced_size")) | (F.col("mtime") > F.unix_seconds("announced_at"))
    finding = F.when(F.col("announced_at").isNull(), "unannounced").when(F.col("listed").isNull(), "vanished").when(differs, "changed")
    both = listed.join(announced, ENTRY_KEY, "full").withColumn("finding", finding)
    return both.filter("finding IS NOT NULL").select(*ENTRY_KEY, "finding", "announced_at")


def _wait_ranks(waits: DataFrame) -> DataFrame:
    """Per run, its middle waits and the smallest one that 95% do not exceed, exactly.

    Equal waits are counted before they are shuffled.  Ranks are found first among whole seconds and then within the seconds that
    hold one, so no task ever sorts all files of a run.
    """
    values = waits.withColumn("second", F.floor(F.col("wait") / SECOND)).groupBy("dataset", "second", "wait").agg(F.count(F.lit(1)).alias("n"))
    run = Window.partitionBy("dataset")
    seconds = values.groupBy("dataset", "second").agg(F.sum("n").alias("in_second")).select(
        "*", F.sum("in_second").over(run).alias("files"), (F.sum("in_second").over(run.orderBy("second")) - F.col("in_second")).alias("before"))
    ranks = {"low": F.expr("(files + 1) div 2"), "high": F.expr("files div 2 + 1"), "p95": F.expr("(95 * files + 99) div 100")}
    seconds = seconds.withColumns(ranks)
    holds = [(F.col(r) > F.col("before")) & (F.col(r) <= F.col("before") + F.col("in_second")) for r in ranks]
    near = values.join(seconds.filter(holds[0] | holds[1] | holds[2]), ["dataset", "second"])
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("dataset", "second").orderBy("wait"))
    ranked = near.withColumn("upto", upto)
    found = [F.max(F.when((F.col(r) > F.col("upto") - F.col("n")) & (F.col(r) <= F.col("upto")), F.col("wait"))).alias(r) for r in ranks]
    return ranked.groupBy("dataset").agg(*found)


def archive_latency(fs_events: DataFrame, copy_results: DataFrame) -> DataFrame:
    """Per run, how long its announced files waited until they were archived, and the oldest one that still waits.

    Outcomes before a file's last `close` event concern an older version and do not count.
    """
    written = announced_files(fs_events).select(*ENTRY_KEY, F.col("announced_at").alias("written"))
    done = copy_results.filter(F.col("status").isin("copied", "unchanged")).select(*ENTRY_KEY, "finished_at")
    in_time = F.when(F.col("finished_at") >= F.col("written"), F.col("finished_at"))
    files = written.join(done, ENTRY_KEY, "left").groupBy(*ENTRY_KEY, "written").agg(F.min(in_time).alias("archived_at")).withColumn(
        "wait", F.unix_micros("archived_at") - F.unix_micros("written"))
    counts = files.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("files"), F.count("archived_at").alias("archived"), F.max("wait").alias("longest"),
        F.min(F.when(F.col("archived_at").isNull(), F.col("written"))).alias("oldest_waiting"))
    ranks = _wait_ranks(files.filter("wait IS NOT NULL").select("dataset", "wait"))
    return counts.join(ranks, "dataset", "left").select(
        "dataset", "files", "archived", ((F.col("low") + F.col("high")) / (2 * SECOND)).alias("median_wait_s"),
        (F.col("p95") / SECOND).alias("p95_wait_s"), (F.col("longest") / SECOND).alias("max_wait_s"), "oldest_waiting")
