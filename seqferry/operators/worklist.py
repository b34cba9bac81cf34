"""The keyed work list of a run: scanned files and manifest entries together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_worklists(scanned: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per (dataset, rel_path) of either side; a manifest entry wins over a scanned file.

    One shuffle: both sides are unioned and reduced by key with a priority.
    """
    both = scanned.select("dataset", "rel_path", F.lit("scan").alias("origin"), F.lit(None).cast("string").alias("sha256"), F.lit(0).alias("_rank")).unionByName(
        listed.select("dataset", "rel_path", F.lit("manifest").alias("origin"), "sha256", F.lit(1).alias("_rank"))
    )
    picked = both.groupBy("dataset", "rel_path").agg(F.max_by(F.struct("origin", "sha256"), "_rank").alias("_w"))
    return picked.select("dataset", "rel_path", "_w.origin", "_w.sha256")
