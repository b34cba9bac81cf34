"""Readiness gates of a run: folder ages, flag files, completion and timestamp attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.paths import ancestors, glob_regex, parent_dir
from .config import config_array


def folder_mtime(src_entries: DataFrame) -> DataFrame:
    """Newest file mtime anywhere below each directory (`.` is the run), 0 without files.

    Files are first reduced to their parent folders, so the ancestor
    expansion runs on folders, not files; both steps combine map-side.
    """
    directories = src_entries.filter("is_dir").select("dataset", "rel_path").distinct()
    per_parent = (
        src_entries.filter(~F.col("is_dir") & F.col("mtime").isNotNull())
        .groupBy("dataset", parent_dir(F.col("rel_path")).alias("parent"))
        .agg(F.max("mtime").alias("mtime"))
    )
    above = F.when(F.col("parent") == "", F.array(F.lit("."))).otherwise(
        F.concat(F.array(F.lit(".")), ancestors(F.col("parent")), F.array(F.col("parent")))
    )
    per_dir = (
        per_parent.select("dataset", F.explode(above).alias("rel_path"), "mtime")
        .groupBy("dataset", "rel_path")
        .agg(F.max("mtime").alias("mtime"))
    )
    return directories.join(per_dir, ["dataset", "rel_path"], "left").select(
        "dataset", "rel_path", F.coalesce("mtime", F.lit(0)).cast("bigint").alias("mtime")
    )


def newest_file(src_entries: DataFrame) -> DataFrame:
    """Per run, the newest non-null file mtime."""
    return (
        src_entries.filter(~F.col("is_dir") & F.col("mtime").isNotNull())
        .groupBy("dataset")
        .agg(F.max("mtime").alias("newest"))
    )


def gate_folder_age(runs: DataFrame, src_entries: DataFrame, min_s: int, max_s: int, as_of: int) -> DataFrame:
    """Per run: `too_new`, `too_old` or `pass` by the age of its newest file; both bounds inclusive."""
    aged = runs.select("dataset").join(newest_file(src_entries), "dataset", "left").withColumn(
        "newest", F.coalesce("newest", F.lit(0)).cast("bigint")
    )
    age = F.lit(as_of) - F.col("newest")
    status = (
        F.when(F.lit(min_s > 0) & (age < F.lit(min_s)), "too_new")
        .when(age > F.lit(max_s), "too_old")
        .otherwise("pass")
    )
    return aged.select("dataset", "newest", age.cast("bigint").alias("age_s"), status.alias("status"))


def gate_flag_file(runs: DataFrame, src_entries: DataFrame, pattern: str, age_s: int, as_of: int) -> DataFrame:
    """Per run: `no_flag`, `too_new` or `pass` by the newest file matching the flag pattern."""
    flags = (
        src_entries.filter(~F.col("is_dir") & F.col("rel_path").rlike(glob_regex(pattern)))
        .groupBy("dataset")
        .agg(F.max("mtime").alias("flag_mtime"))
    )
    flagged = runs.select("dataset").join(flags, "dataset", "left")
    status = (
        F.when(F.col("flag_mtime").isNull(), "no_flag")
        .when(F.lit(as_of) - F.col("flag_mtime") < F.lit(age_s), "too_new")
        .otherwise("pass")
    )
    return flagged.select("dataset", F.col("flag_mtime").cast("bigint").alias("flag_mtime"), status.alias("status"))


def completed_roots(object_avus: DataFrame, attr: str, value: str | None) -> DataFrame:
    """Archive paths carrying the completion attribute (with that exact value, when one is given)."""
    marked = object_avus.filter(F.col("attr") == attr)
    if value is not None:
        marked = marked.filter(F.col("value") == value)
    return marked.select(F.col("path").alias("dst_root")).distinct()


def gate_not_complete(dst_runs: DataFrame, object_avus: DataFrame, attr: str, value: str | None) -> DataFrame:
    """Runs whose archive root is not marked complete yet."""
    return dst_runs.join(completed_roots(object_avus, attr, value), "dst_root", "left_anti")


# A finite decimal number with optional sign, fraction, exponent and surrounding white space.
NUMERIC_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def gate_timestamps(dst_runs: DataFrame, object_avus: DataFrame, required: DataFrame, as_of: int) -> DataFrame:
    """Per run and required timestamp attribute: `missing`, `invalid`, `too_new` (with wait) or `ok`.

    `required` holds (attr, min_age_s); every run expands it from one array.
    """
    needed = required.select("attr", F.col("min_age_s").cast("bigint").alias("min_age_s")).distinct()
    wanted = dst_runs.select("dataset", "dst_root", F.inline(config_array(needed)))
    values = (
        object_avus.join(needed.select("attr").distinct(), "attr", "left_semi")
        .select(F.col("path").alias("dst_root"), "attr", "value")
        .distinct()
        .groupBy("dst_root", "attr")
        .agg(F.count("value").alias("n_values"), F.min("value").alias("value"))
    )
    joined = wanted.join(values, ["dst_root", "attr"], "left")
    number = F.trim(F.col("value")).try_cast("double")
    whole = number.try_cast("bigint")
    finite = F.col("value").rlike(NUMERIC_PATTERN) & whole.isNotNull() & ~F.isnan(number) & (F.abs(number) < F.lit(float("inf")))
    due = whole + F.col("min_age_s")
    status = (
        F.when(F.coalesce(F.col("n_values"), F.lit(0)) == 0, "missing")
        .when((F.col("n_values") > 1) | ~F.coalesce(finite, F.lit(False)), "invalid")
        .when(F.lit(as_of) < due, "too_new")
        .otherwise("ok")
    )
    return joined.select(
        "dataset",
        "attr",
        status.alias("status"),
        F.when(status == "too_new", due - F.lit(as_of)).cast("bigint").alias("wait_s"),
    )
