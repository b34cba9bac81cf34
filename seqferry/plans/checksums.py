"""Checksum manifests made from source files: hashed on executors, one file per run.

Digests are computed where the bytes are read, before any shuffle, so only
digests and paths move between tasks.  Many tasks write the lines of a large run's
manifest, and one joins their pieces to its file (see `sinks.files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import glob_regex, run_name, strip_dot_slash
from ..sinks.files import write_run_files
from ..sources import inventory

TEXT_MANIFEST = "sha256sums.txt"
JSON_MANIFEST = "checksums.json"


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _plain(uri):
    """A file's address as the writer records it: decoded ('+' stays literal), with one slash behind `file:`."""
    return F.regexp_replace(F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), "^file:/+", "file:/")


def manifest_lines(hashes: DataFrame, manifest_name: str = TEXT_MANIFEST) -> DataFrame:
    """Text manifest lines (digest, two spaces, path), leaving out the manifest file itself."""
    kept = hashes.filter(strip_dot_slash(F.col("rel_path")) != manifest_name)
    return kept.select("dataset", "rel_path", "sha256", F.concat("sha256", F.lit("  "), "rel_path").alias("line"))


def write_text_manifests(spark: SparkSession, lines: DataFrame, out_root: str, work_dir: str,
                         manifest_name: str = TEXT_MANIFEST) -> DataFrame:
    """Writes `<out_root>/<dataset>/<manifest_name>` per run; returns the written files."""
    rows = lines.select("dataset", "rel_path", F.lit("").alias("head"), F.col("line").alias("item"), F.lit("\n").alias("tail"))
    return _materialise(spark, write_run_files(rows, out_root, manifest_name, "rel_path"), f"{work_dir}/written")


def _readable_runs_files(src_entries: DataFrame) -> DataFrame:
    """Hashed files of runs whose files all have readable bytes."""
    files = inventory.source_file_digests(src_entries)
    healthy = files.groupBy("dataset").agg(F.bool_and(F.col("readable") & F.col("sha256").isNotNull()).alias("ok"))
    return files.join(healthy.filter("ok").select("dataset"), "dataset", "left_semi")


def create_text_manifests(spark: SparkSession, src_entries: DataFrame, out_root: str, work_dir: str) -> DataFrame:
    """Hash every file of every fully readable run and write its text manifest."""
    lines = _materialise(spark, manifest_lines(_readable_runs_files(src_entries)), f"{work_dir}/lines")
    write_text_manifests(spark, lines, out_root, work_dir)
    return lines


def json_documents(spark: SparkSession, hashes: DataFrame, out_root: str, work_dir: str,
                   manifest_name: str = JSON_MANIFEST) -> DataFrame:
    """Writes one generic JSON manifest per run, objects in path order; returns dataset, n_objects, doc."""
    header = F.regexp_replace(
        F.to_json(F.struct(
            run_name(F.col("dataset")).alias("collection"), F.lit("sha256").alias("checksum_format"),
            F.lit(1).alias("version"), F.lit("hex").alias("checksum_encoding"),
        )),
        r"\}$", ',"objects":[',
    )
    item = F.to_json(F.struct(F.col("rel_path").alias("path"), F.col("sha256").alias("checksum"),
                              F.lit("dataobject").alias("type")))
    rows = hashes.select("dataset", "rel_path", header.alias("head"), item.alias("item"), F.lit("]}").alias("tail"))
    rows = _materialise(spark, rows, f"{work_dir}/rows")
    written = _materialise(spark, write_run_files(rows, out_root, manifest_name, "rel_path", separator=","),
                           f"{work_dir}/written")
    docs = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", manifest_name)
        .text(out_root, wholetext=True)
    ).select(
        _plain(F.input_file_name()).alias("_file"), F.col("value").alias("doc")
    )
    return written.join(docs, F.regexp_replace(written.path, "^file:/+", "file:/") == docs._file).select(
        "dataset", F.col("n_items").alias("n_objects"), "doc"
    )


def create_json_manifests(spark: SparkSession, src_entries: DataFrame, out_root: str, work_dir: str) -> DataFrame:
    """Hash every file of every fully readable run and write its generic JSON manifest."""
    return json_documents(spark, _readable_runs_files(src_entries).select("dataset", "rel_path", "sha256"), out_root, work_dir)


def backfill_manifests(spark: SparkSession, src_entries: DataFrame, flag: str, manifest_glob: str,
                       out_root: str, work_dir: str, manifest_name: str = TEXT_MANIFEST) -> DataFrame:
    """Write a text manifest for every run that has its flag file but no manifest yet.

    A qualifying run with an unreadable file gets no manifest; it is listed
    in `<work_dir>/failed`.
    """
    listed = inventory.file_keys(src_entries).groupBy("dataset").agg(
        F.bool_or(F.col("rel_path") == flag).alias("flagged"),
        F.bool_or(F.col("rel_path").rlike(glob_regex(manifest_glob))).alias("has_manifest"),
    )
    # Stored, so that Spark knows how few runs these are and hashes only theirs.
    runs = _materialise(spark, listed.filter(F.col("flagged") & ~F.col("has_manifest")).select("dataset"), f"{work_dir}/candidates")
    files = _materialise(spark, inventory.source_file_digests(src_entries.join(runs, "dataset", "left_semi")), f"{work_dir}/digests")
    unreadable = files.filter(~F.col("readable") | F.col("sha256").isNull()).select("dataset").distinct()
    unreadable.withColumn("reason", F.lit("unreadable file")).write.mode("overwrite").parquet(f"{work_dir}/failed")
    chosen = files.join(unreadable, "dataset", "left_anti")
    lines = _materialise(spark, manifest_lines(chosen, manifest_name), f"{work_dir}/lines")
    write_text_manifests(spark, lines, out_root, work_dir, manifest_name)
    return lines.select("dataset", "rel_path", "sha256")
