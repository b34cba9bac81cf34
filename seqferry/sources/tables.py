"""Reading the input tables of a site by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..sinks.storage import is_folder

# The tables an ingest site keeps, each stored as `<folder>/<name>.parquet`.
TABLES = (
    "src_entries",
    "manifest_files",
    "arch_objects",
    "object_avus",
    "export_requests",
    "copy_results",
    "fs_events",
    "path_rules",
    "attr_templates",
    "age_gates",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the site as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def read_table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the site as a stream of its Parquet files.

    A table stored as a folder streams every file in it; a table stored as a
    single file streams that file from its parent folder.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    parent, base = os.path.split(path)
    return reader.option("pathGlobFilter", base).parquet(parent)
