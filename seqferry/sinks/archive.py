"""The archive store: catalog objects and attributes kept as Parquet tables.

The catalog is a base table plus committed layers below `<root>/objects`,
one `layer=<n>` folder per commit; the newest layer holding a path wins, and of
several files copied to one path in a layer the one of the greatest dataset.
A copy round first writes every object under a staging folder (its
temporary name), reads the staged bytes back and verifies digest, size and
mtime, and only then publishes the verified objects as a new layer (their
final name).  Spark's commit protocol keeps one copy of a task's output
however often the task is retried, and an object that fails verification
never reaches the catalog, so a failed replace keeps the old object.

Attributes are whole snapshots below `<root>/attributes/v=<n>`; the
newest finished snapshot, else the base table, is current.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.digests import catalog_digest_hex, hex_to_catalog_checksum, sha256_hex
from ..functions.paths import file_name, parent_dir
from ..sources.catalog import with_content_digest
from . import storage

OBJECT_COLUMNS = ["collection", "name", "size", "modify_time", "checksum", "content"]
# The source file that an object of a layer was copied from; the base table does not know it.
OWNER = ["dataset", "rel_path"]
ATTR_COLUMNS = ["path", "is_dir", "attr", "value", "units"]


class ArchiveStore:
    """Catalog and attributes of an archive, rooted at a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str, base_objects: DataFrame, base_attributes: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_objects = base_objects.select(*OBJECT_COLUMNS)
        self.base_attributes = base_attributes.select(*ATTR_COLUMNS)

    @property
    def objects_dir(self) -> str:
        return f"{self.root}/objects"

    @property
    def attributes_dir(self) -> str:
        return f"{self.root}/attributes"

    def _layers(self) -> list[str]:
        names = sorted(n for n in storage.list_children(self.spark, self.objects_dir) if n.startswith("layer="))
        return [n for n in names if storage.is_committed(self.spark, f"{self.objects_dir}/{n}")]

    def objects(self) -> DataFrame:
        """Current catalog with stored bytes: the newest layer's row for every (collection, name)."""
        return self._newest(lambda frame: frame)

    def object_digests(self) -> DataFrame:
        """Current catalog for planning: stored bytes replaced by their digest where no stored
        checksum decodes.  Hashing happens where the bytes are read, so resolving layers moves
        no content between tasks."""
        return self._newest(with_content_digest)

    def _newest(self, project) -> DataFrame:
        layers = self._layers()
        if not layers:
            return project(self.base_objects)
        committed = self.spark.read.option("basePath", self.objects_dir).parquet(
            *[f"{self.objects_dir}/{n}" for n in layers]
        )
        place = F.struct(F.col("layer").cast("bigint").alias("layer"), *OWNER).alias("place")
        old = self.base_objects.select("*", F.struct(F.lit(0).cast("bigint").alias("layer"), *[F.lit(None).cast("string").alias(c) for c in OWNER]).alias("place"))
        both = project(old).unionByName(project(committed.select(*OBJECT_COLUMNS, place)))
        newest = both.groupBy("collection", "name").agg(F.max("place").alias("newest"))
        current = F.col("place").eqNullSafe(F.col("newest"))
        return both.join(newest, ["collection", "name"]).filter(current).drop("place", "newest")

    def attributes(self) -> DataFrame:
        versions = sorted(
            (n for n in storage.list_children(self.spark, self.attributes_dir) if n.startswith("v=")),
            key=lambda n: int(n[2:]),
        )
        for name in reversed(versions):
            path = f"{self.attributes_dir}/{name}"
            if storage.is_committed(self.spark, path):
                return self.spark.read.parquet(path).select(*ATTR_COLUMNS)
        return self.base_attributes

    def write_attributes(self, attributes: DataFrame) -> DataFrame:
        """Write a new attribute snapshot; any failure of the write fails the job."""
        path = f"{self.attributes_dir}/v={time.time_ns()}"
        attributes.select(*ATTR_COLUMNS).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def stage(self, files: DataFrame, staging: str) -> DataFrame:
        """Write the objects of a copy round under the staging folder and read them back.

        `files` has dataset, rel_path, dst_path, mtime, content and its sha256.  Every file is staged, also when
        others go to the same path; an unknown mtime leaves the object without a modify time.
        """
        staged = files.select(
            *OWNER,
            parent_dir(F.col("dst_path")).alias("collection"),
            file_name(F.col("dst_path")).alias("name"),
            F.octet_length("content").cast("bigint").alias("size"),
            F.timestamp_seconds("mtime").alias("modify_time"),
            hex_to_catalog_checksum(F.col("sha256")).alias("checksum"),
            "content",
        )
        staged.write.mode("overwrite").parquet(staging)
        return self.spark.read.parquet(staging)

    def verify(self, staged: DataFrame) -> DataFrame:
        """What actually landed, per file: digest of the stored bytes, the digest they should have, size and whole-second mtime."""
        return staged.select(
            *OWNER,
            sha256_hex(F.col("content")).alias("stored_sha256"),
            catalog_digest_hex(F.col("checksum")).alias("source_sha256"),
            F.octet_length("content").cast("bigint").alias("stored_size"),
            F.unix_seconds("modify_time").alias("stored_mtime"),
        )

    def publish(self, staging: str, refused: DataFrame) -> None:
        """Move staged objects to their final place as a new catalog layer, except those of the `refused` files.

        When nothing is refused, the staging folder itself is renamed; otherwise the rest is written.
        """
        layer = f"{self.objects_dir}/layer={time.time_ns()}"
        if refused.isEmpty():
            storage.rename(self.spark, staging, layer)
        else:
            self.spark.read.parquet(staging).join(refused, OWNER, "left_anti").write.mode("errorifexists").parquet(layer)
