"""The archive catalog: stored objects, their paths and stored digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.digests import catalog_digest_hex, sha256_hex
from ..functions.paths import object_path


def archive_objects(arch_objects: DataFrame) -> DataFrame:
    """Catalog rows keyed by full object path; (collection, name) is unique in a catalog."""
    return arch_objects.withColumn("path", object_path(F.col("collection"), F.col("name")))


def read_catalog_digests(arch_objects: DataFrame) -> DataFrame:
    """The catalog as an inventory: path, size, whole-second mtime and the stored digest as hex."""
    return archive_objects(arch_objects).select(
        "path",
        "size",
        F.unix_seconds("modify_time").alias("mtime"),
        catalog_digest_hex(F.col("checksum")).alias("sha256"),
    )


def with_content_digest(objects: DataFrame, where: Column | None = None) -> DataFrame:
    """Catalog rows with `content` replaced by `content_sha256`.

    The bytes are hashed where they are read, before any shuffle, and only
    on rows where `where` holds (default: the stored checksum does not
    decode, the only rows whose bytes a plan needs).  A frame that already
    carries `content_sha256` is returned as it is.
    """
    if "content" not in objects.columns:
        return objects
    need = catalog_digest_hex(F.col("checksum")).isNull() if where is None else where
    return objects.withColumn("content_sha256", F.when(need, sha256_hex(F.col("content")))).drop("content")


def destination_digests(arch_objects: DataFrame) -> DataFrame:
    """Per object path: the stored digest when usable, else the digest of the stored bytes.

    The stored value is trusted as it is; bytes are hashed only where it is
    missing, which is where most reading is saved.
    """
    objects = archive_objects(with_content_digest(arch_objects))
    stored = catalog_digest_hex(F.col("checksum"))
    return objects.select(
        "path",
        "size",
        F.unix_seconds("modify_time").alias("mtime"),
        F.coalesce(stored, F.col("content_sha256")).alias("dst_sha256"),
        F.when(stored.isNotNull(), F.lit("catalog")).otherwise(F.lit("computed")).alias("dst_origin"),
    )


def compute_missing_catalog_digests(arch_objects: DataFrame) -> DataFrame:
    """Objects without a usable stored digest, with the digest of their bytes."""
    objects = archive_objects(with_content_digest(arch_objects))
    return objects.filter(catalog_digest_hex(F.col("checksum")).isNull()).select(
        "path", F.col("checksum").alias("stored"), F.col("content_sha256").alias("sha256")
    )


def content_digests(arch_objects: DataFrame) -> DataFrame:
    """Per object path: the SHA-256 of the stored bytes."""
    hashed = with_content_digest(arch_objects, where=F.lit(True))
    return archive_objects(hashed).select("path", "content_sha256")


def object_bytes(arch_objects: DataFrame, paths: DataFrame) -> DataFrame:
    """Stored bytes of the objects whose path is in `paths` (column `path`), one row per path.

    Few paths are sent to where the bytes are.  Otherwise both sides meet on the path, and if `paths` comes
    from a filter on a stored table, a runtime Bloom filter drops other objects before their bytes move.
    """
    rows = arch_objects.select(object_path(F.col("collection"), F.col("name")).alias("path"), "content")
    return rows.join(paths.select("path").distinct(), "path").dropDuplicates(["path"])


def stale_catalog_digests(arch_objects: DataFrame) -> DataFrame:
    """Objects whose stored digest decodes but disagrees with the SHA-256 of their stored bytes.

    A stale stored digest is trusted by every checksum comparison, so a file
    that matches the source is copied again and a damaged copy can pass;
    this audit finds such objects, each once however often it is listed.  Objects without a usable stored digest
    are left to `compute_missing_catalog_digests`.
    """
    stored = catalog_digest_hex(F.col("checksum"))
    objects = archive_objects(with_content_digest(arch_objects, where=stored.isNotNull()))
    return objects.select("path", stored.alias("stored_sha256"), "content_sha256").filter(
        F.col("stored_sha256").isNotNull() & (F.col("stored_sha256") != F.col("content_sha256"))
    ).distinct()
