"""Digest expressions: SHA-256 of bytes and stored catalog checksums as hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of a binary column; null for null content."""
    return F.sha2(content, 256)


def base64_to_hex(text: Column) -> Column:
    """Decode base64 text to lower-case hex, null when it does not decode to any bytes.

    Characters outside the base64 alphabet are ignored; the rest must be a
    whole number of padded four-character groups.
    """
    cleaned = F.regexp_replace(text, r"[^A-Za-z0-9+/=]", "")
    well_formed = cleaned.rlike(r"^[A-Za-z0-9+/]*={0,2}$") & (F.length(cleaned) % 4 == 0)
    decoded = F.lower(F.hex(F.try_to_binary(cleaned, F.lit("base64"))))
    return F.when(well_formed, F.nullif(decoded, F.lit("")))


def catalog_digest_hex(checksum: Column) -> Column:
    """A stored `algorithm:base64` checksum as lower-case hex.

    Null when the checksum is null, has no `:` prefix (a bare hex value
    counts as missing) or does not decode.
    """
    colon = F.instr(checksum, ":")
    return F.when(colon > 0, base64_to_hex(F.substr(checksum, colon + 1)))


def hex_to_catalog_checksum(hex_digest: Column) -> Column:
    """Lower-case hex SHA-256 rendered as the catalog's `sha2:<base64>` form."""
    return F.when(hex_digest.isNotNull(), F.concat(F.lit("sha2:"), F.base64(F.unhex(hex_digest))))
