"""Checksum manifests: text, generic JSON and sample delivery documents.

Each reader turns one manifest row into one row per listed file.  A defect
becomes an `error` value on a row, never an exception, so a bad manifest only
rejects its own run.  A JSON document is split into the texts of its items,
and each item is read as a variant of its own, so documents may be of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.digests import base64_to_hex
from ..functions.paths import has_unsafe_segment, strip_dot_slash

MANIFEST_KEY = ["manifest_path", "dataset"]


def _of_format(manifest_files: DataFrame, fmt: str) -> DataFrame:
    return manifest_files.filter((F.lower("format") == fmt) & F.col("body").isNotNull())


def _vget(v: str, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(F.col(v), path, type_)


_FIELDS = (
    "collection variant, checksum_format variant, version variant, checksum_encoding variant, "
    "objects array<string>, samples array<string>"
)
_STRICT = {"columnNameOfCorruptRecord": "_bad", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(df: DataFrame) -> DataFrame:
    """Adds `doc`, the known fields of the body with list items as text, and `is_object`, whether it is one JSON object.

    Of a field named twice the last counts, as the session's settings say for variants.
    """
    checked = F.from_json("body", "_bad string", _STRICT)
    # Reading stops behind the first value, so a second item of a list shows whether anything follows it.
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(', "end"]')), "array<string>", _STRICT)
    alone = (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == "end")
    return df.withColumn("doc", F.from_json("body", _FIELDS, _STRICT)).withColumn(
        "is_object", checked.isNotNull() & checked["_bad"].isNull() & F.coalesce(alone, F.lit(False))
    )


def parse_text_manifests(manifest_files: DataFrame) -> DataFrame:
    """One row per line of every text manifest: digest and path, or why the line is bad.

    Lines are split at LF (a final empty piece is no line) and lose trailing
    white space.  A line must split at two spaces into exactly two non-empty
    parts; the path gets `/` for `\\` and loses leading `./`.
    """
    pieces = F.split("body", "\n", -1)
    # Only the list itself is exploded: a column of the whole text beside it would be repeated for every line.
    text = _of_format(manifest_files, "text").select(
        *MANIFEST_KEY, F.when(F.endswith("body", F.lit("\n")) | (F.col("body") == ""), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces).alias("_lines")
    )
    lines = text.select(*MANIFEST_KEY, F.posexplode("_lines").alias("pos", "line"))
    parts = F.split(F.regexp_replace("line", r"\s+\z", ""), "  ", -1)
    well_formed = (F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != "")
    rel_path = strip_dot_slash(F.translate(F.get(parts, 1), "\\", "/"))
    return lines.select(
        *MANIFEST_KEY,
        F.col("pos").cast("bigint").alias("pos"),
        F.when(well_formed, rel_path).alias("rel_path"),
        F.when(well_formed, F.lower(F.get(parts, 0))).alias("sha256"),
        F.when(~well_formed, F.lit("bad_line"))
        .when(has_unsafe_segment(rel_path), F.lit("unsafe_path"))
        .alias("error"),
    )


def parse_json_manifests(manifest_files: DataFrame) -> DataFrame:
    """One row per `dataobject` item of every generic JSON manifest, digest as lower-case hex."""
    docs = _parsed(_of_format(manifest_files, "json"))
    malformed = docs.filter(~F.col("is_object")).select(
        *MANIFEST_KEY,
        F.lit(-1).cast("bigint").alias("pos"),
        F.lit(None).cast("string").alias("rel_path"),
        F.lit(None).cast("string").alias("sha256"),
        F.lit("malformed").alias("error"),
    )
    listed = docs.filter("is_object").select(
        *MANIFEST_KEY, _vget("doc.checksum_encoding", "$", "string").alias("encoding"), F.col("doc.objects").alias("objects")
    )
    items = listed.select(*MANIFEST_KEY, "encoding", F.posexplode("objects").alias("pos", "item")).withColumn("item", F.try_parse_json("item"))
    checksum = F.try_variant_get("item", "$.checksum", "string")
    objects = items.filter(F.try_variant_get("item", "$.type", "string") == "dataobject").select(
        *MANIFEST_KEY,
        F.col("pos").cast("bigint").alias("pos"),
        strip_dot_slash(F.translate(F.try_variant_get("item", "$.path", "string"), "\\", "/")).alias("rel_path"),
        F.when(F.col("encoding") == "base64", base64_to_hex(checksum)).otherwise(F.lower(checksum)).alias("sha256"),
        F.lit(None).cast("string").alias("error"),
    )
    return malformed.unionByName(objects)


def parse_sample_manifests(manifest_files: DataFrame) -> DataFrame:
    """One row per read file of every sample delivery manifest, with its path inside the run."""
    docs = _parsed(_of_format(manifest_files, "samples"))
    malformed = docs.filter(~F.col("is_object")).select(
        *MANIFEST_KEY,
        F.lit(-1).cast("bigint").alias("sample_pos"),
        F.lit(-1).cast("bigint").alias("pair_pos"),
        F.lit(None).cast("string").alias("samplename"),
        F.lit(None).cast("double").alias("read"),
        F.lit(None).cast("string").alias("rel_path"),
        F.lit(None).cast("string").alias("sha256"),
        F.lit("malformed").alias("error"),
    )
    samples = docs.filter("is_object").select(
        *MANIFEST_KEY, F.posexplode("doc.samples").alias("sample_pos", "sample")
    ).withColumn("sample", F.try_parse_json("sample"))
    fields = samples.select(
        *MANIFEST_KEY,
        "sample_pos",
        F.try_variant_get("sample", "$.samplename", "string").alias("samplename"),
        F.try_variant_get("sample", "$.flowcellid", "string").alias("flowcell"),
        F.try_variant_get("sample", "$.pairs", "array<variant>").alias("pairs"),
    )
    pairs = fields.select(*MANIFEST_KEY, "sample_pos", "samplename", "flowcell", F.posexplode("pairs").alias("pair_pos", "pair"))
    folder = F.try_variant_get("pair", "$.path", "string")
    filename = F.try_variant_get("pair", "$.filename", "string")
    in_folder = F.concat(folder, F.when(folder.endswith("/"), F.lit("")).otherwise(F.lit("/")), filename)
    rel_path = F.when(folder.isNull(), F.concat(F.lit("raw_sequences/"), F.col("flowcell"), F.lit("/"), filename)).otherwise(
        in_folder
    )
    rows = pairs.select(
        *MANIFEST_KEY,
        F.col("sample_pos").cast("bigint").alias("sample_pos"),
        F.col("pair_pos").cast("bigint").alias("pair_pos"),
        "samplename",
        F.try_variant_get("pair", "$.read", "double").alias("read"),
        F.translate(rel_path, "\\", "/").alias("rel_path"),
        F.lower(F.try_variant_get("pair", "$.checksum", "string")).alias("sha256"),
        F.lit(None).cast("string").alias("error"),
    )
    return malformed.unionByName(rows)


def parse_manifests(manifest_files: DataFrame) -> DataFrame:
    """Rows of all three readers in one shape: manifest, format, position, path, digest, error."""
    text = parse_text_manifests(manifest_files).withColumn("format", F.lit("text"))
    js = parse_json_manifests(manifest_files).withColumn("format", F.lit("json"))
    samples = parse_sample_manifests(manifest_files).select(
        *MANIFEST_KEY,
        # Order within a sample document; only needed to rank repeated paths.
        (F.col("sample_pos") * F.lit(1 << 32) + F.col("pair_pos")).alias("pos"),
        "rel_path",
        "sha256",
        "error",
        F.lit("samples").alias("format"),
    )
    return text.unionByName(js).unionByName(samples)


def parsed_manifest_list(manifest_files: DataFrame) -> DataFrame:
    """Manifests that a reader accepts: a known format and a readable body."""
    return manifest_files.filter(
        F.lower("format").isin("text", "json", "samples") & F.col("body").isNotNull()
    ).select(*MANIFEST_KEY, F.lower("format").alias("format"))


# --- schema checks ---------------------------------------------------------

_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\(\d+,0\))$"


def _type_of(v: Column) -> Column:
    return F.schema_of_variant(v)


def _missing(v: Column) -> Column:
    return v.isNull()


def _violation(cond: Column, label: str) -> Column:
    return F.when(cond, F.lit(label))


def _lacks(name: str):
    """Predicate on a variant object: the field is absent."""
    return lambda item: F.try_variant_get(item, f"$.{name}", "variant").isNull()


def _has_space(name: str):
    return lambda item: F.coalesce(F.try_variant_get(item, f"$.{name}", "string").contains(" "), F.lit(False))


def _in_pairs(pairs_of, predicate):
    """Predicate on a sample: some of its pairs satisfy `predicate`."""
    return lambda sample: F.exists(pairs_of(sample), predicate)


def _json_violations() -> Column:
    field = {f: F.col(f"doc.{f}") for f in ("collection", "checksum_format", "version", "checksum_encoding")}
    has_objects = F.array_contains("fields", "objects")
    checks: list[Column] = []
    for name, value in field.items():
        checks.append(_violation(_missing(value), f"missing:{name}"))
    checks.append(_violation(~has_objects, "missing:objects"))
    for name in ("collection", "checksum_format", "checksum_encoding"):
        checks.append(_violation(field[name].isNotNull() & (_type_of(field[name]) != "STRING"), f"type:{name}"))
    checks.append(_violation(field["version"].isNotNull() & ~_type_of(field["version"]).rlike(_INTEGER_TYPES), "type:version"))
    checks.append(_violation(has_objects & F.col("doc.objects").isNull(), "type:objects"))
    fmt = _vget("doc.checksum_format", "$", "string")
    enc = _vget("doc.checksum_encoding", "$", "string")
    checks.append(_violation(field["checksum_format"].isNotNull() & ~F.coalesce(
        (_type_of(field["checksum_format"]) == "STRING") & (fmt == "sha256"), F.lit(False)), "enum:checksum_format"))
    checks.append(_violation(field["checksum_encoding"].isNotNull() & ~F.coalesce(
        (_type_of(field["checksum_encoding"]) == "STRING") & enc.isin("hex", "base64"), F.lit(False)),
        "enum:checksum_encoding"))
    objects = F.col("items")
    for name in ("path", "checksum", "type"):
        checks.append(_violation(F.exists(objects, _lacks(name)), f"missing:objects.{name}"))
    checks.append(_violation(F.exists(objects, lambda o: F.try_variant_get(o, "$.type", "variant").isNotNull()
                                      & ~F.coalesce(F.try_variant_get(o, "$.type", "string").isin("dataobject", "collection")
                                                    & (_type_of(F.try_variant_get(o, "$.type", "variant")) == "STRING"),
                                                    F.lit(False))),
                             "enum:objects.type"))

    def bad_metadata(o: Column) -> Column:
        items = F.coalesce(F.try_variant_get(o, "$.metadata", "array<variant>"), F.array().cast("array<variant>"))
        return F.exists(items, lambda m: F.try_variant_get(m, "$.attr", "variant").isNull()
                        | F.try_variant_get(m, "$.value", "variant").isNull()
                        | F.try_variant_get(m, "$.units", "variant").isNull())

    checks.append(_violation(F.exists(objects, bad_metadata), "missing:metadata"))
    return F.array(*checks)


def _sample_violations() -> Column:
    samples = F.col("items")
    checks: list[Column] = [_violation(~F.array_contains("fields", "samples"), "missing:samples")]
    for name in ("samplename", "order", "flowcellid", "sequencer", "pairs"):
        checks.append(_violation(F.exists(samples, _lacks(name)), f"missing:samples.{name}"))

    def pairs_of(s: Column) -> Column:
        return F.coalesce(F.try_variant_get(s, "$.pairs", "array<variant>"), F.array().cast("array<variant>"))

    def bad_count(s: Column) -> Column:
        p = F.try_variant_get(s, "$.pairs", "array<variant>")
        return p.isNotNull() & ((F.size(p) < 1) | (F.size(p) > 4))

    checks.append(_violation(F.exists(samples, bad_count), "count:pairs"))
    for name in ("filename", "checksum", "read"):
        checks.append(_violation(F.exists(samples, _in_pairs(pairs_of, _lacks(name))), f"missing:pairs.{name}"))
    for name in ("path", "filename"):
        checks.append(_violation(F.exists(samples, _in_pairs(pairs_of, _has_space(name))), f"pattern:{name}"))
    checks.append(_violation(F.exists(samples, lambda s: F.exists(
        pairs_of(s), lambda p: F.try_variant_get(p, "$.checksum", "variant").isNotNull()
        & ~F.coalesce(F.try_variant_get(p, "$.checksum", "string").rlike(r"^[0-9a-f]{64}\z"), F.lit(False)))),
        "pattern:checksum"))
    as_json = F.transform(samples, lambda s: F.to_json(s))
    checks.append(_violation(F.size(F.array_distinct(as_json)) < F.size(as_json), "unique:samples"))
    checks.append(_violation(F.exists(samples, lambda s: F.size(F.array_distinct(F.transform(pairs_of(s), lambda p: F.to_json(p))))
                                      < F.size(pairs_of(s))), "unique:pairs"))
    return F.array(*checks)


def validate_manifests(manifest_files: DataFrame) -> DataFrame:
    """Every schema violation of each JSON and sample manifest, one row per distinct violation."""
    docs = manifest_files.filter(F.lower("format").isin("json", "samples")).withColumn("_fmt", F.lower("format"))
    unreadable = docs.filter(F.col("body").isNull()).select(*MANIFEST_KEY, F.lit("unreadable").alias("violation"))
    parsed = _parsed(docs.filter(F.col("body").isNotNull()))
    malformed = parsed.filter(~F.col("is_object")).select(*MANIFEST_KEY, F.lit("malformed").alias("violation"))
    items = F.coalesce(F.when(F.col("_fmt") == "json", F.col("doc.objects")).otherwise(F.col("doc.samples")), F.array().cast("array<string>"))
    read = parsed.filter("is_object").withColumn("fields", F.json_object_keys("body")).withColumn(
        "items", F.transform(items, lambda item: F.try_parse_json(item))
    )
    checked = read.select(
        *MANIFEST_KEY,
        F.explode(F.when(F.col("_fmt") == "json", _json_violations()).otherwise(_sample_violations())).alias("violation"),
    ).filter(F.col("violation").isNotNull())
    return unreadable.unionByName(malformed).unionByName(checked).distinct()
