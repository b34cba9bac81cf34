"""Manifest readers, schema checks and clean-up on small made-up manifests."""

from __future__ import annotations

import base64
import hashlib
import json

from seqferry.operators.manifest_checks import add_manifest_entry, resolve_manifest_duplicates
from seqferry.sources.manifests import (
    parse_json_manifests,
    parse_sample_manifests,
    parse_text_manifests,
    validate_manifests,
)

SCHEMA = "manifest_path string, dataset string, format string, body string, mtime bigint"
RUN = "/mnt/seq/x/240101_NV01_0001_AAA"


def manifests(spark, *rows):
    return spark.createDataFrame([(p, d, f, b, 0) for p, d, f, b in rows], SCHEMA)


def by_pos(df):
    return {r.pos: (r.rel_path, r.sha256, r.error) for r in df.collect()}


def test_text_lines(spark):
    body = "abc  file1   \nABC  sub\\dir/f2\r\n\n./x  ./a/b\nonly one\nd  /abs\ne  ../up\nf  a  b\ng   lead\n"
    got = by_pos(parse_text_manifests(manifests(spark, (f"{RUN}/sha256sums.txt", RUN, "TEXT", body))))
    assert got == {
        0: ("file1", "abc", None),
        1: ("sub/dir/f2", "abc", None),
        2: (None, None, "bad_line"),
        3: ("a/b", "./x", None),
        4: (None, None, "bad_line"),
        5: ("/abs", "d", "unsafe_path"),
        6: ("../up", "e", "unsafe_path"),
        7: (None, None, "bad_line"),
        8: (" lead", "g", None),
    }


def test_text_without_final_newline_and_empty(spark):
    df = manifests(spark, ("m1", RUN, "text", "h1  p1\nh2  p2"), ("m2", RUN, "text", ""), ("m3", RUN, "text", None))
    rows = parse_text_manifests(df).collect()
    assert sorted((r.manifest_path, r.pos, r.rel_path) for r in rows) == [("m1", 0, "p1"), ("m1", 1, "p2")]


def test_json_objects(spark):
    digest = hashlib.sha256(b"x").digest()
    doc = {"collection": "c", "checksum_format": "sha256", "version": 1, "checksum_encoding": "base64",
           "objects": [{"path": "d", "checksum": "", "type": "collection"},
                       {"path": "./d\\f", "checksum": base64.b64encode(digest).decode(), "type": "dataobject"},
                       {"path": "g", "checksum": "!!", "type": "dataobject", "metadata": [{"attr": "a"}]}]}
    df = manifests(spark, ("j", RUN, "Json", json.dumps(doc)), ("bad", RUN, "json", '{"objects": ['))
    got = {(r.manifest_path, r.pos): (r.rel_path, r.sha256, r.error) for r in parse_json_manifests(df).collect()}
    assert got == {("j", 1): ("d/f", digest.hex(), None), ("j", 2): ("g", None, None),
                   ("bad", -1): (None, None, "malformed")}
    violations = {(r.manifest_path, r.violation) for r in validate_manifests(df).collect()}
    assert violations == {("j", "missing:metadata"), ("bad", "malformed")}


def test_json_schema_violations(spark):
    doc = {"collection": 5, "checksum_format": "md5", "version": "1", "objects": [{"path": "a", "type": "file"}, {}]}
    df = manifests(spark, ("j", RUN, "json", json.dumps(doc)), ("n", RUN, "json", None))
    got = {r.violation for r in validate_manifests(df).filter("manifest_path = 'j'").collect()}
    assert got == {"type:collection", "enum:checksum_format", "type:version", "missing:checksum_encoding",
                   "missing:objects.path", "missing:objects.checksum", "missing:objects.type", "enum:objects.type"}
    assert [r.violation for r in validate_manifests(df).filter("manifest_path = 'n'").collect()] == ["unreadable"]


def test_sample_paths_and_checks(spark):
    good = "a" * 64
    doc = {"samples": [
        {"samplename": "liver-07", "order": "P22", "flowcellid": "HXW3K", "sequencer": "q",
         "pairs": [{"read": 1.0, "filename": "l7_R1.fastq.gz", "checksum": good.upper()},
                   {"read": 2.0, "path": "lane2/reads/", "filename": "l7_R2.fastq.gz", "checksum": good},
                   {"read": 3.0, "path": "p\\q", "filename": "sp ace", "checksum": "abc"}]},
        {"samplename": "S2", "flowcellid": "F", "sequencer": "q", "pairs": []}]}
    df = manifests(spark, ("s", RUN, "SAMPLES", json.dumps(doc)))
    rows = {(r.sample_pos, r.pair_pos): (r.rel_path, r.sha256, r.read) for r in parse_sample_manifests(df).collect()}
    assert rows == {(0, 0): ("raw_sequences/HXW3K/l7_R1.fastq.gz", good, 1.0), (0, 1): ("lane2/reads/l7_R2.fastq.gz", good, 2.0),
                    (0, 2): ("p/q/sp ace", "abc", 3.0)}
    got = {r.violation for r in validate_manifests(df).collect()}
    assert got == {"pattern:checksum", "pattern:filename", "missing:samples.order", "count:pairs"}


def test_duplicates_and_self_entry(spark):
    text = "h1  a\nh2  a\nh3  b\n"
    dup_json = json.dumps({"collection": "c", "checksum_format": "sha256", "version": 1, "checksum_encoding": "hex",
                           "objects": [{"path": "a", "checksum": "1", "type": "dataobject"},
                                       {"path": "a", "checksum": "2", "type": "dataobject"}]})
    self_json = json.dumps({"collection": "c", "checksum_format": "sha256", "version": 1, "checksum_encoding": "hex",
                            "objects": [{"path": "m.json", "checksum": "1", "type": "dataobject"}]})
    df = manifests(
        spark,
        (f"{RUN}/sums.txt", RUN, "text", text),
        (f"{RUN}/dup.json", RUN, "json", dup_json),
        (f"{RUN}/m.json", RUN, "json", self_json),
        ("/elsewhere/empty.txt", RUN, "text", ""),
        (f"{RUN}/empty.txt", RUN, "text", ""),
        (f"{RUN}/lists_self.txt", RUN, "text", "hh  lists_self.txt\n"),
    )
    resolved = {(r.manifest_path, r.rel_path): r.sha256 for r in resolve_manifest_duplicates(df).collect()}
    assert resolved == {(f"{RUN}/sums.txt", "a"): "h2", (f"{RUN}/sums.txt", "b"): "h3",
                        (f"{RUN}/m.json", "m.json"): "1", (f"{RUN}/lists_self.txt", "lists_self.txt"): "hh"}
    entries = {(r.manifest_path, r.rel_path): (r.sha256, r.status) for r in add_manifest_entry(df).collect()}
    assert entries == {
        (f"{RUN}/sums.txt", "a"): ("h2", "ok"), (f"{RUN}/sums.txt", "b"): ("h3", "ok"),
        (f"{RUN}/sums.txt", "sums.txt"): (None, "ok"),
        ("/elsewhere/empty.txt", None): (None, "empty"),
        (f"{RUN}/empty.txt", "empty.txt"): (None, "ok"),
        (f"{RUN}/lists_self.txt", "lists_self.txt"): ("hh", "ok"),
    }


def test_manifest_status_per_run(spark):
    from seqferry.operators.manifest_checks import manifest_status

    # Made-up runs: one manifest of each kind of defect, plus a clean one.
    runs = {name: f"/mnt/seq/x/{name}" for name in ("clean", "empty", "badline", "unsafe", "broken", "nomani")}
    entries = []
    for name, run in runs.items():
        entries.append((run, ".", True, 0, 1, True))
        if name != "nomani":
            entries.append((run, "sha256sums.txt", False, 10, 1, True))
    entries.append((runs["clean"], "a.txt", False, 1, 1, True))
    src = spark.createDataFrame(entries, "dataset string, rel_path string, is_dir boolean, size bigint, "
                                         "mtime bigint, readable boolean")
    bodies = {
        "clean": ("text", "aa  a.txt\nbb  gone.txt\n"),
        "empty": ("text", ""),
        "badline": ("text", "aa  a.txt\nno separator\n"),
        "unsafe": ("text", "aa  ../a.txt\n"),
        "broken": ("json", "{not json"),
    }
    mf = manifests(spark, *[(f"{runs[n]}/sha256sums.txt", runs[n], f, b) for n, (f, b) in bodies.items()])
    got = {r.dataset.rsplit("/", 1)[1]: (r.status, r.entries, r.missing_sources)
           for r in manifest_status(src, mf, "sha256sums.txt").collect()}
    assert got == {
        "clean": ("ok", 3, 1),
        "empty": ("ok", 1, 0),
        "badline": ("invalid", 0, 0),
        "unsafe": ("unsafe_path", 0, 0),
        "broken": ("invalid", 0, 0),
        "nomani": ("missing", 0, 0),
    }


def test_json_document_beyond_the_size_of_one_variant(spark, tmp_path):
    n = 1_000_000
    items = ",".join(f'{{"path":"folder/of/the/run/file_{i}","checksum":"{i:064x}","type":"dataobject"}}' for i in range(n))
    head = '{"collection":"run","checksum_format":"sha256","version":1,"checksum_encoding":"hex","objects":['
    (tmp_path / "large.json").write_text(f"{head}{items}]}}")
    assert (tmp_path / "large.json").stat().st_size > 128 * 1024 * 1024
    manifests = spark.read.text(str(tmp_path), wholetext=True).selectExpr(
        "'m.json' manifest_path", "'run' dataset", "'json' format", "value body"
    )
    rows = parse_json_manifests(manifests).selectExpr("count(*)", "count(error)", "count(distinct sha256)", "max(pos)").first()
    assert tuple(rows) == (n, 0, n, n - 1)
    assert validate_manifests(manifests).count() == 0


def test_items_that_name_a_field_twice_and_other_odd_documents(spark):
    bodies = [
        '{"objects":[{"type":"dataobject","path":"a","path":"b"}]}',
        '[{"objects":[]}]',
        "",
        '{"objects":[{"type":"dataobject"}',
        '{"objects":[null,1,"a",{"type":"dataobject","path":"./c"}]}',
        '{"objects":"a"}',
    ]
    rows = [(str(i), "run", "json", body) for i, body in enumerate(bodies)]
    manifests = spark.createDataFrame(rows, "manifest_path string, dataset string, format string, body string")
    found = {(r.manifest_path, r.pos, r.rel_path, r.error) for r in parse_json_manifests(manifests).collect()}
    assert found == {(str(i), -1, None, "malformed") for i in (1, 2, 3)} | {("0", 0, "b", None), ("4", 3, "c", None)}


def test_long_text_manifest_needs_memory_for_its_lines_only(spark):
    lines = 60_000
    body = "".join(f"{i:064x}  Data/{i}.bcl\n" for i in range(lines))
    got = parse_text_manifests(manifests(spark, (f"{RUN}/sha256sums.txt", RUN, "text", body)))
    assert got.agg({"pos": "max", "rel_path": "count"}).first().asDict() == {"max(pos)": lines - 1, "count(rel_path)": lines}
