"""Truth tables of hierarchical path rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from seqferry.operators.rules import Rule, RuleSet, apply_file_rules, dir_verdict, file_verdict, find_rule_conflicts, load_rules


def rules(*specs):
    out = []
    for pos, spec in enumerate(specs, 1):
        sign, rest = spec[0], spec[1:].strip()
        folder, _, regex = rest.partition(" ")
        out.append(Rule(pos, sign == "+", folder, regex or None))
    return RuleSet(out)


def verdicts(spark, paths, rule_list, kind="file"):
    df = spark.createDataFrame([(p,) for p in paths], "rel_path string")
    fn = file_verdict if kind == "file" else dir_verdict
    return {r.rel_path: r.v for r in df.select("rel_path", fn(F.col("rel_path"), rule_list).alias("v")).collect()}


# Folders and files as sequencers write them; all made up for the tests.
CASES = [
    ((), {"RunInfo.xml": True, "Data/Intensities/s_1.locs": True}),
    (("+ /",), {"RunInfo.xml": True, "Data/Intensities/s_1.locs": True}),
    (("- /",), {"RunInfo.xml": False, "Data/Intensities/s_1.locs": False}),
    (("+ /", "- Thumbnail_Images/"), {"Thumbnail_Images/L001/a.jpg": False, "Thumbnail_Images_old/a.jpg": True}),
    (("- /", r"+ Data/Intensities/BaseCalls/ .*\.bcl", "+ InterOp/", "- InterOp/C1.1/"),
     {"Data/Intensities/BaseCalls/s_1.bcl": True, "Data/Intensities/BaseCalls/s_1.stats": False,
      "InterOp/QMetricsOut.bin": True, "InterOp/C1.1/QMetricsOut.bin": False, "InterOpen/x.bin": False}),
    (("+ /", r"- Logs/ .*\.tmp", "- Recipe/", "+ Recipe/kept/"),
     {"Logs/run.tmp": False, "Logs/run.log": True, "Recipe/kept/r.xml": True, "Recipe/r.xml": False}),
    (("- /", "- Config/", r"+ Config/ .*\.cfg"), {"Config/effective.cfg": True, "Config/effective.xml": False}),
    (("+ /", "- Logs/", "+ Logs/ .*"), {"Logs/a.log": True, "Logs/old/a.log": False, "Other/a.log": True}),
    (("+ Logs/", "- Logs/"), {"Logs/a.log": True}),
    (("- ./ .*",), {"RunInfo.xml": True}),
    (("- / .*",), {"RunInfo.xml": False, "Logs/a.log": True}),
    ((r"+ Logs/ .*\.LOG",), {"Logs/a.log": True}),
]


@pytest.mark.parametrize("specs,expected", CASES)
def test_file_rules(spark, specs, expected):
    assert verdicts(spark, list(expected), rules(*specs)) == expected


def test_directory_rules(spark):
    got = verdicts(spark, ["A", "A/B", "A/B/C", "X"], rules("- /", "+ A/B/"), kind="dir")
    assert got == {"A": False, "A/B": True, "A/B/C": True, "X": False}


def test_rule_order_matters_only_among_equal_depths(spark):
    got = verdicts(spark, ["A/B/C"], rules("+ A/B/", "- A/"), kind="dir")
    assert got == {"A/B/C": True}


def test_conflicting_file_rules(spark):
    files = spark.createDataFrame([("r", "Notes/sp ace.txt"), ("r", "Notes/a.txt"), ("r", "b.txt")],
                                  "dataset string, rel_path string")
    out = find_rule_conflicts(files, rules("+ /", "- Notes/", r"+ Notes/ .*\.txt", "- Notes/ sp ace.*")).collect()
    assert [(r.rel_path, r.n_rules, r.has_exclude) for r in out] == [("Notes/sp ace.txt", 2, True)]
    verdict = verdicts(spark, ["Notes/sp ace.txt", "Notes/a.txt"],
                       rules("+ /", "- Notes/", r"+ Notes/ .*\.txt", "- Notes/ sp ace.*"))
    assert verdict == {"Notes/sp ace.txt": False, "Notes/a.txt": True}


def test_a_hundred_thousand_rules(spark):
    table = spark.range(100_000).selectExpr(
        "'many' AS rule_set", "id AS pos", "id % 2 = 0 AS include", "concat('Lane', id div 100, '/Tile', id, '/') AS dir",
        r"IF(id % 10 = 9, '.*\\.tmp', NULL) AS file_regex")
    files = spark.range(200_000).selectExpr("concat('Lane', id div 100, '/Tile', id, IF(id % 3 = 0, '/deep/er/a.tmp', '/a.tmp')) AS rel_path", "id")
    rows = apply_file_rules(files, load_rules(table, "many")).filter("included").selectExpr("count(*) AS n", "sum(id) AS ids").first()
    # Odd numbers below 100,000 are excluded, except that a rule for names ending in 9 says nothing about folders further below.
    kept = [n for n in range(200_000) if n >= 100_000 or n % 2 == 0 or (n % 10 == 9 and n % 3 == 0)]
    assert (rows.n, rows.ids) == (len(kept), sum(kept))
