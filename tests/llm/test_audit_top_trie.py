"""The filter audit, the top-k search and the prefix trie against brute-force versions.

All texts, vectors and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from seqferry.llm import filter_audit, prefix_trie, top_scores


def audited_rows():
    rng = random.Random(5)
    words = ["a", "B", "cé", "d#", "EE", "f"] + [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words[: rng.choice([3, 5, 306])], k=rng.choice([0, 3, 199, 200, 260]))) for _ in range(60)]
    texts += [None, "", "", " \t", texts[0], texts[0], texts[7], "x\n" * 300]
    return [(i, t, rng.choice([None, "", "s", "t"]), 1) for i, t in enumerate(texts)]


def test_filter_audit(spark):
    rows = audited_rows()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 75, 3)] + [(1, None, None)]
    fails, seen = {}, set()
    for i, text, _, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails[i] = {c for c, failed in zip("ABCDE", [
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            bool(re.search("[#$%&*|]", text)), text in seen], strict=True) if failed}
        seen.add(text)
    good, toxic = ({i for i, *marks in labels if marks[place] == 1} for place in (0, 1))
    expected, removed_by = {}, defaultdict(int)
    for part in ("", "s", "t"):
        docs = [i for i, _, source, _ in rows if (source or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(docs)
            for step, letter in enumerate(order, 1):
                failing = {i for i in docs if letter in fails[i]}
                gone = failing & left
                left -= gone
                removed_by[part, letter] += len(gone)
                expected[part, order, step] = (len(left), len(gone), len(failing - gone), sum(fails[i] == {letter} for i in docs), len(gone & good), len(gone & toxic))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, bits int").repartition(3)
    table = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_filters(docs, table).collect()
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r[3:9]) for r in got} == expected
    assert len(got) == len(expected)
    assert all(r["shapley"] == removed_by[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    assert filter_audit.audit_filters(docs.limit(0), table).count() == 0


@pytest.mark.parametrize("spread", [1.0, 1e4, 3e5])
def test_top_scores(spark, monkeypatch, spread):
    """Groups of like vectors, equal vectors, odd rows; each spread needs another precision."""
    monkeypatch.setattr(top_scores, "CANDIDATES", 200)
    monkeypatch.setattr(top_scores, "QUERIES", 7)
    monkeypatch.setattr(top_scores, "TOGETHER", 2)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = spread * (centres[rng.integers(0, 12, 700)] + 0.1 * rng.normal(size=(700, 16)))
    vectors[100:160] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(700, None), (705, [1.0, None]), (710, [float("nan")] * 16), (715, [float("inf")] * 16), (None, [1.0] * 16)]
    whole = np.floor(256 * vectors).astype(np.int64).astype(object)
    expected = []
    for q in range(0, 700, 5):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(3)
    asked = table.where("vec_id % 5 = 0")
    assert sorted(map(tuple, top_scores.find_top(asked, table).collect())) == expected
    few = table.where("vec_id < 3")
    assert top_scores.find_top(few, few).count() == 6
    assert top_scores.find_top(table.where("vec_id < 0"), table).count() == 0


def test_shorter_vectors_count_as_filled_up(spark):
    table = spark.createDataFrame([(1, [1.0, 1.0]), (2, [2.0]), (3, []), (4, [0.0, 3.0])], "vec_id bigint, embedding array<double>")
    got = [tuple(r) for r in top_scores.find_top(table.where("vec_id = 1"), table, scale=1).orderBy("rank").collect()]
    assert got == [(1, 1, 4, 3), (1, 2, 2, 2), (1, 3, 3, 0)]


def chats():
    """Chats that share beginnings of all lengths; one is a beginning of others, many are equal."""
    rng = random.Random(9)
    chats = {0: [], 1: [("", "")], 2: [("user", "")]}
    for i in range(3, 160):
        start = chats[rng.randrange(i)]
        chats[i] = start[: rng.randint(0, len(start))] + [(rng.choice(["user", "assistant"]), rng.choice("abcdé") * rng.randint(0, 3)) for _ in range(rng.randint(0, 4))]
    long = [("user", str(i)) for i in range(50)]
    return chats | {i: long for i in range(200, 260)} | {300: long[:49], 301: long + [("user", "end")]}


@pytest.mark.parametrize("container", [3, 60, 4096])
def test_prefix_trie(spark, monkeypatch, container):
    monkeypatch.setattr(prefix_trie, "JOINED", 7)
    conversations = chats()
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in conversations.items():
        ends[tuple(turns)].append(i)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    below = defaultdict(lambda: [0, 0, 0])  # children, leaves, saved
    for node in sorted(members, key=len, reverse=True):
        own = below[node]
        own[1] = own[1] or 1
        own[2] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            parent = below[node[:-1]]
            parent[0], parent[1], parent[2] = parent[0] + 1, parent[1] + own[1], parent[2] + own[2]
    expected = [(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), *below[node],
                 hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items()]
    rows = [(i, place, role or None, text or None, 1) for i, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    rows = [(i, None if place == 0 else place, *rest) for i, place, *rest in rows] + [(None, 0, "user", "of no conversation", 1)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    got = prefix_trie.build_trie(turns, ids, container)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_no_conversations_give_no_trie(spark):
    assert prefix_trie.build_trie(spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")).count() == 0
