"""The trie of shared conversation prefixes, built as a burst trie.

A turn becomes a fixed-width id, a conversation the string of its turns' ids.  Containers hold
the conversations below one node, the head.  A container that is too large bursts: the turns that all its
conversations share become nodes, and the next turn decides the new container.  What is left is sorted
and swept into nodes, many containers to a task.  No container grows with the corpus, and
equal conversations count as one from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import batched, chain, groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqferry.session import new_work_dir

# A turn's id: the MD5 of role and text, then the text's length, both in hex digits.
DIGEST, LENGTH = 32, 8
WIDTH = DIGEST + LENGTH
# Turns that a container holds before it bursts, unless it holds one conversation only.
CONTAINER = 4096
# Conversation ids that are joined to one text before they are hashed.
JOINED = 50_000
NODES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
         "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
COLUMNS = [column.split()[0] for column in NODES.split(", ")]
NOBODY = hashlib.sha256(b"").hexdigest()


def conversation_strings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation as the string of its turns' ids, in the order of turn (null first): conv_id, ids.

    `conversations` (conv_id) may name some that have no turn.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    # The role's length keeps role and text apart.
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.concat(digest, F.lpad(F.hex(F.length(text)), LENGTH, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long").alias("turn"), turn.alias("id")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["id"])
    return rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_join(ordered, "").alias("ids"))


def hash_members(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of every `key`: columns key, ends_sha256.

    Ids are sorted and joined in ranges first, so a key with a third of all conversations is split over many tasks;
    only the joined texts of a key meet in one task, as a stream.
    """

    def runs(batches: Iterator[pd.DataFrame], value: str) -> Iterator[tuple[str, Iterator]]:
        rows = (row for batch in batches for row in zip(batch["key"], batch[value], strict=True))
        return groupby(rows, key=itemgetter(0))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, rows in runs(batches, "conv_id"):
            for part in batched((conv_id for _, conv_id in rows), JOINED):
                yield pd.DataFrame({"key": [key], "least": [part[0]], "ids": [",".join(map(str, part))]})

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for key, rows in runs(batches, "ids"):
            state = hashlib.sha256(next(rows)[1].encode())
            for _, ids in rows:
                state.update(b"," + ids.encode())
            yield pd.DataFrame({"key": [key], "ends_sha256": [state.hexdigest()]})

    joined = members.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInPandas(join, "key string, least bigint, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "least").mapInPandas(digest, "key string, ends_sha256 string")


def distinct_conversations(strings: DataFrame) -> DataFrame:
    """Equal conversations as one row: ids, n_convs, conv_id (the smallest), ends_sha256."""
    groups = strings.groupBy("ids").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
    alone = F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)
    several = groups.where("n_convs > 1").withColumn("key", F.md5("ids"))
    hashes = hash_members(strings.join(several.select("ids", "key"), "ids").select("key", "conv_id"))
    return groups.where("n_convs = 1").withColumn("ends_sha256", alone).unionByName(several.join(hashes, "key").drop("key"))


def burst(items: DataFrame, folder: str, container: int) -> tuple[DataFrame, DataFrame]:
    """Splits containers until each holds at most `container` turns or a single conversation.

    Returns the conversations in the containers left, and the containers that burst, with `chain`, the string of the
    turns that all their conversations share.  Both have head (name of the container), depth (of its head), above
    (conv_id of the node above) and path (the containers above).
    """
    spark = items.sparkSession
    items.select("*", F.lit("").alias("head"), F.lit(0).alias("depth"), F.lit(None).cast("bigint").alias("above"), F.array().cast("array<string>").alias("path")).write.parquet(f"{folder}/items-0")
    left, heads, rounds = [], [], 0
    turn = lambda ids, i: F.substr(ids, (i - 1) * WIDTH + 1, F.lit(WIDTH))
    while True:
        held = spark.read.parquet(f"{folder}/items-{rounds}")
        stats = held.groupBy("head", "depth", "above", "path").agg(
            F.sum(F.length("ids") / WIDTH - F.col("depth")).alias("turns"), F.count(F.lit(1)).alias("items"), F.sum("n_convs").alias("n_convs"),
            F.min("conv_id").alias("conv_id"), F.min(F.struct("ids", "ends_sha256")).alias("low"), F.max("ids").alias("high"))
        # What the lowest and the highest conversation share, all between them share.
        low = F.col("low.ids")
        differ = F.filter(F.sequence(F.lit(1), (F.length(low) / WIDTH).cast("int") + 1), lambda i: turn(low, i) != turn(F.col("high"), i))
        shared = F.substr(low, F.lit(1), (F.get(differ, F.lit(0)) - 1) * WIDTH)
        large = stats.where((F.col("turns") > container) & (F.col("items") > 1)).withColumn("chain", shared)
        ends = F.when(F.col("low.ids") == F.col("chain"), F.col("low.ends_sha256")).otherwise(NOBODY)
        large.select("head", "depth", "above", "path", "n_convs", "conv_id", "chain", ends.alias("ends_sha256")).write.parquet(f"{folder}/heads-{rounds}")
        heads.append(spark.read.parquet(f"{folder}/heads-{rounds}"))
        left.append(held.join(heads[-1].select("head"), "head", "left_anti"))
        if heads[-1].isEmpty():
            return reduce(DataFrame.unionByName, left), reduce(DataFrame.unionByName, heads)
        rounds += 1
        below = F.length("chain") + WIDTH
        deeper = held.join(heads[-1].select("head", "chain", F.col("conv_id").alias("of_chain")), "head").where("length(ids) > length(chain)")
        deeper.select(*items.columns, F.md5(F.substr("ids", F.lit(1), below)).alias("head"), (below / WIDTH).cast("int").alias("depth"),
                      F.col("of_chain").alias("above"), F.concat("path", F.array("head")).alias("path")).write.parquet(f"{folder}/items-{rounds}")


def text_length(ids: str, depth: int) -> int:
    """Length of the text of the turn at `depth`; the root has none."""
    return int(ids[depth * WIDTH - LENGTH : depth * WIDTH], 16) if depth else 0


def sweep(conversations: list[tuple[str, int, int, str]], depth: int, above: int | None) -> list[tuple]:
    """The nodes of one container, its head first, from its conversations (ids, n_convs, conv_id, ends_sha256) in sorted order."""
    nodes: list[list] = []  # place of the parent, conv_id, depth, n_convs, n_children, n_leaves, ends_sha256, length, saved below
    branch: list[int] = []  # places of the open nodes, from the head down
    before = ""
    for ids, n_convs, conv_id, ends in conversations:
        shared = depth
        while branch and before[shared * WIDTH : (shared + 1) * WIDTH] == ids[shared * WIDTH : (shared + 1) * WIDTH] != "":
            shared += 1
        del branch[shared - depth + 1 :]
        for level in range(depth + len(branch), len(ids) // WIDTH + 1):
            nodes.append([branch[-1] if branch else None, conv_id, level, 0, 0, 0, NOBODY, text_length(ids, level), 0])
            branch.append(len(nodes) - 1)
        own = nodes[branch[-1]]
        own[1], own[3], own[6] = min(own[1], conv_id), n_convs, ends
        before = ids
    for node in reversed(nodes):  # children stand behind their parents
        node[5] = node[5] or 1
        node[8] += node[7] * (node[3] - 1)
        if node[0] is not None:
            parent = nodes[node[0]]
            parent[1], parent[3], parent[4] = min(parent[1], node[1]), parent[3] + node[3], parent[4] + 1
            parent[5], parent[8] = parent[5] + node[5], parent[8] + node[8]
    return [(n[1], n[2], above if n[0] is None else nodes[n[0]][1], n[3], n[4], n[5], n[8], n[6]) for n in nodes]


def _sweep_containers(left: DataFrame) -> DataFrame:
    """The nodes of all containers; the row of a head also has its container's path."""

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, members in groupby(rows, key=lambda row: row.head):
            first = next(members)
            above = None if pd.isna(first.above) else int(first.above)
            found = sweep([(r.ids, r.n_convs, r.conv_id, r.ends_sha256) for r in chain([first], members)], first.depth, above)
            table = pd.DataFrame(found, columns=COLUMNS).astype({"parent_conv_id": "Int64"})
            yield table.assign(path=[first.path] + [None] * (len(found) - 1))

    return left.repartition("head").sortWithinPartitions("head", "ids").mapInPandas(nodes, f"{NODES}, path array<string>")


def _chain_nodes(heads: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes of the containers that burst: one for every turn their conversations share.

    What lies below them is added up from the heads of all containers underneath.
    """
    depths = F.sequence(F.greatest("depth", F.lit(1)), F.greatest((F.length("chain") / WIDTH).cast("int"), F.lit(1)))
    length = lambda d: F.coalesce(F.conv(F.substr("chain", d * WIDTH - LENGTH + 1, F.lit(LENGTH)), 16, 10).cast("long"), F.lit(0))
    saved = F.aggregate(depths, F.lit(0).cast("long"), lambda total, d: total + length(d)) * (F.col("n_convs") - 1)
    own = heads.select("path", "head", F.lit(0).cast("long").alias("n_leaves"), saved.alias("saved_tokens"))
    tops = own.unionByName(swept.where("path is not null").select("path", F.lit(None).cast("string").alias("head"), "n_leaves", "saved_tokens"))
    above = tops.select(F.posexplode("path").alias("place", "over"), (F.size("path") - 1).alias("last"), "n_leaves", "saved_tokens")
    parts = above.select("over", (F.col("place") == F.col("last")).cast("long").alias("n_children"), "n_leaves", "saved_tokens").unionByName(
        own.select(F.col("head").alias("over"), F.lit(0).cast("long").alias("n_children"), "n_leaves", "saved_tokens"))
    totals = parts.groupBy(F.col("over").alias("head")).agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                last = len(row.chain) // WIDTH
                saved, above, found = row.saved_tokens, None if pd.isna(row.above) else int(row.above), []
                for depth in range(row.depth, last + 1):
                    ending = depth == last
                    found.append((row.conv_id, depth, above, row.n_convs, row.n_children if ending else 1, row.n_leaves, saved, row.ends_sha256 if ending else NOBODY))
                    saved, above = saved - text_length(row.chain, depth) * (row.n_convs - 1), row.conv_id
                yield pd.DataFrame(found, columns=COLUMNS).astype({"parent_conv_id": "Int64"})

    return heads.join(totals, "head").mapInPandas(nodes, NODES)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, container: int = CONTAINER) -> DataFrame:
    """One row per distinct sequence of first turns: the conversations that share it, and what sharing saves.

    `turns` has conv_id, turn, role and text; a null role or text is empty, rows without conv_id are no turns, and turns with
    equal numbers are ordered by a hash of what they hold.  `conversations` (conv_id) may name some without turns.  The
    smallest conv_id below a node names it.  Columns: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (characters of repeated texts in the subtree) and ends_sha256 (hash of the ids of the conversations that end here).
    A conversation must fit one row, at 40 bytes a turn.  No conversations give no rows.
    """
    spark = turns.sparkSession
    folder = new_work_dir(spark, "prefix-trie")
    conversation_strings(turns, conversations).write.parquet(f"{folder}/strings")
    left, heads = burst(distinct_conversations(spark.read.parquet(f"{folder}/strings")), folder, container)
    _sweep_containers(left).write.parquet(f"{folder}/swept")
    swept = spark.read.parquet(f"{folder}/swept")
    return swept.drop("path").unionByName(_chain_nodes(heads, swept))
