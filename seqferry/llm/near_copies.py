"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Two shingle sets of similarity t or more differ in a bounded number of shingles.  The universe of shingles is split by
hash into more segments than that, by a scheme for each band of set sizes, so two such sets agree in a
whole segment.  Every set is indexed under its cheapest segments, the ones that fewest blocks of the
corpus have, and under just so many that one of them must be untouched.  Small sets, which may differ
in one shingle at most, are indexed as a whole and with each one shingle left out.

Sets that may have a similar one are then indexed again without their lone shingles, which no other of them
has.  Lone shingles use up a part of what two sets may differ in, so the rest must agree all the more: heavily
edited copies of a common text, which are similar to nothing, hardly meet.  Sets that meet under a key are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqferry.llm.blocks import Block, block_count, mix, read_block, repeated, shared_keys, spread, stretches, text_blocks, word_units
from seqferry.llm.columns import free_name
from seqferry.session import new_work_dir

SETS = "doc_id bigint, set_key bigint, n_shingles bigint, parities array<bigint>, shingles binary"
PARTS = "block int, set_key bigint, lone int, shingles binary"
KEYED = "key bigint, set_key bigint, lone int, place int"
# Words of 64 bits in a set's parity sketch.
PARITIES = 32


def block_sets(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of a block's documents, one sorted set after another, and the size of each set.

    With fewer words than a shingle has, all words are one; no words give an empty set.
    """
    shingles, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, last in block.stretches():
        start = int(block.starts[first])
        units, _, _, ends = word_units(block.data[start : block.ends[last - 1]], block.ends[first:last] - start, fold_case=True)
        hashes = np.zeros(max(0, len(units) - words + 1), np.uint64)
        for k in range(words):
            hashes = mix(hashes + units[k : k + len(hashes)] + np.uint64(k))
        parts, begin = [], 0
        for end in ends.tolist():
            part = hashes[begin : max(begin, end - words + 1)]
            if begin < end < begin + words:
                part = np.zeros(1, np.uint64)
                for unit in units[begin:end]:
                    part = mix(part * np.uint64(31) + unit + np.uint64(end - begin))
            parts.append(np.sort(part))
            begin = end
        every, of = np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(part) for part in parts])
        new = np.ones(len(every), bool)
        new[1:] = (every[1:] != every[:-1]) | (of[1:] != of[:-1])
        shingles.append(every[new])
        sizes.append(np.bincount(of[new], minlength=len(parts)))
    return np.concatenate(shingles), np.concatenate(sizes)


def size_bands(percent: int, most: int) -> list[int]:
    """Smallest size of each band, so that similar sets lie in the same or in neighbouring bands."""
    bands = [1]
    while bands[-1] <= most:
        bands.append(max(bands[-1] + 1, -(-100 * bands[-1] // percent)))
    return bands


def index_keys(shingles: np.ndarray, counts: np.ndarray, percent: int, bands: np.ndarray, lone: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all sets, the role that each key belongs to, and how many keys each role must be indexed under.

    A set has two roles: number 2 i in the scheme of its own band and, as the larger of a pair, 2 i + 1 in the one below.  The sets of
    a pair with intersection i and union u, 100 i >= percent u, differ in at most (100 - percent) / (100 + percent) of their sizes' sum.

    `counts` are the numbers of shingles given for each set, `lone` those of further ones that no other set has.
    """
    of, sizes = np.repeat(np.arange(len(counts)), counts), counts + lone
    own = np.searchsorted(bands, sizes, side="right") - 1
    keys, roles, needed = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(2 * len(sizes), np.int64)
    for below in (0, 1):
        scheme = own - below
        top = bands[scheme + 1] - 1
        largest, smaller = 100 * top // percent, np.minimum(sizes, top)
        differ = (100 - percent) * (top + largest) // (100 + percent)
        salt = mix((scheme + 1).astype(np.uint64))
        values = mix(shingles ^ salt[of])

        few = (scheme >= 0) & (differ <= 1)
        sets = np.flatnonzero(few)
        whole, mine = np.zeros(len(sizes), np.uint64), few[of]
        np.add.at(whole, of[mine], values[mine])
        mine = (few & (differ == 1))[of]  # sets that must be equal need no keys with a shingle left out
        keys += [mix(whole[sets] + salt[sets]), mix(whole[of[mine]] - values[mine] + salt[of[mine]])]
        roles += [2 * sets + below, 2 * of[mine] + below]
        needed[2 * sets + below] = sizes[sets] + 1

        many = (scheme >= 0) & (differ > 1)
        mine, sets = many[of], np.flatnonzero(many)
        segments = np.where(many, 3 * (differ + 1) // 2 + 8, 0)
        begins = np.cumsum(segments) - segments
        segment = begins[of[mine]] + ((values[mine] >> np.uint64(33)) % segments[of[mine]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(int(segments.sum()), np.uint64)
        np.add.at(sums, segment, values[mine])
        full = np.flatnonzero(np.bincount(segment, minlength=len(sums)))
        owner = np.repeat(np.arange(len(sizes)), segments)[full]
        keys.append(mix(sums[full] + (full - begins[owner]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt[owner]))
        roles.append(2 * owner + below)
        other = smaller if below else np.minimum(largest, 100 * smaller // percent)
        needed[2 * sets + below] = ((100 - percent) * (sizes + other) // (100 + percent) + 1 - lone)[sets]
        # Where too few segments have shingles, such sets also meet under a key of their own.
        short = sets[np.bincount(owner, minlength=len(sizes))[sets] < needed[2 * sets + below]]
        keys.append(mix(salt[short] + np.uint64(1)))
        roles.append(2 * short + below)
    return np.concatenate(keys), np.concatenate(roles), needed


def index_all(shingles: np.ndarray, counts: np.ndarray, percent: int, lone: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`index_keys` for any number of sets, a stretch of them at a time."""
    bands, ends, lone = np.array(size_bands(percent, 1 << 31)), np.cumsum(counts), np.zeros(len(counts), np.int64) if lone is None else lone
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first, last in stretches(ends):
        keys, roles, needed = index_keys(shingles[ends[first] - counts[first] : ends[last - 1]], counts[first:last], percent, bands, lone[first:last])
        parts.append((keys, roles + 2 * first, needed))
    keys, roles, needed = zip(*parts, strict=True)
    return np.concatenate(keys), np.concatenate(roles), np.concatenate(needed)


def cheapest_keys(keys: np.ndarray, roles: np.ndarray, needed: np.ndarray, shared: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys to index sets under, if another set has them too: key, number of the set, and the key's place among all of its role.

    All blocks order keys alike.  If two sets first agree in the keys at places i and j, they differ in max(i, j) segments at least.
    A role that needs all its keys has them all at place 0.
    """
    distinct, back, here = np.unique(keys, return_inverse=True, return_counts=True)
    blocks_with = spread(distinct, shared, buckets)
    order = np.lexsort((keys, blocks_with[back], roles))
    roles = roles[order]
    places = np.arange(len(order)) - np.searchsorted(roles, roles)
    chosen = (places < needed[roles]) & ((blocks_with > 1) | (here > 1))[back[order]]
    places[(np.bincount(roles, minlength=len(needed)) <= needed)[roles]] = 0
    return keys[order][chosen], roles[chosen] // 2, places[chosen]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of 64 * PARITIES hash values, whether an odd number of shingles has it.

    A shingle that only one of two sets has flips one bit, so sketches never differ in more bits than sets do in shingles.
    """
    odd = np.bincount((mix(shingles) >> np.uint64(40)).astype(np.int64) % (64 * PARITIES), minlength=64 * PARITIES) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_be_similar(one: tuple[str, str], other: tuple[str, str], percent: int) -> Column:
    """False only if sketches (size, parities) prove that two sets differ in too many shingles."""
    (size, bits), (other_size, other_bits) = one, other
    # A loop over the words: written out, they make a method so long that the JVM only interprets it.
    differ = F.aggregate(F.zip_with(bits, other_bits, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    sizes = F.col(size) + F.col(other_size)
    return (100 + percent) * differ <= (100 - percent) * sizes


def indexed_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every document's shingle set: its identity, its size and, if another set may be similar, its sketch and shingles."""
    buckets = block_count(docs)
    blocks = text_blocks(docs, buckets)

    def keys_of(block: Block) -> np.ndarray:
        return index_all(*block_sets(block, words), percent)[0]

    def index(table: pa.Table, shared: pa.Table) -> pa.Table:
        block = read_block(table)
        shingles, sizes = block_sets(block, words)
        ends, sums = np.cumsum(sizes), np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles))])
        identities = np.where(sizes > 0, (sums[ends] - sums[ends - sizes]) ^ mix(sizes.astype(np.uint64)), np.uint64(0)).view(np.int64)
        new = np.zeros(len(sizes), bool)
        new[np.unique(identities, return_index=True)[1]] = True
        new &= sizes > 0
        _, sets, _ = cheapest_keys(*index_all(shingles[np.repeat(new, sizes)], sizes[new], percent), shared, buckets)
        meets = np.zeros(len(sizes), bool)
        meets[np.flatnonzero(new)[sets]] = True
        parity_column, shingle_column = [], []
        for other, begin, end in zip(meets.tolist(), (ends - sizes).tolist(), ends.tolist(), strict=True):
            parity_column.append(parity_sketch(shingles[begin:end]) if other else None)
            shingle_column.append(shingles[begin:end].tobytes() if other else None)
        return pa.table({"doc_id": pa.array(block.doc_ids, pa.int64()), "set_key": pa.array(identities, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                         "parities": pa.array(parity_column, pa.list_(pa.int64())), "shingles": pa.array(shingle_column, pa.binary())})

    return blocks.groupBy("block").cogroup(shared_keys(blocks, buckets, keys_of).groupBy("block")).applyInArrow(index, SETS)


def read_sets(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of a block's sets, one set after another, and how many each has."""
    shingles = table["shingles"].to_pylist()
    return np.frombuffer(b"".join(shingles), np.uint64), np.array([len(s) // 8 for s in shingles], np.int64)


def keyed_sets(sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Keys under which distinct sets (set_key, shingles) meet: key, set_key, lone (shingles that no other set has) and place (see `cheapest_keys`).

    Sets with too many lone shingles to be similar to any other are left out.
    """
    buckets = block_count(sets.select(F.col("shingles").alias("text")))
    blocks = sets.select(F.pmod(F.xxhash64("set_key"), F.lit(buckets)).cast("int").alias("block"), "set_key", "shingles")

    def without_lone(table: pa.Table, shared: pa.Table) -> pa.Table:
        shingles, sizes = read_sets(table)
        again, of = repeated(shingles, shared, buckets), np.repeat(np.arange(len(sizes)), sizes)
        counts = np.bincount(of[again], minlength=len(sizes))
        ends, left = np.cumsum(counts), shingles[again]
        kept = np.flatnonzero(100 * counts >= percent * sizes)
        return pa.table({"block": table["block"].take(pa.array(kept)), "set_key": table["set_key"].take(pa.array(kept)), "lone": pa.array((sizes - counts)[kept], pa.int32()),
                         "shingles": pa.array([left[ends[i] - counts[i] : ends[i]].tobytes() for i in kept], pa.binary())})

    def index(table: pa.Table, shared: pa.Table) -> pa.Table:
        lone = table["lone"].to_numpy().astype(np.int64)
        keys, of, places = cheapest_keys(*index_all(*read_sets(table), percent, lone), shared, buckets)
        return pa.table({"key": pa.array(keys.view(np.int64)), "set_key": table["set_key"].take(pa.array(of)), "lone": pa.array(lone[of], pa.int32()), "place": pa.array(places, pa.int32())})

    shared = shared_keys(blocks, buckets, lambda found: found[0], read_sets)
    blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(without_lone, PARTS).write.parquet(f"{folder}/parts")
    parts = sets.sparkSession.read.parquet(f"{folder}/parts")
    shared = shared_keys(parts, buckets, lambda found: found[0], lambda table: index_all(*read_sets(table), percent, table["lone"].to_numpy().astype(np.int64)))
    return parts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(index, KEYED)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose sets are similar, by exact intersection."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["of_a"], batch["of_b"], strict=True):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                common = int((other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one).sum())
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = sets.select("set_key", "shingles")
    joined = pairs.join(side.toDF("a", "of_a"), "a").join(side.toDF("b", "of_b"), "b")
    return joined.select("a", "b", "of_a", "of_b").mapInArrow(compare, "a bigint, b bigint")


def crossing_pairs(keyed: DataFrame, labels: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets that share a key but no label and may be similar, each once, however many keys they share.

    `keyed` has set_key, key and, if known, lone and place (see `keyed_sets`), `labels` node and label (a set without one is its own),
    `sizes` set_key and n.  Pairs with the first set of a key (the one with the fewest lone shingles) are left out.
    """
    keyed = keyed.withColumns({name: F.lit(0) for name in ("lone", "place") if name not in keyed.columns})
    labelled = keyed.join(labels, F.col("set_key") == F.col("node"), "left").select(*keyed.columns, F.coalesce("label", "set_key").alias("label"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.min(F.struct("lone", "set_key"))["set_key"].alias("first")).where("least != most").select("key", "first")
    others = labelled.join(mixed, "key").where("set_key != first")
    apart = others.join(sizes, "set_key").select("key", "set_key", "label", "n", "lone", "place")
    # Of two sets with different labels, one at least lacks the key's most common label: large groups never meet themselves.
    common = others.groupBy("key").agg(F.mode("label").alias("common"))
    rare = apart.join(common, "key").where("label != common").drop("common")
    one, other = rare.toDF("key", "a", "label_a", "n_a", "lone_a", "place_a"), apart.toDF("key", "b", "label_b", "n_b", "lone_b", "place_b")
    differ = F.greatest("place_a", "place_b") + F.col("lone_a") + F.col("lone_b")
    near = F.expr("label_a != label_b") & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & ((100 + percent) * differ <= (100 - percent) * F.expr("n_a + n_b"))
    return one.join(other, (one["key"] == other["key"]) & near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """node and label (the smallest node reachable) for every node of `links` (a, b).

    Alternates large-star and small-star steps: neighbours are hung under the
    smallest one until only stars are left.  Each step is written, so lineage stays short.
    """
    spark = links.sparkSession
    edges, before, step = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), None, 0
    while True:
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least")).where("a != b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(edges.select("b", "b").distinct())


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar shingle sets: doc_id, n_shingles, component_id (the smallest doc_id of the group).

    Shingles are `words` consecutive words, A-Z lower-cased.  Documents link when 100 times their common shingles are at least
    `percent` times all of theirs.  Equal sets are compared once.  Documents without words link with nothing, not even each other.

    Sets under one key are first compared with the one that has the fewest lone shingles.  Only where that leaves several
    groups under a key are the sets outside its largest group compared with those of other groups, if their sketches allow it.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-copies")
    indexed_sets(docs, words, percent).write.parquet(f"{folder}/sets")
    members = spark.read.parquet(f"{folder}/sets")
    indexed = members.where("shingles is not null").groupBy("set_key")
    indexed.agg(F.first("n_shingles").alias("n"), F.first("parities").alias("bits"), F.first("shingles").alias("shingles")).write.parquet(f"{folder}/distinct")
    sets = spark.read.parquet(f"{folder}/distinct")
    sketches = sets.select("set_key", "n", "bits")
    keyed_sets(sets, percent, folder).write.parquet(f"{folder}/keyed")
    keyed = spark.read.parquet(f"{folder}/keyed")
    firsts = keyed.groupBy("key").agg(F.min(F.struct("lone", "set_key"))["set_key"].alias("a"))
    stars = keyed.join(firsts, "key").where("a != set_key").select(F.least("a", "set_key").alias("a"), F.greatest("a", "set_key").alias("b")).distinct()

    def similar(pairs: DataFrame) -> DataFrame:
        near = pairs.join(sketches.toDF("a", "n_a", "bits_a"), "a").join(sketches.toDF("b", "n_b", "bits_b"), "b")
        return near.where(may_be_similar(("n_a", "bits_a"), ("n_b", "bits_b"), percent)).select("a", "b")

    verify(similar(stars), sets, percent).write.parquet(f"{folder}/stars")
    links = spark.read.parquet(f"{folder}/stars")
    labels = components(links, f"{folder}/first")
    crossing = crossing_pairs(keyed, labels, sketches.select("set_key", "n"), percent)
    verify(similar(crossing), sets, percent).write.parquet(f"{folder}/crossing")
    found = components(links.union(spark.read.parquet(f"{folder}/crossing")), f"{folder}/second")
    grouped = members.join(found, F.col("set_key") == F.col("node"), "left").where("n_shingles > 0").select("doc_id", "n_shingles", F.coalesce("label", "set_key").alias("label"))
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    alone = members.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.join(smallest, "label").select("doc_id", "n_shingles", "component_id").union(alone)


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of near-duplicates, the one with the smallest doc_id; columns unchanged."""
    groups = find_near_copies(docs, words, percent)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(free_name(docs, "kept_id"))).distinct()
    ids = F.coalesce(docs["doc_id"].cast("long"), F.lit(-(2**63)))  # as `text_blocks` numbers them
    return docs.join(kept, ids == kept[kept.columns[0]], "left_semi")
