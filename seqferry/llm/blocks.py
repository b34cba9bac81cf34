"""Documents in blocks, and what repeats between blocks.

Text operators that look for repeats deal documents into blocks of a few megabytes by a
hash of doc_id and work on one block at a time as arrays.  Blocks find out
what they have in common through keys: each block sends its distinct keys, dealt into
buckets by value, and gets back those that another block has too.  Only these
can repeat, so only their places are looked at closely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = "block int, bucket int, keys binary"
SHARED = KEYS + ", counts binary"
# Bytes of text in a block, about; a worker holds a block with several arrays of its size.
BLOCK_BYTES = 1 << 23


@dataclass
class Block:
    """The texts of a block as one byte array, ordered by doc_id; rows of equal id are ordered by text."""

    doc_ids: np.ndarray
    data: np.ndarray
    ends: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)

    def stretches(self) -> Iterator[tuple[int, int]]:
        """Ranges of whole documents of about 128 KB."""
        return stretches(self.ends)


def stretches(ends: np.ndarray, size: int = 1 << 17) -> Iterator[tuple[int, int]]:
    """Ranges of whole items of about `size` together, as (first item, behind the last), by the place where each ends."""
    first = 0
    while first < len(ends):
        start = ends[first - 1] if first else 0
        last = min(max(first + 1, int(np.searchsorted(ends, start + size))), len(ends))
        yield first, last
        first = last


def read_block(table: pa.Table) -> Block:
    table = table.select(["doc_id", "text"]).sort_by([("doc_id", "ascending"), ("text", "ascending")])
    text = table["text"].combine_chunks().cast(pa.large_binary())
    if isinstance(text, pa.ChunkedArray):
        text = pa.concat_arrays(text.chunks) if text.num_chunks else pa.array([], pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(text) else np.zeros(0, np.uint8)
    return Block(table["doc_id"].to_numpy(), data, offsets[1:] - offsets[0])


def block_count(docs: DataFrame) -> int:
    """Two blocks to a shuffle partition, or more where these would hold over `BLOCK_BYTES` each."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))


def text_blocks(docs: DataFrame, blocks: int) -> DataFrame:
    """block, doc_id and text (null: empty) of every document, dealt into so many blocks."""
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    placed = docs.select(ids.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return placed.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    """The distinct keys, ascending; for millions of them much faster than `np.unique`, which hashes them first."""
    keys = np.sort(keys)
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return keys[new]


def deal(values: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Values in order of their bucket, and the first place of each bucket and the end."""
    bucket = (values >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")  # small integers sort faster
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def shared_keys(blocks: DataFrame, buckets: int, keys_of: Callable, read: Callable = read_block) -> DataFrame:
    """Keys (64-bit, evenly spread) that stand in two or more blocks, and in how many: a row for each block and bucket that has any.

    Only the low half of a key travels, as the bucket tells of the rest; a chance
    match costs a closer look and no more.  A key crosses the shuffle once per
    block, however often the block has it.  `read` turns a block's rows into what `keys_of` takes.
    """

    def send(key: tuple, table: pa.Table) -> pa.Table:
        values = distinct_keys(keys_of(read(table)))
        order, places = deal(values, buckets)
        low = values[order].astype(np.uint32)
        full = np.flatnonzero(np.diff(places))
        return pa.table({"block": pa.array([key[0].as_py()] * len(full), pa.int32()), "bucket": pa.array(full, pa.int32()),
                         "keys": pa.array([low[places[b] : places[b + 1]].tobytes() for b in full], pa.binary())})

    def meet(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
        keys, of = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        group = np.concatenate([[0], np.cumsum(~same)])
        blocks_with = np.empty(len(keys), np.uint32)
        blocks_with[order] = np.bincount(group)[group]
        shared = blocks_with > 1
        counts = np.bincount(of[shared], minlength=len(rows))
        full, cuts = np.flatnonzero(counts), np.cumsum(counts)[:-1]
        parts, spreads = np.split(keys[shared], cuts), np.split(blocks_with[shared], cuts)
        place = {n: table[n].combine_chunks().take(pa.array(full)).cast(pa.int32()) for n in ("block", "bucket")}
        return pa.table(place | {"keys": pa.array([parts[i].tobytes() for i in full], pa.binary()), "counts": pa.array([spreads[i].tobytes() for i in full], pa.binary())})

    return blocks.groupBy("block").applyInArrow(send, KEYS).groupBy("bucket").applyInArrow(meet, SHARED)


def spread(distinct: np.ndarray, shared: pa.Table, buckets: int) -> np.ndarray:
    """In how many blocks each of a block's distinct keys stands, by what `shared_keys` found."""
    out = np.ones(len(distinct), np.int64)
    if not shared.num_rows or not len(distinct):
        return out
    parts = [np.frombuffer(k, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, k in zip(shared["bucket"].to_pylist(), shared["keys"].to_pylist(), strict=True)]
    known, counts = np.concatenate(parts), np.frombuffer(b"".join(shared["counts"].to_pylist()), np.uint32)
    order = np.argsort(known)
    short = ((distinct >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | distinct & np.uint64(0xFFFFFFFF)
    at = np.minimum(np.searchsorted(known[order], short), len(known) - 1)
    hit = known[order][at] == short
    out[hit] = counts[order][at[hit]]
    return out


def repeated(values: np.ndarray, shared: pa.Table, buckets: int) -> np.ndarray:
    """Which of a block's keys stand elsewhere too: in another block by `shared`, or again in this one."""
    distinct, back, counts = np.unique(values, return_inverse=True, return_counts=True)
    return ((spread(distinct, shared, buckets) > 1) | (counts > 1))[back]


@dataclass
class Runs:
    """Runs of windows that share an anchor: first and last window (as unit numbers) and the anchor's key."""

    first: np.ndarray
    last: np.ndarray
    keys: np.ndarray


def anchor_runs(units: np.ndarray, ends: np.ndarray, window: int, gram: int) -> Runs:
    """Anchors of all windows of `window` units that lie within one document.

    A window's anchor is its `gram` units (a power of two) with the smallest hash, the
    first of equals.  It depends on the window's content alone, so equal windows have
    equal anchors wherever they stand, and neighbouring windows mostly share theirs.
    """
    grams = units.astype(np.uint64)
    size = 1
    while size < gram:
        grams = grams[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + grams[size:]
        size *= 2
    if len(units) < window:
        return Runs(*(np.zeros(0, np.int64),) * 2, np.zeros(0, np.uint64))
    grams = mix(grams)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    span, size = window - gram + 1, 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[: len(least) - (span - size)], least[span - size :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    start = 0
    for end in ends:
        inside[max(start, end - window + 1) : end] = False
        start = end
    begins = inside.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= (anchor[1:] != anchor[:-1]) | ~inside[1:]
    first = np.flatnonzero(begins)
    return Runs(first, np.flatnonzero(stops), grams[anchor[first]])


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Powers of an odd number and of its inverse, for hashes of any stretch of bytes from running sums.
_BASE = 0x2545F4914F6CDD1D


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def window_hashes(units: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First unit and hash of every window that lies within one document."""
    if len(units) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(units * _powers(_BASE, len(units))[:-1])])
    first = np.arange(len(units) - window + 1)
    first = first[first + window <= np.repeat(ends, np.diff(ends, prepend=0))[: len(first)]]
    return first, (sums[first + window] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), len(units))[first]


def word_units(data: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of documents that follow each other in `data`: hash, first byte and end of each, and each document's end in words."""
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = edge[0] = True
    word = ~space
    begins = np.flatnonzero(word & (edge[:-1] | np.concatenate([[True], space[:-1]])))
    stops = np.flatnonzero(word & (edge[1:] | np.concatenate([space[1:], [True]]))) + 1
    values = (_LOWER[data] if fold_case else data).astype(np.uint64) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(data))[:-1])])
    hashes = (sums[stops] - sums[begins]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[begins]
    return mix(hashes + (stops - begins).astype(np.uint64)), begins, stops, np.searchsorted(begins, ends)
