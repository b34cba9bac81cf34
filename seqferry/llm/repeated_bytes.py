"""Removing byte strings that occur earlier in the corpus, by suffix arrays.

Strings that may repeat are gathered by their anchors (see `blocks`).  There, two-stage
sorting orders all suffixes: those that do not begin with a falling pair of bytes are
sorted directly, all others follow from the order of their successors in one
scan over the 256 buckets of first bytes.  Neighbours in the array whose common prefix is long enough are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqferry.llm.blocks import Block, anchor_runs, block_count, deal, read_block, repeated, shared_keys, text_blocks

GRAM = 32
STRINGS = "bucket int, block int, doc_ids binary, places binary, sizes binary, strings binary"
SPANS = "block int, starts binary, ends binary"
KEPT = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"


def sort_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The wanted places of `text` (a mask) in the order of the suffixes that begin there, compared over `depth` bytes at least."""
    padded = np.concatenate([text, np.zeros(depth + 1, np.uint8)])
    falls = padded[: len(text)] > padded[1 : len(text) + 1]
    falls[-1:] = False  # the last suffix has no successor to follow from
    needed = wanted.copy()
    more = np.flatnonzero(wanted & falls) + 1
    while len(more := more[more < len(text)]):  # an induced suffix needs its successor
        more = more[~needed[more]]
        needed[more] = True
        more = more[falls[more]] + 1
    direct = np.flatnonzero(needed & ~falls)
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(strings).view(f"S{depth}").ravel(), kind="stable")]
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[cuts[byte] : cuts[byte + 1]]])
        induced[byte] = []
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[falls[before] & needed[before]].astype(np.int64)
        before = before[np.argsort(text[before], kind="stable")]
        bytes_before, at = np.unique(text[before], return_index=True)
        for value, part in zip(bytes_before, np.split(before, at[1:]), strict=False):
            induced[value].append(part)
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    return order[wanted[order]]


def common_prefixes_reach(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix in `order` but the first shares `length` bytes with the one before it."""
    views = np.lib.stride_tricks.sliding_window_view(text, length)
    out = np.zeros(max(0, len(order) - 1), bool)
    for at in range(0, len(out), 20_000):
        rows = views[order[at : at + 20_001]]
        out[at : at + len(rows) - 1] = (rows[1:] == rows[:-1]).all(axis=1)
    return out


def find_earlier(strings: list[bytes], doc_ids: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the given strings whose `length`-byte parts all start earlier too: string number, start and end within it.

    doc_ids and places give each string's position in the corpus.  Equal strings
    are sorted once: all but the earliest repeat throughout.
    """
    order = np.lexsort((places, doc_ids))
    first: dict[bytes, int] = {}
    again = []
    for i in order:
        if first.setdefault(strings[i], i) != i:
            again.append(i)
    own = np.fromiter(first.values(), np.int64, len(first))
    sizes = np.array([len(s) for s in first], np.int64)
    text = np.frombuffer(b"".join(first), np.uint8)
    of = np.repeat(np.arange(len(own)), sizes)
    offset = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[of]
    suffixes = sort_suffixes(text, offset + length <= sizes[of], length)
    group = np.concatenate([[0], np.cumsum(~common_prefixes_reach(text, suffixes, length))]) if len(suffixes) else np.zeros(0, np.int64)
    # Earliest place of each group: strings are in corpus order only by their beginnings, so places are compared exactly.
    string = own[of[suffixes]]
    by_place = np.lexsort((places[string] + offset[suffixes], doc_ids[string], group))
    later = np.concatenate([[False], group[by_place][1:] == group[by_place][:-1]]) if len(suffixes) else np.zeros(0, bool)
    removed = np.zeros(len(text) + 1, bool)
    removed[suffixes[by_place[later]]] = True
    # A string's last windows end before the next string, so runs never touch.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    again = np.array(again, np.int64)
    all_sizes = np.array([len(strings[i]) for i in again], np.int64)
    return (np.concatenate([own[of[begins]], again]), np.concatenate([offset[begins], np.zeros(len(again), np.int64)]),
            np.concatenate([offset[begins] + (ends - begins) + length - 1, all_sizes]))


def remove_earlier_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every document without the bytes covered by a `length`-byte string that also starts earlier.

    Earlier means a smaller doc_id, or the same document and an earlier byte.  Strings are judged on
    the input; matches never cross documents.  Returns doc_id, kept (bytes, which may cut
    characters), n_bytes, n_removed, n_spans.  A null text is empty; of repeated rows only the first keeps its text.
    """
    buckets = block_count(docs)
    blocks = text_blocks(docs, buckets)

    def runs_of(block: Block):
        for first, last in block.stretches():
            start = int(block.starts[first])
            runs = anchor_runs(block.data[start : block.ends[last - 1]], block.ends[first:last] - start, length, GRAM)
            yield runs.first + start, runs.last + start, runs.keys

    def keys_of(block: Block) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *[keys for _, _, keys in runs_of(block)]])

    def gather(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        block = read_block(table)
        parts = list(runs_of(block))
        if not parts:
            return pa.schema([("bucket", pa.int32()), ("block", pa.int32()), *[(n, pa.binary()) for n in ("doc_ids", "places", "sizes", "strings")]]).empty_table()
        first, last, keys = (np.concatenate(p) for p in zip(*parts, strict=True))
        seen = repeated(keys, shared, buckets)
        first, last, keys = first[seen], last[seen] + length, keys[seen]
        order, cuts = deal(keys, buckets)
        first, last = first[order], last[order]
        doc_ids = block.doc_ids[np.searchsorted(block.ends, first, side="right")]
        text, rows = block.data.tobytes(), []
        for bucket in np.flatnonzero(np.diff(cuts)):
            at = slice(cuts[bucket], cuts[bucket + 1])
            strings = b"".join([text[a:b] for a, b in zip(first[at].tolist(), last[at].tolist(), strict=True)])
            rows.append((int(bucket), key[0].as_py(), doc_ids[at].astype(np.int64).tobytes(), first[at].tobytes(), (last[at] - first[at]).tobytes(), strings))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table({n.split()[0]: pa.array(c, k) for n, c, k in zip(STRINGS.split(", "), columns, kinds, strict=True)})

    def compare(table: pa.Table) -> pa.Table:
        def numbers(name: str) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), np.int64)

        doc_ids, places, sizes = numbers("doc_ids"), numbers("places"), numbers("sizes")
        of_block = np.repeat(table["block"].to_numpy(), [len(x) // 8 for x in table["sizes"].to_pylist()])
        text, ends = b"".join(table["strings"].to_pylist()), np.cumsum(sizes)
        strings = [text[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
        string, start, end = find_earlier(strings, doc_ids, places, length)
        order = np.argsort(of_block[string], kind="stable")
        string, start, end = string[order], start[order], end[order]
        found, at = np.unique(of_block[string], return_index=True)
        begins, stops = np.split(places[string] + start, at[1:]), np.split(places[string] + end, at[1:])
        return pa.table({"block": pa.array(found, pa.int32()), "starts": pa.array([b.tobytes() for b in begins[: len(found)]], pa.binary()),
                         "ends": pa.array([s.tobytes() for s in stops[: len(found)]], pa.binary())})

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        block = read_block(table)
        change = np.zeros(len(block.data) + 1, np.int32)
        np.add.at(change, np.frombuffer(b"".join(spans["starts"].to_pylist()), np.int64), 1)
        np.add.at(change, np.frombuffer(b"".join(spans["ends"].to_pylist()), np.int64), -1)
        removed = np.cumsum(change[:-1]) > 0
        kept, counts = [], []
        for start, end in zip(block.starts, block.ends, strict=True):
            gone = removed[start:end]
            kept.append(block.data[start:end][~gone].tobytes())
            counts.append((end - start, int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
        columns = np.array(counts, np.int64).reshape(-1, 3).T
        return pa.table({"doc_id": pa.array(block.doc_ids, pa.int64()), "kept": pa.array(kept, pa.binary()), "n_bytes": columns[0], "n_removed": columns[1], "n_spans": columns[2]})

    by_block = blocks.groupBy("block")
    strings = by_block.cogroup(shared_keys(blocks, buckets, keys_of).groupBy("block")).applyInArrow(gather, STRINGS)
    spans = strings.groupBy("bucket").applyInArrow(compare, SPANS)
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(cut, KEPT)
