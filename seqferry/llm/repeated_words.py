"""Removing passages that stand elsewhere in the corpus, by relative Lempel-Ziv parsing.

Passages that may repeat are gathered by their anchors (see `blocks`) into
reference blocks.  Each passage is factored greedily against what its block holds: from a
place whose words are indexed, the factor runs on as long as the reference does.  Factors of enough
words are duplicate spans.  A repeated passage may also lie across two factors, so
parsing goes on with the first window that ends behind the factor.
"""

from __future__ import annotations

from array import array
from itertools import accumulate, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seqferry.llm.blocks import Block, anchor_runs, block_count, deal, read_block, repeated, shared_keys, stretches, text_blocks, window_hashes, word_units

GRAM = 8
PASSAGES = "bucket int, block int, keys binary, copies binary, places binary, passages binary"
SPANS = "block int, starts binary, ends binary"
KEPT = "doc_id bigint, kept string, n_words bigint, n_removed bigint"
# From so many different passages around one anchor on, windows that stand once are found first and kept out of the index.
MANY = 1_000


def places_worth_indexing(texts: list[bytes], window: int) -> list[np.ndarray]:
    """For each text, the first words of its windows that may stand elsewhere, by their hashes."""
    hashes, places, counts = [], [], []
    for first, last in stretches(np.cumsum([len(t) for t in texts])):
        part = texts[first:last]
        units, _, _, ends = word_units(np.frombuffer(b"".join(part), np.uint8), np.cumsum([len(t) for t in part]))
        windows, of_window = window_hashes(units, ends, window)
        text = np.searchsorted(ends, windows, side="right")
        hashes.append(of_window)
        places.append((windows - np.concatenate([[0], ends])[text]).astype(np.int32))
        counts.append(np.bincount(text, minlength=len(part)))
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    again = np.zeros(len(hashes), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    cuts = np.cumsum(np.concatenate(counts))
    return [places[a:b][again[a:b]] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]


def join_spans(spans: dict[int, int]) -> list[tuple[int, int]]:
    """The same words in as few spans as possible, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans.items()):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def factor_passages(passages: list[bytes], window: int) -> list[list[tuple[int, int]]]:
    """Duplicate spans of every passage, as word ranges: parts of `window` or more words that also start elsewhere.

    Passages are words joined by one space.  Both ends of a match are marked, a
    factor and its source, so the first of several equal parts counts too.  Equal passages are parsed once.
    Spans that meet are joined, so a passage has few of them, however many others repeat parts of it.
    """
    copies: dict[bytes, list[int]] = {}
    for i, passage in enumerate(passages):
        copies.setdefault(passage, []).append(i)
    texts = list(copies)
    starts: list[array] = []  # first byte of every word, and one behind the space that would follow the last
    spans: list[dict[int, int]] = []  # for each text, first word of a span -> behind the last, of the longest span from there
    index: dict[int, int] = {}  # hash of a window -> number of its passage and its first word
    worth = places_worth_indexing(texts, window) if len(texts) >= MANY else None

    def part(number: int, first: int, last: int) -> bytes:
        return texts[number][starts[number][first] : starts[number][last] - 1]

    for number, (passage, places) in enumerate(copies.items()):
        starts.append(array("I", accumulate((len(w) + 1 for w in passage.split(b" ")), initial=0)))
        count = len(starts[-1]) - 1
        spans.append({0: count} if len(places) > 1 else {})
        at, last = 0, count - window
        while at <= last:
            if worth is not None:
                coming = int(np.searchsorted(worth[number], at))
                if coming == len(worth[number]):
                    break
                at = int(worth[number][coming])
            own = part(number, at, at + window)
            key = hash(own)
            while (source := index.get(key)) is not None:
                other, there = source >> 32, source & 0xFFFFFFFF
                if part(other, there, there + window) == own:
                    break
                key += 1  # another window with this hash
            else:
                index[key] = number << 32 | at
                at += 1
                continue
            size, theirs = window, len(starts[other]) - 1
            while at + size < count and there + size < theirs and part(number, at + size, at + size + 1) == part(other, there + size, there + size + 1):
                size += 1
            for text, first in ((number, at), (other, there)):
                spans[text][first] = max(spans[text].get(first, 0), first + size)
            at += size - window + 1
    out: list[list[tuple[int, int]]] = [[] for _ in passages]
    for places, found in zip(copies.values(), spans, strict=True):
        joined = join_spans(found)
        for i in places:
            out[i] = joined
    return out


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every document without the words covered by `window` consecutive words that also start anywhere else.

    Words are split at ASCII white space and compared as they are; windows lie within one
    document and are judged on the input.  Returns doc_id, kept (the words left, joined by one
    space), n_words and n_removed.  A null text has no words; repeated rows of `window` words or more lose all of them.
    """
    buckets = block_count(docs)
    blocks = text_blocks(docs, buckets)

    def runs_of(block: Block):
        """Per stretch: runs, and first and last byte of every word in the block, with the number of words before."""
        words = 0
        for first, last in block.stretches():
            start = int(block.starts[first])
            units, begins, stops, ends = word_units(block.data[start : block.ends[last - 1]], block.ends[first:last] - start)
            yield anchor_runs(units, ends, window, GRAM), begins + start, stops + start, words
            words += len(units)

    def keys_of(block: Block) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *[runs.keys for runs, *_ in runs_of(block)]])

    def gather(key: tuple, table: pa.Table, shared: pa.Table) -> pa.Table:
        block = read_block(table)
        keys, places, begins, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for runs, first_byte, last_byte, before in runs_of(block):
            keys.append(runs.keys)
            places.append(runs.first + before)
            begins.append(first_byte[runs.first])
            ends.append(last_byte[runs.last + window - 1])
        keys, places, begins, ends = map(np.concatenate, (keys, places, begins, ends))
        seen = repeated(keys, shared, buckets)
        order, cuts = deal(keys[seen], buckets)
        keys, places, begins, ends = (x[seen][order] for x in (keys, places, begins, ends))
        text, rows = block.data.tobytes(), []
        for bucket in np.flatnonzero(np.diff(cuts)).tolist():
            at = slice(cuts[bucket], cuts[bucket + 1])
            # A passage that the block has several times is sent once, with all its places.
            copies: dict[tuple[int, bytes], list[int]] = {}
            for anchor, place, a, b in zip(keys[at].tolist(), places[at].tolist(), begins[at].tolist(), ends[at].tolist(), strict=True):
                copies.setdefault((anchor, b" ".join(text[a:b].split())), []).append(place)
            rows.append((bucket, key[0].as_py(), np.array([k for k, _ in copies], np.uint64).tobytes(), np.array([len(c) for c in copies.values()], np.int64).tobytes(),
                         np.concatenate([np.array(c, np.int64) for c in copies.values()]).tobytes(), b"\n".join([p for _, p in copies])))
        columns = list(zip(*rows, strict=True)) or [[]] * 6
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table({n.split()[0]: pa.array(c, k) for n, c, k in zip(PASSAGES.split(", "), columns, kinds, strict=True)})

    def parse(table: pa.Table) -> pa.Table:
        def numbers(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), kind)

        keys, copies, places = numbers("keys", np.uint64), numbers("copies", np.int64), numbers("places", np.int64)
        row = np.repeat(np.arange(table.num_rows), [len(x) // 8 for x in table["keys"].to_pylist()])
        of_block, behind = table["block"].to_numpy()[row], np.cumsum(copies)
        # Passages stay where they arrived; those of one anchor at a time are taken out.
        texts = [memoryview(x.as_buffer()) for x in table["passages"]]
        breaks = [np.flatnonzero(np.frombuffer(t, np.uint8) == 10) for t in texts]
        begins = np.concatenate([np.concatenate([[0], b + 1]) for b in breaks])
        ends = np.concatenate([np.concatenate([b, [len(t)]]) for b, t in zip(breaks, texts, strict=True)])
        order = np.argsort(keys, kind="stable")
        found: dict[int, tuple[array, array]] = {}
        # Equal windows have equal anchors, so the index is needed for one anchor at a time.
        for group in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
            if len(group) < 2 and copies[group[0]] < 2:
                continue
            passages = []
            for r, a, b, count in zip(row[group].tolist(), begins[group].tolist(), ends[group].tolist(), copies[group].tolist(), strict=True):
                passages += [bytes(texts[r][a:b])] * count
            at = np.concatenate([places[behind[i] - copies[i] : behind[i]] for i in group]).tolist()
            for place, block, spans in zip(at, np.repeat(of_block[group], copies[group]).tolist(), factor_passages(passages, window), strict=True):
                if spans:
                    starts, stops = found.setdefault(block, (array("q"), array("q")))
                    starts.extend([place + a for a, _ in spans])
                    stops.extend([place + b for _, b in spans])
        return pa.table({"block": pa.array(list(found), pa.int32()), "starts": pa.array([s.tobytes() for s, _ in found.values()], pa.binary()),
                         "ends": pa.array([e.tobytes() for _, e in found.values()], pa.binary())})

    def cut(table: pa.Table, spans: pa.Table) -> pa.Table:
        block = read_block(table)
        text = block.data.tobytes()
        # Words are split one document at a time; all together they number at most half the bytes and documents.
        change = np.zeros((len(text) + len(block.ends)) // 2 + 2, np.int32)
        np.add.at(change, np.frombuffer(b"".join(spans["starts"].to_pylist()), np.int64), 1)
        np.add.at(change, np.frombuffer(b"".join(spans["ends"].to_pylist()), np.int64), -1)
        stays = np.cumsum(change) == 0
        kept, counts, left, start = [], [], [], 0
        for a, b in zip(block.starts.tolist(), block.ends.tolist(), strict=True):
            own = text[a:b].split()
            mask = stays[start : start + len(own)]
            counts.append(len(own))
            left.append(int(mask.sum()))
            kept.append((b" ".join(own) if left[-1] == len(own) else b" ".join(compress(own, mask.tolist()))).decode())
            start += len(own)
        counts = np.array(counts, np.int64)
        return pa.table({"doc_id": pa.array(block.doc_ids, pa.int64()), "kept": pa.array(kept, pa.string()), "n_words": counts, "n_removed": counts - np.array(left, np.int64)})

    by_block = blocks.groupBy("block")
    passages = by_block.cogroup(shared_keys(blocks, buckets, keys_of).groupBy("block")).applyInArrow(gather, PASSAGES)
    spans = passages.groupBy("bucket").applyInArrow(parse, SPANS)
    return by_block.cogroup(spans.groupBy("block")).applyInArrow(cut, KEPT)
