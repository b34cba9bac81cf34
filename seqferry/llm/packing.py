"""Sum-of-squares packing: documents into as few fixed-length training sequences as possible.

A sequence with room for g more tokens has the gap g.  With N(g) open sequences
of each gap, a piece goes where the sum of N(g)^2 becomes smallest.  This keeps
open sequences spread over all gaps, so that later pieces of any length find one
that they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqferry.llm.tokens import text_encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"
# Documents whose pieces are returned together.
AT_ONCE = 1_000


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; pieces are placed from long to short.

    Lengths are 1 to `capacity`.  Of equally good places the one with the
    smallest gap left is taken.  Once the open gaps can hold all that is left,
    a new sequence is begun only for a piece that fits no gap.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    used, room, remaining = 0, 0, int(lengths.sum())
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Half the change of the sum when a piece turns the gap g into g - size; gap 0 is closed and not
        # counted, and a new sequence takes nothing away from N(capacity).
        change = counts[: capacity + 1 - size] - counts[size:] + 1.0
        change[0] -= 0.5
        change[-1] -= 0.5
        change[:-1][counts[size:-1] == 0] = np.inf
        if remaining <= room and np.isfinite(change[:-1]).any():
            change[-1] = np.inf
        left = int(np.argmin(change))
        if left + size == capacity:
            number, used, room = used, used + 1, room + left
        else:
            number, room = open_bins[left + size].pop(), room - size
            counts[left + size] -= 1
        remaining -= size
        bins[i], offsets[i] = number, capacity - left - size
        if left:
            open_bins[left].append(number)
            counts[left] += 1
    return bins, offsets


def tokenize_pieces(docs: DataFrame, capacity: int, tokenizer_path: str | None = None, save_memory: bool = False) -> DataFrame:
    """Every document as pieces of at most `capacity` tokens: position, length and CRC-32 of the ids.

    A document's ids end with id 0; a null text is empty and has that one id.
    """
    import zlib

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path, save_memory)
        for batch in batches:
            for first in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(first, AT_ONCE)
                rows = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"], strict=True):
                    ids = encode(text.as_py()) + bytes(4)
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start : start + 4 * capacity]
                        rows.append((doc_id, start // (4 * capacity), start // 4, len(piece) // 4, zlib.crc32(piece)))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_path: str | None = None, save_memory: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens; one row per piece.

    Only documents longer than a sequence are cut.  Texts are tokenized where
    they are read; only the pieces' lengths are shuffled.  Adaptive execution sizes
    the packing tasks, each of which fills its own sequences, so at most a few
    sequences per task stay partly empty.  An empty table gives no rows;
    repeated rows are packed as documents of their own.  `save_memory` is for executors that
    hold much besides (see `text_encoder`); the result is the same.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts).sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        bins, offsets = sum_of_squares(rows["length"].to_numpy(), capacity)
        rows = rows.append_column("sequence_id", pa.array(bins + (TaskContext.get().partitionId() << 40)))
        yield from rows.append_column("offset", pa.array(offsets)).to_batches()

    pieces = tokenize_pieces(docs, capacity, tokenizer_path, save_memory)
    return pieces.repartition(F.xxhash64("doc_id", "piece", "ids_crc32")).mapInArrow(pack, PACKED)
