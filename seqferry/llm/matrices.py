"""Token-id matrices for training: best-fit-decreasing packing, written as binary columns.

Sequences of one length form the rows of a matrix.  Documents longer than a row are
cut without loss; pieces go, from long to short, where the least room is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqferry.llm.tokens import text_encoder

SEGMENT = "struct<doc_id: bigint, piece: int, row: int, offset: int, length: int>"
MATRICES = f"matrix_id bigint, n_rows int, n_columns int, n_tokens bigint, ids binary, segments array<{SEGMENT}>, cu_seqlens array<int>, position_resets array<int>"


class RoomTree:
    """Open rows by the room they have left, under a segment tree that finds the smallest sufficient room."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.open[node] += change
            node >>= 1

    def add(self, room: int, row: int) -> None:
        if room:
            self.rows[room].append(row)
            self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (room, row) of the open row with the least room of at least `length`."""
        node = length + self.size
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node + (not self.open[2 * node])
        room = node - self.size
        self._count(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and offset of every piece, and the number of rows."""
    rows, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, used = RoomTree(capacity), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = tree.take(length)
        if found is None:
            found, used = (capacity, used), used + 1
        rows[i], offsets[i] = found[1], capacity - found[0]
        tree.add(found[0] - length, found[1])
    return rows, offsets, used


def token_matrices(docs: DataFrame, columns: int = 2048, most_tokens: int = 1 << 21, tokenizer_path: str | None = None) -> DataFrame:
    """All documents as matrices of token ids, one matrix per row of the result.

    Every document's ids end with id 0.  `ids` holds the matrix row by row as little-endian
    unsigned 16-bit numbers, padded with 0: np.frombuffer(ids, "<u2").reshape(n_rows, n_columns).
    `segments` says which part of which document stands where.  `cu_seqlens` has the ends of all
    segments in the flat matrix, from 0 on, padding being a segment of its own; `position_resets` has
    the flat places at which a segment of a document begins and positions count from 0 again.

    Documents are packed where they are read, about `most_tokens` at a time, so memory stays
    bounded and nothing is shuffled.  A null text is an empty document; repeated rows are packed each.
    """

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        encode = text_encoder(tokenizer_path)
        number = TaskContext.get().partitionId() << 32
        pieces: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def matrix() -> pd.DataFrame:
            nonlocal number, held
            lengths = np.array([len(p[2]) for p in pieces])
            rows, offsets, n_rows = best_fit_decreasing(lengths, columns)
            ids = np.zeros((n_rows, columns), "<u2")
            order = np.lexsort((offsets, rows))
            segments, ends, resets = [], [0], []
            for i in order:
                row, offset, (doc_id, piece, part) = int(rows[i]), int(offsets[i]), pieces[i]
                ids[row, offset : offset + len(part)] = part
                start = row * columns + offset
                if start > ends[-1]:
                    ends.append(start)
                resets.append(start)
                ends.append(start + len(part))
                segments.append({"doc_id": doc_id, "piece": piece, "row": row, "offset": offset, "length": len(part)})
            if ends[-1] < n_rows * columns:
                ends.append(n_rows * columns)
            out = pd.DataFrame([[number, n_rows, columns, int(lengths.sum()), ids.tobytes(), segments, ends, resets]],
                               columns=["matrix_id", "n_rows", "n_columns", "n_tokens", "ids", "segments", "cu_seqlens", "position_resets"])
            pieces.clear()
            number, held = number + 1, 0
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids = np.frombuffer(encode(text) + bytes(4), "<u4")
                if ids.max() > 65535:
                    raise ValueError("the vocabulary has ids that need more than 16 bits")
                ids = ids.astype("<u2")
                for piece, start in enumerate(range(0, len(ids), columns)):
                    pieces.append((None if pd.isna(doc_id) else int(doc_id), piece, ids[start : start + columns]))
                    held += len(pieces[-1][2])
                    if held >= most_tokens:
                        yield matrix()
        if pieces:
            yield matrix()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(matrices, MATRICES)
