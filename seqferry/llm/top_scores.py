"""Exact top-k search by inner product, reading sorted lists without random access.

Candidates are dealt into blocks.  In a block every component has a list of the candidates sorted
by it.  A query reads the lists from their high end where it is positive and from their low end
where it is negative.  What was read gives a candidate's known share; for the rest the last value read
is the most it can add.  Reading stops when no outsider's upper bound reaches the k-th best score found so far;
only the candidates left have their scores resolved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqferry.session import new_work_dir

# Candidates of a block, queries of a block, and query blocks that one task takes at a time.
CANDIDATES, QUERIES, TOGETHER = 16_384, 512, 32
# Share of each list that has been read when bounds are compared.
DEPTHS = (1 / 8, 1 / 4, 1 / 2, 1)
# Scores are resolved one by one once at most this share of all pairs is left.
FEW = 1 / 32


def as_matrix(column: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of floor(scale * component), shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)).astype(np.int64)
    if len(lengths) == 0 or (lengths == lengths[0]).all():
        return flat.reshape(len(lengths), -1 if len(flat) else 0)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = flat
    return matrix


class SortedLists:
    """The lists of one block and how far they have been read."""

    def __init__(self, matrix: np.ndarray):
        self.matrix, self.order = matrix, np.argsort(matrix, axis=0, kind="stable")
        self.bounds: dict[float, tuple[np.ndarray, np.ndarray]] = {}

    def read(self, depth: float) -> tuple[np.ndarray, np.ndarray]:
        """The most (for positive queries) and least (for negative ones) that each component can be, both ends read to `depth`."""
        if depth not in self.bounds:
            n = len(self.matrix)
            count = math.ceil(n * depth)
            high, low = self.order[n - count :], self.order[:count]
            most = np.repeat(np.take_along_axis(self.matrix, high[:1], 0), n, axis=0)
            least = np.repeat(np.take_along_axis(self.matrix, low[-1:], 0), n, axis=0)
            np.put_along_axis(most, high, np.take_along_axis(self.matrix, high, 0), 0)
            np.put_along_axis(least, low, np.take_along_axis(self.matrix, low, 0), 0)
            self.bounds[depth] = most, least
        return self.bounds[depth]


def search_block(lists: SortedLists, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query number, ids, scores) of the k best candidates of a block, ties to smaller ids; a query's own id is left out."""
    width = queries.shape[1]
    largest = int(np.abs(lists.matrix).max(initial=0)) * int(np.abs(queries).max(initial=0)) * max(width, 1)
    # Floating-point products are exact, and much faster, as long as every sum stays below the precision.
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    positive, negative = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    own = query_ids[:, None] == ids
    lowest = -np.inf if kind != np.int64 else np.iinfo(np.int64).min
    floor = np.full((len(queries), 1), lowest, kind)
    for depth in DEPTHS:
        most, least = lists.read(depth)
        upper = positive @ most.astype(kind).T + negative @ least.astype(kind).T
        upper[own] = lowest
        if depth < 1 and len(ids) > k:
            best = np.argpartition(upper, -k, axis=1)[:, -k:]
            found = np.einsum("qkd,qd->qk", lists.matrix[best], queries).astype(kind)
            found[np.take_along_axis(own, best, 1)] = lowest
            floor = np.maximum(floor, found.min(axis=1, keepdims=True))
        elif len(ids) > k:
            floor = np.maximum(floor, np.partition(upper, -k, axis=1)[:, [-k]])
        left = (upper >= floor) & ~own
        if left.sum() <= FEW * left.size:
            break
    for number, mine in enumerate(left):
        rows = np.flatnonzero(mine)
        scores = lists.matrix[rows] @ queries[number]
        first = np.lexsort((ids[rows], -scores))[:k]
        yield number, ids[rows[first]], scores[first]


def _pack(vectors: DataFrame, size: int, scale: float, path: str) -> int:
    """Writes the vectors in blocks of about `size`, one row each; returns the number of blocks."""
    blocks = math.ceil(vectors.count() / size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        parts = [b for b in batches if b.num_rows]
        if parts:
            rows = pa.Table.from_batches(parts)
            matrix = as_matrix(rows["embedding"].combine_chunks(), scale)
            ids = rows["vec_id"].to_numpy()
            yield pa.RecordBatch.from_pydict({"block": pa.array([TaskContext.get().partitionId()], pa.int64()), "ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})

    if blocks:
        vectors.repartition(blocks).mapInArrow(pack, "block bigint, ids binary, matrix binary").write.parquet(path)
    return blocks


def find_top(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The k candidates with the highest scores for every query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding.  A score is the inner product of the vectors after each component x became
    floor(scale * x), so it is an exact integer; it must fit a long.  Ties go to the smaller vec_id, and a query never finds its
    own vec_id.  Rows without vec_id, vector or with a null or non-finite component take no part; shorter vectors count as
    filled up with zeros.  Every pair of a query block and a candidate block is one small piece of work.
    """
    spark = queries.sparkSession
    folder = new_work_dir(spark, "top-scores")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(finite & F.col("vec_id").isNotNull())
    asked, offered = _pack(valid(queries), QUERIES, scale, f"{folder}/queries"), _pack(valid(candidates), CANDIDATES, scale, f"{folder}/candidates")
    schema = "query_id bigint, vec_id bigint, score bigint"
    if not asked or not offered:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")

    def search(mine: pd.DataFrame, theirs: pd.DataFrame) -> pd.DataFrame:
        numbers = lambda value: np.frombuffer(value, np.int64)
        unpack = lambda row: (numbers(row.ids), numbers(row.matrix).reshape(len(row.ids) // 8, -1 if row.matrix else 0))
        found = []
        for candidate in theirs.itertuples():
            ids, matrix = unpack(candidate)
            lists = None
            for query in mine.itertuples():
                query_ids, vectors = unpack(query)
                width = max(matrix.shape[1], vectors.shape[1])
                vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
                if lists is None or lists.matrix.shape[1] < width:
                    lists = SortedLists(np.pad(matrix, ((0, 0), (0, width - matrix.shape[1]))))
                vectors = np.pad(vectors, ((0, 0), (0, lists.matrix.shape[1] - width)))
                for number, best, scores in search_block(lists, ids, vectors, query_ids, k):
                    found.append(pd.DataFrame({"query_id": query_ids[number], "vec_id": best, "score": scores.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype(np.int64)

    group = F.floor(F.col("block") / TOGETHER).cast("int")
    to_blocks = spark.read.parquet(f"{folder}/queries").select("ids", "matrix", group.alias("group"), F.explode(F.sequence(F.lit(0), F.lit(offered - 1))).alias("at"))
    to_groups = spark.read.parquet(f"{folder}/candidates").select("ids", "matrix", F.col("block").cast("int").alias("at"), F.explode(F.sequence(F.lit(0), F.lit((asked - 1) // TOGETHER))).alias("group"))
    found = to_blocks.groupBy("at", "group").cogroup(to_groups.groupBy("at", "group")).applyInPandas(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
