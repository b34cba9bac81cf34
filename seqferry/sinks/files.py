"""Writing one text file per run from executors, published by rename.

Items are sorted and joined to pieces of text by many tasks, each with a range of (run, order), so a
run with a large share of all items is spread over them.  What is left per run is to append
its few finished pieces to one file.  That file has a temporary name beside the target until it is
complete, so a reader never sees a partial file and a retried task replaces the same file.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import qualified

WRITTEN_SCHEMA = "dataset string, path string, n_items bigint"
PIECE_SCHEMA = "dataset string, first string, head string, tail string, piece string, n_items bigint"
# Items that are joined to one piece at most.
PIECE_ITEMS = 20_000


def join_items(rows: DataFrame, order: str, separator: str, partitions: int | None = None) -> DataFrame:
    """Pieces of consecutive items of a run, in the order of their `first`.

    `rows` is evaluated twice, to find the ranges and to sort, and should be a stored table.
    """
    from itertools import batched, groupby

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = (row for batch in batches for row in batch.itertuples(index=False))
        for dataset, own in groupby(items, key=lambda row: row.dataset):
            for part in batched(own, PIECE_ITEMS):
                text = separator.join([row.item for row in part])
                yield pd.DataFrame([(dataset, part[0].place, part[0].head, part[0].tail, text, len(part))],
                                   columns=["dataset", "first", "head", "tail", "piece", "n_items"])

    arranged = rows.select("dataset", "head", "item", "tail", F.col(order).alias("place"))
    counted = (partitions,) if partitions else ()
    return arranged.repartitionByRange(*counted, "dataset", "place").sortWithinPartitions("dataset", "place").mapInPandas(join, PIECE_SCHEMA)


def write_run_files(rows: DataFrame, root: str, name: str, order: str, separator: str = "\n") -> DataFrame:
    """Writes `<root>/<dataset>/<name>` per run from columns dataset, head, item, tail.

    The file is head, the items joined by `separator`, then tail.  `root` may lie in any store that
    pyarrow can write to; a path without a scheme belongs to the cluster's default file system, as it does for Spark.
    Returns one row per written file, lazily: the caller runs it with one action.
    """
    from itertools import groupby

    root_uri = qualified(rows.sparkSession, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, base = (fs.LocalFileSystem(), "/" + root_uri[5:].lstrip("/")) if root_uri.startswith("file:") else fs.FileSystem.from_uri(root_uri)
        pieces = (row for batch in batches for row in batch.itertuples(index=False))
        for dataset, own in groupby(pieces, key=lambda row: row.dataset):
            folder, count = f"{base}/{dataset.lstrip('/')}", 0
            store.create_dir(folder, recursive=True)
            unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
            with store.open_output_stream(unfinished) as file:
                for piece in own:
                    file.write(((separator if count else piece.head) + piece.piece).encode())
                    count, tail = count + piece.n_items, piece.tail
                file.write(tail.encode())
            store.move(unfinished, f"{folder}/{name}")
            yield pd.DataFrame([(dataset, f"{root_uri}/{dataset.lstrip('/')}/{name}", count)], columns=["dataset", "path", "n_items"])

    pieces = join_items(rows, order, separator)
    return pieces.repartition("dataset").sortWithinPartitions("dataset", "first").mapInPandas(write, WRITTEN_SCHEMA)
