"""From raw documents to packed training sequences, in five stages.

Each stage is a function (spark, docs, sf_dir) -> DataFrame.  `run` writes a
stage's result as Parquet below the session's `spark.checkpoint.dir` and
reads it again as the next stage's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqferry.llm.exact import drop_exact_copies
from seqferry.llm.language import keep_known_languages, train_on
from seqferry.llm.mixing import mix_documents
from seqferry.llm.near_copies import drop_near_copies
from seqferry.llm.packing import pack_documents
from seqferry.session import new_work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with text in some language; the model is fitted to the labelled ones."""
    return keep_known_languages(docs, train_on(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that sources come to their target weights."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, placed in sequences of 2,048 tokens.

    Executors still hold memory of the earlier stages, so this one takes little.
    """
    return pack_documents(docs, save_memory=True)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_copies),
    ("near copies", drop_similar),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the last stage's result."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
