"""The corpus operators bound to a folder of tables, each a function (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqferry.llm.exact import find_exact_copies
from seqferry.llm.filter_audit import audit_filters
from seqferry.llm.language import add_language, train_on
from seqferry.llm.main_text import extract_main_text
from seqferry.llm.matrices import token_matrices
from seqferry.llm.mixing import plan_mix
from seqferry.llm.near_copies import find_near_copies
from seqferry.llm.packing import pack_documents
from seqferry.llm.repeated_bytes import remove_earlier_bytes
from seqferry.llm.repeated_words import remove_repeated_words
from seqferry.llm.top_scores import find_top


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens, one row per piece."""
    return pack_documents(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays for every document, comparing texts without white space."""
    copies = find_exact_copies(_table(spark, folder, "documents"))
    return copies.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document, repeats counted."""
    plan = plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def token_id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as binary matrices of token ids, 2,048 to a row, with their segments."""
    return token_matrices(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, folder, "pages"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted to three quarters of the labelled ones.

    The last quarter, by the checksum of doc_id, is held out to measure accuracy.
    """
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = train_on(docs.where(~held_out))
    return add_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model, without=("text",))


def documents_without_earlier_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the 100-byte strings that start earlier in the corpus."""
    cut = remove_earlier_bytes(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that also stand elsewhere."""
    cut = remove_repeated_words(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, at a similarity of 0.8 over five-word shingles."""
    return find_near_copies(_table(spark, folder, "documents"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from every source, in every order, with the labelled documents lost."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product, for every fiftieth vector against all others."""
    vectors = _table(spark, folder, "embeddings")
    return find_top(vectors.where("vec_id % 50 = 0"), vectors)
